"""Small synthetic corpora for testing the text operators."""

import random
import re
import struct

import xxhash

from cadre.llm.documents import DOCUMENTS_SCHEMA, WORD_PATTERN

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id version doc size offset words hash shard bucket block label node kept count "
    "target taken stream start cut term weight in_target token_ids fingerprint"
).split()

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two words",
    "no break or\x1cwide\x85spaces and\0NUL",
    "İstanbul ÉCOLE Straße 数据处理 🙂🙂 é",
    "x" * 70_000,
    "la " * 3_000,
)


def words(text):
    return re.findall(WORD_PATTERN, text or "")


def generate_text(
    seed, num_words, syllables="ka lo mi nu re sa ti vo ze bra dun fel gor hin"
):
    """Generate synthetic text with a Zipf-like word frequency distribution."""
    rng = random.Random(syllables)
    syllable_list = syllables.split()
    vocabulary = [
        "".join(rng.choices(syllable_list, k=1 + rank % 4)) for rank in range(1_500)
    ]
    frequencies = [1 / (rank + 3) for rank in range(len(vocabulary))]
    return " ".join(random.Random(seed).choices(vocabulary, frequencies, k=num_words))


def replace_random_words(text, num_replacements, seed):
    """Return the text with ``num_replacements`` randomly chosen words replaced."""
    tokens, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(tokens)), num_replacements):
        tokens[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(tokens)


def make_edge_case_rows():
    """Return ``(doc_id, text)`` edge cases: unusual and long texts, duplicates and null ids."""
    duplicate_row = (100, generate_text(100, 80))
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (99, generate_text(99, 30_000)),
        duplicate_row,
        duplicate_row,
        (101, generate_text(101, 70)),
        (101, generate_text(102, 90)),
        (None, generate_text(103, 60)),
        (None, None),
        (-(2**63), generate_text(104, 60)),
    ]


def documents(spark, rows, partitions=3):
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples.

    It also includes each column in ``CONFLICTING_COLUMNS`` to expose name collisions.
    """
    full_rows = [
        (doc_id, text, None, source[0] if source else None, text and len(text) or None)
        for doc_id, text, *source in rows
    ]
    df = spark.createDataFrame(full_rows, DOCUMENTS_SCHEMA).coalesce(partitions)
    return df.selectExpr("*", *(f"'other' as `{name}`" for name in CONFLICTING_COLUMNS))


def spark_hash(type_codes, *values):
    """Compute Spark's ``xxhash64``. Type codes are q (long), i (integer) and s (string)."""
    state = 42
    for type_code, value in zip(type_codes, values, strict=True):
        if value is not None:
            data = (
                value.encode()
                if type_code == "s"
                else struct.pack(f"<{type_code}", value)
            )
            state = xxhash.xxh64_intdigest(data, state)
    return state - (state >> 63 << 64)


def sort_rows(rows):
    """Return rows as sorted tuples for order-independent comparison."""
    return sorted(map(tuple, rows), key=repr)
