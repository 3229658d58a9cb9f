"""Test executor-side word splitting and hashing against the reference regex tokenizer."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cadre.llm import arrays
from cadre.llm.words import WordBatch, hash_ngrams
from tests.llm.support import words

TEXTS = st.lists(
    st.none() | st.text("aAZ@[é🙂\0\x08\t\r\x0e\x1f  ", max_size=40), min_size=1
)


@settings(database=None, deadline=None)
@given(TEXTS)
def test_words_match_regex_tokenizer_and_hash_by_value(texts):
    batch = WordBatch(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word.encode() for text in texts for word in words(text)]
    assert batch.strings().to_pylist() == expected
    assert batch.counts.tolist() == [len(words(text)) for text in texts]
    hashes = batch.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_only_ascii_letters_are_lowercased():
    batch = WordBatch(pa.array(["@AZ[ É"]), lower_ascii=True)
    assert batch.strings().to_pylist() == [b"@az[", "É".encode()]


def test_hash_depends_on_every_byte_and_its_position():
    variants = [
        "a" * 8 + "b" * 8 + "c" * 8,
        "a" * 8 + "c" * 8 + "b" * 8,
        "a",
        "\0a",
        "a\0",
    ]
    variants += ["a" * position + "b" + "a" * (30 - position) for position in range(31)]
    assert len(set(WordBatch(pa.array(variants)).hashes())) == len(variants)


def test_ngram_hashes_are_order_sensitive():
    bigram_hashes = hash_ngrams(WordBatch(pa.array(["a b a b"])).hashes(), 2)
    assert bigram_hashes[0] == bigram_hashes[2] != bigram_hashes[1]


def test_slices_cover_all_rows_without_splitting_long_text():
    texts = pa.array(["a" * 500, None, "b" * 5_000, "c", "d" * 900])
    assert list(arrays.slice_by_bytes(texts, 1_000)) == [slice(0, 3), slice(3, 5)]
