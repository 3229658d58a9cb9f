"""Weighted MinHash fingerprints over word counts, implemented entirely in Spark SQL.

Each sample is drawn by Ioffe's consistent weighted sampling ("Improved Consistent Sampling,
Weighted Minhash and L1 Sketching", 2010), with words as terms and their counts as weights. Two
texts get the same sample with a probability equal to their generalised Jaccard similarity: the sum
of the per-word minimum counts divided by the sum of the per-word maximum counts.
"""

import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    col,
    count_if,
    explode,
    expr,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    transform,
    xxhash64,
    zip_with,
)

from cadre.functions.expressions import ColumnOrName
from cadre.llm.documents import KEY_COLUMNS, select_with_key, text_or_empty, split_words
from cadre.llm.execution import stage
from cadre.sources.scratch import work_folder

_HEX_DIGITS_PER_SAMPLE = 4
# A text's minimum draw is exponentially distributed with its word count as the rate, so it exceeds
# this multiple of its mean only once in 500 million. Draws with a lower bound above that are pruned.
PRUNING_THRESHOLD = 20.0


def fingerprint_documents(
    docs: DataFrame,
    samples: int = 64,
    seed: int = 0,
    keep: Sequence[str] = ("doc_id",),
    hopeless: float = PRUNING_THRESHOLD,
) -> DataFrame:
    """Return each row's ``keep`` columns and a ``fingerprint`` of four hex digits per sample.

    A fingerprint depends only on the text, so identical texts match across corpora. Null texts and
    texts without words all share one distinct fingerprint. Duplicate rows are preserved, and other
    columns are ignored. Words are never shuffled, as each text's minima are computed map-side.
    ``hopeless`` is the pruning threshold; set it to infinity to evaluate every draw.
    """
    rng = random.Random(seed)
    minima = [
        expr(f"min({_log_sample_sql(rng.getrandbits(63))}) as m{i}")
        for i in range(samples)
    ]
    # A draw is determined by its term and step, so equal minima imply equal samples.
    hex_digits = (
        f"right(lpad(hex(xxhash64(m{i})), 16, '0'), {_HEX_DIGITS_PER_SAMPLE})"
        for i in range(samples)
    )
    passthrough_cols = [f"kept{i}" for i in range(len(keep))]
    texts = docs.select(*keep, text_or_empty()).toDF(*passthrough_cols, "text")
    return (
        _compute_term_weights(texts, passthrough_cols, hopeless)
        .groupBy(*passthrough_cols, "version")
        .agg(count_if(col("run") == 0).alias("copies"), *minima)
        .select(
            *passthrough_cols,
            "copies",
            expr(f"lower(concat({', '.join(hex_digits)})) as fingerprint"),
        )
        .withColumn("copy", explode(sequence(lit(1), "copies")))
        .select(*passthrough_cols, "fingerprint")
        .toDF(*keep, "fingerprint")
    )


def compare_edits(docs: DataFrame, edits: DataFrame) -> DataFrame:
    """Estimate each document's similarity to its edited version and, as a baseline, the next document.

    ``edits`` is the output of ``neighbours.with_next_document`` on ``docs``, with the edited
    ``text``. Returns one row per row of ``docs``: ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, and the similarities ``near_edited`` and ``near_next``.

    Duplicate rows are preserved, rows with duplicate or null ids each get their own result, and
    null text is treated as empty. Other columns are ignored, and empty input gives an empty result.
    """
    with work_folder(docs.sparkSession) as work_dir:
        next_key = {f"next_{name}": col(f"next.{name}") for name in KEY_COLUMNS}
        derived_cols = {"edited_sha256": sha2("text", 256), **next_key}
        edits = stage(edits.withColumns(derived_cols).drop("next"), work_dir)
        keyed_docs = select_with_key(
            docs, "text", length(text_or_empty()).cast("long").alias("n_chars")
        )
        originals = stage(
            fingerprint_documents(
                keyed_docs, keep=[*KEY_COLUMNS, "n_chars"]
            ).distinct(),
            work_dir,
        )
        next_fingerprints = originals.drop("n_chars").toDF(
            *next_key, "next_fingerprint"
        )
        edited_fingerprints = fingerprint_documents(edits, keep=KEY_COLUMNS).toDF(
            *KEY_COLUMNS, "edited_fingerprint"
        )
        similarities = (
            edits.drop("text")
            .join(next_fingerprints, list(next_key))
            .join(originals, KEY_COLUMNS)
            .join(edited_fingerprints, KEY_COLUMNS)
            .withColumn("copy", explode(sequence(lit(1), "copies")))
            .select(
                "doc_id",
                "n_chars",
                "edited_sha256",
                "fingerprint",
                "edited_fingerprint",
                fingerprint_similarity("fingerprint", "edited_fingerprint").alias(
                    "near_edited"
                ),
                fingerprint_similarity("fingerprint", "next_fingerprint").alias(
                    "near_next"
                ),
            )
        )
        return stage(similarities)


def fingerprint_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the fraction of samples that match between two fingerprints, from 0 to 1."""
    left_samples, right_samples = (
        regexp_extract_all(f, lit("." * _HEX_DIGITS_PER_SAMPLE), 0)
        for f in (left, right)
    )
    matches = array_remove(
        zip_with(left_samples, right_samples, lambda a, b: a == b), False
    )
    return size(matches) * _HEX_DIGITS_PER_SAMPLE / length(left)


def _compute_term_weights(
    texts: DataFrame, passthrough_cols: Sequence[str], hopeless: float
) -> DataFrame:
    """Return one row per distinct word in each text by run-length encoding its sorted word hashes."""
    terms = sort_array(transform(split_words(), lambda word: xxhash64(word)))
    run_ends_sql = (
        "filter(sequence(1, size(terms)), i -> not get(terms, i) <=> terms[i - 1])"
    )
    return (
        texts.select(
            *passthrough_cols, xxhash64("text").alias("version"), terms.alias("terms")
        )
        .withColumn("terms", expr("if(size(terms) = 0, array(0L), terms)"))
        .withColumn("ends", expr(run_ends_sql))
        # An outer explode stops the optimizer from inferring a non-empty filter that recomputes the array.
        .select("*", posexplode_outer("ends").alias("run", "end"))
        .withColumn("term", expr("coalesce(terms[end - 1], 0L)"))
        .withColumn("weight", expr("coalesce(end - get(ends, run - 1), end, 1)"))
        .withColumn("log_weight", expr("if(weight = 1, 0D, ln(weight))"))
        .withColumn("cutoff", float(hopeless) * col("weight") / size("terms"))
        .select(*passthrough_cols, "version", "run", "term", "log_weight", "cutoff")
    )


def _log_sample_sql(salt: int) -> str:
    """Build SQL for the log of a term's draw in one sample. Pruned draws evaluate to null.

    With ``r`` and ``c`` from Gamma(2, 1) and a uniform ``beta``, all seeded by term and sample, the
    step is ``t = floor(ln(weight) / r + beta)`` and the draw is ``c / exp(r * (t - beta + 1))``.
    Each gamma variate is the negative log of a product of two uniforms: ``r = -ln(v)`` and
    ``c = -ln(w)``. Pruning uses the much cheaper lower bound ``(1 - w) * v / weight``.
    """
    r_hash = f"xxhash64(term ^ {salt}L)"
    c_hash = f"xxhash64({r_hash})"
    v, w = (
        f"((({bits} >>> 32) + 0.5D) * (({bits} & {2**32 - 1}L) + 0.5D) * {2.0**-64}D)"
        for bits in (r_hash, c_hash)
    )
    beta = f"(shiftrightunsigned(xxhash64({c_hash}), 11) * {2.0**-53}D)"
    step = f"if(log_weight = 0, 0, floor(log_weight / -ln({v}) + {beta}))"
    return f"if((1 - {w}) * {v} < cutoff, ln(-ln({w})) + ln({v}) * ({step} - {beta} + 1), null)"
