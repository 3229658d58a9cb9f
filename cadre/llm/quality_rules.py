"""Quality filters that reject text whose compression ratio is outside the range of prose.

Repetitive text, such as menus or looping model output, compresses far better than prose under
Zstandard, while encoded or random data compresses far worse. Short texts compress less than long
ones, so the thresholds depend on length. The default bands are wide enough for any kind of prose;
``fit_bands`` narrows them for a specific corpus.
"""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log2, percentile, when, xxhash64

from cadre.llm.arrays import (
    sizes_to_offsets,
    mix64,
    sizes_to_segment_ids,
    pack_segments,
    concat_ranges,
    segment_sums,
    unpack_segments,
)
from cadre.llm.execution import Columns, stage, make_text_udf
from cadre.llm.words import WordBatch, hash_ngrams
from cadre.sources.scratch import work_folder

SYMBOLS = b"#*$%&|<>"
# Distance from the median ratio to each bound of a fitted band, in standard deviations.
BELOW, ABOVE = 3.0, 8.0

# (text length in bytes, min ratio, max ratio) for prose, where ratio = compressed size / raw size.
# English is near 0.82, 0.51 and 0.31 at 128, 1,024 and 65,536 bytes; Base64 is above 0.75.
PROSE_BANDS = (
    (64, 0.45, 1.25),
    (128, 0.42, 1.10),
    (256, 0.38, 1.00),
    (512, 0.34, 0.90),
    (1_024, 0.30, 0.80),
    (4_096, 0.24, 0.70),
    (16_384, 0.20, 0.65),
    (65_536, 0.17, 0.62),
)

# Fitted bands use two grid points per doubling of length, up to Spark's maximum string size.
_LENGTH_GRID = 2 ** (np.arange(63) / 2)
# Prior uncertainty of the median ratio at lengths with no observed documents.
_PRIOR_SPREAD = 0.1
# Interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_METRIC_FIELDS = dict.fromkeys([*_COUNT_COLUMNS, "n_bytes", "n_chunks"], pa.int64()) | {
    "ratio": pa.float64(),
    "chunk_ratios": pa.binary(),
}
_BAD_CHUNK_FIELDS = dict.fromkeys(
    ["n_repetitive_chunks", "n_incompressible_chunks"], pa.int64()
)
_RATIO_LIMIT_FIELDS = dict.fromkeys(["min_ratio", "max_ratio"], pa.float64())


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter.

    Attributes:
        min_words: Minimum word count.
        max_repeat_percent: Maximum percentage of words covered by repeated word trigrams.
        bands: Compression ratio bounds by text length, interpolated on log length.
        chunk_bytes: Size of the chunks that are also checked individually. This catches texts
            whose repetitive and random sections average out or are masked by normal prose.
        max_bad_chunk_share: Maximum fraction of chunks allowed outside their band.
        level: Zstandard compression level that the bands are calibrated for.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    bands: tuple[tuple[float, float, float], ...] = PROSE_BANDS
    chunk_bytes: int = 1_024
    max_bad_chunk_share: float = 0.34
    level: int = 3

    def limits(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum allowed compression ratio for each text size."""
        lengths, min_ratios, max_ratios = np.array(self.bands).T
        log_sizes = np.log(np.maximum(sizes, 1))
        knots = np.log(lengths)
        return np.interp(log_sizes, knots, min_ratios), np.interp(
            log_sizes, knots, max_ratios
        )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each document's quality metrics, ``kept`` flag and first rejection ``reason``.

    In addition to ``doc_id`` and ``n_words``, the output has ``word_chars`` (code points in words),
    ``n_symbols`` (characters in ``SYMBOLS``), ``n_dup_lines`` (non-blank lines that duplicate an
    earlier line) and ``n_repeat_words`` (words in trigrams that repeat within the text).
    ``base_failed`` is true if these counts alone reject the document. The remaining columns are the
    compression ``ratio``, its bounds, ``n_bytes``, and the total and bad chunk counts. Chunks cover
    the whole text: the last is aligned to its end, and a text shorter than a chunk is one chunk.

    Null and empty texts get zero counts and a null ratio, and are rejected as too short. Duplicate
    rows are preserved and other input columns are ignored. Runs in a single scan with no shuffle.
    """
    return _apply_rules(_measure_documents(docs, rules), rules)


def evaluate_with_fitted_bands(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Run ``evaluate_quality`` with the rules from ``fit_bands``, compressing each text once."""
    with work_folder(docs.sparkSession) as work_dir:
        metrics = stage(_measure_documents(docs, rules), work_dir)
        return stage(
            _apply_rules(metrics, _fit_bands_from_metrics(metrics, rules, BELOW, ABOVE))
        )


def fit_bands(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    stddevs_below: float = BELOW,
    stddevs_above: float = ABOVE,
) -> QualityRules:
    """Narrow the bands to the typical ratios, by length, of the documents that pass ``rules``.

    Each band extends ``stddevs_below`` and ``stddevs_above`` standard deviations from the median
    ratio. The upper margin is wider because rare languages and names compress poorly, and encoded
    data has far higher ratios still. The corpus must be mostly prose, and writing systems that
    compress differently must be fitted separately.

    Texts are deduplicated, so duplicating the corpus does not affect the fit. Medians and standard
    deviations are smoothed across all lengths, so a cluster of same-length near duplicates cannot
    skew its own band. Bands widen gradually at lengths with few samples, but never beyond the input
    bands. If no document passes, as with an empty table, the rules are returned unchanged.
    """
    return _fit_bands_from_metrics(
        _measure_documents(docs, rules), rules, stddevs_below, stddevs_above
    )


def _measure_documents(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute each document's band-independent metrics and a ``digest`` of its text."""
    metrics_udf = make_text_udf(
        docs.sparkSession, partial(_compute_text_metrics, rules=rules), _METRIC_FIELDS
    )
    metrics = docs.select(
        "doc_id", xxhash64("text").alias("digest"), metrics_udf("text").alias("its")
    )
    return metrics.select("doc_id", "digest", "its.*")


def _apply_rules(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    fields = _RATIO_LIMIT_FIELDS | _BAD_CHUNK_FIELDS
    check_ratios_udf = make_text_udf(
        metrics.sparkSession, partial(_check_chunk_ratios, rules=rules), fields
    )
    too_short = col("n_words") < rules.min_words
    too_many_repeats = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    n_bad_chunks = col("n_repetitive_chunks") + col("n_incompressible_chunks")
    reason = (
        when(too_short, "too short")
        .when(too_many_repeats, "repeated phrases")
        .when(col("ratio") < col("min_ratio"), "repetitive")
        .when(col("ratio") > col("max_ratio"), "incompressible")
        .when(n_bad_chunks > rules.max_bad_chunk_share * col("n_chunks"), "bad chunks")
    )
    with_bands = metrics.withColumn(
        "band", check_ratios_udf("chunk_ratios", "n_chunks", "n_bytes")
    )
    return with_bands.select("*", "band.*").select(
        "doc_id",
        *_COUNT_COLUMNS,
        (too_short | too_many_repeats).alias("base_failed"),
        reason.isNull().alias("kept"),
        reason.alias("reason"),
        "ratio",
        *_RATIO_LIMIT_FIELDS,
        "n_bytes",
        "n_chunks",
        *_BAD_CHUNK_FIELDS,
    )


def _fit_bands_from_metrics(
    metrics: DataFrame, rules: QualityRules, stddevs_below: float, stddevs_above: float
) -> QualityRules:
    # Round to limit the number of distinct values that the exact percentile has to track.
    quartiles = percentile(F.round("ratio", 3), [0.25, 0.5, 0.75])
    length_bin = F.round(2 * log2("n_bytes")).cast("int")
    evaluated = _apply_rules(metrics.withColumn("doc_id", col("digest")), rules)
    distinct_texts = (
        evaluated.filter("kept").select("doc_id", "n_bytes", "ratio").distinct()
    )
    bin_stats = sorted(
        distinct_texts.groupBy(length_bin).agg(count("*"), quartiles).collect()
    )
    if not bin_stats:
        return rules
    medians, stddevs = _estimate_ratio_statistics(*map(np.array, zip(*bin_stats)))
    original_limits = rules.limits(_LENGTH_GRID)
    min_ratios, max_ratios = (
        np.clip(medians + z_score * stddevs, *original_limits)
        for z_score in (-stddevs_below, stddevs_above)
    )
    return replace(
        rules,
        bands=tuple(
            zip(_LENGTH_GRID.tolist(), min_ratios.tolist(), max_ratios.tolist())
        ),
    )


def _estimate_ratio_statistics(
    length_bins: np.ndarray, counts: np.ndarray, quartiles: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the ratio's median and standard deviation on ``_LENGTH_GRID`` from observed bins."""
    q1, medians, q3 = quartiles.T
    stddevs = _fit_length_curve(length_bins, (q3 - q1) / _IQR_PER_STDDEV, counts)
    # Each text counts towards other grid points, weighted by shorter length / longer length.
    effective_counts = (
        2 ** (-np.abs(np.arange(len(_LENGTH_GRID))[:, None] - length_bins) / 2) @ counts
    )
    uncertainty = _PRIOR_SPREAD / (1 + effective_counts)
    return (
        _fit_length_curve(length_bins, medians, counts),
        np.maximum(stddevs, 0) + uncertainty,
    )


def _fit_length_curve(
    length_bins: np.ndarray, values: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit ``a + b / sqrt(length)`` by least absolute error and evaluate it on ``_LENGTH_GRID``.

    The per-character entropy of text decays in this form (Hilberg, 1990). The optimal curve passes
    through two of the data points, or is constant if there is only one.
    """
    grid_x = _LENGTH_GRID**-0.5
    observed_x = grid_x[length_bins]
    slopes = (values[:, None] - values) / (
        observed_x[:, None] - observed_x + np.eye(len(observed_x))
    )
    curves = values[:, None, None] + slopes[..., None] * (
        grid_x - observed_x[:, None, None]
    )
    curves = curves.reshape(-1, len(grid_x))
    return curves[np.argmin(np.abs(curves[:, length_bins] - values) @ np.log1p(counts))]


def _compute_text_metrics(texts: pa.Array, rules: QualityRules) -> Columns:
    words = WordBatch(texts)
    data = words.data.tobytes()
    encoded_texts = [
        data[start:end] for start, end in zip(words.text_starts, words.text_ends)
    ]
    is_word_char_start = words.in_word & (words.data & 0xC0 != 0x80)
    return {
        "n_words": words.counts,
        "word_chars": np.add.reduceat(
            is_word_char_start, words.text_starts, dtype=np.int64
        ),
        "n_symbols": [
            len(text) - len(text.translate(None, SYMBOLS)) for text in encoded_texts
        ],
        "n_dup_lines": [_count_duplicate_lines(text) for text in encoded_texts],
        "n_repeat_words": _count_repeated_words(words),
        **_compute_compression_metrics(data, words.text_starts, words.text_ends, rules),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: WordBatch, ngram_size: int = 3) -> np.ndarray:
    ngram_starts, ngrams_per_text = words.windows(ngram_size)
    ngram_hashes = hash_ngrams(words.hashes(), ngram_size)[ngram_starts]
    text_ngram_keys = ngram_hashes ^ mix64(
        sizes_to_segment_ids(ngrams_per_text).view(np.uint64)
    )
    _, inverse, counts = np.unique(
        text_ngram_keys, return_inverse=True, return_counts=True
    )
    is_repeated = np.zeros(len(words.starts), bool)
    is_repeated[ngram_starts[counts[inverse] > 1, None] + np.arange(ngram_size)] = True
    return segment_sums(is_repeated, words.bounds)


def _compute_compression_metrics(
    data: bytes, starts: np.ndarray, ends: np.ndarray, rules: QualityRules
) -> Columns:
    compress = zstandard.ZstdCompressor(
        level=rules.level, write_content_size=False
    ).compress

    def compute_ratios(span_starts: np.ndarray, span_ends: np.ndarray) -> np.ndarray:
        compressed_sizes = [
            len(compress(data[start:end])) for start, end in zip(span_starts, span_ends)
        ]
        return np.array(compressed_sizes) / np.maximum(span_ends - span_starts, 1)

    sizes = ends - starts
    n_chunks = -(-sizes // rules.chunk_bytes)
    text_indices = sizes_to_segment_ids(n_chunks)
    chunk_offsets = sizes_to_offsets(n_chunks)
    chunk_ends = np.minimum(
        starts[text_indices] + rules.chunk_bytes * concat_ranges(1, n_chunks),
        ends[text_indices],
    )
    chunk_starts = np.maximum(chunk_ends - rules.chunk_bytes, starts[text_indices])
    return {
        "n_bytes": sizes,
        "n_chunks": n_chunks,
        "ratio": pa.array(compute_ratios(starts, ends), mask=sizes == 0),
        "chunk_ratios": pack_segments(
            compute_ratios(chunk_starts, chunk_ends), chunk_offsets
        ),
    }


def _check_chunk_ratios(
    chunk_ratios: pa.Array, n_chunks: pa.Array, n_bytes: pa.Array, rules: QualityRules
) -> Columns:
    ratios = unpack_segments(chunk_ratios, np.float64)
    sizes = n_bytes.to_numpy()
    text_indices = sizes_to_segment_ids(n_chunks.to_numpy())
    chunk_offsets = sizes_to_offsets(n_chunks.to_numpy())
    min_ratios, max_ratios = rules.limits(np.minimum(sizes, rules.chunk_bytes))
    return {
        **dict(zip(_RATIO_LIMIT_FIELDS, rules.limits(sizes))),
        "n_repetitive_chunks": segment_sums(
            ratios < min_ratios[text_indices], chunk_offsets
        ),
        "n_incompressible_chunks": segment_sums(
            ratios > max_ratios[text_indices], chunk_offsets
        ),
    }
