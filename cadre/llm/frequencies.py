"""Symbol frequency counts over a fixed-size alphabet, for a target text and the full corpus."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadre.llm.execution import Columns, map_batches

_COUNT_FIELDS = {"symbol": pa.int64(), "target": pa.int64(), "corpus": pa.int64()}

Occurrences = Iterator[tuple[np.ndarray, np.ndarray]]


def count_symbols(
    df: DataFrame,
    iter_occurrences: Callable[[Iterable[pa.RecordBatch]], Occurrences],
    n_symbols: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Count the symbols ``0 .. n_symbols - 1`` in the target and across all rows.

    ``iter_occurrences`` maps a task's batches to arrays of symbols, each with a boolean mask of
    target membership. Per-task and final count arrays are bounded by ``n_symbols`` entries.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        target_counts, corpus_counts = np.zeros((2, n_symbols), np.int64)
        for symbols, in_target in iter_occurrences(batches):
            target_counts += np.bincount(symbols[in_target], minlength=n_symbols)
            corpus_counts += np.bincount(symbols, minlength=n_symbols)
        seen = np.flatnonzero(corpus_counts)
        yield {
            "symbol": seen,
            "target": target_counts[seen],
            "corpus": corpus_counts[seen],
        }

    return sum_by_symbol(map_batches(df, count_partition, _COUNT_FIELDS), n_symbols)


def sum_by_symbol(
    partial_sums: DataFrame, n_symbols: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sum the second and third columns grouped by the first, a symbol in ``0 .. n_symbols - 1``."""
    symbol_col, target_col, corpus_col = partial_sums.columns
    totals = (
        partial_sums.groupBy(symbol_col)
        .agg(F.sum(target_col), F.sum(corpus_col))
        .toArrow()
    )
    sums = np.zeros((2, n_symbols))
    sums[:, totals[0].to_numpy()] = totals[1], totals[2]
    return sums[0], sums[1]
