"""Substring deduplication: remove passages found in earlier documents, using an FM-index per shard.

Querying every shard with every document would be quadratic in corpus size, so the data is sharded
by content instead. Each word window has an *anchor*, the minimum hash of its n-grams (a minimizer),
so identical windows share an anchor. Adjacent windows with the same anchor form a *passage*.
Passages are partitioned by anchor, which colocates all copies of a window. Hashes are only used for
routing: matches, their lengths and their documents are determined by searching the actual words.

Among exact duplicates of a text, only the first and last are searched. The *intermediate
duplicates* have the same windows as the first copy, and have the same spans removed as the last.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    isnull,
    lit,
    pmod,
    sha2,
    unhex,
    when,
    xxhash64,
)

from cadre.llm import arrays
from cadre.llm.documents import (
    KEY_COLUMNS,
    select_with_key,
    text_or_empty,
    row_as_struct,
    replace_text,
)
from cadre.llm.execution import (
    Columns,
    broadcast_if_small,
    map_batches,
    stage,
    make_text_udf,
)
from cadre.llm.fm_index import FmIndex
from cadre.llm.words import WordBatch, hash_ngrams
from cadre.session import get_shuffle_partitions
from cadre.sources.scratch import work_folder

# An anchor with more passages than this is a hot key and is salted across shards to limit skew.
HOT_ANCHOR_THRESHOLD = 2_000

_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_KEY_FIELDS = {"id": pa.int64(), "version": pa.int32()}
_ANCHOR_FIELDS = {"holder": pa.int64(), "anchor": pa.int64(), "passages": pa.int64()}
_PASSAGE_FIELDS = {
    **_KEY_FIELDS,
    "anchor": pa.int64(),
    "start": pa.int64(),
    "text": pa.binary(),
}
_MATCH_FIELDS = {**_KEY_FIELDS, "start": pa.int64(), "end": pa.int64()}
_DEDUP_RESULT_FIELDS = {
    "n_words": pa.int64(),
    "n_removed": pa.int64(),
    "spans": _SPANS_TYPE,
    "text": pa.string(),
}


def deduplicate_passages(
    docs: DataFrame, window: int = 50, crowd: int = HOT_ANCHOR_THRESHOLD
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` (zero-based word ranges
    ``[start, end)``) and the remaining ``text`` for each row. Words are compared exactly, and
    windows are matched against the original input. A span's trailing whitespace is also removed.

    Texts shorter than the window are unchanged, and null texts stay null. Duplicates within a
    document, or between rows with the same id, are kept; null ids sort last. Duplicate rows are
    preserved and other columns are ignored. ``crowd`` is the hot-anchor threshold: it controls skew
    handling and does not affect the result.
    """
    return _find_and_remove_duplicates(
        docs.select("doc_id", "text"), window, crowd
    ).select("doc.doc_id", "cut.*")


def drop_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Deduplicate as in ``deduplicate_passages`` and drop documents that had all words removed."""
    deduplicated = _find_and_remove_duplicates(
        docs, window, HOT_ANCHOR_THRESHOLD
    ).filter("cut.n_removed = 0 or cut.n_removed < cut.n_words")
    return replace_text(deduplicated, col("cut.text"))


def _find_and_remove_duplicates(docs: DataFrame, window: int, crowd: int) -> DataFrame:
    if window < 1:
        raise ValueError("A window needs at least one word.")
    with work_folder(docs.sparkSession) as work:
        representatives, duplicates = _find_exact_duplicates(docs, work)
        passage_dfs = _route_passages(docs, duplicates, window, crowd, work)
        passages = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), passage_dfs
        )
        partitioned = passages.repartition("route").sortWithinPartitions("route")
        direct_matches = stage(
            map_batches(
                partitioned, partial(_search_passages, window=window), _MATCH_FIELDS
            )
            .distinct()
            .groupBy(*KEY_COLUMNS)
            .agg(
                collect_list("start").alias("starts"), collect_list("end").alias("ends")
            ),
            work,
        )
        matches = stage(
            direct_matches.unionByName(
                _propagate_matches(direct_matches, representatives, duplicates)
            )
        )
    remove_udf = make_text_udf(
        docs.sparkSession, _remove_intervals, _DEDUP_RESULT_FIELDS
    )
    joined = select_with_key(docs, row_as_struct()).join(matches, KEY_COLUMNS, "left")
    return joined.select("doc", remove_udf("doc.text", "starts", "ends").alias("cut"))


def _find_exact_duplicates(docs: DataFrame, work: str) -> tuple[DataFrame, DataFrame]:
    """Return the ``KEY_COLUMNS`` of each text's last copy and of its intermediate duplicates.

    The last copy is the representative; intermediate duplicates reference its id in ``stand_in``.
    """
    digests = stage(
        select_with_key(docs, unhex(sha2(text_or_empty(), 256)).alias("digest")), work
    )
    aggregates = (
        F.min("id").alias("first"),
        F.max("id").alias("stand_in"),
        count("*").alias("copies"),
    )
    duplicate_groups = stage(
        digests.groupBy("digest", "version").agg(*aggregates).filter("copies > 2"), work
    )
    copies = digests.join(broadcast_if_small(duplicate_groups), ["digest", "version"])
    duplicates = (
        copies.filter("first < id and id < stand_in")
        .select(*KEY_COLUMNS, "stand_in")
        .distinct()
    )
    return duplicate_groups.selectExpr("stand_in as id", "version"), stage(
        duplicates, work
    )


def _propagate_matches(
    matches: DataFrame, representatives: DataFrame, duplicates: DataFrame
) -> DataFrame:
    """Copy each representative's matches to its intermediate duplicates.

    The matches of a later exact copy have no gaps, so they merge into a single interval.
    """
    intervals = matches.join(
        broadcast_if_small(representatives), KEY_COLUMNS, "left_semi"
    ).selectExpr(
        "id as stand_in",
        "version",
        "array(array_min(starts)) as starts",
        "array(array_max(ends)) as ends",
    )
    return duplicates.join(broadcast_if_small(intervals), ["stand_in", "version"]).drop(
        "stand_in"
    )


def _route_passages(
    docs: DataFrame, duplicates: DataFrame, window: int, crowd: int, work: str
) -> Iterator[DataFrame]:
    """Yield passages with a ``route`` key that colocates each window with its first occurrence.

    The route is usually the anchor. For hot anchors, later copies of a passage are salted across
    routes, and the earliest copy is replicated to each as an index-only row with a null ``start``.
    The earliest copies are then split again using longer anchors, up to the full window size.
    """
    salt = pmod(xxhash64("id", "start"), lit(get_shuffle_partitions(docs.sparkSession)))
    texts = select_with_key(docs, lit(0).cast("long").alias("start"), "text")
    searched = texts.join(broadcast_if_small(duplicates), KEY_COLUMNS, "left_anti")
    for anchor_size in sorted({max(window * fifths // 5, 1) for fifths in (2, 4, 5)}):
        passages = stage(
            _shared_passages(texts, searched, window, anchor_size, crowd, work), work
        )
        yield passages.filter("anchor is not null").withColumnRenamed("anchor", "route")
        hot_passages = passages.filter("anchor is null").drop("anchor")
        if hot_passages.isEmpty():
            return
        salted = hot_passages.withColumn("route", xxhash64("text", salt))
        earliest = (
            salted.groupBy("route", "text")
            .agg(F.min("id").alias("id"))
            .withColumn("id", F.min("id").over(Window.partitionBy("text")))
        )
        is_later = col("id") > F.min("id").over(Window.partitionBy("route", "text"))
        with_index_rows = salted.unionByName(earliest, allowMissingColumns=True)
        copies = stage(
            with_index_rows.withColumn("is_routed", is_later | isnull("start")), work
        )
        yield copies.filter("is_routed").drop("is_routed")
        texts = searched = copies.filter("not is_routed").select(*texts.columns)


def _shared_passages(
    texts: DataFrame,
    searched: DataFrame,
    window: int,
    anchor_size: int,
    crowd: int,
    work: str,
) -> DataFrame:
    """Return passages whose anchor occurs in at least two ``searched`` texts; only these can match.

    Anchors are joined back on ``holder``, which identifies a single text, rather than on id. An id
    can be shared by all passages of a long document or by all documents with a null id, and each
    of those rows would receive the full anchor list.
    """
    size_kwargs = {"window": window, "anchor_size": anchor_size}
    text_key = xxhash64(*KEY_COLUMNS, "start")
    texts, searched = (df.withColumn("holder", text_key) for df in (texts, searched))
    anchors = stage(
        map_batches(searched, partial(_list_anchors, **size_kwargs), _ANCHOR_FIELDS),
        work,
    )
    shared_anchors = (
        anchors.groupBy("anchor")
        .agg(
            count("*").alias("documents"),
            (F.sum("passages") > crowd).alias("is_crowded"),
        )
        .filter("documents > 1")
        .drop("documents")
    )
    anchors_by_text = (
        anchors.join(stage(shared_anchors, work), "anchor")
        .groupBy("holder")
        .agg(
            collect_set(when(~col("is_crowded"), col("anchor"))).alias("shared"),
            collect_set(when(col("is_crowded"), col("anchor"))).alias("crowded"),
        )
    )
    return map_batches(
        texts.join(anchors_by_text, "holder"),
        partial(_extract_shared_passages, **size_kwargs),
        _PASSAGE_FIELDS,
    )


def _find_passages(
    words: WordBatch, window: int, anchor_size: int
) -> tuple[np.ndarray, ...]:
    """Return the text index, anchor, first word index and window count of each passage."""
    ngrams_per_window = window - anchor_size + 1
    min_hashes = hash_ngrams(words.hashes(), anchor_size)
    covered = 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    window_starts, window_counts = words.windows(window)
    anchors = min_hashes[window_starts].view(np.int64)
    text_indices = arrays.sizes_to_segment_ids(window_counts)
    run_offsets = arrays.find_run_offsets(anchors, text_indices)
    # Periodic text has the same anchor throughout, so long runs must also be split.
    passages_per_run = -(-np.diff(run_offsets) // ngrams_per_window)
    passage_offsets = np.repeat(
        run_offsets[:-1], passages_per_run
    ) + ngrams_per_window * arrays.concat_ranges(0, passages_per_run)
    return (
        text_indices[passage_offsets],
        anchors[passage_offsets],
        window_starts[passage_offsets],
        np.diff(passage_offsets, append=len(window_starts)),
    )


def _list_anchors(
    batches: Iterable[pa.RecordBatch], window: int, anchor_size: int
) -> Iterator[Columns]:
    for batch in arrays.split_batches(batches):
        text_indices, anchors, _, _ = _find_passages(
            WordBatch(batch["text"]), window, anchor_size
        )
        anchors = anchors[np.lexsort((anchors, text_indices))]
        run_offsets = arrays.find_run_offsets(anchors, text_indices)
        text_keys = batch["holder"].take(text_indices[run_offsets[:-1]])
        yield {
            "holder": text_keys,
            "anchor": anchors[run_offsets[:-1]],
            "passages": np.diff(run_offsets),
        }


def _extract_shared_passages(
    batches: Iterable[pa.RecordBatch], window: int, anchor_size: int
) -> Iterator[Columns]:
    """Extract passages with shared anchors, setting the anchor to null where it is hot."""
    for batch in arrays.split_batches(batches):
        words = WordBatch(batch["text"])
        text_indices, anchors, passage_starts, window_counts = _find_passages(
            words, window, anchor_size
        )
        is_shared, is_hot = (
            pc.is_in(anchors, batch[name].flatten()).to_numpy(zero_copy_only=False)
            for name in ("shared", "crowded")
        )
        selected = np.flatnonzero(is_shared | is_hot)
        sizes = window + window_counts - 1
        strings = words.strings().cast(pa.binary())
        shifts = batch["start"].to_numpy() - words.bounds[:-1]
        for chunk in np.array_split(
            selected, 1 + sizes[selected].sum() // arrays.SLICE_BYTES
        ):
            row_indices, start, size = (
                text_indices[chunk],
                passage_starts[chunk],
                sizes[chunk],
            )
            passage_words = arrays.to_list_array(
                strings.take(arrays.concat_ranges(start, size)),
                arrays.sizes_to_offsets(size),
            )
            yield {
                **{name: batch[name].take(row_indices) for name in _KEY_FIELDS},
                "anchor": pa.array(anchors[chunk], mask=is_hot[chunk]),
                "start": start + shifts[row_indices],
                "text": pc.binary_join(passage_words, b" "),
            }


def _rebatch_by_route(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by route into small batches without splitting a route across batches."""
    pending: list[pa.RecordBatch] = []
    for batch in arrays.split_batches(batches):
        routes = batch["route"].to_numpy()
        last_route_start = np.searchsorted(routes, routes[-1])
        if (
            last_route_start
            or pending
            and pending[-1]["route"][-1].as_py() != routes[0]
        ):
            yield pa.concat_batches([*pending, batch[:last_route_start]])
            pending = []
        pending.append(batch[last_route_start:])
    if pending:
        yield pa.concat_batches(pending)


def _search_passages(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[Columns]:
    """Index each shard's distinct passages and yield matches of at least ``window`` words."""
    for shard in _rebatch_by_route(batches):
        ids = shard["id"].to_numpy()
        encoded = shard["text"].dictionary_encode()
        passage_indices = encoded.indices.to_numpy()
        words = WordBatch(encoded.dictionary)
        symbols = words.strings().dictionary_encode().indices.to_numpy()
        min_ids = np.full(len(words.counts), ids.max())
        np.minimum.at(min_ids, passage_indices, ids)
        index = FmIndex(symbols, words.bounds, min_ids)

        # Skip the first document in each route: it has no earlier document to match.
        route_offsets = arrays.find_run_offsets(shard["route"].to_numpy())
        is_later = ids > np.repeat(
            np.minimum.reduceat(ids, route_offsets[:-1]), np.diff(route_offsets)
        )
        query_rows = np.flatnonzero(
            is_later & shard["start"].is_valid().to_numpy(zero_copy_only=False)
        )
        starts = words.bounds[passage_indices[query_rows]]
        ends = words.bounds[passage_indices[query_rows] + 1]
        query_indices, match_starts, match_ends = _find_long_matches(
            index, symbols, starts, ends, ids[query_rows], window
        )
        matched = shard.select([*_KEY_FIELDS, "start"]).take(query_rows[query_indices])
        shift = matched["start"].to_numpy() - starts[query_indices]
        key = {name: matched[name] for name in _KEY_FIELDS}
        yield {**key, "start": match_starts + shift, "end": match_ends + shift}


def _find_long_matches(
    index: FmIndex,
    symbols: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    ids: np.ndarray,
    window: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find each pattern's intervals of at least ``window`` symbols that occur in earlier documents.

    A full-pattern match implies the matching statistics at all earlier positions. For the other
    patterns, the statistics are computed at the end of every window.
    """
    lengths = index.matching_statistics(symbols, starts, ends, ids)
    prefix_counts = np.where(lengths < ends - starts, ends - starts - window, 0)
    pattern_indices = arrays.sizes_to_segment_ids(prefix_counts)
    match_ends = arrays.concat_ranges(starts + window, prefix_counts)
    prefix_match_lengths = index.matching_statistics(
        symbols, starts[pattern_indices], match_ends, ids[pattern_indices]
    )
    end_matches = np.arange(len(ends)), ends, lengths
    pattern_indices, match_ends, lengths = np.hstack(
        [end_matches, (pattern_indices, match_ends, prefix_match_lengths)]
    )
    is_long = lengths >= window
    return (
        pattern_indices[is_long],
        (match_ends - lengths)[is_long],
        match_ends[is_long],
    )


def _remove_intervals(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> Columns:
    """Remove possibly overlapping word intervals from each text."""
    words = WordBatch(texts)
    shift = np.repeat(words.bounds[:-1], arrays.list_sizes(starts))
    start_counts, end_counts = (
        np.bincount(
            arrays.flatten_lists(endpoints) + shift, minlength=len(words.starts) + 1
        )
        for endpoints in (starts, ends)
    )
    is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0
    text_indices = arrays.sizes_to_segment_ids(words.counts)
    run_offsets = arrays.find_run_offsets(is_removed, text_indices)
    span_starts = run_offsets[:-1][is_removed[run_offsets[:-1]]]
    span_ends = run_offsets[1:][is_removed[run_offsets[:-1]]]
    span_text_indices = text_indices[span_starts]
    base_offsets = words.bounds[span_text_indices]
    span_offsets = np.searchsorted(span_text_indices, np.arange(len(texts) + 1))

    # Removing n spans from a text leaves n + 1 byte segments.
    next_word_starts = np.minimum(
        np.append(words.starts, len(words.data))[span_ends],
        words.text_ends[span_text_indices],
    )
    segment_starts = np.sort(np.concatenate([words.text_starts, next_word_starts]))
    segment_ends = np.sort(np.concatenate([words.text_ends, words.starts[span_starts]]))
    segments = pa.array(
        [
            words.data[start:end].tobytes()
            for start, end in zip(segment_starts, segment_ends)
        ]
    )
    remaining_text = pc.binary_join(
        arrays.to_list_array(segments, span_offsets + np.arange(len(texts) + 1)), b""
    )
    spans = pa.StructArray.from_arrays(
        [span_starts - base_offsets, span_ends - base_offsets], ["start", "end"]
    )
    return {
        "n_words": words.counts,
        "n_removed": arrays.segment_sums(is_removed, words.bounds),
        "spans": arrays.to_list_array(spans, span_offsets),
        "text": pc.if_else(texts.is_valid(), remaining_text.view(pa.string()), None),
    }
