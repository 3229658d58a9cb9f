"""Group near-duplicate documents with b-bit MinHash.

Documents with identical shingle sets are collapsed into one *node*. Nodes with a matching LSH band
share a *bucket* and become candidates. A popcount over packed signatures filters out most
candidates, and the rest are verified against their full shingle sets.

Buckets are never expanded into all pairs. Each node is first compared with a single *hub*, the most
central node in its buckets, and takes the hub's *label* if they match. This resolves a group of
near duplicates in linear time. Buckets that still have multiple labels are then searched
exhaustively in tiles of bounded size, skipping pairs already known to be connected.

That search would be quadratic for a large set of texts that share a template and little else. Such
candidates are first regrouped by their rarest shingles, which loses no matches. This uses the
prefix and positional filters from Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection" (2008).
"""

from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    octet_length,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from cadre.llm import arrays
from cadre.llm.documents import KEY_COLUMNS, NULL_ID, select_with_key, row_as_struct
from cadre.llm.execution import (
    Columns,
    broadcast_if_small,
    map_batches,
    stage,
    make_text_udf,
)
from cadre.llm.minhash import SKETCH_FIELDS, MinHash
from cadre.operators.identity import connected_components
from cadre.sources.scratch import work_folder

# Maximum size in bytes of the texts and sketches on each side of a tile.
BLOCK_BYTES = 2**21

# Minimum block size that justifies a tile's overhead, as a fraction of that limit and in nodes.
_SMALLEST_SHARE, _FEWEST_NODES = 1 / 32, 8
_SKETCH_BYTES = 1_024
_SHINGLE_SET_FIELDS = {"node": pa.int64(), "shingles": pa.list_(pa.int64())}
_EDGE_SCHEMA = "child struct<pull: bigint, node: bigint>, parent struct<pull: bigint, node: bigint>"


def group_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Assign each row to a group: its connected component in the near-duplicate graph.

    Returns each row's ``KEY_COLUMNS``, ``doc_id``, ``n_shingles``, ``component_id`` (the group's
    smallest id) and ``kept``, which is true for the document with that id.

    A null or blank text has no shingles and forms its own group. Duplicate rows are preserved. If
    two texts in a group share its smallest id, only one is kept. A group whose ids are all null has
    a null ``component_id``. Other columns are ignored, and ``block_bytes`` does not affect results.
    """
    sketch = make_text_udf(docs.sparkSession, minhash.sketch, SKETCH_FIELDS)(
        "text"
    ).alias("sketch")
    with work_folder(docs.sparkSession) as work_dir:
        sketches = stage(
            select_with_key(docs, "doc_id", sketch).select(
                *KEY_COLUMNS, "doc_id", "sketch.*"
            ),
            work_dir,
        )
        nodes = stage(_deduplicate_shingle_sets(sketches), work_dir)
        candidates = stage(
            _find_candidates(nodes, select_with_key(docs, "text"), work_dir), work_dir
        )
        edges = _CandidateSearch(candidates, minhash, block_bytes, work_dir).links()
        representatives = stage(
            _find_group_representatives(
                nodes, _find_connected_components(edges, work_dir), work_dir
            ),
            work_dir,
        )
        representative_key = coalesce("first", struct(*KEY_COLUMNS))
        return stage(
            sketches.join(broadcast_if_small(representatives), "digest", "left").select(
                *KEY_COLUMNS,
                "doc_id",
                "n_shingles",
                nullif(representative_key["id"], lit(NULL_ID)).alias("component_id"),
                (representative_key == struct(*KEY_COLUMNS)).alias("kept"),
            )
        )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep exactly one row per group, choosing the smallest id and preserving all columns."""
    key_counts = (
        group_near_duplicates(docs, minhash).groupBy(*KEY_COLUMNS, "kept").count()
    )
    duplicate_keys = stage(key_counts.filter("not kept or count > 1"))
    keyed_docs = select_with_key(docs, row_as_struct())
    unique_docs = keyed_docs.join(
        broadcast_if_small(duplicate_keys), KEY_COLUMNS, "left_anti"
    )
    kept_duplicates = keyed_docs.join(
        broadcast_if_small(duplicate_keys.filter("kept")), KEY_COLUMNS, "left_semi"
    )
    return unique_docs.union(kept_duplicates.dropDuplicates(KEY_COLUMNS)).select(
        "doc.*"
    )


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return one node per distinct non-empty shingle set, with its smallest document key.

    The result must be staged immediately because the node ids are nondeterministic.
    """
    first_doc = min_by(struct(*KEY_COLUMNS, "bands", "signature"), struct(*KEY_COLUMNS))
    return (
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(first_doc.alias("first"), count("*").alias("copies"))
        .select(
            monotonically_increasing_id().alias("node"), "digest", "copies", "first.*"
        )
    )


def _find_candidates(nodes: DataFrame, texts: DataFrame, work_dir: str) -> DataFrame:
    """Return the nodes that share LSH ``buckets`` with other nodes, along with their texts.

    Each node starts with its own ``label``. Labels are ordered by ``pull``, the total size of the
    node's buckets, which is highest for the most central text in a group of near duplicates.
    """
    node_buckets = nodes.select("node", explode("bands").alias("bucket"))
    shared_buckets = stage(
        node_buckets.groupBy("bucket").count().filter("count > 1"), work_dir
    )
    return (
        node_buckets.join(broadcast_if_small(shared_buckets), "bucket")
        .groupBy("node")
        .agg(F.sum("count").alias("pull"), collect_list("bucket").alias("buckets"))
        .join(nodes, "node")
        .join(texts, KEY_COLUMNS)
        .dropDuplicates([*KEY_COLUMNS, "node"])
        .withColumn("label", struct("pull", "node"))
        .select("node", "label", "buckets", "bands", "signature", "text")
        .withColumn("bytes", octet_length("text").cast("long") + _SKETCH_BYTES)
    )


class _CandidateSearch:
    """Two-pass search for matching candidates. Both passes group nodes by hub label."""

    def __init__(
        self, candidates: DataFrame, minhash: MinHash, block_bytes: int, work_dir: str
    ):
        self._nodes = candidates.select("node", "label", "bytes", "buckets")
        self._contents = candidates.select("node", "bands", "signature", "text")
        self._minhash = minhash
        self._block_bytes = block_bytes
        self._work = work_dir

    def links(self) -> DataFrame:
        """Return enough verified edges between labels to recover every connected component."""
        hub_edges = self._compare(*self._with_best_hub(), among_guests=False)
        label_updates = broadcast_if_small(hub_edges.select("child.node", "parent"))
        relabelled = self._nodes.join(label_updates, "node", "left")
        nodes = stage(
            relabelled.withColumn("label", coalesce("parent", "label")), self._work
        )
        members = stage(self._with_hubs(nodes).distinct(), self._work)
        block_counts = self._sizes(members, among_guests=True)
        oversized_hubs = block_counts.filter("is_crowded")
        if not oversized_hubs.isEmpty():
            members = self._regrouped(
                members, broadcast_if_small(oversized_hubs), nodes
            )
            block_counts = self._sizes(members, among_guests=True)
        return hub_edges.union(self._compare(members, block_counts, among_guests=True))

    def _with_hubs(self, nodes: DataFrame) -> DataFrame:
        """Return the nodes of each bucket with multiple labels, with its highest label as ``hub``."""
        node_buckets = nodes.withColumn("bucket", explode("buckets"))
        aggregations = F.max("label").alias("hub"), F.min("label").alias("low")
        label_ranges = node_buckets.groupBy("bucket").agg(*aggregations)
        hubs = stage(
            label_ranges.filter("hub != low").select("bucket", "hub"), self._work
        )
        members = node_buckets.join(broadcast_if_small(hubs), "bucket")
        return members.select("hub", "node", "label", "bytes")

    def _with_best_hub(self) -> tuple[DataFrame, DataFrame]:
        """Assign each node to its highest-ranked hub, and each such hub to itself.

        Returns the assignments and the block counts per hub.
        """
        grouped = self._with_hubs(self._nodes).groupBy("node", "label", "bytes")
        assignments = stage(
            grouped.agg(F.max("hub").alias("hub")).filter("hub != label"), self._work
        )
        block_counts = self._sizes(assignments, among_guests=False)
        return (
            assignments.union(
                block_counts.selectExpr("hub.node", "hub as label", "1L", "hub")
            ),
            block_counts,
        )

    def _regrouped(
        self, members: DataFrame, oversized_hubs: DataFrame, nodes: DataFrame
    ) -> DataFrame:
        """Reassign the members of oversized hubs to hubs based on their rarest shingles."""
        nodes_to_regroup = broadcast_if_small(
            members.join(oversized_hubs, "hub", "left_semi").select("node")
        )
        texts, metadata = (
            df.join(nodes_to_regroup, "node", "left_semi")
            for df in (self._contents, nodes.select("node", "label", "bytes"))
        )
        prefixes = _select_prefix_shingles(
            texts.select("node", "text"), self._minhash, self._work
        )
        node_buckets = stage(
            prefixes.join(broadcast_if_small(metadata), "node"), self._work
        )
        reassigned = _assign_bucket_hubs(
            node_buckets, self._minhash, self._work
        ).select(*members.columns)
        unchanged = members.join(oversized_hubs, "hub", "left_anti")
        return stage(unchanged.unionByName(reassigned).distinct(), self._work)

    def _compare(
        self, members: DataFrame, block_counts: DataFrame, among_guests: bool
    ) -> DataFrame:
        """Compare the members that have their hub's label (``hosts``) with the rest (``guests``).

        Both sides are hash-partitioned into blocks, with negative ids for host blocks, and a tile
        is a pair of blocks. Hosts are never compared with each other, so the cost is proportional
        to the fraction of guests. With ``among_guests``, guests are also compared with each other.
        """
        has_hub_label = col("label") == col("hub")
        node_hash = xxhash64("node")
        block = when(has_hub_label, -1 - pmod(node_hash, "hosts")).otherwise(
            pmod(node_hash, "guests")
        )
        first_partner = when(has_hub_label, 0).otherwise(-col("hosts"))
        last_partner = when(
            has_hub_label | lit(among_guests), col("guests") - 1
        ).otherwise(-1)
        members_with_counts = members.join(broadcast_if_small(block_counts), "hub")
        minhash = self._minhash

        def find_tile_edges(rows: pa.Table) -> pa.Table:
            return _Tile(rows, minhash).links()

        tiles = (
            self._contents.join(broadcast_if_small(members_with_counts), "node")
            .withColumn("block", block)
            .withColumn("partner", explode(sequence(first_partner, last_partner)))
            .withColumn("left", greatest("block", "partner"))
            .withColumn("right", least("block", "partner"))
            .select(
                "hub.node",
                "left",
                "right",
                "block",
                "label",
                "bands",
                "signature",
                "text",
            )
            .groupBy("node", "left", "right")
        )
        return stage(tiles.applyInArrow(find_tile_edges, _EDGE_SCHEMA), self._work)

    def _sizes(self, members: DataFrame, among_guests: bool) -> DataFrame:
        """Compute each hub's block counts (``hosts`` and ``guests``) and its ``is_crowded`` flag.

        Each block receives a copy of all the data it is compared with. When that data is small, the
        block can be equally small, which spreads a large group over many tasks and at most doubles
        the shuffle size. A hub is flagged if its guests do not fit in a single block.
        """
        max_bytes = lit(self._block_bytes)
        has_hub_label = col("label") == col("hub")
        node_bytes = least("bytes", max_bytes)
        host_bytes = coalesce(F.sum(when(has_hub_label, node_bytes)), lit(1))
        guest_bytes = F.sum(when(~has_hub_label, node_bytes))

        def count_blocks(side_bytes: Column, compared_bytes: Column) -> Column:
            target_bytes = greatest(
                compared_bytes,
                _SMALLEST_SHARE * max_bytes,
                _FEWEST_NODES * F.max(node_bytes),
            )
            return ceil(side_bytes / least(target_bytes, max_bytes))

        block_counts = members.groupBy("hub").agg(
            count_blocks(host_bytes, guest_bytes).alias("hosts"),
            count_blocks(
                guest_bytes, F.sum(node_bytes) if among_guests else host_bytes
            ).alias("guests"),
            (guest_bytes > max_bytes).alias("is_crowded"),
        )
        return stage(block_counts.filter("guests > 0"), self._work)


def _select_prefix_shingles(
    texts: DataFrame, minhash: MinHash, work_dir: str
) -> DataFrame:
    """Emit a ``bucket`` for each shingle that could be the rarest one a node shares with a match.

    The overlap of two sets cannot exceed the number of shingles ``left`` in either, counting from
    their rarest common shingle, so that number must be a large enough fraction of the node's ``size``.
    """

    def compute_shingle_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in arrays.split_batches(batches):
            sets = minhash.shingle_sets(batch["text"])
            shingles = np.concatenate(sets)
            offsets = arrays.sizes_to_offsets(list(map(len, sets)))
            yield {
                "node": batch["node"],
                "shingles": arrays.to_list_array(shingles.view(np.int64), offsets),
            }

    node_buckets = stage(
        map_batches(texts, compute_shingle_sets, _SHINGLE_SET_FIELDS), work_dir
    ).selectExpr(
        "node", "bigint(size(shingles)) as size", "explode(shingles) as bucket"
    )
    shared_buckets = stage(
        node_buckets.groupBy("bucket").count().filter("count > 1"), work_dir
    )
    return (
        node_buckets.join(broadcast_if_small(shared_buckets), "bucket")
        .groupBy("node")
        .agg(
            F.max("size").alias("size"),
            collect_list(struct("count", "bucket")).alias("its"),
        )
        .selectExpr(
            "node",
            "size",
            "bigint(size(its)) as n_shared",
            "sort_array(its) as by_rarity",
        )
        .select("*", posexplode("by_rarity.bucket").alias("place", "bucket"))
        .selectExpr("node", "size", "bucket", "n_shared - place as left")
        .filter(100 * col("left") >= minhash.min_percent * col("size"))
    )


def _assign_bucket_hubs(
    node_buckets: DataFrame, minhash: MinHash, work_dir: str
) -> DataFrame:
    """For each bucket with multiple labels, use the label of its smallest set as the ``hub``.

    The positional filter drops nodes with too few shingles ``left`` to match even that set.
    """
    buckets = node_buckets.groupBy("bucket").agg(
        F.min(struct("size", "label")).alias("smallest"),
        (F.min("label") != F.max("label")).alias("is_unsettled"),
    )
    hubs = broadcast_if_small(stage(buckets.filter("is_unsettled"), work_dir))
    min_union_size = col("size") + col("smallest.size") - col("left")
    can_match = 100 * col("left") >= minhash.min_percent * min_union_size
    return (
        node_buckets.join(hubs, "bucket")
        .filter(can_match)
        .withColumn("hub", col("smallest.label"))
    )


class _Tile:
    """Compares two blocks of nodes, or one block with itself, within a single task."""

    def __init__(self, rows: pa.Table, minhash: MinHash):
        self._rows, self._minhash = rows, minhash
        self._bands = arrays.flatten_lists(rows["bands"]).reshape(len(rows), -1)
        self._signatures = arrays.flatten_lists(rows["signature"]).reshape(
            len(rows), -1
        )

    def links(self) -> pa.Table:
        """Return a spanning forest of the edges between labels, from the higher block to the lower."""
        blocks = self._rows["block"].to_numpy()
        labels = self._rows["label"].combine_chunks()
        components = labels.field("node").to_numpy().copy()
        right_indices = np.flatnonzero(blocks == blocks.min())
        children, parents = [], []
        for index in np.flatnonzero(blocks == blocks.max()):
            candidates = (
                right_indices[:index]
                if len(right_indices) == len(blocks)
                else right_indices
            )
            ranked_candidates = self._likely(
                index, candidates[components[candidates] != components[index]]
            )
            # The top candidate usually connects the node to the rest, which can then be skipped.
            for batch in (ranked_candidates[:1], ranked_candidates[1:]):
                matches = self._confirmed(
                    index, batch[components[batch] != components[index]]
                )
                for match_index in matches:
                    if components[match_index] != components[index]:
                        components[components == components[index]] = components[
                            match_index
                        ]
                        children.append(index)
                        parents.append(match_index)
        child, parent = (
            labels.take(pa.array(indices, pa.int64()))
            for indices in (children, parents)
        )
        return pa.table({"child": child, "parent": parent})

    def _likely(self, index: int, candidates: np.ndarray) -> np.ndarray:
        """Return candidates that share a band with row ``index`` and reach ``min_estimate``.

        Results are sorted by estimated similarity, highest first.
        """
        candidates = candidates[
            (self._bands[candidates] == self._bands[index]).any(axis=1)
        ]
        estimates = self._minhash.estimate(
            self._signatures[index], self._signatures[candidates]
        )
        sort_order = np.argsort(-estimates, kind="stable")
        return candidates[sort_order][
            estimates[sort_order] >= self._minhash.min_estimate
        ]

    def _confirmed(self, index: int, candidates: np.ndarray) -> np.ndarray:
        """Return candidates whose exact Jaccard similarity to row ``index`` meets the threshold."""
        if not len(candidates):
            return candidates
        shingles, offsets, sizes = self._sets
        in_query_set = np.zeros(len(shingles), bool)
        in_query_set[shingles[offsets[index] : offsets[index] + sizes[index]]] = True
        hits = in_query_set[
            shingles[arrays.concat_ranges(offsets[candidates], sizes[candidates])]
        ]
        intersection_sizes = arrays.segment_sums(
            hits, arrays.sizes_to_offsets(sizes[candidates])
        )
        union_sizes = sizes[index] + sizes[candidates] - intersection_sizes
        return candidates[
            100 * intersection_sizes >= self._minhash.min_percent * union_sizes
        ]

    @cached_property
    def _sets(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The concatenated shingle sets as dense zero-based ids, with each set's offset and size."""
        sets = self._minhash.shingle_sets(self._rows["text"])
        sizes = np.array([len(shingles) for shingles in sets])
        _, shingle_ids = np.unique(np.concatenate(sets), return_inverse=True)
        return shingle_ids, arrays.sizes_to_offsets(sizes), sizes


def _find_connected_components(edges: DataFrame, work_dir: str) -> DataFrame:
    """Map each non-root ``node`` in ``edges`` to the ``root`` of its connected component.

    The highest label becomes the root. Most edges already point to it, which saves iterations.
    """
    endpoint_exprs = (
        f"struct(-{endpoint}.pull as rank, {endpoint}.node as node) as {endpoint}"
        for endpoint in edges.columns
    )
    components = connected_components(edges.selectExpr(*endpoint_exprs), work_dir)
    return components.selectExpr("child.node as node", "parent.node as root")


def _find_group_representatives(
    nodes: DataFrame, components: DataFrame, work_dir: str
) -> DataFrame:
    """Map each ``digest`` in a multi-row group to the group's smallest document key (``first``)."""
    joined = nodes.join(broadcast_if_small(components), "node", "left")
    nodes_with_root = joined.withColumn("root", coalesce("root", "node"))
    aggregations = F.min(struct(*KEY_COLUMNS)).alias("first"), F.sum("copies").alias(
        "rows"
    )
    representatives = stage(
        nodes_with_root.groupBy("root").agg(*aggregations).filter("rows > 1"), work_dir
    )
    return nodes_with_root.join(broadcast_if_small(representatives), "root").select(
        "digest", "first"
    )
