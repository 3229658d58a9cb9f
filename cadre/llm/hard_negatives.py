"""Hard negative mining: find rows of other labels that score close to an anchor's positives.

Candidate rows and anchors are each hash-partitioned into blocks of bounded size. A *tile* pairs one
block of each. Its task sorts the candidates by every dimension and runs the threshold algorithm for
each anchor, then Spark merges the per-tile top-k results. A first search finds the positives within
each label. Their scores define the score windows for a second search, which finds the negatives.
Both searches are exact.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cadre.llm import arrays
from cadre.llm.execution import broadcast_if_small, stage
from cadre.llm.sorted_lists import MAX_SCORE, SortedListIndex, cast_to_exact_dtype
from cadre.session import get_shuffle_partitions
from cadre.sources.scratch import work_folder
from cadre.sources.tables import table_path

# Anchors are keyed by id and a content hash, which only needs to distinguish rows with the same id.
_ANCHOR_KEY = ["anchor_id", "version"]
_MATCH_SCHEMA = pa.schema(
    dict.fromkeys([*_ANCHOR_KEY, "window", "id", "score"], pa.int64())
)


@dataclass(frozen=True)
class MiningConfig:
    """Configuration for hard negative mining.

    Attributes:
        positives: Number of top-scoring same-label rows to pair with each anchor.
        negatives: Number of negatives per anchor-positive pair.
        min_percent: Minimum score of a negative, as a percentage of the positive's score. Easier
            negatives provide no training signal.
        max_percent: Maximum score on the same scale. Closer negatives are likely to be mislabelled
            positives.
        scale: Quantization factor. Each component ``x`` becomes the integer ``floor(scale * x)``.
        block_rows: Approximate number of rows, and of anchors, per tile. Does not affect results.
    """

    positives: int = 5
    negatives: int = 3
    min_percent: int = 50
    max_percent: int = 95
    scale: int = 256
    block_rows: int = 8_192

    def __post_init__(self):
        sizes = self.positives, self.negatives, self.scale, self.block_rows
        if min(sizes) < 1 or not 0 <= self.min_percent <= self.max_percent <= 100:
            raise ValueError(f"Not a usable setting: {self}")


def load_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``embeddings`` table from the input directory."""
    return spark.read.parquet(table_path(data_dir, "embeddings"))


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine triplets for the anchors in a table of ``vec_id``, ``embedding`` and integer ``label``.

    A row's score is its integer inner product with the anchor. Rows are ranked by descending score,
    with ties broken by ascending id. Returns ``anchor_id``, ``positive_id``, the negative's 1-based
    ``rank``, ``negative_id``, ``positive_score``, ``negative_score`` and ``positive_rank``. A pair
    with too few negatives yields fewer rows, and a pair whose positive scores below 0 yields none.

    Rows with a null id, label, vector or component, or a non-finite component, are dropped. Short
    or empty vectors are zero-padded, and scores are clamped to the range of a long. Duplicate rows
    are separate candidates, but anchors are deduplicated, and rows with an anchor's id are excluded
    from its positives. Other columns are ignored, and empty input gives an empty result.
    """
    candidates = _filter_valid_embeddings(embeddings, is_anchor)
    with work_folder(candidates.sparkSession) as work_dir:
        anchors = stage(
            candidates.where("is_anchor")
            .selectExpr(
                "id as anchor_id",
                "xxhash64(label, vector) as version",
                "label",
                "vector",
            )
            .dropDuplicates(_ANCHOR_KEY),
            work_dir,
        )
        count_exprs = count("*").alias("rows"), count_if("is_anchor").alias("anchors")
        label_counts = stage(candidates.groupBy("label").agg(*count_exprs), work_dir)
        n_rows, n_anchors = (
            label_counts.agg(F.sum("rows"), F.sum("anchors")).fillna(0).first()
        )
        n_tiles = math.ceil(n_rows / config.block_rows) * math.ceil(
            n_anchors / config.block_rows
        )
        search = _TripletSearch(
            config, max(n_tiles, get_shuffle_partitions(candidates.sparkSession))
        )

        positives = stage(search.positives(candidates, anchors, label_counts), work_dir)
        negatives = search.negatives(candidates, anchors, positives, n_rows, n_anchors)
        triplets = negatives.join(positives, [*_ANCHOR_KEY, "positive_rank"]).select(
            "anchor_id",
            "positive_id",
            "rank",
            "negative_id",
            "positive_score",
            "negative_score",
            "positive_rank",
        )
        return stage(triplets)


def _filter_valid_embeddings(embeddings: DataFrame, is_anchor: Column) -> DataFrame:
    df = embeddings.select(
        col("vec_id").cast("long").alias("id"),
        col("label").cast("long").alias("label"),
        col("embedding").alias("vector"),
        is_anchor.alias("is_anchor"),
    )
    # Spark orders NaN above infinity, so this comparison also rejects NaN.
    is_finite = forall("vector", lambda component: F.abs(component) < math.inf)
    return df.where(isnotnull("id") & isnotnull("label") & is_finite)


@dataclass(frozen=True)
class _TripletSearch:
    """Top-k searches for positives and negatives, each distributed over ``tasks`` partitions."""

    mining: MiningConfig
    tasks: int

    def positives(
        self, candidates: DataFrame, anchors: DataFrame, label_counts: DataFrame
    ) -> DataFrame:
        """Find each anchor's top-scoring rows with the same label and a different id.

        Labels with more rows are split into more blocks.
        """
        label_sizes = broadcast_if_small(label_counts.where("anchors > 0"))
        unbounded_window = {"lows": lit([-MAX_SCORE]), "highs": lit([MAX_SCORE])}
        top_matches = self._best(
            candidates.join(label_sizes, "label").withColumn("kin", col("id")),
            anchors.join(label_sizes, "label").withColumns(
                {"kin": col("anchor_id"), **unbounded_window}
            ),
            self.mining.positives,
            within=["label"],
        )
        return top_matches.selectExpr(
            *_ANCHOR_KEY,
            "rank as positive_rank",
            "id as positive_id",
            "score as positive_score",
        )

    def negatives(
        self,
        candidates: DataFrame,
        anchors: DataFrame,
        positives: DataFrame,
        n_rows: int,
        n_anchors: int,
    ) -> DataFrame:
        """Find the top-scoring rows of other labels within each positive's score window."""
        score_type = "decimal(20, 0)"
        low_expr = f"(cast(s as {score_type}) * {self.mining.min_percent} + 99) div 100"
        high_expr = f"(cast(s as {score_type}) * {self.mining.max_percent}) div 100"
        score_windows = (
            positives.where("positive_score >= 0")
            .groupBy(*_ANCHOR_KEY)
            .agg(sort_array(collect_list("positive_score"), asc=False).alias("scores"))
            .withColumn("lows", expr(f"transform(scores, s -> {low_expr})"))
            .withColumn("highs", expr(f"transform(scores, s -> {high_expr})"))
        )
        shared_cols = {
            "kin": col("label"),
            "rows": lit(n_rows),
            "anchors": lit(n_anchors),
        }
        top_matches = self._best(
            candidates.withColumns(shared_cols).where("anchors > 0"),
            anchors.join(score_windows, _ANCHOR_KEY).withColumns(shared_cols),
            self.mining.negatives,
            within=[],
        )
        return top_matches.selectExpr(
            *_ANCHOR_KEY,
            "int(window + 1) as positive_rank",
            "rank",
            "id as negative_id",
            "score as negative_score",
        )

    def _best(
        self, candidates: DataFrame, anchors: DataFrame, k: int, within: list[str]
    ) -> DataFrame:
        """Return the top ``k`` candidates per anchor and score window.

        Candidates with the same ``kin`` value as the anchor are excluded. Both inputs must have
        ``rows`` and ``anchors`` columns holding the counts for their ``within`` group.
        """
        tile_key = [*within, "row_block", "anchor_block"]
        scale = self.mining.scale

        def partition_by_tile(
            df: DataFrame, id_col: str, side: str, other_side: str
        ) -> DataFrame:
            n_blocks, n_other_blocks = (
                ceil(col(f"{name}s") / self.mining.block_rows)
                for name in (side, other_side)
            )
            return (
                df.withColumn(f"{side}_block", pmod(xxhash64(id_col), n_blocks))
                .withColumn(
                    f"{other_side}_block", explode(sequence(lit(0), n_other_blocks - 1))
                )
                .repartition(self.tasks, *tile_key)
            )

        def search(candidate_block: pa.Table, anchor_block: pa.Table) -> pa.Table:
            return _search_tile(candidate_block, anchor_block, k, scale)

        tiled_candidates = partition_by_tile(candidates, "id", "row", "anchor").select(
            *tile_key, "id", "kin", "vector"
        )
        tiled_anchors = partition_by_tile(anchors, "anchor_id", "anchor", "row").drop(
            "rows", "anchors"
        )
        tiles = tiled_candidates.groupBy(*tile_key).cogroup(
            tiled_anchors.groupBy(*tile_key)
        )
        rank_window = Window.partitionBy(*_ANCHOR_KEY, "window").orderBy(
            desc("score"), "id"
        )
        return (
            tiles.applyInArrow(search, from_arrow_schema(_MATCH_SCHEMA))
            .withColumn("rank", row_number().over(rank_window))
            .where(col("rank") <= k)
        )


def _search_tile(
    candidates: pa.Table, anchors: pa.Table, k: int, scale: int
) -> pa.Table:
    if not len(candidates) or not len(anchors):
        return _MATCH_SCHEMA.empty_table()
    candidates = candidates.sort_by("id")
    n_dims = max(
        1,
        *(
            int(arrays.list_sizes(table["vector"]).max())
            for table in (candidates, anchors)
        ),
    )
    vectors, queries = cast_to_exact_dtype(
        *(_quantize_vectors(table, n_dims, scale) for table in (candidates, anchors))
    )
    index = SortedListIndex(vectors)
    candidate_keys = candidates["kin"].to_numpy()
    query_filters = (anchors[name].to_numpy() for name in ("lows", "highs", "kin"))
    results = [
        index.search(query, lows, highs, k, barred=candidate_keys == excluded_key)
        for query, lows, highs, excluded_key in zip(queries, *query_filters)
    ]
    anchor_keys = anchors.select(_ANCHOR_KEY).take(
        arrays.sizes_to_segment_ids([len(result.rows) for result in results])
    )
    windows, row_idx, scores = np.hstack(
        [(result.windows, result.rows, result.scores) for result in results]
    )
    return pa.table(
        [*anchor_keys.columns, windows, candidates["id"].take(row_idx), scores],
        schema=_MATCH_SCHEMA,
    )


def _quantize_vectors(table: pa.Table, n_dims: int, scale: int) -> np.ndarray:
    """Quantize the vectors to integer values, returned as a zero-padded floating-point matrix."""
    limit = np.finfo(np.float64).max / (2 * scale)
    components = (
        arrays.flatten_lists(table["vector"]).astype(np.float64).clip(-limit, limit)
    )
    matrix = np.zeros((len(table), n_dims))
    matrix[np.arange(n_dims) < arrays.list_sizes(table["vector"])[:, None]] = components
    return np.floor(scale * matrix)
