"""Gradient-boosted decision trees, trained with aggregations and scored as a SQL expression.

Trees take Newton steps on the logistic loss, as in Chen and Guestrin, "XGBoost: A Scalable Tree
Boosting System" (2016). Each tree level needs one aggregation over the examples. Only the
histograms are collected to the driver, and their size depends only on the configuration.
"""

import json
import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    exp,
    expr,
    floor,
    greatest,
    least,
    lit,
    posexplode,
)

from cadre.llm.execution import stage
from cadre.sources.scratch import work_folder

# Features are binned to integers in [0, MAX_BIN], which bounds the histogram size.
MAX_BIN = 255

# Gradients and Hessians are summed as fixed-point integers so that splits do not depend on task
# completion order.
_FIXED_POINT_SCALE = 2**20
_ROOT_NODE = 1

# The (bin, gradient sum, Hessian sum) entries for one node and feature.
_Histogram = list[tuple[int, int, int]]


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for gradient boosting.

    Attributes:
        trees: Maximum number of trees. Training stops early if no split exceeds ``min_gain``.
        depth: Maximum tree depth.
        learning_rate: Shrinkage factor applied to each tree's Newton step.
        penalty: L2 regularization added to a leaf's Hessian sum. Shrinks leaves with little data.
        min_gain: Loss reduction a split must exceed, in nats summed over all examples.
    """

    trees: int = 12
    depth: int = 3
    learning_rate: float = 0.6
    penalty: float = 1.0
    min_gain: float = 0.5


@dataclass(frozen=True)
class Tree:
    """A decision tree. Node ``n`` routes values <= its threshold to ``2n``, others to ``2n + 1``."""

    splits: Mapping[int, tuple[str, int]]
    values: Mapping[int, float]

    def sql(self) -> str:
        """Return a SQL expression that evaluates to each row's leaf value."""
        return _tree_to_sql(self.splits, lambda leaf: f"{self.values[leaf]!r}D")


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted model that predicts log-odds as ``bias`` plus the sum of the tree outputs."""

    bias: float
    trees: tuple[Tree, ...] = ()

    def log_odds(self) -> Column:
        """Return the predicted log-odds as a single expression over the feature columns."""
        return expr(
            " + ".join([f"{self.bias!r}D", *(tree.sql() for tree in self.trees)])
        )

    def to_json(self) -> str:
        """Serialize the model to single-line JSON without loss of precision."""
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "BoostedTrees":
        """Deserialize a model written by :meth:`to_json`."""
        payload = json.loads(text)
        trees = (
            Tree(
                {int(node): tuple(split) for node, split in tree["splits"].items()},
                {int(leaf): value for leaf, value in tree["values"].items()},
            )
            for tree in payload["trees"]
        )
        return cls(payload["bias"], tuple(trees))


def as_bin(value: Column) -> Column:
    """Bin a numeric column by flooring it and clamping it to ``[0, MAX_BIN]``. Null maps to 0."""
    return least(greatest(floor(value), lit(0)), lit(MAX_BIN)).cast("int")


def fit_trees(
    examples: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    config: BoostingConfig = BoostingConfig(),
) -> BoostedTrees:
    """Fit boosted trees to the boolean ``label_col``, using ``feature_cols`` binned by ``as_bin``.

    Examples with a null label are dropped. If no examples or only one class remain, the model has
    no trees. The result does not depend on how the input is partitioned.
    """
    labelled = examples.select(
        *feature_cols, col(label_col).cast("int").alias("_label")
    ).dropna()
    with work_folder(examples.sparkSession) as work_dir:
        weighted_df = stage(
            labelled.groupBy(*labelled.columns).agg(count("*").alias("_weight")),
            work_dir,
        )
        class_counts = defaultdict(
            int, weighted_df.groupBy("_label").agg(F.sum("_weight")).collect()
        )
        model = BoostedTrees(math.log((class_counts[1] + 1) / (class_counts[0] + 1)))
        for _ in range(config.trees):
            tree = _grow_tree(_with_gradients(weighted_df, model), feature_cols, config)
            if not tree.splits:
                break
            model = BoostedTrees(model.bias, (*model.trees, tree))
    return model


def _with_gradients(weighted_df: DataFrame, model: BoostedTrees) -> DataFrame:
    return weighted_df.withColumn(
        "_chance", 1 / (1 + exp(-model.log_odds()))
    ).selectExpr(
        "*",
        f"_weight * bigint(rint({_FIXED_POINT_SCALE} * (_chance - _label))) as _slope",
        f"_weight * bigint(rint({_FIXED_POINT_SCALE} * _chance * (1 - _chance))) as _curvature",
    )


def _grow_tree(
    gradients_df: DataFrame, feature_cols: Sequence[str], config: BoostingConfig
) -> Tree:
    """Grow a tree level by level, until the maximum depth or until no split exceeds ``min_gain``."""
    splits, values = {}, {}
    for level in range(config.depth):
        best_gains = {}
        for (node, feature), histogram in _build_histograms(
            gradients_df, feature_cols, splits, level
        ).items():
            for gain, threshold, steps in _iter_candidate_splits(
                histogram, config.penalty
            ):
                if gain > best_gains.get(node, config.min_gain):
                    best_gains[node], splits[node] = gain, (feature, threshold)
                    for child, step in enumerate(steps, 2 * node):
                        values[child] = config.learning_rate * step
        if not best_gains:
            break
    return Tree(splits, values)


def _build_histograms(
    gradients_df: DataFrame,
    feature_cols: Sequence[str],
    splits: Mapping[int, tuple[str, int]],
    level: int,
) -> dict[tuple[int, str], _Histogram]:
    bin_sums = (
        gradients_df.withColumn("_node", expr(_tree_to_sql(splits, str)))
        .filter(col("_node") >= 2**level)
        .select("*", posexplode(array(*feature_cols)).alias("_feature", "_value"))
        .groupBy("_node", "_feature", "_value")
        .agg(F.sum("_slope"), F.sum("_curvature"))
    )
    histograms = defaultdict(list)
    for node, feature_index, bin_value, grad, hess in sorted(bin_sums.collect()):
        histograms[node, feature_cols[feature_index]].append((bin_value, grad, hess))
    return histograms


def _iter_candidate_splits(
    histogram: _Histogram, l2_penalty: float
) -> Iterator[tuple[float, int, list[float]]]:
    """Yield ``(gain, threshold, [left_step, right_step])`` for each candidate split."""

    def newton_step(grad: int, hess: int) -> float:
        return -grad / max(hess + l2_penalty * _FIXED_POINT_SCALE, 1)

    def loss_reduction(grad: int, hess: int) -> float:
        return -newton_step(grad, hess) * grad / (2 * _FIXED_POINT_SCALE)

    _, total_grad, total_hess = map(sum, zip(*histogram))
    left_grad = left_hess = 0
    for threshold, grad, hess in histogram[:-1]:
        left_grad = left_grad + grad
        left_hess = left_hess + hess
        child_sums = (left_grad, left_hess), (
            total_grad - left_grad,
            total_hess - left_hess,
        )
        gain = sum(loss_reduction(*sums) for sums in child_sums) - loss_reduction(
            total_grad, total_hess
        )
        yield gain, threshold, [newton_step(*sums) for sums in child_sums]


def _tree_to_sql(
    splits: Mapping[int, tuple[str, int]],
    leaf_to_sql: Callable[[int], str],
    node: int = _ROOT_NODE,
) -> str:
    """Compile the subtree at ``node`` to nested SQL conditionals, using ``leaf_to_sql`` for leaves."""
    if node not in splits:
        return leaf_to_sql(node)
    feature, threshold = splits[node]
    left_sql, right_sql = (
        _tree_to_sql(splits, leaf_to_sql, child) for child in (2 * node, 2 * node + 1)
    )
    return f"if(`{feature}` <= {threshold}, {left_sql}, {right_sql})"
