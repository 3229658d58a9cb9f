"""Binary classification on categorical features, with ROC AUC evaluation."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, floor, lit, try_divide

from cadre.operators.ranking import report_window
from cadre.sources.scratch import stage

_HASH_BUCKETS = 2**14
# Precision of the Gaussian prior on each coefficient (L2 regularization). It shrinks rare values,
# such as a tiny agency, towards the overall rate, and its effect weakens with more data.
_PRIOR_PRECISION = 20.0
# Each iteration scans all training counts, and further iterations barely change the ranking.
_MAX_ITERATIONS = 25
# Scores are bucketed into this many bins to bound the size of the ranking table.
_SCORE_BINS = 100_000


def aggregate_training_examples(
    examples: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Group examples by features and boolean ``outcome``, with the row count as ``weight``."""
    outcome = col("outcome").cast("double").alias("outcome")
    return stage(examples.groupBy(*features, outcome).agg(count("*").alias("weight")))


def fit(training_counts: DataFrame, features: Sequence[str]) -> PipelineModel:
    """Fit a logistic regression on hashed string features, so unseen values need no handling.

    If the training data has a single class, the model always predicts it; if empty, it predicts 0.5.
    """
    weight = col("weight")
    num_examples, num_positives = training_counts.agg(
        F.sum(weight), F.sum(weight * col("outcome"))
    ).first()
    if not num_examples or num_positives in (0, num_examples):
        rate = num_positives / num_examples if num_examples else 0.5
        return PipelineModel(
            [SQLTransformer(statement=f"select *, {rate}D as rate from __THIS__")]
        )
    hasher = FeatureHasher(
        inputCols=[*features], outputCol="features", numFeatures=_HASH_BUCKETS
    )
    regression = LogisticRegression(
        labelCol="outcome",
        weightCol="weight",
        probabilityCol="no_and_yes",
        regParam=_PRIOR_PRECISION / num_examples,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
        tol=1e-4,
    )
    return Pipeline(stages=[hasher, regression]).fit(training_counts)


def with_probability(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the positive-class ``probability`` predicted by a model from :func:`fit`."""
    scored = model.transform(df)
    is_constant = isinstance(model.stages[-1], SQLTransformer)
    probability = col("rate") if is_constant else vector_to_array(col("no_and_yes"))[1]
    return scored.select(*df.columns, probability.alias("probability"))


def with_baseline(df: DataFrame, training_counts: DataFrame, feature: str) -> DataFrame:
    """Add ``baseline``: the training positive rate per feature value, or overall rate if unseen."""
    rate = try_divide(F.sum(col("weight") * col("outcome")), F.sum("weight"))
    rates = training_counts.groupBy(feature).agg(rate.alias("baseline"))
    baseline = coalesce("baseline", training_counts.agg(rate).scalar(), lit(0.5))
    return df.join(rates, feature, "left").withColumn("baseline", baseline)


def evaluate_auc(
    scored: DataFrame, training_counts: DataFrame, baseline_feature: str
) -> DataFrame:
    """Compute ROC AUC against ``outcome`` for ``probability`` and for a single-feature baseline.

    Returns one row per ``scorer`` ("model", "baseline"). ``auc`` is null unless both classes occur.
    """
    positives = col("positives")
    negatives = col("negatives")
    score_bin = floor(col("probability") * _SCORE_BINS)
    outcome_counts = scored.groupBy(baseline_feature, score_bin.alias("model")).agg(
        count_if("outcome").alias("positives"),
        count_if(~col("outcome")).alias("negatives"),
    )
    totals = [F.sum(positives).alias("positives"), F.sum(negatives).alias("negatives")]
    negatives_below = (
        F.sum(negatives).over(report_window(["scorer"]).orderBy("step")) - negatives / 2
    )
    num_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    return (
        with_baseline(outcome_counts, training_counts, baseline_feature)
        .withColumn("baseline", floor(col("baseline") * _SCORE_BINS))
        .unpivot([positives, negatives], ["model", "baseline"], "scorer", "step")
        .groupBy("scorer", "step")
        .agg(*totals)
        .withColumn("wins", positives * negatives_below)
        .groupBy("scorer")
        .agg(*totals, try_divide(F.sum("wins"), num_pairs).alias("auc"))
    )
