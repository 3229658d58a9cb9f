"""Cluster agencies into peer groups by workforce composition."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from cadre import labels
from cadre.career import IT_ANALYSTS, Career
from cadre.operators.cells import total
from cadre.session import run_concurrently
from cadre.sources.scratch import stage


def build_agency_profiles(
    roster: DataFrame, min_size: int = 10, career: Career = IT_ANALYSTS
) -> DataFrame:
    """Compute class and role-holder shares for each agency with at least ``min_size`` people."""
    conditions = {
        f"share_{name.lower()}": col("grade_class") == name for name in career.classes
    }
    conditions["share_role"] = col("has_role") == labels.YES
    headcount = total(roster)
    shares = [
        (total(roster, where=condition) / headcount).alias(name)
        for name, condition in conditions.items()
    ]
    return (
        roster.dropna(subset="agency")
        .groupBy("agency")
        .agg(headcount.alias("n"), *shares)
        .filter(col("n") >= min_size)
    )


def cluster_agencies(
    profiles: DataFrame, num_clusters: int = 5, num_runs: int = 3
) -> DataFrame:
    """Assign each profile a ``cluster_id`` using k-means on its unscaled shares.

    K-means can converge to a poor local optimum, so the lowest-cost of several seeded runs is used.
    """
    feature_columns = [name for name in profiles.columns if name.startswith("share_")]
    features_df = VectorAssembler(
        inputCols=feature_columns, outputCol="features"
    ).transform(stage(profiles))
    # The estimator fails with fewer than two distinct points.
    if features_df.select(*feature_columns).distinct().limit(2).count() < 2:
        return features_df.drop("features").withColumn("cluster_id", lit(0))
    estimators = (
        KMeans(k=num_clusters, seed=seed, maxIter=100, predictionCol="cluster_id")
        for seed in range(num_runs)
    )
    models = run_concurrently(
        features_df.sparkSession,
        *(partial(estimator.fit, features_df) for estimator in estimators),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")
