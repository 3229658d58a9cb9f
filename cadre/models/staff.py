"""Models that predict role holders and leaver risk.

Each training job writes two artifacts to its output directory: the fitted pipeline in ``model``,
and its holdout ROC AUC in ``quality``, alongside that of a baseline using only the grade class.
"""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, sqrt, substring, when

from cadre import labels
from cadre.career import IT_ANALYSTS, Career
from cadre.functions.dates import parse_date, snapshot_end, tenure_years
from cadre.functions.grades import grade_class
from cadre.models import probability
from cadre.operators.links import PERSON_MONTH_KEYS, get_first_links
from cadre.operators.movement import with_adjacent_months
from cadre.operators.roster import build_roster_from_links
from cadre.operators.timeline import Timeline
from cadre.session import run_concurrently
from cadre.sources.scratch import leaves_only_result, stage
from cadre.sources.tables import empty_table, write_table

SCORED_MONTHS = 4

# Features from role rows are excluded to avoid target leakage.
_ROLE_FEATURES = ("grade_class", "grade", "home_agency", "service_band")
_LEAVER_FEATURES = ("grade_class", "agency", "service_band", "has_role")
# IDs ending in these digits (about 30%) form the holdout set.
_HOLDOUT_SUFFIXES = ("0", "1", "2")
_RISK_SCHEMA = "snapshot string, person_key string, left_next boolean, risk double"


@leaves_only_result
def train_role_holder_model(
    registry: DataFrame, output: str, career: Career = IT_ANALYSTS
) -> DataFrame:
    """Train a role holder model on grade, tenure and home agency, and score the latest roster."""
    latest = registry.filter(Timeline.of_cohort(registry, career).is_last())
    roster = build_roster_from_links(
        get_first_links(latest, career), [*PERSON_MONTH_KEYS, "home_agency"]
    )
    held_out = col("held_out")
    examples = stage(
        _with_features(roster).select(
            "person_key",
            "has_role",
            *_ROLE_FEATURES,
            substring("person_key", -1, 1).isin(*_HOLDOUT_SUFFIXES).alias("held_out"),
            (col("has_role") == labels.YES).alias("outcome"),
        )
    )
    scored = _train_and_score(
        examples, _ROLE_FEATURES, learn_from=~held_out, test_on=held_out, output=output
    )
    return scored.select("person_key", "has_role", held_out, "probability")


def score_role_holders(base_rows: DataFrame, output: str) -> DataFrame:
    """Add a saved model's ``probability`` to the output of ``get_first_base_rows``."""
    scored = probability.with_probability(
        _with_features(base_rows), _load_model(output)
    )
    return scored.select(*base_rows.columns, "probability")


@leaves_only_result
def train_leaver_risk_model(
    roster: DataFrame, timeline: Timeline, output: str
) -> DataFrame:
    """Train on earlier months to predict next-month exits, and score the last four months.

    ``left_next`` is null in the latest month. The result is empty if there are no training months.
    """
    training_months = len(timeline) - SCORED_MONTHS
    if training_months < 1:
        return empty_table(roster.sparkSession, _RISK_SCHEMA)
    is_recent = col("position") > training_months
    examples = stage(
        _with_features(with_adjacent_months(roster, timeline)).select(
            *PERSON_MONTH_KEYS,
            "position",
            *_LEAVER_FEATURES,
            when(~timeline.is_last(), ~col("stays")).alias("outcome"),
        )
    )
    scored = _train_and_score(
        examples,
        _LEAVER_FEATURES,
        learn_from=~is_recent,
        test_on=is_recent,
        output=output,
    )
    renamed = scored.withColumnsRenamed({"outcome": "left_next", "probability": "risk"})
    return renamed.filter(is_recent).select(*PERSON_MONTH_KEYS, "left_next", "risk")


def score_leaver_risk(roster: DataFrame, output: str) -> DataFrame:
    """Add a saved model's ``risk`` to the rows of monthly rosters."""
    scored = probability.with_probability(_with_features(roster), _load_model(output))
    return scored.select(*roster.columns, col("probability").alias("risk"))


def _train_and_score(
    examples: DataFrame,
    features: Sequence[str],
    learn_from: Column,
    test_on: Column,
    output: str,
) -> DataFrame:
    """Fit and save a model, write its metrics, and return all examples with a probability."""
    counts = probability.aggregate_training_examples(
        examples.filter(learn_from), features
    )
    model = probability.fit(counts, features)
    scored = probability.with_probability(examples, model)
    metrics = probability.evaluate_auc(scored.filter(test_on), counts, "grade_class")
    run_concurrently(
        examples.sparkSession,
        lambda: model.write().overwrite().save(f"{output}/model"),
        lambda: write_table(metrics, output, "quality"),
    )
    return scored


def _load_model(output: str) -> PipelineModel:
    return PipelineModel.load(f"{output}/model")


def _with_features(df: DataFrame) -> DataFrame:
    """Add the grade class and bucket years of service: under 1, 1 to 4, 4 to 9 and so on."""
    years = tenure_years(parse_date("service_entry"), snapshot_end("snapshot"))
    band = when(years >= 0, floor(sqrt(years)).cast("string")).otherwise("unknown")
    return df.withColumns({"grade_class": grade_class("grade"), "service_band": band})
