"""Select and clean the two employment links that describe a person.

A registry has several rows per person. The *base row* is the first one that contains the career
title and the *role row* is the first valid appointment; "first" always means the smallest
``row_ord``. A person's *links* are the cleaned values of these two rows, combined in one record.

Rows are selected with one ``min_by`` per field. This allows partial aggregation before the shuffle,
so a skewed id with millions of rows shuffles one row per task, and it lets Catalyst push column
pruning down to the scan. Spark uses sort-based aggregation for strings and compares a prefix of
the first grouping column where possible, so by default the person key precedes the snapshot.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    least,
    lit,
    min_by,
    stack,
    struct,
    upper,
    when,
)

from cadre import labels
from cadre.career import IT_ANALYSTS, Career
from cadre.functions import grades, roles
from cadre.functions.dates import date_or_default
from cadre.functions.expressions import reusable
from cadre.functions.text import (
    PLACEHOLDERS,
    contains_ignore_case,
    matches_whole,
    normalize,
    null_if_in,
    strip,
)
from cadre.operators import skew
from cadre.schemas import DUMP_FIELDS
from cadre.sources.scratch import stage

PERSON_MONTH_KEYS = ("snapshot", "person_key")
LINKS_SCHEMA = (
    "snapshot string, person_key string, base_row_ord bigint, person_name string, "
    "home_agency string, grade string, service_entry string, role_row_ord bigint, "
    "role_label string, role_agency string, role_entry string"
)

BASE_FIELDS = ("person_name", "home_agency", "grade", "service_entry")
ROLE_FIELDS = ("role_label", "role_agency", "role_entry")
_GRADE_PARTS = ("cls", "step")
_ROLE_PARTS = ("role_code", "role_level", "activity")
_RAW_BASE_FIELDS = ("person_name", "home_agency", *_GRADE_PARTS, "service_entry")
_RAW_ROLE_FIELDS = (*_ROLE_PARTS, "role_agency", "role_entry")

_ROLE_LINK_TYPE = "1"
# Blank and placeholder titles invalidate a role row. Valid rows have the title "Sem informação".
_INVALID_ROLE_TITLE_PATTERN = r"(?iU)\s*+(?:-1|0|NAN)?\s*"


@reusable
def is_base_row(career: Career = IT_ANALYSTS) -> Column:
    """Check whether the title contains the career title, ignoring case; null for a null title."""
    return contains_ignore_case("title", career.title)


@reusable
def is_role_link() -> Column:
    """Check whether the row records an appointment, valid or not."""
    return strip("link_type").eqNullSafe(_ROLE_LINK_TYPE)


@reusable
def is_role_row(career: Career = IT_ANALYSTS) -> Column:
    """Check for a non-base appointment row with a valid title and a role code or activity."""
    return _is_valid_appointment(career) & ~is_base_row(career)


@reusable
def may_be_link(career: Career = IT_ANALYSTS) -> Column:
    """Return a cheap prefilter that keeps all base and role rows. No other row affects a roster."""
    return col("link_type").contains(_ROLE_LINK_TYPE) | is_base_row(career)


def with_grade(df: DataFrame, career: Career = IT_ANALYSTS) -> DataFrame:
    """Replace the raw ``cls`` and ``step`` with a ``grade`` label and a ``suspect`` flag."""
    return _label_grades(
        df.withColumns({name: strip(name) for name in _GRADE_PARTS}), career
    )


def with_role_label(df: DataFrame, career: Career = IT_ANALYSTS) -> DataFrame:
    """Replace the raw role code, level and activity with ``role_label`` and its cleaned parts."""
    return _label_roles(
        df.withColumns({name: strip(name) for name in _ROLE_PARTS}), career
    )


def filter_base_rows(
    registry: DataFrame, career: Career = IT_ANALYSTS, key: str = "person_id"
) -> DataFrame:
    """Keep rows with the career title and a non-null key, which determine roster membership."""
    return registry.filter(col(key).isNotNull() & is_base_row(career))


def get_cohort_keys(registry: DataFrame, career: Career = IT_ANALYSTS) -> DataFrame:
    """Return the distinct person ids with the career title in each snapshot."""
    return filter_base_rows(registry, career).select("snapshot", "person_id").distinct()


def cohort_rows(registry: DataFrame, career: Career = IT_ANALYSTS) -> DataFrame:
    """Return all rows of people who hold the career title that month, with an ``is_base`` flag.

    The join keys are staged so that Spark has size statistics. A small key set is broadcast; with
    a large one, Spark can split skewed partitions, which it cannot do when joining an aggregate.

    With many keys the join shuffles full rows, so a second scan to reduce its input is worthwhile:
    base rows bypass the join, and a Bloom filter prefilters people who never hold the title.
    """
    cohort_keys = stage(get_cohort_keys(registry, career))
    join_keys = ["person_id", "snapshot"]
    columns = ("row_ord", "snapshot", *DUMP_FIELDS)
    is_base = coalesce(is_base_row(career), lit(False))
    if cohort_keys.count() <= skew.BROADCAST_ROWS:
        return registry.join(cohort_keys, join_keys, "left_semi").select(
            *columns, is_base.alias("is_base")
        )

    base_rows = filter_base_rows(registry, career).filter(isnotnull("snapshot"))
    candidates = registry.filter(
        skew.build_bloom_filter(cohort_keys, "person_id") & ~is_base
    )
    # Force a sort-merge join: Spark uses compressed size and would broadcast keys far larger in memory.
    non_base_rows = candidates.join(cohort_keys.hint("merge"), join_keys, "left_semi")
    return base_rows.select(*columns, lit(True).alias("is_base")).union(
        non_base_rows.select(*columns, lit(False))
    )


def get_earliest_posts(
    base_rows: DataFrame,
    career: Career = IT_ANALYSTS,
    within: Sequence[str] = ("snapshot",),
) -> DataFrame:
    """Deduplicate ``base_rows`` to the first row per person and ``within`` group, and clean it."""
    first_rows = (
        base_rows.withColumnsRenamed(
            {"row_ord": "base_row_ord", "agency": "home_agency"}
        )
        .groupBy("person_id", *within)
        .agg(*_build_first_row_aggregates("base_row_ord", _RAW_BASE_FIELDS))
    )
    cleaned = _clean_base(first_rows, career)
    return cleaned.select(*within, "person_id", "base_row_ord", *BASE_FIELDS, "suspect")


def get_first_base_rows(registry: DataFrame, career: Career = IT_ANALYSTS) -> DataFrame:
    """Return the cleaned base row per cohort member and month, with a ``suspect`` grade flag."""
    return get_earliest_posts(filter_base_rows(registry, career), career)


def get_first_role_rows(
    registry: DataFrame,
    career: Career = IT_ANALYSTS,
    keys: Sequence[str] = ("person_id", "snapshot"),
) -> DataFrame:
    """Return the cleaned role row per person and month, including people outside the cohort.

    ``keys`` lists the person and snapshot columns in the sort order of a downstream join.
    """
    first_rows = (
        registry.filter(col("person_id").isNotNull() & is_role_row(career))
        .withColumnsRenamed({"row_ord": "role_row_ord", "agency": "role_agency"})
        .groupBy(*keys)
        .agg(*_build_first_row_aggregates("role_row_ord", _RAW_ROLE_FIELDS))
    )
    return _clean_role(first_rows, career).select(
        "snapshot", "person_id", "role_row_ord", *ROLE_FIELDS
    )


def get_first_links(
    registry: DataFrame,
    career: Career = IT_ANALYSTS,
    key: str = "person_id",
    within: Sequence[str] = ("snapshot",),
) -> DataFrame:
    """Combine each person's base row and role row into one record, in one scan and one shuffle.

    ``key`` is the column that identifies a person and becomes ``person_key``; rows are only grouped
    ``within`` the same dump. A person may lack either row, or both: the corresponding
    ``base_row_ord`` or ``role_row_ord`` is then null, and that row's fields must be ignored.
    """
    candidates = (
        registry.filter(isnotnull(key))
        # A generator is not inlined into the filter, so each title is searched only once.
        .withColumn("is_base", stack(lit(1), is_base_row(career)))
        .filter(col("is_base") | col("link_type").contains(_ROLE_LINK_TYPE))
        .withColumns({"person_key": col(key), **_build_candidate_columns(career)})
    )
    first_rows = candidates.groupBy("person_key", *within).agg(
        *_build_first_row_aggregates("base_row_ord", _RAW_BASE_FIELDS),
        *_build_first_row_aggregates("role_row_ord", _RAW_ROLE_FIELDS),
    )
    return _clean_role(_clean_base(first_rows, career), career).select(
        *within,
        "person_key",
        "base_row_ord",
        *BASE_FIELDS,
        "role_row_ord",
        *ROLE_FIELDS,
    )


def get_candidate_links(registry: DataFrame, career: Career = IT_ANALYSTS) -> DataFrame:
    """Return all candidate base and role rows, cleaned but not deduplicated.

    Each has either a ``base_row_ord`` or a ``role_row_ord``; ignore the other link's fields.
    """
    stripped = (
        registry.filter(isnotnull("person_id") & may_be_link(career))
        .withColumn("is_base", stack(lit(1), is_base_row(career)))
        .withColumns(
            {"person_key": col("person_id"), **_build_candidate_columns(career)}
        )
        .filter("base_row_ord is not null or role_row_ord is not null")
        .withColumns(
            {name: strip(name) for name in (*_RAW_BASE_FIELDS, *_RAW_ROLE_FIELDS)}
        )
    )
    return _clean_role(_clean_base(stripped, career), career).select(
        *PERSON_MONTH_KEYS, "base_row_ord", *BASE_FIELDS, "role_row_ord", *ROLE_FIELDS
    )


def merge_links(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return links for the ``incoming`` keys, preferring ``existing`` rows that come first.

    The merge is idempotent and order-independent, so late-arriving rows and replays are safe.
    The semi-join avoids shuffling ``existing`` when ``incoming`` is small.
    """
    join_keys = ["person_key", "snapshot"]
    affected = existing.join(incoming, join_keys, "left_semi").select(
        *join_keys, struct("*").alias("known")
    )
    merged_columns = {}
    for order, fields in (("base_row_ord", BASE_FIELDS), ("role_row_ord", ROLE_FIELDS)):
        existing_is_first = col(f"known.{order}") == least(order, f"known.{order}")
        for name in (order, *fields):
            merged_columns[name] = when(
                existing_is_first, col(f"known.{name}")
            ).otherwise(col(name))
    return (
        incoming.join(affected, join_keys, "left")
        .withColumns(merged_columns)
        .select(*incoming.columns)
    )


@reusable
def _is_valid_appointment(career: Career) -> Column:
    return (
        is_role_link()
        & ~matches_whole("title", _INVALID_ROLE_TITLE_PATTERN)
        & (
            roles.is_role_text(normalize("role_code"), career)
            | roles.is_role_text(normalize("activity"), career)
        )
    )


@reusable
def _build_candidate_columns(career: Career) -> dict[str, Column]:
    """Build the ordering column (null if ineligible) and the agency column for each link type."""
    is_base = col("is_base")
    return {
        "base_row_ord": when(is_base, col("row_ord")),
        "role_row_ord": when(~is_base & _is_valid_appointment(career), col("row_ord")),
        "home_agency": col("agency"),
        "role_agency": col("agency"),
    }


@reusable
def _build_first_row_aggregates(
    order: str, fields: tuple[str, ...]
) -> tuple[Column, ...]:
    """Build aggregates for the stripped fields of the row with the smallest ``order``.

    ``order`` must be unique. Stripping here rather than in the next projection keeps that stage's
    generated method below the JVM's size limit for JIT compilation.
    """
    values = (strip(min_by(name, order)).alias(name) for name in fields)
    return F.min(order).alias(order), *values


def _clean_base(stripped: DataFrame, career: Career) -> DataFrame:
    return _label_grades(stripped, career).withColumns(
        {
            "person_name": null_if_in("person_name", ("",)),
            "home_agency": coalesce(upper("home_agency"), lit(labels.AGENCY_NOT_GIVEN)),
            "service_entry": date_or_default("service_entry"),
        }
    )


def _clean_role(stripped: DataFrame, career: Career) -> DataFrame:
    labelled = _label_roles(
        stripped.withColumn("role_agency", upper("role_agency")), career
    )
    return labelled.withColumns(
        {
            "role_agency": null_if_in("role_agency", PLACEHOLDERS),
            "role_entry": date_or_default("role_entry"),
        }
    )


def _label_grades(stripped: DataFrame, career: Career) -> DataFrame:
    return (
        stripped.withColumns({"cls": upper("cls"), "step": grades.roman_step("step")})
        .withColumn("suspect", grades.is_suspect_step("cls", "step", career))
        .withColumn("grade", grades.grade_label("cls", "step", "suspect"))
        .drop(*_GRADE_PARTS)
    )


def _label_roles(stripped: DataFrame, career: Career) -> DataFrame:
    label_parts = {
        "code_text": roles.role_code("role_code", career),
        "level_text": roles.role_level("role_level"),
        "activity_text": roles.role_activity("activity", career),
    }
    return (
        stripped.withColumns({name: upper(name) for name in ("role_code", "activity")})
        .withColumns(label_parts)
        .withColumn("role_label", roles.role_label(*label_parts))
        .drop(*_ROLE_PARTS)
    )
