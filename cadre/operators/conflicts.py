"""Detection of roster values that depend on a dump's row order.

A roster row is built from a person's first base row and first role row, but any of their base or
role rows could have come first. A shared ID may have millions of rows, so the two sets are never
cross joined. That is unnecessary: every field except the agency depends on only one of the two
rows, and the agency comes from the role row, falling back to the base row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    least,
    lit,
    min_by,
    nullif,
    nvl2,
    struct,
    when,
)

from cadre.career import IT_ANALYSTS, Career
from cadre.operators import skew
from cadre.operators.links import PERSON_MONTH_KEYS, get_candidate_links
from cadre.sources.scratch import stage

_PERSON_MONTH_KEYS = ("person_key", "snapshot")


def find_order_dependent_values(
    registry: DataFrame, career: Career = IT_ANALYSTS
) -> DataFrame:
    """Find each ``field_name``, per person and month, whose value depends on row order.

    ``choices`` counts the possible values, including null, and ``published_value`` is the one on
    the roster. An initial scan only counts each person's links, so values are shuffled just for
    people with several. All aggregations use partial aggregation before the shuffle.
    """
    base_ord = col("as_base")
    role_ord = col("as_role")
    fallback_ord = col("defers")
    first_role_ord = least(F.min(role_ord), F.min(fallback_ord))
    can_use_base = first_role_ord.isNull() | F.min(fallback_ord).isNotNull()
    base_only_count = when(
        can_use_base, count_if(base_ord.isNotNull() & role_ord.isNull())
    )
    published = when(F.min(role_ord) == first_role_ord, min_by("value", role_ord))
    return (
        _find_ambiguous_links(registry, career)
        .select(*_PERSON_MONTH_KEYS, inline(_build_candidate_values()))
        .filter(coalesce(base_ord, role_ord, fallback_ord).isNotNull())
        .groupBy(*_PERSON_MONTH_KEYS, "field_name", "value")
        .agg(
            *(
                F.min(ord_col).alias(ord_col)
                for ord_col in ("as_base", "as_role", "defers")
            )
        )
        .groupBy(*_PERSON_MONTH_KEYS, "field_name")
        .agg(
            published.otherwise(min_by("value", base_ord)).alias("published_value"),
            (count(role_ord) + base_only_count.otherwise(0)).alias("choices"),
        )
        .filter("choices > 1")
        .select(*PERSON_MONTH_KEYS, "field_name", "published_value", "choices")
    )


def _find_ambiguous_links(registry: DataFrame, career: Career) -> DataFrame:
    """Return all links of roster members in months where they have multiple base or role rows.

    The keys are staged so that Spark can split a skewed ID in the join, which it cannot do when
    joining to an aggregate. A Bloom filter drops most other people at the scan, before cleaning.
    """
    keys = stage(
        get_candidate_links(registry, career)
        .groupBy(*_PERSON_MONTH_KEYS)
        .agg(count("base_row_ord").alias("posts"), count("role_row_ord").alias("roles"))
        .filter("posts > 1 or (posts = 1 and roles > 1)")
        .select(col("person_key").alias("person_id"), col("snapshot").alias("month"))
    )
    links = get_candidate_links(
        registry.filter(skew.build_bloom_filter(keys, "person_id")), career
    )
    join_condition = expr("person_key = person_id and snapshot <=> month")
    # Force a sort-merge join: Spark estimates from the keys' compressed size, and would broadcast
    # tables that are far larger in memory.
    return links.join(keys.hint("merge"), join_condition, "left_semi")


def _build_candidate_values() -> Column:
    """Build an array with a row's candidate ``value`` for each field and its ordinal in the file.

    The ordinal is stored in ``as_base`` or ``as_role``, depending on the value's source, or in
    ``defers`` for a role row that falls back to the base row.
    """
    base_ord = col("base_row_ord")
    role_ord = col("role_row_ord")
    null_ord = lit(None).cast("long")

    def build_candidate(
        name: str, value: Column, as_base: Column, as_role: Column, defers: Column
    ) -> Column:
        ordinals = (
            as_base.alias("as_base"),
            as_role.alias("as_role"),
            defers.alias("defers"),
        )
        return struct(lit(name).alias("field_name"), value.alias("value"), *ordinals)

    agency = nullif(nvl2(base_ord, "home_agency", "role_agency"), lit(""))
    has_role_agency = isnotnull("role_agency")
    base_fields = ("person_name", "grade", "service_entry")
    role_fields = ("role_label", "role_entry")
    return array(
        build_candidate(
            "agency",
            agency,
            base_ord,
            when(has_role_agency, role_ord),
            when(~has_role_agency, role_ord),
        ),
        *(
            build_candidate(name, col(name), base_ord, null_ord, null_ord)
            for name in base_fields
        ),
        *(
            build_candidate(name, col(name), null_ord, role_ord, null_ord)
            for name in role_fields
        ),
    )
