"""Compute the cost of appointed roles."""

import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, regexp_extract

from cadre import labels
from cadre.career import IT_ANALYSTS, Career
from cadre.functions.numbers import parse_decimal, parse_money, sum_where
from cadre.functions.roles import pay_code


def parse_pay_table(pay_rates: DataFrame, career: Career = IT_ANALYSTS) -> DataFrame:
    """Extract each pay code's category and level, and parse its amounts as exact decimals."""
    code_pattern = rf"\A{re.escape(career.role_family)} ([0-9]) ([0-9]{{2}})\z"
    return pay_rates.select(
        "pay_code",
        regexp_extract("pay_code", code_pattern, 1).try_cast("int").alias("category"),
        regexp_extract("pay_code", code_pattern, 2)
        .try_cast("int")
        .alias("level_order"),
        parse_money("amount_text").alias("amount"),
        parse_decimal("units_text").alias("units"),
    )


def role_cost_by_agency(
    roster: DataFrame, pay_table: DataFrame, career: Career = IT_ANALYSTS
) -> DataFrame:
    """Compute each agency's monthly role cost and count role holders with and without a pay rate.

    Role holders are pre-aggregated by agency and pay code to keep the join input small.
    """
    holder_count = col("count")
    has_rate = col("amount").isNotNull()
    rate_columns = {"monthly_cost": col("amount"), "units": col("units")}
    return (
        roster.filter((col("has_role") == labels.YES) & col("agency").isNotNull())
        .groupBy("agency", pay_code("role_label", career).alias("pay_code"))
        .count()
        .join(pay_table.filter(has_rate), "pay_code", "left")
        .groupBy("agency")
        .agg(
            sum_where(has_rate, holder_count).alias("priced"),
            sum_where(~has_rate, holder_count).alias("unpriced"),
            *(
                sum_where(has_rate, rate * holder_count)
                .cast("decimal(28,2)")
                .alias(name)
                for name, rate in rate_columns.items()
            ),
        )
    )
