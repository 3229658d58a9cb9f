"""Fuzzy matching to detect likely misspellings of agency names."""

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    desc,
    explode,
    flatten,
    left,
    length,
    lit,
    md5,
    pandas_udf,
    regexp_replace,
    sequence,
    substr,
    transform,
    trim,
    unhex,
    upper,
)

from cadre.operators.cells import count_by
from cadre.operators.ranking import with_distributed_rank
from cadre.sources.scratch import leaves_only_result, stage


@leaves_only_result
def agency_spelling_variants(roster: DataFrame) -> DataFrame:
    """Find spellings that match a more frequent one, with the most frequent as ``suggested``.

    Spellings match if their edit distance is at most one after normalising case, accents and
    whitespace. Ties are broken by name, and suggestions are not transitive.

    Blocking keys avoid pairwise comparison. At every position, a normalised name is split into a
    prefix and a suffix, both with and without deleting one character. Two names share a key if and
    only if they match, so a name's suggestion is the best rank across all of its keys. The number
    of names per key is bounded by the alphabet size, however the names are distributed.
    """
    ranked = with_distributed_rank(count_by(roster, ["agency"]), [desc("n"), "agency"])
    spellings = stage(ranked.withColumn("folded", _normalize_name(col("agency"))))
    name_ranks = spellings.groupBy("folded").agg(F.min("place").alias("form"))
    best_ranks = (
        name_ranks.select(
            "form", explode(_hash_deletion_variants(col("folded"))).alias("cut")
        )
        .withColumn("best", F.min("form").over(Window.partitionBy("cut")))
        .groupBy("form")
        .agg(F.min("best").alias("best"))
    )
    suggestions = spellings.selectExpr(
        "place as best",
        "agency as suggested",
        "n as suggested_n",
        "folded as suggested_form",
    )
    distance = (col("folded") != col("suggested_form")).cast("int")
    return (
        spellings.join(name_ranks.join(best_ranks, "form"), "folded")
        .where("best < place")
        .join(suggestions, "best")
        .select("agency", "n", "suggested", "suggested_n", distance.alias("distance"))
    )


def _normalize_name(name: Column) -> Column:
    @pandas_udf("string")
    def decompose(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFD")

    unaccented = regexp_replace(decompose(upper(name)), r"\p{M}", "")
    return trim(regexp_replace(unaccented, r"(?U)\s+", " "))


def _hash_deletion_variants(name: Column) -> Column:
    """Return a name's blocking keys as 128-bit hashes, so shuffle size is linear in its length."""

    def hash_variant(pos: Column, num_deleted: int) -> Column:
        suffix = substr(name, pos + num_deleted + 1)
        return unhex(md5(concat_ws(":", pos.cast("string"), left(name, pos), suffix)))

    positions = sequence(lit(0), length(name))
    return flatten(
        transform(
            positions, lambda pos: array(hash_variant(pos, 0), hash_variant(pos, 1))
        )
    )
