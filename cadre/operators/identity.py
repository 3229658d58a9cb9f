"""Entity resolution for people with multiple registry IDs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from cadre.functions.dates import parse_date
from cadre.functions.text import normalize, strip
from cadre.operators.skew import with_group_aggregate
from cadre.sources.scratch import leaves_only_result, stage


@leaves_only_result
def resolve_person_identities(registry: DataFrame) -> DataFrame:
    """Map every ID to the smallest ID in its connected component, with the component's size.

    Two IDs are linked if they appear, in any months, with the same name and the same valid entry
    date. Links are transitive, so a person is tracked across both a reissued ID and a name change.
    Each ID gets an edge only to the smallest ID with its name and date, not to all the others.
    """
    observations = stage(
        registry.dropna(subset="person_id")
        .select("person_id", "person_name", "service_entry")
        .distinct()
        .select(
            "person_id",
            normalize("person_name").alias("name"),
            parse_date(strip("service_entry")).alias("entry_date"),
        )
    )
    matchable = observations.filter("name != '' and entry_date is not null")
    edges = with_group_aggregate(
        matchable,
        ["name", "entry_date"],
        "parent",
        F.min,
        "person_id",
        spread_by="person_id",
    ).selectExpr("person_id as child", "parent")
    components = connected_components(edges)
    members = with_group_aggregate(
        components, ["parent"], "children", F.sum, lit(1), spread_by="child"
    )
    roots = components.groupBy("parent").agg(count("*").alias("children"))
    linked_ids = members.unionByName(roots.withColumn("child", col("parent")))
    return (
        observations.select("person_id")
        .distinct()
        .join(linked_ids.withColumnRenamed("child", "person_id"), "person_id", "left")
        .select(
            "person_id",
            coalesce("parent", "person_id").alias("identity_id"),
            (coalesce("children", lit(0)) + 1).alias("id_count"),
        )
    )


def connected_components(edges: DataFrame, folder: str | None = None) -> DataFrame:
    """Map every node of an undirected graph to the smallest node in its component.

    Input and output edges have ``child`` and ``parent`` columns; a root is never returned as a
    child. Uses the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). It never adds edges, and even a long chain converges in a logarithmic number of
    iterations. Each iteration is staged, in ``folder`` if given: a checkpoint would retain the
    planner's size estimate, which every self-join squares, until planning outlasts execution.
    """
    edges = stage(
        edges.filter("child != parent")
        .selectExpr(
            "greatest(child, parent) as child", "least(child, parent) as parent"
        )
        .distinct(),
        folder,
    )
    while not _is_star_forest(edges):
        edges = stage(_small_star(stage(_large_star(edges, folder), folder)), folder)
    return edges


def _large_star(edges: DataFrame, folder: str | None) -> DataFrame:
    """Reattach each node's children to its smallest parent, if it has one."""
    grandparents = edges.groupBy(col("child").alias("parent")).agg(
        F.min("parent").alias("above")
    )
    # Spark can split a skewed parent key in a join with a staged table, but not with an aggregate.
    return edges.join(stage(grandparents, folder), "parent", "left").selectExpr(
        "child", "coalesce(above, parent) as parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's smallest parent, and attach its other parents to that one."""
    return (
        with_group_aggregate(
            edges, ["child"], "smallest", F.min, "parent", spread_by="parent"
        )
        .selectExpr(
            "if(parent = smallest, child, parent) as child", "smallest as parent"
        )
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child has one parent and no children of its own."""
    endpoints = edges.selectExpr(
        "stack(2, child, true, parent, false) as (node, is_child)"
    )
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("edges"), F.max("is_child").alias("is_child")
    )
    return degrees.filter("is_child and edges > 1").isEmpty()
