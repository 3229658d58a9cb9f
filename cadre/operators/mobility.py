"""Rank agencies by PageRank over the graph of staff transfers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, when

from cadre.sources.scratch import stage, work_folder

_CONVERGENCE_CHECK_INTERVAL = 8


def compute_agency_pagerank(
    transfers: DataFrame, damping: float = 0.85, tolerance: float = 1e-5
) -> DataFrame:
    """Compute each agency's weighted PageRank and its inbound and outbound transfer counts.

    An agency distributes its score in proportion to its outgoing moves, or uniformly if it is a
    dangling node. The scores are proportional to any masses for which ``mass - damping * received``
    (the teleport term) is the same for all agencies. Each iteration joins with the edges and sums
    per agency. Iteration stops once the relative spread of that term is within ``tolerance``, which
    then bounds the relative error of every score.
    """
    if not 0 <= damping < 1:
        raise ValueError("The damping must be at least 0 and below 1.")
    endpoints_expr = "stack(2, to_agency, moves, 0L, from_agency, 0L, moves) as (agency, moves_in, moves_out)"
    with work_folder(transfers.sparkSession) as work_dir:
        edges = stage(transfers.select("from_agency", "to_agency", "moves"), work_dir)
        agencies = (
            edges.selectExpr(endpoints_expr)
            .groupBy("agency")
            .agg(
                F.sum("moves_in").alias("moves_in"),
                F.sum("moves_out").alias("moves_out"),
            )
        )
        weighted_edges = edges.join(
            agencies, col("agency") == col("from_agency")
        ).select(
            col("from_agency").alias("source"),
            col("to_agency").alias("agency"),
            (damping * col("moves") / col("moves_out")).alias("share"),
        )
        # Self-loops with a null weight carry each agency's previous mass through an iteration.
        self_loops = agencies.select("agency", "agency", lit(None))
        masses = _iterate_until_converged(
            stage(weighted_edges.union(self_loops), work_dir), tolerance, work_dir
        )
        score = (col("mass") / masses.agg(F.sum("mass")).scalar()).alias("score")
        scored = masses.join(agencies, "agency").select(
            "agency", score, "moves_in", "moves_out"
        )
        return stage(scored)


def _iterate_until_converged(
    weighted_edges: DataFrame, tolerance: float, work_dir: str
) -> DataFrame:
    """Compute each agency's unnormalized PageRank ``mass`` from edges weighted by ``share``.

    After each convergence check, the teleport term is reset to the mean implied by the masses. Only
    their ratios then need to converge, which takes far fewer iterations than converging the total.
    """
    is_self_loop = col("share").isNull()
    implied_teleport = col("previous") - col("received")
    masses = weighted_edges.filter(is_self_loop).withColumn("mass", lit(1.0))
    teleport = 1.0
    while True:
        for _ in range(_CONVERGENCE_CHECK_INTERVAL):
            # A shuffle hash join lets all iterations reuse one partitioning of the edges.
            source_masses = masses.selectExpr("agency as source", "mass").hint(
                "shuffle_hash"
            )
            masses = (
                weighted_edges.join(source_masses, "source")
                .groupBy("agency")
                .agg(
                    coalesce(F.sum(col("share") * col("mass")), lit(0.0)).alias(
                        "received"
                    ),
                    F.sum(when(is_self_loop, col("mass"))).alias("previous"),
                )
                .withColumn("mass", teleport + col("received"))
            )
        masses = stage(masses, work_dir)
        min_teleport, teleport, max_teleport = masses.agg(
            F.min(implied_teleport), avg(implied_teleport), F.max(implied_teleport)
        ).first()
        if teleport is None or max_teleport - min_teleport <= tolerance * min_teleport:
            return masses
