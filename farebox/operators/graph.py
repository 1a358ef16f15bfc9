"""Zone importance in the trip-flow graph by a damped random walk (PageRank).

The graph has one node per location id and one weighted edge per
(pickup, drop-off) pair, so its size is bounded by the zone count squared,
never by the trip count; trips are first reduced to edge weights by a grouped
count. Each power-iteration step is a join of the rank vector with the
normalized edges and a grouped sum, all in Spark. The rank vector's lineage
is cut with ``checkpoint()`` (the session's shared checkpoint folder) so the
plan stays small however many steps run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flow_edges(fact: DataFrame) -> DataFrame:
    """(src, dst, weight) from trips; an unknown end is NULL."""
    return (fact.groupBy(F.col("pickup_location_id").alias("src"), F.col("dropoff_location_id").alias("dst"))
            .agg(F.count(F.lit(1)).cast("double").alias("weight")))


def zone_flow_rank(fact: DataFrame, damping: float = 0.85, tolerance: float = 1e-9,
                   max_iterations: int = 1000, check_every: int = 10) -> DataFrame:
    """Stationary distribution of the damped walk: with probability ``damping``
    follow an out-edge proportionally to its weight (a node without out-edges
    jumps uniformly), otherwise jump uniformly. Ranks sum to 1.

    Nodes are all ids seen as pickup or drop-off location, also those whose
    other end is never known. Iteration stops once no rank moves by more than
    ``tolerance`` times the mean rank in a step; the remaining error is then at
    most about ``damping / (1 - damping)`` times that. A walk that has not
    settled after ``max_iterations`` steps raises an error.
    """
    ends = flow_edges(fact).checkpoint()
    nodes = (ends.select(F.col("src").alias("location_id")).union(ends.select(F.col("dst").alias("location_id")))
             .where("location_id IS NOT NULL").distinct()).checkpoint()
    n = nodes.count()
    if not n:
        return nodes.withColumn("rank", F.lit(0.0))
    edges = ends.where("src IS NOT NULL AND dst IS NOT NULL")
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("out_weight"))
    transitions = (edges.join(out_weight, "src")
                   .select("src", "dst", (F.col("weight") / F.col("out_weight")).alias("p"))).checkpoint()
    sinks = (nodes.join(out_weight.select(F.col("src").alias("location_id")), "location_id", "left_anti")
             .withColumn("sink", F.lit(True))).checkpoint()
    rank = nodes.withColumn("rank", F.lit(1.0 / n)).checkpoint()
    teleport = (1.0 - damping) / n
    for step in range(1, max_iterations + 1):
        inflow = (transitions.join(rank.withColumnRenamed("location_id", "src"), "src")
                  .groupBy(F.col("dst").alias("location_id"))
                  .agg(F.sum(F.col("rank") * F.col("p")).alias("inflow")))
        # Mass sitting on nodes without out-edges, spread evenly: a one-row
        # aggregate, so broadcasting it is bounded.
        dangling = (rank.join(sinks, "location_id")
                    .agg(F.coalesce(F.sum("rank"), F.lit(0.0)).alias("dangling"))
                    .withColumn("_all", F.lit(0)))
        new_rank = (nodes.join(inflow, "location_id", "left").withColumn("_all", F.lit(0))
                    .join(F.broadcast(dangling), "_all")
                    .select("location_id",
                            (F.lit(teleport) + F.lit(damping)
                             * (F.coalesce("inflow", F.lit(0.0)) + F.col("dangling") / F.lit(n)))
                            .alias("rank"))).checkpoint()
        converged = False
        if step % check_every == 0:
            change = (new_rank.alias("a").join(rank.alias("b"), "location_id")
                      .select(F.max(F.abs(F.col("a.rank") - F.col("b.rank")))).first()[0])
            converged = change is not None and change < tolerance / n
        rank = new_rank
        if converged:
            break
    else:
        raise RuntimeError(f"ranks still move after {max_iterations} steps")
    total = rank.select(F.sum("rank")).first()[0]
    return rank.select("location_id", (F.col("rank") / F.lit(total)).alias("rank"))
