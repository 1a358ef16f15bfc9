"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.corpus import stored


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b): the smallest id it is connected to.

    Links are rewired, first to each id's smallest neighbour and then among the
    smaller neighbours, until every component is a star around its smallest
    id. That takes a number of steps logarithmic in the size of the largest
    component. Each step is written to the checkpoint folder.
    """
    now = (links.filter("a != b")
           .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    now = stored(now, "links")
    state = _state(now)
    while state[0]:
        both = now.unionAll(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        now = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = now.groupBy("a").agg(F.min("b").alias("m"))
        now = stored(now.join(least, "a").select(
            F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b")).distinct(), "links")
        before, state = state, _state(now)
        if before == state:
            break
    return now.select(F.col("a").alias("id"), F.col("b").alias("component")).unionAll(
        now.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())


def _state(links: DataFrame) -> tuple:
    """A fingerprint of the whole table of links."""
    row = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)
