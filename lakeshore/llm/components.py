"""Connected components of a graph of links that may be too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.tables import WorkTables


def components(links: DataFrame, work: WorkTables, name: str) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every end of a link.

    ``links`` has two columns of ids. Each round points every id at the smallest id among
    its neighbours: first the larger neighbours, then the smaller ones. Long chains halve,
    so the rounds grow with the logarithm of the longest. Ids with very many neighbours
    are safe: only minima are taken over them, which Spark combines before the shuffle.
    The links of each round are kept in the shared folder."""
    left, right = links.columns
    edges = links.select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low")).where("high <> low").distinct()
    edges = work.keep(edges, f"{name}-0")
    state = None
    for turn in range(1, 100):
        both = edges.unionAll(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        # Written out, the minima are a join side of their own, and a hot id's links can be split.
        lowest = work.keep(both.groupBy("high").agg(F.min("low").alias("m")).select("high", F.least("high", "m").alias("m")), f"{name}-{turn}-lowest")
        larger = work.keep(
            both.where("low > high").join(lowest, "high").select(F.col("low").alias("high"), F.col("m").alias("low")).distinct(),
            f"{name}-{turn}-larger",
        )
        lowest = work.keep(larger.groupBy("high").agg(F.min("low").alias("m")), f"{name}-{turn}-least")
        smaller = larger.join(lowest, "high").select(F.explode(F.array(F.struct("high", F.col("m").alias("low")), F.struct(F.col("low").alias("high"), F.col("m").alias("low")))).alias("e"))
        edges = work.keep(smaller.select("e.high", "e.low").where("high <> low").distinct(), f"{name}-{turn}")
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            break
    ids = edges.select(F.col("high").alias("id"), F.col("low").alias("component"))
    return ids.unionAll(edges.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct())
