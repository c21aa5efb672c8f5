"""Connected components of a large graph by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.texts import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node it is connected to: ``node``, ``component``.

    ``links`` has two integer columns ``a`` and ``b``. Every round hangs the
    neighbours of each node on its smallest neighbour, first the larger ones,
    then the smaller ones, until only stars remain; that takes a number of
    rounds that grows with the logarithm of the size of the largest component.
    Minima are aggregated before they are shuffled. Each round is stored in the
    shared checkpoint folder. No links give an empty table.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")
    links, before = stored(links.distinct()), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select(F.col("b"), F.col("b")).distinct()
            )
        before = state
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("smallest"))
        larger = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("smallest").alias("b"))
        larger = larger.distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("smallest"))
        smaller = larger.join(smallest, "a").where("b > smallest").select(F.col("b").alias("a"), F.col("smallest").alias("b"))
        links = stored(smaller.union(smallest).distinct())
