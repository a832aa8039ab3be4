"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.staging import staged

# Parts into which the links of one id are dealt when they learn the smallest id among them.
PARTS = 64


def components(links: DataFrame) -> DataFrame:
    """The smallest reachable id of every id that has a link.

    ``links`` has columns ``a`` and ``b``.  Every round hangs the larger
    neighbours of an id, then the smaller ones, under the smallest of them,
    which at least halves long chains; the graph is stable after a number of
    rounds that grows with the logarithm of its size.  Each round is written
    to shared storage and only its row count and checksum reach the driver.

    An id may have a large share of all links.  These learn its smallest
    neighbour in parts, so no task gets them all.
    """

    def stars(edges: DataFrame, larger: bool) -> DataFrame:
        if larger:
            edges = edges.select("a", "b").union(edges.select("b", "a"))
        dealt = edges.withColumn("part", F.expr(f"pmod(xxhash64(b), {PARTS})"))
        parts = dealt.groupBy("a", "part").agg(F.min("b").alias("low"))
        lowest = parts.groupBy("a").agg(F.least(F.min("low"), F.col("a")).alias("low"))
        hung = dealt.join(parts.select("a", "part").join(lowest, "a"), ["a", "part"])
        moved = hung.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b")) if larger else (
            hung.where(F.col("b") != F.col("low")).select(F.col("b").alias("a"), F.col("low").alias("b")).union(lowest.select("a", "low"))
        )
        return moved.where("a != b").distinct()

    edges = staged(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    before = None
    while True:
        after = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = after
        edges = staged(stars(stars(edges, True), False), "links")
