"""PageRank of zones in the graph of trips from pickup zone to drop-off zone.

Nodes are the zone ids seen in either role; an edge's weight is its number
of trips, self-loops included.  The rank solves
    rank(v) = (1 - d) / N + d * (sum_u rank(u) w(u, v) / W(u) + D / N)
where W(u) is u's outgoing weight and D the rank held by nodes without
outgoing trips, which is spread evenly.  Power iteration runs as DataFrame
joins and aggregations over the edge list (bounded by the zone domain
squared, however many trips there are), with the rank vector checkpointed to
the work folder after every block of iterations so lineage stays short (the
block is persisted first so checkpointing does not compute it twice).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.session import work_root
from farebox.sources.tables import trips_at


def _step(rank: DataFrame, transitions: DataFrame, zeros: DataFrame, n: int, damping: float, broadcast_rank: bool) -> DataFrame:
    """One power-iteration step: two small shuffles, rank referenced once.

    Every node also receives a zero contribution so it appears in the sum;
    rank sent to the null destination (from nodes without outgoing trips) is
    totalled by a window over the node-sized result and shared evenly.
    """
    source = F.broadcast(rank) if broadcast_rank else rank
    sent = transitions.join(source, transitions["src"] == source["id"]).select("dst", (F.col("rank") * F.col("p")).alias("c"))
    received = sent.unionByName(zeros).groupBy("dst").agg(F.sum("c").alias("c"))
    dangling = F.coalesce(F.sum(F.when(F.col("dst").isNull(), F.col("c"))).over(Window.partitionBy()), F.lit(0.0))
    with_mass = received.select("dst", "c", dangling.alias("dangling")).where(F.col("dst").isNotNull())
    new_rank = F.lit((1.0 - damping) / n) + F.lit(damping) * (F.col("c") + F.col("dangling") / n)
    return with_mass.select(F.col("dst").alias("id"), new_rank.alias("rank"))


# Largest node count for which the rank vector is broadcast to the edge partitions.
BROADCAST_NODE_LIMIT = 1_000_000


def zone_flow_pagerank(trips: DataFrame, damping: float = 0.85, tolerance: float = 1e-10, max_iterations: int = 300, block: int = 10) -> DataFrame:
    """Stationary rank of every zone id; iterates until the L1 change falls below tolerance."""
    spark = trips.sparkSession
    work_root(spark)
    edges = trips.groupBy(F.col("PULocationID").alias("src"), F.col("DOLocationID").alias("dst")).agg(F.count(F.lit(1)).alias("weight"))
    edges = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).checkpoint()
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("out_weight"))
    nodes = edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id"))).distinct().checkpoint()
    n = nodes.count()
    linked = edges.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("out_weight")).alias("p"))
    # Nodes without outgoing trips send all their rank to the null destination, spread evenly later.
    sinks = nodes.join(out_weight, nodes["id"] == out_weight["src"], "left_anti").select(
        F.col("id").alias("src"), F.lit(None).cast("int").alias("dst"), F.lit(1.0).alias("p")
    )
    transitions = linked.unionByName(sinks).checkpoint()
    zeros = nodes.select(F.col("id").alias("dst"), F.lit(0.0).alias("c"))
    broadcast_rank = n <= BROADCAST_NODE_LIMIT
    rank = nodes.select("id", F.lit(1.0 / n).alias("rank")).checkpoint()
    done = 0
    while done < max_iterations:
        previous = rank
        for _ in range(block):
            rank = _step(rank, transitions, zeros, n, damping, broadcast_rank)
        staged = rank.persist()
        rank = staged.checkpoint()
        staged.unpersist()
        done += block
        change = rank.join(previous.withColumnRenamed("rank", "_old"), "id").agg(F.sum(F.abs(F.col("rank") - F.col("_old")))).first()[0]
        if change is not None and change < tolerance:
            break
    else:
        raise RuntimeError(f"ranks still change by {change} after {done} steps; allow more or a larger tolerance")
    total = F.sum("rank").over(Window.partitionBy())
    return rank.select(F.col("id").cast("int").alias("zone_id"), (F.col("rank") / total).alias("rank"))


def zone_flow_pagerank_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_flow_pagerank(trips_at(spark, data_dir))
