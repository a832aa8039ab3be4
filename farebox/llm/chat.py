"""Rendering logged chats once each, without the snapshots that a longer log contains.

Logs are often written after every turn, so one chat appears as many
conversations of growing length.  A hash that grows with each turn names every
prefix of every conversation; a conversation whose own hash is a proper prefix
of another is dropped, and of equal conversations the smallest id stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.sources.tables import table_path


def _hashed_turns(turns: DataFrame) -> DataFrame:
    """Distinct turns with their place and two hashes of everything up to them.

    Each turn adds a hash of its place, role and text, so the hash of a prefix
    is a running sum.
    """
    turns = turns.where("conv_id is not null").select("conv_id", "turn", "role", "text").distinct()
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = turns.withColumn("place", F.row_number().over(order))
    content = [F.col("place"), F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")), F.col("text").isNull()]
    for name, seed in (("h1", 1), ("h2", 2)):
        # Kept under 2^31 a turn, so that no sum of them overflows.
        placed = placed.withColumn(name, F.sum(F.shiftrightunsigned(F.xxhash64(F.lit(seed), *content), 33)).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return placed


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The turns, in ``place`` order, of conversations that no other one continues.

    A turn logged twice counts once; turns that share a number are ordered by
    role and text; a null text is an empty turn.  Rows without a conv_id belong
    to no conversation.
    """
    prefixes = _hashed_turns(turns)
    ends = prefixes.groupBy("conv_id").agg(F.max(F.struct("place", "h1", "h2")).alias("end")).select("conv_id", "end.*")
    firsts = ends.groupBy("place", "h1", "h2").agg(F.min("conv_id").alias("conv_id"))
    longer = prefixes.join(ends.select("conv_id", F.col("place").alias("last")), "conv_id").where("place < last").select("place", "h1", "h2").distinct()
    kept = firsts.join(longer, ["place", "h1", "h2"], "left_anti").select("conv_id")
    return prefixes.join(kept, "conv_id", "left_semi")


def rendered(turns: DataFrame, turn_start: str = "<|", turn_open: str = "|>\n", turn_end: str = "\n") -> DataFrame:
    """conv_id, n_turns and text: each maximal conversation written out with its roles."""
    line = F.concat(F.lit(turn_start), F.coalesce("role", F.lit("")), F.lit(turn_open), F.coalesce("text", F.lit("")), F.lit(turn_end))
    said = F.sort_array(F.collect_list(F.struct("place", line.alias("line"))))
    return maximal_conversations(turns).groupBy("conv_id").agg(F.count(F.lit(1)).alias("n_turns"), F.array_join(said["line"], "").alias("text"))


def rendered_conversations_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every maximal conversation as one text."""
    return rendered(spark.read.parquet(table_path(data_dir, "conversations")))
