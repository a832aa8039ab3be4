"""Arg-max with ties and top-k cuts, without windows over whole groups.

A window partitioned by a group key puts every row of a group in one task; a
hot key (one day, one zone) would then be processed by a single core.  These
operators instead aggregate first (partial aggregation map-side) and join the
small result back, or compute a cut value as a scalar subquery.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.operators.lookup import BROADCAST_ROW_LIMIT, bounded_broadcast
from farebox.sources.storage import staged


def group_maxima(df: DataFrame, group_cols: list[str], value_col: str) -> DataFrame:
    """One row per group: its keys and its largest value.

    Written to the work folder, since their number decides how they are joined
    and they would otherwise be computed from all rows again for each use.
    """
    return staged(df.groupBy(*group_cols).agg(F.max(value_col).alias(value_col)), "maxima")


def rows_at_group_max(
    df: DataFrame, group_cols: list[str], value_col: str, max_broadcast_rows: int = BROADCAST_ROW_LIMIT, maxima: DataFrame | None = None
) -> DataFrame:
    """Every row whose value equals the largest value of its group, ties included.

    Plain equality drops rows with a null group key or a null value, and
    groups whose values are all null return nothing.

    The per-group maxima are one row per group, from a partial aggregation of
    two columns, computed once (``group_maxima``) unless they are given.  Within
    the broadcast bound the rows are filtered map-side against the broadcast
    maxima, otherwise both sides are shuffled on the group key plus the
    value, which spreads even a hot group over many tasks (adaptive execution
    also splits a skewed partition).  Either way the wide rows are never
    shuffled just to learn that the maxima were small, and nothing is left
    cached in the session.
    """
    if maxima is None:
        maxima = group_maxima(df, group_cols, value_col)
    keys = [F.col(g).alias(f"_key{i}") for i, g in enumerate(group_cols)]
    side = bounded_broadcast(maxima.select(*keys, F.col(value_col).alias("_group_max")), max_broadcast_rows)
    conds = [F.col(g) == F.col(f"_key{i}") for i, g in enumerate(group_cols)] + [F.col(value_col) == F.col("_group_max")]
    return df.join(side, reduce(lambda a, b: a & b, conds), "left_semi")


def kth_largest(df: DataFrame, value_col: str, k: int) -> Column:
    """The k-th largest non-null value, counting repeats (the smallest if fewer), as a scalar.

    Evaluated as a scalar subquery: each task keeps only its top k values, so
    the work is a bounded top-k, not a global sort.
    """
    top = df.where(F.col(value_col).isNotNull()).select(value_col).orderBy(F.desc(value_col)).limit(k)
    return top.agg(F.min(value_col)).scalar()


def top_k_with_ties(df: DataFrame, value_col: str, k: int) -> DataFrame:
    """Rows whose value is at least the k-th largest; ties at the cut are all kept."""
    return df.where(F.col(value_col) >= kth_largest(df, value_col, k))


# Seed of the last sort key that spreads identical rows over range partitions.
SPREAD_SEED = 17


def sort_keys(primary: Column, tiebreak: list[str]) -> list[Column]:
    """Sort order for a global sort whose order among equal keys is free.

    After the primary key come tie-breaker columns, then a seeded random
    number: the range partitioner of a global sort needs distinct keys to
    split on, and a group of identical copies (which no column separates)
    would otherwise land whole in one task.  The random number is drawn per
    input partition with a fixed seed, so a retried task draws the same.
    """
    return [primary] + [F.col(c).asc_nulls_last() for c in tiebreak] + [F.rand(SPREAD_SEED)]


def descending_with_tiebreak(primary: str, tiebreak: list[str]) -> list[Column]:
    """Sort order: primary descending, nulls last, then tie-breakers (see ``sort_keys``)."""
    return sort_keys(F.col(primary).desc_nulls_last(), tiebreak)
