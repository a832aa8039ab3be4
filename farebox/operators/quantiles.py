"""Exact quantiles of groups, from counts of distinct values.

Rows are first counted per group and value, which each task does on its own
before anything is shuffled.  What then meets in one task is a group's
distinct values, such as fares in cents or whole minutes, not its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranked_values(df: DataFrame, keys: list[Column], value: Column, **sums: Column) -> DataFrame:
    """One row per group and distinct value, with the rows up to and including it.

    Columns: the keys, ``value``, ``rows``, ``rows_upto``, ``rows_total`` and
    ``sums`` (aggregates such as a count of some of the rows).  Null keys are
    a group; null values are carried, but count for no quantile.
    """
    totals = {name: total.alias(name) for name, total in sums.items()}
    counted = df.groupBy(*keys, value.alias("value")).agg(F.count(F.lit(1)).alias("rows"), *totals.values())
    names = counted.columns[: len(keys)]
    known = F.when(F.col("value").isNotNull(), F.col("rows")).otherwise(0)
    group = Window.partitionBy(*names)
    upto = group.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counted.withColumns({"rows_upto": F.sum(known).over(upto), "rows_total": F.sum(known).over(group)})


def exact_quantile(percent: int) -> Column:
    """Over ``ranked_values``: the smallest value that at least ``percent`` percent of a group's rows do not exceed."""
    return F.min(F.when(F.col("rows_upto") * 100 >= F.col("rows_total") * percent, F.col("value")))
