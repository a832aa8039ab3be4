"""Joining trips to the zone lookup.

The lookup plays two roles, pickup and drop-off, so the trip-side key is a
parameter.  Its text ids are read as numbers truncated to integers; ids that
are not numbers match nothing, and an id listed twice repeats the trip, as an
inner equi-join does.

Two strategies:

* ``zone_rollup`` aggregates trips by zone id *before* the join, then joins
  the small per-id table to the lookup and merges the partial aggregates per
  zone name or borough.  The fact side is reduced map-side to at most one row
  per id and task, so a hot zone (an airport can hold a large share of all
  trips) never concentrates raw rows in one task, and nothing large is
  broadcast.
* ``attach_zone`` enriches each trip row.  The lookup side is broadcast only
  after its row count has been checked against a bound; beyond the bound the
  join falls back to a shuffle join, where adaptive execution splits skewed
  partitions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.columns import zone_key

# Largest side, in rows, that is shipped whole to every executor: about 40 MB
# for zone rows with long names, far above any real lookup (265 zones).
BROADCAST_ROW_LIMIT = 200_000


def clean_zone_lookup(zones: DataFrame) -> DataFrame:
    """The lookup with LocationID as an int key; rows whose id is not a number are dropped.

    Two text ids that give the same integer both stay.  Other columns are
    carried unchanged.
    """
    others = [c for c in zones.columns if c != "LocationID"]
    return zones.select(zone_key("LocationID").alias("LocationID"), *others).where(F.col("LocationID").isNotNull())


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, no_larger_than: DataFrame | None = None) -> DataFrame:
    """Mark df for broadcast only if it holds at most max_rows rows.

    The check runs a limit-count, which reads at most max_rows + 1 rows; when
    it fails the DataFrame is returned unhinted and Spark plans a shuffle join.
    Where df is costly to compute, name a cheap table that has at least as many
    rows; that one is counted instead.
    """
    counted = df if no_larger_than is None else no_larger_than
    within = counted.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if within else df


def attach_zone(
    trips: DataFrame,
    zones: DataFrame,
    trip_key: str,
    columns: dict[str, str],
    how: str = "inner",
    max_broadcast_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join each trip to the zone(s) whose numeric id equals trips[trip_key].

    ``columns`` maps lookup columns to output names, e.g. {"Borough":
    "pickup_borough"}.  ``how`` is "inner" (unmatched trips dropped) or
    "left" (unmatched trips kept with null zone columns).
    """
    side = clean_zone_lookup(zones).select(
        F.col("LocationID").alias("_zone_id"), *[F.col(src).alias(dst) for src, dst in columns.items()]
    )
    side = bounded_broadcast(side, max_broadcast_rows)
    joined = trips.join(side, trips[trip_key] == side["_zone_id"], how)
    return joined.drop("_zone_id")


@dataclass(frozen=True)
class Measure:
    """A mergeable aggregate: computed per zone id first, then merged per group.

    kind is one of ``sum``, ``count`` (rows), ``count_if`` (rows where column
    is true), ``mean`` (of non-null values), ``max``, ``min`` and ``ratio``
    (sum of column over sum of ``denominator``).
    """

    kind: str
    column: str | None = None
    denominator: str | None = None


def _partials(name: str, m: Measure) -> list[Column]:
    c = F.col(m.column) if m.column else None
    if m.kind == "sum":
        return [F.sum(c).alias(f"{name}__s")]
    if m.kind == "count":
        return [F.count(F.lit(1)).alias(f"{name}__n")]
    if m.kind == "count_if":
        return [F.count_if(c).alias(f"{name}__n")]
    if m.kind == "mean":
        return [F.sum(c).alias(f"{name}__s"), F.count(c).alias(f"{name}__n")]
    if m.kind == "max":
        return [F.max(c).alias(f"{name}__m")]
    if m.kind == "min":
        return [F.min(c).alias(f"{name}__m")]
    if m.kind == "ratio":
        return [F.sum(c).alias(f"{name}__s"), F.sum(F.col(m.denominator)).alias(f"{name}__d")]
    raise ValueError(f"unknown measure kind {m.kind}")


def _merge(name: str, m: Measure) -> Column:
    if m.kind == "sum":
        return F.sum(f"{name}__s").alias(name)
    if m.kind in ("count", "count_if"):
        return F.sum(f"{name}__n").cast("bigint").alias(name)
    if m.kind == "mean":
        n = F.sum(f"{name}__n")
        return F.when(n > 0, F.sum(f"{name}__s") / n).alias(name)
    if m.kind == "max":
        return F.max(f"{name}__m").alias(name)
    if m.kind == "min":
        return F.min(f"{name}__m").alias(name)
    if m.kind == "ratio":
        return F.try_divide(F.sum(f"{name}__s"), F.sum(f"{name}__d")).alias(name)
    raise ValueError(f"unknown measure kind {m.kind}")


def zone_rollup(
    trips: DataFrame,
    zones: DataFrame,
    trip_key: str,
    zone_columns: dict[str, str],
    measures: dict[str, Measure],
    trip_groups: list[str | Column] | None = None,
) -> DataFrame:
    """Aggregate trips per zone attribute (e.g. Borough) through the lookup.

    Equivalent to an inner join of trips to zones on ``trip_key`` followed by
    a group-by of ``zone_columns`` (lookup column -> output name) plus
    ``trip_groups`` (trip-side keys such as the pickup day), but the trips are
    first aggregated per (trip groups, zone id) so only one row per id and
    group crosses the join.  Null group values are groups of their own; trips
    whose id is null or unknown drop out in the join.
    """
    return multi_zone_rollup(trips, zones, [(trip_key, zone_columns)], measures, trip_groups)


def multi_zone_rollup(
    trips: DataFrame,
    zones: DataFrame,
    roles: list[tuple[str, dict[str, str]]],
    measures: dict[str, Measure],
    trip_groups: list[str | Column] | None = None,
) -> DataFrame:
    """zone_rollup for several zone roles at once, e.g. pickup and drop-off borough.

    Each role is (trip key, {lookup column: output name}); a trip must match
    the lookup in every role (inner joins).  Trips are pre-aggregated per
    combination of ids, which is bounded by the zone domain, not by the data.
    """
    trip_groups = trip_groups or []
    group_cols = [F.col(g) if isinstance(g, str) else g for g in trip_groups]
    id_cols = [F.col(key).alias(f"_zone_id{i}") for i, (key, _) in enumerate(roles)]
    partial_cols = [c for name, m in measures.items() for c in _partials(name, m)]
    per_id = trips.groupBy(*id_cols, *group_cols).agg(*partial_cols)
    group_names = per_id.columns[len(roles) : len(roles) + len(group_cols)]
    cleaned = clean_zone_lookup(zones)
    joined = per_id
    zone_names: list[str] = []
    for i, (_, zone_columns) in enumerate(roles):
        lookup = cleaned.select(
            F.col("LocationID").alias(f"_zone_id{i}"), *[F.col(src).alias(dst) for src, dst in zone_columns.items()]
        )
        joined = joined.join(lookup, f"_zone_id{i}", "inner")
        zone_names += list(zone_columns.values())
    keys = group_names + zone_names
    merged = joined.groupBy(*keys).agg(*[_merge(name, m) for name, m in measures.items()])
    return merged.select(*keys, *measures.keys())
