"""Data quality: repeated records, rule violations, quarantine, and a clean zone key.

The trip feed is dirty by nature: records sent twice, clock errors, drop-offs
before pickups, refunds booked as negative amounts, unknown zones.  These
plans measure and separate such rows; the reports themselves never drop them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.columns import trip_date
from farebox.operators.lookup import bounded_broadcast, clean_zone_lookup
from farebox.plans.sql import TRIP_COLUMN_LIST, ZONES_KEYED
from farebox.schema import DROPOFF_TS, PICKUP_TS, TRIP_COLUMNS
from farebox.session import new_work_dir
from farebox.sources.storage import write_parquet
from farebox.sources.tables import trips_at, zones_at

# The first and last day of the month the trip file covers.
MONTH_START = "2024-06-01"
MONTH_END = "2024-06-30"

# Rule names, in report order.
QUALITY_RULES = [
    "pickup_outside_month",
    "dropoff_before_pickup",
    "nonpositive_distance",
    "negative_total",
    "missing_passenger_count",
    "unknown_pickup_zone",
    "unknown_dropoff_zone",
    "repeated_row",
]

# Rules that send a row to quarantine, in the order reasons are listed.
QUARANTINE_RULES = [
    "pickup_outside_month",
    "dropoff_before_pickup",
    "negative_total",
    "unknown_pickup_zone",
    "unknown_dropoff_zone",
]


def dedupe_trip_records(trips: DataFrame) -> DataFrame:
    """Each distinct trip row once; rows equal in every column (nulls equal) collapse.

    A hash aggregation over all columns with partial aggregation, so copies
    that arrive together collapse before the shuffle, even when one row is
    repeated very many times.
    """
    return trips.distinct()


def _with_zone_flags(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add _pu_known and _do_known: whether a lookup row matches the pickup / drop-off id."""
    known = bounded_broadcast(clean_zone_lookup(zones).select(F.col("LocationID").alias("_id")).distinct())
    pu = known.select(F.col("_id").alias("_pu_id"), F.lit(True).alias("_pu_known"))
    do = known.select(F.col("_id").alias("_do_id"), F.lit(True).alias("_do_known"))
    flagged = trips.join(pu, trips["PULocationID"] == pu["_pu_id"], "left").drop("_pu_id")
    return flagged.join(do, flagged["DOLocationID"] == do["_do_id"], "left").drop("_do_id")


def rule_conditions(month_start: str = MONTH_START, month_end: str = MONTH_END) -> dict[str, Column]:
    """Row-level rule predicates over a frame that carries the zone flags.

    A null compared with anything breaks no rule, except the missing passenger
    count rule, which tests for null.
    """
    day = trip_date()
    return {
        "pickup_outside_month": ~day.between(F.lit(month_start).cast("date"), F.lit(month_end).cast("date")),
        "dropoff_before_pickup": F.col(DROPOFF_TS) < F.col(PICKUP_TS),
        "nonpositive_distance": F.col("trip_distance") <= 0,
        "negative_total": F.col("total_amount") < 0,
        "missing_passenger_count": F.col("passenger_count").isNull(),
        "unknown_pickup_zone": F.col("PULocationID").isNotNull() & F.col("_pu_known").isNull(),
        "unknown_dropoff_zone": F.col("DOLocationID").isNotNull() & F.col("_do_known").isNull(),
    }


def row_copies(trips: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each distinct row (over ``columns``, nulls equal) once, with ``_copies``: how often it occurs.

    Copies collapse in the map-side partial aggregation, so even a row
    repeated very many times costs one entry per task before the shuffle.
    """
    columns = columns or [c for c in TRIP_COLUMNS if c in trips.columns]
    return trips.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))


def trip_quality_report(trips: DataFrame, zones: DataFrame, month: tuple[str, str] = (MONTH_START, MONTH_END)) -> DataFrame:
    """One row per rule with the number of trip rows breaking it; all eight rules always present.

    Rows are first collapsed to distinct rows with their copy counts; every
    rule is then counted as a sum of copies over the distinct rows that break
    it, and repeated_row is the copies beyond the first, all in one pass.
    """
    conds = rule_conditions(*month)
    flagged = _with_zone_flags(row_copies(trips), zones)
    copies = F.col("_copies")
    totals = flagged.agg(
        *[F.coalesce(F.sum(F.when(F.coalesce(cond, F.lit(False)), copies).otherwise(0)), F.lit(0)).alias(name) for name, cond in conds.items()],
        F.coalesce(F.sum(copies) - F.count(F.lit(1)), F.lit(0)).alias("repeated_row"),
    )
    stacked = totals.unpivot([], QUALITY_RULES, "rule", "violations")
    return stacked.select("rule", F.col("violations").cast("bigint").alias("violations"))


def with_reasons(trips: DataFrame, zones: DataFrame, month: tuple[str, str] = (MONTH_START, MONTH_END)) -> DataFrame:
    """Every trip with ``reasons``: the quarantine rules it breaks, in rule order."""
    conds = rule_conditions(*month)
    flagged = _with_zone_flags(trips, zones)
    reasons = F.array_compact(F.array(*[F.when(conds[name], F.lit(name)) for name in QUARANTINE_RULES]))
    return flagged.select(*trips.columns, reasons.alias("reasons"))


def quarantine_bad_trips(
    trips: DataFrame,
    zones: DataFrame,
    out_root: str,
    inputs: list[str] | tuple[str, ...] = (),
    month: tuple[str, str] = (MONTH_START, MONTH_END),
) -> tuple[DataFrame, DataFrame]:
    """Split trips into clean and quarantined tables in one pass and write both.

    The trips are tagged once and written as a single table partitioned by
    ``quarantined``; the clean table is the ``false`` partition without the
    reasons column, the quarantine table the ``true`` partition with them.
    Together they hold exactly the input rows.  Returns (clean, quarantined)
    as read back from storage.
    """
    tagged = with_reasons(trips, zones, month).withColumn("quarantined", F.size("reasons") > 0)
    root = write_parquet(tagged, out_root, inputs, partition_by=["quarantined"])
    written = trips.sparkSession.read.schema(tagged.schema).parquet(root)
    clean = written.where(~F.col("quarantined")).select(*trips.columns)
    quarantined = written.where("quarantined").select(*trips.columns, "reasons")
    return clean, quarantined


def dedupe_trip_records_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe_trip_records(trips_at(spark, data_dir))


def trip_quality_report_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_quality_report(trips_at(spark, data_dir), zones_at(spark, data_dir))


def quarantine_bad_trips_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean and quarantined tables to a fresh work folder; return the quarantined rows."""
    _, quarantined = quarantine_bad_trips(
        trips_at(spark, data_dir), zones_at(spark, data_dir), new_work_dir(spark, "quarantine"), [data_dir]
    )
    return quarantined


def clean_zone_lookup_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_zone_lookup(zones_at(spark, data_dir))


DEDUPE_TRIP_RECORDS_SQL = "SELECT DISTINCT * FROM trip_records"

_RULE_FLAGS = f"""
WITH {ZONES_KEYED},
known AS (SELECT DISTINCT zone_id FROM zones WHERE zone_id IS NOT NULL),
flags AS (
  SELECT t.*,
    NOT (CAST(t.tpep_pickup_datetime AS DATE) BETWEEN DATE '{MONTH_START}' AND DATE '{MONTH_END}') AS pickup_outside_month,
    t.tpep_dropoff_datetime < t.tpep_pickup_datetime AS dropoff_before_pickup,
    t.trip_distance <= 0 AS nonpositive_distance,
    t.total_amount < 0 AS negative_total,
    t.passenger_count IS NULL AS missing_passenger_count,
    t.PULocationID IS NOT NULL AND t.PULocationID NOT IN (SELECT zone_id FROM known) AS unknown_pickup_zone,
    t.DOLocationID IS NOT NULL AND t.DOLocationID NOT IN (SELECT zone_id FROM known) AS unknown_dropoff_zone
  FROM trip_records t
)"""

TRIP_QUALITY_REPORT_SQL = f"""
{_RULE_FLAGS}
SELECT rule, violations FROM (
  SELECT 1 AS i, 'pickup_outside_month' AS rule, COUNT(*) FILTER (WHERE pickup_outside_month) AS violations FROM flags
  UNION ALL SELECT 2, 'dropoff_before_pickup', COUNT(*) FILTER (WHERE dropoff_before_pickup) FROM flags
  UNION ALL SELECT 3, 'nonpositive_distance', COUNT(*) FILTER (WHERE nonpositive_distance) FROM flags
  UNION ALL SELECT 4, 'negative_total', COUNT(*) FILTER (WHERE negative_total) FROM flags
  UNION ALL SELECT 5, 'missing_passenger_count', COUNT(*) FILTER (WHERE missing_passenger_count) FROM flags
  UNION ALL SELECT 6, 'unknown_pickup_zone', COUNT(*) FILTER (WHERE unknown_pickup_zone) FROM flags
  UNION ALL SELECT 7, 'unknown_dropoff_zone', COUNT(*) FILTER (WHERE unknown_dropoff_zone) FROM flags
  UNION ALL SELECT 8, 'repeated_row', (SELECT COUNT(*) FROM trip_records) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM trip_records))
) ORDER BY i
"""

QUARANTINE_BAD_TRIPS_SQL = f"""
{_RULE_FLAGS}
SELECT {TRIP_COLUMN_LIST}, reasons FROM (
  SELECT *, list_filter([
      CASE WHEN pickup_outside_month THEN 'pickup_outside_month' END,
      CASE WHEN dropoff_before_pickup THEN 'dropoff_before_pickup' END,
      CASE WHEN negative_total THEN 'negative_total' END,
      CASE WHEN unknown_pickup_zone THEN 'unknown_pickup_zone' END,
      CASE WHEN unknown_dropoff_zone THEN 'unknown_dropoff_zone' END], lambda x: x IS NOT NULL) AS reasons
  FROM flags
) WHERE len(reasons) > 0
"""

CLEAN_ZONE_LOOKUP_SQL = """
SELECT TRY_CAST(TRUNC(TRY_CAST(LocationID AS DOUBLE)) AS INTEGER) AS LocationID, Borough, Zone, service_zone
FROM taxi_zones
WHERE TRY_CAST(TRUNC(TRY_CAST(LocationID AS DOUBLE)) AS INTEGER) IS NOT NULL
"""
