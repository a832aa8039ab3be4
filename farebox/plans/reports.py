"""The four report jobs' results: long trips, zone fares, borough revenue, daily top tips.

* long_trips: trips with more than two passengers and over five miles, with
  their duration in minutes, longest first.
* avg_fare_by_zone: mean fare per pickup zone name and borough, highest first.
* revenue_by_borough: revenue and trip count per drop-off borough, highest
  first, with revenue rounded to money after summing.
* max_tip_per_day: the largest tip of each pickup day.
* max_tip_trips: every trip that earned its day's largest tip, ties included.

No report cleans its input: nulls, repeated records, negative amounts and
clock-error dates reach the results as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.columns import duration_minutes, to_money, trip_date
from farebox.operators.lookup import Measure, zone_rollup
from farebox.operators.ranking import descending_with_tiebreak, rows_at_group_max, sort_keys
from farebox.plans.sql import DURATION_MINUTES, ZONES_KEYED
from farebox.schema import DROPOFF_TS, PICKUP_TS
from farebox.sources.tables import trips_at, zones_at

# Tie-breakers for sorts whose definition leaves the order of equal keys open.
TRIP_TIEBREAK = [PICKUP_TS, DROPOFF_TS, "PULocationID", "DOLocationID", "total_amount"]


def long_trips_unsorted(trips: DataFrame, passengers_over: int = 2, distance_over: float = 5) -> DataFrame:
    """Trips with passenger_count > passengers_over and trip_distance > distance_over, with duration.

    Both bounds are strict and a null in either column drops the row.  Every
    input column is kept, plus duration_minutes; zero, negative and null
    durations stay.
    """
    selected = trips.where((F.col("passenger_count") > passengers_over) & (F.col("trip_distance") > distance_over))
    return selected.withColumn("duration_minutes", duration_minutes())


def order_long_trips(rows: DataFrame) -> DataFrame:
    """Long trips by duration descending, nulls last."""
    return rows.orderBy(*descending_with_tiebreak("duration_minutes", TRIP_TIEBREAK))


def long_trips(trips: DataFrame, passengers_over: int = 2, distance_over: float = 5) -> DataFrame:
    """The long-trip report: long_trips_unsorted, longest first."""
    return order_long_trips(long_trips_unsorted(trips, passengers_over, distance_over))


def long_trips_preview(trips: DataFrame, rows: int = 20) -> DataFrame:
    """The first rows of long_trips, computed as a bounded top-k, not a full sort."""
    return long_trips(trips).limit(rows)


def avg_fare_by_zone(trips: DataFrame, zones: DataFrame, trip_key: str = "PULocationID") -> DataFrame:
    """Mean fare per (Zone, Borough) of the zone matched on trip_key, highest first.

    Ids sharing both names merge into one row; a null Borough is its own
    group.  The mean skips null fares and is null if all are null.
    """
    means = zone_rollup(
        trips,
        zones,
        trip_key,
        {"Zone": "Zone", "Borough": "Borough"},
        {"average_fare": Measure("mean", "fare_amount")},
    )
    return means.orderBy(F.col("average_fare").desc_nulls_last(), "Zone", "Borough")


def avg_fare_preview(trips: DataFrame, zones: DataFrame, rows: int = 50) -> DataFrame:
    """The first rows of the zone fare report in its order."""
    return avg_fare_by_zone(trips, zones).limit(rows)


def revenue_by_borough_unrounded(trips: DataFrame, zones: DataFrame, trip_key: str = "DOLocationID") -> DataFrame:
    """Revenue (double sum of total_amount) and trip count per borough, highest first."""
    sums = zone_rollup(
        trips,
        zones,
        trip_key,
        {"Borough": "Borough"},
        {"total_revenue": Measure("sum", "total_amount"), "trip_count": Measure("count")},
    )
    return sums.orderBy(F.col("total_revenue").desc_nulls_last(), "Borough")


def revenue_by_borough(trips: DataFrame, zones: DataFrame, trip_key: str = "DOLocationID") -> DataFrame:
    """Borough revenue as money: summed as doubles, sorted, then rounded half-up to decimal(15,2)."""
    ranked = revenue_by_borough_unrounded(trips, zones, trip_key)
    return ranked.select("Borough", to_money("total_revenue").alias("total_revenue"), "trip_count")


def revenue_by_borough_preview(trips: DataFrame, zones: DataFrame, rows: int = 20) -> DataFrame:
    """The rows the borough revenue job shows: unrounded revenue, first rows in order."""
    return revenue_by_borough_unrounded(trips, zones).limit(rows)


def max_tip_per_day(trips: DataFrame) -> DataFrame:
    """Largest tip per pickup day; a null day is a group; null if a day has no tip value."""
    return trips.groupBy(trip_date().alias("trip_date")).agg(F.max("tip_amount").alias("max_tip"))


def max_tip_trips(trips: DataFrame, maxima: DataFrame | None = None) -> DataFrame:
    """Every trip whose tip equals its pickup day's largest tip, all ties kept, by day.

    Rows with a null day or tip are dropped.  Output is every input column
    plus trip_date.  ``maxima`` is a ``max_tip_per_day`` already at hand.
    """
    dated = trips.withColumn("trip_date", trip_date())
    known = None if maxima is None else maxima.withColumnRenamed("max_tip", "tip_amount")
    winners = rows_at_group_max(dated, ["trip_date"], "tip_amount", maxima=known)
    return winners.orderBy(*sort_keys(F.col("trip_date").asc(), TRIP_TIEBREAK))


def long_trips_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return long_trips(trips_at(spark, data_dir))


def long_trips_preview_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return long_trips_preview(trips_at(spark, data_dir))


def avg_fare_by_zone_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return avg_fare_by_zone(trips_at(spark, data_dir), zones_at(spark, data_dir))


def avg_fare_preview_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return avg_fare_preview(trips_at(spark, data_dir), zones_at(spark, data_dir))


def revenue_by_borough_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_by_borough(trips_at(spark, data_dir), zones_at(spark, data_dir))


def revenue_by_borough_preview_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_by_borough_preview(trips_at(spark, data_dir), zones_at(spark, data_dir))


def max_tip_per_day_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return max_tip_per_day(trips_at(spark, data_dir))


def max_tip_trips_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return max_tip_trips(trips_at(spark, data_dir))


# What each report returns, as DuckDB SQL over the tables.
LONG_TRIPS_SQL = f"""
SELECT *, {DURATION_MINUTES} AS duration_minutes
FROM trip_records
WHERE passenger_count > 2 AND trip_distance > 5
ORDER BY duration_minutes DESC NULLS LAST
"""

LONG_TRIPS_PREVIEW_SQL = LONG_TRIPS_SQL + "LIMIT 20\n"

AVG_FARE_BY_ZONE_SQL = f"""
WITH {ZONES_KEYED}
SELECT z.Zone, z.Borough, AVG(t.fare_amount) AS average_fare
FROM trip_records t JOIN zones z ON t.PULocationID = z.zone_id
GROUP BY z.Zone, z.Borough
ORDER BY average_fare DESC NULLS LAST
"""

AVG_FARE_PREVIEW_SQL = AVG_FARE_BY_ZONE_SQL + "LIMIT 50\n"

REVENUE_BY_BOROUGH_SQL = f"""
WITH {ZONES_KEYED}
SELECT Borough, CAST(revenue AS DECIMAL(15,2)) AS total_revenue, trip_count
FROM (
  SELECT z.Borough, SUM(t.total_amount) AS revenue, COUNT(*) AS trip_count
  FROM trip_records t JOIN zones z ON t.DOLocationID = z.zone_id
  GROUP BY z.Borough
)
ORDER BY revenue DESC NULLS LAST
"""

REVENUE_BY_BOROUGH_PREVIEW_SQL = f"""
WITH {ZONES_KEYED}
SELECT z.Borough, SUM(t.total_amount) AS total_revenue, COUNT(*) AS trip_count
FROM trip_records t JOIN zones z ON t.DOLocationID = z.zone_id
GROUP BY z.Borough
ORDER BY total_revenue DESC NULLS LAST
LIMIT 20
"""

MAX_TIP_PER_DAY_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS trip_date, MAX(tip_amount) AS max_tip
FROM trip_records
GROUP BY 1
"""

MAX_TIP_TRIPS_SQL = """
WITH dated AS (SELECT *, CAST(tpep_pickup_datetime AS DATE) AS trip_date FROM trip_records),
     best AS (SELECT trip_date, MAX(tip_amount) AS max_tip FROM dated GROUP BY trip_date)
SELECT d.*
FROM dated d JOIN best b ON d.trip_date = b.trip_date AND d.tip_amount = b.max_tip
ORDER BY d.trip_date
"""
