"""The building blocks of the report jobs, each as a small query over the trip tables.

Each function exercises one operation the reports are made of — a scan, a
sink, a filter, a projection, a zone join, an aggregate, a sorted top-k or a
scalar function — so each can be checked on its own.  Sorted top-k results
order by every trip column after the sort key, which makes the chosen rows
unique up to identical copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.columns import duration_minutes, to_money, trip_date
from farebox.operators.lookup import attach_zone
from farebox.plans.sql import DURATION_MINUTES, TRIP_COLUMN_LIST, ZONES_KEYED
from farebox.schema import DROPOFF_TS, PICKUP_TS, TRIP_COLUMNS
from farebox.sources.storage import land_taxi_inputs, landed_file_inventory
from farebox.sources.tables import trips_at, zones_at
from farebox.session import new_work_dir

TRIP_KEY = [PICKUP_TS, DROPOFF_TS, "PULocationID", "DOLocationID"]


def filter_conjunction(trips: DataFrame) -> DataFrame:
    """Rows where passenger_count > 2 AND trip_distance > 5; a null in either drops the row."""
    return trips.where((F.col("passenger_count") > 2) & (F.col("trip_distance") > 5)).select(
        *TRIP_KEY, "passenger_count", "trip_distance"
    )


def project_alias(trips: DataFrame) -> DataFrame:
    """A projection with a renamed column and a constant."""
    return trips.select(*TRIP_KEY, F.col("total_amount").alias("amount"), F.lit(1).alias("one"))


def join_pickup_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips joined (inner) to the zone of their pickup id."""
    return attach_zone(trips.select(*TRIP_KEY), zones, "PULocationID", {"Zone": "Zone", "Borough": "Borough"})


def join_dropoff_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips joined (inner) to the zone of their drop-off id."""
    return attach_zone(trips.select(*TRIP_KEY), zones, "DOLocationID", {"Zone": "Zone", "Borough": "Borough"})


def agg_avg(trips: DataFrame) -> DataFrame:
    """Mean fare per (pickup id, passenger count): a composite key, nulls a group."""
    return trips.groupBy("PULocationID", "passenger_count").agg(F.avg("fare_amount").alias("average_fare"))


def agg_sum_count(trips: DataFrame) -> DataFrame:
    """Revenue and row count per drop-off id in one pass."""
    return trips.groupBy("DOLocationID").agg(
        F.sum("total_amount").alias("total_revenue"), F.count(F.lit(1)).alias("trip_count")
    )


def agg_max(trips: DataFrame) -> DataFrame:
    """Largest tip per passenger count; null passenger counts form a group."""
    return trips.groupBy("passenger_count").agg(F.max("tip_amount").alias("max_tip"))


def _all_columns_after(first):
    return [first] + [F.col(c).asc_nulls_last() for c in TRIP_COLUMNS]


def sort_desc_top_k(trips: DataFrame, k: int = 20) -> DataFrame:
    """The first k rows by passenger_count descending, nulls last."""
    return trips.orderBy(*_all_columns_after(F.col("passenger_count").desc_nulls_last())).limit(k).select(
        *TRIP_KEY, "passenger_count"
    )


def sort_asc_top_k(trips: DataFrame, k: int = 50) -> DataFrame:
    """The first k rows by passenger_count ascending, nulls first."""
    return trips.orderBy(*_all_columns_after(F.col("passenger_count").asc_nulls_first())).limit(k).select(
        *TRIP_KEY, "passenger_count"
    )


def with_duration_minutes(trips: DataFrame) -> DataFrame:
    """Whole minutes from pickup to drop-off, truncated toward zero, from SQL expression text."""
    return trips.select(*TRIP_KEY, F.expr(f"timestampdiff(MINUTE, {PICKUP_TS}, {DROPOFF_TS})").alias("duration_minutes"))


def with_trip_date(trips: DataFrame) -> DataFrame:
    """The calendar day of the pickup."""
    return trips.select(*TRIP_KEY, trip_date().alias("trip_date"))


def cast_decimal(trips: DataFrame) -> DataFrame:
    """Amounts as money: decimal(15,2), rounded half-up, null if too large."""
    return trips.select(*TRIP_KEY, to_money("total_amount").alias("total_amount"))


def filter_conjunction_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_conjunction(trips_at(spark, data_dir))


def project_alias_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return project_alias(trips_at(spark, data_dir))


def join_pickup_zone_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_pickup_zone(trips_at(spark, data_dir), zones_at(spark, data_dir))


def join_dropoff_zone_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_dropoff_zone(trips_at(spark, data_dir), zones_at(spark, data_dir))


def agg_avg_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg_avg(trips_at(spark, data_dir))


def agg_sum_count_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg_sum_count(trips_at(spark, data_dir))


def agg_max_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg_max(trips_at(spark, data_dir))


def sort_desc_top_k_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return sort_desc_top_k(trips_at(spark, data_dir))


def sort_asc_top_k_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return sort_asc_top_k(trips_at(spark, data_dir))


def duration_minutes_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_duration_minutes(trips_at(spark, data_dir))


def trip_date_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_trip_date(trips_at(spark, data_dir))


def cast_decimal_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return cast_decimal(trips_at(spark, data_dir))


def ingest_dataset_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the trips twice under one root and read them back: the second landing replaces the first."""
    root = new_work_dir(spark, "ingest")
    trips, zones = trips_at(spark, data_dir), zones_at(spark, data_dir)
    land_taxi_inputs(spark, trips, zones, root, [data_dir])
    land_taxi_inputs(spark, trips, zones, root, [data_dir])
    return spark.read.parquet(f"{root}/trip_records.parquet")


def file_inventory_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files landed from the trip table with their row counts (sizes are checked in the tests)."""
    root = new_work_dir(spark, "inventory")
    land_taxi_inputs(spark, trips_at(spark, data_dir), zones_at(spark, data_dir), root, [data_dir])
    listed = landed_file_inventory(spark, root).where(F.col("dataset") == "trip_records")
    return listed.groupBy("dataset").agg(F.sum("row_count").alias("row_count"))


_KEY_SQL = "tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID"
_ALL_ASC = ", ".join(f"{c} ASC NULLS LAST" for c in TRIP_COLUMN_LIST.split(", "))

FILTER_CONJUNCTION_SQL = f"SELECT {_KEY_SQL}, passenger_count, trip_distance FROM trip_records WHERE passenger_count > 2 AND trip_distance > 5"

PROJECT_ALIAS_SQL = f"SELECT {_KEY_SQL}, total_amount AS amount, 1 AS one FROM trip_records"

JOIN_PICKUP_ZONE_SQL = f"""
WITH {ZONES_KEYED}
SELECT t.tpep_pickup_datetime, t.tpep_dropoff_datetime, t.PULocationID, t.DOLocationID, z.Zone, z.Borough
FROM trip_records t JOIN zones z ON t.PULocationID = z.zone_id
"""

JOIN_DROPOFF_ZONE_SQL = f"""
WITH {ZONES_KEYED}
SELECT t.tpep_pickup_datetime, t.tpep_dropoff_datetime, t.PULocationID, t.DOLocationID, z.Zone, z.Borough
FROM trip_records t JOIN zones z ON t.DOLocationID = z.zone_id
"""

AGG_AVG_SQL = "SELECT PULocationID, passenger_count, AVG(fare_amount) AS average_fare FROM trip_records GROUP BY 1, 2"

AGG_SUM_COUNT_SQL = "SELECT DOLocationID, SUM(total_amount) AS total_revenue, COUNT(*) AS trip_count FROM trip_records GROUP BY 1"

AGG_MAX_SQL = "SELECT passenger_count, MAX(tip_amount) AS max_tip FROM trip_records GROUP BY 1"

SORT_DESC_TOP_K_SQL = f"""
SELECT {_KEY_SQL}, passenger_count FROM trip_records
ORDER BY passenger_count DESC NULLS LAST, {_ALL_ASC} LIMIT 20
"""

SORT_ASC_TOP_K_SQL = f"""
SELECT {_KEY_SQL}, passenger_count FROM trip_records
ORDER BY passenger_count ASC NULLS FIRST, {_ALL_ASC} LIMIT 50
"""

DURATION_MINUTES_SQL = f"SELECT {_KEY_SQL}, {DURATION_MINUTES} AS duration_minutes FROM trip_records"

TRIP_DATE_SQL = f"SELECT {_KEY_SQL}, CAST(tpep_pickup_datetime AS DATE) AS trip_date FROM trip_records"

CAST_DECIMAL_SQL = f"SELECT {_KEY_SQL}, CAST(total_amount AS DECIMAL(15,2)) AS total_amount FROM trip_records"

INGEST_DATASET_SQL = "SELECT * FROM trip_records"

FILE_INVENTORY_SQL = "SELECT 'trip_records' AS dataset, COUNT(*) AS row_count FROM trip_records"
