"""Reading, writing and landing the inputs, as plans over a data folder.

Each plan does real I/O in a fresh folder under the session's work root
(``spark.checkpoint.dir``), never inside its inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.plans.quality import MONTH_START
from farebox.session import new_work_dir
from farebox.sources.storage import land_taxi_inputs, landed_file_inventory, write_parquet, write_zone_csv
from farebox.sources.tables import read_trip_records, read_zone_csv, table_path, trips_at, zones_at
from farebox.sources.trip_store import TripStore


def read_trip_records_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip file as Parquet with its own schema, checked for the columns the reports need."""
    return read_trip_records(spark, table_path(data_dir, "trip_records"))


def read_zone_csv_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the zone lookup once as CSV with a header, then read it back by header, all text."""
    path = write_zone_csv(zones_at(spark, data_dir), f"{new_work_dir(spark, 'zones-csv')}/taxi_zones.csv", [data_dir])
    return read_zone_csv(spark, path)


def daily_trip_store_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the month's delivery into a new trip store; sum up the days read back from it."""
    store, month = TripStore(spark, new_work_dir(spark, "trip-store")), MONTH_START[:7]
    store.load(trips_at(spark, data_dir), month)
    return store.days(month).groupBy("trip_date").agg(F.count(F.lit(1)).alias("trip_count"), F.sum("total_amount").alias("total_revenue"))


def overwrite_round_trip(spark: SparkSession, first: DataFrame, second: DataFrame, target: str, inputs: list[str]) -> DataFrame:
    """Write ``first`` then ``second`` to the same Parquet target and read the target back."""
    write_parquet(first, target, inputs)
    write_parquet(second, target, inputs)
    return spark.read.parquet(target)


def write_result_overwrite_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all trips, then the trips with more than two passengers, to one target; read it back."""
    trips = trips_at(spark, data_dir)
    target = f"{new_work_dir(spark, 'overwrite')}/result.parquet"
    return overwrite_round_trip(spark, trips, trips.where(F.col("passenger_count") > 2), target, [data_dir])


def land_taxi_inputs_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the trips (Parquet) and the zone lookup (CSV) under a fresh data root; report the rows."""
    root = new_work_dir(spark, "landing")
    return land_taxi_inputs(spark, trips_at(spark, data_dir), zones_at(spark, data_dir), root, [data_dir])


def landed_file_inventory_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the inputs, then list each landed data file with its size and rows."""
    root = new_work_dir(spark, "landing")
    land_taxi_inputs(spark, trips_at(spark, data_dir), zones_at(spark, data_dir), root, [data_dir])
    return landed_file_inventory(spark, root)


READ_TRIP_RECORDS_SQL = "SELECT * FROM trip_records"

READ_ZONE_CSV_SQL = "SELECT LocationID, Borough, Zone, service_zone FROM taxi_zones"

WRITE_RESULT_OVERWRITE_SQL = "SELECT * FROM trip_records WHERE passenger_count > 2"

LAND_TAXI_INPUTS_SQL = """
SELECT 'trip_records' AS dataset, 'parquet' AS format, COUNT(*) AS row_count FROM trip_records
UNION ALL
SELECT 'taxi_zones', 'csv', COUNT(*) FROM taxi_zones
"""

DAILY_TRIP_STORE_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS trip_date, COUNT(*) AS trip_count, SUM(total_amount) AS total_revenue
FROM (SELECT DISTINCT * FROM trip_records) WHERE tpep_pickup_datetime >= DATE '2024-06-01' AND tpep_pickup_datetime < DATE '2024-07-01'
GROUP BY 1
"""
