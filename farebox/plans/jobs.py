"""The four report jobs and the suite that runs them.

Each job reads its inputs, builds its report, writes it as Parquet under an
output root (replacing any earlier output) and shows a preview:

* long trips       -> q1_long_trips.parquet, first 20 rows shown
* zone fares       -> q2_avg_fare_by_zone.parquet, first 50 rows shown untruncated
* borough revenue  -> q3_revenue_by_borough.parquet with revenue as decimal(15,2);
                      the 20 rows shown carry the revenue before rounding
* daily top tips   -> q4_max_tip_per_day.parquet (not shown); the trips that
                      earned each day's top tip are shown, not written

A job stopped part-way is rerun from the start; outputs are replaced, never
appended.  Previews avoid a second full-width scan of the trips: the
long-trip preview reads the written, duration-sorted output behind a pushed
down cut at the 20th-largest duration, so Parquet statistics skip nearly
every row group; the borough preview comes from a small cached aggregate;
the daily-tip preview finds its rows with a narrow scan first and then reads
full rows only where their pickup times match.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.columns import to_money, trip_date
from farebox.operators.ranking import descending_with_tiebreak, kth_largest, sort_keys
from farebox.plans.reports import (
    TRIP_TIEBREAK,
    avg_fare_by_zone,
    long_trips_unsorted,
    max_tip_per_day,
    max_tip_trips,
    order_long_trips,
    revenue_by_borough_unrounded,
)
from farebox.session import new_work_dir
from farebox.sources.storage import staged, write_parquet, write_zone_csv
from farebox.sources.tables import read_trip_records, read_zone_lookup, table_path, trips_at, zones_at

OUTPUT_NAMES = ["q1_long_trips", "q2_avg_fare_by_zone", "q3_revenue_by_borough", "q4_max_tip_per_day"]


def _out(output_root: str, name: str) -> str:
    return f"{output_root.rstrip('/')}/{name}.parquet"


def long_trips_preview_from(written: DataFrame, rows: int = 20) -> DataFrame:
    """The first rows of a written long-trip report, reading only the row groups that can hold them."""
    cut = kth_largest(written, "duration_minutes", rows)
    head = written.where((F.col("duration_minutes") >= cut) | F.col("duration_minutes").isNull())
    return head.orderBy(*descending_with_tiebreak("duration_minutes", TRIP_TIEBREAK)).limit(rows)


def long_trips_job(spark: SparkSession, trips_path: str, output_root: str, show: bool = True) -> str:
    """Write the long-trip report and show its first 20 rows.

    The selected trips are persisted (memory, spilling to disk) while the
    global sort samples them and then shuffles them, so the trip file is
    scanned once; a lost block is recomputed from the scan.
    """
    selected = long_trips_unsorted(read_trip_records(spark, trips_path)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        out = write_parquet(order_long_trips(selected), _out(output_root, "q1_long_trips"), [trips_path])
    finally:
        selected.unpersist()
    if show:
        long_trips_preview_from(spark.read.parquet(out)).show(20)
    return out


def avg_fare_job(spark: SparkSession, trips_path: str, zones_path: str, output_root: str, show: bool = True) -> str:
    """Write the zone fare report and show its first 50 rows with text untruncated."""
    report = avg_fare_by_zone(read_trip_records(spark, trips_path), read_zone_lookup(spark, zones_path))
    out = write_parquet(report, _out(output_root, "q2_avg_fare_by_zone"), [trips_path, zones_path])
    if show:
        spark.read.parquet(out).orderBy(F.col("average_fare").desc_nulls_last(), "Zone", "Borough").show(50, truncate=False)
    return out


def revenue_job(spark: SparkSession, trips_path: str, zones_path: str, output_root: str, show: bool = True) -> str:
    """Show borough revenue before rounding, then write it with revenue as decimal(15,2).

    The per-borough aggregate is tiny; it is cached across the preview and the
    write so the trips are scanned once.  A lost cache block is recomputed.
    """
    unrounded = revenue_by_borough_unrounded(read_trip_records(spark, trips_path), read_zone_lookup(spark, zones_path))
    unrounded = unrounded.cache()
    try:
        if show:
            unrounded.show(20)
        rounded = unrounded.select("Borough", to_money("total_revenue").alias("total_revenue"), "trip_count")
        return write_parquet(rounded, _out(output_root, "q3_revenue_by_borough"), [trips_path, zones_path])
    finally:
        unrounded.unpersist()


def max_tip_preview_from(trips: DataFrame, maxima: DataFrame, rows: int = 20) -> DataFrame:
    """The first trips, by day, that earned their day's written top tip.

    A narrow scan (day, tip and the sort columns) finds the first ``rows``
    winners; their pickup times, at most ``rows`` values, then become an IN
    filter that Parquet pushes down, so full rows are read only from the row
    groups that can hold them.
    """
    keys = [F.col("_day") == F.col("trip_date"), F.col("tip_amount") == F.col("max_tip")]
    narrow = trips.select(trip_date().alias("_day"), "tip_amount", *TRIP_TIEBREAK)
    first = narrow.join(maxima, keys[0] & keys[1], "left_semi").orderBy("_day", *TRIP_TIEBREAK).limit(rows)
    # Carried as text and cast back, so the values stay zone-less whatever the session zone.
    pickup_type = trips.schema[TRIP_TIEBREAK[0]].dataType.simpleString()
    pickup_times = [r[0] for r in first.select(F.col(TRIP_TIEBREAK[0]).cast("string")).collect()]
    in_list = [F.lit(t).cast(pickup_type) for t in pickup_times if t is not None]
    candidates = trips.where(F.col(TRIP_TIEBREAK[0]).isin(*in_list) if in_list else F.lit(False)).withColumn("_day", trip_date())
    winners = candidates.join(maxima, keys[0] & keys[1], "left_semi").withColumnRenamed("_day", "trip_date")
    return winners.orderBy("trip_date", *TRIP_TIEBREAK).limit(rows)


def max_tip_job(spark: SparkSession, trips_path: str, output_root: str, show: bool = True) -> str:
    """Write each day's largest tip; show the trips that earned it, found through what was written."""
    trips = read_trip_records(spark, trips_path)
    out = write_parquet(max_tip_per_day(trips), _out(output_root, "q4_max_tip_per_day"), [trips_path])
    if show:
        max_tip_preview_from(trips, spark.read.parquet(out)).show(20)
    return out


def run_report_suite(spark: SparkSession, trips_path: str, zones_path: str, output_root: str, show: bool = True) -> DataFrame:
    """Run the four report jobs; return one row per written output with its row count."""
    outs = {
        "q1_long_trips": long_trips_job(spark, trips_path, output_root, show),
        "q2_avg_fare_by_zone": avg_fare_job(spark, trips_path, zones_path, output_root, show),
        "q3_revenue_by_borough": revenue_job(spark, trips_path, zones_path, output_root, show),
        "q4_max_tip_per_day": max_tip_job(spark, trips_path, output_root, show),
    }
    counted = [
        spark.read.parquet(path).groupBy().count().select(F.lit(name).alias("output_name"), F.col("count").alias("row_count"))
        for name, path in outs.items()
    ]
    result = counted[0]
    for part in counted[1:]:
        result = result.unionByName(part)
    return result


def report_suite_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the suite on the trip table where it lies and the zone lookup as its published CSV."""
    root = new_work_dir(spark, "suite")
    return run_report_suite(spark, table_path(data_dir, "trip_records"), _zone_csv(spark, data_dir, root), f"{root}/output")


def _zone_csv(spark: SparkSession, data_dir: str, root: str) -> str:
    return write_zone_csv(zones_at(spark, data_dir), f"{root}/taxi_zones.csv", [data_dir])


def long_trips_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the long-trip job on a data folder; return what it wrote, longest first."""
    out = long_trips_job(spark, table_path(data_dir, "trip_records"), new_work_dir(spark, "long-trips"))
    return order_long_trips(spark.read.parquet(out))


def avg_fare_by_zone_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the zone fare job on a data folder; return what it wrote, highest first."""
    root = new_work_dir(spark, "zone-fares")
    out = avg_fare_job(spark, table_path(data_dir, "trip_records"), _zone_csv(spark, data_dir, root), root)
    return spark.read.parquet(out).orderBy(F.col("average_fare").desc_nulls_last(), "Zone", "Borough")


def revenue_by_borough_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the borough revenue job on a data folder; return what it wrote, highest first."""
    root = new_work_dir(spark, "borough-revenue")
    out = revenue_job(spark, table_path(data_dir, "trip_records"), _zone_csv(spark, data_dir, root), root)
    return spark.read.parquet(out).orderBy(F.col("total_revenue").desc_nulls_last(), "Borough")


def max_tip_per_day_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily top-tip job on a data folder; return what it wrote."""
    return spark.read.parquet(max_tip_job(spark, table_path(data_dir, "trip_records"), new_work_dir(spark, "top-tips")))


def max_tip_trips_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the first trips that earned their day's top tip; return all of them, by day.

    The daily maxima are computed once.  The trips found are few and written
    once, so the preview and the sorted result read those instead of all trips.
    """
    trips = trips_at(spark, data_dir)
    winners = staged(max_tip_trips(trips, staged(max_tip_per_day(trips), "top-tips")), "top-tip-trips")
    ordered = winners.orderBy(*sort_keys(F.col("trip_date").asc(), TRIP_TIEBREAK))
    ordered.show(20)
    return ordered
