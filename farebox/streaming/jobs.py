"""Streaming versions of the reports, with exactly-once sinks.

``start_upsert_job`` and ``start_append_job`` take a streaming frame, a sink
folder and a checkpoint folder, start the query and return it; they run until
stopped, or over what has landed and then stop (``Trigger.AvailableNow``).
The ``<name>_at`` functions run one job that way over a data folder's trip
table in a fresh work folder and return the sink's final content.  Jobs that keep running totals use update mode and
merge each batch's changed keys into a ``KeyedTable``; append jobs use the
Parquet file sink, whose commit log makes every row appear once.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farebox.functions.columns import duration_minutes, trip_date
from farebox.operators.lookup import attach_zone
from farebox.plans.sql import DURATION_MINUTES, ZONES_KEYED
from farebox.schema import PICKUP_TS, TRIP_COLUMNS
from farebox.session import new_work_dir
from farebox.sources.tables import table_path, zones_at
from farebox.streaming.keyed_table import KeyedTable
from farebox.streaming.source import trip_stream


def _epoch_ntz() -> F.Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _start(frame: DataFrame, checkpoint: str, name: str, available_now: bool):
    writer = frame.writeStream.option("checkpointLocation", checkpoint).queryName(name)
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")


def _upsert_query(aggregated: DataFrame, table: KeyedTable, checkpoint: str, name: str, available_now: bool) -> StreamingQuery:
    writer = _start(aggregated, checkpoint, name, available_now)
    return writer.outputMode("update").foreachBatch(lambda batch, batch_id: table.merge(batch, batch_id)).start()


def revenue_by_borough_stream(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Running revenue and trip count per drop-off borough (unrounded)."""
    tagged = attach_zone(trips.select("DOLocationID", "total_amount"), zones, "DOLocationID", {"Borough": "Borough"})
    return tagged.groupBy("Borough").agg(F.sum("total_amount").alias("total_revenue"), F.count(F.lit(1)).alias("trip_count"))


def avg_fare_by_zone_stream(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Running mean fare per pickup (Zone, Borough)."""
    tagged = attach_zone(trips.select("PULocationID", "fare_amount"), zones, "PULocationID", {"Zone": "Zone", "Borough": "Borough"})
    return tagged.groupBy("Zone", "Borough").agg(F.avg("fare_amount").alias("average_fare"))


def max_tip_per_day_stream(trips: DataFrame) -> DataFrame:
    """Running largest tip per pickup day."""
    return trips.groupBy(trip_date().alias("trip_date")).agg(F.max("tip_amount").alias("max_tip"))


def hourly_pickups_stream(trips: DataFrame) -> DataFrame:
    """Pickups per zone in one-hour tumbling windows of pickup time, with no lateness cut-off."""
    counts = trips.groupBy(F.window(PICKUP_TS, "1 hour").alias("w"), "PULocationID").agg(F.count(F.lit(1)).alias("trip_count"))
    return counts.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "PULocationID", "trip_count"
    )


def daily_borough_revenue_stream(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Running revenue and trips per pickup day and drop-off borough."""
    dated = trips.select(trip_date().alias("trip_date"), "DOLocationID", "total_amount")
    tagged = attach_zone(dated, zones, "DOLocationID", {"Borough": "Borough"})
    return tagged.groupBy("trip_date", "Borough").agg(
        F.sum("total_amount").alias("total_revenue"), F.count(F.lit(1)).alias("trip_count")
    )


def long_trips_stream(trips: DataFrame, passengers_over: int = 2, distance_over: float = 5) -> DataFrame:
    """Long multi-passenger trips with their duration, row by row (no state)."""
    selected = trips.where((F.col("passenger_count") > passengers_over) & (F.col("trip_distance") > distance_over))
    return selected.withColumn("duration_minutes", duration_minutes())


def dedupe_stream(trips: DataFrame) -> DataFrame:
    """Each distinct trip row once, however far apart its copies arrive.

    The state keeps a 128-bit fingerprint of every row seen (two 64-bit
    xxHash values started from different seeds, over every value and whether it
    is null) rather than
    the row, an order of magnitude less state than the rows themselves.  For
    a trillion distinct rows the chance that any two share a fingerprint is
    about 1e-15.
    """
    columns = [c for c in TRIP_COLUMNS if c in trips.columns]
    content = [*columns, *[F.col(c).isNull() for c in columns]]
    fingerprint = [F.xxhash64(F.lit(1), *content).alias("_fp1"), F.xxhash64(F.lit(2), *content).alias("_fp2")]
    return trips.select("*", *fingerprint).dropDuplicates(["_fp1", "_fp2"]).drop("_fp1", "_fp2")


def _to_instant(ntz: str) -> F.Column:
    """A wall-clock timestamp read as a UTC instant, independent of the session zone."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch_ntz(), F.col(ntz)))


def _to_wall_clock(instant: F.Column) -> F.Column:
    """Back from a UTC instant to the zone-less wall-clock timestamp."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), _epoch_ntz())


def outside_period(first_day: str, last_day: str) -> F.Column:
    """Whether a pickup lies outside the days a feed covers, or has no time at all: a clock error."""
    day = F.to_date(PICKUP_TS)
    return ~F.coalesce(day.between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")), F.lit(False))


def hourly_pickups_watermarked_stream(trips: DataFrame, lateness: str = "72 hours") -> DataFrame:
    """Hourly pickups per zone, each window emitted once when the watermark passes its end.

    Records arriving more than ``lateness`` behind the newest pickup seen are
    dropped, which bounds the state to the windows still open.  One pickup
    dated in the future would close windows early, so take pickups
    ``outside_period`` out of the stream first.
    """
    timed = trips.select(_to_instant(PICKUP_TS).alias("_pickup_at"), "PULocationID").withWatermark("_pickup_at", lateness)
    counts = timed.groupBy(F.window("_pickup_at", "1 hour").alias("w"), "PULocationID").agg(F.count(F.lit(1)).alias("trip_count"))
    return counts.select(
        _to_wall_clock(F.col("w.start")).alias("window_start"),
        _to_wall_clock(F.col("w.end")).alias("window_end"),
        "PULocationID",
        "trip_count",
    )


# Days the June 2024 feed covers: the month and late records of the week before.
FEED_PERIOD = ("2024-05-25", "2024-06-30")


def start_upsert_job(spark: SparkSession, aggregated: DataFrame, keys: list[str], sink: str, checkpoint: str, name: str, available_now: bool = True) -> StreamingQuery:
    """Run a streaming aggregation in update mode, merging each batch into a keyed table at ``sink``."""
    return _upsert_query(aggregated, KeyedTable(spark, sink, keys), checkpoint, name, available_now)


def start_append_job(rows: DataFrame, sink: str, checkpoint: str, name: str, available_now: bool = True) -> StreamingQuery:
    """Append rows to a Parquet folder sink, exactly once across restarts."""
    writer = _start(rows, checkpoint, name, available_now)
    return writer.outputMode("append").format("parquet").option("path", sink).start()


def _run(spark: SparkSession, data_dir: str, label: str, build: Callable[[DataFrame, str, str], StreamingQuery], read: Callable[[str], DataFrame]) -> DataFrame:
    work = new_work_dir(spark, label)
    sink, checkpoint = f"{work}/sink", f"{work}/checkpoint"
    stream = trip_stream(spark, table_path(data_dir, "trip_records"))
    query = build(stream, sink, checkpoint)
    query.awaitTermination()
    return read(sink)


def _keyed(spark: SparkSession, keys: list[str]) -> Callable[[str], DataFrame]:
    return lambda sink: KeyedTable(spark, sink, keys).read()


def streaming_revenue_by_borough_at(spark: SparkSession, data_dir: str) -> DataFrame:
    zones = zones_at(spark, data_dir)
    keys = ["Borough"]
    return _run(
        spark, data_dir, "stream-revenue",
        lambda s, sink, ck: start_upsert_job(spark, revenue_by_borough_stream(s, zones), keys, sink, ck, "revenue_by_borough"),
        _keyed(spark, keys),
    )


def streaming_avg_fare_by_zone_at(spark: SparkSession, data_dir: str) -> DataFrame:
    zones = zones_at(spark, data_dir)
    keys = ["Zone", "Borough"]
    return _run(
        spark, data_dir, "stream-avg-fare",
        lambda s, sink, ck: start_upsert_job(spark, avg_fare_by_zone_stream(s, zones), keys, sink, ck, "avg_fare_by_zone"),
        _keyed(spark, keys),
    )


def streaming_max_tip_per_day_at(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = ["trip_date"]
    return _run(
        spark, data_dir, "stream-max-tip",
        lambda s, sink, ck: start_upsert_job(spark, max_tip_per_day_stream(s), keys, sink, ck, "max_tip_per_day"),
        _keyed(spark, keys),
    )


def streaming_hourly_pickups_at(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = ["window_start", "PULocationID"]
    return _run(
        spark, data_dir, "stream-hourly",
        lambda s, sink, ck: start_upsert_job(spark, hourly_pickups_stream(s), keys, sink, ck, "hourly_pickups"),
        _keyed(spark, keys),
    )


def streaming_daily_borough_upsert_at(spark: SparkSession, data_dir: str) -> DataFrame:
    zones = zones_at(spark, data_dir)
    keys = ["trip_date", "Borough"]
    return _run(
        spark, data_dir, "stream-daily-borough",
        lambda s, sink, ck: start_upsert_job(spark, daily_borough_revenue_stream(s, zones), keys, sink, ck, "daily_borough_upsert"),
        _keyed(spark, keys),
    )


def streaming_long_trips_append_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(
        spark, data_dir, "stream-long-trips",
        lambda s, sink, ck: start_append_job(long_trips_stream(s), sink, ck, "long_trips_append"),
        lambda sink: spark.read.parquet(sink),
    )


def streaming_dedupe_trips_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(
        spark, data_dir, "stream-dedupe",
        lambda s, sink, ck: start_append_job(dedupe_stream(s), sink, ck, "dedupe_trips"),
        lambda sink: spark.read.parquet(sink),
    )


LATENESS_HOURS = 72


def _with_end_marks(trips: DataFrame, checkpoint: str) -> DataFrame:
    """The pickups of a stream and those of a folder beside its checkpoint, which is empty until the period ends."""
    columns = trips.select(PICKUP_TS, "PULocationID")
    marks = f"{checkpoint}-end-marks"
    trips.sparkSession.createDataFrame([], columns.schema).write.mode("ignore").parquet(marks)
    return columns.union(trips.sparkSession.readStream.schema(columns.schema).parquet(marks))


def start_watermarked_job(trips: DataFrame, sink: str, checkpoint: str, period: tuple[str, str] = FEED_PERIOD) -> StreamingQuery:
    """Count hourly pickups of a period; trips dated outside it go to ``<sink>-set-aside``, and their number is logged.

    The windows of the last three days stay open for late records; once no
    more will come, ``finish_watermarked_job`` counts them, too.
    """
    aside = start_append_job(trips.where(outside_period(*period)), f"{sink}-set-aside", f"{checkpoint}-set-aside", "clock_errors")
    aside.awaitTermination()
    found = trips.sparkSession.read.schema(trips.schema).parquet(f"{sink}-set-aside").count()
    logging.getLogger(__name__).warning("%d trips dated outside %s to %s were set aside", found, *period)
    counted = _with_end_marks(trips.where(~outside_period(*period)), checkpoint)
    return start_append_job(hourly_pickups_watermarked_stream(counted, f"{LATENESS_HOURS} hours"), sink, checkpoint, "hourly_pickups_watermarked")


def finish_watermarked_job(trips: DataFrame, sink: str, checkpoint: str, period: tuple[str, str] = FEED_PERIOD) -> StreamingQuery:
    """Close a period that is complete: go on with the stopped job and emit the windows that are still open.

    A mark dated after the period and its lateness moves the watermark past
    all windows.  The mark itself is in a window that is never emitted.
    """
    spark = trips.sparkSession
    after = F.timestamp_add("HOUR", F.lit(LATENESS_HOURS + 25), F.lit(period[1]).cast("timestamp_ntz"))
    mark = spark.range(1).select(after.alias(PICKUP_TS), F.lit(None).cast(trips.schema["PULocationID"].dataType).alias("PULocationID"))
    mark.write.mode("append").parquet(f"{checkpoint}-end-marks")
    return start_watermarked_job(trips, sink, checkpoint, period)


def streaming_hourly_pickups_watermarked_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count a complete month's hourly pickups, up to its last window."""
    def run(trips: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
        start_watermarked_job(trips, sink, checkpoint).awaitTermination()
        return finish_watermarked_job(trips, sink, checkpoint)

    return _run(spark, data_dir, "stream-hourly-wm", run, lambda sink: spark.read.parquet(sink))


# The final state of each stream equals a batch result; as DuckDB SQL over the tables.
STREAMING_REVENUE_BY_BOROUGH_SQL = f"""
WITH {ZONES_KEYED}
SELECT z.Borough, SUM(t.total_amount) AS total_revenue, COUNT(*) AS trip_count
FROM trip_records t JOIN zones z ON t.DOLocationID = z.zone_id
GROUP BY 1
"""

STREAMING_AVG_FARE_BY_ZONE_SQL = f"""
WITH {ZONES_KEYED}
SELECT z.Zone, z.Borough, AVG(t.fare_amount) AS average_fare
FROM trip_records t JOIN zones z ON t.PULocationID = z.zone_id
GROUP BY 1, 2
"""

STREAMING_MAX_TIP_PER_DAY_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS trip_date, MAX(tip_amount) AS max_tip FROM trip_records GROUP BY 1
"""

STREAMING_HOURLY_PICKUPS_SQL = """
SELECT date_trunc('hour', tpep_pickup_datetime) AS window_start,
       date_trunc('hour', tpep_pickup_datetime) + INTERVAL 1 HOUR AS window_end,
       PULocationID, COUNT(*) AS trip_count
FROM trip_records GROUP BY 1, 2, 3
"""

STREAMING_DAILY_BOROUGH_UPSERT_SQL = f"""
WITH {ZONES_KEYED}
SELECT CAST(t.tpep_pickup_datetime AS DATE) AS trip_date, z.Borough, SUM(t.total_amount) AS total_revenue,
       COUNT(*) AS trip_count
FROM trip_records t JOIN zones z ON t.DOLocationID = z.zone_id
GROUP BY 1, 2
"""

STREAMING_LONG_TRIPS_APPEND_SQL = f"""
SELECT *, {DURATION_MINUTES} AS duration_minutes
FROM trip_records WHERE passenger_count > 2 AND trip_distance > 5
"""

STREAMING_DEDUPE_TRIPS_SQL = "SELECT DISTINCT * FROM trip_records"
