"""Streaming jobs over a folder of trip files, including restarts from a checkpoint."""

from __future__ import annotations

from pyspark.sql import functions as F

from farebox.plans import quality, reports
from farebox.streaming import jobs as streaming
from farebox.streaming.keyed_table import KeyedTable
from farebox.streaming.source import trip_stream
from farebox.sources.tables import trips_at, zones_at
from tests.fixtures import edge_trips, trip


def _land_parts(trips, folder: str, parts: int) -> None:
    """Write trips as `parts` files into folder, one write per file, so they arrive one by one."""
    with_part = trips.withColumn("_part", F.abs(F.xxhash64(*trips.columns)) % parts)
    for i in range(parts):
        with_part.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(folder)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, v if v is not None else 0) for v in t))


def test_upsert_job_resumes_after_restart(spark, sf001, scratch):
    trips, zones = trips_at(spark, sf001), zones_at(spark, sf001)
    source, sink, checkpoint = f"{scratch}/in", f"{scratch}/sink", f"{scratch}/ck"
    first, later = trips.randomSplit([0.6, 0.4], seed=3)
    _land_parts(first, source, 3)
    stream = trip_stream(spark, source, max_files_per_trigger=1)
    streaming.start_upsert_job(spark, streaming.daily_borough_revenue_stream(stream, zones), ["trip_date", "Borough"], sink, checkpoint, "t1").awaitTermination()
    _land_parts(later, source, 2)
    stream = trip_stream(spark, source, max_files_per_trigger=1)
    streaming.start_upsert_job(spark, streaming.daily_borough_revenue_stream(stream, zones), ["trip_date", "Borough"], sink, checkpoint, "t2").awaitTermination()
    table = KeyedTable(spark, sink, ["trip_date", "Borough"]).read()
    assert table.groupBy("trip_date", "Borough").count().where("count > 1").count() == 0
    from farebox.plans.summaries import daily_revenue_by_borough

    want = {(r.trip_date, r.Borough): (r.total_revenue, r.trip_count) for r in daily_revenue_by_borough(trips, zones).collect()}
    got = {(r.trip_date, r.Borough): (r.total_revenue, r.trip_count) for r in table.collect()}
    assert got.keys() == want.keys()
    for key, (revenue, count) in want.items():
        assert got[key][1] == count
        assert abs(got[key][0] - revenue) < 1e-6


def test_append_job_writes_each_row_once_across_restarts(spark, sf001, scratch):
    trips = trips_at(spark, sf001)
    source, sink, checkpoint = f"{scratch}/in", f"{scratch}/sink", f"{scratch}/ck"
    first, later = trips.randomSplit([0.5, 0.5], seed=5)
    _land_parts(first, source, 2)
    streaming.start_append_job(streaming.long_trips_stream(trip_stream(spark, source, 1)), sink, checkpoint, "a1").awaitTermination()
    # A second run with nothing new must not write anything again.
    streaming.start_append_job(streaming.long_trips_stream(trip_stream(spark, source, 1)), sink, checkpoint, "a2").awaitTermination()
    _land_parts(later, source, 2)
    streaming.start_append_job(streaming.long_trips_stream(trip_stream(spark, source, 1)), sink, checkpoint, "a3").awaitTermination()
    got = spark.read.parquet(sink)
    want = reports.long_trips(trips)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_stream_dedupe_across_files(spark, sf001, scratch):
    trips = trips_at(spark, sf001)
    source, sink, checkpoint = f"{scratch}/in", f"{scratch}/sink", f"{scratch}/ck"
    _land_parts(trips, source, 2)
    _land_parts(trips.limit(500), source, 2)  # the same records sent again, in later files
    streaming.start_append_job(streaming.dedupe_stream(trip_stream(spark, source, 1)), sink, checkpoint, "d1").awaitTermination()
    got = spark.read.parquet(sink)
    want = quality.dedupe_trip_records(trips)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_keyed_table_merge_is_idempotent(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/table", ["k"])
    table.merge(spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, v int"), 0)
    batch = spark.createDataFrame([("b", 20), ("c", 30), (None, 4)], "k string, v int")
    table.merge(batch, 1)
    table.merge(batch, 1)  # a replayed batch rebuilds the same version
    assert _rows(table.read()) == _rows(spark.createDataFrame([("a", 1), ("b", 20), ("c", 30), (None, 4)], "k string, v int"))


def test_watermark_drops_records_later_than_allowed(spark, scratch):
    source, sink, checkpoint = f"{scratch}/in", f"{scratch}/sink", f"{scratch}/ck"
    batches = [
        [trip(1, "2024-06-01 10:05:00", "2024-06-01 10:20:00", 1, 1, 7, 8, 5, 0, 6),
         trip(2, "2024-06-01 10:40:00", "2024-06-01 10:50:00", 1, 1, 7, 8, 5, 0, 6)],
        [trip(3, "2024-06-01 15:10:00", "2024-06-01 15:20:00", 1, 1, 7, 8, 5, 0, 6)],
        [trip(7, "2024-06-01 15:20:00", "2024-06-01 15:30:00", 1, 1, 7, 8, 5, 0, 6)],
        [trip(4, "2024-06-01 10:30:00", "2024-06-01 10:45:00", 1, 1, 7, 8, 5, 0, 6),
         trip(5, "2024-06-01 14:30:00", "2024-06-01 14:45:00", 1, 1, 7, 8, 5, 0, 6)],
        [trip(6, "2024-06-01 20:00:00", "2024-06-01 20:10:00", 1, 1, 7, 8, 5, 0, 6)],
    ]
    for rows in batches:
        edge_trips(spark, rows).drop("trip_id").coalesce(1).write.mode("append").parquet(source)
    frame = streaming.hourly_pickups_watermarked_stream(trip_stream(spark, source, 1), lateness="3 hours")
    streaming.start_append_job(frame, sink, checkpoint, "w1").awaitTermination()
    got = {(str(r.window_start), r.trip_count) for r in spark.read.parquet(sink).collect()}
    # Late rows are checked against the watermark of the batch before: by the fourth file it is
    # 12:10, so the 10:30 record is dropped and the 10:00 window keeps its two on-time trips.
    # 14:00 and 15:00 close once 20:00 moves the watermark to 17:00; 20:00 is still open.
    assert got == {("2024-06-01 10:00:00", 2), ("2024-06-01 14:00:00", 1), ("2024-06-01 15:00:00", 2)}


def test_a_complete_month_is_counted_to_its_last_window(spark, sf001, scratch):
    source, sink, checkpoint = f"{scratch}/in", f"{scratch}/sink", f"{scratch}/ck"
    trips = spark.read.parquet(f"{sf001}/trip_records.parquet")
    trips.coalesce(1).write.parquet(source)
    stream = trip_stream(spark, source)
    streaming.start_watermarked_job(stream, sink, checkpoint).awaitTermination()
    counted = spark.read.parquet(sink).agg(F.sum("trip_count")).first()[0]
    streaming.finish_watermarked_job(stream, sink, checkpoint).awaitTermination()
    windows = spark.read.parquet(sink)
    aside = spark.read.parquet(f"{sink}-set-aside").count()
    assert counted + aside < trips.count() == windows.agg(F.sum("trip_count")).first()[0] + aside
    assert windows.count() == windows.select("window_start", "PULocationID").distinct().count()


def test_keyed_table_keeps_two_versions_it_wrote(spark, scratch):
    import os

    root = f"{scratch}/table"
    # A version left by an earlier run stays untouched.
    KeyedTable(spark, root, ["k"]).merge(spark.createDataFrame([("old", 0)], "k string, v int"), 0)
    table = KeyedTable(spark, root, ["k"])
    for batch in range(1, 6):
        table.merge(spark.createDataFrame([(f"k{batch}", batch)], "k string, v int"), batch)
    versions = sorted(p for p in os.listdir(root) if p.startswith("version="))
    assert versions == ["version=0", "version=4", "version=5"]
    assert len(table.read().collect()) == 6
