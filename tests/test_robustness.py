"""Streams, landing and splitting on inputs that must not lose or invent rows.  All trips are made up."""

from __future__ import annotations

import logging
import os

import pytest
from pyspark.sql import functions as F

from farebox.plans import jobs
from farebox.plans.quality import quarantine_bad_trips, trip_quality_report
from farebox.plans.summaries import month_totals
from farebox.schema import TRIP_SCHEMA
from farebox.sources.storage import UnsafeTargetError, guard_target, land_taxi_inputs, landed_file_inventory
from farebox.streaming import jobs as streaming
from farebox.streaming.keyed_table import KeyedTable
from farebox.streaming.source import trip_stream
from tests.fixtures import edge_trips, edge_zones, trip


def plain_trips(spark, rows):
    return edge_trips(spark, rows).drop("trip_id")


def test_stream_keeps_rows_that_differ_in_which_value_is_null(spark, scratch):
    row = plain_trips(spark, [trip(1, "2024-06-01 10:00:00", "2024-06-01 10:30:00", 1, 5, 1, 2, 20, 5, 25)])
    fee = row.withColumn("congestion_surcharge", F.lit(None).cast("double")).withColumn("Airport_fee", F.lit(2.5))
    other = row.withColumn("congestion_surcharge", F.lit(2.5)).withColumn("Airport_fee", F.lit(None).cast("double"))
    fee.union(other).union(fee).write.parquet(f"{scratch}/in")
    streaming.start_append_job(streaming.dedupe_stream(trip_stream(spark, f"{scratch}/in")), f"{scratch}/out", f"{scratch}/ck", "d").awaitTermination()
    assert spark.read.parquet(f"{scratch}/out").count() == 2


def test_future_pickup_is_set_aside_and_closes_no_window(spark, scratch, caplog):
    for i, when in enumerate(["2024-06-10 10:00:00", "2031-01-01 00:00:00", "2024-06-10 12:00:00", "2024-06-20 09:00:00", "2024-06-20 10:00:00"]):
        part = plain_trips(spark, [trip(i, when, when, 1, 5, 1, 2, 20, 5, 25)])
        part.coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    with caplog.at_level(logging.WARNING):
        streaming.start_watermarked_job(trip_stream(spark, f"{scratch}/in", 1), f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    hours = {str(r["window_start"]) for r in spark.read.parquet(f"{scratch}/out").collect()}
    assert hours == {"2024-06-10 10:00:00", "2024-06-10 12:00:00"}
    assert spark.read.parquet(f"{scratch}/out-set-aside").count() == 1 and "1 trips" in caplog.text


def test_stream_starts_on_an_empty_folder(spark, scratch):
    os.makedirs(f"{scratch}/in")
    for _ in range(2):
        streaming.start_append_job(streaming.long_trips_stream(trip_stream(spark, f"{scratch}/in")), f"{scratch}/out", f"{scratch}/ck", "l").awaitTermination()
        edge_trips(spark).drop("trip_id").write.mode("append").parquet(f"{scratch}/in")
    assert spark.read.parquet(f"{scratch}/out").count() == 4


def test_read_error_stops_the_merge(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/t", ["k"])
    table.merge(spark.createDataFrame([(1, 2)], "k int, v int"), 0)
    os.makedirs(f"{scratch}/t/stray")
    spark.range(1).write.parquet(f"{scratch}/t/stray/x=1")
    with pytest.raises(Exception):
        table.merge(spark.createDataFrame([(2, 2)], "k int, v int"), 1)
    assert not os.path.exists(f"{scratch}/t/version=1")


@pytest.mark.parametrize("ids", [{1, 2}, {6}, set()])
def test_quarantine_splits_all_or_no_rows(spark, scratch, ids):
    trips = edge_trips(spark).where(F.col("trip_id").isin(*ids) if ids else F.lit(False))
    clean, bad = quarantine_bad_trips(trips, edge_zones(spark), f"{scratch}/q")
    assert clean.count() + bad.count() == len(ids)


def test_landing_refuses_other_spellings_of_an_input(spark, scratch, monkeypatch):
    os.makedirs(f"{scratch}/taxi")
    monkeypatch.chdir(scratch)
    for target in (f"{scratch}/x/../taxi", f"file://{scratch}/taxi", f"file:{scratch}/taxi/part"):
        with pytest.raises(UnsafeTargetError):
            guard_target(target, [f"{scratch}/taxi"])
    assert guard_target(f"{scratch}/taxi2", [f"{scratch}/taxi"])


def test_inventory_counts_rows_under_a_folder_with_a_space(spark, scratch):
    trips = edge_trips(spark).drop("trip_id")
    land_taxi_inputs(spark, trips, edge_zones(spark), f"{scratch}/my data")
    rows = landed_file_inventory(spark, f"{scratch}/my data").groupBy("dataset").agg(F.sum("row_count").alias("n")).collect()
    assert {r["dataset"]: r["n"] for r in rows} == {"trip_records": 7, "taxi_zones": 7}


def test_empty_tables_count_zero(spark):
    empty = spark.createDataFrame([], TRIP_SCHEMA)
    assert month_totals(empty).first()["trip_count"] == 0
    assert {r["violations"] for r in trip_quality_report(empty, edge_zones(spark)).collect()} == {0}


def test_report_jobs_show_write_and_return_in_order(spark, sf001, capsys):
    for run, column in ((jobs.long_trips_at, "duration_minutes"), (jobs.avg_fare_by_zone_at, "average_fare"), (jobs.revenue_by_borough_at, "total_revenue")):
        values = [r[column] for r in run(spark, sf001).collect()]
        assert column in capsys.readouterr().out
        assert values == sorted(values, reverse=True)
    assert jobs.max_tip_per_day_at(spark, sf001).count() and "tip_amount" in capsys.readouterr().out
    days = [r["trip_date"] for r in jobs.max_tip_trips_at(spark, sf001).collect()]
    assert days == sorted(days) and "tip_amount" in capsys.readouterr().out
