"""The daily trip store, compaction of small files, and deliveries in several layouts."""

from __future__ import annotations

import os
from collections import Counter
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from farebox.schema import TripSchemaError
from farebox.sources import compaction, folders
from farebox.sources.compaction import compact_files
from farebox.sources.layouts import in_layout, read_deliveries
from farebox.sources.trip_store import TripStore
from tests.fixtures import edge_trips, trip


def day_trip(trip_id: int, day: str, total: float = 10.0):
    return trip(trip_id, f"{day} 10:00:00", f"{day} 10:30:00", 1, 2.0, 1, 2, 8, 1, total)


def counts(df) -> dict[date, int]:
    return {} if df is None else {r["trip_date"]: r["count"] for r in df.groupBy("trip_date").count().collect()}


JUNE = [day_trip(1, "2024-06-01"), day_trip(2, "2024-06-02"), day_trip(2, "2024-06-02"), day_trip(3, "2024-06-30"), day_trip(4, "2024-07-01"), trip(5, None, None, 1, 1, 1, 1, 1, 1, 1)]


def test_store_keeps_each_record_once_and_strays_apart(spark, scratch):
    store = TripStore(spark, f"{scratch}/store")
    assert store.days() is None and store.strays() is None
    for _ in range(2):
        store.load(edge_trips(spark, JUNE), "2024-06")
        assert counts(store.days()) == {date(2024, 6, 1): 1, date(2024, 6, 2): 1, date(2024, 6, 30): 1}
        assert counts(store.strays()) == {date(2024, 7, 1): 1, None: 1}
    assert set(store.days().columns) == {*edge_trips(spark).columns, "trip_date"}


def test_redelivery_replaces_all_days_of_its_month_only(spark, scratch):
    store = TripStore(spark, f"{scratch}/store")
    store.load(edge_trips(spark, JUNE), "2024-06")
    store.load(edge_trips(spark, [day_trip(9, "2024-07-01"), day_trip(10, "2024-06-30")]), "2024-07")
    store.load(edge_trips(spark, [day_trip(2, "2024-06-02", 99.0)]), "2024-06")
    assert counts(store.days()) == {date(2024, 6, 2): 1, date(2024, 7, 1): 1}
    assert store.days("2024-06").first()["total_amount"] == 99.0
    assert store.strays("2024-06") is None and counts(store.strays()) == {date(2024, 6, 30): 1}
    store.load(edge_trips(spark, []), "2024-06")
    assert counts(store.days()) == {date(2024, 7, 1): 1}


def test_store_reads_only_the_days_asked_for(spark, scratch):
    store = TripStore(spark, f"{scratch}/store")
    store.load(edge_trips(spark, JUNE), "2024-06")
    day = store.days().where(F.col("trip_date") == "2024-06-02")
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "(trip_date#" in plan.split("PartitionFilters:")[1].split("]")[0] and day.count() == 1


def content(df) -> Counter:
    return Counter(map(tuple, df.collect()))


@pytest.fixture()
def small_files(spark, sf001, scratch):
    trips = spark.read.parquet(f"{sf001}/trip_records.parquet")
    folder = f"{scratch}/trips.parquet"
    trips.repartition(30).write.parquet(folder)
    return folder, trips


def test_compaction_changes_no_row(spark, small_files):
    folder, trips = small_files
    for before in (30, 1):
        report = compact_files(spark, folder).first()
        assert (report["files_before"], report["files_after"], report["row_count"]) == (before, 1, trips.count())
        assert report["largest_file"] == report["bytes_after"] == sum(e.stat().st_size for e in os.scandir(folder) if e.name.endswith(".parquet"))
    after = spark.read.parquet(folder)
    assert after.schema == trips.schema and content(after) == content(trips)


def test_compaction_meets_the_size_asked_for(spark, small_files):
    folder, trips = small_files
    report = compact_files(spark, folder, block_bytes=40_000).first()
    assert 1 < report["files_after"] <= 1 + report["bytes_after"] / 20_000 and report["largest_file"] <= 80_000
    assert content(spark.read.parquet(folder)) == content(trips)


@pytest.mark.parametrize("moves_done", [0, 1])
def test_compaction_survives_a_stop_between_its_moves(spark, small_files, monkeypatch, moves_done):
    folder, trips = small_files
    done = []

    def stopping(session, source, target):
        if len(done) == moves_done:
            raise KeyboardInterrupt
        done.append(target)
        move(session, source, target)

    move = folders.move
    monkeypatch.setattr(folders, "move", stopping)
    with pytest.raises(KeyboardInterrupt):
        compact_files(spark, folder)
    monkeypatch.undo()
    assert os.path.exists(folder) == (moves_done == 0)
    assert compact_files(spark, folder).first()["row_count"] == trips.count()
    assert content(spark.read.parquet(folder)) == content(trips)


def test_compaction_leaves_the_folder_if_rows_would_change(spark, small_files, monkeypatch):
    folder, trips = small_files
    seen = iter(range(2))
    monkeypatch.setattr(compaction, "_fingerprint", lambda rows: next(seen))
    with pytest.raises(RuntimeError, match="left as it is"):
        compact_files(spark, folder)
    assert content(spark.read.parquet(folder)) == content(trips)


def test_layouts_are_matched_by_name_and_kept_exactly(spark, scratch):
    trips = edge_trips(spark).drop("trip_id")
    older = trips.drop("congestion_surcharge").withColumnRenamed("Airport_fee", "airport_FEE")
    older = older.withColumns({"passenger_count": F.col("passenger_count").cast("double"), "VendorID": F.col("VendorID").cast("long"), "more": F.lit(1)})
    older.select(*reversed(older.columns)).write.parquet(f"{scratch}/older")
    trips.write.parquet(f"{scratch}/newer")
    found = read_deliveries(spark, [f"{scratch}/older", f"{scratch}/newer"])
    assert [(f.name, f.dataType) for f in found.schema] == [(f.name, f.dataType) for f in trips.schema]
    assert content(found) == content(trips) + content(trips.withColumn("congestion_surcharge", F.lit(None)))


@pytest.mark.parametrize("value", ["1.5D", "double('NaN')", "1e30D"])
def test_a_value_that_does_not_fit_is_an_error(spark, value):
    with pytest.raises(PySparkException, match="passenger_count"):
        in_layout(edge_trips(spark).withColumn("passenger_count", F.expr(value))).collect()


def test_two_columns_of_one_name_are_an_error(spark):
    spark.conf.set("spark.sql.caseSensitive", True)
    try:
        with pytest.raises(TripSchemaError, match="airport_fee"):
            in_layout(edge_trips(spark).withColumn("airport_fee", F.lit(1.0)))
    finally:
        spark.conf.unset("spark.sql.caseSensitive")
