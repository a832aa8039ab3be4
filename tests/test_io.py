"""Sources and sinks: overwrite, CSV text fidelity, landing, inventory, guards, schema checks, the suite."""

from __future__ import annotations

import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.plans import jobs, reports
from farebox.schema import TripSchemaError, check_trip_schema
from farebox.sources.storage import (
    UnsafeTargetError,
    guard_target,
    land_taxi_inputs,
    landed_file_inventory,
    landed_path,
    write_parquet,
    write_zone_csv,
)
from farebox.sources.tables import read_trip_records, read_zone_csv, trips_at, zones_at
from tests.fixtures import edge_trips, edge_zones


def test_overwrite_keeps_only_the_second_write(spark, scratch):
    df = spark.range(10).withColumn("v", F.col("id") * 2)
    target = f"{scratch}/out.parquet"
    write_parquet(df, target)
    write_parquet(df.where("id < 3"), target)
    assert sorted(r.id for r in spark.read.parquet(target).collect()) == [0, 1, 2]


def test_zone_csv_round_trip_keeps_text_exactly(spark, scratch):
    # Made-up lookup rows covering spaces, commas, quotes, N/A, empty text, null and two Unicode forms.
    rows = [
        ("1", "Harbor", "Elm Row ", "Core Zone"),
        ("2", None, "Fort Hale/Old Docks, East", "N/A"),
        ("3", "Eastbank", "Café Quarter", None),
        ("4", "Eastbank", "Café Quarter", "Outer Zone"),
        ("5", "Unknown", "N/A", ""),
        ("6", " Westvale", 'Say "hi"', "Airports"),
    ]
    zones = edge_zones(spark, rows)
    path = write_zone_csv(zones, f"{scratch}/zones.csv")
    back = read_zone_csv(spark, path)
    assert back.columns == ["LocationID", "Borough", "Zone", "service_zone"]
    assert all(isinstance(f.dataType, T.StringType) for f in back.schema.fields)
    got = sorted(tuple(r) for r in back.collect())
    # An empty field means null in the lookup's CSV form, so empty text comes back as null.
    want = sorted(tuple(None if v == "" else v for v in r) for r in rows)
    assert got == want


def test_landing_twice_gives_the_same_rows(spark, sf001, scratch):
    trips, zones = trips_at(spark, sf001), zones_at(spark, sf001)
    root = f"{scratch}/landing"
    first = sorted(tuple(r) for r in land_taxi_inputs(spark, trips, zones, root, [sf001]).collect())
    second = sorted(tuple(r) for r in land_taxi_inputs(spark, trips, zones, root, [sf001]).collect())
    assert first == second == sorted([("trip_records", "parquet", trips.count()), ("taxi_zones", "csv", 265)])
    landed = read_trip_records(spark, landed_path(root, "trip_records"))
    assert landed.schema == trips.schema
    assert landed.exceptAll(trips).count() == 0 and trips.exceptAll(landed).count() == 0
    back = read_zone_csv(spark, landed_path(root, "taxi_zones"))
    assert back.exceptAll(zones).count() == 0 and zones.exceptAll(back).count() == 0


def test_inventory_laws(spark, sf001, scratch):
    trips, zones = trips_at(spark, sf001), zones_at(spark, sf001)
    root = f"{scratch}/landing"
    land_taxi_inputs(spark, trips.repartition(3), zones, root, [sf001])
    files = landed_file_inventory(spark, root).collect()
    per_dataset = {}
    for r in files:
        per_dataset[r.dataset] = per_dataset.get(r.dataset, 0) + r.row_count
        folder = landed_path(root, r.dataset)
        assert r.file_size > 0
        assert r.file_size == os.path.getsize(f"{folder}/{r.file_name}")
    assert per_dataset == {"trip_records": trips.count(), "taxi_zones": 265}
    assert not any(r.file_name.startswith(("_", ".")) for r in files)


def test_inventory_lists_files_without_rows(spark, scratch):
    root = f"{scratch}/landing"
    trips = edge_trips(spark).drop("trip_id")
    land_taxi_inputs(spark, trips.where("1 = 0"), edge_zones(spark), root)
    rows = landed_file_inventory(spark, root).where("dataset = 'trip_records'").collect()
    assert rows and all(r.row_count == 0 for r in rows)


@pytest.mark.parametrize(
    "target,inputs",
    [
        ("/data/taxi", ["/data/taxi"]),
        ("/data/taxi/out", ["/data/taxi"]),
        ("/data", ["/data/taxi/trips.parquet"]),
        ("file:///data/taxi/", ["/data/taxi"]),
    ],
)
def test_guard_refuses_overlapping_targets(target, inputs):
    with pytest.raises(UnsafeTargetError):
        guard_target(target, inputs)


def test_guard_allows_separate_roots():
    assert guard_target("/output/q1", ["/data/taxi", "/data/taxi-zones.csv"]) == "/output/q1"
    assert guard_target("/data/taxi2", ["/data/taxi"]) == "/data/taxi2"


def test_write_refuses_its_own_input(spark, sf001):
    trips = trips_at(spark, sf001)
    with pytest.raises(UnsafeTargetError):
        write_parquet(trips, sf001, [sf001])
    assert os.path.exists(f"{sf001}/trip_records.parquet")


def test_schema_check_accepts_widths_and_rejects_wrong_types(spark):
    trips = edge_trips(spark)
    widened = trips.withColumn("passenger_count", F.col("passenger_count").cast("int")).withColumn(
        "fare_amount", F.col("fare_amount").cast("float")
    )
    check_trip_schema(widened)
    with pytest.raises(TripSchemaError):
        check_trip_schema(trips.withColumn("tip_amount", F.col("tip_amount").cast("string")))
    with pytest.raises(TripSchemaError):
        check_trip_schema(trips.drop("tpep_dropoff_datetime"))
    with pytest.raises(TripSchemaError):
        check_trip_schema(trips.withColumn("PULocationID", F.col("PULocationID").cast("double")))


def test_report_suite_writes_four_outputs_and_reruns_cleanly(spark, sf001, scratch, capsys):
    root = f"{scratch}/run"
    land_taxi_inputs(spark, trips_at(spark, sf001), zones_at(spark, sf001), f"{root}/data", [sf001])
    trips_path, zones_path = landed_path(f"{root}/data", "trip_records"), landed_path(f"{root}/data", "taxi_zones")
    first = {r.output_name: r.row_count for r in jobs.run_report_suite(spark, trips_path, zones_path, f"{root}/out").collect()}
    second = {r.output_name: r.row_count for r in jobs.run_report_suite(spark, trips_path, zones_path, f"{root}/out", show=False).collect()}
    trips, zones = trips_at(spark, sf001), zones_at(spark, sf001)
    assert first == second == {
        "q1_long_trips": reports.long_trips(trips).count(),
        "q2_avg_fare_by_zone": reports.avg_fare_by_zone(trips, zones).count(),
        "q3_revenue_by_borough": reports.revenue_by_borough(trips, zones).count(),
        "q4_max_tip_per_day": reports.max_tip_per_day(trips).count(),
    }
    q3 = spark.read.parquet(f"{root}/out/q3_revenue_by_borough.parquet")
    assert q3.schema["total_revenue"].dataType == T.DecimalType(15, 2)
    assert isinstance(q3.first().total_revenue, Decimal)
    shown = capsys.readouterr().out
    assert "duration_minutes" in shown and "average_fare" in shown and "max_tip" not in shown.split("trip_date")[0][-20:]


def test_long_trips_output_is_written_in_order(spark, sf001, scratch):
    out = jobs.long_trips_job(spark, f"{sf001}/trip_records.parquet", scratch, show=False)
    parts = sorted(p for p in os.listdir(out) if p.endswith(".parquet"))
    durations = []
    for p in parts:
        durations += pq.read_table(f"{out}/{p}", columns=["duration_minutes"]).column(0).to_pylist()
    non_null = [d for d in durations if d is not None]
    assert non_null == sorted(non_null, reverse=True)
    assert durations[len(non_null):] == [None] * (len(durations) - len(non_null))


def test_job_previews_equal_the_report_heads(spark, sf01, scratch):
    trips_path = f"{sf01}/trip_records.parquet"
    trips = trips_at(spark, sf01)
    out = jobs.long_trips_job(spark, trips_path, scratch, show=False)
    preview = jobs.long_trips_preview_from(spark.read.parquet(out)).collect()
    head = reports.long_trips(trips).limit(20).collect()
    assert [r.duration_minutes for r in preview] == [r.duration_minutes for r in head]
    out = jobs.max_tip_job(spark, trips_path, scratch, show=False)
    shown = jobs.max_tip_preview_from(trips, spark.read.parquet(out)).collect()
    first = reports.max_tip_trips(trips).limit(20).collect()
    assert [tuple(r) for r in shown] == [tuple(r) for r in first]


def test_zone_fare_preview_prints_names_in_full(spark, scratch, capsys):
    long_name = "Old Granite Quarry Industrial Park and Waterfront Rail Yards (Piers 9, 10 and 11)"
    zones = edge_zones(spark, [("1", "Kingsgate", long_name, "Outer Zone"), ("2", "Harbor", "Elm Row", "Core Zone")])
    trips = edge_trips(spark).drop("trip_id")
    trips_path, zones_path = f"{scratch}/trips.parquet", f"{scratch}/zones.csv"
    write_parquet(trips, trips_path)
    write_zone_csv(zones, zones_path)
    jobs.avg_fare_job(spark, trips_path, zones_path, f"{scratch}/out")
    assert long_name in capsys.readouterr().out
    jobs.long_trips_job(spark, trips_path, f"{scratch}/out")
    printed = capsys.readouterr().out
    assert "duration_minutes" in printed and "tpep_pickup_datetime" in printed
