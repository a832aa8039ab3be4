"""The command line runs the landing, the report suite, the inventory and a streaming job."""

from __future__ import annotations

import os

from farebox.__main__ import main
from farebox.plans import reports
from farebox.sources.tables import trips_at


def test_land_suite_inventory_and_stream(spark, sf001, scratch, capsys):
    root, out = f"{scratch}/data", f"{scratch}/out"
    assert main(["land", "--trips", f"{sf001}/trip_records.parquet", "--zones", f"{sf001}/taxi_zones.parquet", "--root", root]) == 0
    assert main(["suite", "--trips", f"{root}/trip_records.parquet", "--zones", f"{root}/taxi_zones.csv", "--out", out]) == 0
    assert sorted(p for p in os.listdir(out) if not p.startswith(".")) == [
        "q1_long_trips.parquet", "q2_avg_fare_by_zone.parquet", "q3_revenue_by_borough.parquet", "q4_max_tip_per_day.parquet",
    ]
    assert main(["inventory", "--root", root]) == 0
    printed = capsys.readouterr().out
    assert "trip_records" in printed and "taxi_zones" in printed
    sink = f"{scratch}/stream-out"
    args = ["stream", "--job", "long_trips_append", "--source", f"{root}/trip_records.parquet", "--sink", sink, "--checkpoint", f"{scratch}/ck", "--once"]
    assert main(args) == 0
    assert spark.read.parquet(sink).count() == reports.long_trips(trips_at(spark, sf001)).count()
