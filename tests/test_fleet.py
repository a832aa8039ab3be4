"""Sharing, balance, taxis on duty, lateness and unusual fares on small made-up trips."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from farebox.operators.quantiles import exact_quantile, ranked_values
from farebox.plans import arrivals, billing, fleet
from tests.fixtures import edge_trips, trip

START = datetime(2024, 6, 1, 23, 50)


def at(seconds: int) -> str:
    return (START + timedelta(seconds=int(seconds))).isoformat(" ")


def most_pairs(times: list[int]) -> int:
    """The largest number of pairs at most 300 apart, trying every choice for the first trip."""
    if len(times) < 2:
        return 0
    first, *rest = times
    return max([most_pairs(rest)] + [1 + most_pairs(rest[:i] + rest[i + 1 :]) for i, t in enumerate(rest) if t - first <= 300])


def test_shared_rides_equal_the_best_matching(spark):
    rng = np.random.default_rng(8)
    rows = [trip(i, at(t), at(t + 60), 1, 1, int(pu), int(do), 5, 0, 5) for i, (t, pu, do) in enumerate(zip(rng.integers(0, 3000, 45), rng.integers(1, 4, 45), rng.integers(1, 3, 45), strict=True))]
    routes = defaultdict(list)
    for r in rows:
        routes[r[8], r[9]].append(int((r[2] - START).total_seconds()))
    want = Counter()
    for (pu, _), times in routes.items():
        want[pu] += most_pairs(sorted(times))
    found = fleet.shared_ride_potential(edge_trips(spark, rows + rows[:9])).collect()
    assert {r["PULocationID"]: r["rides_saved"] for r in found} == dict(want) and sum(r["trip_count"] for r in found) == 45


def test_sharing_across_midnight_without_zone_or_time(spark):
    rows = [trip(i, at(240 * i), None, 1, 1, 1, 2, 5, 0, 5) for i in range(4)] + [trip(9, at(1020), None, 1, 1, 1, 2, 5, 0, 5), trip(10, at(1321), None, 1, 1, 1, 2, 5, 0, 5)]
    rows += [trip(20 + i, at(0), None, 1, 1, 1, None, 5, 0, 5) for i in range(2)] + [trip(30 + i, None, None, 1, 1, 7, 7, 5, 0, 5) for i in range(2)]
    found = {r["PULocationID"]: tuple(r)[1:] for r in fleet.shared_ride_potential(edge_trips(spark, rows)).collect()}
    assert found == {1: (8, 2, 0.25), 7: (2, 0, 0.0)}


def test_balance_laws(spark, sf001):
    trips = spark.read.parquet(f"{sf001}/trip_records.parquet")
    rows = fleet.zone_taxi_balance(trips).toPandas()
    assert rows["pickups"].sum() == rows["dropoffs"].sum() == trips.count()
    assert rows.sort_values("hour_start").groupby("zone_id")["balance"].last().sum() == 0


def test_taxis_on_trip_equal_a_count_of_every_second(spark):
    rng = np.random.default_rng(9)
    spans = [(int(b), int(b + d)) for b, d in zip(rng.integers(0, 9000, 30), rng.integers(-50, 4000, 30), strict=True)] + [(600, 4200), (4200, 7800), (20000, 40000)]
    rows = [trip(i, at(b), at(e), 1, 1, 1, 2, 5, 0, 5) for i, (b, e) in enumerate(spans)]
    level = Counter(t for b, e in spans for t in range(b, e))
    peak, total = Counter(), Counter()
    for t, n in level.items():
        hour = (START + timedelta(seconds=t)).replace(minute=0, second=0)
        peak[hour], total[hour] = max(peak[hour], n), total[hour] + n
    found = {r["hour_start"]: (r["peak_trips"], r["avg_trips"]) for r in fleet.taxis_on_trip_by_hour(edge_trips(spark, rows + rows[:5])).collect()}
    assert found == {h: (peak[h], pytest.approx(total[h] / 3600)) for h in peak}


@pytest.mark.parametrize("percent", [1, 50, 99, 100])
def test_exact_quantiles_equal_a_sorted_list(spark, percent):
    rng = np.random.default_rng(percent)
    rows = [(k, int(v)) for k in (None, "a", "b", "c") for v in rng.integers(0, 40, {"a": 100, "b": 7, "c": 1}.get(k, 200))]
    df = spark.createDataFrame([*rows, ("a", None), ("d", None)], "k string, v long")
    found = ranked_values(df, [F.col("k")], F.col("v")).groupBy("k").agg(exact_quantile(percent).alias("q"))
    want = {k: sorted(v for g, v in rows if g == k)[-(-percent * sum(g == k for g, _ in rows) // 100) - 1] for k in {k for k, _ in rows}}
    assert {r["k"]: r["q"] for r in found.collect()} == want | {"d": None}


def test_fare_outliers_with_even_counts_null_rates_and_repeated_rows(spark):
    fares = [(None, 1.2, 10), (None, 1.9, 11), (None, 1.5, 31), (None, 1.5, 31), (2, 1.5, 31), (1, 3.0, 10), (1, 3.9, 10), (1, 3.9, 30), (1, 3.9, 30.5), (1, 3.1, -99), (1, 4.0, 99)]
    rows = [trip(i, at(0), at(60), 1, d, 1, 2, f, 0, f, RatecodeID=r) for i, (r, d, f) in enumerate(fares)]
    found = billing.fare_outlier_trips(edge_trips(spark, [*rows, rows[8], *[rows[5]] * 3])).collect()
    assert sorted((r["trip_id"], r["usual_fare"]) for r in found) == [(8, 10.0), (8, 10.0)]


LOG = "received_at timestamp_ntz, tpep_pickup_datetime timestamp_ntz, PULocationID long, store_and_fwd_flag string"


def test_lateness_before_pickup_and_without_flag(spark):
    rows = [(START + timedelta(seconds=s), START, 1, flag) for s, flag in [(-90, None), (89, "N"), (60 * 500, "Y"), (60 * 500, "y")]]
    assert [tuple(r)[1:] for r in arrivals.late_record_days(spark.createDataFrame(rows, LOG)).collect()] == [(4, 1, 500, 500)]


def test_each_delivery_is_used_once(spark, scratch):
    rows = [trip(i, at(0), at(end), 1, 1, zone, 2, 5, 0, 5, store_and_fwd_flag=flag) for i, (end, zone, flag) in enumerate([(900, 1, None), (300, 1, None), (600, 1, None), (60, 1, "N"), (60, 3, "N")])]
    log = [(START + timedelta(hours=h), START, zone, flag) for h, zone, flag in [(5, 1, None), (2, 1, None), (9, 1, "N"), (3, 1, "N"), (1, 4, "N")]]
    found, left = arrivals.trips_with_arrival(edge_trips(spark, rows), spark.createDataFrame(log, LOG), f"{scratch}/matched")
    hours = {r["trip_id"]: r["received_at"] and (r["received_at"] - START).total_seconds() / 3600 for r in found.collect()}
    assert hours == {0: None, 1: 2, 2: 5, 3: 3, 4: None}
    assert found.columns == [*edge_trips(spark).columns, "received_at"]
    assert sorted(map(tuple, left.collect())) == sorted([log[2], log[4]])


def test_trips_and_deliveries_are_shuffled_once(spark, scratch, monkeypatch):
    plans, write = [], arrivals.write_parquet
    monkeypatch.setattr(arrivals, "write_parquet", lambda df, *a, **k: plans.append(df._jdf.queryExecution().executedPlan().toString()) or write(df, *a, **k))
    trips = edge_trips(spark, [trip(1, "2024-06-01 08:00:00", "2024-06-01 08:30:00", 1, 1, 5, 6, 5, 0, 6)])
    arrivals.trips_with_arrival(trips, spark.createDataFrame([], LOG), f"{scratch}/matched")
    assert [p.count("Exchange ") for p in plans] == [1]
