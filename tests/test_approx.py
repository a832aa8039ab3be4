"""Approximate summaries and samples against exact, brute-force answers."""

from __future__ import annotations

import math


from farebox.functions.columns import duration_minutes, trip_date
from farebox.operators.lookup import attach_zone
from farebox.plans import approx
from farebox.schema import TRIP_COLUMNS
from farebox.sources.tables import trips_at, zones_at


def test_distinct_estimate_within_five_percent(spark, sf01):
    trips = trips_at(spark, sf01)
    got = {r.trip_date: (r.trip_rows, r.approx_distinct_trips) for r in approx.approx_distinct_trips_per_day(trips).collect()}
    exact = trips.distinct().groupBy(trip_date().alias("d")).count().collect()
    rows = trips.groupBy(trip_date().alias("d")).count().collect()
    assert {r.d: r["count"] for r in rows} == {d: v[0] for d, v in got.items()}
    for r in exact:
        assert abs(got[r.d][1] - r["count"]) <= 0.05 * r["count"]


def _rank_band_ok(values: list[float], q: float, got: float, slack: float = 0.01) -> bool:
    """Whether some occurrence of `got` in the sorted values has a rank within slack*n of q*n."""
    values = sorted(values)
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - q * n) <= slack * n + 1 for r in ranks)


def test_fare_quantiles_within_rank_band(spark, sf01):
    trips, zones = trips_at(spark, sf01), zones_at(spark, sf01)
    result = approx.approx_fare_quantiles_by_borough(trips, zones).collect()
    tagged = attach_zone(trips, zones, "PULocationID", {"Borough": "Borough"}).select("Borough", "fare_amount").toPandas()
    for r in result:
        group = tagged[tagged.Borough.isna()] if r.Borough is None else tagged[tagged.Borough == r.Borough]
        assert r.trip_count == len(group)
        fares = group.fare_amount.dropna().tolist()
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_band_ok(fares, q, v), (r.Borough, q, v)


def test_median_duration_within_rank_band(spark, sf01):
    trips = trips_at(spark, sf01)
    result = {r.PULocationID: r for r in approx.approx_median_duration_by_zone(trips).collect()}
    pdf = trips.select("PULocationID", duration_minutes().alias("d")).toPandas()
    for zone, group in pdf.groupby("PULocationID"):
        r = result[zone]
        assert r.trip_count == len(group)
        assert _rank_band_ok(group.d.tolist(), 0.5, r.median_duration_minutes)


def test_top_zone_pairs_meet_the_error_bounds(spark, sf01):
    trips = trips_at(spark, sf01)
    n = trips.count()
    got = {(r.PULocationID, r.DOLocationID): r.trip_count for r in approx.approx_top_zone_pairs(trips).collect()}
    exact = {(r.PULocationID, r.DOLocationID): r["count"] for r in trips.groupBy("PULocationID", "DOLocationID").count().collect()}
    assert len(got) == min(20, len(exact))
    for pair, c in got.items():
        assert abs(c - exact[pair]) <= 0.001 * n
    twentieth = sorted(exact.values(), reverse=True)[19]
    for pair, c in exact.items():
        if c > twentieth + 0.002 * n:
            assert pair in got


def test_sample_size_and_repeatability(spark, sf01):
    trips = trips_at(spark, sf01)
    n, f = trips.count(), 0.01
    sample = approx.sample_trips(trips, f, seed=9)
    k = sample.count()
    assert abs(k - n * f) <= 5 * math.sqrt(n * f * (1 - f)) + 1
    assert sample.columns == trips.columns
    assert sample.exceptAll(trips).count() == 0
    assert sorted(map(tuple, sample.collect()), key=str) == sorted(map(tuple, approx.sample_trips(trips, f, seed=9).collect()), key=str)


def test_stratified_sample_per_borough(spark, sf01):
    trips, zones = trips_at(spark, sf01), zones_at(spark, sf01)
    sample = approx.stratified_sample_by_borough(trips, zones, per_borough=1000)
    assert sample.columns == TRIP_COLUMNS + ["pickup_borough"]
    sizes = {r.Borough: r["count"] for r in attach_zone(trips, zones, "PULocationID", {"Borough": "Borough"}).groupBy("Borough").count().collect()}
    kept = {r.pickup_borough: r["count"] for r in sample.groupBy("pickup_borough").count().collect()}
    for borough, n in sizes.items():
        f = min(1.0, 1000 / n)
        k = kept.get(borough, 0)
        assert abs(k - n * f) <= 5 * math.sqrt(n * f * (1 - f)) + 1, (borough, n, k)
        if n <= 1000:
            assert k == n
