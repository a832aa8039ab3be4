"""Report semantics on hand-built rows, with ANSI mode on and off."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from farebox.functions.columns import duration_minutes, zone_key
from farebox.operators.lookup import clean_zone_lookup
from farebox.operators.ranking import rows_at_group_max, top_k_with_ties
from farebox.plans import reports, summaries
from tests.fixtures import edge_trips, edge_zones, trip


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def session(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", before)


def test_long_trips_bounds_order_and_truncation(session):
    rows = reports.long_trips(edge_trips(session)).select("trip_id", "duration_minutes").collect()
    assert [(r.trip_id, r.duration_minutes) for r in rows] == [(2, 45), (1, 30), (5, -1), (6, None)]


def test_long_trips_keeps_every_input_column(session):
    result = reports.long_trips(edge_trips(session))
    assert result.columns == edge_trips(session).columns + ["duration_minutes"]


def test_avg_fare_by_zone_merges_names_and_drops_unmatched(session):
    rows = reports.avg_fare_by_zone(edge_trips(session), edge_zones(session)).collect()
    assert [tuple(r) for r in rows] == [("Park", "South", 25.0), ("Harbor", "North", 5.0), ("Park", "East", None)]


def test_revenue_by_borough_rounds_after_summing(session):
    rows = reports.revenue_by_borough(edge_trips(session), edge_zones(session)).collect()
    assert [tuple(r) for r in rows] == [
        ("South", Decimal("60.00"), 3),
        ("North", Decimal("11.00"), 1),
        (None, Decimal("1.01"), 1),
        ("East", None, 1),
    ]
    schema = reports.revenue_by_borough(edge_trips(session), edge_zones(session)).schema
    assert schema["total_revenue"].dataType.simpleString() == "decimal(15,2)"


def test_revenue_overflow_becomes_null(session):
    huge = [trip(1, "2024-06-01 10:00:00", "2024-06-01 10:10:00", 1, 1, 1, 1, 1, 0, 1e13)]
    rows = reports.revenue_by_borough(edge_trips(session, huge), edge_zones(session)).collect()
    assert rows[0].total_revenue is None


def test_max_tip_per_day_keeps_null_day_and_null_maximum(session):
    rows = reports.max_tip_per_day(edge_trips(session)).collect()
    assert {(r.trip_date, r.max_tip) for r in rows} == {
        (date(2024, 6, 1), 5.0),
        (date(2024, 6, 2), None),
        (date(2024, 6, 3), 0.0),
        (None, 9.0),
    }


def test_max_tip_trips_keeps_ties_and_orders_by_day(session):
    rows = reports.max_tip_trips(edge_trips(session)).select("trip_id", "trip_date").collect()
    assert {r.trip_id for r in rows[:2]} == {1, 2}
    assert {r.trip_id for r in rows[2:]} == {5, 7}
    assert [r.trip_date for r in rows] == sorted(r.trip_date for r in rows)


def test_duration_truncates_toward_zero(session):
    df = edge_trips(session, [
        trip(1, "2024-06-01 10:00:00", "2024-06-01 10:01:29", 1, 1, 1, 1, 1, 0, 1),
        trip(2, "2024-06-01 10:01:30", "2024-06-01 10:00:00", 1, 1, 1, 1, 1, 0, 1),
        trip(3, "2024-03-10 01:30:00", "2024-03-10 03:45:00", 1, 1, 1, 1, 1, 0, 1),
    ])
    assert [r[0] for r in df.select(duration_minutes()).collect()] == [1, -1, 135]


def test_zone_key_reads_numbers_and_truncates(session):
    texts = ["7", " 7 ", "7.0", "7.9", "-7.9", "x", "", None, "NaN", "99999999999"]
    df = session.createDataFrame([(t,) for t in texts], "LocationID string")
    assert [r[0] for r in df.select(zone_key("LocationID")).collect()] == [7, 7, 7, 7, -7, None, None, None, None, None]


def test_clean_zone_lookup_keeps_both_rows_of_one_id(session):
    zones = edge_zones(session, [("7", "A", "Z1", "s"), ("7.0", "A", "Z2", "s"), ("y", "B", "Z3", "s")])
    rows = clean_zone_lookup(zones).orderBy("Zone").collect()
    assert [(r.LocationID, r.Zone) for r in rows] == [(7, "Z1"), (7, "Z2")]


def test_repeated_zone_id_repeats_the_trip(session):
    zones = edge_zones(session, [("1", "North", "Harbor", "s"), ("1.0", "North", "Harbor", "s")])
    trips = edge_trips(session, [trip(1, "2024-06-01 10:00:00", "2024-06-01 10:10:00", 1, 1, 1, 1, 10, 0, 12)])
    rows = reports.revenue_by_borough_unrounded(trips, zones, "PULocationID").collect()
    assert [(r.Borough, r.total_revenue, r.trip_count) for r in rows] == [("North", 24.0, 2)]
    enriched = summaries.trips_enriched(trips, zones)
    assert enriched.count() == 4  # two pickup matches times two drop-off matches


def test_trips_enriched_keeps_unmatched_trips(session):
    enriched = summaries.trips_enriched(edge_trips(session), edge_zones(session))
    assert enriched.count() == 7
    row = enriched.where("trip_id = 6").first()
    assert row.pickup_zone is None and row.dropoff_borough is None


def test_rows_at_group_max_drops_null_groups_and_values(session):
    df = session.createDataFrame(
        [("a", 1.0), ("a", 3.0), ("a", 3.0), ("b", None), (None, 5.0), ("c", 0.0)], "g string, v double"
    )
    rows = rows_at_group_max(df, ["g"], "v").collect()
    assert sorted((r.g, r.v) for r in rows) == [("a", 3.0), ("a", 3.0), ("c", 0.0)]


def test_top_k_with_ties_keeps_ties_and_handles_few_rows(session):
    df = session.createDataFrame([(v,) for v in [5.0, 4.0, 4.0, 4.0, 1.0, None]], "v double")
    assert sorted(r.v for r in top_k_with_ties(df, "v", 2).collect()) == [4.0, 4.0, 4.0, 5.0]
    assert len(top_k_with_ties(df, "v", 10).collect()) == 5


def test_top_pickup_zones_rank_counts_strictly_larger(session):
    zones = edge_zones(session, [(str(i), "B", f"Z{i}", "s") for i in range(1, 5)])
    rows = [trip(i, "2024-06-01 10:00:00", "2024-06-01 10:10:00", 1, 1, pu, pu, 1, 0, total)
            for i, (pu, total) in enumerate([(1, 10), (2, 10), (3, 5), (4, 1)])]
    ranked = summaries.top_pickup_zones_by_revenue(edge_trips(session, rows), zones, top=1).collect()
    assert sorted((r.Zone, r.revenue_rank) for r in ranked) == [("Z1", 1), ("Z2", 1)]


def test_zones_without_pickups_returns_non_numeric_ids(session):
    rows = summaries.zones_without_pickups(edge_trips(session), edge_zones(session)).collect()
    assert sorted(r.LocationID for r in rows) == ["5", "6", "x"]


def test_trip_duration_buckets_clamp(session):
    df = edge_trips(session, [
        trip(1, "2024-06-01 10:00:00", "2024-06-01 09:59:00", 1, 1, 1, 1, 1, 0, 1),
        trip(2, "2024-06-01 10:00:00", "2024-06-01 10:09:59", 1, 1, 1, 1, 3, 0, 1),
        trip(3, "2024-06-01 10:00:00", "2024-06-01 12:00:00", 1, 1, 1, 1, 5, 0, 1),
    ])
    rows = summaries.trip_duration_buckets(df).orderBy("duration_bucket").collect()
    assert [(r.duration_bucket, r.trip_count) for r in rows] == [(-1, 1), (0, 1), (12, 1)]


def test_passenger_share_sums_to_one(session):
    rows = summaries.passenger_count_distribution(edge_trips(session)).collect()
    assert abs(sum(r.share for r in rows) - 1.0) < 1e-12
    assert any(r.passenger_count is None for r in rows)


def test_month_totals_counts_distinct_rows_with_nulls_equal(session):
    rows = [trip(1, None, "2024-06-01 10:10:00", None, 1, 1, 1, 1, 0, 1)] * 3
    rows.append(trip(1, None, "2024-06-01 10:10:00", None, 1, 1, 1, 1, 0, -1))
    result = summaries.month_totals(edge_trips(session, rows).drop("trip_id")).first()
    assert (result.trip_count, result.distinct_rows) == (4, 2)


def test_plans_are_lazy_and_order_free_of_python(session):
    plan = reports.avg_fare_by_zone(edge_trips(session), edge_zones(session))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert plan.select(F.count(F.lit(1))).first()[0] == 3
