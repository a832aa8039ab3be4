"""Laws that hold between reports, and independence from how the input is split."""

from __future__ import annotations

from pyspark.sql import functions as F

from farebox.operators.lookup import attach_zone
from farebox.plans import quality, reports, summaries
from farebox.sources.tables import trips_at, zones_at


def test_borough_counts_add_up_to_the_joined_rows(spark, sf01):
    trips, zones = trips_at(spark, sf01), zones_at(spark, sf01)
    total = reports.revenue_by_borough(trips, zones).agg(F.sum("trip_count")).first()[0]
    assert total == attach_zone(trips, zones, "DOLocationID", {"Borough": "Borough"}).count()


def test_top_tip_pairs_equal_the_daily_maxima(spark, sf01):
    trips = trips_at(spark, sf01)
    pairs = {(r.trip_date, r.tip_amount) for r in reports.max_tip_trips(trips).select("trip_date", "tip_amount").distinct().collect()}
    maxima = {(r.trip_date, r.max_tip) for r in reports.max_tip_per_day(trips).collect() if r.trip_date is not None and r.max_tip is not None}
    assert pairs == maxima


def test_hourly_and_bucket_counts_cover_every_row(spark, sf01):
    trips = trips_at(spark, sf01)
    n = trips.count()
    assert summaries.hourly_pickups_by_zone(trips).agg(F.sum("trip_count")).first()[0] == n
    assert summaries.trip_duration_buckets(trips).agg(F.sum("trip_count")).first()[0] == n
    assert summaries.daily_trip_summary(trips).agg(F.sum("trip_count")).first()[0] == n


def test_quarantine_and_clean_rows_rebuild_the_input(spark, sf01, scratch):
    trips, zones = trips_at(spark, sf01), zones_at(spark, sf01)
    clean, quarantined = quality.quarantine_bad_trips(trips, zones, f"{scratch}/split")
    rebuilt = clean.unionByName(quarantined.drop("reasons"))
    assert rebuilt.count() == trips.count()
    assert rebuilt.exceptAll(trips).count() == 0 and trips.exceptAll(rebuilt).count() == 0
    assert quarantined.where(F.size("reasons") == 0).count() == 0


def test_quality_report_repeats_match_dedupe(spark, sf01):
    trips, zones = trips_at(spark, sf01), zones_at(spark, sf01)
    repeated = quality.trip_quality_report(trips, zones).where("rule = 'repeated_row'").first().violations
    assert repeated == trips.count() - quality.dedupe_trip_records(trips).count()


def test_repartitioning_the_input_changes_nothing(spark, sf01):
    trips, zones = trips_at(spark, sf01), zones_at(spark, sf01)
    shuffled = trips.repartition(7, "tip_amount")
    for build in (
        lambda t: reports.revenue_by_borough(t, zones),
        lambda t: reports.max_tip_per_day(t),
        lambda t: reports.max_tip_trips(t),
        lambda t: summaries.month_totals(t).drop("total_revenue", "avg_fare"),
    ):
        a, b = build(trips), build(shuffled)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
