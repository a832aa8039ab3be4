"""Physical plans: filters reach the scan, only needed columns are read, lookups broadcast, no Python."""

from __future__ import annotations

from farebox.plans import approx, quality, reports, summaries
from farebox.sources.tables import trips_at, zones_at


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _assert_no_python(text: str) -> None:
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert marker not in text


def test_long_trips_pushes_its_filter_into_the_scan(spark, sf001):
    text = _plan(reports.long_trips(trips_at(spark, sf001)))
    # Scan metadata is abbreviated in plan strings, so check the head of the pushed list.
    assert "PushedFilters: [IsNotNull(passenger_count), IsNotNull(trip_distance), GreaterThan(passenger_count,2)" in text
    _assert_no_python(text)


def test_zone_reports_read_only_the_columns_they_need(spark, sf001):
    trips, zones = trips_at(spark, sf001), zones_at(spark, sf001)
    text = _plan(reports.revenue_by_borough(trips, zones))
    assert "ReadSchema: struct<DOLocationID:int,total_amount:double>" in text
    assert "ReadSchema: struct<LocationID:string,Borough:string>" in text
    text = _plan(reports.avg_fare_by_zone(trips, zones))
    assert "ReadSchema: struct<PULocationID:int,fare_amount:double>" in text


def test_zone_rollup_aggregates_before_the_join(spark, sf001):
    df = reports.revenue_by_borough_unrounded(trips_at(spark, sf001), zones_at(spark, sf001))
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    # The trip-side aggregate sits below the join; the zone-side aggregate above it.
    assert optimized.index("Join Inner") < optimized.rindex("Aggregate [DOLocationID")


def test_row_level_lookups_broadcast_the_checked_side(spark, sf001):
    df = summaries.trips_enriched(trips_at(spark, sf001), zones_at(spark, sf001))
    text = _plan(df)
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text
    _assert_no_python(text)


def test_no_plan_calls_python(spark, sf001):
    trips, zones = trips_at(spark, sf001), zones_at(spark, sf001)
    for df in (
        reports.max_tip_trips(trips),
        summaries.borough_flow_matrix(trips, zones),
        summaries.top_trips_by_distance(trips),
        quality.trip_quality_report(trips, zones),
        approx.approx_fare_quantiles_by_borough(trips, zones),
        approx.stratified_sample_by_borough(trips, zones),
    ):
        _assert_no_python(_plan(df))


def test_preview_is_a_bounded_top_k(spark, sf001):
    text = _plan(reports.long_trips_preview(trips_at(spark, sf001)))
    assert "TakeOrderedAndProject" in text


def test_global_sort_spreads_identical_copies(spark):
    from pyspark.sql import functions as F

    from farebox.operators.ranking import descending_with_tiebreak

    # One value repeated in a third of the rows, with no column to tell the copies apart.
    df = spark.range(0, 60000, numPartitions=6).select(
        F.when(F.col("id") % 3 == 0, F.lit(5)).otherwise(F.col("id") % 500).alias("v"), F.lit(1).alias("w")
    )
    ordered = df.repartition(6).orderBy(*descending_with_tiebreak("v", ["w"]))
    # Small test data would otherwise be coalesced into one partition, hiding the split.
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = ordered.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert sum(sizes) == 60000
    assert max(sizes) < 0.25 * 60000
