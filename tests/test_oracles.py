"""Every plan that has a DuckDB statement of its result matches it on the test tables."""

from __future__ import annotations

import pytest

from farebox.plans import arrivals, billing, fleet, io, primitives, quality, reports, summaries
from farebox.streaming import jobs as streaming
from tests.duck import assert_same_rows

CASES = [
    (reports.long_trips_at, reports.LONG_TRIPS_SQL),
    (reports.avg_fare_by_zone_at, reports.AVG_FARE_BY_ZONE_SQL),
    (reports.revenue_by_borough_at, reports.REVENUE_BY_BOROUGH_SQL),
    (reports.revenue_by_borough_preview_at, reports.REVENUE_BY_BOROUGH_PREVIEW_SQL),
    (reports.max_tip_per_day_at, reports.MAX_TIP_PER_DAY_SQL),
    (reports.max_tip_trips_at, reports.MAX_TIP_TRIPS_SQL),
    (summaries.trips_enriched_at, summaries.TRIPS_ENRICHED_SQL),
    (summaries.borough_flow_matrix_at, summaries.BOROUGH_FLOW_MATRIX_SQL),
    (summaries.daily_revenue_by_borough_at, summaries.DAILY_REVENUE_BY_BOROUGH_SQL),
    (summaries.daily_trip_summary_at, summaries.DAILY_TRIP_SUMMARY_SQL),
    (summaries.hourly_pickups_by_zone_at, summaries.HOURLY_PICKUPS_BY_ZONE_SQL),
    (summaries.revenue_by_payment_type_at, summaries.REVENUE_BY_PAYMENT_TYPE_SQL),
    (summaries.revenue_by_rate_code_at, summaries.REVENUE_BY_RATE_CODE_SQL),
    (summaries.max_fare_trips_per_zone_at, summaries.MAX_FARE_TRIPS_PER_ZONE_SQL),
    (summaries.top_pickup_zones_by_revenue_at, summaries.TOP_PICKUP_ZONES_BY_REVENUE_SQL),
    (summaries.long_trips_by_pickup_borough_at, summaries.LONG_TRIPS_BY_PICKUP_BOROUGH_SQL),
    (summaries.tip_rate_by_pickup_borough_at, summaries.TIP_RATE_BY_PICKUP_BOROUGH_SQL),
    (summaries.zone_pair_durations_at, summaries.ZONE_PAIR_DURATIONS_SQL),
    (summaries.airport_trips_daily_at, summaries.AIRPORT_TRIPS_DAILY_SQL),
    (summaries.zones_without_pickups_at, summaries.ZONES_WITHOUT_PICKUPS_SQL),
    (summaries.trip_duration_buckets_at, summaries.TRIP_DURATION_BUCKETS_SQL),
    (summaries.passenger_count_distribution_at, summaries.PASSENGER_COUNT_DISTRIBUTION_SQL),
    (summaries.fare_per_mile_by_borough_at, summaries.FARE_PER_MILE_BY_BOROUGH_SQL),
    (summaries.vendor_daily_summary_at, summaries.VENDOR_DAILY_SUMMARY_SQL),
    (summaries.longest_trip_per_day_at, summaries.LONGEST_TRIP_PER_DAY_SQL),
    (summaries.hourly_avg_fare_by_borough_at, summaries.HOURLY_AVG_FARE_BY_BOROUGH_SQL),
    (summaries.max_tip_per_day_by_borough_at, summaries.MAX_TIP_PER_DAY_BY_BOROUGH_SQL),
    (summaries.refund_totals_by_borough_at, summaries.REFUND_TOTALS_BY_BOROUGH_SQL),
    (summaries.revenue_components_by_borough_at, summaries.REVENUE_COMPONENTS_BY_BOROUGH_SQL),
    (summaries.weekday_hour_profile_at, summaries.WEEKDAY_HOUR_PROFILE_SQL),
    (summaries.top_trips_by_distance_at, summaries.TOP_TRIPS_BY_DISTANCE_SQL),
    (summaries.avg_fare_by_dropoff_zone_at, summaries.AVG_FARE_BY_DROPOFF_ZONE_SQL),
    (summaries.revenue_by_pickup_borough_at, summaries.REVENUE_BY_PICKUP_BOROUGH_SQL),
    (summaries.month_totals_at, summaries.MONTH_TOTALS_SQL),
    (summaries.speed_by_hour_and_borough_at, summaries.SPEED_BY_HOUR_AND_BOROUGH_SQL),
    (summaries.zone_top_destinations_at, summaries.ZONE_TOP_DESTINATIONS_SQL),
    (summaries.payment_mix_by_borough_at, summaries.PAYMENT_MIX_BY_BOROUGH_SQL),
    (summaries.congestion_surcharge_daily_at, summaries.CONGESTION_SURCHARGE_DAILY_SQL),
    (quality.dedupe_trip_records_at, quality.DEDUPE_TRIP_RECORDS_SQL),
    (quality.trip_quality_report_at, quality.TRIP_QUALITY_REPORT_SQL),
    (quality.quarantine_bad_trips_at, quality.QUARANTINE_BAD_TRIPS_SQL),
    (quality.clean_zone_lookup_at, quality.CLEAN_ZONE_LOOKUP_SQL),
    (io.read_trip_records_at, io.READ_TRIP_RECORDS_SQL),
    (io.read_zone_csv_at, io.READ_ZONE_CSV_SQL),
    (io.write_result_overwrite_at, io.WRITE_RESULT_OVERWRITE_SQL),
    (io.land_taxi_inputs_at, io.LAND_TAXI_INPUTS_SQL),
    (io.daily_trip_store_at, io.DAILY_TRIP_STORE_SQL),
    (arrivals.late_record_days_at, arrivals.LATE_RECORD_DAYS_SQL),
    (arrivals.trips_with_arrival_at, arrivals.TRIPS_WITH_ARRIVAL_SQL),
    (billing.fare_outlier_trips_at, billing.FARE_OUTLIER_TRIPS_SQL),
    (fleet.shared_ride_potential_at, fleet.SHARED_RIDE_POTENTIAL_SQL),
    (fleet.zone_taxi_balance_at, fleet.ZONE_TAXI_BALANCE_SQL),
    (fleet.taxis_on_trip_by_hour_at, fleet.TAXIS_ON_TRIP_BY_HOUR_SQL),
    (streaming.streaming_revenue_by_borough_at, streaming.STREAMING_REVENUE_BY_BOROUGH_SQL),
    (streaming.streaming_avg_fare_by_zone_at, streaming.STREAMING_AVG_FARE_BY_ZONE_SQL),
    (streaming.streaming_max_tip_per_day_at, streaming.STREAMING_MAX_TIP_PER_DAY_SQL),
    (streaming.streaming_hourly_pickups_at, streaming.STREAMING_HOURLY_PICKUPS_SQL),
    (streaming.streaming_daily_borough_upsert_at, streaming.STREAMING_DAILY_BOROUGH_UPSERT_SQL),
    (streaming.streaming_long_trips_append_at, streaming.STREAMING_LONG_TRIPS_APPEND_SQL),
    (streaming.streaming_dedupe_trips_at, streaming.STREAMING_DEDUPE_TRIPS_SQL),
    (primitives.filter_conjunction_at, primitives.FILTER_CONJUNCTION_SQL),
    (primitives.project_alias_at, primitives.PROJECT_ALIAS_SQL),
    (primitives.join_pickup_zone_at, primitives.JOIN_PICKUP_ZONE_SQL),
    (primitives.join_dropoff_zone_at, primitives.JOIN_DROPOFF_ZONE_SQL),
    (primitives.agg_avg_at, primitives.AGG_AVG_SQL),
    (primitives.agg_sum_count_at, primitives.AGG_SUM_COUNT_SQL),
    (primitives.agg_max_at, primitives.AGG_MAX_SQL),
    (primitives.sort_desc_top_k_at, primitives.SORT_DESC_TOP_K_SQL),
    (primitives.sort_asc_top_k_at, primitives.SORT_ASC_TOP_K_SQL),
    (primitives.duration_minutes_at, primitives.DURATION_MINUTES_SQL),
    (primitives.trip_date_at, primitives.TRIP_DATE_SQL),
    (primitives.cast_decimal_at, primitives.CAST_DECIMAL_SQL),
    (primitives.ingest_dataset_at, primitives.INGEST_DATASET_SQL),
    (primitives.file_inventory_at, primitives.FILE_INVENTORY_SQL),
]


@pytest.mark.parametrize("plan,sql", CASES, ids=[plan.__name__.removesuffix("_at") for plan, _ in CASES])
def test_plan_matches_statement(spark, sf01, plan, sql):
    assert_same_rows(plan(spark, sf01), sql, sf01)


@pytest.mark.parametrize(
    "plan,sql",
    [
        (reports.long_trips_at, reports.LONG_TRIPS_SQL),
        (reports.max_tip_trips_at, reports.MAX_TIP_TRIPS_SQL),
        (summaries.borough_flow_matrix_at, summaries.BOROUGH_FLOW_MATRIX_SQL),
        (quality.trip_quality_report_at, quality.TRIP_QUALITY_REPORT_SQL),
        (summaries.month_totals_at, summaries.MONTH_TOTALS_SQL),
    ],
    ids=["long_trips", "max_tip_trips", "borough_flow_matrix", "trip_quality_report", "month_totals"],
)
def test_plans_match_on_smallest_tables(spark, sf001, plan, sql):
    assert_same_rows(plan(spark, sf001), sql, sf001)
