"""Approximate summaries and samples of the trip month.

Sketch-based aggregates (HyperLogLog++ for distinct counts, Greenwald-Khanna
style quantile summaries for percentiles) merge partial states from every
task, so they run in one pass with a tiny shuffle whatever the data size or
skew.  Samples are Bernoulli draws per row, seeded, so a rerun over the same
input gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.columns import duration_minutes, trip_date
from farebox.operators.lookup import Measure, attach_zone, clean_zone_lookup, bounded_broadcast, zone_rollup
from farebox.schema import TRIP_COLUMNS
from farebox.sources.tables import trips_at, zones_at

# Relative standard deviation of the distinct-count sketch (5% tolerance is 5 sigma).
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most 1 / accuracy of the group size
# (0.1%, a tenth of the 1% the estimates are allowed).
QUANTILE_ACCURACY = 1_000
DEFAULT_SEED = 20240601


def approx_distinct_trips_per_day(trips: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact rows and estimated distinct rows (all columns, nulls equal) per pickup day.

    The sketch takes a 64-bit hash of the whole row and its nulls, which
    is cheaper to feed than the row itself; at 64 bits, hash collisions are
    far below the sketch's own error.
    """
    columns = [c for c in TRIP_COLUMNS if c in trips.columns]
    return trips.groupBy(trip_date().alias("trip_date")).agg(
        F.count(F.lit(1)).alias("trip_rows"),
        F.approx_count_distinct(F.xxhash64(*columns, *[F.col(c).isNull() for c in columns]), rsd).alias("approx_distinct_trips"),
    )


def approx_fare_quantiles_by_borough(trips: DataFrame, zones: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact matched trips and estimated median, 90th and 99th percentile fare per pickup borough.

    Quantile sketches cannot be merged through the lookup after a per-id
    aggregation, so each trip is tagged with its borough through a
    size-checked broadcast join; the sketch then aggregates map-side.
    """
    tagged = attach_zone(trips.select("PULocationID", "fare_amount"), zones, "PULocationID", {"Borough": "Borough"})
    q = F.percentile_approx("fare_amount", [0.5, 0.9, 0.99], accuracy)
    agg = tagged.groupBy("Borough").agg(F.count(F.lit(1)).alias("trip_count"), q.alias("_q"))
    return agg.select(
        "Borough", "trip_count", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def approx_median_duration_by_zone(trips: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact trip count and estimated median duration in minutes per pickup zone id."""
    return trips.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.percentile_approx(duration_minutes(), 0.5, accuracy).alias("median_duration_minutes"),
    )


def approx_top_zone_pairs(trips: DataFrame, top: int = 20) -> DataFrame:
    """The busiest (pickup id, drop-off id) pairs with their trip counts.

    The pair space is bounded by the zone domain (ids squared), not by the
    data, so the counts are computed exactly with partial aggregation; the
    result therefore meets any counting-error bound.  The cut is a bounded
    top-k, with ids as tie-breakers.
    """
    counts = trips.groupBy("PULocationID", "DOLocationID").agg(F.count(F.lit(1)).alias("trip_count"))
    return counts.orderBy(F.desc("trip_count"), "PULocationID", "DOLocationID").limit(top)


def sample_trips(trips: DataFrame, fraction: float = 0.01, seed: int = DEFAULT_SEED) -> DataFrame:
    """Each row kept independently with probability ``fraction``; seeded for repeatability."""
    return trips.sample(withReplacement=False, fraction=fraction, seed=seed)


def stratified_sample_by_borough(trips: DataFrame, zones: DataFrame, per_borough: int = 1000, seed: int = DEFAULT_SEED) -> DataFrame:
    """About ``per_borough`` trips per pickup borough: each kept with probability min(1, per_borough / n).

    Borough sizes are counted per zone id and merged through the lookup; the
    per-borough rate is then attached to each zone row and the zones to each
    trip through a size-checked broadcast, so the draw is a map-side filter.
    No fraction table passes through the driver.
    """
    sizes = zone_rollup(trips, zones, "PULocationID", {"Borough": "Borough"}, {"n": Measure("count")})
    rates = sizes.select(
        F.col("Borough").alias("_b"), F.least(F.lit(1.0), F.lit(float(per_borough)) / F.col("n")).alias("_rate")
    )
    keyed = clean_zone_lookup(zones).select(F.col("LocationID").alias("_zone_id"), "Borough")
    zone_rates = keyed.join(rates, keyed["Borough"].eqNullSafe(rates["_b"]), "inner").select(
        "_zone_id", F.col("Borough").alias("pickup_borough"), "_rate"
    )
    # One rate per zone row at most, so counting the lookup spares a pass over the trips.
    zone_rates = bounded_broadcast(zone_rates, no_larger_than=keyed)
    # Draw before the join, on the scan's own partitioning, so a retried task draws the same numbers.
    drawn = trips.withColumn("_draw", F.rand(seed))
    tagged = drawn.join(zone_rates, drawn["PULocationID"] == zone_rates["_zone_id"], "inner")
    kept = tagged.where(F.col("_draw") < F.col("_rate"))
    return kept.select(*trips.columns, "pickup_borough")


def approx_distinct_trips_per_day_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_trips_per_day(trips_at(spark, data_dir))


def approx_fare_quantiles_by_borough_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_fare_quantiles_by_borough(trips_at(spark, data_dir), zones_at(spark, data_dir))


def approx_median_duration_by_zone_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_median_duration_by_zone(trips_at(spark, data_dir))


def approx_top_zone_pairs_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_top_zone_pairs(trips_at(spark, data_dir))


def sample_trips_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return sample_trips(trips_at(spark, data_dir))


def stratified_sample_by_borough_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return stratified_sample_by_borough(trips_at(spark, data_dir), zones_at(spark, data_dir))
