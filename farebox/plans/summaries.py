"""Summaries of the trip month: by day, hour, zone, borough, payment, rate and vendor.

Every summary is a grouped aggregation with partial aggregation before the
shuffle.  Summaries by zone name or borough aggregate per zone id first and
join the small result to the lookup (see ``farebox.operators.lookup``), so
the trip rows themselves never cross a join.  Unless a summary says
otherwise: repeated records count each time, nulls are skipped in sums and
means, a null key is a group of its own, and zone text compares exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.columns import duration_minutes, iso_weekday, pickup_hour, trip_date, zone_key
from farebox.operators.lookup import Measure, attach_zone, bounded_broadcast, multi_zone_rollup, zone_rollup
from farebox.operators.ranking import descending_with_tiebreak, rows_at_group_max, top_k_with_ties
from farebox.plans.quality import row_copies
from farebox.plans.reports import TRIP_TIEBREAK, avg_fare_by_zone, long_trips, revenue_by_borough
from farebox.plans.sql import DURATION_MINUTES, ZONES_KEYED
from farebox.schema import REVENUE_COMPONENTS
from farebox.sources.tables import payment_types_at, rate_codes_at, trips_at, zones_at


def trips_enriched(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Every trip with duration, pickup day, and pickup and drop-off zone and borough.

    Left joins: a trip with no matching zone keeps its row with null zone
    columns; a zone id listed twice repeats the trip.
    """
    base = trips.withColumn("duration_minutes", duration_minutes()).withColumn("trip_date", trip_date())
    picked = attach_zone(base, zones, "PULocationID", {"Zone": "pickup_zone", "Borough": "pickup_borough"}, how="left")
    return attach_zone(picked, zones, "DOLocationID", {"Zone": "dropoff_zone", "Borough": "dropoff_borough"}, how="left")


def borough_flow_matrix(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, revenue and mean distance per (pickup borough, drop-off borough)."""
    return multi_zone_rollup(
        trips,
        zones,
        [("PULocationID", {"Borough": "pickup_borough"}), ("DOLocationID", {"Borough": "dropoff_borough"})],
        {
            "trip_count": Measure("count"),
            "total_revenue": Measure("sum", "total_amount"),
            "avg_distance": Measure("mean", "trip_distance"),
        },
    )


def daily_revenue_by_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Revenue and trips per pickup day and drop-off borough."""
    return zone_rollup(
        trips,
        zones,
        "DOLocationID",
        {"Borough": "Borough"},
        {"total_revenue": Measure("sum", "total_amount"), "trip_count": Measure("count")},
        trip_groups=[trip_date().alias("trip_date")],
    )


def daily_trip_summary(trips: DataFrame) -> DataFrame:
    """One line per pickup day: trips, passengers, miles, revenue and mean fare."""
    return trips.groupBy(trip_date().alias("trip_date")).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum("passenger_count").cast("bigint").alias("passengers"),
        F.sum("trip_distance").alias("total_distance"),
        F.sum("total_amount").alias("total_revenue"),
        F.avg("fare_amount").alias("avg_fare"),
    )


def hourly_pickups_by_zone(trips: DataFrame) -> DataFrame:
    """Pickups per zone id for every (day, hour) that has any."""
    return trips.groupBy(
        trip_date().alias("trip_date"), pickup_hour().alias("pickup_hour"), F.col("PULocationID")
    ).agg(F.count(F.lit(1)).alias("trip_count"))


def _labelled_totals(trips: DataFrame, labels: DataFrame, code: str, aggs: list) -> DataFrame:
    """Aggregate per code, then attach the code's label (null when the code is unknown).

    The aggregate has one row per code, so the label join is between two
    small tables; the null code keeps its row with a null label.
    """
    per_code = trips.groupBy(code).agg(*aggs)
    return per_code.join(bounded_broadcast(labels), code, "left").select(code, "description", *per_code.columns[1:])


def revenue_by_payment_type(trips: DataFrame, payment_types: DataFrame) -> DataFrame:
    """Trips, revenue and tips per payment type, with its label."""
    return _labelled_totals(
        trips,
        payment_types,
        "payment_type",
        [
            F.count(F.lit(1)).alias("trip_count"),
            F.sum("total_amount").alias("total_revenue"),
            F.sum("tip_amount").alias("total_tip"),
        ],
    )


def revenue_by_rate_code(trips: DataFrame, rate_codes: DataFrame) -> DataFrame:
    """Trips, revenue and mean distance per rate code, with its label."""
    return _labelled_totals(
        trips,
        rate_codes,
        "RatecodeID",
        [
            F.count(F.lit(1)).alias("trip_count"),
            F.sum("total_amount").alias("total_revenue"),
            F.avg("trip_distance").alias("avg_distance"),
        ],
    )


def max_fare_trips_per_zone(trips: DataFrame) -> DataFrame:
    """Every trip that reached its pickup zone's highest fare, ties included."""
    return rows_at_group_max(trips, ["PULocationID"], "fare_amount")


def top_pickup_zones_by_revenue(trips: DataFrame, zones: DataFrame, top: int = 10) -> DataFrame:
    """Pickup zones (name, borough) with revenue rank <= top; ties at the cut are kept.

    revenue_rank is 1 plus the number of groups with strictly larger revenue.
    The ranking window runs over the per-zone totals, whose size is bounded by
    the lookup, not by the trips.
    """
    totals = zone_rollup(
        trips,
        zones,
        "PULocationID",
        {"Zone": "Zone", "Borough": "Borough"},
        {"total_revenue": Measure("sum", "total_amount"), "trip_count": Measure("count")},
    )
    ranked = totals.withColumn("revenue_rank", F.rank().over(Window.orderBy(F.col("total_revenue").desc_nulls_last())))
    return ranked.where(F.col("revenue_rank") <= top).orderBy("revenue_rank", "Zone", "Borough")


def long_trips_by_pickup_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count, mean and longest duration of long multi-passenger trips per pickup borough."""
    return zone_rollup(
        long_trips(trips).select("PULocationID", "duration_minutes"),
        zones,
        "PULocationID",
        {"Borough": "Borough"},
        {
            "trip_count": Measure("count"),
            "avg_duration_minutes": Measure("mean", "duration_minutes"),
            "max_duration_minutes": Measure("max", "duration_minutes"),
        },
    )


def tip_rate_by_pickup_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """How often and how much card riders tip (payment type 1, positive fare), per pickup borough."""
    card = trips.where((F.col("payment_type") == 1) & (F.col("fare_amount") > 0)).select(
        "PULocationID",
        (F.col("tip_amount") > 0).alias("_tipped"),
        F.try_divide(F.col("tip_amount"), F.col("fare_amount")).alias("_tip_ratio"),
    )
    rolled = zone_rollup(
        card,
        zones,
        "PULocationID",
        {"Borough": "Borough"},
        {"trip_count": Measure("count"), "_tipped": Measure("count_if", "_tipped"), "avg_tip_ratio": Measure("mean", "_tip_ratio")},
    )
    return rolled.select(
        "Borough", "trip_count", (F.col("_tipped") / F.col("trip_count")).alias("tipped_share"), "avg_tip_ratio"
    )


def zone_pair_durations(trips: DataFrame) -> DataFrame:
    """Trip count, mean duration and mean distance per (pickup id, drop-off id)."""
    return trips.groupBy("PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.avg(duration_minutes()).alias("avg_duration_minutes"),
        F.avg("trip_distance").alias("avg_distance"),
    )


def airport_trips_daily(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Daily pickups, revenue and airport fees at each zone whose service zone is 'Airports'."""
    airports = zones.where(F.col("service_zone") == "Airports")
    return zone_rollup(
        trips,
        airports,
        "PULocationID",
        {"Zone": "Zone"},
        {
            "trip_count": Measure("count"),
            "total_revenue": Measure("sum", "total_amount"),
            "total_airport_fee": Measure("sum", "Airport_fee"),
        },
        trip_groups=[trip_date().alias("trip_date")],
    )


def zones_without_pickups(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Lookup rows whose numeric id no trip used as its pickup zone (non-numeric ids included)."""
    used = trips.select(F.col("PULocationID").alias("_used_id")).distinct()
    keyed = zones.withColumn("_zone_id", zone_key("LocationID"))
    return keyed.join(used, keyed["_zone_id"] == used["_used_id"], "left_anti").select("LocationID", "Borough", "Zone")


def trip_duration_buckets(trips: DataFrame, width: int = 10, last_bucket: int = 12) -> DataFrame:
    """Histogram of durations in buckets of `width` minutes with the mean fare of each.

    Negative durations fall in bucket -1 and durations of last_bucket * width
    minutes or more in bucket last_bucket.
    """
    d = duration_minutes()
    bucket = (
        F.when(d < 0, F.lit(-1))
        .when(d >= width * last_bucket, F.lit(last_bucket))
        .otherwise(F.floor(d / width))
        .cast("int")
    )
    return trips.groupBy(bucket.alias("duration_bucket")).agg(
        F.count(F.lit(1)).alias("trip_count"), F.avg("fare_amount").alias("avg_fare")
    )


def passenger_count_distribution(trips: DataFrame) -> DataFrame:
    """Share of trips and mean charge per recorded passenger count (null a row of its own).

    The share divides by the total over the per-count rows, a window over a
    handful of aggregated rows rather than a second scan of the trips.
    """
    per_count = trips.groupBy("passenger_count").agg(
        F.count(F.lit(1)).alias("trip_count"), F.avg("total_amount").alias("avg_total_amount")
    )
    share = F.col("trip_count") / F.sum("trip_count").over(Window.partitionBy())
    return per_count.select("passenger_count", "trip_count", share.alias("share"), "avg_total_amount")


def fare_per_mile_by_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Total fare over total miles per pickup borough, for trips with positive distance and fare."""
    paid = trips.where((F.col("trip_distance") > 0) & (F.col("fare_amount") > 0))
    return zone_rollup(
        paid,
        zones,
        "PULocationID",
        {"Borough": "Borough"},
        {"trip_count": Measure("count"), "fare_per_mile": Measure("ratio", "fare_amount", "trip_distance")},
    )


def vendor_daily_summary(trips: DataFrame) -> DataFrame:
    """Per meter vendor and pickup day: trips, revenue and stored-and-forwarded records."""
    return trips.groupBy("VendorID", trip_date().alias("trip_date")).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum("total_amount").alias("total_revenue"),
        F.count_if(F.col("store_and_fwd_flag") == "Y").alias("forwarded_count"),
    )


def longest_trip_per_day(trips: DataFrame) -> DataFrame:
    """Per pickup day, every trip with the day's longest duration, ties included."""
    dated = trips.withColumn("trip_date", trip_date()).withColumn("duration_minutes", duration_minutes())
    return rows_at_group_max(dated, ["trip_date"], "duration_minutes")


def hourly_avg_fare_by_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Mean fare and trips by hour of pickup and pickup borough over all days."""
    return zone_rollup(
        trips,
        zones,
        "PULocationID",
        {"Borough": "Borough"},
        {"trip_count": Measure("count"), "avg_fare": Measure("mean", "fare_amount")},
        trip_groups=[pickup_hour().alias("pickup_hour")],
    )


def max_tip_per_day_by_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Largest tip per pickup day and pickup borough."""
    return zone_rollup(
        trips,
        zones,
        "PULocationID",
        {"Borough": "Borough"},
        {"max_tip": Measure("max", "tip_amount")},
        trip_groups=[trip_date().alias("trip_date")],
    )


def refund_totals_by_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count and sum of negative charges per drop-off borough."""
    return zone_rollup(
        trips.where(F.col("total_amount") < 0),
        zones,
        "DOLocationID",
        {"Borough": "Borough"},
        {"refund_count": Measure("count"), "refund_total": Measure("sum", "total_amount")},
    )


def revenue_components_by_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Each part of the charged amount summed per drop-off borough."""
    return zone_rollup(
        trips, zones, "DOLocationID", {"Borough": "Borough"}, {c: Measure("sum", c) for c in REVENUE_COMPONENTS}
    )


def weekday_hour_profile(trips: DataFrame) -> DataFrame:
    """Trips and mean fare by ISO day of week (1 = Monday) and hour of pickup."""
    return trips.groupBy(iso_weekday().alias("weekday"), pickup_hour().alias("pickup_hour")).agg(
        F.count(F.lit(1)).alias("trip_count"), F.avg("fare_amount").alias("avg_fare")
    )


def top_trips_by_distance(trips: DataFrame, top: int = 100) -> DataFrame:
    """Trips at least as long as the top-th longest (ties at the cut kept), longest first."""
    cut = top_k_with_ties(trips, "trip_distance", top)
    return cut.orderBy(*descending_with_tiebreak("trip_distance", TRIP_TIEBREAK))


def avg_fare_by_dropoff_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """The zone fare report with drop-off as the zone role."""
    return avg_fare_by_zone(trips, zones, trip_key="DOLocationID")


def revenue_by_pickup_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """The borough revenue report (money-rounded) with pickup as the zone role."""
    return revenue_by_borough(trips, zones, trip_key="PULocationID")


def month_totals(trips: DataFrame) -> DataFrame:
    """One row over the whole table: rows, distinct rows, revenue, mean fare, pickup range.

    distinct_rows compares all nineteen trip columns with nulls equal.  The
    trips are collapsed once to distinct rows with copy counts; every other
    figure is a copy-weighted aggregate over them, so one shuffle serves all.
    """
    copies = F.col("_copies")
    fare_copies = F.sum(F.when(F.col("fare_amount").isNotNull(), copies))
    return row_copies(trips).agg(
        F.coalesce(F.sum(copies), F.lit(0)).cast("bigint").alias("trip_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.col("total_amount") * copies).alias("total_revenue"),
        (F.sum(F.col("fare_amount") * copies) / fare_copies).alias("avg_fare"),
        F.min("tpep_pickup_datetime").alias("first_pickup"),
        F.max("tpep_pickup_datetime").alias("last_pickup"),
    )


def speed_by_hour_and_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Congestion profile: miles per hour of plausible trips by pickup hour and pickup borough.

    Plausible trips have a positive distance under 100 miles and last 1 to 180
    minutes.  avg_speed_mph is total miles over total hours, so long trips
    weigh by their time on the road.
    """
    plausible = trips.where(
        (F.col("trip_distance") > 0) & (F.col("trip_distance") < 100) & duration_minutes().between(1, 180)
    ).select("PULocationID", pickup_hour().alias("pickup_hour"), "trip_distance", (duration_minutes() / 60.0).alias("_hours"))
    rolled = zone_rollup(
        plausible,
        zones,
        "PULocationID",
        {"Borough": "Borough"},
        {"trip_count": Measure("count"), "avg_speed_mph": Measure("ratio", "trip_distance", "_hours")},
        trip_groups=["pickup_hour"],
    )
    return rolled


def zone_top_destinations(trips: DataFrame, top: int = 3) -> DataFrame:
    """For each pickup zone id, its busiest drop-off zone ids, ties at the cut kept.

    destination_rank is 1 plus the number of destinations of the same pickup
    zone with strictly more trips.  The ranking window is partitioned by
    pickup zone over per-pair counts, so each partition holds at most one row
    per drop-off zone, however many trips a zone has.
    """
    pairs = trips.groupBy("PULocationID", "DOLocationID").agg(F.count(F.lit(1)).alias("trip_count"))
    ranked = pairs.withColumn(
        "destination_rank", F.rank().over(Window.partitionBy("PULocationID").orderBy(F.desc("trip_count")))
    )
    return ranked.where(F.col("destination_rank") <= top)


def payment_mix_by_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Per pickup borough, trips and share of trips for each payment type."""
    counts = zone_rollup(
        trips, zones, "PULocationID", {"Borough": "Borough"}, {"trip_count": Measure("count")}, trip_groups=["payment_type"]
    )
    share = F.col("trip_count") / F.sum("trip_count").over(Window.partitionBy("Borough"))
    return counts.select("Borough", "payment_type", "trip_count", share.alias("share"))


def congestion_surcharge_daily(trips: DataFrame) -> DataFrame:
    """Per pickup day: trips, trips charged a congestion surcharge (> 0), and the surcharge total.

    Refunds book the surcharge negated, so the total nets them off; a null
    surcharge counts as not charged and is skipped in the total.
    """
    return trips.groupBy(trip_date().alias("trip_date")).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.count_if(F.col("congestion_surcharge") > 0).alias("charged_trips"),
        F.sum("congestion_surcharge").alias("total_surcharge"),
    )


def trips_enriched_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips_enriched(trips_at(spark, data_dir), zones_at(spark, data_dir))


def borough_flow_matrix_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return borough_flow_matrix(trips_at(spark, data_dir), zones_at(spark, data_dir))


def daily_revenue_by_borough_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_revenue_by_borough(trips_at(spark, data_dir), zones_at(spark, data_dir))


def daily_trip_summary_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_trip_summary(trips_at(spark, data_dir))


def hourly_pickups_by_zone_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_pickups_by_zone(trips_at(spark, data_dir))


def revenue_by_payment_type_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_by_payment_type(trips_at(spark, data_dir), payment_types_at(spark, data_dir))


def revenue_by_rate_code_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_by_rate_code(trips_at(spark, data_dir), rate_codes_at(spark, data_dir))


def max_fare_trips_per_zone_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return max_fare_trips_per_zone(trips_at(spark, data_dir))


def top_pickup_zones_by_revenue_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_pickup_zones_by_revenue(trips_at(spark, data_dir), zones_at(spark, data_dir))


def long_trips_by_pickup_borough_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return long_trips_by_pickup_borough(trips_at(spark, data_dir), zones_at(spark, data_dir))


def tip_rate_by_pickup_borough_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return tip_rate_by_pickup_borough(trips_at(spark, data_dir), zones_at(spark, data_dir))


def zone_pair_durations_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_pair_durations(trips_at(spark, data_dir))


def airport_trips_daily_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return airport_trips_daily(trips_at(spark, data_dir), zones_at(spark, data_dir))


def zones_without_pickups_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones_without_pickups(trips_at(spark, data_dir), zones_at(spark, data_dir))


def trip_duration_buckets_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_duration_buckets(trips_at(spark, data_dir))


def passenger_count_distribution_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return passenger_count_distribution(trips_at(spark, data_dir))


def fare_per_mile_by_borough_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return fare_per_mile_by_borough(trips_at(spark, data_dir), zones_at(spark, data_dir))


def vendor_daily_summary_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return vendor_daily_summary(trips_at(spark, data_dir))


def longest_trip_per_day_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return longest_trip_per_day(trips_at(spark, data_dir))


def hourly_avg_fare_by_borough_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_avg_fare_by_borough(trips_at(spark, data_dir), zones_at(spark, data_dir))


def max_tip_per_day_by_borough_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return max_tip_per_day_by_borough(trips_at(spark, data_dir), zones_at(spark, data_dir))


def refund_totals_by_borough_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return refund_totals_by_borough(trips_at(spark, data_dir), zones_at(spark, data_dir))


def revenue_components_by_borough_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_components_by_borough(trips_at(spark, data_dir), zones_at(spark, data_dir))


def weekday_hour_profile_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekday_hour_profile(trips_at(spark, data_dir))


def top_trips_by_distance_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_trips_by_distance(trips_at(spark, data_dir))


def avg_fare_by_dropoff_zone_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return avg_fare_by_dropoff_zone(trips_at(spark, data_dir), zones_at(spark, data_dir))


def revenue_by_pickup_borough_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_by_pickup_borough(trips_at(spark, data_dir), zones_at(spark, data_dir))


def speed_by_hour_and_borough_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return speed_by_hour_and_borough(trips_at(spark, data_dir), zones_at(spark, data_dir))


def zone_top_destinations_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_top_destinations(trips_at(spark, data_dir))


def payment_mix_by_borough_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_mix_by_borough(trips_at(spark, data_dir), zones_at(spark, data_dir))


def congestion_surcharge_daily_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return congestion_surcharge_daily(trips_at(spark, data_dir))


def month_totals_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return month_totals(trips_at(spark, data_dir))


# What each summary returns, as DuckDB SQL over the tables.
_PICKUP_DAY = "CAST(tpep_pickup_datetime AS DATE)"

TRIPS_ENRICHED_SQL = f"""
WITH {ZONES_KEYED}
SELECT t.*, {DURATION_MINUTES} AS duration_minutes, {_PICKUP_DAY} AS trip_date,
       pz.Zone AS pickup_zone, pz.Borough AS pickup_borough, dz.Zone AS dropoff_zone, dz.Borough AS dropoff_borough
FROM trip_records t
LEFT JOIN zones pz ON t.PULocationID = pz.zone_id
LEFT JOIN zones dz ON t.DOLocationID = dz.zone_id
"""

BOROUGH_FLOW_MATRIX_SQL = f"""
WITH {ZONES_KEYED}
SELECT pz.Borough AS pickup_borough, dz.Borough AS dropoff_borough, COUNT(*) AS trip_count,
       SUM(t.total_amount) AS total_revenue, AVG(t.trip_distance) AS avg_distance
FROM trip_records t
JOIN zones pz ON t.PULocationID = pz.zone_id
JOIN zones dz ON t.DOLocationID = dz.zone_id
GROUP BY 1, 2
"""

DAILY_REVENUE_BY_BOROUGH_SQL = f"""
WITH {ZONES_KEYED}
SELECT {_PICKUP_DAY} AS trip_date, z.Borough, SUM(t.total_amount) AS total_revenue, COUNT(*) AS trip_count
FROM trip_records t JOIN zones z ON t.DOLocationID = z.zone_id
GROUP BY 1, 2
"""

DAILY_TRIP_SUMMARY_SQL = f"""
SELECT {_PICKUP_DAY} AS trip_date, COUNT(*) AS trip_count, CAST(SUM(passenger_count) AS BIGINT) AS passengers,
       SUM(trip_distance) AS total_distance, SUM(total_amount) AS total_revenue, AVG(fare_amount) AS avg_fare
FROM trip_records GROUP BY 1
"""

HOURLY_PICKUPS_BY_ZONE_SQL = f"""
SELECT {_PICKUP_DAY} AS trip_date, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour, PULocationID,
       COUNT(*) AS trip_count
FROM trip_records GROUP BY 1, 2, 3
"""

REVENUE_BY_PAYMENT_TYPE_SQL = """
SELECT t.payment_type, p.description, COUNT(*) AS trip_count, SUM(t.total_amount) AS total_revenue,
       SUM(t.tip_amount) AS total_tip
FROM trip_records t LEFT JOIN payment_types p ON t.payment_type = p.payment_type
GROUP BY 1, 2
"""

REVENUE_BY_RATE_CODE_SQL = """
SELECT t.RatecodeID, r.description, COUNT(*) AS trip_count, SUM(t.total_amount) AS total_revenue,
       AVG(t.trip_distance) AS avg_distance
FROM trip_records t LEFT JOIN rate_codes r ON t.RatecodeID = r.RatecodeID
GROUP BY 1, 2
"""

MAX_FARE_TRIPS_PER_ZONE_SQL = """
SELECT t.*
FROM trip_records t
JOIN (SELECT PULocationID, MAX(fare_amount) AS top FROM trip_records GROUP BY 1) m
  ON t.PULocationID = m.PULocationID AND t.fare_amount = m.top
"""

TOP_PICKUP_ZONES_BY_REVENUE_SQL = f"""
WITH {ZONES_KEYED},
totals AS (
  SELECT z.Zone, z.Borough, SUM(t.total_amount) AS total_revenue, COUNT(*) AS trip_count
  FROM trip_records t JOIN zones z ON t.PULocationID = z.zone_id
  GROUP BY 1, 2
)
SELECT * FROM (
  SELECT *, CAST(RANK() OVER (ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank FROM totals
) WHERE revenue_rank <= 10
"""

LONG_TRIPS_BY_PICKUP_BOROUGH_SQL = f"""
WITH {ZONES_KEYED}
SELECT z.Borough, COUNT(*) AS trip_count, AVG({DURATION_MINUTES}) AS avg_duration_minutes,
       MAX({DURATION_MINUTES}) AS max_duration_minutes
FROM trip_records t JOIN zones z ON t.PULocationID = z.zone_id
WHERE t.passenger_count > 2 AND t.trip_distance > 5
GROUP BY 1
"""

TIP_RATE_BY_PICKUP_BOROUGH_SQL = f"""
WITH {ZONES_KEYED}
SELECT z.Borough, COUNT(*) AS trip_count,
       COUNT(*) FILTER (WHERE t.tip_amount > 0) / COUNT(*) AS tipped_share,
       AVG(t.tip_amount / t.fare_amount) AS avg_tip_ratio
FROM trip_records t JOIN zones z ON t.PULocationID = z.zone_id
WHERE t.payment_type = 1 AND t.fare_amount > 0
GROUP BY 1
"""

ZONE_PAIR_DURATIONS_SQL = f"""
SELECT PULocationID, DOLocationID, COUNT(*) AS trip_count, AVG({DURATION_MINUTES}) AS avg_duration_minutes,
       AVG(trip_distance) AS avg_distance
FROM trip_records GROUP BY 1, 2
"""

AIRPORT_TRIPS_DAILY_SQL = f"""
WITH {ZONES_KEYED}
SELECT {_PICKUP_DAY} AS trip_date, z.Zone, COUNT(*) AS trip_count, SUM(t.total_amount) AS total_revenue,
       SUM(t.Airport_fee) AS total_airport_fee
FROM trip_records t JOIN zones z ON t.PULocationID = z.zone_id
WHERE z.service_zone = 'Airports'
GROUP BY 1, 2
"""

ZONES_WITHOUT_PICKUPS_SQL = f"""
WITH {ZONES_KEYED}
SELECT LocationID, Borough, Zone FROM zones z
WHERE NOT EXISTS (SELECT 1 FROM trip_records t WHERE t.PULocationID = z.zone_id)
"""

TRIP_DURATION_BUCKETS_SQL = f"""
SELECT CAST(CASE WHEN d < 0 THEN -1 WHEN d >= 120 THEN 12 ELSE FLOOR(d / 10) END AS INTEGER) AS duration_bucket,
       COUNT(*) AS trip_count, AVG(fare_amount) AS avg_fare
FROM (SELECT *, {DURATION_MINUTES} AS d FROM trip_records)
GROUP BY 1
"""

PASSENGER_COUNT_DISTRIBUTION_SQL = """
SELECT passenger_count, COUNT(*) AS trip_count, COUNT(*) / SUM(COUNT(*)) OVER () AS share,
       AVG(total_amount) AS avg_total_amount
FROM trip_records GROUP BY 1
"""

FARE_PER_MILE_BY_BOROUGH_SQL = f"""
WITH {ZONES_KEYED}
SELECT z.Borough, COUNT(*) AS trip_count, SUM(t.fare_amount) / SUM(t.trip_distance) AS fare_per_mile
FROM trip_records t JOIN zones z ON t.PULocationID = z.zone_id
WHERE t.trip_distance > 0 AND t.fare_amount > 0
GROUP BY 1
"""

VENDOR_DAILY_SUMMARY_SQL = f"""
SELECT VendorID, {_PICKUP_DAY} AS trip_date, COUNT(*) AS trip_count, SUM(total_amount) AS total_revenue,
       COUNT(*) FILTER (WHERE store_and_fwd_flag = 'Y') AS forwarded_count
FROM trip_records GROUP BY 1, 2
"""

LONGEST_TRIP_PER_DAY_SQL = f"""
WITH d AS (SELECT *, {_PICKUP_DAY} AS trip_date, {DURATION_MINUTES} AS duration_minutes FROM trip_records)
SELECT d.* FROM d
JOIN (SELECT trip_date, MAX(duration_minutes) AS top FROM d GROUP BY 1) m
  ON d.trip_date = m.trip_date AND d.duration_minutes = m.top
"""

HOURLY_AVG_FARE_BY_BOROUGH_SQL = f"""
WITH {ZONES_KEYED}
SELECT CAST(hour(t.tpep_pickup_datetime) AS INTEGER) AS pickup_hour, z.Borough, COUNT(*) AS trip_count,
       AVG(t.fare_amount) AS avg_fare
FROM trip_records t JOIN zones z ON t.PULocationID = z.zone_id
GROUP BY 1, 2
"""

MAX_TIP_PER_DAY_BY_BOROUGH_SQL = f"""
WITH {ZONES_KEYED}
SELECT {_PICKUP_DAY} AS trip_date, z.Borough, MAX(t.tip_amount) AS max_tip
FROM trip_records t JOIN zones z ON t.PULocationID = z.zone_id
GROUP BY 1, 2
"""

REFUND_TOTALS_BY_BOROUGH_SQL = f"""
WITH {ZONES_KEYED}
SELECT z.Borough, COUNT(*) AS refund_count, SUM(t.total_amount) AS refund_total
FROM trip_records t JOIN zones z ON t.DOLocationID = z.zone_id
WHERE t.total_amount < 0
GROUP BY 1
"""

REVENUE_COMPONENTS_BY_BOROUGH_SQL = f"""
WITH {ZONES_KEYED}
SELECT z.Borough, SUM(fare_amount) AS fare_amount, SUM(extra) AS extra, SUM(mta_tax) AS mta_tax,
       SUM(tip_amount) AS tip_amount, SUM(tolls_amount) AS tolls_amount,
       SUM(improvement_surcharge) AS improvement_surcharge, SUM(congestion_surcharge) AS congestion_surcharge,
       SUM(Airport_fee) AS Airport_fee, SUM(total_amount) AS total_amount
FROM trip_records t JOIN zones z ON t.DOLocationID = z.zone_id
GROUP BY 1
"""

WEEKDAY_HOUR_PROFILE_SQL = """
SELECT CAST(isodow(tpep_pickup_datetime) AS INTEGER) AS weekday, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
       COUNT(*) AS trip_count, AVG(fare_amount) AS avg_fare
FROM trip_records GROUP BY 1, 2
"""

TOP_TRIPS_BY_DISTANCE_SQL = """
SELECT * FROM trip_records
WHERE trip_distance >= (SELECT MIN(trip_distance) FROM (
    SELECT trip_distance FROM trip_records WHERE trip_distance IS NOT NULL ORDER BY trip_distance DESC LIMIT 100))
ORDER BY trip_distance DESC
"""

AVG_FARE_BY_DROPOFF_ZONE_SQL = f"""
WITH {ZONES_KEYED}
SELECT z.Zone, z.Borough, AVG(t.fare_amount) AS average_fare
FROM trip_records t JOIN zones z ON t.DOLocationID = z.zone_id
GROUP BY 1, 2
ORDER BY average_fare DESC NULLS LAST
"""

REVENUE_BY_PICKUP_BOROUGH_SQL = f"""
WITH {ZONES_KEYED}
SELECT Borough, CAST(revenue AS DECIMAL(15,2)) AS total_revenue, trip_count
FROM (
  SELECT z.Borough, SUM(t.total_amount) AS revenue, COUNT(*) AS trip_count
  FROM trip_records t JOIN zones z ON t.PULocationID = z.zone_id
  GROUP BY 1
)
ORDER BY revenue DESC NULLS LAST
"""

MONTH_TOTALS_SQL = """
SELECT COUNT(*) AS trip_count,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM trip_records)) AS distinct_rows,
       SUM(total_amount) AS total_revenue, AVG(fare_amount) AS avg_fare,
       MIN(tpep_pickup_datetime) AS first_pickup, MAX(tpep_pickup_datetime) AS last_pickup
FROM trip_records
"""

SPEED_BY_HOUR_AND_BOROUGH_SQL = f"""
WITH {ZONES_KEYED}
SELECT CAST(hour(t.tpep_pickup_datetime) AS INTEGER) AS pickup_hour, z.Borough, COUNT(*) AS trip_count,
       SUM(t.trip_distance) / SUM({DURATION_MINUTES} / 60.0) AS avg_speed_mph
FROM trip_records t JOIN zones z ON t.PULocationID = z.zone_id
WHERE t.trip_distance > 0 AND t.trip_distance < 100 AND {DURATION_MINUTES} BETWEEN 1 AND 180
GROUP BY 1, 2
"""

ZONE_TOP_DESTINATIONS_SQL = """
SELECT * FROM (
  SELECT PULocationID, DOLocationID, COUNT(*) AS trip_count,
         CAST(RANK() OVER (PARTITION BY PULocationID ORDER BY COUNT(*) DESC) AS INTEGER) AS destination_rank
  FROM trip_records GROUP BY 1, 2
) WHERE destination_rank <= 3
"""

PAYMENT_MIX_BY_BOROUGH_SQL = f"""
WITH {ZONES_KEYED}
SELECT z.Borough, t.payment_type, COUNT(*) AS trip_count,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY z.Borough) AS share
FROM trip_records t JOIN zones z ON t.PULocationID = z.zone_id
GROUP BY 1, 2
"""

CONGESTION_SURCHARGE_DAILY_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS trip_date, COUNT(*) AS trip_count,
       COUNT(*) FILTER (WHERE congestion_surcharge > 0) AS charged_trips,
       SUM(congestion_surcharge) AS total_surcharge
FROM trip_records GROUP BY 1
"""
