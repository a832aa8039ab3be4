"""How late trip records arrive, and which delivery brought which trip.

The feed's log has one row per delivery, with the time of its own clock, but no key
to the trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.columns import duration_minutes, trip_date
from farebox.operators.quantiles import exact_quantile, ranked_values
from farebox.plans.sql import TRIP_COLUMN_LIST
from farebox.schema import DROPOFF_TS, PICKUP_TS
from farebox.session import new_work_dir
from farebox.sources.storage import write_parquet
from farebox.sources.tables import arrivals_at, trips_at


def late_record_days(arrivals: DataFrame) -> DataFrame:
    """Per pickup day: records, how many were stored and forwarded, and how late records came.

    Lateness is the whole minutes from pickup to arrival, negative for a
    pickup dated after its arrival.  ``p99_lateness_minutes`` is the smallest
    lateness that at least 99 percent of the day's records do not exceed.  A
    stream whose watermark allows that much drops at most one record in 100.
    """
    forwarded = F.count_if(F.coalesce(F.col("store_and_fwd_flag") == "Y", F.lit(False)))
    ranked = ranked_values(arrivals, [trip_date().alias("trip_date")], duration_minutes(PICKUP_TS, "received_at"), forwarded=forwarded)
    return ranked.groupBy("trip_date").agg(
        F.sum("rows").alias("record_count"), F.sum("forwarded").alias("forwarded_count"),
        exact_quantile(99).alias("p99_lateness_minutes"), F.max("value").alias("max_lateness_minutes"),
    )


# What a trip and its delivery have in common.
SHARED = [PICKUP_TS, "PULocationID", "store_and_fwd_flag"]


def trips_with_arrival(trips: DataFrame, arrivals: DataFrame, out_root: str, inputs: list[str] | tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Every trip with the time it was received, and the deliveries that no trip accounts for.

    Trips and deliveries match on pickup time, pickup zone and forwarding
    flag, nulls included.  If several match, the trip that ended first gets the
    earliest delivery, the second the next, and so on, so no delivery is
    used twice.  A trip without a delivery has a null ``received_at``.

    Trips and deliveries are shuffled once, by what they share, and numbered and
    matched where they meet.  The result is written as one table divided in
    two; both parts are returned as read back, the deliveries unchanged.
    """
    def side(rows: DataFrame, name: str, order: str) -> DataFrame:
        return rows.select(F.struct("*").alias(name), *SHARED, F.lit(name).alias("side"), F.col(order).alias("time"))

    together = side(trips, "trip", DROPOFF_TS).unionByName(side(arrivals, "delivery", "received_at"), allowMissingColumns=True).repartition(*SHARED)
    turn = F.row_number().over(Window.partitionBy(*SHARED, "side").orderBy(F.col("time").asc_nulls_last()))
    matched = together.withColumn("turn", turn).groupBy(*SHARED, "turn").agg(
        F.first("trip", ignorenulls=True).alias("trip"), F.first("delivery", ignorenulls=True).alias("delivery")
    ).select("trip", "delivery", F.col("trip").isNull().alias("left_over"))
    written = trips.sparkSession.read.schema(matched.schema).parquet(write_parquet(matched, out_root, inputs, partition_by=["left_over"]))
    return written.where("not left_over").select("trip.*", "delivery.received_at"), written.where("left_over").select("delivery.*")


def late_record_days_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_record_days(arrivals_at(spark, data_dir))


def trips_with_arrival_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match a data folder's trips and deliveries in a fresh work folder; return the trips."""
    trips, _ = trips_with_arrival(trips_at(spark, data_dir), arrivals_at(spark, data_dir), new_work_dir(spark, "arrivals"), [data_dir])
    return trips


LATE_RECORD_DAYS_SQL = """
WITH late AS (
  SELECT CAST(tpep_pickup_datetime AS DATE) AS trip_date, store_and_fwd_flag AS flag,
    date_sub('minute', tpep_pickup_datetime, received_at) AS m
  FROM trip_arrivals
),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY trip_date ORDER BY m) AS i, COUNT(*) OVER (PARTITION BY trip_date) AS n FROM late
)
SELECT trip_date, COUNT(*) AS record_count, COUNT(*) FILTER (WHERE flag = 'Y') AS forwarded_count,
  MIN(m) FILTER (WHERE 100 * i >= 99 * n) AS p99_lateness_minutes, MAX(m) AS max_lateness_minutes
FROM ranked GROUP BY 1
"""

TRIPS_WITH_ARRIVAL_SQL = f"""
WITH t AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY tpep_pickup_datetime, PULocationID, store_and_fwd_flag
    ORDER BY tpep_dropoff_datetime, {TRIP_COLUMN_LIST}) AS turn FROM trip_records
),
a AS (
  SELECT tpep_pickup_datetime AS p, PULocationID AS z, store_and_fwd_flag AS f, received_at,
    ROW_NUMBER() OVER (PARTITION BY tpep_pickup_datetime, PULocationID, store_and_fwd_flag ORDER BY received_at) AS turn
  FROM trip_arrivals
)
SELECT {TRIP_COLUMN_LIST}, received_at
FROM t LEFT JOIN a ON a.p = tpep_pickup_datetime AND a.z = PULocationID AND a.f IS NOT DISTINCT FROM store_and_fwd_flag AND a.turn = t.turn
"""
