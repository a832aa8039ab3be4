"""Where taxis are and how many are needed: sharing, balance of zones, taxis on duty.

All three first count trips by second or hour, in each task on its own, so that
a busy route or zone sends few rows on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.columns import HOUR, clock_hour, clock_micros, from_clock_micros
from farebox.schema import DROPOFF_TS, PICKUP_TS
from farebox.sources.tables import trips_at


def shared_ride_potential(trips: DataFrame, within_minutes: int = 5) -> DataFrame:
    """Per pickup zone, how many rides could be saved if riders of one route shared.

    Two trips can share if they go from and to the same zones and begin at
    most ``within_minutes`` apart; each takes part in one pair at most.  In a
    run of trips without a longer gap, neighbours pair up, which saves half the
    run, rounded down, and no matching can save more.  Runs are first
    built within hours, then joined where hours meet, so a busy route is
    spread over many tasks.  Records sent twice count once.  A trip without
    a zone or a pickup time shares with nobody.
    """
    route = ["PULocationID", "DOLocationID"]
    begun = trips.distinct().groupBy(*route, clock_micros(PICKUP_TS).alias("at")).agg(F.count(F.lit(1)).alias("trips"))
    limit = within_minutes * 60_000_000

    def runs(rows: DataFrame, keys: list[str]) -> DataFrame:
        """Join rows that follow each other without a gap: first and last time and trips of each run."""
        order = Window.partitionBy(*keys).orderBy("first")
        gap = F.coalesce(F.col("first") - F.lag("last").over(order) > limit, F.lit(True)).cast("int")
        numbered = rows.withColumn("gap", gap).withColumn("run", F.sum("gap").over(order))
        return numbered.groupBy(*keys, "run").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("trips").alias("trips"))

    timed = begun.select(*route, clock_hour("at").alias("hour"), F.col("at").alias("first"), F.col("at").alias("last"), "trips")
    joined = runs(runs(timed, [*route, "hour"]).drop("hour", "run"), route)
    known = F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull() & F.col("first").isNotNull()
    saved = F.when(known, F.expr("trips div 2")).otherwise(0)
    zones = joined.groupBy("PULocationID").agg(F.sum("trips").alias("trip_count"), F.sum(saved).alias("rides_saved"))
    return zones.withColumn("saved_share", F.col("rides_saved") / F.col("trip_count"))


def zone_taxi_balance(trips: DataFrame) -> DataFrame:
    """Pickups and drop-offs per zone and hour, and the zone's drop-offs minus pickups so far.

    Every trip row is a pickup in one zone and a drop-off in another or the
    same.  Only hours with either appear.  Repeated records count each time.
    """
    def event(zone: str, time: str, pickups: int) -> F.Column:
        hour = clock_hour(clock_micros(time))
        return F.struct(F.col(zone).alias("zone_id"), hour.alias("hour"), F.lit(pickups).alias("pickup"))

    events = trips.select(F.explode(F.array(event("PULocationID", PICKUP_TS, 1), event("DOLocationID", DROPOFF_TS, 0))).alias("event"))
    hourly = events.groupBy("event.zone_id", "event.hour").agg(
        F.sum("event.pickup").alias("pickups"), F.sum(1 - F.col("event.pickup")).alias("dropoffs")
    )
    so_far = Window.partitionBy("zone_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    balance = F.sum(F.col("dropoffs") - F.col("pickups")).over(so_far)
    return hourly.select("zone_id", from_clock_micros("hour").alias("hour_start"), "pickups", "dropoffs", balance.alias("balance"))


def taxis_on_trip_by_hour(trips: DataFrame) -> DataFrame:
    """For every hour with a trip under way, the most trips at one moment and their average number.

    A trip lasts from its pickup up to, but not including, its drop-off; one
    that does not end after it begins is never under way.  Changes in the
    number of trips are summed per moment and then per hour; only the hourly
    sums, at most one row for each hour of the period, are added up in order.
    Records sent twice count once.
    """
    lasting = trips.distinct().where(F.col(DROPOFF_TS) > F.col(PICKUP_TS))
    changes = lasting.select(
        F.explode(F.array(F.struct(clock_micros(PICKUP_TS).alias("at"), F.lit(1).alias("change")), F.struct(clock_micros(DROPOFF_TS).alias("at"), F.lit(-1).alias("change")))).alias("c")
    )
    moments = changes.groupBy("c.at").agg(F.sum("c.change").alias("change")).withColumn("hour", clock_hour("at"))
    level = F.sum("change").over(Window.partitionBy("hour").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    hours = moments.withColumn("level", level).groupBy("hour").agg(
        F.sum("change").alias("change"), F.max("level").alias("highest"), F.min("at").alias("first"),
        F.sum(F.col("change") * (F.col("hour") + HOUR - F.col("at"))).alias("time"),
    )
    order = Window.orderBy("hour")
    after = F.sum("change").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    hours = hours.withColumns({"after": after, "next": F.lead("hour").over(order)}).withColumn("before", F.col("after") - F.col("change"))
    # Who was already on a trip counts for the peak, unless the first change comes with the full hour.
    peak = F.greatest(F.col("before") + F.col("highest"), F.when(F.col("first") > F.col("hour"), F.col("before")))
    busy = hours.select("hour", peak.alias("peak_trips"), (F.col("before") + F.col("time") / HOUR).alias("avg_trips"))
    between = F.explode(F.sequence(F.col("hour") + HOUR, F.col("next") - HOUR, F.lit(HOUR)))
    quiet = hours.where((F.col("after") > 0) & (F.col("next") > F.col("hour") + HOUR)).select(
        between.alias("hour"), F.col("after").alias("peak_trips"), F.col("after").cast("double").alias("avg_trips")
    )
    return busy.union(quiet).where("peak_trips > 0").select(from_clock_micros("hour").alias("hour_start"), "peak_trips", "avg_trips")


def shared_ride_potential_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return shared_ride_potential(trips_at(spark, data_dir))


def zone_taxi_balance_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_taxi_balance(trips_at(spark, data_dir))


def taxis_on_trip_by_hour_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return taxis_on_trip_by_hour(trips_at(spark, data_dir))


SHARED_RIDE_POTENTIAL_SQL = """
WITH trips AS (SELECT DISTINCT * FROM trip_records),
gaps AS (
  SELECT PULocationID, DOLocationID, tpep_pickup_datetime AS t,
    CASE WHEN t - LAG(tpep_pickup_datetime) OVER w <= INTERVAL 300 SECOND THEN 0 ELSE 1 END AS new_run
  FROM trips WINDOW w AS (PARTITION BY PULocationID, DOLocationID ORDER BY tpep_pickup_datetime)
),
runs AS (
  SELECT PULocationID, DOLocationID,
    SUM(new_run) OVER (PARTITION BY PULocationID, DOLocationID ORDER BY t ROWS UNBOUNDED PRECEDING) AS run
  FROM gaps
),
sized AS (SELECT PULocationID, COUNT(*) AS n FROM runs GROUP BY PULocationID, DOLocationID, run)
SELECT PULocationID, CAST(SUM(n) AS BIGINT) AS trip_count, CAST(SUM(n // 2) AS BIGINT) AS rides_saved,
       SUM(n // 2) / SUM(n) AS saved_share
FROM sized GROUP BY 1
"""

ZONE_TAXI_BALANCE_SQL = """
WITH events AS (
  SELECT PULocationID AS zone_id, date_trunc('hour', tpep_pickup_datetime) AS hour_start, 1 AS p, 0 AS d FROM trip_records
  UNION ALL
  SELECT DOLocationID, date_trunc('hour', tpep_dropoff_datetime), 0, 1 FROM trip_records
),
hourly AS (SELECT zone_id, hour_start, SUM(p) AS pickups, SUM(d) AS dropoffs FROM events GROUP BY 1, 2)
SELECT zone_id, hour_start, CAST(pickups AS BIGINT) AS pickups, CAST(dropoffs AS BIGINT) AS dropoffs,
  CAST(SUM(dropoffs - pickups) OVER (PARTITION BY zone_id ORDER BY hour_start) AS BIGINT) AS balance
FROM hourly
"""

TAXIS_ON_TRIP_BY_HOUR_SQL = """
WITH trips AS (
  SELECT tpep_pickup_datetime AS b, tpep_dropoff_datetime AS e FROM (SELECT DISTINCT * FROM trip_records)
  WHERE tpep_dropoff_datetime > tpep_pickup_datetime
),
parts AS (
  SELECT h AS hour_start, GREATEST(b, h) AS b, LEAST(e, h + INTERVAL 1 HOUR) AS e
  FROM (SELECT b, e, UNNEST(generate_series(date_trunc('hour', b), e, INTERVAL 1 HOUR)) AS h FROM trips) WHERE h < e
),
moments AS (
  SELECT hour_start, t, SUM(d) AS d
  FROM (SELECT hour_start, b AS t, 1 AS d FROM parts UNION ALL SELECT hour_start, e, -1 FROM parts) GROUP BY 1, 2
),
levels AS (SELECT hour_start, SUM(d) OVER (PARTITION BY hour_start ORDER BY t) AS level FROM moments)
SELECT hour_start, CAST(peak AS BIGINT) AS peak_trips, seconds / 3600 AS avg_trips
FROM (SELECT hour_start, MAX(level) AS peak FROM levels GROUP BY 1)
JOIN (SELECT hour_start, SUM(epoch(e) - epoch(b)) AS seconds FROM parts GROUP BY 1) USING (hour_start)
"""
