"""Trips whose charge deserves a second look."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.lookup import bounded_broadcast
from farebox.operators.quantiles import exact_quantile, ranked_values
from farebox.plans.sql import TRIP_COLUMN_LIST
from farebox.sources.storage import staged
from farebox.sources.tables import trips_at


def fare_outlier_trips(trips: DataFrame, times: int = 3) -> DataFrame:
    """Trips charged more than ``times`` the usual fare, with that fare as ``usual_fare``.

    The usual fare is the exact median of all trips with the same rate code
    (null is one, too) and the same whole miles; of two middle values the
    lower.  Trips without a positive fare take no part.  Repeated records
    count and appear each time.
    """
    charged = trips.where(F.col("fare_amount") > 0)
    miles = F.floor("trip_distance")
    groups = ranked_values(charged, [F.col("RatecodeID").alias("_rate"), miles.alias("_miles")], F.col("fare_amount"))
    usual = staged(groups.groupBy("_rate", "_miles").agg(exact_quantile(50).alias("usual_fare")), "usual-fares")
    comparable = F.col("RatecodeID").eqNullSafe(F.col("_rate")) & miles.eqNullSafe(F.col("_miles"))
    found = charged.join(bounded_broadcast(usual), comparable & (F.col("fare_amount") > times * F.col("usual_fare")))
    return found.select(*trips.columns, "usual_fare")


def fare_outlier_trips_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return fare_outlier_trips(trips_at(spark, data_dir))


FARE_OUTLIER_TRIPS_SQL = f"""
WITH ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY RatecodeID, FLOOR(trip_distance) ORDER BY fare_amount) AS i,
    COUNT(*) OVER (PARTITION BY RatecodeID, FLOOR(trip_distance)) AS n
  FROM trip_records WHERE fare_amount > 0
),
usual AS (
  SELECT *, MIN(CASE WHEN 2 * i >= n THEN fare_amount END) OVER (PARTITION BY RatecodeID, FLOOR(trip_distance)) AS usual_fare FROM ranked
)
SELECT {TRIP_COLUMN_LIST}, usual_fare FROM usual WHERE fare_amount > 3 * usual_fare
"""
