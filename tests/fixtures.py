"""Small hand-built inputs with the awkward cases the reports must handle.

The rows are made up for the tests.  ``trip_id`` is an extra column: the
reports carry unknown columns through, and it names each row in assertions.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from farebox.schema import TRIP_SCHEMA, ZONE_SCHEMA

EDGE_SCHEMA = T.StructType([T.StructField("trip_id", T.LongType())] + list(TRIP_SCHEMA.fields))


def _ts(text: str | None):
    return datetime.fromisoformat(text) if text else None


def trip(trip_id, pickup, dropoff, passengers, distance, pu, do, fare, tip, total, **other):
    """One trip row in the full trip schema; columns not given are filled with plain values."""
    row = {
        "trip_id": trip_id,
        "VendorID": other.get("VendorID", 2),
        "tpep_pickup_datetime": _ts(pickup),
        "tpep_dropoff_datetime": _ts(dropoff),
        "passenger_count": passengers,
        "trip_distance": None if distance is None else float(distance),
        "RatecodeID": other.get("RatecodeID", 1),
        "store_and_fwd_flag": other.get("store_and_fwd_flag", "N"),
        "PULocationID": pu,
        "DOLocationID": do,
        "payment_type": other.get("payment_type", 1),
        "fare_amount": None if fare is None else float(fare),
        "extra": 0.0,
        "mta_tax": 0.5,
        "tip_amount": None if tip is None else float(tip),
        "tolls_amount": 0.0,
        "improvement_surcharge": 1.0,
        "total_amount": None if total is None else float(total),
        "congestion_surcharge": 2.5,
        "Airport_fee": 0.0,
    }
    return tuple(row[f.name] for f in EDGE_SCHEMA.fields)


EDGE_TRIPS = [
    trip(1, "2024-06-01 10:00:59", "2024-06-01 10:31:01", 3, 5.5, 1, 2, 20, 5, 25),
    trip(2, "2024-06-01 23:50:00", "2024-06-02 00:35:00", 4, 12, 2, 3, 40, 5, 45),
    trip(3, "2024-06-01 12:00:00", "2024-06-01 12:10:00", 2, 9, 3, 1, 10, 1, 11),
    trip(4, "2024-06-02 08:00:00", "2024-06-02 08:20:00", 3, 5, 4, 4, None, None, None),
    trip(5, "2024-06-03 09:01:30", "2024-06-03 09:00:00", 5, 6, 1, 2, -10, 0, -10),
    trip(6, None, "2024-06-03 10:00:00", 3, 7, 99, 99, 30, 9, 39),
    trip(7, "2024-06-03 11:00:00", "2024-06-03 11:05:00", None, 8, None, 5, 1, 0, 1.005),
]

# Zone lookup rows: ids 2 and 3 share a name and borough; 5 has no borough; "x" is not a number.
EDGE_ZONES = [
    ("1", "North", "Harbor", "Core Zone"),
    ("2", "South", "Park", "Outer Zone"),
    ("3", "South", "Park", "Outer Zone"),
    ("4", "East", "Park", "Outer Zone"),
    ("5", None, "N/A", "N/A"),
    ("6", "West", "Hill", "Airports"),
    ("x", "West", "Bad", "Outer Zone"),
]


def edge_trips(spark: SparkSession, rows=None) -> DataFrame:
    return spark.createDataFrame(rows if rows is not None else EDGE_TRIPS, EDGE_SCHEMA)


def edge_zones(spark: SparkSession, rows=None) -> DataFrame:
    return spark.createDataFrame(rows if rows is not None else EDGE_ZONES, ZONE_SCHEMA)
