"""Column names and type checks for the trip records and the zone lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# The nineteen columns of the monthly trip file, in file order.
TRIP_COLUMNS = [
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "RatecodeID",
    "store_and_fwd_flag",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "Airport_fee",
]

# Money columns of a trip; total_amount is their sum.
MONEY_COLUMNS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "Airport_fee",
]

# The parts that make up total_amount, as the revenue breakdown reports them.
REVENUE_COMPONENTS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "Airport_fee",
    "total_amount",
]

ZONE_COLUMNS = ["LocationID", "Borough", "Zone", "service_zone"]

PICKUP_TS = "tpep_pickup_datetime"
DROPOFF_TS = "tpep_dropoff_datetime"

# The declared schema of a trip file, used where a reader cannot infer it
# (streaming file sources) and to build test inputs.
TRIP_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.IntegerType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.LongType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.LongType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("Airport_fee", T.DoubleType()),
    ]
)

ZONE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ZONE_COLUMNS])

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
_TIMESTAMP = (T.TimestampType, T.TimestampNTZType)

# What the reports need from a trip file: column -> (accepted types, description).
REQUIRED_TRIP_TYPES = {
    "tpep_pickup_datetime": (_TIMESTAMP, "a timestamp"),
    "tpep_dropoff_datetime": (_TIMESTAMP, "a timestamp"),
    "passenger_count": (_INTEGRAL, "an integer"),
    "PULocationID": (_INTEGRAL, "an integer"),
    "DOLocationID": (_INTEGRAL, "an integer"),
    "trip_distance": (_NUMERIC, "a number"),
    "fare_amount": (_NUMERIC, "a number"),
    "tip_amount": (_NUMERIC, "a number"),
    "total_amount": (_NUMERIC, "a number"),
}


class TripSchemaError(ValueError):
    """A trip file lacks a column the reports need, or has it with the wrong type."""


def check_trip_schema(df: DataFrame) -> DataFrame:
    """Raise TripSchemaError unless every required column exists with a usable type.

    Only the schema is inspected, so this costs no Spark job.  Extra columns and
    any integer or floating-point width are accepted.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for name, (accepted, what) in REQUIRED_TRIP_TYPES.items():
        if name not in fields:
            problems.append(f"missing column {name}")
        elif not isinstance(fields[name], accepted):
            problems.append(f"{name} must be {what}, found {fields[name].simpleString()}")
    if problems:
        raise TripSchemaError("trip records unusable: " + "; ".join(problems))
    return df
