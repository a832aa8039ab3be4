"""Reading the trip records and their lookups.

A data folder holds one Parquet dataset per table, ``<root>/<table>.parquet``
(a file or a folder of part files).  The zone lookup can also be a CSV file
with a header, as it is published; it is then read with every column as text,
exactly as the file has it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.schema import ZONE_COLUMNS, check_trip_schema


def table_path(root: str, table: str) -> str:
    """Path of a table's Parquet dataset under a data folder."""
    return f"{root.rstrip('/')}/{table}.parquet"


def read_trip_records(spark: SparkSession, path: str, check: bool = True) -> DataFrame:
    """Read trip records as Parquet with the file's own schema.

    With ``check`` (the default) the schema is validated before any report
    runs: a missing or mistyped required column raises TripSchemaError.
    Extra columns pass through untouched.
    """
    trips = spark.read.parquet(path)
    return check_trip_schema(trips) if check else trips


def read_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a zone lookup CSV by its header, every column as text.

    No type inference and no declared schema, because a declared schema binds
    by position and would ignore the header.  An empty field reads as null; the
    text ``N/A`` stays a value; spaces inside fields are kept.
    """
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", True)
        .csv(path)
    )


def read_zone_lookup(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Read the zone lookup from CSV (by header) or Parquet, keeping its text columns."""
    fmt = fmt or ("csv" if path.rstrip("/").lower().endswith(".csv") else "parquet")
    zones = read_zone_csv(spark, path) if fmt == "csv" else spark.read.parquet(path)
    missing = [c for c in ("LocationID", "Borough", "Zone") if c not in zones.columns]
    if missing:
        raise ValueError(f"zone lookup lacks columns {missing}")
    return zones.select(*[c for c in ZONE_COLUMNS if c in zones.columns])


def read_payment_types(spark: SparkSession, path: str) -> DataFrame:
    """Payment type codes and their labels."""
    return spark.read.parquet(path).select("payment_type", "description")


def read_rate_codes(spark: SparkSession, path: str) -> DataFrame:
    """Rate codes and their labels."""
    return spark.read.parquet(path).select("RatecodeID", "description")


def trips_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validated trip records of a data folder."""
    return read_trip_records(spark, table_path(data_dir, "trip_records"))


def zones_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone lookup of a data folder."""
    return read_zone_lookup(spark, table_path(data_dir, "taxi_zones"))


def payment_types_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_payment_types(spark, table_path(data_dir, "payment_types"))


def rate_codes_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_rate_codes(spark, table_path(data_dir, "rate_codes"))


def arrivals_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """When the feed received each trip record of a data folder, without a key to the trips."""
    return spark.read.parquet(table_path(data_dir, "trip_arrivals"))
