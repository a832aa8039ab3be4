"""Writing results and landing inputs.

Every sink replaces its target (``mode("overwrite")``) so that a job stopped
part-way is simply rerun.  Because Spark deletes an overwrite target before it
has finished reading, a target that is, contains, or lies inside one of the
job's input paths is refused up front.
"""

from __future__ import annotations

import posixpath
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.session import new_work_dir
from farebox.sources.tables import read_trip_records, read_zone_csv


class UnsafeTargetError(ValueError):
    """An output path would overwrite (part of) an input."""


def _normalise(path: str) -> tuple[str, str]:
    """Store and absolute path, with the default store filled in and ``.`` and ``..`` resolved."""
    spark = SparkSession.active()
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    parsed = urlparse(store.makeQualified(hadoop_path).toString())
    return f"{parsed.scheme}://{parsed.netloc}", posixpath.normpath("/" + parsed.path.lstrip("/"))


def _overlaps(a: str, b: str) -> bool:
    sa, pa = _normalise(a)
    sb, pb = _normalise(b)
    if sa != sb:
        return False
    return pa == pb or pa.startswith(pb.rstrip("/") + "/") or pb.startswith(pa.rstrip("/") + "/")


def guard_target(target: str, inputs: list[str] | tuple[str, ...] = ()) -> str:
    """Return target unless it equals, contains or lies inside an input path."""
    for source in inputs:
        if source and _overlaps(target, source):
            raise UnsafeTargetError(f"refusing to write {target}: it overlaps the input {source}")
    return target


def write_parquet(df: DataFrame, path: str, inputs: list[str] | tuple[str, ...] = (), partition_by: list[str] | None = None) -> str:
    """Write a DataFrame as a Parquet folder that replaces whatever the target held."""
    guard_target(path, inputs)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write df to a fresh shared work folder and read it back, for results that several steps need.

    They are computed once, their size is known when the next step is planned,
    and losing an executor does not repeat the work.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_zone_csv(zones: DataFrame, path: str, inputs: list[str] | tuple[str, ...] = ()) -> str:
    """Write a zone lookup as CSV with a header, keeping text exactly.

    Spaces around values are kept (Spark's CSV writer trims them by default),
    nulls become empty fields, and fields with commas or quotes are quoted, so
    reading the file back by header gives the same rows.  As in the published
    lookup, an empty field stands for null, so empty text reads back as null.  The lookup is small and
    bounded, so it is written as one file, as it is published.
    """
    guard_target(path, inputs)
    (
        zones.coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


# How each landed dataset is stored under a data root.
LANDED_FORMATS = {"trip_records": "parquet", "taxi_zones": "csv"}


def landed_path(root: str, dataset: str) -> str:
    """Folder of a landed dataset: ``<root>/<dataset>.<format>``."""
    return f"{root.rstrip('/')}/{dataset}.{LANDED_FORMATS[dataset]}"


def land_taxi_inputs(
    spark: SparkSession,
    trips: DataFrame,
    zones: DataFrame,
    data_root: str,
    inputs: list[str] | tuple[str, ...] = (),
) -> DataFrame:
    """Land trips as Parquet and zones as CSV under one data root and report them.

    Each dataset replaces any earlier copy at ``<root>/trip_records.parquet``
    and ``<root>/taxi_zones.csv`` (folders of part files); landing twice gives
    the same result.  Returns one
    row per dataset with the number of rows read back.
    """
    root = data_root.rstrip("/")
    guard_target(root, inputs)
    trips_path = write_parquet(trips, landed_path(root, "trip_records"), inputs)
    zones_path = write_zone_csv(zones, landed_path(root, "taxi_zones"), inputs)
    landed_trips = read_trip_records(spark, trips_path, check=False)
    landed_zones = read_zone_csv(spark, zones_path)
    return landed_trips.groupBy().count().select(
        F.lit("trip_records").alias("dataset"), F.lit("parquet").alias("format"), F.col("count").alias("row_count")
    ).unionByName(
        landed_zones.groupBy().count().select(
            F.lit("taxi_zones").alias("dataset"), F.lit("csv").alias("format"), F.col("count").alias("row_count")
        )
    )


def data_files(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """Every data file under a folder with its name and length, without reading contents."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{suffix}")
        .option("recursiveFileLookup", True)
        .load(folder)
        .select(F.col("_metadata.file_path").alias("path"), F.col("length").alias("file_size"))
    )


def landed_file_inventory(spark: SparkSession, data_root: str) -> DataFrame:
    """One row per landed data file: dataset, file name, size in bytes and rows.

    Sizes come from a file listing (``binaryFile`` without its content column),
    row counts from the ``_metadata`` column of a distributed read, so files
    with no rows still appear with row_count 0.  Marker and metadata files are
    left out by their suffix.
    """
    root = data_root.rstrip("/")
    parts = []
    for dataset, suffix, reader in (
        ("trip_records", ".parquet", lambda p: spark.read.parquet(p)),
        ("taxi_zones", ".csv", lambda p: read_zone_csv(spark, p)),
    ):
        folder = landed_path(root, dataset)
        files = data_files(spark, folder, suffix)
        counts = reader(folder).select(F.col("_metadata.file_path").alias("path")).groupBy("path").count()
        parts.append(
            files.join(counts, "path", "left").select(
                F.lit(dataset).alias("dataset"),
                F.element_at(F.split("path", "/"), -1).alias("file_name"),
                F.col("file_size").cast("bigint").alias("file_size"),
                F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("row_count"),
            )
        )
    return parts[0].unionByName(parts[1])
