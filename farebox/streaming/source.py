"""The trip stream: Parquet files appearing in a folder, read with the declared schema."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from farebox.schema import TRIP_SCHEMA


def trip_stream(spark: SparkSession, path: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Stream the trip records stored at ``path``.

    ``path`` is a folder that receives part files as they land, or a single
    Parquet file; a single file is streamed from its folder through a file
    name filter, since the file source watches folders.  ``max_files_per_trigger``
    bounds the size of one micro-batch, so a backlog is worked off in steps.
    A folder may still be empty when the stream starts.
    """
    reader = spark.readStream.schema(TRIP_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
    path = path.rstrip("/")
    name = posixpath.basename(path)
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if store.exists(hadoop_path) and store.getFileStatus(hadoop_path).isFile():
        return reader.option("pathGlobFilter", name).parquet(posixpath.dirname(path))
    return reader.parquet(path)
