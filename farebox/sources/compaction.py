"""Rewriting a folder of many small Parquet files as few large ones."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.sources.folders import exists, matches, move, put_in_place
from farebox.sources.storage import data_files

BLOCK_BYTES = 128 * 1024 * 1024


def _fingerprint(rows: DataFrame) -> tuple:
    """Row count and a checksum that does not depend on the order of rows."""
    content = F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns], *[F.col(f"`{c}`").isNull() for c in rows.columns])
    return tuple(rows.agg(F.count(F.lit(1)), F.sum(content.cast("decimal(38, 0)"))).first())


def _sizes(spark: SparkSession, folder: str) -> tuple[int, int, int]:
    """Number of data files, their bytes, and the bytes of the largest."""
    row = data_files(spark, folder, ".parquet").agg(F.count(F.lit(1)), F.sum("file_size"), F.max("file_size")).first()
    return row[0], row[1] or 0, row[2] or 0


def _resume(spark: SparkSession, folder: str, name: str, parent: str) -> None:
    """Move the finished files in if an earlier run was stopped after it had moved the old ones aside."""
    if not exists(spark, folder):
        for former in matches(spark, f"{parent}/_former-*-{name}"):
            compacted = former.replace("/_former-", "/_compacted-")
            if exists(spark, compacted):
                move(spark, compacted, folder)
                return


def compact_files(spark: SparkSession, folder: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Replace a folder's files by files of about ``block_bytes``; return one row that says what changed.

    The new files are written beside the folder and compared with the old ones
    before they take their place, so a run that is stopped at any point loses
    or doubles nothing, and the next one completes the work.  The old files
    stay beside the folder, as ``_former-...``, until someone removes them.
    Columns: files_before, files_after, bytes_after, largest_file, row_count.
    """
    folder = folder.rstrip("/")
    parent, name = posixpath.split(folder)
    _resume(spark, folder, name, parent)
    before, size, _ = _sizes(spark, folder)
    rows = spark.read.parquet(folder)
    wanted = _fingerprint(rows)
    while True:
        run = uuid.uuid4().hex[:12]
        new = f"{parent}/_compacted-{run}-{name}"
        rows.repartition(max(1, round(size / block_bytes))).write.parquet(new)
        after, written, largest = _sizes(spark, new)
        # Small files compress worse, so the first guess at the number of files can be too high.
        if largest <= 2 * block_bytes and after <= 1 + 2 * written / block_bytes or size == written:
            break
        size = written
    if _fingerprint(spark.read.schema(rows.schema).parquet(new)) != wanted:
        raise RuntimeError(f"{new} does not hold the rows of {folder}; the folder was left as it is")
    put_in_place(spark, new, folder, f"{parent}/_former-{run}-{name}")
    report = [(before, after, written, largest, spark.read.schema(rows.schema).parquet(folder).count())]
    return spark.createDataFrame(report, "files_before long, files_after long, bytes_after long, largest_file long, row_count long")
