"""Tables written once to shared storage so that later steps read them instead of computing them again."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from farebox.session import new_work_dir

BATCH_SIZE = "spark.sql.execution.arrow.maxRecordsPerBatch"
# Rows that go to a Python worker at a time.  Rows with whole texts are long, and a batch is held by Spark and by the worker.
BATCH_ROWS = 1_000


@contextmanager
def short_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs run inside send at most BATCH_ROWS rows at a time to Python; a smaller setting of the session stays."""
    usual = spark.conf.get(BATCH_SIZE)
    if not 0 < int(usual) <= BATCH_ROWS:
        spark.conf.set(BATCH_SIZE, str(BATCH_ROWS))
    try:
        yield
    finally:
        spark.conf.set(BATCH_SIZE, usual)


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write df as Parquet in a new shared work folder and return a DataFrame that reads it.

    Every task's output is committed once, so the rows stay the same however
    often they are read and whichever executors are lost afterwards.
    """
    path = new_work_dir(df.sparkSession, label)
    with short_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
