"""A keyed Parquet table kept current by merging each micro-batch into it.

Each batch writes a new version folder, ``<root>/version=<batch id>``, holding
the previous version with the batch's keys replaced or inserted.  Version n is
always built from the newest version *before* n, so replaying batch n after a
failure rebuilds the same version: the merge is idempotent and the table never
holds a key twice.  Readers take the newest version; a version whose write did
not commit has no visible files and is ignored.

Older versions written by the same table object in the same run are removed
once two newer ones exist, so storage stays at about two copies of the table
however long a stream runs; versions left by earlier runs are never touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class KeyedTable:
    def __init__(self, spark: SparkSession, root: str, keys: list[str], keep: int = 2):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = keys
        self.keep = keep
        self._written: list[int] = []

    def _remove(self, version: int) -> None:
        """Delete one version folder this object wrote, through the Hadoop file system of the path."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/version={version}")
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    def _versions(self) -> DataFrame | None:
        """All committed versions, or None before the first; an error in reading them is raised."""
        pattern = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/version=*/*.parquet")
        store = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return self.spark.read.parquet(self.root) if store.globStatus(pattern) else None

    def snapshot(self, before: int | None = None) -> DataFrame | None:
        """The newest version (optionally the newest before a batch id), without the version column."""
        versions = self._versions()
        if versions is None:
            return None
        if before is not None:
            versions = versions.where(F.col("version") < before)
        newest = versions.agg(F.max("version")).scalar()
        return versions.where(F.col("version") == newest).drop("version")

    def merge(self, updates: DataFrame, batch_id: int) -> None:
        """Upsert a batch: rows whose key matches (nulls equal) are replaced, new keys inserted."""
        updates = updates.persist()
        try:
            prior = self.snapshot(before=batch_id)
            if prior is None:
                merged = updates
            else:
                cond = [prior[k].eqNullSafe(updates[k]) for k in self.keys]
                merged = prior.join(updates, cond, "left_anti").unionByName(updates)
            merged.write.mode("overwrite").parquet(f"{self.root}/version={batch_id}")
        finally:
            updates.unpersist()
        if batch_id not in self._written:
            self._written.append(batch_id)
        while len(self._written) > self.keep:
            self._remove(self._written.pop(0))

    def read(self) -> DataFrame:
        """The current table."""
        current = self.snapshot()
        if current is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        return current
