"""Session construction and the shared work folder.

Jobs that need durable scratch space (checkpoints, staged tables, stream
state) take it from the cluster's ``spark.checkpoint.dir`` so that it lives on
shared storage and survives the loss of any executor.  Only a local-mode
session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "farebox", master: str | None = None, shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with adaptive execution and the UI switched off."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    Reads ``spark.checkpoint.dir`` (or a directory set on the context).  When
    neither is set, a local-mode session gets a fresh temporary folder, which is
    then also registered as its checkpoint directory; any other session raises,
    because a machine-local folder is not visible to a cluster's executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="farebox-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
        return root
    raise RuntimeError("set spark.checkpoint.dir to a shared folder; farebox keeps checkpoints and staged tables there")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the work root for one run of one job."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"

