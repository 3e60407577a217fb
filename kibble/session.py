"""Session helpers: the shared scratch folder for written intermediate tables and sinks."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When a session in local mode names none, as in a test, a fresh folder is made and set as the
    checkpoint directory, so ``DataFrame.checkpoint`` works too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="kibble-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint folder for one run's written table."""
    return f"{checkpoint_root(spark)}/kibble/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, spark: SparkSession, name: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a fresh scratch path and read it back, cutting the
    lineage so that later stages and retries start from the written table. With
    ``partition_by``, a filter on that column reads, and is sized by, its own files only."""
    path = scratch_path(spark, name)
    writer = df.write.mode("overwrite")
    (writer.partitionBy(partition_by) if partition_by else writer).parquet(path)
    return spark.read.parquet(path)
