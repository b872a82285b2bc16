"""Intermediate tables in the folder that all machines of a cluster share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name below `spark.checkpoint.dir`.

    A local session without that setting gets a temporary folder; on a cluster
    the setting is required, since executors do not see each other's disks.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local") or "cluster" in spark.sparkContext.master:
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        spark.sparkContext.setCheckpointDir(root)
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def stored(table: DataFrame, purpose: str) -> DataFrame:
    """Write `table` once to the shared folder and read it back.

    Unlike a cache, the copy survives the loss of an executor; unlike
    `checkpoint()`, the plan runs once and later reads prune columns.
    """
    spark = table.sparkSession
    folder = shared_folder(spark, purpose)
    table.write.parquet(folder)
    return spark.read.schema(table.schema).parquet(folder)
