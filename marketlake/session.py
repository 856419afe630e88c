"""Session helpers: a local session for tools and tests, and the shared work folder.

Jobs that write (staged files, loaded tables, streaming progress) put their output
under the folder the cluster names in ``spark.checkpoint.dir``.  Only a local
session without that setting gets a private folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(app: str = "marketlake", cores: str | int = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with AQE (skew joins, partition coalescing) and no UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", os.environ.get("MARKETLAKE_DRIVER_MEMORY", "8g"))
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """The shared folder for job output: ``spark.checkpoint.dir`` when set (also as
    the context's checkpoint folder); a new private folder only in local mode."""
    conf = spark.conf.get(CHECKPOINT_KEY, None)
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if conf:
        if not current:
            sc.setCheckpointDir(conf)
        return conf.rstrip("/")
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder every executor can reach")
    path = tempfile.mkdtemp(prefix="marketlake-")
    spark.conf.set(CHECKPOINT_KEY, path)
    sc.setCheckpointDir(path)
    return path


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the work root for one run of a job."""
    return f"{work_root(spark)}/{name}/{uuid.uuid4().hex}"
