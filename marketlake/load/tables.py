"""Writing report tables: replacing periods, appending, replacing snapshots, and
staging NDJSON files.

Periods are replaced with dynamic partition overwrite on the path writer, so
rerunning a period rewrites only that period's folder and leaves the others
intact.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.session import run_folder


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None before its first write."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder of the shared work folder, for jobs that read it
    several times, each only the columns that it needs."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Writes ``df`` partitioned by ``partition_by``, replacing only the partitions
    it holds rows for.  The rebalance hint lets AQE size the write tasks: small
    partitions coalesce into one file, a skewed one splits across tasks."""
    (
        df.hint("rebalance", *partition_by).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def append(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def _current_version(spark: SparkSession, path: str) -> int:
    """The version that readers of the snapshot table at ``path`` see; 0 before the first."""
    fs, folder, _ = hadoop_fs(spark, f"{path}/_current")
    if not fs.exists(folder):
        return 0
    return max((int(s.getPath().getName()) for s in fs.listStatus(folder)), default=0)


def replace_snapshot(df: DataFrame, path: str) -> None:
    """Replaces a whole dimension table: writes it as the next version, then points to it.

    The pointer is an empty file named after the version, and the highest one counts.  Readers
    see the earlier version until then, also when a write fails; ``df`` may be made from it.
    Earlier versions stay where they are."""
    spark = df.sparkSession
    version = _current_version(spark, path) + 1
    df.write.mode("overwrite").parquet(f"{path}/version={version}")
    fs, pointer, _ = hadoop_fs(spark, f"{path}/_current/{version}")
    fs.create(pointer, True).close()


def read_snapshot(spark: SparkSession, path: str) -> DataFrame | None:
    """The current version of the snapshot table at ``path``, or None before its first write."""
    version = _current_version(spark, path)
    return spark.read.parquet(f"{path}/version={version}") if version else None


def json_safe(df: DataFrame) -> DataFrame:
    """NaN and infinities become NULL: JSON has no value for them."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def write_ndjson(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """One UTF-8 JSON object per line with every column present (NULL written as
    ``null``), dates as ``yyyy-MM-dd``."""
    w = (
        json_safe(df).write.mode("overwrite")
        .option("ignoreNullFields", "false")
        .option("dateFormat", "yyyy-MM-dd")
        .option("encoding", "UTF-8")
    )
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.json(path)


def read_file_name() -> Column:
    """The name of the file that a row is read from; Spark gives it percent-encoded."""
    return F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, the path itself and the JVM gateway."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def stage_files(
    spark: SparkSession,
    df: DataFrame,
    out_dir: str,
    name_col: str,
    order: Sequence[Column] = (),
    write: Callable[[DataFrame, str, Sequence[str]], None] = write_ndjson,
) -> list[str]:
    """Writes one file (NDJSON, unless ``write`` makes another) per distinct
    ``name_col`` value, named after it, with its rows in the given ``order``.

    Rows of one file go to one task (``repartition`` on the name), the writer puts
    each name in its own folder, and the single part file of every folder is then
    renamed to ``<out_dir>/<name>`` -- one metadata operation per staged file."""
    tmp = f"{out_dir}/_parts-{uuid.uuid4().hex}"
    keyed = df.withColumn("_stage_name", F.col(name_col)).drop(name_col).repartition("_stage_name")
    write(keyed.sortWithinPartitions("_stage_name", *order), tmp, ["_stage_name"])
    fs, root, jvm = hadoop_fs(spark, tmp)
    staged = []
    for status in fs.listStatus(root):
        if not status.isDirectory():
            continue
        folder = status.getPath()
        name = folder.getName().split("=", 1)[1]
        name = jvm.java.net.URLDecoder.decode(name, "UTF-8")
        parts = [s.getPath() for s in fs.listStatus(folder) if s.getPath().getName().startswith("part-")]
        target = jvm.org.apache.hadoop.fs.Path(f"{out_dir}/{name}")
        if len(parts) != 1:
            raise RuntimeError(f"expected one part file for {name}, found {len(parts)}")
        fs.rename(parts[0], target)
        staged.append(f"{out_dir}/{name}")
    fs.delete(root, True)
    return staged
