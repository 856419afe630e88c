"""Incremental tables kept current from file streams.

Every streaming job here follows one pattern: a file stream feeds
``foreachBatch``; each micro-batch appends only rows whose key is not yet in a
history table (so replays after a failure, repeated export rows and reruns add
nothing), then recomputes the result for just the partitions the batch touched
and replaces those partitions.  History and results are Parquet tables
partitioned by date or by a hash bucket of the key, so a batch reads and rewrites
only what it touched, and stream progress lives in the checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.load.tables import hadoop_fs, read_or_none, replace_partitions
from marketlake.sources.raw import read_table, table_path

BUCKETS = 64


def bucket_of(*cols: str, buckets: int = BUCKETS) -> F.Column:
    """A stable hash bucket of key columns, for partitioning history tables."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(buckets)).cast("int")


def append_new(
    spark: SparkSession,
    rows: DataFrame,
    history_path: str,
    keys: Sequence[str],
    partition_col: str,
) -> DataFrame:
    """Appends the rows whose key is not in history yet (one row per key) and
    returns the distinct partition values the batch touched.  The anti join
    carries the partition column, so only the touched history partitions are read."""
    batch = rows.dropDuplicates(list(keys)).persist()
    try:
        touched = [r[0] for r in batch.select(partition_col).distinct().collect()]
        history = read_or_none(spark, history_path)
        new = batch
        if history is not None and touched:
            seen = history.where(F.col(partition_col).isin(touched)).select(partition_col, *keys)
            new = batch.join(seen, [partition_col, *keys], "left_anti")
        new.hint("rebalance", partition_col).write.mode("append").partitionBy(partition_col).parquet(history_path)
    finally:
        batch.unpersist()
    return touched


def refresh_partitions(
    spark: SparkSession,
    history_path: str,
    result_path: str,
    partition_col: str,
    touched: list,
    compute: Callable[[DataFrame], DataFrame],
) -> None:
    """Recomputes the result for the touched partitions from history and replaces
    only those partitions of the result table."""
    if not touched:
        return
    history = spark.read.parquet(history_path).where(F.col(partition_col).isin(touched))
    replace_partitions(compute(history), result_path, [partition_col])


def run_available(
    stream: DataFrame,
    checkpoint: str,
    handle: Callable[[DataFrame, int], None],
) -> None:
    """Processes everything that has arrived, in micro-batches, then stops; the
    checkpoint records progress so a rerun continues after the last batch."""
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def result_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The columns of ``schema`` of the result at ``path``; no rows if nothing arrived yet."""
    held = read_or_none(spark, path)
    none = spark.createDataFrame([], schema)
    return none if held is None else held.select(*none.columns)


def table_stream(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """A file stream of the table ``name`` under ``root``.  A table stored as a folder
    streams its files; a table stored as one file streams that name within its folder."""
    path = table_path(root, name)
    reader = spark.readStream.schema(read_table(spark, root, name).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    fs, p, _ = hadoop_fs(spark, path)
    if fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
