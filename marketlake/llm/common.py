"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.session import run_folder


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The corpus table ``name`` under ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Cuts the lineage: what follows survives lost executors without repeating the work,
    and reads the same rows however often it runs."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    # Spark deletes a finished job's shuffle files once the driver has collected its garbage.
    df.sparkSession.sparkContext._jvm.System.gc()
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Entries of a few numbers each that may be sent to every executor.
MOST_BROADCAST_ENTRIES = 1_000_000


def small_or_shuffled(df: DataFrame, entries: str = "1") -> DataFrame:
    """``df`` (stored) marked to be sent to every executor if it holds few ``entries`` in all rows.

    Saves shuffling whole texts to match them with few keys; a larger ``df`` joins as usual."""
    total = df.agg(F.sum(F.expr(entries))).first()[0] or 0
    return F.broadcast(df) if total <= MOST_BROADCAST_ENTRIES else df
