"""Readers for the raw export tables landed as Parquet, one folder per dataset.

Every raw table keeps its lineage columns ``source_file`` and ``row_no``; the
report jobs carry them as ``_file`` and ``_row``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "shop_order_lines",
    "unit_orders",
    "tiktok_order_lines",
    "return_requests",
    "chat_replies",
    "sheet_rows",
    "staged_lines",
    "table_contracts",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads one landed table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy access to the landed tables under ``root``: ``Tables(spark, root).chat_replies``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
