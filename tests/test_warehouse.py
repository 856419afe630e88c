"""Warehouse tables of staged lines and versioned snapshots, on made-up contracts and lines."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import DataFrame

from marketlake.load import tables
from marketlake.streaming import jobs

CONTRACTS = [
    ("Visits", 1, 1, "Date", "DATE", "REQUIRED"), ("Visits", 1, 2, "Visitors", "INTEGER", "NULLABLE"), ("Visits", 1, 3, "Rate", "FLOAT", "NULLABLE"),
    ("Fees", 2, 1, "Date", "STRING", "NULLABLE"), ("Fees", 2, 2, "Start", "TIME", "NULLABLE"), ("Unused", 3, 1, "A", "STRING", "REQUIRED"),
]
MARCH, APRIL = dt.datetime(2024, 3, 1), dt.datetime(2024, 4, 1)


@pytest.fixture(scope="module")
def contracts(spark) -> DataFrame:
    return spark.createDataFrame(CONTRACTS, "table_name string, table_no int, position int, column_name string, data_type string, mode string")


def stage(spark, file: str, at: dt.datetime, *lines: str) -> DataFrame:
    return spark.createDataFrame([(file, i + 1, line, at) for i, line in enumerate(lines)], "source_file string, line_no bigint, line string, staged_at timestamp_ntz")


FIRST = ['{"date": "05-03-2024", "VISITORS": "3"}', '{"Date": "2024-03-06", "Rate": 1}', '{"Date": "soon"}', '{"Date": "2024-03-07", "x": 1}', '{"a":1}]']
JANUARY = "Visits_Jan2024_SH1.json"


def test_readers_keep_the_old_snapshot_while_a_write_fails(spark, tmp_path):
    path = f"{tmp_path}/t"
    assert tables.read_snapshot(spark, path) is None
    tables.replace_snapshot(spark.range(3), path)
    # Built from the table that it replaces.
    tables.replace_snapshot(tables.read_snapshot(spark, path).selectExpr("id + 1 as id"), path)
    reader = tables.read_snapshot(spark, path)
    with pytest.raises(Exception):
        tables.replace_snapshot(spark.range(5).selectExpr("if(id < 4, id, raise_error('stop')) as id"), path)
    assert [sorted(r.id for r in t.collect()) for t in (reader, tables.read_snapshot(spark, path))] == [[1, 2, 3], [1, 2, 3]]
    tables.replace_snapshot(spark.range(1), path)
    assert tables.read_snapshot(spark, path).count() == 1 and reader.count() == 3
