"""CSV exports whose files order their columns differently, read as one table.

Spark gives the cells of all files in one read to columns by position, whatever the headers say.  So
the files are grouped by header line, each group is read with its own columns, and the groups are put
together by name.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.load.tables import hadoop_fs, read_file_name
from marketlake.operators.frames import col, union_by_name

#: Quotes are doubled inside quotes, and cells are kept as they are: line breaks, outer spaces and all.
CSV_OPTIONS = {"header": True, "multiLine": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def header_of(spark: SparkSession, path: str) -> tuple[str, ...]:
    """The column names in the first line of a CSV file; none if it is empty."""
    fs, file, jvm = hadoop_fs(spark, path)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(file), "UTF-8"))
    try:
        line = reader.readLine()
    finally:
        reader.close()
    return tuple(next(csv.reader([line.removeprefix("﻿")]))) if line else ()


def read_csv_exports(spark: SparkSession, folder: str) -> DataFrame:
    """All ``.csv`` files in ``folder``, every cell as text under its header's name, an empty one NULL.

    ``source_file`` is the name of the file that a row came from.  A column that a file lacks is NULL
    there.  In files whose lines end in CR LF, such a break within a cell becomes LF.  Only the first line of each file is read here; a file is one task, since line breaks in
    cells do not let it be split."""
    fs, parent, _ = hadoop_fs(spark, folder)
    paths = [s.getPath().toString() for s in fs.listStatus(parent) if s.getPath().getName().endswith(".csv")]
    groups: dict[tuple[str, ...], list[str]] = defaultdict(list)
    with ThreadPoolExecutor(16) as pool:
        for path, header in zip(paths, pool.map(lambda p: header_of(spark, p), paths), strict=True):
            if header:
                groups[header].append(path)
    if not groups:
        raise ValueError(f"no CSV file with a header in {folder}")
    reads = []
    for header, files in sorted(groups.items()):
        schema = T.StructType([T.StructField(name, T.StringType()) for name in header])
        rows = spark.read.schema(schema).options(**CSV_OPTIONS).csv(files)
        reads.append(rows.select(*[F.when(col(n) != "", col(n)).alias(n) for n in header], read_file_name().alias("source_file")))
    return union_by_name(reads)
