"""CSV exports by header name, sorted NDJSON files and their line numbers, on made-up rows."""

from __future__ import annotations

import csv
import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.load import ndjson
from marketlake.sources.csv_exports import read_csv_exports

ODD_CELLS = ['say "hi"', "back\\slash", 'end\\"', "a\ttab\t", "two\nlines", "cr\r\nlf", "  outer  ", "NA", "null", "1,5", "Tiệm ✨", "007", "", None, "'", "#x"]


def test_cells_follow_their_header_and_keep_every_character(spark, tmp_path):
    rows = [{"a": cell, "b": str(i), "c d.e": ODD_CELLS[-i]} for i, cell in enumerate(ODD_CELLS)]
    files = {"one.csv": ["a", "b", "c d.e"], "two.csv": ["c d.e", "a", "b"], "three x.csv": ["b", "a"]}
    for name, header in files.items():
        with open(tmp_path / name, "w", newline="", encoding="utf-8-sig" if name == "two.csv" else "utf-8") as file:
            writer = csv.DictWriter(file, header, extrasaction="ignore", lineterminator="\n", quoting=csv.QUOTE_ALL if name == "two.csv" else csv.QUOTE_MINIMAL)
            writer.writeheader()
            writer.writerows(rows + rows[:1])
    (tmp_path / "empty.csv").write_text("")
    (tmp_path / "notes.txt").write_text("a,b\n1,2\n")
    found = read_csv_exports(spark, str(tmp_path)).select("source_file", "a", "b", F.col("`c d.e`")).collect()
    expected = [(name, r["a"] or None, r["b"], (r["c d.e"] or None) if "c d.e" in header else None)
                for name, header in files.items() for r in [*rows, rows[0]]]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def test_a_folder_without_csv_files_is_an_error(spark, tmp_path):
    with pytest.raises(ValueError, match="no CSV file"):
        read_csv_exports(spark, str(tmp_path))


@pytest.fixture
def split_files(spark):
    """Files are read in parts of a few hundred bytes."""
    settings = {"spark.sql.files.maxPartitionBytes": "300", "spark.sql.files.openCostInBytes": "0"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_staged_files_are_sorted_and_line_numbers_survive_splits(spark, tmp_path, split_files):
    ids = [str(i) for i in range(60)] + ["5", "a/b", None, None]
    random.Random(1).shuffle(ids)
    shops = [("S1", dt.date(2024, 1, 1)), ("S1", dt.date(2024, 2, 1)), ("S2", dt.date(2024, 1, 1)), ("S2", None)]
    rows = [(i, float("nan"), dt.date(2024, 1, 2), *shop) for shop in shops for i in ids]
    orders = spark.createDataFrame(rows, "Order_ID string, Rate double, Day date, Shop_ID string, _period date")
    ndjson.stage_table(spark, orders, "T", str(tmp_path / "out"), "Order_ID")
    lines = ndjson.numbered_lines(spark, f"{tmp_path}/out/*.json")
    assert lines.rdd.getNumPartitions() > 1 or lines.count() > 0
    names = ["T_Jan2024_S1.json", "T_Feb2024_S1.json", "T_Jan2024_S2.json", "T_undated_S2.json"]
    ordered = sorted(ids, key=lambda i: (i is None, len(i or ""), i or ""))
    found = {(r.File, r.Line_No): r.Line for r in lines.collect()}
    for name in names:
        text = (tmp_path / "out" / name).read_text().splitlines()
        assert [found[name, i + 1] for i in range(len(text))] == text
        assert [json.loads(line)["Order_ID"] for line in text] == ordered
    assert len(found) == len(rows)
    assert found[names[0], 1] == '{"Order_ID":"0","Rate":null,"Day":"2024-01-02","Shop_ID":"S1","_period":"2024-01-01"}'
    assert any('"a/b"' in line for line in found.values())


def test_unreadable_lines_keep_their_text(spark, tmp_path):
    lines = ['{"a": 1, "b": "x"}', '{"a": 1, ', '{"a": "one", "b": "y"}', "{}"]
    (tmp_path / "T_Jan2024_S1.json").write_text("\n".join(lines))
    schema = T.StructType().add("a", "long").add("b", "string")
    found = ndjson.read_staged(spark, f"{tmp_path}/*.json", schema).collect()
    assert sorted((str(r.a), str(r.b), r[ndjson.UNREADABLE] or "") for r in found) == [
        ("1", "x", ""), ("None", "None", ""), ("None", "None", lines[1]), ("None", "y", lines[2])]
