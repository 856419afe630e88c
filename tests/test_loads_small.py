"""Loading of staged lines: what counts as a JSON object, and restaged files."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from marketlake.functions.cells import date_quarantined
from marketlake.load import monthly
from marketlake.load.monthly import FAILED, LOADED, NO_INPUT, _write_loaded
from marketlake.operators.frames import Typed, typed_select
from marketlake.plans import insights, shopee
from marketlake.streaming.jobs import incremental_load


def test_blank_text_is_no_date(spark):
    rows = spark.createDataFrame([("  ",), ("",), (None,), ("2024-01-31",)], "d string")
    assert [r.q for r in rows.select(date_quarantined("d").alias("q")).collect()] == [True, False, False, False]


def test_restaged_file_without_accepted_lines_leaves_no_rows(spark, tmp_path):
    # Made-up contract and lines.
    contract = [("Visits", 1, 1, "Shop_ID", "STRING", "REQUIRED"), ("Visits", 1, 2, "Visitors", "INTEGER", "NULLABLE")]
    spark.createDataFrame(contract, "table_name string, table_no int, position int, column_name string, data_type string, mode string").write.parquet(
        str(tmp_path / "in" / "table_contracts.parquet"))
    lines = os.path.join(tmp_path, "in", "staged_lines.parquet")

    def stage(day: int, *texts: str) -> list:
        rows = [("Visits_Jan2024_SH1.json", i + 1, text, dt.datetime(2024, 2, day)) for i, text in enumerate(texts)]
        spark.createDataFrame(rows, "source_file string, line_no bigint, line string, staged_at timestamp_ntz").coalesce(1).write.mode("append").parquet(lines)
        return incremental_load(spark, str(tmp_path / "in"), str(tmp_path / "work")).collect()

    assert stage(1, "no json") == []
    assert len(stage(2, '{"Shop_ID": "SH1"}', '{"Shop_ID": "SH1", "Visitors": 2}')) == 2
    assert stage(3, "no json") == []


@pytest.mark.parametrize("column", ["_period", "Date"])
def test_rerun_replaces_loaded_shops_and_keeps_failed_ones(spark, tmp_path, column):
    # Made-up rows; a letter names the run that wrote them.
    path, march, april = str(tmp_path / "t"), dt.date(2024, 3, 1), dt.date(2024, 4, 1)

    def load(rows: list, statuses: list) -> list:
        df = spark.createDataFrame(rows, f"Shop_ID string, {column} date, v string, _rejected boolean").withColumn("_errors", F.lit(""))
        _write_loaded(df, spark.createDataFrame(statuses, "Shop_ID string, _period date, Status string"), column, path)
        return sorted((r.Shop_ID, r[column].month, r.v) for r in spark.read.parquet(path).collect())

    first = [("A", march, "a", False), ("B", march, "a", False), ("B", march, "bad", True), ("A", april, "a", False)]
    assert load(first, [("A", march, LOADED), ("B", march, LOADED), ("A", april, LOADED)]) == [
        ("A", 3, "a"), ("A", 4, "a"), ("B", 3, "a")]
    # B fails: its earlier rows stay, A's are replaced.
    again = [("A", march, "b", False), ("B", march, "b", False)]
    assert load(again, [("A", march, LOADED), ("B", march, FAILED)]) == [("A", 3, "b"), ("A", 4, "a"), ("B", 3, "a")]
    assert load(again, [("A", march, FAILED), ("B", march, NO_INPUT)]) == [("A", 3, "b"), ("A", 4, "a"), ("B", 3, "a")]
    # All rows of a loaded month were rejected: nothing of it is left.
    assert load([("A", april, "c", True)], [("A", april, LOADED)]) == [("A", 3, "b"), ("B", 3, "a")]


def test_ad_spend_is_summed_exactly(spark):
    fees = spark.createDataFrame([("S", "Ads spend", -0.1), ("S", "Ads spend", -0.2), ("T", "Bonus", 1.0)], "Shop_ID string, Ads_Credit_Type string, Amount double")
    sales = spark.createDataFrame([], "Shop_ID string, Channel string, Date date, Sales decimal(18,2)")
    rows = insights.ads_spend_vs_sales(fees.withColumn("_period", F.lit("2024-01-01").cast("date")), sales).collect()
    assert {r.Shop_ID: str(r.Ads_Spend) for r in rows} == {"S": "0.3", "T": "0.0"}


def _order_lines(spark, folder) -> None:
    """Made-up order lines of March and April, each with a quantity that is no number."""
    names = [c.lower() for c in shopee.SHOPEE_ORDER_COLUMNS if c != "Created_Date" and not c.startswith("_")]
    schema = ", ".join(f"{name} string" for name in [*names, "order_creation_date", "source_file"]) + ", row_no bigint"
    held = {"shop_id": "S", "username": "u", "quantity": "two", "order_creation_date": "2024-03-02 10:00"}
    rows = [
        (*[{**held, "order_id": month}.get(name) for name in names], held["order_creation_date"], f"Shopee_Order_{month}2024_S.xlsx", 1)
        for month in ("Mar", "Apr")
    ]
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/shop_order_lines.parquet")


def test_chats_join_the_order_rows_that_were_written_for_the_order_table(spark, tmp_path, monkeypatch):
    _order_lines(spark, tmp_path)
    chat = ("u", "S", "Shopee_Chat_Mar2024_S.xlsx", 1, "hello", "0:01:00", "2-3-2024 9:00")  # made up
    names = ("sender", "shop_id", "source_file", "row_no", "responded_message", "response_time", "responded_timestamp")
    spark.createDataFrame([chat], list(names)).write.parquet(f"{tmp_path}/chat_replies.parquet")
    typed, calls = shopee.shopee_orders, []
    monkeypatch.setattr(shopee, "shopee_orders", lambda lines: calls.append(1) or typed(lines))
    run = monthly.Run(spark, str(tmp_path), [dt.date(2024, 3, 1)])
    assert [r.Order_ID for r in run.report("Shopee_Order").collect()] == ["Mar"]
    assert [(r.Sender, r.Order_ID) for r in run.report("Shopee_Details_Chat").collect()] == [("u", "Mar")]
    assert len(calls) == 1


def test_cells_are_parsed_once_for_values_and_errors(spark):
    rows = spark.createDataFrame([("a",), (None,)], "x string")
    typed = typed_select(rows, [Typed("X", "x", "custom", fn=lambda c: F.nullif(F.upper(c), F.lit("A")))])
    assert sorted((r.X, r._errors) for r in typed.collect()) == [(None, ""), (None, "X")]
    once = typed_select(rows, [Typed("X", "x", "custom", fn=F.upper)])
    assert once._jdf.queryExecution().optimizedPlan().toString().count("upper(") == 1


def test_rejects_of_chosen_months_leave_other_months_unread(spark, tmp_path, monkeypatch):
    _order_lines(spark, tmp_path)
    contract = [("Shopee_Order", 1, 1, "Order_ID", "STRING", "REQUIRED"), ("Shopee_Order", 1, 2, "Quantity", "INTEGER", "NULLABLE")]
    spark.createDataFrame(contract, "table_name string, table_no int, position int, column_name string, data_type string, mode string").write.parquet(
        f"{tmp_path}/table_contracts.parquet")
    for name in ("unit_orders", "tiktok_order_lines", "return_requests", "chat_replies", "sheet_rows"):
        spark.createDataFrame([], "shop_id string, source_file string").write.parquet(f"{tmp_path}/{name}.parquet")
    jobs, stored, written = monthly.report_jobs()[:1], monthly.stored, []
    monkeypatch.setattr(monthly, "report_jobs", lambda: jobs)
    monkeypatch.setattr(monthly, "stored", lambda df, name: written.append(df.count()) or stored(df, name))
    rejects = monthly.load_period_rejects(spark, str(tmp_path), periods=["2024-03-01"]).collect()
    assert [(r._file, r._row, r.Failed_Columns) for r in rejects] == [("Shopee_Order_Mar2024_S.xlsx", 1, ["Quantity"])]
    assert written == [1]
