"""Cell parsers on hand-written edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlake.functions import cells as C


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).collect()[0]["r"]


@pytest.mark.parametrize("text,expected", [("12.5%", 0.125), ("0.125", 0.125), (None, None), ("abc%", None), ("4.20%", 0.042)])
def test_parse_percent(spark, text, expected):
    got = one(spark, C.parse_percent, text)
    assert got == pytest.approx(expected) if expected is not None else got is None


@pytest.mark.parametrize("text,expected", [("SGD 12.50", 12.5), ("SGD 1,234.50", 1234.5), ("-SGD 1.50", None), ("SGD x", None)])
def test_parse_prefixed_money(spark, text, expected):
    assert one(spark, lambda c: C.parse_prefixed_money(c, "SGD "), text) == expected


@pytest.mark.parametrize("text,expected", [("S$1,234.50", 1234.5), ("-S$1.50", -1.5), ("n/a", None), (None, None), (" S$3 ", 3.0)])
def test_parse_money(spark, text, expected):
    assert one(spark, C.parse_money, text) == expected


@pytest.mark.parametrize("text,expected", [("01:02:30", 62.5), ("26:00:00", 1560.0), ("02:30", None), ("-", None), (None, None)])
def test_duration_minutes(spark, text, expected):
    assert one(spark, C.duration_minutes, text) == expected


@pytest.mark.parametrize("text,expected", [("1,234", 1234), ("12.0", 12), ("12.5", None), ("x", None), (None, None)])
def test_to_whole_with_thousands(spark, text, expected):
    assert one(spark, lambda c: C.to_whole(c, thousands=True), text) == expected


def test_to_whole_rejects_commas_by_default(spark):
    assert one(spark, C.to_whole, "1,234") is None


def test_to_double_rejects_nan(spark):
    assert one(spark, C.to_double, "NaN") is None


@pytest.mark.parametrize(
    "text,expected",
    [("2024-09-05", dt.date(2024, 9, 5)), ("05-09-2024", dt.date(2024, 9, 5)), ("5-9-2024", dt.date(2024, 9, 5)),
     ("05/09/2024", None), ("31-02-2024", None), ("Date", None)],
)
def test_normalize_date(spark, text, expected):
    assert one(spark, C.normalize_date, text) == expected


@pytest.mark.parametrize("text,quarantined", [("2024-09-05", False), ("05/09/2024", True), (None, False), ("", False), ("31-02-2024", True)])
def test_date_quarantined(spark, text, quarantined):
    assert one(spark, C.date_quarantined, text) is quarantined


def test_timestamp_formats_and_time_of_day(spark):
    df = spark.createDataFrame([("5 Sep 2024 9:05",), ("31 Jan 2024 21:25",), ("junk",)], "v string")
    ts = C.parse_timestamp(F.col("v"), ("d MMM yyyy H:mm",))
    rows = df.select(F.to_date(ts).alias("d"), C.time_of_day(ts).alias("t")).collect()
    assert [(r.d, r.t) for r in rows] == [(dt.date(2024, 9, 5), "09:05:00"), (dt.date(2024, 1, 31), "21:25:00"), (None, None)]


def test_timestamps_ignore_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("10-03-2024 02:30",)], "v string")
        ts = C.parse_timestamp(F.col("v"), ("d-M-yyyy H:mm",))
        r = df.select(F.to_date(ts).alias("d"), C.time_of_day(ts).alias("t")).collect()[0]
        assert (r.d, r.t) == (dt.date(2024, 3, 10), "02:30:00")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_slice_date_time_ignores_trailing_tab(spark):
    df = spark.createDataFrame([("05/09/2024 14:03:09\t",)], "v string")
    d, t = C.slice_date_time(F.col("v"))
    r = df.select(d.alias("d"), t.alias("t")).collect()[0]
    assert (r.d, r.t) == (dt.date(2024, 9, 5), "14:03:09")


def test_split_pad_time(spark):
    df = spark.createDataFrame([("2024-09-05 14:03",), ("2024-09-05",), (None,)], "v string")
    d, t = C.split_pad_time(F.col("v"))
    rows = df.select(d.alias("d"), t.alias("t")).collect()
    assert [(r.d, r.t) for r in rows] == [(dt.date(2024, 9, 5), "14:03:00"), (dt.date(2024, 9, 5), None), (None, None)]


@pytest.mark.parametrize(
    "name,period",
    [("Shopee_Order_Sep2024_SH0001.xlsx", dt.date(2024, 9, 1)), ("TikTok_Key_Metrics_Dec2024_SH0000_acc1.xlsx", dt.date(2024, 12, 1)),
     ("Dim_Product_SH0000_01.xlsx", None), ("Dim_Calendar_2024.json", None)],
)
def test_file_period(spark, name, period):
    assert one(spark, C.file_period, name) == period


@pytest.mark.parametrize(
    "name,prefix,shop",
    [("TikTok_Key_Metrics_Dec2024_SH0000_acc1.xlsx", "TikTok_Key_Metrics_", "SH0000"),
     ("TikTok_Linked_Account_2024-05-19_SH0102.xlsx", "TikTok_Linked_Account_", "SH0102"),
     ("Dim_Product_SH0003_01.xlsx", "Dim_Product_", "SH0003"),
     ("Overwrite_Vietful_Inventory_SH0000.xlsx", "Overwrite_Vietful_Inventory_", "SH0000"),
     ("Shopee_Traffic_Jun2024_SH0000.json", "Shopee_Traffic_", "SH0000")],
)
def test_file_shop(spark, name, prefix, shop):
    assert one(spark, lambda c: C.file_shop(c, prefix), name) == shop
