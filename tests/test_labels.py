"""Reply-speed, office-hour and order-timing labels, and message cleaning."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlake.functions import labels as L


def labels(spark, fn, values, schema="v double"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r["r"] for r in df.select(fn(F.col("v")).alias("r")).collect()]


def test_reply_time_bucket_half_open(spark):
    got = labels(spark, L.reply_time_bucket, [59.9, 60.0, 119.0, 119.5, 120.0, None])
    assert got == [L.LESS_THAN_1_HOUR, L.ONE_TO_2_HOURS, L.ONE_TO_2_HOURS, L.ONE_TO_2_HOURS, L.MORE_THAN_2_HOURS, L.MORE_THAN_2_HOURS]


def test_reply_time_bucket_closed_at_119(spark):
    got = labels(spark, lambda c: L.reply_time_bucket(c, one_to_two_upper=119), [60.0, 119.0, 119.5])
    assert got == [L.ONE_TO_2_HOURS, L.ONE_TO_2_HOURS, L.MORE_THAN_2_HOURS]


def test_fast_reply_flag(spark):
    assert labels(spark, L.fast_reply_flag, [4.99, 5.0, None]) == [L.WITHIN_5_MINUTES, L.MORE_THAN_5_MINUTES, L.MORE_THAN_5_MINUTES]


def test_office_hours_inclusive(spark):
    got = labels(spark, L.office_hours_flag, ["09:59:00", "10:00:00", "19:00:00", "19:01:00", None], "v string")
    assert got == [L.OUTSIDE_OFFICE_HOURS, L.OFFICE_HOURS, L.OFFICE_HOURS, L.OUTSIDE_OFFICE_HOURS, L.OUTSIDE_OFFICE_HOURS]


def test_order_chat_sequence(spark):
    d = dt.date
    rows = [(None, d(2024, 1, 2)), (d(2024, 1, 2), d(2024, 1, 2)), (d(2024, 1, 1), d(2024, 1, 2)), (d(2024, 1, 1), None)]
    df = spark.createDataFrame(rows, "o date, c date")
    got = [r["r"] for r in df.select(L.order_chat_sequence(F.col("o"), F.col("c")).alias("r")).collect()]
    assert got == [L.HAVENT_ORDERED, L.ORDER_AFTER_CHAT, L.ORDER_BEFORE_CHAT, L.ORDER_BEFORE_CHAT]


@pytest.mark.parametrize(
    "text,expected",
    [("Hi, don't worry: whey WHEY!", "dont worry whey whey"), ("Hello, please", ""), (None, None),
     ("Cảm ơn  bạn\nnhiều 🙏", "cảm ơn bạn nhiều 🙏"), ("a b", "b")],
)
def test_clean_text(spark, text, expected):
    df = spark.createDataFrame([(text,)], "v string")
    assert df.select(L.clean_text(F.col("v")).alias("r")).collect()[0]["r"] == expected


def test_is_cancelled(spark):
    got = labels(spark, L.is_cancelled, ["Cancelled", " canceled ", "CANCELLED", "Completed", None], "v string")
    assert got == [True, True, True, False, False]
