"""The monthly result against its parts, and bundles taken apart, on made-up rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F
from marketlake.plans import insights, results, sales
from marketlake.sources.raw import read_table


def test_monthly_result_adds_up_the_reports_that_it_is_made_of(spark, medium):
    lines = sales.all_lines(spark, medium)
    returns = read_table(spark, medium, "return_requests")
    fees = spark.createDataFrame([
        ("SH0000", "Ads spend", -3.105, dt.date(2024, 3, 1)), ("SH0000", "Ads spend", -1.0, dt.date(2024, 3, 1)),
        ("SH0000", "Bonus", 9.0, dt.date(2024, 3, 1)), ("NEW", "Bonus", 9.0, dt.date(2023, 1, 1)),
    ], "Shop_ID string, Ads_Credit_Type string, Amount double, _period date")
    expected = defaultdict(lambda: [Decimal(0)] * 4)

    def add(part: int, shop: str, channel: str, month: dt.date, amount: Decimal) -> None:
        expected[shop, channel, month.replace(day=1)] = [v + amount if i == part else v for i, v in enumerate(expected[shop, channel, month.replace(day=1)])]

    for r in sales.cross_channel_daily_sales(lines).collect():
        add(0, r.Shop_ID, r.Channel, r.Date, r.Sales)
    for shop in [r[0] for r in returns.select("shop_id").distinct().collect()]:
        for r in insights.refund_by_reason(returns.where(F.col("shop_id") == shop)).where("Month is not null").collect():
            add(1, shop, r.Channel, r.Month, r.Refund_Total)
    for r in sales.marketplace_fee_breakdown_job(spark, medium).where("Month is not null").collect():
        add(2, r.Shop_ID, "Shopee", r.Month, r.Commission + r.Service + r.Transaction)
    add(3, "SH0000", "Shopee", dt.date(2024, 3, 1), Decimal("4.11"))
    add(3, "NEW", "Shopee", dt.date(2023, 1, 1), Decimal(0))
    found = results.monthly_shop_result(lines, returns, read_table(spark, medium, "shop_order_lines"), fees).collect()
    assert {(r.Shop_ID, r.Channel, r.Month): [r.Sales, r.Refunds, r.Fees, r.Ads_Spend] for r in found} == dict(expected)
    assert all(r.Net == r.Sales - r.Refunds - r.Fees - r.Ads_Spend for r in found)


def test_bundles_are_taken_apart_once(spark):
    head = ["Barcode combo", "SKU combo", *[f"SKU {i}" for i in range(1, 7)]]
    cells = [head, ["1", "B", "x", "x", None, "C", None, None], ["2", "B", "y", None, None, None, None, None], ["3", "C", "z", None, None, None, None, None]]
    sheet = spark.createDataFrame([("Overwrite_Dim_Combo_S.xlsx", "Sheet chuẩn ", i, row) for i, row in enumerate(cells)],
                                  "source_file string, sheet string, row_no bigint, cells array<string>")
    day = dt.datetime(2024, 5, 6)
    lines = spark.createDataFrame([
        ("S", "B", "ok", day, 2, Decimal(1)), ("S", "x", "ok", day, 1, Decimal(1)), ("S", "b", "ok", day, 5, Decimal(1)), ("S", None, "ok", day, 5, Decimal(1)),
        ("S", "x", " CANCELED ", day, 7, Decimal(1)), ("T", "B", "ok", day, 1, Decimal(1)),
    ], "Shop_ID string, SKU string, Status string, Created timestamp_ntz, Units bigint, Sales decimal(18,2)")
    found = {(r.Shop_ID, r.SKU): (r.Units_Single, r.Units_In_Bundles, r.Units) for r in results.component_demand(lines, sheet).collect()}
    assert found == {("S", "x"): (1, 4, 5), ("S", "C"): (0, 2, 2), ("S", "b"): (5, 0, 5), ("T", "B"): (1, 0, 1)}


def test_only_needed_columns_are_shuffled_to_drop_copies(spark, medium):
    plan = sales.late_order_rows(read_table(spark, medium, "shop_order_lines"))._jdf.queryExecution().optimizedPlan().toString()
    assert "order_creation_date" in plan and "product_name" not in plan.split("Relation")[0]
