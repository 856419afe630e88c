"""Jobs without reference SQL, checked against a brute-force version, an exact
round trip, a batch counterpart or held-out accuracy."""

from __future__ import annotations

import json
import tempfile

import pytest
from pyspark.sql import functions as F
from marketlake.load import monthly, ndjson
from marketlake.plans import  reports, sales
from marketlake.sources.raw import read_table
from marketlake.streaming import jobs


def _sorted(df, cols=None):
    cols = cols or df.columns
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def _fresh(prefix):
    return tempfile.mkdtemp(prefix=f"marketlake-{prefix}-")


def _split_landing(spark, medium, table, parts, out):
    """Copies a landed table into a folder as ``parts`` files, to arrive one by one."""
    df = read_table(spark, medium, table).withColumn("_part", F.pmod(F.xxhash64("source_file", "row_no"), F.lit(parts)))
    for p in range(parts):
        df.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("overwrite").parquet(f"{out}/{table}.parquet/part={p}")
    return out


def test_stage_orders_ndjson_round_trip(spark, medium):
    back = ndjson.stage_orders_ndjson_job(spark, medium)
    from marketlake.plans.shopee import SHOPEE_ORDER_COLUMNS, shopee_orders

    direct = shopee_orders(read_table(spark, medium, "shop_order_lines")).select(*SHOPEE_ORDER_COLUMNS)
    assert back.columns == direct.columns
    assert back.exceptAll(direct).count() == 0 and direct.exceptAll(back).count() == 0


def test_product_dimension_merge_is_batch_invariant_and_idempotent(spark, medium):
    records = reports.product_list_records(read_table(spark, medium, "sheet_rows"))
    files = sorted(r[0] for r in records.select("_file").distinct().collect())
    empty = spark.createDataFrame([], "Product_Name string, SKU string, Shop_ID string")
    merged = empty
    for f in files:
        merged = reports.merge_product_dimension(merged, records.where(F.col("_file") == f))
    again = reports.merge_product_dimension(merged, records.where(F.col("_file") == files[-1]))
    whole = reports.product_dimension(read_table(spark, medium, "sheet_rows"))
    assert _sorted(merged) == _sorted(whole) == _sorted(again)


def test_streaming_daily_sales_equals_batch_across_arrivals_and_restarts(spark, small):
    landing = _fresh("landing")
    for t in ("shop_order_lines", "tiktok_order_lines", "unit_orders"):
        _split_landing(spark, small, t, 2, landing)
    work = _fresh("stream")
    first = jobs.streaming_daily_sales(spark, landing, work=work, max_files=1)
    rerun = jobs.streaming_daily_sales(spark, landing, work=work, max_files=1)
    batch = sales.cross_channel_daily_sales(sales.all_lines(spark, small))
    want = _sorted(batch, first.columns)
    assert _sorted(first) == want
    assert _sorted(rerun) == want


def test_load_period_rerun_replaces_only_that_period(spark, small):
    medium = small
    out = _fresh("tables")
    first = monthly.load_period(spark, medium, periods=["2024-03-01", "2024-04-01"], out_root=out)
    audit = {(r.Table_Name, r._period.isoformat()): r for r in first.collect()}
    march = audit[("Shopee_Order", "2024-03-01")]
    assert march.Status == "loaded" and march.Loaded == march.Read - march.Rejected
    details = spark.read.parquet(f"{out}/Shopee_Details_Chat")
    counts = spark.read.parquet(f"{out}/Load_Audit").where("Table_Name = 'Shopee_Details_Chat'").select("Counts").distinct().collect()
    assert [json.loads(r.Counts) for r in counts] == [{"Unparsed_Replies": details.where("Reply_Minutes is null").count()}]
    table = f"{out}/Shopee_Order"
    before = spark.read.parquet(table).groupBy("_period").count().collect()
    monthly.load_period(spark, medium, periods=["2024-04-01"], out_root=out)
    after = spark.read.parquet(table).groupBy("_period").count().collect()
    assert sorted(before) == sorted(after)
    assert {r._period.isoformat(): r["count"] for r in after}["2024-03-01"] == march.Loaded
