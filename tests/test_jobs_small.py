"""Relational jobs on small hand-built rows, including odd ones."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F
from marketlake.operators import frames
from marketlake.plans import lazada, reports, sales
from marketlake.sources import workbooks as W

UNIT_SCHEMA = (
    "order_item_id bigint, storefront string, shop_id string, order_number string, seller_sku string, "
    "create_time string, delivery_type string, customer_name string, pay_method string, paid_price string, "
    "unit_price string, seller_discount_total string, shipping_fee string, item_name string, status string, "
    "bfd_return_initiator string, bfd_reason string, source_file string, row_no bigint"
)


def unit(i, sku, time, price, row, order="400100000000001", store="Lazada"):
    return (i, store, "SH1", order, sku, time, "standard", "A", "COD", price, price, None, "0", "Item", "delivered",
            None, None, "Laz_Order_Jan2024_SH1.xlsx", row)


def test_lazada_orders_collapse_keeps_first_unit(spark):
    rows = [
        unit(1, "S1", "01 Jan 2024 10:00", "5", 3),
        unit(2, "S1", "01 Jan 2024 10:05", "6", 1),
        unit(3, "S1", "1 Jan 2024 9:59", "7", 2),
        unit(4, None, "01 Jan 2024 10:00", "9", 4),
        unit(5, "S1", "junk time", "8", 5),
    ]
    df = spark.createDataFrame(rows, UNIT_SCHEMA)
    out = lazada.lazada_orders(df).collect()
    assert len(out) == 1
    r = out[0]
    assert r.Quantity == 4 and r.Unit_Price == 7.0 and r.Creation_Time == "09:59:00"
    assert r.Creation_Date == dt.date(2024, 1, 1) and r._period == dt.date(2024, 1, 1)


def test_lazada_orders_same_under_repartition(spark):
    rows = [unit(i, f"S{i % 3}", f"0{1 + i % 5} Jan 2024 10:0{i % 10}", str(i), i, order=str(i % 4)) for i in range(60)]
    df = spark.createDataFrame(rows, UNIT_SCHEMA)
    a = sorted(lazada.lazada_orders(df).drop("_errors").collect())
    b = sorted(lazada.lazada_orders(df.repartition(7)).drop("_errors").collect())
    assert a == b
    assert sum(r.Quantity for r in a) == 60


def test_lazada_price_changes(spark):
    rows = [unit(1, "S1", "01 Jan 2024 10:00", "5", 1), unit(2, "S1", "01 Jan 2024 11:00", "5.0", 2),
            unit(3, "S2", "01 Jan 2024 10:00", "5", 3), unit(4, "S2", "01 Jan 2024 09:00", "6", 4)]
    out = lazada.lazada_price_changes(spark.createDataFrame(rows, UNIT_SCHEMA)).collect()
    assert [(r.SKU, r.Units, r.Min_Price, r.Max_Price, r.First_Price) for r in out] == [("S2", 2, 5.0, 6.0, 6.0)]


CHAT_SCHEMA = "sender string, shop_id string, responded_timestamp string, response_time string, responded_message string, source_file string, sheet string, row_no bigint"
ORDER_COLS = [
    "order_id", "shop_id", "order_status", "cancel_reason", "return_refund_status", "order_creation_date", "username",
    "sku", "parent_sku", "product_name", "variation_name", "original_price", "deal_price", "quantity",
    "returned_quantity", "product_subtotal", "seller_rebate", "seller_discount", "shopee_rebate", "sku_total_weight",
    "no_of_product_in_order", "order_total_weight", "voucher_code", "seller_voucher", "seller_absorbed_coin_cashback",
    "shopee_voucher", "bundle_deal_indicator", "shopee_bundle_discount", "seller_bundle_discount",
    "shopee_coins_offset", "credit_card_discount_total", "total_amount", "buyer_paid_shipping_fee",
    "shipping_rebate_estimate", "reverse_shipping_fee", "transaction_fee", "commission_fee", "service_fee",
    "grand_total", "estimated_shipping_fee", "shipping_option", "receiver_name", "phone_number", "delivery_address",
    "source_file",
]
ORDER_SCHEMA = ", ".join(f"{c} string" for c in ORDER_COLS) + ", row_no bigint"


def order_line(order, user, created, row, status="Completed", file="Shopee_Order_Jan2024_SH1.xlsx", sku="S1", voucher=None, total="10"):
    values = {c: None for c in ORDER_COLS}
    values.update(order_id=order, shop_id="SH1", order_status=status, order_creation_date=created, username=user,
                  sku=sku, product_name="P", quantity="1", product_subtotal="10.00", total_amount=total,
                  voucher_code=voucher, source_file=file, commission_fee="1", service_fee="0.5", transaction_fee="0.25")
    return tuple(values[c] for c in ORDER_COLS) + (row,)


def chat(sender, ts, rt, msg, row, file="Shopee_Chat_Jan2024_SH1.xlsx"):
    return (sender, "SH1", ts, rt, msg, file, "Responded Chat Details", row)


def test_sku_pair_affinity_counts_and_lift(spark):
    rows, r = [], 0
    for o in range(6):
        for sku in ("A", "B"):
            r += 1
            rows.append(order_line(f"O{o}", "u", "2024-01-01 09:00", r, sku=sku))
    for o in range(6, 10):
        r += 1
        rows.append(order_line(f"O{o}", "u", "2024-01-01 09:00", r, sku="A"))
    r += 1
    rows.append(order_line("X", "u", "2024-01-01 09:00", r, sku="B", status=" cancelled"))
    out = sales.sku_pair_affinity(spark.createDataFrame(rows, ORDER_SCHEMA)).collect()
    assert [(x.SKU_A, x.SKU_B, x.Together, x.Orders_A, x.Orders_B) for x in out] == [("A", "B", 6, 10, 6)]
    assert abs(out[0].Lift - 6 * 10 / (10 * 6)) < 1e-12


def sheet(file, rows, sheet_name="Sheet1"):
    return [(file, sheet_name, i, cells) for i, cells in enumerate(rows)]


SHEET_SCHEMA = "source_file string, sheet string, row_no bigint, cells array<string>"


def test_records_align_headers_and_repeats(spark):
    rows = sheet("Outbound_Vietful_Jan2024_SH1.xlsx", [
        ["CreatedDate", "SKU", "Note", "Note"],
        ["2024-01-02 10:00:00", "A", "n1", "n2", "beyond"],
        [],
        ["02/01/2024 23:49", None],
    ])
    df = spark.createDataFrame(rows, SHEET_SCHEMA)
    cells = {(r.Row_No, r.Column_Name): r.Value for r in W.workbook_cells(df).collect()}
    assert cells == {(1, "CreatedDate"): "2024-01-02 10:00:00", (1, "SKU"): "A", (1, "Note"): "n1", (1, "Note.1"): "n2",
                     (3, "CreatedDate"): "02/01/2024 23:49"}
    out = reports.fulfilment_outbound(df).orderBy("_row").collect()
    assert [(r.Created_Date, r.Sales_Channel_Code) for r in out] == [(dt.date(2024, 1, 2), "INSTORE"), (dt.date(2024, 1, 2), "INSTORE")]


def test_tiktok_daily_metrics_merge_accounts(spark):
    header = ["Date", "GMV (S$)", "Refunds (S$)", "Gross Revenue (with platform product subsidy)", "Items sold", "Buyers",
              "Page views", "Visitors", "SKU orders", "Orders", "Conversion rate"]
    banner = [["Key metrics"], ["Shop"], ["Date range"], []]
    a = sheet("TikTok_Key_Metrics_Jan2024_SH1_acc1.xlsx", banner + [header, ["2024-01-01", "1.5", "0", "1", "1", "1", "10", "10", "1", "1", "10%"],
                                                                   ["2024-01-02", None, None, None, None, None, None, "0", None, None, None]])
    b = sheet("TikTok_Key_Metrics_Jan2024_SH1_acc2.xlsx", banner + [header, ["01-01-2024", "2.5", "0", "1", "1", "1", "10", "20", "1", "2", "1%"],
                                                                   ["bad", "9", "0", "1", "1", "1", "1", "1", "1", "1", "1%"]])
    out = {r.Date: r for r in reports.tiktok_daily_metrics(spark.createDataFrame(a + b, SHEET_SCHEMA)).collect()}
    assert set(out) == {dt.date(2024, 1, 1), dt.date(2024, 1, 2)}
    d1 = out[dt.date(2024, 1, 1)]
    assert (d1.GMV, d1.Orders, d1.Visitors, d1.Conversion_Rate, d1.Shop_ID) == (4.0, 3, 30, 10.0, "SH1")
    d2 = out[dt.date(2024, 1, 2)]
    assert (d2.GMV, d2.Orders, d2.Conversion_Rate) == (0.0, 0, None)


def test_product_dimension_first_name_in_file_order(spark):
    rows = (sheet("Dim_Product_SH1_02.xlsx", [["SKU", "Product Name"], ["A", "late"], [None, "n2"]])
            + sheet("Dim_Product_SH1_01.xlsx", [["SKU", "Product Name"], ["A", "first"], ["a", "lower"], [None, "n1"]]))
    out = {(r.SKU, r.Product_Name) for r in reports.product_dimension(spark.createDataFrame(rows, SHEET_SCHEMA)).collect()}
    assert out == {("A", "first"), ("a", "lower"), (None, "n1")}


def test_banner_dates(spark):
    rows = (sheet("TikTok_Product_Video_2024-01-07_SH1.xlsx", [["Data period: 2024-01-01 ~ 2024-01-07\n"], []])
            + sheet("TikTok_Linked_Account_2024-01-14_SH1.xlsx", [["no range here"]]))
    out = {r.Source_File: r.Recorded_Date for r in W.banner_dates(spark.createDataFrame(rows, SHEET_SCHEMA)).collect()}
    assert out == {"TikTok_Product_Video_2024-01-07_SH1.xlsx": dt.date(2024, 1, 7), "TikTok_Linked_Account_2024-01-14_SH1.xlsx": None}


CONTRACT_ROWS = [
    ("Shopee_Ads_Fee", 23, 1, "Date", "STRING", "REQUIRED"), ("Shopee_Ads_Fee", 23, 2, "Ads_Credit_Type", "STRING", "REQUIRED"),
    ("Shopee_Ads_Fee", 23, 3, "Amount", "FLOAT", "REQUIRED"), ("Shopee_Ads_Fee", 23, 4, "Remark", "STRING", "NULLABLE"),
    ("Shopee_Ads", 30, 1, "Date", "STRING", "REQUIRED"),
]
CONTRACT_SCHEMA = "table_name string, table_no bigint, position bigint, column_name string, data_type string, mode string"
STAGED_SCHEMA = "source_file string, line_no bigint, line string, staged_at timestamp"


def staged_file(name, lines, at):
    return [(name, i + 1, line, at) for i, line in enumerate(lines)]


def ads_line(amount=1.5, date="2024-06-01", **extra):
    d = {"Date": date, "Ads_Credit_Type": "Top-up", "Amount": amount, "Remark": None}
    d.update(extra)
    return json.dumps(d)


def test_dedupe_by_key_and_union_available(spark):
    df = spark.createDataFrame([("k", "b", 2), ("k", "a", 1), (None, "c", 3), (None, "d", 0)], "k string, v string, o int")
    out = {(r.k, r.v) for r in frames.dedupe_by_key(df, ["k"], ["o"]).collect()}
    assert out == {("k", "a"), (None, "d")}
    assert frames.union_available([None, df]).count() == 4
    try:
        frames.union_available([None, None])
        raise AssertionError("expected a failure without input")
    except ValueError:
        pass


def test_header_normalisation():
    assert frames.snake_name("Response Rate (Holiday Mode)") == "Response_Rate_Holiday_Mode"
    assert frames.snake_name("Non-Responded Customers") == "Non_Responded_Customers"
    assert frames.title_name("Est. commission") == "Est_Commission"
    assert frames.title_name("Affiliate CTR") == "Affiliate_CTR"


def test_exclude_value_keeps_nulls(spark):
    df = spark.createDataFrame([("Deleted",), ("Normal",), (None,)], "s string")
    assert sorted(r.s or "" for r in frames.exclude_value(df, "s", "Deleted").collect()) == ["", "Normal"]
