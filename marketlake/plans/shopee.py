"""Shopee order and return exports to typed monthly tables.

Each job is one projection over the raw rows (plus the dedupe of rows that repeat
a file position), so the plan is a scan, one partial-then-final aggregate for the
dedupe and a codegen'd ``select``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions import cells as C
from marketlake.operators.frames import Typed, contract_columns, distinct_rows, typed_select
from marketlake.sources.raw import read_table

ORDER_CREATED_FORMATS = ("yyyy-M-d H:mm",)

# Declared Shopee_Order columns, in order, with the kind of value each holds.
_ORDER_FIELDS = [
    ("Order_ID", "text"), ("Order_Status", "text"), ("Cancel_reason", "text"),
    ("Return_Refund_Status", "text"), ("Shipping_Option", "text"), ("Created_Date", "created"),
    ("Product_Name", "text"), ("SKU", "text"), ("Variation_Name", "text"),
    ("Original_Price", "double"), ("Deal_Price", "double"), ("Quantity", "long"),
    ("Returned_quantity", "long"), ("Product_Subtotal", "double"), ("Seller_Rebate", "double"),
    ("Seller_Discount", "double"), ("Shopee_Rebate", "double"), ("SKU_Total_Weight", "double"),
    ("No_of_product_in_order", "long"), ("Order_Total_Weight", "double"), ("Voucher_Code", "text"),
    ("Seller_Voucher", "double"), ("Seller_Absorbed_Coin_Cashback", "double"),
    ("Shopee_Voucher", "double"), ("Bundle_Deal_Indicator", "text"),
    ("Shopee_Bundle_Discount", "double"), ("Seller_Bundle_Discount", "double"),
    ("Shopee_Coins_Offset", "double"), ("Credit_Card_Discount_Total", "double"),
    ("Total_Amount", "double"), ("Buyer_Paid_Shipping_Fee", "double"),
    ("Shipping_Rebate_Estimate", "double"), ("Reverse_Shipping_Fee", "double"),
    ("Transaction_Fee", "double"), ("Commission_Fee", "double"), ("Service_Fee", "double"),
    ("Grand_Total", "double"), ("Estimated_Shipping_Fee", "double"), ("Username", "text"),
    ("Shop_ID", "text"),
]

SHOPEE_ORDER_COLUMNS = [n for n, _ in _ORDER_FIELDS] + ["_period", "_file", "_row"]
SHOPEE_ORDER_TIMED_COLUMNS = [n for n, _ in _ORDER_FIELDS if n != "Created_Date"] + [
    "_period", "_file", "_row", "Creation_Time", "Creation_Date",
]

# Buyer's personal data in the order export, never carried into any table.
PERSONAL_COLUMNS = ("receiver_name", "phone_number", "delivery_address")


def order_created(raw) -> F.Column:
    return C.parse_timestamp(raw, ORDER_CREATED_FORMATS)


def _order_fields(timed: bool) -> list[Typed]:
    fields = []
    for name, kind in _ORDER_FIELDS:
        raw = name.lower()
        if kind == "created":
            if timed:
                continue
            fields.append(Typed(name, "order_creation_date", "custom", fn=lambda c: F.to_date(order_created(c))))
        elif name == "Returned_quantity" and not timed:
            fields.append(
                Typed(name, raw, "custom", fn=lambda c: F.when(c.isNull(), F.lit(0).cast("bigint")).otherwise(C.to_whole(c)))
            )
        else:
            fields.append(Typed(name, raw, kind))
    fields += [
        Typed("_period", F.col("source_file"), "custom", fn=C.file_period),
        Typed("_file", "source_file"),
        Typed("_row", "row_no"),
    ]
    if timed:
        fields += [
            Typed("Creation_Time", "order_creation_date", "custom", fn=lambda c: C.time_of_day(order_created(c))),
            Typed("Creation_Date", "order_creation_date", "custom", fn=lambda c: F.to_date(order_created(c))),
        ]
    return fields


def _raw_order_columns(order_lines: DataFrame) -> list[str]:
    """Raw columns the typed order table reads: personal data is never selected."""
    used = {n.lower() for n, _ in _ORDER_FIELDS} | {"order_creation_date", "source_file", "row_no"}
    return [c for c in order_lines.columns if c in used]


def shopee_orders(order_lines: DataFrame) -> DataFrame:
    """Typed Shopee order lines (one per file position) with ``_errors``; personal
    columns are never selected, so the scan does not even read them."""
    return typed_select(distinct_rows(order_lines, _raw_order_columns(order_lines)), _order_fields(timed=False))


def shopee_orders_timed(order_lines: DataFrame) -> DataFrame:
    """As :func:`shopee_orders`, with creation date and time of day split and
    ``Returned_quantity`` left NULL when empty."""
    return typed_select(distinct_rows(order_lines, _raw_order_columns(order_lines)), _order_fields(timed=True))


SHOPEE_RETURN_COLUMNS = [
    "Return_ID", "Order_ID", "Order_Creation_Date", "Order_Creation_Time", "Product_Name",
    "Parent_SKU", "Variation_Name", "SKU", "Unit_Price", "Return_Creation_Date",
    "Return_Creation_Time", "Return_Refund_Status", "Return_Type", "Return_Quantity",
    "Return_Refund_Solution", "Return_Reason", "Buyer_Return_Remarks", "Refund_Total_Amount",
    "Refund_Completed_Date", "Refund_Completed_Time", "Return_to_Shopee_Warehouse",
    "Return_Shipping_Option", "Zip_Code", "Compensation_Status", "Compensation_Amount",
    "Order_Total_Amount", "Payment_Method", "Buyer_Remark_for_Order", "Shop_ID", "_period",
    "_file", "_row",
]


def shopee_returns(return_requests: DataFrame) -> DataFrame:
    """Shopee return and refund rows: ``-`` cells to NULL, the three timestamps split
    into a date and an ``HH:mm:00`` time, amounts as doubles."""
    rows = return_requests.where(F.col("channel") == "Shopee")
    text_cols = [c for c, t in rows.dtypes if t == "string"]
    rows = rows.select(*[C.null_tokens(F.col(c)).alias(c) if c in text_cols else F.col(c) for c in rows.columns])

    def date_of(c):
        return C.split_pad_time(c)[0]

    def time_of(c):
        return C.split_pad_time(c)[1]

    fields = [
        Typed("Return_ID", "return_id"), Typed("Order_ID", "order_id"),
        Typed("Order_Creation_Date", "order_time", "custom", fn=date_of),
        Typed("Order_Creation_Time", "order_time", "custom", fn=time_of),
        Typed("Product_Name", "product_name"), Typed("Parent_SKU", "parent_sku"),
        Typed("Variation_Name", "variation_name"), Typed("SKU", "sku"),
        Typed("Unit_Price", "unit_price", "double"),
        Typed("Return_Creation_Date", "requested_time", "custom", fn=date_of),
        Typed("Return_Creation_Time", "requested_time", "custom", fn=time_of),
        Typed("Return_Refund_Status", "return_status"), Typed("Return_Type", "return_type"),
        Typed("Return_Quantity", "return_quantity", "long"),
        Typed("Return_Refund_Solution", "return_solution"), Typed("Return_Reason", "return_reason"),
        Typed("Buyer_Return_Remarks", "buyer_remarks"),
        Typed("Refund_Total_Amount", "refund_amount", "double"),
        Typed("Refund_Completed_Date", "refund_time", "custom", fn=date_of),
        Typed("Refund_Completed_Time", "refund_time", "custom", fn=time_of),
        Typed("Return_to_Shopee_Warehouse", None), Typed("Return_Shipping_Option", None),
        Typed("Zip_Code", "zip_code"), Typed("Compensation_Status", None),
        Typed("Compensation_Amount", None, "double"),
        Typed("Order_Total_Amount", "order_amount", "double"),
        Typed("Payment_Method", "payment_method"), Typed("Buyer_Remark_for_Order", None),
        Typed("Shop_ID", "shop_id"),
        Typed("_period", F.col("source_file"), "custom", fn=C.file_period),
        Typed("_file", "source_file"), Typed("_row", "row_no"),
    ]
    return typed_select(rows, fields)


def shopee_orders_job(spark: SparkSession, root: str) -> DataFrame:
    """Shopee_Order rows from the landed order export under ``root``."""
    return contract_columns(shopee_orders(read_table(spark, root, "shop_order_lines")), SHOPEE_ORDER_COLUMNS)


def shopee_orders_timed_job(spark: SparkSession, root: str) -> DataFrame:
    return contract_columns(
        shopee_orders_timed(read_table(spark, root, "shop_order_lines")), SHOPEE_ORDER_TIMED_COLUMNS
    )


def shopee_returns_job(spark: SparkSession, root: str) -> DataFrame:
    return contract_columns(shopee_returns(read_table(spark, root, "return_requests")), SHOPEE_RETURN_COLUMNS)
