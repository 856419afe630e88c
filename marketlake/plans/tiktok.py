"""TikTok Shop order and return exports to typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions import cells as C
from marketlake.operators.frames import Typed, contract_columns, distinct_rows, typed_select
from marketlake.sources.csv_exports import read_csv_exports
from marketlake.sources.raw import read_table

# Logistics and personal columns of the order export, never carried into any table.
PERSONAL_COLUMNS = ("recipient", "phone", "detail_address", "tracking_id")
DROPPED_ORDER_COLUMNS = (*PERSONAL_COLUMNS, "order_substatus")

TIKTOK_ORDER_COLUMNS = [
    "Order_ID", "Order_Status", "SKU", "Product_Name", "Variation", "Quantity",
    "SKU_Quantity_Of_Return", "SKU_Unit_Original_Price", "SKU_Subtotal_Before_Discount",
    "SKU_Platform_Discount", "SKU_Seller_Discount", "SKU_Subtotal_After_Discount",
    "Shipping_Fee_After_Discount", "Original_Shipping_Fee", "Shipping_Fee_Seller_Discount",
    "Shipping_Fee_Platform_Discount", "Taxes", "Order_Amount", "Order_Refund_Amount", "Cancel_By",
    "Cancel_Reason", "Buyer_Username", "Payment_Method", "Created_Date", "Created_Time", "Shop_ID",
    "_period", "_file", "_row",
]

_ORDER_AMOUNTS = (
    "SKU_Unit_Original_Price", "SKU_Subtotal_Before_Discount", "SKU_Platform_Discount",
    "SKU_Seller_Discount", "SKU_Subtotal_After_Discount", "Shipping_Fee_After_Discount",
    "Original_Shipping_Fee", "Shipping_Fee_Seller_Discount", "Shipping_Fee_Platform_Discount",
    "Taxes", "Order_Amount", "Order_Refund_Amount",
)

# Timestamps of the TikTok exports: day first, with seconds.
CREATED_FORMATS = ("dd/MM/yyyy HH:mm:ss", "d/M/yyyy H:mm:ss")


def tiktok_amount(c) -> F.Column:
    """``SGD 1,234.50`` to 1234.5: leading ``SGD`` and spaces and commas removed."""
    return C.parse_prefixed_money(c, "SGD ")


def tiktok_created(c) -> F.Column:
    return C.parse_timestamp(F.trim(C.strip_tabs(c)), CREATED_FORMATS)


def tiktok_orders(order_lines: DataFrame) -> DataFrame:
    rows = distinct_rows(order_lines, [c for c in order_lines.columns if c not in DROPPED_ORDER_COLUMNS])
    fields = [
        Typed("Order_ID", "order_id"), Typed("Order_Status", "order_status"), Typed("SKU", "seller_sku"),
        Typed("Product_Name", "product_name"), Typed("Variation", "variation"),
        Typed("Quantity", "quantity", "long"),
        Typed("SKU_Quantity_Of_Return", "sku_quantity_of_return", "long"),
    ]
    fields += [Typed(n, n.lower(), "custom", fn=tiktok_amount) for n in _ORDER_AMOUNTS]
    fields += [
        Typed("Cancel_By", "cancel_by"), Typed("Cancel_Reason", "cancel_reason"),
        Typed("Buyer_Username", "buyer_username"), Typed("Payment_Method", "payment_method"),
        Typed("Created_Date", "created_time", "custom", fn=lambda c: C.slice_date_time(c)[0]),
        Typed("Created_Time", "created_time", "custom", fn=lambda c: C.slice_date_time(c)[1]),
        Typed("Shop_ID", "shop_id"),
        Typed("_period", F.col("source_file"), "custom", fn=C.file_period),
        Typed("_file", "source_file"), Typed("_row", "row_no"),
    ]
    return typed_select(rows, fields)


def csv_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The raw order lines in the CSV exports under ``folder``, without personal and tracking
    data; they can take the place of the landed table."""
    rows = read_csv_exports(spark, folder)
    kept = [c for c in rows.columns if c not in PERSONAL_COLUMNS]
    return rows.select(*kept).withColumn("row_no", F.col("row_no").cast("bigint"))


def tiktok_orders_job(spark: SparkSession, root: str) -> DataFrame:
    return contract_columns(tiktok_orders(read_table(spark, root, "tiktok_order_lines")), TIKTOK_ORDER_COLUMNS)


TIKTOK_RETURN_COLUMNS = [
    "Return_Order_ID", "Order_ID", "Order_Amount", "Order_Status", "Order_Substatus",
    "Payment_Method", "SKU_ID", "Seller_SKU", "Product_Name", "SKU_Name", "Buyer_Username",
    "Return_Type", "Return_Reason", "Return_unit_price", "Return_Quantity", "Return_Status",
    "Return_Sub_Status", "Refund_Date", "Refund_Time", "Day_Requested", "Time_Requested",
    "Shop_ID", "_period", "_file", "_row",
]


def return_amount(c) -> F.Column:
    """``S$12.50`` to 12.5: leading ``S$`` removed, commas removed."""
    return C.parse_prefixed_money(c, "S$")


def tiktok_returns(return_requests: DataFrame) -> DataFrame:
    """TikTok return rows with every tab removed from every text cell first."""
    rows = return_requests.where(F.col("channel") == "TikTok")
    rows = rows.select(*[C.strip_tabs(F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in rows.dtypes])
    fields = [
        Typed("Return_Order_ID", "return_id"), Typed("Order_ID", "order_id"),
        Typed("Order_Amount", "order_amount", "custom", fn=return_amount),
        Typed("Order_Status", "order_status"), Typed("Order_Substatus", "order_substatus"),
        Typed("Payment_Method", "payment_method"), Typed("SKU_ID", "sku_id"), Typed("Seller_SKU", "sku"),
        Typed("Product_Name", "product_name"), Typed("SKU_Name", "variation_name"),
        Typed("Buyer_Username", "buyer_username"), Typed("Return_Type", "return_type"),
        Typed("Return_Reason", "return_reason"),
        Typed("Return_unit_price", "unit_price", "custom", fn=return_amount),
        Typed("Return_Quantity", "return_quantity", "long"),
        Typed("Return_Status", "return_status"), Typed("Return_Sub_Status", "return_sub_status"),
        Typed("Refund_Date", "refund_time", "custom", fn=lambda c: C.slice_date_time(c)[0]),
        Typed("Refund_Time", "refund_time", "custom", fn=lambda c: C.slice_date_time(c)[1]),
        Typed("Day_Requested", "requested_time", "custom", fn=lambda c: C.slice_date_time(c)[0]),
        Typed("Time_Requested", "requested_time", "custom", fn=lambda c: C.slice_date_time(c)[1]),
        Typed("Shop_ID", "shop_id"),
        Typed("_period", F.col("source_file"), "custom", fn=C.file_period),
        Typed("_file", "source_file"), Typed("_row", "row_no"),
    ]
    return typed_select(rows, fields)


def tiktok_returns_job(spark: SparkSession, root: str) -> DataFrame:
    return contract_columns(tiktok_returns(read_table(spark, root, "return_requests")), TIKTOK_RETURN_COLUMNS)
