"""Lazada and Lazada Mall orders and returns.

The order export has one row per unit.  Collapsing it to one row per order and
SKU is a single aggregate: ``count`` for the quantity and ``min`` over a struct
that orders units by (unparsed time last, parsed time, row) and carries the
unit's values.  Partial aggregation runs map-side, so the shuffle moves one row
per group per task however many units a group has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions import cells as C
from marketlake.operators.frames import Typed, contract_columns, typed_select
from marketlake.sources.raw import read_table

# Lazada timestamps: day, English month abbreviation, year, 24-hour time.
LAZADA_TIME_FORMATS = ("d MMM yyyy H:mm",)

GROUP_KEYS = ["Storefront", "Shop_ID", "_period", "Order_ID", "SKU"]

LAZADA_ORDER_COLUMNS = [
    "Order_ID", "SKU", "Delivery_Type", "Creation_Date", "Creation_Time", "Customer_Name",
    "Pay_Method", "Paid_Price", "Unit_Price", "Seller_Discount_Total", "Shipping_Fee", "Item_Name",
    "Status", "bfd_Return_Initiator", "bfd_Reason", "Quantity", "Storefront", "Shop_ID", "_period",
]

_CARRIED = {
    "delivery_type": "Delivery_Type", "customer_name": "Customer_Name", "pay_method": "Pay_Method",
    "paid_price": "Paid_Price", "unit_price": "Unit_Price",
    "seller_discount_total": "Seller_Discount_Total", "shipping_fee": "Shipping_Fee",
    "item_name": "Item_Name", "status": "Status", "bfd_return_initiator": "bfd_Return_Initiator",
    "bfd_reason": "bfd_Reason",
}
_PRICES = ("Paid_Price", "Unit_Price", "Seller_Discount_Total", "Shipping_Fee")


def lazada_time(c) -> F.Column:
    return C.parse_timestamp(F.trim(c), LAZADA_TIME_FORMATS)


def _units(unit_orders: DataFrame) -> DataFrame:
    """Units with a SKU, keyed like the collapsed table, with their parsed time."""
    return unit_orders.where(F.col("seller_sku").isNotNull()).select(
        F.col("storefront").alias("Storefront"),
        F.col("shop_id").alias("Shop_ID"),
        C.file_period(F.col("source_file")).alias("_period"),
        F.col("order_number").alias("Order_ID"),
        F.col("seller_sku").alias("SKU"),
        lazada_time(F.col("create_time")).alias("_created"),
        F.col("source_file"), F.col("row_no"), F.col("order_item_id"),
        *[F.col(raw) for raw in _CARRIED],
    )


def _first_unit_key() -> list[F.Column]:
    return [F.col("_created").isNull(), F.col("_created"), F.col("row_no"), F.col("source_file"), F.col("order_item_id")]


def lazada_orders(unit_orders: DataFrame) -> DataFrame:
    """One typed row per (storefront, shop, period, order, SKU) with its unit count;
    every other value comes from the first unit, never summed."""
    units = _units(unit_orders)
    first = F.min(F.struct(*_first_unit_key(), *[F.col(raw).alias(out) for raw, out in _CARRIED.items()]))
    g = units.groupBy(*GROUP_KEYS).agg(F.count(F.lit(1)).alias("Quantity"), first.alias("_u"))
    first_time = F.col("_u._created")
    fields = [Typed("Order_ID", "Order_ID"), Typed("SKU", "SKU")]
    fields.append(Typed("Delivery_Type", F.col("_u.Delivery_Type")))
    fields += [
        Typed("Creation_Date", first_time, "custom", fn=F.to_date, counts_failure=False),
        Typed("Creation_Time", first_time, "custom", fn=C.time_of_day, counts_failure=False),
        Typed("Customer_Name", F.col("_u.Customer_Name")), Typed("Pay_Method", F.col("_u.Pay_Method")),
    ]
    fields += [Typed(p, F.col(f"_u.{p}"), "double") for p in _PRICES]
    fields += [
        Typed("Item_Name", F.col("_u.Item_Name")), Typed("Status", F.col("_u.Status")),
        Typed("bfd_Return_Initiator", F.col("_u.bfd_Return_Initiator")),
        Typed("bfd_Reason", F.col("_u.bfd_Reason")),
        Typed("Quantity", "Quantity", "custom", fn=lambda c: c),
        Typed("Storefront", "Storefront"), Typed("Shop_ID", "Shop_ID"), Typed("_period", "_period"),
    ]
    out = typed_select(g, fields, keep=["_u"])
    unparsed = F.when(F.col("_u._created").isNull(), F.lit("Creation_Date"))
    errors = F.concat_ws(",", F.when(F.col("_errors") != "", F.col("_errors")), unparsed)
    return out.withColumn("_errors", errors).drop("_u")


def lazada_orders_job(spark: SparkSession, root: str) -> DataFrame:
    return contract_columns(lazada_orders(read_table(spark, root, "unit_orders")), LAZADA_ORDER_COLUMNS)


def lazada_price_changes(unit_orders: DataFrame) -> DataFrame:
    """Order-and-SKU groups whose units sold at more than one unit price."""
    units = _units(unit_orders).withColumn("_price", C.to_double(F.col("unit_price")))
    first = F.min(F.struct(*_first_unit_key(), F.col("_price").alias("p")))
    g = units.groupBy(*GROUP_KEYS).agg(
        F.count(F.lit(1)).alias("Units"),
        F.min("_price").alias("Min_Price"),
        F.max("_price").alias("Max_Price"),
        F.count_distinct("_price").alias("_prices"),
        first.alias("_first"),
    )
    return g.where(F.col("_prices") >= 2).select(
        *GROUP_KEYS, "Units", "Min_Price", "Max_Price", F.col("_first.p").alias("First_Price")
    )


def lazada_price_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return lazada_price_changes(read_table(spark, root, "unit_orders"))


LAZADA_RETURN_COLUMNS = [
    "Order_ID", "Order_Date", "Return_Order_Date", "Seller_SKU_ID", "Item_Name",
    "Paid_Price_Shipping_Fee", "Refund_Amount", "Return_Reason", "Status", "Storefront", "Shop_ID",
    "_period", "_file", "_row",
]


def lazada_returns(return_requests: DataFrame) -> DataFrame:
    rows = return_requests.where(F.col("channel").isin("Lazada", "Lazada Mall"))
    fields = [
        Typed("Order_ID", "order_id"),
        Typed("Order_Date", "order_time", "custom", fn=lambda c: F.to_date(lazada_time(c))),
        Typed("Return_Order_Date", "requested_time", "custom", fn=lambda c: F.to_date(lazada_time(c))),
        Typed("Seller_SKU_ID", "sku"), Typed("Item_Name", "product_name"),
        Typed("Paid_Price_Shipping_Fee", "order_amount"),
        Typed("Refund_Amount", "refund_amount", "double"),
        Typed("Return_Reason", "return_reason"), Typed("Status", "return_status"),
        Typed("Storefront", "channel"), Typed("Shop_ID", "shop_id"),
        Typed("_period", F.col("source_file"), "custom", fn=C.file_period),
        Typed("_file", "source_file"), Typed("_row", "row_no"),
    ]
    return typed_select(rows, fields)


def lazada_returns_job(spark: SparkSession, root: str) -> DataFrame:
    return contract_columns(lazada_returns(read_table(spark, root, "return_requests")), LAZADA_RETURN_COLUMNS)
