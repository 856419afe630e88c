"""What orders brought in and what they need: one table of all orders, the proceeds of each order
line, the monthly result of each shop and channel, and the units needed of every single product
against those that the fulfilment service sent."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions import cells as C
from marketlake.functions import labels as L
from marketlake.load import staged
from marketlake.operators.frames import dedupe_by_key, distinct_rows
from marketlake.plans import insights, reports
from marketlake.plans import sales as S
from marketlake.sources.raw import read_table


def _refund() -> F.Column:
    return F.when(F.trim("refund_amount") != C.DASH, S.money("refund_amount"))


def _or_zero(name: str, kind: str) -> F.Column:
    return F.coalesce(F.col(name), F.lit(0)).cast(kind).alias(name)


def order_fact(lines: DataFrame, return_requests: DataFrame) -> DataFrame:
    """One row per order of any channel, cancelled ones included.

    Units and sales are those of its sold lines; returned units and refunds come from the
    returns that name the order, and are summed before they are joined."""
    sold = ~L.is_cancelled(F.col("Status")) & F.col("Created").isNotNull() & F.col("Sales").isNotNull()
    keys = ["Shop_ID", "Channel", "Order_ID"]
    orders = lines.groupBy(*keys).agg(
        F.min(F.to_date("Created")).alias("Order_Date"), F.bool_and(L.is_cancelled(F.col("Status"))).alias("Cancelled"),
        F.sum(F.when(sold, F.col("Units"))).alias("Units"), F.sum(F.when(sold, F.col("Sales"))).alias("Sales"),
    )
    returns = return_requests.groupBy(
        F.col("shop_id").alias("Shop_ID"), F.col("channel").alias("Channel"), F.col("order_id").alias("Order_ID"),
    ).agg(F.sum(C.to_whole(F.col("return_quantity"))).alias("Returned_Units"), F.sum(_refund()).alias("Refunded"))
    return orders.join(returns, keys, "left").select(
        *keys, "Order_Date", "Cancelled", _or_zero("Units", "bigint"), _or_zero("Sales", S.MONEY),
        _or_zero("Returned_Units", "bigint"), _or_zero("Refunded", S.MONEY),
    )


def order_fact_job(spark: SparkSession, root: str) -> DataFrame:
    return order_fact(S.all_lines(spark, root, columns=S.SOLD_COLUMNS), read_table(spark, root, "return_requests"))


RESULT_PARTS = ["Sales", "Refunds", "Fees", "Ads_Spend"]


def monthly_shop_result(lines: DataFrame, return_requests: DataFrame, order_lines: DataFrame, ads_fees: DataFrame) -> DataFrame:
    """Sales less refunds, marketplace fees and ad spend per shop, channel and month.

    A refund counts in the month that it was asked for.  Each source is summed by month first,
    so that the last aggregate adds up a few rows per month instead of joining the sources."""
    channel = F.col("channel")
    requested = F.trunc(F.to_date(insights.return_time(channel, F.col("requested_time"))), "month")
    fees = S.marketplace_fee_breakdown(order_lines)
    spend = F.when(F.col("Ads_Credit_Type") == insights.ADS_SPEND, -F.col("Amount").cast(insights.EXACT))
    shopee = F.lit("Shopee").alias("Channel")
    parts = {
        "Sales": S.sold_lines(lines).groupBy("Shop_ID", "Channel", F.trunc(F.to_date("Created"), "month").alias("Month")).agg(
            F.sum("Sales").alias("Sales")),
        "Refunds": return_requests.groupBy(F.col("shop_id").alias("Shop_ID"), channel.alias("Channel"), requested.alias("Month")).agg(
            F.sum(_refund()).alias("Refunds")),
        "Fees": fees.select("Shop_ID", shopee, "Month", (F.col("Commission") + F.col("Service") + F.col("Transaction")).alias("Fees")),
        "Ads_Spend": ads_fees.groupBy("Shop_ID", shopee, F.col("_period").alias("Month")).agg(F.round(F.sum(spend), 2).alias("Ads_Spend")),
    }
    none = F.lit(None).cast(S.MONEY)
    rows = reduce(DataFrame.unionByName, [
        part.where("Month is not null").select(
            "Shop_ID", "Channel", "Month", *[(F.col(p).cast(S.MONEY) if p == name else none).alias(p) for p in RESULT_PARTS])
        for name, part in parts.items()])
    out = rows.groupBy("Shop_ID", "Channel", "Month").agg(*[F.coalesce(F.sum(p), F.lit(0)).cast(S.MONEY).alias(p) for p in RESULT_PARTS])
    return out.withColumn("Net", F.expr("Sales - Refunds - Fees - Ads_Spend").cast(S.MONEY))


def monthly_shop_result_job(spark: SparkSession, root: str) -> DataFrame:
    fees = staged.shopee_ads_fees(read_table(spark, root, "staged_lines"), read_table(spark, root, "table_contracts"))
    return monthly_shop_result(
        S.all_lines(spark, root, columns=S.SOLD_COLUMNS), read_table(spark, root, "return_requests"),
        read_table(spark, root, "shop_order_lines"), fees)


def taken_apart(units: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """``units`` (``Shop_ID``, ``SKU`` and more) with one row per component in place of each bundle,
    which are then marked ``bundled``.

    Of a bundle listed twice, the first row counts; components are not taken apart further."""
    bundles = reports.bundle_dimension(sheet_rows).where("SKU_Combo is not null")
    bundles = dedupe_by_key(bundles, ["Shop_ID", "SKU_Combo"], ["_file", "_row"]).select(
        "Shop_ID", F.col("SKU_Combo").alias("SKU"), F.array_compact(F.array(*[f"SKU{i}" for i in range(1, 7)])).alias("parts"))
    others = [c for c in units.columns if c not in ("Shop_ID", "SKU")]
    # A product that is no bundle needs itself.
    return units.join(bundles, ["Shop_ID", "SKU"], "left").select(
        "Shop_ID", *others, F.explode(F.coalesce("parts", F.array("SKU"))).alias("SKU"), F.col("parts").isNotNull().alias("bundled"))


def component_demand(lines: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Units needed of each product per shop and month, with sold bundles taken apart.

    Units are summed per SKU before bundles are looked up, so that a best seller is one row."""
    sold = S.sold_lines(lines).where(F.col("SKU").isNotNull())
    units = sold.groupBy("Shop_ID", F.trunc(F.to_date("Created"), "month").alias("Month"), "SKU").agg(F.sum("Units").alias("Units"))
    out = taken_apart(units, sheet_rows).groupBy("Shop_ID", "Month", "SKU").agg(
        F.coalesce(F.sum(F.when(~F.col("bundled"), F.col("Units"))), F.lit(0)).alias("Units_Single"),
        F.coalesce(F.sum(F.when(F.col("bundled"), F.col("Units"))), F.lit(0)).alias("Units_In_Bundles"))
    return out.withColumn("Units", F.col("Units_Single") + F.col("Units_In_Bundles"))


def component_demand_job(spark: SparkSession, root: str) -> DataFrame:
    return component_demand(S.all_lines(spark, root, columns=[*S.SOLD_COLUMNS, "SKU"]), read_table(spark, root, "sheet_rows"))


#: Channel code of goods handed over in the shop, which no marketplace sold.
IN_STORE = "INSTORE"


def fulfilment_vs_sales(lines: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Units that sales needed and units that the fulfilment service sent, per shop, month and product.

    Both sides are summed first and then added up in one aggregate, so neither is joined to the
    other and a product found on one side only keeps its row."""
    needed = component_demand(lines, sheet_rows).select("Shop_ID", "Month", "SKU", F.col("Units").alias("needed"), F.lit(0).cast("bigint").alias("sent"))
    outbound = reports.fulfilment_outbound(sheet_rows).where(
        ~L.is_cancelled(F.col("OR_Status")) & F.col("SKU").isNotNull() & (F.col("Sales_Channel_Code") != IN_STORE))
    units = outbound.groupBy("Shop_ID", F.col("_period").alias("Month"), "SKU").agg(F.sum("Order_Quantity").alias("sent"))
    sent = taken_apart(units, sheet_rows).select("Shop_ID", "Month", "SKU", F.lit(0).cast("bigint").alias("needed"), "sent")
    return needed.unionByName(sent).groupBy("Shop_ID", "Month", "SKU").agg(
        F.sum("needed").alias("Units_Needed"), F.coalesce(F.sum("sent"), F.lit(0)).alias("Units_Sent"),
    ).withColumn("Difference", F.col("Units_Needed") - F.col("Units_Sent"))


def fulfilment_vs_sales_job(spark: SparkSession, root: str) -> DataFrame:
    return fulfilment_vs_sales(S.all_lines(spark, root, columns=[*S.SOLD_COLUMNS, "SKU"]), read_table(spark, root, "sheet_rows"))


ORDER_FEES = ["commission_fee", "service_fee", "transaction_fee"]


def order_line_proceeds(order_lines: DataFrame) -> DataFrame:
    """What each sold Shopee order line brings in after its share of the order's fees and voucher.

    Amounts are split in whole cents by the lines' subtotals: each line gets its exact share rounded
    down, and the cents left go to the largest remainders.  The shares of an order add up exactly.
    Windows hold the lines of one order only."""
    def cents(name: str) -> F.Column:
        return (F.coalesce(S.money(name), F.lit(0)) * 100).cast("decimal(18,0)")

    columns = ["shop_id", "order_id", "sku", "order_status", "product_subtotal", *ORDER_FEES, "seller_voucher"]
    live = distinct_rows(order_lines, columns).where(~L.is_cancelled(F.col("order_status")))
    order = Window.partitionBy("shop_id", "order_id")
    rows = live.select(
        "shop_id", "order_id", "sku", "source_file", "row_no", cents("product_subtotal").alias("subtotal"),
        *[F.max(cents(c)).over(order).alias(c) for c in [*ORDER_FEES, "seller_voucher"]],
    ).withColumn("weight", F.greatest("subtotal", F.lit(0).cast("decimal(18,0)")))
    rows = rows.withColumn("weight", F.when(F.max("weight").over(order) > 0, F.col("weight")).otherwise(1).cast("decimal(18,0)"))
    rows = rows.withColumns({
        "total": F.sum("weight").over(order).cast("decimal(19,0)"),
        "Fees": sum((F.col(c) for c in ORDER_FEES[1:]), F.col(ORDER_FEES[0])).cast("decimal(19,0)"), "Voucher": F.col("seller_voucher").cast("decimal(19,0)"),
    })
    for amount in ("Fees", "Voucher"):
        share = F.col(amount) * F.col("weight")
        rows = rows.withColumn("rest", F.pmod(share, F.col("total"))).withColumn("down", F.expr(f"({amount} * weight - rest) div total"))
        left = F.col(amount) - F.sum("down").over(order)
        place = F.row_number().over(order.orderBy(F.desc("rest"), "source_file", "row_no"))
        rows = rows.withColumn("extra", (place <= left).cast("int")).withColumn(amount + "_share", F.col("down") + F.col("extra"))
    amounts = {name: (F.col(c).cast("decimal(20,0)") / 100).cast(S.MONEY) for name, c in
             {"Subtotal": "subtotal", "Fees": "Fees_share", "Voucher": "Voucher_share"}.items()}
    return rows.select(
        F.col("shop_id").alias("Shop_ID"), F.col("order_id").alias("Order_ID"), F.col("sku").alias("SKU"),
        *[v.alias(k) for k, v in amounts.items()], (amounts["Subtotal"] - amounts["Fees"] - amounts["Voucher"]).cast(S.MONEY).alias("Proceeds"),
        F.col("source_file").alias("_file"), F.col("row_no").alias("_row"),
    )


def order_line_proceeds_job(spark: SparkSession, root: str) -> DataFrame:
    return order_line_proceeds(read_table(spark, root, "shop_order_lines"))
