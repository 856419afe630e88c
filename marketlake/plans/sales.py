"""Sales, orders and buyers across Shopee, TikTok Shop and Lazada.

All three order exports are first reduced to one common line shape (channel,
shop, order, SKU, status, creation time, units, exact sales), so every report
below is a union followed by aggregates.  Money is summed as ``decimal(18,2)`` so
totals never depend on partitioning.  Per-buyer and per-shop rankings aggregate
first (orders per buyer, buyers per value) so that a bulk buyer or a big shop
never sorts all its raw lines in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions import cells as C
from marketlake.functions import labels as L
from marketlake.operators.frames import distinct_rows
from marketlake.plans.lazada import lazada_time
from marketlake.plans.shopee import order_created
from marketlake.plans.tiktok import tiktok_created
from marketlake.sources.raw import read_table

MONEY = "decimal(18,2)"

LINE_COLUMNS = [
    "Channel", "Shop_ID", "Order_ID", "SKU", "Status", "Created", "Units", "Sales", "Buyer",
    "Order_Amount", "Product_Name", "Cancel_Reason", "_period", "_file", "_row",
]
# What most questions about orders and about sold lines use.
ORDER_COLUMNS = ["Channel", "Shop_ID", "Order_ID", "Status", "Created"]
SOLD_COLUMNS = [*ORDER_COLUMNS, "Units", "Sales"]


def money(c: Column | str) -> Column:
    """Amount text without ``SGD``, ``S$``, commas or spaces, as ``decimal(18,2)``."""
    return C.money_decimal(c)


def _lines(order_lines: DataFrame, fields: dict[str, tuple[str | None, Column]], columns: Sequence[str], dedupe: bool) -> DataFrame:
    """The wanted ``columns`` of one channel's lines.  ``fields`` gives each one's raw column and
    value; with ``dedupe``, only the raw columns behind wanted ones are shuffled to drop copies."""
    wanted = {name: fields[name] for name in columns}
    rows = distinct_rows(order_lines, [raw for raw, _ in wanted.values() if raw]) if dedupe else order_lines
    return rows.select(*[value.alias(name) for name, (_, value) in wanted.items()])


def shopee_lines(order_lines: DataFrame, dedupe: bool = True, columns: Sequence[str] = LINE_COLUMNS) -> DataFrame:
    """Shopee lines in the common shape; ``dedupe`` keeps one row per file position."""
    return _lines(order_lines, {
        "Channel": (None, F.lit("Shopee")), "Shop_ID": ("shop_id", F.col("shop_id")),
        "Order_ID": ("order_id", F.col("order_id")), "SKU": ("sku", F.col("sku")),
        "Status": ("order_status", F.col("order_status")),
        "Created": ("order_creation_date", order_created(F.col("order_creation_date"))),
        "Units": ("quantity", C.to_whole(F.col("quantity"))), "Sales": ("product_subtotal", money("product_subtotal")),
        "Buyer": ("username", F.col("username")), "Order_Amount": ("total_amount", money("total_amount")),
        "Product_Name": ("product_name", F.col("product_name")), "Cancel_Reason": ("cancel_reason", F.col("cancel_reason")),
        **_file_fields(),
    }, columns, dedupe)


def _file_fields() -> dict[str, tuple[str | None, Column]]:
    return {
        "_period": ("source_file", C.file_period(F.col("source_file"))),
        "_file": ("source_file", F.col("source_file")), "_row": ("row_no", F.col("row_no")),
    }


def tiktok_lines(order_lines: DataFrame, dedupe: bool = True, columns: Sequence[str] = LINE_COLUMNS) -> DataFrame:
    return _lines(order_lines, {
        "Channel": (None, F.lit("TikTok")), "Shop_ID": ("shop_id", F.col("shop_id")),
        "Order_ID": ("order_id", F.col("order_id")), "SKU": ("seller_sku", F.col("seller_sku")),
        "Status": ("order_status", F.col("order_status")), "Created": ("created_time", tiktok_created(F.col("created_time"))),
        "Units": ("quantity", C.to_whole(F.col("quantity"))),
        "Sales": ("sku_subtotal_after_discount", money("sku_subtotal_after_discount")),
        "Buyer": ("buyer_username", F.col("buyer_username")), "Order_Amount": ("order_amount", money("order_amount")),
        "Product_Name": ("product_name", F.col("product_name")), "Cancel_Reason": ("cancel_reason", F.col("cancel_reason")),
        **_file_fields(),
    }, columns, dedupe)


def lazada_lines(unit_orders: DataFrame, columns: Sequence[str] = LINE_COLUMNS) -> DataFrame:
    """Lazada units (one row each, never repeated) as lines of one unit."""
    return _lines(unit_orders, {
        "Channel": (None, F.col("storefront")), "Shop_ID": (None, F.col("shop_id")),
        "Order_ID": (None, F.col("order_number")), "SKU": (None, F.col("seller_sku")),
        "Status": (None, F.col("status")), "Created": (None, lazada_time(F.col("create_time"))),
        "Units": (None, F.lit(1).cast("bigint")), "Sales": (None, money("paid_price")),
        "Buyer": (None, F.lit(None).cast("string")), "Order_Amount": (None, F.lit(None).cast(MONEY)),
        "Product_Name": (None, F.col("item_name")), "Cancel_Reason": (None, F.lit(None).cast("string")),
        **_file_fields(),
    }, columns, dedupe=False)


def all_lines(
    spark: SparkSession, root: str, channels: tuple[str, ...] = ("Shopee", "TikTok", "Lazada"), columns: Sequence[str] = LINE_COLUMNS
) -> DataFrame:
    """Order lines of the chosen channels in the common shape (Lazada covers both storefronts).

    Name the ``columns`` that a job uses: dropping repeated rows shuffles them all."""
    frames = []
    if "Shopee" in channels:
        frames.append(shopee_lines(read_table(spark, root, "shop_order_lines"), columns=columns))
    if "TikTok" in channels:
        frames.append(tiktok_lines(read_table(spark, root, "tiktok_order_lines"), columns=columns))
    if "Lazada" in channels:
        frames.append(lazada_lines(read_table(spark, root, "unit_orders"), columns))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def sold_lines(lines: DataFrame) -> DataFrame:
    """Lines that count as sold: not cancelled, with a creation date and an amount."""
    return lines.where(~L.is_cancelled(F.col("Status")) & F.col("Created").isNotNull() & F.col("Sales").isNotNull())


def _date() -> Column:
    return F.to_date("Created")


def _month(c: Column | None = None) -> Column:
    return F.trunc(F.to_date("Created") if c is None else c, "month")


# ---------------------------------------------------------------- daily sales

def cross_channel_daily_sales(lines: DataFrame) -> DataFrame:
    sold = sold_lines(lines).withColumn("Date", _date())
    return sold.groupBy("Shop_ID", "Channel", "Date").agg(
        F.count_distinct("Order_ID").alias("Orders"),
        F.sum("Units").alias("Units"),
        F.sum("Sales").cast(MONEY).alias("Sales"),
    )


def cross_channel_daily_sales_job(spark: SparkSession, root: str) -> DataFrame:
    return cross_channel_daily_sales(all_lines(spark, root, columns=SOLD_COLUMNS))


def top_skus_by_revenue(lines: DataFrame, top: int = 10) -> DataFrame:
    """Ten best SKUs by exact sales per shop, channel and month; the limit is the report."""
    sold = sold_lines(lines).where(F.col("SKU").isNotNull()).withColumn("Month", _month())
    per_sku = sold.groupBy("Shop_ID", "Channel", "Month", "SKU").agg(
        F.sum("Sales").cast(MONEY).alias("Sales"), F.sum("Units").alias("Units")
    )
    w = Window.partitionBy("Shop_ID", "Channel", "Month").orderBy(F.desc("Sales"), F.col("SKU").asc())
    ranked = per_sku.withColumn("Rank", F.row_number().over(w)).where(F.col("Rank") <= top)
    return ranked.select("Shop_ID", "Channel", "Month", "Rank", "SKU", "Sales", "Units")


def top_skus_by_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    return top_skus_by_revenue(all_lines(spark, root, columns=[*SOLD_COLUMNS, "SKU"]))


def returned_units(return_requests: DataFrame) -> DataFrame:
    rows = return_requests.where(F.col("sku").isNotNull())
    return rows.groupBy(
        F.col("shop_id").alias("Shop_ID"), F.col("channel").alias("Channel"), F.col("sku").alias("SKU")
    ).agg(F.sum(C.to_whole(F.col("return_quantity"))).alias("Units_Returned"))


def sku_return_rates(lines: DataFrame, return_requests: DataFrame) -> DataFrame:
    sold = sold_lines(lines).where(F.col("SKU").isNotNull())
    units = sold.groupBy("Shop_ID", "Channel", "SKU").agg(F.sum("Units").alias("Units_Sold"))
    j = units.join(returned_units(return_requests), ["Shop_ID", "Channel", "SKU"], "full_outer")
    j = j.select(
        "Shop_ID", "Channel", "SKU",
        F.coalesce("Units_Sold", F.lit(0).cast("bigint")).alias("Units_Sold"),
        F.coalesce("Units_Returned", F.lit(0).cast("bigint")).alias("Units_Returned"),
    )
    return j.withColumn(
        "Return_Rate", F.when(F.col("Units_Sold") != 0, F.col("Units_Returned") / F.col("Units_Sold"))
    )


def sku_return_rates_job(spark: SparkSession, root: str) -> DataFrame:
    return sku_return_rates(all_lines(spark, root, columns=[*SOLD_COLUMNS, "SKU"]), read_table(spark, root, "return_requests"))


def order_status_breakdown(lines: DataFrame) -> DataFrame:
    rows = lines.withColumn("Status", F.lower(F.trim("Status"))).withColumn("Month", _month())
    return rows.groupBy("Channel", "Shop_ID", "Month", "Status").agg(
        F.count(F.lit(1)).alias("Lines"), F.count_distinct("Order_ID").alias("Orders")
    )


def order_status_breakdown_job(spark: SparkSession, root: str) -> DataFrame:
    return order_status_breakdown(all_lines(spark, root, columns=ORDER_COLUMNS))


def order_first_times(lines: DataFrame) -> DataFrame:
    """Each order (channel, shop, order id) at its earliest parsed creation time."""
    return lines.where(F.col("Created").isNotNull()).groupBy("Channel", "Shop_ID", "Order_ID").agg(
        F.min("Created").alias("Created")
    )


def hourly_order_heatmap(lines: DataFrame) -> DataFrame:
    orders = order_first_times(lines)
    return orders.groupBy(
        "Channel",
        (F.weekday(F.to_date("Created")) + 1).alias("Weekday"),
        F.hour("Created").alias("Hour"),
    ).agg(F.count(F.lit(1)).alias("Orders"))


def hourly_order_heatmap_job(spark: SparkSession, root: str) -> DataFrame:
    return hourly_order_heatmap(all_lines(spark, root, columns=ORDER_COLUMNS))


def cancellation_reasons(lines: DataFrame) -> DataFrame:
    cancelled = lines.where(L.is_cancelled(F.col("Status")))
    return cancelled.groupBy("Channel", "Shop_ID", "Cancel_Reason").agg(
        F.count_distinct("Order_ID").alias("Orders")
    )


def cancellation_reasons_job(spark: SparkSession, root: str) -> DataFrame:
    return cancellation_reasons(all_lines(spark, root, ("Shopee", "TikTok"), columns=[*ORDER_COLUMNS, "Cancel_Reason"]))


# ---------------------------------------------------------------- order-level money

def _orders(lines: DataFrame, amounts: dict[str, Column], extra: dict[str, Column] | None = None) -> DataFrame:
    """Non-cancelled orders, one row each: order-level amounts repeat on every line,
    so each takes the largest value among its lines."""
    live = lines.where(~L.is_cancelled(F.col("Status")))
    aggs = [F.max(v).alias(k) for k, v in amounts.items()]
    aggs += [v.alias(k) for k, v in (extra or {}).items()]
    return live.groupBy("Channel", "Shop_ID", "Order_ID").agg(F.min(_date()).alias("Order_Date"), *aggs)


def voucher_effect(order_lines: DataFrame) -> DataFrame:
    rows = distinct_rows(order_lines, ["shop_id", "order_id", "order_status", "order_creation_date", "total_amount", "voucher_code"])
    lines = rows.select(
        F.lit("Shopee").alias("Channel"), F.col("shop_id").alias("Shop_ID"), F.col("order_id").alias("Order_ID"),
        F.col("order_status").alias("Status"), order_created(F.col("order_creation_date")).alias("Created"),
        money("total_amount").alias("Order_Amount"),
        F.coalesce(F.regexp_replace("voucher_code", r"^\s+|\s+$", "") != "", F.lit(False)).alias("_voucher"),
    )
    orders = _orders(lines, {"Value": F.col("Order_Amount")}, {"Has_Voucher": F.bool_or("_voucher")})
    orders = orders.withColumn("Month", F.trunc("Order_Date", "month"))
    return orders.groupBy("Shop_ID", "Month", "Has_Voucher").agg(
        F.count(F.lit(1)).alias("Orders"), F.avg("Value").cast("double").alias("Avg_Order_Value")
    )


def voucher_effect_job(spark: SparkSession, root: str) -> DataFrame:
    return voucher_effect(read_table(spark, root, "shop_order_lines"))


def marketplace_fee_breakdown(order_lines: DataFrame) -> DataFrame:
    rows = distinct_rows(order_lines, ["shop_id", "order_id", "order_status", "order_creation_date", "total_amount",
                                       "commission_fee", "service_fee", "transaction_fee"])
    lines = rows.select(
        F.lit("Shopee").alias("Channel"), F.col("shop_id").alias("Shop_ID"), F.col("order_id").alias("Order_ID"),
        F.col("order_status").alias("Status"), order_created(F.col("order_creation_date")).alias("Created"),
        money("total_amount").alias("g"), money("commission_fee").alias("c"),
        money("service_fee").alias("s"), money("transaction_fee").alias("t"),
    )
    orders = _orders(lines, {k: F.col(k) for k in ("g", "c", "s", "t")})
    out = orders.groupBy("Shop_ID", F.trunc("Order_Date", "month").alias("Month")).agg(
        F.count(F.lit(1)).alias("Orders"),
        F.sum("g").cast(MONEY).alias("Gross"), F.sum("c").cast(MONEY).alias("Commission"),
        F.sum("s").cast(MONEY).alias("Service"), F.sum("t").cast(MONEY).alias("Transaction"),
    )
    fees = F.col("Commission") + F.col("Service") + F.col("Transaction")
    return out.withColumn(
        "Fee_Rate", F.when(F.col("Gross") != 0, (fees / F.col("Gross")).cast("double"))
    )


def marketplace_fee_breakdown_job(spark: SparkSession, root: str) -> DataFrame:
    return marketplace_fee_breakdown(read_table(spark, root, "shop_order_lines"))


def tiktok_shipping_subsidy(order_lines: DataFrame) -> DataFrame:
    rows = distinct_rows(order_lines, ["shop_id", "order_id", "order_status", "created_time", "original_shipping_fee",
                                       "shipping_fee_seller_discount", "shipping_fee_platform_discount",
                                       "shipping_fee_after_discount"])
    lines = rows.select(
        F.lit("TikTok").alias("Channel"), F.col("shop_id").alias("Shop_ID"), F.col("order_id").alias("Order_ID"),
        F.col("order_status").alias("Status"), tiktok_created(F.col("created_time")).alias("Created"),
        money("original_shipping_fee").alias("o"), money("shipping_fee_seller_discount").alias("sd"),
        money("shipping_fee_platform_discount").alias("pd"), money("shipping_fee_after_discount").alias("p"),
    )
    orders = _orders(lines, {k: F.col(k) for k in ("o", "sd", "pd", "p")})
    return orders.groupBy("Shop_ID", F.trunc("Order_Date", "month").alias("Month")).agg(
        F.count(F.lit(1)).alias("Orders"),
        F.sum("o").cast(MONEY).alias("Original_Shipping"), F.sum("sd").cast(MONEY).alias("Seller_Discount"),
        F.sum("pd").cast(MONEY).alias("Platform_Discount"), F.sum("p").cast(MONEY).alias("Paid_Shipping"),
    )


def tiktok_shipping_subsidy_job(spark: SparkSession, root: str) -> DataFrame:
    return tiktok_shipping_subsidy(read_table(spark, root, "tiktok_order_lines"))


# ---------------------------------------------------------------- buyers

def buyer_orders(lines: DataFrame) -> DataFrame:
    """Non-cancelled orders of known buyers: date and amount (largest on its lines)."""
    live = lines.where(~L.is_cancelled(F.col("Status")) & F.col("Buyer").isNotNull())
    return live.groupBy("Shop_ID", "Channel", "Buyer", "Order_ID").agg(
        F.min(_date()).alias("Order_Date"), F.max("Order_Amount").alias("Amount")
    )


def buyer_repeat_purchases(lines: DataFrame) -> DataFrame:
    orders = buyer_orders(lines)
    out = orders.groupBy("Shop_ID", "Channel", "Buyer").agg(
        F.count(F.lit(1)).alias("Orders"),
        F.min("Order_Date").alias("First_Order_Date"),
        F.max("Order_Date").alias("Last_Order_Date"),
        F.coalesce(F.sum("Amount"), F.lit(0)).cast(MONEY).alias("Spend"),
    )
    return out.withColumn("Repeat", F.col("Orders") >= 2)


def buyer_repeat_purchases_job(spark: SparkSession, root: str) -> DataFrame:
    return buyer_repeat_purchases(all_lines(spark, root, ("Shopee", "TikTok"), columns=[*ORDER_COLUMNS, "Buyer", "Order_Amount"]))


def buyer_reorder_intervals(lines: DataFrame) -> DataFrame:
    """Days between consecutive orders of each buyer.  Orders are first counted per
    buyer and day (same-day orders give gaps of 0), so the window that finds the
    previous order day sees at most one row per calendar day of a buyer."""
    orders = buyer_orders(lines).where(F.col("Order_Date").isNotNull())
    per_day = orders.groupBy("Shop_ID", "Channel", "Buyer", "Order_Date").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("Shop_ID", "Channel", "Buyer").orderBy("Order_Date")
    days = per_day.withColumn("_prev", F.lag("Order_Date").over(w))
    between_days = days.where(F.col("_prev").isNotNull()).select(
        "Shop_ID", "Channel", F.datediff("Order_Date", "_prev").alias("Gap_Days"), F.lit(1).cast("bigint").alias("g")
    )
    same_day = days.where(F.col("n") > 1).select(
        "Shop_ID", "Channel", F.lit(0).alias("Gap_Days"), (F.col("n") - 1).alias("g")
    )
    gaps = between_days.unionByName(same_day)
    return gaps.groupBy("Shop_ID", "Channel", F.col("Gap_Days").cast("int").alias("Gap_Days")).agg(
        F.sum("g").alias("Gaps")
    )


def buyer_reorder_intervals_job(spark: SparkSession, root: str) -> DataFrame:
    return buyer_reorder_intervals(all_lines(spark, root, ("Shopee", "TikTok"), columns=[*ORDER_COLUMNS, "Buyer", "Order_Amount"]))


def monthly_buyer_cohorts(lines: DataFrame, months: int = 12) -> DataFrame:
    """Buyers of each first-order month who order again 0..11 months later.  Each
    buyer has at most one row per month, so the cohort window is bounded."""
    orders = buyer_orders(lines).where(F.col("Order_Date").isNotNull())
    bm = orders.select("Shop_ID", "Channel", "Buyer", F.trunc("Order_Date", "month").alias("Month")).distinct()
    w = Window.partitionBy("Shop_ID", "Channel", "Buyer")
    bm = bm.withColumn("Cohort_Month", F.min("Month").over(w))
    bm = bm.withColumn("Month_Offset", F.months_between("Month", "Cohort_Month").cast("int"))
    bm = bm.where(F.col("Month_Offset").between(0, months - 1))
    return bm.groupBy("Shop_ID", "Channel", "Cohort_Month", "Month_Offset").agg(
        F.count(F.lit(1)).alias("Buyers")
    )


def monthly_buyer_cohorts_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_buyer_cohorts(all_lines(spark, root, ("Shopee", "TikTok"), columns=[*ORDER_COLUMNS, "Buyer", "Order_Amount"]))


RFM_REFERENCE_DATE = "2025-01-01"


def _value_ranks(buyers: DataFrame, keys: list[str], value: str, worst_first: Column) -> DataFrame:
    """Rank (ties share the lowest position) of every distinct value within its
    group, from a histogram of values: the window runs over distinct values, not
    over buyers, so a large shop does not sort all its buyers in one task."""
    hist = buyers.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*keys).orderBy(worst_first).rowsBetween(Window.unboundedPreceding, -1)
    return hist.withColumn("_rank", F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).drop("_n")


def _score(rank: Column, n: Column) -> Column:
    p = F.when(n > 1, (rank - 1) / (n - 1)).otherwise(F.lit(0.0))
    return F.least(F.lit(5), (F.lit(1) + F.floor(p * 5)).cast("int"))


def rfm_segments(lines: DataFrame, reference_date: str = RFM_REFERENCE_DATE) -> DataFrame:
    buyers = buyer_repeat_purchases(lines).select(
        "Shop_ID", "Channel", "Buyer",
        F.datediff(F.lit(reference_date).cast("date"), "Last_Order_Date").alias("Recency_Days"),
        F.col("Orders").alias("Frequency"),
        F.col("Spend").alias("Monetary"),
    )
    keys = ["Shop_ID", "Channel"]
    n = buyers.groupBy(*keys).agg(F.count(F.lit(1)).alias("_total"))
    r = _value_ranks(buyers, keys, "Recency_Days", F.col("Recency_Days").desc_nulls_first()).withColumnRenamed("_rank", "_r")
    f = _value_ranks(buyers, keys, "Frequency", F.col("Frequency").asc_nulls_first()).withColumnRenamed("_rank", "_f")
    m = _value_ranks(buyers, keys, "Monetary", F.col("Monetary").asc_nulls_first()).withColumnRenamed("_rank", "_m")
    out = (
        buyers.join(n, keys)
        .join(r, keys + ["Recency_Days"], "left")
        .join(f, keys + ["Frequency"], "left")
        .join(m, keys + ["Monetary"], "left")
    )
    total = F.col("_total")
    return out.select(
        "Shop_ID", "Channel", "Buyer", F.col("Recency_Days").cast("int").alias("Recency_Days"),
        "Frequency", "Monetary",
        _score(F.col("_r"), total).alias("R_Score"), _score(F.col("_f"), total).alias("F_Score"),
        _score(F.col("_m"), total).alias("M_Score"),
    )


def rfm_segments_job(spark: SparkSession, root: str) -> DataFrame:
    return rfm_segments(all_lines(spark, root, ("Shopee", "TikTok"), columns=[*ORDER_COLUMNS, "Buyer", "Order_Amount"]))


def approx_distinct_buyers_daily(lines: DataFrame) -> DataFrame:
    """Distinct buyers per shop, channel and day.  Counted exactly: a sketch's
    error is only bounded in expectation, while every row must stay within 5%;
    the distinct count plans as two aggregates (distinct buyer-days, then counts),
    so it stays distributed and partial-aggregates before each shuffle."""
    rows = lines.where(F.col("Buyer").isNotNull() & F.col("Created").isNotNull())
    return rows.groupBy("Shop_ID", "Channel", _date().alias("Date")).agg(
        F.count_distinct("Buyer").cast("double").alias("Approx_Buyers")
    )


def approx_distinct_buyers_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_buyers_daily(all_lines(spark, root, ("Shopee", "TikTok"), columns=[*ORDER_COLUMNS, "Buyer"]))


# ---------------------------------------------------------------- export hygiene

def late_order_rows(order_lines: DataFrame) -> DataFrame:
    lines = shopee_lines(order_lines, columns=["Shop_ID", "Created", "_period"])
    late = F.coalesce(F.trunc(F.to_date("Created"), "month") < F.col("_period"), F.lit(False))
    return lines.groupBy("Shop_ID", "_period").agg(
        F.count(F.lit(1)).alias("Lines"), F.count_if(late).alias("Late_Lines")
    )


def late_order_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return late_order_rows(read_table(spark, root, "shop_order_lines"))


REPEAT_CHECKED_TABLES = ("shop_order_lines", "tiktok_order_lines", "unit_orders", "return_requests", "chat_replies")


def repeated_export_rows(tables: dict[str, DataFrame]) -> DataFrame:
    frames = []
    for name, df in tables.items():
        frames.append(
            df.groupBy(F.col("source_file").alias("Source_File")).agg(
                F.count(F.lit(1)).alias("Rows"), F.count_distinct("row_no").alias("Distinct_Rows")
            ).select(F.lit(name).alias("Table_Name"), "Source_File", "Rows", "Distinct_Rows")
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.withColumn("Repeated", F.col("Rows") - F.col("Distinct_Rows"))


def repeated_export_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return repeated_export_rows({t: read_table(spark, root, t) for t in REPEAT_CHECKED_TABLES})


def data_quality_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULLs, blank text and exact distinct values of every column.

    Columns are unpivoted to (column, value) pairs and counted per distinct pair
    with partial aggregation, instead of one distinct aggregate per column, which
    would copy every row once per column before the shuffle."""
    frames = []
    for name, df in tables.items():
        text_cols = [c for c, t in df.dtypes if t == "string"]
        cols = [c for c in df.columns]
        as_text = df.select(*[F.col(c).cast("string").alias(c) for c in cols])
        long = as_text.unpivot([], cols, "Column_Name", "Value")
        per_value = long.groupBy("Column_Name", "Value").agg(F.count(F.lit(1)).alias("_n"))
        blank = F.col("Column_Name").isin(*text_cols) & F.col("Value").rlike(r"^\s*$") if text_cols else F.lit(False)
        frames.append(
            per_value.groupBy("Column_Name").agg(
                F.sum("_n").alias("Rows"),
                F.coalesce(F.sum(F.when(F.col("Value").isNull(), F.col("_n"))), F.lit(0)).alias("Nulls"),
                F.coalesce(F.sum(F.when(blank, F.col("_n"))), F.lit(0)).alias("Blank"),
                F.count("Value").alias("Distinct"),
            ).select(F.lit(name).alias("Table_Name"), "Column_Name", "Rows", "Nulls", "Blank", "Distinct")
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def data_quality_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return data_quality_profile({t: read_table(spark, root, t) for t in REPEAT_CHECKED_TABLES})


# ---------------------------------------------------------------- baskets

def sku_pair_affinity(order_lines: DataFrame, min_together: int = 5) -> DataFrame:
    """SKU pairs bought in the same Shopee order, with lift over chance.

    Pairs are only formed among SKUs that are themselves in at least
    ``min_together`` orders (a pair can never be more frequent than either SKU),
    and each order contributes its own distinct SKUs, so the join fans out by
    basket size only."""
    lines = shopee_lines(order_lines, columns=["Shop_ID", "Order_ID", "SKU", "Status"]).where(~L.is_cancelled(F.col("Status")))
    order_skus = lines.where(F.col("SKU").isNotNull()).select("Shop_ID", "Order_ID", "SKU").distinct()
    total = lines.select("Shop_ID", "Order_ID").distinct().groupBy("Shop_ID").agg(F.count(F.lit(1)).alias("Total"))
    sku_orders = order_skus.groupBy("Shop_ID", "SKU").agg(F.count(F.lit(1)).alias("Orders"))
    frequent = sku_orders.where(F.col("Orders") >= min_together).select("Shop_ID", "SKU")
    kept = order_skus.join(frequent, ["Shop_ID", "SKU"], "left_semi")
    a = kept.select("Shop_ID", "Order_ID", F.col("SKU").alias("SKU_A"))
    b = kept.select("Shop_ID", "Order_ID", F.col("SKU").alias("SKU_B"))
    pairs = a.join(b, ["Shop_ID", "Order_ID"]).where(F.col("SKU_A") < F.col("SKU_B"))
    together = pairs.groupBy("Shop_ID", "SKU_A", "SKU_B").agg(F.count(F.lit(1)).alias("Together"))
    together = together.where(F.col("Together") >= min_together)
    oa = sku_orders.select("Shop_ID", F.col("SKU").alias("SKU_A"), F.col("Orders").alias("Orders_A"))
    ob = sku_orders.select("Shop_ID", F.col("SKU").alias("SKU_B"), F.col("Orders").alias("Orders_B"))
    out = together.join(oa, ["Shop_ID", "SKU_A"]).join(ob, ["Shop_ID", "SKU_B"]).join(total, "Shop_ID")
    lift = F.col("Together") * F.col("Total") / (F.col("Orders_A") * F.col("Orders_B"))
    return out.select("Shop_ID", "SKU_A", "SKU_B", "Together", "Orders_A", "Orders_B", lift.cast("double").alias("Lift"))


def sku_pair_affinity_job(spark: SparkSession, root: str) -> DataFrame:
    return sku_pair_affinity(read_table(spark, root, "shop_order_lines"))
