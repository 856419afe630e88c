"""Analyses that combine the typed report tables: returns, catalogue consistency,
weekly video performance, fulfilment mix, and reconciliations of what the
marketplaces report against what the exports hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions import cells as C
from marketlake.functions import labels as L
from marketlake.load import staged
from marketlake.plans import reports as R
from marketlake.plans import sales as S
from marketlake.plans.lazada import lazada_time
from marketlake.plans.shopee import order_created
from marketlake.plans.tiktok import tiktok_created
from marketlake.sources.raw import read_table

# ---------------------------------------------------------------- returns


def return_time(channel: Column, text: Column) -> Column:
    """A return export timestamp read in its channel's format."""
    return (
        F.when(channel == "Shopee", order_created(text))
        .when(channel == "TikTok", tiktok_created(text))
        .when(channel.isin("Lazada", "Lazada Mall"), lazada_time(text))
    )


def order_keys(lines: DataFrame) -> DataFrame:
    """Distinct (channel, shop, order id) of the order exports."""
    return lines.select("Channel", "Shop_ID", "Order_ID").distinct()


def returns_without_order(return_requests: DataFrame, lines: DataFrame) -> DataFrame:
    """Returns whose order id is not among the same shop's orders of that channel."""
    returns = return_requests.select(
        F.col("channel").alias("Channel"), F.col("shop_id").alias("Shop_ID"), F.col("order_id").alias("Order_ID")
    )
    missing = returns.join(order_keys(lines), ["Channel", "Shop_ID", "Order_ID"], "left_anti")
    return missing.groupBy("Channel", "Shop_ID", "Order_ID").agg(F.count(F.lit(1)).alias("Returns"))


def returns_without_order_job(spark: SparkSession, root: str) -> DataFrame:
    return returns_without_order(read_table(spark, root, "return_requests"), S.all_lines(spark, root, columns=S.ORDER_COLUMNS))


def return_lag_days(return_requests: DataFrame, lines: DataFrame) -> DataFrame:
    """Days from order to return request; the order date falls back to the
    earliest creation date of the order's lines in the order export."""
    first = lines.where(F.col("Created").isNotNull()).groupBy("Channel", "Shop_ID", "Order_ID").agg(
        F.min(F.to_date("Created")).alias("_export_date")
    )
    ch = F.col("channel")
    returns = return_requests.select(
        ch.alias("Channel"), F.col("shop_id").alias("Shop_ID"), F.col("order_id").alias("Order_ID"),
        F.to_date(return_time(ch, F.col("order_time"))).alias("_order_date"),
        F.to_date(return_time(ch, F.col("requested_time"))).alias("_requested"),
    )
    j = returns.join(first, ["Channel", "Shop_ID", "Order_ID"], "left")
    lag = F.datediff("_requested", F.coalesce("_order_date", "_export_date"))
    return j.select("Channel", lag.alias("Lag_Days")).where(F.col("Lag_Days").isNotNull()).groupBy(
        "Channel", "Lag_Days"
    ).agg(F.count(F.lit(1)).alias("Returns"))


def return_lag_days_job(spark: SparkSession, root: str) -> DataFrame:
    return return_lag_days(read_table(spark, root, "return_requests"), S.all_lines(spark, root, columns=S.ORDER_COLUMNS))


def refund_by_reason(return_requests: DataFrame) -> DataFrame:
    ch = F.col("channel")
    requested = return_time(ch, F.col("requested_time"))
    refund = F.when(F.trim("refund_amount") != C.DASH, S.money("refund_amount"))
    return return_requests.groupBy(
        ch.alias("Channel"), F.col("return_reason").alias("Return_Reason"),
        F.trunc(F.to_date(requested), "month").alias("Month"),
    ).agg(
        F.count(F.lit(1)).alias("Returns"),
        F.sum(C.to_whole(F.col("return_quantity"))).alias("Units"),
        F.coalesce(F.sum(refund), F.lit(0)).cast(S.MONEY).alias("Refund_Total"),
    )


def refund_by_reason_job(spark: SparkSession, root: str) -> DataFrame:
    return refund_by_reason(read_table(spark, root, "return_requests"))


# ---------------------------------------------------------------- catalogue


def unmatched_order_skus(lines: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Order SKUs that the shop's product dimension does not know (any status)."""
    dim = R.product_dimension(sheet_rows).select("Shop_ID", "SKU").where(F.col("SKU").isNotNull())
    rows = lines.where(F.col("SKU").isNotNull()).select("Shop_ID", "Channel", "SKU")
    missing = rows.join(dim, ["Shop_ID", "SKU"], "left_anti")
    return missing.groupBy("Shop_ID", "Channel", "SKU").agg(F.count(F.lit(1)).alias("Lines"))


def unmatched_order_skus_job(spark: SparkSession, root: str) -> DataFrame:
    return unmatched_order_skus(S.all_lines(spark, root, columns=["Channel", "Shop_ID", "SKU"]), read_table(spark, root, "sheet_rows"))


def _trimmed(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def sku_name_conflicts(lines: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """SKUs of a shop named differently across the product list and the orders."""
    listed = R.product_list_records(sheet_rows).select(
        "Shop_ID", "SKU", _trimmed(F.col("Product_Name")).alias("Name"), F.lit("Dim_Product").alias("Source")
    )
    ordered = lines.select("Shop_ID", "SKU", _trimmed(F.col("Product_Name")).alias("Name"), F.col("Channel").alias("Source"))
    ordered = ordered.withColumn("Source", F.when(F.col("Source") == "Lazada Mall", F.lit("Lazada")).otherwise(F.col("Source")))
    names = listed.unionByName(ordered).where(F.col("SKU").isNotNull() & F.col("Name").isNotNull())
    per_name = names.select("Shop_ID", "SKU", "Name", "Source").distinct()
    out = per_name.groupBy("Shop_ID", "SKU").agg(
        F.count_distinct("Name").alias("Names"), F.count_distinct("Source").alias("Sources")
    )
    return out.where(F.col("Names") >= 2)


def sku_name_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    return sku_name_conflicts(S.all_lines(spark, root, columns=["Channel", "Shop_ID", "SKU", "Product_Name"]), read_table(spark, root, "sheet_rows"))


def bundle_components(sheet_rows: DataFrame) -> DataFrame:
    """Bundles exploded into their component SKUs, flagged when the shop's
    inventory list lacks them."""
    bundles = R.bundle_dimension(sheet_rows)
    stacked = bundles.select(
        "Shop_ID", "SKU_Combo",
        F.explode(F.array(*[F.struct(F.lit(i).alias("Position"), F.col(f"SKU{i}").alias("Component_SKU")) for i in range(1, 7)])).alias("_c"),
    ).select("Shop_ID", "SKU_Combo", "_c.Position", "_c.Component_SKU").where(F.col("Component_SKU").isNotNull())
    inventory = R.inventory_snapshot(sheet_rows).where(F.col("SKU").isNotNull()).select(
        "Shop_ID", F.col("SKU").alias("Component_SKU"), F.lit(True).alias("_in")
    ).distinct()
    j = stacked.join(inventory, ["Shop_ID", "Component_SKU"], "left")
    return j.select(
        "Shop_ID", "SKU_Combo", F.col("Position").cast("int").alias("Position"), "Component_SKU",
        F.coalesce("_in", F.lit(False)).alias("In_Inventory"),
    )


def bundle_components_job(spark: SparkSession, root: str) -> DataFrame:
    return bundle_components(read_table(spark, root, "sheet_rows"))


def product_funnel_monthly(sheet_rows: DataFrame) -> DataFrame:
    products = R.shopee_products(sheet_rows)

    def total(c: str, kind: str = "bigint") -> Column:
        return F.coalesce(F.sum(c), F.lit(0).cast(kind))

    out = products.groupBy("Shop_ID", "Date", "Item_ID").agg(
        F.count(F.lit(1)).alias("Variations"),
        total("Product_Visitors_Visit").alias("Visitors"),
        total("Product_Visitors_Add_to_Cart").alias("Cart_Visitors"),
        total("Buyers_Paid_Order").alias("Paid_Buyers"),
        total("Sales_Paid_Order", "double").alias("Paid_Sales"),
    )
    visitors = F.col("Visitors")
    return out.withColumn("Cart_Rate", F.when(visitors != 0, F.col("Cart_Visitors") / visitors)).withColumn(
        "Paid_Rate", F.when(visitors != 0, F.col("Paid_Buyers") / visitors)
    )


def product_funnel_monthly_job(spark: SparkSession, root: str) -> DataFrame:
    return product_funnel_monthly(read_table(spark, root, "sheet_rows"))


# ---------------------------------------------------------------- weekly videos


# Sums in this type are exact and do not depend on the order of rows.
EXACT = "decimal(28,6)"


def creator_weekly_leaderboard(sheet_rows: DataFrame) -> DataFrame:
    videos = R.tiktok_creator_videos(sheet_rows)
    per_creator = videos.groupBy("Shop_ID", "Recorded_Date", "Creator_ID").agg(
        F.count(F.lit(1)).alias("Videos"),
        F.coalesce(F.sum("Views"), F.lit(0).cast("bigint")).alias("Views"),
        F.coalesce(F.sum(F.col("GMV").cast(EXACT)), F.lit(0)).cast("double").alias("GMV"),
    )
    w = Window.partitionBy("Shop_ID", "Recorded_Date").orderBy(F.desc("GMV"), F.col("Creator_ID").asc())
    return per_creator.withColumn("Rank", F.row_number().over(w))


def creator_weekly_leaderboard_job(spark: SparkSession, root: str) -> DataFrame:
    return creator_weekly_leaderboard(read_table(spark, root, "sheet_rows"))


def affiliate_commission_weekly(sheet_rows: DataFrame) -> DataFrame:
    videos = R.tiktok_affiliate_videos(sheet_rows)
    return videos.groupBy("Shop_ID", "Recorded_Date", "Creator_Username").agg(
        F.count(F.lit(1)).alias("Videos"),
        F.sum("GMV").alias("GMV"),
        F.sum("Affiliate_Items_Sold").alias("Items_Sold"),
        F.sum("Affiliate_Refunded_GMV").alias("Refunded_GMV"),
        F.sum("Est_Commission").alias("Est_Commission"),
    )


def affiliate_commission_weekly_job(spark: SparkSession, root: str) -> DataFrame:
    return affiliate_commission_weekly(read_table(spark, root, "sheet_rows"))


def video_gmv_share(sheet_rows: DataFrame, days: int = 7) -> DataFrame:
    """Share of a shop's TikTok GMV of the week that product videos brought in.
    Each report week expands to its seven dates (a fixed fan-out), which turns
    the date-range match into an equi-join on (shop, date)."""
    videos = R.tiktok_product_videos(sheet_rows)
    weekly = videos.groupBy("Shop_ID", "Recorded_Date").agg(
        F.coalesce(F.sum("Video_GMV"), F.lit(0.0)).alias("Video_GMV")
    )
    week_days = weekly.select(
        "Shop_ID", "Recorded_Date", F.explode(F.sequence(F.date_sub("Recorded_Date", days - 1), F.col("Recorded_Date"))).alias("Date")
    )
    daily = R.tiktok_daily_metrics(sheet_rows).select("Shop_ID", "Date", "GMV")
    shop = week_days.join(daily, ["Shop_ID", "Date"], "left").groupBy("Shop_ID", "Recorded_Date").agg(
        F.coalesce(F.sum("GMV"), F.lit(0.0)).alias("Shop_GMV")
    )
    out = weekly.join(shop, ["Shop_ID", "Recorded_Date"], "left").withColumn(
        "Shop_GMV", F.coalesce("Shop_GMV", F.lit(0.0))
    )
    return out.withColumn("Share", F.when(F.col("Shop_GMV") != 0, F.col("Video_GMV") / F.col("Shop_GMV")))


def video_gmv_share_job(spark: SparkSession, root: str) -> DataFrame:
    return video_gmv_share(read_table(spark, root, "sheet_rows"))


# ---------------------------------------------------------------- fulfilment


def outbound_channel_mix(sheet_rows: DataFrame) -> DataFrame:
    out = R.fulfilment_outbound(sheet_rows)
    return out.groupBy("Shop_ID", "_period", "Sales_Channel_Code").agg(
        F.count(F.lit(1)).alias("Lines"),
        F.sum("Order_Quantity").alias("Units"),
        F.sum(F.col("Payment_Amount").cast(S.MONEY)).cast(S.MONEY).alias("Payment"),
    )


def outbound_channel_mix_job(spark: SparkSession, root: str) -> DataFrame:
    return outbound_channel_mix(read_table(spark, root, "sheet_rows"))


# ---------------------------------------------------------------- reconciliations


def metrics_vs_orders_reconciliation(sheet_rows: DataFrame, order_lines: DataFrame) -> DataFrame:
    reported = R.accepted(R.shopee_daily_metrics(sheet_rows)).select(
        "Shop_ID", "Date", F.col("Orders").alias("Orders_Reported")
    )
    lines = S.shopee_lines(order_lines, columns=S.ORDER_COLUMNS).where(~L.is_cancelled(F.col("Status")) & F.col("Created").isNotNull())
    exported = lines.groupBy("Shop_ID", F.to_date("Created").alias("Date")).agg(
        F.count_distinct("Order_ID").alias("Orders_Exported")
    )
    j = reported.join(exported, ["Shop_ID", "Date"], "left").withColumn(
        "Orders_Exported", F.coalesce("Orders_Exported", F.lit(0).cast("bigint"))
    )
    return j.withColumn("Difference", F.col("Orders_Reported") - F.col("Orders_Exported"))


def metrics_vs_orders_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    return metrics_vs_orders_reconciliation(read_table(spark, root, "sheet_rows"), read_table(spark, root, "shop_order_lines"))


CAMPAIGN_DAY = "Double Day"


def campaign_day_uplift(calendar: DataFrame, daily_sales: DataFrame) -> DataFrame:
    """Mean daily sales on campaign days against other calendar days, a day without
    sales counting 0.  With missing days as zeros the mean is the sum over the
    calendar's days divided by their number, so no day-by-pair grid is built."""
    days = calendar.where(F.col("Date").isNotNull()).groupBy("Date").agg(
        F.bool_or(F.col("Campaign_Day") == CAMPAIGN_DAY).alias("_campaign")
    )
    counts = days.agg(
        F.count_if(F.col("_campaign")).alias("_n_campaign"), F.count_if(~F.col("_campaign")).alias("_n_other")
    ).withColumn("_k", F.lit(1))
    pairs = daily_sales.select("Shop_ID", "Channel").distinct()
    sums = daily_sales.join(days, "Date", "inner").groupBy("Shop_ID", "Channel").agg(
        F.sum(F.when(F.col("_campaign"), F.col("Sales"))).alias("_s_campaign"),
        F.sum(F.when(~F.col("_campaign"), F.col("Sales"))).alias("_s_other"),
    )
    # The day counts are one row; it rides along on a constant key.
    out = pairs.join(sums, ["Shop_ID", "Channel"], "left").withColumn("_k", F.lit(1))
    out = out.join(F.broadcast(counts), "_k")

    def mean(total: str, n: str) -> Column:
        return F.when(F.col(n) > 0, F.coalesce(F.col(total), F.lit(0)).cast("double") / F.col(n))

    out = out.select(
        "Shop_ID", "Channel", F.col("_n_campaign").alias("Campaign_Days"),
        mean("_s_campaign", "_n_campaign").alias("Avg_Campaign_Sales"),
        mean("_s_other", "_n_other").alias("Avg_Other_Sales"),
    )
    return out.withColumn(
        "Uplift",
        F.when(F.col("Avg_Other_Sales") != 0, F.col("Avg_Campaign_Sales") / F.col("Avg_Other_Sales")),
    )


def campaign_day_uplift_job(spark: SparkSession, root: str) -> DataFrame:
    calendar = staged.calendar_dimension(read_table(spark, root, "staged_lines"), read_table(spark, root, "table_contracts"))
    return campaign_day_uplift(calendar, S.cross_channel_daily_sales(S.all_lines(spark, root, columns=S.SOLD_COLUMNS)))


ADS_SPEND = "Ads spend"


def ads_spend_vs_sales(ads_fees: DataFrame, daily_sales: DataFrame) -> DataFrame:
    amount = F.col("Amount").cast(EXACT)
    fees = ads_fees.groupBy("Shop_ID", "_period").agg(
        (-F.coalesce(F.sum(F.when(F.col("Ads_Credit_Type") == ADS_SPEND, amount)), F.lit(0))).cast("double").alias("Ads_Spend"),
        F.coalesce(F.sum(F.when(~F.col("Ads_Credit_Type").eqNullSafe(ADS_SPEND), amount)), F.lit(0)).cast("double").alias("Credits"),
    )
    shopee = daily_sales.where(F.col("Channel") == "Shopee").groupBy(
        "Shop_ID", F.trunc("Date", "month").alias("_period")
    ).agg(F.sum("Sales").alias("Shopee_Sales"))
    j = fees.join(shopee, ["Shop_ID", "_period"], "left").withColumn(
        "Shopee_Sales", F.coalesce("Shopee_Sales", F.lit(0)).cast(S.MONEY)
    )
    return j.withColumn(
        "ROAS", F.when(F.col("Ads_Spend") != 0, F.col("Shopee_Sales").cast("double") / F.col("Ads_Spend"))
    )


def ads_spend_vs_sales_job(spark: SparkSession, root: str) -> DataFrame:
    fees = staged.shopee_ads_fees(read_table(spark, root, "staged_lines"), read_table(spark, root, "table_contracts"))
    sales = S.cross_channel_daily_sales(S.all_lines(spark, root, ("Shopee",), S.SOLD_COLUMNS))
    return ads_spend_vs_sales(fees, sales)


# ---------------------------------------------------------------- storefronts compared

SCORECARD_MEASURES = {"Visitors": "bigint", "Buyers": "bigint", "Orders": "bigint", "Sales": "double"}


def marketplace_scorecard(sheet_rows: DataFrame) -> DataFrame:
    """Daily visitors, buyers, orders and sales of every storefront, with ratios on one scale.

    Each report's own rates differ in scale and definition, so all ratios are computed anew."""
    def storefront(report: DataFrame, channel: Column, buyers: str, sold: str) -> DataFrame:
        return report.where("Date is not null").select(
            "Shop_ID", channel.alias("Channel"), "Date", "Visitors", F.col(buyers).alias("Buyers"), "Orders", F.col(sold).alias("Sales"))

    rows = storefront(R.accepted(R.shopee_daily_metrics(sheet_rows)), F.lit("Shopee"), "Num_of_buyers", "Sales").unionByName(
        storefront(R.accepted(R.lazada_daily_metrics(sheet_rows)), F.col("Storefront"), "Buyers", "Revenue")).unionByName(
        storefront(R.tiktok_daily_metrics(sheet_rows), F.lit("TikTok"), "Buyers", "GMV"))
    days = rows.groupBy("Shop_ID", "Channel", "Date").agg(*[F.sum(m).cast(t).alias(m) for m, t in SCORECARD_MEASURES.items()])

    def ratio(part: Column, whole: Column) -> Column:
        return F.when(whole != 0, part.cast("double") / whole)

    shop_day = F.sum("Sales").over(Window.partitionBy("Shop_ID", "Date"))
    return days.withColumns({
        "Conversion_Rate": ratio(F.col("Orders"), F.col("Visitors")), "Sales_Per_Order": ratio(F.col("Sales"), F.col("Orders")),
        "Sales_Share": ratio(F.col("Sales"), shop_day),
    })


def marketplace_scorecard_job(spark: SparkSession, root: str) -> DataFrame:
    return marketplace_scorecard(read_table(spark, root, "sheet_rows"))
