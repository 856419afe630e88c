"""Report workbooks (shop metrics, chat, products, weekly videos, fulfilment and
dimension lists) to typed tables.

Every report is data: a layout (see :mod:`marketlake.sources.workbooks`) and a
list of typed fields picked by header text.  Each becomes one scan, one join of
data rows to their file's header row, and one ``select``.  Rows whose ``Date``
holds text that is no date are split off for quarantine instead of failing the
job; the other parse failures are listed per row in ``_errors`` for the load
check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions import cells as C
from marketlake.functions import labels as L
from marketlake.load.tables import read_snapshot, replace_partitions, replace_snapshot
from marketlake.operators.frames import Typed, contract_columns, dedupe_by_key, typed_select, union_available
from marketlake.session import run_folder
from marketlake.sources import workbooks as W
from marketlake.sources.raw import read_table


def _null_dash(c: Column, token: str = C.DASH) -> Column:
    return C.null_tokens(c, (token,))


def _fields(spec: Sequence[tuple[str, str, str]], token: str | None = None, thousands: bool = False) -> list[Typed]:
    """(output name, header text, kind) triples to typed fields over ``_cells``."""
    out = []
    for name, header, kind in spec:
        raw = W.cell(header)
        if token is not None:
            raw = _null_dash(raw, token)
        out.append(Typed(name, raw, kind, thousands=thousands and kind in ("long", "double", "rate")))
    return out


_LINEAGE = [Typed("Shop_ID", "Shop_ID"), Typed("_period", "_period")]


def _dated(df: DataFrame, date_raw: Column, fields: list[Typed], keep: Sequence[str] = ()) -> DataFrame:
    """Types the fields and flags ``_quarantined`` rows whose Date text is no date."""
    typed = typed_select(
        df.withColumn("_q", C.date_quarantined(date_raw)).withColumn("_date_text", date_raw),
        [Typed("Date", date_raw, "date", counts_failure=False), *fields],
        keep=["_q", "_date_text", "_file", "_row", *keep],
    )
    return typed.withColumnRenamed("_q", "_quarantined")


def accepted(df: DataFrame) -> DataFrame:
    """Rows that are not quarantined for a bad date."""
    return df.where(~F.col("_quarantined"))


def quarantined(df: DataFrame) -> DataFrame:
    return df.where(F.col("_quarantined"))


# ---------------------------------------------------------------- Shopee chat metrics

SHOPEE_CHAT_SPEC = [
    ("Visitors", "Visitors", "long"), ("Chat_Enquired", "Chat Enquired", "long"),
    ("Visitors_Enquired", "Visitors Enquired", "long"), ("Enquiry_Rate", "Enquiry Rate", "rate"),
    ("Responded_Chats", "Responded Chats", "long"), ("Non_Responded_Chats", "Non-responded Chats", "long"),
    ("Response_Time", "Response Time", "text"),
    ("Conversion_Rate_Enquire_to_Response", "Conversion Rate (Enquire to Response)", "rate"),
    ("Chat_Response_Rate", "Chat Response Rate", "rate"), ("Buyers", "Buyers", "long"),
    ("Orders", "Orders", "long"), ("Units", "Units", "long"), ("Sales", "Sales (SGD)", "double"),
    ("Conversion_Rate_Respond_to_Placed", "Conversion Rate (Respond to Placed)", "rate"),
]
SHOPEE_CHAT_COLUMNS = ["Date"] + [n for n, _, _ in SHOPEE_CHAT_SPEC] + ["Reply_Minutes", "Time_Reply", "Shop_ID", "_period"]


def shopee_chat_daily(sheet_rows: DataFrame) -> DataFrame:
    rec = W.records(sheet_rows, W.LAYOUTS["Shopee_Chat"])
    fields = _fields(SHOPEE_CHAT_SPEC) + [
        Typed("Reply_Minutes", W.cell("Response Time"), "minutes", counts_failure=False),
    ] + _LINEAGE
    out = _dated(rec, W.cell("Date"), fields)
    return out.withColumn("Time_Reply", L.reply_time_bucket(F.col("Reply_Minutes")))


def shopee_chat_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return contract_columns(accepted(shopee_chat_daily(read_table(spark, root, "sheet_rows"))), SHOPEE_CHAT_COLUMNS)


# ---------------------------------------------------------------- Shopee shop metrics

SHOPEE_KEY_METRICS_SPEC = [
    ("Sales", "Sales (SGD)", "double"), ("Orders", "Orders", "long"),
    ("Sales_Per_Order", "Sales per Order", "double"), ("Page_Views", "Page Views", "long"),
    ("Visitors", "Visitors", "long"),
    ("Conversion_Rate_Paid_Order", "Conversion Rate (by paid order)", "rate"),
    ("Cancelled_Orders", "Cancelled Orders", "long"), ("Cancelled_Sales", "Cancelled Sales", "double"),
    ("Returned_Refunded_Orders", "Returned/Refunded Orders", "long"),
    ("Returned_Refunded_Sales", "Returned/Refunded Sales", "double"),
    ("Num_of_buyers", "# of buyers", "long"), ("Num_of_new_buyers", "# of new buyers", "long"),
    ("Num_of_existing_buyers", "# of existing buyers", "long"),
    ("Num_of_potential_buyers", "# of potential buyers", "long"),
    ("Repeat_Purchase_Rate", "Repeat Purchase Rate", "rate"),
]
SHOPEE_KEY_METRICS_COLUMNS = ["Date"] + [n for n, _, _ in SHOPEE_KEY_METRICS_SPEC] + ["Shop_ID", "_period"]


def shopee_daily_metrics(sheet_rows: DataFrame) -> DataFrame:
    rec = W.records(sheet_rows, W.LAYOUTS["Shopee_Key_Metrics"])
    return _dated(rec, W.cell("Date"), _fields(SHOPEE_KEY_METRICS_SPEC) + _LINEAGE)


def shopee_daily_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    return contract_columns(
        accepted(shopee_daily_metrics(read_table(spark, root, "sheet_rows"))), SHOPEE_KEY_METRICS_COLUMNS
    )


SHOPEE_FUNNEL_SPEC = [
    ("Visitors_Visit", "Visitors (Visit)", "long"),
    ("Buyers_Placed_Orders", "Buyers (Placed Orders)", "long"),
    ("Units_Placed_Orders", "Units (Placed Orders)", "long"),
    ("Orders_Placed_Orders", "Orders (Placed Orders)", "long"),
    ("Sales_Placed_Orders", "Sales (Placed Orders) (SGD)", "double"),
    ("Conversion_Rate_Visitor_Placed_Order", "Conversion Rate (Visit to Placed)", "rate"),
    ("Buyers_Paid_Orders", "Buyers (Paid Orders)", "long"),
    ("Units_Paid_Orders", "Units (Paid Orders)", "long"),
    ("Orders_Paid_Orders", "Orders (Paid Orders)", "long"),
    ("Sales_Paid_Orders", "Sales (Paid Orders) (SGD)", "double"),
    ("Sales_per_Buyer_Paid_Orders", "Sales per Buyer (Paid Orders) (SGD)", "double"),
    ("Conversion_Rate", "Conversion Rate", "rate"),
    ("Conversion_Rate_Placed_to_Paid", "Conversion Rate (Placed to Paid)", "rate"),
]
SHOPEE_FUNNEL_COLUMNS = ["Date"] + [n for n, _, _ in SHOPEE_FUNNEL_SPEC] + ["Shop_ID", "_period"]


def shopee_sales_funnel(sheet_rows: DataFrame) -> DataFrame:
    rec = W.records(sheet_rows, W.LAYOUTS["Shopee_Sales_Overview"])
    return _dated(rec, W.cell("Date"), _fields(SHOPEE_FUNNEL_SPEC) + _LINEAGE)


def shopee_sales_funnel_job(spark: SparkSession, root: str) -> DataFrame:
    return contract_columns(accepted(shopee_sales_funnel(read_table(spark, root, "sheet_rows"))), SHOPEE_FUNNEL_COLUMNS)


SHOPEE_TRAFFIC_SPEC = [
    ("Page_Views", "Page Views", "long"), ("Avg_Page_Views", "Avg. Page Views", "double"),
    ("Avg_Time_Spent", "Avg. Time Spent", "minutes"), ("Bounce_Rate", "Bounce Rate", "rate"),
    ("Visitors", "Visitors", "long"), ("New_Visitors", "New Visitors", "long"),
    ("Existing_Visitors", "Existing Visitors", "long"), ("New_Followers", "New Followers", "long"),
]
SHOPEE_TRAFFIC_COLUMNS = ["Date"] + [n for n, _, _ in SHOPEE_TRAFFIC_SPEC] + ["Shop_ID", "_period"]


def shopee_traffic(sheet_rows: DataFrame) -> DataFrame:
    rec = W.records(sheet_rows, W.LAYOUTS["Shopee_Traffic"])
    return _dated(rec, W.cell("Date"), _fields(SHOPEE_TRAFFIC_SPEC) + _LINEAGE)


def shopee_traffic_job(spark: SparkSession, root: str) -> DataFrame:
    return contract_columns(accepted(shopee_traffic(read_table(spark, root, "sheet_rows"))), SHOPEE_TRAFFIC_COLUMNS)


# ---------------------------------------------------------------- Shopee products

SHOPEE_PRODUCT_SPEC = [
    ("Item_ID", "Item ID", "text"), ("Product", "Product", "text"),
    ("Current_Item_Status", "Current Item Status", "text"), ("Variation_ID", "Variation ID", "text"),
    ("Variation_Name", "Variation Name", "text"),
    ("Current_Variation_Status", "Current Variation Status", "text"),
    ("SKU", "SKU", "text"),
    ("Product_Visitors_Visit", "Product Visitors (Visit)", "long"),
    ("Product_Page_Views", "Product Page Views", "long"),
    ("Product_Bounce_Visitors", "Product Bounce Visitors", "long"),
    ("Product_Bounce_Rate", "Product Bounce Rate", "rate"), ("Search_Clicks", "Search Clicks", "long"),
    ("Likes", "Likes", "long"),
    ("Product_Visitors_Add_to_Cart", "Product Visitors (Add to Cart)", "long"),
    ("Units_Add_to_Cart", "Units (Add to Cart)", "long"),
    ("Conversion_Rate_Add_to_Cart", "Conversion Rate (Add to Cart)", "rate"),
    ("Buyers_Placed_Order", "Buyers (Placed Order)", "long"),
    ("Units_Placed_Order", "Units (Placed Order)", "long"),
    ("Sales_Placed_Order", "Sales (Placed Order) (SGD)", "double"),
    ("Conversion_Rate_Placed_Order", "Conversion Rate (Placed Order)", "rate"),
    ("Buyers_Paid_Order", "Buyers (Paid Order)", "long"),
    ("Units_Paid_Order", "Units (Paid Order)", "long"),
    ("Sales_Paid_Order", "Sales (Paid Order) (SGD)", "double"),
    ("Conversion_Rate_Paid_Order", "Conversion Rate (Paid Order)", "rate"),
    ("Repeat_Order_Rate_Paid_Order", "Repeat Order Rate (Paid Order)", "rate"),
    ("Average_Days_to_Repeat_Order_Paid_Order", "Average Days to Repeat Order (Paid Order)", "double"),
]
SHOPEE_PRODUCT_COLUMNS = [n for n, _, _ in SHOPEE_PRODUCT_SPEC] + ["Date", "Shop_ID", "_file", "_row"]


def shopee_products(sheet_rows: DataFrame) -> DataFrame:
    """Variation rows without deleted variations (NULL status kept); a NULL SKU
    falls back to the parent SKU; counts may carry thousands commas."""
    rec = W.records(sheet_rows, W.LAYOUTS["Shopee_Product"])
    status = _null_dash(W.cell("Current Variation Status"))
    rec = rec.where(~status.eqNullSafe("Deleted"))
    fields = []
    for t in _fields(SHOPEE_PRODUCT_SPEC, token=C.DASH, thousands=True):
        if t.name == "SKU":
            t = Typed("SKU", F.coalesce(_null_dash(W.cell("SKU")), _null_dash(W.cell("Parent SKU"))))
        fields.append(t)
    fields += [
        Typed("Date", "_period"), Typed("Shop_ID", "Shop_ID"), Typed("_file", "_file"), Typed("_row", "_row"),
    ]
    return typed_select(rec, fields)


def shopee_products_job(spark: SparkSession, root: str) -> DataFrame:
    return contract_columns(shopee_products(read_table(spark, root, "sheet_rows")), SHOPEE_PRODUCT_COLUMNS)


# ---------------------------------------------------------------- Lazada shop metrics

LAZADA_KEY_METRICS_SPEC = [
    ("Revenue", "Revenue", "double"), ("Visitors", "Visitors", "long"), ("Buyers", "Buyers", "long"),
    ("Orders", "Orders", "long"), ("Page_views", "Pageviews", "long"), ("Units_Sold", "Units Sold", "long"),
    ("Conversion_Rate", "Conversion Rate", "rate"), ("Revenue_per_Buyer", "Revenue per Buyer", "double"),
    ("Visitor_Value", "Visitor Value", "double"), ("Add_to_Cart_Users", "Add to Cart Users", "long"),
    ("Add_to_Cart_Units", "Add to Cart Units", "long"), ("Wishlists", "Wishlists", "long"),
    ("Wishlist_Users", "Wishlist Users", "long"), ("Average_Order_Value", "Average Order Value", "double"),
    ("Average_Basket_Size", "Average Basket Size", "double"),
    ("Cancelled_Amount", "Cancelled Amount", "double"),
    ("Return_Refund_Amount", "Return/Refund Amount", "double"),
]
LAZADA_KEY_METRICS_COLUMNS = ["Date"] + [n for n, _, _ in LAZADA_KEY_METRICS_SPEC] + ["Storefront", "Shop_ID", "_period"]

STOREFRONT_PREFIX = {"Lazada": "Laz_", "Lazada Mall": "Laz_Mall_"}


def lazada_daily_metrics(sheet_rows: DataFrame) -> DataFrame:
    frames = []
    for storefront, layout in (("Lazada", "Laz_Key_Metrics"), ("Lazada Mall", "Laz_Mall_Key_Metrics")):
        rec = W.records(sheet_rows, W.LAYOUTS[layout])
        fields = _fields(LAZADA_KEY_METRICS_SPEC, token=C.DASH) + [
            Typed("Storefront", F.lit(storefront)), *_LINEAGE,
        ]
        frames.append(_dated(rec, _null_dash(W.cell("Date")), fields))
    return union_available(frames)


def lazada_daily_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    return contract_columns(
        accepted(lazada_daily_metrics(read_table(spark, root, "sheet_rows"))), LAZADA_KEY_METRICS_COLUMNS
    )


LAZADA_PRODUCT_SPEC = [
    ("Product_Name", "Product Name", "text"), ("Product_ID", "Product ID", "text"),
    ("Seller_SKU", "Seller SKU", "text"), ("SKU_ID", "SKU ID", "text"),
    ("Add_to_Cart_Users", "Add to Cart Users", "long"), ("Add_to_Cart_Units", "Add to Cart Units", "long"),
    ("Wishlist_Users", "Wishlist Users", "long"), ("Wishlists", "Wishlists", "long"),
    ("Buyers", "Buyers", "long"), ("Orders", "Orders", "long"), ("Units_Sold", "Units Sold", "long"),
    ("Revenue", "Revenue", "double"), ("Revenue_per_Buyer", "Revenue per Buyer", "double"),
    ("Revenue_share", "Revenue share", "rate"),
]
LAZADA_PRODUCT_COLUMNS = [n for n, _, _ in LAZADA_PRODUCT_SPEC] + ["Date", "Storefront", "Shop_ID"]
# Revenue columns whose "-" placeholder means zero.
LAZADA_PRODUCT_ZERO_DASH = ("Revenue per Buyer", "Revenue share")


def lazada_products(sheet_rows: DataFrame) -> DataFrame:
    frames = []
    for storefront, layout in (("Lazada", "Laz_Product"), ("Lazada Mall", "Laz_Mall_Product")):
        rec = W.records(sheet_rows, W.LAYOUTS[layout])
        fields = []
        for name, header, kind in LAZADA_PRODUCT_SPEC:
            raw = W.cell(header)
            if header in LAZADA_PRODUCT_ZERO_DASH:
                raw = F.when(raw == C.DASH, F.lit("0")).otherwise(raw)
            fields.append(Typed(name, raw, kind))
        fields += [
            Typed("Date", "_period"), Typed("Storefront", F.lit(storefront)), Typed("Shop_ID", "Shop_ID"),
            Typed("_file", "_file"), Typed("_row", "_row"),
        ]
        frames.append(typed_select(rec, fields))
    return union_available(frames)


def lazada_products_job(spark: SparkSession, root: str) -> DataFrame:
    return contract_columns(lazada_products(read_table(spark, root, "sheet_rows")), LAZADA_PRODUCT_COLUMNS)


# ---------------------------------------------------------------- Lazada chat

# Default for a whole "-" cell, by normalised header: response rates mean 100%.
LAZADA_CHAT_DEFAULTS = {
    "Response_Rate": "1", "Response_Rate_Holiday_Mode": "1", "Enquiry_Rate": "0",
    "Received_Conversations": "0", "Responded_Conversations": "0", "Average_Response_Time": "0",
    "Customers_Enquired": "0", "Responded_Customers": "0", "Guided_Buyers": "0", "Guided_Revenue": "0",
    "Conversion_Rate": "0", "Guided_Orders": "0", "Estimated_Lost_Revenue": "0",
    "Non_Responded_Customers": "0",
}
LAZADA_CHAT_KINDS = [
    ("Visitors", "long"), ("Response_Rate_Holiday_Mode", "rate"), ("Enquiry_Rate", "rate"),
    ("Received_Conversations", "long"), ("Responded_Conversations", "long"),
    ("Average_Response_Time", "double"), ("Customers_Enquired", "long"), ("Response_Rate", "rate"),
    ("Responded_Customers", "long"), ("Guided_Buyers", "long"), ("Guided_Revenue", "double"),
    ("Conversion_Rate", "rate"), ("Guided_Orders", "long"), ("Non_Responded_Customers", "long"),
    ("Estimated_Lost_Revenue", "double"),
]
LAZADA_CHAT_COLUMNS = ["Date"] + [n for n, _ in LAZADA_CHAT_KINDS] + ["Time_Reply", "Source", "Shop_ID", "_period"]
CHAT_LAYOUT = {"Lazada": "Laz_Chat", "Lazada Mall": "Laz_Mall_Chat"}


def lazada_chat_daily(sheet_rows: DataFrame, storefront: str) -> DataFrame:
    """Daily chat rows of one storefront with headers normalised (spaces and ``-``
    to ``_``, brackets removed) and ``-`` placeholders defaulted."""
    rec = W.records(sheet_rows, W.LAYOUTS[CHAT_LAYOUT[storefront]])
    rec = rec.withColumn("_cells", W.normalized_cells(W.SNAKE_HEADER_SQL))
    fields = []
    for name, kind in LAZADA_CHAT_KINDS:
        raw = W.cell(name)
        if name in LAZADA_CHAT_DEFAULTS:
            raw = F.when(raw == C.DASH, F.lit(LAZADA_CHAT_DEFAULTS[name])).otherwise(raw)
        fields.append(Typed(name, raw, kind))
    fields += [Typed("Source", F.lit(storefront)), *_LINEAGE]
    out = _dated(rec, W.cell("Date"), fields)
    return out.withColumn("Time_Reply", L.reply_time_bucket(F.col("Average_Response_Time")))


def lazada_chat_daily_job(spark: SparkSession, root: str, storefront: str = "Lazada") -> DataFrame:
    return contract_columns(
        accepted(lazada_chat_daily(read_table(spark, root, "sheet_rows"), storefront)), LAZADA_CHAT_COLUMNS
    )


def lazada_mall_chat_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return lazada_chat_daily_job(spark, root, "Lazada Mall")


def has_files(sheet_rows: DataFrame, prefix: str) -> bool:
    """Whether any file of the prefix landed: a one-row probe, not a count."""
    return not sheet_rows.where(F.col("source_file").startswith(prefix)).limit(1).isEmpty()


def lazada_chat_combined(sheet_rows: DataFrame) -> DataFrame:
    """Both storefronts' chat rows in one table, or whichever storefront has files;
    fails when neither has any."""
    frames = [
        lazada_chat_daily(sheet_rows, s) if has_files(sheet_rows, W.LAYOUTS[CHAT_LAYOUT[s]].prefix) else None
        for s in ("Lazada", "Lazada Mall")
    ]
    return union_available(frames)


def lazada_chat_combined_job(spark: SparkSession, root: str) -> DataFrame:
    return contract_columns(accepted(lazada_chat_combined(read_table(spark, root, "sheet_rows"))), LAZADA_CHAT_COLUMNS)


# ---------------------------------------------------------------- TikTok shop metrics

TIKTOK_KEY_METRICS_SPEC = [
    ("GMV", "GMV (S$)", "double"), ("Refunds", "Refunds (S$)", "double"),
    ("Gross_Revenue", "Gross Revenue (with platform product subsidy)", "double"),
    ("Items_Sold", "Items sold", "long"), ("Buyers", "Buyers", "long"), ("Page_Views", "Page views", "long"),
    ("Visitors", "Visitors", "long"), ("SKU_Orders", "SKU orders", "long"), ("Orders", "Orders", "long"),
]
TIKTOK_KEY_METRICS_COLUMNS = ["Date"] + [n for n, _, _ in TIKTOK_KEY_METRICS_SPEC] + ["Conversion_Rate", "Shop_ID", "_period"]


def tiktok_metric_records(sheet_rows: DataFrame) -> DataFrame:
    """Typed day rows of every account file, before accounts are merged."""
    rec = W.records(sheet_rows, W.LAYOUTS["TikTok_Key_Metrics"])
    return _dated(rec, W.cell("Date"), _fields(TIKTOK_KEY_METRICS_SPEC) + _LINEAGE)


def tiktok_daily_metrics(sheet_rows: DataFrame) -> DataFrame:
    """Accounts of one shop merge: measures sum per shop and day (an all-NULL sum is
    0) and conversion is recomputed as Orders / Visitors * 100, half to even."""
    rows = tiktok_metric_records(sheet_rows).where(F.col("Date").isNotNull())
    sums = []
    for name, _, kind in TIKTOK_KEY_METRICS_SPEC:
        zero = F.lit(0).cast("bigint" if kind == "long" else "double")
        sums.append(F.coalesce(F.sum(name), zero).alias(name))
    out = rows.groupBy("Shop_ID", "Date").agg(*sums, F.min("_period").alias("_period"))
    conv = F.when(F.col("Visitors") != 0, F.bround(F.col("Orders") / F.col("Visitors") * F.lit(100.0), 2))
    return out.withColumn("Conversion_Rate", conv)


def tiktok_daily_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    return contract_columns(tiktok_daily_metrics(read_table(spark, root, "sheet_rows")), TIKTOK_KEY_METRICS_COLUMNS)


# ---------------------------------------------------------------- TikTok weekly videos

CREATOR_VIDEO_SPEC = [
    ("Creator_Name", "Creator name", "text"), ("Creator_ID", "Creator ID", "text"),
    ("Video_ID", "Video ID", "text"), ("Products", "Products", "text"), ("Views", "VV", "long"),
    ("Likes", "Likes", "long"), ("Comments", "Comments", "long"), ("Shares", "Shares", "long"),
    ("New_Followers", "New followers", "long"), ("VtoL_Clicks", "V-to-L clicks", "long"),
    ("Product_Impressions", "Product Impressions", "long"), ("Product_Clicks", "Product Clicks", "long"),
    ("Buyers", "Buyers", "long"), ("Orders", "Orders", "long"), ("Unit_Sales", "Unit Sales", "long"),
    ("Video_Revenue", "Video Revenue (S$)", "double"), ("GPM", "GPM (S$)", "double"),
    ("GMV", "Shoppable video attributed GMV (S$)", "double"), ("CTR", "CTR", "rate"),
    ("VtoL_Rate", "V-to-L rate", "rate"), ("Video_Finish_Rate", "Video Finish Rate", "rate"),
    ("CTOR", "CTOR", "rate"),
]
CREATOR_VIDEO_COLUMNS = [n for n, _, _ in CREATOR_VIDEO_SPEC] + ["Created_Date", "Recorded_Date", "Report", "Shop_ID"]
VIDEO_TIME_FORMATS = ("yyyy-M-d H:mm",)


def tiktok_creator_videos(sheet_rows: DataFrame) -> DataFrame:
    frames = []
    for report in ("TikTok_Linked_Account", "TikTok_Affiliate_Account"):
        rec = W.records(sheet_rows, W.LAYOUTS[report], with_banner=True)
        time_raw = _null_dash(W.cell("Time"), C.DOUBLE_DASH)
        fields = _fields(CREATOR_VIDEO_SPEC, token=C.DOUBLE_DASH) + [
            Typed("Created_Date", time_raw, "custom", fn=lambda c: F.to_date(C.parse_timestamp(c, VIDEO_TIME_FORMATS))),
            Typed("Recorded_Date", "Recorded_Date"), Typed("Report", F.lit(report)),
            Typed("Shop_ID", "Shop_ID"), Typed("_file", "_file"), Typed("_row", "_row"),
        ]
        frames.append(typed_select(rec, fields))
    return union_available(frames)


def tiktok_creator_videos_job(spark: SparkSession, root: str) -> DataFrame:
    return contract_columns(tiktok_creator_videos(read_table(spark, root, "sheet_rows")), CREATOR_VIDEO_COLUMNS)


PRODUCT_VIDEO_SPEC = [
    ("ID", "ID", "text"), ("Product", "Product", "text"), ("GMV", "GMV", "money"),
    ("Units_Sold", "Units sold", "long"), ("Orders", "Orders", "long"), ("Video_GMV", "Video GMV", "money"),
    ("Video_Units_Sold", "Video units sold", "long"), ("Video_Impressions", "Video impressions", "long"),
    ("Page_Views_From_Video", "Page views from video", "long"),
    ("Video_Unique_Product_Buyers", "Video unique product buyers", "long"),
    ("Video_Clickthrough_Rate", "Video click-through rate", "rate"),
    ("Video_Conversion_Rate", "Video conversion rate", "rate"),
]
PRODUCT_VIDEO_COLUMNS = [n for n, _, _ in PRODUCT_VIDEO_SPEC] + ["Recorded_Date", "Shop_ID"]


def tiktok_product_videos(sheet_rows: DataFrame) -> DataFrame:
    rec = W.records(sheet_rows, W.LAYOUTS["TikTok_Product_Video"], with_banner=True)
    fields = _fields(PRODUCT_VIDEO_SPEC, token=C.DOUBLE_DASH) + [
        Typed("Recorded_Date", "Recorded_Date"), Typed("Shop_ID", "Shop_ID"),
        Typed("_file", "_file"), Typed("_row", "_row"),
    ]
    return typed_select(rec, fields)


def tiktok_product_videos_job(spark: SparkSession, root: str) -> DataFrame:
    return contract_columns(tiktok_product_videos(read_table(spark, root, "sheet_rows")), PRODUCT_VIDEO_COLUMNS)


AFFILIATE_VIDEO_KINDS = [
    ("Video_Name", "text"), ("Creator_Username", "text"), ("Affiliate_CTR", "rate"),
    ("Shoppable_Video_GPM", "double"), ("Affiliate_Shoppable_Video_GMV", "double"),
    ("Affiliate_Items_Sold", "long"), ("Shoppable_Video_Impressions", "long"),
    ("Shoppable_Video_Likes", "long"), ("Shoppable_Video_Comments", "long"), ("GMV", "double"),
    ("Affiliate_Orders", "long"), ("Affiliate_Items_Refunded", "long"),
    ("Affiliate_Refunded_GMV", "double"), ("Est_Commission", "double"),
    ("Shoppable_Video_Avg_Order_Value", "double"), ("Avg_Affiliate_Customers", "double"),
]
AFFILIATE_VIDEO_COLUMNS = [n for n, _ in AFFILIATE_VIDEO_KINDS] + ["Created_Date", "Recorded_Date", "Shop_ID", "_file", "_row"]


def tiktok_affiliate_videos(sheet_rows: DataFrame) -> DataFrame:
    """Affiliate video rows with title-cased headers; after typing, NULL numbers
    become 0 (parse failures are still reported) while text and dates stay NULL."""
    rec = W.records(sheet_rows, W.LAYOUTS["TikTok_Affiliate_Video"], with_banner=True)
    rec = rec.withColumn("_cells", W.normalized_cells(W.TITLE_HEADER_SQL))
    fields = [Typed(n, W.cell(n), k) for n, k in AFFILIATE_VIDEO_KINDS] + [
        Typed("Created_Date", W.cell("Video_Post_Date"), "custom", fn=lambda c: F.try_to_date(c, "dd/MM/yyyy")),
        Typed("Recorded_Date", "Recorded_Date"), Typed("Shop_ID", "Shop_ID"),
        Typed("_file", "_file"), Typed("_row", "_row"),
    ]
    out = typed_select(rec, fields)
    numeric = [n for n, k in AFFILIATE_VIDEO_KINDS if k != "text"]
    return out.fillna(0, subset=numeric)


def tiktok_affiliate_videos_job(spark: SparkSession, root: str) -> DataFrame:
    return contract_columns(tiktok_affiliate_videos(read_table(spark, root, "sheet_rows")), AFFILIATE_VIDEO_COLUMNS)


def banner_dates_job(spark: SparkSession, root: str) -> DataFrame:
    return W.banner_dates(read_table(spark, root, "sheet_rows"))


def workbook_cells_job(spark: SparkSession, root: str) -> DataFrame:
    return W.workbook_cells(read_table(spark, root, "sheet_rows"))


# ---------------------------------------------------------------- fulfilment and dimensions

OUTBOUND_SPEC = [
    ("OR_Code", "ORCode", "text"), ("Partner_OR_Code", "PartnerOrCode", "text"),
    ("Sales_Channel_Code", "SalesChannelCode", "text"), ("OR_Status", "ORStatus", "text"),
    ("SKU", "SKU", "text"), ("Partner_SKU", "PartnerSKU", "text"), ("Order_Quantity", "OrderQty", "long"),
    ("Product_Name", "ProductName", "text"), ("Category", "Category", "text"),
    ("Discount_Amount", "Discount Amount", "double"), ("Payment_Amount", "Payment Amount", "double"),
    ("Pakage_No", "PackageNo", "text"), ("Bill_Of_Lading", "BillOfLading", "text"),
]
OUTBOUND_COLUMNS = ["Created_Date"] + [n for n, _, _ in OUTBOUND_SPEC] + ["Shop_ID", "_period", "_file", "_row"]
# Fulfilment creation times: ISO with seconds, or day first without seconds.
OUTBOUND_TIME_FORMATS = ("yyyy-M-d H:mm:ss", "d/M/yyyy H:mm")


def fulfilment_outbound(sheet_rows: DataFrame) -> DataFrame:
    rec = W.records(sheet_rows, W.LAYOUTS["Outbound_Vietful"])
    fields = [
        Typed("Created_Date", W.cell("CreatedDate"), "custom", counts_failure=False,
              fn=lambda c: F.to_date(C.parse_timestamp(F.trim(c), OUTBOUND_TIME_FORMATS))),
    ]
    for t in _fields(OUTBOUND_SPEC):
        if t.name == "Sales_Channel_Code":
            t = Typed("Sales_Channel_Code", F.coalesce(W.cell("SalesChannelCode"), F.lit("INSTORE")))
        fields.append(t)
    fields += [Typed("Shop_ID", "Shop_ID"), Typed("_period", "_period"), Typed("_file", "_file"), Typed("_row", "_row")]
    return typed_select(rec, fields)


def fulfilment_outbound_job(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Write the outbound lines to the folder ``table``, replacing the months they are of, and
    return what it holds."""
    table = table or run_folder(spark, "Outbound_Vietful")
    rows = contract_columns(fulfilment_outbound(read_table(spark, root, "sheet_rows")), OUTBOUND_COLUMNS)
    replace_partitions(rows, table, ["_period"])
    return spark.read.schema(rows.schema).parquet(table).select(*OUTBOUND_COLUMNS)


INVENTORY_SPEC = [
    ("SKU", "SKU", "text"), ("Partner_SKU", "Partner SKU", "text"), ("Variant_SKU", "Variant SKU", "text"),
    ("Product_Name", "Product Name", "text"), ("Sale_Price", "Sale Price", "double"),
    ("Discounted_Price", "Discounted Price", "double"),
]
INVENTORY_COLUMNS = [n for n, _, _ in INVENTORY_SPEC] + ["Shop_ID"]


def inventory_snapshot(sheet_rows: DataFrame) -> DataFrame:
    rec = W.records(sheet_rows, W.LAYOUTS["Overwrite_Vietful_Inventory"])
    return typed_select(rec, _fields(INVENTORY_SPEC) + [Typed("Shop_ID", "Shop_ID"), Typed("_file", "_file"), Typed("_row", "_row")])


def _replaced(rows: DataFrame, table: str | None, name: str) -> DataFrame:
    """``rows``, read back from the snapshot table that they replaced (a new one unless given)."""
    table = table or run_folder(rows.sparkSession, name)
    replace_snapshot(rows, table)
    return read_snapshot(rows.sparkSession, table)


def inventory_snapshot_job(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    rows = inventory_snapshot(read_table(spark, root, "sheet_rows"))
    return _replaced(contract_columns(rows, INVENTORY_COLUMNS), table, "Vietful_Inventory")


BUNDLE_SPEC = [("Barcode_Combo", "Barcode combo", "text"), ("SKU_Combo", "SKU combo", "text")] + [
    (f"SKU{i}", f"SKU {i}", "text") for i in range(1, 7)
]
BUNDLE_COLUMNS = [n for n, _, _ in BUNDLE_SPEC] + ["Shop_ID"]


def bundle_dimension(sheet_rows: DataFrame) -> DataFrame:
    rec = W.records(sheet_rows, W.LAYOUTS["Overwrite_Dim_Combo"])
    return typed_select(rec, _fields(BUNDLE_SPEC) + [Typed("Shop_ID", "Shop_ID"), Typed("_file", "_file"), Typed("_row", "_row")])


def bundle_dimension_job(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    return _replaced(contract_columns(bundle_dimension(read_table(spark, root, "sheet_rows")), BUNDLE_COLUMNS), table, "Dim_Combo")


PRODUCT_DIMENSION_COLUMNS = ["Product_Name", "SKU", "Shop_ID"]


def product_list_records(sheet_rows: DataFrame) -> DataFrame:
    rec = W.records(sheet_rows, W.LAYOUTS["Dim_Product"])
    return rec.select(
        W.cell("Product Name").alias("Product_Name"), W.cell("SKU").alias("SKU"), "Shop_ID", "_file", "_row"
    )


def product_dimension(sheet_rows: DataFrame) -> DataFrame:
    """One name per (shop, SKU): the first record in (file, row) order.  A NULL SKU
    is a key of its own, as grouping treats it."""
    first = dedupe_by_key(product_list_records(sheet_rows), ["Shop_ID", "SKU"], ["_file", "_row"])
    return first.select(*PRODUCT_DIMENSION_COLUMNS)


def product_dimension_job(spark: SparkSession, root: str) -> DataFrame:
    return product_dimension(read_table(spark, root, "sheet_rows"))


def merge_product_dimension(existing: DataFrame, product_list: DataFrame) -> DataFrame:
    """Merges newly arrived product-list records into the dimension: a (shop, SKU)
    not yet present is added with its first name in (file, row) order; a present
    one keeps its name.  Keys match NULL-safely, so merging a batch twice is a
    no-op."""
    first = dedupe_by_key(product_list, ["Shop_ID", "SKU"], ["_file", "_row"]).select(*PRODUCT_DIMENSION_COLUMNS)
    known = existing.select(F.col("Shop_ID").alias("_s"), F.col("SKU").alias("_k"))
    cond = F.col("Shop_ID").eqNullSafe(F.col("_s")) & F.col("SKU").eqNullSafe(F.col("_k"))
    new = first.join(known, cond, "left_anti")
    return existing.select(*PRODUCT_DIMENSION_COLUMNS).unionByName(new)


def product_dimension_merge_job(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Merges all landed product-list files into the dimension held in the folder ``table``
    (a new one unless given)."""
    table = table or run_folder(spark, "Dim_Product")
    held = read_snapshot(spark, table)
    if held is None:
        held = spark.createDataFrame([], "Product_Name string, SKU string, Shop_ID string")
    return _replaced(merge_product_dimension(held, product_list_records(read_table(spark, root, "sheet_rows"))), table, "Dim_Product")


QUARANTINE_COLUMNS = ["Report", "Shop_ID", "_file", "_row", "Date_Text", "Reason"]


def report_date_quarantine(sheet_rows: DataFrame) -> DataFrame:
    """Rows of the dated daily reports held back because their Date cell holds text
    that is no date, with the text, so the exports can be fixed and reloaded."""
    specs = [
        ("Shopee_Chat", shopee_chat_daily(sheet_rows)),
        ("Shopee_Key_Metrics", shopee_daily_metrics(sheet_rows)),
        ("Shopee_Sales_Overview", shopee_sales_funnel(sheet_rows)),
        ("Shopee_Traffic", shopee_traffic(sheet_rows)),
        ("Laz_Key_Metrics", lazada_daily_metrics(sheet_rows)),
        ("Laz_Chat", lazada_chat_daily(sheet_rows, "Lazada")),
        ("Laz_Mall_Chat", lazada_chat_daily(sheet_rows, "Lazada Mall")),
    ]
    frames = [
        quarantined(df).select(
            F.lit(report).alias("Report"), "Shop_ID", "_file", "_row", F.col("_date_text").alias("Date_Text"),
            F.concat(F.lit("invalid Date "), F.coalesce(F.col("_date_text"), F.lit(""))).alias("Reason"),
        )
        for report, df in specs
    ]
    return union_available(frames)


def report_date_quarantine_job(spark: SparkSession, root: str) -> DataFrame:
    return report_date_quarantine(read_table(spark, root, "sheet_rows"))
