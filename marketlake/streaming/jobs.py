"""Streaming jobs: daily sales, daily reply service levels, the staging log and
the incremental load of staged files, each kept current as files arrive.

Each job reads its landed tables as file streams, so new files in the same
folders are picked up by the next run; ``max_files`` sets how many files one
micro-batch takes.  Outputs equal their batch counterparts over everything read,
however the input was split into arrivals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.load import warehouse
from marketlake.plans import chats, sales
from marketlake.session import run_folder
from marketlake.sources.raw import read_table
from marketlake.streaming.incremental import append_new, bucket_of, refresh_partitions, result_table, run_available, table_stream

DAILY_SALES = "Shop_ID string, Channel string, Date date, Orders bigint, Units bigint, Sales decimal(18,2)"


def _daily_sales(history: DataFrame) -> DataFrame:
    return history.groupBy("Shop_ID", "Channel", "Date").agg(
        F.count_distinct("Order_ID").alias("Orders"),
        F.sum("Units").alias("Units"),
        F.sum("Sales").cast(sales.MONEY).alias("Sales"),
    )


def streaming_daily_sales(
    spark: SparkSession, root: str, work: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Daily orders, units and sales per shop and channel, kept current from the
    three order exports.  A sold line is stored once per (channel, file, row), on
    the day it was created, whatever file or batch brought it."""
    work = work or run_folder(spark, "streaming_daily_sales")
    history, result = f"{work}/sold_lines", f"{work}/daily_sales"
    lines = (
        sales.shopee_lines(table_stream(spark, root, "shop_order_lines", max_files), dedupe=False)
        .unionByName(sales.tiktok_lines(table_stream(spark, root, "tiktok_order_lines", max_files), dedupe=False))
        .unionByName(sales.lazada_lines(table_stream(spark, root, "unit_orders", max_files)))
    )
    sold = sales.sold_lines(lines).select(
        "Shop_ID", "Channel", "Order_ID", F.to_date("Created").alias("Date"), "Units", "Sales", "_file", "_row"
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        touched = append_new(spark, batch, history, ["Channel", "_file", "_row"], "Date")
        refresh_partitions(spark, history, result, "Date", touched, _daily_sales)

    run_available(sold, f"{work}/checkpoint", handle)
    return result_table(spark, result, DAILY_SALES)


def streaming_daily_sales_job(spark: SparkSession, root: str) -> DataFrame:
    return streaming_daily_sales(spark, root)


REPLY_SLA = ("Shop_ID string, Responded_Date date, Chats bigint, Parsed bigint, Within_5 bigint, In_Office_Hours bigint,"
             " Avg_Reply_Minutes double, Max_Reply_Minutes double")


def streaming_reply_sla(spark: SparkSession, root: str, work: str | None = None, max_files: int | None = None) -> DataFrame:
    """Daily reply service levels per shop, kept current as chat exports arrive."""
    work = work or run_folder(spark, "streaming_reply_sla")
    history, result = f"{work}/chats", f"{work}/reply_sla"
    rows = chats.chat_rows(table_stream(spark, root, "chat_replies", max_files), dedupe=False)
    rows = rows.where(F.col("Responded_Timestamp").isNotNull()).select(
        "Shop_ID", F.col("Responded_Timestamp").alias("Responded_Date"), "Responded_Timestamp_Time",
        "Reply_Minutes", "_file", "_row",
    )

    def compute(h: DataFrame) -> DataFrame:
        return chats.sla(h, [F.col("Shop_ID"), F.col("Responded_Date")])

    def handle(batch: DataFrame, batch_id: int) -> None:
        touched = append_new(spark, batch, history, ["_file", "_row"], "Responded_Date")
        refresh_partitions(spark, history, result, "Responded_Date", touched, compute)

    run_available(rows, f"{work}/checkpoint", handle)
    return result_table(spark, result, REPLY_SLA)


def streaming_reply_sla_job(spark: SparkSession, root: str) -> DataFrame:
    return streaming_reply_sla(spark, root)


STAGING_LOG = "Source_File string, Stagings bigint, First_Staged_At timestamp_ntz, Last_Staged_At timestamp_ntz, Lines bigint"


def _staging_log(h: DataFrame) -> DataFrame:
    per_staging = h.groupBy("_bucket", "source_file", "staged_at").agg(F.count(F.lit(1)).alias("_lines"))
    return per_staging.groupBy("_bucket", F.col("source_file").alias("Source_File")).agg(
        F.count(F.lit(1)).alias("Stagings"),
        F.min("staged_at").alias("First_Staged_At"),
        F.max("staged_at").alias("Last_Staged_At"),
        F.max_by("_lines", "staged_at").alias("Lines"),
    )


def streaming_staging_log(spark: SparkSession, root: str, work: str | None = None, max_files: int | None = None) -> DataFrame:
    """Per staged file: how often and when it was staged, and the lines of its
    latest staging.  History is bucketed by file name, so a batch recomputes only
    the buckets of the files it brought."""
    work = work or run_folder(spark, "streaming_staging_log")
    history, result = f"{work}/stagings", f"{work}/staging_log"
    rows = table_stream(spark, root, "staged_lines", max_files).select(
        "source_file", "staged_at", "line_no", bucket_of("source_file").alias("_bucket")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        touched = append_new(spark, batch, history, ["source_file", "staged_at", "line_no"], "_bucket")
        refresh_partitions(spark, history, result, "_bucket", touched, _staging_log)

    run_available(rows, f"{work}/checkpoint", handle)
    return result_table(spark, result, STAGING_LOG)


def streaming_staging_log_job(spark: SparkSession, root: str) -> DataFrame:
    return streaming_staging_log(spark, root)


def incremental_load(spark: SparkSession, root: str, work: str | None = None, max_files: int | None = None) -> DataFrame:
    """Loads staged files into the warehouse under ``work`` as they arrive, and lists the rows
    that its tables hold.  A later staging replaces the rows of the earlier one; a batch that
    stopped midway is loaded whole by the next run, and replays add nothing."""
    work = work or run_folder(spark, "incremental_load")
    table_contracts = read_table(spark, root, "table_contracts")

    def handle(batch: DataFrame, batch_id: int) -> None:
        warehouse.load_staged(batch, table_contracts, f"{work}/warehouse")

    run_available(table_stream(spark, root, "staged_lines", max_files), f"{work}/checkpoint", handle)
    return warehouse.accepted_rows(spark, f"{work}/warehouse")


def incremental_load_job(spark: SparkSession, root: str) -> DataFrame:
    return incremental_load(spark, root)
