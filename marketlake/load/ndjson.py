"""Staging typed tables as NDJSON files, one per shop and period, and reading them
back with the declared schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.functions import cells as C
from marketlake.load.tables import read_file_name, stage_files
from marketlake.plans import tiktok
from marketlake.plans.shopee import SHOPEE_ORDER_COLUMNS, shopee_orders
from marketlake.session import run_folder
from marketlake.sources.raw import read_table


def staged_file_name(table: str) -> Column:
    """``<Table>_<MonYYYY>_<shop>.json`` for a row's ``_period`` and ``Shop_ID``."""
    month = F.coalesce(F.date_format("_period", "MMMyyyy"), F.lit("undated"))
    return F.concat(F.lit(f"{table}_"), month, F.lit("_"), F.coalesce("Shop_ID", F.lit("unknown")), F.lit(".json"))


def stage_table(spark: SparkSession, df: DataFrame, table: str, out_dir: str, id_column: str | None = None) -> list[str]:
    """Writes ``df`` as one NDJSON file per (shop, period) under ``out_dir``, lines by
    ascending id if an ``id_column`` is given: shorter ids first, NULL last."""
    order = C.id_order(F.col(id_column)) if id_column else []
    return stage_files(spark, df.withColumn("_staged_name", staged_file_name(table)), out_dir, "_staged_name", order)


#: The text of a line that could not be read with the schema, in place of its values.
UNREADABLE = "_unreadable"


def read_staged(spark: SparkSession, paths: str | list[str], schema: T.StructType) -> DataFrame:
    """Reads staged NDJSON with a fixed schema; ``_period`` comes from the file name.

    A line that is no JSON object, or has a value of another type, keeps its text in
    ``_unreadable``, which is NULL for all others."""
    schema = T.StructType([*schema.fields, T.StructField(UNREADABLE, T.StringType())])
    df = spark.read.schema(schema).options(mode="PERMISSIVE", columnNameOfCorruptRecord=UNREADABLE).json(paths)
    return df.withColumn("_period", C.file_period(F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1)))


def numbered_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The lines of text files: ``File`` (its name), ``Line_No`` from 1, and ``Line``.

    A large file is read in parts by several tasks.  Lines are counted within each part, and
    the parts' few totals are added up, so that no file has to pass through one task."""
    place = F.col("_metadata")
    lines = spark.read.text(paths).select(
        read_file_name().alias("File"), place["file_path"].alias("_path"), place["file_block_start"].alias("_start"),
        F.monotonically_increasing_id().alias("_at"), F.col("value").alias("Line"))
    parts = lines.groupBy("_path", "_start").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy("_path").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("_path", "_start", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    numbered = lines.join(parts, ["_path", "_start"])
    return numbered.select("File", (F.col("_before") + F.col("_at") - F.col("_first") + 1).alias("Line_No"), "Line")


def shopee_order_schema(df: DataFrame) -> T.StructType:
    return T.StructType([f for f in df.schema.fields if f.name in SHOPEE_ORDER_COLUMNS])


def stage_orders_ndjson_job(spark: SparkSession, root: str) -> DataFrame:
    """Stages the typed Shopee order lines per shop and period and returns them as
    read back from the staged files."""
    orders = shopee_orders(read_table(spark, root, "shop_order_lines")).select(*SHOPEE_ORDER_COLUMNS)
    out_dir = run_folder(spark, "staged/Shopee_Order")
    stage_table(spark, orders, "Shopee_Order", out_dir)
    back = read_staged(spark, f"{out_dir}/*.json", shopee_order_schema(orders))
    return back.select(*SHOPEE_ORDER_COLUMNS)


def tiktok_staged_exports_job(spark: SparkSession, root: str) -> DataFrame:
    """Stages the typed TikTok Shop orders and returns, each file in order of its ids, and
    lists the staged lines with their ids as read back."""
    out_dir = run_folder(spark, "staged/TikTok")
    orders = tiktok.tiktok_orders(read_table(spark, root, "tiktok_order_lines")).select(*tiktok.TIKTOK_ORDER_COLUMNS)
    returns = tiktok.tiktok_returns(read_table(spark, root, "return_requests")).select(*tiktok.TIKTOK_RETURN_COLUMNS)
    stage_table(spark, orders, "TikTok_Order", out_dir, "Order_ID")
    stage_table(spark, returns, "TikTok_Return_Refund", out_dir, "Return_Order_ID")
    line = F.col("Line")
    id_of = F.when(F.col("File").startswith("TikTok_Order_"), F.get_json_object(line, "$.Order_ID")).otherwise(
        F.get_json_object(line, "$.Return_Order_ID"))
    return numbered_lines(spark, f"{out_dir}/*.json").select("File", "Line_No", id_of.alias("ID"))
