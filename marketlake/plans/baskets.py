"""Sets of products that buyers order together, as candidates for new bundles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions import labels as L
from marketlake.plans import reports, sales
from marketlake.session import work_root
from marketlake.sources.raw import read_table

#: Products that a bundle holds at most.
BUNDLE_SIZE = 6


def _subsets(items: Column) -> Column:
    """All subsets of two or more of an array's few items, each in the array's order."""
    numbers = F.sequence(F.lit(1), F.lit((1 << BUNDLE_SIZE) - 1))
    chosen = F.transform(numbers, lambda n: F.filter(items, lambda x, i: F.getbit(n, i) == 1))
    return F.array_distinct(F.filter(chosen, lambda s: F.size(s) >= 2))


def frequent_sets(order_skus: DataFrame, min_orders: int, largest: int = BUNDLE_SIZE) -> DataFrame:
    """Every set of 2 to ``largest`` SKUs that at least ``min_orders`` orders of a shop contain, and
    how many do, for distinct ``Shop_ID``, ``Order_ID`` and ``SKU``.

    Sets grow by one SKU a turn: two frequent sets of an order that differ in their last SKU make the
    next larger one.  An order thus only carries sets whose parts are frequent, and no order is ever
    taken apart into all its subsets.  Each turn's sets are checkpointed, so that no turn repeats
    the ones before."""
    found = None
    held = order_skus.select("Shop_ID", "Order_ID", F.array().cast("array<string>").alias("head"), F.col("SKU").alias("last"))
    for size in range(1, largest + 1):
        if size > 1:
            other = held.select("Shop_ID", "Order_ID", "head", F.col("last").alias("next"))
            held = held.join(other, ["Shop_ID", "Order_ID", "head"]).where(F.col("last") < F.col("next")).select(
                "Shop_ID", "Order_ID", F.array_append("head", F.col("last")).alias("head"), F.col("next").alias("last"))
        counts = held.groupBy("Shop_ID", "head", "last").agg(F.count("*").alias("Orders")).where(F.col("Orders") >= min_orders)
        held = held.join(counts, ["Shop_ID", "head", "last"]).checkpoint()
        if size > 1:
            sets = held.groupBy("Shop_ID", F.array_append("head", F.col("last")).alias("SKUs")).agg(F.first("Orders").alias("Orders"))
            found = sets if found is None else found.unionByName(sets)
        if held.isEmpty():
            break
    return found if found is not None else held.select("Shop_ID", F.col("head").alias("SKUs"), "Orders")


def bundle_suggestions(order_lines: DataFrame, sheet_rows: DataFrame, min_orders: int = 5) -> DataFrame:
    """Sets of SKUs often ordered together that no bundle of the shop holds yet."""
    lines = sales.shopee_lines(order_lines, columns=["Shop_ID", "Order_ID", "SKU", "Status"])
    live = lines.where(~L.is_cancelled(F.col("Status")) & F.col("SKU").isNotNull()).select("Shop_ID", "Order_ID", "SKU").distinct()
    parts = F.array_sort(F.array_distinct(F.array_compact(F.array(*[f"SKU{i}" for i in range(1, BUNDLE_SIZE + 1)]))))
    sold = reports.bundle_dimension(sheet_rows).select("Shop_ID", F.explode(_subsets(parts)).alias("SKUs")).distinct()
    return frequent_sets(live, min_orders).join(sold, ["Shop_ID", "SKUs"], "left_anti").select("Shop_ID", "SKUs", "Orders")


def bundle_suggestions_job(spark: SparkSession, root: str) -> DataFrame:
    work_root(spark)
    return bundle_suggestions(read_table(spark, root, "shop_order_lines"), read_table(spark, root, "sheet_rows"))
