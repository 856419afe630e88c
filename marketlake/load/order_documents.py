"""Orders staged as one record each, with their payment and lines inside."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions import cells as C
from marketlake.load.contracts import RECORD, Contract, DeclaredColumn
from marketlake.load.warehouse import load_records, read_loaded

PRODUCT = (DeclaredColumn("SKU", "STRING", True), DeclaredColumn("Product_Name", "STRING", True))
LINE = (
    DeclaredColumn("Product", RECORD, True, PRODUCT),
    DeclaredColumn("Quantity", "INTEGER", True), DeclaredColumn("Product_Subtotal", "FLOAT", True),
)
PAYMENT = (DeclaredColumn("Total_Amount", "FLOAT", True), DeclaredColumn("Voucher_Code", "STRING", False))
ORDER_DOCUMENT = Contract("Order_Document", 1, (
    DeclaredColumn("Order_ID", "STRING", True), DeclaredColumn("Created_Date", "DATE", True), DeclaredColumn("Username", "STRING", False),
    DeclaredColumn("Payment", RECORD, True, PAYMENT), DeclaredColumn("Lines", RECORD, True, LINE, repeated=True),
))


def load_order_documents(staged_lines: DataFrame, warehouse: str) -> DataFrame:
    """Load newly staged orders into the warehouse, and return all orders that it holds.

    Files are named ``Order_Document_<yyyy-MM-dd>_<shop>.json``.  Orders with anything missing or
    mistyped, at whatever depth, go to the warehouse's quarantine."""
    load_records(staged_lines, ORDER_DOCUMENT, warehouse)
    rows = read_loaded(staged_lines.sparkSession, warehouse, ORDER_DOCUMENT.table)
    return rows.select(C.file_shop(F.col("_file"), f"{ORDER_DOCUMENT.table}_").alias("Shop_ID"), *ORDER_DOCUMENT.names)
