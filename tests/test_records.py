"""Orders with records inside: what is accepted, what is rejected and why, on made-up lines."""

from __future__ import annotations

import json
from marketlake.load.order_documents import load_order_documents
from marketlake.session import run_folder

LINE = {"Product": {"SKU": "A", "Product_Name": "a 'b' \\ c"}, "Quantity": 2, "Product_Subtotal": "3.5"}
ORDER = {"Order_ID": "1", "Created_Date": "2024-01-02", "Username": None, "Payment": {"Total_Amount": 7, "Voucher_Code": "V"}, "Lines": [LINE]}
FILE = "Order_Document_2024-01-02_SH1.json"

CASES = [
    (ORDER, None),
    ({"lines": [{"product": {"sku": 5, "PRODUCT_NAME": ""}, "quantity": "2.0", "product_subtotal": 1e3}], "payment": {"total_amount": "7"},
      "created_date": "2024-01-02", "order_id": 9}, None),
    ({**ORDER, "Lines": []}, None),
    ({**ORDER, "Extra": 1}, "undeclared field Extra"),
    ({**ORDER, "Payment": {"Total_Amount": 7, "Tip": 1}}, "undeclared field Payment.Tip"),
    ({**ORDER, "Payment": {"Voucher_Code": "V"}}, "missing required Payment.Total_Amount"),
    ({**ORDER, "Payment": None}, "missing required Payment"),
    ({**ORDER, "Payment": "7"}, "Payment is not RECORD"),
    ({**ORDER, "Lines": LINE}, "Lines is not a list"),
    ({**ORDER, "Lines": [LINE, None]}, "Lines has an empty entry"),
    ({**ORDER, "Lines": [LINE, {**LINE, "Quantity": 1.5}]}, "Lines.Quantity is not INTEGER"),
    ({**ORDER, "Lines": [LINE, {**LINE, "Product": {"SKU": None, "Product_Name": ["x"]}}]},
     "missing required Lines.Product.SKU; Lines.Product.Product_Name is not STRING"),
    ({**ORDER, "Created_Date": "2024-02-30"}, "Created_Date is not DATE"),
]


def staged(spark, lines, day=1):
    return spark.createDataFrame([(FILE, i, line, f"2025-01-0{day}") for i, line in enumerate(lines, 1)],
                                 "source_file string, line_no bigint, line string, staged_at string").selectExpr(
        "source_file", "line_no", "line", "cast(staged_at as timestamp_ntz) staged_at")


def test_a_file_with_too_many_bad_orders_is_refused(spark):
    bad = [json.dumps({**ORDER, "Lines": [{**LINE, "Quantity": "x"}]})] * 11
    assert load_order_documents(staged(spark, [json.dumps(ORDER), *bad]), run_folder(spark, "orders")).isEmpty()
    assert load_order_documents(staged(spark, [json.dumps(ORDER), *bad[1:]]), run_folder(spark, "orders")).count() == 1
