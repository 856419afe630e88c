"""Workbook rows to records, by each report's layout.

A workbook lands as ``sheet_rows``: one row per sheet row with its cells as an
array of text.  A layout names the file prefix, the sheet, the header row and the
rows to skip under it.  Records are the later rows that have cells; each record
gets a ``map<header, cell>`` so a report can pick columns by header text.

The header of each file is joined back to its rows on (file, sheet).  That side
has one row per file, so AQE turns the join into a broadcast at run time when it
is small, and splits a skewed file's rows otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions import cells as C


@dataclass(frozen=True)
class Layout:
    prefix: str
    header_row: int
    skip_rows: tuple[int, ...] = ()
    sheet: str | None = None


# Header row of each report, by file prefix.
LAYOUTS = {
    "Shopee_Chat": Layout("Shopee_Chat_", 0, sheet="Metric Trends"),
    "Shopee_Product": Layout("Shopee_Product_", 0),
    "Dim_Product": Layout("Dim_Product_", 0),
    "Overwrite_Vietful_Inventory": Layout("Overwrite_Vietful_Inventory_", 0),
    "Overwrite_Dim_Combo": Layout("Overwrite_Dim_Combo_", 0, sheet="Sheet chuẩn "),
    "Outbound_Vietful": Layout("Outbound_Vietful_", 0),
    "TikTok_Linked_Account": Layout("TikTok_Linked_Account_", 2),
    "TikTok_Affiliate_Account": Layout("TikTok_Affiliate_Account_", 2),
    "TikTok_Product_Video": Layout("TikTok_Product_Video_", 2),
    "TikTok_Affiliate_Video": Layout("TikTok_Affiliate_Video_", 2),
    "Shopee_Key_Metrics": Layout("Shopee_Key_Metrics_", 3),
    "Shopee_Sales_Overview": Layout("Shopee_Sales_Overview_", 3),
    "Shopee_Traffic": Layout("Shopee_Traffic_", 3, sheet="All"),
    "TikTok_Key_Metrics": Layout("TikTok_Key_Metrics_", 4),
    "Laz_Key_Metrics": Layout("Laz_Key_Metrics_", 5, (6, 7)),
    "Laz_Mall_Key_Metrics": Layout("Laz_Mall_Key_Metrics_", 5, (6, 7)),
    "Laz_Chat": Layout("Laz_Chat_", 5, (6, 7)),
    "Laz_Mall_Chat": Layout("Laz_Mall_Chat_", 5, (6, 7)),
    "Laz_Product": Layout("Laz_Product_", 5),
    "Laz_Mall_Product": Layout("Laz_Mall_Product_", 5),
}

WEEKLY_VIDEO_REPORTS = (
    "TikTok_Linked_Account",
    "TikTok_Affiliate_Account",
    "TikTok_Product_Video",
    "TikTok_Affiliate_Video",
)


def distinct_headers(header: Column) -> Column:
    """A header text already seen earlier in the row gets ``.1``, ``.2`` in order.

    Written as a fold over the row (the lambdas only see their own variables), so
    it stays valid when the same scan feeds both sides of a join."""
    empty = F.array().cast("array<string>")
    start = F.struct(empty.alias("seen"), empty.alias("out"))

    def step(acc, x):
        seen = F.size(F.filter(acc["seen"], lambda y: y == x))
        name = F.when(x.isNull(), x).when(seen > 0, F.concat(x, F.lit("."), seen.cast("string"))).otherwise(x)
        return F.struct(
            F.concat(acc["seen"], F.array(x)).alias("seen"),
            F.concat(acc["out"], F.array(name)).alias("out"),
        )

    return F.aggregate(header, start, step, lambda acc: acc["out"])


def _rows(sheet_rows: DataFrame, layout: Layout) -> DataFrame:
    rows = sheet_rows.where(F.col("source_file").startswith(layout.prefix))
    if layout.sheet is not None:
        rows = rows.where(F.col("sheet") == layout.sheet)
    return rows


def headers(sheet_rows: DataFrame, layout: Layout) -> DataFrame:
    """One row per (file, sheet): the distinct header names of the layout's header row."""
    return _rows(sheet_rows, layout).where(F.col("row_no") == layout.header_row).select(
        "source_file", "sheet", distinct_headers(F.col("cells")).alias("_header")
    )


def data_rows(sheet_rows: DataFrame, layout: Layout) -> DataFrame:
    rows = _rows(sheet_rows, layout).where(
        (F.col("row_no") > layout.header_row) & (F.size("cells") > 0)
    )
    if layout.skip_rows:
        rows = rows.where(~F.col("row_no").isin(*layout.skip_rows))
    return rows


def records(sheet_rows: DataFrame, layout: Layout, with_banner: bool = False) -> DataFrame:
    """Data rows of every file matching the layout with ``_cells`` as
    ``map<header, text>`` plus ``_file``, ``_row``, ``_sheet``, ``Shop_ID`` and
    ``_period`` (from the file name; NULL for files without a month).

    With ``with_banner`` the first cell of row 0 rides along as ``_banner``: it is
    gathered in the same per-file aggregate as the header, so weekly reports need
    no second join for their recorded date."""
    rows = _rows(sheet_rows, layout)
    if with_banner:
        wanted = rows.where(F.col("row_no").isin(0, layout.header_row))
        head = wanted.groupBy("source_file", "sheet").agg(
            F.max(F.when(F.col("row_no") == layout.header_row, distinct_headers(F.col("cells")))).alias("_header"),
            F.max(F.when(F.col("row_no") == 0, F.try_element_at(F.col("cells"), F.lit(1)))).alias("_banner"),
        ).where(F.col("_header").isNotNull())
    else:
        head = headers(sheet_rows, layout)
    data = data_rows(sheet_rows, layout)
    rec = data.join(head, ["source_file", "sheet"], "inner")
    pairs = F.arrays_zip(F.col("_header").alias("k"), F.col("cells").alias("v"))
    entries = F.filter(pairs, lambda e: e["k"].isNotNull())
    extra = [banner_end_date(F.col("_banner")).alias("Recorded_Date")] if with_banner else []
    return rec.select(
        F.col("source_file").alias("_file"),
        F.col("row_no").alias("_row"),
        F.col("sheet").alias("_sheet"),
        C.file_shop(F.col("source_file"), layout.prefix).alias("Shop_ID"),
        C.file_period(F.col("source_file")).alias("_period"),
        F.map_from_entries(entries).alias("_cells"),
        *extra,
    )


def banner_end_date(banner: Column) -> Column:
    """The ``yyyy-MM-dd`` after `` ~ `` in a banner such as ``Data period: A ~ B``,
    surrounding whitespace and newlines ignored; NULL if absent or invalid."""
    tail = F.regexp_extract(banner, r"(?s) ~ (.*)$", 1)
    tail = F.regexp_replace(tail, r"^\s+|\s+$", "")
    return F.when(tail.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(tail, "yyyy-MM-dd"))


def normalized_cells(fn_sql: str) -> Column:
    """``_cells`` with every header renamed by a SQL lambda body over ``k``."""
    return F.expr(f"transform_keys(_cells, (k, v) -> {fn_sql})")


# Header normalisations as SQL lambda bodies over the header text ``k``.
SNAKE_HEADER_SQL = "replace(replace(replace(replace(k, ' ', '_'), '-', '_'), '(', ''), ')', '')"
TITLE_HEADER_SQL = (
    "array_join(transform(split(trim(regexp_replace(k, '\\\\.', '')), '\\\\s+'), "
    "w -> concat(upper(substring(w, 1, 1)), substring(w, 2))), '_')"
)


def cell(name: str, aliases: Sequence[str] = ()) -> Column:
    """The cell under header ``name`` (or the first alias present); NULL when absent."""
    picks = [F.try_element_at(F.col("_cells"), F.lit(n)) for n in (name, *aliases)]
    return picks[0] if len(picks) == 1 else F.coalesce(*picks)


def banner_dates(sheet_rows: DataFrame, prefixes: Sequence[str] = WEEKLY_VIDEO_REPORTS) -> DataFrame:
    """Recorded date of each weekly report: the ``yyyy-MM-dd`` after `` ~ `` in the
    first cell of row 0, surrounding whitespace and newlines ignored."""
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | F.col("source_file").startswith(p + "_")
    recorded = banner_end_date(F.when(F.col("row_no") == 0, F.try_element_at(F.col("cells"), F.lit(1))))
    return (
        sheet_rows.where(cond)
        .groupBy(F.col("source_file").alias("Source_File"))
        .agg(F.max(recorded).alias("Recorded_Date"))
    )


def _layout_case(value, layouts: Sequence[Layout]) -> Column:
    """A CASE over file prefixes giving ``value(layout)`` for each row's layout.
    Longer prefixes come first so ``Laz_Mall_`` is never read as ``Laz_``."""
    expr = None
    for layout in sorted(layouts, key=lambda l: -len(l.prefix)):
        cond = F.col("source_file").startswith(layout.prefix)
        expr = F.when(cond, value(layout)) if expr is None else expr.when(cond, value(layout))
    return expr


def workbook_cells(sheet_rows: DataFrame, layouts: Sequence[Layout] | None = None) -> DataFrame:
    """One row per non-NULL data cell of every known report, with its header text.

    One scan and one join for all layouts: each row learns its layout's header
    row from its file prefix, header rows are joined back to data rows per
    (file, sheet), and only then are the cells exploded.  Cells beyond the header
    width are dropped."""
    layouts = list(layouts or LAYOUTS.values())
    header_row = _layout_case(lambda l: F.lit(l.header_row), layouts)
    skipped = _layout_case(
        lambda l: F.col("row_no").isin(*l.skip_rows) if l.skip_rows else F.lit(False), layouts
    )
    rows = sheet_rows.select("source_file", "sheet", "row_no", "cells", header_row.alias("_hr"), skipped.alias("_skip"))
    rows = rows.where(F.col("_hr").isNotNull())
    head = rows.where(F.col("row_no") == F.col("_hr")).select(
        "source_file", "sheet", distinct_headers(F.col("cells")).alias("_header")
    )
    data = rows.where((F.col("row_no") > F.col("_hr")) & ~F.col("_skip") & (F.size("cells") > 0))
    joined = data.join(head, ["source_file", "sheet"], "inner").select(
        "source_file", "sheet", "row_no", "_header", F.posexplode("cells").alias("pos", "Value")
    )
    return joined.where(F.col("Value").isNotNull() & (F.col("pos") < F.size("_header"))).select(
        F.col("source_file").alias("Source_File"),
        F.col("sheet").alias("Sheet"),
        F.col("row_no").alias("Row_No"),
        F.get(F.col("_header"), F.col("pos")).alias("Column_Name"),
        "Value",
    ).where(F.col("Column_Name").isNotNull())
