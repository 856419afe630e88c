"""The monthly run: every report job for the chosen periods, checked against its
declared table, written with only those periods replaced, and audited.

Each table is one job; a job that raises is recorded as ``failed`` for every
shop and period and never stops the other tables.  The audit counts come from
one aggregate per table over its (shop, period) pairs, not from a loop over
periods.

What a rerun leaves is decided per shop and period: rows of a loaded pair are
replaced as a whole; a pair that failed or had no input keeps what it held.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketlake.functions import cells as C
from marketlake.load.contracts import Contract, load_contracts
from marketlake.load.tables import read_or_none, replace_partitions, replace_snapshot, stored
from marketlake.operators.frames import has_errors
from marketlake.plans import chats, lazada, reports, shopee, tiktok
from marketlake.session import work_root
from marketlake.sources import workbooks as W
from marketlake.sources.raw import Tables, read_table

# Rejected rows a table may hold for one shop and period before nothing of it loads.
REJECT_BUDGET = 10

LOADED = "loaded"
FAILED = "failed"
NO_INPUT = "no input"
AUDIT_TABLE = "Load_Audit"
AUDIT_COLUMNS = ["Table_Name", "Shop_ID", "_period", "Read", "Loaded", "Rejected", "Status"]


@dataclass(frozen=True)
class TableJob:
    table: str
    build: Callable[[Run], DataFrame]
    period_col: str = "_period"
    #: Conditions whose rows are counted while the table is written, by name.
    counts: tuple[tuple[str, str], ...] = ()


def _storefront(df: DataFrame, value: str, col: str = "Storefront") -> DataFrame:
    return df.where(F.col(col) == value)


def report_jobs() -> list[TableJob]:
    """Declared tables written by the report jobs over the raw exports."""
    return [
        TableJob("Shopee_Order", lambda t: shopee.shopee_orders(t.shop_order_lines)),
        TableJob("Shopee_Return_Refund", lambda t: shopee.shopee_returns(t.return_requests)),
        TableJob("TikTok_Order", lambda t: tiktok.tiktok_orders(t.tiktok_order_lines)),
        TableJob("TikTok_Return_Refund", lambda t: tiktok.tiktok_returns(t.return_requests)),
        TableJob("Laz_Order", lambda t: _storefront(lazada.lazada_orders(t.unit_orders), "Lazada")),
        TableJob("Laz_Mall_Order", lambda t: _storefront(lazada.lazada_orders(t.unit_orders), "Lazada Mall")),
        TableJob("Laz_Return_Refund", lambda t: _storefront(lazada.lazada_returns(t.return_requests), "Lazada")),
        TableJob("Laz_Mall_Return_Refund", lambda t: _storefront(lazada.lazada_returns(t.return_requests), "Lazada Mall")),
        TableJob(
            "Shopee_Details_Chat",
            lambda t: chats.chat_order_attribution(t.chat_replies, t.report("Shopee_Order")).withColumn("_errors", F.lit("")),
            counts=(("Unparsed_Replies", "Reply_Minutes is null"),),
        ),
        TableJob("Shopee_Chat", lambda t: reports.accepted(reports.shopee_chat_daily(t.sheet_rows))),
        TableJob("Shopee_Key_Metrics", lambda t: reports.accepted(reports.shopee_daily_metrics(t.sheet_rows))),
        TableJob("Shopee_Sales_Overview", lambda t: reports.accepted(reports.shopee_sales_funnel(t.sheet_rows))),
        TableJob("Shopee_Traffic", lambda t: reports.accepted(reports.shopee_traffic(t.sheet_rows))),
        TableJob("Shopee_Product", lambda t: reports.shopee_products(t.sheet_rows), "Date"),
        TableJob("Laz_Key_Metrics", lambda t: _storefront(reports.accepted(reports.lazada_daily_metrics(t.sheet_rows)), "Lazada")),
        TableJob(
            "Laz_Mall_Key_Metrics",
            lambda t: _storefront(reports.accepted(reports.lazada_daily_metrics(t.sheet_rows)), "Lazada Mall"),
        ),
        TableJob("Laz_Product", lambda t: _storefront(reports.lazada_products(t.sheet_rows), "Lazada"), "Date"),
        TableJob("Laz_Mall_Product", lambda t: _storefront(reports.lazada_products(t.sheet_rows), "Lazada Mall"), "Date"),
        TableJob("Combined_Laz_Chat", lambda t: reports.accepted(reports.lazada_chat_combined(t.sheet_rows))),
        TableJob(
            "TikTok_Key_Metrics",
            lambda t: reports.tiktok_daily_metrics(t.sheet_rows).withColumn("_errors", F.lit("")),
        ),
        TableJob(
            "TikTok_Linked_Account",
            lambda t: _storefront(reports.tiktok_creator_videos(t.sheet_rows), "TikTok_Linked_Account", "Report"),
            "Recorded_Date",
        ),
        TableJob(
            "TikTok_Affiliate_Account",
            lambda t: _storefront(reports.tiktok_creator_videos(t.sheet_rows), "TikTok_Affiliate_Account", "Report"),
            "Recorded_Date",
        ),
        TableJob("TikTok_Product_Video", lambda t: reports.tiktok_product_videos(t.sheet_rows), "Recorded_Date"),
        TableJob("TikTok_Affiliate_Video", lambda t: reports.tiktok_affiliate_videos(t.sheet_rows), "Recorded_Date"),
        TableJob(
            "Dim_Product",
            lambda t: reports.product_dimension(t.sheet_rows).withColumn("_errors", F.lit("")),
            "",
        ),
    ]


def _period_of(df: DataFrame, period_col: str) -> Column:
    """The month a row belongs to: ``_period``, else the month of its date column."""
    if not period_col or period_col not in df.columns:
        return F.lit(None).cast("date")
    c = F.col(period_col)
    return c if period_col == "_period" else F.trunc(c, "month")


class Run(Tables):
    """The raw tables of one run, and each report's rows of the run's months."""

    def __init__(self, spark: SparkSession, root: str, months: Sequence[dt.date]):
        super().__init__(spark, root)
        self.months = list(months)
        self.jobs = {job.table: job for job in report_jobs()}
        self.reports: dict[str, DataFrame] = {}
        self.counts: dict[str, str] = {}

    def report(self, table: str) -> DataFrame:
        """The rows of one report, written once for every table that is made from them."""
        if table not in self.reports:
            job = self.jobs[table]
            rows = job.build(self)
            if job.period_col:
                # Reaches the scans as a filter on the file name where the job allows it.
                rows = rows.where(_period_of(rows, job.period_col).isin(self.months))
            # Counted by the tasks that write the rows, without a second pass.
            observed = Observation(table)
            if job.counts:
                rows = rows.observe(observed, *[F.count_if(F.expr(condition)).alias(name) for name, condition in job.counts])
            self.reports[table] = stored(rows, table)
            if job.counts:
                self.counts[table] = json.dumps(observed.get)
        return self.reports[table]

    def checked(self, table: str, contract: Contract | None) -> DataFrame:
        """The rows of one report with ``_failed``, the declared columns that reject each row,
        and ``_rejected``."""
        df = self.report(table)
        if contract is None:
            return df.withColumns({"_failed": F.split("_errors", ","), "_rejected": has_errors()})
        return df.withColumn("_failed", failed_columns(df, contract)).withColumn("_rejected", F.size("_failed") > 0)


def raw_shops_and_months(t: Tables) -> DataFrame:
    """Every ``Shop_ID`` and ``_period`` that the raw tables and their file names name together.

    File names are read once each, not once for every row of the file."""
    dated = F.regexp_extract("source_file", r"_(\d{4}-\d{2})-\d{2}(?:[_.]|$)", 1)
    month = F.coalesce(C.file_period("source_file"), F.try_to_date(F.concat(dated, F.lit("-01")), "yyyy-MM-dd")).alias("_period")
    frames = [
        getattr(t, name).select("shop_id", "source_file").distinct().select(F.col("shop_id").alias("Shop_ID"), month)
        for name in ("shop_order_lines", "unit_orders", "tiktok_order_lines", "return_requests", "chat_replies")
    ]
    layouts = list(W.LAYOUTS.values())
    shop = None
    for layout in sorted(layouts, key=lambda l: -len(l.prefix)):
        cond = F.col("source_file").startswith(layout.prefix)
        value = C.file_shop(F.col("source_file"), layout.prefix)
        shop = F.when(cond, value) if shop is None else shop.when(cond, value)
    out = t.sheet_rows.select("source_file").distinct().select(shop.alias("Shop_ID"), month)
    for f in frames:
        out = out.unionByName(f)
    return out.distinct()


def failed_columns(df: DataFrame, contract: Contract) -> Column:
    """The declared columns that reject a row, in declared order: REQUIRED and NULL, or read
    from a cell that did not parse (listed in ``_errors``)."""
    held = {c.lower(): c for c in df.columns}
    unparsed = F.split(F.lower("_errors"), ",")
    failed, fits = [], F.col("_errors") == ""
    for c in contract.columns:
        source = held.get(c.name.lower())
        missing = F.lit(c.required) if source is None else F.lit(c.required) & F.col(f"`{source}`").isNull()
        failed.append(F.when(missing | F.array_contains(unparsed, c.name.lower()), F.lit(c.name)))
        if c.required:
            fits = fits & ~missing
    # Most rows fit: only the others are looked at column by column.
    return F.when(fits, F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*failed)))


def table_counts(df: DataFrame, contract: Contract | None, period_col: str) -> DataFrame:
    """Read and Rejected per (shop, period) of one job's checked output."""
    rows = df.select(F.col("Shop_ID"), _period_of(df, period_col).alias("_period"), F.col("_rejected").alias("_rej"))
    return rows.groupBy("Shop_ID", "_period").agg(
        F.count(F.lit(1)).alias("Read"), F.count_if("_rej").alias("Rejected")
    )


def _months(seen: DataFrame, periods: Sequence[str] | None) -> list[dt.date]:
    """The months of a run: ``periods``, else every month in ``seen``."""
    if periods:
        return [dt.date.fromisoformat(p) for p in periods]
    return [r._period for r in seen.where(F.col("_period").isNotNull()).select("_period").distinct().collect()]


def load_period(
    spark: SparkSession,
    root: str,
    periods: Sequence[str] | None = None,
    out_root: str | None = None,
    budget: int = REJECT_BUDGET,
) -> DataFrame:
    """Runs every report job, checks rows against the declared tables, replaces the
    loaded shops' rows of these periods in the tables under ``out_root``, and returns
    the audit ``(Table_Name, Shop_ID, _period, Read, Loaded, Rejected, Status)``.

    ``periods`` are ``yyyy-MM-01`` strings; without them, every month that a raw file
    is named for.  The audit is also written to ``Load_Audit``, with the error of each
    table that failed as a whole, and ``Counts``, what was counted while a table was
    written (chats whose reply time did not parse).  ``out_root`` is ``report_tables`` in the shared work
    folder unless given."""
    contracts = load_contracts(read_table(spark, root, "table_contracts"))
    shared = work_root(spark)
    out_root = out_root or f"{shared}/report_tables"
    seen = raw_shops_and_months(Tables(spark, root)).checkpoint(eager=True)
    months = _months(seen, periods)
    run = Run(spark, root, months)
    month_rows = spark.createDataFrame([(m,) for m in months], "_period date")
    grid = seen.where(F.col("Shop_ID").isNotNull()).select("Shop_ID").distinct().crossJoin(F.broadcast(month_rows))
    audits = []
    for job in run.jobs.values():
        contract = contracts.get(job.table)
        try:
            df = run.checked(job.table, contract)
            counts = run.counts.get(job.table)
            audit = _audit(grid, table_counts(df, contract, job.period_col), job.table, budget)
            audit = audit.withColumn("Counts", F.lit(counts).cast("string")).checkpoint(eager=True)
            if job.period_col:
                _write_loaded(df, audit, job.period_col, f"{out_root}/{job.table}")
            else:
                replace_snapshot(df.where(~F.col("_rejected")).drop("_errors", "_failed", "_rejected"), f"{out_root}/{job.table}")
        except Exception as error:
            nothing = F.lit(0).cast("bigint")
            audit = grid.select(
                F.lit(job.table).alias("Table_Name"), "Shop_ID", "_period", nothing.alias("Read"),
                nothing.alias("Loaded"), nothing.alias("Rejected"), F.lit(FAILED).alias("Status"), F.lit(str(error)).alias("Error"),
                F.lit(None).cast("string").alias("Counts"),
            )
        audits.append(audit)
    out = audits[0]
    for a in audits[1:]:
        out = out.unionByName(a)
    out = out.checkpoint(eager=True)
    replace_partitions(out, f"{out_root}/{AUDIT_TABLE}", ["_period"])
    return out.select(*AUDIT_COLUMNS)


def _audit(grid: DataFrame, counts: DataFrame, table: str, budget: int) -> DataFrame:
    """One row per shop and period with what was read, rejected and loaded."""
    nothing = F.lit(0).cast("bigint")
    status = (
        F.when(F.col("Read") == 0, F.lit(NO_INPUT)).when(F.col("Rejected") > budget, F.lit(FAILED)).otherwise(F.lit(LOADED))
    )
    audit = grid.join(counts, ["Shop_ID", "_period"], "left").select(
        F.lit(table).alias("Table_Name"), "Shop_ID", "_period",
        F.coalesce("Read", nothing).alias("Read"), F.coalesce("Rejected", nothing).alias("Rejected"),
    )
    loaded = F.when(F.col("Status") == LOADED, F.col("Read") - F.col("Rejected")).otherwise(nothing)
    return audit.withColumn("Status", status).withColumn("Loaded", loaded).select(*AUDIT_COLUMNS, F.lit(None).cast("string").alias("Error"))


def _write_loaded(df: DataFrame, audit: DataFrame, period_col: str, path: str) -> None:
    """Replaces the loaded shops' rows of the audited periods in the table at ``path``,
    which is partitioned by ``period_col``; all other rows stay."""
    spark = df.sparkSession
    pairs = audit.where(F.col("Status") == LOADED).select("Shop_ID", F.col("_period").alias("_month"))
    months = [r._month for r in pairs.select("_month").distinct().collect()]
    if not months:
        return

    def with_month(rows: DataFrame) -> DataFrame:
        return rows.withColumn("_month", _period_of(rows, period_col))

    accepted = df.where(~F.col("_rejected")).drop("_errors", "_failed", "_rejected")
    rows = with_month(accepted).join(pairs, ["Shop_ID", "_month"], "left_semi").select(*accepted.columns)
    held, emptied = read_or_none(spark, path), []
    if held is not None:
        held = with_month(held).where(F.col("_month").isin(months))
        others = held.join(pairs, ["Shop_ID", "_month"], "left_anti").select(*accepted.columns)
        # Read in full before their partitions are replaced.
        rows = rows.unionByName(others).checkpoint(eager=True)
        emptied = held.select(period_col).distinct().join(rows.select(period_col).distinct(), period_col, "left_anti").collect()
    replace_partitions(rows, path, [period_col])
    for row in emptied:
        rows.drop(period_col).limit(0).write.mode("overwrite").parquet(f"{path}/{period_col}={row[0]}")


def load_period_job(spark: SparkSession, root: str) -> DataFrame:
    return load_period(spark, root)


REJECT_COLUMNS = ["Table_Name", "Shop_ID", "_period", "_file", "_row", "Failed_Columns", "Row_Values"]


def load_period_rejects(spark: SparkSession, root: str, periods: Sequence[str] | None = None) -> DataFrame:
    """The rows that the monthly load rejects, with the declared columns that failed and the
    row's values as JSON.  ``periods`` are ``yyyy-MM-01`` strings; without them, every month
    that a raw file is named for."""
    contracts = load_contracts(read_table(spark, root, "table_contracts"))
    seen = raw_shops_and_months(Tables(spark, root)).where(F.col("Shop_ID").isNotNull())
    run = Run(spark, root, _months(seen, periods))
    parts = []
    for job in run.jobs.values():
        if not job.period_col:
            continue
        rows = run.checked(job.table, contracts.get(job.table)).where("_rejected")
        values = [F.col(f"`{c}`") for c in rows.columns if not c.startswith("_")]
        own = [F.col(c) if c in rows.columns else F.lit(None) for c in ("_file", "_row")]
        parts.append(rows.select(
            F.lit(job.table).alias("Table_Name"), "Shop_ID", _period_of(rows, job.period_col).alias("_period"),
            own[0].cast("string").alias("_file"), own[1].cast("bigint").alias("_row"),
            F.col("_failed").alias("Failed_Columns"), F.to_json(F.struct(*values), {"ignoreNullFields": "false"}).alias("Row_Values"),
        ))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(*REJECT_COLUMNS)


def load_period_rejects_job(spark: SparkSession, root: str) -> DataFrame:
    return load_period_rejects(spark, root)
