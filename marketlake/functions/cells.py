"""Parsers for display-formatted export cells, as native Spark ``Column`` expressions.

Every parser takes the raw text column and returns the typed column; a cell that
cannot be read becomes NULL instead of failing the job (ANSI mode stays on, so
only ``try_*`` functions are used).  ``failed(raw, value)`` tells a parse failure
apart from a genuinely empty cell, which is what the load check counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_ABBREVIATIONS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"

# Whole-cell placeholders that marketplaces export for "no value".
DASH = "-"
DOUBLE_DASH = "--"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def failed(raw: Column | str, value: Column) -> Column:
    """True when a non-empty cell did not produce a value."""
    return _col(raw).isNotNull() & value.isNull()


def null_tokens(c: Column | str, tokens: Sequence[str] = (DASH,)) -> Column:
    """Whole-cell placeholders become NULL; other text passes unchanged."""
    c = _col(c)
    return F.when(~c.isin(*tokens), c)


_MAX_DOUBLE = 1.7976931348623157e308


def _finite(d: Column) -> Column:
    """NaN and infinities become NULL (NaN compares above every number in Spark)."""
    return F.when((d >= F.lit(-_MAX_DOUBLE)) & (d <= F.lit(_MAX_DOUBLE)), d)


def to_double(c: Column | str, thousands: bool = False) -> Column:
    """Decimal text to double; NaN and infinities are rejected."""
    c = _col(c)
    if thousands:
        c = F.regexp_replace(c, ",", "")
    return _finite(c.try_cast("double"))


def to_decimal(c: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """Decimal text to an exact decimal, for sums that must not depend on partitioning."""
    return _col(c).try_cast(f"decimal({precision},{scale})")


def to_whole(c: Column | str, thousands: bool = False) -> Column:
    """Whole-number text to bigint.  ``12.0`` is accepted, ``12.5`` is a failure,
    and with ``thousands`` the text ``1,234`` reads as 1234."""
    c = _col(c)
    if thousands:
        c = F.regexp_replace(c, ",", "")
    d = c.try_cast("decimal(38,9)")
    return F.coalesce(c.try_cast("bigint"), F.when(d == F.floor(d), d.try_cast("bigint")))


def parse_percent(c: Column | str, thousands: bool = False) -> Column:
    """``4.20%`` becomes 0.042; a bare number is taken as it is."""
    c = F.trim(_col(c))
    if thousands:
        c = F.regexp_replace(c, ",", "")
    number = _finite(F.regexp_replace(c, "%", "").try_cast("double"))
    return F.when(c.contains("%"), number / F.lit(100.0)).otherwise(number)


def parse_prefixed_money(c: Column | str, prefix_chars: str = "SGD $") -> Column:
    """Strips leading characters in the set ``prefix_chars`` (``SGD 1,234.50``),
    removes thousands commas and reads the rest as a double."""
    stripped = _ltrim_set(_col(c), prefix_chars)
    return to_double(F.replace(stripped, F.lit(","), F.lit("")))


def _ltrim_set(c: Column, chars: str) -> Column:
    """Removes the longest prefix made only of characters in ``chars``."""
    return F.ltrim(c, F.lit(chars))


def parse_money(c: Column | str) -> Column:
    """Removes ``S$`` and commas anywhere, trims, then reads a double; bad text is NULL."""
    c = F.regexp_replace(F.regexp_replace(_col(c), r"S\$", ""), ",", "")
    return to_double(F.trim(c))


def money_decimal(c: Column | str, remove: str = r"S\$|SGD|,|\s") -> Column:
    """Amount text with currency marks and commas removed, as ``decimal(18,2)``."""
    return to_decimal(F.regexp_replace(_col(c), remove, ""))


def strip_tabs(c: Column | str) -> Column:
    """Deletes every tab character."""
    return F.translate(_col(c), "\t", "")


_DURATION = r"^(\d+):(\d+):(\d+)$"


def duration_minutes(c: Column | str) -> Column:
    """``H:M:S`` text (hours may exceed 23) to minutes ``H*60 + M + S/60``;
    NULL unless the text is three colon-separated unsigned integers."""
    c = F.trim(_col(c))
    ok = c.rlike(_DURATION)
    h = F.regexp_extract(c, _DURATION, 1).try_cast("double")
    m = F.regexp_extract(c, _DURATION, 2).try_cast("double")
    s = F.regexp_extract(c, _DURATION, 3).try_cast("double")
    return F.when(ok, h * F.lit(60.0) + m + s / F.lit(60.0))


def parse_timestamp(c: Column | str, formats: Iterable[str]) -> Column:
    """Text to ``TIMESTAMP_NTZ`` trying each format in turn; NULL when none fits.

    The value comes from ``to_timestamp_ntz`` so no session time zone (and no
    daylight-saving gap) can shift a wall-clock time; ``try_to_timestamp`` only
    guards against ANSI errors."""
    c = _col(c)
    parsed = [
        F.when(F.try_to_timestamp(c, F.lit(f)).isNotNull(), F.to_timestamp_ntz(c, F.lit(f)))
        for f in formats
    ]
    return parsed[0] if len(parsed) == 1 else F.coalesce(*parsed)


def time_of_day(ts: Column) -> Column:
    """``HH:mm:ss`` text of a timestamp without any time-zone conversion."""
    return F.substring(ts.cast("string"), 12, 8)


def parse_date(c: Column | str, formats: Iterable[str]) -> Column:
    c = _col(c)
    parsed = [F.try_to_date(c, f) for f in formats]
    return parsed[0] if len(parsed) == 1 else F.coalesce(*parsed)


# Report dates: ISO first, then the day-first form some exports use.
REPORT_DATE_FORMATS = ("yyyy-M-d", "d-M-yyyy")


def normalize_date(c: Column | str) -> Column:
    """Accepts ``yyyy-MM-dd`` and converts ``dd-MM-yyyy`` (one-digit day or month allowed)."""
    c = _col(c)
    iso = F.when(c.rlike(r"^\d{4}-\d{1,2}-\d{1,2}$"), F.try_to_date(c, "yyyy-M-d"))
    dmy = F.when(c.rlike(r"^\d{1,2}-\d{1,2}-\d{4}$"), F.try_to_date(c, "d-M-yyyy"))
    return F.coalesce(iso, dmy)


def date_quarantined(c: Column | str) -> Column:
    """True for a Date cell holding text that is no valid date (NULL or empty passes)."""
    c = _col(c)
    return F.coalesce(c.isNotNull() & (c != "") & normalize_date(c).isNull(), F.lit(False))


def slice_date_time(c: Column | str, date_format: str = "dd/MM/yyyy") -> tuple[Column, Column]:
    """Characters 1-10 as a date and 12-19 as ``HH:mm:ss``; the rest is ignored."""
    c = _col(c)
    d = F.try_to_date(F.substring(c, 1, 10), date_format)
    t = F.substring(c, 12, 8)
    t = F.when(c.isNotNull() & t.rlike(r"^\d{2}:\d{2}:\d{2}$"), t)
    return d, t


def split_pad_time(c: Column | str) -> tuple[Column, Column]:
    """``yyyy-MM-dd HH:mm`` split on the space: the date and the time with ``:00`` appended."""
    c = _col(c)
    parts = F.split(c, " ")
    d = F.try_to_date(F.get(parts, 0), "yyyy-M-d")
    hm = F.get(parts, 1)
    t = F.when(hm.rlike(r"^\d{1,2}:\d{2}$"), F.concat(F.lpad(F.split(hm, ":").getItem(0), 2, "0"), F.lit(":"), F.split(hm, ":").getItem(1), F.lit(":00")))
    return d, t


def file_period(file_col: Column | str) -> Column:
    """First day of the ``MonYYYY`` month named in a file name such as
    ``Shopee_Order_Sep2024_SH0001.xlsx``."""
    tok = F.regexp_extract(_col(file_col), rf"_((?:{MONTH_ABBREVIATIONS})\d{{4}})(?:[_.]|$)", 1)
    return F.when(tok != "", F.try_to_date(F.concat(F.lit("01"), tok), "ddMMMyyyy"))


def period_start(token: Column | str) -> Column:
    """``Sep2024`` becomes 2024-09-01."""
    return F.try_to_date(F.concat(F.lit("01"), _col(token)), "ddMMMyyyy")


def file_shop(file_col: Column | str, prefix: str) -> Column:
    """Shop token of a report file name: the part after the report prefix and an
    optional period (``MonYYYY`` or ``yyyy-MM-dd``), before ``_accN``, ``_NN`` or
    the extension."""
    import re

    pattern = (
        rf"^{re.escape(prefix)}(?:(?:{MONTH_ABBREVIATIONS})\d{{4}}_|\d{{4}}-\d{{2}}-\d{{2}}_)?"
        r"([^_.]+)"
    )
    tok = F.regexp_extract(_col(file_col), pattern, 1)
    return F.when(tok != "", tok)


def file_week_end(file_col: Column | str) -> Column:
    """``yyyy-MM-dd`` date token of a weekly report file name."""
    tok = F.regexp_extract(_col(file_col), r"_(\d{4}-\d{2}-\d{2})_", 1)
    return F.when(tok != "", F.try_to_date(tok, "yyyy-MM-dd"))


def id_order(c: Column | str) -> list[Column]:
    """Sort keys that put digit ids in numeric order: shorter first, then text; nulls last."""
    c = _col(c)
    return [F.length(c).asc_nulls_last(), c.asc_nulls_last()]
