"""Composable ``DataFrame -> DataFrame`` operators used by the report jobs.

They stay declarative so Catalyst can prune columns, push filters to the scan and
fuse projections; only the aggregation and window operators shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions import cells as C


def quote(name: str) -> str:
    """Backtick-quotes a column name that may contain ``.``, ``#``, ``*`` or ``/``."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    return F.col(quote(name))


def _require(df: DataFrame, names: Iterable[str]) -> None:
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"missing columns {missing}; have {df.columns}")


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keeps and orders the listed columns; a missing one is an error."""
    _require(df, names)
    return df.select(*[col(n) for n in names])


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Removes columns; unlike ``DataFrame.drop`` a missing one is an error."""
    _require(df, names)
    return df.drop(*names)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Renames by map; absent keys are ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def snake_name(name: str) -> str:
    """Spaces and ``-`` become ``_``, brackets are removed, case is kept."""
    return name.replace(" ", "_").replace("-", "_").replace("(", "").replace(")", "")


def title_name(name: str) -> str:
    """Dots removed, split on whitespace, each first letter upper-cased, joined by ``_``."""
    return "_".join(w[:1].upper() + w[1:] for w in name.replace(".", "").split())


def _rename_all(df: DataFrame, fn: Callable[[str], str]) -> DataFrame:
    names = [fn(c) for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"header normalisation collides: {names}")
    return df.toDF(*names)


def snake_headers(df: DataFrame) -> DataFrame:
    return _rename_all(df, snake_name)


def title_headers(df: DataFrame) -> DataFrame:
    return _rename_all(df, title_name)


def null_tokens(df: DataFrame, tokens: Sequence[str] = (C.DASH,), columns: Sequence[str] | None = None) -> DataFrame:
    """Whole-cell placeholders become NULL in the text columns."""
    targets = columns or [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    return df.withColumns({c: C.null_tokens(col(c), tokens) for c in targets})


def sentinel_defaults(df: DataFrame, defaults: Mapping[str, object], token: str = C.DASH) -> DataFrame:
    """A ``-`` cell becomes a per-column default; real NULLs stay NULL."""
    return df.withColumns(
        {c: F.when(col(c) == token, F.lit(str(v))).otherwise(col(c)) for c, v in defaults.items() if c in df.columns}
    )


def fill_nulls(df: DataFrame, value, columns: Sequence[str] | None = None) -> DataFrame:
    """Fills NULLs with a constant; numeric columns only when no columns are named."""
    return df.fillna(value, subset=list(columns) if columns else None)


def fill_from_column(df: DataFrame, target: str, source: str, drop_source: bool = True) -> DataFrame:
    out = df.withColumn(target, F.coalesce(col(target), col(source)))
    return out.drop(source) if drop_source else out


def exclude_value(df: DataFrame, name: str, value: str) -> DataFrame:
    """Drops rows equal to ``value`` and keeps NULLs, which plain ``!=`` would lose."""
    return df.where(~col(name).eqNullSafe(value))


def tag_source(df: DataFrame, value: str, name: str = "Source") -> DataFrame:
    return df.withColumn(name, F.lit(value))


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Union all aligned by name; columns absent from a frame are NULL."""
    if not frames:
        raise ValueError("nothing to union")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def union_available(frames: Sequence[DataFrame | None]) -> DataFrame:
    """Unions the inputs that exist; fails only when none does."""
    present = [f for f in frames if f is not None]
    if not present:
        raise ValueError("no input is available")
    return union_by_name(present)


def distinct_rows(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    keys: Sequence[str] = ("source_file", "row_no"),
) -> DataFrame:
    """Keeps one of each set of rows that repeat the same file position.

    Rows with equal keys are exact copies, so a ``distinct`` over the columns the
    caller needs (plus the keys) is the same dedupe: it plans as a hash aggregate
    on just those columns, with partial aggregation removing local copies before
    the shuffle, instead of sorting whole rows to keep their first values."""
    wanted = list(dict.fromkeys([*(columns or df.columns), *keys]))
    return df.select(*[col(c) for c in wanted]).distinct()


def sum_by_key(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Sums every measure per key, NULL keys dropped, an all-NULL group sums to 0."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & col(k).isNotNull()
    return df.where(cond).groupBy(*[col(k) for k in keys]).agg(
        *[F.coalesce(F.sum(col(m)), F.lit(0).cast(df.schema[m].dataType)).alias(m) for m in measures]
    )


def count_by_key(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    cond = F.lit(True)
    for k in keys:
        cond = cond & col(k).isNotNull()
    return df.where(cond).groupBy(*[col(k) for k in keys]).agg(F.count(F.lit(1)).alias(name))


def ratio_of_sums(numerator: Column, denominator: Column, scale: float = 100.0, places: int = 2) -> Column:
    """``numerator / denominator * scale`` rounded half to even; NULL when the
    denominator is 0."""
    return F.bround(F.try_divide(numerator, denominator) * F.lit(scale), places)


def count_unparsed(df: DataFrame, name: str, keys: Sequence[str] = ()) -> DataFrame:
    return df.groupBy(*keys).agg(F.count_if(col(name).isNull()).alias("Unparsed"))


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keeps the first row of each key by an explicit order, with a window."""
    w = Window.partitionBy(*[col(k) for k in keys]).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def dedupe_by_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key, the first by ``order`` (e.g. file, then row).  Uses an
    aggregate, so partial aggregation runs before the shuffle and a hot key never
    gathers all its rows in one task."""
    others = [c for c in df.columns if c not in key]
    packed = F.struct(*[col(o) for o in order], F.struct(*[col(c) for c in others]).alias("_v"))
    out = df.groupBy(*[col(k) for k in key]).agg(F.min(packed).alias("_first"))
    return out.select(*[col(k) for k in key], *[F.col("_first._v").getField(c).alias(c) for c in others])


@dataclass(frozen=True)
class Typed:
    """One output column: its name, the raw text column, and how to read it.

    ``kind`` is one of ``text``, ``long``, ``double``, ``rate``, ``minutes``,
    ``date`` (report dates), ``money_prefixed``, ``money`` or ``custom``.
    ``counts_failure`` is False for parsers whose NULL result is not an error."""

    name: str
    raw: Column | str | None
    kind: str = "text"
    thousands: bool = False
    counts_failure: bool = True
    fn: Callable[[Column], Column] | None = None


def _parse(t: Typed, raw: Column) -> Column:
    k = t.kind
    if k == "text":
        return raw
    if k == "long":
        return C.to_whole(raw, t.thousands)
    if k == "double":
        return C.to_double(raw, t.thousands)
    if k == "rate":
        return C.parse_percent(raw, t.thousands)
    if k == "minutes":
        return C.duration_minutes(raw)
    if k == "date":
        return C.normalize_date(raw)
    if k == "money_prefixed":
        return C.parse_prefixed_money(raw)
    if k == "money":
        return C.parse_money(raw)
    if k == "custom" and t.fn is not None:
        return t.fn(raw)
    raise ValueError(f"unknown kind {k}")


def typed_select(df: DataFrame, fields: Sequence[Typed], keep: Sequence[str] = ()) -> DataFrame:
    """Types every field and adds ``_errors``: the names of fields whose non-empty cell did
    not parse, comma-separated (empty when all parsed).  A cell that feeds several fields
    fails all of them.  The errors are told from the parsed values in a second ``select``,
    so that every cell is parsed once."""
    outs, given, failures = [], {}, {}
    for t in fields:
        if t.raw is None:
            outs.append(F.lit(None).cast(_spark_type(t.kind)).alias(t.name))
            continue
        raw = col(t.raw) if isinstance(t.raw, str) else t.raw
        outs.append(_parse(t, raw).alias(t.name))
        if t.kind != "text" and t.counts_failure and not t.name.startswith("_"):
            # Fields of one raw column share a key; an expression stands for itself.
            key = t.raw if isinstance(t.raw, str) else t.name
            given.setdefault(key, raw.isNotNull().alias(f"_given_{len(given)}"))
            failures.setdefault(key, []).append(t.name)
    parsed = df.select(*outs, *[col(k) for k in keep], *given.values())
    failed = []
    for i, names in enumerate(failures.values()):
        empty = reduce(or_, [col(n).isNull() for n in names])
        failed.append(F.when(F.col(f"_given_{i}") & empty, F.lit(",".join(names))))
    errors = F.concat_ws(",", *failed) if failed else F.lit("")
    return parsed.select(*[col(t.name) for t in fields], *[col(k) for k in keep], errors.alias("_errors"))


NO_ERRORS = ""


def has_errors(c: Column | str = "_errors") -> Column:
    """True for a row whose ``_errors`` lists a field that did not parse."""
    c = F.col(c) if isinstance(c, str) else c
    return c != F.lit(NO_ERRORS)


def _spark_type(kind: str) -> str:
    return {"long": "bigint", "double": "double", "rate": "double", "minutes": "double", "date": "date",
            "money_prefixed": "double", "money": "double"}.get(kind, "string")


def contract_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """The declared output columns only, in order (drops helper columns such as ``_errors``)."""
    return select_columns(df, names)


def snake_case_key(name: str) -> str:
    return re.sub(r"[^0-9a-z]", "", name.lower())
