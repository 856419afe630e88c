"""Joins whose frequent keys are spread over many tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEFT, RIGHT = ("_left_part", "_left_parts"), ("_right_part", "_right_parts")
#: Rows of one key on one side that a task joins; more are dealt to several.
MOST_ROWS = 100_000


def frequent_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], most_rows: int) -> DataFrame:
    """Keys of both sides with more than ``most_rows`` rows on either, and into how many parts
    each side's rows go.  There are at most the rows of both sides by ``most_rows`` of them."""
    def counted(df: DataFrame, parts: str) -> DataFrame:
        return df.groupBy(*keys).agg(F.ceil(F.count("*") / most_rows).cast("int").alias(parts))

    return counted(left, LEFT[1]).join(counted(right, RIGHT[1]), list(keys)).where(F.greatest(LEFT[1], RIGHT[1]) > 1)


def parted(df: DataFrame, frequent: DataFrame, keys: Sequence[str], own: tuple[str, str], other: tuple[str, str]) -> DataFrame:
    """The rows of frequent keys, each in one part of its own side and copied for every part of
    the other.  The part follows from the row's values, so that a repeated task deals alike."""
    row = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])
    found = df.join(F.broadcast(frequent), list(keys)).withColumn(own[0], F.pmod(row, F.col(own[1])).cast("int"))
    return found.withColumn(other[0], F.explode(F.sequence(F.lit(0), F.col(other[1]) - 1))).drop(own[1], other[1])


def spread_left_join(left: DataFrame, right: DataFrame, keys: Sequence[str], most_rows: int = MOST_ROWS) -> DataFrame:
    """``left.join(right, keys, "left")``, with the rows of frequent keys spread over tasks.

    Keys are counted first.  Rows of a frequent key are dealt into parts on both sides, and each
    part meets each part of the other side once; all other rows join as usual."""
    frequent = frequent_keys(left, right, keys, most_rows).checkpoint(eager=True)
    if frequent.isEmpty():
        return left.join(right, list(keys), "left")
    apart = parted(left, frequent, keys, LEFT, RIGHT).join(parted(right, frequent, keys, RIGHT, LEFT), [*keys, LEFT[0], RIGHT[0]])
    few = F.broadcast(frequent.select(*keys))
    rest = left.join(few, list(keys), "left_anti").join(right.join(few, list(keys), "left_anti"), list(keys), "left")
    return rest.unionByName(apart.drop(LEFT[0], RIGHT[0]))
