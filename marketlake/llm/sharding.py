"""Reproducible shuffle of a corpus into shards, without moving a row.

Every row gets a global number (its file's offset plus its position in the file).  A keyed
Feistel network permutes the numbers 0..n-1; the permuted number alone tells the shard
(remainder) and the slot in it (quotient).  So any row's place can be computed, shard sizes
differ by one row at most, and no key or group of copies can make a shard larger.
"""

from __future__ import annotations

import math

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.common import corpus_table, small_or_shuffled, stored

FILE, ROW, NUMBER, LEFT, RIGHT = ("_shard_file", "_shard_row", "_shard_number", "_shard_left", "_shard_right")
ROUNDS = 4
#: A number that leaves 0..n-1 is permuted again.  Fewer than sqrt(n) numbers lie outside, so a
#: walk longer than this does not happen; should it, the job stops rather than misplace a row.
LONGEST_WALK = 64


def _located(docs: DataFrame) -> DataFrame:
    place = docs.metadataColumn("_metadata")
    return docs.withColumns({FILE: place["file_path"], ROW: place["row_index"]})


def _files(located: DataFrame) -> DataFrame:
    return located.groupBy(FILE).agg(F.count("*").alias("n"), F.max(ROW).alias("last"), F.sum(ROW).alias("total"))


def numbered_rows(docs: DataFrame) -> tuple[DataFrame, int]:
    """``docs`` with a gapless global row number in ``_shard_number``, and the row count.

    Files count in the order of their paths.  A frame that is not made of whole Parquet files
    (filtered, joined or built in memory) is written to the shared work folder first."""
    whole = (F.col("last") == F.col("n") - 1) & (F.col("total") == F.expr("n * (n - 1) div 2"))
    try:
        located = _located(docs)
        count, complete = _files(located).agg(F.sum("n"), F.bool_and(whole)).first()
    except AnalysisException:
        complete, count = False, None
    if complete is False:
        located = _located(stored(docs, "rows_to_shard"))
        count = _files(located).agg(F.sum("n")).first()[0]
    before = Window.orderBy(FILE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = _files(located).select(FILE, F.coalesce(F.sum("n").over(before), F.lit(0)).alias(NUMBER))
    # A number per file: sent to all tasks, so that no text is shuffled by its file.
    rows = located.join(small_or_shuffled(stored(offsets, "row_offsets")), FILE).withColumn(NUMBER, F.col(NUMBER) + F.col(ROW))
    return rows.drop(FILE, ROW), count or 0


def _round(half: Column, other: Column, size: int, seed: int, step: int) -> Column:
    return F.pmod(half + F.pmod(F.xxhash64(other, F.lit(seed), F.lit(step)), F.lit(size)), F.lit(size))


def permuted(df: DataFrame, number: str, count: int, seed: int) -> DataFrame:
    """``df`` with the column ``number`` (0..count-1) replaced by its keyed permutation.

    The two halves of the network live in 0..a-1 and 0..b-1 with a*b just above ``count``."""
    a = max(1, math.isqrt(max(count - 1, 0)) + 1)
    b = max(1, -(-count // a))
    df = df.withColumns({LEFT: F.expr(f"{number} div {b}L"), RIGHT: F.col(number) % F.lit(b)})
    for step in range(ROUNDS):
        df = df.withColumn(LEFT, _round(F.col(LEFT), F.col(RIGHT), a, seed, 2 * step))
        df = df.withColumn(RIGHT, _round(F.col(RIGHT), F.col(LEFT), b, seed, 2 * step + 1))

    def again(value: Column) -> Column:
        left, right = F.floor(value / F.lit(b)), value % F.lit(b)
        for step in range(ROUNDS):
            left = _round(left, right, a, seed, 2 * step)
            right = _round(right, left, b, seed, 2 * step + 1)
        return left * F.lit(b) + right

    first = F.col(LEFT) * F.lit(b) + F.col(RIGHT)
    outside = a * b - count
    if outside > 0:
        steps = F.sequence(F.lit(1), F.lit(min(outside, LONGEST_WALK)))
        walked = F.aggregate(steps, first, lambda v, _: F.when(v >= count, again(v)).otherwise(v))
        first = F.when(first < count, first).otherwise(walked)
    df = df.withColumn(number, first).drop(LEFT, RIGHT)
    lost = F.raise_error(F.lit("a row number did not return into range")).cast("bigint")
    return df.withColumn(number, F.when(F.col(number) < count, F.col(number)).otherwise(lost)) if outside > LONGEST_WALK else df


def shuffled_shards(docs: DataFrame, shards: int = 24, seed: int = 17) -> DataFrame:
    """``docs`` with ``shard`` (0..shards-1) and ``slot`` (0.. without gaps in each shard).

    Shard sizes differ by one row at most.  Nulls, empty texts and repeated rows are rows like
    any other; an empty table stays empty.  Input columns named ``shard`` or ``slot`` are
    replaced."""
    rows, count = numbered_rows(docs)
    number = F.col(NUMBER)
    placed = permuted(rows, NUMBER, count, seed)
    return placed.withColumns({
        "shard": (number % F.lit(shards)).cast("int"), "slot": F.expr(f"{NUMBER} div {int(shards)}L"),
    }).drop(NUMBER)


def write_shards(docs: DataFrame, path: str, shards: int = 24, seed: int = 17) -> None:
    """Write the shards as folders ``shard=N`` under ``path``, rows in slot order."""
    placed = shuffled_shards(docs, shards, seed)
    placed.repartition(shards, "shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def shard_digest(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Each document's place with its size in bytes and the checksum of its text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return shuffled_shards(docs.select("doc_id", "text"), shards).select(
        "doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def shard_documents_job(spark: SparkSession, root: str) -> DataFrame:
    return shard_digest(corpus_table(spark, root, "documents"))
