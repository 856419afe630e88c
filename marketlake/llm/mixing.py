"""Mixing sources to target weights by temperature.

A source's share of all tokens p becomes the weight p**t / sum(p**t).  The exponent t between 0
(all sources equal) and 1 (as found) is the smallest that keeps the entropy of the weights at or
under its target and repeats no source more often than allowed.  The largest source is read
once and smaller ones more often, so no document is lost: whole epochs first, then a last one
that visits the source's blocks in a keyed order until its token budget is spent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.common import corpus_table, small_or_shuffled, stored

SOURCE, DRAW, BLOCK, TOKENS, COPIES = "_mix_source", "_mix_draw", "_mix_block", "_mix_tokens", "_mix_copies"
#: A source is cut into 2**14 blocks of documents by hash, so that even one that holds a third
#: of the corpus is counted and cut in small pieces.
BLOCK_BITS = 14


def token_count(text: Column) -> Column:
    """Tokens of a text: its runs of characters other than white space."""
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    return F.when(trimmed != "", F.size(F.split(trimmed, r"[\x20\x09-\x0D]+"))).otherwise(0).cast("bigint")


def _exponent(shares: Column, entropy: float, repetition: float) -> Column:
    """The smallest exponent that meets both limits, by 40 bisections."""
    largest, smallest = F.array_max(shares), F.array_min(shares)
    goal = F.log(F.size(shares).cast("double")) * F.lit(entropy)

    def total(value) -> Column:
        return F.aggregate(shares, F.lit(0.0), lambda acc, p: acc + value(p))

    def narrower(span: Column, _: Column) -> Column:
        t = (span["low"] + span["high"]) / 2
        mass = total(lambda p: F.pow(p, t))
        found = F.log(mass) - t * total(lambda p: F.pow(p, t) * F.log(p)) / mass
        fits = (found <= goal) & (F.pow(largest / smallest, 1 - t) <= repetition)
        return F.when(fits, F.struct(span["low"].alias("low"), t.alias("high"))).otherwise(
            F.struct(t.alias("low"), span["high"].alias("high")))

    start = F.struct(F.lit(0.0).alias("low"), F.lit(1.0).alias("high"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(40)), start, narrower)["high"]


def source_weights(tokens: DataFrame, entropy: float = 0.98, repetition: float = 4.0) -> DataFrame:
    """Weights and epochs for ``tokens`` (``_mix_source``, ``_mix_tokens``; one row a source).

    ``entropy`` is a share of the greatest possible one.  Sources without tokens are left out.
    One row gathers the shares of all sources: eight bytes for each source."""
    full = tokens.filter(F.col(TOKENS) > 0)
    mix = full.agg(F.collect_list(F.col(TOKENS).cast("double")).alias("counts")).withColumn(
        "all", F.aggregate("counts", F.lit(0.0), lambda a, b: a + b)
    ).withColumn("shares", F.transform("counts", lambda c: c / F.col("all"))).withColumn(
        "exponent", _exponent(F.col("shares"), entropy, repetition)
    ).select("all", "exponent", F.array_max("shares").alias("largest"),
             F.aggregate("shares", F.lit(0.0), lambda a, p: a + F.pow(p, F.col("exponent"))).alias("mass"))
    share = F.col(TOKENS) / F.col("all")
    return full.join(F.broadcast(mix)).select(
        SOURCE, TOKENS, share.alias("share"), (F.pow(share, F.col("exponent")) / F.col("mass")).alias("weight"),
        F.greatest(F.pow(F.col("largest") / share, 1 - F.col("exponent")), F.lit(1.0)).alias("epochs"))


def mixed_sources(docs: DataFrame, entropy: float = 0.98, repetition: float = 4.0, seed: int = 29) -> DataFrame:
    """``docs`` repeated to the target weights, with ``epoch`` (1, 2, ...) and ``weight``.

    Every document occurs at least once, none more than ``repetition`` times (rounded up).  A
    null source is a source of its own; documents without words, and sources without any,
    follow at no cost (weight 0 for the latter).  Rows equal in id, source and text share one
    draw in the last epoch.  Input columns named ``epoch`` or ``weight`` are replaced."""
    draw = F.xxhash64(F.lit(seed), "source", "doc_id", "text")
    rows = docs.drop("epoch", "weight").withColumns({SOURCE: F.col("source"), DRAW: draw})
    rows = rows.withColumn(BLOCK, F.shiftrightunsigned(DRAW, 64 - BLOCK_BITS))
    blocks = stored(rows.groupBy(SOURCE, BLOCK).agg(F.sum(token_count(F.col("text"))).alias(TOKENS)), "mixing_blocks")
    weights = source_weights(blocks.groupBy(SOURCE).agg(F.sum(TOKENS).alias(TOKENS)), entropy, repetition)
    weights = stored(weights, "mixing_weights")

    # The last epoch: blocks in keyed order; the one in which the budget ends is cut by draw.
    order = Window.partitionBy("b." + SOURCE).orderBy("place", BLOCK).rowsBetween(Window.unboundedPreceding, 0)
    budget = weights.select(SOURCE, "weight", F.floor("epochs").alias("whole"),
                            ((F.col("epochs") - F.floor("epochs")) * F.col(TOKENS)).cast("bigint").alias("budget"))
    same = F.col("b." + SOURCE).eqNullSafe(F.col("w." + SOURCE))
    visited = blocks.alias("b").join(budget.alias("w"), same).withColumn("place", F.xxhash64(F.lit(seed), BLOCK)).select(
        "b." + SOURCE, BLOCK, "budget", F.col(TOKENS), F.sum(TOKENS).over(order).alias("spent"))
    visited = visited.filter(F.col("spent") - F.col(TOKENS) < F.col("budget"))
    cut = visited.filter(F.col("spent") > F.col("budget")).withColumn("left", F.col("budget") - F.col("spent") + F.col(TOKENS))
    # One row per source at most: sent to all tasks, so that no text is shuffled to find its block.
    cut = small_or_shuffled(stored(cut, "mixing_cut"))
    one_block = F.col("r." + SOURCE).eqNullSafe(F.col("c." + SOURCE)) & (F.col("r." + BLOCK) == F.col("c." + BLOCK))
    inside = rows.alias("r").join(cut.alias("c"), one_block).groupBy("c." + SOURCE, "c." + BLOCK, "left", DRAW).agg(
        F.sum(token_count(F.col("text"))).alias(TOKENS))
    run = Window.partitionBy(SOURCE, BLOCK).orderBy(DRAW).rowsBetween(Window.unboundedPreceding, 0)
    last = inside.withColumn("spent", F.sum(TOKENS).over(run)).filter(F.col("spent") <= F.col("left")).groupBy(SOURCE, BLOCK).agg(
        F.max(DRAW).alias("last"))
    whole_blocks = visited.filter(F.col("spent") <= F.col("budget")).select(SOURCE, BLOCK, F.lit((1 << 63) - 1).alias("last"))
    limits = stored(whole_blocks.unionByName(last), "mixing_last_epoch")

    def on(right: str, *more: Column) -> Column:
        found = F.col("r." + SOURCE).eqNullSafe(F.col(f"{right}.{SOURCE}"))
        for condition in more:
            found &= condition
        return found

    extra = F.coalesce((F.col("r." + DRAW) <= F.col("l.last")).cast("int"), F.lit(0))
    return (
        rows.alias("r")
        .join(budget.alias("w"), on("w"), "left")
        .join(limits.alias("l"), on("l", F.col("r." + BLOCK) == F.col("l." + BLOCK)), "left")
        .select("r.*", F.coalesce("w.weight", F.lit(0.0)).alias("weight"),
                (F.coalesce("w.whole", F.lit(1)) + extra).cast("int").alias(COPIES))
        .withColumn("epoch", F.explode(F.sequence(F.lit(1), F.col(COPIES))))
        .drop(SOURCE, DRAW, BLOCK, COPIES)
    )


def mix_sources_job(spark: SparkSession, root: str) -> DataFrame:
    """Which documents each epoch of the mixture reads, with their source's weight."""
    return mixed_sources(corpus_table(spark, root, "documents")).select("doc_id", "source", "epoch", "weight")
