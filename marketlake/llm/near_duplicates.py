"""Near-duplicate texts: a join on the Jaccard similarity of their five-word shingles.

A forest of prefix tries over MinHash signatures finds candidates.  Two texts meet in one of
``TREES`` tries where they share a prefix, which is just so short that two texts at the least
similarity meet in some trie with the target recall.  Small groups under one prefix are compared
pair by pair on their words.  Texts of crowded groups that overlap form a family; a family is cut
into blocks, and every block is compared with every other in a task of its own, which returns a
count and a root for each text instead of the pairs.  Links are then joined into classes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from marketlake.llm.common import corpus_table, small_or_shuffled, stored
from marketlake.llm.sharding import NUMBER, numbered_rows

SHINGLE, TREES, LONGEST = 5, 20, 8
#: Texts under one prefix that are still compared pair by pair.
SMALL_GROUP = 12
#: Texts of a family in one block, and shingles compared at a time.
BLOCK, SLICE = 256, 4096
ID, KEY, NORMAL = "_near_id", "_near_key", "_near_text"

_random = np.random.default_rng(7)
_FACTORS = _random.integers(0, 1 << 32, TREES * LONGEST, np.uint64).astype(np.uint32) | np.uint32(1)
_ADDENDS = _random.integers(0, 1 << 32, TREES * LONGEST, np.uint64).astype(np.uint32)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def prefix_lengths(similarity: float, recall: float) -> list[int]:
    """Prefix lengths that reach the recall, longest first; 1 if none does."""
    return [n for n in range(LONGEST, 0, -1) if 1 - (1 - similarity**n) ** TREES >= recall] or [1]


def normal_text(text: Column) -> Column:
    """Lower-case words of ASCII letters, digits and all characters beyond ASCII, by single spaces."""
    return F.btrim(F.regexp_replace(F.lower(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))


def _mixed(codes: np.ndarray) -> np.ndarray:
    """A number for each shingle of the words with these ``codes``."""
    mixed = np.zeros(max(1, len(codes) - SHINGLE + 1), np.uint64)
    for i in range(min(SHINGLE, len(codes))):
        mixed = (mixed + codes[i : i + len(mixed)]) * _MIX
        mixed ^= mixed >> np.uint64(29)
    return mixed


def _signature(words: list[str], values: int) -> np.ndarray:
    mixed = _mixed(np.fromiter((zlib.crc32(w.encode("utf-8", "surrogatepass")) for w in words), np.uint64, len(words)))
    hashes = (mixed >> np.uint64(32)).astype(np.uint32)
    least = np.full(values, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(hashes), 512):
        np.minimum(least, (np.multiply.outer(hashes[i : i + 512], _FACTORS[:values]) + _ADDENDS[:values]).min(axis=0), out=least)
    return least


def _prefix_hashes(length: int):
    @F.pandas_udf("array<bigint>")
    def prefixes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            out = []
            for text in texts:
                tries = _signature(text.split(" "), TREES * length).reshape(TREES, length).astype(np.uint64)
                state = np.arange(TREES, dtype=np.uint64)
                for depth in range(length):
                    state = (state ^ tries[:, depth]) * _MIX
                    state ^= state >> np.uint64(31)
                out.append(state.view(np.int64).tolist())
            yield pd.Series(out)

    return prefixes


def _candidates(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs of text numbers (``a`` < ``b``) that meet in the forest, and the ``family`` of each
    text in a crowded group; pairs inside a family are left out.  ``texts``: number and ``prefixes``.

    A prefix hash also tells its tree."""
    rows = texts.select(NUMBER, F.explode("prefixes").alias("prefix"))
    groups = rows.groupBy("prefix").agg(F.count("*").alias("n"), F.min(NUMBER).alias("leader"), F.max(NUMBER).alias("other"))
    groups = stored(groups.filter("n > 1"), "near_groups")
    members = stored(rows.join(groups.filter("n > 2").select("prefix", "n", "leader"), "prefix"), "near_members")
    small = members.filter(F.col("n") <= SMALL_GROUP)
    pairs = groups.filter("n = 2").select(F.col("leader").alias("a"), F.col("other").alias("b"))
    pairs = pairs.union(small.select("prefix", F.col(NUMBER).alias("a")).join(
        small.select("prefix", F.col(NUMBER).alias("b")), "prefix").filter("a < b").select("a", "b")).distinct()
    crowded = members.filter((F.col("n") > SMALL_GROUP) & (F.col(NUMBER) != F.col("leader")))
    under = components(crowded.select(F.col(NUMBER).alias("a"), F.col("leader").alias("b")).distinct())
    families = stored(under.union(under.select("b", "b").distinct()).toDF(NUMBER, "family"), "near_families")
    known = small_or_shuffled(families)
    pairs = pairs.join(known.toDF("a", "family_a"), "a", "left").join(known.toDF("b", "family_b"), "b", "left")
    return pairs.filter(F.coalesce(F.col("family_a") != F.col("family_b"), F.lit(True))).select("a", "b"), families


def _shingle_numbers(text: str) -> np.ndarray:
    """The distinct shingles of a normal text as 64-bit hashes."""
    words = text.split(" ")
    return np.unique(_mixed(np.fromiter((xxhash.xxh3_64_intdigest(w.encode("utf-8", "surrogatepass")) for w in words), np.uint64, len(words))))


def shared_counts(ones: list[np.ndarray], others: list[np.ndarray]) -> np.ndarray:
    """How many numbers each of ``ones`` shares with each of ``others`` (sets as sorted arrays).

    Sums up products of 0/1 matrices, a slice of the numbers found on both sides at a time."""
    both = np.intersect1d(np.concatenate(ones), np.concatenate(others))
    counts = np.zeros((len(ones), len(others)), np.float32)

    def places(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        values, rows = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(x) for x in sets])
        at = np.minimum(np.searchsorted(both, values), len(both) - 1)
        found = both[at] == values
        order = np.argsort(at[found], kind="stable")
        return rows[found][order], at[found][order]

    if len(both):
        sides = [places(ones), places(others)]
        for start in range(0, len(both), SLICE):
            slices = []
            for (rows, at), n in zip(sides, counts.shape, strict=True):
                part = slice(*np.searchsorted(at, [start, start + SLICE]))
                slices.append(np.zeros((n, min(SLICE, len(both) - start)), np.float32))
                slices[-1][rows[part], at[part] - start] = 1
            counts += slices[0] @ slices[1].T
    return counts.astype(np.float64)


def _family_links(families: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """For each text (``a``) of a family, the links counted in one pair of blocks (``n``) and the
    least text that they connect it with there (``b``); ``texts``: number and normal text."""
    def compare(key: tuple, cell: pd.DataFrame) -> pd.DataFrame:
        _, first, second = key
        sides = [cell[cell["block"] == block] for block in (first, second)]
        if not (len(sides[0]) and len(sides[1])):
            return pd.DataFrame({"a": [], "b": [], "n": []}, dtype="int64")
        sets = [[_shingle_numbers(text) for text in side[NORMAL]] for side in sides]
        sizes = [np.array([len(x) for x in side]) for side in sets]
        both = shared_counts(*sets)
        near = both / (np.add.outer(*sizes) - both) >= similarity
        (ones, others), last = [side[NUMBER].to_numpy() for side in sides], np.iinfo(np.int64).max
        root, other_root, before = ones, others, None
        while before is None or (before != root).any():
            before = root
            other_root = np.minimum(other_root, np.where(near, root[:, None], last).min(axis=0))
            root = np.minimum(root, np.where(near, other_root, last).min(axis=1))
        # Within one block every text also meets itself.
        found = pd.DataFrame({"a": ones, "b": root, "n": near.sum(axis=1) - (first == second)})
        if first != second:
            found = pd.concat([found, pd.DataFrame({"a": others, "b": other_root, "n": near.sum(axis=0)})])
        return found[found["n"] > 0]

    sizes = families.groupBy("family").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = families.join(sizes, "family").withColumn("block", F.pmod(F.xxhash64(NUMBER), "blocks").cast("int"))
    cells = texts.join(small_or_shuffled(stored(dealt, "near_blocks")), NUMBER).withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cells = cells.select("family", F.least("block", "with").alias("first"), F.greatest("block", "with").alias("second"), "block", NUMBER, NORMAL)
    return cells.groupBy("family", "first", "second").applyInPandas(compare, "a bigint, b bigint, n bigint")


def shingles(text: str) -> frozenset[tuple[str, ...]]:
    words = text.split(" ")
    return frozenset(zip(*(words[i:] for i in range(min(SHINGLE, len(words)))), strict=False))


@F.pandas_udf(DoubleType())
def similarity_of(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    """Jaccard similarity of the shingle sets of two normal texts."""
    known = lru_cache(maxsize=64)(shingles)
    for ones, others in batches:
        out = []
        for one, other in zip(ones, others, strict=True):
            a, b = known(one), known(other)
            both = len(a & b)
            out.append(both / (len(a) + len(b) - both))
        yield pd.Series(out, dtype="float64")


def components(links: DataFrame) -> DataFrame:
    """Each linked key (``a``) other than the least of its component, with that least key (``b``).

    Alternates two steps that hang neighbours on their least common neighbour, until nothing
    changes; each step is a grouped minimum and a join, so a key with many links is no burden."""
    def digest(df: DataFrame):
        return df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    links, before = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("m", "a"))
        hung = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = hung.groupBy("a").agg(F.min("b").alias("m"))
        under = hung.join(least, "a").filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = stored(under.union(least.select("a", F.col("m").alias("b"))).distinct(), "near_components")
        now = digest(links)
        if now == before:
            return links
        before = now


def near_duplicate_classes(rows: DataFrame, similarity: float = 0.8, recall: float = 0.999) -> DataFrame:
    """``_near_id``, ``class_id`` (least id of the class) and ``n_links`` for ``_near_id``, ``text``.

    ``n_links`` counts the other texts that are similar to the document's text.  Texts of equal
    words are one text.  A text without words (null, empty, only
    punctuation) is like no other; its class is its own.  A null id counts only where its class
    has no other."""
    normal = normal_text(F.col("text"))
    words = stored(rows.select(ID, F.unhex(F.md5(normal)).alias(KEY), F.coalesce(normal != "", F.lit(False)).alias("has_words")), "near_keys")
    length = prefix_lengths(similarity, recall)[0]
    texts = rows.select(normal.alias(NORMAL)).filter(F.col(NORMAL) != "")
    texts = texts.withColumn(KEY, F.unhex(F.md5(NORMAL)))
    signed = texts.select(KEY, _prefix_hashes(length)(NORMAL).alias("prefixes")).groupBy(KEY).agg(F.first("prefixes").alias("prefixes"))
    signed = numbered_rows(stored(signed, "near_signatures"))[0]
    pairs, families = _candidates(signed)
    pairs = stored(pairs, "near_pairs")
    wanted = pairs.select(F.col("a").alias(NUMBER)).union(pairs.select("b")).union(families.select(NUMBER)).distinct()
    wanted = stored(signed.select(KEY, NUMBER).join(wanted, NUMBER, "left_semi"), "near_wanted")
    some = texts.join(small_or_shuffled(wanted), KEY).groupBy(NUMBER).agg(F.first(NORMAL).alias(NORMAL))
    some = stored(some, "near_texts")
    compared = pairs.join(some.select(F.col(NUMBER).alias("a"), F.col(NORMAL).alias("one")), "a").join(
        some.select(F.col(NUMBER).alias("b"), F.col(NORMAL).alias("other")), "b")
    links = stored(compared.filter(similarity_of("one", "other") >= similarity).select("a", "b"), "near_links")
    inside = stored(_family_links(families, some, similarity), "near_family_links")
    counts = links.select("a", F.lit(1).alias("n")).union(links.select("b", F.lit(1))).union(inside.select("a", "n"))
    degree = counts.groupBy(F.col("a").alias(NUMBER)).agg(F.sum("n").alias("n_links"))
    root = components(links.union(inside.filter("a != b").select("a", "b"))).select(F.col("a").alias(NUMBER), F.col("b").alias("root"))
    linked = wanted.join(degree, NUMBER).join(root, NUMBER, "left").select(
        KEY, F.coalesce("root", NUMBER).cast("string").cast("binary").alias("root"), "n_links")
    own = words.filter("has_words").join(linked, KEY, "left").select(
        ID, F.coalesce("root", KEY).alias("root"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    least = own.groupBy("root").agg(F.min(ID).alias("class_id"))
    alone = words.filter("not has_words").select(ID, F.col(ID).alias("class_id"), F.lit(0).cast("bigint").alias("n_links"))
    return own.join(least, "root").select(ID, "class_id", "n_links").union(alone)


def one_of_each_class(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` with the first row of every class of near duplicates; all columns are kept."""
    rows, _ = numbered_rows(docs)
    classes = near_duplicate_classes(rows.select(F.col(NUMBER).alias(ID), "text"), similarity)
    later = stored(classes.filter(F.col(ID) != F.col("class_id")).select(F.col(ID).alias(NUMBER)), "near_later_copies")
    return rows.join(later, NUMBER, "left_anti").select(*docs.columns)


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Each document's class of near duplicates, as the least document id in it, and its links."""
    docs = corpus_table(spark, root, "documents").select(F.col("doc_id").alias(ID), "text")
    return near_duplicate_classes(docs).withColumnRenamed(ID, "doc_id")
