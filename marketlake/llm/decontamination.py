"""Finding and removing benchmark passages in training documents.

Benchmark items are cut into windows of 13 words (an item of fewer words is one window).  The
set of windows goes to every executor; each document's words are scanned against it once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import corpus_table

WINDOW = 13
#: Benchmark text held by an executor at once; a larger benchmark is scanned in several blocks.
BLOCK_BYTES = 32 << 20
HITS = "_decontamination_hits"
HIT_TYPE = "spans array<struct<first: int, last: int>>, items array<string>, n_words bigint, rest string"

#: ASCII letters in lower case; every other ASCII character but digits separates words.
_FOLD = bytes(c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))
_WORD = re.compile(rb"[^ ]+")


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


class WindowSet:
    """Hashes of the word windows of benchmark items, sorted by length, for exact lookups.

    A window is kept as its hash, its place among all benchmark words and its item: some 20 bytes.
    A hash that is found counts only if the words at its place are the same."""

    def __init__(self, items: list[tuple[str | None, str | None]]):
        self.ids: dict[bytes, int] = {}
        self.items = [item for item, _ in items]
        texts = [np.array([self.ids.setdefault(w, len(self.ids) + 1) for w in words_of(text)], np.int32) for _, text in items]
        self.words = np.concatenate([*texts, np.zeros(0, np.int32)])
        sizes = np.array([len(t) for t in texts], np.int64)
        firsts = np.cumsum(sizes) - sizes
        #: Window length -> hashes, places and items of its windows.
        self.windows: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        for size in np.unique(np.minimum(sizes, WINDOW)).tolist():
            if not size:
                continue
            of_size = np.flatnonzero(np.minimum(sizes, WINDOW) == size)
            counts = sizes[of_size] - size + 1
            item = np.repeat(of_size, counts).astype(np.int32)
            place = np.arange(counts.sum()) + np.repeat(firsts[of_size] - np.cumsum(counts) + counts, counts)
            found = self._hashes(self.words, place, size)
            order = np.lexsort((item, found))
            found, place, item = found[order], place[order], item[order]
            # A window that an item repeats is kept once, unless another shares its hash.
            new = np.ones(len(found), bool)
            new[1:] = (found[1:] != found[:-1]) | (item[1:] != item[:-1]) | ~self._same(self.words, place[1:], place[:-1], size)
            self.windows[size] = found[new], place[new], item[new]

    @staticmethod
    def _hashes(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
        found = np.zeros(len(starts), np.uint64)
        for i in range(size):
            found = (found ^ words[starts + i].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            found ^= found >> np.uint64(29)
        return found

    def _same(self, words: np.ndarray, starts: np.ndarray, places: np.ndarray, size: int) -> np.ndarray:
        same = np.ones(len(starts), bool)
        for i in range(size):
            same &= words[starts + i] == self.words[places + i]
        return same

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word ranges (last excluded) covered by windows, merged, and the items they are of."""
        numbers = np.fromiter(map(self.ids.get, words, repeat(0)), np.int32, len(words))
        known = np.concatenate(([0], np.cumsum(numbers != 0)))
        spans, items = [], set()
        for size, (hashes, places, of_item) in self.windows.items():
            if len(words) < size:
                continue
            starts = np.flatnonzero(known[size:] - known[:-size] == size)
            wanted = self._hashes(numbers, starts, size)
            first = np.searchsorted(hashes, wanted)
            hit = np.flatnonzero(hashes[first.clip(max=len(hashes) - 1)] == wanted)
            if not len(hit):
                continue
            starts, first = starts[hit], first[hit]
            counts = np.searchsorted(hashes, wanted[hit], "right") - first
            at = np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)
            starts = np.repeat(starts, counts)
            same = self._same(numbers, starts, places[at], size)
            spans += [(i, i + size) for i in np.unique(starts[same]).tolist()]
            items.update(self.items[i] for i in np.unique(of_item[at[same]]).tolist())
        return merged(spans), items - {None}


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def without_words(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the words of ``spans`` and what stands between them."""
    raw = text.encode("utf-8", "surrogatepass")
    places = [m.span() for m in _WORD.finditer(raw.translate(_FOLD))]
    out, at = [], 0
    for first, last in spans:
        out.append(raw[at : places[first][0]])
        at = places[last - 1][1]
    return b"".join([*out, raw[at:]]).decode("utf-8", "surrogatepass")


def _scan(docs: DataFrame, items: list[tuple[str | None, str | None]]) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(WindowSet(items))

    @F.pandas_udf(HIT_TYPE)
    def scan(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
        windows = shared.value
        for texts, earlier in batches:
            rows = []
            for text, spans, found in zip(texts, earlier["spans"], earlier["items"], strict=True):
                words = words_of(text)
                new, names = windows.find(words)
                if new or len(spans):
                    new = merged([*new, *((s["first"], s["last"]) for s in spans)])
                    rows.append((new, sorted(names.union(found)), len(words), without_words(text, new)))
                else:
                    rows.append(([], [], len(words), None))
            yield pd.DataFrame(rows, columns=["spans", "items", "n_words", "rest"])

    return docs.withColumn(HITS, scan("text", HITS))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with the benchmark passages found in each text.

    Adds ``n_words``, ``n_hit`` (words inside a window), ``hit_items`` (sorted item ids),
    ``contaminated`` (at least one word in twenty is hit) and ``clean_text`` (the text without
    its hit words).  A null or empty text has no words; items without words match nothing.
    Repeated rows are judged alike.  Input columns of these names are replaced."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    found = docs.withColumn(HITS, F.expr(f"from_json('{{\"spans\": [], \"items\": [], \"n_words\": 0}}', '{HIT_TYPE}')"))
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block) if blocks > 1 else items
        found = _scan(found, [tuple(row) for row in part.collect()])
    n_hit = F.aggregate(F.col(HITS)["spans"], F.lit(0).cast("bigint"), lambda n, s: n + s["last"] - s["first"])
    found = found.withColumns({
        "n_words": F.col(HITS)["n_words"], "n_hit": n_hit, "hit_items": F.col(HITS)["items"],
        "clean_text": F.coalesce(F.col(HITS)["rest"], "text"),
    }).drop(HITS)
    return found.withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def decontaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without contaminated documents, and without the benchmark passages in others.

    Keeps the columns of ``docs``; ``n_chars``, where present, follows the new text."""
    columns = {"text": F.when(F.col("n_hit") > 0, F.col("clean_text")).otherwise(F.col("text"))}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.when(F.col("n_hit") > 0, F.char_length("clean_text").cast("bigint")).otherwise(F.col("n_chars"))
    return benchmark_hits(docs, benchmark).filter(~F.col("contaminated")).withColumns(columns).select(*docs.columns)


def benchmark_hits_job(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark words and items found in each document."""
    docs = corpus_table(spark, root, "documents").select("doc_id", "text")
    return benchmark_hits(docs, corpus_table(spark, root, "benchmark")).select(
        "doc_id", "n_words", "n_hit", F.size("hit_items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"), "contaminated",
    )
