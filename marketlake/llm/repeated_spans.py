"""Removal of passages that occurred before, anywhere in the corpus, to the byte.

Every string of 100 bytes that also starts earlier is removed.  Comparing all strings of 100
bytes would take many times the corpus in memory and on disk.  Instead each one is assigned to
an anchor, the 24-byte piece in it with the least hash.  Equal strings have equal anchors, and
neighbouring strings mostly share one, so that one row stands for some 39 of them:

1. Runs of strings with one anchor are compared as wholes.  All copies but the first go.
2. Where an anchor has several different runs, the strings in their first copies are compared
   one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.common import corpus_table, small_or_shuffled, stored

LENGTH, PIECE = 100, 24
#: Single strings are compared in so many turns, which bounds what they take on disk at once.
TURNS = 3
#: The document and the checksum of its text, beside the input's columns.
DOC, CODE = "_span_doc", "_span_code"
#: Texts hashed together, in bytes (a longer text alone).
CHUNK = 1 << 20
BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(BASE, -1, 1 << 64)
_PLACE = np.uint64((1 << 31) - 1)
#: Two hashes, the document, a checksum of its text, and the strings of ``LENGTH`` bytes that start
#: from ``first`` on, ``more`` besides one.  Rows already known to repeat are ``gone``; they have keys
#: of their own, so that those of one frequent passage do not meet in one task.
ROW = "k1 bigint, k2 bigint, doc bigint, code int, first int, more int, gone boolean"
#: Stands for a null document id, so that such rows come first.
NO_ID = -(1 << 63)
_powers = {BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _powers_of(base: int, count: int) -> np.ndarray:
    if len(_powers[base]) < count:
        steps = np.full(count, base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


class Hashes:
    """Hashes of any piece of a byte buffer, from sums over its beginning."""

    def __init__(self, data: bytes):
        codes = np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes * _powers_of(BASE, len(data) + 1)[: len(data)], out=self.sums[1:])

    def of(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[last] - self.sums[first]) * _powers_of(_INVERSE, len(self.sums))[first])


def anchors(hashes: Hashes, size: int) -> np.ndarray:
    """For each string of ``LENGTH`` bytes in the buffer, where its anchor starts."""
    starts = np.arange(size - PIECE + 1)
    values = hashes.of(starts, starts + PIECE) & ~_PLACE | starts.astype(np.uint64)
    width, count = LENGTH - PIECE + 1, size - LENGTH + 1
    padded = np.full(-(-(len(values) + width) // width) * width, np.uint64(0xFFFFFFFFFFFFFFFF))
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return (np.minimum(behind[:count], ahead[width - 1 : width - 1 + count]) & _PLACE).astype(np.int64)


def _earliest(k1, k2, doc, code, first, more) -> pd.DataFrame:
    """All rows; those with the keys of an earlier one here are marked and get other keys."""
    order = np.lexsort((first, code, doc, k2, k1))
    k1, k2, doc, code, first, more = (x[order] for x in (k1, k2, doc, code, first, more))
    again = np.zeros(len(k1), bool)
    again[1:] = (k1[1:] == k1[:-1]) & (k2[1:] == k2[:-1])
    same = np.zeros(len(k1), bool)
    same[1:] = again[1:] & (doc[1:] == doc[:-1]) & (code[1:] == code[:-1]) & (first[1:] == first[:-1])
    k1 = np.where(again, _mixed(doc.astype(np.uint64) * np.uint64(BASE) + first.astype(np.uint64)), k1)
    frame = pd.DataFrame({"k1": k1.view(np.int64), "k2": k2.view(np.int64), "doc": doc, "code": code, "first": first, "more": more, "gone": again})
    return frame[~same]


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[bytes, pd.DataFrame, np.ndarray]]:
    """Texts of some rows as one buffer, the rows, and where each text starts."""
    for batch in batches:
        texts = [(t or "").encode("utf-8", "surrogatepass") for t in batch["text"]]
        ends = np.cumsum([len(t) for t in texts])
        parts = ends // CHUNK
        for part in np.unique(parts):
            at = np.flatnonzero(parts == part)
            data = b"".join(texts[i] for i in at)
            yield data, batch.iloc[at], np.concatenate([[0], np.cumsum([len(texts[i]) for i in at])])


def _runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for data, rows, bounds in _chunks(batches):
        if len(data) < LENGTH:
            continue
        hashes = Hashes(data)
        anchor = anchors(hashes, len(data))
        owner = np.repeat(np.arange(len(rows)), np.diff(bounds))[: len(anchor)]
        inside = np.arange(len(anchor)) + LENGTH <= bounds[owner + 1]
        change = np.flatnonzero((np.diff(anchor) != 0) | (np.diff(owner) != 0) | (np.diff(inside.astype(np.int8)) != 0)) + 1
        first = np.concatenate([[0], change])
        last = np.concatenate([change, [len(anchor)]])
        used = inside[first]
        first, last = first[used], last[used]
        at, of = anchor[first], owner[first]
        shape = _mixed((at - first).astype(np.uint64) * np.uint64(BASE) + (last - first).astype(np.uint64))
        yield _earliest(
            hashes.of(at, at + PIECE), hashes.of(first, last + LENGTH - 1) ^ shape, rows["doc"].to_numpy(np.int64)[of],
            rows["code"].to_numpy(np.int32)[of], (first - bounds[of]).astype(np.int32), (last - first - 1).astype(np.int32))


def _strings(turn: int, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The strings of ``LENGTH`` bytes in the given ``spans`` of texts whose turn it is by the first
    of the two hashes that are their keys."""
    for data, rows, bounds in _chunks(batches):
        first, of = [], []
        for i, spans in enumerate(rows["spans"]):
            for span in spans:
                first.append(np.arange(span["first"], span["last"] - LENGTH + 1) + bounds[i])
                of.append(np.full(len(first[-1]), i))
        first, of = np.concatenate(first), np.concatenate(of)
        hashes = Hashes(data)
        keys = hashes.of(first, first + LENGTH)
        now = keys % np.uint64(TURNS) == turn
        keys, first, of = keys[now], first[now], of[now]
        yield _earliest(
            keys, hashes.of(first, first + LENGTH // 2) >> np.uint64(32), rows["doc"].to_numpy(np.int64)[of],
            rows["code"].to_numpy(np.int32)[of], (first - bounds[of]).astype(np.int32), np.zeros(len(first), np.int32))


def _later(rows: DataFrame) -> DataFrame:
    place = Window.partitionBy("k1", "k2").orderBy("doc", "code", "first")
    return rows.withColumn("later", F.rank().over(place) > 1)


def _spans(rows: DataFrame) -> DataFrame:
    span = F.struct("first", (F.col("first") + F.col("more") + LENGTH).alias("last"))
    return rows.groupBy("doc", "code").agg(F.collect_list(span).alias("spans"))


def without_spans(text: str | None, spans) -> tuple[bytes, int, int]:
    """What is left of a text's bytes, how many were removed and in how many runs."""
    data = (text or "").encode("utf-8", "surrogatepass")
    kept, at, removed, runs = [], 0, 0, 0
    for first, last in sorted((s["first"], s["last"]) for s in (() if spans is None else spans)):
        if last <= at and runs:
            continue
        if first > at or not runs:
            kept.append(data[at:first])
            runs += 1
        removed += last - max(first, at)
        at = last
    return b"".join([*kept, data[at:]]), removed, runs


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with the byte ranges of ``text`` that occurred before in ``repeated_spans``.

    Earlier means in a document of a smaller ``doc_id`` or before in the same one.  Null ids come
    first; different texts of one id are ordered by a checksum, and equal rows are one.  The ranges
    may overlap; the column is null where nothing repeats, as in null and short texts.  An empty table
    stays empty; an input column ``repeated_spans`` is replaced, all others stay."""
    keyed = docs.withColumns({DOC: F.coalesce("doc_id", F.lit(NO_ID)), CODE: F.hash("text")})
    texts = keyed.select(F.col(DOC).alias("doc"), F.col(CODE).alias("code"), "text")
    runs = texts.filter(F.octet_length("text") >= LENGTH).mapInPandas(_runs, ROW)
    of_anchor = Window.partitionBy("k1")
    global_runs = runs.repartition("k1").withColumns({"low": F.min("k2").over(of_anchor), "high": F.max("k2").over(of_anchor)})
    judged = stored(_later(global_runs).filter("gone or later or low < high").select(
        "doc", "code", "first", "more", F.expr("gone or later").alias("removed")), "repeated_runs")
    unsure = stored(_spans(judged.filter("not removed")), "unsure_runs")
    # Kept, so that the turns do not each shuffle the texts.
    unsure_texts = stored(texts.join(small_or_shuffled(unsure, "size(spans)"), ["doc", "code"]), "unsure_texts")
    removed = judged.filter("removed").drop("removed")
    for turn in range(TURNS):
        strings = _later(unsure_texts.mapInPandas(partial(_strings, turn), ROW))
        removed = removed.union(stored(strings.filter("gone or later").select("doc", "code", "first", "more"), "repeated_strings"))
    found = stored(_spans(removed), "repeated_spans").select(F.col("doc").alias(DOC), F.col("code").alias(CODE), F.col("spans").alias("repeated_spans"))
    return keyed.drop("repeated_spans").join(found, [DOC, CODE], "left").drop(DOC, CODE)


def repeated_spans_job(spark: SparkSession, root: str) -> DataFrame:
    """What each document loses to earlier copies, and a checksum of what it keeps."""
    @F.pandas_udf("n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")
    def digest(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, found in zip(texts, spans, strict=True):
            kept, removed, runs = without_spans(text, found)
            rows.append((len(kept) + removed, removed, runs, hashlib.sha256(kept).hexdigest()))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    docs = repeated_spans(corpus_table(spark, root, "documents").select("doc_id", "text"))
    return docs.select("doc_id", digest("text", "repeated_spans").alias("found")).select("doc_id", "found.*")
