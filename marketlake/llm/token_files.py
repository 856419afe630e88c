"""Token ids in compact binary files, and back.

Documents are tokenised in ascending id order and packed into blocks of whole documents.  In a
block, ids are replaced by their frequency rank, so that common ones need one byte and rare
ones two to four.  The lengths stand apart, two bits each, in control bytes; numpy finds them
in a table of 256 rows and decodes a whole block at once.  Blocks are rows of Parquet files:
Spark commits them, on any store that it can reach.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlake.llm.common import corpus_table, small_or_shuffled, stored
from marketlake.session import run_folder

#: Ids in a block, unless one document has more.
BLOCK_IDS = 1 << 21
BLOCK_TYPE = ("part int, block int, n_ids bigint, doc_ids array<bigint>, doc_sizes array<bigint>, "
              "ids_by_rank binary, control binary, data binary")
#: Lengths in bytes of the four ids that each control byte stands for.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + 1


def packed(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit values."""
    values = values.astype("<u4")
    lengths = 1 + (values > 0xFF) + (values > 0xFFFF) + (values > 0xFFFFFF).astype(np.int64)
    codes = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    codes[: len(values)] = lengths - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    used = np.arange(4) < lengths[:, None]
    return control.tobytes(), values.view(np.uint8).reshape(-1, 4)[used].tobytes()


def unpacked(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` values that ``packed`` wrote."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    out = np.zeros((count, 4), np.uint8)
    out[np.arange(4) < lengths[:, None]] = np.frombuffer(data, np.uint8)
    return out.view("<u4").reshape(-1)


class Places(dict):
    """Words by their place in the order in which they were first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = place = len(self)
        return place


class TextEncoder:
    """Token ids of texts; for tokenizers that treat words alone, each word is encoded once.

    A tokenizer is such a one if it drops white space and no token spans it.  All other
    tokenizers, and texts with characters that only Python takes for white space, get whole
    texts.  If no token spans a letter or digit and the punctuation after it either, the two are
    encoded apart, so that a word is not encoded anew for each mark that follows it."""

    MARK, ASIDE, MOST_WORDS = "\x01", "\x01\x1c\x1d\x1e\x1f", 2_000_000
    #: Punctuation that is split from words.
    AFTER = ".,!?;:$&"

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        tries = ["a", "The", "don't", "x1.", "é,", "...", "<b>"]
        self.by_word = all(
            self.plain(f" {a} \n{b} ") == self.plain(a) + self.plain(b) for a in tries for b in tries
        ) and len(self.plain(self.MARK)) == 1
        spanning = re.compile(rf"[A-Za-z0-9][{self.AFTER}]")
        self.splits = self.by_word and not any(map(spanning.search, self.tokenizer.get_vocab())) and all(
            self.plain(a + b) == self.plain(a) + self.plain(b) for a in ("a", "The", "don't", "x1") for b in (*self.AFTER, "...", "!?", self.AFTER))
        self._forget()

    def _forget(self) -> None:
        self.known = Places()
        self.starts, self.sizes, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def plain(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _ids_at(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words at ``places``, one after the other, and where each word's end."""
        sizes = self.sizes[places]
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if len(ends) else 0
        return self.ids[np.arange(total) + np.repeat(self.starts[places] - ends + sizes, sizes)], ends

    def _add(self, places: np.ndarray, ids: np.ndarray, ends: np.ndarray, sizes: np.ndarray) -> None:
        self.starts[places], self.sizes[places] = len(self.ids) + ends - sizes, sizes
        self.ids = np.concatenate([self.ids, ids])

    def _learn(self) -> None:
        """Encodes the words that were asked for since the last time."""
        first = len(self.starts)
        whole, joined, parts = [], [], []
        for place, word in enumerate(list(islice(reversed(self.known), len(self.known) - first))[::-1], first):
            stem = word.rstrip(self.AFTER) if self.splits else word
            if stem != word and stem and stem[-1].isascii() and stem[-1].isalnum():
                joined.append(place)
                parts += self.known[stem], self.known[word[len(stem) :]]
            else:
                whole.append(place)
        asked = list(islice(reversed(self.known), len(self.known) - first))[::-1]
        whole += range(first + len(whole) + len(joined), len(self.known))
        more = np.zeros(len(asked), np.int64)
        self.starts, self.sizes = np.concatenate([self.starts, more]), np.concatenate([self.sizes, more])
        mark, found = self.plain(self.MARK)[0], []
        words = [asked[place - first] for place in whole]
        groups = [f" {self.MARK} ".join([*words[i : i + 2000], ""]) for i in range(0, len(words), 2000)]
        for encoding in self.tokenizer.encode_batch_fast(groups, add_special_tokens=False):
            found.append(np.array(encoding.ids, np.uint32))
        if found:
            ids = np.concatenate(found)
            ends = np.flatnonzero(ids == mark)
            self._add(np.array(whole), ids, ends, np.diff(ends, prepend=-1) - 1)
        if joined:
            ids, ends = self._ids_at(np.array(parts))
            self._add(np.array(joined), ids, ends[1::2], np.diff(ends[1::2], prepend=0))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if not self.by_word:
            return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        if len(self.known) > self.MOST_WORDS:
            self._forget()
        aside = [any(c in text for c in self.ASIDE) for text in texts]
        words = [[] if alone else text.split() for text, alone in zip(texts, aside, strict=True)]
        last = np.cumsum([0, *map(len, words)])
        places = np.fromiter(map(self.known.__getitem__, chain.from_iterable(words)), np.int64, last[-1])
        if len(self.known) > len(self.starts):
            self._learn()
        ids, ends = self._ids_at(places)
        bounds = np.concatenate([[0], ends])[last]
        return [
            np.array(self.plain(text), np.uint32) if alone else ids[bounds[i] : bounds[i + 1]]
            for i, (text, alone) in enumerate(zip(texts, aside, strict=True))
        ]


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> TextEncoder:
    """The process's encoder, with the words that it has met in earlier tasks."""
    return TextEncoder(definition)


def _block(part: int, block: int, docs: list[tuple[int | None, np.ndarray]]) -> dict:
    ids = np.concatenate([x for _, x in docs])
    # Ids are below the size of the vocabulary, so that counting them takes no sort.
    counts = np.bincount(ids)
    by_rank = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    rank = np.zeros(len(counts), np.uint32)
    rank[by_rank] = np.arange(len(by_rank))
    control, data = packed(rank[ids])
    return {"part": part, "block": block, "n_ids": len(ids), "doc_ids": [i for i, _ in docs], "doc_sizes": [len(x) for _, x in docs],
            "ids_by_rank": by_rank.astype("<u4").tobytes(), "control": control, "data": data}


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Tokenise ``docs`` (``doc_id``, ``text``) and write blocks to ``path`` in ascending id order.

    ``end_id`` ends every document, so a null or empty text is that id alone.  Null ids come
    first; rows of one id are ordered by a hash of their text."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, part, block, held, size = text_encoder(definition.value), TaskContext.get().partitionId(), 0, [], 0
        end = np.array([end_id], np.uint32)
        for batch in batches:
            for i in range(0, len(batch), 500):
                some = batch[i : i + 500]
                for doc, ids in zip(some["doc_id"], encoder.encode([t or "" for t in some["text"]]), strict=True):
                    held.append((None if pd.isna(doc) else int(doc), np.concatenate([ids, end])))
                    size += len(ids) + 1
                    if size >= BLOCK_IDS:
                        yield pd.DataFrame([_block(part, block, held)])
                        block, held, size = block + 1, [], 0
        if held:
            yield pd.DataFrame([_block(part, block, held)])

    place = [F.col("doc_id"), F.xxhash64("text")]
    rows = docs.select("doc_id", "text").repartitionByRange(*place).sortWithinPartitions(*place)
    rows.mapInPandas(blocks, BLOCK_TYPE).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents in the files under ``path``: ``doc_id``, ``start`` (ids of all documents
    before), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers)."""
    blocks = spark.read.schema(BLOCK_TYPE).parquet(path)
    sizes = blocks.select("part", "block", "n_ids")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # Joined to the packed blocks, a few numbers each, so that no decoded ids are shuffled.
    firsts = sizes.withColumn("inside", F.coalesce(F.sum("n_ids").over(within), F.lit(0))).join(parts, "part").select(
        "part", "block", (F.col("before") + F.col("inside")).alias("first"))
    blocks = blocks.join(small_or_shuffled(stored(firsts, "token_block_starts")), ["part", "block"])

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids = np.frombuffer(row.ids_by_rank, "<u4")[unpacked(row.control, row.data, row.n_ids)]
                ends = np.cumsum(row.doc_sizes)
                yield pd.DataFrame({
                    "doc_id": pd.array([None if pd.isna(x) else int(x) for x in row.doc_ids], "Int64"),
                    "start": row.first + ends - row.doc_sizes, "n_tokens": row.doc_sizes,
                    "ids": [ids[e - n : e].tobytes() for e, n in zip(ends, row.doc_sizes, strict=True)],
                })

    return blocks.mapInPandas(documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def token_files_job(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files; return what the files hold, with a checksum of the ids."""
    path = run_folder(spark, "token_files")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(corpus_table(spark, root, "documents"), path, tokenizer, end_id=2)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
