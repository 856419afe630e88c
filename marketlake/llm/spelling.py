"""Spelling variants: which rare words are one edit away from a much commoner one.

One inserted, deleted or replaced letter changes a word's letter counts by one or two in all.  So
the words of each length stand in a k-d tree over their letter counts, and a word looks for its
neighbours of the same length and of the next one in the boxes that it can reach with so small a
change.  Only words found there are compared letter by letter.

The upper part of each tree deals the words into cells of about ``CELL`` words.  Its splits are
fitted on a sample of some ``SAMPLE`` words; every word is in a cell, and is sent to all cells
where a neighbour may be, so that the sample changes the sizes of cells, never the result.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import corpus_table, stored

LEAST_LETTERS, LEAST_COUNT = 7, 2
#: How much commoner a word's form is than the word.
FORM_RATIO = 10
RUNS = re.compile("[A-Za-zÀ-ÿ]{%d,}" % LEAST_LETTERS)
#: Different words that a task counts before it sends them on.
HELD_WORDS = 500_000
CELL, SAMPLE = 50_000, 100_000
#: Letter counts per leaf of the tree inside a cell, and bytes compared at once.
LEAF, BLOCK = 8, 1 << 25
#: a to z have an axis each; the other letters share six.
AXES = 32
AXIS = np.where((np.arange(256) >= 97) & (np.arange(256) < 123), np.arange(256) - 97, np.arange(256) % 6 + 26)
#: The roles of a word in a cell: it lives there, or looks for words of its length or the next one.
HOME, SAME, SHORTER = 0, 1, 2


def noisy_word(doc_id: int | None, word: str) -> str:
    """``word`` as document ``doc_id`` counts it: one in 31 loses a letter."""
    h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
    return word[: h % len(word)] + word[h % len(word) + 1 :] if h % 31 == 0 else word


def word_counts(docs: DataFrame) -> DataFrame:
    """How often (``n``) each ``word`` of seven letters or more occurs in ``docs``, at least twice.

    Words are runs of Latin letters, with A to Z in lower case.  In each document, one word in 31
    is read without one of its letters, by a checksum of its id, which adds typing errors to find.
    Null and empty texts have no words; a repeated row counts again."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter[str] = Counter()
        for batch in batches:
            for doc, text in zip(batch["doc_id"], batch["text"], strict=True):
                # Bytes have only A to Z to lower.
                runs = Counter(RUNS.findall((text or "").encode().lower().decode()))
                for word, n in runs.items():
                    held[noisy_word(None if pd.isna(doc) else int(doc), word)] += n
                if len(held) > HELD_WORDS:
                    yield pd.DataFrame(held.items(), columns=["word", "n"])
                    held.clear()
        yield pd.DataFrame(held.items(), columns=["word", "n"])

    counts = docs.select("doc_id", "text").mapInPandas(counted, "word string, n bigint")
    long = counts.where(F.length("word") >= LEAST_LETTERS)
    return long.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


def letters_of(words: pd.Series) -> np.ndarray:
    """Words of one length as rows of letter codes."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """How often each axis' letters occur in each row; more than 255 count as 255."""
    counts, rows = np.zeros((len(letters), AXES), np.int64), np.arange(len(letters))
    for column in letters.T:
        counts[rows, AXIS[column]] += 1
    return np.minimum(counts, 255).astype(np.int16)


class Tree:
    """A k-d tree over letter counts.  Node: axis (-1 in a leaf), threshold, and two more numbers:
    the children, or the first and last place in ``order`` of a leaf's rows."""

    def __init__(self, counts: np.ndarray, leaf: int):
        self.order, nodes, waiting = np.arange(len(counts)), [], [(0, len(counts), -1, 0)]
        while waiting:
            first, last, parent, side = waiting.pop()
            if parent >= 0:
                nodes[parent][2 + side] = len(nodes)
            rows = counts[self.order[first:last]]
            split = self._split(rows) if last - first > leaf else None
            if split is None:
                nodes.append([-1, 0, first, last])
                continue
            axis, threshold = split
            above = rows[:, axis] > threshold
            held = self.order[first:last]
            self.order[first:last] = np.concatenate([held[~above], held[above]])
            middle = last - int(above.sum())
            waiting += [(middle, last, len(nodes), 1), (first, middle, len(nodes), 0)]
            nodes.append([axis, threshold, 0, 0])
        self.nodes = np.array(nodes, np.int64)

    @staticmethod
    def _split(rows: np.ndarray) -> tuple[int, int] | None:
        """The axis and threshold that halve the rows best; None if all are equal."""
        best, least = None, 0
        for threshold in (0, 1):
            above = (rows > threshold).sum(axis=0)
            smaller = np.minimum(above, len(rows) - above)
            if smaller.max(initial=0) > least:
                best, least = (int(smaller.argmax()), threshold), smaller.max()
        if best is None and len(rows) and (apart := rows.max(axis=0) != rows.min(axis=0)).any():
            best = int(apart.argmax()), int(rows[:, apart.argmax()].min())
        return best

    def reached(self, counts: np.ndarray, more: int, fewer: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a row of ``counts`` and a leaf whose box holds counts with at most ``more``
        letters added and ``fewer`` removed (0 or 1 each)."""
        at, node = np.arange(len(counts)), np.zeros(len(counts), np.int64)
        added, removed = np.zeros(len(counts), np.int16), np.zeros(len(counts), np.int16)
        rows, leaves = [], []
        while len(at):
            axis, threshold, left, right = self.nodes[node].T
            inner = axis >= 0
            rows.append(at[~inner])
            leaves.append(node[~inner])
            at, added, removed = at[inner], added[inner], removed[inner]
            axis, threshold, left, right = axis[inner], threshold[inner], left[inner], right[inner]
            count = counts[at, axis]
            down, up = removed + np.maximum(count - threshold, 0), added + np.maximum(threshold + 1 - count, 0)
            low, high = down <= fewer, up <= more
            at, node = np.concatenate([at[low], at[high]]), np.concatenate([left[low], right[high]])
            added, removed = np.concatenate([added[low], up[high]]), np.concatenate([down[low], removed[high]])
        return np.concatenate([*rows, np.zeros(0, np.int64)]), np.concatenate([*leaves, np.zeros(0, np.int64)])


def _members(sizes: np.ndarray, step: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All places in groups of the given sizes, as (group, place in it), ``step`` at a time."""
    ends = np.cumsum(sizes)
    for first in range(0, int(ends[-1]) if len(ends) else 0, step):
        flat = np.arange(first, min(first + step, int(ends[-1])))
        group = np.searchsorted(ends, flat, side="right")
        yield group, flat - (ends - sizes)[group]


def _alike(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct letter counts; the rows ordered by them; where each one's rows start, and how many."""
    counts, of = np.unique(letter_counts(letters), axis=0, return_inverse=True)
    sizes = np.bincount(of.reshape(-1), minlength=len(counts))
    return counts, np.argsort(of.reshape(-1), kind="stable"), np.cumsum(sizes) - sizes, sizes


def one_edit_apart(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether rows of letters differ by one replaced letter, or by one that ``other`` has besides."""
    length = one.shape[1]
    if other.shape[1] == length:
        return (one != other).sum(axis=1) == 1
    front, back = one != other[:, :-1], (one != other[:, 1:])[:, ::-1]
    same_front = np.where(front.any(axis=1), front.argmax(axis=1), length)
    return same_front + np.where(back.any(axis=1), back.argmax(axis=1), length) >= length


def near_words(queries: np.ndarray, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (row of ``queries``, row of ``words``) that are one edit apart.

    Both hold letters; ``words`` are as long as ``queries``, or one letter longer."""
    if not len(queries) or not len(words):
        return
    longer = words.shape[1] - queries.shape[1]
    wanted, query_order, query_first, query_size = _alike(queries)
    counts, word_order, word_first, word_size = _alike(words)
    tree = Tree(counts, LEAF)
    for start in range(0, len(wanted), 8192):
        some = wanted[start : start + 8192]
        row, leaf = tree.reached(some, more=1, fewer=1 - longer)
        for pair, place in _members(tree.nodes[leaf, 3] - tree.nodes[leaf, 2], BLOCK // AXES // 4):
            q, w = row[pair], tree.order[tree.nodes[leaf[pair], 2] + place]
            close = np.abs(some[q] - counts[w]).sum(axis=1) <= 2 - longer
            q, w = q[close] + start, w[close]
            for both, at in _members(query_size[q] * word_size[w], max(1, BLOCK // words.shape[1] // 4)):
                a = query_order[query_first[q[both]] + at // word_size[w[both]]]
                b = word_order[word_first[w[both]] + at % word_size[w[both]]]
                found = one_edit_apart(queries[a], words[b])
                yield a[found], b[found]


def neighbours(cell: pd.DataFrame) -> pd.DataFrame:
    """For the words in one cell: how many neighbours each has here, and the commonest of them."""
    # The place in this order ranks words by count, then by letters.
    cell = cell.sort_values(["n", "word"], ascending=[False, True], kind="stable").reset_index(drop=True)
    role, total, best = cell["role"].to_numpy(), np.zeros(len(cell), np.int64), np.full(len(cell), len(cell))

    def note(one: np.ndarray, other: np.ndarray) -> None:
        np.add.at(total, one, 1)
        np.minimum.at(best, one, other)

    home, same, shorter = (np.flatnonzero(x) for x in (role == HOME, role != SHORTER, role == SHORTER))
    if len(home):
        letters = letters_of(cell["word"].iloc[home])
        for a, b in near_words(letters_of(cell["word"].iloc[same]), letters):
            note(same[a], home[b])
        if len(shorter):
            for a, b in near_words(letters_of(cell["word"].iloc[shorter]), letters):
                note(shorter[a], home[b])
                note(home[b], shorter[a])
    cell["n_near"] = total
    some = total > 0
    cell["near"] = pd.Series(None, cell.index, object)
    cell["near_n"] = pd.Series(pd.NA, cell.index, "Int64")
    cell.loc[some, "near"] = cell["word"].to_numpy()[best[some]]
    cell.loc[some, "near_n"] = cell["n"].to_numpy()[best[some]]
    return cell.loc[some | (role == HOME), ["word", "n", "n_near", "near", "near_n"]]


def upper_trees(words: DataFrame) -> dict[int, Tree]:
    """Trees that deal the words of each frequent length into cells."""
    lengths = {r.size: r.n for r in words.groupBy(F.length("word").alias("size")).agg(F.count("*").alias("n")).collect()}
    large = [size for size, n in lengths.items() if n > CELL]
    share = SAMPLE * 1_000_000 // max(SAMPLE, sum(lengths[size] for size in large))
    sampled = F.length("word").isin(large) & (F.pmod(F.xxhash64("word"), F.lit(1_000_000)) < share)
    some = words.where(sampled).select("word").toPandas()["word"]
    sizes = some.str.len()
    return {
        size: Tree(letter_counts(letters_of(some[sizes == size])), max(1, CELL * int((sizes == size).sum()) // lengths[size]))
        for size in large if (sizes == size).any()
    }


def with_neighbours(words: DataFrame) -> DataFrame:
    """``words`` (``word``, ``n``; stored) with ``n_near``, the number of words one edit away, and the
    commonest of those (``near``, ``near_n``; of equally common ones, the first in code-point order)."""
    trees = words.sparkSession.sparkContext.broadcast(upper_trees(words))

    def dealt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, rows in batch.groupby(batch["word"].str.len()):
                counts = letter_counts(letters_of(rows["word"]))
                for length, role, fewer in ((size, SAME, 1), (size + 1, SHORTER, 0)):
                    tree = trees.value.get(length)
                    at, leaf = np.arange(len(rows)), np.zeros(len(rows), np.int64)
                    own = leaf
                    if tree:
                        at, leaf = tree.reached(counts, more=1, fewer=fewer)
                        where, own_leaf = tree.reached(counts, more=0, fewer=0)
                        own = own_leaf[np.argsort(where)]
                    roles = np.where(leaf == own[at], HOME, SAME) if role == SAME else np.full(len(at), SHORTER)
                    yield pd.DataFrame({"length": length, "leaf": leaf, "role": roles, "word": rows["word"].to_numpy()[at],
                                        "n": rows["n"].to_numpy()[at]})

    cells = words.select("word", "n").mapInPandas(dealt, "length int, leaf int, role int, word string, n bigint")
    found = cells.groupBy("length", "leaf").applyInPandas(neighbours, "word string, n bigint, n_near bigint, near string, near_n bigint")
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))))
    found = found.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best"))
    return found.select("word", "n", "n_near", F.col("best.word").alias("near"), (-F.col("best.n")).alias("near_n"))


def spelling_variants(docs: DataFrame) -> DataFrame:
    """The words of ``docs`` (``doc_id``, ``text``) with the ``form`` that each is a variant of.

    The form is the commonest word one edit away, if it is ten times as common, else null.
    ``root`` is where following forms ends, the word itself if it has none.  ``n``, ``n_near`` and
    ``form_n`` count the word, the words one edit away and the form.  Counts and words are those of
    ``word_counts``; a table without such words gives an empty result, and other columns are not read."""
    words = stored(word_counts(docs), "word_counts")
    common = F.col("near_n") >= FORM_RATIO * F.col("n")
    judged = stored(with_neighbours(words).select(
        "word", F.when(common, F.col("near")).alias("form"), "n", "n_near", F.when(common, F.col("near_n")).alias("form_n"),
    ), "near_words")
    ends = judged.where("form is not null").select("word", F.col("form").alias("root"))
    # Every step is to a word ten times as common, so that the longest chain is known.
    steps = math.log10(max(judged.agg(F.max("n")).first()[0] or 1, 1))
    for _ in range(math.ceil(math.log2(steps + 1))):
        further = ends.select(F.col("word").alias("root"), F.col("root").alias("further"))
        ends = stored(ends.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "word_roots")
    return judged.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants_job(spark: SparkSession, root: str) -> DataFrame:
    return spelling_variants(corpus_table(spark, root, "documents"))
