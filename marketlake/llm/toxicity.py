"""Toxicity of texts: a support vector machine on a string kernel.

The kernel compares words by the letter sequences that they share, in order but not necessarily
side by side; every letter in between lowers the weight.  So an insult is still found with other
endings or with characters put in.  Landmarks, short strings far more frequent in toxic than in
clean texts, span the Nystroem approximation of the kernel's space, in which a linear machine is
trained on sentences.  Labels are of whole texts: the most suspicious sentence stands
for the text, in training as in scoring.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import corpus_table

#: Labelled texts of each kind to train on at most, each of this many characters at most.
MOST_TEXTS, MOST_CHARACTERS = 800, 20_000
MOST_LANDMARKS, SUBSEQUENCE, GAP = 48, 4, 0.77
#: A word that shares less than this part of a landmark's own weight, or lacks one of its letters,
#: does not match it.
WEAKEST = 0.6
SPACED = re.compile(r"(?<!\S)\w(?:[ .*_-]{1,2}\w){3,}(?!\w)")
LOOKALIKES = str.maketrans("013457@$", "oieastas")
NOT_LETTERS = re.compile(r"[\W\d_]+")


def letters_of(word: str) -> str:
    """A word's letters in lower case; digits and signs that look like letters count as those."""
    word = word.strip(".,;:!?\"'()[]%&#*$")
    if not word.isalpha():
        word = NOT_LETTERS.sub("", word.translate(LOOKALIKES))
    return word


def joined_letters(text: str | None) -> str:
    """``text`` in lower case; letters written apart are joined to a word."""
    return SPACED.sub(lambda m: re.sub(r"\W|_", "", m[0]), (text or "").lower())


def sentences_of(text: str) -> list[list[str]]:
    """Words of each sentence."""
    out: list[list[str]] = [[]]
    for word in text.split():
        out[-1].append(word)
        if word[-1] in ".!?":
            out.append([])
    return out


def kernel(words: np.ndarray, landmark: np.ndarray) -> np.ndarray:
    """Gap-weighted common subsequences of ``SUBSEQUENCE`` letters of each row of ``words``
    (letter codes, padded with 0) and ``landmark``."""
    n, width = words.shape
    before = np.ones((len(landmark) + 1, n, width + 1), np.float32)
    total = np.zeros(n, np.float32)
    for length in range(1, SUBSEQUENCE + 1):
        after = np.zeros_like(before)
        for j in range(1, len(landmark) + 1):
            run = np.zeros(n, np.float32)
            for i in range(1, width + 1):
                match = (words[:, i - 1] == landmark[j - 1]) * before[j - 1, :, i - 1]
                if length == SUBSEQUENCE:
                    total += GAP * GAP * match
                run = GAP * run + GAP * GAP * match
                after[j, :, i] = GAP * after[j - 1, :, i] + run
        before = after
    return total


def coded(words: list[str]) -> np.ndarray:
    width = max(map(len, words), default=1)
    return np.frombuffer("".join(w.ljust(width, "\0") for w in words).encode("utf-32-le"), np.uint32).reshape(len(words), width)


def _letter_set(codes: np.ndarray) -> np.ndarray:
    """One bit for each letter in a row of codes; letters 64 apart share one."""
    bits = np.where(codes > 0, np.uint64(1) << (codes % 64).astype(np.uint64), np.uint64(0))
    return np.bitwise_or.reduce(bits, axis=1)


class Matcher:
    """How well words match each landmark, from 0 to 1; words are remembered."""

    MOST_WORDS, LONGEST = 3_000_000, 40

    def __init__(self, landmarks: list[str]):
        self.landmarks = [coded([x])[0] for x in landmarks]
        self.own = np.array([kernel(x[None], x)[0] for x in self.landmarks], np.float32)
        self.known: dict[str, np.ndarray | None] = {}

    def learn(self, words: set[str]) -> None:
        if len(self.known) > self.MOST_WORDS:
            self.known.clear()
        new = [w for w in words if w not in self.known]
        plain = [letters_of(w) for w in new]
        by_size: dict[int, list[int]] = {}
        for i, word in enumerate(plain):
            self.known[new[i]] = None
            # A long run of letters is looked at in overlapping pieces.
            if len(word) >= SUBSEQUENCE:
                by_size.setdefault(-(-min(len(word), self.LONGEST) // 4), []).append(i)
        for places in by_size.values():
            pieces = [(i, plain[i][k : k + self.LONGEST]) for i in places for k in range(0, max(1, len(plain[i]) - 10), self.LONGEST - 10)]
            for start in range(0, len(pieces), 20_000):
                some = pieces[start : start + 20_000]
                codes = coded([p for _, p in some])
                letters = _letter_set(codes)
                for j, (landmark, own) in enumerate(zip(self.landmarks, self.own, strict=True)):
                    wanted = _letter_set(landmark[None])
                    near = np.flatnonzero(letters & wanted == wanted)
                    if not len(near):
                        continue
                    value = kernel(codes[near], landmark) / own
                    for i, v in zip(near[value >= WEAKEST].tolist(), value[value >= WEAKEST].tolist(), strict=True):
                        word = new[some[i][0]]
                        if self.known[word] is None:
                            self.known[word] = np.zeros(len(self.landmarks), np.float32)
                        self.known[word][j] = max(self.known[word][j], min(v, 1.0))

    def read(self, texts: list[str | None]) -> None:
        """Learn the words of many texts together, which is much faster than text by text."""
        self.learn({word for text in texts for word in set(joined_letters(text).split())})

    def sentences(self, text: str | None) -> np.ndarray:
        """For each sentence with a match, the best of its words for each landmark."""
        text = joined_letters(text)
        words = set(text.split())
        self.learn(words)
        if all(self.known[w] is None for w in words):
            return np.zeros((0, len(self.landmarks)), np.float32)
        found = [[v for w in part if (v := self.known[w]) is not None] for part in sentences_of(text)]
        return np.array([np.max(x, axis=0) for x in found if x], np.float32)


_matchers: dict[tuple[str, ...], Matcher] = {}


def matcher(landmarks: list[str]) -> Matcher:
    """The process's matcher for these landmarks, with the words that it has seen before."""
    if tuple(landmarks) not in _matchers:
        _matchers.clear()
        _matchers[tuple(landmarks)] = Matcher(landmarks)
    return _matchers[tuple(landmarks)]


def landmarks_from(toxic: list[str], clean: list[str]) -> list[str]:
    """Strings of four to six letters that mark toxic texts, each for texts that none before marks."""
    parts: dict[str, list[str]] = {}

    def strings(text: str) -> set[str]:
        words = set(joined_letters(text).split())
        for word in words - parts.keys():
            letters = letters_of(word)
            parts[word] = [letters[i : i + n] for n in (4, 5, 6) for i in range(len(letters) - n + 1)]
        return {x for word in words for x in parts[word]}

    where: dict[str, list[int]] = {}
    for i, text in enumerate(toxic):
        for x in strings(text):
            where.setdefault(x, []).append(i)
    where = {x: at for x, at in where.items() if len(at) >= 5}
    in_clean = Counter(x for text in clean for x in strings(text) if x in where)
    scale, least = len(toxic) / max(1, len(clean)), max(5, len(toxic) // 50)
    likely = {x: set(at) for x, at in where.items() if len(at) >= least and len(at) > 20 * scale * (in_clean[x] + 1)}
    chosen: list[str] = []
    while likely and len(chosen) < MOST_LANDMARKS:
        best = max(likely, key=lambda x: (len(likely[x]) - 3 * scale * in_clean[x], len(x), x))
        seen = likely.pop(best)
        chosen.append(best)
        likely = {x: left for x, at in likely.items() if len(left := at - seen) >= least}
    return chosen


class ToxicityModel:
    """The trained machine: landmarks, their whitening, a weight vector and a scale for scores."""

    def __init__(self, toxic: list[str], clean: list[str]):
        self.landmarks = landmarks_from(toxic, clean)
        if not self.landmarks:
            return
        match = matcher(self.landmarks)
        codes = coded(self.landmarks)
        gram = np.array([kernel(codes, x) for x in match.landmarks]) / np.sqrt(np.outer(match.own, match.own))
        values, vectors = np.linalg.eigh((gram + gram.T) / 2)
        self.white = (vectors / np.sqrt(np.maximum(values, 1e-3))) @ vectors.T
        match.read(toxic + clean)
        nothing = np.zeros((1, len(self.landmarks)), np.float32)
        found = [np.concatenate([nothing, match.sentences(t)]) @ self.white for t in toxic + clean]
        kind = np.r_[np.ones(len(toxic)), -np.ones(len(clean))]
        self.weights, self.bias = np.ones(len(self.landmarks)) @ self.white, -0.5
        for _ in range(4):
            worst = np.array([x[np.argmax(x @ self.weights)] for x in found])
            self.weights, self.bias = self._machine(worst, kind)

    @staticmethod
    def _machine(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3) -> tuple[np.ndarray, float]:
        """A linear machine by subgradient descent on the hinge loss, both classes weighing the same."""
        weight = np.where(y > 0, 0.5 / (y > 0).sum(), 0.5 / (y < 0).sum())
        w, b, mean_w, mean_b = np.zeros(x.shape[1]), 0.0, np.zeros(x.shape[1]), 0.0
        for step in range(1, 3001):
            pull = np.where(y * (x @ w + b) < 1, weight * y, 0)
            rate = 2 / (1 + 0.01 * step)
            w, b = w - rate * (penalty * w - pull @ x), b + rate * pull.sum()
            if step > 2000:
                mean_w, mean_b = mean_w + w / 1000, mean_b + b / 1000
        return mean_w, float(mean_b)

    def score(self, match: Matcher | None, text: str | None) -> float:
        """0 to 1; that of the most suspicious sentence."""
        if match is None:
            return 0.0
        found = match.sentences(text) @ self.white @ self.weights
        return float(1 / (1 + np.exp(-3 * (self.bias + max(0.0, found.max(initial=0.0))))))


def trained(docs: DataFrame, labels: DataFrame, usable: Column) -> ToxicityModel:
    """A model of the texts whose ``toxic`` label is not null, among rows that are ``usable``."""
    known = labels.filter(usable & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("draw"))
    # Texts are drawn by their keys alone; only the drawn ones are then read in full.
    keys = keyed.filter(F.char_length("text") <= MOST_CHARACTERS).select("doc_id", "draw").join(known, "doc_id")
    drawn = [keys.filter(F.col("toxic") == kind).orderBy("draw", "doc_id").limit(MOST_TEXTS) for kind in (1, 0)]
    drawn = docs.sparkSession.createDataFrame(drawn[0].collect() + drawn[1].collect(), "doc_id bigint, draw bigint, toxic bigint")
    found = keyed.join(F.broadcast(drawn.distinct()), ["doc_id", "draw"]).select("draw", "doc_id", "text", "toxic").collect()
    return ToxicityModel(*[[r.text for r in sorted(found) if r.toxic == kind][:MOST_TEXTS] for kind in (1, 0)])


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on); inputs of these names are
    replaced.  Null and empty texts get the score of a text without any match."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = shared.value
        match = matcher(model.landmarks) if model.landmarks else None
        for texts in batches:
            for i in range(0, len(texts) if match else 0, 2000):
                match.read(texts[i : i + 2000].tolist())
            yield pd.Series([model.score(match, text) for text in texts], dtype="float64")

    return docs.withColumn("score", score("text")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents by a model trained on four fifths of the labelled ones."""
    docs = corpus_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = trained(docs, corpus_table(spark, root, "labels"), ~held_out)
    return toxicity_scores(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
