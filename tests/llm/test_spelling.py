"""Spelling variants against a comparison of all words with all, on made-up words that include odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from marketlake.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(docs: list[tuple[int | None, str | None]]) -> dict[str, tuple]:
    counts: Counter[str] = Counter()
    for doc, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            counts[spelling.noisy_word(doc, "".join(c.lower() if c < "\x7f" else c for c in run))] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [x for x in words if one_edit(w, x)] for w in words}
    best = {w: min(xs, key=lambda x: (-words[x], x), default=None) for w, xs in near.items()}
    form = {w: x if x and words[x] >= 10 * words[w] else None for w, x in best.items()}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {w: (form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


@pytest.mark.parametrize("cell", [spelling.CELL, 40])
def test_variants_match_all_pairs(spark, monkeypatch, cell):
    monkeypatch.setattr(spelling, "CELL", cell)
    choose = random.Random(3)
    words = ["".join(choose.choices("abcé", k=choose.randint(7, 9))) for _ in range(400)]
    texts = [" ".join(choose.choices(words, k=200)) for _ in range(10)]
    # A chain of ever commoner words, capitals with and without accents, anagrams, long runs and no words.
    texts += ["mistake " * 2 + "mistaken " * 25 + "mistakes " * 3 + "mistakens " * 260, "ÉCOLIERS écoliers Écoliers ecoliers", "listens silents " * 3,
              "y" * 40_000 + " " + "y" * 40_001, "y" * 40_000 + " " + "y" * 40_001, "", None, "short words 1234567", "a×b÷cdefg a×b÷cdefg"]
    docs = [*enumerate(texts), (None, texts[0]), (3, texts[3])]
    frame = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, word string, n long")
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(frame).collect()}
    assert found == expected(docs)
    assert found["mistake"][:2] == ("mistaken", "mistakens")


def test_no_words_no_variants(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert spelling.spelling_variants(spark.createDataFrame([(1, "too few")], "doc_id long, text string")).count() == 0
