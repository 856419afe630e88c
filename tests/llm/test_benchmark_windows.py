"""Benchmark windows against a plain search, on made-up words that repeat often."""

from __future__ import annotations

import random

from marketlake.llm.decontamination import WINDOW, WindowSet, words_of


def plain(items, words):
    hit, found = set(), set()
    for item, text in items:
        parts = words_of(text)
        size = min(WINDOW, len(parts))
        for i in range(len(parts) - size + 1 if size else 0):
            for j in range(len(words) - size + 1):
                if words[j : j + size] == parts[i : i + size]:
                    hit.update(range(j, j + size))
                    if item is not None:
                        found.add(item)
    return hit, found


def test_windows_are_those_of_a_plain_search():
    pick = random.Random(3)
    word = lambda: pick.choice(["a", "B", "é", "cc", "d9"])
    items = [(str(i), " ".join(word() for _ in range(pick.choice([0, 1, 2, 5, 12, 13, 14, 30])))) for i in range(40)]
    items += [(None, "a a d9 a"), ("n", None), ("r", "B B " * 20), ("s", "B b, " * 20)]
    windows = WindowSet(items)
    for length in (0, 1, 5, 13, 60, 400):
        words = words_of(" ".join(word() if pick.random() < 0.97 else "new" for _ in range(length)))
        spans, found = windows.find(words)
        hit, expected = plain(items, words)
        assert {i for first, last in spans for i in range(first, last)} == hit and found == expected
    long_copy = words_of("x " + items[-2][1] + " y")
    assert windows.find(long_copy)[1] >= {"r", "s"}


def test_no_items_and_items_without_words():
    assert WindowSet([]).find([b"a"]) == ([], set())
    assert WindowSet([("1", "..."), ("2", None)]).find([b"a"]) == ([], set())
