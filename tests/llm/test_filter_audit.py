"""The audit of filters against plain counting, with documents that arrive in any order."""

from __future__ import annotations

import re
from itertools import permutations

import pytest

from marketlake.llm import filter_audit
from marketlake.streaming.incremental import table_stream

SCHEMA = "doc_id long, text string, source string, good boolean, part string, n long"
VARIED = " ".join(f"w{i}" for i in range(220))
# Made-up texts: clean, copies in several parts, repeated words, capitals, symbols, null and empty.
TEXTS = [VARIED, VARIED, "word " * 300, "LOUD " * 250, VARIED + " 5%", VARIED, "", None, "word " * 300, "a|b", VARIED, "tiny", "tiny"]


def rows() -> list[tuple]:
    docs = [(i, t, [None, "", "web", "books"][i % 4], True, "x", 1) for i, t in enumerate(TEXTS)]
    return [*docs, docs[4], docs[12], (None, "tiny", "web", None, None, None)]


def failed(doc: int | None, text: str | None) -> str:
    text = text or ""
    words = re.findall("[^\x20\x09-\x0D]+", text)
    earlier = any((t or "") == text and (-1 if i is None else i) < (-1 if doc is None else doc) for i, t, *_ in rows())
    tests = [len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
             re.search(r"[#$%&*|]", text), earlier]
    return "".join(name for name, fails in zip("ABCDE", tests, strict=True) if fails)


def expected(labels: dict[int, tuple]) -> dict[tuple, list[int]]:
    out, shapley = {}, {}
    for part in {r[2] or "" for r in rows()}:
        mine = [(failed(*r[:2]), *labels.get(r[0], (0, 0))) for r in rows() if (r[2] or "") == part]
        for order in permutations("ABCDE"):
            left = mine
            for step, name in enumerate(order, 1):
                removed = [d for d in left if name in d[0]]
                left = [d for d in left if name not in d[0]]
                shapley[part, name] = shapley.get((part, name), 0) + len(removed)
                out[part, "".join(order), step] = [
                    len(left), len(removed), sum(name in d[0] for d in mine) - len(removed), sum(d[0] == name for d in mine),
                    sum(d[1] == 1 for d in removed), sum(d[2] == 1 for d in removed)]
    return {key: [*values, shapley[key[0], key[1][key[2] - 1]]] for key, values in out.items()}


def result(counts) -> dict[tuple, list[int]]:
    names = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    return {(r.part, r.filter_order, r.step): [r[n] for n in names] for r in filter_audit.audit(counts).collect()}


@pytest.mark.parametrize("latest_first", [False, True])
def test_audit_matches_plain_counting_in_any_order_of_arrival(spark, tmp_path, latest_first):
    known = {i: (i % 2, int(i in (3, 5))) for i in range(10)}
    labels = spark.createDataFrame([(i, *v) for i, v in known.items()], "doc_id long, quality int, toxic int")
    # Batches of four rows: with the latest first, smaller ids take back what was counted before.
    arriving = rows()[::-1] if latest_first else rows()
    for first in range(0, len(arriving), 4):
        spark.createDataFrame(arriving[first : first + 4], SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/documents.parquet")
        counts = filter_audit.update_counts(table_stream(spark, str(tmp_path), "documents", 1), labels, f"{tmp_path}/work", states=3)
    found = result(counts)
    assert found == expected(known)
    # Another run without new files changes nothing.
    again = filter_audit.update_counts(table_stream(spark, str(tmp_path), "documents", 1), labels, f"{tmp_path}/work", states=3)
    assert result(again) == found


def test_no_documents_no_parts(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit(filter_audit.update_counts(table_stream(spark, str(tmp_path), "documents"), labels, f"{tmp_path}/work", states=3)).count() == 0
