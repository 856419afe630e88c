"""Pseudonyms agree for all spellings of a value and survive very long ones; all values are made up."""

from __future__ import annotations

import re

from marketlake.llm import pseudonyms


def replaced(spark, *texts: str | None) -> list[str | None]:
    rows = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, n_replaced string")
    return [r.text for r in pseudonyms.with_pseudonyms(rows, "a key for tests").orderBy("doc_id").collect()]


def test_spellings_of_a_telephone_number_agree(spark):
    texts = ["+1 (956) 555-0122", "+19565550122", "+1 956 555 0122", "+1-956-555-0122"]
    found = replaced(spark, *texts)
    assert len({re.sub(r"\D", "", t) for t in found}) == 1 and found[1] != texts[1]
    assert [re.sub(r"\d", "0", t) for t in found] == [re.sub(r"\d", "0", t) for t in texts]
    assert all(t.startswith("+1") for t in found)


def test_very_long_addresses_and_texts_end_no_task(spark):
    domain = "a." * 50_000
    found = replaced(spark, f"x@{domain}", f"x@{domain}com", "word " * 50_000 + "jane@example.org", "", None, "jane@example.org", "jane@example.org")
    assert found[0] == f"x@{domain}" and found[1].endswith(f"@{domain}com")
    assert found[2].endswith("@example.org") and found[2].split()[-1] == found[5] == found[6] != "jane@example.org"
    assert found[3:5] == ["", None]


def test_no_documents_no_pseudonyms(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert pseudonyms.with_pseudonyms(nothing, "k").count() == 0
