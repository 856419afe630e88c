"""Main text chosen by a host's template, on made-up pages without article tags."""

from __future__ import annotations

import pytest

from marketlake.llm import page_text


def sentence(i, n=12):
    return " ".join(f"w{(i * 7919 + j * 31) % 9973}" for j in range(n))


def texts(spark, pages):
    rows = spark.createDataFrame([(i, f"https://{host}/{i}", html, "old") for i, (host, html) in enumerate(pages)],
                                 "page_id long, url string, html string, text string")
    return [r.text for r in page_text.page_texts(rows).orderBy("page_id").collect()]


def page(i, notice="", body=None):
    story = body or f"<h1>Title {i}</h1><p>{sentence(i)}</p><p>{sentence(i + 500)}</p>"
    return (f"<html><body><div class=x1>Made by us</div>{notice}<div class=x2>{story}</div>"
            f"<div class=x3>Seen {i} times</div></body></html>")


@pytest.mark.parametrize("size", [2, 3, 12])
def test_template_and_parts_that_some_pages_have_are_left_out(spark, size):
    notice = "<div class=x2><p>We are closed on Monday</p></div>"
    found = texts(spark, [("h.example", page(i, notice if size > 3 and i % 2 else "")) for i in range(size)])
    assert all(f"Title {i}\n{sentence(i)}\n{sentence(i + 500)}" in text for i, text in enumerate(found))
    assert not any("Made by us" in text or "closed" in text for text in found)


@pytest.mark.parametrize("size", [1, 12])
def test_only_the_element_with_the_text_is_kept_with_its_title(spark, size):
    pages = [("h.example", f"<body><div class=a>Seen {i} times</div><div class=b><h1>Title {i}</h1><div class=c><p>{sentence(i, 99)}</p></div></div></body>") for i in range(size)]
    assert texts(spark, pages) == [f"Title {i}\n{sentence(i, 99)}" for i in range(size)]


def test_copies_of_one_article_keep_their_text(spark):
    found = texts(spark, [("h.example", page(1))] * 3 + [("h.example", page(i)) for i in range(2, 6)])
    assert all(sentence(1) in text and sentence(501) in text for text in found[:3])


def test_a_single_page_and_an_empty_table(spark):
    assert sentence(1) in texts(spark, [("one.example", page(1))])[0]
    assert texts(spark, []) == []


def test_words_in_class_names_do_not_cost_text(spark):
    body = ("<article><div class='entry-header'><h1>T</h1></div><p class='share-price'>Up</p><p id='search-term'>Query</p>"
            "<div class='site-footer'>f</div><div class='share-buttons'>s</div><div class='comments'><p class=c>Nice</p></div></article>")
    assert texts(spark, [("h.example", f"<body>{body}</body>")]) == ["T\nUp\nQuery"]


def test_repeated_text_of_a_marked_article_stays(spark):
    pages = [("h.example", f"<body><article><p>All rights reserved</p><p>{sentence(i)}</p></article><p>Out {i}</p></body>") for i in range(6)]
    assert texts(spark, pages) == [f"All rights reserved\n{sentence(i)}" for i in range(6)]


def test_long_pages_are_read_whole(spark):
    assert len(texts(spark, [("h.example", "<p>" + "word " * 300_000)])[0]) == 5 * 300_000 - 1
