"""Main text of web pages, by the template that pages of one host share.

Every page is cut into tokens: the path of each element, and each text together with its path.
Tokens that occur equally often on the same pages of a host form an equivalence class.  The class of
the page's root holds the elements that every page has: the host's template.  Classes of texts nest in
it: what stands on all pages, or only on some, such as a notice.  What these leave open are slots.  The
text of a page is that of the slots in the innermost element of the template that holds nearly all
of the host's open text.

Tags check the slots: menus, forms and the like are never text, and what a page marks as its article
is its text, even where it repeats or the template would leave it out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import corpus_table, stored

#: Part of a host's open text, and of its main headings, that the element chosen for its pages holds at least.
MAIN_SHARE = 0.9
#: Part of a host's pages on which a text stands at least to belong to its template, and the part of
#: these pages' text that its class makes up at most: copies of one article share nearly all of it.
PAGE_SHARE, TEXT_SHARE = 0.1, 0.5
TAG = re.compile(r"<!--.*?(?:-->|$)|<(script|style|noscript|template|textarea|title|svg)\b[^>]*>.*?(?:</\1\s*>|$)|<(/?)([a-zA-Z][a-zA-Z0-9]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCKS = {"address", "article", "aside", "blockquote", "body", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption", "figure",
          "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "li", "main", "nav", "ol", "p", "pre", "section",
          "summary", "table", "tr", "ul"}
#: Elements, and words in a class, id or role, that mark what is not the article.
ASIDE_TAGS = {"aside", "button", "dialog", "footer", "form", "head", "header", "iframe", "menu", "nav", "select"}
ASIDE_NAMES = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "contentinfo",
               "cookie", "cookies", "disqus", "footer", "header", "login", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
               "notice", "popup", "promo", "related", "replies", "search", "share", "sidebar", "signup", "social", "sponsor", "sponsored",
               "subscribe", "widget"}
#: Words that may stand beside them in a class or id, as in site-footer; other words mean something else.
PLACE_WORDS = {"area", "bar", "block", "bottom", "box", "button", "buttons", "container", "content", "form", "global", "inner", "left", "links",
               "list", "main", "page", "primary", "right", "secondary", "section", "site", "text", "top", "wrap", "wrapper"}
ARTICLE_NAMES = {"article", "main"}


def marks_aside(label: str) -> bool:
    """Whether a class, id or role says that an element is not the article."""
    words = set(re.split(r"[_-]+", label)) - {""}
    return bool(words & ASIDE_NAMES) and words <= ASIDE_NAMES | PLACE_WORDS


def texts_of(html: str) -> Iterator[tuple[str, str, bool, bool, int, tuple[int, ...]]]:
    """Each text of a page: its path, the text, whether in an article, whether aside, its block, and
    where each of the elements around it begins.

    A closing tag also closes what was left open inside it, and a new block ends a paragraph."""
    open_tags: list[tuple[str, str, bool, bool, tuple[int, ...]]] = [("", "", False, False, (0,))]
    block, at = 0, 0
    for match in TAG.finditer(html):
        if match.start() > at:
            yield open_tags[-1][1], html[at : match.start()], open_tags[-1][2], open_tags[-1][3], block, open_tags[-1][4]
        at = match.end()
        name = (match[3] or "").lower()
        if not name:
            continue
        block += name in BLOCKS
        if name == "br":
            yield open_tags[-1][1], " ", open_tags[-1][2], open_tags[-1][3], block, open_tags[-1][4]
        if match[2]:
            for i in range(len(open_tags) - 1, 0, -1):
                if open_tags[i][0] == name:
                    del open_tags[i:]
                    break
            continue
        if name in BLOCKS:
            for i in range(len(open_tags) - 1, 0, -1):
                if open_tags[i][0] == "p":
                    del open_tags[i:]
                    break
                if open_tags[i][0] in BLOCKS:
                    break
        if name in EMPTY:
            continue
        labels = set(" ".join("".join(x) for x in NAMES.findall(match[4])).lower().split()) if match[4] else set()
        _, path, article, aside, starts = open_tags[-1]
        # An article's own header holds its title.
        aside = aside or any(map(marks_aside, labels)) or name in ASIDE_TAGS and not (name == "header" and article)
        article = article or name in ARTICLE_NAMES or "main" in labels
        open_tags.append((name, f"{path}/{name}" + "".join(f".{x.replace('/', '_')}" for x in sorted(labels)), article, aside, (*starts, at)))
    if at < len(html):
        yield open_tags[-1][1], html[at:], open_tags[-1][2], open_tags[-1][3], block, open_tags[-1][4]


def _token(path: str, text: str) -> int:
    return xxhash.xxh64_intdigest(f"{path}\n{' '.join(text.split())}") - (1 << 63)


def _under(path: str, element: str) -> bool:
    return path == element or path.startswith(element + "/")


def main_text(html: str | None, element: str = "", template: frozenset[int] = frozenset()) -> str:
    """The blocks of a page's main text joined by line ends: the slots in ``element`` that the host's
    ``template`` texts leave open, corrected by what the page marks as its article."""
    kept: dict[int, list[str]] = {}
    texts = [x for x in texts_of(html or "") if not x[3]]
    marked = any(article for _, _, article, _, _, _ in texts)
    for path, text, article, _, block, _ in texts:
        if article if marked else _under(path, element) and _token(path, text) not in template:
            kept.setdefault(block, []).append(text)
        elif text.isspace():
            kept.setdefault(block, []).append(" ")
    blocks = (" ".join(unescape("".join(parts)).split()) for parts in kept.values())
    return "\n".join(b for b in blocks if b)


TOKEN_TYPE = "host string, page bigint, token bigint, element string, n int, chars bigint, heads int, page_chars bigint"
#: Elements that hold blocks; a page's text may be all that stands in one of them.
CONTAINERS = {"", "article", "body", "center", "div", "html", "main", "section", "table", "tbody", "td", "tr"}


def page_tokens(html: str | None) -> Iterator[tuple[int, str | None, int, int, int]]:
    """The tokens of a page: hash, path if a container, occurrences, and the characters and main headings
    of open text in it."""
    elements: dict[str, list[int]] = {"": [1, 0, 0]}
    opened: dict[str, int] = {"": 0}
    texts: dict[int, list[int]] = {}
    for path, text, _, aside, _, starts in texts_of(html or ""):
        if aside or text.isspace():
            continue
        size = len(text.strip())
        found = texts.setdefault(_token(path, text), [0, 0])
        found[0] += 1
        found[1] += size
        parts = path.split("/")
        head = any(part.partition(".")[0] == "h1" for part in parts)
        element = ""
        for part, start in zip(parts, starts, strict=True):
            element += f"/{part}" if part else ""
            if part.partition(".")[0] in CONTAINERS:
                count = elements.setdefault(element, [0, 0, 0])
                count[0] += opened.get(element) != start
                opened[element] = start
                count[1] += size
                count[2] += head
    yield from ((_token(path, ""), path, *counts) for path, counts in elements.items())
    yield from ((token, None, n, size, 0) for token, (n, size) in texts.items())


def host_templates(pages: DataFrame) -> DataFrame:
    """Each ``host`` with its main ``element`` and the texts of its ``template``, for pages with
    ``host``, ``page`` and ``html``.

    An occurrence vector is summed up as count * hash(page) over the pages, so that hosts of any
    size are grouped without bringing their pages together."""
    def tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for host, page, html in batch.itertuples(index=False):
                found = list(page_tokens(html))
                rows += [(host, page, *token, found[0][3]) for token in found]
            yield pd.DataFrame(rows, columns=["host", "page", "token", "element", "n", "chars", "heads", "page_chars"])

    counted = pages.select("host", "page", "html").mapInPandas(tokens, TOKEN_TYPE)
    vectors = stored(counted.groupBy("host", "token", "element").agg(
        F.count("*").alias("pages"), F.sum((F.col("n") * F.col("page")).cast("decimal(38,0)")).alias("vector"),
        F.sum("chars").alias("chars"), F.sum("heads").alias("heads"), F.sum("page_chars").alias("page_chars"),
    ).filter("pages > 1 or element is not null"), "page_tokens")
    roots = vectors.filter("element = ''").select(
        "host", F.col("pages").alias("all_pages"), F.col("vector").alias("root"), F.col("chars").alias("all_chars"), F.col("heads").alias("all_heads"))
    placed = vectors.join(roots, "host")
    main = placed.filter(F.col("element").isNotNull() & (F.col("vector") == F.col("root")) & (F.col("chars") >= MAIN_SHARE * F.col("all_chars"))
                         & (F.col("heads") >= MAIN_SHARE * F.col("all_heads")))
    main = main.groupBy("host").agg(F.max_by("element", F.length("element")).alias("element"))
    # A class is as large as all its texts together; they stand on the same pages.
    texts = placed.filter(F.col("element").isNull() & (F.col("pages") >= PAGE_SHARE * F.col("all_pages")))
    classes = texts.groupBy("host", "pages", "vector").agg(
        F.sum("chars").alias("chars"), F.max("page_chars").alias("page_chars"), F.collect_list("token").alias("tokens"))
    template = classes.filter(F.col("chars") <= TEXT_SHARE * F.col("page_chars")).groupBy("host").agg(F.flatten(F.collect_list("tokens")).alias("template"))
    return main.join(template, "host", "left")


def page_texts(pages: DataFrame) -> DataFrame:
    """``pages`` (``url``, ``html``) with the main text of each in ``text``.

    A null or empty page has an empty text; a page without a host gets no template, and neither do
    the texts of a host's only page.  Repeated rows are one more page each and get equal texts; no
    pages give no rows.  Pages of any length are read whole.  An input column ``text`` is replaced."""
    host = F.coalesce(F.parse_url(F.regexp_replace("url", r"[^\x21-\x7E]|[|<>\"{}^`\\]", "_"), F.lit("HOST")), F.lit(""))
    rows = pages.withColumn("_page_host", F.lower(host))
    keyed = rows.filter("_page_host != ''").select(
        F.col("_page_host").alias("host"), F.shiftright(F.xxhash64("url", "html"), 12).alias("page"), "html")
    templates = stored(host_templates(keyed), "page_templates")

    @F.pandas_udf("string")
    def extract(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for columns in batches:
            yield pd.Series([main_text(html, element or "", frozenset() if known is None else frozenset(known))
                             for html, element, known in zip(*columns, strict=True)], dtype=object)

    known = templates.select(F.col("host").alias("_page_host"), F.col("element").alias("_page_element"), F.col("template").alias("_page_template"))
    found = rows.join(known, "_page_host", "left")
    return found.withColumn("text", extract("html", "_page_element", "_page_template")).drop("_page_host", "_page_element", "_page_template")


def page_text_job(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return page_texts(corpus_table(spark, root, "pages")).select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))
