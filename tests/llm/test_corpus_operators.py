"""The corpus operators against brute force and round trips, on small texts that include odd rows."""

from __future__ import annotations

import os
import random
import tracemalloc
import zlib

import numpy as np
import pandas as pd
import pytest

from marketlake.llm import (
    decontamination, mixing, near_duplicates, page_text, pseudonyms, quality, repeated_spans, sharding, token_files, toxicity,
)

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, shard string, n_words string"


def sentence(seed: int, words: int = 80) -> str:
    choose = random.Random(seed)
    return " ".join("".join(choose.choices("abcdefghij", k=choose.randint(2, 7))) for _ in range(words))


TEXTS = [sentence(0), sentence(0), sentence(0) + " more", sentence(1), sentence(2, 3000), "", None, "short", "é " * 60, sentence(1) + "\n" + sentence(0)]


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, an empty, a null and a long text; a repeated row, a null id, clashing names."""
    rows = [(i, text, "en" if i % 2 else None, f"s{i % 3}" if i != 4 else None, len(text or ""), "x", "y") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[3], (None, "a text without an id", None, None, None, None, None)], COLUMNS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], COLUMNS)


def test_shards_are_gapless_and_even(docs, nothing):
    rows = sharding.shuffled_shards(docs, shards=5).collect()
    places = sorted((r.shard, r.slot) for r in rows)
    assert len(set(places)) == docs.count()
    assert places == [(s, i) for s in range(5) for i in range(sum(r.shard == s for r in rows))]
    assert sharding.shuffled_shards(nothing).count() == 0


@pytest.mark.parametrize("count", [1, 2, 3, 10, 1000, 4097])
def test_permutation_keeps_all_numbers(spark, count):
    rows = sharding.permuted(spark.range(count), "id", count, seed=3).collect()
    assert sorted(r.id for r in rows) == list(range(count))


def test_mixture_keeps_every_document_and_its_limits(spark, nothing):
    rows = [(i, sentence(i, 20), "en", "large" if i < 90 else "small", 0, "", "") for i in range(100)]
    mixed = mixing.mixed_sources(spark.createDataFrame(rows, COLUMNS), entropy=1.0, repetition=3.0).collect()
    times = {i: sum(r.doc_id == i for r in mixed) for i in range(100)}
    assert {times[i] for i in range(90)} == {1}
    assert all(3 <= times[i] <= 4 for i in range(90, 100))
    assert mixing.mixed_sources(nothing).count() == 0


def test_mixture_handles_odd_rows(docs):
    ids = {r.doc_id for r in mixing.mixed_sources(docs).collect()}
    assert ids == {*range(len(TEXTS)), None}


def test_benchmark_words_match_brute_force(spark, docs, nothing):
    items = [(1, " ".join(sentence(0).split()[10:30])), (2, "Short!"), (3, None), (4, "  "), (4, sentence(77))]
    found = decontamination.benchmark_hits(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    by_id = {r.doc_id: r for r in found}
    assert (by_id[0].n_words, by_id[0].n_hit, by_id[0].hit_items, by_id[0].contaminated) == (80, 20, ["1"], True)
    assert (by_id[7].n_hit, by_id[7].hit_items, by_id[7].clean_text) == (1, ["2"], "")
    assert (by_id[3].n_hit, by_id[6].n_words, by_id[5].contaminated) == (0, 0, False)
    assert decontamination.decontaminated(nothing, spark.createDataFrame(items, "item_id long, text string")).count() == 0


def test_repeated_bytes_match_brute_force(docs, nothing):
    seen, expected = set(), {}
    for i, text in enumerate(TEXTS):
        data = (text or "").encode()
        gone = set()
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone.update(range(k, k + 100))
            seen.add(data[k : k + 100])
        expected[i] = bytes(b for k, b in enumerate(data) if k not in gone)
    found = repeated_spans.repeated_spans(docs.filter("doc_id is not null")).collect()
    assert {r.doc_id: repeated_spans.without_spans(r.text, r.repeated_spans)[0] for r in found} == expected
    assert repeated_spans.repeated_spans(nothing).count() == 0


def test_repeated_bytes_keep_all_other_columns(spark):
    rows = spark.createDataFrame([(1, sentence(5), "a", "b", 7), (2, sentence(5), "c", "d", 8)], "doc_id long, text string, doc string, code string, first int")
    found = repeated_spans.repeated_spans(rows).orderBy("doc_id").collect()
    assert [(r.doc, r.code, r.first, r.repeated_spans is None) for r in found] == [("a", "b", 7, True), ("c", "d", 8, False)]


def test_near_duplicates_share_a_class(docs, nothing):
    kept = near_duplicates.one_of_each_class(docs).collect()
    assert len(kept) == 9 and sum((r.text or "").startswith(sentence(0)) for r in kept) == 1
    assert near_duplicates.one_of_each_class(nothing).count() == 0


def test_near_copies_in_a_large_family_match_brute_force(spark):
    """Form letters that are 0.75 alike; every tenth has a copy at 0.82, and some differ in one word."""
    form, texts = sentence(1000, 124), []
    for i in range(400):
        own = sentence(2000 + i, 20)
        texts.append(f"{form} {own}")
        if i % 10 == 0:
            texts.append(f"{form} {' '.join(own.split()[:6])} {sentence(3000 + i, 14)}")
    texts += [f"{sentence(4000, 60)} w{i} {sentence(4001, 60)}" for i in range(300)]
    sets = [near_duplicates.shingles(text) for text in texts]
    links, root = [0] * len(texts), list(range(len(texts)))
    for i, one in enumerate(sets):
        for k in range(i):
            both = len(one & sets[k])
            if both >= 0.8 * (len(one) + len(sets[k]) - both):
                links[i], links[k] = links[i] + 1, links[k] + 1
                root = [min(root[i], root[k]) if r in (root[i], root[k]) else r for r in root]
    rows = near_duplicates.near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "_near_id long, text string")).collect()
    found = {r._near_id: r for r in rows}
    assert [found[i].class_id for i in range(len(texts))] == root
    assert [found[i].n_links for i in range(len(texts))] == links


def test_similarity_levels_reach_the_recall():
    shortest = near_duplicates.prefix_lengths(0.8, 0.999)[0]
    assert 1 - (1 - 0.8**shortest) ** near_duplicates.TREES >= 0.999


def test_repeated_words_match_brute_force(spark, docs, nothing):
    # Made-up texts with many repetitions.
    texts = ["a b c a b c d", "x " * 70, "a b a b a", "one two", sentence(5, 90) + " " + sentence(5, 10)]
    rows = quality.base_measures(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for row in rows:
        words = texts[row.doc_id].split()
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        assert row.n_repeat_words == len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)})
    assert {r.doc_id for r in quality.good_documents(docs).collect()} <= set(range(len(TEXTS)))
    assert quality.good_documents(nothing).count() == 0


def test_texts_of_a_language_without_reference_are_judged_by_the_base_rules(spark):
    # Made-up texts; only the English ones hold common words.
    english = [(i, " ".join(f"{a} {b}" for a, b in zip(sentence(i, 120).split(), ["the", "of", "and", "to", "in"] * 24)), "en") for i in range(20)]
    rows = [*english, (20, sentence(20, 150), "fi"), (21, sentence(21, 150), "en"), (22, sentence(22, 150), None), (23, "too short", "fi")]
    kept = quality.good_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert {r.doc_id for r in kept} == {*range(20), 20, 22}


def test_values_survive_packing():
    values = np.array([0, 1, 255, 256, 65535, 65536, 1 << 24, (1 << 32) - 1, 7], np.uint32)
    for count in range(len(values) + 1):
        control, data = token_files.packed(values[:count])
        assert token_files.unpacked(control, data, count).tolist() == values[:count].tolist()


class Heard:
    """A tokenizer that notes what it is asked for."""

    def __init__(self, tokenizer):
        self.tokenizer, self.texts = tokenizer, []

    def encode(self, text, **options):
        return self.tokenizer.encode(text, **options)

    def encode_batch_fast(self, texts, **options):
        self.texts += texts
        return self.tokenizer.encode_batch_fast(texts, **options)


def test_words_are_encoded_once_whatever_punctuation_follows():
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder = token_files.TextEncoder(open(file, encoding="utf-8").read())
    encoder.tokenizer = heard = Heard(encoder.tokenizer)
    texts = ["lantern. lantern, x", "lantern!? lantern lantern;", "don't. dogs'! it's, é. ...a... <|endoftext|>. a<|endoftext|>, _. x_. ²!", ""]
    for _ in range(2):
        assert [ids.tolist() for ids in encoder.encode(texts)] == [encoder.plain(text) for text in texts]
    assert " ".join(heard.texts).count("lantern") == 1


def test_token_files_give_back_the_tokenizer_ids(spark, docs, tmp_path):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(docs, str(tmp_path / "ids"), file, end_id=2)
    rows = sorted(token_files.read_token_files(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    encoder, start = token_files.TextEncoder(open(file, encoding="utf-8").read()), 0
    assert [r.doc_id for r in rows] == [None, 0, 1, 2, 3, 3, *range(4, len(TEXTS))]
    for row in rows:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        text = "a text without an id" if row.doc_id is None else TEXTS[row.doc_id] or ""
        assert (row.start, ids) == (start, [*encoder.plain(text), 2])
        start += len(ids)


def test_page_text_leaves_out_what_is_not_the_article(spark):
    # Made-up page.
    page = ("<html><head><title>t</title></head><body><nav>Menu</nav><div class='ad'>Buy</div><article><h1>A &amp; B</h1><p><b>One\n two<br>three"
            "<p>Four<script>x='</p>'</script><div class=comments>Nice!</div></article><footer>f</footer>")
    rows = spark.createDataFrame([(1, "https://h.example/1", page), (2, None, None), (3, "bad url", ""), (4, "http://h.example", "<p>plain"), (5, "https://h.example/5", None)], "page_id long, url string, html string")
    texts = {r.page_id: r.text for r in page_text.page_texts(rows).collect()}
    assert texts == {1: "A & B\nOne two three\nFour", 2: "", 3: "", 4: "plain", 5: ""}


def test_pseudonyms_keep_format_and_links(spark, docs):
    # Made-up personal data.
    text = "Mail ann.lee7@shop.example.com or +1 (956) 555-0122, card 4111111111111111, born 1984-02-29, from 10.1.2.3; order 1234567890123."
    rows = pseudonyms.with_pseudonyms(spark.createDataFrame([(1, text), (2, text.upper()), (3, "4111 1111 1111 1111"), (4, None)], "doc_id long, text string"), "k").collect()
    new = rows[0].text
    assert not any(x in new for x in ("ann.lee7", "555-0122", "4111111111111111", "1984-02-29", "10.1.2.3"))
    assert "@shop.example.com" in new and "1234567890123" in new and len(new.split()) == len(text.split())
    card = new.split("card ")[1][:16]
    digits = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(card))]
    assert sum(d - 9 * (d > 9) for d in digits) % 10 == 0
    assert rows[2].text.replace(" ", "") == card and rows[3].text is None


def test_pseudonyms_cover_secrets_in_capitals_and_values_after_a_number(spark):
    # Made-up personal data and secrets.
    number, secret = "+1 (826) 555-4081", "Zk3v9QpLw8sTn2Xc"
    after = ["190.137.223.204", "1984-02-29", "29/02/1984", "123-45-6789", "4111 1111 1111 1111", "and more"]
    texts = [f"{number} {value}" for value in after] + [f'{word}="{secret}"' for word in ("TOKEN", "Password", "key")]
    rows = pseudonyms.with_pseudonyms(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "k").collect()
    new = [r.text for r in sorted(rows, key=lambda r: r.doc_id)]
    assert [r.n_replaced for r in sorted(rows, key=lambda r: r.doc_id)] == [2] * 5 + [1] * 4
    assert len({text[: len(number)] for text in new[:6]}) == 1 and not any(secret in text for text in new)


def test_toxic_words_are_found_with_other_endings_and_spacing():
    # Made-up insults in made-up sentences.
    clean = [sentence(i, 60) for i in range(60)]
    toxic = [f"{sentence(100 + i, 30)} you zorkul{'ang' if i % 2 else 'em'} {sentence(200 + i, 30)}" for i in range(60)]
    model = toxicity.ToxicityModel(toxic[:40], clean[:40])
    match = toxicity.matcher(model.landmarks)
    score = lambda text: model.score(match, text)
    assert all(score(t) >= 0.5 for t in toxic[40:]) and all(score(t) < 0.5 for t in [*clean[40:], "", None])
    assert score("such a z.o.r.k.u.l indeed") >= 0.5 and score("z o r k u l") >= 0.5


def test_checksums_are_of_the_ids(spark, docs):
    rows = sharding.shard_digest(docs.filter("doc_id = 3")).collect()
    assert {r.text_crc32 for r in rows} == {zlib.crc32(TEXTS[3].encode())}


def test_repeated_spans_hash_texts_in_little_memory():
    texts = [sentence(seed, 20_000) for seed in range(80)]
    rows = pd.DataFrame({"doc": range(80), "code": 0, "text": texts})
    assert sum(map(len, texts)) > 8 << 20
    tracemalloc.start()
    try:
        found = sum(len(runs) for runs in repeated_spans._runs(iter([rows])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found > 100_000
    assert peak < 200 << 20
