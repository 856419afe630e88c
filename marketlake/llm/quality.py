"""Quality rules: repetition limits, and divergence from how the language is usually written.

Each text becomes a histogram of character classes and one of common words.  References are the
pooled histograms of all texts, per language, that pass the base rules.  A text whose
Jensen-Shannon distance to every reference is too large is rejected.  Short texts are not judged
by it, since their histograms say little, nor texts whose own language has no reference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import corpus_table, stored

SPACE = r"[\x20\x09-\x0D]+"
#: Frequent function words of each language that has a reference.
COMMON_WORDS = {
    "de": ["den", "der", "die", "ein", "und"],
    "en": ["and", "in", "of", "the", "to"],
    "es": ["de", "en", "la", "que", "y"],
    "fr": ["de", "et", "la", "le", "les"],
}
BINS = sorted({word for words in COMMON_WORDS.values() for word in words})
#: What the characters of words count as; all others are small letters.
CLASSES = {
    "capital": r"\p{Lu}\p{Lt}", "digit": r"\p{N}", "sentence": r".,;:!?'\"()\-", "symbol": r"\p{S}#*$%&|<>@/\\_\[\]{}",
}
#: Texts of fewer words are judged by the base rules alone.
LEAST_WORDS = 100
#: Jensen-Shannon distances (0 to 1) beyond which a text is unlike its language.
MOST_CHARACTER_DISTANCE, MOST_WORD_DISTANCE = 0.25, 0.2
WORDS, LINES, PLACES, SORTED, REPEATED, RARE, COMMON, HISTOGRAMS, REFERENCES = (
    "_quality_" + x for x in ("words", "lines", "places", "sorted", "repeated", "rare", "common", "histograms", "references"))


def _characters(text: Column, members: str) -> Column:
    """How many characters of ``text`` are among ``members`` (as inside brackets of a pattern)."""
    return F.char_length(F.regexp_replace(text, f"[^{members}]+", "")).cast("bigint")


def _beside(array: Column, i: Column, same) -> Column:
    """Whether the element at ``i`` is like the one before or after it."""
    x, none = F.get(array, i), F.lit(False)
    return F.coalesce(same(F.get(array, i - 1), x), none) | F.coalesce(same(F.get(array, i + 1), x), none)


def repeated_word_count(df: DataFrame, words: str, out: str) -> DataFrame:
    """Adds ``out``: words in three-word windows that occur twice or more in the row's ``words``.

    Windows are sorted by a 32-bit hash with their position below it; only those beside an
    equal hash are compared word by word."""
    w = F.col(words)
    hashed = F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.shiftleft(
        F.hash(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).cast("bigint"), 32) + i)
    df = df.withColumn(SORTED, F.when(F.size(w) > 3, F.sort_array(hashed)).otherwise(F.array().cast("array<bigint>")))
    near = F.filter(SORTED, lambda x, i: _beside(F.col(SORTED), i, lambda a, b: F.shiftright(a, 32) == F.shiftright(b, 32)))
    at = lambda x: x.bitwiseAND(F.lit((1 << 32) - 1)).cast("int")
    window = F.transform(near, lambda x: F.struct(
        F.concat_ws(" ", F.get(w, at(x)), F.get(w, at(x) + 1), F.get(w, at(x) + 2)).alias("text"), at(x).alias("at")))
    df = df.withColumn(PLACES, F.sort_array(window))
    equal = F.filter(PLACES, lambda x, i: _beside(F.col(PLACES), i, lambda a, b: a["text"] == b["text"]))
    df = df.withColumn(REPEATED, F.sort_array(F.transform(equal, lambda x: x["at"])))
    reach = F.transform(REPEATED, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(F.col(REPEATED), i + 1) - x, F.lit(3))))
    return df.withColumn(out, F.aggregate(reach, F.lit(0).cast("bigint"), lambda n, x: n + x)).drop(SORTED, PLACES, REPEATED)


def base_measures(docs: DataFrame) -> DataFrame:
    """``docs`` with word, symbol and repetition counts of each text, and ``base_failed``.

    A null or empty text has no words and fails."""
    text = F.coalesce(F.col("text"), F.lit(""))
    df = docs.withColumns({
        WORDS: F.filter(F.split(text, SPACE), lambda w: w != ""),
        LINES: F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
        RARE: F.regexp_replace(text, "[a-z \n]+", ""),
    })
    df = df.withColumns({
        "n_symbols": _characters(F.col(RARE), "#*$%&|<>"),
        "n_words": F.size(WORDS).cast("bigint"),
        "word_chars": F.aggregate(WORDS, F.lit(0).cast("bigint"), lambda n, w: n + F.char_length(w)),
        "n_dup_lines": (F.size(LINES) - F.size(F.array_distinct(LINES))).cast("bigint"),
    }).drop(LINES)
    df = repeated_word_count(df, WORDS, "n_repeat_words")
    return df.withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))


def _count_of(words: str, word: str) -> Column:
    return F.size(F.filter(words, lambda w: w == word)).cast("double")


def _shares(counts: Column, total: Column) -> Column:
    return F.transform(counts, lambda c: c / total)


def _distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms: the root of the divergence in bits."""
    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    both = F.zip_with(p, q, lambda a, b: (part(a, b) + part(b, a)) / 2)
    return F.sqrt(F.greatest(F.aggregate(both, F.lit(0.0), lambda s, x: s + x), F.lit(0.0)))


def measured(docs: DataFrame) -> DataFrame:
    """``base_measures`` with the histograms of each text in ``_quality_histograms``."""
    df = base_measures(docs)
    df = df.withColumn(COMMON, F.filter(WORDS, lambda w: w.isin(BINS)))
    rare = [_characters(F.col(RARE), members).cast("double") for members in CLASSES.values()]
    small = F.greatest(F.col("word_chars") - sum(rare[1:], rare[0]), F.lit(0.0))
    bins = [_count_of(COMMON, word) for word in BINS]
    rest = (F.col("n_words") - F.size(COMMON)).cast("double")
    return df.withColumn(HISTOGRAMS, F.struct(F.array(small, *rare).alias("characters"), F.array(*bins, rest).alias("words"))).drop(
        WORDS, RARE, COMMON)


def references(rows: DataFrame) -> DataFrame:
    """One row with the pooled histograms of each language that has common words here."""
    usual = rows.filter(~F.col("base_failed") & F.col("lang").isin(*COMMON_WORDS))

    def pooled(name: str, n: int) -> Column:
        return F.array(*[F.sum(F.col(HISTOGRAMS)[name][i]) for i in range(n)])

    per_language = usual.groupBy("lang").agg(
        pooled("characters", len(CLASSES) + 1).alias("characters"), pooled("words", len(BINS) + 1).alias("words"))
    for name in ("characters", "words"):
        total = F.aggregate(name, F.lit(0.0), lambda s, x: s + x)
        per_language = per_language.withColumn(name, _shares(F.col(name), total))
    return per_language.agg(F.collect_list(F.struct("lang", "characters", "words")).alias(REFERENCES))


def judged(measures: DataFrame) -> DataFrame:
    """The rows of ``measured`` with distances instead of histograms, and ``kept``.

    ``character_distance`` and ``word_distance`` are those of the nearest language.  They are
    null where no language has a reference, and count only for texts whose ``lang`` has one."""
    rows = stored(measures, "quality_measures")
    together = rows.join(F.broadcast(references(rows)))
    for name in ("characters", "words"):
        own = F.col(HISTOGRAMS)[name]
        total = F.aggregate(own, F.lit(0.0), lambda s, x: s + x)
        together = together.withColumn(f"_quality_{name}_share", F.when(total > 0, _shares(own, total)))
    def nearest(name: str) -> Column:
        share = F.col(f"_quality_{name}_share")
        return F.array_min(F.transform(REFERENCES, lambda r: _distance(share, r[name])))

    near = {"character_distance": nearest("characters"), "word_distance": nearest("words")}
    unlike = (F.col("character_distance") > MOST_CHARACTER_DISTANCE) | (F.col("word_distance") > MOST_WORD_DISTANCE)
    known = F.exists(REFERENCES, lambda r: r["lang"] == F.col("lang"))
    unlike = (F.col("n_words") >= LEAST_WORDS) & F.coalesce(known & unlike, F.lit(False))
    return together.withColumns(near).withColumn("kept", ~F.col("base_failed") & ~unlike).drop(
        HISTOGRAMS, REFERENCES, "_quality_characters_share", "_quality_words_share")


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")


def good_documents(docs: DataFrame) -> DataFrame:
    """``docs`` without those that fail the base rules or are unlike any language though their own is known.

    Needs ``text`` and ``lang`` and keeps the columns of ``docs``, nulls included; repeated rows
    are judged alike, and an empty table stays empty."""
    whole = docs.select(F.struct("*").alias("_quality_row"), "text", "lang")
    return judged(measured(whole)).filter("kept").select("_quality_row.*")


def quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of each document."""
    docs = corpus_table(spark, root, "documents").select("doc_id", "text", "lang")
    return judged(measured(docs).drop("text")).select(
        "doc_id", *MEASURES, "character_distance", "word_distance", "kept")
