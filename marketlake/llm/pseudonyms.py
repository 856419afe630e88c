"""Format-preserving pseudonyms for personal data in texts.

A value found in a text is taken apart into small numbers (digits, letters, the bytes of an
address, the day of a date), each below its own limit.  A keyed Feistel network permutes them
within those limits: one half is shifted by a hash of the other, in turns.  So a card number
stays a valid card number and a date a date, equal values get equal pseudonyms in all
documents, different values different ones, and nobody without the key can go back.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import corpus_table

ROUNDS = 8
EMAIL = r"(?<![\w.%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9][A-Za-z0-9.-]*\.[A-Za-z]{2,}"
ADDRESS = r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)"
YEAR_FIRST = r"(?<![\w-])(?:19|20)\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?![\w]|-\d)"
DAY_FIRST = r"(?<![\w/])(?:0[1-9]|[12]\d|3[01])/(?:0[1-9]|1[0-2])/(?:19|20)\d\d(?![\w/])"
SOCIAL = r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"
GROUPED_CARD = r"\d{4}(?:(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5})(?![ -]?\d)"
#: A telephone number ends before digits that begin another value.
PHONE = (r"(?<!\w)\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})(?:[ .-]?(?!"
         + "|".join([ADDRESS, YEAR_FIRST, DAY_FIRST, SOCIAL, GROUPED_CARD]) + r")\d{2,4}){2,3}(?!\d)")
CARD = r"(?<![\w.+-])\d(?:[ -]?\d){12,18}(?![\w]|-\d)"
ACCESS_KEY = r"(?<!\w)AKIA[A-Z0-9]{16}(?!\w)"
SECRET = r"""(?<=["'])(?<=(?i:token|secret|password|key) ?[=:] ?["'])[A-Za-z0-9_-]{16,}"""
#: Country codes, by which the rest of a number is told however it is spaced.
COUNTRY = r"^(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
#: One look at the next character rules most patterns out, which takes a quarter of the time.
VALUE = "|".join([EMAIL, r"(?=\d)(?:" + "|".join([ADDRESS, YEAR_FIRST, DAY_FIRST, SOCIAL, CARD]) + ")", PHONE, ACCESS_KEY, SECRET])
#: Dates move within 250 * 292 days from here, until November 2099.
FIRST_DAY, YEARS, DAYS = "1900-01-01", 250, 292


def permuted(numbers: Column, limits: Column, key: str) -> Column:
    """``numbers`` (an array; each at least 0 and below its limit) permuted within ``limits``."""
    half = F.floor(F.size(numbers) / 2).cast("int")

    def turn(now: Column, step: Column) -> Column:
        first = step % 2 == 0
        other = F.when(first, F.slice(now, half + 1, F.size(now) - half)).otherwise(F.slice(now, 1, half))
        shifted = lambda x, i: F.when(
            (i < half) == first,
            F.pmod(x + F.pmod(F.xxhash64(other, F.lit(key), step, i), F.get(limits, i)), F.get(limits, i)),
        ).otherwise(x)
        return F.transform(now, shifted)

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), numbers.cast("array<bigint>"), turn)


def _permuted_characters(text: Column, key: str) -> Column:
    """Digits stay digits (0 and 1 among themselves, so that area codes stay valid), letters
    letters of their case; other characters stay."""
    codes = F.transform(F.split(text, ""), F.ascii)

    def by_kind(code: Column, low, digit, small, capital, other) -> Column:
        return (F.when(code.between(48, 49), low).when(code.between(50, 57), digit).when(code.between(97, 122), small)
                .when(code.between(65, 90), capital).otherwise(other))

    first = lambda c: by_kind(c, F.lit(48), F.lit(50), F.lit(97), F.lit(65), c)
    limit = lambda c: by_kind(c, F.lit(2), F.lit(8), F.lit(26), F.lit(26), F.lit(1)).cast("bigint")
    new = permuted(F.transform(codes, lambda c: c - first(c)), F.transform(codes, limit), key)
    return F.array_join(F.zip_with(new, codes, lambda n, c: F.char(n + first(c))), "")


def _valid_card(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def _permuted_card(text: Column, key: str) -> Column:
    """All digits but the last are permuted; the last is set so that the number stays valid."""
    digits = F.regexp_replace(text, r"\D", "")
    body = F.transform(F.split(F.substring(digits, F.lit(1), F.length(digits) - 1), ""), lambda c: c.cast("int"))
    new = F.array_join(permuted(body, F.transform(body, lambda _: F.lit(10).cast("bigint")), key).cast("array<string>"), "")
    check = F.expr("cast(0 as int)")
    for digit in range(1, 10):
        check = F.when(_valid_card(F.concat(new, F.lit(str(digit)))), F.lit(digit)).otherwise(check)
    return _spaced_like(text, F.concat(new, check.cast("string")))


def _spaced_like(text: Column, digits: Column) -> Column:
    """``text`` with its digits replaced by ``digits``, one by one; all else stays."""
    place = lambda i: F.length(F.regexp_replace(F.substring(text, F.lit(1), i + 1), r"\D", ""))
    return F.array_join(F.transform(F.split(text, ""), lambda c, i: F.when(c.rlike(r"\d"), F.substring(digits, place(i), F.lit(1))).otherwise(c)), "")


def _permuted_date(text: Column, pattern: str, key: str) -> Column:
    day = F.datediff(F.try_to_date(text, pattern), F.lit(FIRST_DAY).cast("date"))
    new = permuted(F.array(F.floor(day / DAYS), (day % DAYS).cast("bigint")), F.array(F.lit(YEARS).cast("bigint"), F.lit(DAYS).cast("bigint")), key)
    moved = F.date_add(F.lit(FIRST_DAY).cast("date"), (F.get(new, F.lit(0)) * DAYS + F.get(new, F.lit(1))).cast("int"))
    return F.when((day >= 0) & (day < YEARS * DAYS), F.date_format(moved, pattern)).otherwise(text)


def _permuted_phone(text: Column, key: str) -> Column:
    """The digits after the country code are permuted, so that all spellings of a number agree."""
    digits = F.regexp_replace(text, r"\D", "")
    country = F.regexp_extract(digits, COUNTRY, 0)
    rest = F.substring(digits, F.length(country) + 1, F.length(digits))
    return _spaced_like(text, F.concat(country, _permuted_characters(rest, key)))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value found by ``VALUE``; numbers and dates that are not valid stay."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    octets = F.split(value, r"\.").cast("array<bigint>")
    address = F.array_join(permuted(octets, F.transform(octets, lambda _: F.lit(256).cast("bigint")), key).cast("array<string>"), ".")
    at = F.instr(value, "@")
    return (
        F.when(at > 0, F.concat(_permuted_characters(F.substring(value, F.lit(1), at - 1), key), F.substring(value, at, F.length(value))))
        .when(whole(ADDRESS), address)
        .when(whole(YEAR_FIRST), _permuted_date(value, "yyyy-MM-dd", key))
        .when(whole(DAY_FIRST), _permuted_date(value, "dd/MM/yyyy", key))
        .when(value.startswith("+"), _permuted_phone(value, key))
        .when(whole(CARD), F.when(_valid_card(F.regexp_replace(value, r"\D", "")), _permuted_card(value, key)).otherwise(value))
        .when(value.startswith("AKIA"), F.concat(F.lit("AKIA"), _permuted_characters(F.substring(value, 5, 16), key)))
        .otherwise(_permuted_characters(value, key))
    )


def with_pseudonyms(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with all personal values in ``text`` replaced, and their number in ``n_replaced``.

    Covers e-mail addresses (the domain stays), telephone numbers in international form (the
    country code stays), payment cards, social security numbers, IPv4 addresses, dates, access
    keys and quoted secrets.  Texts without any, nulls and empty texts stay as they are; an input
    column ``n_replaced`` is replaced."""
    found = docs.withColumn("_private_values", F.regexp_extract_all("text", F.lit(VALUE), F.lit(0)))
    between = F.split("text", VALUE)
    new = F.concat(F.transform("_private_values", lambda v: pseudonym(v, key)), F.array(F.lit("")))
    text = F.array_join(F.zip_with(between, new, lambda a, b: F.concat(a, b)), "")
    return found.withColumns({
        "text": F.when(F.size("_private_values") > 0, text).otherwise(F.col("text")),
        "n_replaced": F.greatest(F.size("_private_values"), F.lit(0)),
    }).drop("_private_values")


#: The Spark setting that holds the secret key.
KEY_SETTING = "spark.marketlake.pseudonymKey"


def pseudonyms_job(spark: SparkSession, root: str, key: str | None = None) -> DataFrame:
    """Every document with pseudonyms in place of personal data.

    The key is taken from ``spark.marketlake.pseudonymKey`` unless given.  Without either, a random
    one is drawn, and pseudonyms agree within this run only."""
    key = key or spark.conf.get(KEY_SETTING, None) or secrets.token_hex(16)
    return with_pseudonyms(corpus_table(spark, root, "documents").select("doc_id", "text"), key)
