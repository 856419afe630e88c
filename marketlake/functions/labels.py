"""Business labels and text cleaning for chat and order analysis, as ``Column`` expressions."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

LESS_THAN_1_HOUR = "Less than 1 hour"
ONE_TO_2_HOURS = "1-2 hours"
MORE_THAN_2_HOURS = "More than 2 hours"
WITHIN_5_MINUTES = "Within 5 minutes"
MORE_THAN_5_MINUTES = "More than 5 minutes"
OFFICE_HOURS = "Office Hours"
OUTSIDE_OFFICE_HOURS = "Outside of Working Hours"
HAVENT_ORDERED = "Haven't ordered"
ORDER_AFTER_CHAT = "Order After Chat"
ORDER_BEFORE_CHAT = "Order Before Chat"

# Stop words removed from answered chat messages, as the seller's report defines them.
# The list is matched after punctuation is deleted, so "don't" can never match.
CHAT_STOP_WORDS = (
    "yet", "hello", "assist", "today", "has", "which", "now", "tell", "from", "try", "ya",
    "1", "2", "may", "let", "my", "so", "have", "your", "do", "don't", "me", "ask", "us",
    "our", "take", "really", "about", "waiting", "soon", "yes", "please", "how", "what",
    "where", "when", "can", "hi", "sorry", "i", "we", "help", "you", "shopee", "chat",
    "content", "type", "not", "supported", "check", "message", "a", "an", "and", "are",
    "as", "at", "be", "but", "by", "for", "if", "in", "into", "is", "it", "no", "not", "of",
    "on", "or", "such", "that", "the", "their", "then", "there", "these", "they", "this",
    "to", "was", "will", "with",
)

# Characters that Python's str.split() treats as whitespace.
_WHITESPACE = (
    r"[\t\n\x{0b}\f\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"
)
_PUNCTUATION = "[" + "".join("\\" + ch for ch in string.punctuation) + "]"


def reply_time_bucket(minutes: Column, one_to_two_upper: float | None = None) -> Column:
    """Under 60 minutes, under 120 (or up to ``one_to_two_upper`` inclusive), otherwise;
    an unknown time takes the last label."""
    second = minutes < 120 if one_to_two_upper is None else minutes.between(60, one_to_two_upper)
    return (
        F.when(minutes < 60, LESS_THAN_1_HOUR)
        .when(second, ONE_TO_2_HOURS)
        .otherwise(MORE_THAN_2_HOURS)
    )


def fast_reply_flag(minutes: Column) -> Column:
    """Under 5 minutes; exactly 5 and unknown are not fast."""
    return F.when(minutes < 5, WITHIN_5_MINUTES).otherwise(MORE_THAN_5_MINUTES)


def in_office_hours(time_text: Column) -> Column:
    """True for ``HH:mm:ss`` between 10:00:00 and 19:00:00, both inclusive."""
    return F.coalesce(time_text.between("10:00:00", "19:00:00"), F.lit(False))


def office_hours_flag(time_text: Column) -> Column:
    return F.when(in_office_hours(time_text), OFFICE_HOURS).otherwise(OUTSIDE_OFFICE_HOURS)


def order_chat_sequence(order_date: Column, chat_date: Column) -> Column:
    """Compares dates, so an order on the chat's day counts as after it."""
    return (
        F.when(order_date.isNull(), HAVENT_ORDERED)
        .when(order_date >= chat_date, ORDER_AFTER_CHAT)
        .otherwise(ORDER_BEFORE_CHAT)
    )


def clean_tokens(text: Column, stop_words=CHAT_STOP_WORDS) -> Column:
    """Lower-cased words with ASCII punctuation deleted, split on any whitespace,
    empty tokens and stop words removed; order and repeats are kept."""
    stop = F.array(*[F.lit(w) for w in dict.fromkeys(stop_words)])
    words = F.split(F.regexp_replace(F.lower(text), _PUNCTUATION, ""), _WHITESPACE)
    return F.filter(words, lambda w: (w != "") & ~F.array_contains(stop, w))


def clean_text(text: Column, stop_words=CHAT_STOP_WORDS) -> Column:
    """The cleaned words joined with one space; NULL stays NULL."""
    return F.when(text.isNotNull(), F.array_join(clean_tokens(text, stop_words), " "))


def is_cancelled(status: Column) -> Column:
    """Cancelled or Canceled, ignoring case and surrounding spaces."""
    return F.coalesce(F.lower(F.trim(status)).isin("cancelled", "canceled"), F.lit(False))
