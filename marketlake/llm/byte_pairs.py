"""Byte-level BPE: texts to token ids by a file of ranks, and back to the same bytes.

A text is first cut into pieces: contractions (``'s``), words, numbers and runs of other characters,
each with the space before it, and runs of white space.  No regular expression does this.  Each
character becomes a symbol, and each symbol a function on the eight states that a reader can be in.
Composing functions is associative and there are few different ones, so numpy composes them for
thousands of stretches of text side by side; the state before each character then tells whether a
piece begins there.

Pieces are merged pair by pair, lowest rank first, once for each different piece; a process keeps
what it has merged.  The end of every token in its text is kept besides its id, so that any range of
tokens can be decoded, or found in the text, alone.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import unicodedata
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import corpus_table

#: What Unicode calls white space.
WHITE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
OTHER, LETTER, NUMBER, SPACE, BLANK = range(5)
#: Symbols besides these: an apostrophe before one or two letters that make a contraction; a space
#: and other white space before a visible character; the end of a text.
SHORT, LONG, LAST_SPACE, LAST_BLANK, END = range(5, 10)
#: States: after a finished piece; in letters, numbers, others; after a space that joins the next
#: piece; in white space; one and two letters before the end of a contraction.
DONE, IN_LETTERS, IN_NUMBERS, IN_OTHERS, JOINING, IN_BLANKS, ONE_LEFT, TWO_LEFT = range(8)
#: Characters and documents handled at once.
STRETCH, DOCUMENTS = 1 << 21, 400
MOST_PIECES = 1_000_000


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """The state after ``symbol``, and whether a piece begins with it."""
    if symbol == END:
        return DONE, True
    if state in (ONE_LEFT, TWO_LEFT):
        return (DONE if state == ONE_LEFT else ONE_LEFT), False
    if symbol in (LETTER, NUMBER):
        inside = IN_LETTERS if symbol == LETTER else IN_NUMBERS
        return inside, state not in (inside, JOINING)
    if symbol in (OTHER, SHORT, LONG):
        if state in (IN_OTHERS, JOINING):
            return IN_OTHERS, False
        return {OTHER: IN_OTHERS, SHORT: ONE_LEFT, LONG: TWO_LEFT}[symbol], True
    if symbol in (SPACE, BLANK):
        return IN_BLANKS, state != IN_BLANKS
    return (JOINING if symbol == LAST_SPACE else DONE), True


@lru_cache(maxsize=1)
def _functions() -> tuple[np.ndarray, np.ndarray]:
    """All functions on states that symbols can compose to, the symbols' own first, and the table of
    which one two of them make."""
    own = [tuple(_step(state, symbol)[0] for state in range(8)) for symbol in range(10)]
    known = list(own)
    index = {f: i for i, f in reversed(list(enumerate(known)))}
    for one in known:
        for then in own:
            if (both := tuple(then[s] for s in one)) not in index:
                index[both] = len(known)
                known.append(both)
    return np.array(known, np.uint8), np.array([[index[tuple(b[s] for s in a)] for b in known] for a in known], np.uint16)


BEGINS = np.array([[_step(state, symbol)[1] for symbol in range(10)] for state in range(8)])


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """The class of every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    classes = np.array([kinds.get(unicodedata.category(chr(i))[0], OTHER) for i in range(0x110000)], np.uint8)
    classes[WHITE] = BLANK
    classes[32] = SPACE
    return classes


def _symbols(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A symbol for each character; ``ends`` are the places of the line breaks that part the texts."""
    symbols = _classes()[codes]
    visible = np.append(symbols[1:] < SPACE, False)
    symbols[(symbols == SPACE) & visible] = LAST_SPACE
    symbols[(symbols == BLANK) & visible] = LAST_BLANK
    marks = np.flatnonzero(codes == ord("'"))
    # The last text ends in a line break, so that there is always one more character.
    first, second = codes[marks + 1], codes[np.minimum(marks + 2, len(codes) - 1)]
    symbols[marks[np.isin(first, [ord(c) for c in "stmd"])]] = SHORT
    pairs = [(ord(a), ord(b)) for a, b in ("re", "ve", "ll")]
    symbols[marks[np.any([(first == a) & (second == b) for a, b in pairs], axis=0)]] = LONG
    symbols[ends] = END
    return symbols


def _states_before(symbols: np.ndarray) -> np.ndarray:
    """The state before each character, from the composed functions of all before it."""
    functions, composed = _functions()
    width = max(1, int(len(symbols) ** 0.5))
    rows = -(-len(symbols) // width)
    padded = np.full(rows * width, END, np.uint16)
    padded[: len(symbols)] = symbols
    # Stretches stand side by side: one step composes the next character of each.
    stretches = np.ascontiguousarray(padded.reshape(rows, width).T)
    for i in range(1, width):
        stretches[i] = composed[stretches[i - 1], stretches[i]]
    firsts, state = [], DONE
    for whole in functions[stretches[-1]].tolist():
        firsts.append(state)
        state = whole[state]
    after = functions[stretches, np.array(firsts)].T.reshape(-1)
    return np.concatenate([[DONE], after[: len(symbols) - 1]])


def pieces(texts: Sequence[str]) -> tuple[list[str], np.ndarray]:
    """The pieces of all texts, one after another, and how many each text has."""
    joined = "\n".join([*texts, ""])
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    symbols = _symbols(codes, ends)
    starts = np.flatnonzero(BEGINS[_states_before(symbols), symbols])
    at_end = np.searchsorted(starts, ends)
    where = starts.tolist()
    found = [joined[a:b] for a, b in zip(where, [*where[1:], len(joined)], strict=True)]
    # The line break that ends each text is a piece of its own, and no part of the text.
    for i in reversed(at_end.tolist()):
        del found[i]
    return found, np.diff(at_end, prepend=-1) - 1


def merged(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece: the pair of lowest rank is joined first, of equal ones the leftmost."""
    if piece in ranks:
        return [ranks[piece]]
    # Tokens by their first byte; ``after`` is where the next token starts.
    size = len(piece)
    after, before, alive = list(range(1, size + 1)), list(range(-1, size - 1)), [True] * size
    waiting = [(rank, i, i + 2) for i in range(size - 1) if (rank := ranks.get(piece[i : i + 2])) is not None]
    heapq.heapify(waiting)
    while waiting:
        _, i, end = heapq.heappop(waiting)
        middle = after[i]
        # A pair is out of date if either token has been joined to another since.
        if not alive[i] or middle >= size or after[middle] != end:
            continue
        alive[middle], after[i] = False, end
        if end < size:
            before[end] = i
            if (rank := ranks.get(piece[i : after[end]])) is not None:
                heapq.heappush(waiting, (rank, i, after[end]))
        if (left := before[i]) >= 0 and (rank := ranks.get(piece[left:end])) is not None:
            heapq.heappush(waiting, (rank, left, end))
    return [ranks[piece[i : after[i]]] for i in range(size) if alive[i]]


class TokenCodec:
    """Encodes texts by ranks (the lines of a rank file: a token in base64, and its rank)."""

    def __init__(self, rank_lines: str):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(str.split, rank_lines.splitlines())}
        tokens = dict(sorted((rank, token) for token, rank in self.ranks.items()))
        self.sizes = np.zeros(max(tokens) + 1, np.int64)
        self.sizes[list(tokens)] = [len(t) for t in tokens.values()]
        self.firsts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(tokens.values()), np.uint8)
        self._forget()

    def _forget(self) -> None:
        """Start without pieces: ``known`` has the place of each one's ids in ``ids``."""
        self.known: dict[str, int] = {}
        self.starts, self.counts, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _learn(self, new: list[str]) -> None:
        found = [merged(piece.encode("utf-8", "surrogatepass"), self.ranks) for piece in new]
        counts = np.array([len(ids) for ids in found])
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(counts) - counts])
        self.counts = np.concatenate([self.counts, counts])
        self.ids = np.concatenate([self.ids, np.array([i for ids in found for i in ids], np.uint32)])

    def encode(self, texts: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text its token ids, and where in its bytes each token ends."""
        if len(self.known) > MOST_PIECES:
            self._forget()
        found, per_text = pieces(texts)
        if new := [p for p in dict.fromkeys(found) if p not in self.known]:
            self._learn(new)
        at = np.fromiter(map(self.known.__getitem__, found), np.int64, len(found))
        counts = self.counts[at]
        ends = np.cumsum(counts)
        total = int(ends[-1]) if len(ends) else 0
        ids = self.ids[np.arange(total) + np.repeat(self.starts[at] - ends + counts, counts)]
        tokens = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(per_text)])]
        for first, last in zip(tokens[:-1], tokens[1:], strict=True):
            yield ids[first:last], np.cumsum(self.sizes[ids[first:last]])

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> bytes:
        """The bytes of a range of tokens, given where each one ends in its text."""
        sizes = self.sizes[ids]
        if not len(ids):
            return b""
        origin = ends[0] - sizes[0]
        return self.bytes[np.arange(ends[-1] - origin) + np.repeat(self.firsts[ids] - ends + sizes + origin, sizes)].tobytes()


@lru_cache(maxsize=1)
def token_codec(rank_lines: str) -> TokenCodec:
    """The process's codec, with the pieces that it has met in earlier tasks."""
    return TokenCodec(rank_lines)


def _stretches(texts: list[str]) -> Iterator[slice]:
    """Ranges of texts of some ``STRETCH`` characters together; a longer text is alone."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        if i > first and (size + len(text) > STRETCH or i - first >= DOCUMENTS):
            yield slice(first, i)
            first, size = i, 0
        size += len(text)
    if texts:
        yield slice(first, len(texts))


def _rank_lines(spark: SparkSession, rank_file: str) -> Broadcast[str]:
    with open(rank_file, encoding="ascii") as file:
        return spark.sparkContext.broadcast(file.read())


def _encoded(batches: Iterator[pd.DataFrame], codec: TokenCodec) -> Iterator[tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]]:
    """Some document ids and their texts' tokens at a time."""
    for batch in batches:
        docs, texts = batch["doc_id"].astype("Int64").to_numpy(object, na_value=None), [t or "" for t in batch["text"]]
        for some in _stretches(texts):
            yield docs[some], list(codec.encode(texts[some]))


def encoded(docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id`` of each row of ``docs`` with its ``token_ids`` and ``token_ends``.

    Both are little-endian unsigned 32-bit integers: the ids, and where in the text's UTF-8 bytes
    each token ends.  Null and empty texts have none.  Equal rows stay equal rows, and other columns
    are not read."""
    ranks = _rank_lines(docs.sparkSession, rank_file)

    def tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for ids, found in _encoded(batches, token_codec(ranks.value)):
            yield pd.DataFrame({"doc_id": ids, "token_ids": [a.astype("<u4").tobytes() for a, _ in found],
                                "token_ends": [b.astype("<u4").tobytes() for _, b in found]})

    return docs.select("doc_id", "text").mapInPandas(tokens, "doc_id bigint, token_ids binary, token_ends binary")


def decoded(tokens: DataFrame, rank_file: str) -> DataFrame:
    """``tokens`` (as ``encoded`` returns them, whole or a range of each text's tokens) with their
    ``text_bytes``; a column of that name is replaced."""
    ranks = _rank_lines(tokens.sparkSession, rank_file)

    @F.pandas_udf("binary")
    def text_bytes(ids: pd.Series, ends: pd.Series) -> pd.Series:
        codec = token_codec(ranks.value)
        return pd.Series([codec.decode(np.frombuffer(a, "<u4"), np.frombuffer(b, "<u4").astype(np.int64)) for a, b in zip(ids, ends, strict=True)], dtype=object)

    return tokens.withColumn("text_bytes", text_bytes("token_ids", "token_ends"))


def token_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """Encode the texts of ``docs`` and decode them again; return checksums of the ids and the bytes.

    Both happen in one task, so that no tokens are sent between processes."""
    ranks = _rank_lines(docs.sparkSession, rank_file)

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = token_codec(ranks.value)
        for ids, found in _encoded(batches, codec):
            yield pd.DataFrame({
                "doc_id": ids, "n_tokens": [len(a) for a, _ in found],
                "ids_sha256": [hashlib.sha256(a.astype("<u4").tobytes()).hexdigest() for a, _ in found],
                "decoded_sha256": [hashlib.sha256(codec.decode(a, b)).hexdigest() for a, b in found],
            })

    return docs.select("doc_id", "text").mapInPandas(digests, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def token_digest_job(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return token_digests(corpus_table(spark, root, "documents"), ranks)
