"""How quality filters overlap: what each removes, alone and after others, in every order.

Whether a document is a copy of an earlier one can only be told for good once all are read.  So the
documents are read as a stream, and keyed state has every text's smallest document id so far.
When a smaller id arrives, the count made for the one held before is taken back and made anew with
the copy filter failed.  Each micro-batch adds such changes, positive and negative, to the counts per
part and set of failed filters; they are right after every batch, whatever order the files came in.

Orders of filters need no second look at documents: the few counts per part hold all answers.
"""

from __future__ import annotations

import hashlib
import json
from collections import Counter
from collections.abc import Iterator
from itertools import permutations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from marketlake.llm.common import corpus_table
from marketlake.session import run_folder
from marketlake.streaming.incremental import table_stream

#: Filters by letter, one bit each: too few words, repeated words, upper case, symbols, copy.
FILTERS = {"A": 1, "B": 2, "C": 4, "D": 8, "E": 16}
COPY = FILTERS["E"]
UPPER, SYMBOLS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"
FILES_PER_BATCH = 1000
#: Python is called once for each state, so that one state for each text would take many times as long.
TEXTS_PER_STATE = 250
#: Stands for a null document id, so that such rows come first.
NO_ID = -(1 << 63)
JUDGED = "doc_id bigint, part string, failed int, text_key string"
#: Documents of one text in one part that failed the same filters; ``first`` if none here has a smaller id.
GROUPED = "text_key string, part string, failed int, good boolean, toxic boolean, first boolean, doc_id bigint, n bigint"
CHANGES = "part string, failed int, good boolean, toxic boolean, n bigint"
ORDERS = "array<struct<filter_order:string,step:int,bit:int,earlier:int>>"


def failed_filters(text: str | None) -> int:
    """The bits of the filters that a text fails by itself; null is an empty text."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    return (
        FILTERS["A"] * (len(words) < 200)
        + FILTERS["B"] * (100 * len(set(words)) < 50 * len(words))
        + FILTERS["C"] * (100 * (len(data) - len(data.translate(None, UPPER))) > 2 * len(text or ""))
        + FILTERS["D"] * (len(data) > len(data.translate(None, SYMBOLS)))
    )


def _judged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        batch["failed"] = [failed_filters(t) for t in batch["text"]]
        batch["text_key"] = [hashlib.blake2b((t or "").encode("utf-8", "surrogatepass"), digest_size=16).hexdigest() for t in batch["text"]]
        yield batch[["doc_id", "part", "failed", "text_key"]]


def _grouped(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Copies met together as one row, so that a very frequent text sends few rows to its state."""
    for batch in batches:
        batch["first"] = batch["doc_id"] == batch.groupby("text_key")["doc_id"].transform("min")
        keys = ["text_key", "part", "failed", "good", "toxic", "first"]
        yield batch.groupby(keys, as_index=False, sort=False).agg(doc_id=("doc_id", "min"), n=("doc_id", "size"))


def _changes(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What new rows change in the counts.  The state holds, as JSON, the smallest id of each text and
    the counts made for it (one, but for repeated rows)."""
    texts = json.loads(state.get[0]) if state.exists else {}
    columns = ["text_key", "first", "doc_id", "part", "failed", "good", "toxic", "n"]
    arrived = [row for batch in batches for row in zip(*(batch[c].tolist() for c in columns), strict=True)]
    changes: Counter[tuple] = Counter()
    for text, first, doc, *_ in arrived:
        if first and (text not in texts or doc < texts[text][0]):
            for part, failed, good, toxic, n in texts.get(text, (doc, []))[1]:
                changes[part, failed, good, toxic] -= n
                changes[part, failed | COPY, good, toxic] += n
            texts[text] = doc, []
    for text, first, doc, part, failed, good, toxic, n in arrived:
        if first and doc == texts[text][0]:
            texts[text][1].append((part, failed, good, toxic, n))
            changes[part, failed, good, toxic] += n
        else:
            changes[part, failed | COPY, good, toxic] += n
    state.update((json.dumps(texts),))
    yield pd.DataFrame([(*cell, n) for cell, n in changes.items() if n], columns=["part", "failed", "good", "toxic", "n"])


def update_counts(docs: DataFrame, labels: DataFrame, work: str, states: int) -> DataFrame:
    """Read what has arrived in the stream ``docs`` and return the counts over all that ever did.

    ``docs`` has ``doc_id``, ``text`` and ``source``, ``labels`` has ``doc_id``, ``quality`` and
    ``toxic``.  Progress, state and changes are kept under ``work``: a run that was stopped goes on
    where it was, and one without new files changes nothing.  The texts are dealt to ``states`` keyed
    states by their checksums; one state should hold some hundred texts, and their number stays the
    same as long as ``work`` is used.  They live in the session's state store; choose the RocksDB one
    for corpora whose checksums exceed the executors' memory."""
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    part = F.coalesce("source", F.lit("")).alias("part")
    judged = docs.select("doc_id", "text", part).mapInPandas(_judged, JUDGED)
    no = F.lit(False)
    labelled = judged.join(known, "doc_id", "left").select(
        F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "part", "failed", "text_key",
        F.coalesce("good", no).alias("good"), F.coalesce("toxic", no).alias("toxic"))
    grouped = labelled.mapInPandas(_grouped, GROUPED).withColumn("state", F.pmod(F.xxhash64("text_key"), F.lit(states)))
    changes = grouped.groupBy("state").applyInPandasWithState(
        _changes, CHANGES, "texts string", "append", GroupStateTimeout.NoTimeout)
    query = changes.writeStream.format("parquet").outputMode("append").option("checkpointLocation", f"{work}/progress").trigger(
        availableNow=True).start(f"{work}/changes")
    query.awaitTermination()
    found = docs.sparkSession.read.schema(CHANGES).parquet(f"{work}/changes")
    return found.groupBy("part", "failed", "good", "toxic").agg(F.sum("n").alias("n")).where("n != 0")


def audit(counts: DataFrame) -> DataFrame:
    """Per part, order of the filters and step: what the step's filter removes, and what it could have.

    ``kept`` and ``removed`` are the documents after and by this step; ``redundant`` fail its filter
    but were removed before; ``unique_fails`` fail no other; ``good_lost`` and ``toxic_lost`` are
    those removed with that label; ``shapley`` sums what the filter removes over all orders."""
    steps = []
    for order in permutations(FILTERS):
        bits = [FILTERS[f] for f in order]
        steps += [{"filter_order": "".join(order), "step": i + 1, "bit": bit, "earlier": sum(bits[:i])} for i, bit in enumerate(bits)]
    rows = counts.select("*", F.inline(F.from_json(F.lit(json.dumps(steps)), ORDERS)))
    fails, gone = F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("failed").bitwiseAND(F.col("earlier")) != 0

    def documents(which: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0))

    # Each of a document's failed filters comes first in an equal share of the 120 orders.
    share = F.when(fails, F.col("n") * F.expr("120 div bit_count(failed)")).otherwise(0)
    return rows.groupBy("part", "filter_order", "step").agg(
        documents(~fails & ~gone).alias("kept"), documents(fails & ~gone).alias("removed"), documents(fails & gone).alias("redundant"),
        documents(F.col("failed") == F.col("bit")).alias("unique_fails"),
        documents(fails & ~gone & F.col("good")).alias("good_lost"), documents(fails & ~gone & F.col("toxic")).alias("toxic_lost"),
        F.sum(share).alias("shapley"),
    )


def filter_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """The audit over all documents.  Null texts are empty, null sources the part without a name; rows
    repeated with one id are no copies of each other; a null id comes before all others."""
    states = corpus_table(spark, root, "documents").count() // TEXTS_PER_STATE + 1
    docs = table_stream(spark, root, "documents", FILES_PER_BATCH)
    return audit(update_counts(docs, corpus_table(spark, root, "labels"), run_folder(spark, "filter_audit"), states))
