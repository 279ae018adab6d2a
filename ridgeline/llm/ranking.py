"""Ranked lexical search: the best documents for every item of a query set."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridgeline.llm.batches import append_columns, written
from ridgeline.llm.words import byte_blocks

#: Letters and digits of ASCII, lower-cased, and all bytes of other characters; the rest is space.
TERM_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def term_counts(text: bytes | None, only: dict[bytes, int] | None = None) -> tuple[int, Counter]:
    """Number of terms in a text and how often each occurs; with ``only``, counts by its numbers."""
    total, counts = 0, Counter()
    for block in byte_blocks((text or b"").translate(TERM_BYTES)):
        terms = block.split()
        total += len(terms)
        counts.update(terms if only is None else filter(None, map(only.get, terms)))
    return total, counts


def build_index(docs: DataFrame, terms: dict[bytes, int], key: str, text: str) -> DataFrame:
    """(key, n, terms, tf): size of every document with a term, and its counts of ``terms``."""
    def prepare():
        def run(texts: list) -> list:
            found = [term_counts(t, terms) for t in texts]
            return [[n for n, _ in found], [list(c) for _, c in found],
                    [list(c.values()) for _, c in found]]
        return run

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    return append_columns(rows, "text", [("n", "long"), ("terms", "ints"), ("tf", "ints")], prepare,
                          ["key"]).filter("n > 0")


class Postings:
    """Impact-sorted lists of a block of documents: (document, impact) for every term."""

    def __init__(self, batch: pa.RecordBatch, weight: np.ndarray, documents: int, length: int):
        n, terms, tf = (batch.column(c) for c in ("n", "terms", "tf"))
        doc = np.repeat(np.arange(batch.num_rows), np.diff(terms.offsets.to_numpy()))
        term, tf = terms.flatten().to_numpy(), tf.flatten().to_numpy().astype(np.int64)
        m = 25 + 75 * n.to_numpy() * documents // length
        impact = weight[term] * (1_000_000_000 * tf // (1000 * tf + 8 * m[doc]))
        order = np.lexsort((doc, -impact, term))
        self.size, self.doc, self.impact = batch.num_rows, doc[order], impact[order]
        self.starts = np.searchsorted(term[order], np.arange(len(weight) + 1))

    def best(self, query: dict[int, int], k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that can be among the ``k`` best and reach ``floor``, with final scores.

        ``query`` has the repeats of its terms. Every round reads on in the sorted lists. A
        document's score lies between the sum of what was read of it and that sum plus the next
        impact of every list in which it has not been seen. Reading ends when all documents
        whose upper bound reaches the k-th lower bound have equal bounds, so that ties and
        scores are final; lists that no such document waits for are not read further.
        """
        terms, times = np.array(list(query)), np.array(list(query.values()))
        at, end = self.starts[terms], self.starts[terms + 1]
        low = np.zeros(self.size, np.int64)
        unseen = np.ones((len(terms), self.size), bool)
        waiting, depth = np.ones(len(terms), bool), 32
        while True:
            ahead = np.where(at < end, self.impact[np.minimum(at, len(self.impact) - 1)], 0) * times \
                if len(self.impact) else np.zeros(len(terms), np.int64)
            if ahead.sum() < floor and not low.any():
                return np.array([], int), low[:0]
            high = low + ahead @ unseen
            kth = np.partition(low, -k)[-k] if self.size > k else 0
            able = np.flatnonzero(high >= max(kth, floor, 1))
            if (high[able] == low[able]).all():
                return able, low[able]
            waiting = unseen[:, able].any(axis=1) & (ahead > 0)
            for i in np.flatnonzero(waiting):
                part = slice(at[i], min(at[i] + depth, end[i]))
                low[self.doc[part]] += self.impact[part] * times[i]
                unseen[i, self.doc[part]] = False
                at[i] = part.stop
            depth *= 4


def _search(index: DataFrame, queries: list[dict[int, int]], weight: np.ndarray, documents: int,
            length: int, k: int) -> DataFrame:
    """(query, key, score): the ``k`` best documents of every task for each query."""
    key = index.schema["key"]
    schema = T.StructType([T.StructField("query", T.IntegerType()), key,
                           T.StructField("score", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list] = [[] for _ in queries]
        kind = None
        for batch in batches:
            lists, kind = Postings(batch, weight, documents, length), batch.schema.field("key").type
            keys = batch.column("key")
            for found, query in zip(best, queries):
                rows, scores = lists.best(query, k, found[-1][0] if len(found) == k else 1)
                ids = keys.take(pa.array(rows)).to_pylist()
                found += zip(scores.tolist(), ids)
                found.sort(key=lambda x: (-x[0], x[1] is None, x[1] if x[1] is not None else 0))
                del found[k:]
        if kind is not None:
            rows = [(q, i, s) for q, found in enumerate(best) for s, i in found]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[j] for r in rows], t) for j, t in enumerate((pa.int32(), kind, pa.int64()))],
                ["query", "key", "score"])

    return index.mapInArrow(run, schema)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, key: str = "doc_id",
                   text: str = "text", item: str = "item_id", item_text: str = "text",
                   block: int = 5000) -> DataFrame:
    """(item, rank, key, score): the ``k`` documents with the highest scores for every item.

    Terms are runs of ASCII letters and digits and of all characters beyond ASCII, with A-Z
    lower-cased; a null text has none. A rare term weighs more, a further occurrence in a
    document adds less, and long documents need more occurrences. With N documents that have a
    term, L terms in them, n terms in a document, and a term in df documents, tf times in this one:
    weight w = floor(1000 ln((2N + 2) / (2df + 1))), m = 25 + 75 n N div L, and the score is the sum
    of w (10⁹ tf div (1000 tf + 8m)) over the item's terms, repeats included, in 64-bit integers.
    Only scores above 0 count; equal scores rank by ascending key, null last. Rows that repeat a
    key are documents of their own.

    Items are searched in blocks of ``block``, each against all documents. A pass over the texts
    keeps the counts of the block's terms; the counts are then searched where they lie, and only
    each task's best documents are shuffled.
    """
    spark = docs.sparkSession
    source = items.select(F.col(item).alias("item"), F.col(item_text).cast("binary").alias("text"))
    schema = T.StructType([T.StructField(item, source.schema["item"].dataType),
                           T.StructField("rank", T.IntegerType()),
                           T.StructField(key, docs.schema[key].dataType),
                           T.StructField("score", T.LongType())])
    out = spark.createDataFrame([], schema)
    for rows in batched(source.toLocalIterator(), block):
        counts = [term_counts(r["text"])[1] for r in rows]
        terms = {t: i for i, t in enumerate(sorted(set().union(*counts)), 1)}
        index = written(spark, build_index(docs, terms, key, text), "term-counts")
        total = index.agg(F.count(F.lit(1)).alias("documents"), F.sum("n").alias("length")).first()
        weight = np.zeros(len(terms) + 1, np.int64)
        for t, df in index.select(F.explode("terms").alias("t")).groupBy("t").count().collect():
            weight[t] = math.floor(1000 * math.log((2 * total["documents"] + 2) / (2 * df + 1)))
        queries = [{terms[t]: n for t, n in c.items() if weight[terms[t]] > 0} for c in counts]
        asked = [i for i, q in enumerate(queries) if q]
        if not asked:
            continue
        found = _search(index, [queries[i] for i in asked], weight, total["documents"],
                        total["length"], k)
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("key"))
        best = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        names = spark.createDataFrame([(n, rows[i]["item"]) for n, i in enumerate(asked)],
                                      T.StructType([T.StructField("query", T.IntegerType()),
                                                    source.schema["item"]]))
        out = out.unionByName(best.join(names, "query").select(
            F.col("item").alias(item), "rank", F.col("key").alias(key), "score"))
    return out
