"""Exact duplicates: frequent texts settled without a shuffle, all others by one."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.llm.batches import append_columns, written
from ridgeline.session import ship_package


def text_digests(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(row, key, digest): SHA-256 of every text with A-Z lower-cased; null counts as empty.

    ``row`` tells the rows apart, also those that repeat a key.
    """
    def prepare():
        return lambda texts: [[sha256((t or b"").lower()).digest() for t in texts]]

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"),
                       F.col(text).cast("binary").alias("text"))
    return append_columns(rows, "text", [("digest", "binary")], prepare, ["row", "key"])


def frequent_digests(rows: DataFrame, counters: int) -> DataFrame:
    """(digest): at most ``counters + 1`` values, among them all in over 2 / ``counters`` of the rows.

    Every task keeps Misra-Gries counters: whenever there are too many, all are lowered until
    only ``counters`` stay above zero. A task of n rows so loses at most n / (counters + 1) of
    any value's count, and the sums over all tasks tell which values can be frequent.
    """
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def lower() -> None:
            if len(counts) > counters:
                level = sorted(counts.values(), reverse=True)[counters]
                kept = {d: n - level for d, n in counts.items() if n > level}
                counts.clear()
                counts.update(kept)

        for batch in batches:
            counts.update(batch.column(0).to_pylist())
            lower()
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()),
                                          pa.array(list(counts.values()), pa.int64())],
                                         ["digest", "n"])

    ship_package(rows.sparkSession)
    least = rows.count() / (counters + 1)
    return (rows.select("digest").mapInArrow(summarise, "digest binary, n long")
            .groupBy("digest").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)
            .select("digest"))


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                     counters: int = 1000) -> DataFrame:
    """(key, keep_id, group_size, kept, digest): one row for each row of ``docs``.

    Texts are equal when they are identical after lower-casing A-Z; null counts as empty. Of
    equal texts the row with the largest key stays (null keys come last, one row stays where
    keys repeat). Other columns of ``docs`` are ignored.

    Digests that may be frequent are counted exactly in a second pass. Their winners, at most
    ``counters + 1`` rows, are broadcast, so copies of a hot text are marked where they lie. The
    remaining digests are shuffled; none of them has more than 2 / ``counters`` of the rows.
    """
    spark = docs.sparkSession
    rows = written(spark, text_digests(docs, key, text), "text-digests")
    size, best = F.count(F.lit(1)), F.max(F.struct("key", "row"))
    hot = rows.join(F.broadcast(frequent_digests(rows, counters)), "digest")
    winners = written(spark, hot.groupBy("digest").agg(size.alias("size"), best.alias("best")),
                      "frequent-texts")
    same = Window.partitionBy("digest")
    rest = rows.join(F.broadcast(winners), "digest", "left_anti") \
        .withColumns({"size": size.over(same), "best": best.over(same)})
    settled = rows.join(F.broadcast(winners), "digest")
    return settled.unionByName(rest).select(
        F.col("key").alias(key), F.col("best.key").alias("keep_id"), F.col("size").alias("group_size"),
        (F.col("row") == F.col("best.row")).alias("kept"), "digest")
