"""Quality rules: repetition within a document and line frequency across a host's documents.

Everything is a DataFrame expression. Texts are read once; all that follows works on a small
table of counts and line hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.batches import written
from ridgeline.llm.words import NOT_SPACE, word_array

SYMBOLS = r"[#*$%&|<>]"
#: Low bits of a sort key that hold a position; a text may have up to this many words.
POSITION = (1 << 24) - 1


def _repeated_words(words: Column) -> Column:
    """How many words stand in windows of three words that occur twice or more in the array.

    Windows are sorted by a number made of their hash and position, so equal windows become
    neighbours; neighbours with equal hash bits are compared word by word.
    """
    def window_key(word: Column, i: Column) -> Column:
        h = F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2))
        return h.bitwiseAND(F.lit(~POSITION)).bitwiseOR(i.cast("long"))

    def same(a: Column, b: Column) -> Column:
        i, j = (x.bitwiseAND(F.lit(POSITION)).cast("int") for x in (a, b))
        equal = F.shiftright(a, 24) == F.shiftright(b, 24)
        for k in range(3):
            equal = equal & (F.get(words, i + k) == F.get(words, j + k))
        return equal

    keys = F.sort_array(F.transform(F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))),
                                    window_key))

    def found(keys: Column) -> Column:
        return F.filter(keys, lambda x, i: same(x, F.get(keys, i + 1)) | same(x, F.get(keys, i - 1)))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda p, i: F.least(F.coalesce(F.get(at, i + 1) - p, F.lit(3)),
                                                     F.lit(3)).cast("long"))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda a, b: a + b)

    # A one-element transform names a value, so that it is computed once per row.
    def let(value: Column, body) -> Column:
        return F.transform(F.array(value), body)[0]

    return let(keys, lambda k: let(F.sort_array(F.transform(
        found(k), lambda x: x.bitwiseAND(F.lit(POSITION)))), covered))


def line_hash(line: Column) -> Column:
    """Hash of a line without regard to case, digits and spacing around it."""
    return F.xxhash64(F.regexp_replace(F.lower(F.trim(line)), "[0-9]+", "0"))


def measure(docs: DataFrame, key: str = "doc_id", text: str = "text",
            host: str = "source") -> DataFrame:
    """Counts of every document and its lines' hashes and lengths, without the text.

    ``row`` tells the rows apart, also those that repeat a key.
    """
    t = F.coalesce(F.col("t"), F.lit(""))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"),
                       F.xxhash64(F.col(host)).alias("host"), F.col(text).alias("t"))
    rows = rows.select("row", "key", "host", "t", word_array(F.col("t")).alias("words"),
                       F.filter(F.split(t, "\n"), lambda x: x.rlike(NOT_SPACE)).alias("lines"))
    return rows.select(
        "row", "key", "host", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count(t, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words")).alias("n_repeat_words"),
        F.transform("lines", lambda x: F.struct(line_hash(x).alias("line"),
                                                F.length(x).alias("chars"))).alias("lines"))


def frequent_lines(measured: DataFrame, least: int, share: float, many: int) -> DataFrame:
    """(host, line): lines in more than ``least`` documents and ``share`` of their host's.

    Lines in more than ``many`` documents are frequent whatever the size of their host.
    Lines are made distinct within each document and counted before they are shuffled.
    """
    hosts = measured.groupBy("host").agg(F.count(F.lit(1)).alias("docs"))
    seen = measured.select("host", F.explode(F.array_distinct("lines.line")).alias("line")) \
        .groupBy("host", "line").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > least)
    often = (F.col("n") > share * F.col("docs")) | (F.col("n") > many)
    return seen.join(hosts, "host").filter(often).select("host", "line")


def quality_rules(docs: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source",
                  least: int = 20, share: float = 0.02, left: float = 0.5, min_words: int = 50,
                  max_repeated: float = 0.5, many: int = 1000) -> DataFrame:
    """Counts, removed lines and verdict of every document; one row for each row of ``docs``.

    ``base_failed``: under ``min_words`` words, or more than ``max_repeated`` of them in
    repeated three-word windows. Lines found in more than ``least`` documents and more than
    ``share`` of all documents of a host, or in more than ``many`` of them, are boilerplate
    there: ``removed_lines`` has their hashes. A document is kept if it passes the base rules and at least ``left`` of its
    characters in lines stay. Null texts are empty, null hosts are one host.
    """
    spark = docs.sparkSession
    m = written(spark, measure(docs, key, text, host), "line-quality")
    cut = (m.select("row", "host", F.explode("lines").alias("l"))
           .select("row", "host", "l.line", "l.chars")
           .join(frequent_lines(m, least, share, many), ["host", "line"])
           .groupBy("row").agg(F.sum("chars").alias("gone"),
                               F.collect_set("line").alias("removed_lines")))
    total = F.aggregate("lines.chars", F.lit(0).cast("long"), lambda a, b: a + b)
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    kept = ~failed & (total - F.coalesce("gone", F.lit(0)) >= left * total)
    return m.join(cut, "row", "left").select(
        F.col("key").alias(key), "n_words", "word_chars", "n_symbols", "n_dup_lines",
        "n_repeat_words", failed.alias("base_failed"), kept.alias("kept"),
        F.coalesce("removed_lines", F.array().cast("array<bigint>")).alias("removed_lines"))


def without_lines(text: Column, removed: Column) -> Column:
    """``text`` without the lines whose hashes are in ``removed``."""
    return F.array_join(F.filter(F.split(text, "\n"), lambda x: ~F.array_contains(removed, line_hash(x))),
                        "\n")
