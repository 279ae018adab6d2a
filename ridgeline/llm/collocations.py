"""Phrases whose words stand together more often than chance, from a graph of word sequences.

The nodes of the graph are sequences of four words and its edges the five-word sequences that
lead from one node to the next, weighted by how often they occur. No shorter sequence is counted
by itself: what flows out of a node, plus the pieces of text that end in it, is the node's own
count, and so on down to single words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.llm.batches import slices, written
from ridgeline.llm.words import byte_blocks
from ridgeline.session import ship_package

#: A-Z lower-cased; white space to spaces and what ends a piece to full stops.
WORD_BYTES = bytes(32 if c in b" \t" else 46 if c in b".,;:!?\n\x0b\f\r" else c
                   for c in range(256)).lower()


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """Words of texts of one language, a bounded number at a time; ``.`` stands where a piece ends."""
    for batch in batches:
        for part in slices(batch):
            texts: dict[str, list[bytes]] = {}
            for lang, text in zip(part.column("lang").to_pylist(), part.column("text").to_pylist()):
                texts.setdefault(lang, []).append(text)
            for lang, group in texts.items():
                data = b".".join(group).translate(WORD_BYTES).replace(b".", b" . ") + b" . "
                for block in byte_blocks(data):
                    yield lang, block.split()


def _mapped(docs: DataFrame, fn: Callable, schema: str) -> DataFrame:
    ship_package(docs.sparkSession)
    return docs.mapInArrow(fn, schema)


def word_counts(texts: DataFrame) -> DataFrame:
    """(lang, word, n): occurrences of every word of a language."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in _words(batches):
            found = Counter(words)
            del found[b"."]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(found)), pa.array(list(found), pa.binary()),
                 pa.array(list(found.values()), pa.int64())], ["lang", "word", "n"])

    return _mapped(texts, count, "lang string, word binary, n long") \
        .groupBy("lang", "word").agg(F.sum("n").alias("n"))


def spelled(lang: str, word: bytes) -> bytes:
    """A word of a language without a code: what no word can hold, a full stop and a tab, ends it."""
    return b"." + lang.encode().hex().encode() + b":" + word + b"\t"


def short_codes(words: list[tuple[str, bytes]]) -> dict[str, dict[bytes, bytes]]:
    """One character for each word of a language, the shortest in UTF-8 for the first ones."""
    usable = (c for c in range(0x110000) if chr(c) not in "\t\n." and not 0xD800 <= c < 0xE000)
    codes: dict[str, dict[bytes, bytes]] = {}
    for (lang, word), c in zip(words, usable):
        codes.setdefault(lang, {})[word] = chr(c).encode()
    return codes


def edges(texts: DataFrame, codes: dict[str, dict[bytes, bytes]], complete: bool,
          length: int) -> DataFrame:
    """(gram, n): what follows every word, up to ``length`` words with it.

    A gram is shorter only where a piece ends, which is the correction that the counts of
    shorter sequences need. Words without a code are spelled; if the codes are ``complete``, such
    words are too rare for any phrase and end a piece.
    """
    def grams(units: pa.Array) -> pa.Array:
        """Grams that start at all but the last ``length - 1`` units; null units end a piece."""
        at = np.arange(max(len(units) - length + 1, 0))
        there = units.is_valid().to_numpy(zero_copy_only=False)
        at = at[there[at]]
        columns, broken = [units.take(pa.array(at))], np.zeros(len(at), bool)
        for k in range(1, length):
            broken |= ~there[at + k]
            columns.append(units.take(pa.array(at + k, mask=broken)))
        return pc.binary_join_element_wise(*columns, b"", null_handling="skip")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list = []
        for lang, words in filter(lambda x: x[1], _words(batches)):
            # A block that ends within a piece leaves its last words to the next one.
            known = codes.get(lang, {})
            found = rest + [known.get(w) or (None if w == b"." else spelled(lang, w)) for w in words] \
                if not complete else rest + list(map(known.get, words))
            rest = found[1 - length:] if words[-1] != b"." else []
            if not rest:
                found += [None] * (length - 1)
            counts = grams(pa.array(found, pa.binary())).value_counts()
            yield pa.RecordBatch.from_arrays([counts.field("values"), counts.field("counts")],
                                             ["gram", "n"])

    return _mapped(texts, run, "gram binary, n long")


def unit_grid(grams: list[bytes], length: int) -> tuple[np.ndarray, dict[int, bytes]]:
    """One row of numbers per gram, -1 after its end, and the spelled words among the numbers."""
    text, others = b"\n".join(grams).decode("utf-8", "surrogateescape"), {}
    if "." in text:
        def number(found: re.Match) -> str:
            return others.setdefault(found[0], chr(0x10FFFF - len(others)))
        text = re.sub("[.][^\t]*\t", number, text)
    points = np.frombuffer((text + "\n").encode("utf-32-le"), np.uint32)
    sizes = np.diff(np.flatnonzero(points == 10), prepend=-1) - 1
    grid = np.full((len(sizes), length), -1)
    grid[np.arange(length) < sizes[:, None]] = points[points != 10]
    return grid, {ord(c): w.encode("utf-8", "surrogateescape") for w, c in others.items()}


def paths(graph: DataFrame, codes: dict[str, dict[bytes, bytes]], least: int,
          length: int) -> DataFrame:
    """(lang, phrase, shortest, n): counts of all sequences that may occur ``least`` times.

    The edges are sorted over all tasks, so those that leave a node lie together and their sum
    with the piece ends is the node's count. Nodes with a single way on form a path with one
    count: it is one row, whose beginnings of ``shortest`` words and more all occur ``n`` times.
    Nodes at the edge of a batch may go on in the next one; they are given whatever their
    count, so the counts of equal phrases have to be added up.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = {ord(c.decode()): (lang, w) for lang, known in codes.items() for w, c in known.items()}
        for batch in filter(len, batches):
            grid, others = unit_grid(batch.column("gram").to_pylist(), length)
            n, new = batch.column("n").to_numpy(), np.zeros(len(grid), bool)
            nodes = []  # by size: first edge, count and whether the node may go on elsewhere
            for k in range(length):
                new = new | (np.diff(grid[:, k], prepend=-2) != 0)
                at = np.flatnonzero(new)
                total, outer = np.add.reduceat(n, at), (at == 0) | (at == at[-1])
                keep = (grid[at, k] >= 0) & ((total >= least) | outer)
                nodes.append(zip(at[keep].tolist(), total[keep].tolist(), outer[keep].tolist()))
            rows, longer = [], {}  # a row: first edge, longest and shortest size, count
            for size in range(length, 0, -1):
                here = {}
                for first, total, outer in nodes[size - 1]:
                    path = longer.get(first)
                    if path and path[3] == total and not outer:
                        path[2] = size
                    else:
                        path = [first, size, size, total]
                        rows.append(path)
                    here[first] = path
                longer = here
            for unit, text in others.items():
                lang, _, word = text[1:-1].partition(b":")
                words[unit] = bytes.fromhex(lang.decode()).decode(), word
            named = [[words[u] for u in grid[first, :size].tolist()] for first, size, _, _ in rows]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[0][0] for x in named], pa.string()),
                 pa.array([b" ".join(w for _, w in x) for x in named], pa.binary()),
                 pa.array([r[2] for r in rows], pa.int32()), pa.array([r[3] for r in rows], pa.int64())],
                ["lang", "phrase", "shortest", "n"])

    ordered = graph.repartitionByRange("gram").sortWithinPartitions("gram")
    return _mapped(ordered, run, "lang string, phrase binary, shortest int, n long")


def words_of(phrase: str, size: Column) -> Column:
    """The first ``size`` words of a phrase, or the last ones if it is negative."""
    return F.call_function("substring_index", F.col(phrase), F.lit(" "), size)


def phrase_counts(texts: DataFrame, words: DataFrame, least: int, length: int,
                  coded: int) -> DataFrame:
    """(lang, phrase, size, n): all phrases up to ``length`` words that occur ``least`` times."""
    often = words.filter(F.col("n") >= least).orderBy(F.desc("n"), "lang", "word").limit(coded + 1)
    top = [(r["lang"], bytes(r["word"])) for r in often.collect()]
    codes = short_codes(top[:coded])
    found = paths(edges(texts, codes, len(top) <= coded, length), codes, least, length)
    phrase = F.col("phrase").cast("string")
    return (found.select("lang", phrase.alias("phrase"), "n", F.explode(F.sequence(
                "shortest", F.size(F.split(phrase, " ")))).alias("size"))
            .groupBy("lang", words_of("phrase", F.col("size")).alias("phrase"), "size")
            .agg(F.sum("n").alias("n")).filter(F.col("n") >= least))


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 100,
                 length: int = 5, top: int = 2000, coded: int = 200_000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of every language.

    A-Z are lower-cased; ``.,;:!?`` and line ends cut texts into pieces, spaces and tabs pieces
    into words. Null texts are empty, a null language is ``und``; equal texts count once each.
    A phrase has 2 to ``length`` words and occurs ``a`` >= ``least`` times. With ``n`` words in the
    language, a cut into parts that occur ``l`` and ``r`` times scores floor(1000 a n / (l r)); the
    lowest score counts, of equal ones that of the first cut. A phrase that only occurs inside one
    longer phrase is left out. Order: score, then a, both descending, then the phrase.

    ``coded`` bounds the words that are sent to all tasks as a table of short codes. It sets how
    much is shuffled, not what is found: further frequent words are spelled out.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    words = written(spark, word_counts(texts), "word-counts")
    counts = written(spark, phrase_counts(texts, words, least, length, coded), "phrase-counts")

    size, cut = F.col("size"), F.col("cut")
    inner = counts.filter(size > 2).select("lang", "n", F.explode(F.array(
        words_of("phrase", size - 1), words_of("phrase", 1 - size))).alias("phrase"))
    parts = counts.select("lang", "phrase", "n")
    cuts = (counts.filter(size > 1).join(inner, ["lang", "phrase", "n"], "left_anti")
            .withColumnRenamed("n", "a")
            .withColumn("cut", F.explode(F.sequence(F.lit(1), size - 1)))
            .withColumns({"left": words_of("phrase", cut), "right": words_of("phrase", cut - size)})
            .join(parts.toDF("lang", "left", "l"), ["lang", "left"])
            .join(parts.toDF("lang", "right", "r"), ["lang", "right"])
            .join(words.groupBy("lang").agg(F.sum("n").alias("n")), "lang"))
    wide = {c: F.col(c).cast("decimal(38,0)") for c in "alrn"}
    score = F.call_function("div", 1000 * wide["a"] * wide["n"], wide["l"] * wide["r"])
    best = cuts.groupBy("lang", "phrase", "a", "n").agg(
        F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (best.select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score")
            .withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
