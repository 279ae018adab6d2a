"""Removal of long strings that repeat anywhere in a corpus, by a hash-compared suffix sort.

A string of ``LENGTH`` bytes that occurs twice must meet itself in one task, but there are as
many such strings as bytes. So strings that start next to each other travel together: each
belongs to the smallest hash of any ``GRAM`` bytes inside it, and neighbours with the same
smallest hash form a run of text. Equal strings lie in runs with the same hash.

Equal runs are settled by their hashes alone, first within a batch of texts and then over the
corpus. Only runs that share a hash without being equal, at the ends of a copied passage or
around a change, and runs that repeat themselves have their bytes sorted and compared. Where
very many runs share a hash, as around a passage that is quoted everywhere, their strings are
spread by hashes of their own instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cmp_to_key, lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.llm.batches import slices, written
from ridgeline.session import ship_package

LENGTH = 100
GRAM = 28
SLICE_BYTES = 2_000_000
#: Bytes of runs that are sorted together; the runs of one hash are never split.
SORT_BYTES = 500_000
#: Runs of one hash with more bytes than this are not sorted together but spread.
SPREAD_BYTES = 1_000_000
_BASE = 0x9E3779B97F4A7C15
_FULL = (1 << 64) - 1


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash base's powers from 0 to n, and those of its inverse, modulo 2 to the 64."""
    one = np.ones(1, np.uint64)
    return tuple(np.cumprod(np.r_[one, np.full(n, b, np.uint64)])
                 for b in (_BASE, pow(_BASE, -1, 1 << 64)))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(1 << max(n, SLICE_BYTES).bit_length())


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Polynomial hashes of all prefixes; a difference of two is the hash of what lies between,
    times the base's power at its start."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(len(data))[0][:len(data)], out=out[1:])
    return out


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values


def runs(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """All runs: text number, first start, number of starts, smallest hash, XXH3 of the bytes and
    whether the smallest hash occurs more than once, as it does where a run repeats itself."""
    sizes = np.array([len(t) for t in texts], np.int64)
    joined = b"".join(texts)
    data = np.frombuffer(joined, np.uint8)
    ends = np.cumsum(sizes)
    at = np.arange(max(len(data) - LENGTH + 1, 0))
    text = np.repeat(np.arange(len(texts)), sizes)[:len(at)]
    at = at[at + LENGTH <= ends[text]]
    if not len(at):
        return tuple(np.zeros(0, t) for t in ("i8", "i8", "i8", "i8", "i8", "?"))
    prefix, inverse = prefix_hashes(data), powers(len(data))[1]
    grams = _mixed((prefix[GRAM:] - prefix[:-GRAM]) * inverse[:len(data) - GRAM + 1])
    # The low bits hold the place, counted up or down: of equal hashes one order finds the
    # first and the other the last, and the places differ if there are two.
    low, place = np.uint64(127), np.arange(len(grams), dtype=np.uint64) & np.uint64(127)
    grams = (grams >> np.uint64(8)) & ~low
    up, down = (_sliding_minimum(grams | x, LENGTH - GRAM + 1)[at] for x in (place, low - place))
    least = up >> np.uint64(7)
    fresh = np.flatnonzero(np.r_[True, (least[1:] != least[:-1]) | (at[1:] != at[:-1] + 1)
                                 | (text[at[1:]] != text[at[:-1]])])
    first, last = at[fresh], at[np.r_[fresh[1:] - 1, len(at) - 1]]
    cuts = zip(first.tolist(), (last + LENGTH).tolist())
    content = np.array([xxhash.xxh3_64_intdigest(joined[a:b]) for a, b in cuts], np.uint64)
    several = np.minimum.reduceat(up & low, fresh) != np.maximum.reduceat(low - (down & low), fresh)
    owner = text[first]
    return (owner, first - (ends - sizes)[owner], last - first + 1, least[fresh].view(np.int64),
            content.view(np.int64), several)


def common_extension(prefix: list[int], power: list[int], i: int, j: int, most: int) -> int:
    """Length of the longest common string from i and j on, ``most`` at most: binary search."""
    if i > j:
        i, j = j, i
    shift, pi, pj = power[j - i], prefix[i], prefix[j]
    if not ((prefix[i + most] - pi) * shift - prefix[j + most] + pj) & _FULL:
        return most
    low, high = 0, most - 1
    while low < high:
        mid = (low + high + 1) // 2
        if ((prefix[i + mid] - pi) * shift - prefix[j + mid] + pj) & _FULL:
            high = mid - 1
        else:
            low = mid
    return low


def repeated_spans(texts: list[bytes], starts: list[int], order: np.ndarray,
                   family: list[int]) -> list[tuple[int, int, int]]:
    """(run, from, to): bytes of runs of text covered by strings that an earlier run holds too.

    ``starts`` counts the strings that begin in each run and ``order`` ranks the runs by
    their place in the corpus; two places of one text rank by their start. ``family`` is the
    hash that brought runs together: those of different families have no string in common
    and are sorted apart.

    Strings with a unique hash are left out. The others form chains: while all strings that
    are equal here go on being equal one byte further, only the first of them is sorted. The
    sort is a mergesort whose comparisons find the common extension of two suffixes by binary
    search over prefix hashes. Neighbours that agree in ``LENGTH`` bytes are one group; what
    its members have in common with the group's first place is removed, once the bytes
    themselves have been compared.
    """
    joined = b"".join(texts)
    data = np.frombuffer(joined, np.uint8)
    prefix, (up, down) = prefix_hashes(data), powers(len(data))
    sizes = np.array([len(t) for t in texts])
    begin = np.cumsum(sizes) - sizes
    counts = np.asarray(starts)
    run = np.repeat(np.arange(len(texts)), counts)
    at = np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts) + begin[run]
    _, group, number = np.unique((prefix[at + LENGTH] - prefix[at]) * down[at], return_inverse=True,
                                 return_counts=True)
    many = number[group] > 1
    # A string follows on in its chain if every string equal to the one before it is followed
    # by a string equal to this one, and there are no others.
    follows = np.r_[False, (run[1:] == run[:-1]) & (number[group[1:]] == number[group[:-1]])]
    here, prior = group[follows], group[np.flatnonzero(follows) - 1]
    low, high = np.full(len(number), len(number)), np.full(len(number), -1)
    np.minimum.at(low, here, prior)
    np.maximum.at(high, here, prior)
    whole = (np.bincount(here, minlength=len(number)) == number) & (low == high)
    heads = np.flatnonzero(many & ~(follows & whole[group]))
    if not len(heads):
        return []
    hashes, power = prefix.tolist(), up[:len(data) + 1].tolist()
    place, owner = at.tolist(), run.tolist()
    ends = (begin + sizes).tolist()

    def compare(a: int, b: int) -> int:
        i, j = place[a], place[b]
        n = common_extension(hashes, power, i, j, LENGTH)
        return 0 if n == LENGTH else joined[i + n] - joined[j + n]

    rank = {h: (family[owner[h]], int(order[owner[h]]), place[h]) for h in heads.tolist()}
    suffixes = []
    for _, own in groupby(sorted(rank, key=rank.__getitem__), lambda h: rank[h][0]):
        suffixes += sorted(own, key=cmp_to_key(compare))
    out, first = [], suffixes[0]
    for s in suffixes[1:]:
        i, j = place[first], place[s]
        if rank[first][0] != rank[s][0] or compare(first, s):
            first = s
            continue
        n = common_extension(hashes, power, i, j, min(ends[owner[first]] - i, ends[owner[s]] - j))
        if joined[i:i + n] != joined[j:j + n]:
            n = int(np.argmax(data[i:i + n] != data[j:j + n]))
        if n >= LENGTH:
            out.append((owner[s], j - int(begin[owner[s]]), j - int(begin[owner[s]]) + n))
    return out


def _find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of text by hash; runs equal to an earlier one of the batch are settled here."""
    for batch in batches:
        for part in slices(batch, SLICE_BYTES):
            docs, ties = (part.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            texts = part.column(2).to_pylist()
            by = np.lexsort((ties, docs))
            own, start, n, least, content, several = runs([texts[i] for i in by])
            own = by[own]
            # Texts are in corpus order, so the first run of equal ones is the earliest.
            _, first, same = np.unique(content, return_index=True, return_inverse=True)
            again = first[same]
            repeat = (docs[own] != docs[own[again]]) | (ties[own] != ties[own[again]]) | (start != start[again])
            keep = repeat | (again == np.arange(len(own)))
            cols = [docs[own], ties[own], start, n, least, content, several, repeat]
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.bool_(),
                     pa.bool_()]
            yield pa.RecordBatch.from_arrays([pa.array(c[keep], k) for c, k in zip(cols, kinds)],
                                             ["doc", "tie", "start", "n", "least", "content", "several",
                                              "repeat"])


def _sort_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of texts that repeat in runs with one hash; rows come ordered by hash."""
    held: list[tuple] = []
    size = 0

    def spans(rows: list[tuple]) -> pa.RecordBatch:
        texts = [r[5] for r in rows]
        places = np.array([(r[1], r[2], r[3]) for r in rows], np.int64).reshape(-1, 3)
        order = np.empty(len(rows), np.int64)
        order[np.lexsort(places.T[::-1])] = np.arange(len(rows))
        found = repeated_spans(texts, [r[4] for r in rows], order, [r[0] for r in rows]) if rows else []
        cols = [[rows[r][1] for r, _, _ in found], [rows[r][2] for r, _, _ in found],
                [rows[r][3] + a for r, a, _ in found], [rows[r][3] + b for r, _, b in found]]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(cols, [pa.int64(), pa.int64(), pa.int32(), pa.int32()])],
            ["doc", "tie", "start", "end"])

    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if size > SORT_BYTES and row[0] != held[-1][0]:
                yield spans(held)
                held, size = [], 0
            held.append(row)
            size += len(row[5])
    yield spans(held)


def _first_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every string of a batch of runs at its first place, with a 128-bit hash of it.

    What repeats within the batch is a span with an end and needs no other task.
    """
    for batch in batches:
        for part in slices(batch):
            seen: set[bytes] = set()
            out: list[tuple] = []
            rows = zip(*(part.column(c).to_pylist() for c in ("doc", "tie", "start", "n", "bytes")))
            for doc, tie, start, n, text in sorted(rows):
                end = -2  # the last start of the span that may go on
                for i in range(n):
                    h = xxhash.xxh3_128_digest(text[i:i + LENGTH])
                    if h not in seen:
                        seen.add(h)
                        out.append((doc, tie, start + i, None, h))
                    elif end == i - 1:
                        out[-1] = (*out[-1][:3], start + i + LENGTH, None)
                        end = i
                    else:
                        out.append((doc, tie, start + i, start + i + LENGTH, None))
                        end = i
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in out], k) for c, k in enumerate(kinds)],
                                             ["doc", "tie", "start", "end", "string"])


def _spread_spans(spark: SparkSession, runs_of_text: DataFrame) -> DataFrame:
    """Spans of texts that repeat in runs of text, string by string and over all tasks."""
    each = written(spark, runs_of_text.mapInArrow(
        _first_strings, "doc long, tie long, start int, end int, string binary"), "run-strings")
    place = F.struct("doc", "tie", "start")
    strings = each.filter("string is not null").select("string", place.alias("place"))
    first = strings.groupBy("string").agg(F.min("place").alias("first"), F.max("place").alias("last")) \
        .filter(F.col("first") < F.col("last")).drop("last")
    # Strings that start in the same LENGTH bytes touch, so they are one span.
    later = (strings.join(first, "string").filter(F.col("place") > F.col("first"))
             .groupBy("place.doc", "place.tie", F.floor(F.col("place.start") / LENGTH).alias("block"))
             .agg(F.min("place.start").alias("start"), (F.max("place.start") + LENGTH).cast("int").alias("end"))
             .drop("block"))
    return later.unionByName(each.filter("string is null").drop("string"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            keys, texts, spans = part.column(0), part.column(1).to_pylist(), part.column(2).to_pylist()
            merged, kept = [], []
            for text, own in zip(texts, spans):
                joined: list[list[int]] = []
                for s in sorted((s["start"], s["end"]) for s in own or ()):
                    if joined and s[0] <= joined[-1][1]:
                        joined[-1][1] = max(joined[-1][1], s[1])
                    else:
                        joined.append(list(s))
                edges = [0, *[x for s in joined for x in s], len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                merged.append([{"start": a, "end": b} for a, b in joined])
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays(
                [keys, pa.array([len(t) for t in texts], pa.int64()), pa.array(merged, kind),
                 pa.array(kept, pa.binary())], ["key", "n_bytes", "removed", "kept"])


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text",
                   spread: int = SPREAD_BYTES) -> DataFrame:
    """(key, n_bytes, removed, kept): texts without the long strings seen before.

    A byte goes if it lies in a string of ``LENGTH`` bytes of its document that also starts
    earlier: in a document with a smaller key or further ahead in the same one. ``removed``
    has the maximal removed (start, end) spans in bytes and ``kept`` the other bytes, which
    may cut a character. Null texts are empty, null keys come first. Rows that share a key are
    ordered by a 64-bit hash of their text; rows that repeat both are one document. Runs that share
    a hash and have more than ``spread`` bytes together are not held in one task.
    """
    spark = docs.sparkSession
    ship_package(spark)
    raw = F.coalesce(F.col(text), F.lit("")).cast("binary")
    lowest = F.lit(-(1 << 63)).cast("long")
    # Where no key repeats there is nothing to tell apart, and nothing to shuffle for it.
    repeated = not docs.groupBy(key).count().filter("count > 1").isEmpty()
    rows = docs.select(F.coalesce(F.col(key).cast("long"), lowest).alias("doc"),
                       (F.xxhash64(F.col(text)) if repeated else F.lit(0).cast("long")).alias("tie"),
                       raw.alias("text"))
    found = rows.mapInArrow(_find_runs, "doc long, tie long, start int, n int, least long, "
                                        "content long, several boolean, repeat boolean")
    # Settled runs need no partner; their own hash spreads them.
    hashed = found.withColumn("least", F.when(F.col("repeat"), F.xxhash64("doc", "start"))
                              .otherwise(F.col("least"))).repartition("least")
    equal = Window.partitionBy("least", "content", "repeat").orderBy("doc", "tie", "start")
    alike = Window.partitionBy("least")
    marked = (hashed.withColumn("earlier", F.col("repeat") | (F.rank().over(equal) > 1))
              .withColumn("mixed", F.col("several") | (F.min("content").over(alike)
                                                       != F.max("content").over(alike)))
              .filter(F.col("earlier") | F.col("mixed"))
              .select("doc", "tie", "start", "n", "least", "earlier"))
    marked = written(spark, marked, "repeated-runs")

    cut = F.expr(f"substring(text, start + 1, n + {LENGTH - 1})")

    def bytes_of(some: DataFrame) -> DataFrame:
        some = some.withColumnsRenamed({"doc": "d", "tie": "t"})
        return (rows.join(some, (F.col("doc") == F.col("d")) & (F.col("tie") == F.col("t")))
                .select("least", "doc", "tie", "start", "n", cut.alias("bytes")))

    open_runs = marked.filter(~F.col("earlier"))
    large = written(spark, open_runs.groupBy("least").agg(F.sum(F.col("n") + LENGTH - 1).alias("size"))
                    .filter(F.col("size") > spread).select("least"), "frequent-runs")
    spread_spans = None
    if not large.isEmpty():
        often = bytes_of(open_runs.join(large, "least", "left_semi"))
        spread_spans = _spread_spans(spark, often)
        open_runs = open_runs.join(large, "least", "left_anti")
    sorted_runs = bytes_of(open_runs).repartition("least").sortWithinPartitions("least") \
        .mapInArrow(_sort_runs, "doc long, tie long, start int, end int")
    settled = marked.filter("earlier").select(
        "doc", "tie", "start", (F.col("start") + F.col("n") + LENGTH - 1).cast("int").alias("end"))
    found = settled.unionByName(sorted_runs)
    if spread_spans is not None:
        found = found.unionByName(spread_spans)
    spans = (found.groupBy(F.col("doc").alias("d"), F.col("tie").alias("t"))
             .agg(F.collect_list(F.struct("start", "end")).alias("spans")))
    cleaned = rows.join(spans, (F.col("doc") == F.col("d")) & (F.col("tie") == F.col("t")), "left") \
        .select("doc", "text", "spans").mapInArrow(
            _cut, "key long, n_bytes long, removed array<struct<start:int,end:int>>, kept binary")
    return cleaned.select(F.when(F.col("key") != lowest, F.col("key")).alias(key), "n_bytes",
                          "removed", "kept")
