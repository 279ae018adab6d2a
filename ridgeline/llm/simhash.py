"""Near-duplicate documents by SimHash fingerprints and tables of pivot distances."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.batches import append_columns, written
from ridgeline.operators.components import linked_components

SEED = 42
BITS = 64


def fingerprint(text: str | None, words: int) -> int:
    """The 64-bit SimHash of a text's word shingles, as an unsigned number.

    A-Z are lower-cased; words are runs of anything but space and the controls 9 to 13. A
    bit is set if it is set in more than half of the XXH64 values of all shingles, repeats
    included. A text with fewer words is one shingle; without words the result is 0.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(len(tokens) - words, 0)
    cut = zip(starts[:last + 1].tolist(), ends[min(words, len(tokens)) - 1:].tolist())
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(joined[a:b], SEED) for a, b in cut]), np.uint8)
    ones = np.unpackbits(hashes.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > last + 1).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int, text: str = "text",
                 keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` and ``fingerprint``, a signed 64-bit integer."""
    def prepare():
        def run(texts: list) -> list:
            return [np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64)]
        return run

    return append_columns(docs, text, [("fingerprint", "long")], prepare, keep)


def _pivots(n: int) -> list[int]:
    """Reference fingerprints: n fixed pseudo-random 64-bit values."""
    raw = [xxhash.xxh64_intdigest(i.to_bytes(4, "little"), SEED) for i in range(n)]
    return np.array(raw, np.uint64).view(np.int64).tolist()


def _bands(value: Column, max_bits: int) -> Column:
    """Band keys such that any two values at ``max_bits`` differing bits or fewer share one.

    The bits are cut into ``max_bits + 2`` blocks. At least two blocks are equal in such a
    pair, so there is a key for every two blocks.
    """
    cuts = [BITS * i // (max_bits + 2) for i in range(max_bits + 3)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(cuts, cuts[1:])]
    both = np.array([a | b for a, b in combinations(masks, 2)], np.uint64).view(np.int64)
    return F.array(*[F.struct(F.lit(i).alias("band"), value.bitwiseAND(F.lit(m)).alias("part"))
                     for i, m in enumerate(both.tolist())])


def close_pairs(values: DataFrame, max_bits: int, pivots: int = 16) -> DataFrame:
    """(src, dst): distinct values of ``fingerprint`` that differ in ``max_bits`` or fewer bits.

    Each value gets its Hamming distances to the reference fingerprints once. By the
    triangle inequality a pair whose distances to any reference differ by more than
    ``max_bits`` cannot be close, so only pairs that pass every coordinate have their own
    distance counted. Both tests are part of the join's condition: no other pair leaves it.
    """
    fp = F.col("fingerprint")
    table = values.select(fp, F.array(*[F.bit_count(fp.bitwiseXOR(F.lit(p))).cast("tinyint")
                                        for p in _pivots(pivots)]).alias("far"),
                          F.explode(_bands(fp, max_bits)).alias("key")) \
        .select("fingerprint", "far", "key.band", "key.part")
    a, b = table.alias("a"), table.alias("b")
    near = [F.abs(F.col("a.far")[i] - F.col("b.far")[i]) <= max_bits for i in range(pivots)]
    exact = F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= max_bits
    on = [F.col("a.band") == F.col("b.band"), F.col("a.part") == F.col("b.part"),
          F.col("a.fingerprint") < F.col("b.fingerprint"), *near, exact]
    return a.join(b, reduce(Column.__and__, on)).select(
        F.col("a.fingerprint").alias("src"), F.col("b.fingerprint").alias("dst"))


def near_duplicates(docs: DataFrame, words: int, max_bits: int, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """(key, fingerprint, component_id): documents grouped by linked fingerprints.

    Documents link at ``max_bits`` or fewer differing bits; ``component_id`` is the smallest
    key that can be reached over links, the document itself included. Equal fingerprints
    are one node of the graph, so copies never meet in pairs, whatever their number. A null
    text counts as empty and has fingerprint 0, which links like any other. Every row of
    ``docs`` gives one row; columns beside ``key`` and ``text`` are ignored.
    """
    spark = docs.sparkSession
    rows = written(spark, fingerprints(docs.select(F.col(key).alias("_key"),
                                                   F.col(text).alias("_words")),
                                       words, "_words", ["_key"]), "fingerprints")
    nodes = rows.groupBy("fingerprint").agg(F.min("_key").alias("first"))
    linked = linked_components(close_pairs(nodes.select("fingerprint"), max_bits)) \
        .withColumnRenamed("node", "fingerprint")
    nodes = nodes.join(linked, "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("comp", "fingerprint").alias("comp"))
    least = nodes.groupBy("comp").agg(F.min("first").alias("component_id"))
    label = nodes.join(least, "comp").select("fingerprint", "component_id")
    return rows.join(label, "fingerprint").select(F.col("_key").alias(key), "fingerprint",
                                                  "component_id")
