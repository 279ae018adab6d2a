"""Approximate nearest neighbours with a permutation index over pivot vectors."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.session import ship_package

#: Vectors and queries that meet in one task.
VECTOR_BLOCK, QUERY_BLOCK = 16_384, 4_096


def usable(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(id, v): rows with a key and a vector that is not null, not all zero and all finite."""
    v = F.col("v")
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.select(F.col(key).cast("long").alias("id"),
                           F.col(vector).cast("array<double>").alias("v"))
            .filter(F.col("id").isNotNull() & v.isNotNull() & ~bad & F.exists(v, lambda x: x != 0)))


def choose_pivots(vectors: DataFrame, n: int) -> np.ndarray:
    """Up to ``n`` different vectors of the commonest length among the 8 × n rows with the
    smallest hashes."""
    rows = vectors.orderBy(F.xxhash64("id"), "id").limit(8 * n).select("v").collect()
    distinct = list(dict.fromkeys(tuple(r[0]) for r in rows))
    if not distinct:
        return np.zeros((0, 0))
    width = Counter(len(r[0]) for r in rows).most_common(1)[0][0]
    return np.array([v for v in distinct if len(v) == width][:n])


def permutations(x: np.ndarray, pivots: np.ndarray, depth: int) -> np.ndarray:
    """The ``depth`` nearest pivots of every row, nearest first, ties to the smaller number."""
    far = (pivots ** 2).sum(axis=1) - 2.0 * (x @ pivots.T)
    return np.argsort(far, axis=1, kind="stable")[:, :depth]


def search_block(ids: np.ndarray, x: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 pivots: np.ndarray, k: int, depth: int, share: float, least: int) -> pd.DataFrame:
    """The k nearest rows of one block that the index finds for each query.

    An inverted file per pivot holds the place that the pivot takes in every row's
    permutation (``depth``: none). A query opens the files of its own pivots and adds up the
    footrule distance; the closest ``share`` of rows, ``least`` or more, is then ranked by
    the Euclidean distance of the vectors themselves.
    """
    order = np.argsort(ids, kind="stable")
    ids, x = ids[order], x[order]
    depth = min(depth, len(pivots))
    files = np.full((len(pivots), len(ids)), depth, np.int16)
    places = np.arange(depth, dtype=np.int16)
    files[permutations(x, pivots, depth), np.arange(len(ids))[:, None]] = places
    take = max(least, int(np.ceil(share * len(ids))))
    out = []
    for q, v, own in zip(query_ids, queries, permutations(queries, pivots, depth)):
        held = files[own]
        # Pivots of a row that the query lacks add what the shared ones leave of the total.
        footrule = (np.abs(held - places[:, None]) + held).sum(axis=0, dtype=np.int64)
        rank = footrule * len(ids) + np.arange(len(ids))
        rank[ids == q] = np.iinfo(np.int64).max
        near = np.argpartition(rank, take)[:take] if take < len(ids) else np.arange(len(ids))
        near = np.sort(near[ids[near] != q])
        score = np.sqrt(((x[near] - v) ** 2).sum(axis=1))
        best = np.argsort(score, kind="stable")[:k]
        out.append((np.full(len(best), q), ids[near[best]], score[best]))
    cols = [np.concatenate(c) for c in zip(*out)] if out else [[], [], []]
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), cols)))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, key: str = "vec_id",
                    vector: str = "embedding", pivots: int = 256, depth: int = 128,
                    share: float = 0.06, least: int = 200) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest vectors found for every query.

    ``score`` is the Euclidean distance in double precision; ties go to the smaller id. Rows
    that carry the query's own id are no candidates. Vectors that are null, all zero, not
    finite throughout or of another length than the pivots take no part, on either side.
    Repeated queries are answered once. All rows are indexed. Blocks of queries meet blocks
    of vectors, each block in its own task; the pivots are the only shared state.
    """
    ship_package(vectors.sparkSession)
    rows = usable(vectors, key, vector)
    base = choose_pivots(rows, pivots)
    rows = rows.filter(F.size("v") == base.shape[1])
    asked = usable(queries, key, vector).filter(F.size("v") == base.shape[1]).dropDuplicates(["id"])
    blocks = -(-max(rows.count(), 1) // VECTOR_BLOCK)
    asked_blocks = -(-max(asked.count(), 1) // QUERY_BLOCK)

    def dealt(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n))) \
            .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(m - 1).cast("long"))))

    def search(q: pd.DataFrame, v: pd.DataFrame) -> pd.DataFrame:
        if not len(q) or not len(v):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search_block(v["id"].to_numpy(), np.stack(v["v"]), q["id"].to_numpy(),
                            np.stack(q["v"]), base, k, depth, share, least)

    found = (dealt(asked, "qb", asked_blocks, "vb", blocks).groupBy("qb", "vb")
             .cogroup(dealt(rows, "vb", blocks, "qb", asked_blocks).groupBy("qb", "vb"))
             .applyInPandas(search, "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
