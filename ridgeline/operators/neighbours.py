"""Exact k-nearest-neighbour and fixed-radius joins.

k-nearest: references are divided into cells of nearby rows. Each query first meets the
references of its own cell, whose k-th distance bounds its search; then it visits only the
cells whose bounding box lies within that bound. Queries of a cell are cut into slices, and
every (cell, slice) is one ``cogroup`` task that keeps a local top-k per query. Cells and
slices hold many rows each, so that few copies of either side are shuffled, and never a pair.

Fixed radius: a grid of cells of side ε turns the distance predicate into a cogroup on
cell ids (each cell's points meet those of its 3×3 neighbourhood, crowded cells cut into
slices), and the exact distances are tested inside each block with NumPy. Blocks emit
per-point results (counts, links, nearest labels), never the pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.functions.random import uniform
from ridgeline.session import ship_package

BLOCK_ROWS = 4096
# Rows of a cell of references and of a slice of queries in the k-nearest search. Inputs
# that would fit into fewer than eight cells are divided further, so that all tasks have work.
CELL_ROWS = 500_000
LEAST_ROWS = 16_384
# References that place the cells; they affect the size of the cells, not the result.
SAMPLE_ROWS = 20_000
LEAF_ROWS = 1024


def _axes(X: np.ndarray) -> np.ndarray:
    """Principal directions of the rows as columns. Distances stay the same along them, but
    boxes of nearby rows are smaller, so that more of them are out of a query's reach."""
    spread = np.atleast_2d(np.cov(X, rowvar=False)) if len(X) > 1 else np.eye(X.shape[1])
    return np.linalg.eigh(spread)[1] if np.isfinite(spread).all() else np.eye(X.shape[1])


def _cell(sample: np.ndarray, columns: list[Column], cells: int, first: int = 0) -> Column:
    """Cell number of a row: halving splits of the widest feature, placed by ``sample``."""
    spread = sample.var(axis=0) if len(sample) > 1 else np.zeros(1)
    if cells == 1 or not spread.max() > 0:
        return F.lit(first)
    i, left = int(spread.argmax()), cells // 2
    v = sample[:, i]
    cut = min(np.quantile(v, left / cells, method="lower"), v[v < v.max()].max())
    return F.when(columns[i] <= float(cut), _cell(sample[v <= cut], columns, left, first)) \
        .otherwise(_cell(sample[v > cut], columns, cells - left, first + left))


def _leaves(X: np.ndarray, size: int) -> list[np.ndarray]:
    """Row numbers in groups of at most ``size`` nearby rows."""
    todo, done = [np.arange(len(X))], []
    while todo:
        rows = todo.pop()
        if len(rows) <= size:
            done.append(rows)
            continue
        half = len(rows) // 2
        order = np.argpartition(X[rows, X[rows].var(axis=0).argmax()], half)
        todo += [rows[order[:half]], rows[order[half:]]]
    return done


def _box_gap(columns: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance of each row to a box; the rows are given by their columns."""
    gap = columns - np.minimum(np.maximum(columns, low[:, None]), high[:, None])
    return np.einsum("ij,ij->j", gap, gap)


def _rounding(*turned: np.ndarray) -> float:
    """How far distances of turned rows can differ from those of the rows themselves."""
    return 16 * turned[0].shape[1] ** 2 * np.finfo(np.float64).eps * max(np.abs(t).max() for t in turned)


def _nearest(Q: np.ndarray, qid: np.ndarray, limit: np.ndarray, R: np.ndarray, rid: np.ndarray,
             k: int, exclude_self: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query row, reference row, distance) of the k nearest references per query, nearest
    first, ties to the smaller id; references beyond the squared distance ``limit`` may lack.

    Squared distances by one matrix product pick candidates: all references that may lie
    within the limit, given how far the product can round. Their exact distances decide.
    Leaves of references are visited from near to far, and the k-th distance found so far
    lowers the limit, so that few leaves and few candidates remain.
    """
    dim = Q.shape[1]
    kind = np.float32 if max(np.abs(Q).max(), np.abs(R).max()) < 1e15 else np.float64
    rounding, fine = (8 * (dim + 6) * np.finfo(t).eps for t in (kind, np.float64))
    origin, axes = R.mean(axis=0), _axes(R)
    TQ, TR = (Q - origin) @ axes, (R - origin) @ axes
    off = _rounding(TQ, TR)
    leaves = []
    for rows in _leaves(TR, LEAF_ROWS):
        centre = TR[rows].mean(axis=0)
        r = TR[rows] - centre
        r2 = (r * r).sum(axis=1)
        leaves.append((rows, centre, TR[rows].min(axis=0), TR[rows].max(axis=0), r2.max(),
                       np.vstack([r.T, r2, np.ones(len(r))]).astype(kind)))
    centres, lows, highs = (np.stack([leaf[i] for leaf in leaves]) for i in (1, 2, 3))
    room = np.empty(2 * LEAF_ROWS * LEAF_ROWS, kind)
    found = []
    for group in _leaves(TQ, 2 * LEAF_ROWS):
        X, T, ids, bound = Q[group], TQ[group], qid[group], limit[group]
        middle = T.mean(axis=0)
        order = np.argsort(((centres - middle) ** 2).sum(axis=1))
        if np.isinf(bound).any():
            # The k-th distance within the leaves around the group is a first bound.
            near = np.concatenate([leaves[i][0] for i in order[:4]])
            q, r = T - middle, TR[near] - middle
            q2, r2 = (q * q).sum(axis=1), (r * r).sum(axis=1)
            A = q2[:, None] + r2 - 2.0 * (q @ r.T)
            if exclude_self:
                A[ids[:, None] == rid[near]] = np.inf
            if len(near) >= k:
                kth = np.partition(A, k - 1, axis=1)[:, k - 1] + fine * (q2 + r2.max())
                bound = np.minimum(bound, (np.sqrt(np.maximum(kth, 0.0)) + off) ** 2)
        columns = np.ascontiguousarray(T.T)
        qi, ri, D = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        start, step = 0, 4
        while start < len(order):
            reach, picked = (np.sqrt(bound) + off) ** 2, []
            gap = np.maximum(np.maximum(lows - T.max(axis=0), T.min(axis=0) - highs), 0.0)
            close = (gap * gap).sum(axis=1) <= reach.max()
            for i in order[start:start + step]:
                if not close[i]:
                    continue
                rows, centre, low, high, widest, factors = leaves[i]
                at = np.flatnonzero(_box_gap(columns, low, high) <= reach)
                if not len(at):
                    continue
                q = T[at] - centre
                q2 = (q * q).sum(axis=1)
                over = np.maximum(q2 - reach[at] - rounding * (q2 + widest), np.finfo(kind).min)
                A = room[:len(at) * len(rows)].reshape(len(at), len(rows))
                np.matmul(np.column_stack([-2.0 * q, np.ones(len(q)), over]).astype(kind), factors, out=A)
                hit = np.flatnonzero(A <= 0)
                picked.append((at[hit // len(rows)], rows[hit % len(rows)]))
            start, step = start + step, 2 * step
            if not picked:
                continue
            qn, rn = (np.concatenate(p) for p in zip(*picked))
            if exclude_self:
                other = ids[qn] != rid[rn]
                qn, rn = qn[other], rn[other]
            qi, ri = np.concatenate([qi, qn]), np.concatenate([ri, rn])
            D = np.concatenate([D, np.sqrt(((X[qn] - R[rn]) ** 2).sum(axis=1))])
            best = np.lexsort((rid[ri], D, qi))
            best = best[np.arange(len(best)) - np.searchsorted(qi[best], qi[best]) < k]
            qi, ri, D = qi[best], ri[best], D[best]
            last = np.flatnonzero(np.arange(len(qi)) - np.searchsorted(qi, qi) == k - 1)
            # A little above the k-th distance, so that rounding loses no equally near one.
            bound[qi[last]] = np.minimum(bound[qi[last]], D[last] ** 2 * (1 + 1e-9))
        found.append((group[qi], ri, D))
    return tuple(np.concatenate(f) for f in zip(*found))


def knn(queries: DataFrame, refs: DataFrame, key: str, features: list[str], k: int,
        group: str | None = None, exclude_self: bool = True,
        block_rows: int = CELL_ROWS) -> DataFrame:
    """(query_id, ref_id, dist, nn_rank) for the k nearest references of each query.

    Euclidean distance over ``features`` (no nulls expected); ties by smaller distance,
    then smaller reference id. ``group`` restricts neighbours to the same group value.
    """
    ship_package(queries.sparkSession)
    gcols = [group] if group else []
    names = [f"_f{i}" for i in range(len(features))]
    rows = [*gcols, F.col(key).alias("_id"),
            *[F.col(c).cast("double").alias(n) for c, n in zip(features, names)]]
    q, r = queries.select(*rows), refs.select(*rows)
    # Of equal references only the smallest ids can be among the k nearest.
    same = Window.partitionBy(*gcols, *names).orderBy("_id")
    r = r.withColumn("_copy", F.dense_rank().over(same)).filter(F.col("_copy") <= k + 1).drop("_copy").persist()

    def parts(n: int) -> int:
        return max(1, math.ceil(n / block_rows), min(8, math.ceil(n / LEAST_ROWS)))

    n_refs, slices = r.count(), parts(q.count())
    sample = r.filter(uniform(7, "knn:r", "_id") < SAMPLE_ROWS / max(n_refs, 1)).select(*names).toPandas()
    sample = sample.to_numpy(np.float64)
    axes = _axes(sample)
    turned = [sum(F.col(n) * float(v) for n, v in zip(names, axis)) for axis in axes.T]
    cell = _cell(sample @ axes, turned, parts(n_refs)).alias("_cell")
    r = r.select("*", cell)
    boxes = r.groupBy("_cell").agg(*map(F.min, turned), *map(F.max, turned)).toPandas().to_numpy(float)
    numbers, lows, highs = boxes[:, 0].astype(int), boxes[:, 1:len(names) + 1], boxes[:, len(names) + 1:]

    def meet(qs: DataFrame, cut: Column, fn, schema: str) -> DataFrame:
        """``fn`` on each slice of a cell's queries with all references of the cell."""
        qs = qs.withColumn("_slice", F.floor(uniform(7, "knn:q", "_id") * cut).cast("int"))
        rs = r.withColumn("_slice", F.explode(F.sequence(F.lit(0), cut.cast("int") - 1)))
        by = [*gcols, "_cell", "_slice"]
        return qs.groupBy(*by).cogroup(rs.groupBy(*by)).applyInPandas(fn, schema)

    def search(qp: pd.DataFrame, rp: pd.DataFrame):
        limit = qp["_limit"].to_numpy(np.float64) if "_limit" in qp else np.full(len(qp), np.inf)
        return _nearest(qp[names].to_numpy(np.float64), qp["_id"].to_numpy(np.int64), limit,
                        rp[names].to_numpy(np.float64), rp["_id"].to_numpy(np.int64), k, exclude_self)

    def bound(qp: pd.DataFrame, rp: pd.DataFrame) -> pd.DataFrame:
        limit = np.full(len(qp), np.inf)
        if len(qp) and len(rp):
            qi, _, dist = search(qp, rp)
            last = np.flatnonzero(np.bincount(qi, minlength=len(qp)) == k)
            worst = np.zeros(len(qp))
            np.maximum.at(worst, qi, dist)
            # A little above the k-th distance, so that rounding loses no equally near one.
            limit[last] = worst[last] ** 2 * (1 + 1e-9)
        rows = qp[names].to_numpy(np.float64) @ axes
        reach = (np.sqrt(limit) + _rounding(rows, lows, highs)) ** 2 if len(rows) else limit
        near = np.array([_box_gap(rows.T, a, b) <= reach for a, b in zip(lows, highs)]).T
        return qp.drop(columns=["_cell", "_slice"]).assign(_limit=limit, _cells=[numbers[n] for n in near])

    def local_topk(qp: pd.DataFrame, rp: pd.DataFrame) -> pd.DataFrame:
        qi, ri, dist = search(qp, rp) if len(qp) and len(rp) else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
        return pd.DataFrame({"query_id": qp["_id"].to_numpy(np.int64)[qi],
                             "ref_id": rp["_id"].to_numpy(np.int64)[ri], "dist": dist})

    q = q.select("*", cell)
    if len(numbers) > 1:
        sizes = {row["_cell"]: row["count"] for row in q.groupBy("_cell").count().collect()}
        rows_each = n_refs / len(numbers) / 4
        cuts = F.array(*[F.lit(math.ceil(sizes.get(c, 1) / rows_each)) for c in range(max([*sizes, *numbers]) + 1)])
        kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in q.drop("_cell").schema.fields)
        q = meet(q, cuts[F.col("_cell")], bound, f"{kept}, _limit double, _cells array<int>") \
            .withColumn("_cell", F.explode("_cells")).drop("_cells")
    cand = meet(q, F.lit(slices), local_topk, "query_id long, ref_id long, dist double")
    w = Window.partitionBy("query_id").orderBy("dist", "ref_id")
    return (cand.withColumn("nn_rank", F.row_number().over(w))
            .filter(F.col("nn_rank") <= k))


def neighbourhood_blocks(queries: DataFrame, refs: DataFrame, x: str, y: str, eps: float,
                         block_rows: int = BLOCK_ROWS):
    """Queries and references arranged for a grid search of radius ``eps``.

    Both sides are binned into square cells of side ε, so every reference within ε of a
    query lies in the 3×3 cells around the query's cell. Each cell's queries form one
    block (cut into ⌈size / block_rows⌉ slices by a hash of the row, so a crowded cell is
    spread over many tasks), and every reference is copied to each slice of the nine
    cells around it. Returns the two sides grouped on (cell, slice), ready to be
    cogrouped; the distance work then happens inside each block and nothing but its
    aggregated result leaves the task.
    """
    side = float(eps)
    # Fresh column identities on each side, so that a table searched against itself is
    # two independent inputs to the cogroup.
    queries = queries.select(*[F.col(c).alias(c) for c in queries.columns])
    refs = refs.select(*[F.col(c).alias(c) for c in refs.columns])
    cx = F.floor(F.col(x) / F.lit(side)).cast("long")
    cy = F.floor(F.col(y) / F.lit(side)).cast("long")
    q = queries.withColumns({"_cx": cx, "_cy": cy})
    sizes = q.groupBy("_cx", "_cy").agg(
        F.ceil(F.count(F.lit(1)) / F.lit(float(block_rows))).cast("int").alias("_slices"))
    q = (q.join(sizes, ["_cx", "_cy"])
         .withColumn("_slice", F.pmod(F.xxhash64(*[F.col(c) for c in queries.columns]),
                                      F.col("_slices")).cast("int"))
         .drop("_slices"))
    offsets = F.array(*[F.struct(F.lit(i).alias("dx"), F.lit(j).alias("dy"))
                        for i in (-1, 0, 1) for j in (-1, 0, 1)])
    r = (refs.withColumns({"_rx": cx, "_ry": cy}).withColumn("_o", F.explode(offsets))
         .withColumn("_cx", F.col("_rx") + F.col("_o.dx"))
         .withColumn("_cy", F.col("_ry") + F.col("_o.dy"))
         .drop("_o", "_rx", "_ry")
         .join(sizes, ["_cx", "_cy"])
         .withColumn("_slice", F.explode(F.sequence(F.lit(0), F.col("_slices") - 1)))
         .drop("_slices"))
    return q.groupBy("_cx", "_cy", "_slice"), r.groupBy("_cx", "_cy", "_slice")


def within(Q: np.ndarray, R: np.ndarray, eps: float, rows: int = 512, columns: int = 8192):
    """Yield (first query, first reference, boolean matrix of the pairs within eps) in blocks.

    ``Q`` and ``R`` hold x and y per row. A block's size is fixed, so that memory does not
    grow with the number of references around a crowded cell.
    """
    for s0 in range(0, len(Q), rows):
        for r0 in range(0, len(R), columns):
            dx = Q[s0:s0 + rows, None, 0] - R[None, r0:r0 + columns, 0]
            dy = Q[s0:s0 + rows, None, 1] - R[None, r0:r0 + columns, 1]
            dx *= dx
            dy *= dy
            dx += dy
            yield s0, r0, np.sqrt(dx, out=dx) <= eps


def any_within(Q: np.ndarray, R: np.ndarray, eps: float) -> bool:
    """Whether some query lies within eps of some reference."""
    # Only rows within eps of the other side's bounding box can take part.
    for _ in range(2):
        gap = np.maximum(np.maximum(Q.min(axis=0) - R, R - Q.max(axis=0)), 0.0)
        Q, R = R[(gap <= eps * (1 + 1e-9)).all(axis=1)], Q
        if not len(Q):
            return False
    return any(hit.any() for _, _, hit in within(Q, R, eps))
