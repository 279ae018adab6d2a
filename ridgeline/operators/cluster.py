"""Clustering of low-dimensional points: k-means, Gaussian mixtures, DBSCAN, silhouettes.

Iterative fits (Lloyd's algorithm, k-means++ seeding, expectation-maximisation) run every
restart and every cluster count together: one pass over the cached points per step
returns per-run partition sums (counts, coordinate sums, inertia, moments), and the
driver only updates model-sized parameters. Seeding draws are exponential races keyed by
a hash of (seed, run, id), so the chosen rows do not depend on partitioning.

Neighbourhoods use a grid of cells of side ε: each cell's points meet those of the 3×3
cells around it in one block, where NumPy tests the exact distances and only per-point
results leave the task. DBSCAN clusters are connected components of the core graph: cores that
share a cell with a diagonal below ε are necessarily within ε of each other, so components are
found over those cells and their distinct links, by star contractions with
the lineage cut every round. Silhouettes are blocked all-pairs distance sums,
aggregated per (point, cluster) inside each block so that pairs are never materialised.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.functions.random import uniform
from ridgeline.operators.components import connected_components
from ridgeline.operators.neighbours import any_within, neighbourhood_blocks, within
from ridgeline.operators.ordering import rank_by_value
from ridgeline.operators.trainer import partition_results, partition_sum
from ridgeline.session import ship_package

_MASK = (1 << 64) - 1


def hash_uniform(seed: int, run: int, ids: np.ndarray) -> np.ndarray:
    """A uniform (0, 1) number per (seed, run, id) from a SplitMix64 mix of the key."""
    with np.errstate(over="ignore"):
        z = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
             + np.uint64((seed * 1_000_003 + run * 7919 + 1) & _MASK))
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        z = z ^ (z >> np.uint64(31))
    return ((z >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)


def nearest_centre(cols: list[str], centres: list[list[float]]) -> tuple[Column, Column]:
    """(index, distance) of the nearest centre; the lower index on equal distances."""
    cands = []
    for i, c in enumerate(centres):
        d2 = None
        for col, v in zip(cols, c):
            t = F.pow(F.col(col) - F.lit(float(v)), 2)
            d2 = t if d2 is None else d2 + t
        cands.append(F.struct(d2.alias("d2"), F.lit(i).alias("k")))
    best = F.array_min(F.array(*cands))
    return best["k"].cast("int"), F.sqrt(best["d2"])


class KMeansRun:
    def __init__(self, k: int, restart: int):
        self.k, self.restart = k, restart
        self.centres = np.zeros((0, 2))
        self.inertia = math.inf
        self.done = False
        self.iterations = 0


def _seed_runs(df: DataFrame, cols: list[str], runs: list[KMeansRun], seed: int) -> None:
    """k-means++ seeding of every run together; one pass per centre position."""
    dim = len(cols)
    kmax = max(r.k for r in runs)
    for j in range(kmax):
        active = [i for i, r in enumerate(runs) if r.k > j]
        cents = [runs[i].centres.copy() for i in active]
        keys = [(seed, runs[i].k * 1000 + runs[i].restart * 10 + 7 + j * 100_003) for i in active]

        def fn(p, cents=cents, keys=keys, j=j):
            X = p[cols].to_numpy(dtype=float)
            ids = p["id"].to_numpy()
            out = np.full(len(cents) * (dim + 1), np.inf)
            for a, (C, (s, r)) in enumerate(zip(cents, keys)):
                u = hash_uniform(s, r, ids)
                if j == 0:
                    key = -np.log(u)
                else:
                    d2 = ((X[:, None, :] - C[None, :, :]) ** 2).sum(-1).min(axis=1)
                    with np.errstate(divide="ignore"):
                        key = np.where(d2 > 0, -np.log(u) / d2, np.inf)
                b = int(np.argmin(key)) if len(key) else 0
                if len(key) and np.isfinite(key[b]):
                    out[a * (dim + 1)] = key[b]
                    out[a * (dim + 1) + 1:(a + 1) * (dim + 1)] = X[b]
            return out

        def pick(x, y, n=len(active)):
            z = x.copy()
            for a in range(n):
                o = a * (dim + 1)
                if y[o] < x[o]:
                    z[o:o + dim + 1] = y[o:o + dim + 1]
            return z

        best = partition_results(df, fn, len(active) * (dim + 1), pick)
        for a, i in enumerate(active):
            o = a * (dim + 1)
            if np.isfinite(best[o]):
                runs[i].centres = np.vstack([runs[i].centres, best[o + 1:o + dim + 1]])
            else:
                # Every row already sits on a centre: repeat the last one.
                runs[i].centres = np.vstack([runs[i].centres, runs[i].centres[-1:]])


def lloyd_sums(df: DataFrame, cols: list[str], cents: list[np.ndarray]) -> list[np.ndarray]:
    """Per run: per cluster [count, Σx…, inertia] under the given centres."""
    dim = len(cols)
    widths = [len(C) * (dim + 2) for C in cents]

    def fn(p):
        X = p[cols].to_numpy(dtype=float)
        out = []
        for C in cents:
            D = ((X[:, None, :] - C[None, :, :]) ** 2).sum(-1)
            lab = np.argmin(D, axis=1)
            d = D[np.arange(len(X)), lab]
            k = len(C)
            block = np.zeros((k, dim + 2))
            block[:, 0] = np.bincount(lab, minlength=k)
            for j in range(dim):
                block[:, 1 + j] = np.bincount(lab, weights=X[:, j], minlength=k)
            block[:, dim + 1] = np.bincount(lab, weights=d, minlength=k)
            out.append(block.ravel())
        return np.concatenate(out)

    v = partition_sum(df, fn, sum(widths))
    res, o = [], 0
    for C, w in zip(cents, widths):
        res.append(v[o:o + w].reshape(len(C), dim + 2))
        o += w
    return res


def kmeans_runs(df: DataFrame, cols: list[str], ks: list[int], restarts: int = 10,
                seed: int = 42, max_iter: int = 300, tol: float = 1e-4) -> list[KMeansRun]:
    """k-means++ seeded Lloyd iterations for every (k, restart) at once.

    A run stops when its inertia changes by less than ``tol`` relative to the previous
    step or after ``max_iter`` steps; an empty cluster is reseeded next to the centre of
    the run's largest cluster, offset by that cluster's spread, so that it splits it.
    """
    runs = [KMeansRun(k, r) for k in ks for r in range(restarts)]
    pts = df.select("id", *cols).persist()
    _seed_runs(pts, cols, runs, seed)
    dim = len(cols)
    prev = [math.inf] * len(runs)
    for it in range(max_iter):
        live = [i for i, r in enumerate(runs) if not r.done]
        if not live:
            break
        sums = lloyd_sums(pts, cols, [runs[i].centres for i in live])
        for i, s in zip(live, sums):
            r = runs[i]
            cur = float(s[:, dim + 1].sum())
            r.inertia, r.iterations = cur, it + 1
            counts = s[:, 0]
            new = r.centres.copy()
            nz = counts > 0
            new[nz] = s[nz, 1:dim + 1] / counts[nz, None]
            if (~nz).any():
                # Reseed empty clusters away from the others: at the centre of the
                # largest cluster, shifted by its spread, which splits it next step.
                big = int(np.argmax(counts))
                spread = math.sqrt(s[big, dim + 1] / max(counts[big], 1.0))
                for e in np.where(~nz)[0]:
                    new[e] = new[big] + spread * (1 + e) / (1 + len(new))
            if prev[i] < math.inf and abs(prev[i] - cur) <= tol * max(prev[i], 1e-300) and nz.all():
                r.done = True
            else:
                r.centres = new
            prev[i] = cur
    for r in runs:
        r.done = True
    final = lloyd_sums(pts, cols, [r.centres for r in runs])
    for r, s in zip(runs, final):
        r.inertia = float(s[:, dim + 1].sum())
    pts.unpersist()
    return runs


def settle(df: DataFrame, cols: list[str], run: KMeansRun, moved: float = 1e-4,
           max_iter: int = 1000) -> KMeansRun:
    """Continue a run until no centre is further than ``moved`` from its members' mean."""
    for _ in range(max_iter):
        s = lloyd_sums(df, cols, [run.centres])[0]
        run.inertia = float(s[:, -1].sum())
        means = np.where(s[:, :1] > 0, s[:, 1:-1] / np.maximum(s[:, :1], 1.0), run.centres)
        if np.abs(means - run.centres).max() <= moved:
            return run
        run.centres = means
    raise RuntimeError(f"k-means has not settled after {max_iter} steps")


def lloyd_from(df: DataFrame, cols: list[str], starts: list[np.ndarray], key: str = "id",
               tol: float = 1e-4, max_rounds: int = 300) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(centres, sizes, inertias) per start after Lloyd rounds from the given centres.

    A round moves every centre to the mean of the points nearest to it (lower number on
    ties); inertias are taken to the moved centres. A start is done after the first round
    whose total inertia differs from the one before by at most ``tol`` of it. A cluster
    without points restarts at an input point, drawn by a hash of ``key`` and the round.
    All starts share one pass per round.
    """
    centres = [np.array(c, dtype=float) for c in starts]
    out: list = [None] * len(starts)
    last = [math.inf] * len(starts)
    live = list(range(len(starts)))
    for turn in range(max_rounds):
        for i, s in zip(live, lloyd_sums(df, cols, [centres[i] for i in live])):
            n = s[:, 0]
            means = np.where(n[:, None] > 0, s[:, 1:-1] / np.maximum(n, 1.0)[:, None], centres[i])
            inertias = np.maximum(s[:, -1] - n * ((means - centres[i]) ** 2).sum(axis=1), 0.0)
            out[i], total = (means, n, inertias), inertias.sum()
            centres[i] = means.copy()
            empty = np.flatnonzero(n == 0)
            if len(empty):
                drawn = df.orderBy(F.xxhash64(F.lit(turn), key), key).limit(len(empty)).select(*cols)
                for e, row in zip(empty, drawn.collect()):
                    centres[i][e] = row
            if not len(empty) and abs(last[i] - total) <= tol * last[i] < math.inf:
                centres[i] = None
            last[i] = total
        live = [i for i in live if centres[i] is not None]
        if not live:
            break
    return out


def best_runs(runs: list[KMeansRun]) -> dict[int, KMeansRun]:
    """Lowest inertia per k (the first restart on ties)."""
    out: dict[int, KMeansRun] = {}
    for r in runs:
        if r.k not in out or r.inertia < out[r.k].inertia:
            out[r.k] = r
    return out


def cluster_stats(df: DataFrame, cols: list[str], centres: np.ndarray) -> np.ndarray:
    return lloyd_sums(df, cols, [centres])[0]


def elbow(ks: list[int], inertias: list[float], alpha: float = 0.02) -> int:
    """The first K >= 2 whose drop is under alpha × the first drop, else the K with the
    largest change between consecutive drops."""
    drops = {ks[i]: inertias[i - 1] - inertias[i] for i in range(1, len(ks))}
    if not drops:
        return ks[0]
    first = drops[ks[1]]
    for k in ks[1:]:
        if drops[k] < alpha * first:
            return k
    best, best_v = ks[1], -math.inf
    for i in range(2, len(ks)):
        ch = abs(drops[ks[i - 1]] - drops[ks[i]])
        if ch > best_v:
            best, best_v = ks[i - 1], ch
    return best


# Gaussian mixtures -----------------------------------------------------------------


def _log_gauss(X: np.ndarray, mu: np.ndarray, cov: np.ndarray) -> np.ndarray:
    L = np.linalg.cholesky(cov)
    z = np.linalg.solve(L, (X - mu).T)
    maha = (z ** 2).sum(axis=0)
    logdet = 2 * np.log(np.diag(L)).sum()
    return -0.5 * (maha + logdet + X.shape[1] * math.log(2 * math.pi))


def _em_sums(df: DataFrame, cols: list[str], w, mu, cov) -> np.ndarray:
    dim, K = len(cols), len(w)
    width = 1 + dim + dim * dim

    def fn(p):
        X = p[cols].to_numpy(dtype=float)
        lp = np.column_stack([np.log(w[k]) + _log_gauss(X, mu[k], cov[k]) for k in range(K)])
        m = lp.max(axis=1, keepdims=True)
        lse = m[:, 0] + np.log(np.exp(lp - m).sum(axis=1))
        R = np.exp(lp - lse[:, None])
        out = []
        for k in range(K):
            r = R[:, k]
            out += [[r.sum()], r @ X, ((X * r[:, None]).T @ X).ravel()]
        out.append([lse.sum()])
        return np.concatenate([np.ravel(o) for o in out])

    return partition_sum(df, fn, K * width + 1)


def gmm_em(df: DataFrame, cols: list[str], w: np.ndarray, mu: np.ndarray, cov: np.ndarray,
           tol: float = 1e-4, max_iter: int = 100, reg: float = 1e-6):
    """Full-covariance EM from the given parameters; returns (w, mu, cov, log-likelihood,
    steps). The log-likelihood is that of the returned parameters."""
    dim, K = len(cols), len(w)
    width = 1 + dim + dim * dim
    pts = df.select(*cols).persist()
    prev, ll, steps = None, None, 0
    for steps in range(1, max_iter + 1):
        s = _em_sums(pts, cols, w, mu, cov)
        ll = float(s[-1])
        if prev is not None and abs(ll - prev) < tol:
            break
        prev = ll
        n = sum(s[k * width] for k in range(K))
        for k in range(K):
            o = k * width
            rk = s[o]
            if rk <= 0:
                continue
            m = s[o + 1:o + 1 + dim] / rk
            S = s[o + 1 + dim:o + width].reshape(dim, dim) / rk - np.outer(m, m)
            w[k], mu[k], cov[k] = rk / n, m, S + reg * np.eye(dim)
    else:
        ll = float(_em_sums(pts, cols, w, mu, cov)[-1])
    pts.unpersist()
    return w, mu, cov, ll, steps


def gmm_columns(cols: list[str], w, mu, cov) -> tuple[Column, Column]:
    """(component, log density): argmax of ln w_k + ln N(x; μ_k, Σ_k) (lower on ties)
    and the log of the mixture density, as column expressions."""
    dim = len(cols)
    terms = []
    for k in range(len(w)):
        P = np.linalg.inv(cov[k])
        logdet = float(np.linalg.slogdet(cov[k])[1])
        diff = [F.col(c) - F.lit(float(mu[k][i])) for i, c in enumerate(cols)]
        q = None
        for i in range(dim):
            for j in range(dim):
                t = diff[i] * diff[j] * F.lit(float(P[i, j]))
                q = t if q is None else q + t
        terms.append(F.lit(math.log(w[k])) - F.lit(0.5) * (q + F.lit(logdet + dim * math.log(2 * math.pi))))
    best = F.array_max(F.array(*[F.struct(t.alias("v"), F.lit(-k).alias("nk"))
                                 for k, t in enumerate(terms)]))
    m = F.greatest(*terms) if len(terms) > 1 else terms[0]
    tot = None
    for t in terms:
        e = F.exp(t - m)
        tot = e if tot is None else tot + e
    return (-best["nk"]).cast("int"), m + F.log(tot)


# Neighbourhoods and DBSCAN ---------------------------------------------------------


def radius_counts(pts: DataFrame, eps: float, key: str = "id", x: str = "x", y: str = "y",
                  block_rows: int = 4096) -> DataFrame:
    """(id, n_within): points at distance <= eps, the point itself included."""
    if eps <= 0:
        same = pts.groupBy(x, y).agg(F.count(F.lit(1)).alias("n_within"))
        return pts.join(same, [x, y]).select(key, "n_within")
    ship_package(pts.sparkSession)
    cols = [key, x, y]
    q, r = neighbourhood_blocks(pts.select(*cols), pts.select(*cols), x, y, eps, block_rows)

    def count(qp: pd.DataFrame, rp: pd.DataFrame) -> pd.DataFrame:
        n = np.zeros(len(qp), dtype=np.int64)
        for s0, _, hit in within(qp[[x, y]].to_numpy(float), rp[[x, y]].to_numpy(float), eps):
            n[s0:s0 + len(hit)] += np.count_nonzero(hit, axis=1)
        return pd.DataFrame({key: qp[key].to_numpy(np.int64), "n_within": n})

    return q.cogroup(r).applyInPandas(count, f"{key} long, n_within long")


def _core_points(pts: DataFrame, eps: float, min_samples: int, key: str, x: str, y: str,
                 block_rows: int) -> DataFrame:
    """Rows of ``pts`` with at least ``min_samples`` points within ``eps``.

    ``cell`` names squares whose points all lie within ``eps`` of each other. Points of a
    square with enough of them are cores without a test; the few others are taken to the
    points around them, which stay in one place.
    """
    square = Window.partitionBy("cell")
    sized = pts.withColumn("_n", F.count(F.lit(1)).over(square))
    if eps <= 0:
        return sized.filter(F.col("_n") >= min_samples).drop("_n")
    few = sized.filter(F.col("_n") < min_samples).select(key, x, y)
    held, asked = neighbourhood_blocks(pts.select(key, x, y), few, x, y, eps, block_rows)

    def count(rp: pd.DataFrame, qp: pd.DataFrame) -> pd.DataFrame:
        n = np.zeros(len(qp), dtype=np.int64)
        for s0, _, hit in within(qp[[x, y]].to_numpy(float), rp[[x, y]].to_numpy(float), eps):
            n[s0:s0 + len(hit)] += np.count_nonzero(hit, axis=1)
        return pd.DataFrame({key: qp[key].to_numpy(np.int64), "n": n})

    counts = held.cogroup(asked).applyInPandas(count, f"{key} long, n long").groupBy(key).agg(F.sum("n").alias("_m"))
    return (sized.join(counts, key, "left").filter(F.greatest("_n", F.coalesce("_m", F.lit(0))) >= min_samples)
            .drop("_n", "_m"))


def _cell_components(cores: DataFrame, eps: float, x: str, y: str) -> DataFrame:
    """(cell, comp) for the squares of ``cores``, linked where a core pair lies within ``eps``.

    The outermost cores of two squares mostly show the link. All cores are compared only for
    squares that these links leave apart.
    """
    sides = [F.col(x), F.col(y), F.col(x) + F.col(y), F.col(x) - F.col(y)]
    at = F.struct(F.col(x).alias("x"), F.col(y).alias("y"))
    squares = cores.groupBy("cell", "cx", "cy").agg(
        F.array(*[f(at, side) for side in sides for f in (F.min_by, F.max_by)]).alias("edge")).persist()
    steps = F.array(*[F.struct(F.lit(i).alias("x"), F.lit(j).alias("y"))
                      for i in range(3) for j in range(-2, 3) if (i, j) > (0, 0)])
    other = squares.select(F.col("cell").alias("dst"), "cx", "cy", F.col("edge").alias("far"))
    pairs = (squares.withColumn("_s", F.explode(steps))
             .select(F.col("cell").alias("src"), "edge", (F.col("cx") + F.col("_s.x")).alias("cx"),
                     (F.col("cy") + F.col("_s.y")).alias("cy")).join(other, ["cx", "cy"])
             .select("src", "dst", F.exists("edge", lambda p: F.exists("far", lambda q: F.sqrt(
                 (p["x"] - q["x"]) * (p["x"] - q["x"]) + (p["y"] - q["y"]) * (p["y"] - q["y"])) <= eps)).alias("near"))
             .persist())
    nodes = squares.select(F.col("cell").alias("node"))
    comp = connected_components(nodes, pairs.filter("near")).persist()
    apart = (pairs.filter("not near").join(comp.select(F.col("node").alias("src"), F.col("comp").alias("_a")), "src")
             .join(comp.select(F.col("node").alias("dst"), F.col("comp").alias("_b")), "dst")
             .filter("_a != _b").select("src", "dst", "_a", "_b"))

    def link(qp: pd.DataFrame, rp: pd.DataFrame) -> pd.DataFrame:
        found = len(qp) and len(rp) and any_within(qp[[x, y]].to_numpy(float), rp[[x, y]].to_numpy(float), eps)
        return qp[["_a", "_b"]].head(1 if found else 0)

    # Fresh column identities, so that the two sides are independent inputs to the cogroup.
    one, two = (apart.join(cores.select(F.col("cell").alias(end), x, y), end)
                .select(*[F.col(c).alias(c) for c in ("src", "dst", "_a", "_b", x, y)])
                .groupBy("src", "dst") for end in ("src", "dst"))
    links = one.cogroup(two).applyInPandas(link, "_a string, _b string").toDF("src", "dst")
    joined = connected_components(comp.select(F.col("comp").alias("node")).distinct(), links)
    return comp.join(joined.select(F.col("node").alias("comp"), F.col("comp").alias("_c")), "comp") \
        .select(F.col("node").alias("cell"), F.col("_c").alias("comp"))


def dbscan(pts: DataFrame, eps: float, min_samples: int, key: str = "id", x: str = "x",
           y: str = "y", block_rows: int = 65_536) -> DataFrame:
    """(id, cluster, is_core): clusters numbered by their smallest core id; a border
    point takes the lowest-numbered adjacent cluster; noise is −1.

    Points lie in squares whose diagonal is just below ε. A square with ``min_samples``
    points holds only cores, and the cores of a square are connected, so exact distances are
    needed only for points of thinner squares and for squares that may touch. The work
    grows with the number of points, also where they crowd.
    """
    ship_package(pts.sparkSession)
    if eps > 0:
        side = eps / math.sqrt(2.0) * (1 - 1e-9)
        placed = pts.select(key, x, y, F.floor(F.col(x) / side).alias("cx"), F.floor(F.col(y) / side).alias("cy"))
        placed = placed.withColumn("cell", F.concat_ws(":", "cx", "cy"))
    else:
        placed = pts.select(key, x, y, F.concat_ws(":", F.col(x).cast("string"), F.col(y).cast("string")).alias("cell"))
    cores = _core_points(placed, eps, min_samples, key, x, y, block_rows).persist()
    comp = _cell_components(cores, eps, x, y) if eps > 0 else cores.select("cell", F.col("cell").alias("comp")).distinct()
    core_comp = cores.join(comp, "cell")
    first = core_comp.groupBy("comp").agg(F.min(key).alias("first"))
    # Clusters numbered in order of their smallest core id.
    order = rank_by_value(first, "first", "first", out="cluster") \
        .select("comp", F.col("cluster").cast("int").alias("cluster"))
    core_lab = core_comp.join(order, "comp").select(key, x, y, "cluster").persist()
    if eps > 0:
        others = pts.join(cores, key, "left_anti").select(key, x, y)
        held, asked = neighbourhood_blocks(core_lab, others, x, y, eps, block_rows)

        def nearest_label(rp: pd.DataFrame, qp: pd.DataFrame) -> pd.DataFrame:
            lab = rp["cluster"].to_numpy(np.int64)
            none = np.iinfo(np.int64).max
            best = np.full(len(qp), none)
            for s0, r0, hit in within(qp[[x, y]].to_numpy(float), rp[[x, y]].to_numpy(float), eps):
                lowest = np.where(hit, lab[None, r0:r0 + hit.shape[1]], none).min(axis=1)
                best[s0:s0 + len(hit)] = np.minimum(best[s0:s0 + len(hit)], lowest)
            keep = best < none
            return pd.DataFrame({key: qp[key].to_numpy(np.int64)[keep],
                                 "_b": best[keep].astype(np.int32)})

        border = (held.cogroup(asked).applyInPandas(nearest_label, f"{key} long, _b int")
                  .groupBy(key).agg(F.min("_b").alias("_b")))
    else:
        border = core_lab.limit(0).select(key, F.col("cluster").alias("_b"))
    return (pts.select(key).join(core_lab.select(key, "cluster"), key, "left")
            .join(border, key, "left")
            .select(key, F.coalesce("cluster", "_b", F.lit(-1)).cast("int").alias("cluster"),
                    F.col("cluster").isNotNull().alias("is_core")))


def silhouette_sums(anchors: DataFrame, points: DataFrame, key: str = "id",
                    cols: tuple[str, str] = ("x", "y"), label: str = "cluster",
                    block_rows: int = 100_000) -> DataFrame:
    """(id, cluster, dist_sum, n): for every anchor, the summed distance to the members
    of each cluster, from blocked distance computations that emit one row per (anchor,
    cluster) and block, never the pairs. Every row is copied once per block of the other
    side, so blocks are large; smaller inputs get up to eight blocks, to occupy all tasks."""
    ab, pb = (max(1, math.ceil(n / block_rows), min(8, math.ceil(n / 4096)))
              for n in (anchors.count(), points.count()))
    vec = [F.col(c).cast("double").alias(c) for c in cols]
    a = (anchors.select(F.col(key).alias("_id"), *vec)
         .withColumn("_ab", F.floor(uniform(11, "sil:a", "_id") * ab).cast("int"))
         .withColumn("_pb", F.explode(F.sequence(F.lit(0), F.lit(pb - 1)))))
    p = (points.select(F.col(key).alias("_id"), *vec, F.col(label).alias("_c"))
         .withColumn("_pb", F.floor(uniform(11, "sil:p", "_id") * pb).cast("int"))
         .withColumn("_ab", F.explode(F.sequence(F.lit(0), F.lit(ab - 1)))))
    schema = "id long, cluster int, dist_sum double, n long"
    cl = list(cols)

    def block(ap: pd.DataFrame, pp: pd.DataFrame) -> pd.DataFrame:
        if ap.empty or pp.empty:
            return pd.DataFrame({"id": pd.Series([], dtype="int64"),
                                 "cluster": pd.Series([], dtype="int32"),
                                 "dist_sum": pd.Series([], dtype="float64"),
                                 "n": pd.Series([], dtype="int64")})
        A = ap[cl].to_numpy(dtype=float)
        P = pp[cl].to_numpy(dtype=float)
        lab = pp["_c"].to_numpy()
        labs, inv = np.unique(lab, return_inverse=True)
        cnt = np.bincount(inv, minlength=len(labs))
        ids, cs, ss, ns = [], [], [], []
        for s0 in range(0, len(A), 512):
            S = np.zeros((len(A[s0:s0 + 512]), len(labs)))
            for p0 in range(0, len(P), 4096):
                D = sum((a[:, None] - b) ** 2 for a, b in zip(A[s0:s0 + 512].T, P[p0:p0 + 4096].T))
                S += np.sqrt(D, out=D) @ (inv[p0:p0 + 4096, None] == np.arange(len(labs))).astype(float)
            ids.append(np.repeat(ap["_id"].to_numpy()[s0:s0 + 512], len(labs)))
            cs.append(np.tile(labs, len(S)))
            ss.append(S.ravel())
            ns.append(np.tile(cnt, len(S)))
        return pd.DataFrame({"id": np.concatenate(ids).astype("int64"),
                             "cluster": np.concatenate(cs).astype("int32"),
                             "dist_sum": np.concatenate(ss),
                             "n": np.concatenate(ns).astype("int64")})

    ship_package(anchors.sparkSession)
    part = a.groupBy("_ab", "_pb").cogroup(p.groupBy("_ab", "_pb")).applyInPandas(block, schema)
    return part.groupBy("id", "cluster").agg(F.sum("dist_sum").alias("dist_sum"),
                                             F.sum("n").alias("n"))


def penalized_silhouette(labels: DataFrame, pts: DataFrame, anchors: DataFrame | None = None,
                         alpha: float = 1.0, lam: float = 0.5, key: str = "id") -> DataFrame:
    """clusters, noise_share, silhouette (mean over non-noise anchors) and
    score = s·(1 − f)^α − λ·f, or −1 with fewer than two clusters."""
    lab = labels.join(pts, key)
    counts = lab.agg(F.count_distinct(F.when(F.col("cluster") >= 0, F.col("cluster")))
                     .alias("clusters"),
                     F.avg((F.col("cluster") < 0).cast("double")).alias("noise_share")).first()
    k, f = int(counts["clusters"] or 0), float(counts["noise_share"] or 0.0)
    spark = labels.sparkSession
    schema = "clusters int, noise_share double, silhouette double, score double"
    if k < 2:
        return spark.createDataFrame([(k, f, None, -1.0)], schema)
    members = lab.filter(F.col("cluster") >= 0)
    anc = members if anchors is None else members.join(anchors.select(key), key, "left_semi")
    sums = silhouette_sums(anc.select(key, "x", "y"), members.select(key, "x", "y", "cluster"))
    own = anc.select(key, F.col("cluster").alias("_own"))
    s = sums.join(own, key)
    per = s.groupBy(key).agg(
        F.max(F.when(F.col("cluster") == F.col("_own"), F.col("n"))).alias("_size"),
        F.max(F.when(F.col("cluster") == F.col("_own"),
                     F.try_divide(F.col("dist_sum"), F.col("n") - 1))).alias("a"),
        F.min(F.when(F.col("cluster") != F.col("_own"),
                     F.col("dist_sum") / F.col("n"))).alias("b"))
    sil = F.when(F.col("_size") <= 1, F.lit(0.0)).otherwise(
        F.coalesce(F.try_divide(F.col("b") - F.col("a"), F.greatest("a", "b")), F.lit(0.0)))
    s_mean = per.agg(F.avg(sil).alias("s")).first()["s"]
    s_mean = float(s_mean) if s_mean is not None else 0.0
    score = s_mean * (1 - f) ** alpha - lam * f
    return spark.createDataFrame([(k, f, s_mean, score)], schema)
