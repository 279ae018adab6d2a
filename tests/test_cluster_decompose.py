"""Clustering and decomposition against brute-force NumPy versions on small inputs."""

import numpy as np
import pandas as pd

from ridgeline.operators import cluster, decompose


def _points(spark, n=400, seed=7):
    rng = np.random.default_rng(seed)
    a = rng.normal([0, 0], 0.15, size=(n // 2, 2))
    b = rng.normal([1.5, 1.5], 0.2, size=(n // 2 - 20, 2))
    far = rng.uniform(-3, 4, size=(18, 2))
    X = np.vstack([a, b, far, a[:2]])        # the last two sit exactly on other points
    pdf = pd.DataFrame({"id": np.arange(len(X), dtype="int64"), "x": X[:, 0], "y": X[:, 1]})
    return spark.createDataFrame(pdf).repartition(4), X


def _brute_dbscan(X, eps, m):
    D = np.sqrt(((X[:, None] - X[None]) ** 2).sum(-1))
    nb = D <= eps
    core = nb.sum(1) >= m
    comp = -np.ones(len(X), dtype=int)
    for i in np.where(core)[0]:
        if comp[i] >= 0:
            continue
        stack, comp[i] = [i], i
        while stack:
            j = stack.pop()
            for k in np.where(nb[j] & core & (comp < 0))[0]:
                comp[k] = i
                stack.append(k)
    roots = sorted(set(comp[core]))
    num = {r: n for n, r in enumerate(roots)}
    lab = np.array([num[c] if c >= 0 else -1 for c in comp])
    for i in np.where(~core)[0]:
        adj = [lab[k] for k in np.where(nb[i] & core)[0]]
        lab[i] = min(adj) if adj else -1
    return lab, core, nb.sum(1)


def test_radius_counts_and_dbscan_match_brute_force(spark):
    df, X = _points(spark)
    lab, core, deg = _brute_dbscan(X, 0.2, 8)
    got = cluster.radius_counts(df, 0.2).toPandas().sort_values("id")
    assert (got.n_within.values == deg).all()
    db = cluster.dbscan(df, 0.2, 8).toPandas().sort_values("id")
    assert (db.cluster.values == lab).all()
    assert (db.is_core.values == core).all()
    # Crowded cells cut into many slices give the same answer.
    sliced = cluster.dbscan(df, 0.2, 8, block_rows=7).toPandas().sort_values("id")
    assert (sliced.cluster.values == lab).all()
    lab0, core0, deg0 = _brute_dbscan(X, 0.0, 2)
    same = cluster.dbscan(df, 0.0, 2).toPandas().sort_values("id")
    assert (same.cluster.values == lab0).all()


def test_silhouette_matches_brute_force(spark):
    df, X = _points(spark)
    lab, _, _ = _brute_dbscan(X, 0.2, 8)
    labels = spark.createDataFrame(pd.DataFrame({"id": np.arange(len(X), dtype="int64"),
                                                 "cluster": lab.astype("int32")}))
    got = cluster.penalized_silhouette(labels, df).first()
    keep = lab >= 0
    Y, L = X[keep], lab[keep]
    D = np.sqrt(((Y[:, None] - Y[None]) ** 2).sum(-1))
    s = []
    for i in range(len(Y)):
        own = L == L[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = D[i, own].sum() / (own.sum() - 1)
        b = min(D[i, L == c].mean() for c in set(L) if c != L[i])
        s.append((b - a) / max(a, b))
    f = (~keep).mean()
    assert abs(got.silhouette - np.mean(s)) < 1e-9
    assert abs(got.score - (np.mean(s) * (1 - f) - 0.5 * f)) < 1e-9


def test_kmeans_laws(spark):
    df, X = _points(spark)
    best = cluster.best_runs(cluster.kmeans_runs(df, ["x", "y"], [2, 3], restarts=3))
    for k, run in best.items():
        C = run.centres
        lab = ((X[:, None] - C[None]) ** 2).sum(-1).argmin(1)
        for j in range(k):
            if (lab == j).any():
                assert np.allclose(C[j], X[lab == j].mean(0), atol=1e-3)
    assert best[3].inertia <= best[2].inertia


def test_pca_matches_numpy_and_errors_fall(spark):
    rng = np.random.default_rng(8)
    X = rng.normal(size=(120, 6)) @ rng.normal(size=(6, 6))
    pdf = pd.DataFrame({"id": np.arange(120, dtype="int64"), "v": list(X)})
    df = spark.createDataFrame(pdf).repartition(3)
    m = decompose.fit_pca(df, "v", 6)
    C = np.cov(X.T, bias=True)
    vals = np.sort(np.linalg.eigvalsh(C))[::-1]
    assert np.allclose(m.eigenvalues, vals)
    for j in range(6):
        v = m.components[j]
        assert np.allclose(C @ v, vals[j] * v, atol=1e-8)
        assert v[np.argmax(np.abs(v))] > 0
    errs = decompose.reconstruction_errors(df, m, "v", [1, 2, 4, 6])
    e = [errs[k] for k in (1, 2, 4, 6)]
    assert all(a >= b - 1e-12 for a, b in zip(e, e[1:])) and abs(e[-1]) < 1e-9
