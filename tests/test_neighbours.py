"""Blocked k-nearest neighbours against a brute-force search, ties included."""

import os
import tracemalloc

import numpy as np
import pandas as pd

from ridgeline.operators.cluster import dbscan, silhouette_sums
from ridgeline.operators.impute import knn_fill_values, missing_flags
from ridgeline.operators.neighbours import _nearest, any_within, knn, within


def test_knn_matches_brute_force(spark):
    rng = np.random.default_rng(9)
    X = rng.integers(0, 6, size=(150, 2)).astype(float)   # many equal distances
    pdf = pd.DataFrame({"id": np.arange(150, dtype="int64"), "a": X[:, 0], "b": X[:, 1]})
    df = spark.createDataFrame(pdf).repartition(3)
    got = knn(df, df, "id", ["a", "b"], 4, block_rows=40).toPandas()
    D = np.sqrt(((X[:, None] - X[None]) ** 2).sum(-1))
    np.fill_diagonal(D, np.inf)
    for q in (0, 17, 99, 149):
        order = sorted(range(150), key=lambda j: (D[q, j], j))[:4]
        mine = got[got.query_id == q].sort_values("nn_rank").ref_id.tolist()
        assert mine == order


def test_equally_near_references_go_by_id(spark):
    # Thirty references on a circle around the query: rounding must not choose among them.
    rows = [(0, 0.0, 1e4)] + [(i, 3.0 * (-1) ** i, 1e4) for i in range(1, 31)]
    df = spark.createDataFrame(rows, "id long, a double, b double").repartition(4)
    got = knn(df.filter("id = 0"), df, "id", ["a", "b"], 5).orderBy("nn_rank").collect()
    assert [r["ref_id"] for r in got] == [1, 2, 3, 4, 5]


def test_a_column_without_values_does_not_stop_the_other_fills(spark):
    rows = [(i, float(i), None if i == 3 else 2.0 * i, None) for i in range(9)]
    df = spark.createDataFrame(rows, "id long, a double, b double, c double")
    fills = knn_fill_values(df.fillna({"b": 8.0}), missing_flags(df, ["a", "b", "c"]),
                            ["a", "b", "c"], k=2).collect()
    assert [(r["id"], r["column_name"]) for r in fills] == [(3, "b")]


def test_search_in_cells_finds_all_neighbours(spark):
    rng = np.random.default_rng(4)
    X = np.vstack([rng.normal(size=(1500, 5)), np.tile([[0.3, 0.0, 0.0, 0.0, 1.0]], (300, 1))])
    X[:900, 1] = 0.0
    df = spark.createDataFrame(pd.DataFrame(X, columns=list("abcde")).assign(id=np.arange(1800)[::-1])).repartition(3)
    got = knn(df, df, "id", list("abcde"), 5, block_rows=200).orderBy("query_id", "nn_rank").toPandas()
    X = X[::-1]
    for q in range(1800):
        D = np.sqrt(((X - X[q]) ** 2).sum(axis=1))
        D[q] = np.inf
        assert got.ref_id[5 * q:5 * q + 5].tolist() == np.lexsort((np.arange(1800), D))[:5].tolist()


def test_a_query_is_compared_with_few_references(monkeypatch):
    rng = np.random.default_rng(5)
    X = 0.7 * rng.normal(size=(20_000, 1)) * (np.arange(12) < 9) + 0.7 * rng.normal(size=(20_000, 12))
    ids, product, compared = np.arange(len(X)), np.matmul, []
    monkeypatch.setattr(np, "matmul", lambda a, b, out: compared.append(out.size) or product(a, b, out=out))
    found = _nearest(X, ids, np.full(len(X), np.inf), X, ids, 5, True)
    assert len(found[0]) == 5 * len(X)
    assert sum(compared) < 0.53 * len(X) ** 2


def _on_disk(spark):
    """Size of each shuffle file."""
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    return {f.path: f.stat().st_size for top in folders for d, _, _ in os.walk(top.getPath()) for f in os.scandir(d)
            if f.is_file()}


def test_search_writes_few_copies_of_its_rows(spark):
    df = spark.range(60_000).selectExpr("id", "rand(1) AS a", "rand(2) AS b").persist()
    df.count()
    before = _on_disk(spark)
    assert knn(df, df, "id", ["a", "b"], 3).count() == 180_000
    written = sum(size for path, size in _on_disk(spark).items() if path not in before)
    assert written < 60_000 * 24 * 20


def test_crowded_surroundings_are_searched_in_small_blocks():
    rng = np.random.default_rng(2)
    Q, R = rng.random((700, 2)), rng.random((100_000, 2))
    found = np.zeros(700, dtype=int)
    tracemalloc.start()
    for first, _, hit in within(Q, R, 0.1):
        found[first:first + len(hit)] += hit.sum(axis=1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 200e6
    assert found[:5].tolist() == [(np.hypot(*(R - q).T) <= 0.1).sum() for q in Q[:5]]


def test_groups_touch_if_one_pair_lies_within_the_radius():
    Q = np.array([[0.0, 0.0], [1.0, 1.0]])
    assert any_within(Q, np.array([[5.0, 5.0], [1.5, 1.0]]), 0.5)
    assert not any_within(Q, np.array([[5.0, 5.0], [1.4, 1.4]]), 0.5)


def test_distance_sums_write_few_copies_of_their_rows(spark):
    df = spark.range(60_000).selectExpr("id", "rand(1) AS x", "rand(2) AS y", "int(id % 2) AS cluster").persist()
    df.count()
    before = _on_disk(spark)
    assert silhouette_sums(df, df).count() == 120_000
    written = sum(size for path, size in _on_disk(spark).items() if path not in before)
    assert written < 60_000 * 24 * 25


def test_clustering_writes_few_copies_of_crowded_points(spark):
    df = spark.range(60_000).selectExpr("id", "rand(1) AS x", "rand(2) AS y").persist()
    df.count()
    before = _on_disk(spark)
    assert dbscan(df, 0.5, 30).filter("cluster = 0 AND is_core").count() == 60_000
    written = sum(size for path, size in _on_disk(spark).items() if path not in before)
    assert written < 60_000 * 24 * 12
