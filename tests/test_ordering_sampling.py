"""Exact ranks, running sums and seeded splits: exact sizes, disjoint parts and the same
answer on any partitioning."""

import numpy as np
import pandas as pd

from ridgeline.operators import ordering, sampling


def _frame(spark, n=500, parts=7):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame({"id": np.arange(n, dtype="int64"),
                        "g": rng.integers(0, 3, n).astype("int64"),
                        "v": rng.integers(0, 40, n).astype("float64")})
    return spark.createDataFrame(pdf).repartition(parts), pdf


def test_rank_by_value_exact_in_buckets(spark):
    df, pdf = _frame(spark)
    r = ordering.rank_by_value(df, "v", "id", by=["g"], out="r", rows_per_bucket=37).toPandas()
    want = pdf.sort_values(["g", "v", "id"]).groupby("g").cumcount()
    got = r.set_index("id")["r"].sort_index()
    assert (got.values == want.sort_index().values).all()


def test_running_sum_bucketed_equals_window(spark):
    df, pdf = _frame(spark)
    a = ordering.running_sum(df, ["g"], "v", ["id"], rows_per_bucket=23).toPandas()
    b = ordering.running_sum(df, ["g"], "v", ["id"], rows_per_bucket=10 ** 9).toPandas()
    a, b = a.sort_values("id").reset_index(drop=True), b.sort_values("id").reset_index(drop=True)
    assert (a["_cid"] == b["_cid"]).all()
    # ties on v share the sum of every row with v at most theirs
    row = pdf.iloc[0]
    expect = pdf[(pdf.g == row.g) & (pdf.v <= row.v)]["id"].sum()
    assert a.loc[a.id == 0, "_cid"].iloc[0] == expect


def test_split_holdout_exact_and_layout_free(spark):
    df, _ = _frame(spark, n=503)
    s1 = sampling.split_holdout(df, ratio=0.2, seed=42).toPandas()
    s2 = sampling.split_holdout(df.repartition(1), ratio=0.2, seed=42).toPandas()
    assert (s1.split == "train").sum() == int(np.floor(0.8 * 503))
    m = s1.merge(s2, on="id")
    assert (m.split_x == m.split_y).all() and len(m) == 503


def test_three_way_and_folds(spark):
    df, _ = _frame(spark, n=250)
    s = sampling.split_three_way(df, test=0.2, val=0.2, seed=42).toPandas()
    counts = s.split.value_counts()
    assert counts["test"] == 50 and counts["validation"] == 40 and counts["train"] == 160
    f = sampling.kfold_assign(df, k=5, seed=42).toPandas()
    assert sorted(f.fold.value_counts().tolist()) == [50] * 5


def test_rebalancing_sizes(spark):
    pdf = pd.DataFrame({"id": np.arange(60, dtype="int64"),
                        "y": [1.0] * 10 + [0.0] * 50, "x": np.arange(60, dtype="float64")})
    df = spark.createDataFrame(pdf)
    u = sampling.undersample(df, "y").toPandas()
    assert sorted(u.y.value_counts().tolist()) == [10, 10] and u.id.is_unique
    o = sampling.oversample(df, "y").toPandas()
    assert sorted(o.y.value_counts().tolist()) == [50, 50]
    b = sampling.bootstrap_sample(df).toPandas()
    assert len(b) == 60 and set(b.id) <= set(range(60))
    w = sampling.cost_weights(df, "y").toPandas()
    assert set(w[w.y == 1.0].weight) == {5.0} and set(w[w.y == 0.0].weight) == {1.0}
