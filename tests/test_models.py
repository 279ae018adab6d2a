"""Fitted models against the minimiser of their objective or a brute-force NumPy fit."""

import numpy as np
import pandas as pd

from ridgeline.operators import classifiers


def _binary(spark, n=400, seed=1):
    rng = np.random.default_rng(seed)
    X = rng.normal(size=(n, 3))
    y = (X @ [1.5, -2.0, 0.5] + rng.normal(size=n) > 0).astype(float)
    w = np.where(y == 1, 2.0, 1.0)
    pdf = pd.DataFrame({"id": np.arange(n, dtype="int64"), "a": X[:, 0], "b": X[:, 1],
                        "c": X[:, 2], "y": y, "w": w})
    return spark.createDataFrame(pdf).repartition(5), pdf


def test_weighted_logistic_is_the_minimiser(spark):
    df, pdf = _binary(spark)
    lam = 0.5
    m = classifiers.logistic_fit(df, ["a", "b", "c"], "y", l2=lam, weight="w").fitted
    beta = np.array(m["W"][0])
    b0 = m["b"][0]
    X, y, w, n = pdf[["a", "b", "c"]].to_numpy(), pdf.y.to_numpy(), pdf.w.to_numpy(), len(pdf)
    p = 1 / (1 + np.exp(-(X @ beta + b0)))
    grad_w = X.T @ (w * (p - y)) / n + lam * beta / n
    grad_b = (w * (p - y)).sum() / n
    assert np.max(np.abs(grad_w)) < 1e-8 and abs(grad_b) < 1e-8


def test_softmax_probabilities_sum_to_one(spark):
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame({"id": np.arange(300, dtype="int64"), "x": rng.normal(size=300)})
    pdf["k"] = np.digitize(pdf.x + rng.normal(scale=0.3, size=300), [-0.5, 0.5]).astype("int32")
    df = spark.createDataFrame(pdf)
    m = classifiers.logistic_fit(df, ["x"], "k", l2=0.01, multinomial=True)
    out = df.select(m.probabilities().alias("p"), m.predict_label().alias("pred")).toPandas()
    sums = out.p.apply(sum)
    assert np.allclose(sums, 1.0, atol=1e-9)
    assert (out.pred == pdf.k).mean() > 0.7


def test_penalties_fitted_together_equal_single_fits(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(400, 2))
    y = (x[:, 0] + rng.normal(size=400) > 0.5).astype(float)
    df = spark.createDataFrame([(float(a), float(b), float(c)) for (a, b), c in zip(x, y)], "a double, b double, y double")
    penalties = [0.0, 1.0, 50.0]
    together = classifiers.logistic_fits(df, ["a", "b"], "y", penalties)
    for penalty, model in zip(penalties, together):
        single = classifiers.logistic_fit(df, ["a", "b"], "y", l2=penalty)
        np.testing.assert_allclose(model.fitted["W"], single.fitted["W"], atol=1e-9)
        np.testing.assert_allclose(model.fitted["b"], single.fitted["b"], atol=1e-9)
    assert abs(together[2].fitted["W"][0][0]) < abs(together[0].fitted["W"][0][0])


def test_lda_matches_numpy(spark):
    df, pdf = _binary(spark)
    m = classifiers.lda_fit(df, ["a", "b", "c"], "y").fitted
    X, y = pdf[["a", "b", "c"]].to_numpy(), pdf.y.to_numpy()
    mus = [X[y == k].mean(axis=0) for k in (0.0, 1.0)]
    S = sum((X[y == k] - mu).T @ (X[y == k] - mu) for k, mu in zip((0.0, 1.0), mus)) / (len(y) - 2)
    inv = np.linalg.inv(S)
    for k, mu in enumerate(mus):
        assert np.allclose(m["W"][k], inv @ mu)
        assert np.isclose(m["b"][k], -0.5 * mu @ inv @ mu + np.log((y == k).mean()))


def _entropy(c):
    c = np.asarray(c, dtype=float)
    p = c[c > 0] / c.sum()
    return -(p * np.log2(p)).sum()


def test_backtest_months_match_a_direct_fit(spark, data_dir):
    """The last month's errors equal those of a ridge model fitted with NumPy."""
    import os
    from ridgeline.plans import prices
    from ridgeline.plans.common import listings
    root = os.path.join(data_dir, "sf0.001")
    got = prices.price_backtest_job(spark, root).toPandas().sort_values("month")
    d = listings(spark, root).dropna(subset=["age", "rooms", "price"]).toPandas()
    month = d.listed_at.dt.to_period("M")
    assert len(got) == month.nunique() - 1 and got.test_rows.sum() == (month > month.min()).sum()
    old, new = d[month < month.max()], d[month == month.max()]

    def scaled(x):
        z = x[prices.FEATURES].astype(float).copy()
        z["area_m2"] = (z.area_m2 - old.area_m2.min()) / (old.area_m2.max() - old.area_m2.min())
        for c in ("age", "rooms"):
            z[c] = (z[c] - old[c].mean()) / old[c].std()
        return np.column_stack([np.ones(len(z)), z])

    low, high = old.price.min(), old.price.max()
    X, penalty = scaled(old), prices.LAMBDA * np.diag([0.0] + [1.0] * 5)
    w = np.linalg.solve(X.T @ X + penalty, X.T @ ((old.price - low) / (high - low)))
    e = scaled(new) @ w * (high - low) + low - new.price
    last = got.iloc[-1]
    assert last.train_rows == len(old)
    assert np.allclose([last.rmse, last.mae, last.bias],
                       [np.sqrt((e ** 2).mean()), e.abs().mean(), e.mean()], rtol=1e-6)


def test_lab_transfer_never_uses_the_scored_lab(spark, data_dir):
    import os
    from ridgeline.plans import diagnosis as dg
    from ridgeline.plans.common import cells_in_range
    root = os.path.join(data_dir, "sf0.001")
    got = dg.lab_transfer_job(spark, root).toPandas().set_index("lab")
    d = cells_in_range(spark, root).toPandas()
    for lab, row in got.iterrows():
        own, rest = d[d.lab == lab], d[d.lab != lab]
        means = rest[dg.MEASURES].mean()
        X, y = rest[dg.MEASURES].fillna(means).to_numpy(), rest.diagnosis.to_numpy()
        mu = [X[y == k].mean(axis=0) for k in (0, 1)]
        S = sum((X[y == k] - m).T @ (X[y == k] - m) for k, m in enumerate(mu)) / (len(y) - 2)
        a = np.linalg.pinv(S) @ (mu[1] - mu[0])
        score = own[dg.MEASURES].fillna(means).to_numpy() @ a - (mu[0] + mu[1]) @ a / 2 \
            + np.log((y == 1).mean() / (y == 0).mean())
        assert (row.train_rows, row.test_rows) == (len(rest), len(own))
        assert np.isclose(row.accuracy, ((score >= 0) == (own.diagnosis == 1)).mean())
