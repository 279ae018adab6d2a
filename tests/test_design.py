"""Design matrix and lasso path of the price model, and exact quantiles under ties."""

import numpy as np
import pandas as pd
import pytest

from ridgeline.operators import lasso
from ridgeline.plans import design


def test_lasso_meets_its_optimality_conditions():
    """At the minimum the slope of the error is λ·sign(w) where w is not 0 and at most λ elsewhere."""
    rng = np.random.default_rng(4)
    x = rng.normal(size=(400, 9))
    x[:, 3] = x[:, 2] + 1e-3 * rng.normal(size=400)  # nearly the same column
    x[:, 5] = 2.0
    y = x @ [1, 0, .5, .5, 0, 9, 0, -2, .01] + rng.normal(size=400)
    rows = np.column_stack([np.ones(400), x, y])
    penalties = [10.0 ** e for e in np.linspace(-6, 1, 30)]
    path = lasso.lasso_path(rows.T @ rows, penalties)
    for penalty, w in zip(penalties, path):
        r = y - w[0] - x @ w[1:]
        slope = (x - x.mean(axis=0)).T @ r / 400
        on = w[1:] != 0
        assert abs(r.mean()) < 1e-9 and np.abs(slope).max() <= penalty + 1e-4
        assert slope[on] == pytest.approx(penalty * np.sign(w[1:][on]), abs=1e-4)
        assert lasso.mean_squared_error(rows.T @ rows, w) == pytest.approx((r ** 2).mean())
    assert not path[-1][1:].any() and path[0][6] == 0


def test_lasso_path_of_prices(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    got = design.lasso_path(spark, root).toPandas()
    assert len(got) == 100 * 21 and got.is_best.sum() == 21
    assert got.val_mse[got.is_best].iloc[0] == got.val_mse.min()
    assert not got[(got["lambda"] >= 0.5) & (got.term != "intercept")].coefficient.any()
    d = design.scaled_design(design.price_design(spark, root)).toPandas()
    train = d[d.split == "train"]
    x, y = train[design.FEATURES].to_numpy(float), train.price.to_numpy()

    def value(w, penalty):
        return ((y - w[0] - x @ w[1:]) ** 2).mean() / 2 + penalty * np.abs(w[1:]).sum()
    for j in (0, 30, 60, 80):
        rows = got[got.j == j].set_index("term").coefficient
        w, penalty = rows[["intercept", *design.FEATURES]].to_numpy(), design.PENALTIES[j]
        # Proximal steps from there find nothing lower.
        best, v = value(w, penalty), w.copy()
        step = 1 / np.linalg.eigvalsh(np.cov(x.T, bias=True)).max()
        for _ in range(3000):
            r = y - v[0] - x @ v[1:]
            pull = v[1:] + step * (x - x.mean(axis=0)).T @ r / len(y)
            v[1:] = np.sign(pull) * np.maximum(np.abs(pull) - step * penalty, 0)
            v[0] = (y - x @ v[1:]).mean()
        assert value(v, penalty) >= best * (1 - 1e-7)


def test_features_follow_the_list_of_names(spark, data_dir):
    d = design.price_design(spark, f"{data_dir}/odd")
    rows = design.select_features(spark, f"{data_dir}/odd").toPandas()
    assert {len(f) for f in rows.features} == {21} and rows.id.is_unique
    assert all(x is not None and np.isfinite(x) and f[0] == 1 for f in rows.features for x in f)
    with pytest.raises(Exception, match="no_such_name"):
        d.select(design.design_vector(d, ["age", "no_such_name"]))
