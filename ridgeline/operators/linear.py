"""Linear least squares from moment matrices.

One aggregate pass collects, per group, the count, the cross-product matrix of
[1, x₁ … x_d, y] and the minimum and maximum of each column. Everything else is exact
algebra on those (d + 2)² numbers:

* scaling is affine, z̃ = T·x̃, so scaled moments are T·M·Tᵀ, and any scaler fitted on
  any subset of groups (folds, periods, districts) is available without another pass;
* ridge coefficients solve (XᵀX + λI′)w = Xᵀy with I′ sparing the intercept;
* squared error of any coefficient vector on any group is a quadratic form in M;
* full-batch gradient descent needs only XᵀX and Xᵀy, so every epoch is driver algebra.

A sweep of 300 folds × 20 penalties therefore costs one scan.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def moment_aggs(cols: list[str]) -> list:
    """count, Σ x̃ᵢx̃ⱼ (i ≤ j, x̃₀ = 1), min and max of each column."""
    xs = [F.lit(1.0)] + [F.col(c).cast("double") for c in cols]
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i in range(len(xs)):
        for j in range(i, len(xs)):
            if i == 0 and j == 0:
                continue
            aggs.append(F.sum(xs[i] * xs[j]).alias(f"_m{i}_{j}"))
    for c in cols:
        aggs += [F.min(c).cast("double").alias(f"_mn_{c}"), F.max(c).cast("double").alias(f"_mx_{c}")]
    return aggs


def moments(df: DataFrame, cols: list[str], by: list[str] | None = None) -> DataFrame:
    """One row per group with the moment columns (rows with a null in ``cols`` skipped)."""
    d = df.dropna(subset=cols)
    return d.groupBy(*(by or [])).agg(*moment_aggs(cols))


class Moments:
    """Moment matrix of [1, cols…] with counts and ranges; mergeable by addition."""

    def __init__(self, cols: list[str], n: float, M: np.ndarray, mins: dict, maxs: dict):
        self.cols, self.n, self.M, self.mins, self.maxs = cols, n, M, mins, maxs

    @classmethod
    def from_row(cls, row, cols: list[str]) -> "Moments":
        p = len(cols) + 1
        M = np.zeros((p, p))
        n = float(row["_n"] or 0)
        M[0, 0] = n
        for i in range(p):
            for j in range(i, p):
                if i == 0 and j == 0:
                    continue
                v = row[f"_m{i}_{j}"]
                M[i, j] = M[j, i] = v or 0.0
        return cls(cols, n, M, {c: row[f"_mn_{c}"] for c in cols}, {c: row[f"_mx_{c}"] for c in cols})

    @classmethod
    def from_pandas(cls, r, cols: list[str]) -> "Moments":
        return cls.from_row(r, cols)

    def __add__(self, o: "Moments") -> "Moments":
        def mn(a, b):
            return b if a is None else a if b is None else min(a, b)

        def mx(a, b):
            return b if a is None else a if b is None else max(a, b)
        return Moments(self.cols, self.n + o.n, self.M + o.M,
                       {c: mn(self.mins[c], o.mins[c]) for c in self.cols},
                       {c: mx(self.maxs[c], o.maxs[c]) for c in self.cols})

    def mean(self, c: str) -> float:
        i = self.cols.index(c) + 1
        return self.M[0, i] / self.n

    def std(self, c: str, ddof: int = 1) -> float | None:
        i = self.cols.index(c) + 1
        if self.n - ddof <= 0:
            return None
        if self.mins[c] == self.maxs[c]:
            return 0.0
        ss = self.M[i, i] - self.M[0, i] ** 2 / self.n
        return float(np.sqrt(max(ss, 0.0) / (self.n - ddof)))


def scaler_spec(m: Moments, minmax: list[str], zscore: list[str], ddof: int = 1) -> dict:
    """Offsets and spans of a min-max / z-score scaler fitted on these moments."""
    spec = {}
    for c in minmax:
        spec[c] = ("minmax", m.mins[c], (m.maxs[c] - m.mins[c]) if m.mins[c] is not None else None)
    for c in zscore:
        spec[c] = ("zscore", m.mean(c), m.std(c, ddof))
    return spec


def affine(cols: list[str], spec: dict) -> np.ndarray:
    """T with z̃ = T·x̃ for x̃ = [1, cols…]; zero span scales to 0."""
    p = len(cols) + 1
    T = np.eye(p)
    for c, (_, off, span) in spec.items():
        i = cols.index(c) + 1
        T[i, :] = 0.0
        if span:
            T[i, 0] = -off / span
            T[i, i] = 1.0 / span
    return T


def design_blocks(M: np.ndarray, T: np.ndarray, feat_idx: list[int], y_idx: int):
    """(ZᵀZ, Zᵀy, yᵀy, n) for design [1, features] and target from scaled moments."""
    S = T @ M @ T.T
    idx = [0] + feat_idx
    return S[np.ix_(idx, idx)], S[idx, y_idx], S[y_idx, y_idx], M[0, 0]


def ridge(XtX: np.ndarray, Xty: np.ndarray, lam: float, intercept: bool = True) -> np.ndarray:
    """Solve (XᵀX + λI′)w = Xᵀy; minimum-norm solution when singular."""
    P = np.eye(len(Xty)) * lam
    if intercept:
        P[0, 0] = 0.0
    w, *_ = np.linalg.lstsq(XtX + P, Xty, rcond=None)
    return w


def sse(XtX: np.ndarray, Xty: np.ndarray, yty: float, w: np.ndarray) -> float:
    """Σ (Xw − y)² from moments."""
    return float(yty - 2.0 * w @ Xty + w @ XtX @ w)


def gradient_descent(XtX, Xty, yty, n, val, lr=0.01, epochs=1000, l2=0.0, l1=0.0,
                     tol=1e-5, patience=10, early_stopping=True):
    """Full-batch descent from zero with L2 (and an L1 subgradient) on non-intercept terms.

    ``val`` is (XᵀX, Xᵀy, yᵀy, n) of the validation rows. Returns the last weights, the
    per-epoch (train loss before the update, validation loss after it) and epochs run.
    """
    w = np.zeros(len(Xty))
    mask = np.ones(len(Xty))
    mask[0] = 0.0
    best, bad, hist = np.inf, 0, []
    for _ in range(epochs):
        train_loss = sse(XtX, Xty, yty, w) / n
        g = (XtX @ w - Xty) / n + l2 * w * mask + l1 * np.sign(w) * mask
        w = w - lr * g
        vl = sse(val[0], val[1], val[2], w) / val[3] if val[3] else float("nan")
        hist.append((train_loss, vl))
        if not np.all(np.isfinite(w)):
            break
        if early_stopping:
            if vl < best - tol:
                best, bad = vl, 0
            else:
                bad += 1
                if bad >= patience:
                    break
    return w, hist, len(hist)


def prediction_expr(spec: dict, cols: list[str], feats: list[str], w: np.ndarray):
    """Column expression of the scaled prediction w₀ + Σ wᵢ·scale(featᵢ)."""
    out = F.lit(float(w[0]))
    for f, wi in zip(feats, w[1:]):
        if f in spec:
            _, off, span = spec[f]
            z = (F.col(f) - F.lit(off)) / F.lit(span) if span else F.lit(0.0)
        else:
            z = F.col(f).cast("double")
        out = out + z * F.lit(float(wi))
    return out
