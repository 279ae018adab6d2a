"""Lasso regression along a grid of penalties, from means and covariances alone.

For m rows the coefficients minimise Σ(y − b − x·w)² / 2m + λ Σ|w|, which needs only the
covariances of the columns. One pass over the rows thus serves every penalty, and all
further work has the size of the number of features squared.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.session import ship_package


def moment_matrices(df: DataFrame, cols: list[str], by: str) -> dict[str, np.ndarray]:
    """Σ x̃x̃ᵀ per value of ``by``, with x̃ = [1, cols…]; summed inside the tasks first.

    Rows with a null in ``cols`` are left out. ``by`` must have few values.
    """
    width = len(cols) + 1
    work = df.dropna(subset=[by, *cols]).select(F.col(by).cast("string").alias("part"),
                                                *[F.col(c).cast("double") for c in cols])

    def partial(frames):
        sums: dict[str, np.ndarray] = {}
        for frame in frames:
            for part, rows in frame.groupby("part"):
                x = np.column_stack([np.ones(len(rows)), rows[cols].to_numpy()])
                sums[part] = sums.get(part, 0.0) + x.T @ x
        for part, m in sums.items():
            yield pd.DataFrame({"part": part, "at": np.arange(width * width), "total": m.ravel()})

    ship_package(df.sparkSession)
    rows = (work.mapInPandas(partial, "part string, at int, total double")
            .groupBy("part", "at").agg(F.sum("total").alias("total")).collect())
    out: dict[str, np.ndarray] = {}
    for r in rows:
        out.setdefault(r["part"], np.zeros(width * width))[r["at"]] = r["total"]
    return {part: m.reshape(width, width) for part, m in out.items()}


def covariances(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Means and population covariances of the columns behind a moment matrix."""
    mean = moments[0, 1:] / moments[0, 0]
    return mean, moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)


def _gap(G: np.ndarray, c: np.ndarray, yy: float, w: np.ndarray, penalty: float) -> tuple[float, float]:
    """The objective at ``w`` and how far above its minimum it can be, by duality."""
    slope = c - G @ w
    rr = max(yy - w @ (c + slope), 0.0)
    value = rr / 2 + penalty * np.abs(w).sum()
    steepest = np.abs(slope).max(initial=0.0)
    s = 1.0 if steepest <= penalty else penalty / steepest
    return value, value - (s * (yy - w @ c) - s * s * rr / 2)


def _settle(G: np.ndarray, c: np.ndarray, w: np.ndarray, penalty: float) -> np.ndarray:
    """The minimum for the signs of ``w``, or as far towards it as the signs hold."""
    on = np.flatnonzero(w)
    target, *_ = np.linalg.lstsq(G[np.ix_(on, on)], c[on] - penalty * np.sign(w[on]), rcond=None)
    step = target - w[on]
    crossing = np.flatnonzero(np.sign(target) != np.sign(w[on]))
    share = np.min(-w[on][crossing] / step[crossing], initial=1.0)
    moved = w.copy()
    moved[on] = w[on] + share * step
    if share < 1:
        moved[on[crossing[np.argmin(-w[on][crossing] / step[crossing])]]] = 0.0
    return moved


def lasso(G: np.ndarray, c: np.ndarray, yy: float, penalty: float, start: np.ndarray,
          tolerance: float = 1e-8, sweeps: int = 100_000) -> np.ndarray:
    """Coefficients within ``tolerance``, relative to the objective, of its minimum.

    ``G`` and ``c`` are covariances among the features and with the target, ``yy`` is the
    target's variance. Coordinate descent finds which coefficients are not zero; solving for
    those directly speeds up columns that nearly depend on each other. The duality gap ends
    the search; without an end within ``sweeps`` it is an error. Constant columns get 0.
    """
    w = np.where(np.diag(G) > 0, start, 0.0)
    usable = np.flatnonzero(np.diag(G) > 0)
    for sweep in range(sweeps):
        value, gap = _gap(G, c, yy, w, penalty)
        if gap <= tolerance * value or value <= 1e-15 * yy:
            return w
        for j in usable:
            pull = c[j] - G[j] @ w + G[j, j] * w[j]
            w[j] = np.sign(pull) * max(abs(pull) - penalty, 0.0) / G[j, j]
        if sweep % 5 == 4 and w.any():
            moved = _settle(G, c, w, penalty)
            if _gap(G, c, yy, moved, penalty)[0] <= _gap(G, c, yy, w, penalty)[0]:
                w = moved
    raise RuntimeError(f"lasso with penalty {penalty} did not converge in {sweeps} sweeps")


def lasso_path(moments: np.ndarray, penalties: list[float]) -> np.ndarray:
    """One row [intercept, w…] per penalty; the last column of the moments is the target.

    Fits go from the largest penalty to the smallest, each from the one before.
    """
    mean, cov = covariances(moments)
    G, c, yy = cov[:-1, :-1].copy(), cov[:-1, -1], cov[-1, -1]
    # What rounding leaves of a constant column's variance is no variance.
    flat = np.diag(G) <= 1e-12 * (np.diag(G) + mean[:-1] ** 2)
    G[flat, :] = G[:, flat] = 0.0
    c = np.where(flat, 0.0, c)
    out, w = np.zeros((len(penalties), len(mean))), np.zeros(len(c))
    for i in np.argsort(penalties)[::-1]:
        w = lasso(G, c, yy, penalties[i], w)
        out[i] = [mean[-1] - mean[:-1] @ w, *w]
    return out


def mean_squared_error(moments: np.ndarray, coefficients: np.ndarray) -> float:
    """Mean of (y − b − x·w)² over the rows behind a moment matrix."""
    r = np.append(-coefficients, 1.0)
    return float(max(r @ moments @ r, 0.0) / moments[0, 0])
