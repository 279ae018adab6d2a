"""Principal components and truncated singular value decomposition of vector columns.

The fit needs one pass for the mean and one for the centred Gram matrix, both as
partition sums merged by a tree reduction; the d×d eigen-decomposition (d = 784 for the
images) runs on the driver, which only ever holds model-sized matrices. Scores and
reconstructions are computed on Arrow batches with the components shipped in the task
closure, so rows never leave the executors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.operators.trainer import partition_sum
from ridgeline.session import ship_package


def matrix(pdf: pd.DataFrame, col: str) -> np.ndarray:
    """The vectors of one batch as a float64 matrix (one row per vector)."""
    v = pdf[col].to_numpy()
    if len(v) == 0:
        return np.zeros((0, 0))
    return np.stack([np.asarray(x, dtype=np.float64) for x in v])


def vector_mean(df: DataFrame, col: str, dim: int) -> tuple[np.ndarray, float]:
    s = partition_sum(df.select(col), lambda p: np.concatenate([matrix(p, col).sum(axis=0),
                                                                [len(p)]]), dim + 1)
    n = s[-1]
    return (s[:-1] / n if n else np.zeros(dim)), n


def gram(df: DataFrame, col: str, dim: int, centre: np.ndarray | None = None,
         scale: tuple[float, float] | None = None) -> np.ndarray:
    """Σ (x − c)(x − c)ᵀ over all rows, optionally after x ↦ (x − lo)/span."""

    def fn(p):
        X = matrix(p, col)
        if scale is not None:
            X = (X - scale[0]) / scale[1] if scale[1] else np.zeros_like(X)
        if centre is not None:
            X = X - centre
        return (X.T @ X).ravel()

    return partition_sum(df.select(col), fn, dim * dim).reshape(dim, dim)


def oriented_eigh(S: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues descending and unit eigenvectors as rows, each with its
    largest-magnitude entry positive."""
    vals, vecs = np.linalg.eigh((S + S.T) / 2)
    order = np.argsort(vals)[::-1]
    vals, comps = vals[order], vecs[:, order].T
    idx = np.argmax(np.abs(comps), axis=1)
    sign = np.sign(comps[np.arange(len(comps)), idx])
    sign[sign == 0] = 1.0
    return vals, comps * sign[:, None]


class PCAModel:
    """Mean, eigenvalues and components (rows) of a centred principal component fit."""

    def __init__(self, mean: np.ndarray, eigenvalues: np.ndarray, components: np.ndarray):
        self.mean, self.eigenvalues, self.components = mean, eigenvalues, components

    def explained(self) -> pd.DataFrame:
        total = float(np.sum(self.eigenvalues))
        share = self.eigenvalues / total if total > 0 else np.zeros_like(self.eigenvalues)
        return pd.DataFrame({"k": np.arange(1, len(share) + 1), "eigenvalue": self.eigenvalues,
                             "share": share, "cumulative": np.cumsum(share)})


def fit_pca(df: DataFrame, col: str, dim: int) -> PCAModel:
    """Population covariance (divide by n) of the centred vectors, eigen-decomposed."""
    mean, n = vector_mean(df, col, dim)
    S = gram(df, col, dim, centre=mean) / max(n, 1.0)
    vals, comps = oriented_eigh(S)
    return PCAModel(mean, vals, comps)


def map_vectors(df: DataFrame, col: str, keep: list[str], fn, schema: str) -> DataFrame:
    """Apply ``fn`` (matrix → dict of output columns) to every batch of vectors."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for p in batches:
            if len(p) == 0:
                continue
            out = fn(matrix(p, col))
            frame = p[keep].reset_index(drop=True).copy()
            for name, values in out.items():
                frame[name] = list(values) if getattr(values, "ndim", 1) == 2 else values
            yield frame

    ship_package(df.sparkSession)
    return df.select(*keep, col).mapInPandas(run, schema)


def project(df: DataFrame, model: PCAModel, col: str, k: int, keep: list[str],
            out: str = "scores", schema_prefix: str = "") -> DataFrame:
    """``out``: the first k scores (x − mean)·component_j of every vector."""
    mean, comps = model.mean, model.components[:k]
    schema = schema_prefix + f"{out} array<double>"
    return map_vectors(df, col, keep, lambda X: {out: (X - mean) @ comps.T}, schema)


def reconstruct(df: DataFrame, model: PCAModel, col: str, k: int, keep: list[str],
                clip: tuple[float, float] | None = None, schema_prefix: str = "") -> DataFrame:
    """``pixels``: mean + Σ_{j<=k} score_j·component_j (optionally clipped) and the mean
    squared difference to the input in ``mse``."""
    mean, comps = model.mean, model.components[:k]

    def fn(X):
        R = mean + ((X - mean) @ comps.T) @ comps
        if clip is not None:
            R = np.clip(R, clip[0], clip[1])
        return {"pixels": R, "mse": ((R - X) ** 2).mean(axis=1)}

    return map_vectors(df, col, keep, fn, schema_prefix + "pixels array<double>, mse double")


def reconstruction_errors(df: DataFrame, model: PCAModel, col: str, ks: list[int],
                          scale: float = 1.0) -> dict[int, float]:
    """Mean squared element error of the unclipped k-component reconstruction, per k,
    all k from one pass: with orthonormal components the error of k components is
    ‖x − mean‖² − Σ_{j<=k} score_j²."""
    kmax = max(ks)
    mean, comps = model.mean, model.components[:kmax]
    dim = len(mean)

    def fn(p):
        X = matrix(p, col) / scale
        C = X - mean / scale
        S = C @ comps.T
        base = (C ** 2).sum()
        cum = np.cumsum((S ** 2).sum(axis=0))
        return np.concatenate([[base], [cum[k - 1] for k in ks], [len(p)]])

    v = partition_sum(df.select(col), fn, len(ks) + 2)
    n = v[-1]
    return {k: float((v[0] - v[1 + i]) / (n * dim)) if n else None for i, k in enumerate(ks)}


def global_range(df: DataFrame, col: str) -> tuple[float | None, float | None]:
    row = df.agg(F.min(F.array_min(col)).alias("lo"), F.max(F.array_max(col)).alias("hi")).first()
    return (None if row["lo"] is None else float(row["lo"]),
            None if row["hi"] is None else float(row["hi"]))
