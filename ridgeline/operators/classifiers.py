"""Linear classifiers: softmax and logistic regression, and linear discriminant analysis.

Fitted models keep their coefficients as literals and score with column expressions
(linear logits, a max-shifted softmax and an argmax), so scoring is a projection inside
whole-stage code generation. Logistic and softmax models are fitted by Newton steps
whose loss, gradient and Hessian are partition sums; discriminant analysis uses exact
moment aggregates.
"""

from __future__ import annotations

import warnings

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.operators import linear as lin
from ridgeline.operators.base import StateModel
from ridgeline.operators.sampling import class_sizes
from ridgeline.operators.scaling import ColumnScaler
from ridgeline.operators.trainer import cached_matrices, matrix_sum, partition_sum, softmax_rows


class LinearClassifierModel(StateModel):
    """Scores logits_k = b_k + Σ_j W_kj·x_j over sorted labels; optional input scaling."""

    def _x(self, j: int) -> Column:
        s = self.fitted
        c = s["features"][j]
        x = F.col(c).cast("double")
        sc = s.get("scale")
        if sc and c in sc:
            off, span = sc[c]
            x = (x - F.lit(off)) / F.lit(span) if span else F.lit(0.0)
        return x

    def logits(self) -> list[Column]:
        s = self.fitted
        out = []
        for k in range(len(s["W"])):
            z = F.lit(float(s["b"][k]))
            for j in range(len(s["features"])):
                z = z + self._x(j) * F.lit(float(s["W"][k][j]))
            out.append(z)
        return out

    def probabilities(self) -> Column:
        """Array of class probabilities in sorted-label order (max-shifted softmax)."""
        lg = self.logits()
        if len(lg) == 1:
            p = F.lit(1.0) / (F.lit(1.0) + F.exp(-lg[0]))
            return F.array(F.lit(1.0) - p, p)
        m = F.greatest(*lg) if len(lg) > 1 else lg[0]
        ex = [F.exp(z - m) for z in lg]
        tot = ex[0]
        for e in ex[1:]:
            tot = tot + e
        return F.array(*[e / tot for e in ex])

    def predict_index(self) -> Column:
        lg = self.logits()
        if len(lg) == 1:
            return F.when(lg[0] >= 0, F.lit(1)).otherwise(F.lit(0))
        best = F.array_max(F.array(*[F.struct(z.alias("z"), F.lit(-k).alias("nk")) for k, z in enumerate(lg)]))
        return (-best["nk"]).cast("int")

    def predict_label(self) -> Column:
        labels = self.fitted["labels"]
        arr = F.array(*[F.lit(v) for v in labels])
        return F.element_at(arr, self.predict_index() + 1)

    def accuracy(self, df: DataFrame, label: str) -> float | None:
        row = df.agg(F.avg((self.predict_label() == F.col(label)).cast("double")).alias("a")).first()
        return row["a"]

    def apply(self, df: DataFrame) -> DataFrame:
        return df.withColumn("probability", self.probabilities()).withColumn(
            "prediction", self.predict_label())

    def history_rows(self):
        h = self.fitted.get("history", [])
        best = self.fitted.get("best_epoch")
        return [(i + 1, float(a), float(b), i + 1 == best) for i, (a, b) in enumerate(h)]


def _labels(df: DataFrame, label: str) -> list:
    return sorted(class_sizes(df.filter(F.col(label).isNotNull()), label))


def _newton(pen: np.ndarray, max_iter: int, tol: float):
    """Damped Newton steps as a generator: it yields coefficients, is sent the loss, gradient,
    Hessian and number of rows there, and returns the minimiser and its objective.
    ``pen`` is the penalty of each coefficient."""
    size = len(pen)

    def at(v: np.ndarray, beta: np.ndarray):
        n = max(v[-1], 1.0)
        return (v[0] / n + float(np.sum(pen * beta * beta)) / (2 * n), v[1:1 + size] / n + pen * beta / n,
                v[1 + size:-1].reshape(size, size) / n + np.diag(pen / n))

    beta = np.zeros(size)
    f, grad, hess = at((yield beta), beta)
    for _ in range(max_iter):
        step = np.linalg.lstsq(hess, grad, rcond=None)[0]
        t = 1.0
        while True:
            cand = beta - t * step
            fc, grad, hess = at((yield cand), cand)
            # At the minimum the objective changes by no more than the rounding of its sums.
            if fc <= f + 1e-13 * max(1.0, abs(f)) or t < 1e-6:
                break
            t /= 2
        done = abs(f - fc) <= tol * max(1.0, abs(f)) and float(np.max(np.abs(t * step))) < 1e-7
        beta, f = cand, fc
        if done:
            break
    else:
        warnings.warn(f"logistic regression has not converged after {max_iter} steps", stacklevel=3)
    return beta, f


def logistic_fit(df: DataFrame, features: list[str], label: str, l2: float = 0.0,
                 weight: str | None = None, multinomial: bool | None = None,
                 max_iter: int = 50, tol: float = 1e-10,
                 scale: dict | None = None) -> LinearClassifierModel:
    """Regularised logistic (binary) or softmax (multinomial) regression, to convergence.

    ``l2`` is λ in the objective Σᵢwᵢℓᵢ/n + λ‖β‖²/(2n) with n the number of rows and
    the intercepts unpenalised. It is minimised by damped Newton steps: every step is one
    pass over the rows that returns the loss, gradient and Hessian as partition sums
    (a few hundred numbers), so a fit takes a handful of passes instead of the hundreds
    a first-order method needs, and the result is the minimiser to ``tol``.
    """
    return logistic_fits(df, features, label, [l2], weight, multinomial, max_iter, tol, scale)[0]


def logistic_fits(df: DataFrame, features: list[str], label: str, penalties: list[float],
                  weight: str | None = None, multinomial: bool | None = None,
                  max_iter: int = 50, tol: float = 1e-10,
                  scale: dict | None = None) -> list[LinearClassifierModel]:
    """One :func:`logistic_fit` per penalty; each pass over the rows serves all of them."""
    labels = _labels(df, label)
    if multinomial is None:
        multinomial = len(labels) > 2
    d = df
    if scale:
        d = df.withColumns({c: ((F.col(c) - F.lit(o)) / F.lit(s)) if s else F.lit(0.0)
                            for c, (o, s) in scale.items()})
    idx = F.array_position(F.array(*[F.lit(v) for v in labels]), F.col(label)) - 1
    cached, rows = cached_matrices(
        d.select(F.lit(1.0).alias("_1"), *[F.col(c).cast("double").alias(c) for c in features],
                 idx.cast("int").alias("_y"),
                 (F.col(weight).cast("double") if weight else F.lit(1.0)).alias("_w"))
        .dropna(subset=features + ["_y"]).filter(F.col("_y") >= 0))
    K = len(labels) if multinomial else 1
    p = len(features) + 1
    size = 1 + K * p + (K * p) ** 2 + 1

    def sums(betas: list[np.ndarray]) -> list[np.ndarray]:
        def fn(m):
            X, y, w = m[:, :p], m[:, p].astype(int), m[:, p + 1]
            return np.concatenate([one(X, y, w, beta.reshape(K, p)) for beta in betas])

        def one(X, y, w, B):
            Z = X @ B.T
            if K == 1:
                z = Z[:, 0]
                pr = 1.0 / (1.0 + np.exp(-z))
                t = (y == 1).astype(float)
                loss = np.sum(w * (np.logaddexp(0.0, z) - t * z))
                g = X.T @ (w * (pr - t))
                H = (X * (w * pr * (1 - pr))[:, None]).T @ X
            else:
                P = softmax_rows(Z)
                T_ = np.zeros_like(P)
                T_[np.arange(len(y)), y] = 1.0
                m = Z.max(axis=1)
                lse = m + np.log(np.exp(Z - m[:, None]).sum(axis=1))
                loss = np.sum(w * (lse - Z[np.arange(len(y)), y]))
                g = ((P - T_) * w[:, None]).T @ X
                H = np.zeros((K * p, K * p))
                for a in range(K):
                    for b in range(K):
                        c = P[:, a] * ((a == b) - P[:, b]) * w
                        H[a * p:(a + 1) * p, b * p:(b + 1) * p] = (X * c[:, None]).T @ X
            return np.concatenate([[loss], np.ravel(g), np.ravel(H), [len(y)]])

        return np.split(matrix_sum(rows, fn, size * len(betas)), len(betas))

    free = np.ones((K, p))
    free[:, 0] = 0.0
    fits = [_newton(l2 * free.ravel(), max_iter, tol) for l2 in penalties]
    asked, found = {i: next(fit) for i, fit in enumerate(fits)}, {}
    while asked:
        for i, v in zip(list(asked), sums(list(asked.values()))):
            try:
                asked[i] = fits[i].send(v)
            except StopIteration as end:
                found[i] = end.value
                del asked[i]
    cached.unpersist()
    return [LinearClassifierModel({"features": features, "labels": labels,
                                   "W": beta.reshape(K, p)[:, 1:].tolist(), "b": beta.reshape(K, p)[:, 0].tolist(),
                                   "scale": scale or {}, "objective": f})
            for beta, f in (found[i] for i in range(len(fits)))]


def softmax_fit(df: DataFrame, features: list[str], label: str, l2: float = 1.0,
                max_iter: int = 50) -> LinearClassifierModel:
    """Multinomial softmax on z-scored features, fitted to convergence by Newton steps.

    The default penalty λ = 1 in Σℓ/n + λ‖W‖²/(2n) is negligible per row but keeps the
    problem strictly convex when classes are separable."""
    sc = ColumnScaler(zscore=features).fit(df.dropna(subset=features + [label]))
    scale = {c: sc.offset_scale(c) for c in features}
    return logistic_fit(df, features, label, l2=l2, multinomial=True, max_iter=max_iter,
                        scale=scale)


def softmax_gd(df: DataFrame, features: list[str], label: str, scaling: str = "zscore",
               validation: DataFrame | None = None, lr: float = 0.1, epochs: int = 200,
               patience: int = 20, l2: float = 0.0) -> LinearClassifierModel:
    """Full-batch softmax gradient descent from zero, one aggregate job per epoch.

    With ``validation`` the loss of held-out rows is tracked in the same pass and the
    weights of the best validation loss are kept (early stopping after ``patience``
    epochs without improvement); a label that only occurs there does not count. Without
    it, this is ``softmax_fit``.
    """
    if validation is None:
        return softmax_fit(df, features, label)
    labels = _labels(df, label)
    sc = ColumnScaler(minmax=features if scaling == "minmax" else [],
                      zscore=features if scaling == "zscore" else []).fit(df)
    scale = {c: sc.offset_scale(c) for c in features}
    both = (df.withColumn("_v", F.lit(False)).unionByName(validation.withColumn("_v", F.lit(True)))
            .dropna(subset=features + [label]))
    both = both.select(*[((F.col(c) - F.lit(o)) / F.lit(s) if s else F.lit(0.0)).alias(c)
                         for c, (o, s) in scale.items()],
                       (F.array_position(F.array(*[F.lit(v) for v in labels]), F.col(label)) - 1)
                       .cast("int").alias("_y"), "_v").filter(F.col("_y") >= 0).persist()
    K, d = len(labels), len(features)
    W, b = np.zeros((K, d)), np.zeros(K)
    counts = both.groupBy("_v").count().collect()
    n_tr = next((r["count"] for r in counts if not r["_v"]), 0)
    n_va = next((r["count"] for r in counts if r["_v"]), 0)
    best, best_state, bad, hist, best_epoch = np.inf, (W.copy(), b.copy()), 0, [], 0
    size = K * d + K + 2
    for ep in range(epochs):
        Wc, bc = W.copy(), b.copy()

        def sums(pdf, Wc=Wc, bc=bc):
            X = pdf[features].to_numpy(dtype=float)
            y = pdf["_y"].to_numpy()
            v = pdf["_v"].to_numpy(dtype=bool)
            P = softmax_rows(X @ Wc.T + bc)
            nll = -np.log(P[np.arange(len(y)), y] + 1e-15)
            R = P.copy()
            R[np.arange(len(y)), y] -= 1.0
            R[v] = 0.0
            return np.concatenate([(R.T @ X).ravel(), R.sum(axis=0),
                                   [nll[~v].sum(), nll[v].sum()]])

        g = partition_sum(both, sums, size)
        lt = g[-2] / max(n_tr, 1)
        lv = g[-1] / max(n_va, 1)
        hist.append((float(lt), float(lv)))
        if lv < best:
            best, best_state, bad, best_epoch = lv, (W.copy(), b.copy()), 0, ep + 1
        else:
            bad += 1
            if bad >= patience:
                break
        gW = g[:K * d].reshape(K, d) / max(n_tr, 1)
        gb = g[K * d:K * d + K] / max(n_tr, 1)
        W = W - lr * (gW + l2 * W)
        b = b - lr * gb
    both.unpersist()
    W, b = best_state
    return LinearClassifierModel({"features": features, "labels": labels, "W": W.tolist(),
                                  "b": b.tolist(), "scale": scale, "history": hist,
                                  "best_epoch": best_epoch})


def lda_fit(df: DataFrame, features: list[str], label: str, shrink: float = 0.0) -> LinearClassifierModel:
    """Linear discriminant analysis: class priors and means, pooled covariance over n − K.

    One grouped moment aggregate per class; the d×d solve happens on the driver. Scores
    xᵀΣ⁻¹μ_k − ½μ_kᵀΣ⁻¹μ_k + ln π_k are linear, so the model is a linear classifier.
    ``shrink`` from 0 to 1 takes the covariances between features towards 0.
    """
    rows = lin.moments(df.filter(F.col(label).isNotNull()), features, by=[label]).collect()
    ms = sorted(((r[label], lin.Moments.from_row(r, features)) for r in rows), key=lambda t: t[0])
    labels = [k for k, _ in ms]
    n = sum(m.n for _, m in ms)
    K, d = len(ms), len(features)
    S = np.zeros((d, d))
    mus = []
    for _, m in ms:
        mu = m.M[0, 1:] / m.n
        S += m.M[1:, 1:] - m.n * np.outer(mu, mu)
        mus.append(mu)
    sigma = S / max(n - K, 1)
    sigma = (1 - shrink) * sigma + shrink * np.diag(np.diag(sigma))
    inv = np.linalg.pinv(sigma)
    W, b = [], []
    for (_, m), mu in zip(ms, mus):
        a = inv @ mu
        W.append(a.tolist())
        b.append(float(-0.5 * mu @ inv @ mu + np.log(m.n / n)))
    return LinearClassifierModel({"features": features, "labels": labels, "W": W, "b": b,
                                  "scale": {}})
