"""Language identification: sparse multinomial logistic regression on character n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.batches import append_columns, written

#: N-grams of one to three characters are hashed to this many features.
FEATURES = 1 << 15
UNDETERMINED = "und"
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def ngram_counts(text: str) -> np.ndarray:
    """How often each hashed n-gram of one to three characters occurs in lower-cased text."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    mixed = codes.astype(np.uint64)
    slots = []
    for n in range(3):
        if n:
            mixed = mixed[:-1] * _MIX[n] + codes[n:]
        slots.append((mixed * _MIX[0]) >> np.uint64(49))
    return np.bincount(np.concatenate(slots).astype(np.int64), minlength=FEATURES)


def _vector(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features present in a text and their TF-IDF weights, scaled to length 1."""
    counts = ngram_counts(text)
    at = np.flatnonzero(counts)
    x = (1.0 + np.log(counts[at])) * idf[at]
    return at, x / max(np.linalg.norm(x), 1e-12)


def train_ftrl(texts: list[str], labels: np.ndarray, classes: int, idf: np.ndarray, epochs: int,
               alpha: float, beta: float, l1: float, l2: float, seed: int) -> np.ndarray:
    """Weights (features × classes) after follow-the-regularised-leader steps, one per text."""
    z, n = np.zeros((FEATURES, classes)), np.zeros((FEATURES, classes))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z) * np.maximum(np.abs(z) - l1, 0.0)
        return -shrunk / ((beta + np.sqrt(n)) / alpha + l2)

    rows = [_vector(t, idf) for t in texts]
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            at, x = rows[i]
            w = weights(z[at], n[at])
            p = _softmax(x @ w)
            p[labels[i]] -= 1.0
            g = np.outer(x, p)
            step = (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha
            z[at] += g - step * w
            n[at] += g * g
    return weights(z, n)


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores under which the labels are likeliest (a fine grid of them)."""
    if not len(labels):
        return 1.0
    grid = np.geomspace(0.02, 50.0, 400)
    loss = [-np.log(_softmax(scores / t)[np.arange(len(labels)), labels] + 1e-300).mean()
            for t in grid]
    return float(grid[int(np.argmin(loss))])


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def scores(self, text: str) -> np.ndarray:
        at, x = _vector(text, self.idf)
        return x @ self.weights[at]

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        p = _softmax(self.scores(text) / self.temperature)
        best = int(np.argmax(p))
        return self.languages[best], float(p[best])


def document_frequencies(docs: DataFrame, text: str = "text") -> tuple[int, np.ndarray]:
    """Number of texts, and how many hold each feature: one pass, summed on the executors."""
    def count(frames):
        total, held = 0, np.zeros(FEATURES, np.int64)
        for frame in frames:
            for t in frame["t"]:
                held += ngram_counts(t) > 0
                total += 1
        at = np.flatnonzero(held)
        yield pd.DataFrame({"slot": np.append(at, -1), "n": np.append(held[at], total)})

    sums = (docs.select(F.col(text).alias("t")).dropna().mapInPandas(count, "slot long, n long")
            .groupBy("slot").agg(F.sum("n").alias("n")).toPandas())
    held = np.zeros(FEATURES, np.int64)
    known = sums[sums["slot"] >= 0]
    held[known["slot"]] = known["n"]
    return int(sums.loc[sums["slot"] < 0, "n"].sum()), held


def fit(labelled: DataFrame, key: str = "doc_id", text: str = "text", label: str = "lang",
        train_rows: int = 5000, language_rows: int = 100, shards: int = 4, epochs: int = 3, alpha: float = 1.0,
        beta: float = 1.0, l1: float = 1e-3, l2: float = 1e-3) -> LanguageModel:
    """A language model learned from rows with a text and a label.

    Languages and document frequencies come from all rows. The classifier is trained on about
    ``train_rows`` of them, those with the smallest hashes of ``key``, whatever the size of
    the table; a rare language has about ``language_rows`` there, or all it has. A fifth of these calibrates the temperature and is not trained on; the rest
    is dealt to ``shards`` tasks, whose weights are averaged. Without usable rows the model
    knows no language and finds every text undetermined.
    """
    spark = labelled.sparkSession
    rows = labelled.select(F.xxhash64(F.col(key)).alias("h"), F.col(text).alias("t"),
                           F.col(label).alias("y")).dropna()
    total, held = document_frequencies(rows, "t")
    idf = np.log((1.0 + total) / (1.0 + held)) + 1.0
    if not total:
        return LanguageModel([], idf, np.zeros((FEATURES, 0)))
    sizes = rows.groupBy("y").agg(F.count(F.lit(1)).alias("n"))
    share = F.greatest(F.lit(train_rows / total), F.lit(float(language_rows)) / F.col("n"))
    drawn = rows.join(F.broadcast(sizes), "y").filter(F.col("h") / F.lit(2.0 ** 64) + 0.5 <= share)
    sample = written(spark, drawn.select("h", "t", "y"), "language-sample")
    languages = sorted(r[0] for r in sample.select("y").distinct().collect())
    index = {y: i for i, y in enumerate(languages)}

    def train(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["h", "t", "y"])
        w = train_ftrl(list(frame["t"]), frame["y"].map(index).to_numpy(), len(languages), idf,
                       epochs, alpha, beta, l1, l2, seed=42)
        return pd.DataFrame({"rows": [len(frame)], "w": [w.astype("<f8").tobytes()]})

    part = F.pmod("h", F.lit(5 * shards))
    parts = (sample.filter(part % 5 != 0).withColumn("shard", F.floor(part / 5))
             .groupBy("shard").applyInPandas(train, "rows long, w binary").toPandas())
    weights = np.zeros((FEATURES, len(languages)))
    for n, w in zip(parts["rows"], parts["w"]):
        weights += n / parts["rows"].sum() * np.frombuffer(w, "<f8").reshape(weights.shape)
    model = LanguageModel(languages, idf, weights)

    def score(frames):
        for frame in frames:
            s = [model.scores(t).tolist() for t in frame["t"]]
            yield pd.DataFrame({"s": s, "y": frame["y"].map(index)})

    kept = sample.filter(part % 5 == 0).select("t", "y") \
        .mapInPandas(score, "s array<double>, y long").toPandas()
    if len(kept):
        model.temperature = temperature(np.array(kept["s"].tolist()), kept["y"].to_numpy())
    return model


def predict(docs: DataFrame, model: LanguageModel, text: str = "text",
            keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the calibrated probability of that language.

    A text that is null or has no letter is undetermined: ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def prepare():
        tell = shared.value.predict

        def run(texts: list) -> list:
            found = [tell(t) for t in texts]
            return [[lang for lang, _ in found], [p for _, p in found]]
        return run

    return append_columns(docs, text, [("lang_pred", "string"), ("score", "double")], prepare,
                          keep)


def held_out(key: str = "doc_id", folds: int = 5) -> Column:
    """Whether a row's key falls into the fold that no model learns from (null: no)."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == 0, F.lit(False))
