"""Diagnosis models on repaired cell samples and their evaluation.

Every model here is fitted on the fully repaired sample table (range nulling, mean and
mode pre-fill, neighbour fill), so that no measurement is missing. Scoring is a
projection with the fitted coefficients as literals; every metric is one grouped
aggregate of the scored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.operators import metrics, sampling, trees
from ridgeline.operators.classifiers import LinearClassifierModel, lda_fit, logistic_fit, logistic_fits
from ridgeline.operators.scaling import standardize_fit
from ridgeline.operators.trainer import packed
from ridgeline.plans.cells import repaired
from ridgeline.plans.common import MEASURES, SEED, cells_in_range

TARGET = "diagnosis"
# Penalty λ of the weighted logistic model (objective Σwℓ/n + λ‖w‖²/(2n)).
LOGISTIC_L2 = 0.01


def lda_model(df: DataFrame) -> LinearClassifierModel:
    return lda_fit(df, MEASURES, TARGET)


def score_binary(model: LinearClassifierModel, df: DataFrame) -> DataFrame:
    """id, diagnosis, p1 (probability of class 1) and the predicted label."""
    return df.select("id", TARGET, F.element_at(model.probabilities(), 2).alias("p1"),
                     model.predict_label().cast("double").alias("prediction"))


def lda_scores(spark: SparkSession, root: str) -> DataFrame:
    d = repaired(spark, root).persist()
    return score_binary(lda_model(d), d)


def discriminant_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Linear discriminant classifier: class priors and means with a pooled covariance;
    per sample the probability of diagnosis 1 and the class of the largest score."""
    return lda_scores(spark, root).select("id", "p1", "prediction")


def binary_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts and accuracy, precision, recall and F1 of the discriminant
    probabilities at threshold 0.5."""
    return metrics.binary_metrics(lda_scores(spark, root), TARGET, "p1")


def _curves(spark: SparkSession, root: str) -> DataFrame:
    s = lda_scores(spark, root)
    return metrics.roc_pr_curves(metrics.curve_counts(s, F.col(TARGET) == 1.0, F.col("p1")))


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """False and true positive rates on the 101-point threshold grid, with the area."""
    return _curves(spark, root).select("i", "threshold", "fpr", "tpr",
                                       F.col("roc_auc").alias("auc"))


def pr_curve(spark: SparkSession, root: str) -> DataFrame:
    """Recall and precision on the 101-point threshold grid, with the area."""
    return _curves(spark, root).select("i", "threshold", "recall", "precision",
                                       F.col("pr_auc").alias("auc"))


def scored_report(scored: DataFrame, score: str = "p1", by: list[str] | None = None) -> DataFrame:
    """(metric, value) rows of a binary scorer: threshold metrics and both areas."""
    b = metrics.binary_metrics(scored, TARGET, score, by=by)
    c = metrics.roc_pr_curves(metrics.curve_counts(scored, F.col(TARGET) == 1.0, F.col(score),
                                                   by=by), by=by)
    return metrics.report(b, c, by=by)


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy, precision, recall, F1, ROC area and PR area of the discriminant model."""
    return scored_report(lda_scores(spark, root))


def standardised_repaired(spark: SparkSession, root: str) -> DataFrame:
    d = repaired(spark, root)
    m = standardize_fit(d, MEASURES, exclude=[TARGET])
    return m.apply(d)


def logistic_binary(spark: SparkSession, root: str) -> DataFrame:
    """Weighted logistic regression of diagnosis on standardised repaired measurements,
    rarest-class rows weighted by the majority-to-minority ratio, run to convergence."""
    d = sampling.cost_weights(standardised_repaired(spark, root), TARGET, "weight").persist()
    model = logistic_fit(d, MEASURES, TARGET, l2=LOGISTIC_L2, weight="weight")
    p = F.element_at(model.probabilities(), 2)
    return d.select("id", p.alias("p"),
                    F.when(p >= 0.5, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"))


def lab_transfer_job(spark: SparkSession, root: str) -> DataFrame:
    """How well the discriminant model carries over to a lab it has not seen.

    Each lab is scored by a model of all other labs, whose means also fill the missing
    measurements on both sides. Metrics are null where the other labs lack a class.
    """
    d = cells_in_range(spark, root).filter(F.col("lab").isNotNull()).select("id", "lab", TARGET, *MEASURES).persist()
    counts = d.groupBy("lab").agg(F.count(F.lit(1)).alias("test_rows"),
                                  F.count_if(F.col(TARGET) == 1.0).alias("positives"))
    total = d.count()
    scored = None
    for lab in [r["lab"] for r in counts.collect()]:
        others = d.filter(F.col("lab") != lab)
        means = others.agg(*[F.avg(c).alias(c) for c in MEASURES]).first().asDict()
        known = [c for c in MEASURES if means[c] is not None]
        fills = {c: F.coalesce(F.col(c), F.lit(means[c])) for c in known}
        model = lda_fit(others.withColumns(fills), known, TARGET) if known else None
        if model is not None and len(model.fitted["labels"]) == 2:
            own = score_binary(model, d.filter(F.col("lab") == lab).withColumns(fills)) \
                .withColumn("lab", F.lit(lab))
            scored = own if scored is None else scored.unionByName(own)
    rows = counts.select("lab", (F.lit(total) - F.col("test_rows")).alias("train_rows"), "test_rows",
                         "positives")
    names = ["accuracy", "precision", "recall", "f1", "roc_auc"]
    if scored is None:
        return rows.select("*", *[F.lit(None).cast("double").alias(c) for c in names])
    wide = scored_report(scored, by=["lab"]).groupBy("lab").pivot("metric", names).agg(F.first("value"))
    return rows.join(wide, "lab", "left")


LABELS = [0.0, 1.0]
TREE_DEPTH = 5
FOREST_TREES = 10
FOREST_DEPTH = 10
FOREST_BINS = 64


def best_split(spark: SparkSession, root: str) -> DataFrame:
    """Best threshold split of diagnosis per measurement by information gain, and the
    overall best (first measurement on equal gains)."""
    d = repaired(spark, root).withColumn("_w", F.lit(1.0))
    c = trees.split_candidates(d, MEASURES, LABELS, TARGET, "_w", [])
    names = F.array(*[F.lit(m) for m in MEASURES])
    top = c.agg(F.max_by(F.col("fi"), F.struct(F.col("gain"), -F.col("fi"))).alias("_top"))
    return (c.join(top, how="inner")
            .select(F.element_at(names, F.col("fi") + 1).alias("feature"), "threshold", "gain",
                    (F.col("fi") == F.col("_top")).alias("is_best")))


def fit_tree(d: DataFrame, max_depth: int = TREE_DEPTH):
    model, leaves = trees.grow(d, MEASURES, TARGET, LABELS, max_depth=max_depth)
    return model[0], leaves


def decision_tree(spark: SparkSession, root: str) -> DataFrame:
    """Exact entropy tree of depth at most five: each sample's leaf path (L/R from the
    root) and the leaf's majority diagnosis."""
    tree, leaves = fit_tree(repaired(spark, root))
    lab = F.create_map(*[x for p, v in tree["leaves"].items() for x in (F.lit(p), F.lit(float(v)))])
    return leaves.select("id", "leaf", lab[F.col("leaf")].alias("prediction"))


def tree_leaf_share(tree: dict, leaves: DataFrame, d: DataFrame) -> DataFrame:
    """Per id the share of diagnosis 1 among the training rows of its leaf."""
    share = (leaves.join(d.select("id", TARGET), on="id", how="inner")
             .groupBy("leaf").agg(F.avg(TARGET).alias("p1")))
    return leaves.join(F.broadcast(share), on="leaf", how="inner").select("id", "leaf", "p1")


def fit_forest(d: DataFrame, n_trees: int = FOREST_TREES, max_depth: int = FOREST_DEPTH,
               seed: int = SEED) -> list[dict]:
    """Trees grown together on exact bootstrap samples (row weights), all features.

    Splits are searched among ``FOREST_BINS`` observed values per measurement, chosen once.
    """
    w = trees.bootstrap_weights(d, n_trees, seed)
    rows = trees.bin_values(d, MEASURES, FOREST_BINS).join(w, on="id", how="inner")
    model, _ = trees.grow(rows, MEASURES, TARGET, LABELS, weight="weight", tree="tree",
                          max_depth=max_depth, max_values=FOREST_BINS)
    return [trees.tree_arrays(model[t], LABELS) for t in sorted(model)]


def forest_votes(forest: list[dict], d: DataFrame) -> DataFrame:
    """votes1, p1 (vote share) and the majority prediction (0.0 on a tie)."""
    votes = sum((trees.predict_expr(a, MEASURES) == F.lit(1.0)).cast("int") for a in forest)
    n = len(forest)
    return d.select("id", TARGET, votes.alias("votes1")).select(
        "id", TARGET, "votes1", (F.col("votes1") / F.lit(float(n))).alias("p1"),
        F.when(F.col("votes1") * 2 > n, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"))


def random_forest(spark: SparkSession, root: str) -> DataFrame:
    """Ten bagged entropy trees of depth at most ten over all measurements; per sample
    the trees voting 1, the vote share and the majority class."""
    d = repaired(spark, root).persist()
    return forest_votes(fit_forest(d), d).select("id", "votes1", "p1", "prediction")


def _platt(counts: list[tuple[float, float, int]], lr: float = 0.01, steps: int = 1000):
    """a, b of sigmoid(a·p + b) by full-batch descent on grouped (p, y, count) rows."""
    import numpy as np
    if not counts:
        return 0.0, 0.0
    p = np.array([c[0] for c in counts])
    y = np.array([c[1] for c in counts])
    w = np.array([c[2] for c in counts], dtype=float)
    n = w.sum()
    a = b = 0.0
    for _ in range(steps):
        s = 1.0 / (1.0 + np.exp(-(a * p + b)))
        r = w * (s - y)
        a -= lr * float((r * p).sum() / n)
        b -= lr * float(r.sum() / n)
    return a, b


def platt_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Forest vote shares recalibrated per class by a sigmoid fitted on a seeded 20%
    validation set, renormalised so each row's values sum to one."""
    d = repaired(spark, root).persist()
    scored = forest_votes(fit_forest(d), d)
    val = sampling.split_holdout(d.select("id"), ratio=0.2, seed=SEED, rounding="round_holdout",
                                 names=("rest", "validation"))
    v = scored.join(val.filter(F.col("split") == "validation"), on="id", how="left_semi")
    # Vote shares take at most (trees + 1) values, so the grouped counts are tiny.
    grouped = (v.select(F.col("p1"), F.col(TARGET)).groupBy("p1", TARGET)
               .agg(F.count(F.lit(1)).alias("n")).collect())
    params = []
    for c in (0, 1):
        rows = [((r["p1"] if c == 1 else 1.0 - r["p1"]), 1.0 if r[TARGET] == c else 0.0, r["n"])
                for r in grouped]
        params.append(_platt(rows))
    p = [F.lit(1.0) - F.col("p1"), F.col("p1")]
    raw = [F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.lit(a) * p[c] + F.lit(b))))
           for c, (a, b) in enumerate(params)]
    tot = raw[0] + raw[1]
    return scored.select("id", (raw[0] / tot).alias("q0"), (raw[1] / tot).alias("q1"),
                         "prediction")


def compare_models(spark: SparkSession, root: str) -> DataFrame:
    """Report metrics of the discriminant model and the exact tree (leaf share as score)
    side by side, keeping metrics both have, rounded to four decimals."""
    d = repaired(spark, root).persist()
    lda = score_binary(lda_model(d), d).select("id", TARGET, "p1")
    tree, leaves = fit_tree(d)
    tr = tree_leaf_share(tree, leaves, d).join(d.select("id", TARGET), on="id")
    both = (lda.withColumn("model", F.lit("lda"))
            .unionByName(tr.select("id", TARGET, "p1").withColumn("model", F.lit("tree"))))
    rep = scored_report(both, by=["model"])
    a = rep.filter(F.col("model") == "lda").select("metric", F.round("value", 4).alias("lda"))
    b = rep.filter(F.col("model") == "tree").select("metric", F.round("value", 4).alias("tree"))
    return a.join(b, on="metric", how="inner")


GRID_PENALTIES = [0.0, 0.01, 0.1, 1.0, 10.0]
GRID_REBALANCING = ["none", "undersample", "oversample", "smote", "cost"]


def rebalanced(train: DataFrame, how: str) -> tuple[DataFrame, str | None]:
    """Training rows after a rebalancing strategy, and the weight column if any."""
    from ridgeline.plans.cells import smote_rows
    if how == "undersample":
        return sampling.undersample(train, TARGET, seed=SEED), None
    if how == "oversample":
        return sampling.oversample(train, TARGET, seed=SEED), None
    if how == "smote":
        extra = smote_rows(train, TARGET, MEASURES).select(TARGET, *MEASURES)
        return train.select(TARGET, *MEASURES).unionByName(extra), None
    if how == "cost":
        return sampling.cost_weights(train, TARGET, "weight"), "weight"
    return train, None


def grid_search(spark: SparkSession, root: str) -> DataFrame:
    """Every penalty × rebalancing pair of the weighted logistic model, scored by
    positive-class F1 on a fixed seeded 20% validation set."""
    d = standardised_repaired(spark, root)
    split = sampling.split_holdout(d, ratio=0.2, seed=SEED, rounding="round_holdout",
                                   names=("train", "validation")).persist()
    s = packed(split)
    train, val = s.filter(F.col("split") == "train"), s.filter(F.col("split") == "validation")
    rows = []
    for how in GRID_REBALANCING:
        t, wcol = rebalanced(train, how)
        t = t.persist()
        models = logistic_fits(t, MEASURES, TARGET, GRID_PENALTIES, weight=wcol)
        scores = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.element_at(m.probabilities(), 2).alias("p"))
                                     for i, m in enumerate(models)]))
        scored = val.select(TARGET, scores.alias("_s")).select(TARGET, "_s.i", "_s.p")
        f1 = {r["i"]: r["f1"] for r in metrics.binary_metrics(scored, TARGET, "p", by=["i"]).collect()}
        rows += [(lam, how, float(f1.get(i, 0.0))) for i, lam in enumerate(GRID_PENALTIES)]
        t.unpersist()
    split.unpersist()
    best = max(range(len(rows)), key=lambda i: (rows[i][2], -i))
    return spark.createDataFrame([(lam, how, f1, i == best) for i, (lam, how, f1) in enumerate(rows)],
                                 "lambda double, rebalance string, f1 double, is_best boolean")
