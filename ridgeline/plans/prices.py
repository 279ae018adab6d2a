"""Price model jobs: ridge regression on the listing design, its tuning and evaluation,
model-based imputation of rooms and age, and per-district models.

The design: cleaned listings with age, rooms and price present; train before 2025-07-01,
validation up to 2025-10-01, test after. Predictors area_m2, is_house, has_pool, age and
rooms with a leading constant; area and price min-max scaled, age and rooms z-scored
(sample deviation), all with train statistics. Every fit below reuses one moment pass.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridgeline.operators import linear as lin
from ridgeline.operators.classifiers import softmax_gd
from ridgeline.operators.ordering import rank_by_value
from ridgeline.operators.sampling import seeded_rank
from ridgeline.plans.common import SEED, design_rows, listings, period
from ridgeline.session import run_dir, ship_package
from ridgeline.sources.tables import write_table

FEATURES = ["area_m2", "is_house", "has_pool", "age", "rooms"]
TARGET = "price"
COLS = FEATURES + [TARGET]
MINMAX = ["area_m2", "price"]
ZSCORE = ["age", "rooms"]
TERMS = ["intercept"] + FEATURES
LAMBDA = 2.01e-3
FEAT_IDX = [COLS.index(f) + 1 for f in FEATURES]
Y_IDX = COLS.index(TARGET) + 1


def penalty_grid(count: int, lo: float = -4.0, hi: float = 4.0) -> list[float]:
    """count values 10^(lo + (hi − lo)·j/(count − 1))."""
    return [10.0 ** (lo + (hi - lo) * j / (count - 1)) for j in range(count)]


def period_moments(spark: SparkSession, root: str) -> dict[str, lin.Moments]:
    rows = lin.moments(design_rows(spark, root), COLS, by=["period"]).collect()
    empty = lin.Moments(COLS, 0.0, np.zeros((len(COLS) + 1,) * 2), {c: None for c in COLS},
                        {c: None for c in COLS})
    out = {"train": empty, "validation": empty, "test": empty}
    for r in rows:
        out[r["period"]] = lin.Moments.from_row(r, COLS)
    return out


class DesignFit:
    """Scaler and blocks of the price design fitted on one set of moments."""

    def __init__(self, train: lin.Moments):
        self.spec = lin.scaler_spec(train, MINMAX, ZSCORE)
        self.T = lin.affine(COLS, self.spec)
        self.train = train

    def blocks(self, m: lin.Moments):
        return lin.design_blocks(m.M, self.T, FEAT_IDX, Y_IDX)

    def solve(self, lam: float) -> np.ndarray:
        XtX, Xty, _, _ = self.blocks(self.train)
        return lin.ridge(XtX, Xty, lam)

    def mse(self, m: lin.Moments, w: np.ndarray) -> float | None:
        XtX, Xty, yty, n = self.blocks(m)
        return float(lin.sse(XtX, Xty, yty, w) / n) if n else None

    @property
    def price_range(self) -> float:
        return self.spec["price"][2] or 0.0

    @property
    def price_min(self) -> float:
        return self.spec["price"][1]

    def predict_price(self, w: np.ndarray):
        scaled = lin.prediction_expr(self.spec, COLS, FEATURES, w)
        return scaled * F.lit(self.price_range) + F.lit(self.price_min)


def _fit(spark, root):
    mom = period_moments(spark, root)
    return mom, DesignFit(mom["train"])


def linreg_closed_form(spark: SparkSession, root: str) -> DataFrame:
    """Ridge coefficients (λ = 2.01e-3, intercept unpenalised) of scaled price."""
    _, fit = _fit(spark, root)
    w = fit.solve(LAMBDA)
    rows = [(t, float(c), float(c) * fit.price_range) for t, c in zip(TERMS, w)]
    return spark.createDataFrame(rows, "term string, coefficient double, effect double")


def _gd(spark, root):
    mom, fit = _fit(spark, root)
    XtX, Xty, yty, n = fit.blocks(mom["train"])
    val = fit.blocks(mom["validation"])
    return lin.gradient_descent(XtX, Xty, yty, n, val, lr=0.01, epochs=1000, l2=LAMBDA,
                                tol=1e-5, patience=10)


def linreg_gd(spark: SparkSession, root: str) -> DataFrame:
    """Full-batch gradient descent for the same ridge problem, early-stopped on validation."""
    w, _, epochs = _gd(spark, root)
    rows = [(t, float(c), int(epochs)) for t, c in zip(TERMS, w)]
    return spark.createDataFrame(rows, "term string, coefficient double, epochs_run int")


def loss_history(spark: SparkSession, root: str) -> DataFrame:
    """Train loss before and validation loss after each epoch of the descent."""
    _, hist, _ = _gd(spark, root)
    rows = [(i + 1, float(a), float(b)) for i, (a, b) in enumerate(hist)]
    return spark.createDataFrame(rows, "epoch int, train_loss double, val_loss double")


def linreg_predict(spark: SparkSession, root: str) -> DataFrame:
    """Predicted price of every test-period listing with area, age and rooms present."""
    _, fit = _fit(spark, root)
    w = fit.solve(LAMBDA)
    d = (listings(spark, root).filter(period() == "test")
         .dropna(subset=["area_m2", "age", "rooms"]))
    return d.select("id", "price", fit.predict_price(w).alias("predicted"))


def regression_metrics_of(pred: DataFrame, actual: str = "price", predicted: str = "predicted",
                          by: list[str] | None = None) -> DataFrame:
    """rows, MSE, RMSE, MAE and R² (0 for a constant target) per group."""
    d = pred.filter(F.col(actual).isNotNull())
    e = F.col(actual) - F.col(predicted)
    agg = d.groupBy(*(by or [])).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(e * e).alias("mse"), F.avg(F.abs(e)).alias("mae"),
        F.sum(e * e).alias("_sse"), F.var_pop(actual).alias("_vp"))
    r2 = F.when(F.col("_vp") > 0, F.lit(1.0) - F.col("_sse") / (F.col("_vp") * F.col("rows")))\
        .otherwise(F.lit(0.0))
    return agg.select(*(by or []), F.col("rows").cast("long"), "mse", F.sqrt("mse").alias("rmse"),
                      "mae", r2.alias("r2"))


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """MSE, RMSE, MAE and R² of the ridge prices over the test period."""
    return regression_metrics_of(linreg_predict(spark, root))


def regularization_path(spark: SparkSession, root: str) -> DataFrame:
    """Ridge coefficients over 50 penalties 10^(−4 + 8j/49)."""
    _, fit = _fit(spark, root)
    rows = []
    for j, lam in enumerate(penalty_grid(50)):
        w = fit.solve(lam)
        rows += [(j, lam, t, float(c)) for t, c in zip(TERMS, w)]
    return spark.createDataFrame(rows, "j int, lambda double, term string, coefficient double")


def select_lambda(spark: SparkSession, root: str) -> DataFrame:
    """Validation MSE (scaled units) per penalty of the path; the smallest is best."""
    mom, fit = _fit(spark, root)
    rows = [(j, lam, fit.mse(mom["validation"], fit.solve(lam))) for j, lam in enumerate(penalty_grid(50))]
    vals = [r[2] if r[2] is not None else np.inf for r in rows]
    best = int(np.argmin(vals))
    return spark.createDataFrame([(j, lam, v, j == best) for j, lam, v in rows],
                                 "j int, lambda double, val_mse double, is_best boolean")


def fold_moments(spark: SparkSession, root: str, k: int = 5) -> dict[int, lin.Moments]:
    """Moments of the design's train rows per contiguous fold of ascending id."""
    train = design_rows(spark, root).filter(F.col("period") == "train")
    r = rank_by_value(train, "id", "id", out="_r", with_group_size="_n")
    size = F.floor(F.col("_n") / F.lit(k))
    fold = F.when(size == 0, F.lit(k - 1)).otherwise(F.least(F.floor(F.col("_r") / size), F.lit(k - 1)))
    rows = lin.moments(r.withColumn("fold", fold.cast("int")), COLS, by=["fold"]).collect()
    return {r["fold"]: lin.Moments.from_row(r, COLS) for r in rows}


def cross_validate(spark: SparkSession, root: str) -> DataFrame:
    """Five-fold mean validation MSE per penalty; scalers refitted on every fold's
    training part. The best penalty is refitted on all train rows and scored on
    validation and test (written next to the result)."""
    folds = fold_moments(spark, root)
    grid = penalty_grid(20)
    keys = sorted(folds)
    scores = np.zeros(len(grid))
    for f in keys:
        rest = None
        for g in keys:
            if g != f:
                rest = folds[g] if rest is None else rest + folds[g]
        # Fewer rows than folds leave a single fold, which is then also trained on.
        fit = DesignFit(rest if rest is not None else folds[f])
        for j, lam in enumerate(grid):
            scores[j] += fit.mse(folds[f], fit.solve(lam)) or 0.0
    scores /= max(1, len(keys))
    best = int(np.argmin(scores))
    mom, fit = _fit(spark, root)
    w = fit.solve(grid[best])
    out = run_dir(spark, "cross_validate")
    refit = spark.createDataFrame([("validation", grid[best], fit.mse(mom["validation"], w)),
                                   ("test", grid[best], fit.mse(mom["test"], w))],
                                  "split string, lambda double, mse double")
    write_table(refit, f"{out}/refit_scores")
    return spark.createDataFrame([(j, lam, float(s), j == best) for j, (lam, s) in enumerate(zip(grid, scores))],
                                 "j int, lambda double, mean_mse double, is_best boolean")


_DISTRICT_SCHEMA = T.StructType([T.StructField("district", T.StringType()),
                                 T.StructField("train_rows", T.LongType()),
                                 T.StructField("test_rows", T.LongType()),
                                 T.StructField("test_mse", T.DoubleType())])


def _district_fit(pdf: pd.DataFrame) -> pd.DataFrame:
    by = {r["period"]: lin.Moments.from_row(r, COLS) for _, r in pdf.iterrows()}
    district = pdf["district"].iloc[0]
    tr = by.get("train")
    if tr is None or tr.n < 10:
        return pd.DataFrame(columns=["district", "train_rows", "test_rows", "test_mse"])
    fit = DesignFit(tr)
    w = fit.solve(LAMBDA)
    te = by.get("test")
    mse = None
    if te is not None and te.n > 0:
        # residual in price units: price − (range·(Tx̃)·w + min) is linear in x̃
        c = np.zeros(len(COLS) + 1)
        c[Y_IDX] = 1.0
        c[0] -= fit.price_min
        idx = [0] + FEAT_IDX
        c -= fit.price_range * (fit.T[idx, :].T @ w)
        mse = float(c @ te.M @ c) / te.n
    return pd.DataFrame({"district": [district], "train_rows": [int(tr.n)],
                         "test_rows": [int(te.n) if te is not None else 0], "test_mse": [mse]})


def district_price_model(spark: SparkSession, root: str) -> DataFrame:
    """The price design fitted per district (λ = 2.01e-3) and scored on its test period.

    One grouped moment aggregate (map-side partial sums, so a hot district costs no more
    than any other), then one small solve per district on the executors.
    """
    m = lin.moments(design_rows(spark, root), COLS, by=["district", "period"])
    ship_package(spark)
    return m.groupBy("district").applyInPandas(_district_fit, _DISTRICT_SCHEMA)


def price_backtest_job(spark: SparkSession, root: str) -> DataFrame:
    """Every month's listings priced by a model that has seen earlier months only.

    One pass collects moments per month. Their running sums give each month's model, and a
    second pass prices the rows. The result has the errors of each month but the first.
    """
    d = (listings(spark, root).dropna(subset=["age", "rooms", "price"])
         .withColumn("month", F.trunc(F.col("listed_at").cast("date"), "month")))
    months = sorted(lin.moments(d, COLS, by=["month"]).collect(), key=lambda r: r["month"])
    models, seen = [], None
    for row in months:
        if seen is not None:
            fit = DesignFit(seen)
            raw = fit.price_range * (fit.T[[0] + FEAT_IDX, :].T @ fit.solve(LAMBDA))
            raw[0] += fit.price_min
            models.append((row["month"], int(seen.n), raw.tolist()))
        own = lin.Moments.from_row(row, COLS)
        seen = own if seen is None else seen + own
    table = spark.createDataFrame(models, "month date, train_rows bigint, raw array<double>")
    predicted = F.col("raw")[0]
    for i in FEAT_IDX:
        predicted = predicted + F.col("raw")[i] * F.col(COLS[i - 1])
    priced = d.join(table, "month").withColumn("predicted", predicted)
    bias = priced.groupBy("month", "train_rows").agg(F.avg(F.col("predicted") - F.col("price")).alias("bias"))
    return regression_metrics_of(priced, by=["month"]).join(bias, "month").select(
        "month", "train_rows", F.col("rows").alias("test_rows"), "rmse", "mae", "r2", "bias")


# --- model-based imputation -------------------------------------------------------------

AGE_PREDICTORS = ["area_m2", "rooms", "is_house", "has_pool"]


def fit_age_model(d: DataFrame) -> tuple[np.ndarray, float]:
    """Least squares of age on [1, area_m2, rooms, is_house, has_pool]; returns (b, RMSE)."""
    cols = AGE_PREDICTORS + ["age"]
    row = lin.moments(d, cols).first()
    m = lin.Moments.from_row(row, cols)
    idx = list(range(len(AGE_PREDICTORS) + 1))
    XtX, Xty, yty = m.M[np.ix_(idx, idx)], m.M[idx, -1], m.M[-1, -1]
    b, *_ = np.linalg.lstsq(XtX, Xty, rcond=None)
    rmse = float(np.sqrt(max(lin.sse(XtX, Xty, yty, b), 0.0) / m.n)) if m.n else None
    return b, rmse


def age_fill(d: DataFrame, b: np.ndarray, rooms_col: str = "rooms") -> DataFrame:
    pred = F.lit(float(b[0]))
    for c, bi in zip(AGE_PREDICTORS, b[1:]):
        pred = pred + F.col(rooms_col if c == "rooms" else c).cast("double") * F.lit(float(bi))
    return d.withColumn("age_filled", F.when(F.col("age").isNotNull(), F.col("age"))
                        .otherwise(F.bround(pred, 0))).withColumn("was_missing", F.col("age").isNull())


def impute_by_regression(spark: SparkSession, root: str) -> DataFrame:
    """Missing ages filled with a least-squares prediction rounded half to even; the fit
    RMSE is written next to the result."""
    d = listings(spark, root)
    b, rmse = fit_age_model(d)
    out = run_dir(spark, "impute_by_regression")
    write_table(spark.createDataFrame([(rmse,)], "rmse double"), f"{out}/fit_rmse")
    return age_fill(d, b).select("id", "age_filled", "was_missing")


ROOM_PREDICTORS = ["area_m2", "is_house", "has_pool", "lat", "lon"]


def rooms_classifier(d: DataFrame, seed: int = SEED):
    """Softmax classifier of rooms on scaled predictors; (model, holdout accuracy)."""
    complete = d.filter(F.col("rooms").isNotNull())
    r = seeded_rank(complete, "id", seed, "rooms:holdout", with_group_size="_n")
    hold = F.col("rank") < F.floor(F.col("_n") * F.lit(0.1))
    labelled = r.withColumn("_hold", hold).drop("rank", "_n")
    model = softmax_gd(labelled.filter(~F.col("_hold")), ROOM_PREDICTORS, "rooms")
    acc = model.accuracy(labelled.filter(F.col("_hold")), "rooms")
    final = softmax_gd(complete, ROOM_PREDICTORS, "rooms")
    return final, acc


def impute_by_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Missing room counts filled by a softmax classifier of observed room values; its
    accuracy on a 10% holdout of complete rows is written next to the result."""
    d = listings(spark, root)
    model, acc = rooms_classifier(d)
    out = run_dir(spark, "impute_by_classifier")
    write_table(spark.createDataFrame([(acc,)], "holdout_accuracy double"), f"{out}/holdout")
    return d.select("id", F.coalesce(F.col("rooms"), model.predict_label()).alias("rooms_filled"),
                    F.col("rooms").isNull().alias("was_missing"))


def imputed_listings(spark: SparkSession, root: str, d: DataFrame | None = None,
                     fit_rows: DataFrame | None = None) -> DataFrame:
    """Listings with rooms filled first, then age from the filled rooms."""
    d = d if d is not None else listings(spark, root)
    fit_rows = fit_rows if fit_rows is not None else d
    model, _ = rooms_classifier(fit_rows)
    d2 = d.withColumn("rooms", F.coalesce(F.col("rooms"), model.predict_label()))
    b, _ = fit_age_model(fit_rows)
    return age_fill(d2, b).withColumn("age", F.col("age_filled")).drop("age_filled", "was_missing")


def column_diff(spark: SparkSession, root: str) -> DataFrame:
    """(id, column) pairs whose value changed from cleaned to imputed listings."""
    before = listings(spark, root)
    age_model, _ = fit_age_model(before)
    rooms_model, _ = rooms_classifier(before)
    after = age_fill(before, age_model).select(
        "id", F.col("age_filled").alias("age"),
        F.coalesce("rooms", rooms_model.predict_label()).alias("rooms"))
    j = before.select("id", "age", "rooms").join(
        after.select("id", F.col("age").alias("a_age"), F.col("rooms").alias("a_rooms")), "id")
    long = j.select("id", F.explode(F.array(
        F.struct(F.lit("age").alias("column_name"), F.col("age").alias("before"), F.col("a_age").alias("after")),
        F.struct(F.lit("rooms").alias("column_name"), F.col("rooms").alias("before"),
                 F.col("a_rooms").alias("after")))).alias("_s")).select("id", "_s.*")
    return long.filter(~F.col("before").eqNullSafe(F.col("after")))


def softmax_early_stop(spark: SparkSession, root: str) -> DataFrame:
    """Softmax classifier of rooms from min-max scaled area, validated on the latest tenth
    of rows, keeping the weights of the best validation loss. Returns the loss history
    with the chosen epoch flagged."""
    d = listings(spark, root).filter(F.col("rooms").isNotNull())
    r = rank_by_value(d.withColumn("_t", F.unix_micros(F.col("listed_at").cast("timestamp"))),
                      "_t", "id", out="_r", with_group_size="_n")
    r = r.withColumn("_hold", F.col("_r") >= F.col("_n") - F.floor(F.col("_n") * F.lit(0.1)))
    model = softmax_gd(r.filter(~F.col("_hold")), ["area_m2"], "rooms", scaling="minmax",
                       validation=r.filter(F.col("_hold")), lr=1.0, epochs=150, patience=20)
    return spark.createDataFrame(model.history_rows(),
                                 "epoch int, train_loss double, val_loss double, is_best boolean")
