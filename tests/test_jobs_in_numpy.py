"""Jobs without a SQL statement, computed again with NumPy from their cleaned input."""

import numpy as np
import pytest

from ridgeline.plans import cells, common, diagnosis, images, listings, prices


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def design(spark, root):
    """(X, y) of train, validation and test rows, scaled by the train rows."""
    d = common.design_rows(spark, root).toPandas().sort_values("id")
    train = d[d.period == "train"]
    return {p: scaled(d[d.period == p], train) for p in ("train", "validation", "test")} | {"frame": train}


def scaled(rows, by):
    def unit(c):
        return (rows[c] - by[c].min()) / (by[c].max() - by[c].min())

    def z(c):
        return (rows[c] - by[c].mean()) / by[c].std()
    x = np.column_stack([np.ones(len(rows)), unit("area_m2"), rows.is_house, rows.has_pool, z("age"), z("rooms")])
    return x, unit("price").to_numpy()


def ridge(x, y, penalty):
    return np.linalg.solve(x.T @ x + penalty * np.diag([0, *[1] * (x.shape[1] - 1)]), x.T @ y)


def test_ridge_path_and_choice(spark, root, design):
    (x, y), (vx, vy) = design["train"], design["validation"]
    path = prices.regularization_path(spark, root).toPandas()
    chosen = prices.select_lambda(spark, root).toPandas().set_index("j")
    for j, rows in path.groupby("j"):
        w = ridge(x, y, 10 ** (-4 + 8 * j / 49))
        assert rows.set_index("term").coefficient[prices.TERMS].to_numpy() == pytest.approx(w, abs=1e-8)
        assert chosen.val_mse[j] == pytest.approx(((vx @ w - vy) ** 2).mean(), rel=1e-6)
    assert chosen.is_best.sum() == 1 and chosen.val_mse[chosen.is_best].item() == chosen.val_mse.min()


def test_ridge_prices_and_their_errors(spark, root, design):
    frame, (x, y) = design["frame"], design["train"]
    w, span = ridge(x, y, 2.01e-3), frame.price.max() - frame.price.min()
    found = prices.linreg_closed_form(spark, root).toPandas()
    assert found.coefficient.to_numpy() == pytest.approx(w, abs=1e-8)
    assert found.effect.to_numpy() == pytest.approx(w * span, abs=1e-5)
    got = prices.linreg_predict(spark, root).toPandas().dropna().sort_values("id")
    assert got.predicted.to_numpy() == pytest.approx(design["test"][0] @ w * span + frame.price.min())
    e = got.price - got.predicted
    r = prices.regression_metrics(spark, root).first()
    assert r["rows"] == len(got) and r["mse"] == pytest.approx((e ** 2).mean()) == pytest.approx(r["rmse"] ** 2)
    assert r["mae"] == pytest.approx(e.abs().mean())
    assert r["r2"] == pytest.approx(1 - (e ** 2).sum() / ((got.price - got.price.mean()) ** 2).sum())


def test_descent_and_its_losses(spark, root, design):
    (x, y), (vx, vy) = design["train"], design["validation"]
    w, best, bad, losses = np.zeros(6), np.inf, 0, []
    while len(losses) < 1000 and bad < 10:
        e = x @ w - y
        w = w - 0.01 * (x.T @ e / len(y) + 2.01e-3 * np.array([0, *w[1:]]))
        losses.append(((e ** 2).mean(), ((vx @ w - vy) ** 2).mean()))
        best, bad = (losses[-1][1], 0) if losses[-1][1] < best - 1e-5 else (best, bad + 1)
    found = prices.linreg_gd(spark, root).toPandas()
    assert set(found.epochs_run) == {len(losses)} and found.coefficient.to_numpy() == pytest.approx(w, abs=1e-8)
    history = prices.loss_history(spark, root).toPandas().sort_values("epoch")
    assert history[["train_loss", "val_loss"]].to_numpy() == pytest.approx(np.array(losses), rel=1e-6)


def test_folds_refit_their_scalers(spark, root, design):
    d = design["frame"]
    size = len(d) // 5
    fold = np.minimum(np.arange(len(d)) // size, 4)
    got = prices.cross_validate(spark, root).toPandas().set_index("j")
    for j in (0, 9, 19):
        errors = []
        for k in range(5):
            x, y = scaled(d[fold != k], d[fold != k])
            vx, vy = scaled(d[fold == k], d[fold != k])
            errors.append(((vx @ ridge(x, y, 10 ** (-4 + 8 * j / 19)) - vy) ** 2).mean())
        assert got.mean_mse[j] == pytest.approx(np.mean(errors), rel=1e-6)


def test_missing_ages_and_rooms(spark, root):
    d = common.listings(spark, root).toPandas().set_index("id").sort_index()
    known = d.dropna(subset=["age", "rooms", "area_m2"])

    def x(rows):
        return np.column_stack([np.ones(len(rows)), rows.area_m2, rows.rooms, rows.is_house, rows.has_pool])
    b = np.linalg.lstsq(x(known), known.age, rcond=None)[0]
    ages = prices.impute_by_regression(spark, root).toPandas().set_index("id").sort_index()
    want = d.age.where(d.age.notna(), np.round(x(d) @ b))
    assert np.allclose(ages.age_filled, want, equal_nan=True) and (ages.was_missing == d.age.isna()).all()
    rooms = prices.impute_by_classifier(spark, root).toPandas().set_index("id").sort_index()
    assert rooms.rooms_filled.isin(d.rooms.dropna().unique()).all()
    assert (rooms.rooms_filled[d.rooms.notna()] == d.rooms.dropna()).all()
    diff = prices.column_diff(spark, root).toPandas()
    assert diff.before.isna().all()
    assert (diff.column_name == "rooms").sum() == d.rooms.isna().sum()


def test_samples_do_not_depend_on_the_layout(spark, root, tmp_path):
    jobs = {"dwellings": [listings.sample_rows], "images": [images.class_exemplars, images.holdout_n]}
    for table, own in jobs.items():
        rows = spark.read.parquet(f"{root}/{table}.parquet")
        rows.repartition(5).write.parquet(f"{tmp_path}/{table}.parquet")
        for job in own:
            a, b = (sorted(map(str, job(spark, r).collect())) for r in (root, str(tmp_path)))
            assert a == b and len(a) == len(set(a)) > 0
    raw = spark.read.parquet(f"{root}/dwellings.parquet").dropDuplicates(["id"]).count()
    assert listings.sample_rows(spark, root).count() == min(1000, raw)
    assert images.class_exemplars(spark, root).select("label").distinct().count() == 5


def test_listing_features_by_power_and_place(spark, root):
    d = spark.read.parquet(f"{root}/dwellings.parquet").dropDuplicates(["id"]).toPandas().set_index("id")
    lat, lon = np.radians(d.lat), np.radians(d.lon)
    m = np.column_stack([np.sin(lat), np.cos(lat), np.sin(lon), np.cos(lon)])
    m = (m - m.min()) / (m.max() - m.min())
    v = np.linalg.svd(m, full_matrices=False)[2][0]
    v = v * np.sign(v[np.abs(v).argmax()])
    got = listings.geo_projection(spark, root).toPandas().set_index("id").pca_latlon_1
    assert got[d.index].to_numpy() == pytest.approx(m @ v, abs=1e-9)
    clean = common.listings(spark, root).toPandas().set_index("id")
    powers = listings.random_power_features(spark, root).toPandas()
    assert len(powers) == len(clean) * powers.feature.nunique()
    for name, rows in powers.groupby("feature"):
        column, power = name.rsplit("_pow_", 1)
        assert np.allclose(rows.value, clean[column][rows.id] ** int(power), equal_nan=True)


def test_cell_types_as_columns(spark, root):
    got = cells.one_hot_encode(spark, root).toPandas().set_index("id")
    raw = spark.read.parquet(f"{root}/cell_samples.parquet").dropDuplicates(["id"]).toPandas().set_index("id").cell_type
    plain = raw.str.strip().str.lower()
    assert (got.cell_type_Epithelial[plain == "epithelial"] == 1).all() and (got.cell_type_q[raw == "?"] == 1).all()
    assert (got.sum(axis=1) == raw.notna().astype(int)).all()


def test_components_of_images(spark, root):
    d = common.images_valid(spark, root, scale=None).toPandas().set_index("id").sort_index()
    x = np.stack(d.pixels).astype(float)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    share = values[::-1] / values.sum()
    got = images.explained_variance(spark, root).toPandas().sort_values("k")
    assert got.share.to_numpy() == pytest.approx(share, abs=1e-9)
    reached = {int(r): int(k) for k, r in zip(got.k, got.reach) if r == r}
    assert all(k == np.argmax(np.cumsum(share) >= r / 100 - 1e-12) + 1 for r, k in reached.items())
    top = vectors[:, ::-1][:, :50]
    back = np.clip(x.mean(axis=0) + (x - x.mean(axis=0)) @ top @ top.T, 0, 255)
    made = images.pca_reconstruct(spark, root).toPandas().set_index("id").sort_index()
    assert made.mse.to_numpy() == pytest.approx(((back - x) ** 2).mean(axis=1), abs=1e-4)
    unit = (x - x.min()) / (x.max() - x.min())
    v = np.linalg.svd(unit, full_matrices=False)[2][:2]
    v = v * np.sign(v[np.arange(2), np.abs(v).argmax(axis=1)])[:, None]
    s = images.truncated_svd(spark, root).toPandas().set_index("id").sort_index()
    assert s[["s1", "s2"]].to_numpy() == pytest.approx(unit @ v.T, abs=1e-5)


def test_reports_hold_the_values_of_their_parts(spark, root):
    report = {r["metric"]: r["value"] for r in diagnosis.classification_report(spark, root).collect()}
    m = diagnosis.binary_metrics(spark, root).first()
    assert all(report[k] == pytest.approx(m[k]) for k in ("accuracy", "precision", "recall", "f1"))
    assert report["roc_auc"] == pytest.approx(diagnosis.roc_curve(spark, root).first()["auc"])
    both = {r["metric"]: r["lda"] for r in diagnosis.compare_models(spark, root).collect()}
    assert both == {k: pytest.approx(v, abs=5.1e-5) for k, v in report.items()}
