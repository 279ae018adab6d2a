"""Image jobs: validation, profiling, scaling, splits and principal components.

Images are 784-element pixel arrays. Validation is a projection (array length, value
range), splits and samples use the seeded hash order of ids, and the principal
component fit is two passes of partition sums (mean, centred Gram matrix) with the
784×784 eigen-decomposition on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions.random import uniform
from ridgeline.operators import decompose, profile, sampling
from ridgeline.operators.cleaning import PIXELS, validate_images
from ridgeline.plans.common import SEED, images_valid
from ridgeline.session import run_dir
from ridgeline.sources.tables import read_table, read_written, write_table

PCA_SCORES = 20
RECONSTRUCT_K = 50
ERROR_KS = [1, 5, 10, 20, 50, 100, 200]
VARIANCE_TARGETS = [80, 85, 90, 95]


def image_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine malformed arrays (null, wrong length, values outside 0–255 or NaN) with
    their reason, drop repeated ids and write the valid images scaled to [0, 1]."""
    clean, quarantine = validate_images(read_table(spark, root, "images"))
    out = run_dir(spark, "image_ingest")
    write_table(quarantine, f"{out}/quarantine")
    write_table(clean.select("id", "label", "pixels"), f"{out}/clean")
    return read_written(spark, f"{out}/clean")


def vector_stats(spark: SparkSession, root: str) -> DataFrame:
    """Row and null counts, array lengths, distinct labels and element statistics."""
    return profile.vector_stats(read_table(spark, root, "images"))


def raw_valid(spark: SparkSession, root: str) -> DataFrame:
    """Valid images with their raw 0–255 pixel values, one row per id."""
    return images_valid(spark, root, scale=None)


def rescale_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Pixels scaled by one global minimum and maximum over all valid images."""
    d = raw_valid(spark, root)
    lo, hi = decompose.global_range(d, "pixels")
    span = (hi - lo) if lo is not None else 0.0
    scaled = F.transform("pixels", lambda v: (v.cast("double") - F.lit(lo)) / F.lit(span)) \
        if span else F.transform("pixels", lambda v: F.lit(0.0))
    return d.select("id", "label", scaled.alias("pixels"))


def split_three_way(spark: SparkSession, root: str) -> DataFrame:
    """Exact-size seeded split: test 20%, validation 20% of the rest, the rest train;
    each split is written to its own folder."""
    s = sampling.split_three_way(images_valid(spark, root).select("id"), test=0.2, val=0.2,
                                 seed=SEED)
    out = run_dir(spark, "split_three_way")
    write_table(s, out, partition_by=["split"])
    return read_written(spark, out).select("id", "split")


def holdout_n(spark: SparkSession, root: str, n: int = 1000) -> DataFrame:
    """Exactly min(n, rows) images held out by the seeded order; the rest kept."""
    return sampling.holdout_n(images_valid(spark, root).select("id"), n, seed=SEED)


def class_exemplars(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """One seeded random image for each of n seeded random labels."""
    d = raw_valid(spark, root)
    per_label = d.groupBy("label").agg(
        F.min_by(F.struct("id", "pixels"), F.struct(uniform(SEED, "exemplar", "id"), "id"))
        .alias("_r"))
    chosen = per_label.withColumn("_u", uniform(SEED, "exemplar:label", "label")) \
        .orderBy("_u", "label").limit(n)
    return chosen.select("label", "_r.id", "_r.pixels")


def pca_model(d: DataFrame) -> decompose.PCAModel:
    return decompose.fit_pca(d, "pixels", PIXELS)


def pca_project(spark: SparkSession, root: str) -> DataFrame:
    """First twenty centred principal component scores of every valid image."""
    d = raw_valid(spark, root).persist()
    m = pca_model(d)
    return decompose.project(d, m, "pixels", PCA_SCORES, ["id", "label"],
                             schema_prefix="id long, label int, ")


def explained_variance(spark: SparkSession, root: str) -> DataFrame:
    """Eigenvalue, variance share and running share per component, marking the smallest
    component counts that reach 80, 85, 90 and 95% of the variance."""
    m = pca_model(raw_valid(spark, root))
    e = m.explained()
    reach = [None] * len(e)
    for t in VARIANCE_TARGETS:
        hit = e.index[e["cumulative"] >= t / 100.0 - 1e-12]
        if len(hit) and reach[hit[0]] is None:
            reach[hit[0]] = t
    rows = [(int(k), float(v), float(s), float(c), r)
            for k, v, s, c, r in zip(e["k"], e["eigenvalue"], e["share"], e["cumulative"], reach)]
    return spark.createDataFrame(rows, "k int, eigenvalue double, share double, "
                                       "cumulative double, reach int")


def pca_reconstruct(spark: SparkSession, root: str) -> DataFrame:
    """Each image rebuilt from its first fifty components, clipped to 0–255, with the
    mean squared difference to the original."""
    d = raw_valid(spark, root).persist()
    m = pca_model(d)
    return decompose.reconstruct(d, m, "pixels", RECONSTRUCT_K, ["id"], clip=(0.0, 255.0),
                                 schema_prefix="id long, ")


def reconstruction_error(spark: SparkSession, root: str) -> DataFrame:
    """Mean squared error of unclipped reconstructions of [0, 1] pixels per component
    count, every count from one pass."""
    d = raw_valid(spark, root).persist()
    m = pca_model(d)
    errs = decompose.reconstruction_errors(d, m, "pixels", ERROR_KS, scale=255.0)
    d.unpersist()
    return spark.createDataFrame([(k, errs[k]) for k in ERROR_KS], "k int, error double")


def truncated_svd(spark: SparkSession, root: str) -> DataFrame:
    """Uncentred rank-two projection of globally min-max scaled pixels: the first two
    right singular vectors (largest entry positive) and each image's U·S columns."""
    import numpy as np
    d = raw_valid(spark, root).persist()
    lo, hi = decompose.global_range(d, "pixels")
    span = (hi - lo) if lo is not None else 0.0
    G = decompose.gram(d, "pixels", PIXELS, scale=(lo or 0.0, span))
    _, V = decompose.oriented_eigh(G)
    V2 = V[:2]

    def fn(X):
        Xs = (X - (lo or 0.0)) / span if span else np.zeros_like(X)
        S = Xs @ V2.T
        return {"s1": S[:, 0], "s2": S[:, 1]}

    return decompose.map_vectors(d, "pixels", ["id"], fn, "id long, s1 double, s2 double")


IMAGES_CLEAN_SQL = f"""WITH d AS (SELECT DISTINCT ON (id) * FROM images ORDER BY id),
v AS (SELECT * FROM d WHERE pixels IS NOT NULL AND len(pixels) = {PIXELS}
      AND NOT list_bool_or(list_transform(pixels, lambda x: x IS NULL OR isnan(x) OR x < 0 OR x > 255)))"""

IMAGE_INGEST_SQL = IMAGES_CLEAN_SQL + """
SELECT id, label, list_transform(pixels, lambda x: (x / 255.0)::FLOAT) AS pixels FROM v"""

RESCALE_VECTORS_SQL = IMAGES_CLEAN_SQL + """,
r AS (SELECT min(list_min(pixels))::DOUBLE AS lo, max(list_max(pixels))::DOUBLE AS hi FROM v)
SELECT id, label, list_transform(pixels, lambda x: CASE WHEN r.hi = r.lo THEN 0.0
       ELSE (x::DOUBLE - r.lo) / (r.hi - r.lo) END) AS pixels FROM v, r"""

VECTOR_STATS_SQL = """WITH e AS (SELECT unnest(pixels)::DOUBLE AS x FROM images WHERE pixels IS NOT NULL)
SELECT (SELECT count(*) FROM images)::BIGINT AS n_rows,
       (SELECT count(*) FROM images WHERE pixels IS NULL)::BIGINT AS n_null,
       (SELECT min(len(pixels)) FROM images)::INT AS min_len,
       (SELECT max(len(pixels)) FROM images)::INT AS max_len,
       (SELECT count(DISTINCT label) FROM images)::BIGINT AS n_labels,
       (SELECT count(*) FROM e)::BIGINT AS n_values,
       (SELECT min(x) FROM e) AS min, (SELECT max(x) FROM e) AS max,
       (SELECT avg(x) FROM e) AS mean, (SELECT stddev_pop(x) FROM e) AS std"""
