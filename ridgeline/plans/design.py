"""The price model's design matrix with all derived features, and lasso selection among them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.operators import features as feat
from ridgeline.operators.lasso import lasso_path as fit_path
from ridgeline.operators.lasso import mean_squared_error, moment_matrices
from ridgeline.operators.quantiles import exact_quantile_values, exact_quantiles
from ridgeline.plans.common import listings, period
from ridgeline.plans.listings import CITY_CENTRES
from ridgeline.session import run_dir
from ridgeline.sources.tables import read_written, write_table

FEATURES = ["area_m2", "is_house", "age", "rooms", "cluster_id", "dist_km", "is_near_centroid", "is_new",
            "is_big", "is_new_relative", "m2_per_room", "room_density", "distance_per_age",
            "rooms_distance_interaction", "rooms_age_interaction", "log_area_plus_1", "log_m2_per_room",
            "age_2", "area_2", "distance_to_center_2"]
FLAGS = ["is_house", "cluster_id", "is_near_centroid", "is_big", "is_new_relative", "is_new"]
ZSCORE = ["age", "rooms", "log_area_plus_1", "room_density"]
PENALTIES = [10.0 ** (-6 + 6.5 * j / 99) for j in range(100)]


def price_design(spark: SparkSession, root: str) -> DataFrame:
    """Listings with age, rooms and price: id, split, price and every derived feature.

    Medians and clipping bounds come from the cleaned listings of the train period, also
    those that lack a value elsewhere.
    """
    centre = feat.nearest_centre("lat", "lon", CITY_CENTRES)
    area, rooms, age, dist = map(F.col, ("area_m2", "rooms", "age", "dist_km"))
    d = listings(spark, root).select(
        "id", "district", "area_m2", "is_house", "age", "rooms", "price", period().alias("split"),
        centre["cluster_id"].alias("cluster_id"), centre["dist_km"].alias("dist_km"),
        (area / (rooms + feat.EPS)).alias("m2_per_room"))
    out = run_dir(spark, "price_design")
    d = read_written(spark, write_table(d, f"{out}/listings"), schema=d.schema)
    train = d.filter(F.col("split") == "train")
    big, near = (exact_quantile_values(train, c, [0.5])[0] for c in ("area_m2", "dist_km"))
    low, high = exact_quantile_values(train, "m2_per_room", [0.01, 0.99])
    usual_age = exact_quantiles(train, "age", [0.5], by=["district"]).withColumnRenamed("q0", "usual_age")

    def flag(condition: Column) -> Column:
        return F.coalesce(condition.cast("int"), F.lit(0))

    clipped = F.least(F.greatest("m2_per_room", F.lit(low)), F.lit(high))
    return (d.dropna(subset=["age", "rooms", "price"]).join(usual_age, "district", "left")
            .withColumn("m2_per_room", clipped)
            .withColumns({
                "is_near_centroid": flag(dist < F.lit(near)), "is_big": flag(area > F.lit(big)),
                "is_new": flag(age <= 5), "is_new_relative": flag(age < F.col("usual_age")),
                "room_density": rooms / F.sqrt(area + feat.EPS), "distance_per_age": dist / (age + feat.EPS),
                "rooms_distance_interaction": rooms * dist, "rooms_age_interaction": rooms * age,
                "log_area_plus_1": F.log(area + 1), "log_m2_per_room": F.log(F.col("m2_per_room") + 1),
                "age_2": age * age, "area_2": area * area, "distance_to_center_2": dist * dist})
            .select("id", "split", "price", *FEATURES))


def design_vector(df: DataFrame, names: list[str]) -> Column:
    """[1, features…] in the order of ``names``; a name that ``df`` lacks is an error."""
    return F.array(F.lit(1.0), *[df[n].cast("double") for n in names])


def select_features(spark: SparkSession, root: str) -> DataFrame:
    """Design matrix of the price model: 1 and twenty unscaled features for every listing."""
    d = price_design(spark, root)
    return d.select("id", "split", design_vector(d, FEATURES).alias("features"))


def scaled_design(d: DataFrame) -> DataFrame:
    """Features and price scaled by their train rows; 0/1 columns stay, constants become 0.

    Age, rooms, log area and room density are z-scores (population deviation), the others
    run from 0 to 1.
    """
    named = [c for c in [*FEATURES, "price"] if c not in FLAGS]
    s = d.filter(F.col("split") == "train").agg(*[f(c).alias(f"{k}_{c}") for c in named for k, f in (
        ("min", F.min), ("max", F.max), ("avg", F.avg), ("dev", F.stddev_pop))]).first()

    def scale(c: str) -> Column:
        start, span = (s[f"avg_{c}"], s[f"dev_{c}"]) if c in ZSCORE else (
            s[f"min_{c}"], (s[f"max_{c}"] or 0.0) - (s[f"min_{c}"] or 0.0))
        return (F.col(c) - start) / span if s[f"min_{c}"] != s[f"max_{c}"] else F.lit(0.0)

    return d.withColumns({c: scale(c) for c in named})


def lasso_path(spark: SparkSession, root: str) -> DataFrame:
    """Lasso coefficients of scaled price over 100 penalties and the one that validates best.

    One row per penalty and term with the penalty's mean squared error on the validation
    period. Without train rows the result is empty.
    """
    moments = moment_matrices(scaled_design(price_design(spark, root)), [*FEATURES, "price"], "split")
    schema = ("j int, lambda double, term string, coefficient double, val_mse double, is_best boolean")
    if "train" not in moments:
        return spark.createDataFrame([], schema)
    path = fit_path(moments["train"], PENALTIES)
    errors = [mean_squared_error(moments["validation"], w) if "validation" in moments else None for w in path]
    best = int(np.argmin(errors)) if "validation" in moments else None
    return spark.createDataFrame([(j, PENALTIES[j], term, float(x), errors[j], j == best)
                                  for j, w in enumerate(path) for term, x in zip(["intercept", *FEATURES], w)],
                                 schema)
