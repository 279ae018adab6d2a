"""Inputs shared by the jobs: cleaned tables and the time-based design of the price model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.operators.cleaning import (clean_cells, clean_listings, null_out_of_range,
                                          range_rules, standardise_points, validate_images)
from ridgeline.sources.tables import MEASUREMENTS, SCHEMAS, read_table

# Period boundaries of the price model: train before the first, validation up to the second.
TRAIN_END = "2025-07-01 00:00:00"
VALIDATION_END = "2025-10-01 00:00:00"
SEED = 42


def ts_ntz(value: str) -> Column:
    return F.expr(f"TIMESTAMP_NTZ'{value}'")


def period(col: str = "listed_at") -> Column:
    c = F.col(col)
    return (F.when(c < ts_ntz(TRAIN_END), F.lit("train"))
            .when(c < ts_ntz(VALIDATION_END), F.lit("validation"))
            .otherwise(F.lit("test")))


def listings(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned listings: one row per id, valid units and areas, ``area_m2``."""
    clean, _ = clean_listings(read_table(spark, root, "dwellings"))
    return clean


def design_rows(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned listings with age, rooms and price present, labelled by period."""
    return (listings(spark, root).dropna(subset=["age", "rooms", "price"])
            .withColumn("period", period()))


def cell_rules(spark: SparkSession, root: str) -> dict:
    return range_rules(read_table(spark, root, "cell_ranges"),
                       [f.name for f in SCHEMAS["cell_samples"].fields])


def cells_distinct(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "cell_samples").dropDuplicates(["id"])


def cells_in_range(spark: SparkSession, root: str) -> DataFrame:
    """One row per id with out-of-range measurements nulled; text as stored."""
    return null_out_of_range(cells_distinct(spark, root), cell_rules(spark, root))


def cells_clean(spark: SparkSession, root: str) -> DataFrame:
    """Cell samples cleaned for modelling: ranges enforced, categories normalised."""
    return clean_cells(read_table(spark, root, "cell_samples"), cell_rules(spark, root))


def seasons(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "player_seasons").dropDuplicates(["id"])


def images_valid(spark: SparkSession, root: str, scale: float | None = 255.0) -> DataFrame:
    clean, _ = validate_images(read_table(spark, root, "images"), scale=scale)
    return clean


def unlabeled_valid(spark: SparkSession, root: str, scale: float | None = 255.0):
    return validate_images(read_table(spark, root, "unlabeled_images"), scale=scale, dedup=False)


def points_std(spark: SparkSession, root: str) -> DataFrame:
    return standardise_points(read_table(spark, root, "points"))


MEASURES = list(MEASUREMENTS)
