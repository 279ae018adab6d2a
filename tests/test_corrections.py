"""Edge cases of cleaning, binning, clustering and imputation jobs."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridgeline.operators import cluster, profile
from ridgeline.operators.cleaning import area_in_m2
from ridgeline.operators.components import connected_components
from ridgeline.plans import prices


@pytest.fixture
def root(data_dir):
    return f"{data_dir}/sf0.001"


def test_units_may_stand_between_any_white_space(spark):
    df = spark.createDataFrame([(10.0, "\tM2\n"), (10.0, " m2 "), (10.0, "acre")],
                               "area double, area_units string")
    assert [r[0] for r in df.select(area_in_m2()).collect()] == [10.0, 10.0, None]


def test_histogram_bins_hold_their_edges(spark):
    lo, hi, bins = 0.1, 0.8, 7
    w = (hi - lo) / bins
    edges = [lo + b * w for b in range(bins)] + [hi]
    df = spark.createDataFrame([(e,) for e in edges], "v double")
    b = profile.equal_width_bin(F.col("v"), F.lit(lo), F.lit(w), bins)
    assert [r[0] for r in df.select(b).collect()] == [*range(1, bins + 1), bins]


def test_components_of_long_chains_and_stars(spark):
    r = random.Random(2)
    names = r.sample(range(1000), 400)
    chain, star, loose = names[:200], names[200:390], names[390:]
    edges = list(zip(chain, chain[1:])) + [(star[0], s) for s in star[1:]] + [(5, 5)]
    nodes = spark.createDataFrame([(n,) for n in names], "node long")
    found = dict(map(tuple, connected_components(
        nodes, spark.createDataFrame(edges, "src long, dst long")).collect()))
    for group in (chain, star, *[[x] for x in loose]):
        assert {found[n] for n in group} == {min(group)}


def test_elbow_examples():
    assert cluster.elbow([1, 2, 3, 4, 5], [100, 40, 20, 19.5, 19.2]) == 4
    assert cluster.elbow([1, 2, 3, 4], [100, 60, 50, 42]) == 2


def test_column_differences_are_the_filled_values(spark, root):
    diff = prices.column_diff(spark, root).toPandas()
    assert diff["before"].isna().all()
    ages = prices.impute_by_regression(spark, root).filter("was_missing and age_filled is not null")
    rooms = prices.impute_by_classifier(spark, root).filter("was_missing")
    assert (diff["column_name"] == "age").sum() == ages.count()
    assert (diff["column_name"] == "rooms").sum() == rooms.count()
