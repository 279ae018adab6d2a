"""Readers and small column operators: exact round trips on rows built here."""

import os
import tempfile

import numpy as np
import pandas as pd
import pytest

from ridgeline.operators.cleaning import cast_int
from ridgeline.sources.tables import read_wide_vectors


def test_wide_csv_round_trip(spark):
    rng = np.random.default_rng(1)
    pix = rng.integers(0, 256, size=(30, 16)).astype(float)
    pdf = pd.DataFrame(pix, columns=[f"p{i}" for i in range(16)])
    pdf.insert(0, "label", rng.integers(0, 10, 30))
    pdf = pd.concat([pdf, pdf.iloc[:2]])          # two exact repeats
    folder = tempfile.mkdtemp(prefix="wide-")
    path = os.path.join(folder, "part.csv")
    pdf.to_csv(path, index=False)
    got = read_wide_vectors(spark, folder, 16).toPandas()
    assert len(got) == 32 and got.id.nunique() == 30
    back = np.stack(got.pixels.to_numpy())
    assert sorted(map(tuple, back)) == sorted(map(tuple, pdf.iloc[:, 1:].to_numpy()))


def test_cast_int_truncates_and_skips_absent(spark):
    df = spark.createDataFrame([(1.9, -1.9, None)], "a double, b double, c double")
    r = cast_int(df, ["a", "b", "c", "missing"]).first()
    assert (r.a, r.b, r.c) == (1, -1, None)
