"""Streams resume after a stop without losing or repeating rows, and end equal to the
batch jobs."""

import os
import tempfile

from pyspark.sql import functions as F

from ridgeline.operators.cleaning import clean_listings
from ridgeline.sources.tables import read_table
from ridgeline.streaming import jobs


def _chunks(spark, root, folder, parts):
    """Write the listings as several files, in arrival order, repeats included."""
    d = read_table(spark, root, "dwellings", nan_as_null=False)
    d = d.withColumn("_part", (F.abs(F.xxhash64("id", "listed_at")) % parts).cast("int"))
    paths = []
    for p in range(parts):
        path = os.path.join(folder, f"part-{p}")
        d.filter(F.col("_part") == p).drop("_part").write.parquet(path)
        paths.append(path)
    return paths


def test_ingest_survives_restart(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    work = tempfile.mkdtemp(prefix="stream-test-")
    src, out = os.path.join(work, "in"), os.path.join(work, "out")
    os.makedirs(src)
    staged = _chunks(spark, root, os.path.join(work, "staged"), 4)
    for i, path in enumerate(staged):
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                os.link(os.path.join(path, f), os.path.join(src, f"{i}-{f}"))
        # one run per arrival: each run stops after the input present, then resumes
        jobs.ingest_listings(spark, src, out, max_files_per_trigger=1)
    got = jobs.read_clean_listings(spark, out).toPandas().sort_values("id")
    want, _ = clean_listings(read_table(spark, root, "dwellings"))
    want = want.toPandas().sort_values("id")
    assert got.id.is_unique
    assert list(got.id) == list(want.id)
    assert (got.area_m2.values - want.area_m2.values == 0).all()


def test_profile_stream_equals_batch(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    out = tempfile.mkdtemp(prefix="profile-test-")
    jobs.profile_listings(spark, os.path.join(root, "dwellings.parquet"), out)
    got = spark.read.parquet(os.path.join(out, "profile")).toPandas().set_index("column_name")
    raw = read_table(spark, root, "dwellings").toPandas()
    assert (got.total_rows == len(raw)).all()
    for c in raw.columns:
        assert got.loc[c, "null_count"] == raw[c].isna().sum()
