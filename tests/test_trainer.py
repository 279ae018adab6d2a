"""Partition sums do not depend on the layout, and parameters shipped with a step come
back unchanged."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from ridgeline.operators.trainer import cached_matrices, matrix_sum, packed, partition_results, partition_sum


def test_partition_sum_is_layout_free(spark):
    pdf = pd.DataFrame({"x": np.arange(1000, dtype=float)})
    df = spark.createDataFrame(pdf)
    f = lambda p: np.array([p.x.sum(), (p.x ** 2).sum(), len(p)])
    a = partition_sum(df.repartition(1), f, 3)
    b = partition_sum(df.repartition(7), f, 3)
    assert np.allclose(a, b) and a[2] == 1000 and a[0] == pdf.x.sum()


def test_payload_and_tree_merge(spark):
    df = spark.createDataFrame(pd.DataFrame({"x": np.ones(50)})).repartition(5)
    w = np.arange(300, dtype=float)           # longer than the driver-merge threshold
    got = partition_sum(df, lambda p, v: v * len(p), 300, payload=w)
    assert np.allclose(got, w * 50)
    mx = partition_results(df, lambda p, v: v + len(p), 300, np.maximum, payload=w)
    largest = max(r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect())
    assert np.allclose(mx, w + largest)


def test_passes_start_no_task_for_nearly_empty_partitions(spark):
    df = spark.range(1000).selectExpr("cast(id as double) a", "cast(id % 3 as int) b").repartition(150).persist()
    few = spark.sparkContext.defaultParallelism
    assert packed(df).rdd.getNumPartitions() <= few
    cached, rows = cached_matrices(df)
    assert rows.getNumPartitions() <= few
    assert matrix_sum(rows, lambda m: m.sum(axis=0), 2).tolist() == [499500.0, 999.0]
    cached.unpersist()
    df.unpersist()
