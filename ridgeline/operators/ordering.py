"""Exact, distributed ranking.

A global ``row_number`` over an unpartitioned window sends every row to one task. The
rank here is exact but parallel: rows are cut into buckets that preserve the order
(a uniform hash cut into equal slices, or value ranges from approximate quantiles),
bucket sizes are counted (a small aggregate), each bucket's offset is the running sum
of the sizes before it, and rows are numbered inside their bucket only. Buckets are
sized from the row count, so no bucket outgrows one task, and a hot group is spread over
many buckets instead of landing in one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 200_000
MAX_BUCKETS = 1 << 16
_BROADCAST_ROWS = 2_000_000
# Most quantile edges (over all large groups) that a running sum broadcasts.
EDGE_BUDGET = 2_000_000


def _n_buckets(n: int, rows_per_bucket: int) -> int:
    return max(1, min(MAX_BUCKETS, math.ceil(n / rows_per_bucket)))


def rank_by_uniform(df: DataFrame, u: str, tie: str, by: list[str] | None = None,
                    out: str = "rank", rows_per_bucket: int = ROWS_PER_BUCKET,
                    with_group_size: str | None = None) -> DataFrame:
    """Add ``out``: 0-based position of each row ordered by (``u``, ``tie``) within ``by``.

    ``u`` must be a column of values in [0, 1) (for instance ``uniform``); it is cut into
    equal slices, so slice sizes are balanced whatever the keys. With
    ``with_group_size`` the size of the row's group is added under that name.
    """
    by = list(by or [])
    n = df.count()
    b = _n_buckets(n, rows_per_bucket)
    d = df.withColumn("_bk", F.least(F.floor(F.col(u) * F.lit(b)).cast("int"), F.lit(b - 1)))
    return _rank_in_buckets(d, F.col(u), F.col(tie), by, out, b, with_group_size)


def rank_by_value(df: DataFrame, value: str, tie: str, by: list[str] | None = None,
                  out: str = "rank", rows_per_bucket: int = ROWS_PER_BUCKET,
                  with_group_size: str | None = None) -> DataFrame:
    """As ``rank_by_uniform`` but ordered by an arbitrary numeric column.

    Bucket edges come from approximate quantiles of ``value``; the rank stays exact
    because every row of a bucket sorts before every row of the next.
    """
    by = list(by or [])
    n = df.count()
    b = _n_buckets(n, rows_per_bucket)
    if b == 1:
        d = df.withColumn("_bk", F.lit(0))
    else:
        probs = [i / b for i in range(1, b)]
        edges = sorted(set(x for x in df.approxQuantile(value, probs, 1.0 / (4 * b))
                           if x is not None))
        arr = F.array(*[F.lit(float(e)) for e in edges])
        # number of edges strictly below the value = bucket index
        d = df.withColumn("_bk", F.size(F.filter(arr, lambda e: e < F.col(value))))
        b = len(edges) + 1
    return _rank_in_buckets(d, F.col(value), F.col(tie), by, out, b, with_group_size)


def _rank_in_buckets(d: DataFrame, order: Column, tie: Column, by: list[str], out: str,
                     b: int, with_group_size: str | None) -> DataFrame:
    counts = d.groupBy(*by, "_bk").agg(F.count(F.lit(1)).alias("_cnt"))
    # The offsets are a running sum over at most MAX_BUCKETS bucket counts per group; a
    # constant key stands in for an empty grouping.
    keys = by or ["_all"]
    if not by:
        counts = counts.withColumn("_all", F.lit(0))
    w = Window.partitionBy(*keys).orderBy("_bk")
    offs = counts.select(*by, "_bk",
                         F.coalesce(F.sum("_cnt").over(
                             w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
                         .alias("_off"),
                         F.sum("_cnt").over(Window.partitionBy(*keys)).alias("_gsize"))
    # At most MAX_BUCKETS rows per group; broadcast only when the group count is known
    # to be small enough.
    n_groups = 1 if not by else counts.select(*by).distinct().count()
    if n_groups * b <= _BROADCAST_ROWS:
        offs = F.broadcast(offs)
    joined = d.join(offs, on=[*by, "_bk"], how="inner")
    rn = F.row_number().over(Window.partitionBy(*by, "_bk").orderBy(order, tie))
    res = joined.withColumn(out, (F.col("_off") + rn - 1).cast("long"))
    if with_group_size:
        res = res.withColumnRenamed("_gsize", with_group_size)
    else:
        res = res.drop("_gsize")
    return res.drop("_bk", "_off")


def running_sum(df: DataFrame, by: list[str], order: str, cols: list[str], prefix: str = "_c",
                rows_per_bucket: int = ROWS_PER_BUCKET, max_rows: int | None = None) -> DataFrame:
    """Add ``<prefix><c>``: the sum of ``c`` over rows of the same group whose ``order``
    value is at most this row's (ties included), for every column ``c`` of ``cols``.

    Groups up to ``rows_per_bucket`` rows are summed by one window each. Larger groups
    (there are at most n / rows_per_bucket of them) are cut into value ranges at
    approximate quantiles of ``order``; each range is summed on its own and shifted by
    the totals of the ranges before it, so a group with many values is spread over many
    tasks and the sums stay exact. ``max_rows``, an upper bound on the row count, skips
    the size check when it shows that no group can be large.
    """
    names = {c: f"{prefix}{c}" for c in cols}
    plain = Window.partitionBy(*by).orderBy(order).rangeBetween(Window.unboundedPreceding, 0)
    if max_rows is not None and max_rows <= rows_per_bucket:
        return df.withColumns({names[c]: F.sum(c).over(plain) for c in cols})
    sizes = df.groupBy(*by).agg(F.count(F.lit(1)).alias("_gn"))
    big_sizes = sizes.filter(F.col("_gn") > rows_per_bucket)
    stat = big_sizes.agg(F.count(F.lit(1)).alias("k"), F.max("_gn").alias("m")).first()
    if not stat["k"]:
        return df.withColumns({names[c]: F.sum(c).over(plain) for c in cols})
    # One edge list per large group, all of the same length, within a fixed budget of
    # broadcast values.
    b = max(2, min(MAX_BUCKETS, math.ceil(stat["m"] / rows_per_bucket),
                   EDGE_BUDGET // stat["k"]))
    probs = [i / b for i in range(1, b)]
    big_keys = big_sizes.select(*by)
    edges = (df.join(F.broadcast(big_keys), on=by, how="left_semi").groupBy(*by)
             .agg(F.percentile_approx(F.col(order).cast("double"), probs,
                                      max(10_000, 4 * b)).alias("_edges")))
    d = (df.join(F.broadcast(edges), on=by, how="left")
         .withColumn("_bk", F.coalesce(F.size(F.filter("_edges", lambda e: e < F.col(order))),
                                       F.lit(0)))
         .drop("_edges"))
    tot = d.groupBy(*by, "_bk").agg(*[F.sum(c).alias(f"_bt_{c}") for c in cols])
    before = Window.partitionBy(*by).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    offs = tot.select(*by, "_bk", *[F.coalesce(F.sum(f"_bt_{c}").over(before), F.lit(0))
                                    .alias(f"_off_{c}") for c in cols])
    d = d.join(offs, on=[*by, "_bk"], how="inner")
    w = Window.partitionBy(*by, "_bk").orderBy(order).rangeBetween(Window.unboundedPreceding, 0)
    d = d.withColumns({names[c]: F.col(f"_off_{c}") + F.sum(c).over(w) for c in cols})
    return d.drop("_bk", *[f"_off_{c}" for c in cols])
