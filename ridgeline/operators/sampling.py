"""Reproducible splits, samples, resampling and class weights.

Every choice is made from ``uniform(seed, salt, key)``, so a result depends only on the
keys and the seed: the same on any partitioning, file order or rerun. Exact sizes come
from the distributed exact rank; draws with replacement are generated with
``spark.range`` (distributed) and matched to ranked rows by an equi-join on
(class, position), so no class is ever gathered into one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.functions.random import uniform
from ridgeline.operators.ordering import rank_by_uniform

MAX_CLASSES = 10_000


def class_sizes(df: DataFrame, target: str) -> dict:
    """Row count per class; classification targets have few classes (checked)."""
    rows = (df.groupBy(target).agg(F.count(F.lit(1)).alias("n"))
            .limit(MAX_CLASSES + 1).collect())
    if len(rows) > MAX_CLASSES:
        raise ValueError(f"{target} has more than {MAX_CLASSES} classes")
    return {r[target]: r["n"] for r in rows}


def _lookup(values: dict, key: Column, cast: str = "double") -> Column:
    """Literal map lookup: a projection, no join."""
    if not values:
        return F.lit(None).cast(cast)
    m = F.create_map(*[x for k, v in values.items() for x in (F.lit(k), F.lit(v))])
    return m[key].cast(cast)


def seeded_rank(df: DataFrame, key: str = "id", seed: int = 42, salt: str = "order",
                by: list[str] | None = None, out: str = "rank",
                with_group_size: str | None = None) -> DataFrame:
    """Exact 0-based position in a seeded random order of the keys (within ``by``)."""
    d = df.withColumn("_u", uniform(seed, salt, key))
    return rank_by_uniform(d, "_u", key, by=by, out=out,
                           with_group_size=with_group_size).drop("_u")


def split_holdout(df: DataFrame, ratio: float = 0.2, seed: int = 42, key: str = "id",
                  rounding: str = "floor_train", names=("train", "test")) -> DataFrame:
    """Exact-size two-way split in column ``split``.

    ``rounding``: ``floor_train`` keeps floor((1 − ratio)·n) training rows;
    ``round_holdout`` holds out round(ratio·n); ``floor_holdout`` holds out floor(ratio·n).
    """
    r = seeded_rank(df, key, seed, "holdout", with_group_size="_n")
    n = F.col("_n").cast("double")
    if rounding == "floor_train":
        n_train = F.floor(F.lit(1.0 - ratio) * n)
    elif rounding == "round_holdout":
        n_train = F.col("_n") - F.round(F.lit(ratio) * n)
    else:
        n_train = F.col("_n") - F.floor(F.lit(ratio) * n)
    return (r.withColumn("split", F.when(F.col("rank") < n_train, F.lit(names[0]))
                         .otherwise(F.lit(names[1])))
            .drop("rank", "_n"))


def split_three_way(df: DataFrame, test: float = 0.2, val: float = 0.2, seed: int = 42,
                    key: str = "id") -> DataFrame:
    """Test first (floor(test·n)), then validation as floor(val·(n − n_test)); rest train."""
    r = seeded_rank(df, key, seed, "three_way", with_group_size="_n")
    n_test = F.floor(F.lit(test) * F.col("_n"))
    n_val = F.floor(F.lit(val) * (F.col("_n") - n_test))
    return (r.withColumn("split", F.when(F.col("rank") < n_test, F.lit("test"))
                         .when(F.col("rank") < n_test + n_val, F.lit("validation"))
                         .otherwise(F.lit("train")))
            .drop("rank", "_n"))


def holdout_n(df: DataFrame, n: int, seed: int = 42, key: str = "id") -> DataFrame:
    """Flag exactly min(n, rows) rows as held out."""
    r = seeded_rank(df, key, seed, "sample")
    return r.withColumn("held_out", F.col("rank") < F.lit(n)).drop("rank")


def sample_rows(df: DataFrame, n: int, seed: int = 42, key: str = "id") -> DataFrame:
    """Exactly min(n, rows) rows: the n smallest seeded hashes (planned as a top-k)."""
    return (df.withColumn("_u", uniform(seed, "sample", key))
            .orderBy("_u", key).limit(n).drop("_u"))


def kfold_assign(df: DataFrame, k: int = 5, seed: int = 42, key: str = "id",
                 order: str = "seeded") -> DataFrame:
    """Folds of floor(n/k) consecutive positions; the leftover rows join the last fold.

    ``order`` ``seeded`` shuffles by hash first; ``key`` keeps ascending key order.
    """
    if order == "seeded":
        r = seeded_rank(df, key, seed, "kfold", with_group_size="_n")
    else:
        from ridgeline.operators.ordering import rank_by_value
        r = rank_by_value(df, key, key, out="rank", with_group_size="_n")
    size = F.floor(F.col("_n") / F.lit(k))
    fold = F.when(size == 0, F.lit(k - 1)).otherwise(
        F.least(F.floor(F.col("rank") / size), F.lit(k - 1)))
    return r.withColumn("fold", fold.cast("int")).drop("rank", "_n")


def undersample(df: DataFrame, target: str, seed: int = 42, key: str = "id") -> DataFrame:
    """Exactly n_min distinct rows of every class."""
    sizes = class_sizes(df, target)
    n_min = min(sizes.values())
    r = seeded_rank(df, key, seed, "undersample", by=[target])
    return r.filter(F.col("rank") < n_min).drop("rank")


def _draws(df: DataFrame, target: str | None, per_class: dict, seed: int, salt: str,
           key: str) -> DataFrame:
    """``per_class[c]`` draws with replacement from each class, numbered 0..n−1."""
    spark = df.sparkSession
    classes = list(per_class)
    sizes = class_sizes(df, target) if target else {None: df.count()}
    ranked = seeded_rank(df, key, seed, salt + ":pos", by=[target] if target else None)
    width = max(per_class.values()) if per_class else 0
    total = width * len(classes)
    if total == 0:
        return ranked.limit(0).withColumn("draw", F.lit(0).cast("long")).drop("rank")
    g = spark.range(total)
    ci = (F.col("id") / F.lit(width)).cast("long")
    draw = F.col("id") % F.lit(width)
    g = g.select(ci.alias("_ci"), draw.alias("draw"))
    if target:
        idx = {i: c for i, c in enumerate(classes)}
        g = g.withColumn(target, _lookup(idx, F.col("_ci"), dict(df.dtypes)[target]))
        want = _lookup({c: per_class[c] for c in classes}, F.col(target), "long")
        have = _lookup({c: sizes[c] for c in classes}, F.col(target), "long")
    else:
        want = F.lit(per_class[None])
        have = F.lit(sizes[None])
    pos = F.floor(uniform(seed, salt, F.col("_ci"), F.col("draw")) * have).cast("long")
    g = g.filter(F.col("draw") < want).withColumn("rank", pos).drop("_ci")
    on = [target, "rank"] if target else ["rank"]
    return g.join(ranked, on=on, how="inner").drop("rank")


def oversample(df: DataFrame, target: str, seed: int = 42, key: str = "id") -> DataFrame:
    """n_max draws with replacement from every class, the majority included."""
    sizes = class_sizes(df, target)
    n_max = max(sizes.values())
    return _draws(df, target, {c: n_max for c in sizes}, seed, "oversample", key)


def bootstrap_sample(df: DataFrame, seed: int = 42, key: str = "id",
                     salt: str = "bootstrap") -> DataFrame:
    """Exactly n draws with replacement from n rows, numbered ``draw`` 0..n−1."""
    n = df.count()
    return _draws(df, None, {None: n}, seed, salt, key)


def cost_weights(df: DataFrame, target: str, weight: str = "weight") -> DataFrame:
    """n_max/n_min for rows of every class of minimum size, 1 otherwise."""
    sizes = class_sizes(df, target)
    n_max, n_min = max(sizes.values()), min(sizes.values())
    w = {c: (n_max / n_min if n == n_min else 1.0) for c, n in sizes.items()}
    return df.withColumn(weight, _lookup(w, F.col(target)))


def balanced_weights(df: DataFrame, target: str, weight: str = "weight") -> DataFrame:
    """n / (K · n_c), K the number of classes present."""
    sizes = class_sizes(df, target)
    n, k = sum(sizes.values()), len(sizes)
    w = {c: n / (k * nc) for c, nc in sizes.items()}
    return df.withColumn(weight, _lookup(w, F.col(target)))


def n_blocks(n: int, rows: int) -> int:
    return max(1, math.ceil(n / rows))
