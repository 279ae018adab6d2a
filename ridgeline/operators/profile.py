"""Profiling aggregates: missing values, repeats, ranges, balance, statistics, correlation,
histograms and densities.

Each operator is one or two aggregate jobs whose results are small (one row per column,
class, bin or grid point). Wide reports are computed as a single ``agg`` with one
expression per column and then unpivoted, so a table is scanned once however many
columns it has.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridgeline.session import ship_package


def _unpivot(row_df: DataFrame, names: list[str], fields: list[str], name_col: str = "column_name"
             ) -> DataFrame:
    """Turn a one-row frame with columns ``<field>__<name>`` into one row per name."""
    structs = [F.struct(F.lit(n).alias(name_col),
                        *[F.col(f"`{f}__{n}`").alias(f) for f in fields]) for n in names]
    return row_df.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")


def missing_profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Null count and percentage of all rows per column, largest count first."""
    cols = columns or df.columns
    row = df.agg(F.count(F.lit(1)).alias("_total"),
                 *[F.count_if(F.col(c).isNull()).alias(f"n__{c}") for c in cols]).first()
    total = row["_total"]
    rows = [(c, int(row[f"n__{c}"]), (100.0 * row[f"n__{c}"] / total) if total else 0.0)
            for c in cols]
    rows.sort(key=lambda t: (-t[1], t[0]))
    return df.sparkSession.createDataFrame(
        rows, "column_name string, null_count bigint, null_pct double")


def duplicate_count(df: DataFrame, name: str) -> DataFrame:
    """Total rows and rows equal in every column to an earlier row (nulls equal)."""
    g = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return g.agg(F.lit(name).alias("table_name"),
                 F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("total_rows"),
                 F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("duplicate_rows"))


def feature_ranges(df: DataFrame, columns: list[str], cat_threshold: int = 10) -> DataFrame:
    """Sorted distinct values of categorical columns, min and max of numeric ones.

    A column is categorical when it holds strings or at most ``cat_threshold`` distinct
    non-null values. The exact distinct values are only gathered for columns whose
    approximate distinct count is low, so a high-cardinality column never builds a set.
    """
    types = dict(df.dtypes)
    numeric = [c for c in columns if types[c] != "string"]
    first = df.agg(*[F.approx_count_distinct(c).alias(f"a__{c}") for c in columns],
                   *[F.min(c).cast("double").alias(f"mn__{c}") for c in numeric],
                   *[F.max(c).cast("double").alias(f"mx__{c}") for c in numeric]).first()
    # the sketch error is far below the margin, so larger columns cannot be categorical
    candidates = [c for c in numeric if first[f"a__{c}"] <= 4 * cat_threshold + 10]
    texts = [c for c in columns if types[c] == "string"]
    sets = {c: [] for c in texts}
    if texts:
        found = text_values(df, texts).groupBy("column_name").agg(F.sort_array(F.collect_list("value")))
        sets |= {r[0]: r[1] for r in found.collect()}
    if candidates:
        srow = df.agg(*[F.array_sort(F.collect_set(F.col(c))).alias(c) for c in candidates]).first()
        sets |= {c: srow[c] for c in candidates}
    rows = []
    for c in columns:
        is_cat = types[c] == "string" or (c in sets and len(sets[c]) <= cat_threshold)
        if is_cat:
            vals = sets[c]
            rendered = [v if isinstance(v, str) else _render_number(v) for v in vals]
            rows.append((c, "categorical", rendered, None, None))
        else:
            rows.append((c, "numeric", None, first[f"mn__{c}"], first[f"mx__{c}"]))
    schema = T.StructType([T.StructField("column_name", T.StringType()),
                           T.StructField("kind", T.StringType()),
                           T.StructField("values", T.ArrayType(T.StringType())),
                           T.StructField("min", T.DoubleType()),
                           T.StructField("max", T.DoubleType())])
    return df.sparkSession.createDataFrame(rows, schema)


def _render_number(v) -> str:
    if isinstance(v, float):
        return repr(v)
    return str(v)


def range_violations(df: DataFrame, rules: dict[str, tuple[float, float | None]]) -> DataFrame:
    """Checked and violating (strictly outside the range) non-null values per rule."""
    aggs = []
    for c, (lo, hi) in rules.items():
        out = F.col(c) < F.lit(lo)
        if hi is not None:
            out = out | (F.col(c) > F.lit(hi))
        aggs += [F.count(F.col(c)).alias(f"checked__{c}"),
                 F.count_if(F.col(c).isNotNull() & out).alias(f"violations__{c}")]
    row = df.agg(*aggs)
    names = list(rules)
    res = _unpivot(row, names, ["checked", "violations"])
    spark = df.sparkSession
    bounds = spark.createDataFrame([(c, lo, hi) for c, (lo, hi) in rules.items()],
                                   "column_name string, low double, high double")
    return (res.join(F.broadcast(bounds), "column_name")
            .select("column_name", "low", "high", F.col("checked").cast("long").alias("checked"),
                    F.col("violations").cast("long").alias("violations"),
                    F.try_divide(F.col("violations").cast("double"), F.col("checked"))
                    .alias("share")))


def class_balance(df: DataFrame, target: str) -> DataFrame:
    """Rows per non-null class and their share of all rows (nulls in the denominator)."""
    counts = df.groupBy(target).agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    return (counts.withColumn("pct", F.col("count") * F.lit(100.0) / total)
            .filter(F.col(target).isNotNull())
            .select(target, F.col("count").cast("long").alias("count"), "pct"))


def text_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value, n): how often every non-null text occurs, summed before the shuffle."""
    texts = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    return (df.select(F.explode(texts).alias("t")).select("t.*").filter(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))


def text_modes(df: DataFrame, columns: list[str]) -> dict[str, str | None]:
    """The most frequent text of each column, the smallest by code point on ties."""
    if not columns:
        return {}
    modes = text_values(df, columns).groupBy("column_name").agg(F.min_by("value", F.struct(-F.col("n"), "value")))
    return {c: None for c in columns} | {r[0]: r[1] for r in modes.collect()}


def column_stats(df: DataFrame, numeric: list[str], text: list[str]) -> DataFrame:
    """Mean, sample deviation, min and max of numeric columns; mode of text columns.

    The mode is the most frequent non-null value, the smallest by code point on ties.
    """
    aggs, modes = [], text_modes(df, text)
    for c in numeric:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"mean__{c}"), F.stddev_samp(x).alias(f"std__{c}"),
                 F.min(x).alias(f"min__{c}"), F.max(x).alias(f"max__{c}"),
                 F.lit(None).cast("string").alias(f"mode__{c}")]
    for c in text:
        aggs += [F.lit(None).cast("double").alias(f"{k}__{c}") for k in ("mean", "std", "min", "max")]
        aggs.append(F.lit(modes[c]).cast("string").alias(f"mode__{c}"))
    row = df.agg(*aggs)
    return _unpivot(row, numeric + text, ["mean", "std", "min", "max", "mode"])


def vector_stats(df: DataFrame, vec: str = "pixels", label: str = "label") -> DataFrame:
    """Shape, distinct labels and element statistics over all non-null arrays."""
    v = F.col(vec)
    dbl = F.transform(v, lambda e: e.cast("double"))
    row_sum = F.aggregate(dbl, F.lit(0.0), lambda a, e: a + e)
    row_sq = F.aggregate(dbl, F.lit(0.0), lambda a, e: a + e * e)
    per = df.select(v.isNull().alias("_null"), F.size(v).alias("_len"),
                    F.array_min(dbl).alias("_mn"), F.array_max(dbl).alias("_mx"),
                    row_sum.alias("_s"), row_sq.alias("_q"), F.col(label).alias("_lab"),
                    F.when(v.isNotNull(), F.size(v)).alias("_n"))
    agg = per.agg(F.count(F.lit(1)).alias("n_rows"),
                  F.count_if("_null").alias("n_null"),
                  F.min(F.when(~F.col("_null"), F.col("_len"))).cast("int").alias("min_len"),
                  F.max(F.when(~F.col("_null"), F.col("_len"))).cast("int").alias("max_len"),
                  F.count_distinct("_lab").alias("n_labels"),
                  F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("n_values"),
                  F.min("_mn").alias("min"), F.max("_mx").alias("max"),
                  F.sum("_s").alias("_s"), F.sum("_q").alias("_q"))
    mean = F.try_divide(F.col("_s"), F.col("n_values"))
    var = F.try_divide(F.col("_q"), F.col("n_values")) - mean * mean
    return agg.select("n_rows", F.col("n_null").cast("long").alias("n_null"), "min_len", "max_len",
                      F.col("n_labels").cast("long").alias("n_labels"), "n_values", "min", "max",
                      mean.alias("mean"), F.sqrt(F.greatest(var, F.lit(0.0))).alias("std"))


def _pair_corr(a: str, b: str) -> list[Column]:
    both = F.col(a).isNotNull() & F.col(b).isNotNull()
    xa = F.when(both, F.col(a).cast("double"))
    xb = F.when(both, F.col(b).cast("double"))
    return [F.count_if(both).alias(f"n__{a}|{b}"), F.covar_samp(xa, xb).alias(f"cov__{a}|{b}"),
            F.var_samp(xa).alias(f"va__{a}|{b}"), F.var_samp(xb).alias(f"vb__{a}|{b}")]


def _corr_value(row, a: str, b: str) -> float | None:
    n, cov = row[f"n__{a}|{b}"], row[f"cov__{a}|{b}"]
    va, vb = row[f"va__{a}|{b}"], row[f"vb__{a}|{b}"]
    if n is None or n < 2 or not va or not vb or va <= 0 or vb <= 0:
        return None
    if a == b:
        return 1.0
    r = cov / (va * vb) ** 0.5
    return max(-1.0, min(1.0, r))


def correlations(df: DataFrame, pairs: list[tuple[str, str]]) -> dict[tuple[str, str], float | None]:
    """Pearson r of each pair over pairwise-complete rows, in one aggregate pass.

    Central moments are accumulated by Spark's numerically stable aggregates; a pair
    with fewer than two complete rows or a constant side has no correlation.
    """
    aggs = [e for a, b in pairs for e in _pair_corr(a, b)]
    row = df.agg(*aggs).first()
    return {(a, b): _corr_value(row, a, b) for a, b in pairs}


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    pairs = list(combinations_with_replacement(columns, 2))
    r = correlations(df, pairs)
    rows = []
    for a in columns:
        for b in columns:
            rows.append((a, b, r.get((a, b), r.get((b, a)))))
    return df.sparkSession.createDataFrame(rows, "col_a string, col_b string, r double")


def target_correlation(df: DataFrame, columns: list[str], target: str) -> DataFrame:
    """r of each column with the target; ``rank_abs`` 1 for the smallest |r|, nulls last."""
    r = correlations(df, [(c, target) for c in columns])
    rows = [(c, r[(c, target)]) for c in columns]
    keyed = sorted(rows, key=lambda t: (t[1] is None, abs(t[1]) if t[1] is not None else 0.0, t[0]))
    ranks = {c: i + 1 for i, (c, _) in enumerate(keyed)}
    return df.sparkSession.createDataFrame([(c, v, ranks[c]) for c, v in rows],
                                           "column_name string, r double, rank_abs int")


def categorical_correlation(df: DataFrame, columns: list[str], target: str) -> DataFrame:
    """Strongest |r| between the target and a level indicator of each text column.

    Counts per (column, level) come from one grouped aggregate; r of a 0/1 indicator
    with the target follows from those counts (point-biserial form). The alphabetically
    first level of each column is dropped, as in dummy coding.
    """
    y = F.col(target).cast("double")
    tot = df.agg(F.count(F.lit(1)).alias("n"), F.sum(y).alias("sy"),
                 F.sum(y * y).alias("syy")).first()
    n, sy, syy = (F.lit(float(tot["n"] or 0)), F.lit(float(tot["sy"] or 0.0)),
                  F.lit(float(tot["syy"] or 0.0)))
    stacked = df.select(y.alias("_y"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("level")) for c in columns]))
        .alias("_s")).select("_y", "_s.*").filter(F.col("level").isNotNull())
    lv = stacked.groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("n1"),
                                                      F.sum("_y").alias("s1"))
    first = Window.partitionBy("column_name").orderBy("level")
    lv = lv.withColumn("_pos", F.row_number().over(first)).filter(F.col("_pos") > 1)
    num = n * F.col("s1") - F.col("n1") * sy
    den = F.sqrt((n * F.col("n1") - F.col("n1") * F.col("n1")) * (n * syy - sy * sy))
    scored = lv.withColumn("r", F.when(den > 0, num / den))
    best = scored.groupBy("column_name").agg(
        F.min_by(F.struct("level", "r"),
                 F.struct(F.when(F.col("r").isNull(), 1).otherwise(0),
                          -F.abs(F.col("r")), F.col("level"))).alias("b"))
    best = best.select("column_name", F.col("b.level").alias("best_level"),
                       F.col("b.r").alias("best_r"))
    order = Window.partitionBy().orderBy(F.col("best_r").isNull(), F.desc(F.abs("best_r")),
                                        "column_name")
    return best.withColumn("is_best", F.row_number().over(order) == 1)


def equal_width_bin(value: Column, lo: Column, width: Column, bins: int) -> Column:
    """The bin b from 1 on with lo + (b − 1)·width <= value < lo + b·width; the last one is closed.

    The division may round across an edge, so its result moves by one where the edges
    themselves say so.
    """
    b = F.floor((value - lo) / width).cast("int") + 1
    b = F.when(value < lo + (b - 1) * width, b - 1).when(value >= lo + b * width, b + 1).otherwise(b)
    return F.greatest(F.least(b, F.lit(bins)), F.lit(1))


def histogram(df: DataFrame, value: str, group: str, bins: int = 20) -> DataFrame:
    """Equal-width bin counts per group over the group's own range; max in the last bin."""
    d = df.filter(F.col(value).isNotNull())
    rng = d.groupBy(group).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    w = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    b = F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(
        equal_width_bin(F.col(value), F.col("_lo"), w, bins))
    # one row per group: small next to the data, joined back without a second shuffle
    binned = d.join(rng, group).withColumn("bin", b).withColumn("_w", w)
    return (binned.groupBy(group, "bin").agg(F.count(F.lit(1)).alias("count"),
                                             F.first("_lo").alias("_lo"), F.first("_w").alias("_w"))
            .select(group, F.col("bin").cast("int").alias("bin"),
                    (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("bin_lo"),
                    F.col("count").cast("long").alias("count")))


def density_curve(df: DataFrame, columns: list[str], group: str, points: int = 50) -> DataFrame:
    """Gaussian kernel density per (column, group) on a grid over the column's range.

    Bandwidth by Scott's rule from the group's sample deviation. Every task adds up the
    kernels of its values on the grids, so only columns × groups × points sums leave it.
    """
    d = df.filter(F.col(group).isNotNull())
    long = d.select(F.col(group), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v"))
        for c in columns])).alias("_s")).select(group, "_s.*").filter(F.col("v").isNotNull())
    grp = long.groupBy("column_name", group).agg(F.count(F.lit(1)).alias("_n"),
                                                  F.stddev_samp("v").alias("_sd"))
    rng = long.groupBy("column_name").agg(F.min("v").alias("_lo"), F.max("v").alias("_hi"))
    params = (grp.join(rng, "column_name")
              .filter((F.col("_n") >= 2) & (F.col("_sd") > 0))
              .withColumn("_h", F.col("_sd") * F.pow(F.col("_n").cast("double"), F.lit(-0.2))))
    # columns × groups rows: bounded by the schema and the class count
    grids = [(r["column_name"], r[group], np.linspace(r["_lo"], r["_hi"], points), r["_h"], r["_n"])
             for r in params.collect()]

    def kernels(frames):
        sums = np.zeros((len(grids), points))
        for frame in frames:
            for i, (c, g, x, h, _) in enumerate(grids):
                v = frame.loc[frame[group] == g, c].dropna().to_numpy(dtype=float)
                sums[i] += np.exp(-0.5 * ((x[:, None] - v) / h) ** 2).sum(axis=1)
        i, at = np.indices(sums.shape)
        yield pd.DataFrame({"i": i.ravel(), "grid_index": at.ravel(), "total": sums.ravel()})

    ship_package(df.sparkSession)
    total = d.select(group, *columns).mapInPandas(kernels, "i int, grid_index int, total double") \
        .groupBy("i", "grid_index").agg(F.sum("total").alias("total"))
    rows = [(i, c, g, j, float(x[j]), float(n * h * np.sqrt(2 * np.pi)))
            for i, (c, g, x, h, n) in enumerate(grids) for j in range(points)]
    schema = T.StructType([T.StructField("i", T.IntegerType()), T.StructField("column_name", T.StringType()),
                           df.schema[group], T.StructField("grid_index", T.IntegerType()),
                           T.StructField("x", T.DoubleType()), T.StructField("scale", T.DoubleType())])
    return df.sparkSession.createDataFrame(rows, schema).join(total, ["i", "grid_index"]).select(
        "column_name", group, "grid_index", "x", (F.col("total") / F.col("scale")).alias("density"))


def pair_density(df: DataFrame, xcol: str, ycol: str, by: str, bins: int = 30) -> DataFrame:
    """2-D equal-width bin counts over the overall ranges, split by ``by``."""
    r = df.agg(F.min(xcol).alias("xl"), F.max(xcol).alias("xh"),
               F.min(ycol).alias("yl"), F.max(ycol).alias("yh")).first()

    def _bin(c, lo, hi):
        if lo is None or hi == lo:
            return F.lit(1)
        w = (hi - lo) / bins
        return equal_width_bin(F.col(c), F.lit(lo), F.lit(w), bins)
    return (df.select(F.col(by), _bin(xcol, r["xl"], r["xh"]).alias("xbin"),
                      _bin(ycol, r["yl"], r["yh"]).alias("ybin"))
            .groupBy(by, "xbin", "ybin").agg(F.count(F.lit(1)).cast("long").alias("count")))
