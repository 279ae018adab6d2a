"""Imputation: train mean and mode, k-nearest neighbours, and model-based fills."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.operators.base import StateModel
from ridgeline.operators.neighbours import knn
from ridgeline.operators.profile import text_modes
from ridgeline.operators.scaling import ColumnScaler


class MeanModeModel(StateModel):
    """Fills numbers with their train mean and text with its train mode."""

    def apply(self, df: DataFrame) -> DataFrame:
        s = self.fitted
        fills = {}
        for c, v in {**s["means"], **s["modes"]}.items():
            if c in df.columns and v is not None:
                fills[c] = F.coalesce(F.col(c), F.lit(v))
        return df.withColumns(fills)


def fit_mean_mode(df: DataFrame, numeric: list[str], text: list[str]) -> MeanModeModel:
    """Means of non-null numbers and the most frequent texts (smallest on ties)."""
    row = df.agg(*[F.avg(c).alias(f"m_{c}") for c in numeric]).first() if numeric else {}
    return MeanModeModel({"means": {c: row[f"m_{c}"] for c in numeric},
                          "modes": text_modes(df, text)})


def knn_fill_values(prefilled: DataFrame, missing_flags: DataFrame, columns: list[str],
                    key: str = "id", k: int = 5, reference: DataFrame | None = None) -> DataFrame:
    """(key, column_name, value): for every originally missing cell, the mean of that
    column over the row's k nearest reference rows.

    Distance is Euclidean over ``columns`` z-scored by the reference's mean and sample
    deviation; a row is never its own neighbour; ties go to the smaller id. A column without
    any reference value has no part in the distance and gets no fills.
    ``missing_flags`` holds ``key`` and a boolean ``<column>__missing`` per column.
    """
    ref = reference if reference is not None else prefilled
    sc = ColumnScaler(zscore=columns).fit(ref)
    zq = sc.apply(prefilled.select(key, *columns))
    zr = sc.apply(ref.select(key, *columns))
    flags = [f"{c}__missing" for c in columns]
    any_missing = F.lit(False)
    for f in flags:
        any_missing = any_missing | F.col(f)
    queries = zq.join(missing_flags.filter(any_missing).select(key), key, "left_semi")
    known = [c for c in columns if sc.fitted["columns"][c]["mean"] is not None]
    nn = knn(queries, zr, key, known, k)
    vals = nn.join(ref.select(F.col(key).alias("ref_id"), *columns), "ref_id")
    means = vals.groupBy(F.col("query_id").alias(key)).agg(*[F.avg(c).alias(c) for c in columns])
    j = means.join(missing_flags, key)
    long = j.select(key, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"),
                 F.col(f"{c}__missing").alias("_m")) for c in columns])).alias("_s"))
    return long.select(key, "_s.*").filter("_m AND value IS NOT NULL").drop("_m")


def missing_flags(df: DataFrame, columns: list[str], key: str = "id") -> DataFrame:
    return df.select(key, *[F.col(c).isNull().alias(f"{c}__missing") for c in columns])


def apply_fills(df: DataFrame, fills: DataFrame, columns: list[str], key: str = "id",
                count_col: str | None = None) -> DataFrame:
    """Replace cells with the long-form fills (key, column_name, value)."""
    wide = fills.groupBy(key).agg(*[F.first(F.when(F.col("column_name") == c, F.col("value")),
                                            ignorenulls=True).alias(f"_f_{c}") for c in columns],
                                  F.count(F.lit(1)).alias("_nf"))
    j = df.join(wide, key, "left")
    out = {c: F.coalesce(F.col(f"_f_{c}"), F.col(c)) for c in columns}
    if count_col:
        out[count_col] = F.coalesce(F.col("_nf"), F.lit(0)).cast("int")
    return j.withColumns(out).drop(*[f"_f_{c}" for c in columns], "_nf")
