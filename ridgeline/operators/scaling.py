"""Scalers fitted on training rows and applied as literal column expressions.

Fitting is one aggregate; applying is a projection that stays inside whole-stage code
generation. A zero range or deviation scales to 0, never to a division error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.operators.base import StateModel


class ColumnScalerModel(StateModel):
    """Per-column min-max or z-score scaling with train statistics; invertible."""

    def expr(self, c: str, col: Column | None = None) -> Column:
        s = self.fitted["columns"][c]
        x = F.col(c) if col is None else col
        if s["kind"] == "minmax":
            lo, span = s["min"], s["range"]
        else:
            lo, span = s["mean"], s["std"]
        if lo is None:
            return F.lit(None).cast("double")
        if not span:
            return F.when(x.isNotNull(), F.lit(0.0))
        return (x - F.lit(lo)) / F.lit(span)

    def inverse(self, c: str, col: Column) -> Column:
        s = self.fitted["columns"][c]
        if s["kind"] == "minmax":
            return col * F.lit(s["range"] or 0.0) + F.lit(s["min"])
        return col * F.lit(s["std"] or 0.0) + F.lit(s["mean"])

    def offset_scale(self, c: str) -> tuple[float, float]:
        """(offset, span) such that scaled = (x - offset) / span; span 0 means constant."""
        s = self.fitted["columns"][c]
        if s["kind"] == "minmax":
            return s["min"], s["range"] or 0.0
        return s["mean"], s["std"] or 0.0

    def apply(self, df: DataFrame, suffix: str = "") -> DataFrame:
        cols = self.fitted["columns"]
        return df.withColumns({c + suffix: self.expr(c) for c in cols if c in df.columns})


class ColumnScaler:
    """Fit min-max columns and z-score columns; z-score wins if a column is in both."""

    def __init__(self, minmax: list[str] = (), zscore: list[str] = (), ddof: int = 1):
        self.zscore = list(zscore)
        self.minmax = [c for c in minmax if c not in self.zscore]
        self.ddof = ddof

    def fit(self, df: DataFrame) -> ColumnScalerModel:
        std = F.stddev_samp if self.ddof == 1 else F.stddev_pop
        aggs = []
        for c in self.minmax:
            aggs += [F.min(c).cast("double").alias(f"mn_{c}"), F.max(c).cast("double").alias(f"mx_{c}")]
        for c in self.zscore:
            aggs += [F.avg(c).alias(f"mu_{c}"), std(F.col(c).cast("double")).alias(f"sd_{c}")]
        row = df.agg(*aggs).first() if aggs else None
        cols = {}
        for c in self.minmax:
            mn, mx = row[f"mn_{c}"], row[f"mx_{c}"]
            cols[c] = {"kind": "minmax", "min": mn, "range": None if mn is None else mx - mn}
        for c in self.zscore:
            cols[c] = {"kind": "zscore", "mean": row[f"mu_{c}"], "std": row[f"sd_{c}"]}
        return ColumnScalerModel({"columns": cols})


def binary_columns(df: DataFrame, columns: list[str]) -> list[str]:
    """Columns whose non-null values all lie in {0, 1} (decided on the given rows)."""
    row = df.agg(*[F.bool_and(F.col(c).isNull() | F.col(c).isin(0, 1)).alias(c)
                   for c in columns]).first()
    return [c for c in columns if row[c]]


class StandardizerModel(ColumnScalerModel):
    pass


def standardize_fit(df: DataFrame, columns: list[str], exclude: list[str] = (),
                    ddof: int = 1) -> StandardizerModel:
    """Z-score every listed column except excluded and 0/1 columns (train statistics)."""
    cand = [c for c in columns if c not in exclude]
    binary = set(binary_columns(df, cand))
    m = ColumnScaler(zscore=[c for c in cand if c not in binary], ddof=ddof).fit(df)
    return StandardizerModel(m.fitted)
