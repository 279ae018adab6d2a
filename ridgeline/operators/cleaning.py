"""Validation and repair of the raw domain tables.

Each cleaner returns lazy DataFrames: the clean rows and, where rows can be rejected, a
quarantine with a reason. Repeats are dropped by key with ``dropDuplicates``, which
Spark plans as a hash aggregate with a map-side partial step, so a key repeated across
a third of the table is collapsed before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.functions.text import snap_to_vocabulary, trimmed
from ridgeline.sources.tables import MEASUREMENTS

# Floor-area unit spellings after trimming and lower-casing, and their factor to m².
SQFT_PER_M2 = 10.76389999
UNIT_FACTORS = {"m2": 1.0, "sqft": 1.0 / SQFT_PER_M2}
MAX_AREA = 50000.0

# Canonical labels of the two text columns of the cell samples, by folded spelling.
CELL_TYPE_VOCABULARY = {"epithelial": "Epithelial", "mesenchymal": "Mesenchymal"}
MUTATION_VOCABULARY = {"present": "Present", "absent": "Absent"}

PIXELS = 784
PIXEL_MAX = 255.0

LISTING_COLUMNS = ["id", "listed_at", "district", "area_m2", "is_house", "has_pool", "age",
                   "lat", "lon", "rooms", "price"]


def unit_key(c: str = "area_units") -> Column:
    return trimmed(c)


def area_in_m2(area: str = "area", units: str = "area_units") -> Column:
    """Area converted to m²; null for an unknown or missing unit."""
    u = unit_key(units)
    out = None
    for k, f in UNIT_FACTORS.items():
        val = F.col(area) if f == 1.0 else F.col(area) * F.lit(f)
        out = F.when(u == k, val) if out is None else out.when(u == k, val)
    return out


def listing_reject_reason(area: str = "area", units: str = "area_units",
                          age: str = "age") -> Column:
    """Why a listing (or an appraisal request) is invalid, or null when it is valid."""
    u = unit_key(units)
    return (F.when(u.isNull() | ~u.isin(*UNIT_FACTORS), F.lit("unknown_unit"))
            .when(F.col(area).isNull(), F.lit("missing_area"))
            .when(F.col(area) <= 0, F.lit("non_positive_area"))
            .when(F.col(area) > MAX_AREA, F.lit("area_too_large"))
            .when(F.col(age) < 0, F.lit("negative_age")))


def clean_listings(raw: DataFrame, time_col: str = "listed_at",
                   keep: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Deduplicated, unit-normalised listings and the quarantine of invalid ones."""
    d = raw.dropDuplicates(["id"]).withColumn("_reason", listing_reject_reason())
    quarantine = d.filter(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    cols = keep or [c if c != "listed_at" else time_col for c in LISTING_COLUMNS]
    clean = (d.filter(F.col("_reason").isNull())
             .withColumn("area_m2", area_in_m2())
             .select(*cols))
    return clean, quarantine


def clean_requests(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Appraisal requests: same validity rule as listings; invalid ones kept apart."""
    d = raw.withColumn("_reason", listing_reject_reason())
    quarantine = d.filter(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    cols = ["id", "requested_at", "district", "area_m2", "is_house", "has_pool", "age",
            "lat", "lon", "rooms"]
    clean = d.filter(F.col("_reason").isNull()).withColumn("area_m2", area_in_m2()).select(*cols)
    return clean, quarantine


def range_rules(ranges: DataFrame, allowed: list[str]) -> dict[str, tuple[float, float | None]]:
    """Collect the valid-range table; it holds at most one row per column of the data."""
    rows = ranges.select("column_name", "low", "high").limit(len(allowed) + 1).collect()
    if len(rows) > len(allowed):
        raise ValueError("range table has more rows than the data has columns")
    rules = {}
    for r in rows:
        if r["column_name"] not in allowed:
            raise ValueError(f"range for unknown column {r['column_name']!r}")
        rules[r["column_name"]] = (float(r["low"]), None if r["high"] is None else float(r["high"]))
    return rules


def in_range(c: str, low: float, high: float | None) -> Column:
    cond = F.col(c) >= F.lit(low)
    if high is not None:
        cond = cond & (F.col(c) <= F.lit(high))
    return cond


def cast_int(df: DataFrame, columns: list[str]) -> DataFrame:
    """Truncate the listed columns toward zero as integers; absent columns are skipped."""
    return df.withColumns({c: F.col(c).cast("long") for c in columns if c in df.columns})


def null_out_of_range(df: DataFrame, rules: dict[str, tuple[float, float | None]],
                      count_col: str | None = None, flag_prefix: str | None = None) -> DataFrame:
    """Null every value outside its inclusive range; other columns pass through.

    ``count_col`` adds the number of values nulled in the row; ``flag_prefix`` keeps a
    0/1 flag per checked column (used to report violations without a second scan).
    """
    out = []
    nulled: list[Column] = []
    flags = []
    for c in df.columns:
        if c in rules:
            lo, hi = rules[c]
            ok = in_range(c, lo, hi)
            out.append(F.when(ok, F.col(c)).alias(c))
            bad = (F.col(c).isNotNull() & ~ok).cast("int")
            nulled.append(bad)
            if flag_prefix:
                flags.append(bad.alias(flag_prefix + c))
        else:
            out.append(F.col(c))
    if count_col:
        total = F.lit(0)
        for b in nulled:
            total = total + b
        out.append(total.cast("int").alias(count_col))
    return df.select(*out, *flags)


def normalise_cell_categories(df: DataFrame) -> DataFrame:
    """Fold case, padding and accents, and snap one-edit misspellings to the vocabulary."""
    return (df.withColumn("cell_type", snap_to_vocabulary("cell_type", CELL_TYPE_VOCABULARY))
            .withColumn("genetic_mutation",
                        snap_to_vocabulary("genetic_mutation", MUTATION_VOCABULARY)))


def clean_cells(raw: DataFrame, rules: dict[str, tuple[float, float | None]],
                flag_prefix: str | None = None) -> DataFrame:
    """One row per id, out-of-range values nulled (``n_nulled``), categories normalised."""
    d = raw.dropDuplicates(["id"])
    d = null_out_of_range(d, rules, count_col="n_nulled", flag_prefix=flag_prefix)
    return normalise_cell_categories(d)


def image_reject_reason(pixels: str = "pixels", length: int = PIXELS,
                        hi: float = PIXEL_MAX) -> Column:
    p = F.col(pixels)
    bad_value = F.exists(p, lambda v: v.isNull() | F.isnan(v) | (v < 0) | (v > F.lit(hi)))
    return (F.when(p.isNull(), F.lit("null_pixels"))
            .when(F.size(p) != length, F.lit("wrong_length"))
            .when(bad_value, F.lit("value_out_of_range")))


def validate_images(raw: DataFrame, scale: float | None = PIXEL_MAX,
                    dedup: bool = True) -> tuple[DataFrame, DataFrame]:
    """Valid images (optionally divided by ``scale``) and the quarantine with a reason."""
    d = raw.dropDuplicates(["id"]) if dedup else raw
    d = d.withColumn("_reason", image_reject_reason())
    quarantine = d.filter(F.col("_reason").isNotNull()).select(
        "id", F.col("_reason").alias("reason"))
    clean = d.filter(F.col("_reason").isNull()).drop("_reason")
    if scale:
        clean = clean.withColumn(
            "pixels", F.transform("pixels", lambda v: (v / F.lit(float(scale))).cast("float")))
    return clean, quarantine


def standardise_points(points: DataFrame, cols: tuple[str, str] = ("x", "y")) -> DataFrame:
    """Points with both coordinates, each z-scored by its mean and population deviation."""
    d = points.dropna(subset=list(cols))
    stats = d.agg(*[F.avg(c).alias(f"m_{c}") for c in cols],
                  *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    out = [F.col("id")]
    for c in cols:
        m, s = stats[f"m_{c}"], stats[f"s_{c}"]
        out.append(F.try_divide(F.col(c) - F.lit(m), F.lit(s)).alias(c) if s else
                   F.lit(0.0).alias(c))
    return d.select(*out)


def measurement_columns() -> list[str]:
    return list(MEASUREMENTS)
