"""Jobs over cell samples: validation, profiling, encoding, repair and resampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.operators import encoding, impute, profile, sampling
from ridgeline.operators.neighbours import knn
from ridgeline.operators.scaling import standardize_fit
from ridgeline.operators.trainer import packed
from ridgeline.functions.random import uniform
from ridgeline.plans.common import (MEASURES, SEED, cell_rules, cells_clean, cells_distinct,
                                    cells_in_range)
from ridgeline.session import run_dir
from ridgeline.sources.tables import SCHEMAS, read_table, read_written, write_table

TEXT = ["cell_type", "genetic_mutation"]
# Spelling corrections of cell types, by folded spelling.
CELL_TYPE_CORRECTIONS = {"epithelial": "Epithelial", "epithelal": "Epithelial",
                         "mesenchymal": "Mesenchymal", "mesenchimal": "Mesenchymal"}
# Binary code of the mutation flag, by folded spelling.
MUTATION_CODES = {"present": 1, "absent": 0}
CELL_COLUMNS = [f.name for f in SCHEMAS["cell_samples"].fields]


def _rules_values_sql() -> str:
    return "(SELECT * FROM cell_ranges)"


def cell_sample_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Validate against the range table, null out-of-range values, normalise categories,
    drop repeats; writes per-column violation counts and the clean table."""
    rules = cell_rules(spark, root)
    out = run_dir(spark, "cell_sample_ingest")
    clean = cells_clean(spark, root)
    write_table(profile.range_violations(read_table(spark, root, "cell_samples"), rules),
                f"{out}/violations")
    write_table(clean, f"{out}/clean")
    return read_written(spark, f"{out}/clean").select(*CELL_COLUMNS, "n_nulled")


def missing_profile(spark: SparkSession, root: str) -> DataFrame:
    """Null count and share of all rows per cell-sample column, largest first."""
    return profile.missing_profile(read_table(spark, root, "cell_samples"))


MISSING_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan({c})" if c in MEASURES or c == "diagnosis" else "")
    + f") AS null_count, 100.0 * count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan({c})" if c in MEASURES or c == "diagnosis" else "")
    + f") / count(*) AS null_pct FROM cell_samples" for c in CELL_COLUMNS)


def feature_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct values of categorical columns, min and max of numeric ones."""
    d = read_table(spark, root, "cell_samples")
    return profile.feature_ranges(d, [c for c in CELL_COLUMNS if c != "id"])


def range_violations(spark: SparkSession, root: str) -> DataFrame:
    """Values outside the documented range per checked column, over all rows."""
    return profile.range_violations(read_table(spark, root, "cell_samples"),
                                    cell_rules(spark, root))


RANGE_VIOLATIONS_SQL = " UNION ALL ".join(
    f"""SELECT r.column_name, r.low, r.high, count(s.{c}) AS checked,
        count(*) FILTER (WHERE s.{c} < r.low OR (r.high IS NOT NULL AND s.{c} > r.high)) AS violations,
        CASE WHEN count(s.{c}) > 0 THEN (count(*) FILTER (WHERE s.{c} < r.low OR
             (r.high IS NOT NULL AND s.{c} > r.high)))::DOUBLE / count(s.{c}) END AS share
        FROM cell_samples s, cell_ranges r WHERE r.column_name = '{c}' GROUP BY ALL"""
    for c in MEASURES)


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of every diagnosis class over all rows."""
    return profile.class_balance(read_table(spark, root, "cell_samples"), "diagnosis")


CLASS_BALANCE_SQL = """
SELECT diagnosis, count(*) AS count, 100.0 * count(*) / (SELECT count(*) FROM cell_samples) AS pct
FROM cell_samples WHERE diagnosis IS NOT NULL GROUP BY diagnosis
"""


def target_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of each measurement with the diagnosis, ranked by magnitude."""
    return profile.target_correlation(read_table(spark, root, "cell_samples"), MEASURES,
                                      "diagnosis")


def categorical_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Strongest |r| between diagnosis and a level indicator of each text column."""
    return profile.categorical_correlation(read_table(spark, root, "cell_samples"), TEXT,
                                           "diagnosis")


def density_curve(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian kernel density of each measurement per diagnosis class on 50 points."""
    return profile.density_curve(read_table(spark, root, "cell_samples"), MEASURES,
                                 "diagnosis", points=50)


def null_out_of_range(spark: SparkSession, root: str) -> DataFrame:
    """Every row (repeats kept) with measurements outside their range nulled."""
    from ridgeline.operators.cleaning import null_out_of_range as _nor
    d = read_table(spark, root, "cell_samples")
    return _nor(d, cell_rules(spark, root)).select("id", *MEASURES)


def _range_case(c: str) -> str:
    r = f"FROM cell_ranges WHERE column_name = '{c}'"
    return (f"CASE WHEN isnan({c}) THEN NULL WHEN (SELECT count(*) {r}) = 0 THEN {c} "
            f"WHEN {c} >= (SELECT low {r}) AND ({c} <= (SELECT high {r}) "
            f"OR (SELECT high {r}) IS NULL) THEN {c} END AS {c}")


NULL_OUT_OF_RANGE_SQL = ("SELECT id, " + ", ".join(_range_case(c) for c in MEASURES)
                         + " FROM cell_samples")


def binary_encode(spark: SparkSession, root: str) -> DataFrame:
    """Mutation flag as 0/1; fails with the count and distinct values that do not map."""
    return encoding.binary_encode(cells_distinct(spark, root), "genetic_mutation",
                                  MUTATION_CODES, "mutation")


def one_hot_encode(spark: SparkSession, root: str) -> DataFrame:
    """Corrected cell types as one 0/1 column per sorted level; null gives all zeros."""
    d = cells_distinct(spark, root)
    v = encoding.corrected("cell_type", CELL_TYPE_CORRECTIONS)
    levels = encoding.fit_levels(d, v)
    return d.select("id", *encoding.one_hot(v, levels, "cell_type"))


def standardize(spark: SparkSession, root: str) -> DataFrame:
    """Z-scores of the non-binary measurements with statistics of all rows."""
    d = cells_distinct(spark, root)
    m = standardize_fit(d, MEASURES, exclude=["diagnosis"])
    return m.apply(d).select("id", *MEASURES)


STANDARDIZE_SQL = "WITH d AS (SELECT DISTINCT * FROM cell_samples), s AS (SELECT " + ", ".join(
    f"avg({c}) AS m_{c}, stddev_samp({c}) AS s_{c}" for c in MEASURES) + " FROM d) SELECT id, " + ", ".join(
    f"CASE WHEN s_{c} = 0 THEN 0.0 ELSE ({c} - m_{c}) / s_{c} END AS {c}" for c in MEASURES
) + " FROM d, s"


def _mean_mode(spark: SparkSession, root: str):
    d = cells_in_range(spark, root)
    m = impute.fit_mean_mode(d, MEASURES, TEXT)
    return d, m


def impute_mean_mode(spark: SparkSession, root: str) -> DataFrame:
    """Range-nulled samples with missing measurements set to the mean, text to the mode."""
    d, m = _mean_mode(spark, root)
    return m.apply(d).select("id", *MEASURES, *TEXT)


def _knn_fills(spark: SparkSession, root: str):
    d, m = _mean_mode(spark, root)
    flags = impute.missing_flags(d, MEASURES)
    pre = m.apply(d)
    fills = impute.knn_fill_values(pre, flags, MEASURES, k=5)
    return pre, fills


def impute_knn(spark: SparkSession, root: str) -> DataFrame:
    """Each originally missing measurement as the mean of its five nearest samples."""
    _, fills = _knn_fills(spark, root)
    return fills


def repaired(spark: SparkSession, root: str) -> DataFrame:
    """Range nulling, mean and mode pre-fill, then neighbour fill of every missing value."""
    pre, fills = _knn_fills(spark, root)
    # Several models and reports read the repaired table; keep it instead of repeating
    # the neighbour search.
    return packed(impute.apply_fills(pre, fills, MEASURES, count_col="n_filled").persist())


def clean_and_impute(spark: SparkSession, root: str) -> DataFrame:
    """The fully repaired sample table: no measurement is null afterwards."""
    return repaired(spark, root).select("id", "diagnosis", *MEASURES, *TEXT, "n_filled")


def kfold_assign(spark: SparkSession, root: str) -> DataFrame:
    """Five folds of floor(n/5) rows in a seeded order; leftovers join fold 4."""
    return sampling.kfold_assign(cells_distinct(spark, root), k=5, seed=SEED).select("id", "fold")


def undersample(spark: SparkSession, root: str) -> DataFrame:
    """Every diagnosis class cut to the smallest class size, without replacement."""
    return sampling.undersample(cells_distinct(spark, root), "diagnosis", seed=SEED).select(
        "id", "diagnosis")


def oversample(spark: SparkSession, root: str) -> DataFrame:
    """The largest class size drawn with replacement from every class."""
    d = cells_distinct(spark, root).select("id", "diagnosis")
    return sampling.oversample(d, "diagnosis", seed=SEED).select("diagnosis", "draw", "id")


def bootstrap_sample(spark: SparkSession, root: str) -> DataFrame:
    """Exactly n draws with replacement from the n samples."""
    d = cells_distinct(spark, root).select("id")
    return sampling.bootstrap_sample(d, seed=SEED).select("draw", "id")


def cost_weights(spark: SparkSession, root: str) -> DataFrame:
    """Majority-to-minority size ratio as the weight of rarest-class rows, 1 otherwise."""
    d = cells_distinct(spark, root).select("id", "diagnosis")
    return sampling.cost_weights(d, "diagnosis")


COST_WEIGHTS_SQL = """
WITH d AS (SELECT DISTINCT id, diagnosis FROM cell_samples),
c AS (SELECT diagnosis, count(*) AS n FROM d GROUP BY diagnosis),
m AS (SELECT max(n) AS nmax, min(n) AS nmin FROM c)
SELECT id, d.diagnosis, CASE WHEN c.n = m.nmin THEN m.nmax::DOUBLE / m.nmin ELSE 1.0 END AS weight
FROM d JOIN c USING (diagnosis), m
"""


def smote_rows(df: DataFrame, target: str, features: list[str], k: int = 5,
               seed: int = SEED, key: str = "id") -> DataFrame:
    """Synthetic rows of the rarest class, each between a row and one of its k nearest
    same-class rows (unscaled distance), until the classes are equal in size."""
    sizes = sampling.class_sizes(df, target)
    rare = min(sizes, key=lambda c: (sizes[c], c))
    n_min, n_max = sizes[rare], max(sizes.values())
    m = n_max - n_min
    minority = df.filter(F.col(target) == F.lit(rare))
    spark = df.sparkSession
    if m == 0 or n_min < 2:
        return spark.createDataFrame([], _smote_schema(df, target, features, key))
    nn = knn(minority, minority, key, features, k)
    ranked = sampling.seeded_rank(minority.select(key), key, seed, "smote:base")
    avail = min(k, n_min - 1)
    g = spark.range(m).select(F.col("id").alias("_j"))
    g = (g.withColumn("rank", F.floor(uniform(seed, "smote:b", "_j") * n_min).cast("long"))
         .withColumn("nn_rank", (F.floor(uniform(seed, "smote:n", "_j") * avail) + 1).cast("int"))
         .withColumn("t", uniform(seed, "smote:t", "_j")))
    g = g.join(ranked.withColumnRenamed(key, "base_id"), "rank")
    g = g.join(nn.select(F.col("query_id").alias("base_id"), F.col("ref_id").alias("neighbour_id"),
                         "nn_rank"), ["base_id", "nn_rank"])
    base = minority.select(F.col(key).alias("base_id"), *[F.col(c).alias(f"b_{c}") for c in features])
    nbr = minority.select(F.col(key).alias("neighbour_id"), *[F.col(c).alias(f"n_{c}") for c in features])
    g = g.join(base, "base_id").join(nbr, "neighbour_id")
    vals = [(F.col(f"b_{c}") + F.col("t") * (F.col(f"n_{c}") - F.col(f"b_{c}"))).alias(c)
            for c in features]
    return g.select("base_id", "neighbour_id", "t", F.lit(rare).cast("double").alias(target), *vals)


def _smote_schema(df, target, features, key):
    from pyspark.sql import types as T
    return T.StructType([T.StructField("base_id", T.LongType()), T.StructField("neighbour_id", T.LongType()),
                         T.StructField("t", T.DoubleType()), T.StructField(target, T.DoubleType())]
                        + [T.StructField(c, T.DoubleType()) for c in features])


def smote(spark: SparkSession, root: str) -> DataFrame:
    """New minority rows only, with their base, neighbour and interpolation weight."""
    return smote_rows(repaired(spark, root), "diagnosis", MEASURES)


def _no_nan(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


TARGET_CORRELATION_SQL = "WITH c AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, corr({_no_nan(c)}, {_no_nan('diagnosis')}) AS r "
    f"FROM cell_samples" for c in MEASURES) + """)
SELECT column_name, r,
       (row_number() OVER (ORDER BY r IS NULL, abs(r), column_name))::INT AS rank_abs FROM c"""

IMPUTE_MEAN_MODE_SQL = ("WITH d AS (SELECT DISTINCT * FROM cell_samples), n AS (SELECT id, "
                        + ", ".join(_range_case(c) for c in MEASURES)
                        + ", cell_type, genetic_mutation FROM d), m AS (SELECT "
                        + ", ".join(f"avg({c}) AS m_{c}" for c in MEASURES)
                        + ", " + ", ".join(
                            f"(SELECT {t} FROM n WHERE {t} IS NOT NULL GROUP BY {t} "
                            f"ORDER BY count(*) DESC, {t} LIMIT 1) AS o_{t}" for t in TEXT)
                        + " FROM n) SELECT id, "
                        + ", ".join(f"coalesce({c}, m_{c}) AS {c}" for c in MEASURES)
                        + ", " + ", ".join(f"coalesce({t}, o_{t}) AS {t}" for t in TEXT)
                        + " FROM n, m")

DENSITY_CURVE_SQL = ("WITH d AS (SELECT * FROM cell_samples WHERE diagnosis IS NOT NULL "
                     "AND NOT isnan(diagnosis)), long AS ("
                     + " UNION ALL ".join(f"SELECT '{c}' AS column_name, diagnosis, "
                                          f"{_no_nan(c)} AS v FROM d" for c in MEASURES)
                     + """), v AS (SELECT * FROM long WHERE v IS NOT NULL),
rng AS (SELECT column_name, min(v) AS lo, max(v) AS hi FROM v GROUP BY column_name),
grp AS (SELECT column_name, diagnosis, count(*) AS n, stddev_samp(v) AS s FROM v
        GROUP BY column_name, diagnosis HAVING count(*) >= 2 AND stddev_samp(v) > 0),
grid AS (SELECT column_name, i, lo + i * (hi - lo) / 49.0 AS x FROM rng, range(50) t(i))
SELECT g.column_name, g.diagnosis, grid.i::INT AS grid_index, grid.x,
       avg(exp(-0.5 * pow((grid.x - v.v) / (g.s * pow(g.n, -0.2)), 2))
           / (sqrt(2 * pi()) * g.s * pow(g.n, -0.2))) AS density
FROM grp g JOIN grid USING (column_name)
JOIN v ON v.column_name = g.column_name AND v.diagnosis = g.diagnosis
GROUP BY g.column_name, g.diagnosis, grid.i, grid.x""")

CATEGORICAL_CORRELATION_SQL = """WITH d AS (SELECT * FROM cell_samples),
lv AS (SELECT 'cell_type' AS column_name, cell_type AS level FROM d
       WHERE cell_type IS NOT NULL GROUP BY cell_type
       UNION ALL SELECT 'genetic_mutation', genetic_mutation FROM d
       WHERE genetic_mutation IS NOT NULL GROUP BY genetic_mutation),
kept AS (SELECT * FROM lv WHERE level > (SELECT min(level) FROM lv l2
                                         WHERE l2.column_name = lv.column_name)),
r AS (SELECT k.column_name, k.level,
             corr(CASE WHEN (CASE k.column_name WHEN 'cell_type' THEN d.cell_type
                             ELSE d.genetic_mutation END) = k.level THEN 1.0 ELSE 0.0 END,
                  d.diagnosis) AS r
      FROM kept k, d GROUP BY k.column_name, k.level),
b AS (SELECT column_name, level AS best_level, r AS best_r,
             row_number() OVER (PARTITION BY column_name
                                ORDER BY abs(r) DESC NULLS LAST, level) AS pos FROM r)
SELECT column_name, best_level, best_r,
       row_number() OVER (ORDER BY abs(best_r) DESC NULLS LAST, column_name) = 1 AS is_best
FROM b WHERE pos = 1"""


def _snap_sql(c: str, words: list[tuple[str, str]]) -> str:
    f = f"strip_accents(lower(trim({c})))"
    cases = " ".join(f"WHEN levenshtein({f}, '{w}') <= 1 THEN '{label}'" for w, label in words)
    return f"CASE WHEN {c} IS NULL THEN NULL {cases} ELSE NULL END AS {c}"


def _nulled_sql(c: str) -> str:
    r = f"FROM cell_ranges WHERE column_name = '{c}'"
    return (f"CASE WHEN {c} IS NOT NULL AND NOT isnan({c}) AND (SELECT count(*) {r}) > 0 "
            f"AND NOT ({c} >= (SELECT low {r}) AND ({c} <= (SELECT high {r}) "
            f"OR (SELECT high {r}) IS NULL)) THEN 1 ELSE 0 END")


CELL_SAMPLE_INGEST_SQL = (
    "WITH d AS (SELECT DISTINCT * FROM cell_samples) SELECT id, lab, "
    + ", ".join(_range_case(c) for c in MEASURES) + ", "
    + _no_nan("diagnosis") + " AS diagnosis, "
    + _snap_sql("cell_type", [("epithelial", "Epithelial"), ("mesenchymal", "Mesenchymal")])
    + ", " + _snap_sql("genetic_mutation", [("present", "Present"), ("absent", "Absent")])
    + ", (" + " + ".join(_nulled_sql(c) for c in MEASURES) + ")::INT AS n_nulled FROM d")


def _range_row(c: str, numeric: bool) -> str:
    v = _no_nan(c) if numeric else c
    distinct = f"(SELECT DISTINCT {v} AS v FROM cell_samples WHERE {v} IS NOT NULL)"
    values = f"(SELECT list(CAST(v AS VARCHAR) ORDER BY v) FROM {distinct})"
    if not numeric:
        return (f"SELECT '{c}' AS column_name, 'categorical' AS kind, {values} AS values, "
                f"NULL::DOUBLE AS min, NULL::DOUBLE AS max")
    cat = f"(SELECT count(*) FROM {distinct}) <= 10"
    return (f"SELECT '{c}', CASE WHEN {cat} THEN 'categorical' ELSE 'numeric' END, "
            f"CASE WHEN {cat} THEN {values} END, "
            f"CASE WHEN {cat} THEN NULL ELSE (SELECT min({v}) FROM cell_samples) END, "
            f"CASE WHEN {cat} THEN NULL ELSE (SELECT max({v}) FROM cell_samples) END")


FEATURE_RANGES_SQL = " UNION ALL ".join(
    _range_row(c, c in MEASURES or c == "diagnosis") for c in CELL_COLUMNS if c != "id")
