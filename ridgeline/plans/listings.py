"""Jobs over dwelling listings: ingest, profiling and feature derivation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.operators import features as feat
from ridgeline.operators import profile
from ridgeline.operators.cleaning import area_in_m2, clean_listings
from ridgeline.operators.quantiles import (approx_quantile_values, exact_quantile_values,
                                           exact_quantiles)
from ridgeline.operators.sampling import sample_rows as _sample_rows
from ridgeline.operators.sampling import split_holdout as _split_holdout
from ridgeline.operators.scaling import ColumnScaler
from ridgeline.plans.common import SEED, listings, period
from ridgeline.session import run_dir
from ridgeline.sources.tables import read_table, read_written, write_table

# Centres of the two cities, (lat, lon) in degrees.
CITY_CENTRES = [(-31.40, -64.20), (45.50, -73.57)]
NUMERIC_LISTING_COLUMNS = ["area", "is_house", "has_pool", "age", "lat", "lon", "rooms", "price"]

# Cleaned listings in SQL: one row per id, known unit, area in (0, 50000], age not negative.
CLEAN_LISTINGS_CTE = """
WITH d AS (SELECT DISTINCT * FROM dwellings),
clean AS (
  SELECT id, listed_at, district,
         CASE WHEN lower(trim(area_units)) = 'sqft' THEN area * (1.0::DOUBLE / 10.76389999::DOUBLE)
              ELSE area END AS area_m2,
         is_house, has_pool, age, lat, lon, rooms, price
  FROM d
  WHERE lower(trim(area_units)) IN ('m2', 'sqft') AND area > 0 AND area <= 50000
    AND NOT coalesce(age < 0, false))
"""


def listing_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Read listings with the declared schema, normalise units, drop repeats, write the
    clean table partitioned by district and the quarantine of invalid rows with a reason.
    Returns the clean table as written."""
    out = run_dir(spark, "listing_ingest")
    clean, quarantine = clean_listings(read_table(spark, root, "dwellings"))
    write_table(quarantine, f"{out}/quarantine")
    write_table(clean, f"{out}/clean", partition_by=["district"])
    back = read_written(spark, f"{out}/clean")
    return back.select("id", "listed_at", "district", "area_m2", "is_house", "has_pool", "age",
                       "lat", "lon", "rooms", "price")


LISTING_INGEST_SQL = CLEAN_LISTINGS_CTE + "SELECT * FROM clean"


def convert_units(spark: SparkSession, root: str) -> DataFrame:
    """Every listing row (repeats kept) with its area in m²; null for an unknown unit."""
    d = read_table(spark, root, "dwellings")
    return d.select("id", "listed_at", area_in_m2().alias("area_m2"))


CONVERT_UNITS_SQL = """
SELECT id, listed_at,
       CASE lower(trim(area_units)) WHEN 'sqft' THEN area * (1.0::DOUBLE / 10.76389999::DOUBLE)
                                    WHEN 'm2' THEN area END AS area_m2
FROM dwellings
"""


def drop_incomplete(spark: SparkSession, root: str) -> DataFrame:
    """Listings (repeats kept) whose age, rooms and price are all present."""
    return read_table(spark, root, "dwellings").dropna(subset=["age", "rooms", "price"])


DROP_INCOMPLETE_SQL = """
SELECT * FROM dwellings
WHERE age IS NOT NULL AND rooms IS NOT NULL AND price IS NOT NULL
  AND NOT isnan(age) AND NOT isnan(rooms) AND NOT isnan(price)
"""


def column_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean, sample deviation, min and max of numeric listing columns; mode of text ones."""
    d = read_table(spark, root, "dwellings")
    return profile.column_stats(d, NUMERIC_LISTING_COLUMNS, ["district", "area_units"])


COLUMN_STATS_SQL = " UNION ALL ".join(
    [f"""SELECT '{c}' AS column_name, avg({c})::DOUBLE AS mean, stddev_samp({c})::DOUBLE AS std,
        min({c})::DOUBLE AS min, max({c})::DOUBLE AS max, NULL::VARCHAR AS mode FROM dwellings"""
     for c in NUMERIC_LISTING_COLUMNS]
    + [f"""SELECT '{c}', NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE,
        (SELECT {c} FROM dwellings WHERE {c} IS NOT NULL GROUP BY {c}
         ORDER BY count(*) DESC, {c} LIMIT 1)""" for c in ("district", "area_units")])


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson r of every ordered pair of numeric listing columns, pairwise complete."""
    return profile.correlation_matrix(read_table(spark, root, "dwellings"), NUMERIC_LISTING_COLUMNS)


def _corr_sql(a: str, b: str) -> str:
    if a == b:
        return (f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN count({a}) >= 2 AND "
                f"var_samp({a}) > 0 THEN 1.0::DOUBLE END AS r FROM dwellings")
    w = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    return (f"SELECT '{a}', '{b}', CASE WHEN count(*) >= 2 AND var_samp({a}) > 0 AND var_samp({b}) > 0 "
            f"THEN greatest(-1.0, least(1.0, covar_samp({a}, {b}) / sqrt(var_samp({a}) * var_samp({b}))))"
            f"::DOUBLE END FROM dwellings WHERE {w}")


CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    _corr_sql(a, b) for a in NUMERIC_LISTING_COLUMNS for b in NUMERIC_LISTING_COLUMNS)


def histogram(spark: SparkSession, root: str) -> DataFrame:
    """Twenty equal-width bins of price over each district's own price range."""
    return profile.histogram(read_table(spark, root, "dwellings"), "price", "district", bins=20)


HISTOGRAM_SQL = """
WITH r AS (SELECT district, min(price) AS lo, max(price) AS hi FROM dwellings
           WHERE price IS NOT NULL GROUP BY district),
b AS (SELECT d.district, r.lo, (r.hi - r.lo) / 20.0 AS w,
             CASE WHEN r.hi = r.lo THEN 1
                  ELSE least(floor((d.price - r.lo) / ((r.hi - r.lo) / 20.0))::INTEGER + 1, 20) END AS bin
      FROM dwellings d JOIN r USING (district) WHERE d.price IS NOT NULL)
SELECT district, bin, any_value(lo) + (bin - 1) * any_value(w) AS bin_lo, count(*) AS count
FROM b GROUP BY district, bin
"""


def pair_density(spark: SparkSession, root: str) -> DataFrame:
    """30 × 30 bin counts of area (m²) against price, split by the house flag."""
    d = listings(spark, root).filter(F.col("price").isNotNull())
    return profile.pair_density(d, "area_m2", "price", "is_house", bins=30)


PAIR_DENSITY_SQL = CLEAN_LISTINGS_CTE + """,
p AS (SELECT * FROM clean WHERE price IS NOT NULL),
r AS (SELECT min(area_m2) AS xl, max(area_m2) AS xh, min(price) AS yl, max(price) AS yh FROM p)
SELECT is_house,
       CASE WHEN xh = xl THEN 1 ELSE least(floor((area_m2 - xl) / ((xh - xl) / 30.0))::INTEGER + 1, 30) END AS xbin,
       CASE WHEN yh = yl THEN 1 ELSE least(floor((price - yl) / ((yh - yl) / 30.0))::INTEGER + 1, 30) END AS ybin,
       count(*) AS count
FROM p, r GROUP BY ALL
"""


def sample_rows(spark: SparkSession, root: str) -> DataFrame:
    """1000 listings (all if fewer) chosen from their ids and seed 42 alone."""
    d = read_table(spark, root, "dwellings").dropDuplicates(["id"])
    return _sample_rows(d, 1000, seed=SEED)


def filtered_ratio_mean(spark: SparkSession, root: str) -> DataFrame:
    """Mean of per-row price per m² over houses with a price, per city (first letter)."""
    d = listings(spark, root).filter((F.col("is_house") == 1) & F.col("price").isNotNull())
    return (d.groupBy(F.substring("district", 1, 1).alias("city"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.avg(F.try_divide(F.col("price"), F.col("area_m2"))).alias("mean_price_per_m2")))


FILTERED_RATIO_MEAN_SQL = CLEAN_LISTINGS_CTE + """
SELECT substr(district, 1, 1) AS city, count(*) AS rows, avg(price / area_m2) AS mean_price_per_m2
FROM clean WHERE is_house = 1 AND price IS NOT NULL GROUP BY 1
"""


def group_summary(spark: SparkSession, root: str) -> DataFrame:
    """Row count and mean price per (district, rooms); null rooms is its own group."""
    return (listings(spark, root).groupBy("district", "rooms")
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("price").alias("mean_price")))


GROUP_SUMMARY_SQL = CLEAN_LISTINGS_CTE + """
SELECT district, rooms, count(*) AS rows, avg(price) AS mean_price FROM clean GROUP BY 1, 2
"""


def house_features(spark: SparkSession, root: str) -> DataFrame:
    """Ratio, interaction, log, threshold and angle features of cleaned listings."""
    return feat.listing_features(listings(spark, root))


HOUSE_FEATURES_SQL = CLEAN_LISTINGS_CTE + """
SELECT id,
       area_m2 / (rooms + 1e-6) AS m2_per_room,
       rooms / sqrt(area_m2 + 1e-6) AS room_density,
       rooms * age AS rooms_age_interaction,
       ln(area_m2 + 1) AS log_area_plus_1,
       ln(area_m2 / (rooms + 1e-6) + 1) AS log_m2_per_room,
       age * age AS age_2,
       area_m2 * area_m2 AS area_2,
       CASE WHEN age <= 5 THEN 1 ELSE 0 END AS is_new,
       CASE WHEN age >= 30 THEN 1 ELSE 0 END AS is_old,
       atan(lat / (lon + 1e-6)) AS geo_angle
FROM clean
"""


def polynomial_features(spark: SparkSession, root: str) -> DataFrame:
    """Powers 1–3 of area (m²), age and rooms, ordered by power; no cross terms."""
    return feat.polynomial_features(listings(spark, root), ["area_m2", "age", "rooms"], 3)


POLYNOMIAL_FEATURES_SQL = CLEAN_LISTINGS_CTE + """
SELECT id, area_m2 AS area_m2_1, age AS age_1, rooms AS rooms_1,
       pow(area_m2, 2) AS area_m2_2, pow(age, 2) AS age_2, pow(rooms, 2) AS rooms_2,
       pow(area_m2, 3) AS area_m2_3, pow(age, 3) AS age_3, pow(rooms, 3) AS rooms_3
FROM clean
"""


def random_power_features(spark: SparkSession, root: str) -> DataFrame:
    """Powers 2–12 of seeded random draws of listing columns; repeated draws collapse."""
    pairs = feat.draw_power_pairs(["area_m2", "age", "rooms", "lat", "lon"], 300, 12, SEED)
    return feat.random_power_features_long(listings(spark, root), pairs)


def nearest_geo_centroid(spark: SparkSession, root: str) -> DataFrame:
    """Nearest city centre by haversine distance (km) for each listing id."""
    d = read_table(spark, root, "dwellings").dropDuplicates(["id"])
    n = feat.nearest_centre("lat", "lon", CITY_CENTRES)
    return d.select("id", n["cluster_id"].cast("int").alias("cluster_id"),
                    n["dist_km"].alias("dist_km"))


def _haversine_sql(lat: float, lon: float) -> str:
    return (f"2 * 6371.0 * atan2(sqrt(pow(sin((radians({lat}) - radians(lat)) / 2), 2) + "
            f"cos(radians(lat)) * cos(radians({lat})) * pow(sin((radians({lon}) - radians(lon)) / 2), 2)), "
            f"sqrt(1 - (pow(sin((radians({lat}) - radians(lat)) / 2), 2) + "
            f"cos(radians(lat)) * cos(radians({lat})) * pow(sin((radians({lon}) - radians(lon)) / 2), 2))))")


NEAREST_GEO_CENTROID_SQL = f"""
WITH d AS (SELECT DISTINCT id, lat, lon FROM dwellings),
h AS (SELECT id, {_haversine_sql(-31.40, -64.20)} AS d0, {_haversine_sql(45.50, -73.57)} AS d1 FROM d)
SELECT id, CASE WHEN d1 < d0 THEN 1 ELSE 0 END AS cluster_id, least(d0, d1) AS dist_km FROM h
"""


def geo_projection(spark: SparkSession, root: str) -> DataFrame:
    """Projection of each listing's trigonometric coordinates on their first singular direction."""
    d = read_table(spark, root, "dwellings").dropDuplicates(["id"])
    m = feat.fit_geo_projection(d)
    return d.select("id", m.projection().alias("pca_latlon_1"))


def median_flags(spark: SparkSession, root: str) -> DataFrame:
    """Above the train median area; nearer than the train median distance to the centre."""
    n = feat.nearest_centre("lat", "lon", CITY_CENTRES)
    d = listings(spark, root).withColumn("dist_km", n["dist_km"])
    train = d.filter(period() == "train")
    m_area = exact_quantile_values(train, "area_m2", [0.5])[0]
    m_dist = exact_quantile_values(train, "dist_km", [0.5])[0]

    def flag(cond):
        return F.coalesce(cond.cast("int"), F.lit(0))
    return d.select("id",
                    flag(F.col("area_m2") > F.lit(m_area) if m_area is not None else F.lit(False))
                    .alias("is_big"),
                    flag(F.col("dist_km") < F.lit(m_dist) if m_dist is not None else F.lit(False))
                    .alias("is_near_centroid"))


MEDIAN_FLAGS_SQL = CLEAN_LISTINGS_CTE + f""",
g AS (SELECT *, least({_haversine_sql(-31.40, -64.20)}, {_haversine_sql(45.50, -73.57)}) AS dist_km FROM clean),
m AS (SELECT median(area_m2) AS ma, median(dist_km) AS md FROM g
      WHERE listed_at < TIMESTAMP '2025-07-01 00:00:00')
SELECT id, CASE WHEN area_m2 > ma THEN 1 ELSE 0 END AS is_big,
       CASE WHEN dist_km < md THEN 1 ELSE 0 END AS is_near_centroid FROM g, m
"""


def group_median_flag(spark: SparkSession, root: str) -> DataFrame:
    """1 when age is strictly below the train median age of the listing's district."""
    d = listings(spark, root)
    med = exact_quantiles(d.filter(period() == "train"), "age", [0.5], by=["district"])
    j = d.join(med.withColumnRenamed("q0", "_med"), "district", "left")
    return j.select("id", "district",
                    F.coalesce((F.col("age") < F.col("_med")).cast("int"), F.lit(0))
                    .alias("is_new_relative"))


GROUP_MEDIAN_FLAG_SQL = CLEAN_LISTINGS_CTE + """,
m AS (SELECT district, median(age) AS med FROM clean
      WHERE listed_at < TIMESTAMP '2025-07-01 00:00:00' AND age IS NOT NULL GROUP BY district)
SELECT id, district, CASE WHEN age < med THEN 1 ELSE 0 END AS is_new_relative
FROM clean LEFT JOIN m USING (district)
"""


def _winsorize(spark: SparkSession, root: str, approx: bool) -> DataFrame:
    d = listings(spark, root).withColumn(
        "m2_per_room", F.col("area_m2") / (F.col("rooms") + F.lit(feat.EPS)))
    train = d.filter(period() == "train")
    if approx:
        q01, q99 = approx_quantile_values(train, "m2_per_room", [0.01, 0.99], 0.001)
    else:
        q01, q99 = exact_quantile_values(train, "m2_per_room", [0.01, 0.99])
    x = F.col("m2_per_room")
    clipped = F.when(x.isNull(), None).when(x < F.lit(q01), F.lit(q01)).when(
        x > F.lit(q99), F.lit(q99)).otherwise(x)
    return d.select("id", "m2_per_room", clipped.alias("clipped"),
                    F.lit(q01).cast("double").alias("q01"), F.lit(q99).cast("double").alias("q99"))


def winsorize(spark: SparkSession, root: str) -> DataFrame:
    """Area per room clipped to the exact train 1% and 99% quantiles (linear rule)."""
    return _winsorize(spark, root, approx=False)


def winsorize_approx(spark: SparkSession, root: str) -> DataFrame:
    """As winsorize with quantiles from a sketch, within 0.001·n ranks of exact."""
    return _winsorize(spark, root, approx=True)


WINSORIZE_SQL = CLEAN_LISTINGS_CTE + """,
w AS (SELECT *, area_m2 / (rooms + 1e-6) AS m2_per_room FROM clean),
q AS (SELECT quantile_cont(m2_per_room, 0.01) AS q01, quantile_cont(m2_per_room, 0.99) AS q99
      FROM w WHERE listed_at < TIMESTAMP '2025-07-01 00:00:00' AND m2_per_room IS NOT NULL)
SELECT id, m2_per_room,
       CASE WHEN m2_per_room IS NOT NULL THEN least(greatest(m2_per_room, q01), q99) END AS clipped,
       q01, q99 FROM w, q
"""


def scale_columns(spark: SparkSession, root: str) -> DataFrame:
    """Min-max area and price, z-score age and rooms, with train statistics; invertible."""
    d = listings(spark, root)
    m = ColumnScaler(minmax=["area_m2", "price"], zscore=["age", "rooms"]).fit(
        d.filter(period() == "train"))
    price_s = m.expr("price")
    return d.select("id", m.expr("area_m2").alias("area_s"), m.expr("age").alias("age_s"),
                    m.expr("rooms").alias("rooms_s"), price_s.alias("price_s"),
                    m.inverse("price", price_s).alias("price_back"))


SCALE_COLUMNS_SQL = CLEAN_LISTINGS_CTE + """,
s AS (SELECT min(area_m2) AS amin, max(area_m2) - min(area_m2) AS arng,
             min(price) AS pmin, max(price) - min(price) AS prng,
             avg(age) AS agem, stddev_samp(age) AS ages, avg(rooms) AS rm, stddev_samp(rooms) AS rs
      FROM clean WHERE listed_at < TIMESTAMP '2025-07-01 00:00:00')
SELECT id,
       CASE WHEN arng = 0 THEN 0.0 ELSE (area_m2 - amin) / arng END AS area_s,
       CASE WHEN ages = 0 THEN 0.0 ELSE (age - agem) / ages END AS age_s,
       CASE WHEN rs = 0 THEN 0.0 ELSE (rooms - rm) / rs END AS rooms_s,
       CASE WHEN prng = 0 THEN 0.0 ELSE (price - pmin) / prng END AS price_s,
       price AS price_back
FROM clean, s
"""


def split_holdout(spark: SparkSession, root: str) -> DataFrame:
    """Exact floor(0.8·n) train rows chosen from ids and seed 42; both splits written."""
    d = listings(spark, root)
    s = _split_holdout(d, ratio=0.2, seed=SEED, rounding="floor_train")
    out = run_dir(spark, "split_holdout")
    write_table(s, out, partition_by=["split"])
    return read_written(spark, out).select("id", "split")


def duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Total rows and rows repeating an identical earlier row, per domain table."""
    parts = [profile.duplicate_count(read_table(spark, root, t, nan_as_null=False), t)
             for t in ("dwellings", "cell_samples", "player_seasons")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


DUPLICATE_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS total_rows, "
    f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS duplicate_rows FROM {t}"
    for t in ("dwellings", "cell_samples", "player_seasons"))


def listing_period(col: str = "listed_at"):
    return period(col)


def listing_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The listing ingest run as a stream with durable progress; the final clean table
    equals the batch ingest."""
    from ridgeline.streaming.jobs import ingest_listings, read_clean_listings
    out = run_dir(spark, "listing_stream_ingest")
    ingest_listings(spark, f"{root.rstrip('/')}/dwellings.parquet", out)
    return read_clean_listings(spark, out)


def missing_profile_stream(spark: SparkSession, root: str) -> DataFrame:
    """Running null counts of every listing column over a stream of listings."""
    from ridgeline.streaming.jobs import profile_listings
    out = run_dir(spark, "missing_profile_stream")
    profile_listings(spark, f"{root.rstrip('/')}/dwellings.parquet", out)
    return spark.read.parquet(f"{out}/profile")
