"""Table readers and writers with declared schemas.

Every reader takes the folder that holds ``<name>.parquet`` as an argument; nothing here
knows where data lives. Schemas are declared rather than inferred so that a malformed
file fails on read instead of silently changing a type downstream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_D = T.DoubleType()
_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_TS = T.TimestampNTZType()
_PIX = T.ArrayType(T.FloatType())


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_LISTING_COLS = [("district", _S), ("area", _D), ("area_units", _S), ("is_house", _I),
                 ("has_pool", _I), ("age", _D), ("lat", _D), ("lon", _D), ("rooms", _D)]

MEASUREMENTS = ["cell_size", "cell_shape", "nucleus_density", "chromatin_texture",
                "cytoplasm_size", "cell_adhesion", "mitosis_rate", "nuclear_membrane",
                "growth_factor", "oxygen_saturation", "vascularization", "inflammation_markers"]

SCHEMAS: dict[str, T.StructType] = {
    "dwellings": _struct(("id", _L), ("listed_at", _TS), *_LISTING_COLS, ("price", _D),
                         ("notes", _S)),
    "appraisal_requests": _struct(("id", _L), ("requested_at", _TS), *_LISTING_COLS),
    "cell_samples": _struct(("id", _L), ("lab", _S), *[(m, _D) for m in MEASUREMENTS],
                            ("diagnosis", _D), ("cell_type", _S), ("genetic_mutation", _S)),
    "cell_ranges": _struct(("column_name", _S), ("low", _D), ("high", _D)),
    "player_seasons": _struct(("id", _L), ("player_id", _L), ("season", _I), ("poss", _D),
                              ("mp", _D), ("off_def", _D), ("pace_impact", _D),
                              ("war_class", _I)),
    "images": _struct(("id", _L), ("label", _I), ("pixels", _PIX)),
    "unlabeled_images": _struct(("id", _L), ("pixels", _PIX)),
    "points": _struct(("id", _L), ("x", _D), ("y", _D)),
}


def nan_to_null(df: DataFrame) -> DataFrame:
    """Turn NaN into NULL in every double column.

    Spark orders NaN above every number and counts it as a value, while the statistics
    here treat a missing measurement as absent; converting once on entry keeps every
    aggregate consistent.
    """
    cols: list[Column] = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(cols)


def read_table(spark: SparkSession, root: str, name: str, nan_as_null: bool = True) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema (inferred for other tables)."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(path)
    return nan_to_null(df) if nan_as_null else df


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                fmt: str = "parquet", header: bool = True) -> str:
    """Write ``df`` to ``path`` (overwrite), optionally partitioned; returns the path."""
    if partition_by:
        # Range-partition on the folder columns and a row hash: each task then writes to
        # few folders (few files in all), and a very large folder value still spreads
        # over several tasks instead of one.
        df = df.repartitionByRange(*[F.col(c) for c in partition_by],
                                   F.xxhash64(*[F.col(c) for c in df.columns]))
    w = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        w = w.option("header", str(header).lower())
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)
    return path


def write_splits(df: DataFrame, path: str, split_col: str = "split") -> str:
    """Write one folder per split value (``<path>/split=train`` and so on)."""
    return write_table(df, path, partition_by=[split_col])


def read_written(spark: SparkSession, path: str, fmt: str = "parquet",
                 schema: T.StructType | None = None) -> DataFrame:
    r = spark.read.format(fmt)
    if schema is not None:
        r = r.schema(schema)
    if fmt == "csv":
        r = r.option("header", "true")
    return r.load(path)


def read_wide_vectors(spark: SparkSession, path: str, width: int, label: str | None = "label",
                      drop_first: bool = False, key: str = "id",
                      element: T.DataType = T.FloatType()) -> DataFrame:
    """Read a wide CSV (a header, then one column per vector element) as labelled vectors.

    The first column is the label, or an index to drop when ``drop_first`` is set and
    ``label`` is None; the next ``width`` columns become ``pixels``. Each row's ``key`` is
    a hash of its file name and content: the same files always give the same ids on any
    cluster layout, and exact copies of a row share an id, as repeats should.
    """
    raw = spark.read.option("header", "true").csv(path)
    cols = raw.columns
    values = cols[1:1 + width] if (label or drop_first) else cols[:width]
    vec = F.array(*[F.col(f"`{c}`").cast(element) for c in values]).alias("pixels")
    out = [vec]
    if label:
        out.insert(0, F.col(f"`{cols[0]}`").cast("int").alias(label))
    d = raw.select(F.input_file_name().alias("_file"), *out)
    ident = F.abs(F.xxhash64("_file", *([label] if label else []), "pixels"))
    return d.select(ident.alias(key), *([label] if label else []), "pixels")
