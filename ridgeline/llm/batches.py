"""Arrow batches of texts: run a function over a text column and append what it returns."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ridgeline.session import run_dir, ship_package

ARROW = {"int": pa.int32(), "long": pa.int64(), "double": pa.float64(), "boolean": pa.bool_(),
         "string": pa.string(), "binary": pa.binary(), "ints": pa.list_(pa.int32())}
SPARK = {"int": T.IntegerType(), "long": T.LongType(), "double": T.DoubleType(),
         "boolean": T.BooleanType(), "string": T.StringType(), "binary": T.BinaryType(),
         "ints": T.ArrayType(T.IntegerType())}
#: Bytes of text handled at once; bounds the memory of a Python worker.
SLICE_BYTES = 2_000_000


def slices(batch: pa.RecordBatch, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``limit`` bytes each, one row at least."""
    step = max(1, int(batch.num_rows * limit / max(batch.nbytes, 1)))
    for start in range(0, batch.num_rows, step):
        yield batch.slice(start, step)


def texts_of(column: pa.Array) -> list[str | None]:
    """The column's strings; bytes that are not UTF-8 become replacement characters."""
    try:
        return column.to_pylist()
    except UnicodeDecodeError:
        return [None if b is None else b.decode("utf-8", "replace")
                for b in column.cast(pa.binary()).to_pylist()]


def append_columns(df: DataFrame, text: str, fields: Sequence[tuple[str, str]],
                   prepare: Callable[[], Callable[[list], Sequence[Any]]],
                   keep: Sequence[str] | None = None) -> DataFrame:
    """``df`` with new columns computed from its column ``text``.

    ``prepare`` runs once per task and returns a function from a list of values to one
    sequence per entry of ``fields`` (name, type). ``keep`` names the columns to carry
    over, all but the new names by default: a new column replaces one of the same name.
    """
    new = {name for name, _ in fields}
    keep = [c for c in (df.columns if keep is None else keep) if c not in new]
    work = df.select(*[df[f"`{c}`"] for c in keep], df[f"`{text}`"].alias("_text"))
    schema = T.StructType([*[df.schema[c] for c in keep],
                           *[T.StructField(n, SPARK[t]) for n, t in fields]])
    names = [*keep, *[n for n, _ in fields]]
    kinds = [ARROW[t] for _, t in fields]
    width = len(keep)
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fn = prepare()
        for batch in batches:
            for part in slices(batch):
                made = fn(texts_of(part.column(width)))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:width], *[pa.array(v, k) for v, k in zip(made, kinds)]], names)
                del made
            pa.default_memory_pool().release_unused()

    return work.mapInArrow(run, schema)


def written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read again.

    Later steps reuse the rows without running their inputs again, also after executors
    are lost.
    """
    path = run_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
