"""Streaming jobs over the listing and appraisal tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.operators.cleaning import LISTING_COLUMNS, area_in_m2, listing_reject_reason
from ridgeline.sources.tables import SCHEMAS, nan_to_null


def stream_source(path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single file as a
    glob that matches only itself."""
    if os.path.isdir(path.replace("file:", "")) or "*" in path or "[" in path:
        return path
    head, dot, ext = path.rpartition(".")
    return f"{head}[.]{ext}" if dot else path


def read_stream(spark: SparkSession, path: str, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    r = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return nan_to_null(r.parquet(stream_source(path)))


def run_available(df: DataFrame, batch_fn, checkpoint: str, output_mode: str = "append") -> None:
    """Process everything available now through ``batch_fn`` and stop; progress is kept
    in ``checkpoint`` so a later run continues with new input only."""
    q = (df.writeStream.outputMode(output_mode).foreachBatch(batch_fn)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def ingest_listings(spark: SparkSession, source: str, out: str,
                    max_files_per_trigger: int | None = None) -> None:
    """Clean listings as they arrive into ``out/clean`` (partitioned by district) and
    ``out/quarantine``.

    Repeats are removed by a stateful de-duplication on id without a watermark, so a
    copy arriving in any later batch adds nothing and late rows are never dropped.
    """
    raw = read_stream(spark, source, "dwellings", max_files_per_trigger)
    d = raw.dropDuplicates(["id"]).withColumn("_reason", listing_reject_reason())

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        valid = (batch.filter(F.col("_reason").isNull()).withColumn("area_m2", area_in_m2())
                 .select(*LISTING_COLUMNS))
        valid.write.mode("overwrite").partitionBy("district").parquet(
            f"{out}/clean/batch={batch_id}")
        (batch.filter(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
         .write.mode("overwrite").parquet(f"{out}/quarantine/batch={batch_id}"))
        batch.unpersist()

    run_available(d, write, f"{out}/progress/ingest")


def read_clean_listings(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/clean").select(*LISTING_COLUMNS)


def profile_listings(spark: SparkSession, source: str, out: str,
                     max_files_per_trigger: int | None = None) -> None:
    """Running row and null counts of every listing column, kept as streaming state;
    every batch rewrites the current totals to ``out/profile``."""
    raw = read_stream(spark, source, "dwellings", max_files_per_trigger)
    cols = [f.name for f in SCHEMAS["dwellings"].fields]
    totals = raw.agg(F.count(F.lit(1)).alias("total_rows"),
                     *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])

    def write(batch: DataFrame, batch_id: int) -> None:
        long = batch.select("total_rows", F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("null_count"))
            for c in cols])).alias("_c"))
        (long.select("_c.column_name", F.col("total_rows").cast("long").alias("total_rows"),
                     "_c.null_count")
         .write.mode("overwrite").parquet(f"{out}/profile"))

    run_available(totals, write, f"{out}/progress/profile", output_mode="complete")


def score_stream(spark: SparkSession, source: str, out: str, model,
                 max_files_per_trigger: int | None = None) -> None:
    """Price appraisal requests as they arrive with a fitted price model; invalid unit
    or area gives a null price. One output folder per batch, replaced on replay."""
    from ridgeline.plans.house import score_requests
    raw = read_stream(spark, source, "appraisal_requests", max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        score_requests(batch, model).write.mode("overwrite").parquet(
            f"{out}/prices/batch={batch_id}")

    run_available(raw, write, f"{out}/progress/prices")
