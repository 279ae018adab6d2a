"""Appraisal by comparable sales: the nearest listings of a kind that were on offer before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.operators.cleaning import area_in_m2, listing_reject_reason
from ridgeline.operators.sphere import nearest_earlier
from ridgeline.plans.common import listings
from ridgeline.sources.tables import read_table

COMPARABLES = 5


def comparable_listings_job(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest earlier listings of every appraisal request and the price they imply.

    Houses are compared with houses and flats with flats. The estimate is the request's area
    times the mean price per m² of its comparables; it is null without comparables or without a
    valid area, whatever the request's age and rooms.
    """
    sold = listings(spark, root).filter(F.col("price").isNotNull())
    refs = sold.select("id", F.col("is_house").alias("part"), "lat", "lon", F.unix_micros(
        F.col("listed_at").cast("timestamp")).alias("at"), (F.col("price") / F.col("area_m2")).alias("value"))
    requests = read_table(spark, root, "appraisal_requests")
    asked = requests.select("id", F.col("is_house").alias("part"), "lat", "lon", F.unix_micros(
        F.col("requested_at").cast("timestamp")).alias("at"))
    reason = listing_reject_reason()
    area = F.when(reason.isNull() | (reason == "negative_age"), area_in_m2())
    mean = F.aggregate("near.value", F.lit(0.0), lambda a, b: a + b) / F.size("near")
    return requests.join(nearest_earlier(asked, refs, COMPARABLES), "id", "left").select(
        "id", F.coalesce("near.ref", F.array().cast("array<bigint>")).alias("comparables"),
        F.element_at("near.km", -1).alias("farthest_km"), (area * mean).alias("estimated_price"))
