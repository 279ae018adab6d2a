"""Mixing sources to target weights: exact quotas of document blocks for every output shard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.functions.random import uniform
from ridgeline.llm.batches import written
from ridgeline.operators.ordering import rank_by_uniform

#: Every source's documents are dealt to this many blocks, whatever their number.
BLOCKS = 1000


def source_targets(sources: DataFrame, total: Column, most: float) -> DataFrame:
    """``sources`` (source, source_size, weight) with ``target``, in the unit of the sizes.

    ``total`` is an aggregate over the sources. It is shared by weight; a share above
    ``most`` times its source's size stops there and the excess is shared again. Sources fill
    up in order of limit over weight, so the first one that stays below its limit, when all
    before it are full, gives the share per weight of all the rest.
    """
    level = F.lit(most) * F.col("source_size") / F.col("weight")
    before = Window.orderBy("level", "source").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy("level", "source").rowsBetween(0, Window.unboundedFollowing)
    full = F.coalesce(F.sum(F.lit(most) * F.col("source_size")).over(before), F.lit(0.0))
    ranked = (sources.crossJoin(F.broadcast(sources.agg(total.alias("total"))))
              .withColumn("level", level)
              .withColumn("per", (F.col("total") - full) / F.sum("weight").over(after)))
    per = F.min(F.struct("level", "source", "per"))
    share = ranked.filter(F.col("per") <= F.col("level")).agg(per["per"].alias("share"))
    return ranked.crossJoin(F.broadcast(share)).select(
        "source", "source_size", F.least(F.lit(most) * F.col("source_size"), F.coalesce(
            F.col("share"), F.lit(float("inf"))) * F.col("weight")).alias("target"))


def draw_mixture(docs: DataFrame, size: Column, weight: Column, share: float = 1.5,
                 most: float = 2.0, shards: int = 16, seed: int = 42, key: str = "doc_id",
                 source: str = "source", text: str = "text") -> DataFrame:
    """One row per document with what the mix takes of it.

    ``size`` measures a document and ``weight`` is a column over the source's place among
    all sources (``place`` from 0, by code point, null last). The mix holds ``share`` times
    the size of all documents. The result has the key, size, source_size, target (of the
    document's source) and ``draws``: for every pass over the source that takes the document
    its shard, its place in the shard's order and the size taken, which is less than the
    document's only where the source's target is reached within it.

    A source's documents are permuted by a hash and cut into blocks; whole passes take all
    blocks, the last pass takes blocks from the front. These quotas are divided among the
    shards by a splitting tree: in one random order of all taken blocks, a node is a run of
    the order and its children are its halves, so what a child gets of each source is a
    multivariate hypergeometric draw from the node's quotas, and the quotas add up exactly.
    Each shard then shuffles its own documents by ``place``. Everything depends on hashes of
    keys and texts alone: reruns agree, also where keys repeat or are null. Rows that repeat both
    are interchangeable. Documents of a size of 0 are never drawn.
    """
    spark = docs.sparkSession
    h = F.xxhash64(F.lit(seed), "key", "tie")
    rows = written(spark, docs.select(F.col(key).alias("key"), F.col(source).alias("source"),
                                      size.alias("size"), F.xxhash64(text).alias("tie")),
                   "mixture-sizes") \
        .withColumn("block", F.pmod(h, F.lit(BLOCKS)))
    blocks = rows.groupBy("source", "block").agg(F.sum("size").alias("words"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = (blocks.groupBy("source").agg(F.sum("words").alias("source_size"))
               .withColumn("place", place).withColumn("weight", weight.cast("double")))
    targets = source_targets(sources, F.lit(share) * F.sum("source_size"), most)

    ahead = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))) \
        .otherwise(F.lit(0)).cast("long")
    t = targets.withColumn("passes", whole).withColumn(
        "rest", F.round("target").cast("long") - F.col("passes") * F.col("source_size"))
    b = (blocks.withColumn("ahead", F.coalesce(F.sum("words").over(ahead), F.lit(0)))
         .withColumnRenamed("source", "own").join(t, F.col("own").eqNullSafe(F.col("source")))
         .drop("own"))
    last = F.when(F.col("rest") > F.col("ahead"), F.lit(1)).otherwise(F.lit(0))
    taken = b.select("source", "block", F.explode(F.sequence(F.lit(1).cast("long"), F.col("passes") + 1))
                     .alias("pass"), "passes", last.alias("last")) \
        .filter(F.col("pass") <= F.col("passes") + F.col("last"))
    drawn = rank_by_uniform(taken.withColumns({"u": uniform(seed, "shards", "source", "block", "pass"),
                                               "tie": F.struct("source", "block", "pass")}),
                            "u", "tie", out="order", with_group_size="all")
    leaf = F.floor(F.col("order") * shards / F.col("all"))
    leaves = (drawn.withColumn("shard", leaf.cast("int")).groupBy("source", "block")
              .agg(F.array_sort(F.collect_list(F.struct("pass", "shard"))).alias("leaves")))
    b = b.withColumnsRenamed({"source": "s", "block": "k"})
    plan = b.join(leaves, F.col("s").eqNullSafe(F.col("source")) & (F.col("k") == F.col("block")), "left") \
        .select("s", "k", "ahead", "source_size", "target", "passes", "rest", "leaves")

    inside = Window.partitionBy("source", "block").orderBy(F.xxhash64(F.lit(seed + 2), "key", "tie"), "key", "tie") \
        .rowsBetween(Window.unboundedPreceding, -1)
    dealt = rows.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    left = F.col("rest") - F.col("ahead") - F.col("inside")
    partial = F.greatest(F.least(left, F.col("size")), F.lit(0))
    draws = F.transform("leaves", lambda x: F.struct(
        x["shard"].alias("shard"), F.xxhash64(F.lit(seed + 3), "key", "tie", x["pass"]).alias("place"),
        F.when(x["pass"] <= F.col("passes"), F.col("size")).otherwise(partial).alias("taken")))
    return (dealt.join(plan, F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("k")))
            .select(F.col("key").alias(key), "size", "source_size", "target",
                    F.coalesce(F.filter(draws, lambda d: d["taken"] > 0), F.array().cast(
                        "array<struct<shard:int,place:bigint,taken:bigint>>")).alias("draws")))
