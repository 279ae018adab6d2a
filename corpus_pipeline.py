"""From raw documents to token ids: five stages, each written to the shared folder.

Every stage works on all documents that the stage before it left and returns the columns it
was given, whatever they are; the last one returns token ids. Rows are told apart by their
``doc_id`` and a hash of their text, so null and repeated ids do no harm. Empty input gives
empty output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm import bpe, credentials, langid, mixing, simhash
from ridgeline.llm.batches import written
from ridgeline.llm.jobs import source_weights, table, tokenizer_file
from ridgeline.llm.words import word_count

#: Documents go if no language is this far on the way from an even guess to certainty.
LEAST_CONFIDENCE = 1 / 15


def keyed(docs: DataFrame) -> DataFrame:
    """(k, row, and what the operators read): ``row`` holds a document's own columns."""
    key: Column = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    return docs.select(key.alias("k"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       "doc_id", "text", "source", "lang")


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language (no letters, empty or null text).

    Without labelled documents to learn from, all that have letters stay.
    """
    model = langid.fit(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = langid.predict(keyed(docs), model, keep=["row"])
    even = 1 / len(model.languages)
    least = even + (1 - even) * LEAST_CONFIDENCE
    clear = (F.col("lang_pred") != langid.UNDETERMINED) & (F.col("score") >= least)
    return found.filter(clear).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every SimHash group, the one with the smallest id."""
    rows = keyed(docs)
    groups = simhash.near_duplicates(rows, words=3, max_bits=3, key="k")
    first = groups.filter(F.col("k") == F.col("component_id")).select("k")
    return rows.select("k", "row").join(first, "k", "left_semi").dropDuplicates(["k"]).select("row.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    rows = keyed(docs)
    found = credentials.scan(rows, tokenizer_file("byte_bpe_50k.json"), key="k")
    spans = found.groupBy("k").agg(F.collect_set(F.struct("start", "length")).alias("spans"))
    clean = credentials.redacted(F.col("row.text"), F.col("spans"))
    return rows.select("k", "row").join(spans, "k", "left") \
        .select(F.col("row").withField("text", clean).alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out whole documents so that sources have their target shares of words.

    A document that the mix takes in part stays if that is at least half of it. Rows come out
    by shard, shuffled within each; a shard is cut into as many partitions as its size needs.
    """
    rows = keyed(docs)
    drawn = mixing.draw_mixture(rows, word_count(F.col("text")), source_weights(), key="k")
    copies = drawn.dropDuplicates(["k"]).select("k", "size", F.explode("draws").alias("d")) \
        .filter(2 * F.col("d.taken") >= F.col("size")).select("k", "d.shard", "d.place")
    return rows.select("k", "row").join(copies, "k").repartitionByRange("shard", "place") \
        .sortWithinPartitions("shard", "place").select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, and whether they decode to it."""
    ids = bpe.encode_documents(docs.select("doc_id", "source", "text"),
                               tokenizer_file("byte_bpe_50k.json"), decode=True)
    return ids.select(
        "doc_id", "source", "n_tokens", "token_bytes",
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"))


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("source_mix", mix_sources),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(spark, stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
