"""Corpus preparation jobs: functions of a session and the folder that holds the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm import (bpe, collocations, copies, credentials, langid, lines, mixing, permindex,
                           ranking, simhash, substrings, unigram)
from ridgeline.llm.words import word_count


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def line_quality(spark: SparkSession, root: str) -> DataFrame:
    """Repetition counts of every document and whether it survives the removal of boilerplate."""
    return lines.quality_rules(table(spark, root, "documents")).drop("removed_lines")


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash of 3-word shingles and its group at 3 differing bits or fewer."""
    found = simhash.near_duplicates(table(spark, root, "documents"), words=3, max_bits=3)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def source_weights() -> F.Column:
    """Weights 3, 1, 2, repeating over the sources in order."""
    return F.element_at(F.array(*map(F.lit, (3.0, 1.0, 2.0))), (F.col("place") % 3 + 1).cast("int"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of 150% of the corpus takes of every document."""
    drawn = mixing.draw_mixture(table(spark, root, "documents"), word_count(F.col("text")),
                                source_weights())
    taken = F.aggregate("draws.taken", F.lit(0).cast("long"), lambda a, b: a + b)
    return drawn.select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def unigram_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens that a unigram vocabulary of 32,000 pieces needs for every document.

    The file's scores are ranks of merges, so the pieces' probabilities are learned from the
    documents themselves.
    """
    docs = table(spark, root, "documents")
    pieces = unigram.read_vocabulary(tokenizer_file("piece_bpe_32k.model"))
    return unigram.token_counts(docs, unigram.learn_scores(docs, pieces), keep=["doc_id"])


def language_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from four of five labelled ones."""
    docs = table(spark, root, "documents")
    model = langid.fit(docs.filter(~langid.held_out()))
    return langid.predict(docs, model, keep=["doc_id"]).select(
        "doc_id", langid.held_out().alias("held_out"), "lang_pred", "score")


def bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every document's BPE ids and of the text they decode to."""
    ids = bpe.encode_documents(table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"),
                               keep=["doc_id"], decode=True)
    return ids.select("doc_id", "n_tokens", F.sha2("token_bytes", 256).alias("ids_sha256"),
                       F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = table(spark, root, "embeddings")
    return permindex.nearest_vectors(vectors, vectors.filter(F.col("vec_id") % 100 == 0))


def secret_findings(spark: SparkSession, root: str) -> DataFrame:
    """Position and score of every secret in the documents."""
    return credentials.scan(table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))


def repeated_substrings(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occur earlier."""
    found = substrings.remove_repeats(table(spark, root, "documents"))
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", gone.alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of texts that are equal but for the case of A-Z, and what stays."""
    found = copies.exact_duplicates(table(spark, root, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept",
                        F.lower(F.hex("digest")).alias("text_sha256"))


def benchmark_sources(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that share most of their rare words with each benchmark item."""
    return ranking.rank_documents(table(spark, root, "documents"), table(spark, root, "benchmark"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """Fixed phrases of every language of the documents, most tightly bound first."""
    return collocations.collocations(table(spark, root, "documents"))
