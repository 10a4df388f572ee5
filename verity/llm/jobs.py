"""Ready-made corpus jobs taking ``(spark, source_dir)``.

``source_dir`` holds ``documents.parquet`` and, where a job names them,
``labels.parquet`` and ``embeddings.parquet``. Each job runs its operator over
the whole table and returns one row per document with the figures or digests
that identify the result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verity.llm import (
    byte_bpe,
    fingerprints,
    jaccard_join,
    language_id,
    mixing,
    neighbours,
    recompression,
    secret_scan,
    sharding,
    toxicity,
)
from verity.llm.running import training_fold

SHARDS = 8
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def _documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def shard_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place every document in one of eight shards with the same mixture of sources."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    docs = _documents(spark, source_dir).select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = sharding.interleave(docs, SHARDS, keys=("doc_id", "text_crc32"))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def mix_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a mix by source weights takes of each document."""
    mixed = mixing.mix_sources(_documents(spark, source_dir))
    taken = (F.col("copies") * F.col("size")).cast("long").alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken, "source", "copies")


def ranks_path() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def encode_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count of every document, with digests of its tokens and of their decoding."""
    return byte_bpe.encode_documents(_documents(spark, source_dir), ranks_path(), digests=True)


def score_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, from a model that never saw the held-out fifth."""
    docs = _documents(spark, source_dir)
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").filter(training_fold())
    model = toxicity.fit(toxicity.labelled_sample(docs, labels))
    scored = toxicity.score(docs, model, ["doc_id"], passages=True)
    return scored.select(
        "doc_id",
        (~training_fold()).alias("held_out"),
        F.col("toxic_score").alias("score"),
        (F.col("toxic_score") >= 0.5).cast("int").alias("predicted"),
        "toxic_passages",
    )


def identify_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, from a model that never saw the held-out fifth."""
    docs = _documents(spark, source_dir)
    model = language_id.fit(docs.filter(training_fold()))
    found = language_id.predict(docs, model, ["doc_id"])
    return found.select(
        "doc_id",
        (~training_fold()).alias("held_out"),
        F.col("language").alias("lang_pred"),
        F.col("language_score").alias("score"),
        "ambiguous",
    )


def find_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern, all spans, and a digest of the patterns' spans."""
    docs = _documents(spark, source_dir)
    found = secret_scan.scan(docs, secret_scan.fit(secret_scan.labelled_findings(docs)))

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    digest = F.sha2(joined(of("assign", "access", "hex")), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, joined(F.col("spans")).alias("spans"))


def fingerprint_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint of every document, next to that of an edited copy and of another document."""
    return fingerprints.edit_sensitivity(_documents(spark, source_dir))


def join_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group of near duplicates of every document, by the Jaccard similarity of word shingles."""
    found = jaccard_join.near_duplicates(_documents(spark, source_dir))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id")


def search_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten nearest neighbours of every hundredth vector among all others."""
    vectors = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    return neighbours.nearest_neighbours(vectors, F.pmod("vec_id", F.lit(100)) == 0)


def drop_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of every document that repeat 50 or more words of an earlier one, and a digest of the others."""
    found = recompression.drop_repeats(_documents(spark, source_dir))
    removed = F.aggregate("removed", F.lit(0), lambda total, one: total + one["end"] - one["start"])
    return found.select(
        "doc_id",
        "n_words",
        F.coalesce(removed, F.lit(0)).cast("long").alias("n_removed"),
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )
