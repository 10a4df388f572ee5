"""Prepare a document table for training: filter, deduplicate, redact, mix and encode.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, source_dir)``,
where ``docs`` is what the step before it kept, and returns a table with the
columns of ``documents``; the last one returns tokens. ``run`` writes every
step's result to the shared checkpoint folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verity.llm import byte_bpe, jaccard_join, mixing, secret_scan, toxicity
from verity.llm.jobs import ranks_path
from verity.llm.running import training_fold
from verity.llm.storage import with_table
from verity.session import stored

#: Column that tells the rows of a stage apart while it works.
ROW = "pipeline_row"


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leave out the documents that are more likely toxic than not; null and empty texts stay.

    Labels of four fifths of the documents teach the model.
    """
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").filter(training_fold())
    model = toxicity.fit(toxicity.labelled_sample(docs, labels))
    rows = docs.select(F.struct("*").alias("document"), "text")
    empty = F.coalesce(F.trim("document.text") == "", F.lit(True))
    return toxicity.score(rows, model, ["document"]).filter((F.col("toxic_score") < 0.5) | empty).select("document.*")


def with_row_ids(docs: DataFrame) -> DataFrame:
    """Add ``ROW``, which tells every row from the others: ``doc_id``, or numbers if an id is null or repeats.

    Numbers are stored with the rows, so that every later read finds the same ones.
    """
    unclear = docs.groupBy("doc_id").count().filter("doc_id IS NULL OR count > 1").limit(1).count()
    if unclear:
        return stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")
    return docs.withColumn(ROW, F.col("doc_id"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates: the one with the smallest id.

    Documents without words have no duplicates. Different texts stay even if they share an id or have none;
    in a table with such ids, the first row of each group stays.
    """
    rows = with_row_ids(docs)
    groups = jaccard_join.near_duplicates(rows, ROW)
    others = stored(groups.filter("id <> component_id").select(F.col("id").alias(ROW)), "duplicates")
    return with_table(rows, others, ROW, "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace secrets in the texts by a placeholder; ``n_chars`` follows. Every document stays."""
    clean = secret_scan.redact(docs, secret_scan.fit(secret_scan.labelled_findings(docs)))
    length = F.when(F.col("n_chars").isNotNull() & F.col("text").isNotNull(), F.char_length("text"))
    return clean.withColumn("n_chars", F.coalesce(length, "n_chars").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Bring the sources to their target weights: each document appears as often as the mix takes it.

    Rows whose id is null or repeats are drawn like all others, each on its own.
    """
    rows = with_row_ids(docs)
    copies = mixing.mix_sources(rows, ROW).filter("copies > 0").select(ROW, F.col("copies").alias("_copies"))
    taken = with_table(rows, stored(copies, "copies"), ROW)
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Tokens of every text by byte-level BPE: ``doc_id``, ``n_tokens`` and ``tokens``."""
    return byte_bpe.encode_documents(docs, ranks_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source_mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply every stage to ``documents`` and return the encoded corpus."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name)
    return docs
