"""Prepare a corpus of documents for training, in five stages.

Each stage takes what its predecessor kept and returns documents with the same
columns; the last returns token ids.  A null or empty text is in no known
language and goes in the first stage; repeated rows are copies, of which one
stays; an empty table gives no rows.  ``run`` writes each stage's result as
Parquet to shared storage and reads it again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtrends.llm import bpe, decontaminate, jaccard, language, secret_scan
from viewtrends.llm.queries import word_vocabulary
from viewtrends.operators.sizing import broadcast_if_small, materialize


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` but for the rows whose ``doc_id`` is among ``ids``.  Rejected
    ids are few as a rule and are then broadcast, so that texts stay in place."""
    rejected = broadcast_if_small(ids.select(F.col("doc_id").alias("_rejected")).distinct())
    return docs.join(rejected, docs["doc_id"] == F.col("_rejected"), "left_anti")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in no known language."""
    model = language.fit_from(docs)
    found = language.identify_languages(docs, model, declared_col="lang", address_col="source")
    return _without(docs, found.where(~F.col("accepted")))


def one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that of the least id, of each group whose sets of
    five-word shingles are alike by 0.8 or more."""
    found = jaccard.similar_texts(docs, size=5, percent=80)
    return _without(docs, found.where("doc_id <> component_id"))


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return _without(docs, decontaminate.leaked_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def masked_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mask; ``n_chars`` follows."""
    masked = secret_scan.mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with digests of them and of what they
    decode to."""
    return bpe.token_digests(docs, word_vocabulary(), keep_ids=True)


STAGES = [
    ("language ID", known_language),
    ("n-gram Jaccard join", one_of_similar),
    ("benchmark decontamination", without_benchmark),
    ("secret scans", masked_secrets),
    ("BPE encoding and decoding", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
