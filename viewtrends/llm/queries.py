"""The corpus operators applied to a folder of Parquet tables, with the
settings they are meant to run with."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtrends.llm import bpe, decontaminate, html_text, jaccard, language, licenses, mixing, secret_scan, sharding


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def word_vocabulary(folder: str | None = None) -> bpe.WordBpe:
    """The word vocabulary of a folder of tokenizer files; by default the one
    that the environment variable TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return bpe.WordBpe(file.read())


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    return secret_scan.secret_report(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    return decontaminate.leaked_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of nearly equal bytes."""
    shards = sharding.assign_shards(_table(spark, folder, "documents"), shards=16)
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return bpe.token_digests(_table(spark, folder, "documents"), word_vocabulary())


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    docs = _table(spark, folder, "documents")
    return licenses.license_notices(docs, licenses.fit_from(docs))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    return jaccard.similar_texts(_table(spark, folder, "documents"), size=4, percent=85)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    return html_text.main_texts(_table(spark, folder, "pages"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Letters fitted on a sample of labelled documents; their source stands
    for the host, and the delivered label for the declared language."""
    docs = _table(spark, folder, "documents")
    return language.identify_languages(docs, language.fit_from(docs), declared_col="lang", address_col="source")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All words shared among the sources by the weights 5, 2 and 1."""
    return mixing.mix_sources(_table(spark, folder, "documents"), weights=(5, 2, 1), most=3)
