"""The text operators applied to a folder of tables.

Each function reads all of ``documents`` (doc_id, text, lang), and ``labels``
(doc_id, toxic) or ``benchmark`` (item_id, text) where it needs them, and
returns a DataFrame.  What a model learns from is set apart by the id: some
remainder of its checksum is held out, so results can be judged on rows that no
model has seen.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm import (
    decontamination,
    fingerprint,
    host_rules,
    language,
    language_model,
    licences,
    packing,
    ranked_search,
    secret_scan,
    similarity_join,
    toxicity,
)
from wattline.llm.text import id_remainder


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(sf_dir, f"{name}.parquet"))


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """log10 probability of each document, by word counts and by the recurrent model."""
    docs = _table(spark, sf_dir, "documents")
    held_out = id_remainder(F.col("doc_id"), 7) == 2
    scores = language_model.log_likelihoods(docs, docs.where(~held_out))
    return scores.withColumn("held_out", held_out)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of each document; ``rejected`` marks text unlike any language learned."""
    docs = _table(spark, sf_dir, "documents")
    held_out = id_remainder(F.col("doc_id"), 3) == 1
    found = language.identify(docs.select("doc_id", "text"), language.learn(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"),
                        F.col("lang_rejected").alias("rejected"))


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint of each document and of a version of it with its end replaced."""
    return fingerprint.fingerprints(_table(spark, sf_dir, "documents"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return packing.pack(_table(spark, sf_dir, "documents"))


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of each document, and whether it is 0.7 or more."""
    docs, labels = _table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels")
    held_out = id_remainder(F.col("doc_id"), 3) == 1
    labelled = docs.select("doc_id", "text").where(~held_out).join(labels.select("doc_id", "toxic"), "doc_id")
    scores = toxicity.score(docs, toxicity.learn(labelled))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def licence_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences that each document names or grants."""
    return licences.scan(_table(spark, sf_dir, "documents"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, as it is or with other values."""
    return decontamination.contaminated(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near duplicates that each document is in."""
    return similarity_join.near_duplicates(_table(spark, sf_dir, "documents"))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in each document: counts by format, and all spans."""
    return secret_scan.secret_digest(_table(spark, sf_dir, "documents"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality counts of each document, and whether it and its source are good enough to keep."""
    return host_rules.judge(_table(spark, sf_dir, "documents"))


def best_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return ranked_search.search(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))
