"""Prepare a document table for language-model training, stage by stage.

Every stage takes (spark, docs, tables_dir) and returns the documents it keeps;
the last one returns them as token ids.  `run` writes each stage's result as
Parquet to the cluster's shared folder and reads it again for the next stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazelens.llm import decontamination, jobs, line_dedup, quality_rules, sentencepiece_bpe, simhash
from gazelens.streaming.workspace import new_run_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return quality_rules.kept_documents(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take lines out of a document that an earlier one already holds."""
    cleaned = line_dedup.drop_repeated_lines(docs, prefix="dedup_")
    new = {"text": F.col("dedup_text"), "n_chars": F.length("dedup_text").cast(docs.schema["n_chars"].dataType)}
    return cleaned.withColumns(new).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return simhash.first_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return decontamination.without_benchmark_passages(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    coded = sentencepiece_bpe.encode(docs, jobs.tokenizer_model(), decoded_column="decoded")
    return coded.select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        F.size("token_ids").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("exact_round_trip"),
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of `tables_dir`."""
    folder = new_run_dir(spark, "corpus")
    rows = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, rows, tables_dir).write.parquet(f"{folder}/{name}")
        rows = spark.read.parquet(f"{folder}/{name}")
    return rows
