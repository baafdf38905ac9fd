"""Corpus jobs over a folder of tables, each `(spark, tables_dir) -> DataFrame`."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gazelens.llm import collocations, decontamination, language, lexical_search, line_dedup, ppm, quality_model, quality_rules
from gazelens.llm import repeated_text, sentencepiece_bpe, simhash, toxicity, url_filter
from gazelens.llm.columns import sha256_hex

ALLOWED_SITES = ["com/", "www.example.com/en/"]
BLOCKED_SITES = ["example.com/en/", "net/es/", "net/fr/"]
#: Score from which a document counts as good.
GOOD_SCORE = 0.7
#: Score from which a document counts as toxic.
TOXIC_SCORE = 0.5


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def fold(id_column: str, folds: int) -> Column:
    """The fold of a row: the CRC-32 of its id as text, modulo the number of folds."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds


def tokenizer_model() -> bytes:
    """The SentencePiece model in the folder named by TOKENIZER_DIR."""
    return sentencepiece_bpe.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item, the edits it took and its place."""
    return decontamination.benchmark_matches(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: number of tokens, and digests of its token ids and of the text decoded from them."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    rows = sentencepiece_bpe.encode(docs, tokenizer_model(), decoded_column="decoded")
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return rows.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        sha256_hex(ids).alias("ids_sha256"),
        sha256_hex(F.col("decoded")).alias("decoded_sha256"),
    )


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its SimHash fingerprint in hexadecimal and the smallest id of its near-duplicate component."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its number of lines, how many an earlier document already holds, and a digest of the rest."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs).select(
        "doc_id",
        F.col("dedup_lines").alias("n_lines"),
        F.col("dedup_dropped").alias("n_dropped"),
        sha256_hex(F.col("dedup_text")).alias("kept_sha256"),
    )


def repeated_text_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: bytes removed because a passage of 400 bytes also stands elsewhere, and a digest of the rest."""
    found = repeated_text.remove_repeated_text(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the quality model's score, from a model that never saw a label of the held-out fold."""
    docs = _table(spark, tables_dir, "documents")
    model = quality_model.train(docs, _table(spark, tables_dir, "labels").where(fold("doc_id", 4) != 2))
    good = (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    return quality_model.score_quality(docs, model).select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", good)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: host, path, the site rule that fits, and whether the page is allowed or blocked."""
    return url_filter.judge_urls(_table(spark, tables_dir, "pages"), ALLOWED_SITES, BLOCKED_SITES)


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its log probability under a byte model and a word baseline that never saw the held-out fold."""
    docs = _table(spark, tables_dir, "documents")
    scored = ppm.score_texts(docs, docs.where(fold("doc_id", 7) != 2))
    return scored.withColumn("held_out", fold("doc_id", 7) == 2).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its language as predicted from a model that never saw the held-out fold."""
    docs = _table(spark, tables_dir, "documents")
    model = language.train(docs.where(fold("doc_id", 4) != 2))
    held_out = (fold("doc_id", 4) == 2).alias("held_out")
    return language.predict_language(docs, model).select("doc_id", held_out, "lang_pred", "score")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: measures of its words and lines, and whether the quality rules keep it."""
    return quality_rules.judge_documents(_table(spark, tables_dir, "documents"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per benchmark item: the ten documents that match its terms best."""
    return lexical_search.best_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def common_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per language: the phrases of two to four words that hold together best, with their counts."""
    return collocations.collocations(_table(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its toxicity by a lexicon that never saw a label of the held-out fold."""
    docs = _table(spark, tables_dir, "documents")
    lexicon = toxicity.train(docs, _table(spark, tables_dir, "labels").where(fold("doc_id", 5) != 0))
    toxic = (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    return toxicity.score_toxicity(docs, lexicon).select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", toxic)
