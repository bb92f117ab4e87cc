"""Each operator applied to a whole table, as a function of (spark, root).

``root`` is the folder of the tables ``documents``, ``labels`` and ``conversations``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm import (chat, fingerprints, language, mixing, ngram_join, packing, quality_rules, suffix_dedup,
                         token_counts, token_files, toxicity)
from tabulon.session import work_dir


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def fold(folds: int) -> Column:
    """A number from 0 to ``folds`` - 1 by document id, to set documents aside for testing."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Words and word pieces of every document."""
    return token_counts.token_counts(documents(spark, root))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents as pieces of token sequences of 1024, with a checksum of each piece's ids."""
    pieces = packing.token_pieces(documents(spark, root))
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def chat_perspectives(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation as each participant's training dialogue."""
    return chat.perspectives(spark.read.parquet(f"{root}/conversations.parquet"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels; the rest is held out."""
    docs = documents(spark, root)
    held_out = F.coalesce(fold(5) == 0, F.lit(False))
    model = toxicity.train(docs.where(~held_out), spark.read.parquet(f"{root}/labels.parquet"))
    return toxicity.toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from two thirds of them; the rest is held out."""
    docs = documents(spark, root)
    held_out = F.coalesce(fold(3) == 1, F.lit(False))
    return language.identify(docs, language.train(docs.where(~held_out))) \
        .select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every document without passages of 200 bytes that occur elsewhere."""
    return suffix_dedup.without_repeats(documents(spark, root)) \
        .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Documents grouped by Jaccard similarity of 80 percent on five-word shingles."""
    return ngram_join.near_duplicates(documents(spark, root))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprints of all documents and of their edited texts."""
    return fingerprints.edit_robustness(documents(spark, root))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts, failed rules and verdict of every document."""
    return quality_rules.quality_report(documents(spark, root)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix with weighted sources takes."""
    return mixing.mix_sources(documents(spark, root))


def token_id_files(spark: SparkSession, root: str) -> DataFrame:
    """Where each document's token ids are in the corpus files, and their checksum, read from the files."""
    path = f"{work_dir(spark, 'token-files')}/tokens"
    token_files.write_tokens(documents(spark, root), path)
    return token_files.read_tokens(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
