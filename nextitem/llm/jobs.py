"""Jobs over the text tables: one function per job, taking the session and the folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nextitem.llm import decontamination, language_id, language_model, licenses, mixture, pages, quality, simhash, substrings, token_alignment, token_counts
from nextitem.sources.tables import read_table


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a public vocabulary file; the folder defaults to the one in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def held_out(id_col: str = "doc_id", folds: int = 7, fold: int = 2) -> Column:
    """One of ``folds`` equal parts of all documents, chosen by a checksum of the id."""
    return F.pmod(F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")), F.lit(folds)) == fold


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of each document without the 200-byte strings that occur elsewhere."""
    return substrings.repeat_report(read_table(spark, tables_dir, "documents"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the weighted mixture of sources takes."""
    taken = mixture.copies_to_take(read_table(spark, tables_dir, "documents"))
    return taken.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint and group of near-duplicates."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log-probability of each document under a model of the documents that are not held out."""
    scores = language_model.score_texts(read_table(spark, tables_dir, "documents"), held_out())
    return scores.withColumnRenamed("id", "doc_id")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each document under a public byte-level vocabulary."""
    return token_counts.token_counts(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices in each document."""
    return licenses.license_scan(read_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark items, one row per document and item."""
    found = decontamination.contaminated(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), "item_id", "score", "overlap")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures of each document and whether the quality rules keep it."""
    measured = quality.quality_rules(read_table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return measured.withColumnRenamed("id", "doc_id").drop("key")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each web page."""
    return pages.extract_text(read_table(spark, tables_dir, "pages"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from the labelled four fifths of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = language_id.fit(docs.where(~held_out(folds=5, fold=0)))
    return language_id.predict(docs, model).select("doc_id", held_out(folds=5, fold=0).alias("held_out"), "lang_pred", "score", "rejected")


def document_token_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two public vocabularies lie over each other in each document."""
    docs = read_table(spark, tables_dir, "documents")
    aligned = token_alignment.align_tokens(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    counted = token_alignment.count_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return counted.select(F.col("id").cast("bigint").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
