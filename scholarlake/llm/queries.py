"""The operators over a folder of text tables, with their usual parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarlake.llm import (archives, decontaminate, language, licenses, line_dedup, near_duplicates, nearest, packing, quality,
                             repeats, toxicity)
from scholarlake.llm.tables import key_remainder, read_text_table

TOXIC_FROM = 0.3
SEQUENCE_TOKENS = 2048


def tokenizer_file() -> str:
    """The lower-casing word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the ids is held out from learning."""
    docs = read_text_table(spark, tables_dir, "documents")
    labels = read_text_table(spark, tables_dir, "labels").where(key_remainder("doc_id", 4) != 2)
    model = toxicity.learn_toxicity(toxicity.labelled_sample(docs, labels))
    return (toxicity.score_toxicity(docs, model, ["doc_id"])
            .select("doc_id", (key_remainder("doc_id", 4) == 2).alias("held_out"), "score",
                    (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")))


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the strings of 200 bytes that occur elsewhere."""
    return repeats.remove_repeats(read_text_table(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to web archives and read back."""
    return archives.archive_round_trip(read_text_table(spark, tables_dir, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main language of every document; a fifth of the ids is held out from learning."""
    docs = read_text_table(spark, tables_dir, "documents")
    model = language.learn_languages(docs.where(key_remainder("doc_id", 5) != 0))
    return (language.identify_languages(docs, model, ["doc_id"])
            .select("doc_id", (key_remainder("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score"))


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses named or quoted in every document."""
    return licenses.scan_licenses(read_text_table(spark, tables_dir, "documents"), ["doc_id"])


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages found in documents, with their edits and first word."""
    docs = read_text_table(spark, tables_dir, "documents")
    found = decontaminate.mark_passages(docs, read_text_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", F.inline("passages"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token pieces packed into training sequences."""
    docs = read_text_table(spark, tables_dir, "documents")
    return packing.pack_documents(docs, ["doc_id"], tokenizer_file(), SEQUENCE_TOKENS).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Figures and verdict of the quality rules for every document."""
    docs = read_text_table(spark, tables_dir, "documents").select("doc_id", "text")
    return quality.judge_quality(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        F.round("lost", 6).alias("lost"))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that nearly repeat an earlier line."""
    docs = read_text_table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their runs of four words."""
    return near_duplicates.near_duplicate_groups(read_text_table(spark, tables_dir, "documents"), size=4, percent=85)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five embeddings with the greatest inner products for every 50th, components scaled to whole numbers."""
    def scaled(x):  # doubles from 2 ** 53 on are whole already, and may not fit a long
        x = x.cast("double") * 256
        return F.when(F.abs(x) < nearest.EXACT, F.floor(x).cast("double")).otherwise(x)

    vectors = read_text_table(spark, tables_dir, "embeddings").select("vec_id", F.transform("embedding", scaled).alias("vector"))
    index = nearest.build_index(vectors, "vec_id", "vector")
    found = nearest.nearest_vectors(index, index.where(F.col("key") % 50 == 0), 5)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("key").alias("vec_id"), "score")
