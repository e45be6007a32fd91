"""Clean a text corpus for training, stage by stage, and pack it into sequences.

Each stage is a function of (spark, docs, tables_dir) that works on all documents the
one before has kept; its result is written as Parquet and read again.  All stages but
the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarlake.llm import decontaminate, line_dedup, near_duplicates, packing, toxicity
from scholarlake.llm.queries import SEQUENCE_TOKENS, TOXIC_FROM, tokenizer_file
from scholarlake.llm.tables import key_remainder, read_text_table
from scholarlake.sources.tables import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents below the toxicity threshold."""
    labels = read_text_table(spark, tables_dir, "labels").where(key_remainder("doc_id", 4) != 2)
    model = toxicity.learn_toxicity(toxicity.labelled_sample(docs, labels))
    scored = toxicity.score_toxicity(docs, model, docs.columns, score_column="__toxicity")
    return scored.where(F.col("__toxicity") < TOXIC_FROM).drop("__toxicity")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without lines that nearly repeat an earlier line."""
    return line_dedup.drop_repeated_lines(docs, "__removed_lines").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its runs of five words: that with the smallest doc_id.

    Documents without words are kept, and so are rows that repeat a kept doc_id.
    """
    groups = near_duplicates.near_duplicate_groups(docs, size=5, percent=80)
    later = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    marked = decontaminate.mark_passages(docs, read_text_table(spark, tables_dir, "benchmark"), "__passages")
    return marked.where(F.size("__passages") == 0).drop("__passages")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' token pieces, each with its place in a training sequence."""
    return packing.pack_documents(docs, ["doc_id"], tokenizer_file(), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_text_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
