"""License scans by voting on diagonals.

Every run of three words in every text is joined by its hash to the places where
it stands in the license phrases.  A phrase quoted in a text puts all its votes on
one diagonal (place in the text minus place in the phrase); words added or left out
move the rest to a neighbouring one, so close diagonals are merged.  A span counts
when enough of its phrase has voted.  Of whole license texts any part may be quoted: there
a span is a run of votes on one diagonal, and counts by its own length.  Where licenses
share wording, the longest quote decides, and equal ones give all their labels.

Rows: texts are told apart by a hash, so repeated rows and null ids each get their
own result; a null text has no words.  A phrase must have three words or more.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from scholarlake.llm.arrays import NOT_ALPHANUMERIC, Words, lower_ascii, text_bytes, text_slices

GRAM_WORDS = 3
DIAGONAL_SLACK = 2
QUOTE_GRAMS = 12  # votes of a full quote from a license text
QUOTE_GAP = 6  # words between votes of one quote; a changed word takes four


@dataclass(frozen=True)
class Phrase:
    """Words that name a license.

    An exact phrase counts only where all its words stand in a row, one in parts wherever some of it is quoted.
    """

    label: str
    text: str
    exact: bool = False
    parts: bool = False


# Short forms that name a license outright.
NAMED = (
    Phrase("mit", "under the mit license", exact=True),
    Phrase("apache-2", "apache license version 2", exact=True),
    Phrase("cc-by-nc", "cc by nc", exact=True),
)

# Opening words of common license notices.
NOTICES = (
    Phrase("apache-2", "licensed under the apache license version 2 0 the license you may not use this file except in "
                       "compliance with the license"),
    Phrase("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    Phrase("cc-by", "licensed under a creative commons attribution 4 0 international license"),
    Phrase("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license"),
    Phrase("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license"),
    Phrase("gpl-2", "gnu general public license version 2"),
    Phrase("gpl-3", "gnu general public license version 3"),
    Phrase("lgpl", "gnu lesser general public license"),
    Phrase("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Phrase("mpl-2", "subject to the terms of the mozilla public license v 2 0"),
    Phrase("agpl-3", "gnu affero general public license"),
    Phrase("cc-by", "cc by 4 0"),
    Phrase("cc-by", "creative commons attribution 4 0"),
    Phrase("cc-by-sa", "cc by sa 4 0"),
    Phrase("cc-by-sa", "creative commons attribution sharealike 4 0"),
    Phrase("cc0", "cc0 1 0"),
    Phrase("isc", "under the isc license"),
)

# Whole license texts, with the notices that they recommend.
TEXT_FILES = {
    "Apache-2.0": "apache-2", "BSD-2-Clause": "bsd", "BSD-3-Clause": "bsd", "CC0-1.0": "cc0", "GPL-2": "gpl-2", "GPL-3": "gpl-3",
    "ISC": "isc", "LGPL-2.1": "lgpl", "LGPL-3": "lgpl", "MIT": "mit", "MPL-2.0": "mpl-2",
}
TEXTS = (
    *(Phrase(label, (Path(__file__).parent / "license_texts" / f"{name}.txt").read_text("utf-8").lower(), parts=True)
      for name, label in TEXT_FILES.items()),
    Phrase("agpl-3", "under the terms of the gnu affero general public license as published by the free software foundation "
                     "either version 3 of the license or at your option any later version", parts=True),
    Phrase("agpl-3", "if you modify the program your modified version must prominently offer all users interacting with it "
                     "remotely through a computer network if your version supports such interaction an opportunity to "
                     "receive the corresponding source of your version", parts=True),
)


def phrase_grams(spark: SparkSession, phrases: tuple[Phrase, ...]) -> DataFrame:
    """One row per phrase and place in it, with the hash of the three words there."""
    rows = []
    for number, phrase in enumerate(phrases):
        data, offsets = text_bytes(pa.array([phrase.text]))
        grams, at = Words(data, offsets, NOT_ALPHANUMERIC).shingles(GRAM_WORDS)
        if not len(grams):
            raise ValueError(f"a phrase needs {GRAM_WORDS} words: {phrase.text!r}")
        rows += [(int(g), number, int(k), len(grams), phrase.label, phrase.exact, phrase.parts)
                 for g, k in zip(grams.view(np.int64), at)]
    return spark.createDataFrame(
        rows, "gram long, phrase int, phrase_at int, phrase_grams int, label string, exact boolean, parts boolean")


def _text_key():
    return F.xxhash64(F.coalesce("text", F.lit("")))


def text_grams(docs: DataFrame) -> DataFrame:
    """Every three-word run of every text: text_key, word_at and the hash ``gram``."""

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            data, offsets = text_bytes(batch.column("text"))
            words = Words(lower_ascii(data), offsets, NOT_ALPHANUMERIC)
            found, at = words.shingles(GRAM_WORDS)
            text = words.text_of_word()[at]
            keys = batch.column("text_key").to_numpy()[text]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys), pa.array((at - words.first[text]).astype(np.int32)), pa.array(found.view(np.int64))],
                ["text_key", "word_at", "gram"])

    return (docs.select(_text_key().alias("text_key"), F.col("text").cast("binary").alias("text"))
            .mapInArrow(grams, "text_key long, word_at int, gram long"))


def find_licenses(docs: DataFrame, phrases: tuple[Phrase, ...] = NAMED + NOTICES + TEXTS, least_share: float = 0.8) -> DataFrame:
    """Spans of texts that quote a phrase: text_key, label, exact, first word ``at`` and voted ``share``.

    The phrases are a fixed short list, so their grams are broadcast.
    """
    span = ["text_key", "phrase", "label", "exact", "parts", "phrase_grams"]
    votes = (text_grams(docs).join(F.broadcast(phrase_grams(docs.sparkSession, phrases)), "gram")
             .select(*span, "word_at", (F.col("word_at") - F.col("phrase_at")).alias("diagonal"))
             .distinct())  # copies of a text vote once
    order = Window.partitionBy("text_key", "phrase").orderBy("diagonal", "word_at")
    shift = F.col("diagonal") - F.lag("diagonal", 1, -1 << 30).over(order)
    gap = F.col("word_at") - F.lag("word_at", 1, -1 << 30).over(order)
    apart = (F.when(F.col("parts"), (shift > 0) | (gap > QUOTE_GAP)).when(F.col("exact"), shift > 0)
             .otherwise(shift > DIAGONAL_SLACK))
    bands = (votes.withColumn("apart", apart.cast("int")).withColumn("band", F.sum("apart").over(order))
             .groupBy(*span, "band").agg(F.count("*").alias("votes"), F.min("word_at").alias("at"), F.max("word_at").alias("until")))
    full = F.when(F.col("parts"), F.least("phrase_grams", F.lit(QUOTE_GRAMS))).otherwise(F.col("phrase_grams"))
    found = (bands.withColumn("share", F.least(F.lit(1.0), F.col("votes") / full))
             .where(F.when(F.col("exact"), F.col("share") == 1).otherwise(F.col("share") >= least_share)))
    return longest_quotes(found).select("text_key", "label", "exact", "at", "share")


def longest_quotes(found: DataFrame) -> DataFrame:
    """The spans without those that lie within a longer one, or in the same place with fewer votes; exact ones all stay."""
    same = found.groupBy("text_key", "exact", "at", "until", "votes").agg(F.collect_list(F.struct("label", "share")).alias("quotes"))
    before = (Window.partitionBy("text_key", "exact").orderBy("at", F.desc("until"), F.desc("votes"))
              .rowsBetween(Window.unboundedPreceding, -1))
    return (same.withColumn("reached", F.max("until").over(before))
            .where(F.col("exact") | F.col("reached").isNull() | (F.col("reached") < F.col("until")))
            .select("text_key", "exact", "at", F.inline("quotes")))


def count_words(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of every document, its text_key and its number of words."""
    kept = docs.select(*columns, _text_key().alias("text_key"), F.col("text").cast("binary").alias("__text"))
    schema = StructType([*kept.schema.fields[:-1], StructField("n_words", LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "__text"):
            words = Words(*text_bytes(batch.column("__text")), NOT_ALPHANUMERIC)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(words.counts)], schema.names)

    return kept.mapInArrow(count, schema)


def scan_licenses(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of every document with its words, license labels and the places of named licenses."""
    named = F.col("exact")
    labels = lambda which: F.array_join(F.array_sort(F.collect_set(which)), ",")
    found = find_licenses(docs).groupBy("text_key").agg(
        F.count(F.when(named, 1)).alias("n_base"),
        F.min(F.when(named, F.col("at"))).cast("long").alias("first_word"),
        F.max(F.when(named, F.col("at"))).cast("long").alias("last_word"),
        labels(F.when(named, F.col("label"))).alias("base_labels"),
        labels(F.col("label")).alias("labels"),
        F.max("share").alias("score"))
    return (count_words(docs, columns).join(found, "text_key", "left").drop("text_key")
            .fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}))
