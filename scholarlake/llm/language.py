"""Language identification by a mixture of languages per document.

Each language is a distribution over hashed byte trigrams, learned from labelled
texts.  A document is a mixture: its text is cut into short segments, and
expectation-maximisation estimates which share of them each language explains
best.  Languages then leave the set, weakest first, as long as the likelihood
lost is worth less than the penalty for a further language.

Rows: a null text, or one without a letter, is ``und`` with score 0.  Rows with a
null label are not learned from but are predicted.  Without any labelled row
everything is ``und``.  Repeated rows and null ids pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from scholarlake.llm.arrays import text_bytes, text_slices

SLOTS = 1 << 15
SEGMENT_BYTES = 48
# Neighbouring trigrams share letters; a segment counts as a third of its trigrams.
OVERLAP = 3.0
PENALTY = 2.0
UNKNOWN = "und"

_LETTER = np.full(256, 32, dtype=np.uint32)  # what is no letter counts as a space
_LETTER[ord("a"):ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_LETTER[128:] = np.arange(128, 256)


@dataclass(frozen=True)
class LanguageModel:
    """Languages and the log probability of each trigram slot in each."""

    languages: tuple[str, ...]
    log_share: np.ndarray  # language x slot


def trigram_slots(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Slot of the trigram that starts at each byte; behind each text stand spaces."""
    letters = _LETTER[data]
    second, third = np.roll(letters, -1), np.roll(letters, -2)
    last = offsets[1:][np.diff(offsets) > 0] - 1
    second[last] = third[last] = third[last - 1] = 32
    code = letters | second << np.uint32(8) | third << np.uint32(16)
    return (code * np.uint32(2654435769)) >> np.uint32(17)


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Count the trigrams of every row with text and lang.

    Each task sends at most one row per language and slot, and the driver gets the
    sums: ``SLOTS`` numbers a language.
    """
    schema = "lang string, slot int, n long"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in text_slices(batches):
            data, offsets = text_bytes(batch.column("text"))
            slots = trigram_slots(data, offsets)
            langs = batch.column("lang").dictionary_encode()
            row_lang = langs.indices.to_numpy()
            byte_lang = np.repeat(row_lang, np.diff(offsets))
            n = len(langs.dictionary)
            found = np.bincount(byte_lang * SLOTS + slots, minlength=n * SLOTS).reshape(n, SLOTS)
            for lang, row in zip(langs.dictionary.to_pylist(), found):
                totals[lang] = totals.get(lang, 0) + row
        for lang, row in totals.items():
            slot = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(slot), pa.string()), pa.array(slot.astype(np.int32)), pa.array(row[slot])],
                ["lang", "slot", "n"])

    sums = (labelled.where("lang is not null and text is not null")
            .select("lang", F.lower("text").cast("binary").alias("text")).mapInArrow(count, schema)
            .groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas())
    languages = tuple(sorted(sums["lang"].unique()))
    counts = np.full((len(languages), SLOTS), 0.5)
    for k, lang in enumerate(languages):
        own = sums[sums["lang"] == lang]
        counts[k, own["slot"]] += own["n"]
    return LanguageModel(languages, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32))


def mixture(likelihood: np.ndarray, first: np.ndarray, allowed: np.ndarray,
            rounds: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation for many documents at once.

    ``likelihood`` is segment x language, scaled so that each segment's best is 1;
    ``first`` is the first segment of each document; ``allowed`` is document x language.
    Returns the language shares and the log likelihood of each document.
    """
    sizes = np.diff(first)
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(rounds):
        weighted = likelihood * np.repeat(shares, sizes, axis=0)
        total = weighted.sum(axis=1, keepdims=True) + 1e-300
        shares = np.add.reduceat(weighted / total, first[:-1], axis=0) / sizes[:, None]
    total = (likelihood * np.repeat(shares, sizes, axis=0)).sum(axis=1) + 1e-300
    return shares, np.add.reduceat(np.log(total), first[:-1])


def language_shares(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    """Share of each language in each text, after weak languages have left; empty texts have none."""
    data, offsets = text_bytes(texts)
    sizes = np.diff(offsets)
    shares = np.zeros((len(texts), len(model.languages)))
    full = np.flatnonzero(sizes)
    if not len(full) or not model.languages:
        return shares
    pieces = -(-sizes[full] // SEGMENT_BYTES)
    first = np.concatenate([[0], np.cumsum(pieces)])
    within = np.arange(first[-1]) - np.repeat(first[:-1], pieces)
    starts = np.repeat(offsets[:-1][full], pieces) + within * SEGMENT_BYTES
    slots = trigram_slots(data, offsets)
    fit = np.stack([np.add.reduceat(row[slots], starts) for row in model.log_share], axis=1) / OVERLAP
    likelihood = np.exp(fit - fit.max(axis=1, keepdims=True))
    allowed = np.ones((len(full), len(model.languages)))
    found, worth = mixture(likelihood, first, allowed)
    for _ in range(len(model.languages) - 1):
        weakest = np.where(allowed > 0, found, np.inf).argmin(axis=1)
        fewer = allowed.copy()
        fewer[np.arange(len(full)), weakest] = 0
        single = fewer.sum(axis=1) == 0
        fewer[single] = allowed[single]
        other, other_worth = mixture(likelihood, first, fewer)
        better = ~single & (other_worth + PENALTY * np.log(pieces + 1) >= worth)
        if not better.any():
            break
        allowed[better], found[better], worth[better] = fewer[better], other[better], other_worth[better]
    shares[full] = found
    return shares


def identify_languages(docs: DataFrame, model: LanguageModel, columns: list[str]) -> DataFrame:
    """``columns`` of every document, its main language ``lang_pred`` and that language's share ``score``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.select(*columns, F.when(F.col("text").rlike(r"\p{L}"), F.lower("text").cast("binary")).alias("__text"))
    schema = StructType([*kept.schema.fields[:-1], StructField("lang_pred", StringType()),
                         StructField("score", DoubleType())])
    names = schema.names

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned = shared.value
        known = np.array([*learned.languages, UNKNOWN], dtype=object)
        for batch in text_slices(batches, "__text"):
            shares = language_shares(learned, batch.column("__text"))
            best = shares.argmax(axis=1) if learned.languages else np.zeros(len(shares), np.int64)
            score = shares.max(axis=1, initial=0.0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(known[np.where(score > 0, best, -1)], pa.string()),
                 pa.array(np.minimum(score, 1.0))], names)

    return kept.mapInArrow(identify, schema)
