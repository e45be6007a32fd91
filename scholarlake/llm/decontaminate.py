"""Benchmark passages in documents, found by shared q-grams and verified by alignment.

By the q-gram lemma, a passage of n characters with at most e edits still shares
n - q + 1 - q * e of its q-grams with the original, all near one diagonal.  Shared
q-grams are counted in overlapping bands of diagonals; bands that reach the bound
are aligned within the edit budget.

Texts are compared by letters and digits: A-Z is lower-cased and anything else in
ASCII counts as one space.  Short passages have shorter q-grams, so that the lemma holds for
them with all their edits; below 15 bytes no edit is allowed.
Null and empty texts hold no passage; repeated rows and null ids pass through.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarlake.llm.arrays import NOT_ALPHANUMERIC, lower_ascii, mix, text_bytes, text_slices

Q = 10
EDIT_RATE = 0.07
BLOCK_BYTES = 4 << 20
FILTER_BITS = 22
MATCH_TYPE = "array<struct<item_id:bigint,edits:int,word:bigint>>"


def plain_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased letters and digits of all texts, with one space for anything between, and the offsets."""
    data, offsets = text_bytes(column)
    breaks = np.zeros(256, dtype=bool)
    breaks[list(NOT_ALPHANUMERIC)] = True
    breaks = breaks[data]
    keep = ~breaks
    keep[1:] |= ~breaks[:-1]
    data = lower_ascii(data)
    data[breaks] = 32
    kept = np.concatenate([[0], np.cumsum(keep)])
    return data[keep], kept[offsets]


def qgram_hashes(data: np.ndarray, q: int = Q) -> np.ndarray:
    """Hash of the ``q`` bytes from each place on, ``Q`` at most."""
    if len(data) < q:
        return np.zeros(0, np.uint64)
    if q < Q:
        grams = np.zeros(len(data) - q + 1, np.uint64)
        for k in range(q):
            grams = grams * np.uint64(257) + data[k:k + len(grams)]
        return mix(grams)
    pairs = data[:-1].astype(np.uint64) | data[1:].astype(np.uint64) << np.uint64(8)
    fours = pairs[:-2] | pairs[2:] << np.uint64(16)
    eights = fours[:-4] | fours[4:] << np.uint64(32)
    size = len(data) - Q + 1
    return mix(eights[:size] ^ pairs[8:8 + size] * np.uint64(0x9E3779B97F4A7C15))


@dataclass(frozen=True)
class PassageIndex:
    """The q-grams of some passages, sorted by hash, with the passage and place of each."""

    q: int
    ids: np.ndarray
    texts: tuple[bytes, ...]
    budget: np.ndarray  # edits allowed
    bound: np.ndarray  # shared q-grams that a band needs
    hashes: np.ndarray
    passage: np.ndarray
    place: np.ndarray


def index_passages(ids: list[int], texts: list[str]) -> list[PassageIndex]:
    """An index for each length of q-grams that the passages need; one without letters and digits is in none."""
    data, offsets = plain_bytes(pa.array(texts, pa.string()))
    raw = [data[a:b].tobytes().strip() for a, b in zip(offsets, offsets[1:])]
    sizes = np.array([len(t) for t in raw], dtype=np.int64)
    # The longest q-grams, Q at most, of which one is left after all edits.
    grams = np.minimum(Q, sizes // ((sizes * EDIT_RATE).astype(np.int64) + 1))
    return [_index(int(q), np.array(ids)[grams == q], tuple(t for t, g in zip(raw, grams) if g == q))
            for q in np.unique(grams[grams > 0])]


def _index(q: int, ids: np.ndarray, texts: tuple[bytes, ...]) -> PassageIndex:
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    budget = (sizes * EDIT_RATE).astype(np.int64)
    own = [qgram_hashes(np.frombuffer(t, np.uint8), q) for t in texts]
    passage = np.repeat(np.arange(len(texts)), [len(h) for h in own])
    place = np.concatenate([np.arange(len(h)) for h in own])
    hashes = np.concatenate(own)
    order = np.argsort(hashes, kind="stable")
    return PassageIndex(q, ids, texts, budget, sizes - q + 1 - q * budget, hashes[order], passage[order], place[order])


def aligned_edits(passage: bytes, region: bytes, budget: int) -> int:
    """Fewest edits between ``passage`` and any part of ``region``; more than ``budget`` if there is no such part.

    ``region`` starts up to twice ``budget`` before the passage's place, which bounds the band.
    """
    if passage in region:
        return 0
    if len(region) < len(passage) - budget:
        return budget + 1
    want, have = np.frombuffer(passage, np.uint8), np.frombuffer(region, np.uint8)
    steps = np.arange(len(have) + 1)
    row = np.zeros(len(have) + 1, dtype=np.int64)
    width = len(have) - len(want) + 2 * budget + 2
    for k, letter in enumerate(want):
        low, high = max(0, k - budget), min(len(have), k + width)
        new = np.full(len(have) + 1, budget + 1, dtype=np.int64)
        band = np.minimum(row[low:high] + (have[low:high] != letter), row[low + 1:high + 1] + 1)
        new[low + 1:high + 1] = band
        if low == 0:
            new[0] = k + 1
        new[low:high + 1] = np.minimum.accumulate(new[low:high + 1] - steps[low:high + 1]) + steps[low:high + 1]
        if new[low:high + 1].min() > budget:
            return budget + 1
        row = new
    return int(row.min())


def find_passages(index: PassageIndex, filled: np.ndarray, texts: pa.Array) -> list[list[tuple[int, int, int]]]:
    """Per text: passage id, edits and the number of the word where it starts."""
    found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
    data, offsets = plain_bytes(texts)
    hashes = qgram_hashes(data, index.q)
    at = np.flatnonzero(filled[hashes >> np.uint64(64 - FILTER_BITS)])
    low = np.searchsorted(index.hashes, hashes[at], side="left")
    count = np.searchsorted(index.hashes, hashes[at], side="right") - low
    at, low, count = at[count > 0], low[count > 0], count[count > 0]
    if not len(at):
        return found
    entry = np.repeat(low, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    at = np.repeat(at, count)
    text = np.searchsorted(offsets, at, side="right") - 1
    inside = at + index.q <= offsets[text + 1]
    entry, at, text = entry[inside], at[inside], text[inside]
    passage = index.passage[entry]
    start = at - index.place[entry]
    # A passage's q-grams spread over at most twice the budget of diagonals; bands twice as wide, half overlapping, hold them all.
    width = 2 * index.budget[passage] + 1
    band = (start + (1 << 30)) // width
    keys = np.stack([np.tile(text, 2), np.tile(passage, 2), np.concatenate([band, band - 1])])
    order = np.lexsort(keys[::-1])
    keys, place = keys[:, order], np.tile(start, 2)[order]
    first = np.flatnonzero(np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(axis=0)]))
    votes = np.diff(np.append(first, keys.shape[1]))
    best: dict[tuple[int, int], tuple[int, int]] = {}
    for k in first[votes >= index.bound[keys[1, first]]]:
        t, p, b = keys[:, k].tolist()
        if (t, p) in best and best[t, p][0] == 0:
            continue  # an exact copy further on is no better
        budget, size = int(index.budget[p]), len(index.texts[p])
        begin = b * (2 * budget + 1) - (1 << 30)
        low_end = max(int(offsets[t]), begin - budget)
        region = data[low_end:min(int(offsets[t + 1]), begin + size + 5 * budget + 2)].tobytes()
        edits = aligned_edits(index.texts[p], region, budget)
        if edits <= budget:
            best[t, p] = min(best.get((t, p), (edits, int(place[k]))), (edits, int(place[k])))
    for (t, p), (edits, place_at) in sorted(best.items()):
        word = int(np.count_nonzero(data[offsets[t]:max(place_at, int(offsets[t]))] == 32))
        found[t].append((int(index.ids[p]), edits, word))
    return found


def _matcher(shared) -> Callable:
    def match(texts: pd.Series) -> pd.Series:
        indexes = []
        for index in shared.value:
            filled = np.zeros(1 << FILTER_BITS, dtype=bool)
            filled[index.hashes >> np.uint64(64 - FILTER_BITS)] = True
            indexes.append((index, filled))
        batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.large_binary(), from_pandas=True)], ["text"])
        found = []
        for part in text_slices([batch]):
            matches = [find_passages(index, filled, part.column("text")) for index, filled in indexes]
            found += [sum(of_text, []) for of_text in zip(*matches)] if matches else [[] for _ in range(part.num_rows)]
        return pd.Series(found, dtype=object)

    return match


def mark_passages(docs: DataFrame, benchmark: DataFrame, column: str = "passages") -> DataFrame:
    """Add to each document the benchmark passages it holds, as an array of item_id, edits and word.

    The benchmark is searched for in blocks of bounded size; each block's index is broadcast.
    """
    benchmark = benchmark.where("text is not null and item_id is not null").select("item_id", "text")
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // BLOCK_BYTES) + 1
    found = F.array().cast(MATCH_TYPE)
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id").collect()
        if rows:
            shared = docs.sparkSession.sparkContext.broadcast(
                index_passages([row.item_id for row in rows], [row.text for row in rows]))
            match = F.pandas_udf(_matcher(shared), MATCH_TYPE)
            found = F.concat(found, match(F.col("text").cast("binary")))
    return docs.withColumn(column, found)
