"""Best-fit packing of tokenised documents with a grouping genetic algorithm.

Documents become token ids and are cut only where they exceed a sequence.  The
pieces are dealt over islands.  On each island a population of packings evolves:
a child takes whole well-filled sequences from one parent, drops the other
parent's sequences that share a piece with them, and best-fits the displaced
pieces.  After each epoch the elite, the nearly full sequences, is settled, and
all other pieces migrate to new islands; the last epoch settles everything.

Rows: a null or empty text has one token, the end of document.  Repeated rows and
null ids are packed like any other row.  An empty table gives no pieces.
"""

from __future__ import annotations

import random
import struct
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType
from tokenizers import Tokenizer

from scholarlake.sources.tables import stored


END_OF_DOCUMENT = b"\0\0\0\0"  # id 0 as a little-endian 32-bit number
ISLAND_PIECES = 4000
MEMO_WORDS = 1_000_000
CLOSING_MARKS = ".,;:!?*#$%&|)\""
LAST_EPOCH = 2


class WordIds(dict):
    """Token ids of words as little-endian 32-bit numbers, worked out when first asked for.

    The tokenizer splits at white space before anything else, so a text's ids are
    those of its words in a row.
    """

    def __init__(self, definition: str):
        super().__init__({"": b""})
        self.tokenizer = Tokenizer.from_str(definition)

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(CLOSING_MARKS)
        if stem != word and stem[-1:].lower().isalpha() and "<|" not in word:
            ids = self[stem] + self[word[len(stem):]]  # marks behind a letter are tokens of their own
        else:
            found = self.tokenizer.encode(word, add_special_tokens=False).ids
            ids = struct.pack(f"<{len(found)}I", *found)
        self[word] = ids
        return ids

    def of_text(self, text: str) -> bytes:
        if len(self) > MEMO_WORDS:
            self.clear()
            self[""] = b""
        if "Σ" not in text and "<|" not in text:  # else case could change a word's meaning
            text = text.lower()
        words = text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")
        return b"".join(map(self.__getitem__, words))


def token_pieces(docs: DataFrame, columns: list[str], tokenizer_file: str, size: int = 2048) -> DataFrame:
    """``columns`` of each piece's document, and its piece, start, length and ids_crc32.

    The tokenizer's definition is broadcast, so executors need no copy of the file.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    kept = docs.select(*columns, F.col("text").alias("__text"))
    schema = StructType([*kept.schema.fields[:-1], StructField("piece", IntegerType()),
                         *(StructField(c, LongType()) for c in ("start", "length", "ids_crc32"))])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_ids = WordIds(definition.value)
        for batch in batches:
            rows, pieces = [], []
            for row, text in enumerate(batch.column("__text")):
                ids = word_ids.of_text(text.as_py() or "") + END_OF_DOCUMENT
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at:at + 4 * size]
                    rows.append(row)
                    pieces.append((piece, at // 4, len(part) // 4, zlib.crc32(part)))
            if rows:
                own = batch.take(pa.array(rows))
                found = np.array(pieces, dtype=np.int64).T
                yield pa.RecordBatch.from_arrays(
                    [*own.columns[:-1], pa.array(found[0].astype(np.int32)), *map(pa.array, found[1:])], schema.names)

    return kept.mapInArrow(cut, schema)


Packing = list[list[int]]  # sequences, each a list of pieces


def best_fit(pieces: list[int], lengths: list[int], size: int, packing: Packing) -> Packing:
    """Add pieces to a packing, each to the fullest sequence that has room."""
    room = sorted((size - sum(lengths[p] for p in s), k) for k, s in enumerate(packing))
    for piece in pieces:
        at = bisect_left(room, (lengths[piece], -1))
        if at < len(room):
            free, k = room.pop(at)
        else:
            free, k = size, len(packing)
            packing.append([])
        packing[k].append(piece)
        if free > lengths[piece]:
            insort(room, (free - lengths[piece], k))
    return packing


def crossover(mother: Packing, father: Packing, lengths: list[int], size: int, rng: random.Random) -> Packing:
    """Inject well-filled sequences of one parent into the other and best-fit what they displace."""
    full = [s for s in father if sum(lengths[p] for p in s) >= size - size // 256]
    injected = [s for s in full if rng.random() < 0.5]
    taken = {p for s in injected for p in s}
    child, displaced = [list(s) for s in injected], []
    poorest = sorted(mother, key=lambda s: sum(lengths[p] for p in s))[:max(1, len(mother) // 20)]
    dissolved = {id(s) for s in poorest}
    for sequence in mother:
        if id(sequence) in dissolved or not taken.isdisjoint(sequence):
            displaced += [p for p in sequence if p not in taken]
        else:
            child.append(list(sequence))
    rng.shuffle(displaced)
    displaced.sort(key=lambda p: -lengths[p])
    return best_fit(displaced, lengths, size, child)


def evolve(lengths: list[int], size: int, seed: int, population: int = 4, children: int = 12) -> Packing:
    """The best packing of one island's pieces after some generations."""
    rng = random.Random(seed)

    def worth(packing: Packing) -> tuple[int, int]:  # fewer sequences, then fuller ones
        return len(packing), -sum(sum(lengths[p] for p in s) ** 2 for s in packing)

    order = sorted(range(len(lengths)), key=lambda p: -lengths[p])
    packings = [best_fit(order, lengths, size, [])]
    for _ in range(population - 1):
        noisy = sorted(order, key=lambda p: -lengths[p] * rng.uniform(0.9, 1.1))
        packings.append(best_fit(noisy, lengths, size, []))
    bound = -(-sum(lengths) // size)
    packings.sort(key=worth)
    for _ in range(children):
        if len(packings[0]) == bound:
            break
        mother, father = rng.sample(packings, 2)
        packings = sorted([*packings, crossover(mother, father, lengths, size, rng)], key=worth)[:population]
    return packings[0]


def _settler(size: int, last: bool):
    """The function that packs one island; only nearly full sequences settle before the last epoch."""

    def settle(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("__row").reset_index(drop=True)
        lengths, first = rows["length"].tolist(), rows["__row"].to_numpy()
        sequence = np.full(len(rows), -1, dtype=np.int64)
        offset = np.zeros(len(rows), dtype=np.int64)
        for members in evolve(lengths, size, int(key[0])):
            ends = np.cumsum([lengths[p] for p in members])
            if last or ends[-1] >= size - size // 256:
                sequence[members] = first[members[0]]  # no other sequence has this piece
                offset[members[1:]] = ends[:-1]
        return rows.assign(sequence_id=sequence, offset=offset)

    return settle


def pack_pieces(pieces: DataFrame, size: int = 2048) -> DataFrame:
    """Give every row of ``pieces`` (with a ``length`` up to ``size``) a sequence_id and an offset in it."""
    pieces = stored(pieces.withColumn("__row", F.monotonically_increasing_id()), "packing")
    whole = F.col("length") == size
    settled = [pieces.where(whole).select("__row", F.col("__row").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))]
    waiting = pieces.where(~whole).select("__row", "length")
    for epoch in range(LAST_EPOCH + 1):
        islands = -(-waiting.count() // ISLAND_PIECES)
        if not islands:
            break
        island = F.pmod(F.xxhash64("__row", F.lit(epoch)), F.lit(islands)).alias("island")
        done = stored(waiting.groupBy(island).applyInPandas(
            _settler(size, last=epoch == LAST_EPOCH), "__row long, length long, sequence_id long, offset long"), "packing")
        settled.append(done.where("sequence_id >= 0").select("__row", "sequence_id", "offset"))
        waiting = done.where("sequence_id < 0").select("__row", "length")
    return pieces.join(reduce(DataFrame.union, settled), "__row").drop("__row")


def pack_documents(docs: DataFrame, columns: list[str], tokenizer_file: str, size: int = 2048) -> DataFrame:
    """Token pieces of all documents, each with its place in a training sequence."""
    return pack_pieces(token_pieces(docs, columns, tokenizer_file, size), size)
