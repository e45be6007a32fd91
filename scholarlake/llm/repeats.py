"""Remove every byte that lies in a string of 200 bytes found anywhere else.

A suffix sort cut to what the question needs.  Places whose offset lies in a
difference cover are sampled: any two equal strings of 200 bytes have one sampled
place in common.  Each sample is named by three blocks of text behind it, and names
are sorted.  A name met once rules its strings out.  Names of the next level take in
all text that a string around the sample may reach; where those agree as well,
every such string is repeated.  The remaining strings, near the ends of a match, are
sorted themselves, and equal neighbours are repeats.

Texts are kept in blocks of a few megabytes in a table bucketed by block, so the
sorts move hashes only and each text is shuffled never.  A block sends a name once,
however often and in whatever surroundings it stands there, so common strings do not
pile up in one task.

Texts are UTF-8; null is empty.  Strings never cross texts.  Repeated rows repeat each
other's strings.  Null ids pass through.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarlake.llm.arrays import mix, powers, text_bytes, text_slices
from scholarlake.llm.arrays import _BASE, _BYTE_CODES, _INVERSE
from scholarlake.sources.tables import stored

LENGTH = 200
PERIOD = 133
# A perfect difference set: every difference modulo 133 occurs exactly once between two of its members.
COVER = (0, 1, 3, 12, 20, 34, 38, 81, 88, 94, 104, 109)
TRIPLE = 66  # three blocks of 22 bytes; with an offset below PERIOD they end within LENGTH
BLOCK_BYTES = 2 << 20
BUCKET_BLOCKS = 16

REPEATED, OPEN = 1, 2  # what a sort says about a name
MIXED = np.uint64(0)  # stands for the surroundings of a name where they differ within a block


class Block:
    """The texts of one block, with hashes of any of their parts."""

    def __init__(self, data: bytes, sizes: list[int]):
        self.data = np.frombuffer(data, dtype=np.uint8)
        self.sizes = np.array(sizes, dtype=np.int64)
        self.offsets = np.concatenate([[0], np.cumsum(self.sizes)])
        total = len(self.data)
        self.sums = np.zeros(total + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[self.data] * powers(_BASE, total), out=self.sums[1:])
        self.inverse = powers(_INVERSE, total + 1)

    def text_around(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of the text that holds each place."""
        text = np.searchsorted(self.offsets, at, side="right") - 1
        return self.offsets[text], self.offsets[text + 1]

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def samples(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sampled places, their names, and the names of the text that strings around them may reach."""
        sampled = np.zeros(PERIOD, dtype=bool)
        sampled[list(COVER)] = True
        pattern = np.tile(sampled, int(self.sizes.max(initial=0)) // PERIOD + 1)
        long = np.flatnonzero(self.sizes >= LENGTH)
        at = np.concatenate([np.zeros(0, np.int64), *(np.flatnonzero(pattern[:self.sizes[k] - TRIPLE + 1]) + self.offsets[k] for k in long)])
        begin, end = self.text_around(at)
        low = np.maximum(at - (PERIOD - 1), begin)
        high = np.minimum(at + LENGTH, end)
        reach = mix(self.hashes(low, high) + (at - low).astype(np.uint64) * np.uint64(1 << 20) + (high - at).astype(np.uint64))
        return at, self.hashes(at, at + TRIPLE), reach

    def strings_around(self, at: np.ndarray) -> np.ndarray:
        """Whether each place starts a string of LENGTH bytes that holds a sampled place of ``at`` within PERIOD."""
        change = np.zeros(len(self.data) + 1, dtype=np.int32)
        begin, end = self.text_around(at)
        low = np.maximum(at - (PERIOD - 1), begin)
        high = np.minimum(at, end - LENGTH)
        some = low <= high
        np.add.at(change, low[some], 1)
        np.add.at(change, high[some] + 1, -1)
        return np.cumsum(change[:-1]) > 0


class Sent:
    """The different names of one block in ascending order, as sent to the sorts.

    With ``reach``, names of the text around, a name also has its surroundings.
    """

    def __init__(self, names: np.ndarray, reach: np.ndarray | None = None):
        order = np.argsort(names, kind="stable")
        ordered = names[order]
        new = np.ones(len(names), dtype=bool)
        new[1:] = ordered[1:] != ordered[:-1]
        first = np.flatnonzero(new)
        self.names = ordered[first]
        self.index = np.empty(len(names), dtype=np.int32)  # of each name among those sent
        self.index[order] = np.cumsum(new, dtype=np.int32) - 1
        self.own = np.where(np.diff(np.append(first, len(names))) > 1, REPEATED, 0).astype(np.uint8)
        self.reach = None
        if reach is not None:
            around = reach[order]
            self.reach = around[first]
            self.reach[self.index[reach != self.reach[self.index]]] = MIXED
            self.own[self.reach == MIXED] = OPEN

    def rows(self, block: int, buckets: int) -> pa.RecordBatch:
        bucket = (self.names >> np.uint64(40)).astype(np.int64) * buckets >> 24
        starts = np.flatnonzero(np.diff(bucket, prepend=-1))
        offsets = pa.array(np.append(starts, len(bucket)).astype(np.int32))
        lists = lambda values: pa.ListArray.from_arrays(offsets, pa.array(values.view(np.int64)))
        columns = {"bucket": pa.array(bucket[starts]), "block": pa.array(np.full(len(starts), block)), "names": lists(self.names)}
        if self.reach is not None:
            columns["reach"] = lists(self.reach)
        return pa.RecordBatch.from_pydict(columns)

    def verdicts(self, answers: list[dict]) -> np.ndarray:
        """What is known of each of the block's names, in their own order: the sorts' answer, or else the block's own."""
        answer = np.frombuffer(b"".join(a["states"] for a in sorted(answers, key=lambda a: a["bucket"])), dtype=np.uint8)
        return np.where(answer > 0, answer, self.own)[self.index]


STRING_ROWS = "bucket long, block long, names array<long>"
SAMPLE_ROWS = f"{STRING_ROWS}, reach array<long>"


def sort_names(rows: DataFrame) -> DataFrame:
    """Sort the names of each bucket, compare neighbours, and answer every block.

    A name that other blocks have too is OPEN if its surroundings differ anywhere, and
    otherwise REPEATED.
    """

    def compare(table: pa.Table) -> pa.Table:
        flat = lambda c: table.column(c).combine_chunks().flatten().to_numpy(zero_copy_only=False)
        names = flat("names")
        order = np.argsort(names)
        names = names[order]
        first = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]]))
        copies = np.diff(np.append(first, len(names)))
        state = np.where(copies > 1, REPEATED, 0).astype(np.uint8)
        if "reach" in table.column_names:
            reach = flat("reach").view(np.uint64)[order]
            low, high = np.minimum.reduceat(reach, first), np.maximum.reduceat(reach, first)
            state[(copies > 1) & ((low != high) | (low == MIXED))] = OPEN
        answer = np.empty(len(names), dtype=np.uint8)
        answer[order] = np.repeat(state, copies)
        ends = np.cumsum(pc.list_value_length(table.column("names")).to_numpy())
        parts = [part.tobytes() for part in np.split(answer, ends[:-1])]
        return pa.table({"block": table.column("block"), "bucket": table.column("bucket"),
                         "states": pa.array(parts, pa.binary())})

    answers = rows.groupBy("bucket").applyInArrow(compare, "block long, bucket long, states binary")
    return stored(answers, "repeats").groupBy("block").agg(F.collect_list(F.struct("bucket", "states")).alias("answers"))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, Block]]:
    for batch in batches:
        for k in range(batch.num_rows):
            row = {c: batch.column(c)[k].as_py() for c in batch.schema.names}
            yield row, Block(row["data"], row["sizes"])


def _open_strings(block: Block, states: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, Sent]:
    starts = np.flatnonzero(block.strings_around(at[states & OPEN > 0]))
    return starts, Sent(block.hashes(starts, starts + LENGTH))


def _name_samples(buckets: int) -> Callable:
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, block in _blocks(batches):
            yield Sent(*block.samples()[1:]).rows(row["block"], buckets)

    return name


def _name_strings(buckets: int) -> Callable:
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, block in _blocks(batches):
            at, names, reach = block.samples()
            states = Sent(names, reach).verdicts(row["answers"] or [])
            yield _open_strings(block, states, at)[1].rows(row["block"], buckets)

    return name


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row, block in _blocks(batches):
        at, names, reach = block.samples()
        states = Sent(names, reach).verdicts(row["answers"] or [])
        starts, sent = _open_strings(block, states, at)
        repeated = block.strings_around(at[states & REPEATED > 0])
        repeated[starts[sent.verdicts(row["more"] or []) & REPEATED > 0]] = True
        starts = np.flatnonzero(repeated)
        change = np.zeros(len(block.data) + 1, dtype=np.int32)
        change[starts] += 1
        change[starts + LENGTH] -= 1
        gone = np.cumsum(change[:-1]) > 0
        found = []
        for a, b in zip(block.offsets, block.offsets[1:]):
            out = gone[a:b]
            spans = int(out[:1].sum() + np.count_nonzero(out[1:] & ~out[:-1]))
            found.append((int(b - a), int(out.sum()), spans, hashlib.sha256(block.data[a:b][~out].tobytes()).hexdigest()))
        sizes, removed, spans, digests = zip(*found)
        yield pa.RecordBatch.from_arrays(
            [pa.array(row["ids"], pa.int64()), *(pa.array(x, pa.int64()) for x in (sizes, removed, spans)), pa.array(digests)],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    task, number = TaskContext.get().partitionId(), 0
    for batch in text_slices(batches, slice_bytes=BLOCK_BYTES):
        data, offsets = text_bytes(batch.column("text"))
        yield pa.RecordBatch.from_pylist([{
            "block": task << 32 | number, "ids": batch.column("doc_id").to_pylist(), "sizes": np.diff(offsets).tolist(),
            "data": data.tobytes()}])
        number += 1


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Every document's doc_id, n_bytes, n_removed, n_spans and kept_sha256."""
    spark = docs.sparkSession
    table = f"repeats_{uuid.uuid4().hex}"
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
     .mapInArrow(_gather, "block long, ids array<long>, sizes array<long>, data binary")
     .write.bucketBy(tasks, "block").saveAsTable(table))
    try:
        blocks = spark.table(table)
        buckets = blocks.count() // BUCKET_BLOCKS + 1
        answers = stored(sort_names(blocks.mapInArrow(_name_samples(buckets), SAMPLE_ROWS)), "repeats")
        known = blocks.join(answers, "block", "left")
        more = stored(sort_names(known.mapInArrow(_name_strings(buckets), STRING_ROWS)).withColumnRenamed("answers", "more"),
                      "repeats")
        return stored(known.join(more, "block", "left").mapInArrow(
            _remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"), "repeats")
    finally:
        spark.sql(f"DROP TABLE {table}")
