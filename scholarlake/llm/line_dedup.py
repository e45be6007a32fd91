"""Remove lines that nearly repeat an earlier line: an exact set-similarity join.

A line is the set of its words, ordered from rare to frequent.  Two lines reach the
Jaccard threshold only if the rarest few words of each, their prefixes, share a word;
lengths, the place of the shared word and bitmaps of all words rule out nearly all other
pairs before the word sets themselves are compared.  Lines that share a rare word meet
each other.  Where more than ``CROWD`` lines share it, they are first compared with the
earliest of them, and only those without a match there meet all others.  Words are not stored: only
the lines of the remaining pairs are split again.

Lines are in the order of doc_id (null first), then of their place.  A line goes if any
earlier line is similar, whether that one stays or not.  Only lines without a word always
stay.  Words are what white space parts, so in scripts without spaces a line is repeated
only where whole runs are the same.  Words are told apart by 64-bit hashes.
Rows that share a doc_id and text are one document, and keep or lose the same lines; a
null text stays null.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from scholarlake.llm.arrays import WHITE_SPACE, Words, lower_ascii, text_bytes, text_slices
from scholarlake.llm.near_duplicates import least_apart, set_bitmaps, set_keys
from scholarlake.llm.tables import may_contain
from scholarlake.sources.tables import stored

PERCENT = 80
LEAST_WORDS = -(-PERCENT // (100 - PERCENT))  # a smaller set reaches the threshold only with an equal one
# White space besides space and line feed.
ASCII_SPACES = "\t\x0B\f\r\x1C\x1D\x1E\x1F"
WIDE_SPACES = ("\x85\xA0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200A"
               "\u2028\u2029\u202F\u205F\u3000")
RARITY_SLOTS = 1 << 16
CROWD = 256
PLACE_BITS = 14  # places in a prefix that are told apart
PLACES = 1 << PLACE_BITS
BITMAPS = 4  # of 64 bits for each line; a word has its bit in one of them


def plain_spaces(text: Column) -> Column:
    """The text with a space for any other white space but line feeds.

    Few texts have any, and looking for single bytes or pairs of them is much faster than a pattern.
    """
    holds = lambda parts: reduce(or_, (F.contains(text.cast("binary"), F.lit(part)) for part in parts))
    other = holds(space.encode() for space in ASCII_SPACES) | (
        holds(sorted({space.encode()[:2] for space in WIDE_SPACES})) & holds(space.encode() for space in WIDE_SPACES))
    return F.when(other, F.regexp_replace(text, f"[{ASCII_SPACES}{WIDE_SPACES}]", " ")).otherwise(text)


def prepared(docs: DataFrame) -> DataFrame:
    """Documents with a text: doc_id, a hash of the text, and the text as it is split into words."""
    return docs.where("text is not null").select(
        "doc_id", F.xxhash64("text").alias("text_key"), F.lower(plain_spaces(F.col("text"))).cast("binary").alias("text"))


def rarity_table(docs: DataFrame) -> np.ndarray:
    """Orders of magnitude of how frequent words are, counted over all texts in a fixed number of hashed slots.

    They only decide which words are compared first, so letters beyond ASCII keep their case here.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(RARITY_SLOTS, dtype=np.int64)
        for batch in text_slices(batches):
            data, offsets = text_bytes(batch.column("text"))
            counts += np.bincount(slot(Words(lower_ascii(data), offsets, WHITE_SPACE).hashes), minlength=RARITY_SLOTS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["slot", "words"])

    found = docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "slot long, words long")
    table = np.zeros(RARITY_SLOTS, dtype=np.uint8)
    for at, words in found.groupBy("slot").agg(F.sum("words")).collect():
        table[at] = words.bit_length()
    return table


def slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(RARITY_SLOTS - 1)).astype(np.int64)


def line_sets(texts: pa.Array, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lines with words: the text and the place in it of each, hashes of all lines' different words, and each line's offset there.

    A line's words are in ascending order of rarity, then of their hashes.
    """
    data, offsets = text_bytes(texts)
    ends = np.flatnonzero(data == ord("\n"))
    text = np.concatenate([np.arange(len(texts)), np.searchsorted(offsets, ends, "right") - 1])
    starts = np.concatenate([offsets[:-1], ends + 1])
    order = np.lexsort((starts, text))
    text, starts = text[order], starts[order]
    words = Words(data, np.append(starts, len(data)), b" \n")
    hashes, line = words.hashes, words.text_of_word()

    # One number holds the line, the rarity and the first bits of the hash.
    free = 64 - len(starts).bit_length()
    key = ((line.astype(np.uint64) << np.uint64(free)) | (rarity[slot(hashes)].astype(np.uint64) << np.uint64(free - 6))
           | (hashes >> np.uint64(64 - free + 6)))
    order = np.argsort(key)
    if np.any((np.diff(key[order]) == 0) & (np.diff(hashes[order]) != 0)):
        order = np.lexsort((hashes, key))
    hashes, line = hashes[order], line[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (line[1:] != line[:-1])
    hashes, line = hashes[new], line[new]
    first = np.flatnonzero(np.diff(line, prepend=-1))
    full = line[first]
    place = np.arange(len(text)) - np.searchsorted(text, text)
    return text[full], place[full], hashes, np.append(first, len(hashes))


def sketched_lines(docs: DataFrame, rarity: np.ndarray) -> DataFrame:
    """Every line with words: its place, a key of its set of words, their number, bitmaps of them, and its prefix.

    Prefix words are cut to 32 bits: where two fall together, more lines meet, and none is missed.
    """
    kept = prepared(docs)
    schema = StructType([*kept.schema.fields[:2], *(StructField(name, kind) for name, kind in (
        ("line", IntegerType()), ("set_key", LongType()), ("n", IntegerType()), ("bitmaps", ArrayType(LongType())),
        ("prefix", ArrayType(IntegerType()))))])

    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            text, place, hashes, first = line_sets(batch.column("text"), rarity)
            if not len(text):
                continue
            n = np.diff(first)
            length = np.where(n < LEAST_WORDS, 0, n + 1 - (PERCENT * n + 99) // 100)
            inside = np.arange(len(hashes)) - np.repeat(first[:-1], n) < np.repeat(length, n)
            prefix = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(length)).astype(np.int32)),
                                              pa.array((hashes[inside] >> np.uint64(32)).astype(np.uint32).view(np.int32)))
            own = [column.take(pa.array(text)) for column in batch.columns[:2]]
            yield pa.RecordBatch.from_arrays(
                [*own, pa.array(place.astype(np.int32)), pa.array(set_keys(hashes, first)), pa.array(n.astype(np.int32)),
                 set_bitmaps(hashes, first, BITMAPS), prefix], schema.names)

    return kept.mapInArrow(sketches, schema).select(
        F.struct("doc_id", "text_key", "line").alias("place"), "set_key", "n", "bitmaps", "prefix")


def words_of_sets(docs: DataFrame, wanted: DataFrame, rarity: np.ndarray) -> DataFrame:
    """The words of the sets in ``wanted`` (set_key, id), by id."""
    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            _, _, hashes, first = line_sets(batch.column("text"), rarity)
            keys, rows = np.unique(set_keys(hashes, first), return_index=True)
            lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(keys), lists.take(pa.array(rows))], ["set_key", "words"])

    found = prepared(docs).select("text").mapInArrow(words, "set_key long, words array<long>")
    return (found.where(may_contain(wanted, "set_key")(F.col("set_key"))).join(wanted, "set_key")
            .groupBy("id").agg(F.any_value("words").alias("words")))


def least_overlap(n: Column, m: Column) -> Column:
    """Words that sets of n and m words must share: t / (1 + t) of their sum, rounded up."""
    return F.ceil((PERCENT * (n + m)) / (100 + PERCENT) - 1e-9)


def most_apart(n: Column, m: Column) -> Column:
    """Words that may be in only one of two similar sets of n and m words."""
    return n + m - 2 * least_overlap(n, m)


def possible(a: str, b: str) -> Column:
    """Order, length, positional and bitmap filters for lines a and b that share a word of their prefixes."""
    n, m, bits_n, bits_m = (F.col(f"{side}.{c}") for c in ("n", "bitmap") for side in (a, b))
    behind = F.least(n - F.col(f"{a}.entry") % PLACES, m - F.col(f"{b}.entry") % PLACES)
    return ((F.col(f"{a}.entry") < F.col(f"{b}.entry"))
            & (100 * F.least(n, m) >= PERCENT * F.greatest(n, m))
            & (F.bit_count(bits_n.bitwiseXOR(bits_m)) <= most_apart(n, m))
            & (behind >= least_overlap(n, m)))


def rare_words(sets: DataFrame) -> DataFrame:
    """The prefix words of each line.

    An entry is a line's id and the word's place in its prefix, so that the least
    entry of a word is its earliest line.
    """
    bitmap = reduce(Column.bitwiseXOR, (F.get("bitmaps", F.lit(k)) for k in range(BITMAPS)))
    return (sets.select("id", "n", bitmap.alias("bitmap"), F.posexplode("prefix").alias("at", "word"))
            .select("word", (F.col("id") * PLACES + F.least("at", F.lit(PLACES - 1))).alias("entry"), "n", "bitmap"))


def met_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs (a, b) of line ids that share a word and pass the filters, a from ``left`` and earlier."""
    line = lambda side: F.shiftright(f"{side}.entry", PLACE_BITS).alias(side)
    return left.alias("a").join(right.alias("b"), "word").where(possible("a", "b")).select(line("a"), line("b")).distinct()


def close_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose bitmaps do not show more differences than similar lines have."""
    side = lambda name: sets.select(F.col("id").alias(name), F.struct("n", "bitmaps").alias(f"set_{name}"))
    apart = least_apart("set_a.bitmaps", "set_b.bitmaps", BITMAPS)
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(apart <= most_apart(F.col("set_a.n"), F.col("set_b.n"))).select("a", "b"))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Place (doc_id, text_key, line) of every line that nearly repeats an earlier one."""
    rarity = rarity_table(docs)
    lines = stored(sketched_lines(docs, rarity), "line_dedup")

    # Lines with the same words: all but the first go, and the first stands for them.  Ids follow the lines' order.
    first = (lines.select("set_key", "place", F.struct("n", "bitmaps", "prefix").alias("set"))
             .groupBy("set_key").agg(F.min("place").alias("place"), F.count("*").alias("copies"), F.any_value("set").alias("set")))
    sets = stored(first.orderBy("place").select("set_key", "place", "copies", F.monotonically_increasing_id().alias("id"), "set.*"), "line_dedup")

    rare = rare_words(sets.where(F.col("n") >= LEAST_WORDS))
    crowded = stored(rare.groupBy("word").agg(F.min("entry").alias("entry"), F.count("*").alias("lines"))
                     .where(F.col("lines") > CROWD), "line_dedup")
    few = rare.join(crowded.select("word"), "word", "left_anti")
    many = stored(rare.join(crowded.select("word"), "word", "left_semi"), "line_dedup")
    heads = many.join(crowded.select("word", "entry"), ["word", "entry"])
    matched = stored(similar_lines(docs, sets, met_pairs(few, few).union(met_pairs(heads, many)).distinct(), rarity), "line_dedup")
    alone = many.withColumn("id", F.shiftright("entry", PLACE_BITS)).join(matched, "id", "left_anti").drop("id")
    similar = (matched.union(similar_lines(docs, sets, met_pairs(many, alone), rarity)).distinct()
               .withColumn("similar", F.lit(True)))

    gone = (sets.select("id", "set_key", "place", "copies").join(similar, "id", "left")
            .where("similar or copies > 1").select("set_key", F.col("place").alias("first_place"), "similar"))
    return (lines.select("set_key", "place").join(gone, "set_key")
            .where(F.col("similar") | (F.col("place") > F.col("first_place"))).select("place.*"))


def similar_lines(docs: DataFrame, sets: DataFrame, pairs: DataFrame, rarity: np.ndarray) -> DataFrame:
    """Ids of the lines b whose words reach the Jaccard threshold with those of a line a, for pairs of ids (a, b).

    One match is enough, so each line is first compared with the earliest it is paired
    with, and only lines that do not match it are compared with their others.
    """
    pairs = stored(close_pairs(pairs, sets), "line_dedup")
    ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    if pairs.isEmpty():
        return ids
    wanted = stored(sets.select("set_key", "id").join(ids, "id", "left_semi"), "line_dedup")
    words = stored(words_of_sets(docs, wanted, rarity), "line_dedup")
    side = lambda name: words.select(F.col("id").alias(name), F.col("words").alias(f"words_{name}"))
    both = F.size(F.array_intersect("words_a", "words_b"))

    def matches(pairs: DataFrame) -> DataFrame:
        return (pairs.join(side("a"), "a").join(side("b"), "b")
                .where(100 * both >= PERCENT * (F.size("words_a") + F.size("words_b") - both)).select(F.col("b").alias("id")))

    earliest = pairs.groupBy("b").agg(F.min("a").alias("a"))
    found = stored(matches(earliest), "line_dedup")
    others = pairs.join(earliest, ["a", "b"], "left_anti").join(found.withColumnRenamed("id", "b"), "b", "left_anti")
    return found.union(matches(others)).distinct()


def drop_repeated_lines(docs: DataFrame, column: str = "removed_lines") -> DataFrame:
    """All documents and columns, with repeated lines taken out of ``text`` and their numbers listed in ``column``.

    An earlier column of that name is replaced.
    """
    removed = (repeated_lines(docs.select("doc_id", "text")).distinct().groupBy("doc_id", "text_key")
               .agg(F.array_sort(F.collect_list("line")).alias("__removed"))
               .withColumnsRenamed({"doc_id": "__doc_id", "text_key": "__text_key"}))
    same = docs["doc_id"].eqNullSafe(F.col("__doc_id")) & (F.xxhash64(docs["text"]) == F.col("__text_key"))
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda line, at: ~F.array_contains("__removed", at)), "\n")
    return (docs.join(removed, same, "left")
            .withColumn("text", F.when(F.col("__removed").isNull(), F.col("text")).otherwise(kept))
            .withColumn(column, F.coalesce("__removed", F.array().cast("array<int>")))
            .drop("__doc_id", "__text_key", "__removed"))
