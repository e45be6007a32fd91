"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

The order of n-gram hashes is cut into fragments.  A pair's overlap is counted
fragment by fragment and summed, so no long document is ever held whole in a join.
Which pairs to count comes from min-hash bands; with the bands below, a pair at a
similarity of 0.8 is missed with a chance of about 5e-9.

In each band group, documents are first compared with two of its members only, one of them the most central, and
the links found join them to components.  Members of a group that are still in
different components meet only if they share enough of their differences from the
central one, so thousands of copies never become all their pairs.  Bitmaps of the sets
rule out most pairs that are not similar before their n-grams are compared.

Documents with equal sets are one set throughout.  Fewer words than an n-gram make
one n-gram of all; null texts and texts without words have an empty set and no links.
Rows that share a doc_id get the same component_id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from scholarlake.llm.arrays import WHITE_SPACE, Words, lower_ascii, mix, text_bytes, text_slices
from scholarlake.operators.components import connected_components
from scholarlake.llm.tables import may_contain
from scholarlake.sources.tables import stored

BANDS, BAND_ROWS = 48, 5
FRAGMENTS = 8
BITMAPS = 8  # of 64 bits for each document
_FACTORS = np.random.default_rng(7).integers(0, 2**64, BANDS * BAND_ROWS, dtype=np.uint64, endpoint=False) | np.uint64(1)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text in ascending order, and the offset of each text's set."""
    data, offsets = text_bytes(texts)
    words = Words(lower_ascii(data), offsets, WHITE_SPACE)
    hashes, at = words.shingles(size)
    text = words.text_of_word()[at]
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    whole = [int(np.bitwise_xor.reduce(mix(words.hashes[a:b] + np.arange(1, b - a + 1, dtype=np.uint64))))
             for a, b in zip(words.first[short], words.first[short + 1])]
    hashes = np.concatenate([hashes, np.array(whole, dtype=np.uint64)])
    text = np.concatenate([text, short])
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(texts) + 1))


def set_keys(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A key for each set, the same for equal sets; 0 for an empty one."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes))])
    sums = sums[first[1:]] - sums[first[:-1]]
    return np.where(np.diff(first) > 0, mix(sums), np.uint64(0)).view(np.int64)


def set_bitmaps(hashes: np.ndarray, first: np.ndarray, maps: int) -> pa.ListArray:
    """``maps`` bitmaps of 64 bits for each set; an element flips one bit in one of them."""
    full = np.diff(first) > 0
    bits = np.zeros((len(full), maps), dtype=np.uint64)
    if full.any():
        bit, own_map = np.uint64(1) << (hashes & np.uint64(63)), hashes >> np.uint64(6) & np.uint64(maps - 1)
        for k in range(maps):
            bits[full, k] = np.bitwise_xor.reduceat(bit * (own_map == k), first[:-1][full])
    return pa.ListArray.from_arrays(pa.array(np.arange(0, bits.size + 1, maps, dtype=np.int32)), pa.array(bits.ravel().view(np.int64)))


def least_apart(a: str, b: str, maps: int) -> Column:
    """The least number of elements that are in only one of two sets, from the columns of their bitmaps."""
    return sum(F.bit_count(F.get(a, F.lit(k)).bitwiseXOR(F.get(b, F.lit(k)))) for k in range(maps))


def band_keys(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Band keys of each non-empty set: runs of minima under different orders of the hashes."""
    starts = first[:-1][np.diff(first) > 0]
    keys = np.zeros((len(starts), BANDS), dtype=np.uint64)
    if len(starts):
        for k, factor in enumerate(_FACTORS):
            band = keys[:, k // BAND_ROWS]
            band += mix(np.minimum.reduceat(hashes * factor, starts) + np.uint64(k))
    return keys.view(np.int64)


def document_sets(docs: DataFrame, columns: list[str], size: int) -> DataFrame:
    """``columns`` of every document, its n_shingles, set_key, bitmaps and bands."""
    kept = docs.select(*columns, F.col("text").cast("binary").alias("__text"))
    schema = StructType([*kept.schema.fields[:-1], StructField("n_shingles", LongType()), StructField("set_key", LongType()),
                         StructField("bitmaps", ArrayType(LongType())), StructField("bands", ArrayType(LongType()))])

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "__text"):
            hashes, first = shingle_sets(batch.column("__text"), size)
            counts = np.diff(first)
            ends = np.concatenate([[0], np.cumsum(counts > 0)]) * BANDS
            bands = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(band_keys(hashes, first).ravel()))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(counts.astype(np.int64)), pa.array(set_keys(hashes, first)),
                 set_bitmaps(hashes, first, BITMAPS), bands], schema.names)

    return kept.mapInArrow(sets, schema)


def set_fragments(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """The n-grams of the sets in ``wanted``, a row for each set and fragment of the n-gram order."""

    def fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()
        for batch in text_slices(batches):
            hashes, first = shingle_sets(batch.column("text"), size)
            keys = set_keys(hashes, first)
            part = (hashes >> np.uint64(61)).astype(np.int64)
            owner = np.repeat(np.arange(len(keys)), np.diff(first))
            starts = np.flatnonzero(np.diff(owner * FRAGMENTS + part, prepend=-1))
            fresh = {k: row for row, k in enumerate(keys.tolist()) if k not in sent}
            mine = np.zeros(len(keys), dtype=bool)
            mine[list(fresh.values())] = True
            if len(sent) < 1_000_000:  # repeats from other tasks are merged below in any case
                sent.update(fresh)
            lists = pa.ListArray.from_arrays(pa.array(np.append(starts, len(hashes)).astype(np.int32)),
                                             pa.array(hashes.view(np.int64)))
            rows = pa.RecordBatch.from_arrays([pa.array(keys[owner[starts]]), pa.array(part[starts]), lists],
                                              ["set_key", "fragment", "grams"])
            yield rows.filter(pa.array(mine[owner[starts]]))

    found = (docs.select(F.col("text").cast("binary").alias("text"))
             .mapInArrow(fragments, "set_key long, fragment long, grams array<long>"))
    return (found.where(may_contain(wanted, "set_key")(F.col("set_key"))).join(wanted, "set_key", "left_semi")
            .groupBy("set_key", "fragment").agg(F.any_value("grams").alias("grams")))


def close_pairs(pairs: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b), with n_a and n_b, whose sizes and bitmaps do not rule out that they are linked."""
    side = lambda name: sizes.select(F.col("set_key").alias(name), F.col("n_shingles").alias(f"n_{name}"),
                                     F.col("bitmaps").alias(f"bitmaps_{name}"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where((100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
                   & ((100 + percent) * least_apart("bitmaps_a", "bitmaps_b", BITMAPS) <= (100 - percent) * (F.col("n_a") + F.col("n_b"))))
            .select("a", "b", "n_a", "n_b"))


def linked_pairs(pairs: DataFrame, fragments: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose overlap, summed over fragments, reaches ``percent`` of their union."""
    side = lambda name: fragments.select(F.col("set_key").alias(name), "fragment", F.col("grams").alias(f"grams_{name}"))
    return (close_pairs(pairs, sizes, percent).join(side("a"), "a").join(side("b"), ["b", "fragment"])
            .groupBy("a", "b", "n_a", "n_b").agg(F.sum(F.size(F.array_intersect("grams_a", "grams_b"))).alias("both"))
            .where(100 * F.col("both") >= percent * (F.col("n_a") + F.col("n_b") - F.col("both"))).select("a", "b"))


def separate_pairs(placed: DataFrame, fragments: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of sets with the same central set that may be linked although they are in different components.

    ``placed`` has each set's central set ``high`` and its component.  Sets are compared
    by their differences from the central one.  Of two sets in different components, at
    least one, the outsider, is not linked with the central set c.  If it is linked with
    the other set v, the two differences share more than (|v - c| + r (|c| - |v|)) / 2
    n-grams, with r = (1 - t) / (1 + t).  So v looks for outsiders by its rarest
    differences only, all but that many.  Copies that were edited independently share too few to meet at all.
    """
    center = placed.where("high = set_key").select("high", F.col("component").alias("center"))
    split = placed.join(center, "high").withColumn("outside", F.col("component") != F.col("center"))
    split = split.join(split.where("outside").select("high").distinct(), "high", "left_semi").where("high <> set_key")
    grams = lambda key, name: fragments.select(F.col("set_key").alias(key), "fragment", F.col("grams").alias(name))
    # A fragment that one of the two lacks differs as a whole.
    own = split.select("high", "set_key").join(grams("set_key", "grams"), "set_key")
    central = split.select("high", "set_key").join(grams("high", "grams"), "high")
    apart = (own.unionByName(central).groupBy("high", "set_key", "fragment").agg(F.collect_list("grams").alias("sides"))
             .select("high", "set_key", F.explode(F.when(F.size("sides") == 1, F.get("sides", F.lit(0))).otherwise(F.concat(
                 F.array_except(F.get("sides", F.lit(0)), F.get("sides", F.lit(1))),
                 F.array_except(F.get("sides", F.lit(1)), F.get("sides", F.lit(0)))))).alias("gram")))
    apart = stored(apart.join(split, ["high", "set_key"]).select("high", "set_key", "component", "outside", "gram"),
                   "near_duplicates")

    outsiders = apart.where("outside")
    known = outsiders.groupBy("high", "gram").agg(F.count("*").alias("outsiders"))
    size = lambda key, name: sizes.select(F.col("set_key").alias(key), F.col("n_shingles").alias(name))
    shared = F.when(F.col("outsiders") > F.col("outside").cast("int"), F.struct("outsiders", "gram"))
    spared = F.expr(f"greatest(0, (n_apart * {100 + percent} + (n_high - n) * {100 - percent}) div {2 * (100 + percent)})")
    asked = (apart.join(known, ["high", "gram"], "left").groupBy("high", "set_key", "component")
             .agg(F.count("*").alias("n_apart"), F.sort_array(F.collect_list(shared)).alias("shared"))
             .join(size("set_key", "n"), "set_key").join(size("high", "n_high"), "high")
             .withColumn("asked", F.size("shared") - spared.cast("int")).where("asked > 0")
             .select("high", F.col("set_key").alias("v"), F.col("component").alias("v_component"),
                     F.explode(F.slice("shared", F.lit(1), F.col("asked"))["gram"]).alias("gram")))
    return (asked.join(outsiders, ["high", "gram"]).where("component <> v_component")
            .select(F.least("v", "set_key").alias("a"), F.greatest("v", "set_key").alias("b")).distinct())


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Every document's doc_id, n_shingles and component_id, the smallest doc_id it is linked with."""
    sets = stored(document_sets(docs, ["doc_id"], size), "near_duplicates")
    distinct = sets.where("n_shingles > 0").groupBy("set_key").agg(
        F.any_value("n_shingles").alias("n_shingles"), F.any_value("bands").alias("bands"))
    banded = distinct.select("set_key", "n_shingles", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("others")).where("others > 1")
    members = stored(banded.join(shared, "band"), "near_duplicates")
    # The text that others were copied from shares more bands with them than they do with each other.
    central = members.groupBy("set_key").agg(F.sum("others").alias("central"))
    heads = (members.join(central, "set_key").groupBy("band")
             .agg(F.min("set_key").alias("low"), F.max_by("set_key", "central").alias("high")))
    sizes = stored(sets.select("set_key", "n_shingles", "bitmaps").join(central, "set_key", "left_semi")
                   .dropDuplicates(["set_key"]), "near_duplicates")
    fragments = stored(set_fragments(docs, sizes.select("set_key"), size), "near_duplicates")
    ordered = lambda a, b: (F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
    headed = members.select("band", "set_key").join(heads, "band")
    stars = (headed.select(*ordered("set_key", "low")).union(headed.select(*ordered("set_key", "high")))
             .where("a < b").distinct())
    links = stored(linked_pairs(stars, fragments, sizes, percent), "near_duplicates")
    roots = connected_components(links)
    placed = headed.select("set_key", "high").join(roots.withColumnRenamed("node", "set_key"), "set_key", "left").select(
        "high", "set_key", F.coalesce("component", "set_key").alias("component"))
    rest = separate_pairs(stored(placed.distinct(), "near_duplicates"), fragments, sizes, percent)
    more = stored(linked_pairs(rest, fragments, sizes, percent), "near_duplicates")
    if more.take(1):
        roots = connected_components(links.union(more))
    group = F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_key"))
    sets = (sets.drop("bitmaps", "bands").join(roots.withColumnRenamed("node", "set_key"), "set_key", "left")
            .select("doc_id", "n_shingles", group.alias("group")))
    least = sets.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("first_id"))
    return (sets.join(least, "group", "left")
            .select("doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("component_id")))
