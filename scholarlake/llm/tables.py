"""Reading the text tables, and filters on their keys."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarlake.sources.tables import table_path


def read_text_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the text tables (documents, labels, pages, benchmark) as stored."""
    return spark.read.parquet(table_path(tables_dir, name))


def key_remainder(column: str, divisor: int) -> Column:
    """Remainder of a key's CRC-32, for splits that never change."""
    return F.crc32(F.col(column).cast("string")) % divisor


def byte_at(table: bytes, index: Column) -> Column:
    """The byte at an index of a constant table of values below 128.

    Unlike an array, a binary constant is neither copied nor parsed again for every row.
    """
    return F.ascii(F.substring(F.lit(table), index.cast("int") + 1, F.lit(1)).cast("string"))


def may_contain(keys: DataFrame, column: str, slots: int = 1 << 14) -> Callable[[Column], Column]:
    """A filter of fixed size that is true for every key of ``keys`` and false for most others.

    It holds 56 bits a slot, as eight bytes of seven bits, so it fits into a plan however
    many keys there are; with very many it merely lets more rows pass to the join behind it.
    """
    slot = lambda key: F.pmod(F.shiftrightunsigned(key, 6), F.lit(slots))
    place = lambda key: F.pmod(key, F.lit(56)).cast("int")
    bit = lambda at: F.call_function("shiftleft", F.lit(1).cast("long"), at)
    own = F.xxhash64(column)
    found = dict(keys.groupBy(slot(own).alias("slot")).agg(F.bit_or(bit(place(own))).alias("bits")).collect())
    table = bytes(found.get(k, 0) >> 7 * part & 127 for k in range(slots) for part in range(8))

    def test(key: Column) -> Column:
        key = F.xxhash64(key)
        byte = byte_at(table, slot(key) * 8 + F.floor(place(key) / 7))
        return byte.cast("long").bitwiseAND(bit(place(key) % 7)) != 0

    return test
