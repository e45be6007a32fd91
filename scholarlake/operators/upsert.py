"""Keyed tables merged in place, bucket by bucket.

A keyed table is a parquet folder partitioned by ``buckets``, their number,
and ``bucket``, a hash of the key.  The number is chosen when the table is
first written and read back from it by every later merge.  A merge reads only the buckets its changes touch, keeps per
key the row with the greatest ordering value, and overwrites just those
buckets (dynamic partition overwrite).  The merged buckets are
checkpointed to the shared folder first, so the job never overwrites a
path it is still reading.  Keeping the greatest value is idempotent:
merging the same changes again leaves the table as it is, so a retried
batch is harmless.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarlake.session import shared_dir
from scholarlake.sources.tables import read_layer

BUCKETS, BUCKET = "buckets", "bucket"
# Buckets of a new keyed table.  Size it so one bucket is a comfortable task
# (around a gigabyte); small tables need few.
DEFAULT_BUCKETS = 16


def bucket_of(key: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def _touched(changes: DataFrame) -> list[int]:
    # At most ``buckets`` small integers reach the Spark driver; they prune the
    # table read to the partitions that can change.
    return [r[0] for r in changes.select(BUCKET).distinct().collect()]


def _stored(spark: SparkSession, table: str, buckets: int | None) -> tuple[DataFrame | None, int]:
    """The table, if it holds rows, and its number of buckets, which ``buckets`` must not contradict."""
    old = read_layer(spark, table)
    count = None if old is None else old.select(BUCKETS).first()
    if count is None:
        return None, buckets or DEFAULT_BUCKETS
    if buckets not in (None, count[0]):
        raise ValueError(f"{table} has {count[0]} buckets, not {buckets}; write it anew to change their number")
    return old, count[0]


def merge_greatest(spark: SparkSession, table: str, changes: DataFrame, key: str, order: str,
                   buckets: int | None = None, fresh: tuple[str, ...] = ()) -> None:
    """Merge ``changes`` into ``table`` keeping, per key, the greatest ``order``.

    ``changes`` has the table's columns without ``bucket``; ``order`` is a
    column (a struct for compound orderings) compared as a whole.  Columns
    named in ``fresh`` are taken from the changes whenever a key has one,
    whatever the order (such as a count recomputed for that key).
    """
    shared_dir(spark)
    old, buckets = _stored(spark, table, buckets)
    changes = changes.withColumn(BUCKET, bucket_of(F.col(key), buckets)).withColumn("_fresh", F.lit(1))
    cols = [c for c in changes.columns if c not in (key, BUCKET, "_fresh") and c not in fresh]
    if old is not None:
        # The changes feed both the bucket list and the merge; keep them once.
        changes = changes.persist(StorageLevel.MEMORY_AND_DISK)
        touched = _touched(changes)
        if not touched:
            changes.unpersist()
            return
        old = old.drop(BUCKETS).where(F.col(BUCKET).isin(touched)).withColumn("_fresh", F.lit(0))
        both = changes.unionByName(old)
    else:
        both = changes
    best = (both.groupBy(BUCKET, key)
            .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(order)).alias("_row"),
                 *[F.max_by(F.col(c), F.col("_fresh")).alias(c) for c in fresh])
            .select(BUCKET, key, *[F.col("_row").getField(c).alias(c) for c in cols], *fresh))
    if old is not None:
        # The merged buckets are read from the table they replace.
        best = best.checkpoint()
        changes.unpersist()
    # Replace only the buckets written here, whatever the session's setting.
    (best.withColumn(BUCKETS, F.lit(buckets)).repartition(BUCKET)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BUCKETS, BUCKET).parquet(table))


def append_new(spark: SparkSession, table: str, rows: DataFrame, key_cols: list[str], bucket_key: str,
               buckets: int | None = None) -> None:
    """Append the ``rows`` whose ``key_cols`` are not in ``table`` yet."""
    shared_dir(spark)
    old, buckets = _stored(spark, table, buckets)
    rows = rows.dropDuplicates(key_cols).withColumn(BUCKET, bucket_of(F.col(bucket_key), buckets))
    if old is not None:
        old = old.where(F.col(BUCKET).isin(_touched(rows)))
        rows = rows.join(old.select(*key_cols, BUCKET), key_cols + [BUCKET], "left_anti")
        # The new rows are decided by reading the table they are added to.
        rows = rows.checkpoint()
    (rows.withColumn(BUCKETS, F.lit(buckets)).repartition(BUCKET)
     .write.mode("append").partitionBy(BUCKETS, BUCKET).parquet(table))


def read_keyed(spark: SparkSession, table: str, keys: DataFrame | None = None) -> DataFrame | None:
    """A keyed table without its bucket columns; with a column of ``keys``, only the buckets that can hold them."""
    df = read_layer(spark, table)
    if df is not None and keys is not None:
        df, buckets = _stored(spark, table, None)
        if df is not None:
            df = df.where(F.col(BUCKET).isin(_touched(keys.select(bucket_of(F.col(keys.columns[0]), buckets).alias(BUCKET)))))
    return None if df is None else df.drop(BUCKETS, BUCKET)
