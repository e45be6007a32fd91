"""Ranked and positioned outputs.

Two shapes occur: a small top-k (at most k rows, numbered after the
limit) and a full ordered listing such as a facet, which is numbered with
distributed offsets so that no single task has to hold every value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scholarlake.session import shared_dir


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order``, numbered 1..k in that order.

    The limit is planned as a partial top-k per partition followed by a
    final merge, so only ``k`` rows per partition ever move.
    """
    limited = df.orderBy(*order).limit(k)
    return limited.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank_col), "*")


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group, numbered from 1 within the group.

    ``row_number() <= k`` over a window lets Spark insert a per-partition
    group limit before the shuffle, so a large group sends at most ``k``
    rows from each partition.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
            .where(F.col(rank_col) <= k))


def global_positions(df: DataFrame, order: list[Column], position_col: str = "position",
                     partitions: int | None = None) -> DataFrame:
    """Number all rows 1, 2, 3 ... in ``order`` without a single-task sort.

    Rows are range-partitioned and sorted within partitions; each
    partition's row count gives its offset (a table with one row per
    partition, broadcast), and a row's position is its offset plus its
    place in the partition.  The ordering must be total over the rows.

    Range bounds are sampled from the input, whose order inside shuffled
    partitions varies between evaluations; the ordered rows are therefore
    checkpointed once, so the counts and the rows see the same partitions.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or spark.sparkContext.defaultParallelism
    ordered = (df.repartitionByRange(n, *order)
               .sortWithinPartitions(*order)
               .withColumn("_part", F.spark_partition_id())
               .withColumn("_id", F.monotonically_increasing_id())
               .checkpoint())
    ordered = ordered.withColumn("_local", F.col("_id") - F.shiftleft(F.col("_part").cast("bigint"), 33))
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    return (ordered.join(F.broadcast(offsets), "_part")
            .withColumn(position_col, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local") + 1).cast("int"))
            .drop("_part", "_id", "_local", "_offset"))
