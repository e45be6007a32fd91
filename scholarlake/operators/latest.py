"""Latest values per work across snapshots.

A snapshot's time is the stamp in its file name, not when the file
arrived, so a late file with an older stamp never wins.  Ties go to the
greater path, then to the first position in the file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scholarlake.functions.numbers import lenient_int
from scholarlake.functions.text import snapshot_time
from scholarlake.operators import upsert
from scholarlake.operators.bronze import IS_OBJECT, explode_parsed, triaged
from scholarlake.schemas import SILVER


def citation_candidates(files: DataFrame) -> DataFrame:
    """The best element per work id within a set of snapshot files.

    Columns: work_id, cited_by_count, snapshot_time, source_file and
    ``_order`` (snapshot time, path, negated position), the merge order.
    """
    # Each element is parsed inside the array, before the explode, so the
    # id test below reads the explode's output and is never pushed onto the
    # parse itself.
    parsed = triaged(files).select(
        F.col("path").alias("source_file"),
        F.transform("elements", lambda e: F.when(e.rlike(IS_OBJECT),
                                                 F.from_json(e, "id string, cited_by_count string"))).alias("_recs"))
    rec = F.col("_rec")
    rows = explode_parsed(parsed, "_recs", "work_pos", "_rec").select(
        rec.getField("id").alias("work_id"),
        lenient_int(rec.getField("cited_by_count")).alias("cited_by_count"),
        snapshot_time(F.col("source_file")).alias("snapshot_time"),
        "source_file", F.col("work_pos"),
    ).where(F.col("work_id").isNotNull())
    order = F.struct("snapshot_time", "source_file", (-F.col("work_pos")).alias("neg_pos"))
    return (rows.groupBy("work_id")
            .agg(F.max_by(F.struct("cited_by_count", "snapshot_time", "source_file"), order).alias("_r"),
                 F.max(order).alias("_order"))
            .select("work_id", "_r.cited_by_count", "_r.snapshot_time", "_r.source_file", "_order"))


LATEST_WORK_FIELDS = ["title", "publication_year", "cited_by_count", "topic", "domain", "field"]
LATEST_WORKS = T.StructType(
    [SILVER[c] for c in ["work_id", *LATEST_WORK_FIELDS]]
    + [T.StructField("snapshot_time", T.TimestampType()), T.StructField("source_file", T.StringType()),
       T.StructField("snapshots", T.LongType())])


def latest_work_candidates(rows: DataFrame) -> DataFrame:
    """Per non-null work_id, its row in the latest snapshot with the smallest place.

    Columns: work_id, the work fields, snapshot_time, source_file and
    ``_order``, the merge order.
    """
    keyed = rows.where(F.col("work_id").isNotNull()).withColumn("snapshot_time", snapshot_time(F.col("source_file")))
    order = F.struct("snapshot_time", "source_file", (-F.col("work_pos")).alias("neg_work"),
                     (-F.col("author_pos")).alias("neg_author"))
    payload = F.struct(*LATEST_WORK_FIELDS, "snapshot_time", "source_file")
    return (keyed.groupBy("work_id")
            .agg(F.max_by(payload, order).alias("_r"), F.max(order).alias("_order"))
            .select("work_id", *[F.col("_r").getField(c).alias(c) for c in LATEST_WORK_FIELDS + [
                "snapshot_time", "source_file"]], "_order"))


def merge_latest_works(spark: SparkSession, rows: DataFrame, root: str,
                       buckets: int | None = None) -> DataFrame:
    """Merge authorship rows into the works table under ``root``; return the table.

    ``root/work_snapshots`` records which snapshot files each work was
    seen in, so ``snapshots`` stays exact when the same rows are merged
    again; ``root/latest_works`` holds one row per work.
    """
    rows = rows.select(*[f.name for f in SILVER.fields])
    pairs = (rows.where(F.col("work_id").isNotNull())
             .select("work_id", "source_file"))
    upsert.append_new(spark, f"{root}/work_snapshots", pairs, ["work_id", "source_file"], "work_id", buckets)
    seen = upsert.read_keyed(spark, f"{root}/work_snapshots", pairs.select("work_id"))
    if seen is None:
        return spark.createDataFrame([], LATEST_WORKS)
    counts = seen.join(pairs.select("work_id").distinct(), "work_id", "left_semi") \
        .groupBy("work_id").agg(F.count_distinct("source_file").alias("snapshots"))
    changes = latest_work_candidates(rows).join(counts, "work_id")
    upsert.merge_greatest(spark, f"{root}/latest_works", changes, "work_id", "_order", buckets,
                          fresh=("snapshots",))
    table = upsert.read_keyed(spark, f"{root}/latest_works")
    if table is None:
        return spark.createDataFrame([], LATEST_WORKS)
    return table.select(
        "work_id", *LATEST_WORK_FIELDS, "snapshot_time", "source_file", F.col("snapshots").cast("bigint"))
