"""All layers rebuilt from stored API responses, run by run.

The folder of a replay holds ``bronze`` (one snapshot file per chain), ``silver`` (a part per
run), ``gold`` and ``runs``, the record of what has landed.  A run is recorded after all layers
are written, and its files and rows replace what an interrupted call left of them, so the next
call takes up exactly the runs that are missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scholarlake.functions.text import snapshot_file_name
from scholarlake.operators import flatten as fl
from scholarlake.operators import pages as pg
from scholarlake.plans import bronze, gold
from scholarlake.schemas import SILVER, SILVER_COLUMNS
from scholarlake.session import run_dir
from scholarlake.sources.tables import read_layer, read_table, stored

RUNS = T.StructType([T.StructField("run_id", T.StringType()), T.StructField("run_time", T.TimestampType()),
                     T.StructField("files", T.LongType()), T.StructField("works", T.LongType())])
RUN_SILVER = T.StructType([*SILVER.fields, RUNS["run_id"]])


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    found = read_layer(spark, path, schema)
    return spark.createDataFrame([], schema) if found is None else found


def land_runs(spark: SparkSession, pages: DataFrame, root: str) -> DataFrame | None:
    """Land the runs of ``pages`` that ``root`` has no record of as bronze files and silver rows; return their record, if any."""
    pages = pages.join(_read(spark, f"{root}/runs", RUNS), "run_id", "left_anti")
    if pages.isEmpty():
        return None
    times = pages.groupBy("run_id").agg(F.min("fetched_at").alias("requested_at"))
    own_id = F.lower(F.lpad(F.hex(F.crc32(F.concat_ws("/", *pg.CHAIN))), 8, "0"))  # terms may differ by a space only
    chains = pages.select(*pg.CHAIN).distinct().join(times, "run_id").withColumn(
        "file_name", snapshot_file_name(F.col("concept_name"), F.col("requested_at"), own_id))
    docs = stored(bronze.chain_documents(pg.chain_works(pages, pg.ALL_WORKS), chains), "replay")
    bronze.write_documents(docs, f"{root}/bronze", replace=True)
    silver = fl.bronze_to_silver_rows(docs.select(F.col("file_name").alias("path"), "content"))
    (silver.join(docs.select(F.col("file_name").alias("source_file"), "run_id"), "source_file").select(*SILVER_COLUMNS, "run_id")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(f"{root}/silver"))
    return docs.groupBy("run_id").agg(F.first("requested_at").alias("run_time"), F.count(F.lit(1)).alias("files"),
                                      F.sum("n_works").alias("works"))


def run_contributions(runs: DataFrame, silver: DataFrame) -> DataFrame:
    """``runs`` with their silver_rows and new_works, the works that no earlier run holds."""
    rows = silver.groupBy("run_id").agg(F.count(F.lit(1)).alias("silver_rows"))
    seen = silver.where("work_id IS NOT NULL").select("run_id", "work_id").distinct().join(runs, "run_id")
    first = seen.groupBy("work_id").agg(F.min(F.struct("run_time", "run_id")).alias("first"))
    new = first.groupBy("first.run_id").agg(F.count(F.lit(1)).alias("new_works"))
    return runs.join(rows, "run_id", "left").join(new, "run_id", "left").select(
        *runs.columns, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("silver_rows", "new_works")])


def replay_stored_harvests(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Land all stored harvest runs that are new to ``root``, rebuild gold, and report what each run contributed."""
    root = (root or run_dir(spark, "replay")).rstrip("/")
    landed = land_runs(spark, read_table(spark, tables_dir, "api_pages"), root)
    silver = _read(spark, f"{root}/silver", RUN_SILVER)
    if landed is not None:
        gold.build_gold(spark, silver.select(*SILVER_COLUMNS), f"{root}/gold")
        landed.write.mode("append").parquet(f"{root}/runs")
    return run_contributions(_read(spark, f"{root}/runs", RUNS), silver)
