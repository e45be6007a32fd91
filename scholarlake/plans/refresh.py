"""Scheduled full refresh: harvest, then silver from all snapshots, then gold."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scholarlake.functions.json import OK
from scholarlake.operators import bronze as br
from scholarlake.operators import harvest as hv
from scholarlake.operators import pages as pg
from scholarlake.plans import bronze, gold, silver
from scholarlake.session import run_dir
from scholarlake.sources.tables import read_table

REPORT = T.StructType([T.StructField("layer", T.StringType()), T.StructField("row_count", T.LongType())])


def refresh_batch(spark: SparkSession, tables_dir: str, root: str | None = None,
                  run_ts: dt.datetime | None = None, run_id: str | None = None) -> DataFrame:
    """Run the three layers in order; rows written per layer.

    New snapshot files are appended to ``<root>/bronze``; silver is
    rebuilt from the snapshot-file table plus every file in that folder;
    gold is rebuilt from the new silver.  Each step starts only after the
    previous one has finished, since each consumes what the last wrote.
    """
    root = root or run_dir(spark, "refresh")
    run = bronze.harvest_requests(spark, read_table(spark, tables_dir, "harvest_requests"),
                                  read_table(spark, tables_dir, "concept_catalog"),
                                  read_table(spark, tables_dir, "works"),
                                  f"{root}/bronze", run_ts, run_id)
    harvested = int(run.files.agg({"n_works": "sum"}).first()[0] or 0)
    files = silver.snapshot_files(spark, tables_dir, [run.bronze_dir])
    silver_run = silver.run_bronze_to_silver(spark, files, f"{root}/silver")
    gold_run = gold.build_gold(spark, silver_run.silver, f"{root}/gold")
    gold_rows = int(gold_run.report.agg({"row_count": "sum"}).first()[0] or 0)
    return spark.createDataFrame(
        [("bronze", harvested), ("silver", silver_run.rows_written), ("gold", gold_rows)], REPORT)


def find_problems(requests: DataFrame, catalog: DataFrame, pages: DataFrame, files: DataFrame, limit: int = hv.DEFAULT_LIMIT) -> DataFrame:
    """What a refresh over these inputs cannot use: kind, item, happened_at and reason, one row per problem.

    Kinds: ``unmatched_request`` (no concept has the term), ``cut_chain`` (a failed page ends
    a stored harvest before it has ``limit`` works) and ``skipped_file`` (not a JSON array).
    """
    unmatched = hv.resolve_concepts(requests, catalog).where("concept_id IS NULL").select(
        F.lit("unmatched_request").alias("kind"), F.col("concept_name").alias("item"), F.col("requested_at").alias("happened_at"),
        F.lit("no_match").alias("reason"))
    cut = pg.cut_short(pages, limit).select(F.lit("cut_chain"), F.concat_ws("/", *pg.CHAIN), "fetched_at", "problem")
    skipped = br.triaged(files).where(F.col("status") != OK).select(F.lit("skipped_file"), "path", "modified_at", "status")
    return unmatched.union(cut).union(skipped)


def refresh_problems(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The problems of a refresh, written to ``<root>/problems`` and read back."""
    path = f"{root or run_dir(spark, 'problems')}/problems"
    tables = (read_table(spark, tables_dir, name) for name in ("harvest_requests", "concept_catalog", "api_pages", "snapshot_files"))
    problems = find_problems(*tables)
    problems.write.mode("overwrite").parquet(path)
    return spark.read.schema(problems.schema).parquet(path)
