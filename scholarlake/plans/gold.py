"""Silver-to-gold job: four marts and the published master table."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scholarlake.operators import marts
from scholarlake.plans.dashboard import MasterStore
from scholarlake.schemas import HIERARCHY, ROW_ORDER, SILVER, SILVER_COLUMNS
from scholarlake.session import run_dir
from scholarlake.sources.tables import read_layer, table_path

REPORT = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())])
MASTER = "all_works"


def _write(df: DataFrame, path: str, name: str, partition_by: list[str] | None = None) -> int:
    obs = Observation(name)
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").option(
        "partitionOverwriteMode", "static")  # years that the new rows lack must go too
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get["rows"])


def publish(silver: DataFrame, gold_dir: str) -> int:
    """Write silver unchanged as the master, laid out by publication year.

    Rows are range-partitioned on the year and then the row order, so a
    year holding a large share of all rows is split over many tasks and
    files while small years stay in few; files come out sorted by row.
    """
    laid_out = silver.select(*SILVER_COLUMNS).repartitionByRange("publication_year", *ROW_ORDER)
    path = f"{gold_dir}/{MASTER}"
    rows = _write(laid_out, path, MASTER, ["publication_year"])
    MasterStore.refresh(silver.sparkSession, path)  # a loaded master would read files that are gone
    return rows


def read_master(spark: SparkSession, gold_dir: str) -> DataFrame | None:
    """The published master in silver column order."""
    df = read_layer(spark, f"{gold_dir}/{MASTER}", SILVER)
    return None if df is None else df.select(*SILVER_COLUMNS)


@dataclass
class GoldRun:
    report: DataFrame  # table_name, row_count
    gold_dir: str


def build_gold(spark: SparkSession, silver: DataFrame | None, gold_dir: str | None = None) -> GoldRun:
    """Overwrite yearly_trends, top_authors, top_institutions, top_works and all_works.

    Each table is its own job reading only the silver columns it needs;
    the five jobs are independent, so they are submitted together and
    share the cluster.  Sorted marts are written in their reading order.
    A missing silver table is a quiet stop that writes nothing.
    """
    gold_dir = gold_dir or run_dir(spark, "gold")
    if silver is None:
        return GoldRun(spark.createDataFrame([], REPORT), gold_dir)
    tables = {
        "yearly_trends": lambda: _write(
            marts.yearly_trends(silver).orderBy(*HIERARCHY, "publication_year"),
            f"{gold_dir}/yearly_trends", "yearly_trends"),
        "top_authors": lambda: _write(
            marts.author_totals(silver).orderBy(F.desc("total_citations"), *HIERARCHY, "author_name"),
            f"{gold_dir}/top_authors", "top_authors"),
        "top_institutions": lambda: _write(
            marts.institution_totals(silver).orderBy(F.desc("total_works"), *HIERARCHY, "institution"),
            f"{gold_dir}/top_institutions", "top_institutions"),
        "top_works": lambda: _write(
            marts.top_works_per_topic(marts.collapse_works(silver))
            .orderBy(F.desc("cited_by_count"), "topic", "rank")
            .select("domain", "field", "topic", "title", "cited_by_count", "publication_year", "institution"),
            f"{gold_dir}/top_works", "top_works"),
        MASTER: lambda: publish(silver, gold_dir),
    }
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        futures = {name: pool.submit(job) for name, job in tables.items()}
        counts = {name: future.result() for name, future in futures.items()}
    report = spark.createDataFrame(list(counts.items()), REPORT)
    return GoldRun(report, gold_dir)


def silver_to_gold(spark: SparkSession, tables_dir: str, gold_dir: str | None = None) -> DataFrame:
    """Rows written per gold table, from the master authorship rows as silver."""
    silver = read_layer(spark, table_path(tables_dir, "authorship_rows"), SILVER)
    return build_gold(spark, silver, gold_dir).report


def publish_master(spark: SparkSession, tables_dir: str, gold_dir: str | None = None) -> DataFrame:
    """The master written partitioned by year and read back in silver order."""
    gold_dir = gold_dir or run_dir(spark, "gold")
    silver = read_layer(spark, table_path(tables_dir, "authorship_rows"), SILVER)
    if silver is None:
        return spark.createDataFrame([], SILVER)
    publish(silver, gold_dir)
    return read_master(spark, gold_dir)


# Reference SQL (DuckDB dialect): the published master equals its input.
PUBLISH_MASTER_SQL = "SELECT * FROM authorship_rows"
