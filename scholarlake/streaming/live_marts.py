"""Gold marts kept up to date while snapshot files arrive.

Each batch adds only its own changes, in a folder per batch under three logs: ``totals`` (what
a batch adds to the works and citations of each group), ``seen`` (the works that it counts in a
group for the first time) and ``works`` (its first known values of every work).  The marts are
sums over these logs.  Silver rows of earlier batches are never read again, and a batch that is
run again replaces what it had written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scholarlake.operators import bronze as br
from scholarlake.operators import flatten as fl
from scholarlake.operators import marts
from scholarlake.schemas import HIERARCHY, ROW_ORDER
from scholarlake.session import run_dir
from scholarlake.sources.bronze import stream_snapshot_table
from scholarlake.sources.tables import read_layer, table_path
from scholarlake.streaming.snapshots import StreamRun, run_batches, write_quarantine

GROUP = ["mart", *HIERARCHY, "publication_year", "name"]
GROUPED_MARTS = {"yearly_trends": "publication_year", "top_authors": "author_name", "top_institutions": "institution"}
RESULT = ("mart string, domain string, field string, topic string, publication_year long, name string, "
          "total_works long, total_citations long, institutions array<string>")


def group_rows(silver: DataFrame) -> DataFrame:
    """Every silver row once for each grouped mart it counts in: the group, work_id and cited_by_count.

    The parts of a group that its mart does not have are 0 and an empty name.
    """
    groups = [F.struct(F.lit(mart).alias("mart"), F.col(key).isNotNull().alias("known"),
                       (F.col(key) if key == "publication_year" else F.lit(0).cast("bigint")).alias("publication_year"),
                       (F.lit("") if key == "publication_year" else F.col(key)).alias("name")) for mart, key in GROUPED_MARTS.items()]
    return (silver.na.drop(subset=HIERARCHY).select(*HIERARCHY, "work_id", "cited_by_count", F.inline(F.array(*groups)))
            .where("known").select(*GROUP, "work_id", "cited_by_count"))


def first_values(silver: DataFrame) -> DataFrame:
    """Per work, the first known value of each field with its place, and its institutions; such rows can be merged."""
    place = [F.col(c) for c in ROW_ORDER]
    return silver.where("work_id IS NOT NULL").groupBy("work_id").agg(
        *[F.min(F.when(F.col(c).isNotNull(), F.struct(*place, F.col(c).alias("value")))).alias(c) for c in marts.WORK_FIELDS],
        F.collect_set("institution").alias("institutions"))


def add_batch(spark: SparkSession, silver: DataFrame, root: str, batch_id: int) -> None:
    """Log what the silver rows of one batch add to the marts."""
    def log(df: DataFrame, name: str) -> None:
        df.write.mode("overwrite").parquet(f"{root}/{name}/batch={batch_id}")

    log(first_values(silver), "works")
    grouped = group_rows(silver).groupBy(*GROUP, "work_id").agg(F.sum("cited_by_count").alias("citations")).persist()
    seen = read_layer(spark, f"{root}/seen") if batch_id else None
    new = grouped.where("work_id IS NOT NULL").drop("citations")
    if seen is not None:
        new = new.join(seen.where(F.col("batch") < batch_id).drop("batch"), [*GROUP, "work_id"], "left_anti")
    log(new, "seen")
    new = spark.read.schema(new.schema).parquet(f"{root}/seen/batch={batch_id}")
    changes = grouped.select(*GROUP, F.lit(0).alias("works"), "citations").union(new.select(*GROUP, F.lit(1), F.lit(0)))
    log(changes.groupBy(*GROUP).agg(F.sum("works").alias("works"), F.sum("citations").alias("citations")), "totals")
    grouped.unpersist()


def current_marts(spark: SparkSession, root: str) -> DataFrame:
    """All rows of the four marts, summed up from the logs under ``root``."""
    yearly = F.col("mart") == "yearly_trends"
    grouped = (spark.read.parquet(f"{root}/totals").groupBy(*GROUP)
               .agg(F.sum("works").alias("total_works"), F.sum("citations").alias("total_citations"))
               .withColumn("publication_year", F.when(yearly, F.col("publication_year"))).withColumn("name", F.when(~yearly, F.col("name"))))
    works = (spark.read.parquet(f"{root}/works").groupBy("work_id")
             .agg(*[F.min(c)["value"].alias(c) for c in marts.WORK_FIELDS],
                  F.array_sort(F.array_distinct(F.flatten(F.collect_list("institutions")))).alias("institutions")))
    top = marts.top_works_per_topic(works).select(
        F.lit("top_works").alias("mart"), *HIERARCHY, "publication_year", F.col("title").alias("name"),
        F.lit(None).cast("bigint").alias("total_works"), F.col("cited_by_count").alias("total_citations"), F.col("institution").alias("institutions"))
    return grouped.unionByName(top, allowMissingColumns=True).to(StructType.fromDDL(RESULT))


def gold_marts_stream(spark: SparkSession, files: DataFrame, root: str, available_now: bool = True) -> StreamRun:
    """Take in arriving snapshot files and rewrite ``root/marts``, a part per mart, after each batch."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        triaged = br.triaged(batch).persist()
        write_quarantine(triaged, root, batch_id)
        silver = fl.bronze_to_silver_rows(triaged, already_triaged=True).persist()
        add_batch(spark, silver, root, batch_id)
        current_marts(spark, root).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("mart").parquet(f"{root}/marts")
        silver.unpersist()
        triaged.unpersist()

    return run_batches(files, handle, root, "marts", available_now)


def maintain_gold_marts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The rows of the four gold marts after taking in all new snapshot files."""
    root = root or run_dir(spark, "marts")
    gold_marts_stream(spark, stream_snapshot_table(spark, table_path(tables_dir, "snapshot_files")), root)
    schema = StructType.fromDDL(RESULT)
    kept = read_layer(spark, f"{root}/marts", schema)
    return spark.createDataFrame([], schema) if kept is None else kept.select(*schema.names)
