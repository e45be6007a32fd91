"""Streaming jobs that take in snapshot files as they arrive.

Every job reads a stream of snapshot-file rows (a growing snapshot-file
table, or a bronze folder via ``scholarlake.sources``) and handles each
micro-batch in ``foreachBatch``.  Progress lives in the query's
checkpoint folder, so a restart resumes after the last committed batch.
Outputs are written per batch id with overwrite, or merged by key with
greatest-wins, so re-running a batch after a failure leaves no
duplicates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scholarlake.functions.json import OK
from scholarlake.operators import bronze as br
from scholarlake.operators import flatten as fl
from scholarlake.operators import latest as lt
from scholarlake.operators import marts, upsert
from scholarlake.plans import gold
from scholarlake.schemas import HIERARCHY, SILVER, SILVER_COLUMNS
from scholarlake.session import run_dir
from scholarlake.sources.bronze import stream_snapshot_table
from scholarlake.sources.tables import read_layer, table_path


LATEST_CITATIONS = T.StructType([
    T.StructField("work_id", T.StringType()),
    T.StructField("cited_by_count", T.LongType()),
    T.StructField("snapshot_time", T.TimestampType()),
    T.StructField("source_file", T.StringType()),
])


@dataclass
class StreamRun:
    """A started stream: drained already (``available_now``) or still running."""

    root: str
    query: StreamingQuery


def _start(writer, root: str, name: str, available_now: bool, interval: str) -> StreamRun:
    writer = (writer.option("checkpointLocation", f"{root}/_progress/{name}")
              .queryName(f"{name}_{abs(hash(root)) % 10**8}"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return StreamRun(root, query)


def run_batches(stream: DataFrame, handle, root: str, name: str, available_now: bool = True,
         interval: str = "1 minute") -> StreamRun:
    """Run ``handle(batch, batch_id)`` over the stream.

    With ``available_now`` every file present is taken in and the call
    returns when done (a scheduled run); otherwise the stream keeps
    running with one batch per ``interval`` and the caller holds the query.
    """
    return _start(stream.writeStream.foreachBatch(handle), root, name, available_now, interval)


def _batch_dir(root: str, table: str, batch_id: int) -> str:
    return f"{root}/{table}/batch={batch_id}"


def write_quarantine(triaged: DataFrame, root: str, batch_id: int) -> None:
    """Paths, reasons and raw content of the bad files of one batch."""
    (triaged.where(F.col("status") != OK)
     .select("path", "modified_at", "status", "content")
     .write.mode("overwrite").parquet(_batch_dir(root, "quarantine", batch_id)))


def triage_stream(spark: SparkSession, files: DataFrame, root: str, available_now: bool = True) -> StreamRun:
    """Classify arriving files; bad ones go to the quarantine table."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        triaged = br.triaged(batch).persist()
        (triaged.select("path", "modified_at", "status",
                        F.when(F.col("status") == OK, F.size("elements")).cast("bigint").alias("n_works"))
         .write.mode("overwrite").parquet(_batch_dir(root, "triage", batch_id)))
        write_quarantine(triaged, root, batch_id)
        triaged.unpersist()

    return run_batches(files, handle, root, "triage", available_now)


def silver_stream(spark: SparkSession, files: DataFrame, root: str, available_now: bool = True) -> StreamRun:
    """Append the silver rows of arriving files to ``root/silver``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        triaged = br.triaged(batch).persist()
        write_quarantine(triaged, root, batch_id)
        (fl.bronze_to_silver_rows(triaged, already_triaged=True)
         .write.mode("overwrite").parquet(_batch_dir(root, "silver", batch_id)))
        triaged.unpersist()

    return run_batches(files, handle, root, "silver", available_now)


def latest_citations_stream(spark: SparkSession, files: DataFrame, root: str,
                            buckets: int | None = None, available_now: bool = True) -> StreamRun:
    """Upsert, per work id, the citations of its newest snapshot after each batch."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert.merge_greatest(spark, f"{root}/latest_citations", lt.citation_candidates(batch),
                              "work_id", "_order", buckets)

    return run_batches(files, handle, root, "latest_citations", available_now)


def yearly_trends_stream(spark: SparkSession, files: DataFrame, root: str, available_now: bool = True) -> StreamRun:
    """Keep the yearly trends mart current, distinct works estimated.

    A streaming aggregation keeps one distinct-count sketch and a
    citation sum per group in the state store; each batch writes the whole mart
    (one row per group) over the previous version.
    """
    # Works without a full topic path give no rows at all (a filter on the
    # flattened rows would be pushed onto the JSON parse).
    full_path = F.col("domain").isNotNull() & F.col("field").isNotNull() & F.col("topic").isNotNull()
    rows = fl.bronze_to_silver_rows(files, require=full_path)
    mart = rows.groupBy(*HIERARCHY, "publication_year").agg(
        marts.approx_distinct("work_id").alias("total_works"),
        F.sum("cited_by_count").cast("bigint").alias("total_citations"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/yearly_trends")

    return _start(mart.writeStream.outputMode("complete").foreachBatch(handle), root, "yearly_trends",
                  available_now, "1 minute")


def _table_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_snapshot_table(spark, table_path(tables_dir, "snapshot_files"))


def read_batches(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """A per-batch table without its batch column."""
    df = read_layer(spark, f"{root}/{table}")
    return None if df is None else df.drop("batch")


def refresh_incremental(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Take in new snapshot files, append their silver rows, rebuild gold.

    Returns the silver rows accumulated under ``root`` (its own silver
    table); with a fresh root this equals a full bronze-to-silver build.
    """
    root = root or run_dir(spark, "incremental")
    silver_stream(spark, _table_stream(spark, tables_dir), root)
    silver = read_batches(spark, root, "silver")
    if silver is None:
        return spark.createDataFrame([], SILVER)
    silver = silver.select(*SILVER_COLUMNS)
    gold.build_gold(spark, silver, f"{root}/gold")
    return silver


def stream_triage_quarantine(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """path, modified_at, status and n_works of every file seen by the stream."""
    root = root or run_dir(spark, "triage")
    triage_stream(spark, _table_stream(spark, tables_dir), root)
    out = read_batches(spark, root, "triage")
    return out.select("path", "modified_at", "status", "n_works")


def stream_triage_quarantine_report(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The quarantine table after the stream: path, modified_at, status and raw content of every bad file."""
    root = root or run_dir(spark, "triage")
    triage_stream(spark, _table_stream(spark, tables_dir), root)
    return read_batches(spark, root, "quarantine").select("path", "modified_at", "status", "content")


def stream_latest_citations(spark: SparkSession, tables_dir: str, root: str | None = None,
                            buckets: int | None = None) -> DataFrame:
    """work_id, cited_by_count, snapshot_time and source_file of the newest snapshot.

    ``buckets`` is the number of parts of a new table; a batch rewrites those it touches.
    """
    root = root or run_dir(spark, "latest")
    latest_citations_stream(spark, _table_stream(spark, tables_dir), root, buckets)
    out = upsert.read_keyed(spark, f"{root}/latest_citations")
    if out is None:
        return spark.createDataFrame([], LATEST_CITATIONS)
    return out.select("work_id", "cited_by_count", "snapshot_time", "source_file")


def stream_yearly_trends_approx(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The yearly trends mart kept by the stream, with estimated distinct works."""
    root = root or run_dir(spark, "trends")
    yearly_trends_stream(spark, _table_stream(spark, tables_dir), root)
    return spark.read.parquet(f"{root}/yearly_trends").select(
        *HIERARCHY, "publication_year", "total_works", "total_citations")


def upsert_latest_works(spark: SparkSession, tables_dir: str, root: str | None = None,
                        buckets: int | None = None) -> DataFrame:
    """Merge the master's rows into a works table keyed by work id, new ones in ``buckets`` parts."""
    root = root or run_dir(spark, "works")
    rows = read_layer(spark, table_path(tables_dir, "authorship_rows"), SILVER)
    return lt.merge_latest_works(spark, rows, root, buckets)
