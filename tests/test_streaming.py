"""Streaming jobs: arrival in parts, restarts, and equality with batch results."""

from __future__ import annotations

import pandas as pd
import pytest

import brute
from conftest import canon, data_dir
from scholarlake.schemas import SILVER_COLUMNS
from scholarlake.streaming import snapshots as st


def _land_in_parts(spark, folder: str, target: str, parts: int) -> list[str]:
    """Copy the snapshot-file table into ``parts`` parquet parts, oldest first."""
    files = spark.read.parquet(f"{folder}/snapshot_files.parquet").orderBy("modified_at").collect()
    chunk = max(1, -(-len(files) // parts))
    written = []
    schema = spark.read.parquet(f"{folder}/snapshot_files.parquet").schema
    for i in range(0, len(files), chunk):
        path = f"{target}/snapshot_files.parquet/part={i // chunk}"
        spark.createDataFrame(files[i:i + chunk], schema).coalesce(1).write.parquet(path)
        written.append(path)
    return written


@pytest.fixture(scope="module")
def expected():
    files = pd.read_parquet(f"{data_dir('odd')}/snapshot_files.parquet")
    return brute.parse_files(files)


def test_incremental_equals_full_build_across_restarts(spark, scratch, expected):
    folder = data_dir("odd")
    source = f"{scratch}/tables"
    table = spark.read.parquet(f"{folder}/snapshot_files.parquet")
    rows = table.orderBy("modified_at").collect()
    spark.createDataFrame(rows[:5], table.schema).write.parquet(f"{source}/snapshot_files.parquet/part=0")
    root = f"{scratch}/incremental"
    st.refresh_incremental(spark, source, root)
    spark.createDataFrame(rows[5:], table.schema).write.parquet(f"{source}/snapshot_files.parquet/part=1")
    st.refresh_incremental(spark, source, root)
    again = st.refresh_incremental(spark, source, root)  # nothing new: no duplicates
    _, docs = expected
    assert canon(again.collect()) == canon(brute.silver_rows(docs))
    assert spark.read.parquet(f"{root}/gold/yearly_trends").count() > 0


def test_triage_stream_sees_each_file_once(spark, scratch, expected):
    folder = data_dir("odd")
    _land_in_parts(spark, folder, f"{scratch}/tables", 3)
    root = f"{scratch}/triage"
    st.stream_triage_quarantine(spark, f"{scratch}/tables", root)
    got = st.stream_triage_quarantine(spark, f"{scratch}/tables", root)
    triage, _ = expected
    assert canon(got.select("path", "status", "n_works").collect()) == canon(triage)
    bad = spark.read.parquet(f"{root}/quarantine").select("path", "status").collect()
    assert canon(bad) == canon([(p, s) for p, s, _ in triage if s != "ok"])


def test_latest_citations_ignore_arrival_order(spark, scratch, expected):
    folder = data_dir("odd")
    _land_in_parts(spark, folder, f"{scratch}/tables", 4)
    got = st.stream_latest_citations(spark, f"{scratch}/tables", f"{scratch}/latest")
    _, docs = expected
    want = brute.latest_citations(docs)
    rows = got.collect()
    assert len(rows) == len(want)
    for r in rows:
        cited, stamp, path = want[r.work_id]
        assert (r.cited_by_count, r.source_file) == (cited, path)
        assert r.snapshot_time.strftime("%Y%m%d_%H%M%S") == stamp


def test_folder_stream_equals_batch_read(spark, scratch):
    # Land real snapshot files with the harvest writer, then stream the folder.
    from scholarlake.plans import bronze
    from scholarlake.operators.flatten import bronze_to_silver_rows
    from scholarlake.sources.bronze import read_snapshot_folder, stream_snapshot_folder

    tables = data_dir("sf0.001")
    folder = f"{scratch}/bronze"
    bronze.write_bronze_snapshots(spark, tables, folder)
    root = f"{scratch}/folder_stream"
    st.silver_stream(spark, stream_snapshot_folder(spark, folder, max_files_per_trigger=3), root)
    streamed = st.read_batches(spark, root, "silver").select(*SILVER_COLUMNS)
    batch = bronze_to_silver_rows(read_snapshot_folder(spark, folder))
    assert streamed.count() > 0
    assert canon(streamed.collect()) == canon(batch.collect())


def test_continuous_stream_can_be_stopped_and_resumed(spark, scratch, expected):
    from scholarlake.sources.bronze import stream_snapshot_table

    folder = data_dir("odd")
    _land_in_parts(spark, folder, f"{scratch}/tables", 2)
    root = f"{scratch}/running"
    files = stream_snapshot_table(spark, f"{scratch}/tables/snapshot_files.parquet")
    run = st.silver_stream(spark, files, root, available_now=False)
    run.query.processAllAvailable()
    run.query.stop()
    st.silver_stream(spark, files, root)  # resumes: nothing new, nothing repeated
    _, docs = expected
    got = st.read_batches(spark, root, "silver").select(*SILVER_COLUMNS)
    assert canon(got.collect()) == canon(brute.silver_rows(docs))
