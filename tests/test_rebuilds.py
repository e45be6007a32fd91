"""Rebuilt tables, record identity and exact parsing on small made-up rows."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from scholarlake.functions.json import json_document
from scholarlake.functions.numbers import lenient_int
from scholarlake.functions.text import snapshot_time, utc_stamp
from scholarlake.operators import pages as pg
from scholarlake.operators import upsert
from scholarlake.operators.bronze import json_roundtrip, triage_files
from scholarlake.operators.explore import category_totals
from scholarlake.operators.harvest import distinct_records
from scholarlake.operators.marts import approx_distinct
from scholarlake.plans import bronze, dashboard, gold
from scholarlake.schemas import API_PAGE
from scholarlake.sources.bronze import read_snapshot_folder
from conftest import data_dir


def test_rebuild_drops_years_that_are_gone(spark, scratch):
    rows = spark.read.parquet(f"{data_dir('sf0.001')}/authorship_rows.parquet")
    path = f"{scratch}/{gold.MASTER}"
    gold.publish(rows, scratch)
    assert dashboard.MasterStore.get(spark, path).count() == rows.count()
    fewer = rows.where("publication_year = 2020")
    assert gold.publish(fewer, scratch) == fewer.count()
    assert gold.read_master(spark, scratch).count() == fewer.count()
    assert dashboard.explore_master(spark, path).count() > 0


def test_chart_order_keeps_every_category(spark):
    rows = spark.range(25).select(F.concat(F.lit("t"), "id").alias("author"), F.col("id").alias("citations"))
    bars = category_totals(rows, "author", "citations").orderBy("position").collect()
    assert [(b.position, b.total) for b in bars] == [(k + 1, k) for k in range(25)]


def test_records_that_differ_only_by_null_are_two(spark):
    works = spark.createDataFrame(
        [("W1", None, "x", None, None), ("W1", None, "x", None, []), ("W1", None, None, "x", None), ("W1", None, "x", None, None)],
        "id string, publication_date date, title string, cited_by_count string, concepts array<struct<id:string>>")
    assert distinct_records(works).count() == 3


def test_text_that_completes_the_wrapper_is_malformed(spark):
    texts = spark.createDataFrame([("[1],[]] junk",), ('[1],["0"]] junk',), ("[1]",), ("{}",)], "content string")
    found = texts.select(json_document(F.col("content")).status).collect()
    assert [r[0] for r in found] == ["malformed", "malformed", "ok", "not_a_list"]


def test_long_decimals_are_cut_not_rounded(spark):
    texts = spark.createDataFrame([("2.99999999999999999999", 2), ("9223372036854775807.0", 2**63 - 1), ("-1.9", -1)],
                                  "text string, want long")
    assert texts.where(lenient_int("text") != F.col("want")).count() == 0


def test_sketches_count_empty_text(spark):
    assert spark.createDataFrame([("",), ("a",), (None,)], "c string").agg(approx_distinct("c")).first()[0] == 2


def test_bucket_count_stays_with_the_table(spark, scratch):
    rows = spark.range(200).select(F.col("id").cast("string").alias("k"), F.col("id").alias("v"))
    upsert.merge_greatest(spark, f"{scratch}/keyed", rows, "k", "v", buckets=5)
    upsert.merge_greatest(spark, f"{scratch}/keyed", rows, "k", "v")
    assert upsert.read_keyed(spark, f"{scratch}/keyed").count() == 200
    assert upsert.read_keyed(spark, f"{scratch}/keyed", rows.select("k").limit(1)).count() < 200
    with pytest.raises(ValueError):
        upsert.merge_greatest(spark, f"{scratch}/keyed", rows, "k", "v", buckets=64)


def test_stamps_hold_when_clocks_change(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:  # 02:30 does not exist on that day in New York
        stamps = spark.createDataFrame([("works_x_20260308_023000_0000a001.json",)], "path string").select(
            snapshot_time(F.col("path")).alias("at"))
        row = stamps.select(F.unix_seconds("at"), utc_stamp(F.col("at"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert tuple(row) == (int(dt.datetime(2026, 3, 8, 2, 30, tzinfo=dt.timezone.utc).timestamp()), "20260308_023000")


def test_unreadable_files_are_listed(spark, scratch):
    for name, text in [("good", "[1]"), ("broken", "[2]")]:
        with open(f"{scratch}/{name}.json", "w") as file:
            file.write(text)
    with open(f"{scratch}/.broken.json.crc", "wb") as file:  # a made-up checksum that does not fit
        file.write(b"crc\0\0\0\x02\0\0\0\0\x07")
    found = triage_files(read_snapshot_folder(spark, scratch)).collect()
    assert sorted((r.path, r.status) for r in found) == [("broken.json", "unreadable"), ("good.json", "ok")]


def test_round_trip_keeps_types(spark):
    text = '["5", 5, 1.50, null, {"a": null, "b": ["é"]}, true]'
    files = spark.createDataFrame([("p", text), ("q", "{}"), ("r", None), ("s", "[]")], "path string, content string")
    found = json_roundtrip(files).orderBy("work_pos").collect()
    assert [json.loads(r.work_json) for r in found] == json.loads(text)


def test_only_failed_pages_cut_chains_short(spark, scratch):
    at = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
    good = lambda following, *ids: json.dumps({"meta": {"next_cursor": following}, "results": [{"id": i} for i in ids]})
    # Made-up chains: ended by an empty page, by an error, by junk that completes brackets, and without any work.
    pages = spark.createDataFrame([
        (1, "r", "A", 1, "*", 200, at, good("a2", "W1")), (2, "r", "A", 2, "a2", 200, at, good(None)),
        (3, "r", "B", 1, "*", 200, at, good("b2", "W2")), (4, "r", "B", 2, "b2", 500, at, "{}"),
        (5, "r", "C", 1, "*", 200, at, good(None, "W3") + ",{}] junk"), (6, "r", "D", 1, "*", 200, at, good(None)),
    ], API_PAGE)
    assert {(r.concept_name, r.failed_cursor) for r in pg.cut_short(pages, 500).collect()} == {("B", "b2"), ("C", "*")}
    assert [r.concept_name for r in pg.cut_short(pages, 1).collect()] == ["C"]
    bronze.rebuild_from_pages(spark, pages, 500, f"{scratch}/bronze")
    landed = [json.loads(r.content) for r in read_snapshot_folder(spark, f"{scratch}/bronze").collect()]
    assert len(landed) == 4 and landed.count([]) == 2


def test_runs_and_files_have_names_of_their_own(spark, scratch):
    tables = data_dir("odd")
    names = [r.file_name for _ in range(2)
             for r in bronze.write_bronze_snapshots(spark, tables, f"{scratch}/bronze").collect()]
    assert len(names) == len(set(names)) > 0
