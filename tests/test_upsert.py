"""Keyed merge of snapshot rows into the latest-works table."""

from __future__ import annotations

import re

import pandas as pd

from conftest import canon, data_dir
from scholarlake.operators import latest as lt
from scholarlake.schemas import SILVER


def _brute(rows: pd.DataFrame) -> list[tuple]:
    out = []
    for wid, g in rows[rows.work_id.notna()].groupby("work_id"):
        g = g.assign(stamp=g.source_file.map(lambda p: re.search(r"_(\d{8}_\d{6})_", p).group(1)))
        g = g.sort_values(["stamp", "source_file", "work_pos", "author_pos"],
                          ascending=[False, False, True, True])
        top = g.iloc[0]
        out.append((wid, top.title, top.publication_year, top.cited_by_count, top.topic, top.domain, top.field,
                    top.source_file, g.source_file.nunique()))
    return out


def _slim(df):
    return df.select("work_id", "title", "publication_year", "cited_by_count", "topic", "domain", "field",
                     "source_file", "snapshots")


def test_merge_in_two_parts_equals_one_merge_and_is_idempotent(spark, scratch):
    folder = data_dir("sf0.001")
    rows = spark.read.schema(SILVER).parquet(f"{folder}/authorship_rows.parquet")
    files = sorted(r[0] for r in rows.select("source_file").distinct().collect())
    late, early = files[: len(files) // 2], files[len(files) // 2:]
    root = f"{scratch}/works"
    lt.merge_latest_works(spark, rows.where(rows.source_file.isin(early)), root)
    lt.merge_latest_works(spark, rows.where(rows.source_file.isin(late)), root)
    once = canon(_slim(lt.merge_latest_works(spark, rows, root)).collect())
    assert once == canon(_brute(pd.read_parquet(f"{folder}/authorship_rows.parquet")))
    again = canon(_slim(lt.merge_latest_works(spark, rows, root)).collect())
    assert again == once


def test_merging_nothing_gives_an_empty_table(spark, scratch):
    rows = spark.read.schema(SILVER).parquet(f"{data_dir('sf0.001')}/authorship_rows.parquet").limit(0)
    out = lt.merge_latest_works(spark, rows, f"{scratch}/empty")
    assert out.count() == 0
    assert out.columns == ["work_id", "title", "publication_year", "cited_by_count", "topic", "domain", "field",
                           "snapshot_time", "source_file", "snapshots"]


def test_merge_keeps_untouched_buckets_in_any_session(spark, scratch):
    from pyspark.sql import functions as F

    from scholarlake.operators import upsert

    table = f"{scratch}/keyed"
    first = spark.range(200).select(F.col("id").cast("string").alias("k"), F.col("id").alias("v"))
    upsert.merge_greatest(spark, table, first, "k", "v")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    try:
        upsert.merge_greatest(spark, table, first.where(F.col("v") < 3).withColumn("v", F.col("v") + 1000), "k", "v")
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    got = {r.k: r.v for r in upsert.read_keyed(spark, table).collect()}
    assert len(got) == 200
    assert got["0"] == 1000 and got["5"] == 5
