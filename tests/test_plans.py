"""Physical plans have the shape the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from conftest import data_dir
from scholarlake.operators import explore as ex
from scholarlake.operators import marts
from scholarlake.plans import dashboard, gold, gold_marts
from scholarlake.schemas import SILVER


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_global_top_k_is_take_ordered(spark):
    plan = _plan(dashboard.detail_rows(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in plan


def test_per_group_top_k_limits_before_shuffle(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(gold_marts.top_works_per_topic(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in plan


def test_first_row_per_work_is_partially_aggregated(spark):
    rows = spark.read.schema(SILVER).parquet(f"{data_dir('sf0.001')}/authorship_rows.parquet")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(ex.distinct_works(rows))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "Window" not in plan
    assert plan.count("Aggregate") >= 2  # partial before the exchange, final after


def test_scans_are_pruned_and_filtered(spark):
    rows = spark.read.schema(SILVER).parquet(f"{data_dir('sf0.001')}/authorship_rows.parquet")
    plan = _plan(marts.yearly_trends(rows.where(F.col("topic") == "x")))
    assert "EqualTo(topic,x)" in [l for l in plan.splitlines() if l.startswith("PushedFilters")][0]
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert read and all("author_name" not in r and "source_file" not in r for r in read)


def test_master_read_prunes_year_partitions(spark, scratch):
    silver_rows = spark.read.schema(SILVER).parquet(f"{data_dir('sf0.001')}/authorship_rows.parquet")
    gold.publish(silver_rows, scratch)
    master = gold.read_master(spark, scratch).where(F.col("publication_year") == 2024)
    assert "PartitionFilters: [isnotnull(publication_year" in _plan(master)
