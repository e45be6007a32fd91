"""Full refresh: layers in order, reruns add snapshots but no new works."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import data_dir
from scholarlake.operators import explore as ex
from scholarlake.plans import dashboard, refresh
from scholarlake.schemas import SILVER


def test_refresh_twice_grows_rows_not_works(spark, scratch):
    tables = data_dir("sf0.001")
    root = f"{scratch}/refresh"
    first = {r.layer: r.row_count for r in refresh.refresh_batch(spark, tables, root).collect()}
    silver_once = spark.read.schema(SILVER).parquet(f"{root}/silver")
    works_once = silver_once.select("work_id").distinct().count()
    second = {r.layer: r.row_count for r in refresh.refresh_batch(spark, tables, root).collect()}
    silver_twice = spark.read.schema(SILVER).parquet(f"{root}/silver")
    assert first["bronze"] == second["bronze"] > 0
    assert second["silver"] > first["silver"]
    assert silver_twice.select("work_id").distinct().count() == works_once
    master = spark.read.parquet(f"{root}/gold/all_works")
    assert master.count() == second["silver"]
    assert master.where(F.col("publication_year").isNull()).count() == 0


def test_unknown_domain_topic_facet_is_only_all(spark):
    rows = dashboard.topic_facet(spark, data_dir("sf0.001"), "No such domain").collect()
    assert [(r.position, r.choice) for r in rows] == [(1, "All")]


def test_filters_combine_and_keep_exact_values(spark):
    master = ex.remap_domain(spark.read.schema(SILVER).parquet(f"{data_dir('odd')}/authorship_rows.parquet"))
    some = master.where(F.col("institution").isNotNull() & F.col("topic").isNotNull()).first()
    filters = ex.ExploreFilters(domain=some.domain or ex.ALL, topic=some.topic, year_lo=some.publication_year,
                                year_hi=some.publication_year, institutions=(some.institution,))
    got = ex.filter_authorships(master, filters).collect()
    assert got and all(r.topic == some.topic and r.institution == some.institution
                       and r.publication_year == some.publication_year for r in got)
    assert all(r.domain == some.domain for r in got) or some.domain is None


def test_master_store_reloads_after_refresh(spark, scratch):
    from scholarlake.plans.dashboard import MasterStore

    rows = spark.read.schema(SILVER).parquet(f"{data_dir('sf0.001')}/authorship_rows.parquet")
    path = f"{scratch}/tables/authorship_rows.parquet"
    rows.write.parquet(path)
    assert dashboard.load_master(spark, f"{scratch}/tables").count() == rows.count()
    rows.limit(10).write.mode("overwrite").parquet(path)
    assert MasterStore.refresh(spark, path).count() == 10
    assert dashboard.load_master(spark, f"{scratch}/tables").count() == 10
