"""The gold build and the one-page session agree with the single queries."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import canon, data_dir
from scholarlake.operators.explore import ExploreFilters
from scholarlake.plans import dashboard, gold, gold_marts


def test_silver_to_gold_counts_and_tables(spark, scratch):
    tables = data_dir("odd")
    report = {r.table_name: r.row_count for r in gold.silver_to_gold(spark, tables, f"{scratch}/gold").collect()}
    expected = {
        "yearly_trends": gold_marts.yearly_trends(spark, tables).count(),
        "top_authors": gold_marts.author_totals(spark, tables).count(),
        "top_institutions": gold_marts.institution_totals(spark, tables).count(),
        "top_works": gold_marts.top_works_per_topic(spark, tables).count(),
        "all_works": spark.read.parquet(f"{tables}/authorship_rows.parquet").count(),
    }
    assert report == expected
    written = spark.read.parquet(f"{scratch}/gold/top_works")
    assert written.columns == ["domain", "field", "topic", "title", "cited_by_count", "publication_year",
                               "institution"]
    trends = spark.read.parquet(f"{scratch}/gold/yearly_trends")
    assert canon(trends.collect()) == canon(gold_marts.yearly_trends(spark, tables).collect())


def test_missing_silver_is_a_quiet_stop(spark, scratch):
    assert gold.silver_to_gold(spark, f"{scratch}/nothing", f"{scratch}/gold").count() == 0


def test_session_panels_match_single_queries(spark):
    tables = data_dir("odd")
    some = spark.read.parquet(f"{tables}/authorship_rows.parquet").where(F.col("topic").isNotNull()).first()
    filters = ExploreFilters(topic=some.topic)
    panels = dashboard.dashboard_session(spark, tables, filters).cache()

    def panel(name):
        return panels.where(F.col("panel") == name)

    kpi = dashboard.headline_kpis(spark, tables, filters).first()
    got = {r.label: (r.value, r.detail) for r in panel("kpi").collect()}
    assert got["total_works"] == (kpi.total_works, kpi.total_works_text)
    assert got["total_citations"] == (kpi.total_citations, kpi.total_citations_text)
    assert got["years_covered"][1] == kpi.years_covered
    authors = [(r.position, r.label, r.value) for r in panel("authors").orderBy("position").collect()]
    assert authors == [tuple(r) for r in dashboard.top_authors_by_citations(spark, tables, filters)
                       .orderBy("rank").collect()]
    growth = {(int(r.label), r.value) for r in panel("growth").collect()}
    assert growth == {tuple(r) for r in dashboard.works_per_year(spark, tables, filters).collect()}
    assert panel("detail").count() == dashboard.detail_rows(spark, tables, filters).count()
    assert panel("domain_facet").count() == dashboard.domain_facet(spark, tables).count()


def test_pipeline_output_can_be_explored(spark, scratch):
    tables = data_dir("sf0.001")
    gold.silver_to_gold(spark, tables, f"{scratch}/gold")
    panels = dashboard.explore_master(spark, f"{scratch}/gold/all_works")
    kpi = {r.label: r.value for r in panels.where(F.col("panel") == "kpi").collect()}
    assert kpi["total_works"] == dashboard.headline_kpis(spark, tables).first().total_works
