"""Marts kept by a stream against marts built from all rows at once."""

from __future__ import annotations

from conftest import canon, data_dir

from scholarlake.operators import marts
from scholarlake.operators.flatten import bronze_to_silver_rows
from scholarlake.sources import read_table
from scholarlake.streaming import live_marts


def rebuilt(silver) -> list[tuple]:
    rows = [("yearly_trends", r.domain, r.field, r.topic, r.publication_year, None, r.total_works, r.total_citations, None)
            for r in marts.yearly_trends(silver).collect()]
    rows += [("top_authors", r.domain, r.field, r.topic, None, r.author_name, r.total_works, r.total_citations, None)
             for r in marts.author_totals(silver).collect()]
    rows += [("top_institutions", r.domain, r.field, r.topic, None, r.institution, r.total_works, r.total_citations, None)
             for r in marts.institution_totals(silver).collect()]
    return rows + [("top_works", r.domain, r.field, r.topic, r.publication_year, r.title, None, r.cited_by_count, r.institution)
                   for r in marts.top_works_per_topic(marts.collapse_works(silver)).collect()]


def test_marts_equal_a_rebuild_after_every_arrival(spark, scratch):
    files = read_table(spark, data_dir("odd"), "snapshot_files").orderBy("path").collect()  # not the order of their times
    table = f"{scratch}/tables/snapshot_files.parquet"
    for part in (files[1::3], files[::3], files[2::3]):
        spark.createDataFrame(part, read_table(spark, data_dir("odd"), "snapshot_files").schema).coalesce(1).write.mode("append").parquet(table)
        got = live_marts.maintain_gold_marts(spark, f"{scratch}/tables", f"{scratch}/root")
        assert canon(got.collect()) == canon(rebuilt(bronze_to_silver_rows(read_table(spark, f"{scratch}/tables", "snapshot_files"))))
    assert canon(live_marts.maintain_gold_marts(spark, f"{scratch}/tables", f"{scratch}/root").collect()) == canon(got.collect())


def test_repeated_batch_changes_nothing(spark, scratch):
    silver = read_table(spark, data_dir("sf0.001"), "authorship_rows")
    early, late = silver.where("source_file < 'archive/works_M'"), silver.where("source_file >= 'archive/works_M'")
    for batch_id, rows in enumerate([early, late]):
        for _ in range(2):  # the first attempt ends before the stream notes it
            live_marts.add_batch(spark, rows, scratch, batch_id)
    assert early.count() and late.count()
    assert canon(live_marts.current_marts(spark, scratch).collect()) == canon(rebuilt(silver))
