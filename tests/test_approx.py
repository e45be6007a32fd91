"""Approximate distinct counts stay within the promised error."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import data_dir
from scholarlake.plans import gold_marts
from scholarlake.schemas import SILVER


def test_topic_reach_estimates(spark):
    folder = data_dir("sf0.01")
    got = {r.topic: r for r in gold_marts.approx_topic_reach(spark, folder).collect()}
    rows = spark.read.schema(SILVER).parquet(f"{folder}/authorship_rows.parquet").where(F.col("topic").isNotNull())
    exact = {r.topic: r for r in rows.groupBy("topic").agg(
        F.count(F.lit(1)).alias("total_rows"), F.count_distinct("work_id").alias("works"),
        F.count_distinct("author_id").alias("authors"), F.count_distinct("institution").alias("institutions"),
    ).collect()}
    assert got.keys() == exact.keys()
    for col in ["works", "authors", "institutions"]:
        errors = [abs(got[t][col] - exact[t][col]) / max(1, exact[t][col]) for t in exact]
        assert max(errors) <= 0.10
        assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert all(got[t].total_rows == exact[t].total_rows for t in exact)
