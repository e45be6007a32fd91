"""Gold marts built from the silver authorship rows.

Group keys with a null part are left out of every mart.  Distinct works
count each non-null work_id once per group, while citations are summed
over authorship rows, so a work counts once per author and per snapshot
in ``total_citations``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scholarlake.operators.ranking import top_k_per_group
from scholarlake.schemas import HIERARCHY, ROW_ORDER

TOP_WORKS_PER_TOPIC = 10
WORK_FIELDS = ["title", "cited_by_count", "publication_year", "topic", "domain", "field"]


def _totals(silver: DataFrame, keys: list[str]) -> DataFrame:
    keyed = silver.where(F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in keys)))
    return keyed.groupBy(*keys).agg(
        F.count_distinct("work_id").alias("total_works"),
        F.sum("cited_by_count").cast("bigint").alias("total_citations"),
    )


def yearly_trends(silver: DataFrame) -> DataFrame:
    """Per domain, field, topic and year: distinct works and summed citations."""
    return _totals(silver, HIERARCHY + ["publication_year"])


def author_totals(silver: DataFrame) -> DataFrame:
    """Per domain, field, topic and author name (namesakes merge)."""
    return _totals(silver, HIERARCHY + ["author_name"])


def institution_totals(silver: DataFrame) -> DataFrame:
    """Per domain, field, topic and institution."""
    return _totals(silver, HIERARCHY + ["institution"])


def _first_known(c: str) -> Column:
    # The value of the first row where the column is set: rows where it is
    # null carry a null ordering and are ignored by min_by.
    order = F.when(F.col(c).isNotNull(), F.struct(*[F.col(o) for o in ROW_ORDER]))
    return F.min_by(F.col(c), order).alias(c)


def collapse_works(silver: DataFrame) -> DataFrame:
    """One row per non-null work_id: first known values and all institutions.

    Each of title, citations, year, topic, domain and field is taken
    separately from the first row in (source_file, work_pos, author_pos)
    order where it is not null.  institutions are the sorted distinct
    names of all the work's rows, ``[]`` when there are none.
    """
    return (silver.where(F.col("work_id").isNotNull())
            .groupBy("work_id")
            .agg(*[_first_known(c) for c in WORK_FIELDS],
                 F.array_sort(F.collect_set("institution")).alias("institutions"))
            .select("work_id", "title", "cited_by_count", "publication_year", "topic", "domain",
                    "field", "institutions"))


def top_works_per_topic(collapsed: DataFrame, k: int = TOP_WORKS_PER_TOPIC) -> DataFrame:
    """The k most cited collapsed works of every topic (topic name alone)."""
    ranked = top_k_per_group(collapsed.where(F.col("topic").isNotNull()), ["topic"],
                             [F.desc("cited_by_count"), F.asc("work_id")], k)
    return ranked.select("topic", "rank", "domain", "field", "title", "cited_by_count",
                         "publication_year", F.col("institutions").alias("institution"))


def namesake_authors(silver: DataFrame) -> DataFrame:
    """Author names carried by two or more distinct author ids."""
    return (silver.where(F.col("author_name").isNotNull())
            .groupBy("author_name")
            .agg(F.count_distinct("author_id").alias("author_ids"), F.count(F.lit(1)).alias("total_rows"))
            .where(F.col("author_ids") >= 2))


def approx_distinct(col: str, lg_k: int = 12) -> Column:
    """Estimated number of distinct non-null values of a column.

    A DataSketches HLL sketch with 2^lg_k buckets: small sets are kept
    as exact lists of hashed coupons, larger ones switch to HLL with a
    standard error near 1.6% at the default size.  Sketches merge
    across partitions before the shuffle.  The leading mark makes an
    empty text count as a value; sketches skip empty input.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), F.col(col)), lg_k))


def approx_topic_reach(silver: DataFrame, lg_k: int = 12) -> DataFrame:
    """Per topic: exact row count and sketch estimates of distinct works,
    authors and institutions."""
    return (silver.where(F.col("topic").isNotNull())
            .groupBy("topic")
            .agg(F.count(F.lit(1)).alias("total_rows"),
                 approx_distinct("work_id", lg_k).alias("works"),
                 approx_distinct("author_id", lg_k).alias("authors"),
                 approx_distinct("institution", lg_k).alias("institutions")))
