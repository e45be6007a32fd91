"""Gold mart jobs over the master authorship table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scholarlake.operators import marts
from scholarlake.sources.tables import read_table

SILVER_TABLE = "authorship_rows"


def _silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SILVER_TABLE)


def yearly_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold mart: distinct works and summed citations per topic path and year."""
    return marts.yearly_trends(_silver(spark, tables_dir))


def author_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold mart: distinct works and summed citations per topic path and author name."""
    return marts.author_totals(_silver(spark, tables_dir))


def institution_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold mart: distinct works and summed citations per topic path and institution."""
    return marts.institution_totals(_silver(spark, tables_dir))


def collapse_works(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per work with its first known values and all its institutions."""
    return marts.collapse_works(_silver(spark, tables_dir))


def top_works_per_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold mart: the ten most cited collapsed works of each topic."""
    return marts.top_works_per_topic(marts.collapse_works(_silver(spark, tables_dir)))


def namesake_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Author names shared by several author ids, which the rankings merge."""
    return marts.namesake_authors(_silver(spark, tables_dir))


def approx_topic_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: rows, and estimated distinct works, authors and institutions."""
    return marts.approx_topic_reach(_silver(spark, tables_dir))


# Reference SQL (DuckDB dialect) of the marts over a view ``authorship_rows``
# of silver.  Tests compare the jobs above with it.
def _totals_sql(key: str) -> str:
    return f"""
SELECT domain, field, topic, {key}, count(DISTINCT work_id)::BIGINT AS total_works,
       sum(cited_by_count)::BIGINT AS total_citations
FROM authorship_rows
WHERE domain IS NOT NULL AND field IS NOT NULL AND topic IS NOT NULL AND {key} IS NOT NULL
GROUP BY domain, field, topic, {key}
"""


YEARLY_TRENDS_SQL = _totals_sql("publication_year")
AUTHOR_TOTALS_SQL = _totals_sql("author_name")
INSTITUTION_TOTALS_SQL = _totals_sql("institution")
_COLLAPSED = """
WITH c AS (
  SELECT work_id,
         arg_min(title, (source_file, work_pos, author_pos)) FILTER (WHERE title IS NOT NULL) AS title,
         arg_min(cited_by_count, (source_file, work_pos, author_pos)) FILTER (WHERE cited_by_count IS NOT NULL)
           AS cited_by_count,
         arg_min(publication_year, (source_file, work_pos, author_pos)) FILTER (WHERE publication_year IS NOT NULL)
           AS publication_year,
         arg_min(topic, (source_file, work_pos, author_pos)) FILTER (WHERE topic IS NOT NULL) AS topic,
         arg_min(domain, (source_file, work_pos, author_pos)) FILTER (WHERE domain IS NOT NULL) AS domain,
         arg_min(field, (source_file, work_pos, author_pos)) FILTER (WHERE field IS NOT NULL) AS field,
         coalesce(list_sort(list(DISTINCT institution) FILTER (WHERE institution IS NOT NULL)), []::VARCHAR[])
           AS institutions
  FROM authorship_rows WHERE work_id IS NOT NULL GROUP BY work_id
)
"""
COLLAPSE_WORKS_SQL = _COLLAPSED + "SELECT * FROM c"
TOP_WORKS_PER_TOPIC_SQL = _COLLAPSED + """
SELECT topic, rank, domain, field, title, cited_by_count, publication_year, institutions AS institution FROM (
  SELECT *, row_number() OVER (PARTITION BY topic ORDER BY cited_by_count DESC, work_id)::INTEGER AS rank
  FROM c WHERE topic IS NOT NULL
) WHERE rank <= 10
"""
NAMESAKE_AUTHORS_SQL = """
SELECT author_name, count(DISTINCT author_id)::BIGINT AS author_ids, count(*)::BIGINT AS total_rows
FROM authorship_rows WHERE author_name IS NOT NULL
GROUP BY author_name HAVING count(DISTINCT author_id) >= 2
"""
