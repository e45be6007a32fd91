"""Jobs that measure people, institutions and works over the master authorship table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scholarlake.operators import authors, impact, overlap
from scholarlake.session import run_dir
from scholarlake.sources.tables import read_table


def _silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "authorship_rows")


def merge_author_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The person behind every author id, found by names and institutions in common."""
    return authors.merge_author_ids(_silver(spark, tables_dir))


def author_h_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """h-index, works and citations of every author id."""
    return authors.author_h_index(_silver(spark, tables_dir))


def author_id_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authors ranked by id, beside the rank that their names reach."""
    return authors.author_id_rankings(_silver(spark, tables_dir))


def institution_collaborations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of institutions with works in common."""
    return impact.institution_collaborations(_silver(spark, tables_dir))


def institution_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often institutions are cited, relative to works of the same field and year."""
    return impact.institution_impact(_silver(spark, tables_dir))


def citation_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Citations gained by every work between its first and latest snapshot."""
    return impact.citation_growth(_silver(spark, tables_dir))


def topic_institution_overlap(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Works shared by topics and institutions, after adding the master's rows to the summaries under ``root``."""
    root = root or run_dir(spark, "overlap")
    overlap.add_rows(_silver(spark, tables_dir), root)
    return overlap.shared_works(spark, root)


# Reference SQL (DuckDB dialect) over a view ``authorship_rows`` of the master.
# Tests compare the jobs above with it.
MERGE_AUTHOR_IDS_SQL = """
WITH RECURSIVE places AS (
  SELECT DISTINCT author_id, nfc_normalize(lower(trim(author_name, ' '))) AS name, institution
  FROM authorship_rows
  WHERE author_id IS NOT NULL AND trim(author_name, ' ') <> '' AND trim(institution, ' ') <> ''
), links AS (
  SELECT author_id AS a, min(author_id) OVER (PARTITION BY name, institution) AS b FROM places
), both_ways AS (
  SELECT a, b FROM links WHERE a <> b UNION SELECT b, a FROM links WHERE a <> b
), reached(a, b) AS (
  SELECT DISTINCT author_id, author_id FROM authorship_rows WHERE author_id IS NOT NULL
  UNION
  SELECT r.a, l.b FROM reached r JOIN both_ways l ON l.a = r.b
)
SELECT a AS author_id, min(b) AS person_id, count(*)::BIGINT AS ids FROM reached GROUP BY a
"""
_LATEST = """
latest AS (
  SELECT work_id, arg_max(cited_by_count, (regexp_extract(source_file, '_([0-9]{8}_[0-9]{6})_', 1), source_file,
                                           -work_pos, -author_pos)) AS cited_by_count
  FROM authorship_rows WHERE work_id IS NOT NULL GROUP BY work_id
)"""
AUTHOR_H_INDEX_SQL = f"""
WITH {_LATEST}, written AS (
  SELECT DISTINCT author_id, work_id FROM authorship_rows WHERE author_id IS NOT NULL AND work_id IS NOT NULL
), ordered AS (
  SELECT author_id, cited_by_count, row_number() OVER (PARTITION BY author_id ORDER BY cited_by_count DESC) AS place
  FROM written JOIN latest USING (work_id)
), names AS (
  SELECT author_id, coalesce(list_sort(list(DISTINCT author_name) FILTER (WHERE author_name IS NOT NULL)), []::VARCHAR[])
           AS author_names
  FROM authorship_rows GROUP BY author_id
)
SELECT author_id, author_names, count(*)::BIGINT AS works, sum(cited_by_count)::BIGINT AS citations,
       count(*) FILTER (WHERE cited_by_count >= place)::BIGINT AS h_index
FROM ordered JOIN names USING (author_id) GROUP BY author_id, author_names
"""
AUTHOR_ID_RANKINGS_SQL = """
WITH by_name AS (
  SELECT author_name, row_number() OVER (ORDER BY sum(cited_by_count) DESC, author_name) AS name_rank
  FROM authorship_rows WHERE author_name IS NOT NULL GROUP BY author_name
), totals AS (
  SELECT author_id, sum(cited_by_count)::BIGINT AS total_citations,
         coalesce(list_sort(list(DISTINCT author_name) FILTER (WHERE author_name IS NOT NULL)), []::VARCHAR[]) AS author_names
  FROM authorship_rows WHERE author_id IS NOT NULL GROUP BY author_id
)
SELECT row_number() OVER (ORDER BY total_citations DESC, author_id) AS rank, author_id, author_names, total_citations,
       (SELECT min(name_rank) FROM by_name WHERE list_contains(author_names, author_name)) AS name_rank
FROM totals
"""
INSTITUTION_COLLABORATIONS_SQL = """
WITH members AS (
  SELECT DISTINCT work_id, institution FROM authorship_rows WHERE work_id IS NOT NULL AND institution IS NOT NULL
), works AS (SELECT institution, count(*) AS works FROM members GROUP BY institution)
SELECT a.institution AS institution_a, b.institution AS institution_b, count(*)::BIGINT AS shared_works,
       any_value(x.works)::BIGINT AS works_a, any_value(y.works)::BIGINT AS works_b
FROM members a JOIN members b ON a.work_id = b.work_id AND a.institution < b.institution
JOIN works x ON x.institution = a.institution JOIN works y ON y.institution = b.institution
GROUP BY ALL
"""
INSTITUTION_IMPACT_SQL = """
WITH latest AS (
  SELECT work_id, arg_max({'field': field, 'year': publication_year, 'cited': cited_by_count},
                          (regexp_extract(source_file, '_([0-9]{8}_[0-9]{6})_', 1), source_file, -work_pos, -author_pos)) AS w
  FROM authorship_rows WHERE work_id IS NOT NULL GROUP BY work_id
), scored AS (
  SELECT work_id, w.cited AS cited, avg(w.cited) OVER (PARTITION BY w.field, w.year) AS usual FROM latest WHERE w.field IS NOT NULL
), members AS (
  SELECT DISTINCT work_id, institution FROM authorship_rows WHERE work_id IS NOT NULL AND institution IS NOT NULL
)
SELECT institution, count(*)::BIGINT AS works, sum(cited)::BIGINT AS citations,
       avg(CASE WHEN usual > 0 THEN cited / usual ELSE 0 END) AS mean_score
FROM members JOIN scored USING (work_id) GROUP BY institution
"""
CITATION_GROWTH_SQL = """
WITH seen AS (
  SELECT *, strptime(regexp_extract(source_file, '_([0-9]{8}_[0-9]{6})_', 1), '%Y%m%d_%H%M%S') AS seen
  FROM authorship_rows WHERE work_id IS NOT NULL
), ends AS (
  SELECT work_id,
         arg_min({'at': seen, 'cited': cited_by_count}, (seen, source_file, work_pos, author_pos)) AS first,
         arg_max({'at': seen, 'cited': cited_by_count, 'title': title, 'topic': topic},
                 (seen, source_file, -work_pos, -author_pos)) AS last
  FROM seen GROUP BY work_id
)
SELECT work_id, last.title AS title, last.topic AS topic, first.at AS first_seen, last.at AS last_seen,
       first.cited AS citations_first, last.cited AS citations_last, last.cited - first.cited AS gain,
       (last.cited - first.cited) / (epoch(last.at - first.at) / 86400) AS gain_per_day
FROM ends WHERE first.at < last.at
"""
# Exact numbers; the job's are equal for names with few works.
TOPIC_INSTITUTION_OVERLAP_SQL = """
WITH t AS (SELECT topic, count(DISTINCT work_id) AS works FROM authorship_rows GROUP BY topic),
i AS (SELECT institution, count(DISTINCT work_id) AS works FROM authorship_rows GROUP BY institution),
topics AS (SELECT DISTINCT topic, work_id FROM authorship_rows WHERE topic IS NOT NULL AND work_id IS NOT NULL),
institutions AS (SELECT DISTINCT institution, work_id FROM authorship_rows WHERE institution IS NOT NULL AND work_id IS NOT NULL),
pairs AS (SELECT DISTINCT topic, institution FROM authorship_rows
          WHERE topic IS NOT NULL AND institution IS NOT NULL AND work_id IS NOT NULL)
SELECT p.topic, p.institution, any_value(t.works)::BIGINT AS topic_works, any_value(i.works)::BIGINT AS institution_works,
       count(*)::BIGINT AS shared_works
FROM pairs p JOIN topics a ON a.topic = p.topic JOIN institutions b ON b.institution = p.institution AND b.work_id = a.work_id
JOIN t ON t.topic = p.topic JOIN i ON i.institution = p.institution
GROUP BY ALL
"""
