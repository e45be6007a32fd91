"""Exploration jobs over the published master table.

The master is loaded once per session and table, with the domain remap
applied, and the same DataFrame serves every panel query: its file
listing and schema are resolved once, and each panel reads only the
columns and year partitions it needs.  ``MasterStore.refresh`` drops and
reloads it after a pipeline run.  Holding the rows themselves in the
cache is left to ``MasterStore.storage_level``: on large masters a cache
costs more to fill than the columnar scans it saves.
"""

from __future__ import annotations

import threading

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarlake.operators import explore as ex
from scholarlake.operators.explore import ExploreFilters
from scholarlake.schemas import ROW_ORDER, SILVER
from scholarlake.sources.tables import read_layer, table_path

MASTER_TABLE = "authorship_rows"


class MasterStore:
    """Loaded masters, one per (session, path).

    Set ``storage_level`` (for example ``StorageLevel.MEMORY_AND_DISK``)
    to also cache the rows of masters that fit the cluster's memory.
    """

    storage_level: StorageLevel | None = None
    _lock = threading.Lock()
    _loaded: dict[tuple[str, str], DataFrame] = {}

    @staticmethod
    def _key(spark: SparkSession, path: str) -> tuple[str, str]:
        return spark.sparkContext.applicationId, path

    @classmethod
    def get(cls, spark: SparkSession, path: str) -> DataFrame | None:
        key = cls._key(spark, path)
        with cls._lock:
            if key not in cls._loaded:
                raw = read_layer(spark, path, SILVER)
                if raw is None:
                    return None
                master = ex.remap_domain(raw)
                if cls.storage_level is not None:
                    master = master.persist(cls.storage_level)
                cls._loaded[key] = master
            return cls._loaded[key]

    @classmethod
    def refresh(cls, spark: SparkSession, path: str) -> DataFrame | None:
        key = cls._key(spark, path)
        with cls._lock:
            old = cls._loaded.pop(key, None)
        if old is not None:
            old.unpersist()
        return cls.get(spark, path)


def _master(spark: SparkSession, tables_dir: str) -> DataFrame:
    master = MasterStore.get(spark, table_path(tables_dir, MASTER_TABLE))
    if master is None:
        return spark.createDataFrame([], SILVER)
    return master


def load_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The remapped master, kept for all panel queries."""
    return _master(spark, tables_dir).select(*[f.name for f in SILVER.fields])


def filter_authorships(spark: SparkSession, tables_dir: str,
                       filters: ExploreFilters = ExploreFilters()) -> DataFrame:
    """Authorship rows of the master kept by a filter selection, before deduplication."""
    return ex.filter_authorships(_master(spark, tables_dir), filters)


def distinct_works(spark: SparkSession, tables_dir: str,
                   filters: ExploreFilters = ExploreFilters()) -> DataFrame:
    """The first whole row of each work among the filtered rows."""
    return ex.distinct_works(filter_authorships(spark, tables_dir, filters))


def _works(spark: SparkSession, tables_dir: str, filters: ExploreFilters, columns: list[str]) -> DataFrame:
    return ex.panel_works(filter_authorships(spark, tables_dir, filters), ["work_id", *ROW_ORDER, *columns])


def headline_kpis(spark: SparkSession, tables_dir: str,
                  filters: ExploreFilters = ExploreFilters()) -> DataFrame:
    """Works, citations counted once per work and years covered, for a selection."""
    return ex.headline_kpis(_works(spark, tables_dir, filters, ["cited_by_count", "publication_year"]))


def works_per_year(spark: SparkSession, tables_dir: str,
                   filters: ExploreFilters = ExploreFilters()) -> DataFrame:
    """Works per publication year of a selection (research growth)."""
    return ex.works_per_year(_works(spark, tables_dir, filters, ["publication_year"]))


def top_authors_by_citations(spark: SparkSession, tables_dir: str,
                             filters: ExploreFilters = ExploreFilters()) -> DataFrame:
    """The 20 authors of a selection with the most citations over their rows."""
    return ex.top_authors_by_citations(filter_authorships(spark, tables_dir, filters))


def top_institutions_by_volume(spark: SparkSession, tables_dir: str,
                               filters: ExploreFilters = ExploreFilters()) -> DataFrame:
    """The 20 institutions of a selection with the most authorship rows."""
    return ex.top_institutions_by_volume(filter_authorships(spark, tables_dir, filters))


def most_cited_works(spark: SparkSession, tables_dir: str,
                     filters: ExploreFilters = ExploreFilters()) -> DataFrame:
    """The 10 most cited works of a selection, with year and topic."""
    return ex.most_cited_works(ex.panel_works(filter_authorships(spark, tables_dir, filters)))


def detail_rows(spark: SparkSession, tables_dir: str,
                filters: ExploreFilters = ExploreFilters()) -> DataFrame:
    """The 1,000 most cited authorship rows of a selection, for the detail table."""
    return ex.detail_rows(filter_authorships(spark, tables_dir, filters))


def category_totals(spark: SparkSession, tables_dir: str,
                    filters: ExploreFilters = ExploreFilters()) -> DataFrame:
    """Bar order of the most-cited chart: titles by ascending total citations."""
    return ex.category_totals(most_cited_works(spark, tables_dir, filters))


def author_chart_order(spark: SparkSession, tables_dir: str,
                       filters: ExploreFilters = ExploreFilters()) -> DataFrame:
    """Bar order of the top-authors chart: its authors by ascending total citations."""
    authors = top_authors_by_citations(spark, tables_dir, filters)
    return ex.category_totals(authors, "author_name", "total_citations").withColumnRenamed("total", "total_citations")


def year_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least and greatest year of the whole master (2000 and 2024 without one)."""
    return ex.year_bounds(MasterStore.get(spark, table_path(tables_dir, MASTER_TABLE)))


def domain_facet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Options of the domain selector: 'All', then the remapped domains."""
    return ex.domain_facet(_master(spark, tables_dir))


def topic_facet(spark: SparkSession, tables_dir: str, domain: str = ex.ALL) -> DataFrame:
    """Options of the topic selector for one domain: 'All', then its topics."""
    return ex.topic_facet(_master(spark, tables_dir), domain)


def institution_facet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every institution with its 50-character label, for the institution selector."""
    return ex.institution_facet(_master(spark, tables_dir))


def kpis_by_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures of every topic selection, in one pass."""
    return ex.kpis_by_topic(_master(spark, tables_dir))


def top_authors_per_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most cited authors of every topic selection, in one job."""
    return ex.top_authors_per_topic(_master(spark, tables_dir))


def works_per_year_by_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Works per year for every domain option, 'All' included, in one job."""
    return ex.works_per_year_by_domain(_master(spark, tables_dir))


def dashboard_session(spark: SparkSession, tables_dir: str,
                      filters: ExploreFilters = ExploreFilters()) -> DataFrame:
    """Every panel of one filter selection, as one long table.

    Columns: panel, position, label, value (a count or citation total)
    and detail (a second text such as a year range or topic).  Facets
    list their options; ``kpi`` holds the headline figures; ``growth``
    the works per year; ``authors``, ``institutions`` and ``works`` the
    rankings; ``detail`` the detail rows.  Work-level panels share one
    deduplication of the filtered rows.
    """
    return session_panels(_master(spark, tables_dir), filters)


def explore_master(spark: SparkSession, master_path: str,
                   filters: ExploreFilters = ExploreFilters()) -> DataFrame | None:
    """The panels of one selection over any published master (such as gold ``all_works``)."""
    master = MasterStore.get(spark, master_path)
    return None if master is None else session_panels(master, filters)


def session_panels(master: DataFrame, filters: ExploreFilters = ExploreFilters()) -> DataFrame:
    """The panels of ``dashboard_session`` over a remapped master DataFrame."""
    rows = ex.filter_authorships(master, filters)
    works = ex.panel_works(rows)

    def panel(name: str, df: DataFrame, position, label, value, detail=None) -> DataFrame:
        return df.select(
            F.lit(name).alias("panel"),
            position.cast("int").alias("position"),
            label.cast("string").alias("label"),
            value.cast("bigint").alias("value"),
            (detail if detail is not None else F.lit(None)).cast("string").alias("detail"),
        )

    kpi = ex.headline_kpis(works)
    growth = ex.works_per_year(works)
    top_works = ex.most_cited_works(works)
    parts = [
        panel("domain_facet", ex.domain_facet(master), F.col("position"), F.col("choice"), F.lit(None)),
        panel("topic_facet", ex.topic_facet(master, filters.domain), F.col("position"), F.col("choice"),
              F.lit(None)),
        panel("institution_facet", ex.institution_facet(master), F.col("position"), F.col("label"),
              F.lit(None), F.col("institution")),
        panel("kpi", kpi, F.lit(1), F.lit("total_works"), F.col("total_works"), F.col("total_works_text")),
        panel("kpi", kpi, F.lit(2), F.lit("total_citations"), F.col("total_citations"),
              F.col("total_citations_text")),
        panel("kpi", kpi, F.lit(3), F.lit("years_covered"), F.lit(None), F.col("years_covered")),
        panel("growth", growth, F.lit(None), F.col("publication_year"), F.col("total_works")),
        panel("authors", ex.top_authors_by_citations(rows), F.col("rank"), F.col("author_name"),
              F.col("total_citations")),
        panel("institutions", ex.top_institutions_by_volume(rows), F.col("rank"), F.col("institution"),
              F.col("total_works")),
        panel("works", top_works, F.col("rank"), F.col("title"), F.col("cited_by_count"),
              F.concat_ws(" | ", F.col("publication_year").cast("string"), F.col("topic"))),
        panel("works_chart", ex.category_totals(top_works), F.col("position"), F.col("title"),
              F.col("total")),
        panel("detail", ex.detail_rows(rows), F.col("rank"), F.col("title"), F.col("cited_by_count"),
              F.concat_ws(" | ", F.col("publication_year").cast("string"), F.col("domain"),
                          F.col("topic"), F.col("author_name"), F.col("institution"))),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB dialect) of the exploration queries with the default
# selection, over a view ``authorship_rows`` of the master.  Tests compare
# the jobs above with it.
_REMAPPED = """
WITH m AS (
  SELECT * REPLACE (CASE WHEN field = 'Arts and Humanities' THEN 'Humanities' ELSE domain END AS domain)
  FROM authorship_rows
), f AS (
  SELECT * FROM m WHERE publication_year IS NOT NULL
), w AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY work_id ORDER BY source_file, work_pos, author_pos) AS rn FROM f
  ) WHERE rn = 1
)
"""

LOAD_MASTER_SQL = _REMAPPED + "SELECT * FROM m"
FILTER_AUTHORSHIPS_SQL = _REMAPPED + "SELECT * FROM f"
DISTINCT_WORKS_SQL = _REMAPPED + "SELECT * FROM w"
HEADLINE_KPIS_SQL = _REMAPPED + """
SELECT count(*)::BIGINT AS total_works,
       coalesce(sum(cited_by_count), 0)::BIGINT AS total_citations,
       CASE WHEN count(*) > 0 THEN min(publication_year)::VARCHAR || ' - ' || max(publication_year)::VARCHAR END
         AS years_covered,
       format('{:,}', count(*)::BIGINT) AS total_works_text,
       format('{:,}', coalesce(sum(cited_by_count), 0)::BIGINT) AS total_citations_text
FROM w
"""
WORKS_PER_YEAR_SQL = _REMAPPED + """
SELECT publication_year, count(*)::BIGINT AS total_works FROM w GROUP BY publication_year
"""
TOP_AUTHORS_BY_CITATIONS_SQL = _REMAPPED + """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY total_citations DESC, author_name)::INTEGER AS rank, author_name, total_citations
  FROM (SELECT author_name, sum(cited_by_count)::BIGINT AS total_citations FROM f
        WHERE author_name IS NOT NULL GROUP BY author_name)
) WHERE rank <= 20
"""
AUTHOR_CHART_ORDER_SQL = f"""
SELECT row_number() OVER (ORDER BY total_citations, author_name)::INTEGER AS position, author_name, total_citations
FROM ({TOP_AUTHORS_BY_CITATIONS_SQL})
"""
TOP_INSTITUTIONS_BY_VOLUME_SQL = _REMAPPED + """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY total_works DESC, institution)::INTEGER AS rank, institution, total_works
  FROM (SELECT institution, count(*)::BIGINT AS total_works FROM f
        WHERE institution IS NOT NULL GROUP BY institution)
) WHERE rank <= 20
"""
_MOST_CITED = """
, top AS (
  SELECT * FROM (
    SELECT row_number() OVER (ORDER BY cited_by_count DESC, work_id NULLS LAST)::INTEGER AS rank,
           work_id, title, cited_by_count, publication_year, topic
    FROM w
  ) WHERE rank <= 10
)
"""
MOST_CITED_WORKS_SQL = _REMAPPED + _MOST_CITED + "SELECT * FROM top"
CATEGORY_TOTALS_SQL = _REMAPPED + _MOST_CITED + """
SELECT row_number() OVER (ORDER BY total, title)::INTEGER AS position, title, total
FROM (SELECT title, sum(cited_by_count)::BIGINT AS total FROM top GROUP BY title)
"""
DETAIL_ROWS_SQL = _REMAPPED + """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY cited_by_count DESC, source_file, work_pos, author_pos)::INTEGER AS rank,
         title, publication_year, cited_by_count, domain, topic, author_name, institution
  FROM f
) WHERE rank <= 1000
"""
YEAR_BOUNDS_SQL = """
SELECT coalesce(min(publication_year), 2000)::BIGINT AS min_year,
       coalesce(max(publication_year), 2024)::BIGINT AS max_year
FROM authorship_rows
"""
DOMAIN_FACET_SQL = _REMAPPED + """
SELECT 1 AS position, 'All' AS choice
UNION ALL
SELECT (1 + row_number() OVER (ORDER BY domain))::INTEGER, domain
FROM (SELECT DISTINCT domain FROM m WHERE domain IS NOT NULL)
"""
TOPIC_FACET_SQL = _REMAPPED + """
SELECT 1 AS position, 'All' AS choice
UNION ALL
SELECT (1 + row_number() OVER (ORDER BY topic))::INTEGER, topic
FROM (SELECT DISTINCT topic FROM m WHERE topic IS NOT NULL)
"""
INSTITUTION_FACET_SQL = """
SELECT row_number() OVER (ORDER BY institution)::INTEGER AS position, institution,
       CASE WHEN length(institution) > 50 THEN substring(institution, 1, 50) || '...' ELSE institution END AS label
FROM (SELECT DISTINCT institution FROM authorship_rows WHERE institution IS NOT NULL)
"""
KPIS_BY_TOPIC_SQL = """
SELECT topic, count(*)::BIGINT AS total_works, sum(cited_by_count)::BIGINT AS total_citations,
       min(publication_year)::BIGINT AS min_year, max(publication_year)::BIGINT AS max_year
FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, work_id ORDER BY source_file, work_pos, author_pos) AS rn
  FROM authorship_rows WHERE topic IS NOT NULL
) WHERE rn = 1
GROUP BY topic
"""
TOP_AUTHORS_PER_TOPIC_SQL = """
SELECT topic, rank, author_name, total_citations FROM (
  SELECT topic, author_name, total_citations,
         row_number() OVER (PARTITION BY topic ORDER BY total_citations DESC, author_name)::INTEGER AS rank
  FROM (SELECT topic, author_name, sum(cited_by_count)::BIGINT AS total_citations FROM authorship_rows
        WHERE topic IS NOT NULL AND author_name IS NOT NULL GROUP BY topic, author_name)
) WHERE rank <= 20
"""
WORKS_PER_YEAR_BY_DOMAIN_SQL = _REMAPPED + """
, per_domain AS (
  SELECT domain, publication_year FROM (
    SELECT domain, publication_year,
           row_number() OVER (PARTITION BY domain, work_id ORDER BY source_file, work_pos, author_pos) AS rn
    FROM m WHERE domain IS NOT NULL
  ) WHERE rn = 1
  UNION ALL
  SELECT 'All', publication_year FROM (
    SELECT publication_year,
           row_number() OVER (PARTITION BY work_id ORDER BY source_file, work_pos, author_pos) AS rn
    FROM m
  ) WHERE rn = 1
)
SELECT domain, publication_year, count(*)::BIGINT AS total_works FROM per_domain GROUP BY domain, publication_year
"""
