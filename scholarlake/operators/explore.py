"""Exploration of the master table: filters, facets, figures and rankings.

The master holds one row per authorship per snapshot.  Filters act on
those rows first; works are deduplicated afterwards, so an institution
filter keeps only the matching authorships of a work.  Work-level figures
(counts, citations, years, most cited) use one row per work; author and
institution rankings use the authorship rows, every snapshot counting.
"""

from __future__ import annotations

from dataclasses import dataclass, field as dc_field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scholarlake.functions.text import format_count, truncate_label
from scholarlake.operators.ranking import global_positions, top_k, top_k_per_group
from scholarlake.schemas import ROW_ORDER

ALL = "All"
# The dashboard files works of this field under the Humanities domain.
HUMANITIES_FIELD = "Arts and Humanities"
HUMANITIES_DOMAIN = "Humanities"
# Year range offered when there is no master to take it from.
DEFAULT_YEAR_RANGE = (2000, 2024)
TOP_AUTHORS = 20
TOP_INSTITUTIONS = 20
MOST_CITED = 10
DETAIL_ROWS = 1000


def remap_domain(master: DataFrame) -> DataFrame:
    """Set domain to Humanities where field is exactly Arts and Humanities."""
    return master.withColumn(
        "domain",
        F.when(F.col("field") == HUMANITIES_FIELD, F.lit(HUMANITIES_DOMAIN)).otherwise(F.col("domain")),
    )


@dataclass(frozen=True)
class ExploreFilters:
    """One filter selection of the exploration page.

    ``All`` disables the domain or topic filter (and so keeps nulls); a
    year bound of None means the least or greatest year of the whole
    table; an empty institution list disables that filter.  Comparisons
    are exact.
    """

    domain: str = ALL
    topic: str = ALL
    year_lo: int | None = None
    year_hi: int | None = None
    institutions: tuple[str, ...] = dc_field(default_factory=tuple)

    def predicate(self) -> Column:
        """The selection as one Column, inactive filters omitted."""
        year = F.col("publication_year")
        # Default bounds are the table's own extremes, which every non-null
        # year lies within; so only the given bounds are tested.
        cond = year.isNotNull()
        if self.year_lo is not None:
            cond = cond & (year >= F.lit(self.year_lo))
        if self.year_hi is not None:
            cond = cond & (year <= F.lit(self.year_hi))
        if self.domain != ALL:
            cond = cond & (F.col("domain") == F.lit(self.domain))
        if self.topic != ALL:
            cond = cond & (F.col("topic") == F.lit(self.topic))
        if self.institutions:
            cond = cond & F.col("institution").isin(list(self.institutions))
        return cond


def filter_authorships(master: DataFrame, filters: ExploreFilters = ExploreFilters()) -> DataFrame:
    """Authorship rows of the remapped master kept by a filter selection."""
    return master.where(filters.predicate())


def _first_row_struct(columns: list[str]) -> Column:
    # Row order fields first, so the least struct is the first row.
    rest = [c for c in columns if c not in ROW_ORDER]
    return F.min(F.struct(*[F.col(c) for c in ROW_ORDER + rest])).alias("_first")


def distinct_works(rows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """The first whole row of every work in (source_file, work_pos, author_pos) order.

    All null work_ids form one group.  This is an aggregation, not a
    window: each partition reduces its rows of a work before the shuffle,
    so a work with thousands of authorships in every snapshot costs one
    row per partition to move.  ``keys`` adds grouping columns in front of
    work_id (a topic, say) to dedupe within each of their values.
    """
    keys = keys or []
    cols = [c for c in rows.columns if c not in keys and c != "work_id"]
    firsts = rows.groupBy(*keys, "work_id").agg(_first_row_struct(cols))
    out = [F.col(k) for k in keys] + [
        F.col("work_id") if c == "work_id" else F.col("_first").getField(c).alias(c)
        for c in rows.columns if c not in keys
    ]
    return firsts.select(*out)


def headline_kpis(works: DataFrame) -> DataFrame:
    """Number of works, citations counted once per work and years covered."""
    agg = works.agg(
        F.count(F.lit(1)).alias("total_works"),
        F.coalesce(F.sum("cited_by_count"), F.lit(0)).cast("bigint").alias("total_citations"),
        F.min("publication_year").alias("_lo"),
        F.max("publication_year").alias("_hi"),
    )
    return agg.select(
        "total_works", "total_citations",
        F.when(F.col("total_works") > 0,
               F.concat(F.col("_lo").cast("string"), F.lit(" - "), F.col("_hi").cast("string"))
               ).alias("years_covered"),
        format_count(F.col("total_works")).alias("total_works_text"),
        format_count(F.col("total_citations")).alias("total_citations_text"),
    )


def works_per_year(works: DataFrame) -> DataFrame:
    """Works per publication year; missing years are not filled."""
    return works.groupBy("publication_year").agg(F.count(F.lit(1)).alias("total_works"))


def top_authors_by_citations(rows: DataFrame, k: int = TOP_AUTHORS) -> DataFrame:
    """Authors (by exact name) with the most citations over their rows."""
    totals = (rows.where(F.col("author_name").isNotNull())
              .groupBy("author_name").agg(F.sum("cited_by_count").cast("bigint").alias("total_citations")))
    return top_k(totals, [F.desc("total_citations"), F.asc("author_name")], k).select(
        "rank", "author_name", "total_citations")


def top_institutions_by_volume(rows: DataFrame, k: int = TOP_INSTITUTIONS) -> DataFrame:
    """Institutions with the most authorship rows (labelled total_works)."""
    totals = (rows.where(F.col("institution").isNotNull())
              .groupBy("institution").agg(F.count(F.lit(1)).alias("total_works")))
    return top_k(totals, [F.desc("total_works"), F.asc("institution")], k).select(
        "rank", "institution", "total_works")


def most_cited_works(works: DataFrame, k: int = MOST_CITED) -> DataFrame:
    """The most cited works with their title, year and topic."""
    slim = works.select("work_id", "title", "cited_by_count", "publication_year", "topic")
    return top_k(slim, [F.desc("cited_by_count"), F.asc_nulls_last("work_id")], k).select(
        "rank", "work_id", "title", "cited_by_count", "publication_year", "topic")


def detail_rows(rows: DataFrame, k: int = DETAIL_ROWS) -> DataFrame:
    """The most cited authorship rows for the detail table, not deduplicated."""
    slim = rows.select("title", "publication_year", "cited_by_count", "domain", "topic",
                       "author_name", "institution", *ROW_ORDER)
    order = [F.desc("cited_by_count")] + [F.asc(c) for c in ROW_ORDER]
    return top_k(slim, order, k).select(
        "rank", "title", "publication_year", "cited_by_count", "domain", "topic",
        "author_name", "institution")


def category_totals(rows: DataFrame, label: str = "title", value: str = "cited_by_count") -> DataFrame:
    """Bar order of a chart: one bar per label, smallest total first.

    ``rows`` are those that a chart shows, a few dozen at most, so one task puts them in order.
    """
    totals = rows.groupBy(label).agg(F.sum(value).cast("bigint").alias("total"))
    return totals.select(F.row_number().over(Window.orderBy("total", label)).alias("position"), label, "total")


def year_bounds(master: DataFrame | None) -> DataFrame:
    """Least and greatest year of the whole master, or 2000 and 2024 without one."""
    lo, hi = DEFAULT_YEAR_RANGE
    if master is None:
        return SparkSession.active().range(1).select(F.lit(lo).cast("bigint").alias("min_year"),
                                     F.lit(hi).cast("bigint").alias("max_year"))
    agg = master.agg(F.min("publication_year").alias("_lo"), F.max("publication_year").alias("_hi"))
    return agg.select(F.coalesce("_lo", F.lit(lo)).cast("bigint").alias("min_year"),
                      F.coalesce("_hi", F.lit(hi)).cast("bigint").alias("max_year"))


def _facet(values: DataFrame, with_all: bool) -> DataFrame:
    distinct = values.where(F.col("choice").isNotNull()).distinct()
    positioned = global_positions(distinct, [F.asc("choice")])
    if not with_all:
        return positioned
    shifted = positioned.select((F.col("position") + 1).cast("int").alias("position"), "choice")
    all_row = values.sparkSession.range(1).select(F.lit(1).alias("position"), F.lit(ALL).alias("choice"))
    return all_row.unionByName(shifted)


def domain_facet(master: DataFrame) -> DataFrame:
    """'All', then the distinct remapped domains in code-point order."""
    return _facet(master.select(F.col("domain").alias("choice")), with_all=True).select("position", "choice")


def topic_facet(master: DataFrame, domain: str = ALL) -> DataFrame:
    """'All', then the distinct topics of the chosen domain in code-point order."""
    rows = master if domain == ALL else master.where(F.col("domain") == F.lit(domain))
    return _facet(rows.select(F.col("topic").alias("choice")), with_all=True).select("position", "choice")


def institution_facet(master: DataFrame) -> DataFrame:
    """Every distinct institution with its 50-character display label."""
    listed = _facet(master.select(F.col("institution").alias("choice")), with_all=False)
    return listed.select("position", F.col("choice").alias("institution"),
                         truncate_label(F.col("choice")).alias("label"))


def kpis_by_topic(master: DataFrame) -> DataFrame:
    """Headline figures of every topic selection, from one pass over the master."""
    rows = master.where(F.col("topic").isNotNull()).select(
        "topic", "work_id", *ROW_ORDER, "cited_by_count", "publication_year")
    works = distinct_works(rows, keys=["topic"])
    return works.groupBy("topic").agg(
        F.count(F.lit(1)).alias("total_works"),
        F.sum("cited_by_count").cast("bigint").alias("total_citations"),
        F.min("publication_year").alias("min_year"),
        F.max("publication_year").alias("max_year"),
    )


def top_authors_per_topic(master: DataFrame, k: int = TOP_AUTHORS) -> DataFrame:
    """The most cited authors of every topic selection, in one job."""
    totals = (master.where(F.col("topic").isNotNull() & F.col("author_name").isNotNull())
              .groupBy("topic", "author_name")
              .agg(F.sum("cited_by_count").cast("bigint").alias("total_citations")))
    ranked = top_k_per_group(totals, ["topic"], [F.desc("total_citations"), F.asc("author_name")], k)
    return ranked.select("topic", "rank", "author_name", "total_citations")


def works_per_year_by_domain(master: DataFrame) -> DataFrame:
    """Works per year for every domain option, 'All' included, in one job.

    Each work's first row is found once per (domain, work_id), null
    domains included; its first row overall is the least of those, so
    the 'All' series comes from the much smaller per-domain result and
    the master is aggregated only once.
    """
    rows = master.select("domain", "work_id", *ROW_ORDER, "publication_year")
    # Both branches below share this aggregation's shuffle (exchange reuse).
    per_domain = (rows.groupBy("domain", "work_id")
                  .agg(F.min(F.struct(*ROW_ORDER, "publication_year")).alias("_first")))
    overall = (per_domain.groupBy("work_id").agg(F.min("_first").alias("_first"))
               .select(F.lit(ALL).alias("domain"), F.col("_first.publication_year").alias("publication_year")))
    # The test also reads the aggregate's result, so it stays above the
    # aggregation and both series keep one plan for it (a test on domain
    # alone would be pushed below and split the aggregation in two).
    named = F.col("domain").isNotNull() | F.col("_first").isNull()
    by_domain = per_domain.where(named).select(
        "domain", F.col("_first.publication_year").alias("publication_year"))
    return (by_domain.unionByName(overall)
            .groupBy("domain", "publication_year").agg(F.count(F.lit(1)).alias("total_works")))


WORK_PANEL_COLUMNS = ["work_id", *ROW_ORDER, "title", "cited_by_count", "publication_year", "topic"]


def panel_works(rows: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """First row per work of the filtered rows, carrying only ``columns``.

    Work-level panels need a few columns of the first row; leaving the
    rest out of the aggregated struct halves the cost of the dedupe.
    """
    cols = columns or WORK_PANEL_COLUMNS
    return distinct_works(rows.select(*cols))
