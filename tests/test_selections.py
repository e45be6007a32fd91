"""Exploration queries for non-default selections, against DuckDB."""

from __future__ import annotations

import pytest

from conftest import canon, data_dir, duck
from scholarlake.operators.explore import ExploreFilters
from scholarlake.plans import dashboard


def _selections(con):
    some = con.execute("""
        SELECT CASE WHEN field = 'Arts and Humanities' THEN 'Humanities' ELSE domain END, topic, institution
        FROM authorship_rows WHERE topic IS NOT NULL AND institution IS NOT NULL AND domain IS NOT NULL
        ORDER BY source_file, work_pos, author_pos LIMIT 1""").fetchone()
    other = con.execute("SELECT institution FROM authorship_rows WHERE institution IS NOT NULL "
                        "ORDER BY institution DESC LIMIT 1").fetchone()[0]
    return [
        ExploreFilters(domain="Humanities"),
        ExploreFilters(domain=some[0], topic=some[1]),
        ExploreFilters(year_lo=2020, year_hi=2024),
        ExploreFilters(year_lo=0, year_hi=0),
        ExploreFilters(institutions=(some[2], other)),
        ExploreFilters(domain="no such domain"),
    ]


def _where(f: ExploreFilters) -> str:
    def q(v):
        return "'" + v.replace("'", "''") + "'"
    parts = ["publication_year IS NOT NULL"]
    if f.domain != "All":
        parts.append(f"domain = {q(f.domain)}")
    if f.topic != "All":
        parts.append(f"topic = {q(f.topic)}")
    if f.year_lo is not None:
        parts.append(f"publication_year >= {f.year_lo}")
    if f.year_hi is not None:
        parts.append(f"publication_year <= {f.year_hi}")
    if f.institutions:
        parts.append("institution IN (" + ", ".join(q(i) for i in f.institutions) + ")")
    return " AND ".join(parts)


def _sql(f: ExploreFilters) -> dict[str, str]:
    rows = f"""
WITH m AS (SELECT * REPLACE (CASE WHEN field = 'Arts and Humanities' THEN 'Humanities' ELSE domain END AS domain)
           FROM authorship_rows),
f AS (SELECT * FROM m WHERE {_where(f)}),
w AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY work_id
      ORDER BY source_file, work_pos, author_pos) AS rn FROM f) WHERE rn = 1)
"""
    return {
        "headline_kpis": rows + """SELECT count(*)::BIGINT, coalesce(sum(cited_by_count), 0)::BIGINT,
            CASE WHEN count(*) > 0 THEN min(publication_year)::VARCHAR || ' - ' || max(publication_year)::VARCHAR END,
            format('{:,}', count(*)::BIGINT), format('{:,}', coalesce(sum(cited_by_count), 0)::BIGINT) FROM w""",
        "works_per_year": rows + "SELECT publication_year, count(*)::BIGINT FROM w GROUP BY publication_year",
        "top_authors_by_citations": rows + """SELECT * FROM (SELECT row_number() OVER (ORDER BY t DESC, author_name)
            ::INTEGER AS r, author_name, t FROM (SELECT author_name, sum(cited_by_count)::BIGINT AS t FROM f
            WHERE author_name IS NOT NULL GROUP BY author_name)) WHERE r <= 20""",
        "most_cited_works": rows + """SELECT * FROM (SELECT row_number() OVER (ORDER BY cited_by_count DESC,
            work_id NULLS LAST)::INTEGER AS r, work_id, title, cited_by_count, publication_year, topic FROM w)
            WHERE r <= 10""",
        "detail_rows": rows + """SELECT * FROM (SELECT row_number() OVER (ORDER BY cited_by_count DESC, source_file,
            work_pos, author_pos)::INTEGER AS r, title, publication_year, cited_by_count, domain, topic,
            author_name, institution FROM f) WHERE r <= 1000""",
    }


@pytest.mark.parametrize("folder", ["odd"])
def test_selections_match_sql(spark, folder):
    tables = data_dir(folder)
    con = duck(tables)
    for f in _selections(con):
        for name, sql in _sql(f).items():
            got = canon(getattr(dashboard, name)(spark, tables, f).collect())
            assert got == canon(con.execute(sql).fetchall()), (name, f)
