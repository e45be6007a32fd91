"""A hand-checked example through every layer.

The five snapshot files below are made up for the test.  Expected values
were worked out by hand from the rules the jobs document.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from scholarlake.operators import bronze as br
from scholarlake.operators import explore as ex
from scholarlake.operators import flatten as fl
from scholarlake.operators import marts
from scholarlake.operators.explore import ExploreFilters
from scholarlake.schemas import SNAPSHOT_FILE

TOPIC1 = {"display_name": "topic1", "field": {"display_name": "Computing"}, "domain": {"display_name": "Physical"}}
TOPIC2 = {"display_name": "topic2", "field": {"display_name": "Arts and Humanities"},
          "domain": {"display_name": "Social"}}
WORK1 = {"id": "work1", "title": "Alpha", "publication_year": 2023, "cited_by_count": 100, "primary_topic": TOPIC1,
         "authorships": [
             {"author": {"id": "auth1", "display_name": "Ann"},
              "institutions": [{"display_name": "Uni X"}, {"display_name": "Uni Z"}]},
             {"author": {"id": "auth2", "display_name": "Bob"}, "institutions": [{"display_name": "Uni X"}]},
             {"author": {"id": "auth3", "display_name": "Cy"}, "institutions": []}]}
WORK2 = {"id": "work2", "title": "Beta", "publication_year": "2024", "cited_by_count": 50.9, "primary_topic": TOPIC1,
         "authorships": [{"author": {"id": "auth9", "display_name": "Ann"},
                          "institutions": [{"display_name": "Uni Y"}]}]}
A_JSON = json.dumps([
    WORK1, WORK2,
    {"id": "work3", "title": "Gamma", "publication_year": 2023, "cited_by_count": 70, "primary_topic": TOPIC2,
     "authorships": [{"author": {"id": "auth2", "display_name": "Bob"}, "institutions": [{"display_name": "Uni Y"}]}]},
    {"id": "work4", "title": "Delta", "publication_year": None, "cited_by_count": "n/a", "primary_topic": None,
     "authorships": [{"author": {"id": "auth4", "display_name": "Dee"}, "institutions": None}]},
    {"id": "work5", "title": None, "publication_year": 2023, "cited_by_count": 999,
     "authorships": [{"author": {"id": "auth1", "display_name": "Ann"}}]},
    {"id": "work6", "title": "Zeta", "publication_year": 2023, "cited_by_count": 888, "authorships": []},
], ensure_ascii=False, indent=2)
FILES = {
    "a.json": A_JSON,
    "b.json": json.dumps([dict(WORK1, cited_by_count=110)]),
    "c.json": "[]",
    "d.json": json.dumps(WORK2),
    "e.json": A_JSON[:200],
}


@pytest.fixture(scope="module")
def files(spark):
    at = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(p, at, len(c.encode()), c) for p, c in FILES.items()]
    return spark.createDataFrame(rows, SNAPSHOT_FILE)


@pytest.fixture(scope="module")
def silver(files):
    return fl.bronze_to_silver_rows(files).cache()


@pytest.fixture(scope="module")
def master(silver):
    return ex.remap_domain(silver).cache()


def test_triage(files):
    got = {r.path: r.status for r in br.triage_files(files).collect()}
    assert got == {"a.json": "ok", "b.json": "ok", "c.json": "ok", "d.json": "not_a_list", "e.json": "malformed"}


def test_silver_rows(silver):
    rows = silver.collect()
    assert len(rows) == 9
    assert sorted(r.work_id for r in rows) == ["work1"] * 6 + ["work2", "work3", "work4"]
    assert "Uni Z" not in {r.institution for r in rows}
    beta = [r for r in rows if r.work_id == "work2"][0]
    assert (beta.publication_year, beta.cited_by_count) == (2024, 50)
    delta = [r for r in rows if r.work_id == "work4"][0]
    assert (delta.publication_year, delta.cited_by_count, delta.topic, delta.institution) == (0, 0, None, None)


def test_yearly_trends(silver):
    got = {(r.topic, r.publication_year, r.total_works, r.total_citations)
           for r in marts.yearly_trends(silver).collect()}
    assert got == {("topic1", 2023, 1, 630), ("topic1", 2024, 1, 50), ("topic2", 2023, 1, 70)}


def test_author_totals(silver):
    got = {(r.topic, r.author_name, r.total_works, r.total_citations)
           for r in marts.author_totals(silver).collect()}
    assert got == {("topic1", "Ann", 2, 260), ("topic1", "Bob", 1, 210), ("topic1", "Cy", 1, 210),
                   ("topic2", "Bob", 1, 70)}


def test_institution_totals(silver):
    got = {(r.topic, r.institution, r.total_works, r.total_citations)
           for r in marts.institution_totals(silver).collect()}
    assert got == {("topic1", "Uni X", 1, 420), ("topic1", "Uni Y", 1, 50), ("topic2", "Uni Y", 1, 70)}


def test_top_works(silver):
    got = [(r.title, r.cited_by_count, list(r.institution)) for r in
           marts.top_works_per_topic(marts.collapse_works(silver)).orderBy("topic", "rank").collect()]
    assert sorted(got) == sorted([("Alpha", 100, ["Uni X"]), ("Beta", 50, ["Uni Y"]), ("Gamma", 70, ["Uni Y"])])


def test_domain_facet(master):
    assert [r.choice for r in ex.domain_facet(master).orderBy("position").collect()] == \
        ["All", "Humanities", "Physical"]


def test_kpis_unfiltered(master):
    r = ex.headline_kpis(ex.distinct_works(ex.filter_authorships(master))).first()
    assert (r.total_works, r.total_citations, r.years_covered) == (4, 220, "0 - 2024")


def test_works_per_year(master):
    got = {(r.publication_year, r.total_works) for r in ex.works_per_year(ex.distinct_works(master)).collect()}
    assert got == {(0, 1), (2023, 2), (2024, 1)}


def test_rankings(master):
    ranked = ex.top_authors_by_citations(master).orderBy("rank").collect()
    authors = [(r.author_name, r.total_citations) for r in ranked]
    assert authors == [("Bob", 280), ("Ann", 260), ("Cy", 210), ("Dee", 0)]
    insts = [(r.institution, r.total_works) for r in ex.top_institutions_by_volume(master).orderBy("rank").collect()]
    assert insts == [("Uni X", 4), ("Uni Y", 2)]
    works = [r.title for r in ex.most_cited_works(ex.distinct_works(master)).orderBy("rank").collect()]
    assert works == ["Alpha", "Gamma", "Beta", "Delta"]


def test_kpis_for_one_institution(master):
    rows = ex.filter_authorships(master, ExploreFilters(institutions=("Uni Y",)))
    r = ex.headline_kpis(ex.distinct_works(rows)).first()
    assert (r.total_works, r.total_citations, r.years_covered) == (2, 120, "2023 - 2024")


def test_kpis_for_no_matching_row(master):
    rows = ex.filter_authorships(master, ExploreFilters(topic="no such topic"))
    r = ex.headline_kpis(ex.distinct_works(rows)).first()
    assert (r.total_works, r.total_citations, r.years_covered, r.total_citations_text) == (0, 0, None, "0")


def test_repeated_snapshot_doubles_sums_only(silver):
    doubled = silver.unionByName(silver)
    once = {tuple(r[:4]): (r.total_works, r.total_citations) for r in marts.yearly_trends(silver).collect()}
    twice = {tuple(r[:4]): (r.total_works, r.total_citations) for r in marts.yearly_trends(doubled).collect()}
    assert twice == {k: (w, 2 * c) for k, (w, c) in once.items()}
