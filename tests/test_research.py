"""Who is the same person, who publishes together, and how citations grow, on small made-up masters."""

from __future__ import annotations

import itertools
import random

from scholarlake.operators import authors, impact, overlap
from scholarlake.schemas import SILVER, SILVER_COLUMNS

FILE = "archive/works_Physics_202601{:02d}_120000_0000000a.json"


def master(spark, rows: list[dict]):
    """Master rows from the columns that a test cares about."""
    usual = dict.fromkeys(SILVER_COLUMNS) | {"title": "t", "publication_year": 2020, "cited_by_count": 0, "source_file": FILE.format(1), "work_pos": 0}
    return spark.createDataFrame([tuple((usual | {"author_pos": k} | row)[c] for c in SILVER_COLUMNS) for k, row in enumerate(rows)], SILVER)


def persons(df) -> dict:
    return {r.author_id: (r.person_id, r.ids) for r in df.collect()}


def test_long_chain_of_author_ids_is_one_person(spark):
    # Each id shares one name and institution with the next; ids are dealt at random along the chain.
    ids = [f"A{k:03d}" for k in range(120)]
    random.Random(1).shuffle(ids)
    rows = [{"author_id": i, "author_name": f"Name {k + step}", "institution": "Uni"} for k, i in enumerate(ids) for step in (0, 1)]
    assert persons(authors.merge_author_ids(master(spark, rows))) == {i: ("A000", 120) for i in ids}


def test_name_of_thousands_links_within_institutions_only(spark):
    rows = [{"author_id": f"A{k:04d}", "author_name": "Li Wei", "institution": f"Uni {k % 2}"} for k in range(4000)]
    rows += [{"author_id": "B1", "author_name": "Li Wei"}, {"author_id": "B2", "author_name": " ", "institution": "Uni 0"}]
    got = persons(authors.merge_author_ids(master(spark, rows)))
    assert [got[f"A{k:04d}"] for k in range(4)] == [("A0000", 2000), ("A0001", 2000)] * 2
    assert got["B1"] == ("B1", 1) and got["B2"] == ("B2", 1) and len(got) == 4002


def test_names_agree_up_to_case_spaces_and_accents(spark):
    names = {"A1": "Jos\u00e9 N\u00fa\u00f1ez ", "A2": "JOSE\u0301 NU\u0301N\u0303EZ", "A3": "Jose Nunez"}
    got = persons(authors.merge_author_ids(master(spark, [
        {"author_id": i, "author_name": n, "institution": "Uni"} for i, n in names.items()])))
    assert got == {"A1": ("A1", 2), "A2": ("A1", 2), "A3": ("A3", 1)}


def test_collaborations_of_a_work_cut_into_blocks(spark):
    rng = random.Random(2)
    works = {f"W{k}": {f"Uni {rng.randint(0, 40):02d}" for _ in range(rng.choice([1, 2, 5, 30]))} for k in range(25)}
    rows = [{"work_id": w, "institution": i} for w, names in works.items() for i in names for _ in range(2)]
    got = {tuple(r) for r in impact.institution_collaborations(master(spark, rows), block=4).collect()}
    count = lambda *wanted: sum(set(wanted) <= names for names in works.values())
    pairs = itertools.combinations(sorted(set().union(*works.values())), 2)
    assert got == {(a, b, count(a, b), count(a), count(b)) for a, b in pairs if count(a, b)}


def test_h_index_uses_the_latest_count_of_every_work(spark):
    # The newest snapshot lacks author A, and lowers W1 from 9 to 2 citations.
    rows = [{"author_id": "A", "author_name": "Ann", "work_id": f"W{k}", "cited_by_count": c, "work_pos": k} for k, c in enumerate([5, 9, 3, 3])]
    rows += [{"author_id": "B", "work_id": "W1", "cited_by_count": 2, "source_file": FILE.format(2)}, {"author_id": "C"},
             {"author_id": "D", "work_id": "W9", "cited_by_count": 0}]
    got = sorted(map(tuple, authors.author_h_index(master(spark, rows)).collect()))
    assert got == [("A", ["Ann"], 4, 13, 3), ("B", [], 1, 2, 1), ("D", [], 1, 0, 0)]


def test_impact_does_not_depend_on_how_much_a_field_cites(spark):
    def scores(factor: int) -> dict:
        rows = [{"work_id": f"{field}{k}", "field": field, "institution": f"Uni {k % 2}", "work_pos": k,
                 "cited_by_count": k * (factor if field == "Physics" else 1)} for field in ("Physics", "Law") for k in range(6)]
        rows += [{"work_id": "X", "field": None, "institution": "Uni 0", "cited_by_count": 99}, {"work_id": "Y", "field": "Art", "institution": "Uni 2"}]
        return {r.institution: (r.works, round(r.mean_score, 9)) for r in impact.institution_impact(master(spark, rows)).collect()}

    assert scores(1) == scores(1000) == {"Uni 0": (6, 0.8), "Uni 1": (6, 1.2), "Uni 2": (1, 0.0)}


def test_empty_master(spark):
    empty = master(spark, [])
    for job in (authors.merge_author_ids, authors.author_h_index, authors.author_id_rankings, impact.institution_collaborations,
                impact.citation_growth, impact.institution_impact):
        assert job(empty).count() == 0


def test_overlaps_of_large_sets_are_estimated_closely(spark, scratch):
    # 60,000 works of one topic in 30 institutions of very different size, added in two parts that repeat some works.
    works = spark.range(60_000).selectExpr("concat('W', id) AS work_id", "'Physics' AS topic", "concat('Uni ', cast(sqrt(id % 900) AS int)) AS institution")
    overlap.add_rows(works.where("work_id < 'W5'"), scratch)
    overlap.add_rows(works.where("work_id > 'W3'"), scratch)
    exact = {r.institution: r["count"] for r in works.groupBy("institution").count().collect()}
    rows = overlap.shared_works(spark, scratch).collect()
    assert {r.institution for r in rows} == exact.keys()
    close = [abs(r.topic_works - 60_000) <= 3_000 and abs(r.institution_works - exact[r.institution]) <= 0.05 * exact[r.institution]
             and abs(r.shared_works - exact[r.institution]) <= 0.05 * (exact[r.institution] * 60_000) ** 0.5 for r in rows]
    assert sum(close) >= 0.95 * len(close)
    assert all(r.institution_works == exact[r.institution] for r in rows if exact[r.institution] <= 4000)
