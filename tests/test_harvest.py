"""Harvest jobs on small made-up catalogs, corpora and stored pages."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from scholarlake.operators import harvest as hv
from scholarlake.operators import pages as pg
from scholarlake.plans import bronze
from scholarlake.schemas import API_PAGE, CONCEPT_CATALOG, CORPUS_WORK, HARVEST_REQUEST, SILVER_COLUMNS
from scholarlake.sources.bronze import read_snapshot_folder
from scholarlake.operators.flatten import bronze_to_silver_rows

AT = dt.datetime(2026, 5, 1, 12, 0, 0, tzinfo=dt.timezone.utc)


def _catalog(spark):
    # Made-up catalog: case and space variants, a null count, an accented name.
    return spark.createDataFrame([
        ("C1", "Physics", 0, 100), ("C2", " Physics ", 1, 500), ("C3", "Applied physics", 2, None),
        ("C4", "Économie", 0, 10), ("C5", "Empty Topic", 0, 1),
    ], CONCEPT_CATALOG)


def _works(spark):
    def work(i, cited, date, concepts):
        return (f"W{i}", f"Title {i} é", "2024", date, cited,
                {"display_name": "t", "domain": {"display_name": "d"}, "field": {"display_name": "f"}},
                [{"author": {"id": f"A{i}", "display_name": f"Author {i}"},
                  "institutions": [{"display_name": "Uni"}]}],
                [{"id": c} for c in concepts])
    d = dt.date(2024, 1, 1)
    rows = [work(1, "10", d, ["C1", "C1"]), work(2, "30", d, ["C1"]), work(3, "20.9", d, ["C1", "C2"]),
            work(4, "99", dt.date(2020, 1, 1), ["C1"]), work(5, "n/a", d, ["C9"])]
    rows.append(rows[0])  # an exact repeat counts once
    return spark.createDataFrame(rows, CORPUS_WORK)


def test_resolution_rules(spark):
    requests = spark.createDataFrame([("physics", 5, AT), ("economie", 5, AT), ("Empty", None, AT)],
                                     HARVEST_REQUEST)
    got = {r.concept_name: (r.concept_id, r.matches)
           for r in hv.resolve_concepts(requests, _catalog(spark)).collect()}
    # ' Physics ' has the larger count but 'Physics' matches exactly.
    assert got == {"physics": ("C1", 3), "economie": (None, 0), "Empty": ("C5", 1)}


def test_harvest_writes_readable_snapshots(spark, scratch):
    requests = spark.createDataFrame([("physics", 2, AT), ("Quantum gastronomy", 5, AT), ("Empty", None, AT)],
                                     HARVEST_REQUEST)
    run = bronze.harvest_requests(spark, requests, _catalog(spark), _works(spark), f"{scratch}/bronze",
                                  run_ts=AT, run_id="0abc1234")
    picked = [(r.rank, r.work_id, r.cited_by_count) for r in
              run.selected.where(F.col("concept_name") == "physics").orderBy("rank").collect()]
    assert picked == [(1, "W2", 30), (2, "W3", 20)]
    files = {r.concept_name: (r.file_name, r.n_works) for r in run.files.collect()}
    assert files == {"physics": ("works_physics_20260501_120000_0abc1234.json", 2),
                     "Empty": ("works_Empty_20260501_120000_0abc1234.json", 0)}
    assert [r.concept_name for r in run.unmatched.collect()] == ["Quantum gastronomy"]
    landed = read_snapshot_folder(spark, f"{scratch}/bronze")
    contents = {r.path.split("/")[0]: r.content for r in landed.collect()}
    assert json.loads(contents["snapshot=works_Empty_20260501_120000_0abc1234.json"]) == []
    docs = json.loads(contents["snapshot=works_physics_20260501_120000_0abc1234.json"])
    assert [d["id"] for d in docs] == ["W2", "W3"] and docs[0]["title"] == "Title 2 é"
    silver = bronze_to_silver_rows(landed).select(*SILVER_COLUMNS).collect()
    assert sorted(r.work_id for r in silver) == ["W2", "W3"]


def _page(rid, cursor, status, next_cursor, ids):
    body = (json.dumps({"meta": {"next_cursor": next_cursor}, "results": [{"id": i} for i in ids]})
            if status == 200 else '{"error": "made up"}')
    return (rid, "run1", "Physics", None, cursor, status, AT + dt.timedelta(seconds=rid), body)


def test_walk_stops_at_first_failed_page(spark):
    # Four made-up pages with statuses 200, 200, 500, 200.
    pages = spark.createDataFrame([
        _page(1, "*", 200, "c2", ["W1", "W2"]), _page(2, "c2", 200, "c3", ["W3"]),
        _page(3, "c3", 500, None, []), _page(4, "c4", 200, None, ["W9"]),
        _page(5, "c2", 200, "c3", ["W3"]),  # stored twice
    ], API_PAGE)
    got = [(r.page_seq, r.position, json.loads(r.element)["id"])
           for r in pg.chain_works(pages, 500).orderBy("position").collect()]
    assert got == [(1, 1, "W1"), (1, 2, "W2"), (2, 3, "W3")]
    assert [r.failed_cursor for r in pg.cut_short(pages, 500).collect()] == ["c3"]
    capped = [r.position for r in pg.chain_works(pages, 2).collect()]
    assert sorted(capped) == [1, 2]


def test_long_chain_is_walked_in_order(spark):
    n = 37
    pages = spark.createDataFrame(
        [_page(i, "*" if i == 0 else f"c{i}", 200, f"c{i + 1}" if i + 1 < n else None, [f"W{i}"])
         for i in range(n)], API_PAGE)
    got = [json.loads(r.element)["id"] for r in pg.chain_works(pages, 500).orderBy("position").collect()]
    assert got == [f"W{i}" for i in range(n)]


def test_walk_matches_a_plain_walk_on_many_chains(spark):
    import random

    # Made-up chains of random length, some failing midway, some pages stored twice.
    rng = random.Random(7)
    rows, rid = [], 0
    for c in range(60):
        n, fail_at = rng.randint(1, 20), rng.choice([None, None, rng.randint(0, 19)])
        for i in range(n):
            nxt = f"c{c}_{i + 1}" if i + 1 < n else None
            ids = [f"W{c}_{i}_{j}" for j in range(rng.randint(1, 4))]
            body = (json.dumps({"meta": {"next_cursor": nxt}, "results": [{"id": x} for x in ids]})
                    if fail_at != i else '{"error": "made up"}')
            for _ in range(2 if rng.random() < 0.1 else 1):
                rows.append((rid, f"r{c % 5}", f"T{c}", i + 1, "*" if i == 0 else f"c{c}_{i}",
                             200 if fail_at != i else 503, AT + dt.timedelta(seconds=rid), body))
                rid += 1
    expected = {}
    by_chain = {}
    for r in rows:
        by_chain.setdefault((r[1], r[2]), {}).setdefault(r[4], r)
    for key, stored in by_chain.items():
        out, cur = [], "*"
        while cur in stored and stored[cur][5] == 200:
            body = json.loads(stored[cur][7])
            if not body.get("results"):
                break
            out += [w["id"] for w in body["results"]]
            cur = body["meta"]["next_cursor"]
        if out:
            expected[key] = out[:50]
    got = {}
    for r in pg.chain_works(spark.createDataFrame(rows, API_PAGE), 50).collect():
        got.setdefault((r.run_id, r.concept_name), []).append((r.position, json.loads(r.element)["id"]))
    assert {k: [w for _, w in sorted(v)] for k, v in got.items()} == expected


def test_unparseable_bodies_end_the_walk(spark):
    good = json.dumps({"meta": {"next_cursor": "c2"}, "results": [{"id": "W1"}]})
    # Made-up bodies: trailing junk, an array instead of an object, a NaN token.
    pages = spark.createDataFrame([
        (1, "r1", "A", 1, "*", 200, AT, good + " x"),
        (2, "r2", "B", 1, "*", 200, AT, "[" + good + "]"),
        (3, "r3", "C", 1, "*", 200, AT, good),
        (4, "r3", "C", 2, "c2", 200, AT, '{"meta": {"next_cursor": null}, "results": [{"n": NaN}]}'),
    ], API_PAGE)
    got = [(r.run_id, r.position) for r in pg.chain_works(pages, 500).collect()]
    assert got == [("r3", 1)]


def test_pages_land_as_snapshot_files(spark, scratch):
    from scholarlake.sources.bronze import read_snapshot_folder

    # Made-up chain of two good pages and a failing third.
    pages = spark.createDataFrame([
        _page(1, "*", 200, "c2", ["W1", "W2"]), _page(2, "c2", 200, "c3", ["W3"]),
        _page(3, "c3", 500, None, []),
    ], API_PAGE)
    run = bronze.rebuild_from_pages(spark, pages, 500, f"{scratch}/bronze")
    assert [(r.position, r.work_id) for r in run.works.orderBy("position").collect()] == \
        [(1, "W1"), (2, "W2"), (3, "W3")]
    files = read_snapshot_folder(spark, f"{scratch}/bronze").collect()
    assert len(files) == 1
    assert files[0].path.startswith("snapshot=works_Physics_20260501_120001_run1.json/")
    assert [w["id"] for w in json.loads(files[0].content)] == ["W1", "W2", "W3"]
    assert [(r.run_id, r.failed_cursor) for r in run.cut_short.collect()] == [("run1", "c3")]
