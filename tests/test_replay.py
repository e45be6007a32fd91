"""Stored harvests replayed run by run, against a plain-Python walk and flatten."""

from __future__ import annotations

import datetime as dt
import json

from brute import silver_rows, strict_json
from conftest import data_dir
from pyspark.sql import functions as F

from scholarlake.operators import pages as pg
from scholarlake.plans import replay
from scholarlake.schemas import API_PAGE, SILVER_COLUMNS
from scholarlake.sources import read_snapshot_folder, read_table

AT = dt.datetime(2026, 5, 1, 12, 0, 0, tzinfo=dt.timezone.utc)


def walked_chains(pages: list) -> dict:
    """(run_id, concept_name) -> all works of the chain."""
    stored, chains = {}, {}
    for p in sorted(pages, key=lambda p: (p.fetched_at, p.response_id)):
        stored.setdefault((p.run_id, p.concept_name, p.request_cursor), p)
        chains[p.run_id, p.concept_name] = []
    for chain, works in chains.items():
        cursor, seen = "*", set()
        while cursor not in seen and (page := stored.get((*chain, cursor))) is not None and page.status_code == 200:
            seen.add(cursor)
            try:
                body = strict_json(page.body)
            except ValueError:
                break
            if not isinstance(body, dict) or not body.get("results"):
                break
            works += body["results"]
            cursor = (body.get("meta") or {}).get("next_cursor")
    return chains


def contributions(pages: list) -> set:
    chains, seen, report = walked_chains(pages), set(), set()
    times = {}
    for p in pages:
        times[p.run_id] = min(p.fetched_at, times.get(p.run_id, p.fetched_at))
    for run, time in sorted(times.items(), key=lambda item: (item[1], item[0])):
        docs = {chain: works for chain, works in chains.items() if chain[0] == run}
        rows = silver_rows(docs)
        ids = {row[0] for row in rows} - {None}
        report.add((run, time, len(docs), sum(map(len, docs.values())), len(rows), len(ids - seen)))
        seen |= ids
    return report


def test_replay_matches_a_plain_one(spark, scratch):
    for folder in ("sf0.001", "odd"):
        tables, root = data_dir(folder), f"{scratch}/{folder}"
        pages = read_table(spark, tables, "api_pages").collect()
        report = replay.replay_stored_harvests(spark, tables, root).collect()
        assert {tuple(r) for r in report} == contributions(pages) and len(report) == len({p.run_id for p in pages})
        files = read_snapshot_folder(spark, f"{root}/bronze").collect()
        assert len(files) == sum(r.files for r in report) and sum(len(json.loads(f.content)) for f in files) == sum(r.works for r in report)
        assert spark.read.parquet(f"{root}/gold/all_works").count() == sum(r.silver_rows for r in report)


def page(number: int, run: str, term: str, cursor: str, following: str | None, ids: list[str]) -> tuple:
    works = [{"id": i, "title": f"Made-up {i}", "authorships": [{"author": {"id": "A1"}}]} for i in ids]
    return (number, run, term, None, cursor, 200, AT + dt.timedelta(minutes=number), json.dumps({"meta": {"next_cursor": following}, "results": works}))


def test_later_calls_land_new_runs_only(spark, scratch):
    # The terms of run r1 give the same file name but for its id; r3 comes in last but is the earliest.
    r1 = [page(5, "r1", "Made up", "*", "c2", ["W1", "W2"]), page(6, "r1", "Made up", "c2", None, ["W2"]), page(7, "r1", "Made_up", "*", None, ["W3"])]
    r2, r3 = [page(8, "00000002", "Physics", "*", None, ["W1", "W4"])], [page(1, "r3", "Physics", "*", None, ["W4"])]

    def call(pages: list) -> dict:
        spark.createDataFrame(pages, API_PAGE).write.mode("overwrite").parquet(f"{scratch}/tables/api_pages.parquet")
        return {r.run_id: (r.files, r.works, r.silver_rows, r.new_works) for r in replay.replay_stored_harvests(spark, f"{scratch}/tables", f"{scratch}/root").collect()}

    assert call(r1) == {"r1": (2, 4, 4, 3)}
    before = {f.path: f.modified_at for f in read_snapshot_folder(spark, f"{scratch}/root/bronze").collect()}
    changed = [page(5, "r1", "Made up", "*", None, ["W9"])]  # a landed run is never read again
    assert call(changed + r2 + r3) == {"r1": (2, 4, 4, 3), "00000002": (1, 2, 2, 0), "r3": (1, 1, 1, 1)}
    after = {f.path: f.modified_at for f in read_snapshot_folder(spark, f"{scratch}/root/bronze").collect()}
    assert len(after) == 4 and before.items() <= after.items()
    assert call(changed + r2 + r3) == {"r1": (2, 4, 4, 3), "00000002": (1, 2, 2, 0), "r3": (1, 1, 1, 1)}


def test_interrupted_call_is_taken_up_again(spark, scratch):
    pages = spark.createDataFrame([page(1, "r1", "Physics", "*", None, ["W1"])], API_PAGE)
    for _ in range(2):  # the first call ends before the run is recorded
        landed = replay.land_runs(spark, pages, scratch)
    assert [tuple(r)[2:] for r in landed.collect()] == [(1, 1)]
    assert read_snapshot_folder(spark, f"{scratch}/bronze").count() == 1
    assert spark.read.parquet(f"{scratch}/silver").select(*SILVER_COLUMNS).count() == 1


def test_cursor_back_to_a_walked_page_ends_the_walk(spark):
    # Two short chains that run in circles, beside a long one.
    pages = [page(1, "r1", "A", "*", "c1", ["W1"]), page(2, "r1", "A", "c1", "c2", ["W2"]), page(3, "r1", "A", "c2", "c1", ["W3"]),
             page(4, "r1", "B", "*", "*", ["W4"])]
    pages += [page(10 + k, "r1", "C", f"c{k}" if k else "*", f"c{k + 1}", [f"W1{k}"]) for k in range(21)]
    works = pg.chain_works(spark.createDataFrame(pages, API_PAGE), 500).select("concept_name", "position", F.get_json_object("element", "$.id"))
    assert sorted(map(tuple, works.where("concept_name <> 'C'").collect())) == [("A", 1, "W1"), ("A", 2, "W2"), ("A", 3, "W3"), ("B", 1, "W4")]
    assert works.where("concept_name = 'C'").count() == 21
