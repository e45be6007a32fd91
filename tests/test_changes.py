"""Changes between snapshots, and the problems of a refresh, against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from brute import lenient, parse_files, strict_json
from conftest import canon, data_dir

from scholarlake.operators import pages as pg
from scholarlake.operators.changes import snapshot_changes
from scholarlake.plans import refresh
from scholarlake.schemas import API_PAGE, SNAPSHOT_FILE
from scholarlake.sources import read_table
from scholarlake.streaming import snapshots

AT = dt.datetime(2026, 5, 1, 12, 0, 0, tzinfo=dt.timezone.utc)


def plain_changes(docs: dict) -> set:
    terms = {}
    for path in docs:
        term, stamp = re.search(r"works_([^/]*)_([0-9]{8}_[0-9]{6})_", path).groups()
        terms.setdefault(term, []).append((stamp, path))
    found = set()
    for files in terms.values():
        paths = [path for _, path in sorted(files)]
        for before, after in zip(paths, paths[1:]):
            old, new = ({}, {})
            for path, works in ((before, old), (after, new)):
                for work in docs[path]:
                    if isinstance(work, dict) and work.get("id") is not None:
                        works.setdefault(work["id"], lenient(work.get("cited_by_count")))
            for work in old.keys() | new.keys():
                if old.get(work) != new.get(work):
                    change = "entered" if work not in old else "left" if work not in new else "changed"
                    found.add((after, before, work, change, old.get(work), new.get(work)))
    return found


def test_bad_and_empty_files_between_snapshots(spark):
    # Made-up files of one term in a folder of its own name; the second is cut short, the third empty.
    files = [(f"works_old/works_A_b_202605{day:02d}_120000_0000000a.json", AT, None, text) for day, text in enumerate(
        ['[{"id": "W1", "cited_by_count": 1}, {"id": "W1", "cited_by_count": 9}, null]', '[{"id": "W2"}', "[]", '[{"id": "W1", "cited_by_count": "1"}]'], 1)]
    got = sorted((r.source_file, r.work_id, r.change) for r in snapshot_changes(spark.createDataFrame(files, SNAPSHOT_FILE)).collect())
    assert [(work, change) for _, work, change in got] == [("W1", "left"), ("W1", "entered")]


def test_problems_of_a_refresh(spark, scratch):
    tables = data_dir("odd")
    triage, _ = parse_files(read_table(spark, tables, "snapshot_files").toPandas())
    got = refresh.refresh_problems(spark, tables, scratch).collect()
    assert sorted((r.item, r.reason) for r in got if r.kind == "skipped_file") == sorted((p, s) for p, s, _ in triage if s != "ok")
    pages, cut = {}, set()
    for p in sorted(read_table(spark, tables, "api_pages").collect(), key=lambda p: (p.fetched_at, p.response_id)):
        pages.setdefault((p.run_id, p.concept_name), {}).setdefault(p.request_cursor, p)
    for chain, stored in pages.items():
        cursor, works = "*", 0
        while cursor in stored and works < 500:
            page = stored.pop(cursor)
            try:
                body = strict_json(page.body)
            except ValueError:
                body = None
            if page.status_code != 200 or body is None:
                cut.add(("/".join(chain), page.fetched_at, str(page.status_code) if page.status_code != 200 else "malformed"))
                break
            if not body.get("results"):
                break
            works, cursor = works + len(body["results"]), body["meta"]["next_cursor"]
    assert {(r.item, r.happened_at, r.reason) for r in got if r.kind == "cut_chain"} == cut and cut
    assert {r.reason for r in got if r.kind == "unmatched_request"} == {"no_match"}
    assert spark.read.parquet(f"{scratch}/problems").count() == len(got)


def test_page_without_results_is_no_problem(spark):
    # Made-up bodies: an empty result, a list in place of an object, a body cut short, a failed status.
    bodies = [(200, '{"results": []}'), (200, "[1]"), (200, '{"results": [1'), (503, '{"error": "busy"}')]
    rows = [(k, f"r{k}", "A", 1, "*", status, AT, body) for k, (status, body) in enumerate(bodies)]
    got = pg.cut_short(spark.createDataFrame(rows, API_PAGE), 500).collect()
    assert sorted((r.run_id, r.problem) for r in got) == [("r2", "malformed"), ("r3", "503")]


def test_quarantine_keeps_every_bad_file_as_it_is(spark, scratch):
    tables = data_dir("odd")
    files = read_table(spark, tables, "snapshot_files").toPandas()
    bad = {path: status for path, status, _ in parse_files(files)[0] if status != "ok"}
    got = snapshots.stream_triage_quarantine_report(spark, tables, scratch)
    again = snapshots.stream_triage_quarantine_report(spark, tables, scratch)  # nothing new has arrived
    want = [(f.path, f.modified_at.to_pydatetime(), bad[f.path], f.content) for f in files.itertuples() if f.path in bad]
    assert canon(got.collect()) == canon(again.collect()) == canon(want)
