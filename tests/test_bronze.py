"""Snapshot-file jobs against plain-Python parsing of the same files."""

from __future__ import annotations

import json
from decimal import Decimal

import pandas as pd
import pytest

import brute
from conftest import data_dir
from scholarlake.functions.json import json_document
from scholarlake.operators import bronze as br
from scholarlake.schemas import SNAPSHOT_FILE
from scholarlake.sources import read_snapshot_folder


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


def _files(folder):
    return pd.read_parquet(f"{folder}/snapshot_files.parquet")


def test_roundtrip_keeps_json_types(spark):
    # A made-up document with every kind of element.
    text = '[{"id": "W1", "n": 12.70, "s": "\u00e9\\n", "z": null}, "5", 5, "x", [1, "a"], null, true]'
    df = spark.createDataFrame([("p.json", text)], "path string, content string")
    from scholarlake.operators.bronze import json_roundtrip
    got = [json.loads(r.work_json) for r in json_roundtrip(df).orderBy("work_pos").collect()]
    assert got == json.loads(text)


# Documents made up for the test, one per way a file can be bad.
DOCUMENTS = [
    ("ok", '[{"id": "W1"}, null, 5]', "ok", 3),
    ("empty list", " [ ] \n", "ok", 0),
    ("bare object", '{"id": "W1"}', "not_a_list", None),
    ("string holding a list", '"[1]"', "not_a_list", None),
    ("cut short", '[{"id": "W1"', "malformed", None),
    ("NaN token", "[NaN]", "malformed", None),
    ("Infinity token", '[{"x": -Infinity}]', "malformed", None),
    ("junk after value", "[1] x", "malformed", None),
    ("second closing bracket", "[1]\n]\n", "malformed", None),
    ("second value", "[1],[2]", "malformed", None),
    ("zero bytes", "", "malformed", None),
    ("blank", "   ", "malformed", None),
    ("single quotes", "['a']", "malformed", None),
    ("unreadable", None, "unreadable", None),
]


@pytest.mark.parametrize("label,text,status,n", DOCUMENTS, ids=[d[0] for d in DOCUMENTS])
def test_document_status(spark, label, text, status, n):
    df = spark.createDataFrame([(text,)], "content string")
    row = df.select(json_document(df.content).alias("d")).first().d
    assert row.status == status
    assert (len(row.elements) if row.elements is not None else None) == n


def test_numbers_of_any_length_survive(spark):
    # Made-up values that neither a double nor a 38-digit decimal holds.
    numbers = ["1" * 50, "0." + "123456789" * 5, "1e400", "-2.5E-310", "12345678901234567891e1", "7"]
    text = '[{"id": "W1 1e400 \\u00e9", "values": [' + ", ".join(numbers) + '], "none": null}, null, {"small": 1.5}]'
    files = spark.createDataFrame([("f", None, None, text)], SNAPSHOT_FILE)
    exact = lambda t: json.loads(t, parse_int=Decimal, parse_float=Decimal)
    assert [exact(r.work_json) for r in br.json_roundtrip(files).orderBy("work_pos").collect()] == exact(text)


def test_reading_a_folder_moves_no_texts(spark, scratch):
    for name in ("a", "b"):
        with open(f"{scratch}/{name}.json", "w") as file:
            file.write("[]")
    files = read_snapshot_folder(spark, scratch)
    assert sorted((r.path, r.content) for r in files.collect()) == [("a.json", "[]"), ("b.json", "[]")]
    plan = files._jdf.queryExecution().executedPlan().toString()
    assert not any("Exchange" in line and "content" in line for line in plan.splitlines())
