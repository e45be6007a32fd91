"""The command-line runner."""

from __future__ import annotations

import pytest

from conftest import data_dir
from scholarlake.__main__ import JOBS, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    assert capsys.readouterr().out.split() == sorted(JOBS)


def test_runs_a_filtered_job_and_refuses_an_existing_folder(spark, scratch):
    out = f"{scratch}/kpis"
    assert main(["headline_kpis", data_dir("sf0.001"), out, "--years", "2020-2024"]) == 0
    row = spark.read.parquet(out).first()
    assert row.total_works > 0
    with pytest.raises(Exception):
        main(["headline_kpis", data_dir("sf0.001"), out])


def test_layers_are_taken_up_again(spark, scratch):
    for run in ("first", "second"):
        assert main(["refresh_incremental", data_dir("sf0.001"), f"{scratch}/{run}", "--layers", f"{scratch}/layers"]) == 0
    assert spark.read.parquet(f"{scratch}/first").count() == spark.read.parquet(f"{scratch}/second").count() > 0
