"""Properties that hold whatever the data: layout independence and totals."""

from __future__ import annotations

import pytest

from conftest import canon, data_dir
from scholarlake.operators import explore as ex
from scholarlake.operators import marts
from scholarlake.schemas import SILVER

QUERIES = {
    "distinct_works": lambda m: ex.distinct_works(m),
    "kpis_by_topic": ex.kpis_by_topic,
    "works_per_year_by_domain": ex.works_per_year_by_domain,
    "institution_facet": ex.institution_facet,
    "yearly_trends": marts.yearly_trends,
    "collapse_works": marts.collapse_works,
    "top_works_per_topic": lambda m: marts.top_works_per_topic(marts.collapse_works(m)),
}


@pytest.fixture(scope="module")
def master(spark):
    return ex.remap_domain(spark.read.schema(SILVER).parquet(f"{data_dir('odd')}/authorship_rows.parquet"))


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_row_layout_changes_nothing(master, name):
    query = QUERIES[name]
    shuffled = master.repartition(7).sortWithinPartitions("title")
    assert canon(query(master).collect()) == canon(query(shuffled).collect())


def test_growth_adds_up_to_the_work_count(master):
    works = ex.distinct_works(ex.filter_authorships(master))
    total = ex.headline_kpis(works).first().total_works
    assert sum(r.total_works for r in ex.works_per_year(works).collect()) == total
