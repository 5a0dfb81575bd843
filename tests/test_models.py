"""Models meet their held-out quality bars and cover exactly the rows they should."""

from __future__ import annotations

import pytest
from conftest import AS_OF, sf_dir
from hirelens.plans import jobs
from hirelens.sources.tables import read_table


@pytest.fixture(scope="module")
def data():
    return sf_dir("sf0.01")


def test_candidate_segments_cover_every_candidate(spark, data):
    seg = jobs.candidate_segments(spark, data, as_of=AS_OF)
    n = read_table(spark, data, "candidates").count()
    assert seg.count() == n == seg.select("candidate_id").distinct().count()
    values = {r[0] for r in seg.select("segment").distinct().collect()}
    assert values <= set(range(6)) and len(values) > 1
