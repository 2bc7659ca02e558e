"""Every job with reference SQL returns exactly the rows DuckDB returns."""

import pytest

from tests.compare import duck, same_rows
from trawl.plans import jobs, maintenance
from trawl.plans.oracles import oracle_queries

ORACLES = oracle_queries()


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, name):
    data_dir = request.getfixturevalue(which)
    cols, want = duck(data_dir, ORACLES[name])
    got = (getattr(jobs, name, None) or getattr(maintenance, name))(spark, data_dir)
    assert list(got.columns) == cols
    ok, extra, missing = same_rows(got, cols, want)
    assert ok, f"{name}: extra={list(extra.items())[:5]} missing={list(missing.items())[:5]}"
