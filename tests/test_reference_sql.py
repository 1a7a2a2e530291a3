"""Each job with reference SQL returns the same rows as DuckDB running that
SQL over the same tables."""

from __future__ import annotations

import pytest

import compare
from wikiload.plans import analyse, convert
from wikiload.plans.reference_sql import available

JOBS = {name: getattr(mod, name) for mod in (analyse, convert) for name in available() if hasattr(mod, name)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, data_dir, scale, name):
    from wikiload.plans.reference_sql import reference_sql

    tables = str(data_dir / scale)
    got = compare.spark_rows(JOBS[name](spark, tables))
    want = compare.duck_rows(tables, reference_sql(name))
    assert got == want, compare.diff(got, want)
