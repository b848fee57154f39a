"""Each report with reference SQL must return the same rows on DuckDB."""

import importlib

import pytest

from mercatus.plans.reference_sql import all_reference_sql

from conftest import assert_rows_match, data_dir, duck_for

JOB_MODULES = ["mercatus.plans.revenue_jobs", "mercatus.plans.quality_jobs",
               "mercatus.plans.delivery_jobs", "mercatus.plans.geography_jobs",
               "mercatus.plans.segment_jobs", "mercatus.plans.model_jobs",
               "mercatus.plans.report_jobs", "mercatus.plans.customer_jobs"]


def find_job(name):
    for mod_name in JOB_MODULES:
        try:
            mod = importlib.import_module(mod_name)
        except ModuleNotFoundError:
            continue
        if hasattr(mod, name):
            return getattr(mod, name)
    raise LookupError(name)


SQL = all_reference_sql()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, name, folder):
    job = find_job(name)
    path = data_dir(folder)
    got = job(spark, path)
    con = duck_for(path)
    rel = con.execute(SQL[name])
    expected = rel.fetchall()
    names = [d[0] for d in rel.description]
    first = SQL[name].lstrip().splitlines()[0]
    if first.startswith("-- partial:"):
        skipped = [c.strip() for c in first.split(":", 1)[1].split(",")]
        assert all(c in got.columns for c in skipped)
        assert [c for c in got.columns if c not in skipped] == names
        got = got.select(*names)
    else:
        assert got.columns == names
    assert_rows_match(got.collect(), expected)
