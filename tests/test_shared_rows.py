"""Rows that several steps need are computed once and read back."""

import pytest

from conftest import data_dir
from mercatus.operators import geography, revenue
from mercatus.plans import model_jobs, report_jobs

RAW = ("market_orders", "order_items", "order_payments", "customers")


@pytest.mark.parametrize("job", [
    model_jobs.delivery_feature_table
    ])
def test_result_does_not_read_raw_tables_again(spark, job):
    read = job(spark, data_dir("sf0.001")).inputFiles()
    assert read and not [f for f in read if any(f"/{t}.parquet" in f for t in RAW)]


@pytest.mark.parametrize("report,module,operators", [
    (report_jobs.geography_report, geography,
     ["state_revenue", "state_late_rate", "state_scorecard", "route_flows"]),
    (report_jobs.revenue_report, revenue,
     ["monthly_gmv", "category_revenue", "lorenz_curve"])])
def test_report_computes_each_shared_panel_once(spark, monkeypatch, report,
                                                module, operators):
    calls = []
    for name in operators:
        def counted(*args, _name=name, _run=getattr(module, name)):
            calls.append(_name)
            return _run(*args)
        monkeypatch.setattr(module, name, counted)
    assert report(spark, data_dir("sf0.001")).count() > len(operators)
    assert sorted(calls) == sorted(operators)
