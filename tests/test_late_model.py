"""The late-delivery model on orders outside its training history."""

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from mercatus.operators import evaluation as E
from mercatus.operators import features as X
from mercatus.plans import model_jobs
from mercatus.plans.settings import SETTINGS

from conftest import data_dir

START = datetime(2020, 1, 1)


def test_history_is_what_was_known_at_purchase(spark):
    """Made-up deliveries, some at the very instant of a purchase."""
    draw = np.random.default_rng(8)
    rows = [(f"o{i:03}", ["a", "b", None][i % 7 % 3],
             START + timedelta(hours=int(draw.integers(0, 60))),
             START + timedelta(hours=int(draw.integers(0, 90))), float(i))
            for i in range(150)]
    base = spark.createDataFrame(rows, (
        "order_id string, seller_id string, purchase_ts timestamp_ntz, "
        "arrival_ts timestamp_ntz, delay_days double"))
    got = {r.order_id: r.known for r in X.known_history(
        base, base, "arrival_ts", "seller_id", "delay_days").collect()}
    for order_id, seller, bought, _, _ in rows:
        before = [d for _, s, _, arrived, d in rows
                  if s == seller and arrived < bought]
        if seller is None:
            assert order_id not in got
        else:
            assert got[order_id] == (pytest.approx(np.mean(before))
                                     if before else None)


def test_monthly_metrics(spark):
    draw = np.random.default_rng(9)
    rows = [(i % 3, int(draw.random() < 0.3 and i % 3 < 2),
             float(draw.integers(0, 11)) / 10) for i in range(300)]
    got = E.monthly_metrics(spark.createDataFrame(
        rows, "order_month int, is_late int, score double")).collect()
    for r in got:
        late = [s for m, y, s in rows if m == r.order_month and y]
        other = [s for m, y, s in rows if m == r.order_month and not y]
        assert (r.orders, r.late) == (len(late) + len(other), len(late))
        hits = sum(s >= 0.5 for s in late)
        flagged = hits + sum(s >= 0.5 for s in other)
        assert r.precision == pytest.approx(hits / flagged)
        assert r.recall == pytest.approx(hits / len(late) if late else 0)
        assert r.auc == (pytest.approx(np.mean(
            [(a > b) + (a == b) / 2 for a in late for b in other]))
            if late else None)


def test_backtest_covers_every_later_order(spark, monkeypatch):
    path = data_dir("odd")
    found, features = [], X.features_as_known
    monkeypatch.setattr(X, "features_as_known",
                        lambda *args: found.append(args) or features(*args))
    got = model_jobs.late_model_backtest(spark, path).collect()
    assert len(found) == 1  # Both parts share one look at past deliveries.
    later = model_jobs.training_orders(spark, path).where(
        F.col("purchase_ts") >= SETTINGS.backtest_cutoff)
    assert sum(r.orders for r in got) == later.count()
    assert sum(r.late for r in got) == later.where("is_late = 1").count()
    assert all(r.auc is None or 0 <= r.auc <= 1 for r in got)


def test_alerts_follow_from_the_saved_model(spark):
    path = data_dir("odd")
    got = model_jobs.open_order_alerts(spark, path).collect()
    assert got and len({r.order_id for r in got}) == len(got)
    assert len({r.threshold for r in got}) == 1
    for r in got:
        assert 0 <= r.late_probability <= 1 and r.overdue == (r.days_left < 0)
        assert r.alert == (r.overdue or r.late_probability >= r.threshold)
