"""Seller scorecard, checked on hand-built rows."""

from datetime import datetime
from decimal import Decimal

import pytest

from mercatus.operators.delivery import seller_scorecard

from test_category_late_rate import ITEM_COLS, ORDER_COLS, _order

REVIEW_COLS = ("review_id string, order_id string, review_score long, "
               "review_comment_title string, review_comment_message string, "
               "review_creation_date timestamp, "
               "review_answer_timestamp timestamp")


def _item(oid, n, seller, price):
    return (oid, n, "p1", seller, datetime(2020, 3, 2), Decimal(price),
            Decimal("1.00"))


def _review(rid, oid, score, answered):
    return (rid, oid, score, None, None, datetime(2020, 3, 12), answered)


def test_seller_totals(spark):
    est = datetime(2020, 3, 11)
    orders = spark.createDataFrame([
        _order("a", datetime(2020, 3, 6), est),
        _order("a", datetime(2020, 3, 6), est),    # repeated row
        _order("b", datetime(2020, 3, 14), est),   # late
        _order("c", None, est),                    # not delivered
    ], ORDER_COLS)
    items = spark.createDataFrame([
        _item("a", 1, "s1", "10.00"), _item("a", 2, "s1", "5.50"),
        _item("a", 2, "s1", "5.50"),                # repeated row
        _item("b", 1, "s1", "20.00"), _item("b", 2, "s2", "7.00"),
        _item("c", 1, "s2", "3.00"),
        _item("zz", 1, "s3", "99.00"),              # order not in orders
    ], ITEM_COLS)
    reviews = spark.createDataFrame([
        _review("r1", "a", 5, datetime(2020, 3, 13)),
        _review("r2", "b", 4, datetime(2020, 3, 13)),
        _review("r3", "b", 1, datetime(2020, 3, 15)),  # later answer wins
    ], REVIEW_COLS)
    sellers = spark.createDataFrame(
        [("s1", " px"), ("s2", None), ("s3", "QI")],
        "seller_id string, seller_state string")
    got = {r["seller_id"]: r for r in seller_scorecard(
        orders, items, reviews, sellers).collect()}
    assert set(got) == {"s1", "s2"}
    s1, s2 = got["s1"], got["s2"]
    assert s1["seller_state"] == "PX"
    assert s1["revenue"] == pytest.approx(35.5)
    assert (s1["orders"], s1["delivered_orders"]) == (2, 2)
    assert s1["late_rate"] == pytest.approx(0.5)
    assert s1["mean_review_score"] == pytest.approx((5 + 1) / 2)
    assert s2["seller_state"] is None
    assert s2["revenue"] == pytest.approx(10.0)
    assert (s2["orders"], s2["delivered_orders"]) == (2, 1)
    assert s2["late_rate"] == pytest.approx(1.0)
    assert s2["mean_review_score"] == pytest.approx(1.0)
