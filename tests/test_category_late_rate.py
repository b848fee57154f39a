"""Late rate per product category, checked on hand-built rows."""

from datetime import datetime
from decimal import Decimal

import pytest

from mercatus.operators.delivery import category_late_rate

ORDER_COLS = ("order_id string, customer_id string, order_status string, "
              "order_purchase_timestamp timestamp, order_approved_at timestamp, "
              "order_delivered_carrier_date timestamp, "
              "order_delivered_customer_date timestamp, "
              "order_estimated_delivery_date timestamp")
ITEM_COLS = ("order_id string, order_item_id long, product_id string, "
             "seller_id string, shipping_limit_date timestamp, "
             "price decimal(18,2), freight_value decimal(18,2)")


def _order(oid, delivered, estimated):
    bought = datetime(2020, 3, 1)
    return (oid, "c" + oid, "delivered", bought, bought, bought, delivered,
            estimated)


def _item(oid, n, product):
    return (oid, n, product, "s1", datetime(2020, 3, 2), Decimal("10.00"),
            Decimal("1.00"))


def test_each_order_counts_once_per_category(spark):
    est = datetime(2020, 3, 11)
    orders = spark.createDataFrame([
        _order("a", datetime(2020, 3, 6), est),   # early by 5 days
        _order("a", datetime(2020, 3, 6), est),   # repeated row
        _order("b", datetime(2020, 3, 13), est),  # late by 2 days
        _order("c", None, est),                   # never delivered
        _order("d", datetime(2020, 3, 11), est),  # on the estimate: not late
    ], ORDER_COLS)
    items = spark.createDataFrame([
        _item("a", 1, "p_toy"), _item("a", 2, "p_toy"),  # same category twice
        _item("a", 2, "p_toy"),                           # repeated row
        _item("b", 1, "p_toy"), _item("b", 2, "p_bed"),   # two categories
        _item("c", 1, "p_bed"),
        _item("d", 1, "p_none"),                          # null category
        _item("d", 2, "p_unknown"),                       # not in products
    ], ITEM_COLS)
    products = spark.createDataFrame(
        [("p_toy", "brinquedos"), ("p_bed", "cama"), ("p_none", None)],
        "product_id string, product_category_name string")
    names = spark.createDataFrame([("brinquedos", "toys")],
                                  "product_category_name string, "
                                  "product_category_name_english string")
    got = {r["category"]: r for r in category_late_rate(
        orders, items, products, names).collect()}
    assert set(got) == {"toys", "cama"}
    assert got["toys"]["orders"] == 2
    assert got["toys"]["late_rate"] == pytest.approx(0.5)
    assert got["toys"]["mean_delay"] == pytest.approx((-5 + 2) / 2)
    assert got["toys"]["mean_delivery_days"] == pytest.approx((5 + 12) / 2)
    assert got["cama"]["orders"] == 1
    assert got["cama"]["late_rate"] == pytest.approx(1.0)
