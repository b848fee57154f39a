"""The order master and the data checks on a few made-up rows."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from mercatus.operators.master import MASTER_COLUMNS, build_master
from mercatus.sources.tables import SCHEMAS

BOUGHT = datetime(2020, 2, 29, 12)
PROMISED = datetime(2020, 3, 4)
ARRIVED = datetime(2020, 3, 5)
SOON, LATER = datetime(2020, 3, 6), datetime(2020, 3, 7)

ROWS = {
    "market_orders": [
        ("o1", "c1", "delivered", BOUGHT, BOUGHT, SOON, ARRIVED, PROMISED),
        ("o1", "c1", "delivered", BOUGHT, BOUGHT, SOON, ARRIVED, PROMISED),
        ("o2", None, "canceled", BOUGHT, None, None, None, PROMISED)],
    "order_items": [
        ("o1", 1, "p1", "s1", SOON, Decimal("30.00"), Decimal("5.00")),
        ("o1", 2, "p9", None, SOON, Decimal("50.00"), Decimal("15.00")),
        ("o1", 2, "p9", None, SOON, Decimal("50.00"), Decimal("15.00"))],
    "order_payments": [("o1", 2, "card", 3, Decimal("90.00")),
                       ("o1", 1, "voucher", 1, Decimal("10.00"))],
    "order_reviews": [("r1", "o1", 1, "old", "old", SOON, SOON),
                      ("r2", "o1", 4, None, "fine", SOON, LATER)],
    "customers": [("c1", "u1", "01234", "town", "SP")],
    "sellers": [("s1", "09876", "city", "RJ")],
    "products": [("p1", "cama", 1, 2, 3, 400, 10, 20, 30)],
    "category_names": [("cama", "bed")],
}


@pytest.fixture(scope="module")
def tables(spark):
    return {name: spark.createDataFrame(rows, SCHEMAS[name])
            for name, rows in ROWS.items()}


def test_every_column_of_the_master(tables):
    got = {(r.order_id, r.order_item_id): tuple(r)
           for r in build_master(tables).collect()}
    order = ("o1", "c1", "delivered", BOUGHT, BOUGHT, SOON, ARRIVED, PROMISED,
             "u1", "01234", "SP")
    paid = ("voucher", 3, Decimal("100.00"), 2, 4, "", "fine", SOON, LATER)
    days = (4.5, 3.5, 1.0, 1, date(2020, 2, 1), "2020Q1", 2020, 5)
    assert len(MASTER_COLUMNS) == 43
    assert got == {
        ("o1", 1): (*order, 1, "p1", "s1", SOON, Decimal("30.00"), Decimal("5.00"),
                    "bed", 400, 10, 20, 30, 3, "09876", "RJ", *paid, *days, 100.0),
        ("o1", 2): (*order, 2, "p9", None, SOON, Decimal("50.00"),
                    Decimal("15.00"), *[None] * 8, *paid, *days, 50.0),
        ("o2", None): ("o2", None, "canceled", BOUGHT, None, None, None, PROMISED,
                       *[None] * 26, None, 3.5, None, 0, *days[4:], None)}
