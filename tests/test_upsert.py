"""Merging batches into the written master, on made-up orders that change month."""

import uuid
from datetime import date

from pyspark.sql import functions as F

from mercatus.operators import upsert
from mercatus.operators.master import MASTER_COLUMNS, build_master
from mercatus.session import shared_dir
from mercatus.sources.tables import SCHEMAS

JAN, FEB, MAR, APR = (date(2020, m, 1) for m in (1, 2, 3, 4))


def new_base(spark):
    return f"{shared_dir(spark)}/upsert-test/{uuid.uuid4().hex}"


def batch(spark, status, *orders):
    """Master rows of orders given as (id, month, number of items)."""
    empty = build_master({n: spark.createDataFrame([], s) for n, s in SCHEMAS.items()})
    rows = spark.createDataFrame(
        [(o, m, status, i) for o, m, n in orders for i in range(n)],
        "order_id string, order_month date, order_status string, order_item_id long")
    return rows.select(*[
        F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType)
        .alias(f.name) for f in empty.select(*MASTER_COLUMNS).schema])


def merged(spark, base):
    return sorted(map(tuple, upsert.read_master(spark, base).groupBy(
        "order_id", "order_month", "order_status").count().collect()), key=repr)


def test_orders_that_change_month_keep_their_latest_rows_only(spark):
    base = new_base(spark)
    upsert.merge_by_order(spark, base, batch(
        spark, "old", ("a", JAN, 2), ("b", JAN, 1), (None, JAN, 1)), "first")
    batches = [
        ("1", "x", lambda: batch(spark, "one", ("a", FEB, 1), ("c", FEB, 3))),
        ("2", "x", lambda: batch(spark, "two", ("a", MAR, 2), (None, JAN, 1))),
        ("3", "x", lambda: batch(spark, "none")),
        ("4", "x", lambda: batch(spark, "four", ("c", APR, 1), ("d", FEB, 1)))]
    assert upsert.merge_changed_batches(spark, base, batches, stop_after=1) == 1
    assert merged(spark, base) == sorted([
        ("a", FEB, "one", 1), ("b", JAN, "old", 1), ("c", FEB, "one", 3),
        (None, JAN, "old", 1)], key=repr)
    assert upsert.merge_changed_batches(spark, base, batches) == 3
    assert merged(spark, base) == sorted([
        ("a", MAR, "two", 2), ("b", JAN, "old", 1), ("c", APR, "four", 1),
        ("d", FEB, "four", 1), (None, JAN, "old", 1), (None, JAN, "two", 1)],
        key=repr)
    assert upsert.merge_changed_batches(spark, base, batches) == 0


def test_master_is_searched_once_for_all_batches(spark, monkeypatch):
    base, reads = new_base(spark), []
    monkeypatch.setattr(upsert, "read_master", lambda *a, _read=upsert.read_master:
                        reads.append(a) or _read(*a))
    assert upsert.merge_changed_batches(spark, base, [
        (str(m), "x", lambda m=m: batch(spark, "new", (str(m), m, 1)))
        for m in (JAN, FEB, MAR, APR)]) == 4
    assert len(reads) == 1
    assert len(merged(spark, base)) == 4
