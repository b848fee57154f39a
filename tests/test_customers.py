"""Customer reports on made-up rows, with times exactly on the limits."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations
from math import log

import pytest

from mercatus.operators import customers as P
from mercatus.sources.tables import SCHEMAS

START = datetime(2020, 1, 31, 12)
DAY, TICK = timedelta(days=1), timedelta(microseconds=1)


def order(order_id, person, bought, arrived=None, delay=0, status="delivered"):
    return (order_id, f"c-{person}-{order_id}", status, bought, None, None, arrived,
            (arrived or bought) - delay * DAY)


def orders_and_customers(spark, rows):
    return (spark.createDataFrame(rows, SCHEMAS["market_orders"]),
            spark.createDataFrame([(r[1], r[1].split("-")[1], "", "", "")
                                   for r in rows], SCHEMAS["customers"]))


def test_follow_up_window_ends(spark):
    arrived, end = START + 3 * DAY, START + 183 * DAY
    rows = [order("a1", "at arrival", START, arrived),
            order("a2", "at arrival", arrived, status="created"),
            order("b1", "just after", START, arrived),
            order("b2", "just after", arrived + TICK, status="canceled"),
            order("c1", "at the end", START, arrived, delay=14),
            order("c2", "at the end", end, status="shipped"),
            order("d1", "too late", START, arrived, delay=14.5),
            order("d2", "too late", end + TICK, status="shipped"),
            order("e1", "judged later", START, arrived + 2 * TICK),
            order("f1", "never", START, arrived, delay=0.001),
            order("f0", "never", START, status="delivered")]
    got = P.repeat_after_late_delivery(*orders_and_customers(spark, rows + rows[:1]))
    assert {r.delay_group: (r.persons, r.returned, r.gap) for r in got.collect()} == {
        "on_time": (2, 1, 0.0), "late": (2, 1, 0.0), "severe": (1, 0, -50.0)}


def test_retention_follows_calendar_months(spark):
    rows = [order("a1", "a", START), order("a2", "a", START + DAY),
            order("a3", "a", START + DAY), order("b1", "b", START),
            order("b2", "b", START + 400 * DAY, status="canceled")]
    payments = spark.createDataFrame(
        [("a1", 1, "x", 1, None), ("unknown", 1, "x", 1, None)],
        SCHEMAS["order_payments"])
    orders, customers = orders_and_customers(spark, rows)
    got = P.customer_retention(orders, payments, customers).collect()
    assert {(r.months_since, r.cohort_size, r.active, r.retention_pct)
            for r in got} == {(0, 2, 2, 100.0), (1, 2, 1, 50.0)}


def test_affinity_with_someone_who_buys_everything(spark):
    bought = {"everyone": range(60), "a": [1, 2], "b": [2, 1], "c": [2], "d": [3, 60]}
    rows = [order(f"{p}{k}", p, START) for p, kinds in bought.items() for k in kinds]
    orders, customers = orders_and_customers(spark, rows)
    items = spark.createDataFrame(
        [(f"{p}{k}", n, f"p{k}", "s", START, None, None)
         for p, kinds in bought.items() for k in kinds for n in (1, 2)],
        SCHEMAS["order_items"])
    products = spark.createDataFrame(
        [(f"p{k}", f"k{k:02}") for k in range(60)] + [("p60", None)],
        "product_id string, product_category_name string")
    names = spark.createDataFrame([("k01", "Z")], SCHEMAS["category_names"])
    sets = [sorted("Z" if k == 1 else f"k{k:02}" for k in kinds if k < 60)
            for kinds in bought.values()]
    one = Counter(k for s in sets for k in s)
    both = Counter(pair for s in sets for pair in combinations(s, 2))
    got = P.category_affinity(orders, items, customers, products, names).collect()
    assert {tuple(r)[:5] for r in got} == {
        (a, b, n, one[a], one[b]) for (a, b), n in both.items()}
    assert {(r.category_a, r.category_b): r.lift for r in got}["Z", "k02"] == \
        pytest.approx(3 * 5 / (3 * 4))


def test_words_keep_accents_and_marks(spark):
    texts = [(1, "Péssimo", "não-chegou, NÃO!"), (2, None, "é 1a b2c"),
             (5, "ótimo", "otimo não"), (4, "123 😀", None), (3, "skip", None),
             (5, "ab", "ab c")]
    reviews = spark.createDataFrame([(s, t, m) for s, t, m in texts], (
        "review_score long, review_comment_title string, "
        "review_comment_message string"))
    found = {1: {"péssimo", "não", "chegou"}, 2: {"é", "a", "b", "c"},
             5: {"ótimo", "otimo", "não"}, 6: {"ab", "c"}}
    want = defaultdict(lambda: [0, 0])
    for i, words in found.items():
        for word in words:
            want[word][i > 2] += 1
    got = P.complaint_words(reviews).collect()
    assert {r.word: [r.bad_reviews, r.good_reviews] for r in got} == want
    odds = {r.word: r.log_odds for r in got}
    assert odds["péssimo"] == pytest.approx(log(1.5 / 1.5) - log(0.5 / 2.5))
