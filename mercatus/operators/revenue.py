"""Revenue reports: order status, GMV over time, categories, payments and
seller concentration.

GMV (gross merchandise value) is the sum of payment values over distinct
orders; category, seller and route revenue are sums of item prices.  Money is
summed as a decimal and reported as a double.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import columns as C
from ..functions.percentile import exact_percentile
from ..functions.running import running_totals
from ..sources.store import stored
from .master import (distinct_items, distinct_orders, item_counts,
                     order_payment_totals, order_values, payments_per_order,
                     translate_categories)


def order_status_counts(orders: DataFrame) -> DataFrame:
    """Orders per cleaned status, largest first, with the percent of all."""
    counts = (distinct_orders(orders)
              .groupBy(C.clean_status("order_status").alias("order_status"))
              .agg(F.count(F.lit(1)).alias("orders")))
    total = counts.select(F.sum("orders")).scalar()
    return (counts.withColumn("pct", C.pct(F.col("orders"), total))
            .orderBy(F.desc("orders"), "order_status"))


def dataset_overview(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """First and last purchase, order count and GMV of all orders."""
    ov = order_values(orders, payments)
    return ov.agg(
        F.min("order_purchase_timestamp").alias("first_purchase"),
        F.max("order_purchase_timestamp").alias("last_purchase"),
        F.count(F.lit(1)).alias("orders"),
        C.money(F.coalesce(F.sum("order_value"), F.lit(0))).alias("gmv"))


def revenue_summary(orders: DataFrame, items: DataFrame, payments: DataFrame,
                    customers: DataFrame) -> DataFrame:
    """GMV, orders, mean and median order value, people, sellers and master
    rows per order."""
    ov = stored(order_values(orders, payments)
                .join(customers.select("customer_id", "customer_unique_id"),
                      "customer_id", "left")
                .join(item_counts(items), "order_id", "left")
                .select("order_value", "customer_unique_id", "item_rows"))
    per_order = ov.agg(
        C.money(F.sum("order_value")).alias("gmv"),
        F.count(F.lit(1)).alias("orders"),
        F.avg(C.money("order_value")).alias("mean_order_value"),
        exact_percentile(ov, "order_value", 0.5).alias("median_order_value"),
        F.count_distinct("customer_unique_id").alias("customers"),
        F.sum(F.coalesce("item_rows", F.lit(1))).alias("_master_rows"))
    sellers = (distinct_items(items)
               .join(distinct_orders(orders).select("order_id"), "order_id",
                     "left_semi")
               .select(F.count_distinct("seller_id")).scalar())
    return per_order.select(
        "gmv", "orders", "mean_order_value", "median_order_value",
        "customers", sellers.alias("sellers"),
        C.ratio(F.col("_master_rows"), F.col("orders"))
        .alias("items_per_order"))


def executive_kpis(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """GMV, orders, mean order value and the on-time percent of delivered
    orders (a delivered order without a delivery time counts as on time)."""
    ov = order_values(orders, payments)
    delivered = C.clean_status("order_status") == "delivered"
    late = C.days_between("order_estimated_delivery_date",
                          "order_delivered_customer_date") > 0
    return ov.agg(
        C.money(F.sum("order_value")).alias("gmv"),
        F.count(F.lit(1)).alias("orders"),
        F.avg(C.money("order_value")).alias("mean_order_value"),
        C.pct(F.count_if(delivered & ~F.coalesce(late, F.lit(False))),
              F.count_if(delivered)).alias("on_time_pct"))


def purchase_range(start: date | None, end: date | None) -> F.Column:
    """Purchases from the first day of ``start``'s month up to, not
    including, the first day of the month after ``end`` (naive times)."""
    ts = F.col("order_purchase_timestamp")
    cond = F.lit(True)
    if start is not None:
        first = start.replace(day=1)
        cond = cond & (ts >= F.lit(first.isoformat()).cast("timestamp_ntz"))
    if end is not None:
        after = (end.replace(day=1) + timedelta(days=32)).replace(day=1)
        cond = cond & (ts < F.lit(after.isoformat()).cast("timestamp_ntz"))
    return cond


def monthly_gmv(orders: DataFrame, payments: DataFrame,
                start: date | None = None, end: date | None = None,
                window: int = 3) -> DataFrame:
    """GMV and orders per purchase month between two months (inclusive),
    with the mean GMV of this and the previous ``window - 1`` output rows.

    Months without orders are absent, so the moving mean follows rows.  The
    window runs over the month rows only, a table bounded by the calendar.
    Orders are first cut to the window on the raw purchase time (repeated
    order rows are identical copies, so this is exact), which lets the cut
    run before the duplicate removal's shuffle and reach the file scan.
    """
    orders = orders.filter(purchase_range(start, end))
    ov = order_values(orders, payments).withColumn(
        "order_month", C.month_start("order_purchase_timestamp"))
    if start is not None:
        ov = ov.filter(F.col("order_month") >= F.trunc(F.lit(start), "MM"))
    if end is not None:
        ov = ov.filter(F.col("order_month") <= F.trunc(F.lit(end), "MM"))
    months = ov.groupBy("order_month").agg(
        C.money(F.coalesce(F.sum("order_value"), F.lit(0))).alias("gmv"),
        F.count(F.lit(1)).alias("orders"))
    w = Window.orderBy("order_month").rowsBetween(-(window - 1), 0)
    return months.withColumn("moving_mean_3", F.avg("gmv").over(w)).select(
        "order_month", "gmv", "orders", "moving_mean_3")


def gmv_highlights(monthly: DataFrame, year: int,
                   marked_months: Sequence[date]) -> DataFrame:
    """Growth from the first to the last month, the peak month, the
    October-December share of ``year`` and the GMV of marked months."""
    m = F.col("order_month")
    aggs = [
        F.min_by("gmv", m).alias("_first"),
        F.max_by("gmv", m).alias("_last"),
        F.min_by(m, F.struct(-F.col("gmv"), m)).alias("peak_month"),
        F.max("gmv").alias("peak_gmv"),
        F.sum(F.when((F.year(m) == year) & (F.month(m) >= 10), F.col("gmv")))
        .alias("_q4"),
        F.sum(F.when(F.year(m) == year, F.col("gmv"))).alias("_year"),
    ]
    names = []
    for d in marked_months:
        name = f"gmv_{d.year}_{d.month:02d}"
        names.append(name)
        aggs.append(F.max(F.when(m == F.lit(date(d.year, d.month, 1)),
                                 F.col("gmv"))).alias(name))
    out = monthly.agg(*aggs)
    return out.select(
        (F.lit(100.0) * F.try_divide(F.col("_last") - F.col("_first"),
                                     F.when(F.col("_first") != 0,
                                            F.col("_first"))))
        .alias("growth_pct"),
        "peak_month", "peak_gmv",
        C.pct(F.col("_q4"), F.col("_year")).alias("q4_share_pct"),
        *names)


def item_categories(items: DataFrame, products: DataFrame,
                    names: DataFrame) -> DataFrame:
    """Distinct items with their display category; items of unknown
    products or with a null category are left out."""
    cats = translate_categories(products, names).select(
        "product_id", F.col("product_category_name_english").alias("category"))
    return (distinct_items(items).join(cats, "product_id", "inner")
            .filter(F.col("category").isNotNull()))


def category_revenue(items: DataFrame, products: DataFrame,
                     names: DataFrame) -> DataFrame:
    """Per category: summed item price, distinct orders, revenue per order."""
    return (item_categories(items, products, names).groupBy("category")
            .agg(C.money(F.sum("price")).alias("revenue"),
                 F.count_distinct("order_id").alias("orders"))
            .withColumn("revenue_per_order",
                        C.ratio(F.col("revenue"), F.col("orders"))))


def top_categories(categories: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` categories with the highest revenue, ties by name."""
    w = Window.orderBy(F.desc("revenue"), "category")
    return (categories.orderBy(F.desc("revenue"), "category").limit(n)
            .withColumn("rank", F.row_number().over(w).cast("int"))
            .select("rank", "category", "revenue", "orders"))


def category_value_leader(categories: DataFrame,
                          min_orders: int = 50) -> DataFrame:
    """The best revenue per order among categories with at least
    ``min_orders`` orders, against the top-revenue category."""
    out = categories.agg(
        F.min_by("category", F.when(
            F.col("orders") >= min_orders,
            F.struct(-F.col("revenue_per_order"), F.col("category"))))
        .alias("leader"),
        F.max(F.when(F.col("orders") >= min_orders,
                     F.col("revenue_per_order"))).alias(
            "leader_revenue_per_order"),
        F.min_by("category", F.struct(-F.col("revenue"), F.col("category")))
        .alias("top_category"),
        F.min_by("revenue_per_order",
                 F.struct(-F.col("revenue"), F.col("category")))
        .alias("_top_rpo"),
        F.count_if(F.col("orders") >= min_orders).alias("_qualified"))
    return out.filter(F.col("_qualified") > 0).select(
        "leader", "leader_revenue_per_order", "top_category",
        C.ratio(F.col("leader_revenue_per_order"), F.col("_top_rpo"))
        .alias("ratio"))


def typed_order_values(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Distinct orders that have payments, with main type, most installments
    and summed value."""
    pays = payments_per_order(payments)
    return distinct_orders(orders).select("order_id").join(
        pays, "order_id", "inner")


def payment_mix(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per main payment type: orders, total and mean value and shares."""
    typed = typed_order_values(orders, payments).filter(
        F.col("payment_type").isNotNull())
    per_type = typed.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("orders"),
        C.money(F.sum("payment_value")).alias("total_value"),
        F.avg(C.money("payment_value")).alias("mean_value"))
    all_orders = per_type.select(F.sum("orders")).scalar()
    all_value = per_type.select(F.sum("total_value")).scalar()
    return per_type.select(
        "payment_type", "orders", "total_value", "mean_value",
        C.pct(F.col("orders"), all_orders).alias("order_share_pct"),
        C.pct(F.col("total_value"), all_value).alias("value_share_pct"))


def payment_mix_by_value(orders: DataFrame, payments: DataFrame,
                         low: float = 0.25, high: float = 0.75) -> DataFrame:
    """Card and boleto percent among orders above the upper quantile of
    order value and among those at or below the lower one."""
    typed = stored(typed_order_values(orders, payments).select(
        C.money("payment_value").alias("value"), "payment_type"))
    banded = typed.select("value", "payment_type",
                          exact_percentile(typed, "value", low).alias("q_low"),
                          exact_percentile(typed, "value", high).alias("q_high"))
    high_rows = banded.filter(F.col("value") > F.col("q_high")).select(
        F.lit("high").alias("band"), F.col("q_high").alias("threshold"),
        "payment_type")
    low_rows = banded.filter(F.col("value") <= F.col("q_low")).select(
        F.lit("low").alias("band"), F.col("q_low").alias("threshold"),
        "payment_type")
    return high_rows.unionByName(low_rows).groupBy("band").agg(
        F.first("threshold").alias("threshold"),
        F.count(F.lit(1)).alias("orders"),
        C.pct(F.count_if(F.col("payment_type") == "credit_card"),
              F.count(F.lit(1))).alias("card_pct"),
        C.pct(F.count_if(F.col("payment_type") == "boleto"),
              F.count(F.lit(1))).alias("boleto_pct"))


def installment_profile(orders: DataFrame, payments: DataFrame,
                        min_installments: int = 6,
                        card_type: str = "credit_card") -> DataFrame:
    """For card orders: mean installments and the value share of orders
    paid in ``min_installments`` or more."""
    cards = typed_order_values(orders, payments).filter(
        F.col("payment_type") == card_type)
    return cards.agg(
        F.count(F.lit(1)).alias("card_orders"),
        F.avg("payment_installments").alias("mean_installments"),
        C.pct(F.sum(F.when(F.col("payment_installments") >= min_installments,
                           F.col("payment_value")).otherwise(F.lit(0))),
              F.sum("payment_value")).alias("share_6plus_pct"))


def seller_revenue(items: DataFrame) -> DataFrame:
    """Summed item price per known seller over distinct items."""
    return (distinct_items(items).filter(F.col("seller_id").isNotNull())
            .groupBy("seller_id").agg(F.sum("price").alias("_revenue")))


def lorenz_curve(items: DataFrame, buckets: int = 64) -> DataFrame:
    """Sellers by ascending revenue (ties by id) with cumulative revenue
    share and seller share i/n; no (0, 0) row.

    Positions and running revenue come from the bucketed running sum, so no
    step holds all sellers in one task.
    """
    rev = seller_revenue(items).withColumn("revenue", C.money("_revenue"))
    n = rev.select(F.count(F.lit(1))).scalar()
    total = rev.select(F.sum("_revenue")).scalar()
    ranked = running_totals(
        rev, "revenue", [F.col("revenue"), F.col("seller_id")],
        {"_running": F.col("_revenue")}, buckets=buckets)
    return ranked.select(
        "seller_id", "position", "revenue",
        C.ratio(F.col("_running"), total).alias("cum_revenue_share"),
        C.ratio(F.col("position"), n).alias("seller_share"))


def gini(lorenz: DataFrame) -> DataFrame:
    """Gini of seller revenue from the Lorenz points: the report's value
    (trapezoids without the (0, 0) point) and the textbook value."""
    agg = lorenz.agg(
        F.count(F.lit(1)).alias("sellers"),
        F.sum(F.col("position") * F.col("revenue")).alias("_ix"),
        F.sum("revenue").alias("_s"),
        F.min("revenue").alias("_min"))
    n = F.col("sellers").cast("double")
    textbook = (F.lit(2.0) * F.try_divide(F.col("_ix"), n * F.col("_s"))
                - (n + 1) / n)
    return agg.select(
        "sellers",
        (textbook + F.try_divide(F.col("_min"), n * F.col("_s")))
        .alias("gini_report"),
        textbook.alias("gini_textbook"))


def pareto_shares(lorenz: DataFrame, revenue: float = 0.8,
                  top: float = 0.1) -> DataFrame:
    """Share of sellers that earns ``revenue`` of the total (from the first
    point whose cumulative share reaches ``1 - revenue``) and the revenue
    share of the top ``top`` fraction of sellers."""
    n = lorenz.select(F.count(F.lit(1))).scalar()
    j = lorenz.withColumn("sellers", n).withColumn(
        "_k", F.floor(F.lit(top) * F.col("sellers")))
    return j.agg(
        F.count(F.lit(1)).alias("sellers"),
        (F.lit(1.0) - F.min(F.when(F.col("cum_revenue_share")
                                   >= F.lit(round(1.0 - revenue, 12)),
                                   F.col("seller_share"))))
        .alias("top_sellers_for_80pct"),
        F.coalesce(C.ratio(
            F.sum(F.when(F.col("position") > F.col("sellers") - F.col("_k"),
                         F.col("revenue"))),
            F.sum("revenue")), F.lit(0.0)).alias("top_decile_revenue_share"))
