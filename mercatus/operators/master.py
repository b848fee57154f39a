"""The order-item master and the per-order building blocks it is made of.

The master has one row per distinct item of each distinct order, plus one row
for each order without items; order-level values (payments, the latest
review, delivery timing) repeat on every item row of the order.

Plan shape: orders meet their customers, and items their products and sellers,
while their rows are still narrow; the ``order_id`` joins come last, so that the
wide rows with the review texts never move.  Small lookup tables are broadcast explicitly once their
row count is checked; the others are left to adaptive execution, which
broadcasts them only under ``spark.sql.autoBroadcastJoinThreshold`` and
otherwise sort-merge joins them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import columns as C
from ..sources.tables import without_copies

MASTER_COLUMNS = (
    "order_id", "customer_id", "order_status", "order_purchase_timestamp",
    "order_approved_at", "order_delivered_carrier_date",
    "order_delivered_customer_date", "order_estimated_delivery_date",
    "customer_unique_id", "customer_zip_code_prefix", "customer_state",
    "order_item_id", "product_id", "seller_id", "shipping_limit_date",
    "price", "freight_value",
    "product_category_name_english", "product_weight_g", "product_length_cm",
    "product_height_cm", "product_width_cm", "product_photos_qty",
    "seller_zip_code_prefix", "seller_state",
    "payment_type", "payment_installments", "payment_value",
    "payment_methods_count",
    "review_score", "review_comment_title", "review_comment_message",
    "review_creation_date", "review_answer_timestamp",
    "delivery_days", "estimated_days", "delay_days", "is_late",
    "order_month", "order_quarter", "order_year", "order_dayofweek",
    "revenue_per_item",
)

DERIVED_COLUMNS = ("delivery_days", "estimated_days", "delay_days", "is_late",
                   "order_month", "order_quarter", "order_year",
                   "order_dayofweek", "revenue_per_item")


def distinct_orders(orders: DataFrame) -> DataFrame:
    """Orders with exact repeated rows removed (hash-partitioned by order)."""
    return without_copies(orders, "market_orders")


def distinct_items(items: DataFrame) -> DataFrame:
    """Items with exact repeated rows removed.

    The repartition on ``order_id`` lets the duplicate removal and every later
    join or aggregate on ``order_id`` share one shuffle.
    """
    return (items.repartition("order_id")
            .dropDuplicates(["order_id", "order_item_id"]))


def first_items(items: DataFrame) -> DataFrame:
    """The item with the lowest ``order_item_id`` of each order."""
    w = Window.partitionBy("order_id").orderBy(
        F.col("order_item_id").asc_nulls_last(), F.col("product_id"),
        F.col("seller_id"))
    return (distinct_items(items)
            .withColumn("_rn", F.row_number().over(w))
            .filter("_rn = 1").drop("_rn"))


def item_counts(items: DataFrame) -> DataFrame:
    """Number of distinct items per order (orders with items only)."""
    return distinct_items(items).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_rows"))


def payments_per_order(payments: DataFrame) -> DataFrame:
    """Per order: main type, most installments, total paid, payment lines.

    The main type is the type of the lowest ``payment_sequential`` among rows
    whose type is known.  The total stays a decimal, so it is exact.
    """
    typed_seq = F.when(F.col("payment_type").isNotNull(),
                       F.struct("payment_sequential", "payment_type"))
    return payments.groupBy("order_id").agg(
        F.min_by("payment_type", typed_seq).alias("payment_type"),
        F.max("payment_installments").alias("payment_installments"),
        F.sum("payment_value").alias("payment_value"),
        F.count_distinct("payment_sequential").alias("payment_methods_count"),
    )


def order_payment_totals(payments: DataFrame) -> DataFrame:
    """``order_id`` and the summed ``payment_value`` of its payments."""
    return payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("order_value"))


def fill_review_text(reviews: DataFrame) -> DataFrame:
    """Null review titles and messages become the empty string."""
    return reviews.fillna("", subset=["review_comment_title",
                                      "review_comment_message"])


def latest_review(reviews: DataFrame) -> DataFrame:
    """Each order's latest review by answer time.

    A review never answered counts as later than any answered one; remaining
    ties go to the latest creation date, the highest score and then the
    lowest review id.  A review id used on several orders counts for each.
    """
    w = Window.partitionBy("order_id").orderBy(
        F.col("review_answer_timestamp").desc_nulls_first(),
        F.col("review_creation_date").desc_nulls_last(),
        F.col("review_score").desc_nulls_last(),
        F.col("review_id").asc_nulls_last())
    picked = (reviews.withColumn("_rn", F.row_number().over(w))
              .filter("_rn = 1").drop("_rn"))
    return fill_review_text(picked).select(
        "order_id", "review_id", "review_score", "review_comment_title",
        "review_comment_message", "review_creation_date",
        "review_answer_timestamp")


def delivery_timing(df: DataFrame) -> DataFrame:
    """Adds delivery, promised and delay days and the late flag.

    Days are fractional (elapsed microseconds / one day).  ``is_late`` is 1
    only for a positive delay; an order never delivered is not late.
    """
    return (df
            .withColumn("delivery_days",
                        C.days_between("order_purchase_timestamp",
                                       "order_delivered_customer_date"))
            .withColumn("estimated_days",
                        C.days_between("order_purchase_timestamp",
                                       "order_estimated_delivery_date"))
            .withColumn("delay_days",
                        C.days_between("order_estimated_delivery_date",
                                       "order_delivered_customer_date"))
            .withColumn("is_late", C.late_flag("delay_days")))


def calendar_columns(df: DataFrame, ts: str = "order_purchase_timestamp"
                     ) -> DataFrame:
    """Purchase month (a date), quarter label, year and weekday (Monday 0)."""
    return (df.withColumn("order_month", C.month_start(ts))
            .withColumn("order_quarter", C.quarter_label(ts))
            .withColumn("order_year", F.year(ts).cast("int"))
            .withColumn("order_dayofweek", C.day_of_week(ts)))


def revenue_per_item(df: DataFrame, by_count: bool = False) -> DataFrame:
    """The order's payment total divided by the item's position number.

    This keeps the stored meaning: items 1 and 2 of a 100 order get 100 and
    50.  With ``by_count`` it divides by the number of items instead (needs an
    ``item_rows`` column).
    """
    value = F.col("payment_value").cast("double")
    if by_count:
        return df.withColumn("revenue_per_item",
                             C.ratio(value, F.col("item_rows")))
    return df.withColumn(
        "revenue_per_item",
        F.when(F.col("order_item_id") > 0, value / F.col("order_item_id"))
        .otherwise(value))


def translate_categories(products: DataFrame, names: DataFrame) -> DataFrame:
    """Products with the English category, else the original name.

    ``translated`` is true when a translation was found and null for a null
    category.  The translation list is a fixed, small table, so it is
    broadcast.
    """
    t = names.select(
        F.col("product_category_name").alias("_cat"),
        F.col("product_category_name_english").alias("_eng"))
    joined = products.join(C.broadcast_if_small(t),
                           products["product_category_name"] == t["_cat"],
                           "left")
    return (joined
            .withColumn("product_category_name_english",
                        F.coalesce("_eng", "product_category_name"))
            .withColumn("translated",
                        F.when(F.col("product_category_name").isNull(), None)
                        .otherwise(F.col("_cat").isNotNull()))
            .drop("_cat", "_eng"))


def product_categories(products: DataFrame, names: DataFrame) -> DataFrame:
    """One row per product with its display category and physical columns."""
    return translate_categories(products, names).select(
        "product_id", F.col("product_category_name_english").alias("category"),
        "translated", "product_weight_g", "product_length_cm",
        "product_height_cm", "product_width_cm", "product_photos_qty")


def order_items_with_orders(orders: DataFrame, items: DataFrame,
                            order_cols: list[str] | None = None,
                            item_cols: list[str] | None = None) -> DataFrame:
    """Distinct orders joined to their distinct items, keeping orders
    without items once (the master grain, restricted to some columns)."""
    o = distinct_orders(orders)
    if order_cols is not None:
        o = o.select("order_id", *[c for c in order_cols if c != "order_id"])
    i = distinct_items(items)
    if item_cols is not None:
        i = i.select("order_id", *[c for c in item_cols if c != "order_id"])
    return o.join(i, "order_id", "left")


def build_master(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The 43-column order-item master from the raw tables.

    Left joins keep every order: customers on ``customer_id``, items on
    ``order_id``, six product columns on ``product_id``, two seller columns on
    ``seller_id``, the payment summary and the latest review on ``order_id``.
    Null keys match nothing.  Text is kept as given.
    """
    orders = distinct_orders(tables["market_orders"])
    items = distinct_items(tables["order_items"]).select(
        "order_id", "order_item_id", "product_id", "seller_id",
        "shipping_limit_date", "price", "freight_value")
    pays = payments_per_order(tables["order_payments"])
    reviews = latest_review(tables["order_reviews"]).drop("review_id")
    customers = tables["customers"].select(
        "customer_id", "customer_unique_id", "customer_zip_code_prefix",
        "customer_state")
    products = translate_categories(
        tables["products"], tables["category_names"]).select(
        "product_id", "product_category_name_english", "product_weight_g",
        "product_length_cm", "product_height_cm", "product_width_cm",
        "product_photos_qty")
    sellers = tables["sellers"].select(
        "seller_id", "seller_zip_code_prefix", "seller_state")

    sold = (items.join(products, "product_id", "left")
            .join(sellers, "seller_id", "left"))
    master = (orders.join(customers, "customer_id", "left")
              .join(pays, "order_id", "left")
              .join(sold, "order_id", "left")
              .join(reviews, "order_id", "left"))
    master = revenue_per_item(calendar_columns(delivery_timing(master)))
    return master.select(*MASTER_COLUMNS)


def order_grain(master: DataFrame) -> DataFrame:
    """The first master row of each order (lowest ``order_item_id``), so
    that order-level amounts count once."""
    w = Window.partitionBy("order_id").orderBy(
        F.col("order_item_id").asc_nulls_last(), F.col("product_id"),
        F.col("seller_id"))
    return (master.withColumn("_rn", F.row_number().over(w))
            .filter("_rn = 1").drop("_rn"))


def order_values(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Distinct orders with their payment total (null without payments).

    Payments of unknown orders drop out in the join.
    """
    return distinct_orders(orders).join(order_payment_totals(payments),
                                        "order_id", "left")


def item_revenue_share(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Per distinct item: the order's payment total, that total divided by
    the item's position (as the master stores it) and by the item count."""
    di = distinct_items(items).select("order_id", "order_item_id")
    counts = Window.partitionBy("order_id")
    with_values = (di.withColumn("item_rows", F.count(F.lit(1)).over(counts))
                   .join(order_payment_totals(payments), "order_id", "left")
                   .withColumn("payment_value", F.col("order_value")))
    return revenue_per_item(with_values).select(
        "order_id", "order_item_id",
        C.money("order_value").alias("order_value"), "revenue_per_item",
        C.ratio(C.money("order_value"), F.col("item_rows"))
        .alias("revenue_per_count"))
