"""What people do after a purchase: coming back, and buying other things.

A person is a ``customer_unique_id``. Orders of unknown customers are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import columns as C
from .master import delivery_timing, distinct_orders
from .revenue import item_categories
from .segments import delivered_purchases


def _months(day: str) -> Column:
    return F.year(day) * 12 + F.month(day)


def customer_retention(orders: DataFrame, payments: DataFrame,
                       customers: DataFrame) -> DataFrame:
    """How many people of each month's new customers order again, by calendar
    months since their first delivered purchase, and what they pay."""
    monthly = delivered_purchases(orders, payments, customers).groupBy(
        "customer_unique_id", C.month_start("order_purchase_timestamp")
        .alias("month")).agg(F.sum("order_value").alias("value"))
    first = monthly.groupBy("customer_unique_id").agg(
        F.min("month").alias("cohort_month"))
    followed = monthly.join(first, "customer_unique_id").groupBy(
        "cohort_month", (_months("month") - _months("cohort_month")).cast("int")
        .alias("months_since")).agg(
        F.count(F.lit(1)).alias("active"), F.sum("value").alias("value"))
    # One row for each pair of months. Everyone is active in month 0.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active"))).over(
        Window.partitionBy("cohort_month"))
    return followed.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "active",
        C.pct(F.col("active"), F.col("cohort_size")).alias("retention_pct"),
        C.money("value").alias("revenue"))


def repeat_after_late_delivery(orders: DataFrame, customers: DataFrame,
                               days: int = 180, severe: float = 14.0
                               ) -> DataFrame:
    """Share of people who buy again within ``days`` after their first delivery,
    by how late that was, and the gap to those served on time.

    The first order is the earliest purchase that was delivered. People whose
    ``days`` end after the latest purchase of all cannot be judged yet and are
    left out."""
    known = delivery_timing(distinct_orders(orders))
    latest = known.select(F.max("order_purchase_timestamp")).scalar()
    bought = known.join(customers.select("customer_id", "customer_unique_id"),
                        "customer_id").select(
        "customer_unique_id", F.col("order_purchase_timestamp").alias("bought"),
        "order_id", F.when(C.clean_status() == "delivered", F.col(
            "order_delivered_customer_date")).alias("arrived"), "delay_days")
    first = bought.where("arrived is not null").groupBy("customer_unique_id").agg(
        F.min_by(F.struct("arrived", "delay_days"), F.struct("bought", "order_id"))
        .alias("first")).select(
        "customer_unique_id", "first.*",
        F.timestamp_add("HOUR", F.lit(24 * days), F.col("first.arrived"))
        .alias("ends")).where(F.col("ends") <= latest)
    people = first.join(bought.select("customer_unique_id", "bought"),
                        "customer_unique_id").groupBy(
        "customer_unique_id", "delay_days").agg(
        F.max((F.col("bought") > F.col("arrived"))
              & (F.col("bought") <= F.col("ends"))).alias("back"))
    group = (F.when(F.col("delay_days") <= 0, "on_time")
             .when(F.col("delay_days") <= severe, "late").otherwise("severe"))
    groups = people.groupBy(group.alias("delay_group")).agg(
        F.count(F.lit(1)).alias("persons"), F.count_if("back").alias("returned"))
    groups = groups.withColumn("return_pct", C.pct(F.col("returned"),
                                                   F.col("persons")))
    # At most three rows.
    on_time = groups.where("delay_group = 'on_time'").select("return_pct").scalar()
    return groups.withColumn("gap", F.col("return_pct") - on_time)


def category_affinity(orders: DataFrame, items: DataFrame, customers: DataFrame,
                      products: DataFrame, names: DataFrame) -> DataFrame:
    """Pairs of categories that the same people buy, with the lift over chance.

    People who buy the same set of categories are counted together before pairs
    are made, and a set's pairs are handed on one by one, so neither many alike
    nor someone who buys everything makes a task large."""
    bought = (item_categories(items, products, names).select("order_id", "category")
              .join(distinct_orders(orders).select("order_id", "customer_id"),
                    "order_id")
              .join(customers.select("customer_id", "customer_unique_id"),
                    "customer_id"))
    sets = bought.groupBy("customer_unique_id").agg(
        F.array_sort(F.collect_set("category")).alias("categories")).groupBy(
        "categories").agg(F.count(F.lit(1)).alias("persons"))
    everyone = sets.select(F.sum("persons")).scalar()
    single = sets.select(F.explode("categories").alias("category"), "persons"
                         ).groupBy("category").agg(F.sum("persons").alias("persons"))
    pairs = (sets.where(F.size("categories") > 1)
             .select("persons", "categories", F.posexplode("categories"))
             .select("persons", F.col("col").alias("category_a"), F.explode(
                 F.slice("categories", F.col("pos") + 2, F.size("categories")))
                 .alias("category_b"))
             .groupBy("category_a", "category_b").agg(
                 F.sum("persons").alias("persons_both")))
    for side in ("a", "b"):
        pairs = pairs.join(single.select(
            F.col("category").alias(f"category_{side}"),
            F.col("persons").alias(f"persons_{side}")), f"category_{side}")
    return pairs.select(
        "category_a", "category_b", "persons_both", "persons_a", "persons_b",
        (F.col("persons_both").cast("double") * everyone
         / (F.col("persons_a").cast("double") * F.col("persons_b"))).alias("lift"))


def complaint_words(reviews: DataFrame) -> DataFrame:
    """For each word in reviews with 1 or 2 and with 4 or 5 stars: how many of
    both kinds have it, and the smoothed log-odds that it marks a bad one.

    A word is a letter and all letters and combining marks after it, in lower
    case. Reviews without words do not count."""
    def words(text: str) -> Column:
        return F.regexp_extract_all(F.coalesce(text, F.lit("")),
                                    F.lit(r"\p{L}[\p{L}\p{M}]*"), F.lit(0))

    rated = reviews.where("review_score in (1, 2, 4, 5)").select(
        (F.col("review_score") < 3).alias("bad"), F.array_distinct(F.transform(
            F.concat(words("review_comment_title"), words("review_comment_message")),
            F.lower)).alias("words")).where(F.size("words") > 0)
    reviews_of = C.one_row(rated.agg(F.count_if("bad").alias("bad"),
                                     F.count_if(~F.col("bad")).alias("good")))

    def log_odds(have: str, kind: str) -> Column:
        return F.log((F.col(have) + 0.5) / (reviews_of[kind] - F.col(have) + 0.5))

    return rated.select("bad", F.explode("words").alias("word")).groupBy("word").agg(
        F.count_if("bad").alias("bad_reviews"),
        F.count_if(~F.col("bad")).alias("good_reviews")).withColumn(
        "log_odds", log_odds("bad_reviews", "bad") - log_odds("good_reviews", "good"))
