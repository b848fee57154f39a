"""Training rows and features of the late-delivery model.

A training order is a distinct delivered order with a customer delivery time;
its item columns come from its first item (lowest ``order_item_id``).  The
thirteen features, in model order, are listed in ``FEATURES``.

History features (a seller's mean earlier delay, a category's earlier late
rate) are expanding means over purchase order.  A single seller or category
may hold a large share of all orders, so the expanding window never runs over
a whole key: rows are cut into (key, purchase hour) chunks, each chunk's
sum and count are carried forward over the chunk rows of its key (at most
one per hour of history), and the window runs inside one chunk only, so no
task holds more than one hour of one key's orders.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import columns as C
from ..functions.percentile import exact_medians, exact_percentiles
from ..functions.running import running_totals
from ..sources.store import stored
from .master import (delivery_timing, distinct_orders, first_items,
                     payments_per_order, translate_categories)

FEATURES = (
    "estimated_days", "product_weight_g", "product_volume_cm3",
    "freight_value", "price", "payment_value", "seller_customer_same_state",
    "is_weekend_order", "freight_to_value_ratio", "seller_avg_delay",
    "category_late_rate", "payment_installments", "product_photos_qty",
)

# Features whose missing values are filled with the exact median; the scaled
# (logistic) model also uses their means and population deviations.
MEDIAN_FEATURES = ("estimated_days", "product_weight_g", "price",
                   "freight_value", "payment_value", "payment_installments",
                   "product_photos_qty")


def training_base(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``order_base`` of delivered orders with a delivery time."""
    return order_base(tables, (C.clean_status() == "delivered")
                      & F.col("order_delivered_customer_date").isNotNull())


def open_base(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``order_base`` of orders that are still under way."""
    return order_base(tables, F.col("order_delivered_customer_date").isNull()
                      & ~C.clean_status().isin("delivered", "canceled",
                                               "unavailable"))


def order_base(tables: Mapping[str, DataFrame], which: Column) -> DataFrame:
    """Some distinct orders with their first item, product, seller and customer
    states and payment summary (one row per order)."""
    orders = delivery_timing(distinct_orders(tables["market_orders"]).filter(
        which)).select(
        "order_id", "customer_id",
        F.col("order_purchase_timestamp").alias("purchase_ts"),
        F.col("order_delivered_customer_date").alias("arrival_ts"),
        "estimated_days", "delay_days", "is_late")
    first = first_items(tables["order_items"]).select(
        "order_id", "product_id", "seller_id", "price", "freight_value")
    pays = payments_per_order(tables["order_payments"]).select(
        "order_id", "payment_value", "payment_installments")
    products = translate_categories(
        tables["products"], tables["category_names"]).select(
        "product_id", F.col("product_category_name_english").alias("category"),
        "product_weight_g", "product_length_cm", "product_height_cm",
        "product_width_cm", "product_photos_qty")
    sellers = tables["sellers"].select("seller_id", "seller_state")
    customers = tables["customers"].select("customer_id", "customer_state")
    joined = (orders.join(first, "order_id", "left")
              .join(pays, "order_id", "left")
              .join(products, "product_id", "left")
              .join(sellers, "seller_id", "left")
              .join(customers, "customer_id", "left"))
    return joined.select(
        "order_id", "purchase_ts", "arrival_ts", "seller_id", "category",
        C.money("price").alias("price"),
        C.money("freight_value").alias("freight_value"),
        C.money("payment_value").alias("payment_value"),
        F.col("is_late").cast("int").alias("is_late"),
        "delay_days", "estimated_days", "payment_installments",
        "product_weight_g", "product_length_cm", "product_height_cm",
        "product_width_cm", "product_photos_qty", "seller_state",
        "customer_state")


def training_orders(base: DataFrame) -> DataFrame:
    return base.select("order_id", "purchase_ts", "seller_id", "category",
                       "price", "freight_value", "payment_value", "is_late")


def earlier_totals(df: DataFrame, key: str, ts: str, tie: str,
                   value: str) -> DataFrame:
    """Adds ``_prior_sum`` and ``_prior_n``: the sum and count of ``value``
    over rows of the same ``key`` that come earlier by (``ts``, ``tie``).

    Rows are chunked by (key, hour of ``ts``); see the module note.
    Truncating to the hour keeps the order of ``ts``, so the result is the
    same as one expanding window over the whole key.
    """
    chunked = df.withColumn("_chunk", F.date_trunc("hour", F.col(ts)))
    per_chunk = chunked.groupBy(key, "_chunk").agg(
        F.sum(value).alias("_cs"), F.count(value).alias("_cn"))
    before = Window.partitionBy(key).orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1)
    carried = per_chunk.select(
        key, "_chunk",
        F.coalesce(F.sum("_cs").over(before), F.lit(0.0)).alias("_carry_s"),
        F.coalesce(F.sum("_cn").over(before), F.lit(0)).alias("_carry_n"))
    inside = Window.partitionBy(key, "_chunk").orderBy(ts, tie).rowsBetween(
        Window.unboundedPreceding, -1)
    joined = chunked.join(carried, [key, "_chunk"], "left")
    return (joined
            .withColumn("_prior_sum", F.col("_carry_s")
                        + F.coalesce(F.sum(value).over(inside), F.lit(0.0)))
            .withColumn("_prior_n", F.col("_carry_n")
                        + F.coalesce(F.count(value).over(inside), F.lit(0)))
            .drop("_chunk", "_carry_s", "_carry_n"))


def seller_prior_delay(base: DataFrame) -> DataFrame:
    """Mean delay of the same seller's earlier training orders; 0 for a
    seller's first order and for a null seller."""
    known = base.filter(F.col("seller_id").isNotNull()).select(
        "order_id", "seller_id", "purchase_ts", "delay_days")
    prior = earlier_totals(known, "seller_id", "purchase_ts", "order_id",
                           "delay_days").select(
        "order_id",
        F.when(F.col("_prior_n") > 0, F.col("_prior_sum") / F.col("_prior_n"))
        .otherwise(F.lit(0.0)).alias("seller_avg_delay"))
    return base.select("order_id").join(prior, "order_id", "left").select(
        "order_id", F.coalesce("seller_avg_delay", F.lit(0.0))
        .alias("seller_avg_delay"))


def category_prior_late_rate(base: DataFrame) -> DataFrame:
    """Late share of the same category's earlier training orders (a null
    category counts as 'unknown'); a category's first order gets the late
    rate of all training orders."""
    overall = base.select(F.avg(F.col("is_late").cast("double"))).scalar()
    keyed = base.select(
        "order_id", "purchase_ts",
        F.coalesce("category", F.lit("unknown")).alias("_cat"),
        F.col("is_late").cast("double").alias("_late"))
    prior = earlier_totals(keyed, "_cat", "purchase_ts", "order_id", "_late")
    return prior.select(
        "order_id",
        F.when(F.col("_prior_n") > 0, F.col("_prior_sum") / F.col("_prior_n"))
        .otherwise(overall).alias("category_late_rate"))


def known_history(asked: DataFrame, past: DataFrame, since: str, key: str,
                  value: str) -> DataFrame:
    """``order_id`` and ``known``: the mean ``value`` of the ``past`` rows of the
    same ``key`` whose time ``since`` lies before the order's purchase; null if
    there are none.

    Purchases and past rows are merged in time order, purchases first where both
    fall on one instant, so nothing later can reach an order."""
    events = asked.select(
        "order_id", key, F.col("purchase_ts").alias("ts"), F.lit(0).alias("turn"),
        F.lit(None).cast("double").alias("value")).unionByName(past.select(
            F.lit(None).cast("string").alias("order_id"), key,
            F.col(since).alias("ts"), F.lit(1).alias("turn"),
            F.col(value).cast("double").alias("value"))).where(
        F.col(key).isNotNull())
    return earlier_totals(events, key, "ts", "turn", "value").where(
        "turn = 0").select("order_id", F.try_divide("_prior_sum", "_prior_n")
                           .alias("known"))


def features_as_known(asked: DataFrame, past: DataFrame, since: str,
                      rate: float) -> DataFrame:
    """``raw_features`` of ``asked`` whose seller and category history comes from
    the ``past`` rows before each purchase; ``rate`` is the late rate of a
    category without any."""
    def named(base: DataFrame) -> DataFrame:
        return base.withColumn("category", F.coalesce("category", F.lit("unknown")))

    ids = asked.select("order_id")
    seller = known_history(asked, past, since, "seller_id", "delay_days")
    category = known_history(named(asked), named(past), since, "category", "is_late")
    return raw_features(
        asked, ids.join(seller, "order_id", "left").select(
            "order_id", F.coalesce("known", F.lit(0.0)).alias("seller_avg_delay")),
        category.select("order_id", F.coalesce("known", F.lit(rate))
                        .alias("category_late_rate")))


def same_state(a: str | Column, b: str | Column) -> Column:
    """1 when both states are known and equal (trimmed, upper-cased)."""
    sa, sb = C.clean_state(a), C.clean_state(b)
    return F.when(sa.isNotNull() & sb.isNotNull() & (sa == sb), 1) \
        .otherwise(0).cast("int")


def freight_ratio(freight: str | Column, payment: str | Column) -> Column:
    """Freight over payment; 0 for a null or non-positive payment."""
    p = C.col(payment)
    return F.when(p.isNull() | (p <= 0), F.lit(0.0)) \
        .otherwise(C.col(freight).cast("double") / p.cast("double"))


def order_shape_features(base: DataFrame) -> DataFrame:
    """Same-state flag, package volume, weekend flag and freight ratio."""
    dims = [F.col(c).cast("double") for c in
            ("product_length_cm", "product_height_cm", "product_width_cm")]
    volume = F.when(dims[0].isNull() | dims[1].isNull() | dims[2].isNull(),
                    F.lit(0.0)).otherwise(dims[0] * dims[1] * dims[2])
    return base.select(
        "order_id",
        same_state("seller_state", "customer_state").alias("same_state"),
        volume.alias("volume_cm3"),
        F.when(C.day_of_week("purchase_ts") >= 5, 1).otherwise(0)
        .cast("int").alias("is_weekend"),
        freight_ratio("freight_value", "payment_value").alias("freight_ratio"))


def raw_features(base: DataFrame, seller: DataFrame | None = None,
                 category: DataFrame | None = None) -> DataFrame:
    """The thirteen features before filling gaps, with the label. History comes
    from earlier orders of ``base`` unless both its tables are given."""
    shape = order_shape_features(base)
    return (base
            .join(shape, "order_id")
            .join(seller_prior_delay(base) if seller is None else seller, "order_id")
            .join(category_prior_late_rate(base) if category is None else category,
                  "order_id")
            .select(
                "order_id",
                F.col("estimated_days").cast("double").alias("estimated_days"),
                F.col("product_weight_g").cast("double")
                .alias("product_weight_g"),
                F.col("volume_cm3").alias("product_volume_cm3"),
                "freight_value", "price", "payment_value",
                F.col("same_state").cast("double")
                .alias("seller_customer_same_state"),
                F.col("is_weekend").cast("double").alias("is_weekend_order"),
                F.col("freight_ratio").alias("freight_to_value_ratio"),
                "seller_avg_delay", "category_late_rate",
                F.col("payment_installments").cast("double")
                .alias("payment_installments"),
                F.col("product_photos_qty").cast("double")
                .alias("product_photos_qty"),
                "is_late"))


def feature_medians(base: DataFrame,
                    features: Sequence[str] = MEDIAN_FEATURES) -> DataFrame:
    """Per feature: non-null count, exact median, and the mean and
    population deviation after filling nulls with the median."""
    cols = base.select(*[F.col(f).cast("double").alias(f) for f in features])
    known = C.one_row(cols.agg(*[F.count(f).alias(f) for f in features]))
    medians = exact_medians(cols, features)
    filled = cols.select(*[
        F.coalesce(F.col(f), medians[f]).alias(f) for f in features])
    stats = C.one_row(filled.agg(*[
        F.struct(F.avg(f).alias("mean"),
                 F.stddev_pop(f).alias("sd")).alias(f) for f in features]))
    rows = [F.struct(F.lit(f).alias("feature"),
                     known[f].alias("non_null"),
                     medians[f].alias("median"),
                     stats[f]["mean"].alias("mean"),
                     stats[f]["sd"].alias("stddev_pop"))
            for f in features]
    spark = base.sparkSession
    return spark.range(1).select(F.explode(F.array(*rows)).alias("r")) \
        .select("r.*")


def impute_medians(raw: DataFrame, features: Sequence[str] = FEATURES,
                   meds: Mapping[str, Column] | None = None) -> DataFrame:
    """Fill each feature's nulls with its exact median over all rows, or with
    the given medians."""
    if meds is None:
        raw = stored(raw)
        meds = exact_medians(raw, features)
    return raw.select(
        "order_id", *[F.coalesce(F.col(f), meds[f]).alias(f)
                      for f in features], "is_late")


def stratified_folds(labelled: DataFrame, k: int = 5, seed: int = 42
                     ) -> DataFrame:
    """Fold 0..k-1 per row: within each label, rows are ranked by a seeded
    hash of ``order_id`` and dealt round-robin, so fold sizes per label
    differ by at most one and the assignment ignores time and id order."""
    keyed = labelled.select(
        "order_id", "is_late",
        C.seeded_hash("order_id", seed).alias("_h"))
    ranked = running_totals(keyed, "_h", [F.col("_h"), F.col("order_id")],
                            {}, partition_by=["is_late"], position="_pos")
    return ranked.select("order_id", "is_late",
                         ((F.col("_pos") - 1) % k).cast("int").alias("fold"))


def class_weights(labelled: DataFrame) -> DataFrame:
    """Balanced weight n / (2 x class size) and boosting weight N / P on
    late rows (1 on others); null when a class is empty."""
    counts = labelled.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("is_late") == 1).alias("p"),
        F.count_if(F.col("is_late") != 1).alias("q"))
    k = C.one_row(counts)
    n, p, q = k["n"], k["p"], k["q"]
    valid = (p > 0) & (q > 0)
    own = F.when(F.col("is_late") == 1, p).otherwise(q)
    return labelled.select(
        "order_id", "is_late",
        F.when(valid, n.cast("double") / (F.lit(2.0) * own))
        .alias("balanced_weight"),
        F.when(valid, F.when(F.col("is_late") == 1,
                             q.cast("double") / p.cast("double"))
               .otherwise(F.lit(1.0))).alias("boost_weight"))


def request_features(requests: DataFrame, tables: Mapping[str, DataFrame],
                     fallback_rate: float = 0.08,
                     fallback_days: float = 25.0) -> DataFrame:
    """The model's feature row for each incoming delivery request.

    History comes from past orders: the late share of past items of the
    request's English category (item grain, every status; an undelivered
    order is not late), else ``fallback_rate``; and the median promised days
    of past orders of the customer state, else ``fallback_days``.  A request
    has no seller history, so its seller delay is 0.
    """
    past = delivery_timing(distinct_orders(tables["market_orders"])).select(
        "order_id", "customer_id", "estimated_days", "is_late")
    items = tables["order_items"].select("order_id", "order_item_id",
                                         "product_id").dropDuplicates(
        ["order_id", "order_item_id"])
    cats = translate_categories(tables["products"],
                                tables["category_names"]).select(
        "product_id", F.col("product_category_name_english").alias("_cat"))
    rates = (past.join(items, "order_id").join(cats, "product_id", "left")
             .filter(F.col("_cat").isNotNull())
             .groupBy("_cat").agg(F.avg(F.col("is_late").cast("double"))
                                  .alias("_rate")))
    states = tables["customers"].select(
        "customer_id", C.clean_state("customer_state").alias("_st"))
    promised = exact_percentiles(
        past.join(states, "customer_id").filter(F.col("_st").isNotNull()),
        "estimated_days", [0.5], by=["_st"]).select(
        "_st", F.col("percentile").alias("_days"))
    r = (requests
         .withColumn("_st", C.clean_state("customer_state"))
         .join(rates, requests["product_category_name_english"]
               == rates["_cat"], "left")
         .join(promised, "_st", "left"))
    payment = F.col("price") + F.col("freight_value")
    weekend = F.lower(F.trim("purchase_weekday")).isin("saturday", "sunday")
    return r.select(
        "request_id",
        F.coalesce("_days", F.lit(fallback_days)).cast("double")
        .alias("estimated_days"),
        F.col("product_weight_g").cast("double").alias("product_weight_g"),
        F.col("product_volume_cm3").cast("double")
        .alias("product_volume_cm3"),
        F.col("freight_value").cast("double").alias("freight_value"),
        F.col("price").cast("double").alias("price"),
        payment.cast("double").alias("payment_value"),
        same_state("seller_state", "customer_state").alias("same_state"),
        F.when(weekend, 1).otherwise(0).cast("int").alias("is_weekend"),
        freight_ratio("freight_value", payment).alias("freight_ratio"),
        F.lit(0.0).alias("seller_avg_delay"),
        F.coalesce("_rate", F.lit(fallback_rate)).alias("category_late_rate"),
        F.col("payment_installments").cast("bigint")
        .alias("payment_installments"),
        F.col("product_photos_qty").cast("bigint")
        .alias("product_photos_qty"))


def request_model_rows(features: DataFrame) -> DataFrame:
    """Request features renamed and typed as the model's input columns."""
    return features.select(
        "request_id", *[F.col(src).cast("double").alias(dst) for src, dst in (
            ("estimated_days", "estimated_days"),
            ("product_weight_g", "product_weight_g"),
            ("product_volume_cm3", "product_volume_cm3"),
            ("freight_value", "freight_value"), ("price", "price"),
            ("payment_value", "payment_value"),
            ("same_state", "seller_customer_same_state"),
            ("is_weekend", "is_weekend_order"),
            ("freight_ratio", "freight_to_value_ratio"),
            ("seller_avg_delay", "seller_avg_delay"),
            ("category_late_rate", "category_late_rate"),
            ("payment_installments", "payment_installments"),
            ("product_photos_qty", "product_photos_qty"))])
