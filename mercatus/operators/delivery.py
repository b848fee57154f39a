"""Delivery reports: speed and lateness by state, the delay distribution,
the effect of delays on review scores and the monthly on-time trend.

Two grains are used.  Order grain counts each distinct order once.  Item
grain counts an order once per distinct item (once if it has none), as the
master does; instead of joining items onto orders, each order carries its item
count as a frequency weight, so the item-grain statistics never fan out.
"""

from __future__ import annotations

import math
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import columns as C
from ..functions.percentile import exact_percentile
from ..functions.sampling import lowest_hashes
from ..functions.stats import correlation_p_value, t_test_p_value
from ..sources.store import stored
from .master import (calendar_columns, delivery_timing, distinct_items,
                     distinct_orders, item_counts, latest_review)
from .revenue import item_categories


def timed_orders(orders: DataFrame) -> DataFrame:
    """Distinct orders with delivery timing and calendar columns."""
    return calendar_columns(delivery_timing(distinct_orders(orders)))


def arrived_orders(orders: DataFrame) -> DataFrame:
    """Order grain: distinct orders that have a customer delivery time."""
    return timed_orders(orders).filter(
        F.col("order_delivered_customer_date").isNotNull())


def item_weighted_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct orders with timing and ``w``, the number of master rows the
    order has (its distinct items, or 1 without items)."""
    return (timed_orders(orders).join(item_counts(items), "order_id", "left")
            .withColumn("w", F.coalesce(F.col("item_rows"), F.lit(1))
                        .cast("bigint")))


def _wavg(x: str | Column, w: str = "w", cond: Column | None = None) -> Column:
    x = C.col(x)
    wc = F.col(w)
    if cond is not None:
        x = F.when(cond, x)
    return F.try_divide(F.sum(x * wc), F.sum(F.when(x.isNotNull(), wc)))


def delivery_stats(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Item grain over delivered orders: rows, mean and median days, late
    rate and mean delay of late rows."""
    d = stored(item_weighted_orders(orders, items).filter(
        F.col("delivery_days").isNotNull())
        .select("delivery_days", "delay_days", "w"))
    late = F.col("delay_days") > 0
    return d.agg(
        F.sum("w").alias("rows"),
        _wavg("delivery_days").alias("mean_days"),
        exact_percentile(d, "delivery_days", 0.5, "w").alias("median_days"),
        F.try_divide(F.sum(F.when(late, F.col("w")).otherwise(0))
                     .cast("double"), F.sum("w")).alias("late_rate"),
        _wavg("delay_days", cond=late).alias("mean_delay_when_late"))


def speed_band(mean_days: Column, bands: tuple[float, float]) -> Column:
    return (F.when(mean_days <= bands[0], "fast")
            .when(mean_days <= bands[1], "medium").otherwise("slow"))


def orders_with_state(orders_df: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders joined to their customer's cleaned state; orders of unknown
    customers or without a state are left out."""
    cust = customers.select(
        "customer_id", C.clean_state("customer_state").alias("customer_state"))
    return (orders_df.join(cust, "customer_id", "inner")
            .filter(F.col("customer_state").isNotNull()))


def delivery_by_state(orders: DataFrame, customers: DataFrame,
                      bands: tuple[float, float] = (10.0, 20.0)) -> DataFrame:
    """Per customer state over delivered orders: mean days, late rate,
    orders and a speed band."""
    d = orders_with_state(arrived_orders(orders), customers)
    per_state = d.groupBy("customer_state").agg(
        F.avg("delivery_days").alias("mean_days"),
        F.avg(F.when(F.col("delay_days") > 0, 1.0).otherwise(0.0))
        .alias("late_rate"),
        F.count(F.lit(1)).alias("orders"))
    return per_state.withColumn("speed_band",
                                speed_band(F.col("mean_days"), bands))


def state_delivery_extremes(states: DataFrame,
                            late_rate: float = 0.10) -> DataFrame:
    """Fastest and slowest state, their ratio and the states whose late
    rate exceeds ``late_rate``."""
    return states.agg(
        F.min_by("customer_state", F.struct("mean_days", "customer_state"))
        .alias("fastest_state"),
        F.min("mean_days").alias("fastest_days"),
        F.min_by("customer_state",
                 F.struct(-F.col("mean_days"), F.col("customer_state")))
        .alias("slowest_state"),
        F.max("mean_days").alias("slowest_days"),
        F.array_join(F.array_sort(F.collect_list(
            F.when(F.col("late_rate") > late_rate, F.col("customer_state")))),
            ", ").alias("late_states"),
    ).select("fastest_state", "fastest_days", "slowest_state", "slowest_days",
             F.try_divide(F.col("slowest_days"), F.col("fastest_days"))
             .alias("ratio"), "late_states")


def delay_summary(orders: DataFrame, items: DataFrame,
                  severe: float = 14.0) -> DataFrame:
    """Item grain: mean, median and 90th percentile of the delay, and the
    percent early, late and more than ``severe`` days late."""
    d = stored(item_weighted_orders(orders, items).filter(
        F.col("delay_days").isNotNull()).select("delay_days", "w"))
    x = F.col("delay_days")

    def share(cond):
        return F.lit(100.0) * F.try_divide(
            F.sum(F.when(cond, F.col("w")).otherwise(0)).cast("double"),
            F.sum("w"))
    return d.agg(
        F.sum("w").alias("rows"),
        _wavg("delay_days").alias("mean_delay"),
        exact_percentile(d, "delay_days", 0.5, "w").alias("median_delay"),
        exact_percentile(d, "delay_days", 0.9, "w").alias("p90_delay"),
        share(x < 0).alias("early_pct"),
        share(x > 0).alias("late_pct"),
        share(x > severe).alias("severe_pct"))


def clipped_delays(orders: DataFrame, items: DataFrame,
                   clip: tuple[float, float] = (-30.0, 60.0)) -> DataFrame:
    """Item-grain delays clipped to ``clip``, as value and weight."""
    d = item_weighted_orders(orders, items).filter(
        F.col("delay_days").isNotNull())
    return d.select(
        F.least(F.greatest(F.col("delay_days"), F.lit(clip[0])),
                F.lit(clip[1])).alias("x"), "w")


def delay_histogram(orders: DataFrame, items: DataFrame,
                    clip: tuple[float, float] = (-30.0, 60.0),
                    bins: tuple[int, int] = (80, 40)) -> DataFrame:
    """Density histograms of the clipped delay for on-time (<= 0) and late
    rows, each over its own range, left-closed bins with the last closed."""
    d = clipped_delays(orders, items, clip).withColumn(
        "grp", F.when(F.col("x") <= 0, "on_time").otherwise("late"))
    nbins = F.when(F.col("grp") == "on_time", bins[0]).otherwise(bins[1])
    ranges = d.groupBy("grp").agg(
        F.min("x").alias("lo"), F.max("x").alias("hi"),
        F.sum("w").alias("n")).withColumn("k", F.when(
            F.col("lo") == F.col("hi"), 1).otherwise(nbins))
    # One row per group: the broadcast side is bounded by the two groups.
    binned = d.join(F.broadcast(ranges), "grp").withColumn(
        "bin", F.when(F.col("k") == 1, 0).otherwise(F.least(
            F.floor((F.col("x") - F.col("lo")) / (F.col("hi") - F.col("lo"))
                    * F.col("k")), F.col("k") - 1)).cast("int"))
    counts = binned.groupBy("grp", "bin").agg(F.sum("w").alias("rows"))
    grid = ranges.select("grp", "lo", "hi", "n", "k", F.explode(
        F.sequence(F.lit(0), F.col("k") - 1)).alias("bin"))
    width = (F.col("hi") - F.col("lo")) / F.col("k")
    return grid.join(counts, ["grp", "bin"], "left").select(
        "grp", F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + F.col("bin") * width).alias("bin_lo"),
        F.when(F.col("bin") == F.col("k") - 1, F.col("hi"))
        .otherwise(F.col("lo") + (F.col("bin") + 1) * width).alias("bin_hi"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.try_divide(F.coalesce(F.col("rows"), F.lit(0)).cast("double"),
                     F.col("n") * width).alias("density"))


# Beyond 40 bandwidths the Gaussian kernel is below the smallest double, so
# leaving those grid points out changes no sum.
_KERNEL_REACH = 40.0


def delay_density(orders: DataFrame, items: DataFrame,
                  clip: tuple[float, float] = (-30.0, 60.0),
                  points: int = 300) -> DataFrame:
    """Gaussian kernel density of the clipped delay on ``points`` even
    points from its minimum to its maximum (Scott's bandwidth: sample
    deviation times n^(-1/5)).

    Each distinct value contributes only to the grid points within reach of
    its kernel, generated by ``sequence`` on the value's row and summed with
    a partial aggregation per point.
    """
    d = clipped_delays(orders, items, clip)
    values = d.groupBy("x").agg(F.sum("w").alias("w"))
    n = values.select(F.sum("w").cast("double")).scalar()
    mean = values.select(F.try_divide(F.sum(F.col("x") * F.col("w")),
                                      F.sum("w"))).scalar()
    lo = values.select(F.min("x")).scalar()
    hi = values.select(F.max("x")).scalar()
    var = values.select(F.try_divide(
        F.sum(F.col("w") * (F.col("x") - mean) * (F.col("x") - mean)),
        F.sum("w") - 1)).scalar()
    h = F.sqrt(var) * F.pow(n, F.lit(-0.2))
    step = (hi - lo) / F.lit(float(points - 1))
    first = F.greatest(F.lit(0), F.ceil(
        (F.col("x") - F.lit(_KERNEL_REACH) * h - lo) / step).cast("int"))
    last = F.least(F.lit(points - 1), F.floor(
        (F.col("x") + F.lit(_KERNEL_REACH) * h - lo) / step).cast("int"))
    reach = F.when(step > 0, F.sequence(first, last)).otherwise(
        F.sequence(F.lit(0), F.lit(points - 1)))
    pairs = values.select("x", "w", F.explode(reach).alias("point"))
    grid_x = lo + F.col("point") * F.coalesce(
        F.when(step > 0, step), F.lit(0.0))
    z = (grid_x - F.col("x")) / h
    contrib = pairs.groupBy("point").agg(F.sum(
        F.col("w") * F.exp(F.lit(-0.5) * z * z)).alias("_k"))
    all_points = values.sparkSession.range(points).select(
        F.col("id").alias("point"))
    norm = F.lit(1.0) / (n * h * F.lit(math.sqrt(2.0 * math.pi)))
    return all_points.join(contrib, "point", "left").select(
        F.col("point").cast("int").alias("point"),
        grid_x.alias("x"),
        (F.coalesce(F.col("_k"), F.lit(0.0)) * norm).alias("density"))


def reviewed_delays(orders: DataFrame, items: DataFrame, reviews: DataFrame,
                    lo: float = -20.0, hi: float = 40.0) -> DataFrame:
    """Item grain: delay and the latest review score of orders with both,
    with ``lo <= delay <= hi``."""
    scores = latest_review(reviews).select("order_id", "review_score")
    d = (item_weighted_orders(orders, items)
         .filter(F.col("delay_days").isNotNull())
         .join(scores, "order_id", "inner")
         .filter(F.col("review_score").isNotNull()
                 & F.col("delay_days").between(lo, hi)))
    return d.select("order_id", F.col("delay_days").alias("x"),
                    F.col("review_score").cast("double").alias("y"), "w")


def weighted_fit(points: DataFrame) -> DataFrame:
    """Least squares of y on x with frequency weights ``w``: slope,
    intercept, Pearson r, R², the slope's standard error and two-sided p."""
    s = points.agg(
        F.sum("w").cast("double").alias("n"),
        F.sum(F.col("w") * F.col("x")).alias("sx"),
        F.sum(F.col("w") * F.col("y")).alias("sy"),
        F.sum(F.col("w") * F.col("x") * F.col("x")).alias("sxx"),
        F.sum(F.col("w") * F.col("y") * F.col("y")).alias("syy"),
        F.sum(F.col("w") * F.col("x") * F.col("y")).alias("sxy"))
    n = F.col("n")
    cxx = F.col("sxx") - F.col("sx") * F.col("sx") / n
    cyy = F.col("syy") - F.col("sy") * F.col("sy") / n
    cxy = F.col("sxy") - F.col("sx") * F.col("sy") / n

    def pos(c: Column) -> Column:
        return F.when(c > F.lit(1e-12) * F.greatest(F.abs(F.col("sxx")),
                                                   F.lit(1.0)), c)
    slope = F.try_divide(cxy, pos(cxx))
    r = F.try_divide(cxy, F.sqrt(pos(cxx) * pos(cyy)))
    return s.select(
        n.cast("bigint").alias("rows"),
        slope.alias("slope"),
        (F.col("sy") / n - slope * F.col("sx") / n).alias("intercept"),
        r.alias("r"), (r * r).alias("r_squared"),
        F.sqrt(F.try_divide((F.lit(1.0) - r * r) * cyy,
                            pos(cxx) * (n - 2))).alias("std_err"),
        F.when(n > 2, correlation_p_value(r, n)).alias("p_value"))


def review_delay_regression(orders: DataFrame, items: DataFrame,
                            reviews: DataFrame) -> DataFrame:
    return weighted_fit(reviewed_delays(orders, items, reviews))


def review_by_delay_bin(orders: DataFrame, items: DataFrame,
                        reviews: DataFrame, lo: int = -20, hi: int = 40,
                        width: int = 5) -> DataFrame:
    """Mean score, rows and mean delay in right-closed delay bins."""
    d = reviewed_delays(orders, items, reviews, lo, hi).filter(
        F.col("x") > lo)
    k = F.ceil((F.col("x") - F.lit(lo)) / F.lit(width))
    return d.groupBy(k.alias("_k")).agg(
        _wavg("y").alias("mean_score"), F.sum("w").alias("rows"),
        _wavg("x").alias("mean_delay")).select(
        (F.lit(lo) + (F.col("_k") - 1) * width).cast("int").alias("bin_lo"),
        (F.lit(lo) + F.col("_k") * width).cast("int").alias("bin_hi"),
        "mean_score", "rows", "mean_delay")


def review_penalty(orders: DataFrame, items: DataFrame, reviews: DataFrame,
                   severe: float = 14.0) -> DataFrame:
    """Mean score on time, late and very late, the drop, and late rows."""
    d = reviewed_delays(orders, items, reviews)
    x = F.col("x")
    return d.agg(
        _wavg("y", cond=x <= 0).alias("on_time_score"),
        _wavg("y", cond=x > 0).alias("late_score"),
        _wavg("y", cond=x > severe).alias("severe_score"),
        F.coalesce(F.sum(F.when(x > 0, F.col("w"))), F.lit(0))
        .cast("bigint").alias("late_rows")).select(
        "on_time_score", "late_score", "severe_score",
        (F.col("on_time_score") - F.col("late_score")).alias("drop"),
        "late_rows")


def naive_instant(when: date | datetime) -> Column:
    """A naive timestamp literal; a date means its midnight."""
    text = (when.isoformat(sep=" ") if isinstance(when, datetime)
            else when.isoformat())
    return F.lit(text).cast("timestamp_ntz")


def monthly_on_time(orders: DataFrame, start: datetime, end: datetime,
                    target: float = 90.0) -> DataFrame:
    """Per purchase month over delivered orders bought in [start, end]:
    orders, on time, late, on-time percent and whether it misses target.

    The purchase range is applied to the raw rows, before duplicate removal
    (repeated order rows are identical copies), so it reaches the file scan.
    """
    ts = F.col("order_purchase_timestamp")
    bought = orders.filter((ts >= naive_instant(start))
                           & (ts <= naive_instant(end)))
    d = arrived_orders(bought)
    late = F.col("delay_days") > 0
    return d.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(~late).alias("on_time"),
        F.count_if(late).alias("late")).withColumn(
        "on_time_pct", C.pct(F.col("on_time"), F.col("orders"))).withColumn(
        "below_target", F.col("on_time_pct") < target)


def on_time_trend(monthly: DataFrame, before: date, since: date) -> DataFrame:
    """Mean monthly on-time percent before ``before`` and from ``since``,
    the trend, and the best and worst month (earliest on ties)."""
    m = F.col("order_month")
    p = F.col("on_time_pct")
    return monthly.agg(
        F.avg(F.when(m < F.lit(before), p)).alias("early_mean"),
        F.avg(F.when(m >= F.lit(since), p)).alias("recent_mean"),
        F.min_by(m, F.struct(-p, m)).alias("best_month"),
        F.max(p).alias("best_pct"),
        F.min_by(m, F.struct(p, m)).alias("worst_month"),
        F.min(p).alias("worst_pct")).select(
        "early_mean", "recent_mean",
        F.when(F.col("recent_mean") > F.col("early_mean"), "improving")
        .otherwise("deteriorating").alias("trend"),
        "best_month", "best_pct", "worst_month", "worst_pct")


def volume_reliability(monthly: DataFrame, alert: float = -0.3) -> DataFrame:
    """Pearson r and p between monthly orders and on-time percent; warns
    when r is below ``alert``.  Null r for constant series or < 3 months."""
    s = monthly.select(F.col("orders").cast("double").alias("x"),
                       F.col("on_time_pct").alias("y"))
    agg = s.agg(F.count(F.lit(1)).alias("months"),
                F.var_pop("x").alias("vx"), F.var_pop("y").alias("vy"),
                F.covar_pop("x", "y").alias("cxy"),
                F.avg("x").alias("mx"), F.avg("y").alias("my"))

    def tiny(v: Column, m: Column) -> Column:
        return v > F.lit(1e-12) * F.greatest(m * m, F.lit(1.0))
    defined = ((F.col("months") >= 3) & tiny(F.col("vx"), F.col("mx"))
               & tiny(F.col("vy"), F.col("my")))
    r = F.when(defined, F.col("cxy") / F.sqrt(F.col("vx") * F.col("vy")))
    return agg.select(
        F.col("months").cast("bigint").alias("months"), r.alias("r"),
        F.when(defined, correlation_p_value(r, F.col("months")))
        .alias("p_value"),
        F.coalesce(r < alert, F.lit(False)).alias("warning"))


def delivery_kpis(orders: DataFrame, older: date, recent: date) -> DataFrame:
    """Late percent, mean days and mean delay of late orders, and the
    change from [older, recent) to purchases from ``recent``."""
    d = arrived_orders(orders)
    ts = F.col("order_purchase_timestamp")
    is_recent = ts >= F.lit(recent)
    is_older = (ts >= F.lit(older)) & (ts < F.lit(recent))
    late = F.when(F.col("delay_days") > 0, 100.0).otherwise(0.0)
    return d.agg(
        F.avg(late).alias("late_pct"),
        F.avg("delivery_days").alias("mean_days"),
        F.avg(F.when(F.col("delay_days") > 0, F.col("delay_days")))
        .alias("mean_delay_when_late"),
        F.avg(F.when(is_recent, late)).alias("late_pct_recent"),
        F.avg(F.when(is_older, late)).alias("late_pct_older"),
        F.avg(F.when(is_recent, F.col("delivery_days"))).alias("_dr"),
        F.avg(F.when(is_older, F.col("delivery_days"))).alias("_do")).select(
        "late_pct", "mean_days", "mean_delay_when_late", "late_pct_recent",
        "late_pct_older",
        (F.col("late_pct_recent") - F.col("late_pct_older"))
        .alias("late_pct_change"),
        (F.col("_dr") - F.col("_do")).alias("mean_days_change"))


def review_delay_sample(orders: DataFrame, items: DataFrame,
                        reviews: DataFrame, n: int = 5000,
                        seed: int = 42) -> DataFrame:
    """A repeatable sample of ``n`` review-delay points for plotting.

    Item-grain points are expanded from their weights and ranked by a seeded
    hash of (order, copy); the ``n`` lowest hashes are kept, so the same data
    gives the same sample on every run and partitioning.  Only rows in the
    lowest hash range that holds ``n`` points are ranked (see
    ``functions.sampling``).
    """
    d = reviewed_delays(orders, items, reviews)
    pts = d.select("order_id", "x", "y", F.explode(
        F.sequence(F.lit(1), F.col("w"))).alias("copy"))
    keyed = pts.withColumn("_h", F.xxhash64(F.lit(seed), "order_id", "copy"))
    return (lowest_hashes(keyed, "_h", n, ["_h", "order_id", "copy"],
                          rank_col="sample_rank")
            .select("sample_rank", "order_id", "copy",
                    F.col("x").alias("delay_days"),
                    F.col("y").alias("review_score")))


def category_late_rate(orders: DataFrame, items: DataFrame,
                       products: DataFrame, names: DataFrame) -> DataFrame:
    """Per display category over delivered orders: orders, late rate, mean
    delay and mean delivery days.

    An order counts once in every category it has an item in.  The distinct
    (order, category) pairs are taken after the join on ``order_id``, so the
    duplicate removal reuses that join's partitioning; the category totals
    are combined map-side, so a category holding most orders is no hot spot.
    """
    arrived = arrived_orders(orders).select("order_id", "delivery_days",
                                            "delay_days")
    pairs = (item_categories(items, products, names)
             .select("order_id", "category")
             .join(arrived, "order_id")
             .dropDuplicates(["order_id", "category"]))
    late = F.when(F.col("delay_days") > 0, 1.0).otherwise(0.0)
    return pairs.groupBy("category").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(late).alias("late_rate"),
        F.avg("delay_days").alias("mean_delay"),
        F.avg("delivery_days").alias("mean_delivery_days"))


def seller_scorecard(orders: DataFrame, items: DataFrame, reviews: DataFrame,
                     sellers: DataFrame) -> DataFrame:
    """Per seller: item revenue, orders, delivered orders, the late rate of
    its delivered orders and the mean latest review score of its orders.

    An order counts once for every seller with an item in it.  Items, order
    timing and reviews meet on one partitioning of ``order_id``; the seller
    totals are then combined map-side, so a seller holding a large share of
    all items sends one partial row per task, and the seller states join the
    one-row-per-seller result.
    """
    per_order = (distinct_items(items)
                 .groupBy("order_id", "seller_id")
                 .agg(F.sum("price").alias("revenue"))
                 .join(timed_orders(orders).select(
                     "order_id", "delivery_days", "delay_days"), "order_id")
                 .join(latest_review(reviews).select(
                     "order_id", "review_score"), "order_id", "left"))
    late = (F.when(F.col("delivery_days").isNull(), None)
            .when(F.col("delay_days") > 0, 1.0).otherwise(0.0))
    totals = per_order.groupBy("seller_id").agg(
        C.money(F.sum("revenue")).alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
        F.count("delivery_days").alias("delivered_orders"),
        F.avg(late).alias("late_rate"),
        F.avg("review_score").alias("mean_review_score"))
    states = sellers.select("seller_id", C.clean_state("seller_state")
                            .alias("seller_state"))
    return totals.join(states, "seller_id", "left").select(
        "seller_id", "seller_state", "revenue", "orders", "delivered_orders",
        "late_rate", "mean_review_score")


def review_text_profile(reviews: DataFrame) -> DataFrame:
    """Per review score: reviews, the shares that carry a title and a
    message, and the mean message length in characters.

    Texts are trimmed first, so a text of only blanks or line breaks counts
    as absent; the length is that of the trimmed message.  Every review row
    counts once; the five scores are combined map-side.
    """
    def text(c: str) -> Column:
        return F.nullif(F.trim(F.regexp_replace(F.col(c), r"[\r\n]+", " ")),
                        F.lit(""))

    title, message = text("review_comment_title"), text(
        "review_comment_message")
    return reviews.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg(F.when(title.isNotNull(), 1.0).otherwise(0.0))
        .alias("title_share"),
        F.avg(F.when(message.isNotNull(), 1.0).otherwise(0.0))
        .alias("message_share"),
        F.avg(F.char_length(message)).alias("mean_message_chars"))


def delivery_stages(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per purchase month of delivered orders: mean days to approval, to carrier
    handover and in transit, and how many late orders the seller handed over
    after the latest shipping limit of their items."""
    limits = distinct_items(items).groupBy("order_id").agg(
        F.max("shipping_limit_date").alias("limit"))
    late = F.col("delay_days") > 0
    by_seller = late & (F.col("order_delivered_carrier_date") > F.col("limit"))
    return arrived_orders(orders).join(limits, "order_id", "left").groupBy(
        "order_month").agg(
        F.count(F.lit(1)).alias("orders"),
        *[F.avg(C.days_between(a, b)).alias(name) for name, a, b in (
            ("approval_days", "order_purchase_timestamp", "order_approved_at"),
            ("handling_days", "order_approved_at", "order_delivered_carrier_date"),
            ("transit_days", "order_delivered_carrier_date",
             "order_delivered_customer_date"))],
        F.count_if(late).alias("late"),
        F.count_if(by_seller).alias("late_by_seller")).withColumn(
        "late_by_seller_pct", C.pct(F.col("late_by_seller"), F.col("late")))
