"""Regional reports: revenue and lateness per customer state, seller-state to
customer-state flows, the region map and dashboard filter values.

State codes are trimmed and upper-cased before grouping; rows whose state is
unknown are left out.  Results are one row per state or route, so windows
that rank them run over those few rows only.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import columns as C
from ..functions.percentile import exact_percentiles
from .delivery import arrived_orders, orders_with_state, timed_orders
from .master import (delivery_timing, distinct_items, distinct_orders,
                     order_payment_totals, translate_categories)


def _state_orders(orders: DataFrame, payments: DataFrame,
                  customers: DataFrame) -> DataFrame:
    timed = timed_orders(orders).join(order_payment_totals(payments),
                                      "order_id", "left")
    return orders_with_state(timed, customers)


def state_revenue(orders: DataFrame, payments: DataFrame,
                  customers: DataFrame, top: int = 5) -> DataFrame:
    """Per customer state: GMV, orders, mean delivery days and a flag for
    the ``top`` states by GMV (state ascending on ties)."""
    per_state = _state_orders(orders, payments, customers).groupBy(
        "customer_state").agg(
        C.money(F.coalesce(F.sum("order_value"), F.lit(0))).alias("gmv"),
        F.count(F.lit(1)).alias("orders"),
        F.avg("delivery_days").alias("mean_days"))
    rank = F.row_number().over(Window.orderBy(F.desc("gmv"),
                                              "customer_state"))
    return per_state.withColumn("top5", rank <= top)


def state_concentration(states: DataFrame, focus: str,
                        n: int = 3) -> DataFrame:
    """GMV share of the ``focus`` state and of the ``n`` largest states,
    with those states' codes, largest first."""
    ranked = F.sort_array(F.collect_list(
        F.struct((-F.col("gmv")).alias("neg"),
                 F.col("customer_state").alias("s"),
                 F.col("gmv").alias("g"))))
    agg = states.agg(
        F.sum("gmv").alias("_total"),
        F.sum(F.when(F.col("customer_state") == focus, F.col("gmv"))
              .otherwise(0.0)).alias("_focus"),
        F.slice(ranked, 1, n).alias("_top"))
    return agg.select(
        F.try_divide(F.col("_focus"), F.col("_total")).alias("focus_share"),
        F.try_divide(F.aggregate(F.col("_top"), F.lit(0.0),
                                 lambda acc, x: acc + x["g"]),
                     F.col("_total")).alias("top3_share"),
        F.array_join(F.transform(F.col("_top"), lambda x: x["s"]), ", ")
        .alias("top3_states"))


def late_band(late_pct: Column, bands: tuple[float, float]) -> Column:
    return (F.when(late_pct <= bands[0], "low")
            .when(late_pct <= bands[1], "medium").otherwise("high"))


def state_late_rate(orders: DataFrame, customers: DataFrame,
                    bands: tuple[float, float] = (5.0, 10.0)) -> DataFrame:
    """Per customer state over delivered orders: late rate and percent,
    orders, mean delay and a lateness band."""
    d = orders_with_state(arrived_orders(orders), customers)
    per_state = d.groupBy("customer_state").agg(
        F.avg(F.when(F.col("delay_days") > 0, 1.0).otherwise(0.0))
        .alias("late_rate"),
        F.count(F.lit(1)).alias("orders"),
        F.avg("delay_days").alias("mean_delay"))
    return per_state.select(
        "customer_state", "late_rate",
        (F.lit(100.0) * F.col("late_rate")).alias("late_pct"), "orders",
        "mean_delay",
        late_band(F.lit(100.0) * F.col("late_rate"), bands).alias("band"))


def state_scorecard(orders: DataFrame, payments: DataFrame,
                    customers: DataFrame, state: str | None = None
                    ) -> DataFrame:
    """Per state over all orders: GMV, orders, mean delivery days and the
    late share, where an undelivered order counts as not late."""
    d = _state_orders(orders, payments, customers)
    if state is not None:
        d = d.filter(F.col("customer_state") == state)
    return d.groupBy("customer_state").agg(
        C.money(F.coalesce(F.sum("order_value"), F.lit(0))).alias("gmv"),
        F.count(F.lit(1)).alias("orders"),
        F.avg("delivery_days").alias("mean_days"),
        F.avg("is_late").cast("double").alias("late_rate"))


def state_items(orders: DataFrame, items: DataFrame, customers: DataFrame,
                sellers: DataFrame) -> DataFrame:
    """Distinct items of distinct orders with cleaned seller and customer
    states; rows with either state unknown are left out."""
    o = orders_with_state(distinct_orders(orders).select(
        "order_id", "customer_id"), customers)
    s = sellers.select("seller_id",
                       C.clean_state("seller_state").alias("seller_state"))
    i = distinct_items(items).select("order_id", "seller_id", "price")
    return (i.join(o, "order_id", "inner").join(s, "seller_id", "inner")
            .filter(F.col("seller_state").isNotNull()))


def route_flows(orders: DataFrame, items: DataFrame, customers: DataFrame,
                sellers: DataFrame) -> DataFrame:
    """Distinct orders and item revenue per (seller state, customer state)."""
    return state_items(orders, items, customers, sellers).groupBy(
        "seller_state", "customer_state").agg(
        F.count_distinct("order_id").alias("orders"),
        C.money(F.sum("price")).alias("revenue"))


def route_label(seller: Column, customer: Column) -> Column:
    return F.concat_ws(" → ", seller, customer)


def top_routes(routes: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` routes with most orders (ties: revenue, then label)."""
    labelled = routes.withColumn(
        "label", route_label(F.col("seller_state"), F.col("customer_state")))
    order = [F.desc("orders"), F.desc("revenue"), F.col("label")]
    return (labelled.orderBy(*order).limit(n)
            .withColumn("rank",
                        F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("rank", "label", "orders", "revenue",
                    (F.col("seller_state") == F.col("customer_state"))
                    .alias("same_state")))


def route_shares(routes: DataFrame, hub: str, n: int = 10) -> DataFrame:
    """Shares of route orders that stay in one state, run hub to hub,
    start at the hub, or use one of the ``n`` busiest routes."""
    top = top_routes(routes, n).select(F.sum("orders")).scalar()
    s, c = F.col("seller_state"), F.col("customer_state")

    def share(cond: Column) -> Column:
        return F.try_divide(
            F.sum(F.when(cond, F.col("orders")).otherwise(0)).cast("double"),
            F.sum("orders"))
    return routes.agg(
        share(s == c).alias("same_state_share"),
        share((s == hub) & (c == hub)).alias("hub_to_hub_share"),
        share(s == hub).alias("from_hub_share"),
        F.try_divide(F.coalesce(top, F.lit(0)).cast("double"),
                     F.sum("orders")).alias("top10_share"))


def dimension_values(orders: DataFrame, items: DataFrame,
                     customers: DataFrame, products: DataFrame,
                     names: DataFrame) -> DataFrame:
    """Sorted distinct customer states and item categories present on
    orders, with their position within the dimension."""
    o = distinct_orders(orders).select("order_id", "customer_id")
    states = orders_with_state(o, customers).select(
        F.lit("state").alias("dimension"),
        F.col("customer_state").alias("value")).distinct()
    cats = translate_categories(products, names).select(
        "product_id", F.col("product_category_name_english").alias("value"))
    item_cats = (distinct_items(items).select("order_id", "product_id")
                 .join(o.select("order_id"), "order_id", "left_semi")
                 .join(cats, "product_id", "inner")
                 .filter(F.col("value").isNotNull())
                 .select(F.lit("category").alias("dimension"), "value")
                 .distinct())
    both = states.unionByName(item_cats)
    w = Window.partitionBy("dimension").orderBy(
        F.col("value").cast("binary"))
    return both.withColumn("position", F.row_number().over(w).cast("int"))


def supply_vs_demand(orders: DataFrame, items: DataFrame,
                     customers: DataFrame, sellers: DataFrame,
                     n: int = 10) -> DataFrame:
    """Per state: distinct orders sold by its sellers and bought by its
    customers (a missing side is 0); the ``n`` biggest buying states."""
    o = distinct_orders(orders).select("order_id", "customer_id")
    bought = orders_with_state(o, customers).groupBy(
        F.col("customer_state").alias("state")).agg(
        F.count_distinct("order_id").alias("bought"))
    s = sellers.select("seller_id",
                       C.clean_state("seller_state").alias("state"))
    sold = (distinct_items(items).select("order_id", "seller_id")
            .join(o.select("order_id"), "order_id", "left_semi")
            .join(s, "seller_id", "inner").filter(F.col("state").isNotNull())
            .groupBy("state").agg(F.count_distinct("order_id").alias("sold")))
    both = sold.join(bought, "state", "full").fillna(0, ["sold", "bought"])
    order = [F.desc("bought"), F.col("state")]
    return (both.orderBy(*order).limit(n)
            .withColumn("rank",
                        F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("rank", "state", F.col("sold").cast("bigint"),
                    F.col("bought").cast("bigint")))


def top_state_late_risk(revenue: DataFrame, late: DataFrame,
                        n: int = 5) -> DataFrame:
    """Late rates of the ``n`` highest-GMV states, worst first; the first
    is the retention risk."""
    top = (revenue.orderBy(F.desc("gmv"), "customer_state").limit(n)
           .select("customer_state", "gmv"))
    joined = top.join(late.select("customer_state", "late_rate", "orders"),
                      "customer_state", "inner")
    order = [F.desc("late_rate"), F.col("customer_state")]
    pos = F.row_number().over(Window.orderBy(*order)).cast("int")
    return joined.withColumn("position", pos).select(
        "position", "customer_state", "gmv", "late_rate", "orders",
        (F.col("position") == 1).alias("is_risk"))


def region_features(shapes: DataFrame) -> DataFrame:
    """One row per map feature: code, name ('' when missing), geometry type
    and the geometry as JSON text."""
    f = shapes.select(F.explode("features").alias("f"))
    return f.select(
        F.col("f.properties.sigla").alias("code"),
        F.coalesce(F.col("f.properties.name"), F.lit("")).alias("name"),
        F.col("f.geometry.type").alias("geometry_type"),
        F.to_json(F.col("f.geometry")).alias("geometry"))


def region_metric_features(regions: DataFrame, revenue: DataFrame,
                           late: DataFrame) -> DataFrame:
    """Every region with its state's GMV, orders and late percent as
    display text, 'N/A' where the state has no such value."""
    r = regions.join(
        revenue.select(F.col("customer_state").alias("code"), "gmv", "orders"),
        "code", "left").join(
        late.select(F.col("customer_state").alias("code"), "late_pct"),
        "code", "left")
    na = F.lit("N/A")
    return r.select(
        "code", "name",
        F.coalesce(F.format_number(F.col("gmv"), 2), na).alias("gmv_text"),
        F.coalesce(F.format_number(F.col("orders"), 0), na)
        .alias("orders_text"),
        F.coalesce(F.concat(F.format_number(F.col("late_pct"), 1),
                            F.lit("%")), na).alias("late_pct_text"),
        "geometry")


def state_map_points(scorecard: DataFrame, centroids: DataFrame) -> DataFrame:
    """Scorecard rows with the state's coordinates; unknown states at (0, 0).

    The coordinate list has one row per state; it is broadcast once its size
    is checked."""
    c = centroids.select(F.col("state").alias("customer_state"), "lat", "lon")
    return scorecard.join(C.broadcast_if_small(c), "customer_state",
                          "left").select(
        "customer_state", "gmv", "orders", "late_rate",
        F.coalesce(F.col("lat"), F.lit(0.0)).alias("lat"),
        F.coalesce(F.col("lon"), F.lit(0.0)).alias("lon"))


def prefix_locations(geolocation: DataFrame) -> DataFrame:
    """``prefix``, ``lat`` and ``lng``: where a zip code prefix lies, by the
    medians of its distinct points."""
    points = geolocation.select(
        F.col("geolocation_zip_code_prefix").alias("prefix"),
        F.col("geolocation_lat").alias("lat"),
        F.col("geolocation_lng").alias("lng")).distinct()
    axes = points.select("prefix", F.explode(F.array(*[F.struct(
        F.lit(axis).alias("axis"), F.col(axis).alias("value"))
        for axis in ("lat", "lng")])).alias("a")).select("prefix", "a.*")
    return exact_percentiles(axes, "value", [0.5], by=["prefix", "axis"]).groupBy(
        "prefix").agg(*[F.max(F.when(F.col("axis") == axis, F.col("percentile")))
                        .alias(axis) for axis in ("lat", "lng")])


def great_circle_km(a: tuple[str, str], b: tuple[str, str],
                    radius: float = 6371.0) -> Column:
    """Distance of two (latitude, longitude) pairs of columns on a sphere."""
    lat, other = F.radians(a[0]), F.radians(b[0])
    half = (F.pow(F.sin((other - lat) / 2), 2) + F.cos(lat) * F.cos(other)
            * F.pow(F.sin((F.radians(b[1]) - F.radians(a[1])) / 2), 2))
    return 2 * radius * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def delivery_by_distance(tables: Mapping[str, DataFrame],
                         bands: tuple[int, ...] = (0, 100, 500, 1000, 2000)
                         ) -> DataFrame:
    """Delivery time, lateness and freight of parcels by the distance between
    seller and customer. A parcel is what one seller sends for one order."""
    parcels = distinct_items(tables["order_items"]).groupBy(
        "order_id", "seller_id").agg(F.sum("freight_value").alias("freight"))
    arrived = delivery_timing(distinct_orders(tables["market_orders"])).where(
        "order_delivered_customer_date is not null").select(
        "order_id", "customer_id", "delivery_days", "is_late")
    places = prefix_locations(tables["geolocation"])
    sent = parcels.join(arrived, "order_id")
    for side in ("seller", "customer"):
        sent = sent.join(tables[f"{side}s"].select(f"{side}_id", F.col(
            f"{side}_zip_code_prefix").alias(f"{side}_at")), f"{side}_id", "left")
        sent = sent.join(places.select(
            F.col("prefix").alias(f"{side}_at"), F.col("lat").alias(f"{side}_lat"),
            F.col("lng").alias(f"{side}_lng")), f"{side}_at", "left")
    km = great_circle_km(("seller_lat", "seller_lng"),
                         ("customer_lat", "customer_lng"))
    band = F.when(F.col("km").isNull(), "unknown")
    for low, high in zip(bands, bands[1:]):
        band = band.when(F.col("km") <= high, f"{low}-{high}")
    return sent.withColumn("km", km).groupBy(
        band.otherwise(f"{bands[-1]}+").alias("band")).agg(
        F.count(F.lit(1)).alias("parcels"), F.avg("km").alias("mean_km"),
        F.avg("delivery_days").alias("mean_days"),
        F.avg("is_late").alias("late_rate"),
        F.avg(C.money("freight")).alias("mean_freight"))
