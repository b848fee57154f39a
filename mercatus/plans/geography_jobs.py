"""Geography jobs: each reads a folder of marketplace tables and returns one
report as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import geography as G
from ..sources.tables import Tables
from .settings import SETTINGS


def state_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return G.state_revenue(t["market_orders"], t["order_payments"],
                           t["customers"], 5)


def state_concentration(spark: SparkSession, tables_dir: str,
                        revenue: DataFrame | None = None) -> DataFrame:
    if revenue is None:
        revenue = state_revenue(spark, tables_dir)
    return G.state_concentration(revenue,
                                 SETTINGS.hub_state, SETTINGS.top_states)


def state_late_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return G.state_late_rate(t["market_orders"], t["customers"],
                             SETTINGS.late_bands)


def state_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return G.state_scorecard(t["market_orders"], t["order_payments"],
                             t["customers"])


def route_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return G.route_flows(t["market_orders"], t["order_items"], t["customers"],
                         t["sellers"])


def top_routes(spark: SparkSession, tables_dir: str,
               flows: DataFrame | None = None) -> DataFrame:
    if flows is None:
        flows = route_flows(spark, tables_dir)
    return G.top_routes(flows, 10)


def route_shares(spark: SparkSession, tables_dir: str,
                 flows: DataFrame | None = None) -> DataFrame:
    if flows is None:
        flows = route_flows(spark, tables_dir)
    return G.route_shares(flows, SETTINGS.hub_state,
                          10)


def dimension_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return G.dimension_values(t["market_orders"], t["order_items"],
                              t["customers"], t["products"],
                              t["category_names"])


def supply_vs_demand_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return G.supply_vs_demand(t["market_orders"], t["order_items"],
                              t["customers"], t["sellers"], 10)


def top_state_late_risk(spark: SparkSession, tables_dir: str,
                        revenue: DataFrame | None = None,
                        late: DataFrame | None = None) -> DataFrame:
    if revenue is None:
        revenue = state_revenue(spark, tables_dir)
    if late is None:
        late = state_late_rate(spark, tables_dir)
    return G.top_state_late_risk(revenue, late, 5)


def region_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return G.region_features(t["region_shapes"])


def region_metric_features(spark: SparkSession, tables_dir: str,
                           revenue: DataFrame | None = None,
                           late: DataFrame | None = None) -> DataFrame:
    if revenue is None:
        revenue = state_revenue(spark, tables_dir)
    if late is None:
        late = state_late_rate(spark, tables_dir)
    return G.region_metric_features(region_features(spark, tables_dir),
                                    revenue, late)


def state_map_points(spark: SparkSession, tables_dir: str,
                     scorecard: DataFrame | None = None) -> DataFrame:
    if scorecard is None:
        scorecard = state_scorecard(spark, tables_dir)
    t = Tables(spark, tables_dir)
    return G.state_map_points(scorecard, t["state_centroids"])


def delivery_by_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.delivery_by_distance(Tables(spark, tables_dir))
