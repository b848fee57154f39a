"""Whole reports: every panel of a report recomputed in one run and written
as a committed table below the shared folder, for dashboards to read.

Each job returns one row per panel with the panel's row count and the folder
it was written to.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from ..sources.store import current_path, read_current, write_version
from . import (delivery_jobs, geography_jobs, model_jobs, quality_jobs,
               revenue_jobs, segment_jobs)
from .quality_jobs import output_base

Panel = Callable[..., DataFrame]

# Panels that are worked out from other panels of the same report, which stand
# before them: they read those as written instead of computing them again.
MADE_FROM: dict[str, tuple[str, ...]] = {
    "gmv_highlights": ("monthly_gmv",),
    "top_categories": ("category_revenue",),
    "category_value_leader": ("category_revenue",),
    "seller_gini": ("seller_lorenz_curve",),
    "seller_pareto_shares": ("seller_lorenz_curve",),
    "state_delivery_extremes": ("delivery_by_state",),
    "on_time_trend": ("monthly_on_time",),
    "volume_reliability": ("monthly_on_time",),
    "state_concentration": ("state_revenue",),
    "region_metric_features": ("state_revenue", "state_late_rate"),
    "state_map_points": ("state_scorecard",),
    "top_routes": ("route_flows",),
    "route_shares": ("route_flows",),
    "top_state_late_risk": ("state_revenue", "state_late_rate"),
    "segment_summary": ("segments",),
    "segment_drilldown": ("segments",),
    "segment_sample": ("segments",),
}

REVENUE_PANELS: dict[str, Panel] = {
    "dataset_overview": revenue_jobs.dataset_overview,
    "revenue_summary": revenue_jobs.revenue_summary,
    "monthly_gmv": revenue_jobs.monthly_gmv,
    "gmv_highlights": revenue_jobs.gmv_highlights,
    "category_revenue": revenue_jobs.category_revenue,
    "top_categories": revenue_jobs.top_categories,
    "category_value_leader": revenue_jobs.category_value_leader,
    "payment_mix": revenue_jobs.payment_mix,
    "payment_mix_by_value": revenue_jobs.payment_mix_by_value,
    "installment_profile": revenue_jobs.installment_profile,
    "seller_lorenz_curve": revenue_jobs.seller_lorenz_curve,
    "seller_gini": revenue_jobs.seller_gini,
    "seller_pareto_shares": revenue_jobs.seller_pareto_shares,
}

DELIVERY_PANELS: dict[str, Panel] = {
    "delivery_stats": delivery_jobs.delivery_stats,
    "delivery_by_state": delivery_jobs.delivery_by_state,
    "state_delivery_extremes": delivery_jobs.state_delivery_extremes,
    "delay_summary": delivery_jobs.delay_summary,
    "delay_histogram": delivery_jobs.delay_histogram,
    "delay_density": delivery_jobs.delay_density,
    "review_delay_regression": delivery_jobs.review_delay_regression,
    "review_by_delay_bin": delivery_jobs.review_by_delay_bin,
    "review_penalty": delivery_jobs.review_penalty,
    "monthly_on_time": delivery_jobs.monthly_on_time,
    "on_time_trend": delivery_jobs.on_time_trend,
    "volume_reliability": delivery_jobs.volume_reliability,
    "delivery_kpis": delivery_jobs.delivery_kpis,
}

GEOGRAPHY_PANELS: dict[str, Panel] = {
    "state_revenue": geography_jobs.state_revenue,
    "state_concentration": geography_jobs.state_concentration,
    "state_late_rate": geography_jobs.state_late_rate,
    "state_scorecard": geography_jobs.state_scorecard,
    "region_metric_features": geography_jobs.region_metric_features,
    "state_map_points": geography_jobs.state_map_points,
    "route_flows": geography_jobs.route_flows,
    "top_routes": geography_jobs.top_routes,
    "route_shares": geography_jobs.route_shares,
    "supply_vs_demand_states": geography_jobs.supply_vs_demand_states,
    "top_state_late_risk": geography_jobs.top_state_late_risk,
}

DASHBOARD_PANELS: dict[str, Panel] = {
    "executive_kpis": revenue_jobs.executive_kpis,
    "dimension_values": geography_jobs.dimension_values,
    "segment_summary": segment_jobs.segment_summary,
    "segment_drilldown": segment_jobs.segment_drilldown,
    "segment_sample": segment_jobs.segment_sample,
    "review_delay_sample": delivery_jobs.review_delay_sample,
    "scored_requests": model_jobs.score_delivery_requests,
}


def write_panels(spark: SparkSession, tables_dir: str, report: str,
                 panels: dict[str, Panel],
                 given: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Compute and write every panel; one summary row per panel. ``given`` are
    further tables that panels are made from."""
    rows = []
    written = dict(given or {})
    for name, job in panels.items():
        base = output_base(spark, tables_dir, f"reports/{report}/{name}")
        sources = [written[s] for s in MADE_FROM.get(name, ())]
        write_version(job(spark, tables_dir, *sources), base)
        written[name] = read_current(spark, base)
        rows.append((report, name, written[name].count(),
                     current_path(spark, base)))
    return spark.createDataFrame(
        rows, "report string, panel string, rows bigint, path string")


def revenue_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue panels, after making sure the written master is current."""
    quality_jobs.written_master(spark, tables_dir)
    return write_panels(spark, tables_dir, "revenue", REVENUE_PANELS)


def delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return write_panels(spark, tables_dir, "delivery", DELIVERY_PANELS)


def geography_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return write_panels(spark, tables_dir, "geography", GEOGRAPHY_PANELS)


def dashboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dashboard panel: the three reports, segments (written segment
    table included) and scored delivery requests."""
    segments = segment_jobs.labelled_segments(
        segment_jobs.customer_segments_store(spark, tables_dir))
    parts = [revenue_report(spark, tables_dir),
             delivery_report(spark, tables_dir),
             geography_report(spark, tables_dir),
             write_panels(spark, tables_dir, "dashboard", DASHBOARD_PANELS,
                          {"segments": segments})]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
