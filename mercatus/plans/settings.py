"""Report settings of the marketplace: windows, marked months, hub state and
thresholds.  Operators take these as arguments; the jobs pass these values."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime


@dataclass(frozen=True)
class ReportSettings:
    # Monthly reports cover whole months from the first to the last.
    window_start: date = date(2019, 6, 1)
    window_end: date = date(2021, 8, 31)
    # On-time reports include purchases up to this instant (midnight of the
    # last day), as the delivery report always has.
    on_time_end: datetime = datetime(2021, 8, 31, 0, 0, 0)
    on_time_target_pct: float = 90.0
    highlight_year: int = 2020
    marked_months: tuple[date, ...] = (date(2020, 11, 1), date(2021, 1, 1))
    trend_before: date = date(2019, 12, 1)
    trend_since: date = date(2021, 1, 1)
    kpi_older: date = date(2021, 1, 1)
    kpi_recent: date = date(2021, 6, 1)
    hub_state: str = "PX"
    top_states: int = 3
    alert_months: int = 20
    volume_alert_r: float = -0.3
    late_state_rate: float = 0.10
    delivery_bands: tuple[float, float] = (10.0, 20.0)
    late_bands: tuple[float, float] = (5.0, 10.0)
    risk_edges: tuple[float, float] = (0.3, 0.6)
    severe_delay_days: float = 14.0
    segment_focus: str = "Champions"
    # Segment migration compares the customer base before this instant with
    # the base now.
    migration_cutoff: datetime = datetime(2021, 1, 1, 0, 0, 0)
    # The late-delivery model is tested on purchases from this instant on.
    backtest_cutoff: datetime = datetime(2021, 1, 1, 0, 0, 0)
    extra: dict = field(default_factory=dict)


SETTINGS = ReportSettings()
