"""Run parameters of a forecast.

Every constant of the forecasting rules is a field here so that a run can be
re-dated or re-tuned without touching code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace


def plan_month_columns(cutoff: dt.date, months: int = 4) -> tuple[str, ...]:
    """Names of the plan's amount columns from the cutoff month on, as in fcst_2024_07."""
    first = cutoff.year * 12 + cutoff.month - 1
    return tuple(f"fcst_{m // 12}_{m % 12 + 1:02d}" for m in range(first, first + months))


@dataclass(frozen=True)
class ForecastConfig:
    """Parameters of one forecasting run.

    cutoff: the as-of date; cash is forecast for the weeks after it.
    history_start: settled invoices paid before this date are ignored by the
        lag statistics.
    max_age_days: open invoices older than this at the cutoff are not dated.
    ladder_gap_days: rungs of a payment ladder must differ by more than this.
    lead_days: days subtracted from each rung before it is dated.
    fallback_steps, fallback_step_days: the due-date fallback steps this many
        times by this many days; zero steps disable it.
    trailing_days: width of the trailing window for lag and billing day.
    default_lag, default_billing_day: used for plan lines without history.
    month_columns: the plan's monthly amount columns; the first one must be
        the cutoff month, the rest follow month by month. By default four.
    excluded_id_patterns: plan customer ids containing one of these are
        placeholders and are not forecast.
    calendar_start, calendar_end: span of the business-day calendar that a
        run reports. Dates outside it are adjusted all the same.
    holiday_kinds: kinds of listed holidays that close a business day.
    """

    cutoff: dt.date = dt.date(2024, 7, 28)
    history_start: dt.date = dt.date(2024, 1, 1)
    max_age_days: int = 120
    ladder_gap_days: float = 14.0
    lead_days: int = 4
    fallback_steps: int = 0
    fallback_step_days: int = 14
    trailing_days: int = 90
    default_lag: float = 30.0
    default_billing_day: float = 30.0
    month_columns: tuple[str, ...] | None = None
    excluded_id_patterns: tuple[str, ...] = ("TBD",)
    calendar_start: dt.date = dt.date(2022, 1, 1)
    calendar_end: dt.date = dt.date(2026, 12, 31)
    holiday_kinds: tuple[str, ...] = ("federal", "observed")

    def __post_init__(self):
        months = self.month_columns or plan_month_columns(self.cutoff)
        if tuple(months) != plan_month_columns(self.cutoff, len(months)):
            raise ValueError(f"the plan's months must start with that of the cutoff {self.cutoff}, not be {months}")
        object.__setattr__(self, "month_columns", tuple(months))

    def with_cutoff(self, cutoff: dt.date) -> "ForecastConfig":
        """The same rules at another cutoff; the plan's months move with it."""
        return replace(self, cutoff=cutoff, month_columns=plan_month_columns(cutoff, len(self.month_columns)))

    @property
    def month_start(self) -> dt.date:
        return self.cutoff.replace(day=1)

    @property
    def previous_month_end(self) -> dt.date:
        return self.month_start - dt.timedelta(days=1)


DEFAULT = ForecastConfig()
