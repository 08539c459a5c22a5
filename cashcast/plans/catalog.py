"""Named queries of the forecast.

Each function takes a SparkSession and the folder holding the input tables
(``ledger``, ``revenue_plan``, ``customer_map``, ``owner_map`` and
``holiday_calendar`` as parquet) and returns a lazy DataFrame. Dates and
parameters come from ``ForecastConfig``; pass another config to re-date a run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashcast.config import ForecastConfig
from cashcast.functions.dates import utc_date
from cashcast.operators import (
    behaviour,
    calendar,
    cash_quantiles,
    lag_windows,
    ledger,
    name_matching,
    plan,
    pooling,
    quality,
    receivables,
    rollforward,
    scenarios,
    statistics,
    survival,
)
from cashcast.operators.payment_chance import chance_errors
from cashcast.operators.receivables import DASHBOARD_COLUMNS
from cashcast.plans import backtest, bridge, snapshot
from cashcast.plans.context import ForecastContext
from cashcast.session import run_folder


def _ctx(spark: SparkSession, data_dir: str, cfg: ForecastConfig | None = None) -> ForecastContext:
    return ForecastContext.from_folder(spark, data_dir, cfg)


# Ledger preparation ---------------------------------------------------------------
def clean_ledger(spark: SparkSession, data_dir: str, cfg: ForecastConfig | None = None) -> DataFrame:
    """Cleaned ledger: decoded dates, normalised keys, positive amounts, date parts and lags."""
    return _ctx(spark, data_dir, cfg).ledger


def prepare_inputs(spark: SparkSession, data_dir: str, cfg: ForecastConfig | None = None) -> DataFrame:
    """Each customer's share of settled payments per weekday."""
    return behaviour.weekday_shares(_ctx(spark, data_dir, cfg).ledger)


def open_invoice_aging(spark: SparkSession, data_dir: str, cfg: ForecastConfig | None = None) -> DataFrame:
    c = _ctx(spark, data_dir, cfg)
    return ledger.open_invoice_aging(c.ledger, c.cfg.cutoff, c.cfg.max_age_days)


# Customer habits ----------------------------------------------------------------------
def lag_statistics(spark: SparkSession, data_dir: str, cfg: ForecastConfig | None = None) -> DataFrame:
    """Sixteen statistics of supplied days-to-pay at five grains."""
    return _ctx(spark, data_dir, cfg).statistics


def lag_statistics_approx(spark: SparkSession, data_dir: str, cfg: ForecastConfig | None = None) -> DataFrame:
    """Lag statistics with approximate percentiles for very large ledgers."""
    return statistics.lag_statistics(_ctx(spark, data_dir, cfg).history, approximate=True)


def derived_lag_statistics(spark: SparkSession, data_dir: str, cfg: ForecastConfig | None = None) -> DataFrame:
    """Statistics per (company, cust_id) of the days between invoice and payment."""
    c = _ctx(spark, data_dir, cfg)
    rows = statistics.history_rows(c.ledger, c.cfg.history_start, value="derived_lag")
    return statistics.customer_statistics(rows, value="derived_lag")


def monthly_dso_trend(spark: SparkSession, data_dir: str, cfg: ForecastConfig | None = None) -> DataFrame:
    """How fast each company's customers paid, month by month, since the history start."""
    return statistics.monthly_days_to_pay(_ctx(spark, data_dir, cfg).history)


def mode_frequency(spark: SparkSession, data_dir: str, cfg: ForecastConfig | None = None) -> DataFrame:
    return statistics.mode_frequency(_ctx(spark, data_dir, cfg).history)


def weekday_profile(spark: SparkSession, data_dir: str, cfg: ForecastConfig | None = None) -> DataFrame:
    return _ctx(spark, data_dir, cfg).profiles


def weekday_lag_summary(spark: SparkSession, data_dir: str, cfg: ForecastConfig | None = None) -> DataFrame:
    return behaviour.weekday_lag_summary(_ctx(spark, data_dir, cfg).ledger)


def payment_ladder(spark: SparkSession, data_dir: str, cfg: ForecastConfig | None = None) -> DataFrame:
    return _ctx(spark, data_dir, cfg).ladders


def ladder_relative_thinning(
    spark: SparkSession, data_dir: str, cfg: ForecastConfig | None = None, percent: float = 0.2
) -> DataFrame:
    return receivables.relative_ladder(_ctx(spark, data_dir, cfg).customer_statistics, percent)


def trailing_lag(spark: SparkSession, data_dir: str, cfg: ForecastConfig | None = None) -> DataFrame:
    return _ctx(spark, data_dir, cfg).trailing_lag


def billing_day(spark: SparkSession, data_dir: str, cfg: ForecastConfig | None = None) -> DataFrame:
    return _ctx(spark, data_dir, cfg).billing_day


def customer_payment_behaviour(spark: SparkSession, data_dir: str, cfg: ForecastConfig | None = None) -> DataFrame:
    c = _ctx(spark, data_dir, cfg)
    return behaviour.customer_payment_behaviour(c.ledger, c.cfg.previous_month_end, c.cfg.trailing_days)


def payment_survival_curve(spark: SparkSession, data_dir: str, cfg: ForecastConfig | None = None) -> DataFrame:
    """Share of each customer's invoices still unpaid after so many days, open ones counted too."""
    c = _ctx(spark, data_dir, cfg)
    return survival.payment_survival_curve(c.ledger, c.cfg.cutoff)


def pooled_customer_lag(spark: SparkSession, data_dir: str, cfg: ForecastConfig | None = None) -> DataFrame:
    """Expected days-to-pay, drawn towards the company's mean the less history a customer has."""
    c = _ctx(spark, data_dir, cfg)
    return pooling.pooled_customer_lag(c.ledger, c.history)


def pooled_lag_backtest(spark: SparkSession, data_dir: str, cfg: ForecastConfig | None = None) -> DataFrame:
    """Errors of the pooled lag and of plainer predictions, replayed 13 weeks before the cutoff."""
    c = _ctx(spark, data_dir, cfg)
    back = dt.timedelta(days=backtest.DEFAULT_LOOKBACK_DAYS)
    return pooling.pooled_lag_backtest(c.ledger, c.cfg.history_start - back, c.cfg.cutoff - back)


def rolling_lag_statistics(
    spark: SparkSession,
    data_dir: str,
    cfg: ForecastConfig | None = None,
    spans: tuple[int, ...] = (3, 6, 12),
    first_month: dt.date = dt.date(2022, 7, 1),
) -> DataFrame:
    """Lag statistics per customer for 3, 6 and 12 months up to every month since ``first_month``."""
    c = _ctx(spark, data_dir, cfg)
    path = run_folder(spark, "lag-blocks")
    lag_windows.write_lag_blocks(c.ledger, path)
    months = range(lag_windows.month_number(first_month), lag_windows.month_number(c.cfg.cutoff) + 1)
    windows = [(dt.date(m // 12, m % 12 + 1, 1), n) for m in months for n in spans]
    return lag_windows.window_lag_statistics(spark, path, windows)


# Calendar ----------------------------------------------------------------------------
def business_calendar(spark: SparkSession, data_dir: str, cfg: ForecastConfig | None = None) -> DataFrame:
    return _ctx(spark, data_dir, cfg).calendar.drop("next_business_date")


def us_holiday_dates(
    spark: SparkSession, data_dir: str, cfg: ForecastConfig | None = None, years: tuple[int, int] = (2023, 2027)
) -> DataFrame:
    c = _ctx(spark, data_dir, cfg)
    generated = calendar.us_federal_holidays(spark, *years)
    return calendar.merge_holiday_lists(generated, c.holiday_list)


def holiday_flag(spark: SparkSession, data_dir: str, cfg: ForecastConfig | None = None) -> DataFrame:
    c = _ctx(spark, data_dir, cfg)
    return quality.holiday_flag(c.ledger, c.holidays)


# Open receivables ------------------------------------------------------------------
def snap_due_dates(spark: SparkSession, data_dir: str, cfg: ForecastConfig | None = None) -> DataFrame:
    c = _ctx(spark, data_dir, cfg)
    return receivables.snap_due_dates(c.open_ledger, c.profile_numbers, c.business_days, c.cfg)


def due_date_fallback(spark: SparkSession, data_dir: str, cfg: ForecastConfig | None = None) -> DataFrame:
    c = _ctx(spark, data_dir, cfg)
    return receivables.due_date_fallback(c.open_ledger, c.profile_numbers, c.business_days, c.cfg)


def date_open_invoices(spark: SparkSession, data_dir: str, cfg: ForecastConfig | None = None) -> DataFrame:
    c = _ctx(spark, data_dir, cfg)
    dated = receivables.date_open_invoices(c.open_ledger, c.ladders, c.profile_numbers, c.business_days, c.cfg)
    return dated.select(
        "ref_nbr", "company", "company_id", "cust_id", "customer_name", "doc_date", "amount", "predicted_date"
    )


def rung_candidate_dates(spark: SparkSession, data_dir: str, cfg: ForecastConfig | None = None) -> DataFrame:
    c = _ctx(spark, data_dir, cfg)
    return receivables.rung_candidate_dates(c.open_ledger, c.ladders, c.profile_numbers, c.business_days, c.cfg)


def receivables_detail(spark: SparkSession, data_dir: str, cfg: ForecastConfig | None = None) -> DataFrame:
    return _ctx(spark, data_dir, cfg).detail


def receivables_dashboard(spark: SparkSession, data_dir: str, cfg: ForecastConfig | None = None) -> DataFrame:
    return receivables.receivables_dashboard(_ctx(spark, data_dir, cfg).detail)


def receivables_report(spark: SparkSession, data_dir: str, cfg: ForecastConfig | None = None) -> DataFrame:
    """Expected open-invoice cash per week after the cutoff."""
    return receivables.weekly_receivables(_ctx(spark, data_dir, cfg).detail)


def weekly_receivables_by_owner(spark: SparkSession, data_dir: str, cfg: ForecastConfig | None = None) -> DataFrame:
    return receivables.weekly_receivables_by_owner(_ctx(spark, data_dir, cfg).detail)


def weekday_cash_matrix(spark: SparkSession, data_dir: str, cfg: ForecastConfig | None = None) -> DataFrame:
    return receivables.weekday_cash_matrix(_ctx(spark, data_dir, cfg).detail)


def final_weekend_roll(spark: SparkSession, data_dir: str, cfg: ForecastConfig | None = None) -> DataFrame:
    c = _ctx(spark, data_dir, cfg)
    return receivables.final_weekend_roll(c.detail, c.cfg)


def cash_reconciliation(spark: SparkSession, data_dir: str, cfg: ForecastConfig | None = None) -> DataFrame:
    c = _ctx(spark, data_dir, cfg)
    return receivables.cash_reconciliation(c.ledger, c.ladders, c.profile_numbers, c.business_days, c.cfg)


def cutoff_sweep_receivables(
    spark: SparkSession,
    data_dir: str,
    cfg: ForecastConfig | None = None,
    first: dt.date = dt.date(2024, 5, 26),
    last: dt.date = dt.date(2024, 7, 28),
) -> DataFrame:
    c = _ctx(spark, data_dir, cfg)
    cutoffs = receivables.sunday_cutoffs(first, last)
    return receivables.cutoff_sweep(c.ledger, c.ladders, c.profile_numbers, c.business_days, c.cfg, cutoffs)


def cutoff_window_dating(spark: SparkSession, data_dir: str, cfg: ForecastConfig | None = None) -> DataFrame:
    c = _ctx(spark, data_dir, cfg)
    return receivables.cutoff_window_dating(c.open_ledger, c.ladders, c.profile_numbers, c.business_days, c.cfg)


def extended_ladder_dating(spark: SparkSession, data_dir: str, cfg: ForecastConfig | None = None) -> DataFrame:
    c = _ctx(spark, data_dir, cfg)
    return receivables.extended_ladder_dating(
        c.open_ledger, c.customer_statistics, c.profile_numbers, c.business_days, c.cfg
    )


def grain_fallback_dating(spark: SparkSession, data_dir: str, cfg: ForecastConfig | None = None) -> DataFrame:
    c = _ctx(spark, data_dir, cfg)
    grains = {g: statistics.GRAINS[g] for g in ("company,cust_id", "company_id", "company")}
    stats = statistics.lag_statistics(c.history, grains=grains)
    return receivables.grain_fallback_dating(c.open_ledger, stats, c.profile_numbers, c.business_days, c.cfg)


def forward_business_day_shift(spark: SparkSession, data_dir: str, cfg: ForecastConfig | None = None) -> DataFrame:
    c = _ctx(spark, data_dir, cfg)
    return receivables.forward_business_day_shift(c.open_ledger, c.customer_statistics, c.business_days, c.cfg)


def local_calendar_forecast(spark: SparkSession, data_dir: str, cfg: ForecastConfig | None = None) -> DataFrame:
    """Weekly open-invoice cash per selling company, dated on its own country's business days."""
    c = _ctx(spark, data_dir, cfg)
    return receivables.local_calendar_forecast(
        c.open_ledger, c.ladders, c.profile_numbers, c.business_days, c.company_business_days, c.cfg
    )


def receivables_aging_buckets(spark: SparkSession, data_dir: str, cfg: ForecastConfig | None = None) -> DataFrame:
    """Open receivables per company and age band at the cutoff."""
    c = _ctx(spark, data_dir, cfg)
    return receivables.aging_buckets(c.ledger, c.cfg)


def lag_model_backtest(spark: SparkSession, data_dir: str, cfg: ForecastConfig | None = None) -> DataFrame:
    """Accuracy of the open-invoice model, replayed at an earlier cutoff."""
    return backtest.lag_model_backtest(_ctx(spark, data_dir, cfg))


def backtest_by_customer(spark: SparkSession, data_dir: str, cfg: ForecastConfig | None = None) -> DataFrame:
    """Error of the open-invoice model per customer and ladder rung, replayed at an earlier cutoff."""
    return backtest.backtest_by_customer(_ctx(spark, data_dir, cfg))


def payment_chance(spark: SparkSession, data_dir: str, cfg: ForecastConfig | None = None) -> DataFrame:
    """How likely open invoices are to be paid within four weeks, with a test on an earlier date."""
    return backtest.payment_chance(_ctx(spark, data_dir, cfg))


def payment_chance_errors(spark: SparkSession, data_dir: str, cfg: ForecastConfig | None = None) -> DataFrame:
    """Test error of the payment chances next to that of the plain share of paid invoices."""
    return chance_errors(backtest.payment_chance(_ctx(spark, data_dir, cfg)))


def receivables_rollforward(spark: SparkSession, data_dir: str, cfg: ForecastConfig | None = None) -> DataFrame:
    """Each month's change in open receivables per company, from opening to closing balance."""
    return rollforward.receivables_rollforward(_ctx(spark, data_dir, cfg).ledger_versions)


# Plan to cash ----------------------------------------------------------------------
def normalise_plan(spark: SparkSession, data_dir: str, cfg: ForecastConfig | None = None) -> DataFrame:
    return _ctx(spark, data_dir, cfg).plan


def normalise_mapping(spark: SparkSession, data_dir: str, cfg: ForecastConfig | None = None) -> DataFrame:
    return _ctx(spark, data_dir, cfg).mapping


def plan_enrichment(spark: SparkSession, data_dir: str, cfg: ForecastConfig | None = None) -> DataFrame:
    return _ctx(spark, data_dir, cfg).enriched_plan


def plan_months(spark: SparkSession, data_dir: str, cfg: ForecastConfig | None = None) -> DataFrame:
    m = _ctx(spark, data_dir, cfg).plan_months
    return m.select(
        "unique_id", "bfc", "sfc", "billing_customer_id", "billing_name", "cust_id", "customer_name",
        "month_offset", "month_label", "amount",
    )


def invoice_schedule(spark: SparkSession, data_dir: str, cfg: ForecastConfig | None = None) -> DataFrame:
    return _ctx(spark, data_dir, cfg).schedule


def forecast_records(spark: SparkSession, data_dir: str, cfg: ForecastConfig | None = None) -> DataFrame:
    return _ctx(spark, data_dir, cfg).records


def plan_to_cash_report(spark: SparkSession, data_dir: str, cfg: ForecastConfig | None = None) -> DataFrame:
    """Expected weekly cash from invoices not yet issued."""
    return plan.weekly_plan_cash(_ctx(spark, data_dir, cfg).records)


def extra_plan_filters(spark: SparkSession, data_dir: str, cfg: ForecastConfig | None = None) -> DataFrame:
    c = _ctx(spark, data_dir, cfg)
    return plan.strict_forecast_records(c.schedule, c.ledger, c.cfg)


def mapping_duplicate_keys(spark: SparkSession, data_dir: str, cfg: ForecastConfig | None = None) -> DataFrame:
    c = _ctx(spark, data_dir, cfg)
    return plan.mapping_duplicate_keys(c.plan, c.mapping)


def unmapped_plan_rows(spark: SparkSession, data_dir: str, cfg: ForecastConfig | None = None) -> DataFrame:
    c = _ctx(spark, data_dir, cfg)
    return plan.unmapped_plan_rows(c.plan, c.mapping, c.cfg)


def plan_name_matching(spark: SparkSession, data_dir: str, cfg: ForecastConfig | None = None) -> DataFrame:
    """Ledger customers with a similar name for plan lines that match no mapping row."""
    c = _ctx(spark, data_dir, cfg)
    return name_matching.match_plan_names(plan.unmapped_plan_rows(c.plan, c.mapping, c.cfg), c.ledger)


def plan_enrichment_audit(spark: SparkSession, data_dir: str, cfg: ForecastConfig | None = None) -> DataFrame:
    c = _ctx(spark, data_dir, cfg)
    return plan.plan_enrichment_audit(c.plan, c.mapping, c.habits, c.cfg)


def plan_reconciliation(spark: SparkSession, data_dir: str, cfg: ForecastConfig | None = None) -> DataFrame:
    c = _ctx(spark, data_dir, cfg)
    return plan.plan_reconciliation(c.raw_plan, c.schedule, c.records, c.cfg)


def forecast_dashboard(spark: SparkSession, data_dir: str, cfg: ForecastConfig | None = None) -> DataFrame:
    c = _ctx(spark, data_dir, cfg)
    return plan.forecast_dashboard(c.records, c.owners)


# Both sources -----------------------------------------------------------------------
def combined_dashboard(spark: SparkSession, data_dir: str, cfg: ForecastConfig | None = None) -> DataFrame:
    c = _ctx(spark, data_dir, cfg)
    ar = receivables.receivables_dashboard(c.detail)
    fc = plan.forecast_dashboard(c.records, c.owners)
    return ar.unionByName(fc).select(*DASHBOARD_COLUMNS)


def cash_forecast_run(spark: SparkSession, data_dir: str, cfg: ForecastConfig | None = None) -> DataFrame:
    """Weekly cash from open invoices and from planned invoices, one row per (source, week)."""
    return _ctx(spark, data_dir, cfg).weekly_cash


def daily_cash_outlook(spark: SparkSession, data_dir: str, cfg: ForecastConfig | None = None) -> DataFrame:
    """Expected cash per calendar day from both sources, side by side."""
    c = _ctx(spark, data_dir, cfg)
    zero = F.lit(0).cast("decimal(18,2)")
    ar = c.detail.filter(F.col("final_date").isNotNull()).select(
        F.col("final_date").alias("cash_date"), F.col("amount").alias("r"), zero.alias("p")
    )
    pl = c.records.select(F.col("pay_date").alias("cash_date"), zero.alias("r"), F.col("amount").alias("p"))
    return (
        ar.unionByName(pl)
        .groupBy("cash_date")
        .agg(
            F.sum("r").cast("decimal(18,2)").alias("receivables_amount"),
            F.sum("p").cast("decimal(18,2)").alias("plan_amount"),
        )
    )


# Ledger quality ---------------------------------------------------------------------
def ledger_quarantine(spark: SparkSession, data_dir: str, cfg: ForecastConfig | None = None) -> DataFrame:
    return quality.ledger_quarantine(_ctx(spark, data_dir, cfg).raw_ledger)


def ledger_quality_profile(spark: SparkSession, data_dir: str, cfg: ForecastConfig | None = None) -> DataFrame:
    c = _ctx(spark, data_dir, cfg)
    return quality.ledger_quality_profile(c.raw_ledger, c.ledger)


def duplicate_ledger_rows(spark: SparkSession, data_dir: str, cfg: ForecastConfig | None = None) -> DataFrame:
    return quality.duplicate_ledger_rows(_ctx(spark, data_dir, cfg).raw_ledger)


def dso_mismatch(spark: SparkSession, data_dir: str, cfg: ForecastConfig | None = None) -> DataFrame:
    return quality.dso_mismatch(_ctx(spark, data_dir, cfg).ledger)


def customer_key_conflicts(spark: SparkSession, data_dir: str, cfg: ForecastConfig | None = None) -> DataFrame:
    return quality.customer_key_conflicts(_ctx(spark, data_dir, cfg).ledger)


def ledger_snapshot_merge(spark: SparkSession, data_dir: str, cfg: ForecastConfig | None = None) -> DataFrame:
    """Current ledger: the latest version of every line across extracts."""
    return snapshot.latest_lines(_ctx(spark, data_dir, cfg).raw_ledger)


def current_ledger_lines(spark: SparkSession, data_dir: str, cfg: ForecastConfig | None = None) -> DataFrame:
    """Current version of every line of the change feed: what arrived before the cutoff's month, then the rest merged in."""
    c = _ctx(spark, data_dir, cfg)
    earlier = F.coalesce(utc_date(F.col("extracted_at")) < F.lit(c.cfg.month_start), F.lit(True))
    path = run_folder(spark, "current-lines")
    snapshot.merge_into_buckets(c.ledger_versions.where(earlier), path, "line_id")
    return snapshot.merge_into_buckets(c.ledger_versions.where(~earlier), path, "line_id")


# Scenarios -----------------------------------------------------------------------------
def ladder_parameter_sweep(spark: SparkSession, data_dir: str, cfg: ForecastConfig | None = None) -> DataFrame:
    """Weekly open-invoice cash for a grid of ladder gaps and lead days."""
    c = _ctx(spark, data_dir, cfg)
    return scenarios.ladder_parameter_sweep(c.open_ledger, c.customer_statistics, c.profile_numbers, c.business_days, c.cfg)


def cash_range_forecast(spark: SparkSession, data_dir: str, cfg: ForecastConfig | None = None) -> DataFrame:
    """Weekly open-invoice cash as an expected amount with its spread."""
    c = _ctx(spark, data_dir, cfg)
    return scenarios.cash_range_forecast(c.open_ledger, c.history, c.cfg)


def weekly_cash_quantiles(spark: SparkSession, data_dir: str, cfg: ForecastConfig | None = None) -> DataFrame:
    """Open-invoice cash that each week stays below with a chance of 5, 25, 50, 75 and 95 percent."""
    c = _ctx(spark, data_dir, cfg)
    return cash_quantiles.weekly_cash_quantiles(c.open_ledger, c.history, c.cfg)


def credit_adjusted_forecast(spark: SparkSession, data_dir: str, cfg: ForecastConfig | None = None) -> DataFrame:
    """Weekly open-invoice cash after customers deduct their open credits."""
    c = _ctx(spark, data_dir, cfg)
    # Cleaning drops amounts that are not positive, so credits are cleaned with their sign reversed.
    credits = ledger.clean_ledger(c.raw_ledger_where(F.col("amount") < 0).withColumn("amount", -F.col("amount")))
    return scenarios.credit_adjusted_forecast(c.detail, ledger.open_rows(credits))


def forecast_change_bridge(
    spark: SparkSession,
    data_dir: str,
    cfg: ForecastConfig | None = None,
    first: dt.date = dt.date(2024, 7, 21),
    second: dt.date = dt.date(2024, 7, 28),
) -> DataFrame:
    """What changed expected weekly cash between two forecasts."""
    return bridge.forecast_change_bridge(_ctx(spark, data_dir, cfg), first, second)


def plan_billing_gap(spark: SparkSession, data_dir: str, cfg: ForecastConfig | None = None) -> DataFrame:
    """Revenue planned for the cutoff month that is missing from invoices and forecast."""
    c = _ctx(spark, data_dir, cfg)
    return plan.plan_billing_gap(c.enriched_plan, c.ledger, c.records, c.cfg)
