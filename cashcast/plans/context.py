"""Lazily built frames of one forecasting run.

``ForecastContext`` reads the inputs of a run and derives the shared
intermediate tables (cleaned ledger, statistics, ladders, weekday profiles,
calendar, plan schedule) on first use. Everything stays a lazy DataFrame
until an action runs, so Catalyst sees each query as one plan and prunes
what it does not need.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashcast.config import ForecastConfig
from cashcast.functions.business_days import BusinessDays, CalendarChoice
from cashcast.functions.dates import SERIAL_EPOCH, serial_of, serial_on_or_after
from cashcast.operators import behaviour, calendar, ledger, plan, receivables, statistics
from cashcast.sources import readers, schemas


@dataclass(frozen=True)
class InputPaths:
    ledger: str
    revenue_plan: str | None = None
    customer_map: str | None = None
    owner_map: str | None = None
    holiday_calendar: str | None = None
    ledger_versions: str | None = None
    company_holidays: str | None = None

    @classmethod
    def in_folder(cls, folder: str, suffix: str = ".parquet") -> "InputPaths":
        def p(name: str) -> str:
            return os.path.join(folder, name + suffix)

        names = ("ledger", "revenue_plan", "customer_map", "owner_map", "holiday_calendar", "ledger_versions", "company_holidays")
        return cls(*map(p, names))


# Business-day lookups already built in this process, keyed by the holiday
# file (path, modification time and length) and the kinds of holidays, so
# that runs over the same holiday list do not rebuild the calendar.
_LOOKUPS: dict[tuple, BusinessDays] = {}


def _calendar_key(spark: SparkSession, path: str | None, cfg: ForecastConfig) -> tuple | None:
    if not path:
        return None
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    status = fs.getContentSummary(hpath)
    stamp = fs.getFileStatus(hpath).getModificationTime()
    return (hpath.toString(), stamp, status.getLength(), cfg.holiday_kinds)


class ForecastContext:
    """One run over the tables at ``paths``; a ledger or plan can also be given as a frame.

    Without a holiday list, United States federal holidays are generated for all
    years that the run's dates reach.
    """

    def __init__(
        self,
        spark: SparkSession,
        paths: InputPaths,
        cfg: ForecastConfig | None = None,
        raw_ledger: DataFrame | None = None,
        raw_plan: DataFrame | None = None,
    ):
        self.spark = spark
        self.paths = paths
        self.cfg = cfg or ForecastConfig()
        if raw_ledger is not None:
            self.__dict__["raw_ledger"] = raw_ledger
        if raw_plan is not None:
            self.__dict__["raw_plan"] = readers.conform_plan(raw_plan, self.cfg.month_columns)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, cfg: ForecastConfig | None = None) -> "ForecastContext":
        return cls(spark, InputPaths.in_folder(folder), cfg)

    # Inputs -----------------------------------------------------------------
    @cached_property
    def raw_ledger(self) -> DataFrame:
        return readers.conform(self.stored_ledger, schemas.LEDGER, schemas.LEDGER_CSV_NAMES)

    @cached_property
    def stored_ledger(self) -> DataFrame:
        """The ledger file as stored, read once per context."""
        return readers.load_raw(self.spark, self.paths.ledger)

    def raw_ledger_where(self, cond) -> DataFrame:
        """Raw ledger rows passing ``cond``, tested at the scan when possible."""
        if "raw_ledger" in self.__dict__:
            return self.raw_ledger.filter(cond)
        return readers.conform_where(self.stored_ledger, schemas.LEDGER, schemas.LEDGER_CSV_NAMES, cond)

    @cached_property
    def ledger(self) -> DataFrame:
        return ledger.clean_ledger(self.raw_ledger)

    @cached_property
    def open_ledger(self) -> DataFrame:
        """Cleaned open rows that can be within the forecasting window.

        The status and earliest invoice date are tested on the raw columns,
        where parquet can skip whole row groups; cleaning is row by row, so
        filtering first gives the same rows as filtering the cleaned ledger.
        """
        earliest = self.cfg.cutoff - dt.timedelta(days=self.cfg.max_age_days)
        raw = self.raw_ledger_where(
            (F.col("status") == ledger.OPEN) & serial_on_or_after(F.col("doc_date"), earliest)
        )
        return ledger.clean_ledger(raw)

    @cached_property
    def ledger_versions(self) -> DataFrame:
        """Every delivered version of the ledger's lines, with the source system's line_id."""
        return readers.read_ledger(self.spark, self.paths.ledger_versions)

    @cached_property
    def raw_plan(self) -> DataFrame:
        return readers.read_revenue_plan(self.spark, self.paths.revenue_plan, months=self.cfg.month_columns)

    @cached_property
    def raw_mapping(self) -> DataFrame:
        return readers.read_customer_map(self.spark, self.paths.customer_map)

    @cached_property
    def owners(self) -> DataFrame:
        return readers.read_owner_map(self.spark, self.paths.owner_map)

    @cached_property
    def holiday_list(self) -> DataFrame:
        return readers.read_holiday_calendar(self.spark, self.paths.holiday_calendar)

    # Calendar ---------------------------------------------------------------
    @cached_property
    def holidays(self) -> DataFrame:
        if self.paths.holiday_calendar is None:
            return calendar.us_federal_holidays(self.spark, *self.years).select("holiday_date").distinct()
        return calendar.holiday_dates(self.holiday_list, self.cfg.holiday_kinds)

    @cached_property
    def years(self) -> tuple[int, int]:
        """First and last year that an expected payment may fall in, with one more on either side.

        Found from the invoices that are dated, the plan's months and the longest payment lag.
        """
        cfg = self.cfg
        earliest = cfg.cutoff - dt.timedelta(days=cfg.max_age_days)
        serial = F.greatest("doc_date", "due_date")
        waiting = (F.col("status") == ledger.OPEN) & serial_on_or_after(F.col("doc_date"), earliest)
        lag = F.when(F.col("status") == ledger.SETTLED, F.col("dso_days"))
        found = self.raw_ledger.agg(F.max(F.when(waiting, serial)).alias("last"), F.max(lag).alias("lag")).first()
        plan_end = serial_of(cfg.cutoff) + 31 * (len(cfg.month_columns) + 1)
        longest = max(found["lag"] or 0.0, cfg.default_lag)
        last = max(found["last"] or 0.0, plan_end) + longest
        return earliest.year - 1, (SERIAL_EPOCH + dt.timedelta(days=last)).year + 1

    @cached_property
    def calendar(self) -> DataFrame:
        return calendar.business_calendar(self.spark, self.holidays, self.cfg.calendar_start, self.cfg.calendar_end)

    @cached_property
    def business_days(self) -> BusinessDays:
        key = _calendar_key(self.spark, self.paths.holiday_calendar, self.cfg)
        if key is not None and key in _LOOKUPS:
            return _LOOKUPS[key]
        # Every holiday lies within the span, so outside it only weekends close a day.
        pad = dt.timedelta(days=31)
        days = self.holidays.agg(F.min("holiday_date"), F.max("holiday_date")).first()
        first, last = (d or self.cfg.cutoff for d in days)
        wide = calendar.business_calendar(self.spark, self.holidays, first - pad, last + pad)
        lookup = BusinessDays.from_calendar(wide)
        if key is not None:
            _LOOKUPS[key] = lookup
        return lookup

    @cached_property
    def company_business_days(self) -> CalendarChoice:
        """Business days by the holidays of each row's company_id; those without a list keep the usual ones.

        Lists are kept by hand, so there are few. One calendar is built for each.
        """
        listed = readers.load_raw(self.spark, self.paths.company_holidays)
        day = F.when(F.col("kind").isin("public", "observed"), F.col("holiday_date"))
        lists = listed.groupBy(F.upper("company_id").alias("company_id")).agg(F.collect_set(day).alias("days")).collect()
        usual = [r.holiday_date for r in self.holidays.collect()]
        own = {r.company_id: r.days for r in lists if r.company_id is not None}
        pad = dt.timedelta(days=31)
        every = [d for days in (usual, *own.values()) for d in days] or [self.cfg.cutoff]
        span = min(every) - pad, max(every) + pad

        def build(days: list[dt.date]) -> BusinessDays:
            holidays = self.spark.createDataFrame([(d,) for d in days], "holiday_date date")
            return BusinessDays.from_calendar(calendar.business_calendar(self.spark, holidays, *span))

        numbers = F.lit(0)
        for i, company in enumerate(own, 1):
            numbers = F.when(F.col("company_id") == company, i).otherwise(numbers)
        return CalendarChoice.of([build(usual), *map(build, own.values())], numbers)

    # Customer habits ----------------------------------------------------------
    @cached_property
    def history(self) -> DataFrame:
        raw = self.raw_ledger_where(
            (F.col("status") == ledger.SETTLED) & serial_on_or_after(F.col("collection_date"), self.cfg.history_start)
        )
        return statistics.history_rows(ledger.clean_ledger(raw), self.cfg.history_start)

    @cached_property
    def statistics(self) -> DataFrame:
        return statistics.lag_statistics(self.history)

    @cached_property
    def customer_statistics(self) -> DataFrame:
        return statistics.customer_statistics(self.history)

    @cached_property
    def ladders(self) -> DataFrame:
        return receivables.payment_ladder(self.customer_statistics, self.cfg.ladder_gap_days)

    @cached_property
    def profiles(self) -> DataFrame:
        return behaviour.weekday_profile(self.ledger)

    @cached_property
    def profile_numbers(self) -> DataFrame:
        return behaviour.profile_numbers(self.profiles)

    @cached_property
    def habits(self) -> DataFrame:
        return behaviour.payment_habits(self.ledger, self.cfg.previous_month_end, self.cfg.trailing_days)

    @cached_property
    def trailing_lag(self) -> DataFrame:
        return behaviour.trailing_lag(self.ledger, self.cfg.trailing_days, self.habits)

    @cached_property
    def billing_day(self) -> DataFrame:
        return behaviour.billing_day(self.ledger, self.cfg.previous_month_end, self.cfg.trailing_days, self.habits)

    # Receivables --------------------------------------------------------------
    @cached_property
    def detail(self) -> DataFrame:
        return receivables.receivables_detail(
            self.open_ledger, self.ladders, self.profile_numbers, self.business_days, self.cfg
        )

    # Plan -----------------------------------------------------------------------
    @cached_property
    def plan(self) -> DataFrame:
        return plan.normalise_plan(self.raw_plan, self.cfg)

    @cached_property
    def mapping(self) -> DataFrame:
        return plan.normalise_mapping(self.raw_mapping)

    @cached_property
    def enriched_plan(self) -> DataFrame:
        return plan.plan_enrichment(self.plan, self.mapping, self.habits, self.cfg)

    @cached_property
    def plan_months(self) -> DataFrame:
        return plan.plan_months(self.enriched_plan, self.cfg)

    @cached_property
    def schedule(self) -> DataFrame:
        return plan.invoice_schedule(self.plan_months, self.profile_numbers, self.business_days, self.cfg)

    @cached_property
    def records(self) -> DataFrame:
        return plan.forecast_records(self.schedule, self.cfg)

    # Both sources ---------------------------------------------------------------
    @cached_property
    def weekly_cash(self) -> DataFrame:
        """Weekly cash from open invoices and from planned invoices, one row per (source, week)."""
        ar = receivables.weekly_receivables_with_dates(self.detail).select(
            F.lit("receivables").alias("source"), "week", "amount", "earliest_date"
        )
        pl = plan.weekly_plan_cash(self.records).select(
            F.lit("plan").alias("source"), "week", "amount", F.col("earliest_pay_date").alias("earliest_date")
        )
        return ar.unionByName(pl)
