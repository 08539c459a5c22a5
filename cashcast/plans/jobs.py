"""End-to-end jobs that write their outputs.

Outputs of a run land under ``<root>/<output>/run_id=<run_id>``. Rerunning a
run id overwrites its outputs, so outputs are never duplicated. Later steps
read earlier outputs back from storage instead of recomputing them: that
cuts the lineage, so a lost executor costs a re-read rather than a replay
of the whole run. A run is marked complete only after all outputs exist;
a stopped run can resume after the outputs it recorded as written.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashcast.config import ForecastConfig
from cashcast.operators import behaviour, calendar, ledger, plan, quality, receivables, statistics
from cashcast.plans.context import ForecastContext, InputPaths
from cashcast.sources import readers
from cashcast.sources.sinks import output_path, record_run, recorded_run, write_output


@dataclass
class RunWriter:
    spark: SparkSession
    root: str
    run_id: str
    inputs: str = ""
    #: Outputs of this run that exist already: those that a stopped attempt left, then its own.
    written: list[str] = field(default_factory=list)

    def write(self, df: DataFrame, name: str, fmt: str = "parquet", partition_by=None) -> DataFrame:
        """Write an output of the run and return it read back from storage.

        An output already written in this run is not written again: later
        steps may be reading it lazily, and overwriting it would pull the
        files from under them.
        """
        if name in self.written:
            path = self.path(name)
        else:
            path = write_output(df, self.root, name, self.run_id, fmt=fmt, partition_by=partition_by)
            self.written.append(name)
            record_run(self.spark, self.root, self.run_id, self.inputs, self.written, complete=False)
        reader = self.spark.read.option("header", True) if fmt == "csv" else self.spark.read
        return reader.format(fmt).load(path)

    def path(self, name: str) -> str:
        return output_path(self.root, name, self.run_id)


def input_state(spark: SparkSession, paths: InputPaths, cfg: ForecastConfig) -> str:
    """Text that changes whenever an input file or a parameter of a run does."""
    files = []
    for path in filter(None, (paths.ledger, paths.revenue_plan, paths.customer_map, paths.owner_map, paths.holiday_calendar)):
        stored = readers.load_raw(spark, path).select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
        files += sorted(map(str, stored.distinct().collect()))
    return hashlib.sha256(repr((cfg, files)).encode()).hexdigest()


def calendar_job(ctx: ForecastContext, out: RunWriter, years: tuple[int, int] | None = None) -> DataFrame:
    """Write the business calendar and the merged holiday list for reuse by later jobs."""
    first, last = years or (ctx.cfg.calendar_start.year, ctx.cfg.calendar_end.year)
    generated = calendar.us_federal_holidays(ctx.spark, first, last)
    out.write(calendar.merge_holiday_lists(generated, ctx.holiday_list), "holiday_dates")
    return out.write(ctx.calendar, "business_calendar")


def ledger_checks_job(ctx: ForecastContext, out: RunWriter) -> DataFrame:
    """Write rows the forecast drops or misreads, with reasons, and the quality profile."""
    out.write(quality.ledger_quarantine(ctx.raw_ledger), "ledger_quarantine")
    return out.write(quality.ledger_quality_profile(ctx.raw_ledger, ctx.ledger), "ledger_quality_profile")


def dashboards_job(ctx: ForecastContext, out: RunWriter, detail: DataFrame, records: DataFrame) -> DataFrame:
    """Write the plan dashboard and one dashboard of both sources."""
    fc = out.write(plan.forecast_dashboard(records, ctx.owners), "forecast_dashboard")
    ar = receivables.receivables_dashboard(detail)
    return out.write(ar.unionByName(fc).select(*receivables.DASHBOARD_COLUMNS), "combined_dashboard")


def prepare_inputs_job(ctx: ForecastContext, out: RunWriter) -> ForecastContext:
    """Write cleaned ledger, normalised plan and mapping and weekday shares.

    The cleaned ledger is partitioned by status, so later steps that need
    only open or only settled rows read only that partition. Returns a
    context whose inputs are the written tables.
    """
    cleaned = out.write(ctx.ledger, "clean_ledger", partition_by=["status"])
    # Reading a partitioned table moves status; further input columns stay after the known ones.
    cleaned = cleaned.select(*ledger.CLEAN_COLUMNS, *(c for c in cleaned.columns if c not in ledger.CLEAN_COLUMNS))
    cfg = ctx.cfg
    ready = ForecastContext(ctx.spark, ctx.paths, cfg)
    ready.__dict__["ledger"] = cleaned
    earliest = cfg.cutoff - dt.timedelta(days=cfg.max_age_days)
    ready.__dict__["open_ledger"] = cleaned.filter(
        (F.col("status") == ledger.OPEN) & (F.col("doc_date") >= F.lit(earliest))
    )
    ready.__dict__["history"] = statistics.history_rows(
        cleaned.filter((F.col("status") == ledger.SETTLED) & (F.col("collection_date") >= F.lit(cfg.history_start))),
        cfg.history_start,
    )
    if ctx.paths.revenue_plan:
        ready.__dict__["plan"] = out.write(ctx.plan, "normalised_plan")
    if ctx.paths.customer_map:
        ready.__dict__["mapping"] = out.write(ctx.mapping, "normalised_mapping")
    shares = out.write(behaviour.weekday_shares(cleaned), "weekday_shares")
    # Both reports snap to weekday profiles; build them once from the written shares.
    ready.__dict__["profile_numbers"] = behaviour.profile_numbers(behaviour.profile_from_counts(shares))
    return ready


def receivables_report_job(ctx: ForecastContext, out: RunWriter) -> DataFrame:
    """Write lag statistics per grain, weekday shares, invoice detail, dashboard and weekly totals.

    Weekday shares already written by the preparation step of the same run
    are kept when resuming.
    """
    out.write(ctx.statistics, "lag_statistics", partition_by=["grain"])
    out.write(behaviour.weekday_shares(ctx.ledger), "weekday_shares")
    detail = out.write(ctx.detail, "receivables_detail")
    out.write(receivables.receivables_dashboard(detail), "receivables_dashboard", fmt="csv")
    return out.write(receivables.weekly_receivables_with_dates(detail), "weekly_receivables")


def plan_to_cash_job(ctx: ForecastContext, out: RunWriter) -> DataFrame:
    """Write trailing lag, billing day, full schedule, forecast records and weekly totals."""
    habits = out.write(ctx.habits, "payment_habits")
    ctx.__dict__["habits"] = habits
    out.write(behaviour.trailing_lag(ctx.ledger, habits=habits), "trailing_lag")
    out.write(behaviour.billing_day(ctx.ledger, ctx.cfg.previous_month_end, habits=habits), "billing_day")
    schedule = out.write(ctx.schedule, "invoice_schedule")
    records = out.write(plan.forecast_records(schedule, ctx.cfg), "forecast_records")
    return out.write(plan.weekly_plan_cash(records), "weekly_plan_cash")


def cash_forecast_run_job(
    spark: SparkSession,
    paths: InputPaths,
    root: str,
    run_id: str,
    cfg: ForecastConfig | None = None,
    resume: bool = False,
) -> DataFrame:
    """One forecasting run: prepare inputs, forecast both sources, write weekly cash.

    Running a run id again replaces its outputs. With ``resume`` a run that
    stopped goes on after its last output, if its input files and parameters
    are still the same; otherwise it starts anew.
    Returns the weekly cash of both sources, read from the run's output.
    """
    out = RunWriter(spark, root, run_id, input_state(spark, paths, cfg or ForecastConfig()))
    earlier = recorded_run(spark, root, run_id) if resume else None
    if earlier and earlier["inputs"] == out.inputs:
        if earlier["complete"]:
            return spark.read.parquet(out.path("weekly_cash"))
        out.written = list(earlier["outputs"])
    # From here on the run is not complete, whatever an earlier attempt was.
    record_run(spark, root, run_id, out.inputs, out.written, complete=False)
    base = ForecastContext(spark, paths, cfg)
    calendar_job(base, out)
    ledger_checks_job(base, out)
    ctx = prepare_inputs_job(base, out)
    ar = receivables_report_job(ctx, out).select(F.lit("receivables").alias("source"), "week", "amount", "earliest_date")
    pl = plan_to_cash_job(ctx, out).select(
        F.lit("plan").alias("source"), "week", "amount", F.col("earliest_pay_date").alias("earliest_date")
    )
    if paths.owner_map:
        dashboards_job(ctx, out, spark.read.parquet(out.path("receivables_detail")), spark.read.parquet(out.path("forecast_records")))
    weekly = out.write(ar.unionByName(pl), "weekly_cash")
    record_run(spark, root, run_id, out.inputs, out.written, complete=True)
    return weekly
