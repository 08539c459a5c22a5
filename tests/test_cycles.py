"""A forecast can be run for any cycle: plan months, holidays and calendar follow the cutoff and the data."""

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from cashcast.config import DEFAULT, ForecastConfig
from cashcast.operators.calendar import us_federal_holidays
from cashcast.plans.context import ForecastContext, InputPaths
from cashcast.sources import schemas
from tests.fixtures import ledger_rows, plan_rows, write_inputs


@pytest.fixture(scope="module")
def paths(spark, tmp_path_factory):
    folder = write_inputs(spark, str(tmp_path_factory.mktemp("cycles")), us_federal_holidays(spark, 2023, 2025))
    return replace(InputPaths.in_folder(folder), holiday_calendar=None)


def test_plan_must_start_with_the_cutoff_month(spark, paths):
    later = dt.date(2025, 2, 23)
    assert ForecastConfig(cutoff=later).month_columns == ("fcst_2025_02", "fcst_2025_03", "fcst_2025_04", "fcst_2025_05")
    assert DEFAULT.with_cutoff(later) == ForecastConfig(cutoff=later)
    with pytest.raises(ValueError, match="must start with that of the cutoff"):
        replace(DEFAULT, cutoff=later)
    with pytest.raises(ValueError, match="fcst_2025_02"):
        _ = ForecastContext(spark, paths, ForecastConfig(cutoff=later)).weekly_cash


def test_holidays_are_generated_for_every_year_reached(spark, paths):
    """With the cutoff on 2027-12-26 an invoice is due on Friday 12-31, when New Year's Day is observed."""
    days = (dt.date(2027, 12, 26) - DEFAULT.cutoff).days
    ledger = spark.createDataFrame(ledger_rows(), schemas.LEDGER)
    ledger = ledger.withColumns({c: F.col(c) + days for c in ("doc_date", "due_date", "collection_date")})
    cfg = ForecastConfig(cutoff=dt.date(2027, 12, 26), history_start=dt.date(2027, 5, 31))
    plan = spark.createDataFrame(plan_rows(), schemas.REVENUE_PLAN).toDF(*schemas.REVENUE_PLAN.names[:5], *cfg.month_columns)
    ctx = ForecastContext(spark, paths, cfg, raw_ledger=ledger, raw_plan=plan)
    assert ctx.years[0] <= 2027 and ctx.years[1] >= 2028
    day = spark.range(1).select(ctx.business_days.next_business(F.lit(dt.date(2027, 12, 31)))).first()[0]
    assert day == dt.date(2028, 1, 3)
    dates = ctx.weekly_cash.select("earliest_date").distinct()
    assert dates.count() > 1
    assert dates.where(ctx.business_days.next_business(F.col("earliest_date")) != F.col("earliest_date")).count() == 0


def test_listed_holidays_far_from_the_cutoff_count(spark, paths):
    far = dt.date(2041, 5, 7)
    ctx = ForecastContext(spark, paths)
    ctx.__dict__["holidays"] = spark.createDataFrame([(far,), (dt.date(2024, 7, 4),)], "holiday_date date")
    moved = spark.range(1).select(*(ctx.business_days.adjust(F.lit(d)) for d in (far, dt.date(2041, 5, 8), dt.date(2060, 1, 1)))).first()
    assert tuple(moved) == (dt.date(2041, 5, 8), dt.date(2041, 5, 8), dt.date(2060, 1, 1))
