"""The small worked example: hand-derived statistics, dates and weekly cash."""

import datetime as dt
from dataclasses import replace
from decimal import Decimal

import pytest

from pyspark.sql import functions as F

from cashcast.config import DEFAULT
from cashcast.operators import plan, quality, receivables
from cashcast.operators.calendar import us_federal_holidays
from cashcast.plans import catalog
from tests.fixtures import write_inputs

D = dt.date


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    holidays = us_federal_holidays(spark, 2023, 2025)
    return write_inputs(spark, str(tmp_path_factory.mktemp("worked")), holidays)


def test_clean_ledger_drops_non_positive_and_upper_cases(spark, folder):
    rows = catalog.clean_ledger(spark, folder).collect()
    assert len(rows) == 10
    assert {r.cust_id for r in rows} == {"C1", "C2"}
    r = [r for r in rows if r.ref_nbr == "H1"][0]
    assert r.doc_date == D(2024, 2, 15) and r.collection_date == D(2024, 3, 6)
    assert r.collection_weekday == "Wednesday" and r.derived_lag == 20 and r.payment_terms == 30


def test_statistics_of_c1(spark, folder):
    s = [r for r in catalog.lag_statistics(spark, folder).collect() if r.grain == "company,cust_id"]
    assert len(s) == 1
    r = s[0]
    assert (r.company, r.cust_id, r.company_id, r.customer_name) == ("CO", "C1", None, None)
    expect = dict(mean=40, median=30, variance=462.5, count=5, min=20, max=75, mode=30, p30=30, p60=36,
                  p70=42, p80=51, p90=63, p100=75, iqr=15, range=55)
    for k, v in expect.items():
        assert r[k] == pytest.approx(v), k
    assert r.stddev == pytest.approx(21.505813, abs=1e-6)


def test_five_grains(spark, folder):
    grains = {r.grain for r in catalog.lag_statistics(spark, folder).collect()}
    assert grains == {"company", "company_id", "customer_name", "customer_name,cust_id", "company,cust_id"}


def test_profile_and_ladder(spark, folder):
    shares = {(r.cust_id, r.collection_weekday): r.share for r in catalog.prepare_inputs(spark, folder).collect()}
    assert shares == {("C1", "Wednesday"): pytest.approx(0.6), ("C1", "Friday"): pytest.approx(0.4)}
    prof = catalog.weekday_profile(spark, folder).collect()
    assert [(r.customer_name, r.cust_id, list(r.weekdays)) for r in prof] == [("ALPHA", "C1", ["Wednesday", "Friday"])]
    lad = catalog.payment_ladder(spark, folder).collect()
    assert [list(r.ladder) for r in lad] == [[30.0, 51.0, 75.0]]


def test_trailing_lag_and_billing_day(spark, folder):
    tl = {r.cust_id: r.trailing_lag for r in catalog.trailing_lag(spark, folder).collect()}
    assert tl == {"C1": pytest.approx(40.0)}
    bd = {r.cust_id: r.billing_day for r in catalog.billing_day(spark, folder).collect()}
    assert bd["C1"] == pytest.approx(12.2)


def test_open_invoice_dates(spark, folder):
    dated = {r.ref_nbr: r.predicted_date for r in catalog.date_open_invoices(spark, folder).collect()}
    assert dated == {"I1": D(2024, 8, 14), "I2": D(2024, 7, 31), "I3": None, "I5": None}


def test_weekly_receivables(spark, folder):
    weeks = {r.week: r.amount for r in catalog.receivables_report(spark, folder).collect()}
    assert weeks == {1: Decimal("500.00"), 3: Decimal("1000.00")}


def test_reconciliation_adds_up(spark, folder):
    rec = {r.reason: (r.invoices, r.amount) for r in catalog.cash_reconciliation(spark, folder).collect()}
    assert rec == {
        "dated": (2, Decimal("1500.00")),
        "ladder_exhausted": (1, Decimal("300.00")),
        "aged_out": (1, Decimal("700.00")),
        "no_history": (1, Decimal("200.00")),
    }


def test_weekly_plan_cash(spark, folder):
    weeks = {
        r.week: (r.amount, r.earliest_pay_date) for r in catalog.plan_to_cash_report(spark, folder).collect()
    }
    assert weeks == {
        5: (Decimal("10.00"), D(2024, 8, 29)),
        9: (Decimal("200.00"), D(2024, 9, 25)),
        10: (Decimal("20.00"), D(2024, 9, 30)),
        14: (Decimal("30.00"), D(2024, 10, 30)),
        18: (Decimal("440.00"), D(2024, 11, 27)),
    }


def test_schedule_example(spark, folder):
    rows = [r for r in catalog.invoice_schedule(spark, folder).collect() if r.cust_id == "C1" and r.month_offset == 1]
    assert len(rows) == 1
    r = rows[0]
    assert (r.capped_day, r.invoice_date, r.raw_pay_date, r.rolled_pay_date, r.pay_date) == (
        12, D(2024, 8, 12), D(2024, 9, 21), D(2024, 9, 23), D(2024, 9, 25)
    )


def test_cash_forecast_run_has_both_sources(spark, folder):
    rows = catalog.cash_forecast_run(spark, folder).collect()
    assert {(r.source, r.week) for r in rows} == {
        ("receivables", 1), ("receivables", 3), ("plan", 5), ("plan", 9), ("plan", 10), ("plan", 14), ("plan", 18)
    }
    assert [r.earliest_date for r in rows if r.source == "receivables" and r.week == 1] == [D(2024, 7, 31)]


def test_cutoff_sweep_matches_report_at_cutoff(spark, folder):
    sweep = catalog.cutoff_sweep_receivables(spark, folder).collect()
    at_cutoff = {r.week: r.amount for r in sweep if r.cutoff == D(2024, 7, 28)}
    assert at_cutoff == {1: Decimal("500.00"), 3: Decimal("1000.00")}


def test_dashboards(spark, folder):
    ar = catalog.receivables_dashboard(spark, folder).collect()
    assert {(r.ref_nbr, r.predicted_date, r.type) for r in ar} == {
        ("I1", D(2024, 8, 14), "ARAging"), ("I2", D(2024, 7, 31), "ARAging")
    }
    fc = catalog.forecast_dashboard(spark, folder).collect()
    assert all(r.type == "Forecast" and r.ref_nbr == "" for r in fc)
    owned = [r for r in fc if r.cust_id == "C1"]
    assert owned and all(r.company == "CO" for r in owned)
    combined = catalog.combined_dashboard(spark, folder).count()
    assert combined == len(ar) + len(fc)


def test_unmapped_and_audit(spark, folder):
    un = catalog.unmapped_plan_rows(spark, folder).collect()
    assert [(r.unique_id, r.planned_total) for r in un] == [("2", Decimal("100.00"))]
    audit = {r.unique_id: r for r in catalog.plan_enrichment_audit(spark, folder).collect()}
    assert audit["1"].matches == 1 and audit["1"].lag_from_history and audit["1"].day_from_history
    assert audit["2"].matches == 0 and not audit["2"].placeholder
    assert audit["3"].placeholder


def test_plan_reconciliation_law(spark, folder):
    for r in catalog.plan_reconciliation(spark, folder).collect():
        assert r.forecast == r.scheduled - r.placeholder - r.before_cutoff


def test_lags_per_weekday(spark, folder):
    """Paid on Wednesdays after 20, 30 and 45 days and on Fridays after 30 and 75."""
    rows = {r.collection_weekday: tuple(r[3:]) for r in catalog.weekday_lag_summary(spark, folder).collect()}
    assert rows == {"Wednesday": (3, 95, pytest.approx(95 / 3)), "Friday": (2, 105, 52.5), "ALL": (5, 200, 40.0)}


def test_mode_frequency(spark, folder):
    assert [tuple(r) for r in catalog.mode_frequency(spark, folder).collect()] == [("CO", "C1", 2)]


def test_median_shift_rolls_forward_only(spark, folder):
    """30 days after the invoice dates are all Wednesdays; a median of 34 leads to Sundays, so to the Mondays after."""
    rows = {r.ref_nbr: (r.shifted_date, r.shifted_weekday) for r in catalog.forward_business_day_shift(spark, folder).collect()}
    assert rows == {
        "I1": (D(2024, 8, 14), "Wednesday"), "I2": (D(2024, 7, 10), "Wednesday"), "I3": (D(2024, 5, 15), "Wednesday"), "I5": (None, None)
    }
    c = catalog._ctx(spark, folder)
    slower = c.customer_statistics.withColumn("median", F.lit(34.0))
    rows = receivables.forward_business_day_shift(c.open_ledger, slower, c.business_days, c.cfg).collect()
    assert {r.ref_nbr: r.shifted_date for r in rows}["I1"] == D(2024, 8, 19)


def test_holidays_among_due_dates(spark):
    """The Fourth of July twice, a holiday on a Saturday, a plain Sunday and no date."""
    days = [D(2024, 7, 4), D(2024, 7, 4), D(2023, 11, 11), D(2024, 7, 7), None]
    holidays = us_federal_holidays(spark, 2023, 2024).select("holiday_date").distinct()
    rows = quality.holiday_flag(spark.createDataFrame([(d,) for d in days], "due_date date"), holidays).collect()
    assert {tuple(r) for r in rows} == {(D(2024, 7, 4), True, 2), (D(2023, 11, 11), True, 1), (D(2024, 7, 7), False, 1)}


def test_dating_around_the_cutoff(spark, folder):
    """I1 + 30 days is 17 days after the cutoff, so a week earlier; I2 + 51 is 3 days after, so two days after it.

    That Tuesday moves to the Wednesday on which the customer pays.
    """
    rows = {r.ref_nbr: r.predicted_date for r in catalog.cutoff_window_dating(spark, folder).collect()}
    assert rows == {"I1": D(2024, 8, 7), "I2": D(2024, 7, 31), "I3": None, "I5": None}


def test_stricter_plan_filters(spark, folder):
    """Only the mapped line is left; an invoice of 2024-08-20 in the ledger means that August is billed."""
    rows = {(r.invoice_date, r.amount) for r in catalog.extra_plan_filters(spark, folder).collect()}
    assert rows == {(D(2024, 8, 12), 200), (D(2024, 10, 12), 400)}
    c = catalog._ctx(spark, folder)
    billed = spark.createDataFrame([(D(2024, 8, 20),)], "doc_date date")
    assert [r.invoice_date for r in plan.strict_forecast_records(c.schedule, billed, c.cfg).collect()] == [D(2024, 10, 12)]


def test_final_dates_leave_the_weekend(spark):
    """Saturday and Sunday move to Monday 08-05, the first day of week 2."""
    days = [("sat", D(2024, 8, 3)), ("sun", D(2024, 8, 4)), ("fri", D(2024, 8, 2)), ("none", None)]
    detail = spark.createDataFrame([(r, "C", d) for r, d in days], "ref_nbr string, cust_id string, final_date date")
    rows = {r.ref_nbr: (r.rolled_date, r.days_ahead, r.week) for r in receivables.final_weekend_roll(detail, DEFAULT).collect()}
    monday = (D(2024, 8, 5), 8, 2)
    assert rows == {"sat": monday, "sun": monday, "fri": (D(2024, 8, 2), 5, 1), "none": (None, None, None)}


def test_due_date_steps_until_after_the_cutoff(spark):
    """At most three dates, 14 days apart: the due date, one step later and two steps later."""
    steps = {
        D(2024, 7, 31): D(2024, 7, 31), D(2024, 7, 28): D(2024, 8, 11), D(2024, 7, 1): D(2024, 7, 29),
        D(2024, 6, 30): None, D(2024, 1, 5): None, None: None,
    }
    cfg = replace(DEFAULT, fallback_steps=3, fallback_step_days=14)
    rows = spark.createDataFrame([(d,) for d in steps], "due date").select("due", receivables.fallback_date(F.col("due"), cfg)).collect()
    assert dict(map(tuple, rows)) == steps
