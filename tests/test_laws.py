"""Laws that tie the queries together, checked on the test tables."""

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cashcast.plans import catalog

CUTOFF = dt.date(2024, 7, 28)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.exists(os.path.join(path, "ledger.parquet")):
        pytest.skip(f"no tables in {path}")
    return path


def _weekly(spark, folder):
    return {r.week: r.amount for r in catalog.receivables_report(spark, folder).collect()}


def test_reconciliation_adds_up(spark, folder):
    rec = {r.reason: r.amount for r in catalog.cash_reconciliation(spark, folder).collect()}
    open_cash = (
        catalog.clean_ledger(spark, folder).filter(F.col("status") == "present").agg(F.sum("amount")).first()[0]
    )
    assert sum(rec.values(), Decimal(0)) == open_cash
    assert rec.get("dated", Decimal(0)) == sum(_weekly(spark, folder).values(), Decimal(0))


def test_weeks_start_at_one_and_dates_are_business_days(spark, folder):
    assert min(_weekly(spark, folder)) >= 1
    dated = catalog.date_open_invoices(spark, folder).filter(F.col("predicted_date").isNotNull())
    cal = catalog.business_calendar(spark, folder)
    bad = dated.join(cal, dated.predicted_date == cal.calendar_date, "left").filter(
        ~F.coalesce(F.col("is_business"), F.lit(False)) | (F.col("predicted_date") <= F.lit(CUTOFF))
    )
    assert bad.count() == 0


def test_sweep_at_cutoff_equals_report(spark, folder):
    sweep = catalog.cutoff_sweep_receivables(spark, folder).collect()
    assert {r.week: r.amount for r in sweep if r.cutoff == CUTOFF} == _weekly(spark, folder)
    assert len({r.cutoff for r in sweep}) == 10


def test_owner_split_and_weekday_matrix_add_up(spark, folder):
    weekly = _weekly(spark, folder)
    by_owner = defaultdict(Decimal)
    for r in catalog.weekly_receivables_by_owner(spark, folder).collect():
        by_owner[r.week] += r.amount
    assert dict(by_owner) == weekly
    days = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]
    for r in catalog.weekday_cash_matrix(spark, folder).collect():
        assert sum((r[d] or Decimal(0) for d in days), Decimal(0)) == weekly[r.week]


def test_alternative_ladders_agree_where_they_must(spark, folder):
    base = catalog.date_open_invoices(spark, folder).select("ref_nbr", "doc_date", "amount", "predicted_date")
    ext = catalog.extended_ladder_dating(spark, folder).select(
        "ref_nbr", "doc_date", "amount", F.col("predicted_date").alias("ext")
    )
    base_rows = sorted((r.ref_nbr, str(r.doc_date), r.amount, str(r.predicted_date)) for r in base.collect())
    ext_rows = sorted((r.ref_nbr, str(r.doc_date), r.amount, str(r.ext)) for r in ext.collect())
    assert len(base_rows) == len(ext_rows)
    for b, e in zip(base_rows, ext_rows):
        if b[3] != "None":
            assert b == e
    fallback = catalog.grain_fallback_dating(spark, folder)
    customer = sorted(
        (r.ref_nbr, str(r.doc_date), r.amount, str(r.predicted_date))
        for r in fallback.filter(F.col("stats_grain") == "company,cust_id").collect()
    )
    dated = sorted(
        (r.ref_nbr, str(r.doc_date), r.amount, str(r.predicted_date))
        for r in catalog.date_open_invoices(spark, folder)
        .join(catalog.payment_ladder(spark, folder), ["company", "cust_id"], "left_semi")
        .collect()
    )
    assert customer == dated


def test_rungs_explain_the_chosen_date(spark, folder):
    key = ["ref_nbr", "company", "doc_date", "cust_id"]
    dated = catalog.date_open_invoices(spark, folder)
    # Only invoices whose key is unique: repeated keys can carry different names and so profiles.
    unique = dated.groupBy(*key).count().filter("count = 1").drop("count")
    rungs = catalog.rung_candidate_dates(spark, folder).filter("after_cutoff").join(unique, key, "left_semi")
    first = rungs.groupBy(*key).agg(F.min_by("snapped_date", "rung").alias("d"))
    chosen = dated.filter(F.col("predicted_date").isNotNull()).join(unique, key, "left_semi").select(*key, "predicted_date")
    mismatch = chosen.join(first, key, "left").filter(
        ~F.col("d").eqNullSafe(F.col("predicted_date"))
    )
    assert mismatch.count() == 0


def test_plan_laws(spark, folder):
    for r in catalog.plan_reconciliation(spark, folder).collect():
        assert r.forecast == r.scheduled - r.placeholder - r.before_cutoff
    records = catalog.forecast_records(spark, folder)
    weekly = {r.week: r.amount for r in catalog.plan_to_cash_report(spark, folder).collect()}
    assert sum(weekly.values(), Decimal(0)) == records.agg(F.sum("amount")).first()[0]
    ar = catalog.receivables_dashboard(spark, folder).count()
    fc = catalog.forecast_dashboard(spark, folder).count()
    assert catalog.combined_dashboard(spark, folder).count() == ar + fc


def test_daily_outlook_totals(spark, folder):
    daily = catalog.daily_cash_outlook(spark, folder).collect()
    assert sum((r.receivables_amount for r in daily), Decimal(0)) == sum(_weekly(spark, folder).values(), Decimal(0))
    plan_total = sum((r.amount for r in catalog.plan_to_cash_report(spark, folder).collect()), Decimal(0))
    assert sum((r.plan_amount for r in daily), Decimal(0)) == plan_total
    assert all(r.cash_date > CUTOFF for r in daily)


def test_quarantine_and_profile_agree(spark, folder):
    q = defaultdict(int)
    for r in catalog.ledger_quarantine(spark, folder).groupBy("reason").count().collect():
        q[r.reason] = r["count"]
    prof = {r.check_name: r.rows for r in catalog.ledger_quality_profile(spark, folder).collect()}
    for reason, n in prof.items():
        if reason not in ("repeated_row", "dso_mismatch"):
            assert q[reason] == n
    assert prof["dso_mismatch"] == catalog.dso_mismatch(spark, folder).count()


def test_snapshot_merge_keeps_latest(spark, folder):
    merged = catalog.ledger_snapshot_merge(spark, folder)
    keys = [c for c in merged.columns if c not in ("amount", "extracted_at")]
    assert merged.groupBy(*keys).count().filter("count > 1").count() == 0
    raw = catalog.clean_ledger(spark, folder).sparkSession.read.parquet(os.path.join(folder, "ledger.parquet"))
    latest = raw.groupBy(*keys).agg(F.max("extracted_at").alias("m"))
    got = merged.select(*keys, F.col("extracted_at").alias("m"))
    assert latest.exceptAll(got).count() == 0


def test_forecast_run_is_both_reports(spark, folder):
    run = {(r.source, r.week): (r.amount, r.earliest_date) for r in catalog.cash_forecast_run(spark, folder).collect()}
    detail = catalog.receivables_detail(spark, folder).filter(F.col("week").isNotNull())
    first = {r.week: r.d for r in detail.groupBy("week").agg(F.min("final_date").alias("d")).collect()}
    expect = {("receivables", w): (a, first[w]) for w, a in _weekly(spark, folder).items()}
    for r in catalog.plan_to_cash_report(spark, folder).collect():
        expect[("plan", r.week)] = (r.amount, r.earliest_pay_date)
    assert run == expect


def test_approximate_percentiles_are_within_one_percent(spark, folder):
    exact = catalog.lag_statistics(spark, folder)
    approx = catalog.lag_statistics_approx(spark, folder)
    keys = ["grain", "company", "company_id", "customer_name", "cust_id"]
    pairs = exact.alias("e").join(approx.alias("a"), [F.col(f"e.{k}").eqNullSafe(F.col(f"a.{k}")) for k in keys])
    assert pairs.count() == exact.count() == approx.count()
    same = ["count", "min", "max", "range", "mode"]
    bad = pairs.filter(" OR ".join(f"NOT (e.{c} <=> a.{c})" for c in same))
    assert bad.count() == 0
    rows = catalog.clean_ledger(spark, folder).filter(
        (F.col("status") == "past") & (F.col("collection_date") >= F.lit(dt.date(2024, 1, 1))) & F.col("dso_days").isNotNull()
    )
    cust = approx.filter(F.col("grain") == "company,cust_id").select("company", "cust_id", "median", "p80")
    ranks = rows.join(cust, ["company", "cust_id"]).groupBy("company", "cust_id").agg(
        F.avg((F.col("dso_days") <= F.col("median")).cast("double")).alias("le50"),
        F.avg((F.col("dso_days") < F.col("median")).cast("double")).alias("lt50"),
        F.avg((F.col("dso_days") <= F.col("p80")).cast("double")).alias("le80"),
        F.avg((F.col("dso_days") < F.col("p80")).cast("double")).alias("lt80"),
    )
    off = ranks.filter("le50 < 0.49 OR lt50 > 0.51 OR le80 < 0.79 OR lt80 > 0.81")
    assert off.count() == 0


def test_relative_ladder_gaps(spark, folder):
    for r in catalog.ladder_relative_thinning(spark, folder).collect():
        lad = list(r.ladder)
        assert lad == sorted(lad)
        assert all(b > a * 1.2 for a, b in zip(lad, lad[1:]))


def test_backtest_totals(spark, folder):
    b = dt.date(2024, 4, 28)
    rows = catalog.lag_model_backtest(spark, folder).collect()
    assert {r.backtest_cutoff for r in rows} == {b}
    assert len({r.week for r in rows}) == len(rows)
    ledger = catalog.clean_ledger(spark, folder)
    in_window = (F.col("doc_date") <= F.lit(b)) & (F.datediff(F.lit(b), "doc_date") <= 120)
    settled = ledger.filter((F.col("status") == "past") & in_window & (F.col("collection_date") > F.lit(b)))
    still_open = ledger.filter((F.col("status") == "present") & in_window)

    def total(df):
        return df.agg(F.sum("amount")).first()[0] or Decimal(0)

    assert sum((r.predicted_amount for r in rows), Decimal(0)) == total(settled) + total(still_open)
    assert sum((r.actual_amount for r in rows), Decimal(0)) == total(settled)


def test_shares_sum_to_one_and_ladders_are_thinned(spark, folder):
    sums = catalog.prepare_inputs(spark, folder).groupBy("customer_name", "cust_id").agg(F.sum("share").alias("s"))
    assert sums.filter(F.abs(F.col("s") - 1) > 1e-9).count() == 0
    for r in catalog.payment_ladder(spark, folder).collect():
        lad = list(r.ladder)
        assert lad and lad == sorted(lad) and all(b - a > 14 for a, b in zip(lad, lad[1:]))
    profiles = catalog.weekday_profile(spark, folder).collect()
    assert all(0 < len(r.weekdays) <= 7 and len(set(r.weekdays)) == len(r.weekdays) for r in profiles)
