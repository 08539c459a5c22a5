"""Models of how late customers pay, against values worked out by hand on made-up payments."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cashcast.operators import lag_windows
from cashcast.operators.calendar import us_federal_holidays
from cashcast.operators.lag_windows import month_number, window_blocks, window_lag_statistics, write_lag_blocks
from cashcast.operators.payment_chance import with_payment_chance
from cashcast.operators.pooling import pooled_customer_lag, pooled_lag_backtest
from cashcast.operators.survival import payment_survival_curve
from cashcast.plans import catalog
from cashcast.plans.backtest import backtest_by_customer
from cashcast.plans.context import ForecastContext, InputPaths
from cashcast.sources import schemas
from tests.fixtures import ledger_rows, write_inputs

CUTOFF = dt.date(2024, 7, 28)
SCHEMA = "company string, cust_id string, status string, doc_date date, collection_date date, dso_days double, extracted_at timestamp"


def invoices(spark, rows):
    """Invoices (company, customer, status, invoice date, days to pay); an open one has no days."""
    out = []
    for company, customer, status, doc, days in rows:
        paid = None if days is None else doc + dt.timedelta(days=int(days))
        out.append((company, customer, status, doc, paid, days, dt.datetime(2024, 1, 1)))
    return spark.createDataFrame(out, SCHEMA).withColumn("derived_lag", F.datediff("collection_date", "doc_date"))


def test_unpaid_share_by_hand(spark):
    """Paid after 10, 10, 20 and 40 days; open since 15 and 30 days, and one paid only after the cutoff (58 days old).

    At risk are 7 rows on day 10, 4 on day 20 and 2 on day 40: 5/7, then x 3/4, then x 1/2.
    """
    day = lambda age: CUTOFF - dt.timedelta(days=age)
    rows = [("A", "1", "past", day(100), d) for d in (10.0, 10.0, 20.0, 40.0)]
    rows += [("A", "1", "present", day(15), None), ("A", "1", "present", day(30), None), ("A", "1", "past", day(58), 60.0)]
    rows += [("A", "1", "Past", day(50), 5.0), ("A", "1", "past", day(50), None), ("A", "1", "present", day(-3), None)]
    # Paid before the invoice date, so on day 0; then nobody is left.
    rows += [("A", "2", "past", day(50), -4.0), ("B", "1", "present", day(9), None)]
    found = {(r.cust_id, r.days): tuple(r[3:]) for r in payment_survival_curve(invoices(spark, rows), CUTOFF).collect()}
    assert found == {
        ("1", 10): (7, 2, pytest.approx(5 / 7)),
        ("1", 20): (4, 1, pytest.approx(15 / 28)),
        ("1", 40): (2, 1, pytest.approx(15 / 56)),
        ("2", 0): (1, 1, 0),
    }


def test_pooled_lag_by_hand(spark):
    """Customer 1 took 10 and 20 days, customer 2 took 30, 40, 50 and 60; so means 15 and 45, and m = 35.

    Within customers: s = (50 + 500) / (6 - 2) = 137.5. Between: 2 * 20² + 4 * 10² = 1200, so
    a = (1200 - 137.5) / (6 - 20 / 6) = 398.4375. Weights are 796.875 / 934.375 and 1593.75 / 1731.25.
    """
    doc = dt.date(2024, 2, 1)
    rows = [("A", "1", "past", doc, 10.0), ("A", "1", "past", doc, 20.0)]
    rows += [("A", "2", "past", doc, float(d)) for d in (30, 40, 50, 60)]
    rows += [("A", "new", "present", doc, None), ("C", "new", "present", doc, None)]
    # Alone in its company, or all alike: nothing tells customers apart.
    rows += [("B", "1", "past", doc, 7.0), ("D", "1", "past", doc, 5.0), ("D", "2", "past", doc, 5.0), ("D", "2", "past", doc, 5.0)]
    ledger = invoices(spark, rows)
    found = {(r.company, r.cust_id): tuple(r[2:]) for r in pooled_customer_lag(ledger, ledger.where("status = 'past'")).collect()}
    w1, w2 = 796.875 / 934.375, 1593.75 / 1731.25
    assert found == {
        ("A", "1"): (2, 15, pytest.approx(w1), pytest.approx(15 * w1 + 35 * (1 - w1))),
        ("A", "2"): (4, 45, pytest.approx(w2), pytest.approx(45 * w2 + 35 * (1 - w2))),
        ("A", "new"): (0, None, 0, 35),
        ("B", "1"): (1, 7, 0, 7),
        ("C", "new"): (0, None, 0, None),
        ("D", "1"): (1, 5, 0, 5),
        ("D", "2"): (2, 5, 0, 5),
    }


def test_pooled_backtest_by_hand(spark):
    """Known by March: customer 1 took 10 days, 2 took 30 and 40. Tested in May: 1 took 20, a new one 30."""
    early, late = dt.date(2024, 2, 1), dt.date(2024, 4, 25)
    rows = [("A", "1", "past", early, 10.0), ("A", "2", "past", early, 30.0), ("A", "2", "past", early, 40.0)]
    rows += [("A", "1", "past", late, 20.0), ("A", "new", "past", late, 30.0), ("B", "x", "past", late, 30.0)]
    found = pooled_lag_backtest(invoices(spark, rows), dt.date(2024, 1, 1), dt.date(2024, 3, 31)).collect()
    errors = {r.method: (r.invoices, r.mean_abs_error_days) for r in found}
    company = 80 / 3
    assert errors["own mean"] == (2, pytest.approx((10 + 30 - company) / 2))
    assert errors["company mean"] == (2, pytest.approx((company - 20 + 30 - company) / 2))
    assert errors["pooled"][0] == 2


def test_payment_chance_by_hand(spark):
    """Of all payments, 3 took longer than 15 days, and 2 of them at most 43: a share of 2/3.

    Company A has 2 of the 3, of which 1 in time: (1 + 4 * 2/3) / (2 + 4). Its customer 1 has the same two.
    A company without payments takes the share of all, and nothing took longer than 60 days.
    """
    day = dt.date(2024, 3, 31)
    early = dt.date(2024, 1, 5)
    rows = [("A", "1", "past", early, 10.0), ("A", "1", "past", early, 20.0), ("A", "1", "past", early, 50.0), ("B", "2", "past", early, 30.0)]
    # Not known yet, too long ago, or not settled.
    rows += [("A", "1", "past", early, 100.0), ("A", "1", "past", dt.date(2022, 1, 1), 40.0), ("A", "1", "present", early, None)]
    waiting = [("A", "1", 15), ("A", "new", 15), ("C", "3", 15), ("A", "1", 60), ("A", "1", 15)]
    waiting = spark.createDataFrame([(c, i, day - dt.timedelta(days=a)) for c, i, a in waiting], "company string, cust_id string, doc_date date")
    found = sorted((r.company, r.cust_id, (day - r.doc_date).days, round(r.chance, 6)) for r in with_payment_chance(waiting, invoices(spark, rows), day).collect())
    company = (1 + 4 * 2 / 3) / 6
    own = round((1 + 4 * company) / 6, 6)
    assert found == [("A", "1", 15, own), ("A", "1", 15, own), ("A", "1", 60, 0), ("A", "new", 15, round(company, 6)), ("C", "3", 15, round(2 / 3, 6))]


def test_any_span_of_months_is_a_few_blocks():
    for first in range(24283, 24300):
        for last in range(first, first + 40):
            blocks = window_blocks(first, last)
            months = [m for level, number in blocks for m in range(number << level, (number + 1) << level)]
            assert months == list(range(first, last + 1))
            assert len(blocks) <= 2 * 4 + (last - first) // 16


def test_window_statistics_read_their_blocks_only(spark, tmp_path):
    rows = [("A", "1", "past", dt.date(2023, 1, 15) + dt.timedelta(days=30 * i), float(i)) for i in range(18)]
    ledger = invoices(spark, rows)
    path = f"{tmp_path}/blocks"
    write_lag_blocks(ledger, path)
    found = window_lag_statistics(spark, path, [(dt.date(2024, 2, 29), 7), (dt.date(2024, 2, 1), 1), (dt.date(2020, 1, 1), 5)])
    start, end = dt.date(2023, 8, 1), dt.date(2024, 3, 1)
    lags = [days for *_, doc, days in rows if start <= doc + dt.timedelta(days=int(days)) < end]
    seven = found.where("months = 7").collect()
    assert [(r["count"], r["mean"], r.p100, r.last_month) for r in seven] == [(len(lags), pytest.approx(sum(lags) / len(lags)), max(lags), dt.date(2024, 2, 1))]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "PartitionFilters: []" not in plan
    assert month_number(dt.date(2024, 2, 1)) % 12 == 1


def test_backtest_by_customer_by_hand(spark, tmp_path):
    """On 2024-04-28 the customer is known to have paid after 20 and 30 days, both on Wednesdays.

    Its ladder has the rung 20, 4 days of which are lead. H3, of Wednesday 04-10, is expected on 05-01 and
    paid on 05-10; H4, of 04-21, is expected on 05-08 and paid on 06-05.
    """
    folder = write_inputs(spark, str(tmp_path), us_federal_holidays(spark, 2023, 2025))
    early = [(*r[:-1], dt.datetime(2024, 4, 1)) for r in ledger_rows()]
    ctx = ForecastContext(spark, InputPaths.in_folder(folder), raw_ledger=spark.createDataFrame(early, schemas.LEDGER))
    assert [tuple(r) for r in backtest_by_customer(ctx).collect()] == [("CO", "C1", 1, 20.0, 2, 200, -18.5, 18.5, 0.0)]
    # Nothing had reached the extract by then, so no rung dates the two.
    late = catalog.backtest_by_customer(spark, folder).collect()
    assert [tuple(r) for r in late] == [("CO", "C1", None, None, 2, 200, None, None, None)]


def test_windows_share_one_pass_over_a_customers_counts(spark, tmp_path, monkeypatch):
    """Counts are not repeated per window, and a customer may span what a task looks at together."""
    monkeypatch.setattr(lag_windows, "CHUNK", 3)
    rows = [("A", c, "past", dt.date(2024, m, 1), float(d)) for c in ("x", "y") for m in (1, 2, 3) for d in (1, 2, 2, 9)]
    path = str(tmp_path / "blocks")
    write_lag_blocks(invoices(spark, rows), path)
    windows = [(dt.date(2024, 3, 1), n) for n in (1, 2, 3)]
    found = window_lag_statistics(spark, path, windows)
    assert "Join" not in found._jdf.queryExecution().toString()
    got = {(r.cust_id, r.months): (r["count"], r.mean, r.median, r.mode, r.p100) for r in found.collect()}
    assert got == {(c, n): (4 * n, 3.5, 2.0, 2.0, 9.0) for c in ("x", "y") for n in (1, 2, 3)}
