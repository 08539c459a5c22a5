"""How the forecast moves with its parameters, and its spread; invoices and lags are made up."""

import pytest

from cashcast.operators.calendar import us_federal_holidays
from cashcast.plans import catalog
from tests.fixtures import write_inputs


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_inputs(spark, str(tmp_path_factory.mktemp("scenarios")), us_federal_holidays(spark, 2023, 2025))


def test_sweep_holds_the_report_and_keeps_totals(spark, folder):
    rows = catalog.ladder_parameter_sweep(spark, folder).collect()
    usual = {r.week: r.amount for r in rows if (r.gap_days, r.lead_days) == (14, 4) and r.week is not None}
    assert usual == {r.week: r.amount for r in catalog.receivables_report(spark, folder).collect()}
    pairs = {(r.gap_days, r.lead_days) for r in rows}
    assert len(pairs) == 16
    assert {sum(r.amount for r in rows if (r.gap_days, r.lead_days) == p) for p in pairs} == {2000}


def test_range_by_hand(spark, folder):
    """Past lags are 20, 30, 30, 45 and 75 days.

    I1 (1000, aged 13) may be paid 7, 17, 17, 32 or 62 days after the cutoff; I2 (500, aged 48) only
    27 days after. I3 (300, aged 104) and I5 (200, no history) have no possible lag.
    """
    rows = {r.week: (r.expected_amount, r.stddev) for r in catalog.cash_range_forecast(spark, folder).collect()}
    assert rows == {
        1: pytest.approx((200, 400)),
        3: pytest.approx((400, 240000**0.5)),
        4: pytest.approx((500, 0)),
        5: pytest.approx((200, 400)),
        9: pytest.approx((200, 400)),
        None: pytest.approx((500, 0)),
    }
