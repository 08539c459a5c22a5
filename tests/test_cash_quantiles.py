"""Quantiles of sums of invoices against all possible outcomes; amounts and chances are made up."""

import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from cashcast.operators.calendar import us_federal_holidays
from cashcast.operators import cash_quantiles
from cashcast.operators.cash_quantiles import LEVELS, Range, _product, quantiles
from cashcast.plans import catalog
from tests.fixtures import write_inputs


def found(amounts, chances):
    a, p = np.array(amounts, float), np.array(chances, float)
    either = p * (1 - p)
    week = Range.of((a * p).sum(), (a**2 * either).sum(), (a**4 * either * (1 - 6 * either)).sum(), a.sum())
    return quantiles(_product(a, np.ones(len(a), int), p, week), week)


def assert_within_error(amounts, chances):
    paid = np.array(list(itertools.product((0, 1), repeat=len(amounts))))
    weights = np.prod(np.where(paid, chances, 1 - np.array(chances)), axis=1)
    sums = paid @ np.array(amounts, float)
    error = 0.01 + 0.01 * (np.array(amounts, float) ** 2 * np.array(chances) * (1 - np.array(chances))).sum() ** 0.5
    values = found(amounts, chances)
    assert values == sorted(values) and values[0] >= 0 and values[-1] <= sum(amounts)
    for q, x in zip(LEVELS.values(), values, strict=True):
        assert weights[sums <= x + error].sum() >= q - 0.005
        assert weights[sums < x - error].sum() <= q + 0.005


@pytest.mark.parametrize("amounts, chances", [
    ([100.0] * 12, [0.3] * 12),
    ([10.37 * 1.8**i for i in range(12)], [0.1 + 0.07 * i for i in range(12)]),
    ([5_000_000.0] + [12.5] * 11, [0.02] + [0.5] * 11),
    ([5_000_000.0, 0.01], [0.0501, 0.9]),
    ([250.0], [1.0]),
    ([250.0, 80.0], [1.0, 0.5]),
])
def test_few_invoices(amounts, chances):
    assert_within_error(amounts, chances)


def test_random_invoices():
    rng = np.random.default_rng(2)
    for n in range(1, 13):
        assert_within_error(np.exp(rng.normal(6, 3, n)).round(2), rng.random(n))


def test_many_invoices_come_near_a_bell_curve():
    rng = np.random.default_rng(3)
    amounts, chances = np.exp(rng.normal(6, 0.5, 5000)), rng.random(5000)
    mean, sd = (amounts * chances).sum(), (amounts**2 * chances * (1 - chances)).sum() ** 0.5
    assert found(amounts, chances) == pytest.approx([mean + z * sd for z in (-1.645, -0.674, 0, 0.674, 1.645)], abs=0.05 * sd)


def test_weeks_by_hand(spark, tmp_path):
    """I1 (1000) is paid in week 1, 3 (twice as likely), 5 or 9; I2 (500) in week 4 for sure."""
    folder = write_inputs(spark, str(tmp_path), us_federal_holidays(spark, 2023, 2025))
    rows = {r.week: tuple(r[1:]) for r in catalog.weekly_cash_quantiles(spark, folder).collect()}
    error = 0.01 + 0.01 * 400
    assert set(rows) == {1, 3, 4, 5, 9}
    assert rows[1] == pytest.approx((0, 0, 0, 0, 1000), abs=error)
    assert rows[3] == pytest.approx((0, 0, 0, 1000, 1000), abs=0.01 + 0.01 * 240000**0.5)
    assert rows[4] == pytest.approx((500,) * 5, abs=0.01)


def test_products_of_many_tasks_meet_in_slices():
    """No group holds whole products of all tasks; the slices multiply up to the product of all invoices."""
    rng = np.random.default_rng(3)
    a, p, n = rng.uniform(1, 100, 40), rng.uniform(0.1, 0.9, 40), np.ones(40, np.int64)
    week = Range.of((a * p).sum(), (a**2 * p * (1 - p)).sum(), 0.0, a.sum())
    parts = []
    for i in (0, 20):
        batch = pa.record_batch({"week": np.ones(20, np.int32), "amount": a[i : i + 20], "times": n[i : i + 20], "chance": p[i : i + 20]})
        parts += cash_quantiles._multiplier({1: week})([batch])
    table = pa.Table.from_batches(parts)
    assert max(len(x.as_py()) for x in table["product"]) <= 16 * cash_quantiles.SLICE
    slices = [table.filter(pc.equal(table["first"], first)) for first in sorted(set(table["first"].to_pylist()))]
    whole = pa.concat_tables(cash_quantiles._multiplied(s) for s in reversed(slices))
    found = cash_quantiles._finisher({1: week})(whole).to_pylist()[0]
    assert np.allclose([found[k] for k in LEVELS], quantiles(_product(a, n, p, week), week))
