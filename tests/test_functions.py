"""Column expressions: ladder thinning, rounding, weeks, statistics edge cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cashcast.functions.dates import forecast_week, serial_to_date
from cashcast.functions.ladders import first_after, thin_by_gap, thin_by_ratio
from cashcast.operators.receivables import rung_offsets
from cashcast.operators.statistics import customer_statistics


def _one(spark, expr, schema="x int"):
    return spark.createDataFrame([(1,)], schema).select(expr.alias("v")).first()["v"]


def test_thin_by_gap_compares_with_last_kept(spark):
    v = _one(spark, thin_by_gap(F.array(*[F.lit(float(x)) for x in (60, 30, 44, 45, 59)]), 14.0))
    assert v == [30.0, 45.0, 60.0]


def test_thin_by_ratio(spark):
    v = _one(spark, thin_by_ratio(F.array(*[F.lit(float(x)) for x in (10, 11, 12, 13, 30)]), 0.2))
    assert v == [10.0, 13.0, 30.0]


def test_offsets_round_half_to_even(spark):
    v = _one(spark, rung_offsets(F.array(F.lit(30.5), F.lit(31.5), F.lit(33.49)), 4))
    assert v == [26, 28, 29]


@pytest.mark.parametrize("days,week", [(-7, -1), (-6, 0), (0, 0), (1, 1), (7, 1), (8, 2)])
def test_forecast_week(spark, days, week):
    assert _one(spark, forecast_week(F.lit(days))) == week


def test_serial_to_date_drops_fraction(spark):
    df = spark.createDataFrame([(45501.75,), (None,)], "s double")
    got = [r.d for r in df.select(serial_to_date(F.col("s")).alias("d")).collect()]
    assert got == [dt.date(2024, 7, 28), None]


def test_first_after(spark):
    dates = F.array(F.lit(dt.date(2024, 7, 20)), F.lit(dt.date(2024, 8, 1)), F.lit(dt.date(2024, 9, 1)))
    assert _one(spark, first_after(dates, dt.date(2024, 7, 28))) == dt.date(2024, 8, 1)
    assert _one(spark, first_after(dates, dt.date(2024, 12, 1))) is None


def test_mode_smallest_on_ties_and_single_value_variance(spark):
    df = spark.createDataFrame(
        [("A", "X", 9.0), ("A", "X", 9.0), ("A", "X", 3.0), ("A", "X", 3.0), ("A", "Y", 5.0)],
        "company string, cust_id string, dso_days double",
    )
    got = {r.cust_id: r for r in customer_statistics(df).collect()}
    assert got["X"]["mode"] == 3.0
    assert got["Y"]["variance"] is None and got["Y"]["stddev"] is None
    assert got["Y"]["p80"] == 5.0
