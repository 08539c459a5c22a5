"""Business-day rules, weekday snapping and holiday generation."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cashcast.functions.business_days import BusinessDays
from cashcast.functions.dates import WEEKDAYS
from cashcast.operators.calendar import business_calendar, merge_holiday_lists, us_federal_holidays

D = dt.date


@pytest.fixture(scope="module")
def us(spark):
    return us_federal_holidays(spark, 2023, 2026)


@pytest.fixture(scope="module")
def cal(spark, us):
    return business_calendar(spark, us.select("holiday_date"), D(2023, 1, 1), D(2026, 12, 31))


@pytest.fixture(scope="module")
def bdays(cal):
    return BusinessDays.from_calendar(cal)


def _adjusted(cal, day):
    return cal.filter(F.col("calendar_date") == F.lit(day)).first()["adjusted_date"]


@pytest.mark.parametrize(
    "day,expected",
    [
        (D(2024, 8, 10), D(2024, 8, 9)),
        (D(2024, 8, 11), D(2024, 8, 12)),
        (D(2024, 9, 1), D(2024, 9, 3)),
        (D(2025, 7, 4), D(2025, 7, 3)),
        (D(2025, 7, 5), D(2025, 7, 3)),
        (D(2024, 8, 14), D(2024, 8, 14)),
    ],
)
def test_adjusted_dates(cal, day, expected):
    assert _adjusted(cal, day) == expected


def test_custom_consecutive_holidays(spark):
    # Made-up holidays on Thursday and Friday 2024-11-28 and 11-29.
    hol = spark.createDataFrame([(D(2024, 11, 28),), (D(2024, 11, 29),)], "holiday_date date")
    cal = business_calendar(spark, hol, D(2024, 11, 1), D(2024, 12, 31))
    for d in (D(2024, 11, 28), D(2024, 11, 29), D(2024, 11, 30)):
        assert _adjusted(cal, d) == D(2024, 12, 2)


def test_calendar_laws(cal):
    bad = cal.alias("a").join(cal.alias("b"), F.col("a.adjusted_date") == F.col("b.calendar_date")).filter(
        ~F.col("b.is_business") | (F.col("b.adjusted_date") != F.col("b.calendar_date"))
    )
    assert bad.count() == 0
    assert cal.count() == (D(2026, 12, 31) - D(2023, 1, 1)).days + 1


def test_lookup_agrees_with_calendar(cal, bdays):
    diff = cal.filter(
        (bdays.adjust(F.col("calendar_date")) != F.col("adjusted_date"))
        | (bdays.next_business(F.col("calendar_date")) != F.col("next_business_date"))
    )
    assert diff.count() == 0


def _snap(spark, bdays, day, weekdays):
    nums = [WEEKDAYS.index(w) for w in weekdays]
    df = spark.createDataFrame([(day, nums)], "d date, w array<int>")
    return df.select(bdays.snap(F.col("d"), F.col("w")).alias("s")).first()["s"]


@pytest.mark.parametrize(
    "day,weekdays,expected",
    [
        (D(2024, 8, 10), [], D(2024, 8, 9)),
        (D(2024, 12, 23), ["Wednesday", "Friday"], D(2024, 12, 27)),
        (D(2024, 7, 1), ["Thursday", "Wednesday"], D(2024, 7, 10)),
        (D(2024, 8, 31), ["Monday"], D(2024, 9, 3)),
        (D(2025, 7, 4), ["Friday"], D(2025, 7, 3)),
        (D(2024, 9, 21), ["Saturday", "Sunday"], D(2024, 9, 23)),
    ],
)
def test_snap_vectors(spark, bdays, day, weekdays, expected):
    assert _snap(spark, bdays, day, weekdays) == expected


def test_snap_outside_calendar_uses_weekends(spark, bdays):
    assert _snap(spark, bdays, D(2030, 6, 1), []) == D(2030, 5, 31)
    assert _snap(spark, bdays, None, ["Monday"]) is None


def test_us_holidays(us):
    got = {(r.holiday_date, r.kind) for r in us.collect()}
    for d in (D(2024, 1, 15), D(2024, 5, 27), D(2024, 9, 2), D(2024, 10, 14), D(2024, 11, 28), D(2025, 2, 17)):
        assert (d, "federal") in got
    assert (D(2023, 1, 2), "observed") in got  # New Year's Day 2023 was a Sunday
    assert (D(2026, 7, 3), "observed") in got  # Independence Day 2026 is a Saturday
    assert (D(2023, 11, 10), "observed") in got  # Veterans Day 2023 was a Saturday
    assert len({d for d, _ in got}) == len(got)


def test_merge_flags(spark, us):
    listed = spark.createDataFrame([(D(2024, 12, 24),), (D(2024, 12, 25),)], "holiday_date date")
    m = {r.holiday_date: (r.generated, r.listed) for r in merge_holiday_lists(us, listed).collect()}
    assert m[D(2024, 12, 24)] == (False, True)
    assert m[D(2024, 12, 25)] == (True, True)
    assert m[D(2024, 7, 4)] == (True, False)
