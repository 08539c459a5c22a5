"""Calendar properties on random holiday lists."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cashcast.functions.business_days import BusinessDays
from cashcast.operators.calendar import business_calendar

START, END = dt.date(2024, 1, 1), dt.date(2024, 3, 31)
days = st.integers(min_value=-10, max_value=100).map(lambda k: START + dt.timedelta(days=k))
profiles = st.lists(st.integers(min_value=0, max_value=6), max_size=7, unique=True)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(holidays=st.lists(days, max_size=25, unique=True), probes=st.lists(st.tuples(days, profiles), min_size=1, max_size=20))
def test_adjusted_and_snapped_dates_are_business_days(spark, holidays, probes):
    # Made-up holiday lists, including runs of consecutive holidays.
    hol = spark.createDataFrame([(d,) for d in holidays], "holiday_date date")
    cal = business_calendar(spark, hol, START - dt.timedelta(days=40), END + dt.timedelta(days=60))
    bdays = BusinessDays.from_calendar(cal)
    inner = cal.filter(F.col("calendar_date").between(F.lit(START), F.lit(END)))
    again = cal.select(F.col("calendar_date").alias("a"), F.col("adjusted_date").alias("aa"), F.col("is_business").alias("ab"))
    bad = inner.join(again, inner.adjusted_date == again.a, "left").filter(
        ~F.coalesce(F.col("ab"), F.lit(False)) | (F.col("aa") != F.col("adjusted_date"))
    )
    assert bad.count() == 0
    business = {r.calendar_date for r in cal.filter("is_business").collect()}
    probe_df = spark.createDataFrame(probes, "d date, w array<int>")
    for r in probe_df.select(bdays.snap(F.col("d"), F.col("w")).alias("s")).collect():
        assert r.s in business
