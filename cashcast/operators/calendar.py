"""Business-day calendar and holiday generation.

The calendar is a dimension with one row per day of a configured span. Its
size depends only on that span, never on the ledger, so it is safe to
broadcast and to hold as a lookup array (see ``functions.business_days``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cashcast.functions.dates import weekday_name

# Calendars are computed on a padded span so that days near the edges still
# see the holidays and business days just outside them.
_PAD_DAYS = 62


def holiday_dates(holiday_calendar: DataFrame, kinds=("federal", "observed")) -> DataFrame:
    """Distinct holiday dates of the listed kinds, any country."""
    return (
        holiday_calendar.filter(F.col("kind").isin(list(kinds)) & F.col("holiday_date").isNotNull())
        .select("holiday_date")
        .distinct()
    )


def _day_span(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    n = (end - start).days + 1
    return spark.range(0, n, 1, 1).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("calendar_date")
    )


def business_calendar(
    spark: SparkSession,
    holidays: DataFrame,
    start: dt.date,
    end: dt.date,
) -> DataFrame:
    """Classify each day of [start, end] and give its business-day adjusted date.

    day_type is 'Saturday' or 'Sunday' on weekends (weekend wins), 'Holiday'
    for a listed holiday, else null. The adjusted date of a business day is
    itself. A Saturday, or a holiday Friday, goes to that week's Friday if it
    is a business day, else to its Thursday if that is, else to the first
    business day after it. Every other day goes to the first business day
    after it. next_business_date is the first business day on or after the
    day, for rules that only roll forward.
    """
    lo = start - dt.timedelta(days=_PAD_DAYS)
    hi = end + dt.timedelta(days=_PAD_DAYS)
    hol = (
        holidays.filter(F.col("holiday_date").between(F.lit(lo), F.lit(hi)))
        .select(F.col("holiday_date").alias("calendar_date"), F.lit(True).alias("is_holiday"))
        .distinct()
    )
    days = _day_span(spark, lo, hi).join(hol, "calendar_date", "left")
    wd = F.weekday("calendar_date")
    days = days.select(
        "calendar_date",
        weekday_name(F.col("calendar_date")).alias("weekday"),
        F.when(wd == 5, "Saturday")
        .when(wd == 6, "Sunday")
        .when(F.col("is_holiday"), "Holiday")
        .alias("day_type"),
    ).withColumn("is_business", F.col("day_type").isNull())

    ordered = Window.orderBy("calendar_date")
    later_first = Window.orderBy(F.col("calendar_date").desc()).rowsBetween(Window.unboundedPreceding, -1)
    biz_date = F.when(F.col("is_business"), F.col("calendar_date"))
    days = days.select(
        "*",
        F.lag("is_business", 1).over(ordered).alias("_b1"),
        F.lag("is_business", 2).over(ordered).alias("_b2"),
        F.min(biz_date).over(later_first).alias("_next_after"),
    )
    d = F.col("calendar_date")
    wd = F.weekday(d)
    adjusted = (
        F.when(F.col("is_business"), d)
        .when((wd == 5) & F.col("_b1"), F.date_sub(d, 1))
        .when((wd == 5) & F.col("_b2"), F.date_sub(d, 2))
        .when((wd == 4) & F.col("_b1"), F.date_sub(d, 1))
        .otherwise(F.col("_next_after"))
    )
    return days.select(
        "calendar_date",
        "weekday",
        "day_type",
        "is_business",
        adjusted.alias("adjusted_date"),
        F.when(F.col("is_business"), d).otherwise(F.col("_next_after")).alias("next_business_date"),
    ).filter(F.col("calendar_date").between(F.lit(start), F.lit(end)))


# United States federal holidays. Fixed-date holidays as (name, month, day);
# the others as (name, month, weekday with Monday = 0, nth occurrence, where
# -1 means the last one in the month).
US_FIXED_HOLIDAYS = (
    ("New Year's Day", 1, 1),
    ("Juneteenth National Independence Day", 6, 19),
    ("Independence Day", 7, 4),
    ("Veterans Day", 11, 11),
    ("Christmas Day", 12, 25),
)
US_FLOATING_HOLIDAYS = (
    ("Martin Luther King Jr. Day", 1, 0, 3),
    ("Washington's Birthday", 2, 0, 3),
    ("Memorial Day", 5, 0, -1),
    ("Labor Day", 9, 0, 1),
    ("Columbus Day", 10, 0, 2),
    ("Thanksgiving", 11, 3, 4),
)


def us_federal_holidays(spark: SparkSession, first_year: int, last_year: int) -> DataFrame:
    """Generate US federal holidays with their observed days.

    A fixed-date holiday on a Saturday is also observed the Friday before, on
    a Sunday the Monday after, across a year end too. Returns holiday_date,
    holiday_name and kind ('federal' or 'observed').
    """
    years = spark.range(first_year, last_year + 1, 1, 1).select(F.col("id").cast("int").alias("year"))
    fixed = F.array(
        *[F.struct(F.lit(n).alias("name"), F.lit(m).alias("month"), F.lit(d).alias("day")) for n, m, d in US_FIXED_HOLIDAYS]
    )
    fixed_days = years.select(F.explode(fixed).alias("h"), "year").select(
        F.col("h.name").alias("holiday_name"),
        F.make_date("year", F.col("h.month"), F.col("h.day")).alias("holiday_date"),
    )
    floating = F.array(
        *[
            F.struct(F.lit(n).alias("name"), F.lit(m).alias("month"), F.lit(w).alias("wd"), F.lit(k).alias("nth"))
            for n, m, w, k in US_FLOATING_HOLIDAYS
        ]
    )
    fl = years.select(F.explode(floating).alias("h"), "year")
    first_of_month = F.make_date("year", F.col("h.month"), F.lit(1))
    first_match = F.date_add(first_of_month, F.pmod(F.col("h.wd") - F.weekday(first_of_month), F.lit(7)))
    last_of_month = F.last_day(first_of_month)
    last_match = F.date_sub(last_of_month, F.pmod(F.weekday(last_of_month) - F.col("h.wd"), F.lit(7)))
    floating_days = fl.select(
        F.col("h.name").alias("holiday_name"),
        F.when(F.col("h.nth") == -1, last_match)
        .otherwise(F.date_add(first_match, (F.col("h.nth") - 1) * 7))
        .alias("holiday_date"),
    )
    wd = F.weekday("holiday_date")
    observed = fixed_days.filter(wd >= 5).select(
        F.concat(F.col("holiday_name"), F.lit(" (observed)")).alias("holiday_name"),
        F.when(wd == 5, F.date_sub("holiday_date", 1)).otherwise(F.date_add("holiday_date", 1)).alias("holiday_date"),
    )
    actual = fixed_days.unionByName(floating_days).withColumn("kind", F.lit("federal"))
    return actual.unionByName(observed.withColumn("kind", F.lit("observed"))).select(
        "holiday_date", "holiday_name", "kind"
    )


def merge_holiday_lists(generated: DataFrame, listed: DataFrame) -> DataFrame:
    """One row per date that is generated or listed, with flags telling which."""
    g = generated.select("holiday_date").distinct().withColumn("generated", F.lit(True))
    lst = (
        listed.filter(F.col("holiday_date").isNotNull())
        .select("holiday_date")
        .distinct()
        .withColumn("listed", F.lit(True))
    )
    return g.join(lst, "holiday_date", "full").select(
        "holiday_date",
        F.coalesce("generated", F.lit(False)).alias("generated"),
        F.coalesce("listed", F.lit(False)).alias("listed"),
    )
