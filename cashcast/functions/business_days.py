"""Business-day arithmetic as plain column expressions.

Snapping a date to a customer's preferred weekday needs the calendar inside
an array fold, where a join is impossible. The calendar is therefore held as
two literal arrays of day offsets, indexed by days since the start of the
span: the offset to the adjusted date and the offset to the next business
day on or after the date. A lookup is a constant-time array access that stays
inside the JVM. The arrays hold one small integer per calendar day, so their
size depends only on the calendar span, which is checked, never on the data.
The span has to cover every holiday with a month to spare. Outside it only
weekends close a day: Saturday adjusts to Friday, Sunday to Monday.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Upper bound on the days a lookup may hold (about a century).
MAX_CALENDAR_DAYS = 40_000


@dataclass(frozen=True)
class BusinessDays:
    first_day: dt.date
    adjust_offsets: tuple[int, ...]
    forward_offsets: tuple[int, ...]

    @classmethod
    def from_calendar(cls, calendar: DataFrame) -> "BusinessDays":
        """Build the lookup from a business calendar (see ``operators.calendar``).

        One small aggregate brings the span's offsets to the driver, like the
        build side of a broadcast join; the span is checked to be gap-free and
        bounded first.
        """
        row = calendar.agg(
            F.min("calendar_date").alias("lo"),
            F.max("calendar_date").alias("hi"),
            F.count(F.lit(1)).alias("n"),
            F.sort_array(
                F.collect_list(
                    F.struct(
                        "calendar_date",
                        F.datediff("adjusted_date", "calendar_date").alias("adj"),
                        F.datediff("next_business_date", "calendar_date").alias("fwd"),
                    )
                )
            ).alias("days"),
        ).first()
        days = (row["hi"] - row["lo"]).days + 1
        if days > MAX_CALENDAR_DAYS or row["n"] != days:
            raise ValueError(f"calendar must be a gap-free span of at most {MAX_CALENDAR_DAYS} days")
        packed = row["days"]
        return cls(row["lo"], tuple(r["adj"] for r in packed), tuple(r["fwd"] for r in packed))

    @staticmethod
    def _table(offsets: tuple[int, ...]) -> Column:
        # One text literal that constant folding turns into an array literal.
        return F.split(F.lit(",".join(str(o) for o in offsets)), ",").cast("array<int>")

    @cached_property
    def _adjust_table(self) -> Column:
        return self._table(self.adjust_offsets)

    @cached_property
    def _forward_table(self) -> Column:
        return self._table(self.forward_offsets)

    def _offset(self, d: Column, table: Column, size: int, outside: Column) -> Column:
        idx = F.datediff(d, F.lit(self.first_day))
        inside = (idx >= 0) & (idx < size)
        return F.when(inside, F.try_element_at(table, idx + 1)).otherwise(outside)

    def adjust(self, d: Column) -> Column:
        """Business-day adjusted date (weekend and holiday rules of the calendar)."""
        wd = F.weekday(d)
        outside = F.when(wd == 5, -1).when(wd == 6, 1).otherwise(0)
        return F.date_add(d, self._offset(d, self._adjust_table, len(self.adjust_offsets), outside))

    def next_business(self, d: Column) -> Column:
        """First business day on or after ``d``; never moves backwards."""
        wd = F.weekday(d)
        outside = F.when(wd == 5, 2).when(wd == 6, 1).otherwise(0)
        return F.date_add(d, self._offset(d, self._forward_table, len(self.forward_offsets), outside))

    def snap(self, d: Column, weekdays: Column) -> Column:
        """Move ``d`` to the first preferred weekday that is a business day.

        ``weekdays`` is an array of weekday numbers (Monday = 0), most
        preferred first. With no weekdays the date is just adjusted. Otherwise
        for each weekday in order: move forward 0-6 days to it, adjust; if the
        adjusted date equals the moved date it is returned, else the search
        goes on from the adjusted date. After the last weekday the last
        adjusted date is returned. The result is a business day but may lie
        before ``d``.
        """

        def step(acc: Column, w: Column) -> Column:
            cur = acc["d"]
            moved = F.date_add(cur, F.pmod(w - F.weekday(cur), F.lit(7)))
            adjusted = self.adjust(moved)
            return F.when(acc["done"], acc).otherwise(
                F.struct(adjusted.alias("d"), (adjusted == moved).alias("done"))
            )

        prefs = F.coalesce(weekdays, F.array().cast("array<int>"))
        start = F.struct(d.alias("d"), F.lit(False).alias("done"))
        folded = F.aggregate(prefs, start, step, lambda acc: acc["d"])
        return F.when(F.size(prefs) == 0, self.adjust(d)).otherwise(folded)


@dataclass(frozen=True)
class CalendarChoice(BusinessDays):
    """Several calendars of one span, one after the other in the same lookup.

    ``choice`` is the number of each row's calendar, from 0.
    """

    count: int = 1
    choice: Column | None = None

    @classmethod
    def of(cls, calendars: list[BusinessDays], choice: Column) -> "CalendarChoice":
        """Put calendars together that begin on the same day and are equally long."""
        adjust = tuple(o for c in calendars for o in c.adjust_offsets)
        forward = tuple(o for c in calendars for o in c.forward_offsets)
        if len({(c.first_day, len(c.adjust_offsets)) for c in calendars}) != 1 or len(adjust) > MAX_CALENDAR_DAYS:
            raise ValueError(f"calendars must have one span and at most {MAX_CALENDAR_DAYS} days together")
        return cls(calendars[0].first_day, adjust, forward, len(calendars), choice)

    def _offset(self, d: Column, table: Column, size: int, outside: Column) -> Column:
        idx, days = F.datediff(d, F.lit(self.first_day)), size // self.count
        inside = (idx >= 0) & (idx < days)
        return F.when(inside, F.try_element_at(table, self.choice * days + idx + 1)).otherwise(outside)
