"""Array expressions for payment ladders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _empty_doubles() -> Column:
    return F.array().cast("array<double>")


def _keep_if(keep) -> "callable":
    def step(acc: Column, x: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        return F.when((F.size(acc) == 0) | keep(x, last), F.concat(acc, F.array(x))).otherwise(acc)

    return step


def thin_by_gap(values: Column, gap: float) -> Column:
    """Sort ascending, then keep a value only if it exceeds the last kept value by more than ``gap``.

    The comparison is against the last value kept, not the previous input,
    so a run of close values keeps only its first member.
    """
    return F.aggregate(
        F.array_sort(F.filter(values, lambda v: v.isNotNull())),
        _empty_doubles(),
        _keep_if(lambda x, last: x > last + F.lit(gap)),
    )


def thin_by_ratio(values: Column, percent: float) -> Column:
    """Sort ascending, keep a value only if it exceeds the last kept value times (1 + percent)."""
    return F.aggregate(
        F.array_sort(F.filter(values, lambda v: v.isNotNull())),
        _empty_doubles(),
        _keep_if(lambda x, last: x > last * F.lit(1.0 + percent)),
    )


def first_after(dates: Column, cutoff) -> Column:
    """First element of ``dates`` later than ``cutoff``, null if there is none."""
    ref = cutoff if isinstance(cutoff, Column) else F.lit(cutoff)
    return F.get(F.filter(dates, lambda d: d > ref), 0)
