"""Why expected open-invoice cash per week changed from one forecast to a later one.

Both forecasts are made anew from the change feed, each with the lines as they were known at its cutoff.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashcast.functions.dates import utc_date
from cashcast.operators.ledger import OPEN
from cashcast.plans.context import ForecastContext
from cashcast.plans.snapshot import latest_versions

REASONS = ("invoiced", "settled", "amended", "moved")


def _forecast(ctx: ForecastContext, cutoff: dt.date) -> tuple[DataFrame, DataFrame]:
    """The lines known at the end of the cutoff day, and the open ones' expected week (its Monday) and amount."""
    known = ctx.ledger_versions.where(utc_date(F.col("extracted_at")) <= F.lit(cutoff))
    lines = latest_versions(known, "line_id")
    then = ForecastContext(ctx.spark, ctx.paths, ctx.cfg.with_cutoff(cutoff), raw_ledger=lines)
    monday = F.date_sub("final_date", F.weekday("final_date"))
    return lines, then.detail.where("final_date is not null").select("line_id", monday.alias("week_start"), "amount")


def forecast_change_bridge(ctx: ForecastContext, first: dt.date, second: dt.date) -> DataFrame:
    """Expected cash per week at two cutoffs and what accounts for the difference.

    A line's change counts as invoiced if the first ledger lacks it, else as settled if it is no longer open
    in the second, else as amended if both forecasts expect it in that week, else as moved.
    before_amount plus the four reasons is after_amount.
    """
    old_lines, before = _forecast(ctx, first)
    new_lines, after = _forecast(ctx, second)
    line = ["line_id"]
    both = before.toDF("line_id", "old_week", "old").join(after.toDF("line_id", "new_week", "new"), line, "full")
    both = both.join(old_lines.select("line_id", F.lit(True).alias("known")), line, "left")
    both = both.join(new_lines.select("line_id", (F.col("status") == OPEN).alias("open")), line, "left")
    reason = (
        F.when(F.col("known").isNull(), "invoiced")
        .when(~F.coalesce("open", F.lit(False)), "settled")
        .when(F.col("old_week") == F.col("new_week"), "amended")
        .otherwise("moved")
    )
    zero = F.lit(0).cast("decimal(18,2)")
    moves = F.array(
        F.struct(F.col("old_week").alias("week_start"), F.col("old").alias("before"), zero.alias("after")),
        F.struct(F.col("new_week").alias("week_start"), zero.alias("before"), F.col("new").alias("after")),
    )
    rows = both.select(reason.alias("reason"), F.inline(moves)).where("week_start is not null")
    change = F.col("after") - F.col("before")
    sums = {"before_amount": F.col("before"), **{r: F.when(F.col("reason") == r, change).otherwise(0) for r in REASONS}, "after_amount": F.col("after")}
    return rows.groupBy("week_start").agg(*(F.sum(c).cast("decimal(18,2)").alias(n) for n, c in sums.items()))
