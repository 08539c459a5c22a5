"""Back-test of the open-invoice model.

The model is replayed at an earlier cutoff using only what was known then:
statistics and weekday profiles from payments made on or before that date.
Every invoice open at that date is dated: those settled since, whose payment
date is known, and those still open in the ledger, which count as not paid
in any week up to the ledger's snapshot. Predicted cash per forecast week is
compared with what actually arrived; the error in days is measured on the
settled ones.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashcast.functions.dates import forecast_week
from cashcast.functions.ladders import first_after
from cashcast.operators import behaviour, receivables, statistics
from cashcast.operators.ledger import open_rows, settled_rows, with_age
from cashcast.operators.payment_chance import HORIZON_DAYS, with_payment_chance

# How far before the run's cutoff the replay happens by default (13 weeks).
DEFAULT_LOOKBACK_DAYS = 91


def open_at(ledger: DataFrame, replay: dt.date, max_age_days: int) -> DataFrame:
    """Invoices that were open and not too old at an earlier date: settled after it, or still open now."""
    settled_later = settled_rows(ledger).filter(
        (F.col("doc_date") <= F.lit(replay)) & (F.col("collection_date") > F.lit(replay))
    )
    still_open = open_rows(ledger).filter(F.col("doc_date") <= F.lit(replay)).withColumn(
        "collection_date", F.lit(None).cast("date")
    )
    return with_age(settled_later.unionByName(still_open), replay, max_age_days).filter("kept")


def replayed_invoices(ctx, replay: dt.date | None = None) -> tuple[DataFrame, dt.date]:
    """Invoices open at the replay date with the payment date predicted then, and that date.

    collection_date is when an invoice was paid since, null if it still is open. ladder and
    rung_dates are the customer's lags and the dates they gave.
    """
    cfg = ctx.cfg
    b = replay or cfg.cutoff - dt.timedelta(days=DEFAULT_LOOKBACK_DAYS)
    shift = cfg.cutoff - b
    bcfg = replace(cfg.with_cutoff(b), history_start=cfg.history_start - shift)
    # Rows that reached the extract later were not known at the replay cutoff.
    arrived = ctx.ledger.filter(F.to_date("extracted_at") <= F.lit(b))
    known = arrived.filter(
        F.col("collection_date").isNull() | (F.col("collection_date") <= F.lit(b))
    )
    hist = statistics.history_rows(arrived, bcfg.history_start, paid_by=b)
    ladders = receivables.payment_ladder(statistics.customer_statistics(hist), bcfg.ladder_gap_days)
    profiles = behaviour.profile_numbers(behaviour.weekday_profile(known))
    test = open_at(ctx.ledger, b, bcfg.max_age_days)
    rows = receivables.attach_habits(test, ladders, profiles)
    rows = rows.withColumn("rung_dates", receivables.snapped_rungs(ctx.business_days, bcfg.lead_days))
    return rows.withColumn("predicted_date", first_after(F.col("rung_dates"), b)), b


def lag_model_backtest(ctx, backtest_cutoff: dt.date | None = None) -> DataFrame:
    dated, b = replayed_invoices(ctx, backtest_cutoff)
    err = F.datediff("predicted_date", "collection_date")
    pred_week = forecast_week(F.datediff("predicted_date", F.lit(b)))
    actual_week = forecast_week(F.datediff("collection_date", F.lit(b)))
    zero = F.lit(0).cast("decimal(18,2)")
    predicted = dated.select(
        pred_week.alias("week"),
        F.col("amount").alias("predicted_amount"),
        zero.alias("actual_amount"),
        F.when(F.col("predicted_date").isNotNull(), 1).otherwise(0).alias("dated"),
        F.abs(err).alias("abs_error"),
        (F.abs(err) <= 7).cast("int").alias("within_week"),
    )
    actual = dated.filter(F.col("collection_date").isNotNull()).select(
        actual_week.alias("week"),
        zero.alias("predicted_amount"),
        F.col("amount").alias("actual_amount"),
        F.lit(0).alias("dated"),
        F.lit(None).cast("int").alias("abs_error"),
        F.lit(None).cast("int").alias("within_week"),
    )
    return (
        predicted.unionByName(actual)
        .groupBy("week")
        .agg(
            F.lit(b).alias("backtest_cutoff"),
            F.sum("predicted_amount").cast("decimal(18,2)").alias("predicted_amount"),
            F.sum("actual_amount").cast("decimal(18,2)").alias("actual_amount"),
            F.sum("dated").cast("bigint").alias("dated_invoices"),
            F.avg("abs_error").alias("mean_abs_error_days"),
            F.avg("within_week").alias("share_within_7_days"),
        )
        .select(
            "backtest_cutoff", "week", "predicted_amount", "actual_amount",
            "dated_invoices", "mean_abs_error_days", "share_within_7_days",
        )
    )


def backtest_by_customer(ctx, backtest_cutoff: dt.date | None = None) -> DataFrame:
    """Error per customer and ladder rung, over the replayed invoices that were paid since.

    Shows whose gap or lead needs tuning: a rung whose mean error is far below 0 comes too early.
    Invoices that no rung could date have a null rung.
    """
    dated, b = replayed_invoices(ctx, backtest_cutoff)
    paid = dated.where("collection_date is not null")
    place = F.array_position(F.transform("rung_dates", lambda d: d > F.lit(b)), True)
    paid = paid.withColumn("rung", F.when(F.col("predicted_date").isNotNull(), place).cast("int"))
    lag = F.get("ladder", F.col("rung") - 1)
    error = F.datediff("predicted_date", "collection_date")
    rows = paid.select("company", "cust_id", "rung", lag.alias("lag"), "amount", error.alias("error"))
    return rows.groupBy("company", "cust_id", "rung").agg(
        F.first("lag").alias("lag"),
        F.count("*").alias("invoices"),
        F.sum("amount").cast("decimal(18,2)").alias("amount"),
        F.avg("error").alias("mean_error_days"),
        F.avg(F.abs("error")).alias("mean_abs_error_days"),
        F.avg((F.abs("error") <= 7).cast("int")).alias("share_within_7"),
    )


def payment_chance(ctx, test_date: dt.date | None = None) -> DataFrame:
    """Chance of payment within four weeks, for invoices open at an earlier date and for those open today.

    paid tells whether the earlier ones were; it is null for today's.
    """
    b = test_date or ctx.cfg.cutoff - dt.timedelta(days=DEFAULT_LOOKBACK_DAYS)
    soon = F.coalesce(F.col("collection_date") <= F.lit(b + dt.timedelta(days=HORIZON_DAYS)), F.lit(False))
    tested = open_at(ctx.ledger, b, ctx.cfg.max_age_days).withColumn("paid", soon)
    today = receivables.kept_open_rows(ctx.ledger, ctx.cfg).withColumn("paid", F.lit(None).cast("boolean"))
    columns = ["ref_nbr", "company", "cust_id", "customer_name", "doc_date", "amount", "chance", "paid"]
    scored = [
        with_payment_chance(rows, ctx.ledger, day).select(F.lit(day).alias("as_of"), *columns)
        for rows, day in ((tested, b), (today, ctx.cfg.cutoff))
    ]
    return scored[0].unionByName(scored[1])
