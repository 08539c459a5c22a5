"""What the open-invoice forecast depends on: its parameters, and how late customers pay.

Both work on the sums of each customer's invoices per invoice date. Dates and lags are the same for
all of them, so a customer with a large share of the ledger shrinks to a few hundred rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cashcast.config import ForecastConfig
from cashcast.functions.business_days import BusinessDays
from cashcast.functions.dates import days_after, forecast_week
from cashcast.functions.ladders import first_after, thin_by_gap
from cashcast.operators.receivables import LADDER_KEYS, attach_habits, kept_open_rows, ladder_candidates, snapped_rungs
from cashcast.operators.statistics import value_histogram


def ladder_parameter_sweep(
    ledger: DataFrame,
    stats: DataFrame,
    profiles: DataFrame,
    bdays: BusinessDays,
    cfg: ForecastConfig,
    gaps: Sequence[int] = (7, 14, 21, 28),
    leads: Sequence[int] = (0, 2, 4, 7),
) -> DataFrame:
    """Weekly open-invoice cash for every ladder gap with every lead; undated invoices have a null week."""
    invoices = kept_open_rows(ledger, cfg).groupBy(*LADDER_KEYS, "customer_name", "doc_date").agg(
        F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("invoices")
    )
    by_gap = F.create_map(*(c for g in gaps for c in (F.lit(g), thin_by_gap(ladder_candidates(stats), float(g)))))
    rows = attach_habits(invoices, stats.select(*LADDER_KEYS, by_gap.alias("ladders")), profiles)
    rows = rows.withColumn("gap_days", F.explode(F.array(*map(F.lit, gaps))))
    rows = rows.withColumn("lead_days", F.explode(F.array(*map(F.lit, leads))))
    rows = rows.withColumn("ladder", F.col("ladders")[F.col("gap_days")])
    date = first_after(snapped_rungs(bdays, F.col("lead_days")), cfg.cutoff)
    rows = rows.withColumn("week", forecast_week(days_after(date, cfg.cutoff)))
    return rows.groupBy("gap_days", "lead_days", "week").agg(
        F.sum("amount").cast("decimal(18,2)").alias("amount"), F.sum("invoices").alias("invoices")
    )


def payment_chances(invoices: DataFrame, history: DataFrame, cfg: ForecastConfig) -> DataFrame:
    """Add to rows of one customer and invoice date each the weeks of possible payment and their chances.

    A customer's past lags longer than an invoice's age are equally likely to be the invoice's own.
    Without such a lag the week is null and certain.
    """
    columns = invoices.columns
    lags = value_histogram(history).groupBy(*LADDER_KEYS, F.floor("v").alias("lag")).agg(F.sum("n").alias("n"))
    i, p = invoices.withColumn("age", F.datediff(F.lit(cfg.cutoff), "doc_date")).alias("i"), lags.alias("p")
    same = (F.col("i.company") == F.col("p.company")) & (F.col("i.cust_id") == F.col("p.cust_id"))
    rows = i.join(p, same & (F.col("lag") > F.col("age")), "left").select("i.*", "lag", F.coalesce("n", F.lit(1)).alias("n"))
    rows = rows.withColumn("week", forecast_week((F.col("lag") - F.col("age")).cast("int")))
    rows = rows.groupBy(*columns, "week").agg(F.sum("n").alias("n"))
    chance = F.col("n") / F.sum("n").over(Window.partitionBy(*LADDER_KEYS, "doc_date"))
    return rows.select(*columns, "week", chance.alias("chance"))


def cash_range_forecast(ledger: DataFrame, history: DataFrame, cfg: ForecastConfig) -> DataFrame:
    """Expected open-invoice cash per week and its standard deviation.

    Invoices are independent, with the chances of ``payment_chances``. Those older than any past lag are
    expected in a null week.
    """
    amount = F.col("amount").cast("double")
    invoices = kept_open_rows(ledger, cfg).groupBy(*LADDER_KEYS, "doc_date").agg(
        F.sum(amount).alias("amount"), F.sum(amount * amount).alias("squares")
    )
    return payment_chances(invoices, history, cfg).groupBy("week").agg(
        F.sum(F.col("amount") * F.col("chance")).alias("expected_amount"),
        F.sqrt(F.sum(F.col("squares") * F.col("chance") * (1 - F.col("chance")))).alias("stddev"),
    )


def credit_adjusted_forecast(detail: DataFrame, credits: DataFrame) -> DataFrame:
    """Weekly cash of dated invoices after customers deduct their open credits from what they pay first.

    ``credits`` has company, cust_id and amount, positive. Credit beyond a customer's dated invoices is in
    a row with a null week. Invoices are added up per customer and day first, so that a large
    customer has a few hundred rows to go through.
    """
    days = detail.where("final_date is not null").groupBy(*LADDER_KEYS, "final_date", "week").agg(F.sum("amount").alias("gross"))
    in_order = Window.partitionBy(*LADDER_KEYS).orderBy("final_date")
    days = days.withColumns({"due": F.sum("gross").over(in_order), "last": F.lead("week").over(in_order).isNull()})
    rows = days.join(credits.groupBy(*LADDER_KEYS).agg(F.sum("amount").alias("credit")), LADDER_KEYS, "full")
    gross, due, credit = (F.coalesce(c, F.lit(0)) for c in ("gross", "due", "credit"))
    used = F.greatest(F.least(gross, credit - due + gross), F.lit(0))
    unused = F.when(F.coalesce("last", F.lit(True)), F.greatest(credit - due, F.lit(0))).otherwise(0)

    def entry(week: Column, invoiced: Column, deducted: Column) -> Column:
        money = "decimal(28,2)"
        return F.struct(week.cast("int").alias("week"), invoiced.cast(money).alias("gross"), deducted.cast(money).alias("credit"))

    entries = F.array(entry(F.col("week"), gross, used), entry(F.lit(None), F.lit(0), unused))
    rows = rows.select(F.inline(entries)).where("week is not null or credit > 0")
    sums = rows.groupBy("week").agg(F.sum("gross").alias("gross"), F.sum("credit").alias("credit"))
    amounts = {"gross_amount": F.col("gross"), "credit_amount": F.col("credit"), "net_amount": F.col("gross") - F.col("credit")}
    return sums.select("week", *(c.cast("decimal(18,2)").alias(n) for n, c in amounts.items()))
