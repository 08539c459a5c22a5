"""What customers do: payment weekdays, trailing lag, billing day.

Three different customer keys are in use and are never merged:
(customer_name, cust_id) for weekday habits, (company, cust_id) for lag
statistics, and the upper-cased cust_id alone for trailing habits.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cashcast.functions.dates import WEEKDAYS, weekday_number
from cashcast.operators.ledger import OPEN, SETTLED, customer_key, settled_rows

PROFILE_KEYS = ["customer_name", "cust_id"]


def _weekday_counts(ledger: DataFrame) -> DataFrame:
    """Per (customer_name, cust_id): settled rows in total and per payment weekday.

    One aggregation, partially combined on the map side, so a customer with
    a large share of the ledger costs no more than any other.
    """
    paid = settled_rows(ledger).filter(F.col("doc_date").isNotNull() & F.col("collection_date").isNotNull())
    per_day = [
        F.struct(
            F.count_if(F.col("collection_weekday") == w).alias("weekday_count"),
            F.lit(w).alias("collection_weekday"),
        )
        for w in WEEKDAYS
    ]
    return paid.groupBy(*PROFILE_KEYS).agg(
        F.count(F.lit(1)).alias("total_count"), F.array(*per_day).alias("counts")
    )


def weekday_shares(ledger: DataFrame) -> DataFrame:
    """Each weekday's share of a customer's settled payments, by count of rows."""
    counts = _weekday_counts(ledger)
    return (
        counts.select(*PROFILE_KEYS, "total_count", F.explode("counts").alias("c"))
        .filter(F.col("c.weekday_count") > 0)
        .select(
            *PROFILE_KEYS,
            F.col("c.collection_weekday").alias("collection_weekday"),
            F.col("c.weekday_count").alias("weekday_count"),
            "total_count",
            (F.col("c.weekday_count") / F.col("total_count")).alias("share"),
        )
    )


def weekday_profile(ledger: DataFrame) -> DataFrame:
    """Each customer's payment weekdays, most frequent first, ties by name."""
    counts = _weekday_counts(ledger)
    ranked = F.sort_array(
        F.transform(
            F.filter("counts", lambda c: c["weekday_count"] > 0),
            lambda c: F.struct((-c["weekday_count"]).alias("k"), c["collection_weekday"].alias("w")),
        )
    )
    return counts.select(*PROFILE_KEYS, F.transform(ranked, lambda r: r["w"]).alias("weekdays"))


def profile_numbers(profile: DataFrame) -> DataFrame:
    """The profile with weekday numbers (Monday = 0) for snapping."""
    return profile.select(*PROFILE_KEYS, F.transform("weekdays", weekday_number).alias("weekday_nums"))


def weekday_counts(ledger: DataFrame) -> DataFrame:
    """Settled rows per (customer_name, cust_id, collection_weekday), the mergeable form of the profile."""
    paid = settled_rows(ledger).filter(F.col("doc_date").isNotNull() & F.col("collection_date").isNotNull())
    return paid.groupBy(*PROFILE_KEYS, "collection_weekday").agg(F.count(F.lit(1)).alias("weekday_count"))


def profile_from_counts(counts: DataFrame) -> DataFrame:
    """Weekday profile from per-weekday counts (at most seven rows per customer)."""
    ranked = F.sort_array(
        F.collect_list(F.struct((-F.col("weekday_count")).alias("k"), F.col("collection_weekday").alias("w")))
    )
    return counts.filter(F.col("weekday_count") > 0).groupBy(*PROFILE_KEYS).agg(
        F.transform(ranked, lambda r: r["w"]).alias("weekdays")
    )


def weekday_lag_summary(ledger: DataFrame) -> DataFrame:
    """Count, sum and mean of the derived lag per customer and per customer and weekday."""
    paid = settled_rows(ledger)
    g = paid.groupingSets(
        [PROFILE_KEYS + ["collection_weekday"], PROFILE_KEYS], *PROFILE_KEYS, "collection_weekday"
    ).agg(
        F.grouping("collection_weekday").alias("_all"),
        F.count("derived_lag").alias("lag_count"),
        F.sum("derived_lag").cast("bigint").alias("lag_sum"),
        F.avg("derived_lag").alias("lag_mean"),
    )
    return g.filter((F.col("_all") == 1) | F.col("collection_weekday").isNotNull()).select(
        *PROFILE_KEYS,
        F.when(F.col("_all") == 1, F.lit("ALL")).otherwise(F.col("collection_weekday")).alias("collection_weekday"),
        "lag_count",
        "lag_sum",
        "lag_mean",
    )


def payment_habits(ledger: DataFrame, before: dt.date, days: int = 90) -> DataFrame:
    """Trailing payment lag and billing day per upper-cased customer id, from one daily aggregate.

    trailing_lag: mean supplied days-to-pay of settled invoices dated in the
    ``days`` up to the customer's latest settled invoice. billing_day: mean
    day of month of invoices of any status dated in the ``days`` up to the
    customer's latest invoice on or before ``before``. Both come from one
    aggregate with a row per customer and invoice day, so a customer's window
    partition holds at most one row per calendar day however many invoices
    it has. has_settled and has_billing tell whether each measure applies.
    """
    settled = F.col("status") == SETTLED
    daily = (
        ledger.filter(F.col("doc_date").isNotNull())
        .groupBy(customer_key().alias("cust_id"), "doc_date")
        .agg(
            F.count_if(settled).alias("settled_n"),
            F.sum(F.when(settled, F.col("dso_days"))).alias("s"),
            F.count(F.when(settled, F.col("dso_days"))).alias("n"),
            F.count(F.lit(1)).alias("all_n"),
        )
    )
    per_customer = Window.partitionBy("cust_id")
    daily = daily.select(
        "*",
        F.max(F.when(F.col("settled_n") > 0, F.col("doc_date"))).over(per_customer).alias("latest_settled"),
        F.max(F.when(F.col("doc_date") <= F.lit(before), F.col("doc_date"))).over(per_customer).alias("latest_billed"),
    )
    in_lag = (F.col("settled_n") > 0) & (F.col("doc_date") >= F.date_sub("latest_settled", days))
    in_bill = (F.col("doc_date") <= F.col("latest_billed")) & (F.col("doc_date") >= F.date_sub("latest_billed", days))
    n = F.sum(F.when(in_lag, F.col("n")))
    bill_n = F.sum(F.when(in_bill, F.col("all_n")))
    return daily.groupBy("cust_id").agg(
        (F.sum(F.when(in_lag, F.col("s"))) / F.when(n > 0, n)).alias("trailing_lag"),
        (F.sum(F.when(in_bill, F.dayofmonth("doc_date") * F.col("all_n"))) / bill_n).alias("billing_day"),
        F.max(F.col("latest_settled")).isNotNull().alias("has_settled"),
        F.max(F.col("latest_billed")).isNotNull().alias("has_billing"),
    )


def trailing_lag(ledger: DataFrame, days: int = 90, habits: DataFrame | None = None) -> DataFrame:
    """Mean supplied days-to-pay of settled invoices in the ``days`` up to the customer's latest one."""
    h = habits if habits is not None else payment_habits(ledger, dt.date.max, days)
    return h.filter("has_settled").select("cust_id", "trailing_lag")


def billing_day(ledger: DataFrame, before: dt.date, days: int = 90, habits: DataFrame | None = None) -> DataFrame:
    """Mean day of month of invoices in the ``days`` up to the customer's latest invoice on or before ``before``."""
    h = habits if habits is not None else payment_habits(ledger, before, days)
    return h.filter("has_billing").select("cust_id", "billing_day")


def customer_payment_behaviour(ledger: DataFrame, previous_month_end: dt.date, days: int = 90) -> DataFrame:
    """One row per upper-cased customer id: volumes, trailing lag and billing day."""
    volume = ledger.groupBy(customer_key().alias("cust_id")).agg(
        F.count_if(F.col("status") == SETTLED).alias("settled_rows"),
        F.count_if(F.col("status") == OPEN).alias("open_rows"),
        F.coalesce(F.sum(F.when(F.col("status") == OPEN, F.col("amount"))), F.lit(0).cast("decimal(18,2)"))
        .cast("decimal(18,2)")
        .alias("open_amount"),
        F.countDistinct("customer_name").alias("names"),
    )
    habits = payment_habits(ledger, previous_month_end, days)
    return volume.join(habits, "cust_id", "left").select(
        "cust_id", "settled_rows", "open_rows", "open_amount", "names", "trailing_lag", "billing_day"
    )
