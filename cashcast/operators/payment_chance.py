"""How likely an open invoice is to be paid within the next weeks.

Of a customer's past payments that took longer than the invoice's present age, some came within the next
weeks: that share is the chance. A customer with few such payments borrows from its company, and a
company from all. Equal invoices have equal chances.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashcast.operators.ledger import settled_rows

HORIZON_DAYS = 28
#: The wider group's share counts like this many payments of the narrower one.
PRIOR_PAYMENTS = 4
#: Payments older than this say little about today.
HISTORY_DAYS = 365
GROUPS = (["every"], ["every", "company"], ["every", "company", "cust_id"])


def with_payment_chance(invoices: DataFrame, ledger: DataFrame, as_of: dt.date, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Add chance, learned from payments that were made and known by ``as_of``, to open invoices.

    Payments are counted per customer and lag, and looked up once per customer and age, so neither grows
    with the number of invoices on a day. Without any longer payment anywhere the chance is 0.
    """
    today = F.lit(as_of)
    known = settled_rows(ledger).where((F.to_date("extracted_at") <= today) & F.col("collection_date").between(F.date_sub(today, HISTORY_DAYS), today))
    lags = known.where("derived_lag is not null").groupBy("company", "cust_id", F.col("derived_lag").alias("lag")).agg(F.count("*").alias("n"))
    lags = lags.withColumn("every", F.lit(0))
    invoices = invoices.withColumns({"every": F.lit(0), "_age": F.datediff(today, "doc_date")})
    chances = invoices.select(*GROUPS[-1], "_age").distinct().withColumn("chance", F.lit(0.0))
    for keys in GROUPS:
        ages = chances.select(*keys, "_age").distinct()
        counts = lags.groupBy(*keys, "lag").agg(F.sum("n").alias("n"))
        soon = F.when(F.col("lag") <= F.col("_age") + horizon, F.col("n")).otherwise(0)
        found = ages.join(counts, keys).where("lag > _age").groupBy(*keys, "_age").agg(F.sum("n").alias("longer"), F.sum(soon).alias("soon"))
        longer, paid = F.coalesce("longer", F.lit(0)), F.coalesce("soon", F.lit(0))
        prior = 0 if keys == GROUPS[0] else PRIOR_PAYMENTS
        share = F.coalesce(F.try_divide(paid + prior * F.col("chance"), longer + prior), F.lit(0.0))
        chances = chances.join(found, [*keys, "_age"], "left").select(*GROUPS[-1], "_age", share.alias("chance"))
    return invoices.join(chances, [*GROUPS[-1], "_age"], "left").drop("every", "_age")


def chance_errors(scored: DataFrame) -> DataFrame:
    """Mean squared error of the chances per test date, next to that of the plain share of paid invoices."""
    paid = F.col("paid").cast("double")
    tested = scored.where("paid is not null").groupBy("as_of").agg(
        F.count("*").alias("invoices"), F.avg(paid).alias("paid_share"), F.avg((F.col("chance") - paid) ** 2).alias("error")
    )
    return tested.withColumn("plain_error", F.col("paid_share") * (1 - F.col("paid_share")))
