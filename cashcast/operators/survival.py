"""How long invoices stay unpaid, with those still open counted as far as they got.

Averages over settled invoices make a customer who is now paying late look fast, since its slow
invoices are still open. The product-limit estimate has both: an open invoice counts among those at
risk up to its present age, and says nothing about what comes after.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cashcast.operators.ledger import OPEN, SETTLED

CUSTOMER = ("company", "cust_id")


def payment_survival_curve(ledger: DataFrame, cutoff: dt.date) -> DataFrame:
    """Share of each customer's invoices unpaid after so many days: one row for each day with a payment.

    ``ledger`` is the cleaned ledger; invoices dated after the cutoff are not known yet, and payments after
    it count as not made. A payment before the invoice date counts on day 0. Rows without the dates they need
    or with another status are left out. Invoices are counted per customer and day first, so a large
    customer costs as much as it has distinct days.
    """
    settled, today = F.col("status") == SETTLED, F.lit(cutoff)
    paid = settled & (F.col("collection_date") <= today)
    waits = (F.col("status") == OPEN) | (settled & (F.col("collection_date") > today))
    days = F.when(paid, F.greatest("derived_lag", F.lit(0))).when(waits, F.datediff(today, "doc_date"))
    rows = ledger.where(F.col("doc_date") <= today).select(*CUSTOMER, days.alias("days"), paid.cast("long").alias("paid"))
    counts = rows.where("days is not null").groupBy(*CUSTOMER, "days").agg(F.count("*").alias("rows"), F.sum("paid").alias("paid"))
    customer = Window.partitionBy(*CUSTOMER).orderBy("days")
    at_risk = F.sum("rows").over(customer.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    counts = counts.withColumn("at_risk", at_risk).where("paid > 0")
    share = F.product(1 - F.col("paid") / F.col("at_risk")).over(customer.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return counts.select(*CUSTOMER, "days", "at_risk", "paid", share.alias("unpaid_share"))
