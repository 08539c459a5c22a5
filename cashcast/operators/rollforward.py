"""Why open receivables changed from month to month, from a feed of line versions.

The feed delivers a line when it is issued and again whenever it changed, in no order. Each version
changes its line's balance by some amount in the month in which it arrived, so late news counts when it
became known and closed months never change afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cashcast.functions.dates import utc_date
from cashcast.operators.ledger import OPEN

MOVES = ("invoiced", "collected", "reopened", "adjusted")


def balance_changes(versions: DataFrame) -> DataFrame:
    """What each version changes: company, month, kind of change and amount.

    A line's versions are ordered by arrival, then amount. An open line's balance is its amount (credits
    negative), any other's is 0. The company is that of the line's latest version, upper-cased. A repeated
    version changes nothing.
    """
    line = Window.partitionBy("line_id").orderBy("extracted_at", "amount", "status", "company")
    open_now = F.coalesce(F.col("status") == OPEN, F.lit(False))
    balance = F.when(open_now, F.coalesce("amount", F.lit(0))).otherwise(0).cast("decimal(18,2)")
    rows = versions.select("line_id", "extracted_at", "amount", "status", "company", open_now.alias("open"), balance.alias("balance"))
    latest = F.last("company").over(line.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    rows = rows.withColumns(
        {"owner": latest, "was_open": F.lag("open").over(line), "before": F.coalesce(F.lag("balance").over(line), F.lit(0))}
    )
    kind = (
        F.when(F.col("was_open").isNull(), "invoiced")
        .when(F.col("was_open") & ~F.col("open"), "collected")
        .when(~F.col("was_open") & F.col("open"), "reopened")
        .otherwise("adjusted")
    )
    month = F.trunc(utc_date(F.col("extracted_at")), "month")
    change = F.col("balance") - F.col("before")
    return rows.select(F.upper("owner").alias("company"), month.alias("month"), kind.alias("kind"), change.alias("change"))


def receivables_rollforward(versions: DataFrame) -> DataFrame:
    """Opening balance, changes and closing balance per company and month, quiet months included.

    opening + invoiced - collected + reopened + adjusted = closing, which opens the next month. A
    company's months run from its first version to the feed's last month.
    """
    changes = balance_changes(versions)
    sums = [F.sum(F.when(F.col("kind") == k, F.col("change"))).alias(k) for k in MOVES]
    moved = changes.groupBy("company", "month").agg(*sums)
    last = versions.select(F.trunc(utc_date(F.max("extracted_at")), "month")).scalar()
    quiet = moved.groupBy("company").agg(F.min("month").alias("first"))
    quiet = quiet.select("company", F.explode(F.sequence("first", last, F.expr("interval 1 month"))).alias("month"))
    months = moved.unionByName(quiet, allowMissingColumns=True).groupBy("company", "month")
    months = months.agg(*(F.coalesce(F.sum(k), F.lit(0)).alias(k) for k in MOVES)).withColumn("collected", -F.col("collected"))
    net = F.col("invoiced") - F.col("collected") + F.col("reopened") + F.col("adjusted")
    months = months.withColumn("closing", F.sum(net).over(Window.partitionBy("company").orderBy("month")))
    amounts = {"opening": F.col("closing") - net, **{c: F.col(c) for c in (*MOVES, "closing")}}
    return months.select("company", "month", *(c.cast("decimal(18,2)").alias(n) for n, c in amounts.items()))
