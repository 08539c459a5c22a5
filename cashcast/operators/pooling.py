"""Expected days-to-pay that trust a customer's own history only as far as it goes.

A customer with two payments says little about its next one, so its mean is drawn towards that of its
company. How far depends on how much customers of the company differ from each other compared with how
much one customer's payments vary (variance components by the method of moments).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashcast.operators.ledger import open_rows
from cashcast.operators.statistics import history_rows, value_histogram

CUSTOMER = ["company", "cust_id"]


def _over(a: Column, b: Column) -> Column:
    """a / b, or null if b is 0."""
    return F.try_divide(a, b)


def pooled_lags(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per customer n, mean_lag, weight and pooled_lag; per company company_lag, the mean over its rows.

    Sums of counts per value keep a large customer small. The weight of a customer's own mean is 0
    where the variances cannot be estimated, as for a company with one customer.
    """
    v, n = F.col("v"), F.col("n")
    customers = value_histogram(history).groupBy(*CUSTOMER).agg(
        F.sum(n).alias("n"), F.sum(v * n).alias("total"), F.sum(v * v * n).alias("squares")
    )
    own = F.col("total") * F.col("total") / F.col("n")
    companies = customers.groupBy("company").agg(
        F.sum("n").alias("rows"),
        F.count("*").alias("customers"),
        F.sum("total").alias("sum"),
        F.sum(F.col("squares") - own).alias("inside"),
        F.sum(own).alias("own"),
        F.sum(F.col("n").cast("double") * F.col("n")).alias("n_squares"),
    )
    rows, between = F.col("rows"), F.col("own") - F.col("sum") * F.col("sum") / F.col("rows")
    inside = _over(F.greatest("inside", F.lit(0.0)), rows - F.col("customers"))
    companies = companies.withColumn("s", inside)
    apart = _over(between - (F.col("customers") - 1) * F.col("s"), rows - F.col("n_squares") / rows)
    companies = companies.select(
        "company", (F.col("sum") / rows).alias("company_lag"), "s", F.when(apart < 0, 0.0).otherwise(apart).alias("a")
    )
    trusted = F.col("n") * F.col("a")
    weight = F.coalesce(_over(trusted, trusted + F.col("s")), F.lit(0.0))
    found = customers.join(companies, "company").select(*CUSTOMER, "n", (F.col("total") / n).alias("mean_lag"), weight.alias("weight"), "company_lag")
    pooled = F.col("weight") * F.col("mean_lag") + (1 - F.col("weight")) * F.col("company_lag")
    return found.select(*CUSTOMER, "n", "mean_lag", "weight", pooled.alias("pooled_lag")), companies.select("company", "company_lag")


def pooled_customer_lag(ledger: DataFrame, history: DataFrame) -> DataFrame:
    """Pooled lag of every customer with settled or open invoices; without history it is the company's mean."""
    customers, companies = pooled_lags(history)
    waiting = open_rows(ledger).select(*CUSTOMER).distinct()
    every = waiting.join(customers, CUSTOMER, "full").join(companies, "company", "left")
    return every.select(
        *CUSTOMER,
        F.coalesce("n", F.lit(0)).alias("n"),
        "mean_lag",
        F.coalesce("weight", F.lit(0.0)).alias("weight"),
        F.coalesce("pooled_lag", "company_lag").alias("pooled_lag"),
    )


def pooled_lag_backtest(ledger: DataFrame, history_start: dt.date, replay: dt.date) -> DataFrame:
    """Errors in days of three predictions of days-to-pay, learned from what was known at the replay date.

    They are tested on invoices paid after it: the pooled lag, the customer's own mean with the company's
    mean as fallback, and the company's mean alone. Invoices of companies without history are not tested.
    """
    known = ledger.where(F.to_date("extracted_at") <= F.lit(replay))
    customers, companies = pooled_lags(history_rows(known, history_start, paid_by=replay))
    later = history_rows(ledger, replay + dt.timedelta(days=1))
    # Equal lags of a customer have equal errors.
    tests = value_histogram(later).join(companies, "company").join(customers.select(*CUSTOMER, "mean_lag", "pooled_lag"), CUSTOMER, "left")
    methods = {"pooled": F.coalesce("pooled_lag", "company_lag"), "own mean": F.coalesce("mean_lag", "company_lag"), "company mean": F.col("company_lag")}
    predicted = F.explode(F.create_map(*(c for name, p in methods.items() for c in (F.lit(name), p)))).alias("method", "lag")
    errors = tests.select("n", "v", predicted).withColumn("error", F.col("v") - F.col("lag"))
    return errors.groupBy("method").agg(
        F.sum("n").alias("invoices"),
        (F.sum(F.abs("error") * F.col("n")) / F.sum("n")).alias("mean_abs_error_days"),
        F.sqrt(F.sum(F.col("error") * F.col("error") * F.col("n")) / F.sum("n")).alias("root_mean_square_error_days"),
    )
