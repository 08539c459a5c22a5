"""Payment-lag statistics at several customer and company grains.

Exact statistics are computed from a histogram. One GROUPING SETS pass
counts the rows of every (grain group, value) pair with an ordinary hash
aggregate that combines on the map side, so only distinct pairs are
shuffled. Lags are whole or half days, so a group has a few hundred distinct
values however many invoices it has, and a customer holding a third of the
ledger costs no more than any other. Every measure then follows from the
histogram: count, sums for mean and variance, min, max, the mode, and the
percentiles through ``percentile`` with a frequency column.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashcast.operators.ledger import settled_rows

KEY_COLUMNS = ["company", "company_id", "customer_name", "cust_id"]

# Grain names and the key columns each groups by.
GRAINS = {
    "company": ["company"],
    "company_id": ["company_id"],
    "customer_name": ["customer_name"],
    "customer_name,cust_id": ["customer_name", "cust_id"],
    "company,cust_id": ["company", "cust_id"],
}

MEASURES = [
    "mean", "median", "stddev", "variance", "count", "min", "max", "mode",
    "p30", "p60", "p70", "p80", "p90", "p100", "iqr", "range",
]

# Fractions computed by one percentile aggregate, in this order.
_FRACTIONS = (0.25, 0.3, 0.5, 0.6, 0.7, 0.75, 0.8, 0.9, 1.0)


def _grouping_id(grain_cols: list[str]) -> int:
    n = len(KEY_COLUMNS)
    return sum(1 << (n - 1 - i) for i, c in enumerate(KEY_COLUMNS) if c not in grain_cols)


def history_rows(
    ledger: DataFrame,
    history_start: dt.date,
    value: str = "dso_days",
    paid_by: dt.date | None = None,
) -> DataFrame:
    """Settled rows paid on or after ``history_start`` with a non-null ``value``.

    ``paid_by`` optionally keeps only payments on or before that date, to
    rebuild what was known at an earlier date.
    """
    rows = settled_rows(ledger).filter(
        (F.col("collection_date") >= F.lit(history_start)) & F.col(value).isNotNull()
    )
    if paid_by is not None:
        rows = rows.filter(F.col("collection_date") <= F.lit(paid_by))
    return rows


def _measures(x: Column, approximate: bool) -> list[Column]:
    fr = F.array(*[F.lit(f) for f in _FRACTIONS])
    if approximate:
        q = F.percentile_approx(x, fr, 10000)
    else:
        q = F.percentile(x, fr)
    return [
        F.avg(x).alias("mean"),
        F.stddev_samp(x).alias("stddev"),
        F.var_samp(x).alias("variance"),
        F.count(x).alias("count"),
        F.min(x).alias("min"),
        F.max(x).alias("max"),
        F.mode(x, True).alias("mode"),
        q.alias("_q"),
    ]


def _finish(df: DataFrame) -> DataFrame:
    q = {f: F.col("_q")[i].cast("double") for i, f in enumerate(_FRACTIONS)}
    return df.withColumns(
        {
            "median": q[0.5],
            "p30": q[0.3],
            "p60": q[0.6],
            "p70": q[0.7],
            "p80": q[0.8],
            "p90": q[0.9],
            "p100": q[1.0],
            "iqr": q[0.75] - q[0.25],
            "range": F.col("max") - F.col("min"),
            "min": F.col("min").cast("double"),
            "max": F.col("max").cast("double"),
            "mode": F.col("mode").cast("double"),
        }
    )


def statistics_of(hist: DataFrame, keys: list[str]) -> DataFrame:
    """The sixteen measures per ``keys`` group of a (keys, v, n) histogram."""
    v, n = F.col("v"), F.col("n")
    total = F.sum(n)
    s1 = F.sum(v * n)
    s2 = F.sum(v * v * n)
    fr = F.array(*[F.lit(f) for f in _FRACTIONS])
    g = hist.groupBy(*keys).agg(
        total.alias("count"),
        (s1 / total).alias("mean"),
        F.when(total > 1, F.greatest((s2 - s1 * s1 / total) / (total - 1), F.lit(0.0))).alias("variance"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        F.min_by(v, F.struct(-n, v)).alias("mode"),
        F.percentile(v, fr, n).alias("_q"),
    )
    return _finish(g.withColumn("stddev", F.sqrt("variance")))


def lag_statistics(
    rows: DataFrame,
    value: str = "dso_days",
    grains: dict[str, list[str]] | None = None,
    approximate: bool = False,
) -> DataFrame:
    """Sixteen statistics of ``value`` per grain; key columns outside a grain are null.

    Percentiles interpolate linearly at position q * (n - 1) of the sorted
    values; the mode is the most frequent value, the smallest on ties;
    standard deviation and variance are sample measures, null for one value.
    With ``approximate`` the percentiles come from mergeable sketches over
    the rows instead.
    """
    grains = grains or GRAINS
    x = F.col(value).cast("double")
    if approximate:
        g = _finish(
            rows.groupingSets([list(cols) for cols in grains.values()], *KEY_COLUMNS).agg(
                F.grouping_id().alias("_gid"), *_measures(x, True)
            )
        )
    else:
        # Grouping sets repeat their input for every grain, so rows are counted first.
        counted = rows.groupBy(*KEY_COLUMNS, x.alias("v")).agg(F.count(F.lit(1)).alias("n"))
        sets = [[*cols, "v"] for cols in grains.values()]
        hist = counted.groupingSets(sets, *KEY_COLUMNS, "v").agg(
            (F.grouping_id() / 2).cast("int").alias("_gid"), F.sum("n").alias("n")
        )
        g = statistics_of(hist, ["_gid", *KEY_COLUMNS])
    name = F.lit(None).cast("string")
    for grain, cols in grains.items():
        name = F.when(F.col("_gid") == _grouping_id(cols), F.lit(grain)).otherwise(name)
    return g.select(name.alias("grain"), *KEY_COLUMNS, *MEASURES)


def value_histogram(rows: DataFrame, value: str = "dso_days") -> DataFrame:
    """Rows per (company, cust_id, value): the mergeable form of the customer statistics."""
    return rows.groupBy("company", "cust_id", F.col(value).cast("double").alias("v")).agg(F.count(F.lit(1)).alias("n"))


def statistics_from_histogram(hist: DataFrame) -> DataFrame:
    """Customer statistics from a (company, cust_id, v, n) histogram; histograms merge by summing n."""
    merged = hist.groupBy("company", "cust_id", "v").agg(F.sum("n").alias("n"))
    return statistics_of(merged, ["company", "cust_id"]).select("company", "cust_id", *MEASURES)


def customer_statistics(rows: DataFrame, value: str = "dso_days", approximate: bool = False) -> DataFrame:
    """Statistics at grain (company, cust_id) only, with a plain group-by."""
    x = F.col(value).cast("double")
    if approximate:
        g = _finish(rows.groupBy("company", "cust_id").agg(*_measures(x, True)))
    else:
        hist = rows.groupBy("company", "cust_id", x.alias("v")).agg(F.count(F.lit(1)).alias("n"))
        g = statistics_of(hist, ["company", "cust_id"])
    return g.select("company", "cust_id", *MEASURES)


def mode_frequency(rows: DataFrame, value: str = "dso_days") -> DataFrame:
    """Largest number of rows of a (company, cust_id) sharing one value."""
    per_value = rows.groupBy("company", "cust_id", value).agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("company", "cust_id").agg(F.max("n").alias("mode_count"))


def monthly_days_to_pay(rows: DataFrame, value: str = "dso_days") -> DataFrame:
    """Per company and payment month: invoices, amount, mean and amount-weighted mean and median of ``value``.

    Built on a (company, month, value) histogram like the lag statistics, so
    the median aggregate sees distinct values only.
    """
    month = F.trunc("collection_date", "month")
    hist = rows.groupBy("company", month.alias("payment_month"), F.col(value).cast("double").alias("v")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amt")
    )
    return hist.groupBy("company", "payment_month").agg(
        F.sum("n").alias("invoices"),
        F.sum("amt").cast("decimal(18,2)").alias("amount"),
        (F.sum(F.col("v") * F.col("n")) / F.sum("n")).alias("mean_days"),
        (F.sum(F.col("v") * F.col("amt").cast("double")) / F.sum(F.col("amt").cast("double"))).alias("amount_weighted_days"),
        F.percentile("v", F.lit(0.5), F.col("n")).alias("median_days"),
    )
