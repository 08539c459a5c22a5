"""Revenue plan to expected cash: invoices not yet issued.

Plan lines are normalised, mapped to ledger customers, given the customer's
trailing lag and billing day (or defaults), unpivoted into one row per plan
month, scheduled on the calendar and snapped to the customer's payment
weekday.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashcast.config import ForecastConfig
from cashcast.functions.business_days import BusinessDays
from cashcast.functions.dates import days_after, forecast_week, roll_weekend_forward
from cashcast.operators.behaviour import PROFILE_KEYS

PLAN_KEYS = ["unique_id", "bfc", "sfc", "billing_customer_id", "billing_name"]
# Keys matched null-equals-null; billing_name must be equal and non-null.
NULL_SAFE_KEYS = ["bfc", "sfc", "billing_customer_id", "unique_id"]
MONEY = "decimal(18,2)"


def normalise_plan(plan: DataFrame, cfg: ForecastConfig) -> DataFrame:
    """Upper-case the billing name and turn both numeric ids into text."""
    return plan.select(
        F.col("unique_id").cast("string").alias("unique_id"),
        "bfc",
        "sfc",
        F.col("billing_customer_id").cast("string").alias("billing_customer_id"),
        F.upper("billing_name").alias("billing_name"),
        *cfg.month_columns,
    )


def normalise_mapping(mapping: DataFrame) -> DataFrame:
    """Rename ext_ref to cust_id, ids to text, upper-case names and ids."""
    return mapping.withColumnRenamed("ext_ref", "cust_id").select(
        F.col("unique_id").cast("string").alias("unique_id"),
        F.col("billing_customer_id").cast("string").alias("billing_customer_id"),
        "bfc",
        "sfc",
        F.upper("billing_name").alias("billing_name"),
        F.upper("cust_id").alias("cust_id"),
        F.upper("customer_name").alias("customer_name"),
    )


def mapping_condition(plan: DataFrame, mapping: DataFrame) -> Column:
    cond = plan["billing_name"] == mapping["billing_name"]
    for k in NULL_SAFE_KEYS:
        cond = cond & plan[k].eqNullSafe(mapping[k])
    return cond


def map_plan(plan: DataFrame, mapping: DataFrame) -> DataFrame:
    """Left-join plan lines to mapping rows; duplicate mapping keys repeat the line."""
    p, m = plan.alias("p"), mapping.alias("m")
    joined = p.join(m, mapping_condition(p, m), "left")
    return joined.select("p.*", F.col("m.cust_id").alias("cust_id"), F.col("m.customer_name").alias("customer_name"))


def plan_enrichment(plan: DataFrame, mapping: DataFrame, habits: DataFrame, cfg: ForecastConfig) -> DataFrame:
    """Plan lines with their ledger customer, trailing lag and billing day (defaults where unknown).

    ``habits`` holds cust_id, trailing_lag and billing_day, one row per customer.
    """
    mapped = map_plan(plan, mapping)
    out = mapped.join(habits.select("cust_id", "trailing_lag", "billing_day"), "cust_id", "left")
    return out.select(
        *PLAN_KEYS,
        *cfg.month_columns,
        "cust_id",
        "customer_name",
        F.coalesce("trailing_lag", F.lit(cfg.default_lag)).alias("lag"),
        F.coalesce("billing_day", F.lit(cfg.default_billing_day)).alias("billing_day"),
    )


def plan_months(enriched: DataFrame, cfg: ForecastConfig) -> DataFrame:
    """One row per plan line and month offset, paired with the month columns by position."""
    months = F.array(
        *[F.struct(F.lit(c).alias("month_label"), F.col(c).cast(MONEY).alias("amount")) for c in cfg.month_columns]
    )
    keep = [c for c in enriched.columns if c not in cfg.month_columns]
    exploded = enriched.select(*keep, F.posexplode(months).alias("month_offset", "m"))
    return exploded.select(
        *keep,
        F.col("month_offset").cast("int").alias("month_offset"),
        F.col("m.month_label").alias("month_label"),
        F.col("m.amount").alias("amount"),
    )


def invoice_schedule(months: DataFrame, profiles: DataFrame, bdays: BusinessDays, cfg: ForecastConfig) -> DataFrame:
    """Expected invoice and payment dates per plan line and month.

    The billing day is floored and capped at the length of the cutoff month
    before months are added, and add_months keeps month ends. The payment
    date is the invoice date plus the floored lag, rolled forward off a
    weekend, then snapped to the customer's payment weekday.
    """
    cut = F.lit(cfg.cutoff)
    capped = F.least(F.floor("billing_day"), F.dayofmonth(F.last_day(cut))).cast("int")
    first_invoice = F.make_date(F.year(cut), F.month(cut), F.col("capped_day"))
    rows = months.withColumn("capped_day", capped)
    rows = rows.withColumn("invoice_date", F.add_months(first_invoice, F.col("month_offset")))
    rows = rows.withColumn("raw_pay_date", F.date_add("invoice_date", F.floor("lag").cast("int")))
    rows = rows.withColumn("rolled_pay_date", roll_weekend_forward(F.col("raw_pay_date")))
    rows = rows.join(profiles, PROFILE_KEYS, "left")
    rows = rows.withColumn("pay_date", bdays.snap(F.col("rolled_pay_date"), F.col("weekday_nums")))
    return rows.select(
        "unique_id", "bfc", "sfc", "billing_customer_id", "billing_name", "cust_id", "customer_name",
        "lag", "billing_day", "capped_day", "month_offset", "amount", "invoice_date", "raw_pay_date",
        "rolled_pay_date", "pay_date",
    )


def placeholder_id(patterns) -> Column:
    """True when cust_id contains one of ``patterns``; null ids are not placeholders."""
    hit = F.lit(False)
    for p in patterns:
        hit = hit | F.coalesce(F.col("cust_id").contains(p), F.lit(False))
    return hit


RECORD_COLUMNS = [
    "invoice_date", "amount", "pay_date", "customer_name", "cust_id", "bfc", "sfc",
    "billing_customer_id", "unique_id", "month_offset", "days_ahead", "week",
]


def _with_week(rows: DataFrame, cfg: ForecastConfig) -> DataFrame:
    rows = rows.withColumn("days_ahead", days_after(F.col("pay_date"), cfg.cutoff))
    return rows.withColumn("week", forecast_week(F.col("days_ahead"))).select(*RECORD_COLUMNS)


def forecast_records(schedule: DataFrame, cfg: ForecastConfig) -> DataFrame:
    """Planned invoices after the cutoff with an amount, placeholder customers dropped."""
    rows = schedule.filter(
        ~placeholder_id(cfg.excluded_id_patterns)
        & (F.col("invoice_date") > F.lit(cfg.cutoff))
        & (F.col("amount") > 0)
    )
    return _with_week(rows, cfg)


def strict_forecast_records(
    schedule: DataFrame, ledger: DataFrame, cfg: ForecastConfig, patterns=("TBD", "NAN")
) -> DataFrame:
    """Forecast records that also need a customer id free of more placeholders and
    an invoice date after the ledger's latest invoice date."""
    latest = ledger.select(F.max("doc_date")).scalar()
    rows = schedule.filter(
        (F.col("amount") > 0)
        & F.col("cust_id").isNotNull()
        & ~placeholder_id(patterns)
        & (F.col("invoice_date") > F.lit(cfg.cutoff))
        & (F.col("invoice_date") > latest)
    )
    return _with_week(rows, cfg)


def weekly_plan_cash(records: DataFrame) -> DataFrame:
    return records.groupBy("week").agg(
        F.sum("amount").cast(MONEY).alias("amount"), F.min("pay_date").alias("earliest_pay_date")
    )


def forecast_dashboard(records: DataFrame, owners: DataFrame) -> DataFrame:
    """Plan records in dashboard shape, owner columns from the ownership mapping."""
    r, o = records.alias("r"), owners.alias("o")
    cond = (F.col("r.customer_name") == F.col("o.customer_name")) & (F.col("r.cust_id") == F.col("o.cust_id"))
    j = r.join(o, cond, "left")
    return j.select(
        F.col("o.company").alias("company"),
        F.col("o.company_id").alias("company_id"),
        F.col("r.cust_id").alias("cust_id"),
        F.col("r.customer_name").alias("customer_name"),
        F.col("o.bu_leader").alias("bu_leader"),
        F.col("o.collection_agent").alias("collection_agent"),
        F.lit("").alias("ref_nbr"),
        F.col("r.invoice_date").alias("doc_date"),
        F.col("r.amount").alias("amount"),
        F.col("r.pay_date").alias("predicted_date"),
        F.lit("Forecast").alias("type"),
    )


def unmapped_plan_rows(plan: DataFrame, mapping: DataFrame, cfg: ForecastConfig) -> DataFrame:
    p, m = plan.alias("p"), mapping.alias("m")
    rows = p.join(m, mapping_condition(p, m), "left_anti")
    total = sum(
        (F.coalesce(F.when(F.col(c) > 0, F.col(c)), F.lit(0).cast(MONEY)) for c in cfg.month_columns),
        F.lit(0).cast(MONEY),
    )
    return rows.select(*PLAN_KEYS, *cfg.month_columns, total.cast(MONEY).alias("planned_total"))


def mapping_duplicate_keys(plan: DataFrame, mapping: DataFrame) -> DataFrame:
    """Mapping keys present more than once, with the plan lines they multiply."""
    groups = (
        mapping.groupBy("bfc", "sfc", "billing_customer_id", "unique_id", "billing_name")
        .agg(F.count(F.lit(1)).alias("mapping_rows"), F.countDistinct("cust_id").alias("distinct_cust_ids"))
        .filter(F.col("mapping_rows") > 1)
    )
    plan_counts = plan.groupBy(*PLAN_KEYS).agg(F.count(F.lit(1)).alias("plan_rows"))
    g, pc = groups.alias("g"), plan_counts.alias("pc")
    j = g.join(pc, mapping_condition(pc, g), "left")
    return j.select(
        *[F.col(f"g.{k}").alias(k) for k in ("bfc", "sfc", "billing_customer_id", "unique_id", "billing_name")],
        "mapping_rows",
        "distinct_cust_ids",
        F.coalesce("plan_rows", F.lit(0)).cast("bigint").alias("plan_rows"),
    )


def plan_enrichment_audit(plan: DataFrame, mapping: DataFrame, habits: DataFrame, cfg: ForecastConfig) -> DataFrame:
    """How each plan line was mapped and where its lag and billing day came from.

    Mapping rows are summarised per key first, so each plan line meets at
    most one summary row and plan lines, repeats included, stay one-to-one.
    """
    m = mapping.join(habits.select("cust_id", "trailing_lag", "billing_day"), "cust_id", "left")
    summary = m.groupBy(*PLAN_KEYS).agg(
        F.count(F.lit(1)).alias("matches"),
        F.bool_or(placeholder_id(cfg.excluded_id_patterns)).alias("placeholder"),
        F.bool_or(F.col("trailing_lag").isNotNull()).alias("lag_from_history"),
        F.bool_or(F.col("billing_day").isNotNull()).alias("day_from_history"),
    )
    p, s = plan.alias("p"), summary.alias("s")
    j = p.join(s, mapping_condition(p, s), "left")
    return j.select(
        *[F.col(f"p.{k}").alias(k) for k in PLAN_KEYS],
        F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches"),
        F.coalesce("placeholder", F.lit(False)).alias("placeholder"),
        F.coalesce("lag_from_history", F.lit(False)).alias("lag_from_history"),
        F.coalesce("day_from_history", F.lit(False)).alias("day_from_history"),
    )


def plan_reconciliation(plan: DataFrame, schedule: DataFrame, records: DataFrame, cfg: ForecastConfig) -> DataFrame:
    """Planned revenue per month against scheduled, removed and forecast amounts."""
    zero = F.lit(0).cast(MONEY)
    planned = plan.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(c).alias("month_label"), F.when(F.col(c) > 0, F.col(c)).alias("v")) for c in cfg.month_columns]
            )
        ).alias("m")
    ).groupBy(F.col("m.month_label").alias("month_label")).agg(F.sum("m.v").alias("planned"))
    labels = F.array(*[F.lit(c) for c in cfg.month_columns])
    sched = schedule.filter(F.col("amount") > 0).withColumn("month_label", F.element_at(labels, F.col("month_offset") + 1))
    ph = placeholder_id(cfg.excluded_id_patterns)
    removed = sched.groupBy("month_label").agg(
        F.sum("amount").alias("scheduled"),
        F.sum(F.when(ph, F.col("amount"))).alias("placeholder"),
        F.sum(F.when(~ph & (F.col("invoice_date") <= F.lit(cfg.cutoff)), F.col("amount"))).alias("before_cutoff"),
    )
    fc = (
        records.withColumn("month_label", F.element_at(labels, F.col("month_offset") + 1))
        .groupBy("month_label")
        .agg(F.sum("amount").alias("forecast"))
    )
    all_months = plan.sparkSession.createDataFrame([(c,) for c in cfg.month_columns], "month_label string")
    out = all_months.join(planned, "month_label", "left").join(removed, "month_label", "left").join(fc, "month_label", "left")
    return out.select(
        "month_label",
        *[F.coalesce(F.col(c), zero).cast(MONEY).alias(c) for c in ("planned", "scheduled", "placeholder", "before_cutoff", "forecast")],
    )


def plan_billing_gap(enriched: DataFrame, ledger: DataFrame, records: DataFrame, cfg: ForecastConfig) -> DataFrame:
    """Revenue planned for the cutoff month that is neither invoiced by the cutoff nor still forecast, per customer.

    Customers are compared in upper case; plan lines without one form a null group. The gap is
    negative where more was invoiced than planned.
    """
    customer = F.upper("cust_id").alias("cust_id")
    month = F.col(cfg.month_columns[0])
    billed = ledger.filter(F.col("doc_date").between(F.lit(cfg.month_start), F.lit(cfg.cutoff)))
    parts = {
        "planned": enriched.select(customer, F.when(month > 0, month).alias("amount")),
        "billed": billed.select(customer, "amount"),
        "still_expected": records.filter("month_offset = 0").select(customer, "amount"),
    }
    rows = None
    for name, part in parts.items():
        part = part.withColumn("part", F.lit(name))
        rows = part if rows is None else rows.unionByName(part)
    sums = {name: F.coalesce(F.sum(F.when(F.col("part") == name, F.col("amount"))), F.lit(0)).cast(MONEY) for name in parts}
    out = rows.groupBy("cust_id").agg(*(total.alias(name) for name, total in sums.items()))
    return out.withColumn("gap", (F.col("planned") - F.col("billed") - F.col("still_expected")).cast(MONEY))
