"""Open receivables: payment ladders, expected payment dates and weekly cash.

An open invoice is dated by its customer's ladder of candidate lags: each
rung minus a lead of a few days is added to the invoice date, the result is
snapped to the customer's preferred payment weekday on a business day, and
the first snapped date after the cutoff is the expected payment date.
Ladders and weekday profiles are small per-customer tables attached with
left joins; the calendar is a constant lookup (``functions.business_days``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cashcast.config import ForecastConfig
from cashcast.functions.business_days import BusinessDays
from cashcast.functions.dates import WEEKDAYS, days_after, forecast_week, roll_weekend_forward, weekday_name
from cashcast.functions.ladders import first_after, thin_by_gap, thin_by_ratio
from cashcast.operators.behaviour import PROFILE_KEYS
from cashcast.operators.ledger import CLEAN_COLUMNS, open_rows, with_age

LADDER_KEYS = ["company", "cust_id"]
EXTENDED_STEPS = tuple(range(15, 136, 15))


def ladder_candidates(stats: DataFrame, extended: bool = False) -> Column:
    """Median, mode, mean, p80 and p100 rounded to 6 decimals; optionally p100 + 15 ... 135."""
    base = [F.round(F.col(c), 6) for c in ("median", "mode", "mean", "p80", "p100")]
    if extended:
        base += [F.round(F.col("p100") + F.lit(float(s)), 6) for s in EXTENDED_STEPS]
    return F.array(*base)


def payment_ladder(
    stats: DataFrame, gap_days: float = 14.0, extended: bool = False, keys: list[str] | None = None
) -> DataFrame:
    """Each customer's ascending ladder, rungs more than ``gap_days`` apart."""
    keys = keys or LADDER_KEYS
    return stats.select(*keys, thin_by_gap(ladder_candidates(stats, extended), gap_days).alias("ladder"))


def relative_ladder(stats: DataFrame, percent: float) -> DataFrame:
    """Ladder thinned by a relative gap: keep a value above last kept x (1 + percent)."""
    return stats.select(*LADDER_KEYS, thin_by_ratio(ladder_candidates(stats), percent).alias("ladder"))


#: A customer's invoices are spread over this many parts, by invoice date, when habits are attached.
HABIT_PARTS = 16


def _spread_join(rows: DataFrame, lookup: DataFrame, keys: list[str]) -> DataFrame:
    """Left join of invoices to a table with one row per key, repeated for each part.

    The few lookup rows are repeated instead of bringing all invoices of a
    large customer into one task.
    """
    part = F.pmod(F.hash("doc_date"), F.lit(HABIT_PARTS)).alias("_part")
    parts = F.explode(F.sequence(F.lit(0), F.lit(HABIT_PARTS - 1))).alias("_part")
    return rows.select("*", part).join(lookup.select("*", parts), [*keys, "_part"], "left").drop("_part")


def attach_habits(rows: DataFrame, ladders: DataFrame | None, profiles: DataFrame | None) -> DataFrame:
    """Left-join each row's ladder by (company, cust_id) and weekday numbers by (customer_name, cust_id)."""
    if ladders is not None:
        rows = _spread_join(rows, ladders, LADDER_KEYS)
    if profiles is not None:
        rows = _spread_join(rows, profiles, PROFILE_KEYS)
    return rows


def rung_offsets(ladder: Column, lead_days: int | Column) -> Column:
    """Days added to the invoice date per rung: round half to even of (rung - lead)."""
    return F.transform(ladder, lambda lag: F.bround(lag - F.lit(lead_days).cast("double"), 0).cast("int"))


def snapped_rungs(bdays: BusinessDays, lead_days: int | Column) -> Column:
    """Snapped candidate date of every rung of the row's ladder."""
    prof = F.col("weekday_nums")
    return F.transform(
        rung_offsets(F.col("ladder"), lead_days),
        lambda off: bdays.snap(F.date_add(F.col("doc_date"), off), prof),
    )


def with_model_date(df: DataFrame, bdays: BusinessDays, cfg: ForecastConfig) -> DataFrame:
    """Add predicted_date: the first snapped rung later than the cutoff, null if none."""
    return df.withColumn(
        "predicted_date", first_after(snapped_rungs(bdays, cfg.lead_days), cfg.cutoff)
    )


def kept_open_rows(ledger: DataFrame, cfg: ForecastConfig) -> DataFrame:
    """Open rows aged ``max_age_days`` or less at the cutoff, with their age."""
    return with_age(open_rows(ledger), cfg.cutoff, cfg.max_age_days).filter("kept").drop("kept")


def date_open_invoices(
    ledger: DataFrame, ladders: DataFrame, profiles: DataFrame, bdays: BusinessDays, cfg: ForecastConfig
) -> DataFrame:
    rows = attach_habits(kept_open_rows(ledger, cfg), ladders, profiles)
    return with_model_date(rows, bdays, cfg)


def rung_candidate_dates(
    ledger: DataFrame, ladders: DataFrame, profiles: DataFrame, bdays: BusinessDays, cfg: ForecastConfig
) -> DataFrame:
    """One row per open invoice and ladder rung, to explain the chosen date."""
    rows = attach_habits(kept_open_rows(ledger, cfg), ladders, profiles)
    r = rows.select(
        "ref_nbr", "company", "cust_id", "doc_date", "weekday_nums", F.posexplode("ladder").alias("pos", "lag")
    )
    offset = F.bround(F.col("lag") - F.lit(float(cfg.lead_days)), 0).cast("int")
    r = r.withColumn("offset", offset).withColumn("candidate_date", F.date_add("doc_date", F.col("offset")))
    r = r.withColumn("snapped_date", bdays.snap(F.col("candidate_date"), F.col("weekday_nums")))
    return r.select(
        "ref_nbr",
        "company",
        "cust_id",
        "doc_date",
        (F.col("pos") + 1).cast("int").alias("rung"),
        "lag",
        "offset",
        "candidate_date",
        "snapped_date",
        (F.col("snapped_date") > F.lit(cfg.cutoff)).alias("after_cutoff"),
    )


def fallback_date(snapped_due: Column, cfg: ForecastConfig) -> Column:
    """Snapped due date stepped forward by ``fallback_step_days`` until after the cutoff.

    The smallest k in 0 .. steps-1 with due + k * step > cutoff, in closed
    form; null when no such k exists, so zero steps always give null.
    """
    n, step = cfg.fallback_steps, cfg.fallback_step_days
    if n <= 0:
        return F.lit(None).cast("date")
    gap = F.datediff(F.lit(cfg.cutoff), snapped_due)
    k = F.when(gap < 0, F.lit(0)).otherwise(F.floor(gap / step).cast("int") + 1)
    return F.when(k <= n - 1, F.date_add(snapped_due, k * step))


def snap_due_dates(
    ledger: DataFrame, profiles: DataFrame, bdays: BusinessDays, cfg: ForecastConfig
) -> DataFrame:
    rows = attach_habits(kept_open_rows(ledger, cfg), None, profiles)
    return rows.select(
        "ref_nbr",
        "cust_id",
        "customer_name",
        "due_date",
        bdays.snap(F.col("due_date"), F.col("weekday_nums")).alias("snapped_due_date"),
    )


def due_date_fallback(
    ledger: DataFrame, profiles: DataFrame, bdays: BusinessDays, cfg: ForecastConfig
) -> DataFrame:
    snapped = snap_due_dates(ledger, profiles, bdays, cfg)
    return snapped.select("ref_nbr", "cust_id", "due_date", fallback_date(F.col("snapped_due_date"), cfg).alias("fallback_date"))


DETAIL_EXTRA = ["age", "model_date", "model_weekday", "fallback_date", "missing", "final_date", "days_ahead", "week"]


def receivables_detail(
    ledger: DataFrame, ladders: DataFrame, profiles: DataFrame, bdays: BusinessDays, cfg: ForecastConfig
) -> DataFrame:
    """Each open invoice in the window with model date, fallback, final date and week."""
    dated = date_open_invoices(ledger, ladders, profiles, bdays, cfg)
    if cfg.fallback_steps > 0:
        fb = fallback_date(bdays.snap(F.col("due_date"), F.col("weekday_nums")), cfg)
    else:
        fb = F.lit(None).cast("date")
    out = dated.withColumns(
        {
            "model_date": F.col("predicted_date"),
            "model_weekday": weekday_name(F.col("predicted_date")),
            "fallback_date": fb,
            "missing": F.col("predicted_date").isNull(),
        }
    )
    out = out.withColumn("final_date", F.coalesce("model_date", "fallback_date"))
    out = out.withColumn("days_ahead", days_after(F.col("final_date"), cfg.cutoff))
    out = out.withColumn("week", forecast_week(F.col("days_ahead")))
    extra = [c for c in ledger.columns if c not in CLEAN_COLUMNS]
    return out.select(*CLEAN_COLUMNS, *extra, *DETAIL_EXTRA)


DASHBOARD_COLUMNS = [
    "company", "company_id", "cust_id", "customer_name", "bu_leader", "collection_agent",
    "ref_nbr", "doc_date", "amount", "predicted_date", "type",
]


def receivables_dashboard(detail: DataFrame) -> DataFrame:
    return (
        detail.filter(F.col("final_date").isNotNull())
        .withColumn("predicted_date", F.col("final_date"))
        .withColumn("type", F.lit("ARAging"))
        .select(*DASHBOARD_COLUMNS)
    )


def weekly_receivables(detail: DataFrame) -> DataFrame:
    return (
        detail.filter(F.col("week").isNotNull())
        .groupBy("week")
        .agg(F.sum("amount").cast("decimal(18,2)").alias("amount"))
    )


def weekly_receivables_with_dates(detail: DataFrame) -> DataFrame:
    return (
        detail.filter(F.col("week").isNotNull())
        .groupBy("week")
        .agg(F.sum("amount").cast("decimal(18,2)").alias("amount"), F.min("final_date").alias("earliest_date"))
    )


def weekly_receivables_by_owner(detail: DataFrame) -> DataFrame:
    return (
        detail.filter(F.col("week").isNotNull())
        .groupBy("company", "bu_leader", "collection_agent", "week")
        .agg(F.sum("amount").cast("decimal(18,2)").alias("amount"), F.count(F.lit(1)).alias("invoices"))
    )


def weekday_cash_matrix(detail: DataFrame) -> DataFrame:
    """Expected cash by forecast week and weekday of the model date."""
    m = (
        detail.filter(F.col("model_date").isNotNull())
        .groupBy("week")
        .pivot("model_weekday", list(WEEKDAYS))
        .agg(F.sum("amount").cast("decimal(18,2)"))
    )
    return m.select("week", *[F.col(w).alias(w.lower()) for w in WEEKDAYS])


def final_weekend_roll(detail: DataFrame, cfg: ForecastConfig) -> DataFrame:
    rolled = roll_weekend_forward(F.col("final_date"))
    out = detail.select("ref_nbr", "cust_id", "final_date", rolled.alias("rolled_date"))
    out = out.withColumn("days_ahead", days_after(F.col("rolled_date"), cfg.cutoff))
    return out.withColumn("week", forecast_week(F.col("days_ahead")))


def cash_reconciliation(
    ledger: DataFrame, ladders: DataFrame, profiles: DataFrame, bdays: BusinessDays, cfg: ForecastConfig
) -> DataFrame:
    """Open cash split into dated, no history, ladder exhausted, aged out and undated invoice."""
    aged = with_age(open_rows(ledger), cfg.cutoff, cfg.max_age_days)
    rows = attach_habits(aged, ladders, profiles)
    predicted = F.when(F.col("kept"), first_after(snapped_rungs(bdays, cfg.lead_days), cfg.cutoff))
    reason = (
        F.when(F.col("doc_date").isNull(), "no_invoice_date")
        .when(F.col("age") > cfg.max_age_days, "aged_out")
        .when(F.col("ladder").isNull(), "no_history")
        .when(predicted.isNull(), "ladder_exhausted")
        .otherwise("dated")
    )
    return rows.groupBy(reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("invoices"), F.sum("amount").cast("decimal(18,2)").alias("amount")
    )


def sunday_cutoffs(first: dt.date, last: dt.date) -> list[dt.date]:
    out, d = [], first
    while d <= last:
        out.append(d)
        d += dt.timedelta(days=7)
    return out


def cutoff_sweep(
    ledger: DataFrame,
    ladders: DataFrame,
    profiles: DataFrame,
    bdays: BusinessDays,
    cfg: ForecastConfig,
    cutoffs: list[dt.date],
) -> DataFrame:
    """Weekly open-invoice cash for each of several cutoffs, in one pass.

    Snapped rung dates do not depend on the cutoff, so they are computed once
    per invoice; each invoice is then repeated once per cutoff (a generator
    bounded by the number of cutoffs) to pick its first rung after that
    cutoff. A single aggregation produces every (cutoff, week).
    """
    earliest = min(cutoffs) - dt.timedelta(days=cfg.max_age_days)
    rows = open_rows(ledger).filter(F.col("doc_date") >= F.lit(earliest))
    rows = attach_habits(rows.select("company", "cust_id", "customer_name", "doc_date", "amount"), ladders, profiles)
    rows = rows.select("doc_date", "amount", snapped_rungs(bdays, cfg.lead_days).alias("rungs"))
    per_cutoff = rows.select(
        "doc_date", "amount", "rungs", F.explode(F.array(*[F.lit(c) for c in cutoffs])).alias("cutoff")
    ).filter(F.datediff("cutoff", "doc_date") <= cfg.max_age_days)
    predicted = first_after(F.col("rungs"), F.col("cutoff"))
    week = forecast_week(F.datediff(predicted, F.col("cutoff")))
    return (
        per_cutoff.select("cutoff", "amount", week.alias("week"))
        .filter(F.col("week").isNotNull())
        .groupBy("cutoff", "week")
        .agg(F.sum("amount").cast("decimal(18,2)").alias("amount"))
    )


def cutoff_window_dating(
    ledger: DataFrame, ladders: DataFrame, profiles: DataFrame, bdays: BusinessDays, cfg: ForecastConfig
) -> DataFrame:
    """Dating without the lead: rungs near the cutoff move just after it, later ones a week earlier."""
    rows = attach_habits(kept_open_rows(ledger, cfg), ladders, profiles)
    cut = F.lit(cfg.cutoff)

    def candidate(lag: Column) -> Column:
        c = F.date_add(F.col("doc_date"), F.bround(lag, 0).cast("int"))
        g = F.datediff(c, cut)
        moved = F.when((g > -7) & (g < 10), F.date_add(cut, 2)).when(g >= 10, F.date_sub(c, 7)).otherwise(c)
        return bdays.snap(moved, F.col("weekday_nums"))

    dates = F.transform(F.col("ladder"), candidate)
    return rows.select(
        "ref_nbr", "company", "company_id", "cust_id", "doc_date", "amount",
        first_after(dates, cfg.cutoff).alias("predicted_date"),
    )


def extended_ladder_dating(
    ledger: DataFrame, stats: DataFrame, profiles: DataFrame, bdays: BusinessDays, cfg: ForecastConfig
) -> DataFrame:
    ladders = payment_ladder(stats, cfg.ladder_gap_days, extended=True)
    dated = date_open_invoices(ledger, ladders, profiles, bdays, cfg)
    return dated.select("ref_nbr", "company", "company_id", "cust_id", "doc_date", "amount", "predicted_date")


def grain_fallback_dating(
    ledger: DataFrame, stats: DataFrame, profiles: DataFrame, bdays: BusinessDays, cfg: ForecastConfig
) -> DataFrame:
    """Dating with statistics falling back from customer to company id to company.

    ``stats`` is a lag-statistics table with a grain column holding at least
    the grains 'company,cust_id', 'company_id' and 'company'.
    """
    order = [("company,cust_id", ["company", "cust_id"]), ("company_id", ["company_id"]), ("company", ["company"])]
    rows = kept_open_rows(ledger, cfg)
    for i, (grain, keys) in enumerate(order):
        lad = payment_ladder(stats.filter(F.col("grain") == grain), cfg.ladder_gap_days, keys=keys)
        rows = _spread_join(rows, lad.withColumnRenamed("ladder", f"_l{i}"), keys)
    ladder = F.coalesce(*[F.col(f"_l{i}") for i in range(len(order))])
    grain = F.lit(None).cast("string")
    for i, (name, _) in reversed(list(enumerate(order))):
        grain = F.when(F.col(f"_l{i}").isNotNull(), F.lit(name)).otherwise(grain)
    rows = rows.withColumns({"ladder": ladder, "stats_grain": grain})
    rows = attach_habits(rows, None, profiles)
    dated = with_model_date(rows, bdays, cfg)
    return dated.select(
        "ref_nbr", "company", "company_id", "cust_id", "doc_date", "amount", "predicted_date", "stats_grain"
    )


def forward_business_day_shift(
    ledger: DataFrame, stats: DataFrame, bdays: BusinessDays, cfg: ForecastConfig
) -> DataFrame:
    """Invoice date plus the customer's median lag, rolled forward to a business day."""
    medians = stats.select(*LADDER_KEYS, F.col("median").alias("median_lag"))
    rows = _spread_join(kept_open_rows(ledger, cfg), medians, LADDER_KEYS)
    d = F.date_add(F.col("doc_date"), F.bround("median_lag", 0).cast("int"))
    shifted = bdays.next_business(d)
    return rows.select(
        "ref_nbr", "cust_id", "doc_date", "median_lag",
        shifted.alias("shifted_date"), weekday_name(shifted).alias("shifted_weekday"),
    )


def local_calendar_forecast(
    ledger: DataFrame,
    ladders: DataFrame,
    profiles: DataFrame,
    usual: BusinessDays,
    local: BusinessDays,
    cfg: ForecastConfig,
) -> DataFrame:
    """Weekly cash per company_id on its own business days, and how many invoices these date otherwise."""
    rows = attach_habits(kept_open_rows(ledger, cfg), ladders, profiles)
    date, before = (first_after(snapped_rungs(days, cfg.lead_days), cfg.cutoff) for days in (local, usual))
    rows = rows.select("company_id", "amount", date.alias("date"), before.alias("before")).where("date is not null")
    return rows.groupBy("company_id", forecast_week(days_after(F.col("date"), cfg.cutoff)).alias("week")).agg(
        F.sum("amount").cast("decimal(18,2)").alias("amount"),
        F.count("*").alias("invoices"),
        F.count_if(~F.col("date").eqNullSafe(F.col("before"))).alias("changed_invoices"),
    )


# Age bands of the aging report as (label, lowest age, highest age); ages are
# days from invoice date to cutoff, negative for invoices dated later.
AGE_BANDS = (
    ("not yet due", None, -1),
    ("0-30", 0, 30),
    ("31-60", 31, 60),
    ("61-90", 61, 90),
    ("91-120", 91, 120),
    ("over 120", 121, None),
)


def aging_buckets(ledger: DataFrame, cfg: ForecastConfig) -> DataFrame:
    """Open receivables per company and age band at the cutoff, with each band's share of the company's open cash."""
    aged = with_age(open_rows(ledger), cfg.cutoff, cfg.max_age_days)
    band = F.lit("no invoice date")
    for label, lo, hi in reversed(AGE_BANDS):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("age") >= lo)
        if hi is not None:
            cond = cond & (F.col("age") <= hi)
        band = F.when(F.col("age").isNotNull() & cond, F.lit(label)).otherwise(band)
    per_band = aged.groupBy("company", band.alias("age_band")).agg(
        F.count(F.lit(1)).alias("invoices"), F.sum("amount").cast("decimal(18,2)").alias("amount")
    )
    company_total = F.sum("amount").over(Window.partitionBy("company"))
    return per_band.withColumn("share", (F.col("amount") / company_total).cast("double"))
