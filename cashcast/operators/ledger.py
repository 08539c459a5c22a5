"""Cleaning and selecting ledger rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashcast.functions.dates import serial_to_date, weekday_name
from cashcast.sources.schemas import LEDGER

SETTLED = "past"
OPEN = "present"
NOT_AVAILABLE = "Not Available"

UPPER_COLUMNS = ("company", "company_id", "cust_id", "customer_name", "bu_leader", "collection_agent")
FILLED_COLUMNS = ("company", "company_id", "cust_id", "customer_name")

CLEAN_COLUMNS = (
    [f.name for f in LEDGER.fields]
    + [f"{p}_{s}" for p in ("doc", "due", "collection") for s in ("day", "year", "month", "weekday")]
    + ["payment_terms", "derived_lag"]
)


def clean_ledger(raw: DataFrame) -> DataFrame:
    """Decode serial dates, normalise text keys and derive date parts and lags.

    Rows with a null, zero or negative amount are dropped; repeated rows stay.
    The six text keys are upper-cased without trimming; afterwards a null
    company, company id, customer id or name becomes 'Not Available' (mixed
    case, since it is filled after upper-casing). Status keeps its case.
    """
    base = {f.name for f in LEDGER.fields}
    extra = [c for c in raw.columns if c not in base]
    df = raw.filter(F.col("amount") > 0)
    text = {c: F.upper(F.col(c)) for c in UPPER_COLUMNS}
    for c in FILLED_COLUMNS:
        text[c] = F.coalesce(text[c], F.lit(NOT_AVAILABLE))
    dates = {c: serial_to_date(F.col(c)) for c in ("doc_date", "collection_date", "due_date")}
    df = df.withColumns({**text, **dates})
    parts = {}
    for prefix, c in (("doc", "doc_date"), ("due", "due_date"), ("collection", "collection_date")):
        parts[f"{prefix}_day"] = F.dayofmonth(c)
        parts[f"{prefix}_year"] = F.year(c)
        parts[f"{prefix}_month"] = F.month(c)
        parts[f"{prefix}_weekday"] = weekday_name(F.col(c))
    parts["payment_terms"] = F.datediff("due_date", "doc_date")
    parts["derived_lag"] = F.datediff("collection_date", "doc_date")
    return df.withColumns(parts).select(*CLEAN_COLUMNS, *extra)


def settled_rows(ledger: DataFrame) -> DataFrame:
    """Rows whose status is exactly 'past' (case and spaces matter)."""
    return ledger.filter(F.col("status") == SETTLED)


def open_rows(ledger: DataFrame) -> DataFrame:
    """Rows whose status is exactly 'present'."""
    return ledger.filter(F.col("status") == OPEN)


def with_age(ledger: DataFrame, cutoff: dt.date | F.Column, max_age_days: int) -> DataFrame:
    """Add age at the cutoff in days and whether it is within the forecasting window.

    Invoices dated after the cutoff get a negative age and are kept; a null
    invoice date gives a null age and is not kept.
    """
    ref = cutoff if isinstance(cutoff, F.Column) else F.lit(cutoff)
    age = F.datediff(ref, F.col("doc_date"))
    return ledger.withColumns({"age": age, "kept": F.coalesce(age <= max_age_days, F.lit(False))})


def open_invoice_aging(ledger: DataFrame, cutoff: dt.date, max_age_days: int = 120) -> DataFrame:
    aged = with_age(open_rows(ledger), cutoff, max_age_days)
    return aged.select(
        "ref_nbr", "company", "company_id", "cust_id", "customer_name", "doc_date", "due_date", "amount", "age", "kept"
    )


def customer_key(c: str = "cust_id") -> F.Column:
    """Customer id as the trailing-habit tables key it: upper-cased again."""
    return F.upper(F.col(c))
