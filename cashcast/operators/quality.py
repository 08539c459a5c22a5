"""Data-quality checks on the raw ledger extract."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from cashcast.operators.ledger import OPEN, SETTLED, settled_rows
from cashcast.sources.schemas import LEDGER

RAW_COLUMNS = [f.name for f in LEDGER.fields]
#: Whole rows that a task compares, which bounds its memory however large the ledger is.
TASK_ROWS = 500_000

# Reasons a raw row is set aside, in report order.
QUARANTINE_REASONS = (
    "bad_status",
    "no_amount",
    "non_positive_amount",
    "no_invoice_date",
    "settled_without_payment_date",
    "paid_before_invoice",
)


def _reason_flags() -> dict[str, F.Column]:
    status = F.col("status")
    return {
        "bad_status": status.isNull() | ~status.isin(SETTLED, OPEN),
        "no_amount": F.col("amount").isNull(),
        "non_positive_amount": F.coalesce(F.col("amount") <= 0, F.lit(False)),
        "no_invoice_date": F.col("doc_date").isNull(),
        "settled_without_payment_date": F.coalesce(status == SETTLED, F.lit(False)) & F.col("collection_date").isNull(),
        "paid_before_invoice": F.coalesce(F.floor("collection_date") < F.floor("doc_date"), F.lit(False)),
    }


def ledger_quarantine(raw: DataFrame) -> DataFrame:
    """One row per raw row and reason it meets; rows meeting none are not output."""
    flags = _reason_flags()
    reasons = F.filter(
        F.array(*[F.when(flags[r], F.lit(r)) for r in QUARANTINE_REASONS]), lambda x: x.isNotNull()
    )
    return raw.select(*RAW_COLUMNS, F.explode(reasons).alias("reason"))


def duplicate_ledger_rows(raw: DataFrame) -> DataFrame:
    """Groups of rows equal in every column, null equal to null, with more than one row.

    Hardly any rows are equal, so rows are dealt out before they are grouped: a group-by alone would first
    collect almost all rows of each file split in memory.
    """
    # Grouping takes 0.0 and -0.0 for equal but dealing out does not, so it goes by the other columns.
    exact = [f.name for f in LEDGER.fields if not isinstance(f.dataType, DoubleType)]
    return (
        raw.repartition(raw.count() // TASK_ROWS + 1, *exact)
        .groupBy(*RAW_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def dso_mismatch(ledger: DataFrame) -> DataFrame:
    """Settled rows whose supplied days-to-pay disagrees with their dates."""
    rows = settled_rows(ledger).filter(
        F.col("dso_days").isNotNull() & F.col("derived_lag").isNotNull() & (F.col("dso_days") != F.col("derived_lag"))
    )
    return rows.select(
        "ref_nbr", "cust_id", "doc_date", "collection_date", "dso_days", "derived_lag",
        (F.col("dso_days") - F.col("derived_lag")).alias("difference"),
    )


def ledger_quality_profile(raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Rows per quality check and their share of all raw rows; every check appears.

    The six row checks are counted in one pass over the raw rows; repeated
    rows and days-to-pay mismatches each take one aggregate. The three
    one-row results are stacked into one row per check.
    """
    flags = _reason_flags()
    checks = raw.agg(
        F.count(F.lit(1)).alias("all_rows"), *[F.count_if(flags[r]).alias(r) for r in QUARANTINE_REASONS]
    )
    repeated = duplicate_ledger_rows(raw).agg(F.sum(F.col("copies") - 1).alias("n"))
    mismatch = dso_mismatch(cleaned).agg(F.count(F.lit(1)).alias("n"))
    all_rows = checks.select("all_rows").scalar()
    per_check = checks.select(
        F.explode(
            F.array(*[F.struct(F.lit(r).alias("check_name"), F.col(r).alias("rows")) for r in QUARANTINE_REASONS])
        ).alias("c")
    ).select("c.*")
    stacked = per_check.unionByName(
        repeated.select(F.lit("repeated_row").alias("check_name"), F.coalesce("n", F.lit(0)).alias("rows"))
    ).unionByName(mismatch.select(F.lit("dso_mismatch").alias("check_name"), F.col("n").alias("rows")))
    return stacked.select(
        "check_name",
        F.col("rows").cast("bigint").alias("rows"),
        (F.col("rows") / F.when(all_rows > 0, all_rows)).cast("double").alias("share"),
    )


def customer_key_conflicts(ledger: DataFrame) -> DataFrame:
    """Customer ids with more than one distinct name or company after cleaning."""
    g = ledger.groupBy("cust_id").agg(
        F.countDistinct("customer_name").alias("names"),
        F.countDistinct("company").alias("companies"),
        F.count(F.lit(1)).alias("rows"),
    )
    return g.filter((F.col("names") > 1) | (F.col("companies") > 1))


def holiday_flag(ledger: DataFrame, holidays: DataFrame) -> DataFrame:
    """Per distinct due date: whether it is a listed holiday (weekends included) and its rows."""
    per_day = ledger.filter(F.col("due_date").isNotNull()).groupBy("due_date").agg(F.count(F.lit(1)).alias("rows"))
    hol = holidays.select(F.col("holiday_date").alias("due_date"), F.lit(True).alias("_h"))
    return per_day.join(hol, "due_date", "left").select(
        "due_date", F.coalesce("_h", F.lit(False)).alias("is_holiday"), "rows"
    )
