"""Import of the source system's spreadsheet exports into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashcast.sources import readers, schemas


def import_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger export with typed columns, one row per line of the export.

    An amount whose text is no number is null; unreadable_amount then holds the text.
    """
    raw = readers.load_raw(spark, path, "csv")
    text = next(header for header, name in schemas.LEDGER_CSV_NAMES.items() if name == "amount")
    typed = readers.conform(raw.withColumn("unreadable_amount", F.col(text)), schemas.LEDGER, schemas.LEDGER_CSV_NAMES)
    names = [f.name for f in schemas.LEDGER.fields if f.name not in schemas.OPTIONAL]
    return typed.select(*names, F.when(F.col("amount").isNull(), F.col("unreadable_amount")).alias("unreadable_amount"))


def import_exports(spark: SparkSession, ledger: str, revenue_plan: str, customer_map: str, target: str) -> DataFrame:
    """Write the three CSV exports as tables under ``target`` and return the ledger.

    Ledger rows with an unreadable amount are also written to unreadable_amounts, for
    whoever corrects them at the source.
    """
    readers.read_revenue_plan(spark, revenue_plan, "csv").write.parquet(f"{target}/revenue_plan.parquet")
    readers.read_customer_map(spark, customer_map, "csv").write.parquet(f"{target}/customer_map.parquet")
    import_ledger(spark, ledger).write.parquet(f"{target}/ledger.parquet")
    rows = spark.read.parquet(f"{target}/ledger.parquet")
    rows.filter(F.col("unreadable_amount").isNotNull()).write.parquet(f"{target}/unreadable_amounts.parquet")
    return rows
