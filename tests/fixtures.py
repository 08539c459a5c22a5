"""Small invented inputs with hand-derived results.

Company CO has customer C1 (ALPHA) with five settled invoices and six open
ones, and customer C2 (BETA) with one open invoice and no history. The plan
has a line mapped to C1, an unmapped line and a line mapped to a placeholder
id. The cutoff is Sunday 2024-07-28, history starts 2024-01-01.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from cashcast.functions.dates import SERIAL_EPOCH
from cashcast.sources import schemas


def serial(d: dt.date | None) -> float | None:
    return None if d is None else float((d - SERIAL_EPOCH).days)


D = dt.date
TS = dt.datetime(2024, 7, 28, 6, 0, 0)


def ledger_rows():
    rows = []

    def add(ref, cust, name, status, doc, paid=None, dso=None, amount=100):
        rows.append(
            (
                ref, "co", "cid1", cust, name, "lead", "agent", "INV",
                serial(doc), serial(paid), serial(doc + dt.timedelta(days=30)),
                Decimal(str(amount)), status, dso, TS,
            )
        )

    add("H1", "c1", "alpha", "past", D(2024, 2, 15), D(2024, 3, 6), 20.0)
    add("H2", "c1", "alpha", "past", D(2024, 3, 11), D(2024, 4, 10), 30.0)
    add("H3", "c1", "alpha", "past", D(2024, 4, 10), D(2024, 5, 10), 30.0)
    add("H4", "c1", "alpha", "past", D(2024, 4, 21), D(2024, 6, 5), 45.0)
    add("H5", "c1", "alpha", "past", D(2024, 5, 5), D(2024, 7, 19), 75.0)
    add("I1", "c1", "alpha", "present", D(2024, 7, 15), amount=1000)
    add("I2", "c1", "alpha", "present", D(2024, 6, 10), amount=500)
    add("I3", "c1", "alpha", "present", D(2024, 4, 15), amount=300)
    add("I4", "c1", "alpha", "present", D(2024, 3, 1), amount=700)
    add("I5", "c2", "beta", "present", D(2024, 7, 20), amount=200)
    add("I6", "c1", "alpha", "present", D(2024, 7, 1), amount=-50)
    return rows


def plan_rows():
    def m(*v):
        return [None if x is None else Decimal(str(x)) for x in v]

    return [
        (1, "B1", "S1", 11, "alpha billing", *m(100, 200, 0, 400)),
        (2, "B2", "S2", 22, "gamma billing", *m(10, 20, 30, 40)),
        (3, "B3", "S3", 33, "tbd billing", *m(5, 5, 5, 5)),
    ]


def mapping_rows():
    return [
        (1, 11, "B1", "S1", "ALPHA BILLING", "c1", "alpha"),
        (3, 33, "B3", "S3", "TBD BILLING", "tbd01", "unknown"),
    ]


def owner_rows():
    return [("C1", "ALPHA", "CO", "CID1", "LEAD", "AGENT")]


def write_inputs(spark, folder: str, holidays) -> str:
    """Write the invented tables as parquet under ``folder``; return it."""
    spark.createDataFrame(ledger_rows(), schemas.LEDGER).write.parquet(os.path.join(folder, "ledger.parquet"))
    spark.createDataFrame(plan_rows(), schemas.REVENUE_PLAN).write.parquet(os.path.join(folder, "revenue_plan.parquet"))
    spark.createDataFrame(mapping_rows(), schemas.CUSTOMER_MAP).write.parquet(os.path.join(folder, "customer_map.parquet"))
    spark.createDataFrame(owner_rows(), schemas.OWNER_MAP).write.parquet(os.path.join(folder, "owner_map.parquet"))
    holidays.select("holiday_date", "holiday_name", "kind", F.lit("US").alias("country")).write.parquet(
        os.path.join(folder, "holiday_calendar.parquet")
    )
    return folder
