"""Forecasts that depend on what was known when, and on where: hand-worked cases on made-up invoices."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cashcast.operators.calendar import us_federal_holidays
from cashcast.plans import catalog
from cashcast.sources.schemas import LEDGER
from tests.fixtures import ledger_rows, serial, write_inputs

D = dt.date


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_inputs(spark, str(tmp_path_factory.mktemp("bridge")), us_federal_holidays(spark, 2023, 2025))


def test_change_between_two_forecasts(spark, folder):
    """The customer pays on Wednesdays, 26, 47 or 71 days after the invoice date at the earliest.

    I1 is expected on 08-14 by both forecasts, but amended. I2 was expected on 07-31 and has been paid. I8 was
    expected on 07-24, let that pass and moved to 08-14. I7 is new and expected on 08-21.
    """
    early, late = dt.datetime(2024, 7, 10), dt.datetime(2024, 7, 25)
    lines = {r[0]: dict(zip(LEDGER.names, r, strict=True)) for r in ledger_rows()}
    lines["I7"] = {**lines["I1"], "ref_nbr": "I7", "doc_date": serial(D(2024, 7, 22)), "amount": Decimal(60)}
    lines["I8"] = {**lines["I1"], "ref_nbr": "I8", "doc_date": serial(D(2024, 6, 24)), "amount": Decimal(40)}
    ids = {name: i for i, name in enumerate(lines)}
    feed = [{**row, "line_id": ids[name], "extracted_at": early} for name, row in lines.items() if name not in ("I7", "I3", "I4", "I5")]
    feed += [
        {**lines["I1"], "line_id": ids["I1"], "extracted_at": late, "amount": Decimal(900)},
        {**lines["I2"], "line_id": ids["I2"], "extracted_at": late, "status": "past", "collection_date": serial(D(2024, 7, 24))},
        {**lines["I7"], "line_id": ids["I7"], "extracted_at": late},
    ]
    schema = StructType([*LEDGER.fields, StructField("line_id", LongType())])
    spark.createDataFrame(feed, schema).write.parquet(f"{folder}/ledger_versions.parquet")
    rows = {r.week_start: tuple(int(x) for x in r[1:]) for r in catalog.forecast_change_bridge(spark, folder).collect()}
    # before, invoiced, settled, amended, moved, after
    assert rows == {
        D(2024, 7, 22): (40, 0, 0, 0, -40, 0),
        D(2024, 7, 29): (500, 0, -500, 0, 0, 0),
        D(2024, 8, 12): (1000, 0, 0, -100, 40, 940),
        D(2024, 8, 19): (0, 60, 0, 0, 0, 60),
    }


def test_company_holiday_moves_its_invoices(spark, folder):
    """Wednesday 08-14 is a day off for the company, so I1 is paid on the customer's next weekday, Friday 08-16."""
    days = [("cid1", D(2024, 8, 14), "public"), ("cid1", D(2024, 7, 31), "company"), ("CID9", D(2024, 7, 31), "public")]
    spark.createDataFrame(days, "company_id string, holiday_date date, kind string").write.parquet(f"{folder}/company_holidays.parquet")
    rows = {r.week: tuple(r) for r in catalog.local_calendar_forecast(spark, folder).collect()}
    assert rows == {1: ("CID1", 1, 500, 1, 0), 3: ("CID1", 3, 1000, 1, 1)}
    ctx = catalog._ctx(spark, folder)
    companies = spark.createDataFrame([("CID1",), ("CID9",), ("none",)], "company_id string")
    moved = companies.select("company_id", *(ctx.company_business_days.next_business(F.lit(d)) for d in (D(2024, 7, 4), D(2024, 7, 31))))
    # Companies with a list of their own do not keep the Fourth of July.
    assert {r[0]: tuple(r[1:]) for r in moved.collect()} == {
        "CID1": (D(2024, 7, 4), D(2024, 7, 31)), "CID9": (D(2024, 7, 4), D(2024, 8, 1)), "none": (D(2024, 7, 5), D(2024, 7, 31))
    }


def test_credits_are_deducted_from_the_first_invoices(spark, folder):
    """C1 owes 500 in week 1 and 1000 in week 3 and has a credit of 50; C2 has no dated invoice for its own."""
    c = catalog._ctx(spark, folder)
    credits = spark.createDataFrame([("CO", "C1", Decimal(600)), ("CO", "C2", Decimal(7))], "company string, cust_id string, amount decimal(18,2)")
    usual = {tuple(r) for r in catalog.credit_adjusted_forecast(spark, folder).collect()}
    assert usual == {(1, 500, 50, 450), (3, 1000, 0, 1000)}
    more = {tuple(r) for r in catalog.scenarios.credit_adjusted_forecast(c.detail, credits).collect()}
    assert more == {(1, 500, 500, 0), (3, 1000, 100, 900), (None, 0, 7, -7)}
