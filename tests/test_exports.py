"""Spreadsheet exports under the source system's own headers; all values are made up for the tests."""

import datetime as dt
from decimal import Decimal

from cashcast.config import ForecastConfig
from cashcast.plans.context import ForecastContext, InputPaths
from cashcast.sources import readers
from cashcast.sources.exports import import_exports

LEDGER = """Company,Company ID,Cust ID,Customer Name,BU Leader,Collection Agent,Ref Nbr,Doc Date,Due Date,Collection Date,Collection Amount,Data,DSO (days)
Co,1,c1,"Café ""Sol"",
two lines",Lead,,R1,45474,45504,,"-1,234.50",present,
Co,1,c1, Plain ,Lead,Agent,R2,45474,45504,45500,pending,past,26
Co,1,c1,Plain,Lead,Agent,R3,45474,45504,45500,,past,26
Co,1,c1,Plain,Lead,Agent,R3,45474,45504,45500,"12,34",past,26.5
"""
PLAN = """Unique ID,BFC,SFC,Billing Customer ID,Customer Name1,{months}
7,B,S,11,Payer,"1,000.00",2,,4
"""
MAPPING = """Unique ID,Billing Customer ID,BFC,SFC,Customer Name1,Ext. Ref.,Customer Name
7,11,B,S,Payer,c1,Plain
"""


def _write(folder, name, text):
    path = folder / name
    path.write_text(text, encoding="ISO-8859-1")
    return str(path)


def test_exports_are_typed_and_unreadable_amounts_reported(spark, tmp_path):
    plan = PLAN.format(months="Jul'24 Fcst,Aug'24 Fcst,Sep'24 Fcst,Oct'24 Fcst")
    files = [_write(tmp_path, n, t) for n, t in (("l.csv", LEDGER), ("p.csv", plan), ("m.csv", MAPPING))]
    target = str(tmp_path / "tables")
    rows = sorted(import_exports(spark, *files, target).collect(), key=lambda r: (r.ref_nbr, r.dso_days or 0))
    assert [r.amount for r in rows] == [Decimal("-1234.50"), None, None, None]
    assert [r.unreadable_amount for r in rows] == [None, "pending", None, "12,34"]
    assert rows[0].customer_name == 'Café "Sol",\ntwo lines' and rows[0].collection_agent is None
    assert rows[1].customer_name == " Plain " and rows[1].doc_date == 45474.0
    assert spark.read.parquet(f"{target}/unreadable_amounts.parquet").count() == 2
    assert spark.read.parquet(f"{target}/revenue_plan.parquet").first().fcst_2024_07 == Decimal("1000.00")
    assert spark.read.parquet(f"{target}/customer_map.parquet").first().ext_ref == "c1"


def test_forecast_reads_exports_directly(spark, tmp_path):
    cfg = ForecastConfig().with_cutoff(dt.date(2025, 1, 26))
    plan = _write(tmp_path, "p.csv", PLAN.format(months="Jan'25 Fcst,Feb'25 Fcst,Mar'25 Fcst,Apr'25 Fcst"))
    ctx = ForecastContext(spark, InputPaths(_write(tmp_path, "l.csv", LEDGER), plan), cfg)
    assert ctx.ledger.count() == 0
    assert ctx.raw_ledger.filter("doc_type is null and extracted_at is null").count() == 4
    assert ctx.plan.first().fcst_2025_02 == Decimal("2.00")


def test_month_header():
    assert readers.month_header("fcst_2024_07") == "Jul'24 Fcst"


def test_large_exports_are_read_by_many_tasks(spark, tmp_path):
    plain, broken = tmp_path / "plain.csv", tmp_path / "broken.csv"
    lines = [f'"{i}","M\xfcller, ""{i}"""' for i in range(2000)]
    plain.write_text("\n".join(['"id","name"', *lines]), encoding="latin-1")
    broken.write_text("\n".join(['"id","name"', *lines, '"x","two\nlines"']), encoding="latin-1")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        rows = readers.load_raw(spark, str(plain))
        assert rows.rdd.getNumPartitions() > 4
        assert {(r.id, r.name) for r in rows.collect()} == {(str(i), f'M\xfcller, "{i}"') for i in range(2000)}
        # A text with a line break keeps it.
        found = readers.load_raw(spark, str(broken))
        assert found.count() == 2001 and found.where("id = 'x'").first().name == "two\nlines"
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
