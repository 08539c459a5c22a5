"""Upserting ledger extracts into a current table."""

import datetime as dt
from decimal import Decimal

from pyspark.sql.types import LongType, StructField, StructType

from cashcast.plans.snapshot import latest_lines, merge_extract, merge_extract_into_table, merge_into_buckets
from cashcast.sources.schemas import LEDGER


def _row(ref, amount, ts, paid=None, status="present"):
    return (ref, "CO", "CID", "C1", "ALPHA", None, None, "INV", 45400.0, paid, 45430.0,
            Decimal(amount), status, None, dt.datetime(2024, 7, ts))


def test_resent_line_replaces_older_version_and_split_payments_stay(spark, tmp_path):
    current = spark.createDataFrame([_row("INV1", "100.00", 1), _row("INV2", "50.00", 1)], LEDGER)
    extract = spark.createDataFrame(
        [
            _row("INV1", "120.00", 5),  # re-sent with a new amount
            _row("INV2", "20.00", 5, paid=45420.0, status="past"),  # a split payment of INV2
            _row("INV3", "10.00", 5),
            _row("INV3", "10.00", 5),  # an exact repeat
        ],
        LEDGER,
    )
    merged = sorted((r.ref_nbr, r.amount, r.status) for r in merge_extract(current, extract).collect())
    assert merged == [
        ("INV1", Decimal("120.00"), "present"),
        ("INV2", Decimal("20.00"), "past"),
        ("INV2", Decimal("50.00"), "present"),
        ("INV3", Decimal("10.00"), "present"),
    ]
    first = merge_extract_into_table(spark, None, current, str(tmp_path / "v1"))
    second = merge_extract_into_table(spark, str(tmp_path / "v1"), extract, str(tmp_path / "v2"))
    assert first.count() == 2 and second.count() == 4


def test_open_invoice_resent_as_paid_leaves_one_row(spark):
    rows = [_row("INV1", "100.00", 1), _row("INV1", "100.00", 9, paid=45420.0, status="past")]
    merged = merge_extract(spark.createDataFrame(rows[:1], LEDGER), spark.createDataFrame(rows[1:], LEDGER)).collect()
    assert [(r.status, r.collection_date) for r in merged] == [("past", 45420.0)]


def _files(path):
    return {str(f): f.stat().st_mtime_ns for f in path.glob("merge-*/bucket=*/*.parquet")}


def test_merge_rewrites_touched_buckets_only(spark, tmp_path):
    """Three extracts merged one by one give the table of a merge of all rows at once."""
    first = [_row(f"INV{i}", "100.00", 1) for i in range(200)]
    paid = [_row("INV3", "100.00", 5, paid=45420.0, status="past"), _row("INV7", "90.00", 5), _row("NEW", "1.00", 5)]
    again = [_row("INV3", "100.00", 5, paid=45420.0, status="past")]
    table, seen = tmp_path / "table", {}
    for extract in (first, paid, again, []):
        current = merge_into_buckets(spark.createDataFrame(extract, LEDGER), str(table), buckets=16)
        files = _files(table)
        assert seen.items() <= files.items()
        assert len(files) - len(seen) <= min(16, len(extract))
        seen = files
    assert sorted(map(str, current.collect())) == sorted(map(str, latest_lines(spark.createDataFrame(first + paid + again, LEDGER)).collect()))


def test_line_ids_settle_what_columns_cannot(spark, tmp_path):
    """An amended due date, a reversed payment, and one of two equal halves paid."""
    def version(line, day, **changes):
        return {**dict(zip(LEDGER.names, _row("INV", "50.00", day), strict=True)), "line_id": line, **changes}

    schema = StructType([*LEDGER.fields, StructField("line_id", LongType())])
    first = [version(1, 1), version(2, 1, status="past"), version(3, 1), version(4, 1)]
    later = [version(1, 2, due_date=45500.0), version(2, 2), version(4, 2, status="past", collection_date=45420.0)]
    for rows in (first, later):
        current = merge_into_buckets(spark.createDataFrame(rows, schema), str(tmp_path / "t"), "line_id")
    found = {r.line_id: (r.status, r.due_date, r.extracted_at.day) for r in current.collect()}
    assert current.count() == 4
    assert found == {1: ("present", 45500.0, 2), 2: ("present", 45430.0, 2), 3: ("present", 45430.0, 1), 4: ("past", 45430.0, 2)}
