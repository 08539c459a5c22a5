"""Month-by-month receivables from a small feed of line versions, made up for the test."""

import datetime as dt
from decimal import Decimal

from cashcast.operators.rollforward import receivables_rollforward

SCHEMA = "line_id long, extracted_at timestamp, company string, amount decimal(18,2), status string"


def at(month, day, hour=12):
    return dt.datetime(2024, month, day, hour)


FEED = [
    # Issued in January, paid in February, reversed in April with a late fee, and delivered twice then.
    (1, at(1, 5), "acme", 100, "present"),
    (1, at(2, 9), "acme", 100, "past"),
    (1, at(4, 1), "Acme", 110, "present"),
    (1, at(4, 1), "Acme", 110, "present"),
    # Amended twice within March; the smaller amount comes first where both arrive together.
    (2, at(3, 2), "ACME", 50, "present"),
    (2, at(3, 20), "ACME", 30, "present"),
    (2, at(3, 20), "ACME", 70, "present"),
    # A credit, and a line that was settled when it first arrived.
    (3, at(1, 31, 23), "acme", -20, "present"),
    (4, at(2, 1), "acme", 500, "past"),
    # A line without company, one without amount, and one whose status is unknown from May on.
    (5, at(5, 1), None, 40, "present"),
    (6, at(4, 30), "other", None, "present"),
    (7, at(4, 2), "other", 8, "Present"),
    (8, at(4, 3), "other", 9, "present"),
    (8, at(5, 3), "other", 9, None),
]


def test_balances_by_hand(spark):
    rows = [(i, t, c, None if a is None else Decimal(a), s) for i, t, c, a, s in FEED]
    found = receivables_rollforward(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    table = {(r.company, r.month.month): tuple(int(x) for x in r[2:]) for r in found}
    # opening, invoiced, collected, reopened, adjusted, closing
    assert table == {
        ("ACME", 1): (0, 80, 0, 0, 0, 80),
        ("ACME", 2): (80, 0, 100, 0, 0, -20),
        ("ACME", 3): (-20, 50, 0, 0, 20, 50),
        ("ACME", 4): (50, 0, 0, 110, 0, 160),
        ("ACME", 5): (160, 0, 0, 0, 0, 160),
        (None, 5): (0, 40, 0, 0, 0, 40),
        ("OTHER", 4): (0, 9, 0, 0, 0, 9),
        ("OTHER", 5): (9, 0, 9, 0, 0, 0),
    }


def test_empty_feed(spark):
    assert receivables_rollforward(spark.createDataFrame([], SCHEMA)).collect() == []
