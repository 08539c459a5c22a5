"""Repeated ledger rows, on rows made up for the tests."""

import pytest

from cashcast.operators import ledger, quality
from cashcast.sources.schemas import LEDGER


@pytest.fixture
def repeated(spark, monkeypatch):
    """Rows of which two are equal but for the sign of zero, three are equal and one stands alone."""
    monkeypatch.setattr(quality, "TASK_ROWS", 2)

    def row(ref, days):
        values = {"ref_nbr": ref, "doc_type": "INV", "dso_days": days}
        return tuple(values.get(f.name) for f in LEDGER.fields)

    rows = [row("a", 0.0), row("a", -0.0), row("b", None), row("b", None), row("b", None), row("b", 1.0)]
    return spark.createDataFrame(rows, LEDGER)


def test_rows_are_compared_in_tasks_of_bounded_size(repeated):
    found = quality.duplicate_ledger_rows(repeated)
    plan = found._jdf.queryExecution().executedPlan().toString()
    # Six rows, two to a task, and no other exchange.
    assert plan.count("Exchange") == 1 and ", 4), REPARTITION_BY_NUM" in plan
    assert sorted((r.ref_nbr, r.copies) for r in found.collect()) == [("a", 2), ("b", 3)]


def test_profile_counts_repeats_beyond_the_first(repeated):
    found = quality.ledger_quality_profile(repeated, ledger.clean_ledger(repeated))
    assert {r.check_name: r.rows for r in found.collect()}["repeated_row"] == 3
    assert ", 4), REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()
