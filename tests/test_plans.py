"""Plan checks: every query stays in the JVM and its result does not depend on partitioning."""

import inspect
import os

import pytest

from cashcast.plans import catalog

QUERIES = sorted(
    name
    for name, fn in inspect.getmembers(catalog, inspect.isfunction)
    if fn.__module__ == catalog.__name__ and not name.startswith("_")
)
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


@pytest.fixture(scope="module")
def small(data_root):
    path = os.path.join(data_root, "sf0.001")
    if not os.path.exists(os.path.join(path, "ledger.parquet")):
        pytest.skip(f"no tables in {path}")
    return path


@pytest.mark.parametrize("name", QUERIES)
def test_no_python_in_plan(spark, small, name):
    plan = getattr(catalog, name)(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize("name", QUERIES)
def test_no_single_partition_window_on_ledger_data(spark, small, name):
    plan = getattr(catalog, name)(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    for line in plan.splitlines():
        if "Window [" in line and "windowspecdefinition(" in line:
            first = line.split("windowspecdefinition(", 1)[1].split(",")[0]
            # Without PARTITION BY the first element is an ordering or the frame.
            unpartitioned = "ASC NULLS" in first or "DESC NULLS" in first or first.startswith("specifiedwindowframe")
            assert not unpartitioned or first.startswith("calendar_date"), line[:300]


@pytest.mark.parametrize("name", ["receivables_report", "plan_to_cash_report", "lag_statistics", "weekday_profile"])
def test_partition_count_does_not_change_results(spark, small, name):
    def rows():
        return sorted(tuple(str(v) for v in r) for r in getattr(catalog, name)(spark, small).collect())

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = rows()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = rows()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many
