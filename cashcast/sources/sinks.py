"""Writers for run outputs.

Every output of a run lands in ``<root>/<name>/run_id=<run_id>``. Writing
overwrites only that run's folder, so rerunning a run id replaces its outputs
and never duplicates them. A small table under ``<root>/_runs/run_id=<run_id>``
records the outputs written so far; it says complete only after the last one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession


def output_path(root: str, name: str, run_id: str | None = None) -> str:
    base = f"{root.rstrip('/')}/{name}"
    return f"{base}/run_id={run_id}" if run_id else base


def write_output(
    df: DataFrame,
    root: str,
    name: str,
    run_id: str | None = None,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
) -> str:
    """Write ``df`` as output ``name`` of run ``run_id``, replacing an earlier one; return its path."""
    path = output_path(root, name, run_id)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.format(fmt).save(path)
    return path


def record_run(spark: SparkSession, root: str, run_id: str, inputs: str, outputs: list[str], complete: bool) -> None:
    """Record which outputs of ``run_id`` are written, from which inputs, and whether that is all."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    record = spark.createDataFrame(
        [(run_id, now, inputs, outputs, complete)],
        "run_id string, recorded_at timestamp, inputs string, outputs array<string>, complete boolean",
    )
    record.coalesce(1).write.mode("overwrite").parquet(output_path(root, "_runs", run_id))


def recorded_run(spark: SparkSession, root: str, run_id: str) -> Row | None:
    """The record of ``run_id``; none if it never started or stopped while writing the record."""
    try:
        return spark.read.parquet(output_path(root, "_runs", run_id)).first()
    except AnalysisException:
        return None


def run_is_complete(spark: SparkSession, root: str, run_id: str) -> bool:
    record = recorded_run(spark, root, run_id)
    return record is not None and record["complete"]
