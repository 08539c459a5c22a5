"""Jobs write every output under the run id, replace them on rerun and resume."""

import os
import shutil

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from cashcast.operators import ledger
from cashcast.operators.calendar import us_federal_holidays
from cashcast.plans import catalog, jobs
from cashcast.plans.context import InputPaths
from cashcast.plans.jobs import cash_forecast_run_job
from cashcast.sources.sinks import run_is_complete
from cashcast.streaming import ledger_stream
from tests.fixtures import write_inputs

OUTPUTS = [
    "clean_ledger", "normalised_plan", "normalised_mapping", "weekday_shares", "lag_statistics",
    "receivables_detail", "receivables_dashboard", "weekly_receivables", "trailing_lag", "billing_day",
    "invoice_schedule", "forecast_records", "weekly_plan_cash", "weekly_cash", "holiday_dates", "payment_habits",
    "business_calendar", "ledger_quarantine", "ledger_quality_profile", "forecast_dashboard", "combined_dashboard",
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    holidays = us_federal_holidays(spark, 2023, 2025)
    return write_inputs(spark, str(tmp_path_factory.mktemp("jobs")), holidays)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_run_writes_all_outputs_and_is_idempotent(spark, folder, tmp_path):
    root = str(tmp_path / "out")
    paths = InputPaths.in_folder(folder)
    weekly = cash_forecast_run_job(spark, paths, root, "r1")
    expected = _rows(catalog.cash_forecast_run(spark, folder))
    assert _rows(weekly) == expected
    assert run_is_complete(spark, root, "r1")
    for name in OUTPUTS:
        assert os.path.exists(os.path.join(root, name, "run_id=r1", "_SUCCESS")), name
    grains = sorted(p for p in os.listdir(os.path.join(root, "lag_statistics", "run_id=r1")) if p.startswith("grain="))
    assert len(grains) == 5
    again = cash_forecast_run_job(spark, paths, root, "r1", resume=False)
    assert _rows(again) == expected
    assert spark.read.parquet(os.path.join(root, "clean_ledger", "run_id=r1")).count() == 10


def test_stopped_run_resumes(spark, folder, tmp_path, monkeypatch):
    root = str(tmp_path / "out")
    paths = InputPaths.in_folder(folder)
    cash_forecast_run_job(spark, paths, root, "r2")
    detail = os.path.join(root, "receivables_detail", "run_id=r2", "_SUCCESS")

    def stop(*_):
        raise RuntimeError("stopped")

    # A replacing rerun stops halfway: the run is no longer complete.
    with monkeypatch.context() as m:
        m.setattr(jobs, "plan_to_cash_job", stop)
        with pytest.raises(RuntimeError):
            cash_forecast_run_job(spark, paths, root, "r2")
    assert not run_is_complete(spark, root, "r2")
    written = os.stat(detail).st_mtime_ns
    weekly = cash_forecast_run_job(spark, paths, root, "r2", resume=True)
    assert os.stat(detail).st_mtime_ns == written
    assert _rows(weekly) == _rows(catalog.cash_forecast_run(spark, folder))
    assert run_is_complete(spark, root, "r2")


def test_rerun_with_corrected_ledger_replaces_outputs(spark, folder, tmp_path):
    corrected = str(tmp_path / "in")
    shutil.copytree(folder, corrected)
    root, paths = str(tmp_path / "out"), InputPaths.in_folder(corrected)
    before = sum(r.amount for r in cash_forecast_run_job(spark, paths, root, "r3").collect() if r.source == "receivables")
    ledger = spark.read.parquet(os.path.join(folder, "ledger.parquet"))
    # An extra column of the extract must reach the invoice detail too.
    doubled = ledger.withColumn("amount", (F.col("amount") * 2).cast("decimal(18,2)")).withColumn("region", F.lit("north"))
    doubled.write.mode("overwrite").parquet(os.path.join(corrected, "ledger.parquet"))
    for resume in (True, False):
        again = cash_forecast_run_job(spark, paths, root, "r3", resume=resume).collect()
        assert sum(r.amount for r in again if r.source == "receivables") == 2 * before
    detail = spark.read.parquet(os.path.join(root, "receivables_detail", "run_id=r3"))
    assert {r.region for r in detail.select("region").collect()} == {"north"}


def test_stream_ingest_equals_clean_ledger(spark, folder):
    streamed = ledger_stream.ledger_stream_ingest(spark, folder)
    batch = catalog.clean_ledger(spark, folder)
    assert _rows(streamed.select(*batch.columns)) == _rows(batch)


def test_open_receivables_stream_equals_report(spark, folder):
    streamed = ledger_stream.open_receivables_stream(spark, folder)
    assert _rows(streamed) == _rows(catalog.receivables_report(spark, folder))


def test_stream_restart_neither_loses_nor_repeats(spark, folder, tmp_path):
    src = str(tmp_path / "extracts")
    raw = spark.read.parquet(os.path.join(folder, "ledger.parquet"))
    first, second = raw.filter("ref_nbr < 'I3'"), raw.filter("ref_nbr >= 'I3'")
    first.write.parquet(os.path.join(src, "extract-1"))
    table, checkpoint = str(tmp_path / "ledger"), str(tmp_path / "checkpoint")
    ingest = ledger_stream.ingest_ledger_files
    ingest(spark, os.path.join(src, "extract-1"), table, checkpoint)
    ingest(spark, os.path.join(src, "extract-1"), table, checkpoint)
    assert spark.read.parquet(table).count() == catalog.clean_ledger(spark, folder).filter("ref_nbr < 'I3'").count()
    # A later extract lands in the same watched folder.
    second.write.mode("append").parquet(os.path.join(src, "extract-1"))
    ingest(spark, os.path.join(src, "extract-1"), table, checkpoint, file_glob="*.parquet")
    got = sorted(r.ref_nbr for r in spark.read.parquet(table).collect())
    assert got == sorted(r.ref_nbr for r in catalog.clean_ledger(spark, folder).collect())


def test_incremental_stream_over_several_batches(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.01")
    src = str(tmp_path / "extracts")
    raw = spark.read.parquet(os.path.join(folder, "ledger.parquet"))
    for i in range(3):
        raw.filter(f"abs(hash(ref_nbr, extracted_at)) % 3 = {i}").coalesce(1).write.mode("append").parquet(src)
    run = tmp_path / "run"
    ledger_stream.maintain_weekly_receivables(
        spark, src, InputPaths.in_folder(folder), str(run / "ledger"), str(run / "weekly"), str(run / "chk"),
        files_per_batch=1,
    )
    assert len([p for p in os.listdir(run / "chk" / "state" / "lag_histogram") if p.startswith("batch=")]) == 3
    assert _rows(spark.read.parquet(str(run / "weekly"))) == _rows(catalog.receivables_report(spark, folder))


def test_receivables_job_alone_writes_its_outputs(spark, folder, tmp_path):
    from cashcast.plans.context import ForecastContext
    from cashcast.plans.jobs import RunWriter, receivables_report_job

    root = str(tmp_path / "out")
    out = RunWriter(spark, root, "solo")
    weekly = receivables_report_job(ForecastContext.from_folder(spark, folder), out)
    assert {r.week for r in weekly.collect()} == {1, 3}
    for name in ("lag_statistics", "weekday_shares", "receivables_detail", "receivables_dashboard", "weekly_receivables"):
        assert os.path.exists(os.path.join(root, name, "run_id=solo", "_SUCCESS")), name


def _maintain(spark, folder, source, run):
    ledger_stream.maintain_weekly_receivables(
        spark, source, InputPaths.in_folder(folder), f"{run}/ledger", f"{run}/weekly", f"{run}/checkpoint"
    )


def test_stream_accepts_a_first_batch_without_usable_rows_and_stops_on_lost_state(spark, folder, tmp_path):
    source, run = str(tmp_path / "extracts"), str(tmp_path / "run")
    raw = spark.read.parquet(os.path.join(folder, "ledger.parquet"))
    raw.filter("amount <= 0").coalesce(1).write.parquet(source)
    _maintain(spark, folder, source, run)
    assert spark.read.parquet(f"{run}/weekly").count() == 0
    raw.filter("amount > 0").coalesce(1).write.mode("append").parquet(source)
    _maintain(spark, folder, source, run)
    assert _rows(spark.read.parquet(f"{run}/weekly")) == _rows(catalog.receivables_report(spark, folder))

    os.rename(f"{run}/checkpoint/state/lag_histogram/batch=1", f"{run}/lost")
    raw.coalesce(1).write.mode("append").parquet(source)
    with pytest.raises(StreamingQueryException):
        _maintain(spark, folder, source, run)


def test_stream_writes_rows_without_sorting_them(spark, folder, monkeypatch):
    """Rows are written by status; sorting a whole extract for that would spill it to disk."""
    sessions = []

    def cleaned(rows):
        sessions.append(rows.sparkSession)
        return ledger.clean_ledger(rows)

    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name, None)
    monkeypatch.setattr(ledger_stream, "clean_ledger", cleaned)
    ledger_stream.open_receivables_stream(spark, folder)
    assert {s.conf.get(name) for s in sessions} == {str(ledger_stream.STATUS_WRITERS)}
    # Other work of the session is written as before.
    assert spark.conf.get(name, None) == before
