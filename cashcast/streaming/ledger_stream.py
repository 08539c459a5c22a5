"""Streaming ingestion of ledger extract files.

Extract files are read as a stream with the declared ledger schema. Rows are
cleaned row by row (no state is needed, so nothing is ever dropped for
arriving late) and appended to the ledger table by a file sink whose
checkpoint makes every file count exactly once across restarts. The open
receivables job keeps the counts that statistics and weekday profiles are
made of as small mergeable state, so each micro-batch costs its own rows
plus the open invoices, not a pass over all history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashcast.config import ForecastConfig
from cashcast.operators.behaviour import profile_from_counts, profile_numbers, weekday_counts
from cashcast.operators.ledger import CLEAN_COLUMNS, OPEN, clean_ledger
from cashcast.operators.receivables import payment_ladder, weekly_receivables
from cashcast.operators.statistics import history_rows, statistics_from_histogram, value_histogram
from cashcast.plans.context import ForecastContext, InputPaths
from cashcast.session import run_folder
from cashcast.sources.readers import conform
from cashcast.sources.schemas import LEDGER

#: Files that a task writes at once, one per status; with more statuses the rest is sorted first.
STATUS_WRITERS = 16


def ledger_file_stream(
    spark: SparkSession, source_dir: str, file_glob: str = "*.parquet", files_per_batch: int | None = None
) -> DataFrame:
    """Ledger extract files in ``source_dir`` as a stream, in any order of arrival.

    A micro-batch takes all files that wait, unless ``files_per_batch`` limits it.
    """
    reader = spark.readStream.schema(LEDGER).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def ingest_ledger_files(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    file_glob: str = "*.parquet",
    once: bool = True,
):
    """Append cleaned rows of every new extract file to the ledger table.

    With ``once`` the stream processes what is there and stops; otherwise it
    keeps running and the query handle is returned.
    """
    cleaned = clean_ledger(conform(ledger_file_stream(spark, source_dir, file_glob), LEDGER))
    writer = cleaned.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir).option("path", table_dir)
    if once:
        writer.trigger(availableNow=True).start().awaitTermination()
        return None
    return writer.start()


def _merge_state(spark: SparkSession, folder: str, batch_id: int, delta: DataFrame, keys: list[str], count: str) -> DataFrame:
    """Add ``delta`` counts to the state of the previous batch; write and return this batch's state.

    Each batch writes its own version folder, so a replayed batch rewrites
    the same version from the same inputs and never counts twice. If the
    previous version is gone, reading it fails and stops the stream: going on
    would forget all history before this batch.
    """
    merged = delta
    if batch_id > 0:
        merged = spark.read.parquet(f"{folder}/batch={batch_id - 1}").unionByName(delta)
    merged = merged.groupBy(*keys).agg(F.sum(count).alias(count))
    path = f"{folder}/batch={batch_id}"
    merged.write.mode("overwrite").parquet(path)
    return spark.read.schema(merged.schema).parquet(path)


def maintain_weekly_receivables(
    spark: SparkSession,
    source_dir: str,
    paths: InputPaths,
    ledger_dir: str,
    weekly_dir: str,
    checkpoint_dir: str,
    cfg: ForecastConfig | None = None,
    file_glob: str = "*.parquet",
    once: bool = True,
    files_per_batch: int | None = None,
):
    """Keep the weekly open-invoice cash table current as extract rows stream in.

    Work per micro-batch grows with the batch and the open invoices, not with
    the whole history. The batch's cleaned rows are appended to the ledger
    table, partitioned by status. Its lag histogram and weekday counts are
    added to two small state tables (one row per customer and value, and per
    customer and weekday), from which statistics, ladders and profiles are
    rebuilt exactly. Only the open rows in the forecasting window are read
    back from the ledger table to be dated, and the weekly table is replaced.
    A replayed batch rewrites the same folders, so nothing counts twice.
    """
    cfg = cfg or ForecastConfig()
    stream = ledger_file_stream(spark, source_dir, file_glob, files_per_batch)
    state = f"{checkpoint_dir}/state"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        rows = clean_ledger(conform(batch, LEDGER))
        # A file per status is kept open, instead of sorting all rows by status. The stream's session is its own.
        batch.sparkSession.conf.set("spark.sql.maxConcurrentOutputFileWriters", STATUS_WRITERS)
        rows.write.mode("overwrite").partitionBy("status").parquet(f"{ledger_dir}/batch={batch_id}")
        # The schema is given, since a batch without usable rows leaves no files to infer it from.
        written = spark.read.schema(rows.schema)
        cleaned = written.parquet(f"{ledger_dir}/batch={batch_id}")
        hist = _merge_state(
            spark, f"{state}/lag_histogram", batch_id,
            value_histogram(history_rows(cleaned, cfg.history_start)), ["company", "cust_id", "v"], "n",
        )
        days = _merge_state(
            spark, f"{state}/weekday_counts", batch_id,
            weekday_counts(cleaned), ["customer_name", "cust_id", "collection_weekday"], "weekday_count",
        )
        ctx = ForecastContext(spark, paths, cfg)
        earliest = cfg.cutoff - dt.timedelta(days=cfg.max_age_days)
        ctx.__dict__["open_ledger"] = (
            written.parquet(ledger_dir)
            .filter((F.col("status") == OPEN) & (F.col("doc_date") >= F.lit(earliest)))
            .select(*CLEAN_COLUMNS)
        )
        ctx.__dict__["ladders"] = payment_ladder(statistics_from_histogram(hist), cfg.ladder_gap_days)
        ctx.__dict__["profile_numbers"] = profile_numbers(profile_from_counts(days))
        weekly_receivables(ctx.detail).write.mode("overwrite").parquet(weekly_dir)

    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint_dir)
    if once:
        writer.trigger(availableNow=True).start().awaitTermination()
        return None
    return writer.start()


def ledger_source(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Folder and file pattern of the ledger extract of ``data_dir``.

    The extract is either one ``ledger.parquet`` file or a ``ledger.parquet``
    folder of part files.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{data_dir.rstrip('/')}/ledger.parquet")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path) and fs.getFileStatus(path).isDirectory():
        return path.toString(), "*.parquet"
    return data_dir, "ledger.parquet"


def ledger_stream_ingest(spark: SparkSession, data_dir: str, cfg: ForecastConfig | None = None) -> DataFrame:
    """Cleaned ledger built by streaming the ledger extract of ``data_dir``."""
    run = run_folder(spark, "ledger_stream_ingest")
    source, pattern = ledger_source(spark, data_dir)
    ingest_ledger_files(spark, source, f"{run}/ledger", f"{run}/_checkpoint", file_glob=pattern)
    return spark.read.parquet(f"{run}/ledger")


def open_receivables_stream(spark: SparkSession, data_dir: str, cfg: ForecastConfig | None = None) -> DataFrame:
    """Weekly open-invoice cash kept current from a stream of the ledger extract of ``data_dir``."""
    run = run_folder(spark, "open_receivables_stream")
    paths = InputPaths.in_folder(data_dir)
    source, pattern = ledger_source(spark, data_dir)
    maintain_weekly_receivables(
        spark, source, paths, f"{run}/ledger", f"{run}/weekly", f"{run}/_checkpoint", cfg, file_glob=pattern
    )
    return spark.read.parquet(f"{run}/weekly")
