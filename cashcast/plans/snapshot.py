"""Keeping a current ledger table from successive extracts.

Extracts re-send lines with a later ``extracted_at``. Where the source system
gives each line an id, the version with that id that arrived last is the
current one, whatever changed. Without an id a document number alone does not
identify a line (split payments reuse it), so a line is every column except
the amount and the extract time, and an open line goes once a settled one of
the same invoice and amount arrives later. That is a guess with limits: after
an amended due date, a reversed payment or a payment of another amount both
versions stay, and of two equal open halves both go when one is paid.

A large table is kept in buckets, by a hash of what its versions share. A
merge writes new versions of the buckets that an extract touches and leaves
all other files alone. Merging is latest-wins, so merging extracts one by one
or all at once gives the same table.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cashcast.operators.ledger import OPEN, SETTLED
from cashcast.sources.schemas import LEDGER

# What a payment changes; all else but the extract time tells which open line was paid.
PAYMENT_FIELDS = ("status", "collection_date", "dso_days")
LINE_KEY = tuple(f.name for f in LEDGER.fields if f.name not in ("amount", "extracted_at"))


def latest_lines(rows: DataFrame, key=LINE_KEY) -> DataFrame:
    """The latest version of each line; exact repeats collapse to one row.

    A line's versions are few, so the window partitions stay small even for
    a customer with a large share of the ledger (the key includes the
    document number). Null key values are equal to each other here.
    """
    order = Window.partitionBy(*[F.col(k) for k in key]).orderBy(
        F.col("extracted_at").desc_nulls_last(), F.col("amount").desc_nulls_last()
    )
    cols = [f.name for f in LEDGER.fields]
    latest = rows.withColumn("_v", F.row_number().over(order)).filter(F.col("_v") == 1)
    same = Window.partitionBy(*[F.col(c) for c in cols if c not in (*PAYMENT_FIELDS, "extracted_at")])
    paid = F.max(F.when(F.col("status") == SETTLED, F.col("extracted_at"))).over(same)
    superseded = (F.col("status") == OPEN) & (F.col("extracted_at") < F.col("_paid"))
    return latest.withColumn("_paid", paid).filter(~F.coalesce(superseded, F.lit(False))).select(*cols)


def merge_extract(current: DataFrame, extract: DataFrame, key=LINE_KEY) -> DataFrame:
    """Upsert ``extract`` into ``current``: re-sent lines replace their older versions."""
    cols = [f.name for f in LEDGER.fields]
    return latest_lines(current.select(*cols).unionByName(extract.select(*cols)), key)


def merge_extract_into_table(
    spark, current_path: str | None, extract: DataFrame, new_path: str, key=LINE_KEY
) -> DataFrame:
    """Write the merged current table to ``new_path`` and return it read back.

    The merge never overwrites the table it reads; each merge writes a new
    version folder, which also cuts the lineage of the next merge.
    """
    if current_path:
        current = spark.read.parquet(current_path)
        merged = merge_extract(current, extract, key)
    else:
        merged = latest_lines(extract, key)
    merged.write.mode("overwrite").parquet(new_path)
    return spark.read.parquet(new_path)


def latest_versions(rows: DataFrame, line_id: str) -> DataFrame:
    """The version of each line, known by ``line_id``, that arrived last; of equally late ones the larger amount."""
    others = [F.col(c).desc_nulls_last() for c in rows.columns if c not in (line_id, "extracted_at", "amount")]
    order = [F.col("extracted_at").desc_nulls_last(), F.col("amount").desc_nulls_last(), *others]
    place = F.row_number().over(Window.partitionBy(line_id).orderBy(*order))
    return rows.withColumn("_place", place).where("_place = 1").drop("_place")


#: Buckets of a new table; a bucket should fit an executor's share of memory.
BUCKETS = 64


def _bucket_folders(spark: SparkSession, path: str) -> tuple[int, int, dict[int, str]]:
    """Number of merges so far, number of buckets, and the folder with each filled bucket's present version."""
    try:
        merges = spark.read.parquet(f"{path}/_merges")
    except AnalysisException:
        return 0, 0, {}
    latest = merges.groupBy("bucket", "buckets").agg(F.max("number").alias("number"), F.max_by("folder", "number").alias("folder")).collect()
    return max(r.number for r in latest), latest[0].buckets, {r.bucket: f"{path}/{r.folder}/bucket={r.bucket}" for r in latest}


def current_table(spark: SparkSession, path: str) -> DataFrame:
    """The current version of every line in the bucketed table at ``path``."""
    return spark.read.parquet(*_bucket_folders(spark, path)[2].values())


def merge_into_buckets(extract: DataFrame, path: str, line_id: str | None = None, buckets: int = BUCKETS) -> DataFrame:
    """Upsert an extract into the bucketed table at ``path``, made if there is none; return the current table.

    Lines are known by ``line_id``, or else by the guess described above; a table must always be merged in
    the same way. A merge counts once it is recorded, so one that fails leaves the table as it was and can
    be repeated. Files of replaced buckets stay for readers that still use them.
    """
    spark = extract.sparkSession
    number, known, folders = _bucket_folders(spark, path)
    buckets = known or buckets
    bucket = F.pmod(F.hash(line_id or "ref_nbr"), F.lit(buckets)).alias("bucket")
    touched = [r.bucket for r in extract.select(bucket).distinct().collect()]
    if not touched:
        return current_table(spark, path) if folders else extract
    before = [folders[b] for b in touched if b in folders]
    rows = spark.read.parquet(*before).unionByName(extract) if before else extract
    latest = latest_versions(rows, line_id) if line_id else latest_lines(rows)
    folder = f"merge-{number + 1}-{uuid.uuid4().hex}"
    latest.withColumn("bucket", bucket).repartition("bucket").write.partitionBy("bucket").parquet(f"{path}/{folder}")
    record = spark.createDataFrame([(number + 1, b, buckets, folder) for b in touched], "number int, bucket int, buckets int, folder string")
    record.coalesce(1).write.mode("append").parquet(f"{path}/_merges")
    return current_table(spark, path)
