"""Small helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashcast.session import run_folder

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: A word is a run of anything but space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def masked(rows: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Rename the columns to c0, c1 ... so that no name clashes with an operator's own.

    Also returns each original name's new name.
    """
    hidden = [f"c{i}" for i in range(len(rows.columns))]
    return rows.toDF(*hidden), dict(zip(rows.columns, hidden, strict=True))


def unmasked(rows: DataFrame, hidden: dict[str, str], added: dict[str, Column] | None = None) -> DataFrame:
    """Give the columns their names back and add the operator's; an input column of such a name gives way."""
    added = added or {}
    kept = [F.col(h).alias(name) for name, h in hidden.items() if name not in added]
    return rows.select(*kept, *(c.alias(name) for name, c in added.items()))


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the cluster's shared checkpoint folder and read it back.

    That cuts the lineage: what reads the table survives lost executors without
    repeating the work, and joins see its real size.
    """
    path = run_folder(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def in_written_order(rows: DataFrame) -> DataFrame:
    """The rows of a table of Parquet files, dealt to tasks in the order in which Spark wrote them.

    Without this, files are read by size. A file's name begins with the number of the task that wrote it.
    """
    name = F.col("_metadata.file_name")
    task = F.regexp_extract(name, r"^part-(\d+)", 1).try_cast("long")
    hidden = [f"c{i}" for i in range(len(rows.columns))]
    order = ["task", "file", "row"]
    placed = rows.select("*", task, name, F.col("_metadata.row_index")).toDF(*hidden, *order)
    placed = placed.repartitionByRange(*order).sortWithinPartitions(*order)
    return placed.select(*(F.col(h).alias(c) for h, c in zip(hidden, rows.columns, strict=True)))


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case, every other character as it is."""
    return F.translate(text, _CAPITALS, _CAPITALS.lower())


#: A large group is spread over this many tasks.
SPREAD = 256


def with_group(rows: DataFrame, keys: list[str], spread_by: str, partial: dict[str, Column], whole: dict[str, Column]) -> DataFrame:
    """Add to each row the aggregates of its group, however large the group is.

    A group is split by a hash of ``spread_by`` into parts. ``partial`` aggregates a part and
    ``whole`` the parts' results (columns of the same names); the latter are joined back
    part by part, so no task holds more than a part of a group. Keys must not be null. The
    result stays divided by the keys and the column part.
    """
    rows = rows.withColumn("part", F.pmod(F.xxhash64(spread_by), F.lit(SPREAD))).repartition(*keys, "part")
    parts = rows.groupBy(*keys, "part").agg(*(c.alias(n) for n, c in partial.items()))
    groups = parts.groupBy(*keys).agg(F.collect_list("part").alias("part"), *(c.alias(n) for n, c in whole.items()))
    return rows.join(groups.withColumn("part", F.explode("part")), [*keys, "part"])
