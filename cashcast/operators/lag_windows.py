"""Payment-lag statistics for any span of months, without going back to the ledger.

Payments are counted per customer, lag and month, and the counts added up to blocks of 2, 4, 8 ... months.
Any span of months consists of a few whole blocks: two of each size at most. A question about a span
reads those blocks and nothing else. Many spans overlap, so a customer's counts are moved once and all spans
are answered from them; they are not repeated for each span.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashcast.operators.ledger import settled_rows

CUSTOMER = ["company", "cust_id"]
#: Blocks have 1, 2, 4, 8 and 16 months.
LEVELS = 5
#: Counts that a task looks at together; more only if one customer has more.
CHUNK = 1 << 18


def month_number(day: dt.date) -> int:
    return day.year * 12 + day.month - 1


def window_blocks(first: int, last: int) -> list[tuple[int, int]]:
    """The fewest blocks (level, number) that make up the months first to last."""
    blocks = []
    while first <= last:
        level = 0
        while level + 1 < LEVELS and first % (2 << level) == 0 and first + (2 << level) - 1 <= last:
            level += 1
        blocks.append((level, first >> level))
        first += 1 << level
    return blocks


def write_lag_blocks(ledger: DataFrame, path: str) -> None:
    """Count settled rows with a payment date and lag per customer, lag and block, in a new table at ``path``.

    Each block is a partition of its own, so that a reader opens only what it asks for.
    """
    rows = settled_rows(ledger).where("collection_date is not null and dso_days is not null")
    month = F.year("collection_date") * 12 + F.month("collection_date") - 1
    monthly = rows.groupBy(*CUSTOMER, F.col("dso_days").cast("double").alias("v"), month.alias("month")).agg(F.count("*").alias("n"))
    level = F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))).alias("level")
    blocks = monthly.select(*CUSTOMER, "v", "n", "month", level).withColumn("block", F.expr("shiftright(month, level)"))
    blocks = blocks.groupBy("level", "block", *CUSTOMER, "v").agg(F.sum("n").alias("n"))
    # A block's rows meet in a few tasks, not one file per block from every task.
    blocks = blocks.repartition("level", "block", F.pmod(F.hash(*CUSTOMER), F.lit(8)))
    blocks.write.partitionBy("level", "block").parquet(path)


def _starts(*sorted_keys: np.ndarray) -> np.ndarray:
    """Where a new combination of keys begins."""
    changed = np.any([k[1:] != k[:-1] for k in sorted_keys], axis=0)
    return np.flatnonzero(np.concatenate([[True], changed]))


def _percentile(values: np.ndarray, upto: np.ndarray, before: np.ndarray, total: np.ndarray, share: float) -> np.ndarray:
    """Interpolated percentile of each group; ``upto`` counts rows up to each value, ``before`` those before the group."""
    place = (total - 1) * share
    low, high = np.floor(place), np.ceil(place)
    below, above = (values[np.searchsorted(upto, before + x.astype(np.int64), side="right")] for x in (low, high))
    return np.where(below == above, below, (high - place) * below + (place - low) * above)


def _statistics(customer: np.ndarray, v: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """The customers and their statistics, from counts ordered by customer and value."""
    first = _starts(customer, v)
    customer, v, n = customer[first], v[first], np.add.reduceat(n, first)
    group = _starts(customer)
    total, upto = np.add.reduceat(n, group), np.cumsum(n)
    before = upto[group] - n[group]
    most = np.repeat(np.maximum.reduceat(n, group), np.diff(np.append(group, len(n))))
    return customer[group], {
        "count": total,
        "mean": np.add.reduceat(v * n, group) / total,
        "median": _percentile(v, upto, before, total, 0.5),
        "mode": np.minimum.reduceat(np.where(n == most, v, np.inf), group),
        "p80": _percentile(v, upto, before, total, 0.8),
        "p100": np.maximum.reduceat(v, group),
    }


def _answer(windows: dict[tuple[dt.date, int], list[int]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Statistics of each window, given as the numbers of its blocks, from counts ordered by customer and value."""
    numbers = np.unique(np.concatenate([np.array(blocks) for blocks in windows.values()]))

    def customers(rows: pa.Table) -> np.ndarray:
        keys = (rows[c].combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False) for c in CUSTOMER)
        return _starts(*keys)

    def answers(rows: pa.Table, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
        customer = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(rows))))
        v, n, block = (rows[c].to_numpy() for c in ("v", "n", "number"))
        block = np.searchsorted(numbers, block)
        names = rows.select(CUSTOMER).take(pa.array(starts)).combine_chunks()
        for (last_month, months), blocks in windows.items():
            here = np.flatnonzero(np.isin(numbers, blocks)[block])
            if not len(here):
                continue
            found, measures = _statistics(customer[here], v[here], n[here])
            named = names.take(pa.array(found))
            window = {"last_month": pa.array([last_month] * len(found), pa.date32()), "months": pa.array(np.full(len(found), months, np.int32))}
            columns = {c: named[c] for c in CUSTOMER} | window | {k: pa.array(x) for k, x in measures.items()}
            yield from pa.table(columns).combine_chunks().to_batches()

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= CHUNK:
                # The last customer may go on in the next batch.
                rows = pa.Table.from_batches(held)
                starts = customers(rows)
                if len(starts) > 1:
                    yield from answers(rows.slice(0, starts[-1]), starts[:-1])
                held = rows.slice(starts[-1]).to_batches()
        rows = pa.Table.from_batches(held) if held else []
        if len(rows):
            yield from answers(rows, customers(rows))

    return answer


def window_lag_statistics(spark: SparkSession, path: str, windows: Iterable[tuple[dt.date, int]]) -> DataFrame:
    """Statistics per customer for each window: its last month (any day of it) and its number of months.

    Customers without payments in a window have no row for it. The lags' count, mean, median, mode, p80 and
    p100 are exact, as they come from counts of every value.
    """
    asked = {}
    for day, months in windows:
        last = month_number(day)
        asked[day.replace(day=1), months] = window_blocks(last - months + 1, last)
    wanted = F.struct("level", "block").isin([F.struct(F.lit(a), F.lit(b)) for a, b in sorted({b for x in asked.values() for b in x})])
    blocks = spark.read.schema("company string, cust_id string, v double, n long, level int, block int").parquet(path).where(wanted)
    counts = blocks.select(*CUSTOMER, "v", "n", (F.col("block") * LEVELS + F.col("level")).alias("number"))
    counts = counts.repartition(*CUSTOMER).sortWithinPartitions(*CUSTOMER, "v")
    numbered = {window: [block * LEVELS + level for level, block in found] for window, found in asked.items()}
    measures = "count long, mean double, median double, mode double, p80 double, p100 double"
    return counts.mapInArrow(_answer(numbered), f"company string, cust_id string, last_month date, months int, {measures}")
