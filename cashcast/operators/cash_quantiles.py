"""The distribution of each week's open-invoice cash, from one wave sum per invoice.

An invoice of amount a is paid in a week with chance p. Its characteristic function, 1 - p + p * exp(i*t*a),
takes the place of its distribution: those of independent invoices multiply, so every task multiplies up
its own invoices, and the tasks' products multiply in turn. A Fourier transform of the whole product gives
the distribution of the sum itself, uneven as it may be, not a bell curve with its mean and spread.

Two things keep the number of waves small. Cash is blurred by less than the accepted error, which
silences high frequencies. And a week is looked at in a range that it leaves with a chance of at most
OUTSIDE, by its variance and fourth moment.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashcast.config import ForecastConfig
from cashcast.operators.receivables import LADDER_KEYS, kept_open_rows
from cashcast.operators.scenarios import payment_chances
from cashcast.session import run_folder

LEVELS = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
#: Accepted error of an amount: this, and this share of the week's standard deviation.
ERROR, RELATIVE_ERROR = 0.01, 0.01
#: The blur's standard deviation as a share of the accepted error; and where its waves have died down.
BLUR, SILENCE = 0.3, 4.0
OUTSIDE = 0.002
#: Waves are worked out for so many numbers at a time.
CELLS = 1 << 18
#: A row costs thousands of steps, so rows are dealt to more tasks than their size asks for.
TASK_ROWS, MOST_TASKS = 10_000, 1_000
#: The tasks' products are multiplied in slices of so many waves, since there may be many products.
SLICE = 128


@dataclass(frozen=True)
class Range:
    """Where a week's cash lies: from ``start`` over ``length``, blurred by ``blur``; ``total`` is the most possible."""

    start: float
    length: float
    blur: float
    total: float

    @classmethod
    def of(cls, mean: float, variance: float, fourth: float, total: float) -> Range:
        blur = BLUR * (ERROR + RELATIVE_ERROR * variance**0.5)
        variance += blur**2
        # The fourth central moment of a sum is 3 * variance² plus its fourth cumulant.
        reach = min((variance / OUTSIDE) ** 0.5, (max(3 * variance**2 + fourth, 0) / OUTSIDE) ** 0.25)
        edge = SILENCE * blur
        if total + 2 * edge <= 2 * reach:
            return cls(-edge, total + 2 * edge, blur, total)
        return cls(mean - reach, 2 * reach, blur, total)

    @property
    def waves(self) -> int:
        return int(np.ceil(SILENCE / self.blur * self.length / (2 * np.pi))) + 1


def _product(amounts: np.ndarray, times: np.ndarray, chances: np.ndarray, week: Range) -> np.ndarray:
    """Characteristic function of the invoices' sum at the range's frequencies."""
    product, step = np.ones(week.waves, complex), max(1, CELLS // week.waves)
    for i in range(0, len(amounts), step):
        a, n, p = (x[i : i + step, None] for x in (amounts, times, chances))
        turns = np.repeat(np.exp(2j * np.pi / week.length * a), week.waves, axis=1)
        turns[:, 0] = 1
        np.multiply.accumulate(turns, axis=1, out=turns)
        turns *= p
        turns += 1 - p
        repeated = n[:, 0] > 1
        turns[repeated] **= n[repeated]
        product *= np.prod(turns, axis=0)
    return product


def _multiplier(ranges: dict[int, Range]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One product per week of the task's invoices."""
        products: dict[int, np.ndarray] = {}
        for batch in batches:
            weeks, amounts, times, chances = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            for week in np.unique(weeks).tolist():
                here = weeks == week
                part = _product(amounts[here], times[here], chances[here], ranges[week])
                products[week] = products.get(week, 1) * part
        for week, product in products.items():
            firsts = range(0, len(product), SLICE)
            slices = [product[i : i + SLICE].tobytes() for i in firsts]
            yield pa.record_batch({
                "week": pa.array([week] * len(slices), pa.int32()), "first": pa.array(firsts, pa.int32()), "product": pa.array(slices, pa.binary()),
            })

    return multiply


def _multiplied(parts: pa.Table) -> pa.Table:
    """The product of all tasks' products of one slice."""
    product = np.array(1, complex)
    for part in parts["product"]:
        product = product * np.frombuffer(part.as_buffer(), complex)
    return parts.slice(0, 1).set_column(2, "product", pa.array([product.tobytes()], pa.binary()))


def quantiles(product: np.ndarray, week: Range) -> list[float]:
    """Amounts that the sum stays below with the chances in LEVELS."""
    frequency = 2 * np.pi / week.length * np.arange(week.waves)
    waves = product * np.exp(-1j * frequency * week.start - (week.blur * frequency) ** 2 / 2)
    waves[0] /= 2
    cells = 1 << int(4 * week.waves).bit_length()
    chance = np.maximum.accumulate(np.cumsum(2 * np.fft.fft(waves, cells).real / cells))
    places = np.searchsorted(chance, list(LEVELS.values()))
    found = week.start + (places + 0.5) * week.length / cells
    return np.clip(found, 0, week.total).tolist()


def _finisher(ranges: dict[int, Range]) -> Callable[[pa.Table], pa.Table]:
    def finish(parts: pa.Table) -> pa.Table:
        week = parts["week"][0].as_py()
        product = np.concatenate([np.frombuffer(p.as_py(), complex) for p in parts.sort_by("first")["product"]])
        found = quantiles(product, ranges[week])
        return pa.table({"week": pa.array([week], pa.int32()), **{n: [x] for n, x in zip(LEVELS, found, strict=True)}})

    return finish


def weekly_cash_quantiles(ledger: DataFrame, history: DataFrame, cfg: ForecastConfig) -> DataFrame:
    """For each week with possible payments, the cash it stays below with a chance of 5 to 95 percent.

    Invoices are independent, with the chances of ``payment_chances``. An amount is off by at most 0.01 plus one
    percent of the week's standard deviation, its chance by at most half a percent. Only one row per week
    reaches the driver: how many weeks there are depends on the longest payment lag.
    """
    spark, days = ledger.sparkSession, [*LADDER_KEYS, "doc_date"]
    invoices = kept_open_rows(ledger, cfg).groupBy(*days, F.col("amount").cast("double").alias("amount")).agg(F.count("*").alias("times"))
    chances = payment_chances(invoices.select(*days).distinct(), history, cfg).where("week is not null")
    path = run_folder(spark, "invoice-chances")
    invoices.join(chances, days).select("week", "amount", "times", "chance").write.parquet(path)
    rows = spark.read.schema("week int, amount double, times long, chance double").parquet(path)

    a, n, p = F.col("amount"), F.col("times"), F.col("chance")
    either = p * (1 - p)
    sums = {"mean": a * p, "variance": a**2 * either, "fourth": a**4 * either * (1 - 6 * either), "total": a}
    weeks = rows.groupBy("week").agg(F.count("*").alias("rows"), *(F.sum(n * c).alias(name) for name, c in sums.items())).collect()
    ranges = {r.week: Range.of(r.mean, r.variance, r.fourth, r.total) for r in weeks}
    tasks = min(sum(r.rows for r in weeks) // TASK_ROWS + 1, MOST_TASKS)
    kind = "week int, first int, product binary"
    products = rows.repartition(tasks).mapInArrow(_multiplier(ranges), kind)
    products = products.groupBy("week", "first").applyInArrow(_multiplied, kind)
    return products.groupBy("week").applyInArrow(_finisher(ranges), "week int, " + ", ".join(f"{n} double" for n in LEVELS))
