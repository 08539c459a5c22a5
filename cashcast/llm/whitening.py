"""Whitening of embeddings: uncorrelated components of variance 1, the strongest first.

Entries become fixed-point numbers, so that sums over all vectors are exact and the same in every
run. Each task adds up its own vectors; only sums per dimension and per pair of dimensions reach the
driver, which finds the leading eigenvectors of the covariance.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashcast.llm.spectrum import Slicer

COMPONENTS = 8
#: A fixed-point number is STEPS times the entry, rounded down, plus OFFSET.
STEPS, OFFSET = 1024, 100_000
#: Entries from here on are too large for exact sums.
TOO_LARGE = 2.0**30


@dataclass(frozen=True)
class Whitening:
    """What was learned from ``n`` vectors: sums per dimension, eigenvalues and eigenvectors (rows).

    ``identity_error`` is the largest entry of the whitened vectors' covariance minus the identity.
    """

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    trace: float
    identity_error: float

    @property
    def explained(self) -> list[float]:
        """Each component's share of the whole variance."""
        return (self.values / self.trace).tolist()


def _usable(column: str, size: int | None = None) -> Column:
    """Whether a vector has entries, all of them finite and not too large, and ``size`` of them if given."""
    good = F.forall(column, lambda c: F.coalesce(F.abs(c.cast("double")) < TOO_LARGE, F.lit(False)))
    return good & ((F.size(column) > 0) if size is None else (F.size(column) == size))


def _fixed(column: pa.Array, size: int) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(flat * STEPS).astype(np.int64).reshape(-1, size) + OFFSET


def _adder(size: int, centre: np.ndarray | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A task's sums: per dimension, or of the products of two dimensions about ``centre``."""
        total = np.zeros((1 if centre is None else size, size))
        for batch in batches:
            x = _fixed(batch.column(0), size)
            if centre is None:
                total += x.sum(axis=0)
            else:
                y = (x - centre).astype(np.float64)
                total += y.T @ y
        yield pa.record_batch({"row": pa.array(np.arange(len(total))), "sums": pa.array(total.tolist(), pa.list_(pa.float64()))})

    return add


def _totals(vectors: DataFrame, size: int, centre: np.ndarray | None = None) -> np.ndarray:
    parts = vectors.mapInArrow(_adder(size, centre), "row long, sums array<double>")
    cells = parts.select("row", F.posexplode("sums").alias("column", "sum")).groupBy("row", "column").agg(F.sum("sum").alias("sum"))
    found = cells.toArrow()
    out = np.zeros((1 if centre is None else size, size))
    out[found["row"].to_numpy(), found["column"].to_numpy()] = found["sum"].to_numpy()
    return out


def fit_whitening(rows: DataFrame, vector_column: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """Learn the whitening from all usable vectors, or None if there is none.

    Vectors that are null or empty or hold null, non-finite or huge entries (2**30 and more) are not
    usable. If lengths differ, only the most frequent length is (of equally frequent ones the largest).
    Components without variance are left out, so equal vectors have none.
    """
    lengths = rows.where(_usable(vector_column)).groupBy(F.size(vector_column).alias("size")).count()
    most = lengths.orderBy(F.desc("count"), F.desc("size")).first()
    if most is None:
        return None
    n, size = most["count"], most["size"]
    vectors = rows.where(_usable(vector_column, size)).select(vector_column)
    sums = _totals(vectors, size)[0]
    # Centred on whole numbers, products stay exact; the rest of the mean is below one half.
    centre = np.round(sums / n).astype(np.int64)
    rest = (sums - n * centre.astype(np.float64)) / n
    covariance = _totals(vectors, size, centre) / n - np.outer(rest, rest)
    values, found = Slicer(covariance).leading(components)
    scaled = found / np.sqrt(values)[:, None]
    error = np.abs(scaled @ covariance @ scaled.T - np.eye(len(values))).max(initial=0.0)
    return Whitening(n, sums.astype(np.int64), values, found, float(np.trace(covariance)), float(error))


def _whitener(model: Whitening) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    scaled = (model.vectors / np.sqrt(model.values)[:, None]).T

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _fixed(batch.column(batch.num_columns - 1), len(model.sums))
            whitened = (x - model.sums / model.n) @ scaled
            away = model.n * x - model.sums
            fits = (away.astype(np.float64) ** 2).sum(axis=1) < 2.0**63
            spread = pa.array((away**2).sum(axis=1), mask=~fits)
            columns = [*batch.columns[:-1], pa.array(list(whitened), pa.list_(pa.float64())), spread]
            yield pa.record_batch(columns, names=[*batch.schema.names[:-1], "whitened", "deviation"])

    return whiten


def whiten(rows: DataFrame, model: Whitening, vector_column: str = "embedding", keep: tuple[str, ...] = ("vec_id",)) -> DataFrame:
    """The usable vectors' components: the ``keep`` columns, whitened (array) and deviation.

    deviation is the sum over dimensions of (n * x - sum of all x)², exact for the fixed-point
    entries x, or null where a long can't hold it. Vectors that the fit couldn't use are left out.
    """
    schema = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in keep)
    usable = rows.where(_usable(vector_column, len(model.sums))).select(*keep, F.col(vector_column).alias("vector"))
    return usable.mapInArrow(_whitener(model), f"{schema}, whitened array<double>, deviation long")
