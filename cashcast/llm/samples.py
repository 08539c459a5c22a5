"""Bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_rows(docs: DataFrame, labels: DataFrame, id_column: str, text_column: str, label_column: str, most: int) -> DataFrame:
    """text and label (0 or 1) of at most ``most`` labelled documents, in the order of a hash of their ids.

    The sample is the same for the same rows, whatever their order.
    """
    usable = labels.where(F.col(label_column).isin(0, 1) & F.col(id_column).isNotNull())
    usable = usable.groupBy(F.col(id_column).alias("id")).agg(F.min(label_column).alias("label"))
    chosen = usable.orderBy(F.xxhash64("id"), "id").limit(most)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return texts.join(F.broadcast(chosen), "id").orderBy(F.xxhash64("id"), "id", "text").limit(most).select("text", F.col("label").cast("long").alias("label"))


def labelled_sample(docs: DataFrame, labels: DataFrame, id_column: str, text_column: str, label_column: str, most: int) -> tuple[pa.Array, np.ndarray]:
    """The texts and labels of ``labelled_rows``, which fit on the driver."""
    rows = labelled_rows(docs, labels, id_column, text_column, label_column, most).toArrow()
    return rows["text"].combine_chunks(), rows["label"].to_numpy()


def fit_in_task(rows: DataFrame, train: Callable[[pa.Array, np.ndarray], tuple[np.ndarray, float]]) -> tuple[np.ndarray, float]:
    """Fit a linear model on all of a small sample in one task, so that the driver sees nothing but the weights."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample = list(batches)
        texts = pa.chunked_array([b.column(0) for b in sample], pa.string()).combine_chunks()
        labels = np.concatenate([np.zeros(0, np.int64), *(b.column(1).to_numpy() for b in sample)])
        weights, bias = train(texts, labels)
        yield pa.record_batch({"weights": pa.array([weights.astype(np.float32).tobytes()], pa.binary()), "bias": pa.array([bias])})

    model = rows.coalesce(1).mapInArrow(fit, "weights binary, bias double").first()
    if model is None:
        # No task ran, as there are no rows.
        return train(pa.array([], pa.string()), np.zeros(0, np.int64))
    return np.frombuffer(model.weights, np.float32), model.bias
