"""Quality classifier on averaged embeddings of words and character n-grams.

Words and runs of three and four bytes are hashed into one table of small vectors. A document is
the mean of its vectors, each kind of feature having the same weight, and a linear layer with softmax on it tells good from poor. Both are
learned by stochastic gradient descent on a bounded sample of labelled documents. As everything
after the look-up is linear, scoring needs one learned number per hash instead of a vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashcast.llm.samples import fit_in_task, labelled_rows
from cashcast.llm.tables import masked, unmasked
from cashcast.llm.text_blocks import Block, blocks, per_row

TABLE_BITS = 18
DIMENSIONS = 8
#: Labelled documents that the model is fitted on, at most; drawn by a hash of their ids.
TRAINING_DOCUMENTS = 4000
EPOCHS = 5
RATE = 0.2

_SHIFT = np.uint64(64 - TABLE_BITS)


def features(block: Block) -> list[tuple[np.ndarray, np.ndarray]]:
    """Hashes in order and where each text's begin, for each kind of feature.

    These are words, steps (a word is the first, the same as the one before or another one), and
    runs of three and of four bytes.
    """
    words = block.hashes(*block.words)
    steps = np.concatenate([[False], words[1:] == words[:-1]])[: len(words)].astype(np.uint64)
    steps[block.word_starts[:-1][np.diff(block.word_starts) > 0]] = 2
    found = [(words, block.word_starts), (steps << _SHIFT, block.word_starts)]
    for n in (3, 4):
        # The last ones of a text would run into the next.
        whole = np.ones(len(block.data), bool)
        for i in range(1, n):
            whole[np.maximum(block.starts[1:] - i, block.starts[:-1])] = False
        at = np.flatnonzero(whole)
        found.append((block.hashes(at, at + n), np.searchsorted(at, block.starts)))
    return [((hashes >> _SHIFT).astype(np.int32), starts) for hashes, starts in found]


def _examples(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each epoch's texts: number, distinct features and their shares.

    Features are found anew in every epoch, so only a block's are in memory.
    """
    for _ in range(EPOCHS):
        for block in blocks(texts):
            parts = features(block)
            for i in range(block.rows):
                kinds = [hashes[starts[i] : starts[i + 1]] for hashes, starts in parts]
                shares = [np.full(len(k), 1 / max(len(k), 1) / len(kinds)) for k in kinds]
                ids, place = np.unique(np.concatenate(kinds), return_inverse=True)
                yield block.first + i, ids, np.bincount(place, np.concatenate(shares), len(ids)).astype(np.float32)


def train(texts: pa.Array, labels: np.ndarray) -> tuple[np.ndarray, float]:
    """One number per hash and a bias: a text's mean number plus the bias is the log-odds of label 1."""
    random = np.random.default_rng(0)
    vectors = (random.random((1 << TABLE_BITS, DIMENSIONS), np.float32) - 0.5) / DIMENSIONS
    layer, bias = np.zeros((2, DIMENSIONS), np.float32), np.zeros(2, np.float32)
    for step, (i, ids, shares) in enumerate(_examples(texts)):
        rate = np.float32(RATE * (1 - step / (EPOCHS * len(texts))))
        mean = shares @ vectors[ids]
        odds = layer @ mean + bias
        error = np.exp(odds - odds.max())
        error /= error.sum()
        error[labels[i]] -= 1
        back = rate * (error @ layer)
        layer -= rate * np.outer(error, mean)
        bias -= rate * error
        # Each of the text's vectors moves once, however often it occurs.
        vectors[ids] -= back
    return vectors @ (layer[1] - layer[0]), float(bias[1] - bias[0])


def _scorer(weights: np.ndarray, bias: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odds = [np.zeros(0)]
            for block in blocks(batch.column(batch.num_columns - 1)):
                parts = features(block)
                means = [per_row(weights[hashes].astype(np.float64), starts) / np.maximum(np.diff(starts), 1) for hashes, starts in parts]
                odds.append(sum(means) / len(means) + bias)
            scores = 1 / (1 + np.exp(-np.concatenate(odds)))
            yield pa.record_batch([*batch.columns[:-1], pa.array(scores)], names=[*batch.schema.names[:-1], "score"])

    return score


def fit_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality") -> tuple[np.ndarray, float]:
    """Fit the classifier on at most TRAINING_DOCUMENTS of the labelled documents.

    Rows with a null id or label, or a label other than 0 and 1, are not used. Without any usable
    row every document gets a score of one half.
    """
    return fit_in_task(labelled_rows(docs, labels, id_column, text_column, label_column, TRAINING_DOCUMENTS), train)


def score_quality(docs: DataFrame, model: tuple[np.ndarray, float], text_column: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The chance that each whole text is good (0 to 1): the ``keep`` columns and score.

    An empty or null text has no features, so its score is that of the bias alone.
    """
    rows = docs.select(*keep, F.col(text_column).alias("text"))
    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    return rows.mapInArrow(_scorer(*model), f"{schema}, score double")


def drop_poor(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", least: float = 0.3) -> DataFrame:
    """The documents whose chance to be good is at least ``least``, with the input's columns."""
    rows, at = masked(docs)
    model = fit_quality(docs, labels, id_column, text_column)
    return unmasked(score_quality(rows, model, at[text_column], tuple(at.values())).where(F.col("score") >= least), at)
