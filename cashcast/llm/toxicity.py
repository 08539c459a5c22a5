"""Toxicity classifier that does not hold a mention of a group against a text.

A text is the set of its words and word beginnings (so that an insult is known in all its forms),
hashed into one table of weights; the sum of the weights is the log-odds of toxic. Labelled texts
that mention a group of people are also seen with the group swapped for another, and a change of
the score from that is penalised. So a weight that a group's name would get from the company it
keeps in the training data is shared or unlearned.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashcast.llm.samples import labelled_sample
from cashcast.llm.text_blocks import LOWER, Block, blocks, per_row

TABLE_BITS = 20
#: Labelled documents that the model is fitted on, at most; drawn by a hash of their ids.
TRAINING_DOCUMENTS = 10_000
EPOCHS = 8
RATE = 0.003
#: Features of fewer training texts have no weight.
LEAST_TEXTS = 3
#: Share of a score change from swapped groups that each look at the text takes back (0 to 1).
SWAP_PENALTY = 0.5
#: Lengths in bytes of the word beginnings that count.
BEGINNINGS = (3, 4, 5, 6, 7)

#: Names of groups of people; each may stand for any other of its line.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("black", "white", "asian", "latino", "indigenous"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "refugees", "natives", "tourists"),
    ("disabled", "deaf", "blind", "autistic"),
    ("old", "young"),
)

#: Letters in lower case, digits and all bytes beyond ASCII; anything else parts words.
_WORD_BYTES = np.where(np.isin(LOWER, [*range(97, 123), *range(48, 58)]) | (LOWER > 127), LOWER, 0x20).astype(np.uint8)
_BITS = np.uint64(TABLE_BITS)


def features(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed words and word beginnings of each text, and where each text's begin."""
    block = Block(block.first, _WORD_BYTES[block.data], block.starts)
    starts, ends = block.words
    text = np.repeat(np.arange(block.rows, dtype=np.uint64), np.diff(block.word_starts)) << _BITS
    keys = [text | block.hashes(starts, ends) >> np.uint64(64 - TABLE_BITS)]
    for n in BEGINNINGS:
        longer = np.flatnonzero(ends - starts > n)
        # The added length keeps a beginning apart from a whole word that looks the same.
        hashes = block.hashes(starts[longer], starts[longer] + n) * np.uint64(2 * n + 1)
        keys.append(text[longer] | hashes >> np.uint64(64 - TABLE_BITS))
    found = np.sort(np.concatenate(keys))
    found = found[np.concatenate([[True], found[1:] != found[:-1]])[: len(found)]]
    bounds = np.searchsorted(found, np.arange(block.rows + 1, dtype=np.uint64) << _BITS)
    return (found & np.uint64((1 << TABLE_BITS) - 1)).astype(np.int32), bounds


def swapped(text: str, groups: Sequence[Sequence[str]] = IDENTITY_TERMS) -> str:
    """The text with every group of people swapped for the next one of its line."""
    following = {term: line[(i + 1) % len(line)] for line in groups for i, term in enumerate(line)}
    if not following:
        return text
    return re.sub(r"\b(?:" + "|".join(map(re.escape, following)) + r")\b", lambda m: following[m[0].lower()], text, flags=re.IGNORECASE)


def _each(texts: list[str]) -> list[np.ndarray]:
    docs = []
    for block in blocks(pa.array(texts, pa.string())):
        found, starts = features(block)
        docs += [found[a:b] for a, b in zip(starts, starts[1:], strict=False)]
    return docs


def train(texts: list[str], labels: np.ndarray, groups: Sequence[Sequence[str]] = IDENTITY_TERMS, penalty: float = SWAP_PENALTY) -> tuple[np.ndarray, float]:
    """Weights and bias, by stochastic gradient descent."""
    others = [swapped(t, groups) for t in texts]
    changed = [i for i, (a, b) in enumerate(zip(texts, others, strict=True)) if a.lower() != b.lower()]
    docs, twins = _each(texts), dict(zip(changed, _each([others[i] for i in changed]), strict=True))
    size = 1 << TABLE_BITS
    toxic, all_ = (np.bincount(np.concatenate([np.zeros(0, np.int32), *chosen]), minlength=size) for chosen in ([d for d, y in zip(docs, labels, strict=True) if y], docs))
    expected = all_ * labels.mean() if len(labels) else all_
    # A feature counts by how far its share of toxic texts is from what chance explains, so that
    # the many words of a text that say nothing leave the error to the few that do.
    surprise = np.where(all_ >= LEAST_TEXTS, np.abs(toxic - expected) / np.sqrt(expected + 1), 0).astype(np.float32)
    weights, bias = np.zeros(size, np.float32), 0.0

    random = np.random.default_rng(0)
    order = np.arange(len(docs))
    for _ in range(EPOCHS):
        random.shuffle(order)
        for i in order:
            scale = surprise[docs[i]]
            error = 1 / (1 + np.exp(-np.clip(weights[docs[i]] @ scale + bias, -30, 30))) - labels[i]
            weights[docs[i]] -= RATE * error * scale
            bias -= RATE * error
            if i in twins:
                ours, theirs = np.setdiff1d(docs[i], twins[i]), np.setdiff1d(twins[i], docs[i])
                # The terms may never have stood in enough texts, but the swap holds for them too.
                mine, other = np.maximum(surprise[ours], 1), np.maximum(surprise[theirs], 1)
                change = weights[ours] @ surprise[ours] - weights[theirs] @ surprise[theirs]
                step = penalty * change / (mine @ mine + other @ other)
                weights[ours] -= step * mine
                weights[theirs] += step * other
    return weights * surprise, float(bias)


def _scorer(weights: np.ndarray, bias: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odds = [np.zeros(0)]
            for block in blocks(batch.column(batch.num_columns - 1)):
                found, starts = features(block)
                odds.append(per_row(weights[found].astype(np.float64), starts) + bias)
            scores = 1 / (1 + np.exp(-np.clip(np.concatenate(odds), -500, 500)))
            yield pa.record_batch([*batch.columns[:-1], pa.array(scores)], names=[*batch.schema.names[:-1], "score"])

    return score


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic") -> tuple[np.ndarray, float]:
    """Fit the classifier on at most TRAINING_DOCUMENTS of the labelled documents.

    Rows with a null id or label, or a label other than 0 and 1, are not used. Without any usable
    row every document gets a score of one half.
    """
    texts, marks = labelled_sample(docs, labels, id_column, text_column, label_column, TRAINING_DOCUMENTS)
    return train([t or "" for t in texts.to_pylist()], marks)


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, float], text_column: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The chance that each whole text is toxic (0 to 1): the ``keep`` columns and score.

    An empty or null text has no features, so its score is that of the bias alone.
    """
    rows = docs.select(*keep, F.col(text_column).alias("text"))
    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    return rows.mapInArrow(_scorer(*model), f"{schema}, score double")
