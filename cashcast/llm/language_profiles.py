"""Language identification by rank-order profiles.

A profile lists the most frequent n-grams (one to three bytes of letters, word edges included)
in order. A text gets its own profile and the language whose profile is nearest: the sum, over
the text's n-grams, of how far each is out of place, where a missing one counts in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cashcast.llm.text_blocks import LOWER, Block, blocks

PROFILE_SIZE = 400
UNKNOWN = "und"

_EDGE = 0x20
#: ASCII letters in lower case, bytes beyond ASCII as they are, anything else as a word edge.
_LETTERS = np.where(np.isin(LOWER, range(97, 123)) | (LOWER > 127), LOWER, _EDGE).astype(np.uint64)
#: Counted n-grams that a task holds before it adds up equal ones.
_HELD = 1 << 22


def _grams(block: Block, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of each group of texts as group << 24 | bytes, and how often each occurs."""
    x = _LETTERS[block.data]
    group = np.repeat(groups.astype(np.uint64) << np.uint64(24), np.diff(block.starts))
    a, b = np.roll(x, 2), np.roll(x, 1)
    b[block.starts[:-1]] = _EDGE
    two = b << np.uint64(8) | x
    three = a << np.uint64(16) | two
    inner = b != _EDGE
    keys = np.concatenate([(group | x)[x != _EDGE], (group | two)[inner | (x != _EDGE)], (group | three)[inner]])
    return _added(keys, None)


def _added(keys: np.ndarray, counts: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and the sum of each one's counts (1 each if there are none)."""
    if counts is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    sums = np.diff(np.append(first, len(keys))) if counts is None else np.add.reduceat(counts, first) if len(keys) else counts
    return keys[first], sums


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each n-gram occurs in this task's texts of each language."""
    for batch in batches:
        languages = pc.dictionary_encode(batch.column(0))
        number = languages.indices.to_numpy()
        found: list[tuple[np.ndarray, np.ndarray]] = []
        for block in blocks(batch.column(1)):
            found.append(_grams(block, number[block.first : block.first + block.rows]))
            if sum(len(keys) for keys, _ in found) > _HELD:
                found = [_added(*map(np.concatenate, zip(*found, strict=True)))]
        if found:
            keys, counts = _added(*map(np.concatenate, zip(*found, strict=True)))
            yield pa.record_batch({
                "lang": languages.dictionary.take(pa.array(keys >> np.uint64(24))),
                "gram": pa.array((keys & np.uint64(0xFFFFFF)).astype(np.int32)),
                "times": pa.array(counts.astype(np.int64)),
            })


def learn_profiles(docs: DataFrame, language: Column, text: Column) -> dict[str, np.ndarray]:
    """The most frequent n-grams of each language, most frequent first, over all the documents."""
    rows = docs.select(language.alias("lang"), text.alias("text")).where("lang is not null")
    counts = rows.mapInArrow(_count, "lang string, gram int, times long").groupBy("lang", "gram").agg(F.sum("times").alias("times"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("times"), "gram"))
    best = counts.withColumn("rank", rank).where(F.col("rank") <= PROFILE_SIZE).toPandas()
    return {str(lang): rows.sort_values("rank")["gram"].to_numpy() for lang, rows in best.groupby("lang")}


def _distances(block: Block, profiles: list[np.ndarray]) -> np.ndarray:
    """Mean distance of every text to every profile, from 0 (in place) to 1 (nothing in common)."""
    keys, counts = _grams(block, np.arange(block.rows))
    text, gram = keys >> np.uint64(24), keys & np.uint64(0xFFFFFF)
    rarity = np.uint64((1 << 26) - 1) - counts.astype(np.uint64)
    order = np.sort(text << np.uint64(50) | rarity << np.uint64(24) | gram)
    text = (order >> np.uint64(50)).astype(np.int64)
    rank = np.arange(len(order)) - np.searchsorted(text, np.arange(block.rows))[text]
    top = rank < PROFILE_SIZE
    text, rank, gram = text[top], rank[top], (order[top] & np.uint64(0xFFFFFF)).astype(np.int64)
    total = np.maximum(np.bincount(text, minlength=block.rows), 1) * PROFILE_SIZE
    distances = []
    for profile in profiles:
        by_gram = np.argsort(profile)
        at = np.minimum(np.searchsorted(profile, gram, sorter=by_gram), len(profile) - 1)
        known = profile[by_gram[at]] == gram
        away = np.where(known, np.abs(by_gram[at] - rank), PROFILE_SIZE)
        distances.append(np.bincount(text, away, minlength=block.rows) / total)
    return np.array(distances)


def _predictor(profiles: dict[str, np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = sorted(profiles)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            found, scores = [], []
            for block in blocks(texts):
                has_letter = np.maximum.reduceat(_LETTERS[block.data], block.starts[:-1]) != _EDGE
                plain = np.maximum.reduceat(np.isin(LOWER, range(97, 123))[block.data], block.starts[:-1])
                for i in np.flatnonzero(has_letter & ~plain):
                    # Only characters beyond ASCII: letters of another script, or just signs.
                    has_letter[i] = any(c.isalpha() for c in texts[block.first + int(i)].as_py())
                if not names:
                    has_letter[:] = False
                distances = _distances(block, [profiles[n] for n in names]) if names else np.ones((1, block.rows))
                best = distances.argmin(axis=0)
                found += [names[b] if ok else UNKNOWN for b, ok in zip(best, has_letter, strict=True)]
                scores.append(np.where(has_letter, 1 - distances.min(axis=0), 0.0))
            columns = batch.columns[:-1] + [pa.array(found, pa.string()), pa.array(np.concatenate(scores) if scores else [], pa.float64())]
            yield pa.record_batch(columns, names=[*batch.schema.names[:-1], "lang_pred", "score"])

    return predict


def predict_languages(docs: DataFrame, profiles: dict[str, np.ndarray], text_column: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The language of every whole text: the ``keep`` columns, lang_pred and score.

    score is 1 less the distance to the profile. Texts that are null or have no letter, and all
    texts if there are no profiles, are ``und`` with score 0. Ties go to the first language by name.
    """
    rows = docs.select(*keep, F.col(text_column).alias("text"))
    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    return rows.mapInArrow(_predictor(profiles), f"{schema}, lang_pred string, score double")
