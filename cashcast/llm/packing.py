"""Packing documents into training sequences of several lengths.

Every document, closed by an end token, is cut into whole windows of the longest context while
it is long enough. What is left of it, or a short document, goes to the smallest context that
holds it. Windows are filled from the longest context down: the gap beside a document takes the
longest shorter documents that fit, and at last a cut piece, so that a window is full. Only the
last window of a partition can have a gap, and it is padded to the longest context.

Windows are dealt to steps of equal token counts, for training with even batches.
"""

from __future__ import annotations

import heapq
import os
from bisect import bisect_right, insort
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashcast.llm.text_blocks import blocks
from cashcast.llm.tokens import WordTokens

CONTEXTS = (256, 512, 1024, 2048)
END_ID = 1
#: Tokens of one training step.
STEP_TOKENS = 1 << 16
#: Documents are packed together once they have this many tokens, which bounds a task's memory.
ROUND_TOKENS = 1 << 21

#: Number of tokens, document and first token.
Piece = tuple[int, int, int]

COLUMNS = "start long, length long, doc_tokens long, sequence_id long, offset long, context long, step long, ids binary"


def windows(pieces: list[Piece], contexts: tuple[int, ...] = CONTEXTS) -> Iterator[tuple[int, list[Piece]]]:
    """Windows as context and pieces. All are full but for the last one."""
    longest = contexts[-1]
    short = []
    for length, doc, start in pieces:
        for at in range(start, start + length - longest + 1, longest):
            yield longest, [(longest, doc, at)]
        if length % longest:
            short.append((length % longest, doc, start + length - length % longest))
    short.sort()
    while short:
        window = [short.pop()]
        context = next(c for c in contexts if c >= window[0][0])
        gap = context - window[0][0]
        while gap and short:
            fits = bisect_right(short, gap, key=lambda piece: piece[0])
            if fits:
                window.append(short.pop(fits - 1))
            else:
                length, doc, start = short.pop(0)
                window.append((gap, doc, start))
                insort(short, (length - gap, doc, start + gap))
            gap -= window[-1][0]
        yield context, window


def _steps(contexts: list[int]) -> list[int]:
    """Deal windows, longest first, each to the step with the fewest tokens so far."""
    steps = [(0, i) for i in range(max(1, round(sum(contexts) / STEP_TOKENS)))]
    dealt = [0] * len(contexts)
    for i in sorted(range(len(contexts)), key=lambda i: -contexts[i]):
        tokens, step = heapq.heappop(steps)
        dealt[i] = step
        heapq.heappush(steps, (tokens + contexts[i], step))
    return dealt


def _packer(path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = WordTokens(path, END_ID)
        next_id = next_step = TaskContext.get().partitionId() << 40
        docs: list[tuple[object, np.ndarray]] = []
        pieces: list[Piece] = []
        held = 0

        def packed(last: bool) -> Iterator[pa.RecordBatch]:
            """Pack what is held; unless it is the last round, an unfilled window waits for the next."""
            nonlocal next_id, next_step, docs, pieces, held
            found = list(windows(pieces))
            waiting: list[Piece] = []
            if found and sum(p[0] for p in found[-1][1]) < found[-1][0]:
                unfilled = found.pop()[1]
                if last:
                    found.append((CONTEXTS[-1], unfilled))
                else:
                    waiting = unfilled
            steps = _steps([context for context, _ in found])
            rows = []
            for (context, window), step in zip(found, steps, strict=True):
                offset = 0
                for length, doc, start in window:
                    key, ids = docs[doc]
                    rows.append((key, start, length, len(ids), next_id, offset, context, next_step + step, ids[start : start + length].tobytes()))
                    offset += length
                next_id += 1
            next_step += max(steps, default=-1) + 1
            docs, pieces = [docs[d] for _, d, _ in waiting], [(n, i, s) for i, (n, _, s) in enumerate(waiting)]
            held = 0
            for at in range(0, len(rows), 5000):
                columns = list(zip(*rows[at : at + 5000], strict=True))
                yield pa.record_batch([pa.array(columns[0], key_type), *(pa.array(c, pa.int64()) for c in columns[1:-1]), pa.array(columns[-1], pa.binary())], names=names)

        key_type, names = pa.int64(), []
        for batch in batches:
            key_type = batch.schema.field(0).type
            names = [batch.schema.names[0], *(c.split()[0] for c in COLUMNS.split(", "))]
            keys = batch.column(0).to_pylist()
            for block in blocks(batch.column(1)):
                ids, starts = tokens.encode(block)
                for i, (a, b) in enumerate(zip(starts.tolist(), starts[1:].tolist(), strict=False)):
                    pieces.append((b - a, len(docs), 0))
                    docs.append((keys[block.first + i], ids[a:b]))
                held += len(ids)
                if held >= ROUND_TOKENS:
                    yield from packed(last=False)
        yield from packed(last=True)

    return pack


def pack_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", tokenizer: str | None = None) -> DataFrame:
    """Pieces of documents in packed sequences: one row per piece.

    ``tokenizer`` is the path of a byte-level BPE's rank file, by default byte_bpe_50k.tiktoken in
    the folder that the environment variable TOKENIZER_DIR names. A document's tokens are those of its text
    (none for null) and the end id 1. Columns: the document's id, start (its tokens before the
    piece), length, doc_tokens, sequence_id, offset (in the sequence), context (length to pad
    to; only a partition's last sequence has any padding), step, and ids (little-endian unsigned
    32-bit token ids). Every row counts, whether its id is null or repeated. Each task packs its
    own rows, so nothing is shuffled.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    packed = rows.mapInArrow(_packer(path), f"id {docs.schema[id_column].dataType.simpleString()}, {COLUMNS}")
    return packed.withColumnRenamed("id", id_column)
