"""Near-duplicate documents by MinHash signatures and a multi-index Hamming join.

A document is its set of five-word shingles. Its signature has 240 MinHash values of 8 bits.
The first 80 are cut into 10 chunks of 8. If two signatures differ in at most 19 of those, then by
the pigeonhole principle some chunk differs in at most one value; so each chunk is indexed 8 times,
each time without one of its values, and the two signatures meet under one of those keys. Two sets
with a Jaccard similarity of 0.8 miss each other with a probability of 1 in 1000, those with 0.85
with one of 2 in 100,000, and more similar ones less often.

Documents that meet under any key form a family, such as the pages of one template. Within it,
whole signatures are compared, and only those within the distance that the wanted similarity allows
stay together. What is left is compared in full, set by set.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashcast.llm.bloom import filter_of, possibly_in
from cashcast.llm.components import components
from cashcast.llm.tables import masked, stored, unmasked, with_group
from cashcast.llm.text_blocks import Block, blocks, mix, row_numbers

SHINGLE_WORDS = 5
CHUNKS, CHUNK_VALUES = 10, 8
#: Below 256, so that a distance fits a byte.
SIGNATURE_VALUES = 240
#: Least share of their union that two sets have in common, if nothing else is asked for.
SIMILARITY_PERCENT = 85
#: Texts and signatures are compared in blocks of about this many documents.
BLOCK_TEXTS, BLOCK_SIGNATURES = 1000, 4000

_HASH_BITS = np.uint64(50)
_HASH = np.uint64((1 << 50) - 1)
_seeds = mix(np.arange(1, 2 * SIGNATURE_VALUES + 1, dtype=np.uint64)).astype(np.uint32)
_FLIPS, _FACTORS = _seeds[::2], _seeds[1::2] | np.uint32(1)


def shingles(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 50-bit shingle hashes of each text, sorted, and where each text's begin.

    A text of fewer words than a shingle has all its words as one; one without words has none.
    """
    block = block.lower()
    words, first = block.hashes(*block.words), block.word_starts
    text = row_numbers(first)
    left = first[1:][text] - np.arange(len(words))
    joined = words.copy()
    for i in range(1, SHINGLE_WORDS):
        # The number i keeps the words' order in the sum.
        more = np.flatnonzero(left > i)
        joined[more] += mix(words[more + i] + np.uint64(i))
    is_start = (left >= SHINGLE_WORDS) | (np.arange(len(words)) == first[:-1][text])
    keys = (mix(joined) & _HASH) | (text.astype(np.uint64) << _HASH_BITS)
    keys = np.sort(keys[is_start])
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)]]
    return keys & _HASH, np.searchsorted(keys, np.arange(block.rows + 1, dtype=np.uint64) << _HASH_BITS)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text: number of shingles, two hashes that stand for the whole set, and the signature."""
    for batch in batches:
        keys, ids, texts = batch.columns
        for block in blocks(texts):
            hashes, starts = shingles(block)
            n = np.diff(starts)
            some = np.flatnonzero(n)
            signature = np.zeros((block.rows, SIGNATURE_VALUES), np.uint8)
            sets = np.zeros((2, block.rows), np.uint64)
            if len(some):
                short = (hashes >> np.uint64(18)).astype(np.uint32)
                for i, (flip, factor) in enumerate(zip(_FLIPS, _FACTORS, strict=True)):
                    signature[some, i] = np.minimum.reduceat((short ^ flip) * factor, starts[:-1][some]).astype(np.uint8)
                for i in range(2):
                    sets[i, some] = np.add.reduceat(mix(hashes + np.uint64(i << 60)), starts[:-1][some])
            yield pa.record_batch({
                "key": keys.slice(block.first, block.rows),
                "id": ids.slice(block.first, block.rows),
                "n": pa.array(n, pa.int64()),
                "set_a": pa.array(sets[0].view(np.int64)),
                "set_b": pa.array(sets[1].view(np.int64)),
                "signature": pa.array([row.tobytes() for row in signature], pa.binary()),
            })


def _signatures(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, SIGNATURE_VALUES)


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document under the keys of its chunks, every time without one value."""
    place = np.arange(CHUNKS * CHUNK_VALUES, dtype=np.uint64).reshape(1, CHUNKS, CHUNK_VALUES) << np.uint64(16)
    for batch in batches:
        for at in range(0, len(batch), 4096):
            part = batch.slice(at, 4096)
            values = _signatures(part.column(1))[:, : CHUNKS * CHUNK_VALUES]
            values = mix(values.reshape(-1, CHUNKS, CHUNK_VALUES) + place + np.uint64(1 << 40))
            keys = mix(values.sum(axis=2, keepdims=True) - values + place)
            yield pa.record_batch({
                "key": pa.array(keys.reshape(-1).view(np.int64)),
                "node": pa.array(np.repeat(part.column(0).to_numpy(), CHUNKS * CHUNK_VALUES)),
            })


#: Tells which of the documents on the right are near the one on the left.
_Near = Callable[[int], np.ndarray]


def _near_sets(percent: int) -> Callable[[pa.ChunkedArray], Callable[[np.ndarray, np.ndarray], _Near]]:
    """Texts are near if their sets of shingles have at least ``percent`` of their union in common."""

    def read(texts: pa.ChunkedArray) -> Callable[[np.ndarray, np.ndarray], _Near]:
        sets: list[np.ndarray] = []
        for chunk in texts.chunks:
            for block in blocks(chunk):
                hashes, starts = shingles(block)
                sets += [hashes[a:b] for a, b in zip(starts, starts[1:], strict=False)]

        def among(members: np.ndarray, right: np.ndarray) -> _Near:
            own = [sets[i] for i in members]
            sizes = np.array([len(s) for s in own])
            codes = np.unique(np.concatenate(own), return_inverse=True)[1]
            bounds = np.concatenate([[0], np.cumsum(sizes)])
            flat = np.concatenate([codes[bounds[i] : bounds[i + 1]] for i in right])
            starts = np.concatenate([[0], np.cumsum(sizes[right])[:-1]])
            marked = np.zeros(len(codes), np.int32)

            def near(i: int) -> np.ndarray:
                mine = codes[bounds[i] : bounds[i + 1]]
                marked[mine] = 1
                common = np.add.reduceat(marked[flat], starts)
                marked[mine] = 0
                return 100 * common >= percent * (sizes[i] + sizes[right] - common)

            return near

        return among

    return read


def greatest_distance(percent: int) -> int:
    """Number of values in which signatures of sets with this similarity differ, and five standard deviations more."""
    differ = (1 - percent / 100) * (1 - 1 / 256)
    return int(SIGNATURE_VALUES * differ + 5 * (SIGNATURE_VALUES * differ * (1 - differ)) ** 0.5)


def _near_signatures(percent: int) -> Callable[[pa.ChunkedArray], Callable[[np.ndarray, np.ndarray], _Near]]:
    """Signatures are near if sets that have ``percent`` of their union in common can have them."""
    most = greatest_distance(percent)

    def read(column: pa.ChunkedArray) -> Callable[[np.ndarray, np.ndarray], _Near]:
        signatures = _signatures(column)

        def among(members: np.ndarray, right: np.ndarray) -> _Near:
            own = signatures[members]
            others = own[right]

            def near(i: int) -> np.ndarray:
                # Eight bytes are added up at a time.
                differ = (others != own[i]).view(np.uint64).sum(axis=1)
                return differ.view(np.uint8).reshape(-1, 8).sum(axis=1) <= most

            return near

        return among

    return read


def _linked(near: _Near, count: int, left: np.ndarray, right: np.ndarray) -> Iterator[tuple[int, int]]:
    """Near pairs from left x right, but for pairs already connected by others."""
    group = np.arange(count)
    for i in left:
        if (group[right] == group[i]).all():
            continue
        for j in right[near(i)]:
            if group[i] != group[j]:
                group[group == group[j]] = group[i]
                yield i, j


def _comparer(read: Callable[[pa.ChunkedArray], Callable[[np.ndarray, np.ndarray], _Near]]) -> Callable[[pa.Table], pa.Table]:
    def compare(rows: pa.Table) -> pa.Table:
        """Links between the documents of each pair of blocks (cluster, low, high)."""
        among = read(rows.column("value"))
        node, cluster, low, high, block = (rows.column(c).to_numpy() for c in ("node", "cluster", "low", "high", "block"))
        order = np.lexsort((high, low, cluster))
        new = np.any([np.diff(x[order]) != 0 for x in (cluster, low, high)], axis=0)
        links = []
        for members in np.split(order, np.flatnonzero(new) + 1):
            here = np.arange(len(members))
            left, right = (here[block[members] == x[members]] for x in (low, high))
            if len(left) and len(right):
                links += [(node[members[i]], node[members[j]]) for i, j in _linked(among(members, right), len(members), left, right)]
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    return compare


def _links(values: DataFrame, clusters: DataFrame, compare: Callable[[pa.Table], pa.Table], block_rows: int) -> DataFrame:
    """Links between nodes of the same cluster, enough of them to connect all whose values are near.

    Clusters are cut into blocks, and each pair of blocks is compared by itself, so a cluster of
    any size is spread over tasks that hold two blocks each.
    """
    members = clusters.select("node", F.col("component").alias("cluster"))
    members = members.unionByName(members.select(F.col("cluster").alias("node"), "cluster").distinct())
    members = with_group(members, ["cluster"], "node", {"size": F.count("*")}, {"size": F.sum("size")})
    members = members.withColumn("blocks", F.ceil(F.col("size") / block_rows)).withColumn("block", F.pmod(F.hash("node"), "blocks"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    low, high = F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    members = stored(members.select("node", "cluster", "block", low, high), "clusters")

    # Values of nodes that are in no cluster stay where they are.
    mark = F.xxhash64("node")
    wanted = filter_of(members.select(mark.alias("mark")), "mark")
    values = possibly_in(values.withColumn("mark", mark), "mark", wanted, "wanted")
    rows = values.where("wanted").select("node", "value").join(members, "node")
    bundles = members.count() // block_rows + 1
    bundle = F.pmod(F.xxhash64("cluster", "low", "high"), F.lit(bundles)).alias("bundle")
    return rows.groupBy(bundle).applyInArrow(compare, "a long, b long")


def _key(row_id: str, text: str) -> Column:
    """Stands for a row, whose id may be null or repeated; only rows equal in both share it."""
    return F.xxhash64(F.col(row_id), F.col(text))


def _grouped(docs: DataFrame, id_column: str, text_column: str, percent: int) -> DataFrame:
    """Every row's key, id, number of shingles n, and the first row of its group (null if it stands alone)."""
    texts = docs.select(_key(id_column, text_column).alias("key"), F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sketches = stored(texts.mapInArrow(_sketch, "key long, id long, n long, set_a long, set_b long, signature binary"), "sketches")

    # Documents with equal sets need one representative only.
    same_set = ["set_a", "set_b"]
    first = F.struct(F.col("id").isNull().alias("no_id"), "id", "key")
    nodes = sketches.where("n > 0").groupBy(*same_set).agg(
        F.min(first).alias("first"), F.count("*").alias("copies"), F.min_by("signature", "key").alias("signature")
    )
    nodes = stored(nodes.withColumn("node", F.col("first.key")), "nodes")
    keys = nodes.select("node", "signature").mapInArrow(_index, "key long, node long")
    shared = possibly_in(keys, "key", filter_of(keys, "key", repeated=True), "shared").where("shared").drop("shared")
    met = with_group(shared, ["key"], "node", {"first": F.min("node")}, {"first": F.min("first")})
    families = components(met.select("node", "first"))
    signatures = nodes.select("node", F.col("signature").alias("value"))
    clusters = components(_links(signatures, families, _comparer(_near_signatures(percent)), BLOCK_SIGNATURES))
    texts = texts.select(F.col("key").alias("node"), F.col("text").alias("value"))
    groups = components(_links(texts, clusters, _comparer(_near_sets(percent)), BLOCK_TEXTS))
    groups = groups.select("node", "component")
    groups = groups.unionByName(groups.select(F.col("component").alias("node"), "component").distinct())

    # Most sets stand alone, and their documents need no look-up.
    sets = nodes.drop("signature").join(groups, "node", "left").where("copies > 1 or component is not null")
    sets = sets.withColumn("component", F.coalesce("component", "node"))
    sets = with_group(sets, ["component"], "node", {"least": F.min("first")}, {"least": F.min("least")})
    sets = stored(sets.select(*same_set, F.col("least").alias("first")), "sets")
    return sketches.select("key", "id", "n", *same_set).join(sets, same_set, "left").drop(*same_set)


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """The group of near-duplicates of every row: its id, n_shingles, component_id and kept.

    Words are runs of non-space characters, with A-Z in lower case. Documents are linked if
    their sets of five-word shingles have at least ``percent`` of their union in common; a document
    of fewer words has them all as its only shingle, and one without words or text has none and is
    linked with nothing. Below 80 percent, more and more similar pairs are missed. component_id is
    the smallest id that links lead to, the row's own included, and kept tells whether the row is
    the one that has it. Null ids rank above all others. Rows with one id, or none, but other texts
    are documents of their own, of which one is kept if they are linked; rows equal in id and text
    are one document.
    """
    found = _grouped(docs, id_column, text_column, percent)
    alone = F.col("first").isNull()
    return found.select(
        F.col("id").alias(id_column),
        F.col("n").alias("n_shingles"),
        F.when(alone, F.col("id")).otherwise(F.col("first.id")).alias("component_id"),
        (alone | (F.col("first.key") == F.col("key"))).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """One document of each group of near-duplicates, that with the smallest id, with the input's columns."""
    found = _grouped(docs, id_column, text_column, percent)
    dropped = stored(found.where("first.key != key").select(F.col("key").alias("dropped")).distinct(), "dropped")
    rows, at = masked(docs)
    rows = rows.withColumn("mark", _key(at[id_column], at[text_column]))
    rows = possibly_in(rows, "mark", filter_of(dropped, "dropped"), "suspect")
    suspects = rows.where("suspect").join(dropped, F.col("mark") == F.col("dropped"), "left_anti")
    return unmasked(rows.where("not suspect").unionByName(suspects), at)
