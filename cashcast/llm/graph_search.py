"""Nearest neighbours by inner product from robust-pruned directed graphs.

Vectors are dealt to shards at random, and each shard gets a graph of its own. Every vector is
linked to near ones that a greedy search from the shard's centre comes across, but only to those
not much nearer to a neighbour it already has; this relaxed pruning keeps links in all directions,
so few steps lead anywhere. A query walks the graph of every shard with a beam of the best
vectors found so far, and the shards' best are merged.

The largest inner product is turned into the smallest distance by one more component that
gives all of a shard's vectors the same length.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cashcast.llm.tables import stored

SHARD_VECTORS = 4000
QUERY_BLOCK = 4000
DEGREE = 32
#: Vectors that a walk keeps while a graph is built, and while it is searched.
BUILD_BEAM, SEARCH_BEAM = 48, 128
#: Vectors or queries handled at once.
STEP = 500
#: A candidate goes if a chosen neighbour is nearer to it by this factor; 1 prunes most.
RELAXATION = 1.2


def _walk(vectors: np.ndarray, links: np.ndarray, entry: int, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest vectors that a greedy search finds for each query, with distances."""
    n, q = len(vectors), len(queries)
    rows = np.arange(q)[:, None]
    lengths = (vectors**2).sum(axis=1)

    def distance(ids: np.ndarray) -> np.ndarray:
        return lengths[ids] - 2 * np.matmul(vectors[ids], queries[:, :, None])[:, :, 0]

    found = np.full((q, 1), entry)
    away = distance(found)
    seen = np.zeros((q, n + 1), bool)
    seen[:, entry] = True
    open_ = np.ones((q, 1), bool)
    while open_.any():
        # Each query goes on from its four nearest vectors not yet left.
        order = np.argsort(np.where(open_, away, np.inf), axis=1)[:, :4]
        going = np.take_along_axis(open_, order, axis=1)
        np.put_along_axis(open_, order, False, axis=1)
        next_ = links[np.take_along_axis(found, order, axis=1)]
        next_ = np.where(going[:, :, None], next_, n).reshape(q, -1)
        next_ = np.sort(next_, axis=1)
        new = ~seen[rows, next_] & (next_ < n)
        new[:, 1:] &= next_[:, 1:] != next_[:, :-1]
        seen[rows, next_] = True
        seen[:, n] = False
        next_ = np.where(new, next_, 0)
        found = np.concatenate([found, next_], axis=1)
        away = np.concatenate([away, np.where(new, distance(next_), np.inf)], axis=1)
        open_ = np.concatenate([open_, new], axis=1)
        best = np.argsort(away, axis=1, kind="stable")[:, :beam]
        found, away, open_ = (np.take_along_axis(x, best, axis=1) for x in (found, away, open_))
    return found, away


def _prune(vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Up to DEGREE diverse neighbours for each node out of its candidates (n stands for none)."""
    if len(nodes) > STEP:
        parts = range(0, len(nodes), STEP)
        return np.concatenate([_prune(vectors, nodes[i : i + STEP], candidates[i : i + STEP]) for i in parts])
    n, rows = len(vectors), np.arange(len(nodes))
    candidates = np.sort(np.where(candidates == nodes[:, None], n, candidates), axis=1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = n
    points = vectors[np.minimum(candidates, n - 1)] - vectors[nodes][:, None]
    lengths = (points**2).sum(axis=2)
    products = np.matmul(points, points.transpose(0, 2, 1))
    away = np.where(candidates < n, lengths, np.inf)
    chosen = np.full((len(nodes), DEGREE), n)
    for i in range(DEGREE):
        near = away.argmin(axis=1)
        left = away[rows, near] < np.inf
        if not left.any():
            break
        chosen[:, i] = np.where(left, candidates[rows, near], n)
        between = lengths + lengths[rows, near][:, None] - 2 * products[rows, near]
        away[RELAXATION**2 * between <= away] = np.inf
        away[rows, near] = np.inf
    return chosen


def build_graph(vectors: np.ndarray) -> tuple[np.ndarray, int]:
    """Links of every vector (n stands for none) and the entry, the vector nearest to the mean."""
    n = len(vectors)
    random = np.random.default_rng(0)
    entry = int(((vectors - vectors.mean(axis=0)) ** 2).sum(axis=1).argmin())
    links = np.full((n + 1, DEGREE), n)
    links[:n] = random.integers(0, n, (n, DEGREE))
    order = random.permutation(n)
    for _ in range(2):
        for at in range(0, n, STEP):
            nodes = order[at : at + STEP]
            found, away = _walk(vectors, links, entry, vectors[nodes], BUILD_BEAM)
            found = np.where(away < np.inf, found, n)
            links[nodes] = _prune(vectors, nodes, np.concatenate([found, links[nodes]], axis=1))
            # The neighbours link back, and choose anew among old and new links.
            to, by = links[nodes].reshape(-1), np.repeat(nodes, DEGREE)
            to, by = to[to < n], by[to < n]
            by_to = np.argsort(to, kind="stable")
            to, by = to[by_to], by[by_to]
            targets, first, times = np.unique(to, return_index=True, return_counts=True)
            back = np.full((len(targets), min(int(times.max(initial=1)), 2 * DEGREE)), n)
            place = np.arange(len(to)) - np.repeat(first, times)
            fits = place < back.shape[1]
            back[np.repeat(np.arange(len(targets)), times)[fits], place[fits]] = by[fits]
            links[targets] = _prune(vectors, targets, np.concatenate([links[targets], back], axis=1))
    return links, entry


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in column.chunks])
    return flat.reshape(len(column), -1)


def _index(rows: pa.Table) -> pa.Table:
    """A shard's vectors as one row: ids, vectors, links and entry."""
    vectors = _matrix(rows.column("vector"))
    lengths = (vectors**2).sum(axis=1)
    level = np.concatenate([vectors, np.sqrt(np.maximum(lengths.max() - lengths, 0))[:, None]], axis=1)
    links, entry = build_graph(level.astype(np.float32))
    return pa.table({
        "shard": rows.column("shard")[:1],
        "ids": pa.array([rows.column("ids").to_pylist()], pa.list_(pa.list_(pa.int64()))),
        "vectors": pa.array([vectors.tobytes()], pa.binary()),
        "links": pa.array([links.astype(np.int32).tobytes()], pa.binary()),
        "entry": pa.array([entry], pa.int32()),
    })


def _searcher(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(shard: pa.Table, asked: pa.Table) -> pa.Table:
        """The best ``k`` vectors of a shard for each query of a block."""
        names = ["query", "found", "score"]
        if not len(shard) or not len(asked):
            return pa.table([pa.array([], pa.int64())] * 2 + [pa.array([], pa.float64())], names=names)
        ids = shard.column("ids")[0].as_py()
        vectors = np.frombuffer(shard.column("vectors")[0].as_py()).reshape(len(ids), -1)
        links = np.frombuffer(shard.column("links")[0].as_py(), np.int32).reshape(len(ids) + 1, -1)
        lengths = (vectors**2).sum(axis=1)
        level = np.concatenate([vectors, np.sqrt(np.maximum(lengths.max() - lengths, 0))[:, None]], axis=1).astype(np.float32)
        queries, out = _matrix(asked.column("vector")), []
        for at in range(0, len(queries), STEP):
            part = queries[at : at + STEP]
            flat = np.concatenate([part, np.zeros((len(part), 1))], axis=1).astype(np.float32)
            found, away = _walk(level, links, shard.column("entry")[0].as_py(), flat, max(SEARCH_BEAM, 2 * k))
            for i, query in enumerate(asked.column("query")[at : at + STEP].to_pylist()):
                near = found[i][away[i] < np.inf]
                scores = (vectors[near] * part[i]).sum(axis=1)
                pairs = sorted((-s, x) for s, v in zip(scores.tolist(), near, strict=True) for x in ids[v] if x != query)
                out += [(query, x, -s) for s, x in pairs[:k]]
        query, found_ids, scores = zip(*out, strict=True) if out else ((), (), ())
        return pa.table([pa.array(query, pa.int64()), pa.array(found_ids, pa.int64()), pa.array(scores, pa.float64())], names=names)

    return search


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` other vectors with the largest inner product that the graphs find for each query.

    Returns query_id, rank (from 1), the id found and score, the inner product in double
    precision; ties go to the smaller id. Queries are the rows for which ``is_query`` is true.
    Rows with a null id, and vectors that are null, empty, zero or hold a null or a non-finite
    component, take no part. Vectors of different lengths are not compared. Equal vectors are
    indexed once, with their k + 1 smallest ids, as no more of them can be among the nearest.
    """
    value = F.transform(vector_column, lambda x: x.cast("double"))
    rows = vectors.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("id"), value.alias("vector"), is_query.alias("asked"))
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = rows.where(~bad & F.exists("vector", lambda x: x != 0))
    # Adding zero makes -0.0 and 0.0 equal.
    rows = stored(rows.withColumn("vector", F.transform("vector", lambda x: x + F.lit(0.0))), "vectors")

    by_id = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    distinct = rows.withColumn("place", by_id).where(F.col("place") <= k + 1).groupBy("vector").agg(F.sort_array(F.collect_set("id")).alias("ids"))
    shards = max(1, -(-rows.count() // SHARD_VECTORS))
    size = F.size("vector").alias("size")
    shard = F.pmod(F.xxhash64("vector"), F.lit(shards)).alias("number")
    distinct = distinct.select("ids", "vector", F.struct(size, shard).alias("shard"))
    index = distinct.groupBy("shard").applyInArrow(
        _index, "shard struct<size: int, number: long>, ids array<array<long>>, vectors binary, links binary, entry int"
    )
    index = stored(index, "graphs")

    queries = rows.where("asked").select(F.col("id").alias("query"), "vector").distinct()
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    all_blocks = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    all_shards = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))
    asked = queries.withColumn("block", F.pmod(F.hash("query"), F.lit(blocks))).withColumn("number", all_shards)
    asked = asked.select("query", "vector", "block", F.struct(F.size("vector").alias("size"), "number").alias("shard"))
    index = index.select("*", all_blocks)
    found = index.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInArrow(_searcher(k), "query long, found long, score double")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "found"))
    best = found.withColumn("rank", rank).where(F.col("rank") <= k)
    return best.select(F.col("query").alias("query_id"), "rank", F.col("found").alias(id_column), "score")
