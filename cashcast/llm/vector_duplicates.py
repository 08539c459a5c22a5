"""Near-duplicate vectors from hierarchical navigable small-world graphs.

The vectors of a label are dealt to shards, and each shard gets a graph with several layers: the
lowest links all its vectors, each higher one a sixteenth of those below. A search descends from the top, where
links reach far, and ends with a beam of the nearest vectors found. Every vector asks every shard of
its label; a pair of shards meets once, as links hold both ways.

How wide the beam must be is measured: some vectors of each pair of shards are also compared with all
of the other shard, and the beam doubles until the graph finds what that comparison does. A vector
with nothing but links in its beam searches on with a wider one, so no group is too large. All links
are confirmed with exact cosines.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashcast.llm.components import components
from cashcast.llm.tables import stored, with_group

LEAST_COSINE = 0.93
SHARD_VECTORS = 20_000
#: Rows of equal vectors are joined with their results in parts of about this many.
PART_ROWS = 10_000
DEGREE = 16
#: Each layer has one vector for this many of the layer below.
THINNING = 16
BUILD_BEAM, FIRST_BEAM = 48, 32
#: Vectors of up to 64 entries that are inserted or searched for at once; fewer if they are longer.
STEP = 500
#: Vectors of a shard that are also compared with all of the other shard.
AUDITED = 200

_SHARD = "struct<label: {label}, size: int, number: long>"


def _beam(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, found: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` nearest vectors that a search from the ``found`` ones comes to, with cosines, nearest first.

    Missing links and results have the number of vectors as id and a cosine of -inf.
    """
    n, rows = len(links), np.arange(len(queries))[:, None]

    def cosines(ids: np.ndarray) -> np.ndarray:
        near = np.matmul(vectors[np.minimum(ids, n - 1)], queries[:, :, None])[:, :, 0]
        return np.where(ids < n, near, -np.inf)

    seen = np.zeros((len(queries), n + 1), bool)
    seen[rows, found] = True
    near = cosines(found)
    waiting = found < n
    while waiting.any():
        best = np.argsort(np.where(waiting, -near, np.inf), axis=1)[:, :4]
        leaves = np.take_along_axis(waiting, best, axis=1)
        np.put_along_axis(waiting, best, False, axis=1)
        to = np.where(leaves[:, :, None], links[np.minimum(np.take_along_axis(found, best, axis=1), n - 1)], n)
        to = np.sort(np.minimum(to, n).reshape(len(queries), -1), axis=1)
        again = seen[rows, to]
        again[:, 1:] |= to[:, 1:] == to[:, :-1]
        to = np.where(again, n, to)
        seen[rows, to] = True
        found = np.concatenate([found, to], axis=1)
        near = np.concatenate([near, cosines(to)], axis=1)
        waiting = np.concatenate([waiting, to < n], axis=1)
        order = np.argsort(-near, axis=1, kind="stable")[:, :width]
        found, near, waiting = (np.take_along_axis(x, order, axis=1) for x in (found, near, waiting))
    return found, near


def _diverse(vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, degree: int) -> np.ndarray:
    """For each node the nearest candidates that are nearer to it than to one another."""
    n, rows = len(vectors), np.arange(len(nodes))
    candidates = np.sort(np.where(candidates == nodes[:, None], n, candidates), axis=1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = n
    points = vectors[np.minimum(candidates, n - 1)]
    near = np.where(candidates < n, np.matmul(points, vectors[nodes][:, :, None])[:, :, 0], -np.inf)
    own = near.copy()
    chosen = np.full((len(nodes), degree), n)
    for i in range(degree):
        at = near.argmax(axis=1)
        left = near[rows, at] > -np.inf
        if not left.any():
            break
        chosen[:, i] = np.where(left, candidates[rows, at], n)
        between = np.matmul(points, points[rows, at][:, :, None])[:, :, 0]
        near[between > own] = -np.inf
        near[rows, at] = -np.inf
    return chosen


class Graph:
    """Vectors of length 1 in random order, and each layer's links, the top layer's first.

    A layer holds the first vectors only, fewer the higher it is.
    """

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]):
        self.vectors, self.layers = vectors, layers
        self.step = max(16, STEP * 64 // max(64, vectors.shape[1]))

    @classmethod
    def build(cls, vectors: np.ndarray) -> Graph:
        sizes = [len(vectors)]
        while sizes[-1] > 2 * THINNING:
            sizes.append(sizes[-1] // THINNING)
        graph = cls(vectors, [])
        for size in reversed(sizes):
            graph._add_layer(size)
        return graph

    def _add_layer(self, size: int) -> None:
        vectors, degree = self.vectors, 2 * DEGREE if size == len(self.vectors) else DEGREE
        links = np.full((size, degree), size)
        start = 1
        if self.layers:
            above = self.layers[-1]
            start = len(above)
            links[:start, : above.shape[1]] = np.where(above < start, above, size)
        while start < size:
            # What is inserted together is compared in full, so close vectors link even then.
            nodes = np.arange(start, min(size, 2 * start, start + self.step))
            entry = self._entry(vectors[nodes], len(self.layers))
            found, _ = _beam(vectors, links[:start], vectors[nodes], entry, BUILD_BEAM)
            found = np.where(found < start, found, size)
            together = vectors[nodes] @ vectors[nodes].T
            np.fill_diagonal(together, -np.inf)
            closest = nodes[np.argsort(-together, axis=1)[:, :DEGREE]]
            links[nodes] = _diverse(vectors[:size], nodes, np.concatenate([found, closest], axis=1), degree)
            self._link_back(links, nodes)
            start = int(nodes[-1]) + 1
        self.layers.append(links)

    def _link_back(self, links: np.ndarray, nodes: np.ndarray) -> None:
        """Offer each new node to its neighbours, which choose anew."""
        size, degree = links.shape
        to, by = links[nodes].reshape(-1), np.repeat(nodes, degree)
        order = np.argsort(to, kind="stable")
        order = order[to[order] < size]
        targets, first, times = np.unique(to[order], return_index=True, return_counts=True)
        place = np.arange(len(order)) - np.repeat(first, times)
        offers = np.full((len(targets), int(times.max(initial=1))), size)
        offers[np.repeat(np.arange(len(targets)), times), place] = by[order]
        for at in range(0, len(targets), self.step):
            part, new = targets[at : at + self.step], slice(0, int(times[at : at + self.step].max()))
            known = np.concatenate([links[part], offers[at : at + self.step, new]], axis=1)
            links[part] = _diverse(self.vectors[:size], part, known, degree)

    def _entry(self, queries: np.ndarray, layers: int) -> np.ndarray:
        """The nearest vector that a descent through the upper layers finds for each query."""
        found = np.zeros((len(queries), 1), int)
        for links in self.layers[:layers]:
            found = _beam(self.vectors, links, queries, found, 1)[0]
        return found

    def search(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        return _beam(self.vectors, self.layers[-1], queries, self._entry(queries, len(self.layers) - 1), width)


def _matches(graph: Graph, queries: np.ndarray, least: float, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Queries and the vectors found whose cosine is at least ``least``, roughly."""
    n, asked, found = len(graph.vectors), [], []
    left = np.arange(len(queries))
    while len(left):
        full, step = [], max(1, graph.step * FIRST_BEAM // width)
        for at in range(0, len(left), step):
            part = left[at : at + step]
            if width < n / 4:
                ids, near = graph.search(queries[part], width)
                more = near[:, -1] >= least if ids.shape[1] == width else np.zeros(len(part), bool)
            else:
                # A beam this wide would look at every vector anyway.
                near = queries[part] @ graph.vectors.T
                ids, more = np.broadcast_to(np.arange(n), near.shape), np.zeros(len(part), bool)
            row, place = np.nonzero((near >= least) & ~more[:, None])
            asked.append(part[row])
            found.append(ids[row, place])
            full.append(part[more])
        left, width = np.concatenate(full), 4 * width
    return np.concatenate(asked), np.concatenate(found)


def find_links(graph: Graph, queries: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query and a vector of the graph with a cosine of about ``least`` or more.

    The beam doubles until the audited queries have all their links.
    """
    width = FIRST_BEAM
    audited = queries[:: max(1, len(queries) // AUDITED)]
    # Products taken in another order may differ in the last digits.
    true = sum(int((audited[at : at + 50] @ graph.vectors.T >= least + 1e-6).sum()) for at in range(0, len(audited), 50))
    while width < len(graph.vectors) / 4 and len(_matches(graph, audited, least, width)[0]) < true:
        width *= 2
    return _matches(graph, queries, least, width)


def _forest(a: np.ndarray, b: np.ndarray, nodes: int) -> np.ndarray:
    """Which of the pairs are enough to connect all that the pairs connect."""
    root = np.arange(nodes)
    needed = np.zeros(len(a), bool)
    for i, (x, y) in enumerate(zip(a.tolist(), b.tolist(), strict=True)):
        while root[x] != x:
            root[x] = x = root[root[x]]
        while root[y] != y:
            root[y] = y = root[root[y]]
        if x != y:
            root[x] = y
            needed[i] = True
    return needed


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Dividing by the largest entry first keeps squares in range.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


def _index(rows: pa.Table) -> pa.Table:
    """A shard as one row: ids, copies and unit vectors in random order, and its graph's layers."""
    order = np.random.default_rng(0).permutation(np.argsort(rows["node"].to_numpy()))
    flat = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in rows["vector"].chunks])
    vectors = _unit(flat.reshape(len(rows), -1)[order])
    layers = Graph.build(vectors.astype(np.float32)).layers
    return pa.table({
        "shard": rows["shard"][:1],
        "nodes": pa.array([rows["node"].to_numpy()[order].tobytes()], pa.binary()),
        "copies": pa.array([rows["copies"].to_numpy()[order].tobytes()], pa.binary()),
        "vectors": pa.array([vectors.tobytes()], pa.binary()),
        "layers": pa.array([[x.astype(np.int32).tobytes() for x in layers]], pa.list_(pa.binary())),
    })


def _pair_linker(least: float) -> Callable[[pa.Table], pa.Table]:
    def link(pair: pa.Table) -> pa.Table:
        """Links between two shards (or within one): how many each vector has, and pairs that connect them."""
        row = pair.to_pylist()[0]
        nodes, asked, copies, times = (np.frombuffer(row[c], np.int64) for c in ("nodes", "other_nodes", "copies", "other_copies"))
        vectors, queries = (np.frombuffer(row[c]).reshape(len(x), -1) for c, x in (("vectors", nodes), ("other_vectors", asked)))
        sizes = [len(nodes)]
        while len(sizes) < len(row["layers"]):
            sizes.append(sizes[-1] // THINNING)
        layers = [np.frombuffer(x, np.int32).reshape(size, -1) for x, size in zip(row["layers"], reversed(sizes), strict=True)]
        graph = Graph(vectors.astype(np.float32), layers)
        a, b = find_links(graph, queries.astype(np.float32), least - 1e-5)
        sure = np.concatenate([(queries[a[i : i + 10000]] * vectors[b[i : i + 10000]]).sum(axis=1) >= least for i in range(0, len(a), 10000)] or [np.zeros(0, bool)])
        a, b = a[sure], b[sure]
        if row["same"]:
            # The graph may find a pair from one side only.
            pairs = np.unique(np.minimum(a, b) * len(nodes) + np.maximum(a, b))
            a, b = pairs // len(nodes), pairs % len(nodes)
            a, b = a[a != b], b[a != b]
            links = np.bincount(a, copies[b], len(nodes)) + np.bincount(b, copies[a], len(nodes))
            counted, needed = [(nodes, links)], _forest(a, b, len(nodes))
        else:
            counted = [(asked, np.bincount(a, copies[b], len(asked))), (nodes, np.bincount(b, times[a], len(nodes)))]
            needed = _forest(a, b + len(asked), len(asked) + len(nodes))
        counted = [(x[n > 0], n[n > 0].astype(np.int64)) for x, n in counted]
        a, b = asked[a[needed]], nodes[b[needed]]
        return pa.table({
            "node": np.concatenate([*(x for x, _ in counted), a]),
            "other": np.concatenate([*(x for x, _ in counted), b]),
            "links": np.concatenate([*(n for _, n in counted), np.zeros(len(a), np.int64)]),
        })

    return link


def similar_vectors(rows: DataFrame, least_cosine: float = LEAST_COSINE, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """The group of near-duplicates of every row: its id, n_links, component_id and kept.

    Rows of one label with a cosine of at least ``least_cosine`` are linked, if the search finds them; what it
    finds is confirmed in double precision. n_links counts a row's links, component_id is the
    smallest id they lead to, the row's own included, and kept tells whether that is the row's own.
    Rows with a null label or id, and vectors that are null, empty, zero or hold a null or non-finite
    entry, are linked with nothing. So are vectors of different lengths. Ids are whole numbers; rows
    that share one are linked by their vectors like any others.
    """
    value = F.transform(vector_column, lambda x: x.cast("double"))
    rows = rows.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).alias("label"), value.alias("vector"))
    fine = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists("vector", lambda x: x != 0)
    fine = F.coalesce(fine, F.lit(False)) & F.col("label").isNotNull() & F.col("id").isNotNull()
    # Adding zero makes -0.0 and 0.0 equal.
    rows = rows.withColumn("vector", F.when(fine, F.transform("vector", lambda x: x + F.lit(0.0))))
    alone = rows.where("vector is null").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))

    # Equal vectors are searched for once. Rows that share an id may differ, so the content is part of the key.
    usable = rows.where("vector is not null")
    equal = with_group(usable, ["label", "vector"], "id", {"least": F.min("id"), "copies": F.count("*")}, {"least": F.min("least"), "copies": F.sum("copies")})
    equal = stored(equal.select(F.xxhash64("least", "label", "vector").alias("node"), "least", "id", "copies", "label", "vector"), "equal-vectors")
    classes = equal.where("id = least").dropDuplicates(["node"]).withColumn("size", F.size("vector"))
    dealt = with_group(classes, ["label", "size"], "node", {"all": F.count("*")}, {"all": F.sum("all")}).where(F.col("all") > 1)
    number = F.pmod(F.xxhash64("node"), F.ceil(F.col("all") / SHARD_VECTORS))
    dealt = dealt.select(F.struct("label", "size", number.alias("number")).alias("shard"), "node", "vector", "copies")
    shard = _SHARD.format(label=rows.schema["label"].dataType.simpleString())
    shards = stored(dealt.groupBy("shard").applyInArrow(_index, f"shard {shard}, nodes binary, copies binary, vectors binary, layers array<binary>"), "layers")

    group = [F.col("shard.label").alias("label"), F.col("shard.size").alias("size")]
    asking = shards.select(*group, F.col("shard.number").alias("asking"), *(F.col(c).alias(f"other_{c}") for c in ("nodes", "copies", "vectors")))
    asked = shards.select(*group, F.col("shard.number").alias("asked"), "nodes", "copies", "vectors", "layers")
    pairs = asked.join(asking, ["label", "size"]).where("asked <= asking").withColumn("same", F.col("asked") == F.col("asking"))
    found = pairs.groupBy("label", "size", "asked", "asking").applyInArrow(_pair_linker(least_cosine), "node long, other long, links long")
    found = stored(found, "vector-links")

    groups = components(found.where("node != other").select("node", "other"))
    linked = found.where("node = other").groupBy("node").agg(F.sum("links").alias("links")).join(groups, "node", "left")
    linked = linked.withColumn("component", F.coalesce("component", "node")).join(classes.select("node", "least", "copies"), "node")
    linked = with_group(linked, ["component"], "node", {"first": F.min("least")}, {"first": F.min("first")})

    # The rows of a vector with very many copies are joined in parts.
    parts = F.ceil(F.col("copies") / PART_ROWS)
    linked = linked.select("node", "links", "first", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part"))
    near = equal.withColumn("part", F.pmod(F.xxhash64("id"), parts)).join(linked, ["node", "part"], "left")
    links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    every = near.select("id", links.alias("n_links"), F.coalesce("first", "least").alias("component_id")).unionByName(alone)
    return every.select(F.col("id").alias(id_column), "n_links", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))
