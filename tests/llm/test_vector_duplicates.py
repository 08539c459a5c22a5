"""Near-duplicate vectors against a comparison of all pairs, on vectors made up for the tests."""

import numpy as np
import pytest

from cashcast.llm import vector_duplicates
from cashcast.llm.vector_duplicates import Graph, find_links, similar_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, links string, node int"


def clouds(n, groups, spread, seed=0, size=16):
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((groups, size))
    return centres[rng.integers(0, groups, n)] + spread * rng.standard_normal((n, size))


def all_pairs(rows, least=0.93):
    """Links, smallest id reachable and whether it is the row's own, by comparing every two rows."""
    def vector(r):
        v = r[1]
        fine = v and r[0] is not None and r[2] is not None and all(x is not None and np.isfinite(x) for x in v) and any(v)
        return np.array(v, np.float32).astype(float) if fine else None

    vectors = [vector(r) for r in rows]
    near = [[j for j, w in enumerate(vectors) if i != j and v is not None and w is not None and len(v) == len(w)
             and rows[i][2] == rows[j][2] and v @ w / np.sqrt((v @ v) * (w @ w)) >= least] for i, v in enumerate(vectors)]
    first, changed = [r[0] for r in rows], True
    while changed:
        reached = [min([first[i], *(first[j] for j in near[i])]) if near[i] else first[i] for i in range(len(rows))]
        changed, first = reached != first, reached
    return sorted(((r[0], len(n), f, r[0] == f) for r, n, f in zip(rows, near, first, strict=True)), key=str)


@pytest.mark.parametrize("shard", [20_000, 60])
def test_links_and_groups(spark, monkeypatch, shard):
    monkeypatch.setattr(vector_duplicates, "SHARD_VECTORS", shard)
    vectors = clouds(400, 40, 0.2)
    rows = [(i, v.tolist(), i % 2, "x", 1) for i, v in enumerate(vectors)]
    rows += [(1000 + i, rows[5][1], 1, None, None) for i in range(30)]
    rows += [
        (2000, None, 0, "x", 1), (2001, [0.0] * 16, 0, "x", 1), (2002, [float("nan")] * 16, 0, "x", 1), (2003, [], 0, "x", 1),
        (2004, [None, 1.0], 0, "x", 1), (2005, rows[4][1], None, "x", 1), (2006, [1.0, 0.0], 0, "x", 1), (2007, [2.0, -0.0], 0, "x", 1),
        (2008, rows[4][1], 7, "x", 1),
    ]
    found = similar_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert sorted((tuple(r) for r in found), key=str) == all_pairs(rows)


def test_null_and_repeated_ids(spark):
    rows = [(None, [1.0, 0.0], 0, "x", 1), (1, [1.0, 0.0], 0, "x", 1), (1, [0.0, 1.0], 0, "x", 1), (3, [0.0, 2.0], 0, "x", 1)]
    found = similar_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found), key=str) == [(1, 0, 1, True), (1, 1, 1, True), (3, 1, 1, False), (None, 0, None, True)]


def test_no_rows(spark):
    assert similar_vectors(spark.createDataFrame([], SCHEMA)).collect() == []


def test_graph_finds_large_groups():
    """A group far larger than the first beam, and one vector far from all others."""
    vectors = np.concatenate([clouds(1500, 1, 0.05), clouds(1500, 300, 0.2, 1), clouds(1, 1, 1, 9)])
    vectors = vector_duplicates._unit(np.random.default_rng(3).permutation(vectors)).astype(np.float32)
    graph = Graph.build(vectors)
    a, b = find_links(graph, vectors, 0.93)
    assert len(graph.layers) == 3
    assert len(set(zip(a.tolist(), b.tolist()))) == len(a)
    assert len(a) >= 0.999 * (vectors @ vectors.T >= 0.93).sum()
