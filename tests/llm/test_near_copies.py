"""Near copies among pages of one template, and hashes of long texts; all texts are made up."""

import random

import numpy as np
import pyarrow as pa

from cashcast.llm import near_dedup, text_blocks


def words(n, rng):
    return ["".join(rng.choices("abcdefghij", k=5)) for _ in range(n)]


def test_pages_of_one_template(spark, monkeypatch):
    """Half of any two pages' shingles is common; some pages have a copy with one changed word."""
    monkeypatch.setattr(near_dedup, "BLOCK_SIGNATURES", 100)
    monkeypatch.setattr(near_dedup, "BLOCK_TEXTS", 10)
    rng = random.Random(5)
    template = words(104, rng)
    pages = {i: [*template, *words(50, rng)] for i in range(400)}
    for i in range(0, 400, 16):
        for copy in range(1, 4):
            pages[1000 * copy + i] = [*pages[i][:130], "changed" * copy, *pages[i][131:]]
    frame = spark.createDataFrame([(i, " ".join(p)) for i, p in pages.items()], "doc_id long, text string")
    found = near_dedup.near_duplicates(frame).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i % 1000 for i in pages}


def test_signatures_keep_similar_sets_and_part_others():
    rng = np.random.default_rng(2)
    for common, near in ((160, True), (100, False)):
        for _ in range(50):
            hashes = rng.integers(0, 1 << 32, 200, dtype=np.uint32)
            half = (200 - common) // 2
            sets = hashes[: common + half], np.delete(hashes, np.arange(common, common + half))
            a, b = (((s ^ near_dedup._FLIPS[:, None]) * near_dedup._FACTORS[:, None]).min(axis=1).astype(np.uint8) for s in sets)
            assert ((a != b).sum() <= near_dedup.greatest_distance(80)) == near


def test_windows_do_not_change_hashes(monkeypatch):
    rng = random.Random(1)
    text = " ".join([*words(200, rng), "x" * 1000, "é" * 333, *words(200, rng), "x" * 1000])
    (whole,) = text_blocks.blocks(pa.array([text]))
    expected = whole.hashes(*whole.words)
    assert expected[200] == expected[-1] != expected[201]
    monkeypatch.setattr(text_blocks, "BLOCK_BYTES", 64)
    (cut,) = text_blocks.blocks(pa.array([text]))
    assert (cut.hashes(*cut.words) == expected).all()
