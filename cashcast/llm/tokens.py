"""Token ids of many texts at once, with each distinct word tokenised once."""

from __future__ import annotations

import base64
import json
import re
from pathlib import Path

import numpy as np
import tiktoken

from cashcast.llm.text_blocks import Block

#: Distinct words that a task remembers; then it forgets them all and starts anew.
REMEMBERED_WORDS = 1_000_000

#: All characters that Unicode counts as white space.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"

#: How the vocabulary's tokenizer splits a text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Numbers:
    """Numbers known 64-bit hashes, many at a time: an open-addressing table in NumPy arrays."""

    def __init__(self, capacity: int):
        self.mask = np.uint64((1 << (2 * capacity - 1).bit_length()) - 1)
        self.keys = np.zeros(int(self.mask) + 1, np.uint64)
        self.values = np.zeros(int(self.mask) + 1, np.int32)
        self.capacity, self.count = capacity, 0

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each hash, -1 if it has none."""
        numbers = np.full(len(hashes), -1, np.int64)
        open_, slots = np.arange(len(hashes)), hashes & self.mask
        while len(open_):
            keys = self.keys[slots]
            hit = keys == hashes[open_]
            numbers[open_[hit]] = self.values[slots[hit]]
            on = ~hit & (keys != 0)
            open_, slots = open_[on], (slots[on] + np.uint64(1)) & self.mask
        return numbers

    def add(self, hashes: np.ndarray, first: int) -> None:
        """Number new, distinct hashes from ``first`` on."""
        open_, slots = np.arange(len(hashes)), hashes & self.mask
        while len(open_):
            free = self.keys[slots] == 0
            self.keys[slots[free]] = hashes[open_[free]]
            # Of several hashes that want one free slot the last gets it.
            done = self.keys[slots] == hashes[open_]
            self.values[slots[done]] = first + open_[done]
            open_, slots = open_[~done], (slots[~done] + np.uint64(1)) & self.mask
        self.count += len(hashes)


class WordTokens:
    """Tokenises texts with a byte-level BPE (a file of base64 tokens and ranks) whose words start at their leading white space.

    Such a tokenizer never joins a non-space character with white space after it, so a text
    can be cut there and each part looked up. Parts are known by a 64-bit hash of their bytes.
    Added tokens, such as an end mark, keep their own ids where a text contains them. They are
    listed in the tokenizer's JSON file, which has the same name and lies beside the ranks;
    without that file there are none.
    """

    def __init__(self, path: str, end_id: int):
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.tokenizer = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        described = Path(path).with_suffix(".json")
        listed = json.loads(described.read_text(encoding="utf-8"))["added_tokens"] if described.exists() else []
        self.added = {token["content"]: token["id"] for token in listed}
        # Without any, a pattern that never matches.
        self.added_pattern = re.compile("|".join(map(re.escape, self.added)).encode() or b"(?!)")
        self.end_id = end_id
        self.token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.token_bytes[list(ranks.values())] = [len(token) for token in ranks]
        self._forget()

    def _forget(self, room: int = 0) -> None:
        """Part 0 is the end mark of a text."""
        self.known = Numbers(max(REMEMBERED_WORDS, room))
        self.ids = np.array([self.end_id], np.uint32)
        self.starts = np.array([0, 1])

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each closed by the end id, and where each text's begin."""
        data, text_ends = block.data, block.starts[1:] - 1
        cuts = block.words[1]
        # White space beyond ASCII, as U+00A0, is left joined with the space after it.
        two, three = data[np.maximum(cuts - 2, 0)], data[np.maximum(cuts - 3, 0)]
        cuts = cuts[(two != 0xC2) & ~(np.isin(three, (0xE1, 0xE2, 0xE3)) & np.isin(two, (0x80, 0x81, 0x9A)))]
        added = np.array([m.span() for m in self.added_pattern.finditer(data)], np.int64).reshape(-1)
        starts = np.sort(np.concatenate([block.starts[:-1], cuts, text_ends, added]))
        starts = starts[np.concatenate([[True], starts[1:] != starts[:-1]])]
        ends = np.append(starts[1:], len(data))
        hashes = block.hashes(starts, ends)
        if self.known.count + len(hashes) > self.known.capacity:
            self._forget(len(hashes))
        parts = self.known.get(hashes)
        parts[np.searchsorted(starts, text_ends)] = 0
        new = np.flatnonzero(parts < 0)
        if len(new):
            _, first = np.unique(hashes[new], return_index=True)
            self._learn(data, starts[new[first]], ends[new[first]], hashes[new[first]])
            parts[new] = self.known.get(hashes[new])
        lengths = (self.starts[1:] - self.starts[:-1])[parts]
        before = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.repeat(self.starts[parts] - before[:-1], lengths) + np.arange(before[-1])]
        return ids, before[np.searchsorted(starts, block.starts)]

    def _learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> None:
        """Tokenise new parts in one go, and tell their ids apart by the bytes that tokens stand for."""
        texts = [data[a:b].tobytes().decode() for a, b in zip(starts, ends, strict=True)]
        alone = [i for i, t in enumerate(texts) if t[-1] in WHITE_SPACE or t in self.added]
        joined = [i for i, t in enumerate(texts) if t[-1] not in WHITE_SPACE and t not in self.added]
        # A part without leading white space gets a line feed, always a token of its own here.
        feeds = ["" if texts[i][0] in WHITE_SPACE else "\n" for i in joined]
        fed = np.array([len(f) for f in feeds], np.int64)
        ids = np.array(self.tokenizer.encode_ordinary("".join(f + texts[i] for i, f in zip(joined, feeds, strict=True))), np.uint32)
        sizes = np.array([ends[i] - starts[i] for i in joined], np.int64) + fed
        bounds = np.searchsorted(np.cumsum(self.token_bytes[ids]), np.cumsum(sizes)) + 1
        firsts = np.concatenate([[0], bounds[:-1]]) if len(bounds) else bounds
        own = np.ones(len(ids), bool)
        own[firsts[fed > 0]] = False
        lengths = bounds - firsts - fed
        rest = [[self.added[texts[i]]] if texts[i] in self.added else self.tokenizer.encode_ordinary(texts[i]) for i in alone]
        self.known.add(hashes[joined + alone], len(self.starts) - 1)
        self.ids = np.concatenate([self.ids, ids[own], *(np.array(r, np.uint32) for r in rest)])
        lengths = np.concatenate([lengths, np.array([len(r) for r in rest], np.int64)])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths)])
