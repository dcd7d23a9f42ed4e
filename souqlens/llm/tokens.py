"""Token ids of whole texts from a byte-level BPE file, with a memory of words seen before.

A byte-level vocabulary splits text before white space that follows other
characters, so a text can be encoded piece by piece: white space with the
characters after it. Most pieces recur and are looked up; only new ones are
encoded.
"""

from __future__ import annotations

import json

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from souqlens.llm.textarrays import IS_SPACE, hash_ranges

#: The memory has a fixed number of places; a new piece replaces the one in its place.
PLACE_BITS = 21
#: Ids kept for remembered pieces before the memory starts afresh.
MAX_IDS = 1 << 23

#: How byte-level vocabularies split text into the parts that are merged on their own.
PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: printable ones for themselves."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Encoder:
    """Encodes slices of texts as the ``tokenizers`` library does with the byte-level BPE file ``path``.

    Ids must follow the order of merges, as in such vocabularies. Pieces that
    hold a special token's string go through the library itself.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.special = [t["content"].encode() for t in spec.get("added_tokens", ())]
        byte = _byte_characters()
        ranks = {bytes(byte[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t.encode() not in self.special}
        self.merges = tiktoken.Encoding("pieces", pat_str=PARTS, mergeable_ranks=ranks, special_tokens={})
        self.width = np.zeros(max(ranks.values()) + 1, np.int64)
        self.width[list(ranks.values())] = [len(t) for t in ranks]
        self.hashes = np.zeros(1 << PLACE_BITS, np.uint64)
        self.starts = np.zeros(1 << PLACE_BITS, np.int64)
        self.lengths = np.zeros(1 << PLACE_BITS, np.int32)
        self.pool, self.used = np.zeros(MAX_IDS, np.uint32), 0

    def encode_slice(self, data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows one after another, and the bounds of each row in them."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(rows), np.int64)
        cuts = _cuts(data)
        cuts[rows[:-1][rows[:-1] < len(data)]] = True
        begin = np.flatnonzero(cuts)
        end = np.append(begin[1:], len(data))
        h = hash_ranges(data, begin, end)
        if self.used > MAX_IDS // 2:
            self.hashes[:], self.used = 0, 0
        place = (h >> np.uint64(64 - PLACE_BITS)).astype(np.int64)
        starts, lengths = self.starts[place], self.lengths[place].astype(np.int64)
        new = np.flatnonzero(self.hashes[place] != h)
        if len(new):
            _, first, which = np.unique(h[new], return_index=True, return_inverse=True)
            one = new[first]
            at, n = self._learn(data, begin[one], end[one])
            starts[new], lengths[new] = at[which], n[which]
            self.hashes[place[one]], self.starts[place[one]], self.lengths[place[one]] = h[one], at, n
            # Of two new pieces with one place the last is remembered; its numbers were written last too.
        total = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.pool[np.repeat(starts - total[:-1], lengths) + np.arange(total[-1])]
        return ids, total[np.searchsorted(begin, rows)]

    def _learn(self, data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode pieces into the pool; their starts there and their numbers of ids."""
        # Pieces that start with white space and end with another character keep their bounds when joined.
        plain = IS_SPACE[data[begin]] & ~IS_SPACE[data[end - 1]] & ~_may_end_in_space(data, end)
        for token in self.special:
            if token in data.tobytes():
                plain &= [token not in data[s:e].tobytes() for s, e in zip(begin, end)]
        size = end - begin
        lengths = np.zeros(len(begin), np.int64)
        joined = np.cumsum(size[plain])
        text = data[np.repeat(begin[plain] - joined + size[plain], size[plain]) + np.arange(joined[-1] if len(joined) else 0)]
        ids = np.array(self.merges.encode_ordinary(text.tobytes().decode("utf-8", "replace")), np.uint32)
        lengths[plain] = np.diff(np.searchsorted(np.cumsum(self.width[ids]), joined) + 1, prepend=0) if len(joined) else 0
        others = [data[s:e].tobytes().decode("utf-8", "replace") for s, e in zip(begin[~plain], end[~plain])]
        coded = [x.ids for x in self.tokenizer.encode_batch(others, add_special_tokens=False)]
        lengths[~plain] = [len(x) for x in coded]
        ids = np.concatenate([ids, np.array([i for x in coded for i in x], np.uint32)])
        order = np.argsort(~plain, kind="stable")
        starts = np.zeros(len(begin), np.int64)
        starts[order] = np.concatenate([[0], np.cumsum(lengths[order])[:-1]]) + self.used
        if self.used + len(ids) > len(self.pool):  # one text of many megabytes
            self.pool = np.concatenate([self.pool, np.zeros(self.used + len(ids), np.uint32)])
        self.pool[self.used : self.used + len(ids)] = ids
        self.used += len(ids)
        return starts, lengths


def _may_end_in_space(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether the character before each end may be white space beyond ASCII."""
    b2, b3 = data[np.maximum(ends - 2, 0)], data[np.maximum(ends - 3, 0)]
    return (b2 == 0xC2) | np.isin(b3, (0xE1, 0xE2, 0xE3)) & np.isin(b2, (0x80, 0x81, 0x9A))


def _cuts(data: np.ndarray) -> np.ndarray:
    """Where ASCII white space follows a character that is no white space of any kind."""
    space = IS_SPACE[data]
    cuts = np.zeros(len(data), bool)
    cuts[1:] = space[1:] & ~space[:-1]
    at = np.flatnonzero(cuts)
    cuts[at[_may_end_in_space(data, at)]] = False
    return cuts
