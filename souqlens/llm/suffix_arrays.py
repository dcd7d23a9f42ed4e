"""Suffix arrays by induced sorting, and common prefixes in text order, on numpy arrays."""

from __future__ import annotations

import numpy as np


def suffix_types(text: np.ndarray) -> np.ndarray:
    """True where a suffix is smaller than the next one; the last suffix counts as larger than the empty one."""
    n = len(text)
    up = np.zeros(n, bool)
    up[:-1] = text[:-1] < text[1:]
    changes = np.ones(n, bool)
    changes[:-1] = text[:-1] != text[1:]
    # Within a run of equal bytes the end of the run decides.
    where = np.where(changes, np.arange(n), n)
    return up[np.minimum.accumulate(where[::-1])[::-1]]


def _dealt(parts: dict[int, list[np.ndarray]], text: np.ndarray, found: np.ndarray) -> None:
    """Append ``found`` to the buckets of their bytes, keeping their order."""
    if not len(found):
        return
    byte = text[found]
    order = np.argsort(byte, kind="stable")
    edges = np.concatenate([[0], np.cumsum(np.bincount(byte, minlength=256))])
    found = found[order]
    for b in np.flatnonzero(np.diff(edges)):
        parts[b].append(found[edges[b] : edges[b + 1]])


def _joined(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate(parts) if parts else np.zeros(0, np.int64)


def induce(text: np.ndarray, rising: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, from ``leftmost``, the ordered rising suffixes that follow a falling one.

    Two scans over the buckets of first bytes: upwards, every suffix places
    the falling one before it; downwards, the rising one before it. A bucket
    is handled as a whole, once more for each repeat of its byte.
    """
    seeds: dict[int, list] = {b: [] for b in range(256)}
    falling: dict[int, list] = {b: [] for b in range(256)}
    climbing: dict[int, list] = {b: [] for b in range(256)}
    _dealt(seeds, text, leftmost)
    # The empty suffix is the smallest and places the last one.
    falling[int(text[-1])].append(np.array([len(text) - 1]))

    def before(found: np.ndarray, kind: bool) -> np.ndarray:
        found = found[found > 0] - 1
        return found[rising[found] == kind]

    whole: dict[int, np.ndarray] = {}
    for b in range(256):
        new = _joined(falling[b])
        own = [new]
        while len(new):
            new = before(new, False)
            new = new[text[new] == b]
            own.append(new)
        whole[b] = _joined(own)
        found = before(np.concatenate([whole[b], _joined(seeds[b])]), False)
        _dealt(falling, text, found[text[found] > b])
    out = []
    for b in range(255, -1, -1):
        # From here on, larger suffixes come first.
        new = _joined(climbing[b])
        own = [new]
        while len(new):
            new = before(new, True)
            new = new[text[new] == b]
            own.append(new)
        rest = whole[b][::-1]
        own = np.concatenate([_joined(own), rest])
        found = before(own, True)
        _dealt(climbing, text, found[text[found] < b])
        out.append(own)
    return np.concatenate(out)[::-1]


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Order of all suffixes of a byte array.

    Leftmost rising suffixes are ordered first: one induction sorts their
    substrings, which get numbers, and the shorter text of these numbers is
    sorted in turn, each step doubling how many of them are compared. A
    second induction places all other suffixes.
    """
    n = len(text)
    if n < 2:
        return np.arange(n)
    rising = suffix_types(text)
    is_left = np.zeros(n, bool)
    is_left[1:] = rising[1:] & ~rising[:-1]
    left = np.flatnonzero(is_left)
    if len(left):
        order = induce(text, rising, left)
        order = order[is_left[order]]
        number = np.zeros(n, np.int64)
        number[order] = np.cumsum(~_same_as_before(text, left, order))
        names = number[left]
        width = 1
        while (top := names.max()) < len(left):
            after = np.zeros(len(names), np.int64)
            after[:-width] = names[width:]
            pair = names * (top + 1) + after
            order = np.argsort(pair, kind="stable")
            new = np.ones(len(pair), np.int64)
            new[1:] = pair[order][1:] != pair[order][:-1]
            names[order] = np.cumsum(new)
            width *= 2
        left = left[np.argsort(names)]
    return induce(text, rising, left)


def _same_as_before(text: np.ndarray, left: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Whether each substring up to the next leftmost suffix equals the one before it in ``order``."""
    end = np.append(left[1:], len(text) - 1)
    length = end[np.searchsorted(left, order)] - order + 1
    same = np.zeros(len(order), bool)
    at = np.flatnonzero((length[1:] == length[:-1]) & (order[1:] + length[1:] < len(text)) & (order[:-1] + length[:-1] < len(text))) + 1
    step = 0
    while len(at):
        equal = text[order[at] + step] == text[order[at - 1] + step]
        at = at[equal]
        step += 1
        done = length[at] == step
        same[at[done]] = True
        at = at[~done]
    return same


def permuted_common_prefixes(text: np.ndarray, order: np.ndarray, fresh: np.ndarray, limit: int) -> np.ndarray:
    """For each text position, the common prefix of its suffix with the next smaller one, up to ``limit`` bytes.

    The value falls by one from a position to the next while the bytes before
    both suffixes agree, so only the others are compared. ``fresh`` positions
    are always compared; values are exact up to ``limit`` there.
    """
    n = len(text)
    smaller = np.full(n, -1)
    smaller[order[1:]] = order[:-1]
    padded = np.concatenate([text, np.zeros(limit + 16, np.uint8)])
    words = np.zeros(n + limit + 8, np.uint64)
    for i in range(8):
        words |= padded[i : i + len(words)].astype(np.uint64) << np.uint64(8 * i)
    at = np.arange(n)
    follows = np.zeros(n, bool)
    follows[1:] = (smaller[1:] > 0) & (text[:-1] == text[smaller[1:] - 1])
    follows[fresh] = False
    follows[0] = False
    own = np.flatnonzero(~follows)
    value = np.zeros(n, np.int64)
    live = own[smaller[own] >= 0]
    for step in range(0, limit, 8):
        differs = words[live + step] ^ words[smaller[live] + step]
        low = differs & (~differs + np.uint64(1))
        value[live] += np.where(differs == 0, 8, np.bitwise_count(low - np.uint64(1)) // 8)
        live = live[differs == 0]
    value = np.minimum(value, n - np.maximum(at, smaller))
    last = np.maximum.accumulate(np.where(follows, 0, at))
    return np.maximum(value[last] - (at - last), 0)
