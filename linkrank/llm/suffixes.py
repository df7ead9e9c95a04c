"""Suffix arrays of byte strings in NumPy, sorted as deep as a repeat has to be long."""

from __future__ import annotations

import numpy as np


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as a number that sorts like them; zeros follow the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    packed = np.zeros(len(data), np.uint64)
    for k in range(8):
        packed = (packed << np.uint64(8)) | padded[k : len(data) + k]
    return packed


def suffix_array(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all suffixes sorted by at least their first ``depth`` bytes, and where these differ from the suffix before.

    Larsson-Sadakane refinement: suffixes equal in their first ``h`` bytes form a
    group, numbered by where it begins.  The groups of the suffixes ``h`` further on
    split it by the next ``h`` bytes, and suffixes alone in their group are not
    touched again.
    """
    n, h = len(data), 8
    first = eight_bytes(data)
    order = np.argsort(first, kind="stable")
    new = np.ones(n, bool)
    new[1:] = first[order[1:]] != first[order[:-1]]
    group = np.zeros(n + 2 * depth, np.int64)
    while True:
        begins = np.flatnonzero(new)
        group[order] = np.repeat(begins, np.diff(np.append(begins, n))) + 1
        alone = new & np.append(new[1:], True)
        if h >= depth or alone.all():
            return order, new
        slots = np.flatnonzero(~alone)
        members = order[slots]
        key = (group[members] << 32) | group[members + h]
        by_key = np.argsort(key, kind="stable")
        order[slots], key = members[by_key], key[by_key]
        changes = np.ones(len(slots), bool)
        changes[1:] = key[1:] != key[:-1]
        new[slots] = changes
        h *= 2


def common_prefixes(data: np.ndarray, order: np.ndarray, new: np.ndarray, cap: int, stretch: int = 1 << 18) -> np.ndarray:
    """Bytes each sorted suffix shares with the one before it, counted up to ``cap``.

    ``order`` and ``new`` come from ``suffix_array`` with a depth of ``cap`` or more, so
    suffixes that it left tied share them all.  The others are compared eight bytes at a
    time, a ``stretch`` of neighbours at once, until they differ.
    """
    words = np.concatenate((eight_bytes(data), np.zeros(cap + 16, np.uint64)))
    found = np.full(len(data), cap)
    found[:1] = 0  # nothing sorts before the first suffix
    for start in range(1, len(data), stretch):
        going = start + np.flatnonzero(new[start : start + stretch])
        for common in range(0, cap, 8):
            differ = words[order[going] + common] ^ words[order[going - 1] + common]
            part = np.flatnonzero(differ)
            equal = np.full(len(part), common)
            for k in range(1, 8):
                equal += differ[part] < np.uint64(1 << (64 - 8 * k))
            found[going[part]] = np.minimum(equal, cap)
            going = going[differ == 0]
            if not len(going):
                break
    return found
