"""Sorting suffixes eight bytes at a time.

Eight bytes read as one number sort like the bytes themselves. A round sorts
all suffixes by such a number inside their groups and splits the groups where
it differs; only suffixes that are still equal take part in the next round. So the
work grows with the number of suffixes, also when very many of them are alike.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
WORD_BYTES = 8
_powers: list[tuple[np.ndarray, np.ndarray]] = []


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64, for texts of up to ``size`` bytes."""
    if not _powers or len(_powers[0][0]) < size:
        def table(factor: int) -> np.ndarray:
            steps = np.full(1 << (size - 1).bit_length(), factor, np.uint64)
            steps[0] = 1
            return np.multiply.accumulate(steps)

        _powers[:] = [(table(BASE), table(pow(BASE, -1, 1 << 64)))]
    return _powers[0]


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Polynomial hashes of all substrings of one size, by start."""
    forward, back = powers(len(data) + 1)
    prefix = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * forward[:len(data)], out=prefix[1:])
    return (prefix[size:] - prefix[:-size]) * back[:len(prefix) - size]


def equal_suffixes(data: np.ndarray, starts: np.ndarray, first: np.ndarray, end: np.ndarray, size: int
                   ) -> tuple[np.ndarray, np.ndarray]:
    """Order suffixes by their first ``size`` bytes (eight or more) inside each group.

    ``first`` and ``end`` bound the group that each position belongs to. Returns
    positions of ``starts``, and for each place whether its suffix equals the one before.
    """
    words = np.lib.stride_tricks.sliding_window_view(data, WORD_BYTES)
    order = np.arange(len(starts))
    new = order == first
    group = first.copy()
    slots = np.flatnonzero(end - first > 1)
    for at in [*range(0, size - WORD_BYTES, WORD_BYTES), size - WORD_BYTES]:
        if not len(slots):
            break
        word = words[starts[order[slots]] + at].view(">u8")[:, 0].astype(np.uint64)
        sorted_ = np.lexsort((word, group[slots]))
        order[slots], word = order[slots][sorted_], word[sorted_]
        new[slots[1:]] |= word[1:] != word[:-1]
        begins = new[slots]
        group[slots] = slots[np.flatnonzero(begins)][np.cumsum(begins) - 1]
        slots = slots[~(begins & np.append(begins[1:], True))]
    return order, ~new
