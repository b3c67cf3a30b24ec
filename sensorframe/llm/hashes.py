"""Lookup in sorted arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np

MIX = np.uint64(0x9E3779B97F4A7C15)  # odd, so multiplying by it keeps different values different
BITS = 18


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each wanted hash in the sorted keys, and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def first_places(keys: np.ndarray) -> np.ndarray:
    """For each value of the top BITS bits, the place of the first sorted key that has at least these."""
    return np.searchsorted(keys, np.arange(1 << BITS, dtype=np.uint64) << np.uint64(64 - BITS)).astype(np.int32)


def find_from(keys: np.ndarray, starts: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As ``find``, stepping on from the first place of the hash's top bits; hashes lie evenly, so steps are few."""
    if not len(keys):
        return find(keys, wanted)
    at = np.minimum(starts[(wanted >> np.uint64(64 - BITS)).astype(np.int64)], len(keys) - 1)
    here = keys[at]
    known = here == wanted
    late = np.flatnonzero(here < wanted)
    while len(late):
        late = late[at[late] < len(keys) - 1]
        at[late] += 1
        here = keys[at[late]]
        known[late] = here == wanted[late]
        late = late[here < wanted[late]]
    return at, known
