"""Static binary-fuse filters: about nine bits a key, no key missed, one other in 256 let through.

A key has three slots in three neighbouring segments of a table of bytes; their exclusive or is
the key's fingerprint. Keys are placed in reverse of the order in which they can be peeled off,
one slot that no other key left uses at a time.
"""

from __future__ import annotations

import math
from itertools import count

import numpy as np

_HEAD = np.dtype([("seed", "<u8"), ("length", "<u4"), ("segments", "<u4")])


def _hash(keys: np.ndarray, seed: int) -> np.ndarray:
    h = keys + np.uint64(seed * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):  # a mixer for 64-bit numbers
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    return h ^ (h >> np.uint64(33))


def _slots(h: np.ndarray, length: int, segments: int) -> np.ndarray:
    first = (h >> np.uint64(32)) * np.uint64(length * segments) >> np.uint64(32)
    inside = np.uint64(length - 1)
    second = (first + np.uint64(length)) ^ (h >> np.uint64(18) & inside)
    return np.stack([first, second, (first + np.uint64(2 * length)) ^ (h & inside)], axis=1).astype(np.int64)


def _peel(slots: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Rounds of (keys, the slot each has to itself), or None where some keys block each other."""
    users = np.bincount(slots.ravel(), minlength=size)
    total = np.zeros(size, np.int64)  # the sum of a slot's keys: with one left, that key
    np.add.at(total, slots.ravel(), np.repeat(np.arange(len(slots)), 3))
    rounds, left, single = [], len(slots), np.flatnonzero(users == 1)
    while len(single):
        keys, at = np.unique(total[single], return_index=True)
        rounds.append((keys, single[at]))
        left -= len(keys)
        touched = slots[keys].ravel()
        np.subtract.at(users, touched, 1)
        np.subtract.at(total, touched, np.repeat(keys, 3))
        single = np.unique(touched[users[touched] == 1])
    return None if left else rounds


def build(keys: np.ndarray) -> bytes:
    """A filter that holds ``keys`` (64-bit whole numbers, repeats allowed)."""
    keys = np.unique(np.asarray(keys).astype(np.uint64))
    n = max(2, len(keys))
    length = 1 << int(math.log(n) / math.log(3.33) + 2.25)
    slack = max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n))
    segments = max(1, math.ceil(n * slack / length) - 2)
    for seed in count():
        h = _hash(keys, seed)
        slots = _slots(h, length, segments)
        rounds = _peel(slots, (segments + 2) * length)
        if rounds is not None:
            break
    table = np.zeros((segments + 2) * length, np.uint8)
    marks = h.astype(np.uint8)
    for own, at in reversed(rounds):
        table[at] = marks[own] ^ np.bitwise_xor.reduce(table[slots[own]], axis=1)
    return np.array([(seed, length, segments)], _HEAD).tobytes() + table.tobytes()


def contains(stored: bytes, keys: np.ndarray) -> np.ndarray:
    """For each key whether the filter holds it; true for one in 256 that it doesn't."""
    seed, length, segments = np.frombuffer(stored, _HEAD, 1)[0].tolist()
    table = np.frombuffer(stored, np.uint8, offset=_HEAD.itemsize)
    h = _hash(np.asarray(keys).astype(np.uint64), seed)
    return np.bitwise_xor.reduce(table[_slots(h, length, segments)], axis=1) == h.astype(np.uint8)
