"""A minimal perfect hash over byte strings (Limasset, Rizk, Chikhi and Peterlongo, 2017)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mazorca.llm.ragged import flatten_to_bytes, sizes_to_offsets
from mazorca.llm.words import hash_spans, mix64

_BITS_PER_KEY = 4


class PerfectHash:
    """Maps n distinct keys one-to-one onto the slots ``0 .. n - 1``.

    Each level is a bitmap. A key that hashes to a bit without collision sets it, and colliding keys
    are retried at the next level. A key's slot is its bit's rank: the number of set bits before it.
    """

    def __init__(self, keys: pa.Array) -> None:
        self._keys = keys
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        pending = hashes = _hash_keys(keys)
        if len(np.unique(hashes)) < len(hashes):
            raise ValueError("the keys of a perfect hash must be distinct")
        while len(pending):
            n_bits = 64 * (_BITS_PER_KEY * len(pending) // 64 + 1)
            bits = _bit_positions(pending, len(self._levels), n_bits)
            is_unique = np.bincount(bits, minlength=n_bits) == 1
            bitmap = np.packbits(is_unique, bitorder="little").view("<u8")
            word_ranks = (
                len(hashes) - len(pending) + sizes_to_offsets(np.bitwise_count(bitmap))
            )
            self._levels.append((bitmap, word_ranks))
            pending = pending[~is_unique[bits]]
        self._key_in_slot = np.argsort(self.slots(keys))

    def slots(self, values: pa.Array) -> np.ndarray:
        """Return each value's slot. A value that is not a key gets an arbitrary slot or -1."""
        hashes = _hash_keys(values)
        slots = np.full(len(values), -1)
        pending = np.arange(len(values))
        for level, (bitmap, word_ranks) in enumerate(self._levels):
            bits = _bit_positions(hashes[pending], level, 64 * len(bitmap))
            low_bits = bitmap[bits >> 6] << (63 - bits % 64).astype(np.uint64)
            hit = low_bits >> 63 == 1
            slots[pending[hit]] = (
                word_ranks[bits[hit] >> 6] + np.bitwise_count(low_bits[hit]) - 1
            )
            pending = pending[~hit]
        return slots

    def find(self, values: pa.Array) -> np.ndarray:
        """Return each value's index in the keys, verified byte for byte, or -1 if it is absent."""
        positions = self._key_in_slot[self.slots(values)]
        is_match = pc.equal(self._keys.take(positions), values)
        return np.where(is_match.to_numpy(zero_copy_only=False), positions, -1)


def _hash_keys(values: pa.Array) -> np.ndarray:
    data, offsets = flatten_to_bytes(values)
    return hash_spans(data, offsets[:-1], np.diff(offsets))


def _bit_positions(hashes: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    return (mix64(hashes, level) % n_bits).astype(np.int64)
