"""A size-bounded Bloom filter for pre-filtering one side of a join before the shuffle."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, shiftrightunsigned

# Capped at 32 MB. Past a few million keys, false positives rise; false negatives never occur.
_BITS_PER_KEY, _MOST_BITS = 64, 1 << 28
_SHIFTS = (0, 18, 36)


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set of well-mixed 64-bit hashes, with no false negatives."""

    bitmap: np.ndarray

    @classmethod
    def build(cls, rows: DataFrame, column: str, n_rows: int) -> BloomFilter:
        """Build a filter from a column of longs. Only the bitmap is collected to the driver."""
        n_bits = min(_BITS_PER_KEY << n_rows.bit_length(), _MOST_BITS)
        indices = (
            shiftrightunsigned(column, shift).bitwiseAND(n_bits - 1)
            for shift in _SHIFTS
        )
        bits = rows.select(explode(array(*indices)).alias("bit"))
        by_word = bits.groupBy(expr("bit div 64 AS word"))
        word_masks = by_word.agg(
            expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits")
        ).toArrow()
        words = np.zeros(n_bits // 64, "<i8")
        words[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
        return cls(words.view(np.uint8))

    def select(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the unsigned hashes that the filter might contain."""
        candidates = np.arange(len(hashes))
        for shift in _SHIFTS:
            bits = (hashes[candidates] >> shift & 8 * len(self.bitmap) - 1).view(
                np.int64
            )
            candidates = candidates[self.bitmap[bits >> 3] >> (bits & 7) & 1 == 1]
        return candidates
