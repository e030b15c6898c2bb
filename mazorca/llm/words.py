"""Split batches of texts into words and hash them, without creating a Python object per word."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mazorca.llm.ragged import flatten_to_bytes, sizes_to_offsets, concat_ranges

# Whitespace characters that separate words, for use inside a regex character class.
WHITE_SPACE_CHARS = r"\x20\x09-\x0D"

# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def build_translation_table(separators: str, lower_case: bool) -> bytes:
    """Build a byte table that maps ASCII separators to spaces and optionally lowercases A-Z."""
    table = re.sub(f"[{separators}]".encode(), b" ", bytes(range(256)))
    return table.lower() if lower_case else table


CASE_SENSITIVE_TABLE = build_translation_table(WHITE_SPACE_CHARS, lower_case=False)
LOWER_CASE_TABLE = build_translation_table(WHITE_SPACE_CHARS, lower_case=True)
# Every non-alphanumeric ASCII character is a separator.
ALPHANUMERIC_TABLE = build_translation_table(
    r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F", lower_case=True
)


class Words:
    """The words in a batch of texts, indexed consecutively from 0.

    Word ``i`` is ``lengths[i]`` bytes long and starts at offset ``starts[i]`` in ``data``. Text ``t``
    starts at offset ``text_offsets[t]`` and has ``counts[t]`` words, starting at word ``first[t]``.
    """

    def __init__(self, texts: pa.Array, rule: bytes) -> None:
        padded = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b" "
        )
        data, self.text_offsets = flatten_to_bytes(padded)
        self.data = data.translate(rule)
        self._inside = np.frombuffer(self.data, np.uint8) != ord(" ")
        bounds = np.flatnonzero(np.diff(self._inside, prepend=False))
        self.starts = bounds[::2].copy()
        self.lengths = bounds[1::2] - bounds[::2]
        self.first = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.first)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every ``width``-word window in a text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), concat_ranges(
            self.first[:-1], counts
        )

    def windows_or_whole(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the window count per text, and the first word index and width of each window.

        A text with at least one but fewer than ``width`` words yields a single shorter window.
        """
        widths = np.minimum(self.counts, width)
        counts = np.where(widths > 0, self.counts - widths + 1, 0)
        return counts, concat_ranges(self.first[:-1], counts), np.repeat(widths, counts)

    def window_hashes(
        self, first_words: np.ndarray, width: np.ndarray | int
    ) -> np.ndarray:
        """Return a 64-bit rolling hash of the ``width``-word window at each of ``first_words``."""
        powers = np.full(len(self.starts), _GAMMA, np.uint64).cumprod()
        inverses = np.full(
            len(self.starts), pow(_GAMMA, -1, 1 << 64), np.uint64
        ).cumprod()
        prefix_sums = np.concatenate(
            [np.zeros(1, np.uint64), (self.hashes * powers).cumsum()]
        )
        return mix64(
            (prefix_sums[first_words + width] - prefix_sums[first_words])
            * inverses[first_words]
        )

    def phrases(
        self, first_words: np.ndarray, width: np.ndarray | int
    ) -> Iterator[bytes]:
        """Return the space-joined window of ``width`` (>= 1) words at each of ``first_words``."""
        joined, offsets = self._joined
        spans = map(
            slice, offsets[first_words].data, (offsets[first_words + width] - 1).data
        )
        return map(joined.__getitem__, spans)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.lengths)

    @cached_property
    def _joined(self) -> tuple[bytes, np.ndarray]:
        keep_mask = self._inside.copy()
        keep_mask[1:] |= self._inside[:-1]
        return np.frombuffer(self.data, np.uint8)[
            keep_mask
        ].tobytes(), sizes_to_offsets(self.lengths + 1)


def hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each span: the sum of its mixed 8-byte lanes, keyed by position."""
    lane_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))

    def hash_lanes(offsets: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        lanes = lane_view[offsets] & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
        return mix64(lanes + bytes_left.astype(np.uint64) * np.uint64(_GAMMA))

    hashes = hash_lanes(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_lanes = (lengths[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, n_extra_lanes)
    lane_offsets = 8 * concat_ranges(1, n_extra_lanes)
    np.add.at(
        hashes,
        span_indices,
        hash_lanes(
            starts[span_indices] + lane_offsets, lengths[span_indices] - lane_offsets
        ),
    )
    return hashes


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply the SplitMix64 mixer to uint64 values. Each seed gives a different bijection."""
    mixed = values + np.uint64((seed + 1) * _GAMMA % (1 << 64))
    for shift, multiplier in ((30, _MIX_1), (27, _MIX_2)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed
