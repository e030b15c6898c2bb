"""A memory-mapped string lookup table that uses binary search over sorted 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def serialize_digest_array(table: pa.Table) -> bytes:
    """Serialize a table with ``key`` and ``string`` columns as an Arrow IPC file, sorted by key."""
    sink = pa.BufferOutputStream()
    columns = [column.combine_chunks() for column in table.sort_by("key").columns]
    with pa.ipc.new_file(sink, table.schema) as writer:
        writer.write_batch(pa.record_batch(columns, schema=table.schema))
    return sink.getvalue().to_pybytes()


class DigestArray:
    """A memory-mapped reader for the output of ``serialize_digest_array``.

    Reads are zero-copy. Pages are loaded on demand and shared by all workers on the same host.
    """

    def __init__(self, path: str) -> None:
        self.rows = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
        self._keys = self.rows["key"].to_numpy()

    def find(self, keys: np.ndarray, strings: pa.Array) -> np.ndarray:
        """Return each string's row index or -1, comparing strings to resolve hash collisions."""
        cursor, end = (
            np.searchsorted(self._keys, keys, side) for side in ("left", "right")
        )
        row_indices = np.full(len(keys), -1)
        pending = np.flatnonzero(cursor < end)
        while len(pending):
            is_match = pc.equal(
                self.rows["string"].take(cursor[pending]), strings.take(pending)
            )
            matched = pending[is_match.to_numpy(zero_copy_only=False)]
            row_indices[matched] = cursor[matched]
            cursor[pending] += 1
            pending = pending[
                (row_indices[pending] < 0) & (cursor[pending] < end[pending])
            ]
        return row_indices
