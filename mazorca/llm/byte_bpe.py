"""Byte-level BPE encoding and decoding using a vocabulary file of ranked tokens.

Encoding has two paths. Common pre-tokens are already in the vocabulary and are looked up a batch at
a time with a minimal perfect hash. The rest are merged from their bytes using a linked list and a
min-heap of candidate pairs, so even a very long pre-token takes only O(n log n) time.
"""

from __future__ import annotations

import base64
from array import array
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from mazorca.llm.perfect_hash import PerfectHash
from mazorca.llm.pretokens import (
    PRETOKEN_PATTERN,
    pretokenize,
    read_vocabulary,
    make_splitter,
)
from mazorca.llm.ragged import sizes_to_offsets, concat_ranges
from mazorca.llm.tasks import make_batched_udf, sanitize_text

# Limits of the per-worker merge cache: number of entries, and pre-token length in bytes.
_REMEMBERED, _REMEMBERED_BYTES = 400_000, 32


def encode_texts(docs: DataFrame, codec: ByteBpe, text_col: str = "text") -> DataFrame:
    """Add ``token_ids``, which is empty for null or empty text. There are no special tokens."""
    codec_bc = docs.sparkSession.sparkContext.broadcast(codec)

    def encode(texts: pa.Array) -> pa.Array:
        return codec_bc.value.encode(texts)

    encode_udf = make_batched_udf(docs.sparkSession, encode, "array<int>")
    return docs.withColumn("token_ids", encode_udf(sanitize_text(text_col)))


def decode_tokens(
    df: DataFrame, codec: ByteBpe, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a binary ``decoded`` column, which is not necessarily valid UTF-8.

    The result is null if the list is null or contains a null or unknown id.
    """
    codec_bc = df.sparkSession.sparkContext.broadcast(codec)

    def decode(ids: pa.Array) -> pa.Array:
        return codec_bc.value.decode(ids)

    decode_udf = make_batched_udf(df.sparkSession, decode, "binary")
    return df.withColumn("decoded", decode_udf(token_ids_col))


def encode_and_decode(
    docs: DataFrame, codec: ByteBpe, text_col: str = "text"
) -> DataFrame:
    """Run the equivalent of ``encode_texts`` then ``decode_tokens`` in a single Python UDF."""
    codec_bc = docs.sparkSession.sparkContext.broadcast(codec)

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = codec_bc.value.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, codec_bc.value.decode(ids)], ["ids", "decoded"]
        )

    result_type = "struct<ids: array<int>, decoded: binary>"
    result = make_batched_udf(docs.sparkSession, round_trip, result_type)(
        sanitize_text(text_col)
    )
    return docs.withColumns({"token_ids": result["ids"], "decoded": result["decoded"]})


class ByteBpe:
    """A byte-level BPE tokenizer in which a token's rank is both its id and its merge priority."""

    def __init__(
        self, ranks: dict[bytes, int], pattern: str = PRETOKEN_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must have a token for every byte")
        self._ranks = ranks
        self._pattern = pattern
        self._tokens = pa.array(list(ranks), pa.large_binary())
        self._ids = np.fromiter(ranks.values(), np.int32)
        self._whole_tokens = PerfectHash(self._tokens)
        self._remembered: dict[bytes, bytes] = {}

    @classmethod
    def from_file(cls, file: str | Path, pattern: str = PRETOKEN_PATTERN) -> ByteBpe:
        """Load a ``.tiktoken`` file, which has one Base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, read_vocabulary(file).splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        pretokens = pretokenize(texts, make_splitter(self._pattern, texts))
        indices = self._whole_tokens.find(pretokens.distinct)
        misses = np.flatnonzero(indices < 0)
        pieces = pretokens.distinct.take(misses).to_numpy(zero_copy_only=False)
        merged = [self._remembered.get(piece) or self._merge(piece) for piece in pieces]

        # Distinct pre-token i encodes to ids[starts[i] : starts[i] + sizes[i]].
        ids = np.concatenate(
            [self._ids[indices], np.frombuffer(b"".join(merged), np.int32)]
        )
        starts = np.arange(len(indices))
        sizes = np.ones(len(indices), np.int64)
        sizes[misses] = (
            np.fromiter(map(len, merged), np.int64, len(merged)) // ids.itemsize
        )
        starts[misses] = len(indices) + sizes_to_offsets(sizes[misses])[:-1]

        starts = starts[pretokens.sequence]
        sizes = sizes[pretokens.sequence]
        offsets = pa.array(sizes_to_offsets(sizes)[pretokens.offsets], pa.int32())
        return pa.ListArray.from_arrays(offsets, ids[concat_ranges(starts, sizes)])

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        tokens = self._tokens.take(pc.index_in(ids.flatten(), pa.array(self._ids)))
        offsets = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        token_lists = pa.LargeListArray.from_arrays(offsets, tokens, mask=ids.is_null())
        return pc.binary_join(token_lists, pa.scalar(b"", pa.large_binary())).cast(
            pa.binary()
        )

    def _merge(self, piece: bytes) -> bytes:
        # Segments form a linked list: the one at byte i ends at ends[i], and its predecessor starts
        # at prev[i]. Each heap entry is a candidate merge covering piece[start:end].
        get_rank, size = self._ranks.get, len(piece)
        ends = [*range(1, size + 1), 0]
        prev = list(range(-1, size))
        pairs = ((get_rank(piece[i : i + 2]), i, i + 2) for i in range(size - 1))
        heap = [pair for pair in pairs if pair[0] is not None]
        heapify(heap)
        while heap:
            _, start, end = heappop(heap)
            middle = ends[start]
            if not middle or ends[middle] != end:
                continue
            ends[start], ends[middle], prev[end] = end, 0, start
            if start and (rank := get_rank(piece[prev[start] : end])) is not None:
                heappush(heap, (rank, prev[start], end))
            if end < size and (rank := get_rank(piece[start : ends[end]])) is not None:
                heappush(heap, (rank, start, ends[end]))

        ids = array(
            "i", [get_rank(piece[i:end]) for i, end in enumerate(ends) if end]
        ).tobytes()
        if size <= _REMEMBERED_BYTES:
            if len(self._remembered) >= _REMEMBERED:
                self._remembered.clear()
            self._remembered[piece] = ids
        return ids
