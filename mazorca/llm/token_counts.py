"""Count byte-level BPE tokens without materializing a token list per text.

The distinct pre-tokens of a batch are stored in a single ragged array of symbols. Each iteration
merges the lowest-ranked pair of every sequence in a few vectorized operations. A sequence with no
merges left is removed from the active set, and its length is its token count.

A sequence needs one iteration per distinct merge. Pre-tokens are therefore first split between any
two bytes that no merge can join, which shortens very long sequences without changing the counts.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from mazorca.llm.pretokens import (
    PRETOKEN_PATTERN,
    pretokenize,
    read_vocabulary,
    make_splitter,
)
from mazorca.llm.ragged import (
    flatten_to_bytes,
    sizes_to_offsets,
    concat_ranges,
    find_run_boundaries,
    segment_sums,
)
from mazorca.llm.tasks import make_batched_udf, sanitize_text

_NO_MERGE = np.iinfo(np.int32).max

# Bytes that map to themselves in byte-level vocabularies. The rest map to U+0100 onwards.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def count_tokens(
    docs: DataFrame, tokenizer_file: str | Path, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the token count of each text under a byte-level BPE ``tokenizer.json``.

    No BOS or EOS token is added and nothing is truncated. A special token that appears literally
    in a text counts as one token. A null or empty text has 0 tokens. Does not shuffle.
    """
    spark = docs.sparkSession
    broadcast_merges = spark.sparkContext.broadcast(
        MergeTable.from_file(tokenizer_file)
    )

    def token_count(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_merges.value.count(texts))

    count_udf = make_batched_udf(spark, token_count, "long")
    return docs.withColumn("n_tokens", count_udf(sanitize_text(text_col)))


@dataclass(frozen=True)
class MergeTable:
    """BPE merge rules: rank ``r`` merges the two symbols packed in ``pairs[r]`` into ``merged[r]``.

    ``joinable[a, b]`` is true if any merge joins a symbol ending in byte ``a`` to one starting
    with byte ``b``.
    """

    byte_symbols: np.ndarray
    joinable: np.ndarray
    pairs: pd.Index
    merged: np.ndarray
    added_tokens: regex.Pattern

    @classmethod
    def from_file(cls, file: str | Path) -> MergeTable:
        """Read a ``tokenizer.json``; any but a plain byte-level BPE is refused."""
        config = json.loads(read_vocabulary(file))
        if not _is_plain_byte_level(config):
            raise ValueError(f"{file} is not a plain byte-level BPE tokenizer")
        vocab = config["model"]["vocab"]
        merge_pairs = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        merges = [
            (vocab[left], vocab[right], vocab[left + right])
            for left, right in merge_pairs
        ]
        left, right, merged = np.array(merges, np.int32).reshape(-1, 3).T

        # Merging all occurrences of a pair at once is equivalent to merging them sequentially only
        # if every symbol is created before it is used.
        ranks = np.arange(len(merged))
        creation_rank = np.full(max(vocab.values()) + 1, -1)
        creation_rank[merged] = ranks
        if (np.maximum(creation_rank[left], creation_rank[right]) > ranks).any():
            raise ValueError(f"{file} uses a symbol before the merge that makes it")

        unprintable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
        alphabet = [
            chr(b if b in _PRINTABLE_BYTES else 0x100 + unprintable.index(b))
            for b in range(256)
        ]
        boundary_pairs = {prefix[-1] + suffix[0] for prefix, suffix in merge_pairs}
        added_tokens = sorted(
            (t["content"] for t in config["added_tokens"]), key=len, reverse=True
        )
        return cls(
            np.array([vocab[char] for char in alphabet], np.int32),
            np.array([[a + b in boundary_pairs for b in alphabet] for a in alphabet]),
            pd.Index(_pack_pair(left, right)),
            merged.copy(),
            regex.compile("|".join(map(regex.escape, added_tokens)) or "(?!)"),
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        splitter = make_splitter(PRETOKEN_PATTERN, texts)

        def split(text: str) -> list[str]:
            first, *rest = self.added_tokens.split(text)
            pieces = splitter(first)
            for part in rest:
                # Replace each added token with a one-byte placeholder, which is also one token.
                pieces += [" ", *splitter(part)]
            return pieces

        pretokens = pretokenize(texts, split)
        return segment_sums(
            self._lengths(pretokens.distinct)[pretokens.sequence], pretokens.offsets
        )

    def _lengths(self, pretokens: pa.Array) -> np.ndarray:
        content, offsets = flatten_to_bytes(pretokens)
        data = np.frombuffer(content, np.uint8)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joinable[data[:-1], data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        token_counts = self._survivors(self.byte_symbols[data], np.diff(boundaries))
        return segment_sums(token_counts, np.searchsorted(boundaries, offsets))

    def _survivors(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        # ranks[i] is the rank of the pair that begins at symbol i.
        ranks = self._rank(symbols, np.roll(symbols, -1))
        active = np.arange(len(lengths))
        while len(active):
            sizes = lengths[active]
            offsets = sizes_to_offsets(sizes)
            ranks[offsets[1:] - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            target_ranks = np.repeat(min_ranks, sizes)
            keep_mask = target_ranks != _NO_MERGE
            positions = _drop_overlapping_merges(
                np.flatnonzero(keep_mask & (ranks == target_ranks))
            )

            symbols[positions] = self.merged[ranks[positions]]
            ranks[positions] = -1
            keep_mask[positions + 1] = False
            lengths[active] -= np.diff(np.searchsorted(positions, offsets))
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            active = active[min_ranks != _NO_MERGE]

            merged_positions = np.flatnonzero(ranks < 0)
            for stale in (merged_positions - 1, merged_positions):
                ranks[stale] = self._rank(
                    symbols[stale], symbols.take(stale + 1, mode="wrap")
                )
        return lengths

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self.pairs.get_indexer(_pack_pair(left, right)).astype(np.int32)
        return np.where(ranks < 0, _NO_MERGE, ranks)


def _pack_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) * _NO_MERGE + right


def _drop_overlapping_merges(positions: np.ndarray) -> np.ndarray:
    # In "aaaaa" the pair "aa" occurs at 0, 1, 2 and 3, but is merged only at 0 and 2.
    run_bounds = find_run_boundaries(positions - np.arange(len(positions)))
    return positions[concat_ranges(0, np.diff(run_bounds)) % 2 == 0]


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (config.get("normalizer") or pre_tokenizer.get("add_prefix_space"))
        and not any(map(model.get, model_options))
        and not any(
            t.get(option) for t in config["added_tokens"] for option in token_options
        )
    )
