"""Split texts into pre-tokens, the units within which BPE merges are applied."""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from mazorca.llm.ragged import sizes_to_offsets

# Split pattern for byte-level tokenizers: contractions, letters, digits, other symbols, whitespace.
PRETOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Code points that became letters or digits after Unicode 16. The regex package recognizes them,
# but the reference tokenizer libraries do not, and split them off like punctuation.
_POST_UNICODE_16_RANGES = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24
    1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_POST_UNICODE_16_CLASS = regex.sub(
    r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _POST_UNICODE_16_RANGES
)

# Vocabularies are broadcast to every executor. The largest published ones are about half this size.
MAX_VOCABULARY_BYTES = 64 << 20


@dataclass(frozen=True)
class Pretokens:
    """Dictionary-encoded pre-tokens for a batch of texts.

    Text ``t`` consists of ``distinct[i]`` for ``i`` in ``sequence[offsets[t] : offsets[t + 1]]``.
    """

    distinct: pa.Array
    sequence: np.ndarray
    offsets: np.ndarray


def make_splitter(pattern: str, texts: pa.Array) -> Callable[[str], list[str]]:
    """Return a ``findall`` function that splits any of ``texts`` using Unicode 16 classes."""
    if pc.any(pc.match_substring_regex(texts, f"[{_POST_UNICODE_16_CLASS}]")).as_py():
        compat_pattern = regex.sub(
            r"\\p\{[LN][a-z]?\}", rf"[\g<0>--[{_POST_UNICODE_16_CLASS}]]", pattern
        )
        return regex.compile(compat_pattern, regex.VERSION1).findall
    return regex.compile(pattern).findall


def pretokenize(texts: pa.Array, split: Callable[[str], list[str]]) -> Pretokens:
    """Split non-null texts into pre-tokens, materializing Python strings one text at a time."""
    split_texts = (split(text.as_py()) for text in texts)
    chunks = [pa.array(pieces, pa.large_string()) for pieces in split_texts]
    encoded = (
        pa.chunked_array(chunks, pa.large_string()).combine_chunks().dictionary_encode()
    )
    counts = np.fromiter(map(len, chunks), np.int64, len(chunks))
    distinct = encoded.dictionary.cast(pa.large_binary())
    return Pretokens(distinct, encoded.indices.to_numpy(), sizes_to_offsets(counts))


def read_vocabulary(file: str | Path) -> bytes:
    """Read a tokenizer file as bytes. A bare filename is resolved against ``$TOKENIZER_DIR``."""
    path = Path(file)
    if path.name == str(file):
        path = Path(os.environ.get("TOKENIZER_DIR", ""), file)
    if path.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(
            f"{path} has over {MAX_VOCABULARY_BYTES} bytes, too many for a vocabulary"
        )
    return path.read_bytes()
