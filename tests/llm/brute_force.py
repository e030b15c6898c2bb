"""Brute-force reference implementations of the operators, over lists of (id, text)."""

from __future__ import annotations

import base64
import hashlib
import os
import re
import string
from collections import Counter
from itertools import combinations
from pathlib import Path

import tiktoken
import xxhash
from tokenizers import Tokenizer

Texts = list[tuple[int | None, str | None]]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def word_ngrams(words: list[str], width: int) -> list[tuple[str, ...]]:
    return [tuple(words[pos : pos + width]) for pos in range(len(words) - width + 1)]


def text_measures(docs: Texts) -> list[tuple]:
    result = []
    for doc_id, text in docs:
        words = split_words(text)
        lines = [line for line in (text or "").split("\n") if split_words(line)]
        counts = Counter(ngrams := word_ngrams(words, 3))
        repeated_positions = {
            pos + i
            for pos, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for i in range(3)
        }
        n_symbols = sum(character in "#*$%&|<>" for character in text or "")
        measures = (
            len(words),
            sum(map(len, words)),
            n_symbols,
            len(lines) - len(set(lines)),
        )
        failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
        result.append((doc_id, *measures, len(repeated_positions), failed))
    return result


def repeated_passages(docs: Texts, width: int = 50) -> list[tuple]:
    ranked = [
        (float("inf") if i is None else i, i, split_words(text)) for i, text in docs
    ]
    min_rank: dict[tuple, float] = {}
    for rank, _, words in ranked:
        for ngram in word_ngrams(words, width):
            min_rank[ngram] = min(min_rank.get(ngram, rank), rank)
    result = []
    for rank, doc_id, words in ranked:
        starts = (
            pos
            for pos, ngram in enumerate(word_ngrams(words, width))
            if min_rank[ngram] < rank
        )
        removed = {pos + i for pos in starts for i in range(width)}
        deduplicated_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        result.append((doc_id, len(words), len(removed), sha256(deduplicated_text)))
    return result


def load_reference_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def token_counts(docs: Texts) -> list[tuple]:
    tokenizer = load_reference_tokenizer()
    encoded = tokenizer.encode_batch(
        [text or "" for _, text in docs], add_special_tokens=False
    )
    return [
        (doc_id, len((text or "").encode()), len(tokens), len(tokens) > 512)
        for (doc_id, text), tokens in zip(docs, encoded, strict=True)
    ]


def load_reference_encoding(
    name: str = "byte_bpe_multi_50k.tiktoken",
) -> tiktoken.Encoding:
    lines = Path(os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        name, pat_str=_PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def token_round_trip(docs: Texts) -> list[tuple]:
    encoded = load_reference_encoding().encode_ordinary_batch(
        [text or "" for _, text in docs]
    )
    return [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text or ""))
        for (doc_id, text), ids in zip(docs, encoded, strict=True)
    ]


def benchmark_overlap(docs: Texts, items: Texts, width: int = 10) -> list[tuple]:
    def tokenize(text: str | None) -> list[str]:
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
        )

    inverted_index: dict[tuple, set] = {}
    for item_id, text in items:
        if words := tokenize(text):
            for ngram in word_ngrams(words, min(width, len(words))):
                inverted_index.setdefault(ngram, set()).add(item_id)
    lengths = set(map(len, inverted_index))
    result = []
    for doc_id, text in docs:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for pos, ngram in enumerate(word_ngrams(words, length)):
                if ngram in inverted_index:
                    hit_positions.update(range(pos, pos + length))
                    matched_ids |= inverted_index[ngram] - {None}
        digest = sha256(",".join(sorted(map(str, matched_ids))))
        result.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                len(matched_ids),
                digest,
                bool(hit_positions),
            )
        )
    return result


def simhash(text: str | None) -> int:
    words = split_words((text or "").translate(_LOWER))
    shingles = word_ngrams(words, min(3, len(words))) if words else []
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(s).encode(), 42):064b}" for s in shingles
    ]
    majority = (
        "01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes, strict=True)
    )
    return int("0" + "".join(majority), 2)


def hamming_groups(
    fingerprints: set[int], max_distance: int
) -> dict[int, frozenset[int]]:
    components = {value: frozenset([value]) for value in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (a ^ b).bit_count() <= max_distance and b not in components[a]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def near_duplicates(docs: Texts) -> list[tuple]:
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in docs]
    components = hamming_groups({value for _, value in fingerprints}, 3)
    rows_with_id = sorted(
        (row for row in fingerprints if row[0] is not None), reverse=True
    )
    min_doc_ids = {components[value]: doc_id for doc_id, value in rows_with_id}
    return [
        (doc_id, f"{value:016x}", min_doc_ids.get(components[value]))
        for doc_id, value in fingerprints
    ]
