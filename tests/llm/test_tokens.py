"""Tests for token counting, encoding and decoding against the reference tokenizers."""

from __future__ import annotations

import os
import string
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mazorca.llm.byte_bpe import ByteBpe, decode_tokens, encode_texts
from mazorca.llm.perfect_hash import PerfectHash
from mazorca.llm.queries import COUNTING_TOKENIZER, ENCODING_RANKS
from mazorca.llm.token_counts import MergeTable, count_tokens
from mazorca.operators.columns import create_literal_table
from tests.comparison import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents

TEXT_FRAGMENTS = [
    *"aab 'st\n\t1.é漢😀\x1c\x85\xa0",
    "  ",
    "'ll",
    "the",
    "ing",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join), max_size=6
)


@pytest.fixture(scope="module")
def codec():
    return ByteBpe.from_file(ENCODING_RANKS)


@pytest.fixture(scope="module")
def assert_like_the_libraries(codec):
    merge_table = MergeTable.from_file(COUNTING_TOKENIZER)
    tokenizer = brute_force.load_reference_tokenizer()
    encoding = brute_force.load_reference_encoding()

    def assert_matches_reference(texts):
        text_array = pa.array(texts, pa.string())
        assert merge_table.count(text_array).tolist() == list(
            map(len, tokenizer.encode_batch(texts))
        )
        token_ids = codec.encode(text_array)
        assert token_ids.to_pylist() == list(map(encoding.encode_ordinary, texts))
        assert codec.decode(token_ids).to_pylist() == [text.encode() for text in texts]

    return assert_matches_reference


@settings(max_examples=300, deadline=None)
@given(texts=TEXTS)
def test_edge_case_fragments_match_reference(assert_like_the_libraries, texts):
    assert_like_the_libraries(texts)


def test_long_pretoken_matches_reference(assert_like_the_libraries):
    assert_like_the_libraries(
        ["".join(Random(0).choices(string.ascii_lowercase, k=30_000))]
    )


@pytest.mark.parametrize("letters", [string.ascii_letters, "ACGT", "漢字かな交じり文"])
def test_counts_tokens_in_million_letter_pretoken(letters):
    text = "".join(Random(0).choices(letters, k=1_000_000))
    counts = MergeTable.from_file(COUNTING_TOKENIZER).count(pa.array([text]))
    assert counts.tolist() == [len(brute_force.load_reference_tokenizer().encode(text))]


def test_character_classes_match_reference(assert_like_the_libraries):
    characters = [
        chr(codepoint)
        for codepoint in range(0x34000)
        if not 0xD800 <= codepoint < 0xE000
    ]
    # A contraction is a separate token only after a letter, a digit or whitespace.
    probes = [f"{character}'s {character}0'd" for character in characters]
    assert_like_the_libraries(
        ["".join(probes[i : i + 64]) for i in range(0, len(probes), 64)]
    )


def test_perfect_hash_is_minimal_and_rejects_unknown_keys():
    keys = pa.array(
        [b"", *(b"%d" % number * (number % 9 + 1) + b"." for number in range(5000))]
    )
    keys = keys.unique()
    table = PerfectHash(keys)
    assert (
        sorted(table.slots(keys)) == table.find(keys).tolist() == list(range(len(keys)))
    )
    assert (
        table.find(pa.array([b"x%d" % number for number in range(5000)])) == -1
    ).all()
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash(pa.array([b"a", b"a"]))


def test_encode_then_decode_round_trips_with_alternate_rank_file(spark):
    rank_file = "byte_bpe_50k.tiktoken"
    codec = ByteBpe.from_file(os.path.join(os.environ["TOKENIZER_DIR"], rank_file))
    result = decode_tokens(
        encode_texts(make_documents(spark, *EDGE_CASE_TEXTS), codec), codec
    )
    encode = brute_force.load_reference_encoding(rank_file).encode_ordinary
    assert collect_sorted_rows(result) == [
        (i, text, encode(text or ""), (text or "").encode())
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]


def test_lists_with_null_or_unknown_ids_decode_to_null(spark, codec):
    lead_byte_token = brute_force.load_reference_encoding().encode_single_token(b"\xc3")
    token_id_lists = [None, [0, None], [-1], [10**6], [], [lead_byte_token]]
    df = create_literal_table(
        spark, enumerate(token_id_lists), "id int, token_ids array<int>"
    )
    decoded = [
        row[-1]
        for row in collect_sorted_rows(decode_tokens(df, codec).drop("token_ids"))
    ]
    assert decoded == [None, None, None, None, b"", b"\xc3"]


def test_invalid_utf8_counts_as_replacement_character(spark):
    # Deliberately corrupted text.
    docs = spark.sql("SELECT explode(array(string(X'61FF62'), 'a\ufffdb')) AS text")
    invalid_row, replacement_row = (
        count_tokens(docs, COUNTING_TOKENIZER).select("n_tokens").collect()
    )
    assert invalid_row == replacement_row


def test_rejects_unsupported_tokenizers():
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        MergeTable.from_file("word_bpe_49k.json")
    with pytest.raises(ValueError, match="every byte"):
        ByteBpe({b"a": 0})
