"""Test byte-pair encoding against tiktoken and with encode/decode round trips."""

import base64
import random
import sys
import unicodedata
from itertools import product
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from factloom.llm import byte_bpe, piece_cache
from factloom.llm.byte_bpe import SPLIT_PATTERN, RankQueue, Vocabulary
from factloom.llm.corpus import get_tokenizer_path
from tests.compare import assert_same_rows, collect_rows
from tests.llm.samples import EDGE_CASE_TEXTS, documents, with_conflicting_columns


def both(ranks):
    reference = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return Vocabulary(ranks), reference


@pytest.fixture(scope="module")
def coders():
    lines = map(
        bytes.split,
        Path(get_tokenizer_path("byte_bpe_multi_50k.tiktoken"))
        .read_bytes()
        .splitlines(),
    )
    return both({base64.b64decode(token): int(rank) for token, rank in lines})


def assert_encoders_agree(coders, texts):
    vocabulary, reference = coders
    utf8_texts = [text.encode() for text in texts]
    packed_ids = vocabulary.encode(utf8_texts)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in packed_ids] == list(
        map(reference.encode_ordinary, texts)
    )
    assert vocabulary.decode(packed_ids).to_pylist() == utf8_texts


def test_rank_queue_returns_ranks_in_order_across_word_and_level_boundaries():
    queue = RankQueue(300_000)
    ranks = [299_999, 0, 63, 64, 4095, 4096, 262_144]
    for rank in ranks:
        queue.open(rank).extend([9, rank])
    for rank in sorted(ranks):
        assert queue.lowest() == rank and queue.take(rank) == sorted([9, rank])
    assert queue.lowest() == 300_000


@settings(deadline=None)
@given(
    st.lists(
        st.text(
            st.one_of(
                st.sampled_from("aest' \n\t1."),
                st.characters(exclude_categories=["Cs", "Cn"]),
            )
        )
    )
)
def test_encoding_matches_tiktoken_for_arbitrary_text(coders, texts):
    assert_encoders_agree(coders, texts)


def test_pre_tokenization_matches_tiktoken_for_assigned_characters(coders):
    characters = (chr(code_point) for code_point in range(min(sys.maxunicode, 0x20000)))
    assert_encoders_agree(
        coders,
        [
            f"a{ch}'s {ch}"
            for ch in characters
            if unicodedata.category(ch) not in ("Cs", "Cn")
        ],
    )


def test_very_long_pre_tokens(coders):
    letters = "".join(random.Random(0).choices("etaoinsé漢", k=100_000))
    assert_encoders_agree(
        coders, [letters, "a" * 100_001, " " * 20_000, "=" * 20_001, "7" * 9_999]
    )


@pytest.mark.parametrize("seed", range(20))
def test_merges_match_tiktoken_for_random_rank_order(seed, monkeypatch):
    monkeypatch.setattr(piece_cache, "_CAPACITY_BYTES", 6000)
    monkeypatch.setattr(piece_cache, "_SLOT_BITS", 3)
    rng = random.Random(seed)
    tokens = [
        bytes(letters)
        for size in range(2, 6)
        for letters in product(b"ab", repeat=size)
    ]
    vocab_tokens = [*(bytes([byte]) for byte in range(256)), *rng.sample(tokens, 35)]
    coders = both({token: rank for rank, token in enumerate(vocab_tokens)})
    for _ in range(4):
        assert_encoders_agree(
            coders, ["".join(rng.choices("ab", k=size)) for size in range(60)]
        )


def test_decode_rejects_unknown_token_id(coders):
    with pytest.raises(ValueError, match="not in the vocabulary"):
        coders[0].decode([(10**6).to_bytes(4, "little")])


def test_round_trip_preserves_every_row(spark, coders):
    vocabulary, reference = coders
    rows = [(None, "no id"), (1, "twice"), (1, "twice"), *enumerate(EDGE_CASE_TEXTS, 2)]
    docs = with_conflicting_columns(
        documents(spark, rows), "token_ids", "Decoded", "_0"
    )
    result_df = byte_bpe.decode(byte_bpe.encode(docs, vocabulary), vocabulary).select(
        "doc_id", "_0", "n_tokens", "decoded"
    )
    expected = [
        (key, "mine", len(reference.encode_ordinary(text or "")), (text or "").encode())
        for key, text in rows
    ]
    assert_same_rows(collect_rows(result_df), expected)
