"""Test tree-reduction BPE against tiktoken, using tiny leaves so that nearly every offset is a chunk boundary."""

import os
import random
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from hiremart.llm import bpe
from hiremart.llm.jobs import RANK_FILE
from tests.llm.corpus import EDGE_CASE_ROWS, make_edge_case_documents_df
from tests.support import assert_rows_equal, make_df, get_physical_plan

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
BOUNDARY_FRAGMENTS = [
    "'",
    "l",
    "ll",
    "s",
    "re",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\x1c",
    "\x85",
    "\xa0",
]
BOUNDARY_FRAGMENTS += ["1", "²", "!", "é", "語", "the", "😀", "\u0558", "\U00011de0"]


def make_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "test",
        pat_str=bpe.SPLIT_PATTERN.pattern,
        mergeable_ranks=ranks,
        special_tokens={},
    )


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(Path(os.environ["TOKENIZER_DIR"]) / RANK_FILE)


@pytest.fixture(scope="module")
def expected(ranks):
    return make_tiktoken_encoding(ranks).encode_ordinary


@pytest.fixture(
    scope="module", params=[(1, 1, 1), (5, 3, 2), (1024, 32, 1024)], ids=str
)
def tokenizer(ranks, request):
    return bpe.Tokenizer(ranks, *request.param)


@settings(deadline=None, derandomize=True, max_examples=300)
@given(
    text=st.one_of(
        st.text(),
        st.lists(st.sampled_from(BOUNDARY_FRAGMENTS), max_size=40).map("".join),
    )
)
def test_encoding_matches_tiktoken_and_round_trips_for_any_tree_shape(
    tokenizer, expected, text
):
    ids = tokenizer.encode(text)
    assert ids.tolist() == expected(text)
    assert tokenizer.decode(ids) == text.encode()


@pytest.mark.parametrize("kind", [r"\p{L}", r"\p{N}", r"\s", r"[^\s\p{L}\p{N}]"])
def test_character_classes_match_tiktoken_for_all_code_points(kind):
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    filter_encoding = tiktoken.Encoding(
        "sieve", pat_str=kind, mergeable_ranks=BYTE_RANKS, special_tokens={}
    )
    matching_chars = bytes(filter_encoding.encode_ordinary(all_chars)).decode()
    assert list(map(len, bpe.pretokenize(matching_chars))) == [len(matching_chars)]


@pytest.mark.parametrize(
    "unit", ["a", " ", "ab", "0", "語", "-=", "'l", "<|endoftext|>"]
)
def test_long_runs_with_cascading_merges_match_tiktoken(tokenizer, expected, unit):
    text = "x" + unit * 1501
    assert tokenizer.encode(text).tolist() == expected(text)


@pytest.mark.parametrize("seed", range(10))
def test_encoding_matches_tiktoken_for_arbitrary_rank_order(seed):
    rng = random.Random(seed)
    merged_tokens = dict.fromkeys(
        "".join(rng.choices("ab", k=rng.randint(2, 5))).encode() for _ in range(30)
    )
    ranks = BYTE_RANKS | {token: 256 + i for i, token in enumerate(merged_tokens)}
    tokenizer = bpe.Tokenizer(ranks, leaf_bytes=1)
    encoding = make_tiktoken_encoding(ranks)
    for text in ("".join(rng.choices("ab", k=rng.randint(1, 60))) for _ in range(100)):
        assert tokenizer.encode(text).tolist() == encoding.encode_ordinary(text)


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Tokenizer({b"a": 0})


@pytest.mark.parametrize("at_once", [False, True])
def test_edge_case_rows_round_trip_without_shuffle(spark, ranks, expected, at_once):
    tokenizer = bpe.Tokenizer(ranks)
    encoded_df = bpe.encode_texts(
        make_edge_case_documents_df(spark), tokenizer, round_trip=at_once
    )
    result_df = (
        encoded_df if at_once else bpe.decode_ids(encoded_df, tokenizer)
    ).select("n_tokens", "packed_ids", "decoded")
    assert (
        "Exchange" not in get_physical_plan(result_df)
        and get_physical_plan(result_df).count("[encode(") == 1
    )
    texts = [row[1] or "" for row in EDGE_CASE_ROWS]
    assert_rows_equal(
        result_df,
        [
            (len(expected(t)), np.array(expected(t), "<u4").tobytes(), t.encode())
            for t in texts
        ],
    )


def test_invalid_token_ids_decode_to_null(spark):
    cases = [
        ([104, 105], b"hi"),
        ([], b""),
        (None, None),
        ([104, None], None),
        ([-1], None),
        ([256], None),
    ]
    df = make_df(spark, cases, "token_ids array<int>, wanted binary")
    assert all(
        row.decoded == row.wanted
        for row in bpe.decode_ids(
            df, bpe.Tokenizer(BYTE_RANKS | {b"hi": 300})
        ).collect()
    )
