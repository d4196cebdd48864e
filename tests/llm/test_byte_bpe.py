"""Tests for byte-level BPE in SQL, using tiktoken as the reference implementation."""

import random
import sys
import unicodedata

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from quoteloom.llm.byte_bpe import (
    SPLIT_PATTERN,
    Decoder,
    Encoder,
    decode_ids,
    encode_texts,
    read_ranks,
)
from quoteloom.llm.queries import BYTE_VOCABULARY_FILE, vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    get_physical_plan,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_tuples

SINGLE_BYTE_RANKS = {bytes([value]): value for value in range(256)}


def make_reference_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(vocabulary_path(BYTE_VOCABULARY_FILE))


@pytest.fixture(scope="module")
def assert_round_trip(ranks):
    encode = Encoder(ranks)
    decode = Decoder(ranks)
    reference_encode = make_reference_encoder(ranks)

    def check(texts):
        ids = encode(pa.array(texts, pa.string()))
        assert ids.to_pylist() == [reference_encode(text) for text in texts]
        assert decode(ids).to_pylist() == [text.encode() for text in texts]

    return check


fragments = st.sampled_from(
    [
        " ",
        "  ",
        "\n",
        "\u00a0",
        "\u3000",
        "\x1c",
        "\x85",
        "'s",
        "'",
        "a",
        "the",
        "1",
        "é",
        ".",
    ]
)
arbitrary_text = st.text(st.characters(exclude_categories=["Cs"]), max_size=4)


@settings(deadline=None, database=None, max_examples=60)
@given(
    st.lists(
        st.lists(fragments | arbitrary_text, max_size=12).map("".join),
        min_size=1,
        max_size=20,
    )
)
def test_encoding_matches_tiktoken_for_arbitrary_text(assert_round_trip, texts):
    assert_round_trip(texts)


def test_splitting_matches_tiktoken_for_recently_assigned_letters_and_digits(
    assert_round_trip,
):
    unassigned = "".join(
        char
        for char in map(chr, range(sys.maxunicode))
        if unicodedata.category(char) == "Cn"
    )
    assert_round_trip(
        [
            f"a{char}'s {char}. 1{char}"
            for char in regex.findall(r"[\p{L}\p{N}]", unassigned)
        ]
    )


def test_encoding_matches_tiktoken_for_very_long_words(assert_round_trip):
    rng = random.Random(5)
    long_words = [
        "".join(rng.choices(alphabet, k=4000))
        for alphabet in ("abcdefghijklmnopqrstuvwxyz", "日本語の文", "01")
    ]
    assert_round_trip(
        [
            *long_words,
            " " + "a" * 200_001,
            "ha" * 5000,
            "." * 9999,
            " " * 3000 + "x",
            "<|endoftext|>",
        ]
    )


def test_merges_leftmost_pair_on_ties_and_supports_ranks_out_of_merge_order():
    rng = random.Random(6)
    for _ in range(5):
        tokens = dict.fromkeys(
            "".join(rng.choices("ab", k=rng.randint(2, 6))).encode() for _ in range(40)
        )
        ranks = SINGLE_BYTE_RANKS | {
            token: 256 + index for index, token in enumerate(tokens)
        }
        texts = [
            "".join(rng.choices("ab", k=length))
            for length in [*range(1, 8)] * 8 + [30, 700]
        ]
        encoder = Encoder(ranks)
        expected = list(map(make_reference_encoder(ranks), texts))
        assert encoder(pa.array(texts)).to_pylist() == expected
        assert encoder._merge_long(texts[-1].encode(), stride=1) == expected[-1]


def test_edge_case_rows_round_trip_without_shuffle(spark, ranks):
    df = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    decoded_df = decode_ids(encode_texts(df, ranks), ranks)
    reference_encode = make_reference_encoder(ranks)
    expected = [
        (doc_id, reference_encode(text or ""), (text or "").encode())
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        collect_tuples(decoded_df.select("doc_id", "ids", "decoded")), expected
    )
    assert decoded_df.columns == df.columns
    assert "Exchange" not in get_physical_plan(decoded_df)


def test_decodes_unknown_ids_to_null_and_partial_characters_to_raw_bytes(spark):
    ids_df = spark.createDataFrame(
        [([0xE6, 0x97],), (None,), ([97, 999],), ([None],)], "ids array<int>"
    ).coalesce(1)
    assert collect_tuples(decode_ids(ids_df, SINGLE_BYTE_RANKS).select("decoded")) == [
        (b"\xe6\x97",),
        (b"",),
        (None,),
        (None,),
    ]


def test_rejects_vocabulary_with_missing_bytes(spark):
    with pytest.raises(ValueError, match="every byte"):
        encode_texts(documents(spark, []), {b"a": 0})
