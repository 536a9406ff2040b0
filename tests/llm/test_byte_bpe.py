"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import hashlib
import random
import unicodedata

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import byte_bpe
from skyledger.llm.byte_bpe import (
    SPLIT_PATTERN,
    Encoder,
    decode_tokens,
    encode_and_decode,
    encode_texts,
    load_ranks,
)
from skyledger.llm.queries import token_round_trip
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_documents,
    create_df,
    in_order,
    read_rows,
    write_corpus,
)

RANKS = load_ranks()
ENCODER = Encoder(RANKS)
LIBRARY = tiktoken.Encoding(
    "test", pat_str=SPLIT_PATTERN, mergeable_ranks=RANKS, special_tokens={}
)
TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\xa0",
    "\x1c",
    "　",
    "'",
    "'s",
    "ll",
    "a",
    "the",
    "7",
    "é",
    "中",
    "😀",
    ".",
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join)
DETERMINISTIC_SETTINGS = settings(
    max_examples=500, deadline=None, derandomize=True, database=None
)


def encode(text):
    return ENCODER.encode([text])[0].as_py()


@DETERMINISTIC_SETTINGS
@given(TEXTS)
def test_splitting_at_every_safe_boundary_preserves_encoding(text):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(byte_bpe, "LEAF_CHARS", 1)
        patch.setattr(byte_bpe, "LEAF_BYTES", 1)
        assert encode(text) == LIBRARY.encode_ordinary(text)


@DETERMINISTIC_SETTINGS
@given(st.lists(st.text("aab=-0", max_size=24).map(str.encode), min_size=3, max_size=3))
def test_join_is_associative_and_matches_unchunked_encoding(chunks):
    data = np.frombuffer(b"".join(chunks), np.uint8)
    bounds = np.cumsum([0, *map(len, chunks)])
    start, split_1, split_2, end = bounds[:, None]
    encoded = ENCODER.reduce(data, bounds[:-1], bounds[1:])
    left_first = ENCODER.join(
        data, ENCODER.join(data, encoded, start, split_1, split_2), start, split_2, end
    )
    right_first = ENCODER.join(
        data, ENCODER.join(data, encoded, split_1, split_2, end), start, split_1, end
    )
    assert (
        left_first.tolist()
        == ENCODER.reduce(data, start, end).tolist()
        == right_first.tolist()
    )


@DETERMINISTIC_SETTINGS
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_batched_texts_are_encoded_independently(texts):
    assert ENCODER.encode(texts).to_pylist() == list(
        map(LIBRARY.encode_ordinary, texts)
    )


def test_ascii_pretokenization_matches_tiktoken():
    fragments = [
        *map(chr, range(128)),
        *["'", " ", "\n", "s", "t", "re", "ve", "m", "ll", "d"] * 10,
    ]
    text = "".join(random.Random(2).choices(fragments, k=200_000))
    assert encode(text) == LIBRARY.encode_ordinary(text)


def test_unicode_pretokenization_matches_tiktoken():
    assigned = [
        chr(code)
        for code in range(0x20000)
        if unicodedata.category(chr(code)) not in ("Cn", "Cs", "Co")
    ]
    text = "".join(
        f"a{char}'s {char}\n\n{char}"
        for char in assigned[:13_000] + assigned[13_000::50]
    )
    assert encode(text) == LIBRARY.encode_ordinary(text)


@pytest.mark.parametrize(
    "text",
    [
        " " + "a" * 20_001,
        "\n" * 9001 + "x",
        "ab" * 9000,
        "".join(random.Random(1).choices("acgt", k=80_000)),
    ],
    ids=["run", "blank", "period", "unbroken"],
)
def test_cascading_merges_in_long_pretokens_match_tiktoken(text):
    assert encode(text) == LIBRARY.encode_ordinary(text)


def test_round_trip_digests_match_for_sample_and_edge_case_documents(
    spark, sample_dir, tmp_path
):
    def expected_row(doc_id, text):
        ids = LIBRARY.encode_ordinary(text)
        digests = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text)
        )
        return doc_id, len(ids), *digests

    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    rows += [(-1, "<|endoftext|>"), *(row[:2] for row in EDGE_CASE_ROWS)]
    actual = token_round_trip(spark, write_corpus(tmp_path, documents=rows)).collect()
    assert in_order(actual) == in_order(
        expected_row(doc_id, text or "") for doc_id, text in rows
    )


def test_round_trip_preserves_other_columns(spark):
    docs_df = create_df(spark, EDGE_CASE_ROWS).selectExpr(
        "*", "1 AS token_ids", "2 AS decoded"
    )
    decoded_df = decode_tokens(encode_texts(docs_df, RANKS), RANKS)
    assert collect_documents(
        decoded_df.filter("string(decoded) = coalesce(text, '')")
    ) == in_order(EDGE_CASE_ROWS)
    assert encode_and_decode(docs_df, RANKS).collect() == decoded_df.collect()


def test_invalid_token_ids_decode_to_null(spark):
    df = spark.createDataFrame(
        [([64],), ([],), (None,), ([64, None],), ([10**6],), ([-1],)],
        "token_ids array<int>",
    )
    assert [row.decoded for row in decode_tokens(df.coalesce(1), RANKS).collect()] == [
        b"a",
        b"",
        *[None] * 4,
    ]
