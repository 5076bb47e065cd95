import base64
import hashlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from sessioncast.llm.bpe import (
    SPLIT_PATTERN,
    BpeCodec,
    decode_documents,
    encode_documents,
    round_trip,
)
from sessioncast.llm.queries import RANK_FILE, bpe_round_trip, tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    unpack_token_ids,
    generate_text,
    edge_case_text_strategy,
    with_conflicting_columns,
)
from tests.support import assert_rows


def tiktoken_encoder(name):
    lines = Path(tokenizer_path(name=name)).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module", params=[RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def assert_like_the_library(request):
    codec = BpeCodec(Path(tokenizer_path(name=request.param)).read_bytes())
    reference_encode = tiktoken_encoder(request.param)

    def assert_matches_tiktoken(texts):
        ids = codec.encode(pa.array(texts, pa.string()))
        assert [unpack_token_ids(packed) for packed in ids.to_pylist()] == [
            reference_encode(text or "") for text in texts
        ]
        assert codec.decode(ids).to_pylist() == [
            (text or "").encode() for text in texts
        ]

    return assert_matches_tiktoken


@settings(max_examples=200, deadline=None)
@given(
    texts=st.lists(
        edge_case_text_strategy
        | st.text(st.characters(exclude_categories=["Cs", "Cn"])),
        max_size=8,
    )
)
def test_matches_tiktoken_on_arbitrary_text(assert_like_the_library, texts):
    assert_like_the_library(texts)


def test_matches_tiktoken_on_merge_ties_and_varied_piece_lengths(
    assert_like_the_library,
):
    lengths = [*range(1, 35), 127, 128, 129, 1_023, 1_024, 1_025, 20_000]
    word = generate_text(1, 8_000).replace(" ", "")
    assert_like_the_library(
        [
            *EDGE_CASE_TEXTS,
            *(word[:n] for n in lengths),
            *(c * n for c in "a= 0" for n in lengths),
        ]
    )


def test_decode_raises_on_unknown_token_id():
    codec = BpeCodec(Path(tokenizer_path(name=RANK_FILE)).read_bytes())
    with pytest.raises(IndexError):
        codec.decode(pa.array([np.array([60_000], "<u4").tobytes()]))


def test_dataframe_round_trip_preserves_every_row(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (3, "one"),
        (99, generate_text(2, 900_000)),
    ]
    path = tokenizer_path(name=RANK_FILE)
    decoded_df = decode_documents(
        encode_documents(
            with_conflicting_columns(documents(spark, *rows), "ids", "decoded"), path
        ),
        path,
    )
    assert_rows(decoded_df, [(doc_id, (text or "").encode()) for doc_id, text in rows])
    assert_rows(round_trip(documents(spark), path), [])


def test_invalid_utf8_becomes_replacement_character(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    malformed_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert (
        round_trip(malformed_df, tokenizer_path(name=RANK_FILE)).first().decoded
        == "a\ufffdb".encode()
    )


def test_sample_digests_match_reference(spark, small_sample, sample_texts):
    encode = tiktoken_encoder(RANK_FILE)
    ids = {
        doc_id: np.array(encode(text), "<u4") for doc_id, text in sample_texts.items()
    }
    expected = [
        (
            doc_id,
            len(ids[doc_id]),
            hashlib.sha256(ids[doc_id]).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in sample_texts.items()
    ]
    assert_rows(bpe_round_trip(spark, small_sample), expected)
