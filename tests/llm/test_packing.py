import zlib
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from sessioncast.llm.packing import (
    OpenSequenceIndex,
    assemble_sequences,
    pack_documents,
)
from sessioncast.llm.queries import packed_pieces
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    unpack_token_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, group_by_key


def assert_contiguous(pieces, window):
    for spans in group_by_key(
        (piece.sequence_id, (piece.offset, piece.length)) for piece in pieces
    ).values():
        offsets, lengths = zip(*sorted(spans), strict=True)
        assert (
            list(offsets) == [0, *np.cumsum(lengths)[:-1]]
            and min(lengths) > 0
            and sum(lengths) <= window
        )


@given(st.lists(st.integers(1, 12), max_size=60))
def test_placement_minimizes_sum_of_squares(lengths):
    index = OpenSequenceIndex(12)
    fill_levels = Counter()

    def compute_placement_cost(level, length):
        counts = Counter(fill_levels.values())
        counts.update({level: -1, level + length: 1})
        return sum(counts[partial_level] ** 2 for partial_level in range(1, 12))

    for length in lengths:
        candidate_levels = {
            level for level in (0, *fill_levels.values()) if level + length <= 12
        }
        best_level = min(
            candidate_levels,
            key=lambda level: (compute_placement_cost(level, length), -level),
        )
        sequence_id, offset = index.place(length)
        assert offset == best_level == fill_levels[sequence_id]
        fill_levels[sequence_id] += length


def test_sample_is_packed_losslessly_with_low_padding(
    spark, small_sample, sample_texts, plain_ids
):
    pieces = packed_pieces(spark, small_sample).collect()
    assert_contiguous(pieces, 1024)
    pieces_by_doc = group_by_key((piece.doc_id, piece) for piece in sorted(pieces))
    assert pieces_by_doc.keys() == sample_texts.keys()
    for doc_id, doc_pieces in pieces_by_doc.items():
        ids = np.array(plain_ids(sample_texts[doc_id]), "<u4")
        assert [*(piece.start for piece in doc_pieces), len(ids)] == [
            0,
            *np.cumsum([piece.length for piece in doc_pieces]),
        ]
        for piece in doc_pieces:
            assert (piece.doc_tokens, piece.ids_crc32) == (
                len(ids),
                zlib.crc32(ids[piece.start :][: piece.length]),
            )
    assert sum(piece.length for piece in pieces) > 0.985 * 1024 * len(
        {piece.sequence_id for piece in pieces}
    )


def test_packing_edge_case_rows_is_independent_of_partitioning(
    spark, tokenizer_file, plain_ids
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (3, "one"),
        (3, "other"),
        (50, generate_text(1, 3_000)),
    ]
    dfs = documents(spark, *rows), with_conflicting_columns(
        documents(spark, *rows[::-1]), "stream", "ids"
    ).repartition(5)
    first, second = (
        pack_documents(df, tokenizer_file, window=16, stream_docs=4).collect()
        for df in dfs
    )
    assert_rows(first, second)
    assert_contiguous(first, 16)
    packed_tokens = [
        (piece.doc_id, piece.start + i, token_id)
        for piece in first
        for i, token_id in enumerate(unpack_token_ids(piece.ids))
    ]
    assert Counter(packed_tokens) == Counter(
        (doc_id, *indexed_token)
        for doc_id, text in rows
        for indexed_token in enumerate(plain_ids(text))
    )


def test_short_documents_are_not_split_when_padding_is_unlimited(spark, tokenizer_file):
    df = documents(spark, *((n, generate_text(n, 5 + n)) for n in range(30)))
    pieces = pack_documents(df, tokenizer_file, window=128, max_padding=1).collect()
    assert [piece.length for piece in pieces] == [piece.doc_tokens for piece in pieces]


def test_sequences_are_assembled_and_padded(spark, tokenizer_file, plain_ids):
    pieces_df = pack_documents(
        documents(spark, (1, "a b c d e")), tokenizer_file, window=4
    )
    ids = plain_ids("a b c d e")
    actual = [
        (*row[1:4], unpack_token_ids(row.ids))
        for row in assemble_sequences(pieces_df, window=4, pad_id=9).collect()
    ]
    assert_rows(actual, [(4, [1], [0], ids[:4]), (2, [1], [0], [*ids[4:], 9, 9])])


def test_empty_input_returns_no_pieces(spark, tokenizer_file):
    assert_rows(pack_documents(documents(spark), tokenizer_file), [])
