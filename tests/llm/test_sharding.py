import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from sessioncast.llm.queries import document_shards
from sessioncast.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows


@given(st.integers(0, 300), st.integers())
def test_permutation_is_invertible_for_any_row_count(num_rows, seed):
    permutation = FeistelPermutation(num_rows, seed)
    positions = permutation.forward(np.arange(num_rows))
    assert (
        sorted(positions)
        == permutation.backward(positions).tolist()
        == list(range(num_rows))
    )


def test_positions_are_uniform_and_uncorrelated_across_indices_and_seeds():
    indices = np.arange(10_000)
    first, second = (
        FeistelPermutation(10**12, seed).forward(indices) for seed in (1, 2)
    )
    assert (
        np.abs(
            np.corrcoef([indices, first, second, np.roll(first, 1)]) - np.eye(4)
        ).max()
        < 0.04
    )
    assert np.bincount(first * 10 // 10**12).min() > 900


def test_permutation_raises_on_out_of_range_index():
    with pytest.raises(ValueError, match="0 to 4"):
        FeistelPermutation(5, 0).forward(np.array([5]))


def test_sample_shard_and_slot_are_derived_from_document_rank(
    spark, small_sample, sample_texts, at_either_size
):
    positions = (
        FeistelPermutation(len(sample_texts), 0)
        .forward(np.arange(len(sample_texts)))
        .tolist()
    )
    expected = [
        (
            doc_id,
            len(text.encode()) + 16,
            zlib.crc32(text.encode()),
            "rows",
            position % 40,
            position // 40,
            None,
        )
        for (doc_id, text), position in zip(
            sorted(sample_texts.items()), positions, strict=True
        )
    ]
    assert_rows(document_shards(spark, small_sample), expected)


def test_edge_case_rows_get_unique_positions(spark, as_on_a_cluster):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (None, "x"),
        (3, "one"),
        (3, "other"),
        (70, generate_text(1, 50_000)),
    ]
    sharded_rows = assign_shards(
        with_conflicting_columns(
            documents(spark, *rows), "number", "slice", "rows", "shard"
        ),
        4,
    ).collect()
    assert sorted(row.slot * 4 + row.shard for row in sharded_rows) == list(
        range(len(rows))
    )
    assert_rows(
        [row[:5] for row in sharded_rows], [(*row, *["clutter"] * 3) for row in rows]
    )


def test_shards_are_written_in_slot_order(spark, tmp_path):
    sharded_df = assign_shards(
        documents(spark, *((n, str(n)) for n in range(23))), shards=2
    )
    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=5)
    for shard, num_rows in enumerate([12, 11]):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*/*.parquet"))
        assert len(files) == 3
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(num_rows))


def test_empty_input_returns_no_shards(spark):
    assert_rows(assign_shards(documents(spark), 3), [])
