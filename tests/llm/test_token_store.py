import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
import zstandard
from pyspark.errors import AnalysisException, PythonException

from sessioncast.llm.queries import stored_tokens
from sessioncast.llm.token_store import read_token_store, write_token_store
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    unpack_token_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, physical_plan

SHORT_TEXTS = {doc_id: generate_text(doc_id, 30) for doc_id in range(1_500)}


def expected_token_rows(rows, encode):
    start = 0
    for doc_id, text in rows:
        ids = encode(text)
        yield doc_id, start, ids
        start += len(ids)


def read_token_rows(*args):
    return [
        (doc_id, start, unpack_token_ids(ids))
        for doc_id, start, ids in read_token_store(*args).collect()
    ]


@pytest.fixture(scope="module")
def store(spark, tokenizer_file, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("store")
    write_token_store(
        documents(spark, *SHORT_TEXTS.items()), str(store_dir), tokenizer_file
    )
    return store_dir


def test_sample_is_stored_in_doc_id_order(
    spark, small_sample, sample_texts, plain_ids, as_on_a_cluster
):
    expected = expected_token_rows(sorted(sample_texts.items()), plain_ids)
    digests = [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, start, ids in expected
    ]
    assert_rows(stored_tokens(spark, small_sample), digests)


def test_index_locates_frames_and_dictionary_improves_compression(store, plain_ids):
    (header,), block = (
        pq.read_table(store / "header").to_pylist(),
        pq.read_table(store / "blocks").to_pylist()[0],
    )
    frame = block["frames"][block["frame_offsets"][5] : block["frame_offsets"][6]]
    decompressed = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(header["dictionary"])
    ).decompress(frame)
    assert np.frombuffer(decompressed, "<u2").tolist() == plain_ids(
        SHORT_TEXTS[block["doc_ids"][5]]
    )
    frames_without_dict = [
        zstandard.compress(np.array(plain_ids(SHORT_TEXTS[doc_id]), "<u2").tobytes())
        for doc_id in block["doc_ids"]
    ]
    assert len(block["frames"]) < 0.9 * sum(map(len, frames_without_dict))


def test_doc_id_range_read_uses_predicate_pushdown(spark, store, plain_ids):
    assert_rows(
        read_token_rows(spark, str(store), (700, 702)),
        list(expected_token_rows(SHORT_TEXTS.items(), plain_ids))[700:703],
    )
    assert "GreaterThanOrEqual(last_id,700)" in physical_plan(
        read_token_store(spark, str(store), (700, 702))
    )


def test_edge_case_rows_round_trip(
    spark, tmp_path, tokenizer_file, plain_ids, as_on_a_cluster
):
    def hash_text(row):
        return int.from_bytes(xxhash.xxh64_digest(row[1], seed=42), signed=True)

    duplicate_id_rows = [(50, "a"), (50, "a"), (50, "b c")]
    rows = [
        (None, "no id"),
        (-4, generate_text(1, 60_000)),
        *enumerate(EDGE_CASE_TEXTS),
        *sorted(duplicate_id_rows, key=hash_text),
    ]
    write_token_store(
        with_conflicting_columns(documents(spark, *rows[::-1]), "part", "frames"),
        str(tmp_path),
        tokenizer_file,
    )
    assert_rows(
        read_token_rows(spark, str(tmp_path)), expected_token_rows(rows, plain_ids)
    )


def test_end_id_above_16_bits_widens_token_dtype(spark, tmp_path, tokenizer_file):
    write_token_store(
        documents(spark, (1, None)), str(tmp_path), tokenizer_file, end_id=70_000
    )
    assert read_token_rows(spark, str(tmp_path)) == [(1, 0, [70_000])]


def test_empty_store_is_readable_and_dictionary_mismatch_raises(
    spark, tmp_path, store, tokenizer_file
):
    write_token_store(documents(spark), str(tmp_path / "empty"), tokenizer_file)
    assert read_token_rows(spark, str(tmp_path / "empty")) == []
    for table_dir in (tmp_path / "empty" / "header", store / "blocks", store / "parts"):
        (tmp_path / table_dir.name).symlink_to(table_dir)
    with pytest.raises(PythonException, match="not the one"):
        read_token_rows(spark, str(tmp_path))


def test_write_raises_if_store_exists(spark, store, tokenizer_file):
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(documents(spark, (1, "new")), str(store), tokenizer_file)
