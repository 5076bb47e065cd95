import numpy as np
import pyarrow as pa

from sessioncast.llm import batches


def test_slice_batches_bounds_size_and_preserves_rows():
    text = "x" * (batches.SLICE_BYTES // 3 + 1)
    batch = pa.record_batch({"text": [text, None, text, text, text * 7, "", text]})
    slices = list(batches.slice_batches([batch, batch.slice(0, 0)], "text"))
    assert [batch_slice.num_rows for batch_slice in slices] == [4, 1, 2]


def test_rebatch_by_key_keeps_equal_keys_together():
    keys = np.repeat([1, 2, 3, 4], [2, 9, 1, 3])
    table = pa.table({"key": keys, "value": np.arange(len(keys))})
    blocks = list(batches.rebatch_by_key(table.to_batches(2), rows=4))
    assert len(blocks) > 1 and sum(len(set(block[0])) for block in blocks) == 4
    assert np.hstack(blocks)[1].tolist() == list(range(len(keys)))


def test_concat_by_offsets_handles_sliced_array_with_nulls():
    values = pa.array(["skip", "a", None, "bc", "d"]).slice(1)
    assert batches.concat_by_offsets(values, np.array([0, 0, 3, 4])).to_pylist() == [
        b"",
        b"abc",
        b"d",
    ]
