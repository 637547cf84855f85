import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.llm.columnar import (
    as_bytes,
    hash_spans,
    slice_by_weight,
    align_batches_to_groups,
)
from quotemill.llm.frames import BATCH_BYTES_SETTING, limit_arrow_batch_size


@settings(deadline=None)
@given(st.lists(st.text("ab\x00", max_size=20), max_size=30))
def test_hashes_match_iff_bytes_match(texts):
    data, offsets = as_bytes(pa.array(["skipped", *texts, *texts], pa.string())[1:])
    hashes = hash_spans(data, offsets[:-1], offsets[1:]).tolist()
    assert len(set(hashes)) == len(set(texts)) == len(set(zip(hashes, texts * 2)))


def test_hashes_depend_on_chunk_order():
    chunks = ["A" * 8, "B" * 8, "C" * 8]
    data, offsets = as_bytes(
        pa.array([a + b + c for a in chunks for b in chunks for c in chunks])
    )
    assert len(set(hash_spans(data, offsets[:-1], offsets[1:]).tolist())) == 27


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), max_size=40))
def test_slices_cover_all_rows_and_exceed_limit_by_at_most_one_row(weights):
    weight_slices = [
        weights[row_slice]
        for row_slice in slice_by_weight(np.array(weights, dtype=np.int64), limit=20)
    ]
    assert sum(weight_slices, []) == weights
    assert all(sum(weight_slice[:-1]) < 20 for weight_slice in weight_slices)


def test_group_spanning_batches_is_emitted_in_one_batch():
    batches = [pa.record_batch({"key": keys}) for keys in ([1, 2], [2], [2, 3, 4], [4])]
    aligned_batches = align_batches_to_groups(batches, ["key"])
    actual = [
        (batch["key"].to_pylist(), offsets.tolist())
        for batch, offsets in aligned_batches
    ]
    assert actual == [([1], [0, 1]), ([2, 2, 2, 3], [0, 3, 4]), ([4, 4], [0, 2])]


def test_limits_arrow_batch_size_only_when_unset(spark):
    spark.conf.set(BATCH_BYTES_SETTING, "32m")
    limit_arrow_batch_size(spark)
    assert spark.conf.get(BATCH_BYTES_SETTING) == "32m"
    spark.conf.unset(BATCH_BYTES_SETTING)
    limit_arrow_batch_size(spark)
    assert spark.conf.get(BATCH_BYTES_SETTING) == "4m"
