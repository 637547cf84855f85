"""Tests for bounded memory usage in packing tasks. All texts and token ids are synthetic."""

import numpy as np
import pyarrow as pa

from quotemill.llm import packing
from quotemill.llm.columnar import SLICE_BYTES
from quotemill.llm.packing import PackingSpec, pack_documents
from quotemill.llm.recipe import VOCABULARY
from quotemill.llm.tokenizing import TOKEN
from tests.llm.support import TEXTS_SCHEMA
from tests.support import make_df

BATCH_ROWS, LENGTH = 300, 1_024


def generate_half_sequence_batches(num_batches):
    for first_id in range(0, num_batches * BATCH_ROWS, BATCH_ROWS):
        ids = np.arange(first_id, first_id + BATCH_ROWS)
        tokens = [np.full(LENGTH, doc_id, TOKEN).tobytes() for doc_id in ids]
        chunk_metadata = {
            "piece": 0 * ids,
            "start": 0 * ids,
            "length": np.full_like(ids, LENGTH),
        }
        yield pa.record_batch({"doc_id": ids, **chunk_metadata, "token_ids": tokens})


def test_look_ahead_buffer_is_copied_once_and_emitted_in_small_batches():
    spec = PackingSpec()
    packed = []
    baseline_bytes = pa.total_allocated_bytes()
    for batch in packing._pack_pieces(generate_half_sequence_batches(20), spec, 0):
        assert (
            pa.total_allocated_bytes() - baseline_bytes
            < 3 * spec.look_ahead * LENGTH * TOKEN.itemsize
        )
        assert batch.nbytes < 1.1 * SLICE_BYTES
        for tokens in batch["token_ids"].to_pylist():
            packed.append(np.frombuffer(tokens, TOKEN)[::LENGTH].tolist())
    assert packed == [[doc_id, doc_id + 1] for doc_id in range(0, 20 * BATCH_ROWS, 2)]


def test_task_releases_memory_before_each_text_batch_and_on_completion(
    spark, monkeypatch
):
    release_count = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(packing, "release_memory", lambda: release_count.add(1))
    monkeypatch.setattr(packing, "ENCODE_BYTES", 100)
    docs_df = make_df(spark, [(doc_id, "a " * 50) for doc_id in range(3)], TEXTS_SCHEMA)
    assert [row.doc_ids for row in pack_documents(docs_df, VOCABULARY).collect()] == [
        [0, 1, 2]
    ]
    assert release_count.value == 4
