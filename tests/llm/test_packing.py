"""Tests for packing against the reference tokenizer and a simple bin model. Texts are synthetic."""

import os
import random
import zlib
from collections import defaultdict
from functools import cache
from itertools import batched

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quotemill.llm import queries, tokenizing
from quotemill.llm.packing import OpenBins, PackingSpec, pack_documents, unpack_pieces
from quotemill.llm.recipe import VOCABULARY
from quotemill.llm.tokenizing import Encoder, Vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    generate_clean_text,
    run_corpus_sql,
)
from tests.support import make_df, collect_sorted_rows

BYTE_LEVEL_VOCABULARY = Vocabulary("byte_bpe_50k.json", end_id=50_256)


@cache
def load_tokenizer(vocabulary):
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], vocabulary.file)
    )


def expected_token_ids(texts, vocabulary):
    tokenizer = load_tokenizer(vocabulary)
    encodings = [
        tokenizer.encode(text or "", add_special_tokens=False) for text in texts
    ]
    return [[*encoding.ids, vocabulary.end_id] for encoding in encodings]


def expected_chunks(docs, vocabulary, capacity):
    doc_ids, texts = zip(*docs)
    return sorted(
        (
            doc_id,
            chunk_index,
            chunk_index * capacity,
            len(chunk),
            np.array(chunk, "<u4").tobytes(),
        )
        for doc_id, tokens in zip(doc_ids, expected_token_ids(texts, vocabulary))
        for chunk_index, chunk in enumerate(batched(tokens, capacity))
    )


def sequence_lengths(placements):
    """Return each sequence's length, asserting that its chunks are contiguous from offset 0."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sum(sequences[sequence_id])
        sequences[sequence_id].append(length)
    return [sum(lengths) for lengths in sequences.values()]


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=80), st.integers(1, 5))
def test_selects_best_fit_bin_and_closes_fullest_bin(lengths, max_open_bins):
    bins, free_space = OpenBins(20, max_open_bins), {}
    for length in lengths:
        free_before = sorted(free_space.values())
        bin_id, offset = bins.place(length)
        assert (
            20 - offset
            == free_space.get(bin_id, 20)
            == min([20, *(n for n in free_before if n >= length)])
        )
        free_space[bin_id] = 20 - offset - length
        closed_space = [
            free_space.pop(closed_id)
            for closed_id in free_space.keys() - bins.still_open()
        ]
        expects_eviction = (
            len(free_before) == max_open_bins and offset == 0 and length < 20
        )
        assert [space for space in closed_space if space] == (
            free_before[:1] if expects_eviction else []
        )
        assert len(free_space) <= max_open_bins


@pytest.mark.parametrize(
    ("vocabulary", "look_ahead"), [(VOCABULARY, 16), (BYTE_LEVEL_VOCABULARY, 1)]
)
def test_packing_preserves_document_token_ids(spark, vocabulary, look_ahead):
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        *(generate_clean_text(rng, rng.randrange(40)) for _ in range(150)),
    ]
    docs = [*enumerate(texts), (3, texts[3]), (3, "another text under the same id")]
    conflicting_df = make_df(spark, docs, TEXTS_SCHEMA).withColumns(
        {"task": F.lit("x"), "length": F.lit("y")}
    )
    packed_df = pack_documents(
        conflicting_df, vocabulary, PackingSpec(64, 4, look_ahead)
    )

    chunks = unpack_pieces(packed_df).collect()
    actual = sorted((*row[:4], bytes(row.token_ids)) for row in chunks)
    assert actual == expected_chunks(docs, vocabulary, 64)
    assert (
        max(
            sequence_lengths(
                (row.sequence_id, row.offset, row.length) for row in chunks
            )
        )
        == 64
    )


@pytest.mark.parametrize(
    ("words", "partitions", "is_spread"),
    [(1_000, 6, True), (1_000, 1, True), (5, 6, False)],
)
def test_long_documents_are_distributed_and_short_documents_coalesced(
    spark, words, partitions, is_spread
):
    rng = random.Random(5)
    docs = [(doc_id, generate_clean_text(rng, words)) for doc_id in range(12)]
    docs_df = spark.createDataFrame(
        spark.sparkContext.parallelize(docs, partitions), TEXTS_SCHEMA
    )
    packed_df = pack_documents(docs_df, VOCABULARY, PackingSpec(64, 4, 64))
    chunks = (
        unpack_pieces(packed_df).withColumn("task", F.spark_partition_id()).collect()
    )
    assert (len({row.task for row in chunks}) > 1) == is_spread
    actual = sorted((*row[:4], bytes(row.token_ids)) for row in chunks)
    assert actual == expected_chunks(docs, VOCABULARY, 64)
    assert (
        max(
            sequence_lengths(
                (row.sequence_id, row.offset, row.length) for row in chunks
            )
        )
        <= 64
    )


@pytest.fixture(scope="module")
def encoder(spark):
    return Encoder(spark, VOCABULARY)


@settings(deadline=None)
@given(
    st.lists(
        st.text() | st.text(" \n\u00a0\u0301\u030cJİ's.1😀"), min_size=1, max_size=8
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    token_ids = encoder.encode(pa.array(texts))
    assert [token_ids.row(n).tolist() for n in range(len(texts))] == expected_token_ids(
        texts, VOCABULARY
    )


def test_word_hash_collisions_do_not_change_token_ids(spark, monkeypatch):
    monkeypatch.setattr(
        tokenizing, "hash_spans", lambda _, starts, ends: np.uint64(ends - starts)
    )
    encoder = Encoder(spark, VOCABULARY)
    for text in ("cat dog", "dog owl cat"):
        assert [encoder.encode(pa.array([text])).values.tolist()] == expected_token_ids(
            [text], VOCABULARY
        )


def test_full_word_cache_resets_without_changing_token_ids(spark, monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMO_BYTES", 1_000)
    rng = random.Random(4)
    encoder = Encoder(spark, VOCABULARY)
    for text in (generate_clean_text(rng, 700) for _ in range(3)):
        assert [encoder.encode(pa.array([text])).values.tolist()] == expected_token_ids(
            [text], VOCABULARY
        )


def test_empty_input_returns_no_sequences_and_null_id_row_is_packed(spark):
    docs_df = make_df(spark, [(None, None)], TEXTS_SCHEMA)
    assert pack_documents(docs_df.limit(0), VOCABULARY).collect() == []
    chunks_df = unpack_pieces(pack_documents(docs_df, VOCABULARY))
    assert collect_sorted_rows(chunks_df, "doc_id", "length", "token_ids") == [
        (None, 1, bytes(4))
    ]


def test_corpus_documents_pack_with_high_fill_ratio(spark, corpus_dir):
    table = run_corpus_sql(corpus_dir, "SELECT doc_id, text FROM documents")
    docs = zip(*table.to_pydict().values())
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in expected_chunks(docs, VOCABULARY, 2048)
    ]
    chunks = queries.packed_pieces(spark, corpus_dir).collect()
    assert sorted(row[:5] for row in chunks) == expected
    lengths = sequence_lengths(
        (row.sequence_id, row.offset, row.length) for row in chunks
    )
    assert max(lengths) == 2048 and sum(lengths) > 0.99 * 2048 * len(lengths)
