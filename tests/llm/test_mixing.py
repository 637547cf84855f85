"""Tests for source mixing against iteratively reallocated targets. All texts are synthetic."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quotemill.llm import queries
from quotemill.llm.mixing import (
    MixSpec,
    round_robin_weights,
    golden_ratio_step,
    mix_sources,
)
from tests.llm.support import EDGE_CASE_TEXTS, run_corpus_sql, split_words
from tests.support import make_df, collect_sorted_rows

DOCUMENTS_SCHEMA = "doc_id long, source string, text string"
SPEC = MixSpec(block_words=16)


def expected_targets(docs):
    sizes = Counter()
    for _, source, text in docs:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        scale = (1.5 * sizes.total() - sum(capped.values())) / sum(weights.values())
        over_cap = [
            source
            for source, weight in weights.items()
            if scale * weight > 2 * sizes[source]
        ]
        if not over_cap:
            return sizes, capped | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in over_cap:
            capped[source] = 2 * sizes[source]
            del weights[source]


def assert_meets_targets(usage_df, docs):
    sizes, targets = expected_targets(docs)
    rows = usage_df.collect()
    sampled_words = Counter()
    expected = sorted((doc_id, len(split_words(text))) for doc_id, _, text in docs)
    assert sorted(row[:2] for row in rows) == expected
    for row in rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        epochs = row.target / (row.source_size or 1)
        assert (
            math.floor(epochs) * row.size <= row.taken <= math.ceil(epochs) * row.size
        )
        sampled_words[row.source] += row.taken
    assert dict(sampled_words) == pytest.approx(targets, abs=0.5)


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(8)
    sources = ["hot"] * 8 + ["", "a", "b", "b", "Ｚ", "😀", "😀", None, None]
    texts = [
        *EDGE_CASE_TEXTS,
        "long " * 3_000,
        *("w " * rng.randrange(60) for _ in range(400)),
    ]
    return [
        (-1, "silent", None),
        *((n, rng.choice(sources), text) for n, text in enumerate(texts)),
    ]


@pytest.fixture(scope="module")
def mix(spark, docs):
    docs_df = make_df(spark, [*docs, *docs[:5], (None, "a", "no id")], DOCUMENTS_SCHEMA)
    conflicting_df = docs_df.withColumns(
        dict.fromkeys(["size", "epoch", "row", "place"], F.lit("mine"))
    )
    return mix_sources(conflicting_df, round_robin_weights([5, 2, 1]), SPEC)


def test_sources_meet_targets_and_documents_are_sampled_evenly(mix, docs, capsys):
    assert_meets_targets(mix.usage(), docs)
    mix.usage().explain()
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", capsys.readouterr().out)


def test_corpus_sources_meet_targets(spark, corpus_dir):
    table = run_corpus_sql(corpus_dir, "SELECT doc_id, source, text FROM documents")
    docs = list(zip(*table.to_pydict().values()))
    assert_meets_targets(queries.source_mix_usage(spark, corpus_dir), docs)


def test_blocks_are_full_and_sources_are_interleaved_proportionally(mix, docs):
    source_by_doc = {n: source for n, source, _ in docs}
    words_by_slot = Counter()
    source_by_slot = {}
    for slot, offset, doc_id, words in collect_sorted_rows(
        mix.segments, "slot", "offset", "doc_id", "words"
    ):
        assert offset == words_by_slot[slot]
        assert (
            source_by_slot.setdefault(slot, source_by_doc[doc_id])
            == source_by_doc[doc_id]
        )
        words_by_slot[slot] += words
    assert list(words_by_slot) == list(range(len(words_by_slot)))
    assert set(
        Counter(
            source_by_slot[slot] for slot in words_by_slot if words_by_slot[slot] != 16
        ).values()
    ) == {1}

    totals = Counter(source_by_slot.values())
    running_counts = Counter()
    for slot, source in source_by_slot.items():
        running_counts[source] += 1
        assert (
            abs(
                running_counts[source]
                - totals[source] * (slot + 1) / len(source_by_slot)
            )
            < 4
        )


def test_mix_depends_on_seed_but_not_row_order_or_partitioning(spark, mix, docs):
    def collect_segments(seed):
        docs_df = make_df(spark, docs[::-1], DOCUMENTS_SCHEMA).repartition(5)
        spec = MixSpec(block_words=16, seed=seed)
        return collect_sorted_rows(
            mix_sources(docs_df, round_robin_weights([5, 2, 1]), spec).segments
        )

    assert (
        collect_sorted_rows(mix.segments) == collect_segments(0) != collect_segments(1)
    )


def test_whole_documents_appear_unchanged_once_per_epoch(mix, docs):
    usage = collect_sorted_rows(
        mix.usage().where("size > 0"), "doc_id", "size", "taken"
    )
    epochs = {
        doc_id: math.floor(sampled_words / size + 0.5)
        for doc_id, size, sampled_words in usage
    }
    expected = Counter({(*doc, *["mine"] * 4): epochs.get(doc[0], 0) for doc in docs})
    assert Counter(collect_sorted_rows(mix.whole_documents())) == expected


def test_zero_weight_source_is_not_sampled_even_if_budget_is_unmet(spark):
    docs_df = make_df(
        spark, [(1, "in", "a b"), (2, "out", "a b c d e f")], DOCUMENTS_SCHEMA
    )
    usage_df = mix_sources(
        docs_df, F.when(F.col("source") == "in", 1).otherwise(0)
    ).usage()
    assert collect_sorted_rows(usage_df, "doc_id", "target", "taken") == [
        (1, 4.0, 4),
        (2, 0.0, 0),
    ]


def test_empty_input_returns_empty_mix(spark):
    empty_mix = mix_sources(make_df(spark, [], DOCUMENTS_SCHEMA), F.lit(1))
    assert empty_mix.usage().isEmpty() and empty_mix.whole_documents().isEmpty()


@pytest.mark.parametrize("slots", [1, 2, 6, 30_030, 10**12])
def test_step_is_coprime_with_slot_count(slots):
    assert math.gcd(golden_ratio_step(slots), slots) == 1
