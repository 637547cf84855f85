"""Tests for the Jaccard join against a brute-force all-pairs reference. All texts are synthetic."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quotemill.llm import exact_links
from quotemill.llm.chosen_path import PathSpec
from quotemill.llm.jaccard_join import (
    JoinSpec,
    drop_near_duplicates,
    similarity_classes,
)
from quotemill.llm.shingles import min_hashes, shingle_sets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    make_near_duplicate,
    generate_clean_text,
    split_words,
)
from tests.support import make_df, collect_sorted_rows


def reference_shingles(text, width=5):
    words = split_words(text)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    }


def expected_classes(texts, threshold=Fraction(4, 5), width=5):
    sets = [reference_shingles(text, width) for text in texts]
    classes, link_counts = list(range(len(sets))), [0] * len(sets)
    for a, b in combinations(range(len(sets)), 2):
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
            link_counts[a] += 1
            link_counts[b] += 1
            low, high = sorted((classes[a], classes[b]))
            classes = (
                [low if class_id == high else class_id for class_id in classes]
                if low < high
                else classes
            )
    return list(zip(range(len(sets)), classes, link_counts))


def make_numbered_words(prefix, start, end):
    return " ".join(f"{prefix}{number}" for number in range(start, end))


@pytest.fixture(scope="module")
def texts():
    """Build exact and near duplicates, an edit chain, overlapping texts and borderline pairs."""
    rng = random.Random(6)
    original = generate_clean_text(rng, 300)
    passage = generate_clean_text(rng, 60)
    chain = [generate_clean_text(rng, 200)]
    for _ in range(25):
        chain.append(make_near_duplicate(rng, chain[-1], 3))
    near_duplicates = [
        make_near_duplicate(rng, original, rng.choice([1, 1, 2, 4, 6, 9]))
        for _ in range(120)
    ]
    overlapping = [
        f"{passage} {generate_clean_text(rng, rng.choice([3, 6, 8, 10, 50, 50]))}"
        for _ in range(90)
    ]
    # A subset of 80 out of 100 shingles is exactly at the threshold; 79 is just below it.
    borderline = [
        make_numbered_words(f"e{n}_", 0, end)
        for n in range(40)
        for end in (104, 84 - n % 2)
    ]
    rows = [
        *EDGE_CASE_TEXTS,
        " one ",
        "ONE",
        *[original] * 50,
        *near_duplicates,
        *near_duplicates[:9],
        *chain,
        *overlapping,
        *borderline,
    ]
    return rng.sample(rows, len(rows))


def test_shingle_intersection_sizes_match_python_sets(texts):
    sample = [*EDGE_CASE_TEXTS, "a a a a a a a", *texts[:60]]
    sets = shingle_sets(pa.array(sample), 5)
    expected_sets = [reference_shingles(text) for text in sample]
    for a, expected in enumerate(expected_sets):
        overlaps = [
            len(np.intersect1d(sets.row(a), sets.row(b)))
            for b in range(len(expected_sets))
        ]
        assert overlaps == [len(expected & other) for other in expected_sets] and len(
            sets.row(a)
        ) == len(expected)


def test_minhash_matches_have_binomial_mean_and_variance():
    pairs = [
        make_numbered_words(f"w{n}_", 0, end) for n in range(600) for end in (104, 84)
    ]
    signatures = min_hashes(shingle_sets(pa.array(pairs), 5), 128)
    match_counts = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert match_counts.mean() == pytest.approx(128 * 0.8, abs=0.7)
    assert match_counts.var() == pytest.approx(128 * 0.8 * 0.2, rel=0.2)


def test_required_runs_increase_with_depth_and_recall():
    default_spec = PathSpec()
    low_recall_spec = PathSpec(recall=0.9)
    cases = [(low_recall_spec, 2), (default_spec, 2), (default_spec, 8)]
    runs = [spec.runs_needed(spec.agreement_odds, depth) for spec, depth in cases]
    assert runs == sorted(set(runs))
    with pytest.raises(ValueError, match="recall"):
        PathSpec(recall=1)


@pytest.mark.parametrize(
    "spec",
    [JoinSpec(), JoinSpec(paths=PathSpec(bucket_rows=6, task_rows=50), block_rows=16)],
    ids=["whole buckets", "split buckets and tiles"],
)
def test_classes_and_link_counts_match_brute_force(spark, texts, spec):
    classes_df = similarity_classes(
        make_df(spark, enumerate(texts), TEXTS_SCHEMA), spec
    )
    assert collect_sorted_rows(classes_df) == expected_classes(texts)


def test_custom_threshold_and_shingle_width(spark, texts):
    spec = JoinSpec(shingle_words=3, paths=PathSpec(threshold=0.35))
    classes_df = similarity_classes(
        make_df(spark, enumerate(texts[:150]), TEXTS_SCHEMA), spec
    )
    assert collect_sorted_rows(classes_df) == expected_classes(
        texts[:150], Fraction(35, 100), 3
    )


@pytest.mark.parametrize(("own", "linked"), [(12, True), (13, False)])
def test_group_sharing_one_passage_skips_pairwise_comparison(
    spark, monkeypatch, own, linked
):
    original_compare = exact_links._compare
    tile_counts = []

    def compare_spy(tiles, allowance):
        tile_counts.append(tiles.count())
        return original_compare(tiles, allowance)

    monkeypatch.setattr(exact_links, "_compare", compare_spy)
    rows = [
        (0, n, 1, [*range(-100, 0), *range(own * n, own * (n + 1))]) for n in range(200)
    ]
    members_df = make_df(
        spark, rows, "group long, doc_id long, copies long, shingles array<long>"
    )
    links_df = exact_links.count_links(members_df, threshold=0.8, block_rows=16)
    assert collect_sorted_rows(links_df) == [
        (n, 0, 199) for n in range(200) if linked
    ] and tile_counts == [0]


def test_keeps_one_row_per_class_and_preserves_columns(spark):
    long_text = generate_clean_text(random.Random(7), 60_000)
    rows = [
        (4, long_text),
        (2, f"{long_text} more"),
        (1, "a"),
        (1, "b"),
        (1, "b"),
        (None, "c"),
    ]
    extra_columns = dict.fromkeys(["class_id", "row", "id", "count"], F.lit("mine"))
    deduped_df = drop_near_duplicates(
        make_df(spark, rows, TEXTS_SCHEMA).withColumns(extra_columns)
    )
    assert collect_sorted_rows(deduped_df) == [
        (*row, *["mine"] * 4) for row in (rows[3], rows[1])
    ]


def test_empty_input_returns_no_classes(spark):
    assert similarity_classes(make_df(spark, [], TEXTS_SCHEMA)).collect() == []
