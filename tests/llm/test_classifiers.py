"""Test both classifiers on held-out texts and the index against brute-force search.

All texts are synthetic.
"""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quotemill.llm import queries, recipe
from quotemill.llm.block_max import BlockMaxIndex
from quotemill.llm.compression_quality import train_quality_model
from quotemill.llm.labelled import Calibration, sample_examples
from quotemill.llm.terms import count_terms, term_occurrences
from quotemill.llm.toxicity import (
    DocumentFrequencies,
    _deduplicate_examples,
    train_toxicity_model,
)
from tests.llm.support import (
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    make_near_duplicate,
    generate_noisy_text,
    generate_clean_text,
    add_toxic_words,
)
from tests.support import make_df, collect_sorted_rows

TRAINERS = [train_quality_model, train_toxicity_model]


def train(spark, trainer, positives, negatives):
    docs_df = make_df(spark, enumerate([*positives, *negatives]), TEXTS_SCHEMA)
    labels_df = make_df(
        spark, enumerate([1] * len(positives) + [0] * len(negatives)), LABELS_SCHEMA
    )
    return trainer(docs_df, labels_df)


def score_texts(spark, model, texts):
    docs_df = make_df(spark, enumerate(texts), TEXTS_SCHEMA).withColumn(
        "score", F.lit("mine")
    )
    return [
        score
        for _, score in collect_sorted_rows(model.score(docs_df), "doc_id", "score")
    ]


@pytest.fixture(scope="module")
def quality_model(spark):
    rng = random.Random(11)
    clean, noisy = (
        [generate(rng, rng.randint(50, 400)) for _ in range(80)]
        for generate in (generate_clean_text, generate_noisy_text)
    )
    return train(spark, train_quality_model, [*clean, *clean, None], noisy)


@pytest.fixture(scope="module")
def toxic_texts():
    """Return 40 toxic texts, plus 40 near-duplicates of another that share a rare benign word."""
    rng = random.Random(12)
    texts = [add_toxic_words(rng, generate_clean_text(rng, 150)) for _ in range(41)]
    return texts[:40] + [
        f"marmalade {make_near_duplicate(rng, texts[40], 1)}" for _ in range(40)
    ]


@pytest.fixture(scope="module")
def toxicity_model(spark, toxic_texts):
    rng = random.Random(13)
    clean = [generate_clean_text(rng, 150) for _ in range(300)]
    return train(spark, train_toxicity_model, toxic_texts, [*clean, *EDGE_CASE_TEXTS])


def test_quality_model_separates_unseen_clean_and_noisy_docs_using_full_text(
    spark, quality_model
):
    rng = random.Random(14)
    clean = [generate_clean_text(rng, num_words) for num_words in (40, 300, 30_000)]
    noisy = [
        generate_noisy_text(rng, 100),
        generate_noisy_text(rng, 30_000),
        f"{generate_clean_text(rng, 1_000)} {generate_noisy_text(rng, 20_000)}",
    ]
    assert min(score_texts(spark, quality_model, clean)) > 0.8
    assert max(score_texts(spark, quality_model, noisy)) < 0.2


def test_flags_toxic_words_anywhere_and_ignores_benign_word_from_duplicates(
    spark, toxicity_model
):
    rng = random.Random(15)
    toxic = [
        add_toxic_words(rng, generate_clean_text(rng, 80)),
        f"{generate_clean_text(rng, 40_000)} «ZORBLAT»…",
        "Fyzzle!",
    ]
    clean = [
        generate_clean_text(rng, 80),
        generate_clean_text(rng, 40_000),
        f"marmalade {generate_clean_text(rng, 10)}",
        None,
        "",
    ]
    assert min(score_texts(spark, toxicity_model, toxic)) > 0.7
    assert max(score_texts(spark, toxicity_model, clean)) < 0.1


def test_evidence_lists_examples_with_matching_toxic_words(
    spark, toxicity_model, toxic_texts
):
    same_length_text = f"quexnik grumpox {generate_clean_text(random.Random(19), 150)}"
    (row,) = toxicity_model.score(
        make_df(spark, [(None, same_length_text)], TEXTS_SCHEMA)
    ).collect()
    matching_ids = [
        n
        for n, text in enumerate(toxic_texts)
        if "quexnik" in text and "grumpox" in text
    ]
    assert [tuple(example) for example in row.evidence] == [
        (n, 1, pytest.approx(1)) for n in matching_ids[:3]
    ]


def test_ambiguous_word_is_toxic_only_when_repeated(spark):
    rng = random.Random(18)

    def make_text(occurrences):
        return (
            generate_clean_text(rng, rng.randint(100, 200)) + " snarfle" * occurrences
        )

    toxic = [make_text(3 + n % 2) for n in range(40)]
    clean = [make_text(n < 40) for n in range(300)]
    model = train(spark, train_toxicity_model, toxic, clean)
    score_0x, score_1x, score_3x, score_30x = score_texts(
        spark, model, map(make_text, (0, 1, 3, 30))
    )
    assert max(score_0x, score_1x) < 0.1 and min(score_3x, score_30x) > 0.9


def test_detects_toxicity_in_low_resource_language(spark, toxic_texts):
    rng = random.Random(20)

    def make_foreign_text(num_toxic_words):
        return (
            generate_clean_text(rng, 100).translate(str.maketrans("aeiou", "äéïøü"))
            + " þwarg" * num_toxic_words
        )

    foreign_toxic = [make_foreign_text(3) for _ in range(4)]
    clean = [
        *(generate_clean_text(rng, 150) for _ in range(300)),
        *(make_foreign_text(0) for _ in range(30)),
    ]
    assert (
        DocumentFrequencies(4, 4, all_toxic=44, all_texts=374).g_statistic(np.log) < 20
    )
    model = train(
        spark, train_toxicity_model, [*foreign_toxic, *toxic_texts[:40]], clean
    )
    assert (
        min(
            score_texts(
                spark,
                model,
                [*foreign_toxic, make_foreign_text(3), make_foreign_text(5)],
            )
        )
        > 0.7
    )
    assert (
        max(score_texts(spark, model, [make_foreign_text(0) for _ in range(20)])) < 0.5
    )
    (row,) = model.score(
        make_df(spark, [(None, make_foreign_text(3))], TEXTS_SCHEMA)
    ).collect()
    assert len(row.evidence) == 3 and all(
        example.doc_id < len(foreign_toxic) for example in row.evidence
    )


@pytest.mark.parametrize(
    ("toxic", "message"),
    [("a text", "index is empty"), ("a zorblat", "sure terms is empty")],
)
def test_warns_on_empty_index(spark, toxic, message):
    with pytest.warns(UserWarning, match=message):
        train(spark, train_toxicity_model, [toxic], ["a text"])


def test_vocabulary_retains_all_discriminative_terms(spark):
    rng = random.Random(21)
    benign_words = [f"p{i}" for i in range(5_000)]
    clean = [" ".join(rng.sample(benign_words, len(benign_words))) for _ in range(30)]
    toxic = [generate_clean_text(rng, 20) + " zorblat" * (i < 20) for i in range(30)]
    model = train(spark, train_toxicity_model, toxic, clean)
    _, discriminative_terms = term_occurrences(pa.array([*benign_words, "zorblat"]))
    assert np.isin(discriminative_terms, model.vocabulary).all()
    assert min(score_texts(spark, model, ["zorblat"])) > 0.7


def test_deduplication_drops_near_duplicates_and_keeps_partial_overlaps(spark):
    rng = random.Random(22)
    shared_passage = generate_clean_text(rng, 200)
    texts = [f"{shared_passage} {generate_clean_text(rng, 80)}" for _ in range(30)]
    rows = enumerate(
        [*texts, texts[0], make_near_duplicate(rng, texts[0], 1), texts[0]]
    )
    examples_df = make_df(spark, rows, TEXTS_SCHEMA).withColumn(
        "label", (F.col("doc_id") < 32).cast("int")
    )
    deduplicated_rows = _deduplicate_examples(examples_df).collect()
    assert sorted(row.doc_id for row in deduplicated_rows) == [*range(30), 32]


@pytest.mark.parametrize("name", ["quality_model", "toxicity_model"])
def test_edge_case_and_duplicate_texts_get_consistent_probabilities(
    spark, request, name
):
    model = request.getfixturevalue(name)
    scores = score_texts(spark, model, EDGE_CASE_TEXTS * 2)
    assert all(0 <= score <= 1 for score in scores)
    assert (
        scores[: len(EDGE_CASE_TEXTS)] == scores[len(EDGE_CASE_TEXTS) :]
        and scores[0] == scores[1]
    )
    assert score_texts(spark, model, []) == []


@pytest.mark.parametrize("trainer", TRAINERS)
def test_handles_empty_and_single_class_training_data(spark, trainer):
    assert score_texts(spark, train(spark, trainer, [], []), [None, "a text"]) == [
        0.5,
        0.5,
    ]
    single_class_model = train(spark, trainer, ["a text", "another one", None], [])
    assert min(score_texts(spark, single_class_model, [None, "a new text"])) > 0.5


@pytest.mark.parametrize(
    ("query", "task", "min_accuracy"),
    [
        (queries.quality_scores, recipe.QUALITY, 0.95),
        (queries.toxicity_scores, recipe.TOXICITY, 0.93),
    ],
)
def test_held_out_accuracy_on_corpus(spark, corpus_dir, query, task, min_accuracy):
    scored_pdf = query(spark, corpus_dir).drop("evidence").toPandas()
    docs_df, train_labels_df = task.training_data(spark, corpus_dir)
    labels_pdf = spark.read.parquet(f"{corpus_dir}/labels.parquet").toPandas()
    held_out_pdf = scored_pdf[scored_pdf.held_out].merge(labels_pdf)
    assert len(scored_pdf) == scored_pdf.doc_id.nunique() == docs_df.count()
    assert not set(held_out_pdf.doc_id) & {
        row.doc_id for row in train_labels_df.collect()
    }
    assert (held_out_pdf.predicted == held_out_pdf[task.label]).mean() >= min_accuracy


def test_sampling_caps_each_class_and_ignores_invalid_labels(spark):
    docs_df = make_df(spark, [(n, "text") for n in (*range(30), 0, 0)], TEXTS_SCHEMA)
    labels = [
        *((n, int(n < 3)) for n in range(20)),
        (0, 1),
        (1, 0),
        (20, None),
        (21, 2),
        (99, 1),
    ]
    sample = sample_examples(
        docs_df, make_df(spark, labels, LABELS_SCHEMA), per_class=5
    )
    assert sample.population == (17, 2)
    assert collect_sorted_rows(sample.rows.groupBy("label").count()) == [(0, 5), (1, 2)]


def test_calibration_recovers_known_odds_from_balanced_sample():
    rng = np.random.default_rng(16)
    labels = np.repeat([0, 1], 20_000)
    # Unit-variance normals with means 0 and 2 have log odds of 2 * margin - 2, plus the
    # population's prior log odds.
    calibration = Calibration.fit(
        rng.normal(2 * labels), labels, population=(900_000, 100_000)
    )
    assert (calibration.slope, calibration.intercept) == pytest.approx(
        (2, -2 - np.log(9)), abs=0.1
    )


def test_common_term_can_be_significant_with_small_effect_size():
    toxic_counts = np.array([7_800, 40, 2, 0])
    clean_counts = np.array([7_500, 0, 0, 40])
    frequencies = DocumentFrequencies(
        toxic_counts, toxic_counts + clean_counts, all_toxic=8_000, all_texts=16_000
    )
    assert (frequencies.g_statistic(np.log) >= 20).tolist() == [True, True, False, True]
    assert frequencies.leans(2).tolist() == [False, True, True, True]


def test_terms_are_lowercase_words_and_prefixes():
    vocabulary = np.unique(term_occurrences(pa.array(["über plain"]))[1])
    counts = count_terms(
        pa.array(["ÜBER—plain, plain", None, "plaid plai"]), vocabulary
    )
    assert len(vocabulary) == 4
    assert sorted(zip(counts.rows, counts.values)) == [
        (0, 1),
        (0, 1),
        (0, 2),
        (0, 2),
        (2, 1),
    ]


@pytest.mark.parametrize("own_pooled", [0, 0.25])
def test_index_returns_exact_top_k_while_skipping_blocks(monkeypatch, own_pooled):
    rng = np.random.default_rng(17)
    # Few distinct weights produce many ties, and multiples of 1/8 sum exactly in floating point.
    matrix = rng.integers(1, 9, (4_000, 40)) / 8 * (rng.random((4_000, 40)) < 0.04)
    pooled_weights = rng.integers(1, 9, len(matrix)) / 8
    index = BlockMaxIndex(
        *np.nonzero(matrix), matrix[matrix > 0], pooled_weights, block_rows=8
    )
    original_score, scored_rows = index._score, []

    def spy_on_score(runs, factors):
        rows, products = original_score(runs, factors)
        scored_rows.extend(rows)
        return rows, products

    monkeypatch.setattr(index, "_score", spy_on_score)
    for query in matrix[:200]:
        products = matrix @ query
        products += (products > 0) * own_pooled * pooled_weights
        expected_rows = [
            row for row in np.argsort(-products, kind="stable")[:7] if products[row] > 0
        ]
        rows, scores = index.top(
            np.flatnonzero(query), query[query > 0], own_pooled, k=7
        )
        assert (
            rows.tolist() == expected_rows
            and scores.tolist() == products[expected_rows].tolist()
        )
    assert len(scored_rows) < 0.5 * np.count_nonzero(matrix @ matrix[:200].T)
