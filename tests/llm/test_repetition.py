"""Tests for repetition counts against a pure Python reference. All texts are synthetic."""

import random
from collections import Counter

from pyspark.sql import functions as F

from quotemill.llm import queries
from quotemill.llm.repetition import RepetitionRules, apply_rules
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    generate_clean_text,
    run_corpus_sql,
    split_words,
)
from tests.support import collect_by_key, make_df, collect_sorted_rows


def find_repeated_ngram_words(words, n):
    ngrams = [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]
    counts = Counter(ngrams)
    starts = [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]
    return [
        words[index]
        for index in {start + offset for start in starts for offset in range(n)}
    ]


def expected_counts(text):
    words = split_words(text)
    lines = (text or "").split("\n")
    duplicate_lines = [
        split_words(line) for n, line in enumerate(lines) if line in lines[:n]
    ]
    nonblank_duplicates = list(filter(None, duplicate_lines))
    return {
        "n_words": len(words),
        "word_chars": len("".join(words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(nonblank_duplicates),
        "dup_line_chars": len("".join(sum(nonblank_duplicates, []))),
        "n_repeat_words": len(find_repeated_ngram_words(words, 3)),
        **{
            f"dup_{n}gram_chars": len("".join(find_repeated_ngram_words(words, n)))
            for n in (3, 5, 7, 10)
        },
    }


def assert_counts(result_df, texts):
    rows = collect_by_key(result_df, "doc_id")
    assert rows.keys() == texts.keys()
    for doc_id, text in texts.items():
        expected, row = expected_counts(text), rows[doc_id]
        assert {name: row[name] for name in expected} == expected, text
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.kept and row.base_failed)


def test_counts_match_reference_for_edge_case_and_random_texts(spark):
    rng = random.Random(1)
    alphabet = ["a", "é", "#", "😀", " ", " ", " ", "\n", "\r"]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(300))) for _ in range(200)]
    texts = dict(
        enumerate(
            [*EDGE_CASE_TEXTS, *texts, *texts[:20], "a b", "c a b", "a " * 600_000]
        )
    )
    assert_counts(
        apply_rules(make_df(spark, texts.items(), TEXTS_SCHEMA).coalesce(1)), texts
    )


def test_counts_match_reference_for_corpus_documents(spark, corpus_dir):
    texts = run_corpus_sql(corpus_dir, "SELECT doc_id, text FROM documents").to_pydict()
    assert_counts(
        queries.repetition_verdicts(spark, corpus_dir), dict(zip(*texts.values()))
    )


def test_failed_rules_are_reported_by_name(spark):
    rng = random.Random(2)
    body = generate_clean_text(rng, 100)
    passage = generate_clean_text(rng, 40)
    line = "w" * 400
    texts = [
        body,
        generate_clean_text(rng, 49),
        f"{passage} {body} {passage}",
        f"{line}\n{body}\n{line}",
    ]
    rules = RepetitionRules(max_line_share=0.25, max_ngram_shares={10: 0.3})
    result_df = apply_rules(make_df(spark, enumerate(texts), TEXTS_SCHEMA), rules)
    assert collect_sorted_rows(
        result_df, "doc_id", "failed_rules", "base_failed", "kept"
    ) == [
        (0, [], False, True),
        (1, ["few_words"], True, False),
        (2, ["dup_10gram"], False, False),
        (3, ["dup_line"], False, False),
    ]


def test_overwrites_conflicting_columns_and_preserves_others(spark, capsys):
    docs_df = make_df(spark, [(None, "a b")] * 2, TEXTS_SCHEMA)
    extra_columns = dict.fromkeys(
        ["n_words", "kept", "word_chars", "odd.name"], F.lit("mine")
    )
    result_df = apply_rules(docs_df.withColumns(extra_columns))
    assert (
        collect_sorted_rows(result_df, "n_words", "kept", "`odd.name`")
        == [(2, False, "mine")] * 2
    )
    assert apply_rules(docs_df.limit(0)).collect() == []
    result_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("measured(") == 1 and "Exchange" not in plan
