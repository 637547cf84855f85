"""Tests for URL filter rules and the fallback classifier. All URLs are synthetic."""

import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotemill.llm.descent import minimise
from quotemill.llm.recipe import URL_RULES
from quotemill.llm.url_filter import (
    UrlFeatures,
    UrlModel,
    UrlRule,
    extract_host_and_path,
    classify_urls,
    train_url_model,
)
from tests.llm.support import generate_clean_text
from tests.support import make_df, collect_sorted_rows

LABELLED_URLS_SCHEMA = "url string, label int"
FEATURES = UrlFeatures(buckets=2_048)


def make_constant_model(intercept):
    return UrlModel(UrlFeatures(buckets=1), [0.0, intercept])


def generate_labelled_urls(seed, count):
    rng = random.Random(seed)
    topics = [["garden", "museum", "library"], ["casino", "jackpot", "pills"]]
    return [
        (
            f"http://{generate_clean_text(rng, 1)}{rng.choice(topics[n % 2])}.test/{generate_clean_text(rng, 1)}",
            n % 2,
        )
        for n in range(count)
    ]


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        None: ("", "", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "http://A.Example.NET/en/X?q=/#f": (
            "a.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net?x=/en/": ("example.net", "", None, "allow"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://planet/": ("planet", "/", None, "allow"),
        "http://u@a.net:80/": ("u@a.net:80", "/", None, "allow"),
        "://example.com/de/\n://b": (
            "example.com",
            "/de/\n://b",
            "example.com/de/",
            "block",
        ),
        "ftp://É.ORG/fr/#": ("É.org", "/fr/", "org/fr/", "allow"),
        "http://a.org/" + "é" * 50_000: ("a.org", "/" + "é" * 50_000, None, "allow"),
    }
    pages_df = make_df(spark, [(url,) for url in cases], "url string")
    classified_df = classify_urls(pages_df, URL_RULES, make_constant_model(-1.0))
    actual = collect_sorted_rows(
        classified_df, "url", "host", "path", "rule", "verdict"
    )
    assert {row[0]: row[1:] for row in actual} == cases


def test_rules_override_model_and_block_takes_precedence_on_ties(spark):
    pages_df = make_df(
        spark, [(f"http://{host}.test/",) for host in "abcc"], "url string"
    )
    column_names = ["host", "verdict", "block_probability"]
    conflicting_df = pages_df.withColumns(dict.fromkeys(column_names, F.lit("mine")))
    rules = [
        UrlRule("allow", "a.test"),
        UrlRule("allow", "b.test"),
        UrlRule("block", "b.test"),
    ]
    verdicts = collect_sorted_rows(
        classify_urls(conflicting_df, rules, make_constant_model(1.0)),
        "host",
        "verdict",
    )
    assert [verdict for _, verdict in verdicts] == ["allow", "block", "block", "block"]


def test_model_converges_and_classifies_unseen_urls(spark, capsys):
    train_df = make_df(
        spark, [*generate_labelled_urls(1, 300), (None, 0)], LABELLED_URLS_SCHEMA
    )
    model = train_url_model(
        train_df.union(make_df(spark, [("http://x", None)], LABELLED_URLS_SCHEMA)),
        FEATURES,
    )

    examples = train_df.select(
        FEATURES.of(*extract_host_and_path(F.col("url"))), "label"
    ).collect()
    design_matrix = np.zeros((len(examples), FEATURES.buckets + 1))
    for row, (buckets, _) in zip(design_matrix, examples):
        row[[*buckets, -1]] = 1
    labels = np.array([label for _, label in examples])
    weights = np.array(model.weights)
    gradient = (
        design_matrix.T @ (1 / (1 + np.exp(-design_matrix @ weights)) - labels)
        + weights
    )
    assert np.linalg.norm(gradient) < 0.01 * np.linalg.norm(
        design_matrix.T @ (0.5 - labels)
    )

    classified_df = classify_urls(
        make_df(spark, generate_labelled_urls(2, 200), LABELLED_URLS_SCHEMA), [], model
    )
    assert set(collect_sorted_rows(classified_df, "label", "verdict")) == {
        (0, "allow"),
        (1, "block"),
    }
    classified_df.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)


def test_training_and_classification_handle_empty_input(spark):
    empty_df = make_df(spark, [], LABELLED_URLS_SCHEMA)
    model = train_url_model(empty_df, FEATURES)
    assert set(model.weights) == {0}
    assert classify_urls(empty_df, URL_RULES, model).collect() == []


def test_minimise_warns_when_not_converged():
    def objective(point):
        return sum(math.cosh(x - 3) for x in point), [math.sinh(x - 3) for x in point]

    assert minimise(objective, [0.0, 5.0], tolerance=1e-8) == pytest.approx([3, 3])
    with pytest.warns(UserWarning, match="did not converge"):
        minimise(objective, [0.0, 5.0], max_evaluations=1)
