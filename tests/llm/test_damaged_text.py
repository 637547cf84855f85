"""Tests on synthetic text that deliberately contains invalid UTF-8 bytes."""

import pytest
from pyspark.sql import functions as F

from quotemill.llm.packing import pack_documents
from quotemill.llm.recipe import VOCABULARY
from quotemill.llm.repetition import apply_rules
from quotemill.llm.toxicity import train_toxicity_model
from quotemill.llm.warc import read_records, write_archive
from tests.support import collect_sorted_rows

INVALID_UTF8 = b"caf\xe9 \xff\x80 cut\xe2"


@pytest.fixture
def docs(spark):
    return (
        spark.range(1)
        .select("id", F.lit(INVALID_UTF8).cast("string"))
        .toDF("doc_id", "text")
    )


def test_counts_words_in_invalid_utf8(docs):
    assert collect_sorted_rows(apply_rules(docs), "n_words") == [(3,)]


def test_tokenizes_invalid_bytes_as_replacement_characters(docs):
    repaired_df = docs.withColumn("text", F.lit(INVALID_UTF8.decode(errors="replace")))
    actual, expected = (
        pack_documents(df, VOCABULARY).collect() for df in (docs, repaired_df)
    )
    assert actual == expected


def test_toxicity_model_trains_on_and_scores_invalid_utf8(docs):
    model = train_toxicity_model(docs, docs.withColumn("label", F.lit(0)))
    assert model.score(docs).select("score").first().score < 0.5


def test_warc_round_trip_preserves_invalid_utf8_payload(docs, tmp_path):
    pages_df = docs.select("doc_id", "text", "text").toDF("page_id", "url", "html")
    assert collect_sorted_rows(
        read_records(write_archive(pages_df, str(tmp_path))), "payload"
    ) == [(INVALID_UTF8,)]
