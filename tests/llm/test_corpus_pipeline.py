"""Pipeline tests on a synthetic corpus seeded with low-quality, toxic and duplicate documents."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quotemill.llm.packing import unpack_pieces
from quotemill.sources.scratch import stage
from tests.llm.support import (
    make_near_duplicate,
    generate_noisy_text,
    generate_clean_text,
    add_toxic_words,
)
from tests.support import make_df, collect_sorted_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"
CLEAN = range(200)
JUNK = range(200, 260)
TOXIC = range(260, 340)
COPIES = range(340, 360)
EMPTY, BLANK = 400, 401


def write_corpus(spark, folder, docs, labels):
    extra_columns = dict.fromkeys(["score", "row", "size", "class_id"], F.lit("mine"))
    make_df(spark, docs, DOCUMENTS_SCHEMA).withColumns(extra_columns).write.parquet(
        f"{folder}/documents.parquet"
    )
    make_df(spark, labels, LABELS_SCHEMA).write.parquet(f"{folder}/labels.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Return the input documents followed by the output of each pipeline stage."""
    rng = random.Random(18)
    texts = {
        n: generate_clean_text(rng, rng.randint(150, 300) if n else 20_000)
        for n in CLEAN
    }
    texts |= {n: generate_noisy_text(rng, 200) for n in JUNK}
    texts |= {n: add_toxic_words(rng, generate_clean_text(rng, 200)) for n in TOXIC}
    texts |= {
        n: make_near_duplicate(rng, texts[n - COPIES.start], n % 2) for n in COPIES
    }
    texts |= {EMPTY: None, BLANK: "", None: generate_clean_text(rng, 200)}
    docs = [(n, text, rng.choice(["a", "b", "c", None])) for n, text in texts.items()]
    labels = [
        (n, int(n not in JUNK), int(n in TOXIC)) for n in range(COPIES.start) if n % 4
    ]
    folder = write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), docs + docs[5:8], labels
    )

    stage_dfs = [spark.read.parquet(f"{folder}/documents.parquet")]
    for _, run_stage in corpus_pipeline.STAGES:
        stage_dfs.append(stage(run_stage(spark, stage_dfs[-1], folder)))
    return stage_dfs


def ids_of(table):
    return Counter(row.doc_id for row in table.select("doc_id").collect())


def test_each_filter_drops_exactly_its_target_documents(outputs):
    input_ids, high_quality_ids, non_toxic_ids, deduplicated_ids = map(
        ids_of, outputs[:4]
    )
    assert set(input_ids - high_quality_ids) == set(JUNK)
    assert set(high_quality_ids - non_toxic_ids) == set(TOXIC)
    assert non_toxic_ids - deduplicated_ids == Counter([*COPIES, BLANK, None, 5, 6, 7])


def test_stages_before_packing_preserve_schema_and_row_values(outputs):
    for input_df, output_df in zip(outputs, outputs[1:-1]):
        assert output_df.dtypes == input_df.dtypes
        assert set(collect_sorted_rows(output_df)) <= set(collect_sorted_rows(input_df))


def test_mixing_upsamples_documents_and_packing_includes_all(outputs):
    *_, mixed_df, sequences_df = outputs
    assert set(ids_of(mixed_df).values()) == {1, 2}
    assert ids_of(unpack_pieces(sequences_df).where("piece = 0")) == ids_of(mixed_df)


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
