"""Pipeline that converts raw documents into packed training sequences.

Usage: ``spark-submit corpus_pipeline.py TABLES OUTPUT``, where the directory ``TABLES`` contains
``documents.parquet`` and ``labels.parquet``.

Each stage consumes the output of the previous one. Results are materialized as Parquet in the
shared directory, so losing an executor recomputes at most part of one stage. The classifiers are
trained on the labelled documents in ``sf_dir``, regardless of what earlier stages filtered out.
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill import build_session
from quotemill.llm import recipe
from quotemill.llm.compression_quality import QualityModel
from quotemill.llm.frames import read_corpus_table
from quotemill.llm.jaccard_join import drop_near_duplicates
from quotemill.llm.packing import pack_documents
from quotemill.llm.toxicity import ToxicityModel
from quotemill.sources.scratch import stage


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the compression classifier. Null or empty text scores as average."""
    return _filter_by_score(
        docs, recipe.quality_model(spark, sf_dir), recipe.QUALITY.is_predicted()
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by k-NN voting. Null or empty text gets no votes."""
    return _filter_by_score(
        docs, recipe.toxicity_model(spark, sf_dir), ~recipe.TOXICITY.is_predicted()
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate cluster.

    Null and blank texts form one cluster. Each id is kept at most once, and null ids are dropped.
    """
    return drop_near_duplicates(docs)


def resample_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice, in schedule order, to match the target source mix.

    Documents with no words or no id are excluded. A null source is treated as its own source.
    """
    return recipe.build_source_mix(docs).whole_documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack all rows, including duplicates and null texts, one row per sequence."""
    return pack_documents(docs, recipe.VOCABULARY)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("source_mixing", resample_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages and return the training sequences. Empty input gives an empty result."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs


def _filter_by_score(
    docs: DataFrame, model: QualityModel | ToxicityModel, predicate: Column
) -> DataFrame:
    """Return rows whose score satisfies ``predicate``, preserving any existing ``score`` column."""
    scored_df = model.score(docs.select("text", F.struct("*").alias("row")))
    return scored_df.where(predicate).select("row.*")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
