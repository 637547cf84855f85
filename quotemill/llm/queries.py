"""Predefined queries that take ``(spark, data_dir)`` and apply one operator to a whole table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm import recipe
from quotemill.llm.frames import read_corpus_table
from quotemill.llm.jaccard_join import similarity_classes
from quotemill.llm.neighbours import nearest_neighbours
from quotemill.llm.packing import pack_documents, unpack_pieces
from quotemill.llm.repetition import apply_rules
from quotemill.llm.warc import read_records, write_archive
from quotemill.sources.scratch import new_scratch_path

QUERY_ID_INTERVAL = 50


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being high quality, using dictionary compression."""
    scored = recipe.quality_model(spark, data_dir).score(_read_texts(spark, data_dir))
    return _select_predictions(scored, recipe.QUALITY, "margin")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity probability, with nearest labelled examples as evidence."""
    scored = recipe.toxicity_model(spark, data_dir).score(_read_texts(spark, data_dir))
    return _select_predictions(scored, recipe.TOXICITY, "evidence")


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts and whether it passes the rules."""
    rule_results = apply_rules(_read_texts(spark, data_dir)).drop("text")
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    leading_columns = ["doc_id", *count_columns, "base_failed", "kept"]
    return rule_results.select(
        *leading_columns, *rule_results.drop(*leading_columns).columns
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of linked documents."""
    return similarity_classes(_read_texts(spark, data_dir))


def source_mix_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the weighted source mix."""
    return recipe.build_source_mix(
        read_corpus_table(spark, data_dir, "documents")
    ).usage()


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed sequences and its token id checksum."""
    pieces = unpack_pieces(
        pack_documents(_read_texts(spark, data_dir), recipe.VOCABULARY)
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through a WARC archive and return each page's record metadata."""
    pages = read_corpus_table(spark, data_dir, "pages")
    records = read_records(write_archive(pages, new_scratch_path(spark, "archive")))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is a multiple of 50."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings.where(F.col("vec_id") % QUERY_ID_INTERVAL == 0), embeddings
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _select_predictions(
    scored: DataFrame, task: recipe.ClassificationTask, detail_column: str
) -> DataFrame:
    predicted = task.is_predicted().cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        task.is_held_out().alias("held_out"),
        "score",
        predicted,
        detail_column,
    )
