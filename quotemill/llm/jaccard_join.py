"""A self-join of documents on the Jaccard similarity of their word n-grams.

Identical shingle sets are deduplicated first. The Chosen Path search then clusters the distinct
sets into candidate groups, shuffling only ids and sketches. Only the texts in those groups are
read again for exact comparison.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.chosen_path import EMBEDDING_SCHEMA, PathSpec, candidate_links, embed
from quotemill.llm.columnar import mix64
from quotemill.llm.exact_links import count_links
from quotemill.llm.frames import join_ids, compute_text_metrics, deduplicate_by_id
from quotemill.llm.shingles import shingle_sets
from quotemill.operators.components import connected_components
from quotemill.operators.joins import lookup_join
from quotemill.sources.scratch import stage

DIGEST_COLUMNS = ["digest_low", "digest_high"]


@dataclass(frozen=True)
class JoinSpec:
    """Join configuration: words per shingle, candidate search, and sets per verification block."""

    shingle_words: int = 5
    paths: PathSpec = PathSpec()
    block_rows: int = 1_024


def similarity_classes(docs: DataFrame, spec: JoinSpec = JoinSpec()) -> DataFrame:
    """Cluster documents by ``text`` and return ``doc_id``, ``class_id`` and ``n_links`` for each.

    Two documents are linked if the Jaccard similarity of their full-text shingle sets reaches the
    threshold. ``n_links`` counts a document's links, including those to exact duplicates. A class
    is a connected component, identified by its smallest ``doc_id``. There are no false positives,
    and a link is missed with probability at most ``1 - recall``.

    A text shorter than one shingle is linked only to texts with the same words, and null and blank
    texts are duplicates of each other. Rows are deduplicated by ``doc_id``, rows with a null id are
    dropped, and other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return _compute_classes(deduplicate_by_id(texts, "doc_id", "text"), spec)


def drop_near_duplicates(docs: DataFrame, spec: JoinSpec = JoinSpec()) -> DataFrame:
    """Keep the document with the smallest id in each similarity class, preserving all columns."""
    docs = deduplicate_by_id(docs, "doc_id", "text")
    classes = _compute_classes(docs.select(F.col("doc_id").cast("long"), "text"), spec)
    duplicate_ids = stage(classes.where("doc_id != class_id").select("doc_id"))
    return join_ids(docs, duplicate_ids, "doc_id", "left_anti")


def _compute_classes(texts: DataFrame, spec: JoinSpec) -> DataFrame:
    schema_ddl = (
        f"{', '.join(f'{name} long' for name in DIGEST_COLUMNS)}, {EMBEDDING_SCHEMA}"
    )
    fingerprint_cols = compute_text_metrics(
        "text", partial(_fingerprint, width=spec.shingle_words), schema_ddl
    )
    embedded = stage(texts.withColumns(fingerprint_cols).drop("text"))
    exact_duplicates = _find_exact_duplicates(embedded)
    redundant_docs = exact_duplicates.where("doc_id != set_id")
    distinct_sets = join_ids(
        embedded.drop(*DIGEST_COLUMNS), redundant_docs, "doc_id", "left_anti"
    )

    members = _get_group_members(
        texts,
        connected_components(candidate_links(distinct_sets, spec.paths)),
        exact_duplicates,
    )
    shingle_fn = partial(_shingle, width=spec.shingle_words)
    shingle_cols = compute_text_metrics("text", shingle_fn, "shingles array<long>")
    shingled = stage(members.withColumns(shingle_cols).drop("text"))
    links = stage(count_links(shingled, spec.paths.threshold, spec.block_rows))

    roots = connected_components(links.select("doc_id", "root")).toDF("set_id", "root")
    link_counts = links.groupBy(F.col("doc_id").alias("set_id")).agg(
        F.sum("links").alias("links")
    )
    set_results = stage(link_counts.join(roots, "set_id", "left"))
    documents = join_ids(
        embedded.select("doc_id"), exact_duplicates, "doc_id", "left"
    ).withColumn("set_id", F.coalesce("set_id", "doc_id"))
    return lookup_join(
        documents, set_results, ["set_id"], "left", spread_by="doc_id"
    ).select(
        "doc_id",
        F.coalesce("root", "set_id").alias("class_id"),
        (F.zeroifnull("links") + F.zeroifnull(F.col("copies") - 1)).alias("n_links"),
    )


def _find_exact_duplicates(embedded: DataFrame) -> DataFrame:
    """Find documents with identical shingle sets.

    ``set_id`` is the smallest ``doc_id`` sharing the set, and ``copies`` is the document count.
    """
    digests = embedded.select("doc_id", *DIGEST_COLUMNS)
    set_counts = digests.groupBy(DIGEST_COLUMNS).agg(
        F.min("doc_id").alias("set_id"), F.count("*").alias("copies")
    )
    duplicates = lookup_join(
        digests,
        stage(set_counts.where("copies > 1")),
        DIGEST_COLUMNS,
        spread_by="doc_id",
    )
    return stage(duplicates.drop(*DIGEST_COLUMNS))


def _get_group_members(
    texts: DataFrame, components: DataFrame, exact_duplicates: DataFrame
) -> DataFrame:
    """Return the ``text`` and number of ``copies`` for each set in a candidate ``group``."""
    roots = components.select("root").distinct()
    groups = components.union(roots.select("root", "root")).toDF("doc_id", "group")
    with_counts = groups.join(exact_duplicates.drop("set_id"), "doc_id", "left").fillna(
        {"copies": 1}
    )
    return join_ids(texts, stage(with_counts), "doc_id")


def _fingerprint(texts: pa.Array, width: int) -> dict[str, object]:
    sets = shingle_sets(texts, width)
    digests = np.add.reduceat(
        [sets.values, mix64(sets.values)], sets.offsets[:-1], axis=1
    )
    return dict(zip(DIGEST_COLUMNS, digests.view(np.int64))) | embed(sets)


def _shingle(texts: pa.Array, width: int) -> dict[str, pa.Array]:
    values, offsets = shingle_sets(texts, width)
    return {
        "shingles": pa.ListArray.from_arrays(
            offsets.astype(np.int32), values.view(np.int64)
        )
    }
