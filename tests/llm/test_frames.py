"""Tests for deduplicating rows by id."""

from pyspark.sql import functions as F

from quotemill.llm.frames import deduplicate_by_id
from quotemill.sources.scratch import stage
from tests.support import make_df, collect_sorted_rows

INPUT_SCHEMA = (
    "row string, doc_id long, text string, id int, `odd.name` map<string, int>"
)
ROWS = [
    ("a", 1, "alone", 1, None),
    ("b", 2, "lesser", 2, {"x": 1}),
    ("c", 2, "more", 3, None),
    ("d", 2, None, 4, None),
    *[(f"tied {n}", 3, "same", n, {"x": n}) for n in range(8)],
    ("e", None, "nameless", 5, None),
]


def test_keeps_max_content_and_breaks_ties_deterministically(spark):
    input_df, reversed_df = (
        make_df(spark, rows, INPUT_SCHEMA) for rows in (ROWS, ROWS[::-1])
    )
    deduped_df = deduplicate_by_id(input_df, "doc_id", "text")
    assert deduped_df.dtypes == input_df.dtypes
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (1, "alone"),
        (2, "more"),
        (3, "same"),
    ]
    assert collect_sorted_rows(deduped_df, "row") == collect_sorted_rows(
        deduplicate_by_id(reversed_df, "doc_id", "text"), "row"
    )


def test_single_duplicate_id_does_not_shuffle_unique_rows(spark, capsys):
    doc_id = F.greatest("id", F.lit(1))
    text = F.col("id").cast("string")
    docs_df = stage(spark.range(100).select(doc_id.alias("doc_id"), text.alias("text")))
    deduped_df = deduplicate_by_id(docs_df, "doc_id", "text")
    deduped_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    deduped_df.select("doc_id").explain()
    assert "text:string" not in capsys.readouterr().out
    assert deduped_df.count() == 99
