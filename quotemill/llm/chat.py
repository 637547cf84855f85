"""Format conversations as training text with a loss mask, using vectorized byte operations.

Each turn consists of ``<|im_start|>``, the role, a newline, the text, ``<|im_end|>`` and a newline.
Roles and texts are escaped by inserting a backslash after every ``<`` that precedes a pipe or a
backslash. This escapes all ``<|...|>`` special tokens, and removing those backslashes reverses it.
"""

import hashlib
import re
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.windows import before
from quotemill.llm.columnar import (
    as_bytes,
    lengths_to_offsets,
    offsets_to_row_ids,
    concat_ranges,
    row_sums,
    slice_by_weight,
)
from quotemill.llm.frames import integer_divide

TURN_START = "<|im_start|>"
ROLE_END = "\n"
TURN_END = "<|im_end|>\n"
TEXT_ESCAPES = (("<\\", "<\\\\"), ("<|", "<\\|"))
ROLE_ESCAPES = (*TEXT_ESCAPES, ("\n", "<\\n"))

PART_COLUMNS = ["conv_id", "part", "n_parts"]
PARTS_SCHEMA = (
    "conv_id long, part long, n_parts long, text string, "
    "loss_spans array<struct<start: long, length: long>>"
)
DIGEST_SUMS = ("n_turns", "loss_chars", "formatted_chars")
DIGEST_HASHES = ("turns_sha256", "loss_sha256")
DIGESTS_PER_BATCH = 4_096


def format_conversations(
    turns_df: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 256,
) -> DataFrame:
    """Apply the chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each conversation produces one row, or ``n_parts`` rows if its turns exceed ``turns_per_part``,
    which distributes large conversations across tasks. Concatenating ``text`` in ``part`` order
    gives the full conversation. ``loss_spans`` marks the escaped texts of the ``loss_roles``, in
    code points from the start of the row's text.

    Turns are sorted by turn number (nulls last), then by role and text. Duplicate rows are kept as
    separate turns. A null role or text is treated as empty, rows with a null ``conv_id`` form one
    conversation, and other columns are ignored.
    """

    def format_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            byte_lengths = pc.binary_length(
                batch["turns"].flatten().field("text")
            ).to_numpy()
            for row_slice in slice_by_weight(
                row_sums(byte_lengths + 1, _turn_offsets(batch))
            ):
                yield _format_batch(batch[row_slice], loss_roles)

    return _group_turns_into_parts(turns_df, turns_per_part).mapInArrow(
        format_parts, PARTS_SCHEMA
    )


def parse_turns(text: Column) -> Column:
    """Parse formatted text into the original ``role`` and ``text`` of each turn."""
    pattern = f"(?s){re.escape(TURN_START)}(.*?){ROLE_END}(.*?){re.escape(TURN_END)}"
    roles, texts = (
        F.regexp_extract_all(text, F.lit(pattern), group) for group in (1, 2)
    )

    def unescape_turn(role: Column, content: Column) -> Column:
        role = F.replace(role, F.lit("<\\n"), F.lit("\n"))
        return F.struct(_unescape(role).alias("role"), _unescape(content).alias("text"))

    return F.zip_with(roles, texts, unescape_turn)


def extract_loss_text(text: Column, spans: Column) -> Column:
    """Extract and unescape the text of each loss span, then concatenate without a separator."""
    return F.array_join(
        F.transform(
            spans, lambda span: _unescape(text.substr(span.start + 1, span.length))
        ),
        "",
    )


def digest_conversations(parts_df: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests of formatted conversations for auditing.

    ``turns_sha256`` covers the role, newline, text and newline of every turn, and ``loss_sha256``
    covers the text in the loss spans. Single-part conversations are hashed before the shuffle.
    SHA-256 is sequential, so the parts of a longer conversation are streamed through one task in
    order, one batch at a time.
    """
    parsed_df = parts_df.withColumns(
        {
            "turns": parse_turns(F.col("text")),
            "loss": extract_loss_text(F.col("text"), F.col("loss_spans")),
        }
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    hash_inputs = dict(zip(DIGEST_HASHES, [F.array_join(lines, ""), F.col("loss")]))
    count_exprs = dict(
        zip(DIGEST_SUMS, [F.size("turns"), F.length("loss"), F.length("text")])
    )
    summary_df = parsed_df.select(
        *PART_COLUMNS,
        *[expr.cast("long").alias(name) for name, expr in count_exprs.items()],
        *[
            F.when(F.col("n_parts") == 1, F.sha2(content, 256))
            .otherwise(content)
            .alias(name)
            for name, content in hash_inputs.items()
        ],
    )
    sorted_df = summary_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return sorted_df.mapInArrow(
        _digest_batches, summary_df.drop("part", "n_parts").schema
    )


def _group_turns_into_parts(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Group turns into sorted arrays of at most ``turns_per_part``, shuffling the text only once.

    Rows are partitioned by conversation and turn number range. Each range yields a single part
    unless it has duplicate turn numbers. Part numbers are derived from the row count of each range,
    which does not require reading the text column.
    """
    turn_number = F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1))
    normalized_df = turns_df.select(
        F.struct(F.col("conv_id").cast("long").alias("id")).alias("conversation"),
        integer_divide(turn_number, turns_per_part).alias("range"),
        turn_number.alias("turn"),
        *[F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")],
    )
    partition_cols = ["conversation", "range"]
    order_cols = ["turn", "role", "text"]
    conv_window = Window.partitionBy("conversation")
    part_counts_df = normalized_df.groupBy(partition_cols).agg(
        F.ceil(F.count("*") / turns_per_part).alias("parts")
    )
    part_offsets_df = part_counts_df.select(
        *partition_cols,
        F.zeroifnull(F.sum("parts").over(before(conv_window.orderBy("range")))).alias(
            "first_part"
        ),
        F.sum("parts").over(conv_window).alias("n_parts"),
    )
    row_index = (
        F.row_number().over(Window.partitionBy(partition_cols).orderBy(order_cols)) - 1
    )
    return (
        normalized_df.join(part_offsets_df, partition_cols)
        .withColumn(
            "part", F.col("first_part") + integer_divide(row_index, turns_per_part)
        )
        .groupBy(*partition_cols, "part", "n_parts")
        .agg(F.sort_array(F.collect_list(F.struct(order_cols))).alias("turns"))
        .select(F.col("conversation.id").alias("conv_id"), "part", "n_parts", "turns")
    )


def _turn_offsets(batch: pa.RecordBatch) -> np.ndarray:
    return lengths_to_offsets(batch["turns"].value_lengths().to_numpy())


def _format_batch(batch: pa.RecordBatch, loss_roles: Sequence[str]) -> pa.RecordBatch:
    turns = batch["turns"].flatten()
    turn_offsets = _turn_offsets(batch)
    roles = _escape(turns.field("role"), ROLE_ESCAPES)
    texts = _escape(turns.field("text"), TEXT_ESCAPES)
    text = _concat_segments(
        [TURN_START, roles, ROLE_END, texts, TURN_END], turn_offsets
    )

    header_lengths = len(TURN_START) + pc.utf8_length(roles).to_numpy() + len(ROLE_END)
    text_lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
    turn_starts = lengths_to_offsets(header_lengths + text_lengths + len(TURN_END))
    text_starts = (
        turn_starts[:-1]
        - turn_starts[turn_offsets][offsets_to_row_ids(turn_offsets)]
        + header_lengths
    )
    loss_indices = np.flatnonzero(
        pc.is_in(turns.field("role"), pa.array(loss_roles, pa.string()))
    )
    spans = pa.ListArray.from_arrays(
        np.searchsorted(loss_indices, turn_offsets).astype(np.int32),
        pa.StructArray.from_arrays(
            [text_starts[loss_indices], text_lengths[loss_indices]], ["start", "length"]
        ),
    )
    return (
        batch.select(PART_COLUMNS)
        .append_column("text", text)
        .append_column("loss_spans", spans)
    )


def _concat_segments(
    segments: Sequence[str | pa.Array], turn_offsets: np.ndarray
) -> pa.Array:
    """Concatenate segments into one string per group of turns delimited by ``turn_offsets``.

    Each segment is a constant or an array with one value per turn. Segment lengths determine the
    offsets into a shared buffer, and each segment column is scattered into it in one assignment.
    """
    columns = [
        as_bytes(
            pa.repeat(segment, turn_offsets[-1])
            if isinstance(segment, str)
            else segment
        )
        for segment in segments
    ]
    lengths = np.column_stack([np.diff(column.offsets) for column in columns])
    offsets = lengths_to_offsets(lengths.ravel())
    starts = offsets[:-1].reshape(lengths.shape)
    buffer = pa.allocate_buffer(offsets[-1])
    buffer_view = np.frombuffer(buffer, np.uint8)
    for index, column in enumerate(columns):
        buffer_view[concat_ranges(starts[:, index], lengths[:, index])] = column.values
    row_offsets = pa.py_buffer(offsets[turn_offsets * len(columns)])
    return pa.LargeStringArray.from_buffers(
        len(turn_offsets) - 1, row_offsets, buffer
    ).cast(pa.string())


def _escape(texts: pa.Array, escapes: Sequence[tuple[str, str]]) -> pa.Array:
    return reduce(
        lambda acc, escape: pc.replace_substring(acc, *escape), escapes, texts
    )


def _unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<\\"), F.lit("<"))


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = (part for batch in batches for part in batch.to_pylist())
    digests = (
        _digest_conversation(conv_id, group)
        for conv_id, group in groupby(parts, itemgetter("conv_id"))
    )
    for rows in batched(digests, DIGESTS_PER_BATCH):
        batch = pa.RecordBatch.from_pylist(list(rows))
        yield batch.set_column(0, "conv_id", batch["conv_id"].cast(pa.int64()))


def _digest_conversation(conv_id: int | None, parts: Iterator[dict]) -> dict:
    totals = dict.fromkeys(DIGEST_SUMS, 0)
    hashers = {name: hashlib.sha256() for name in DIGEST_HASHES}
    for part in parts:
        if part["n_parts"] == 1:
            return {name: part[name] for name in ("conv_id", *totals, *hashers)}
        for name in totals:
            totals[name] += part[name]
        for name, hasher in hashers.items():
            hasher.update(part[name].encode())
    digests = {name: hasher.hexdigest() for name, hasher in hashers.items()}
    return {"conv_id": conv_id, **totals, **digests}
