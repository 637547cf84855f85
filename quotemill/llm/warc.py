"""Indexed WARC archives that support fetching selected records by byte range.

An archive is a directory: ``records`` holds the ``.warc.gz`` files, ``index`` one Parquet row per
record, and ``crawl`` the archive's id and date. Tasks access the files through PyArrow, so the
directory can be on a shared mount, HDFS, S3 or any other filesystem that PyArrow supports.
"""

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quotemill.llm.columnar import text_slices
from quotemill.llm.frames import (
    join_ids,
    deduplicate_by_id,
    integer_divide,
    repartition_for_compute,
)
from quotemill.llm.warc_records import CrawlMetadata, parse_page_record
from quotemill.operators.joins import lookup_join
from quotemill.sources.scratch import stage

INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORDS_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "target_uri": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
ENTRIES_PER_BATCH = 4_096
WRITE_BUFFER_BYTES = 1 << 20
SPLIT_BYTES = 32 << 20

ByteRange = tuple[int, int]


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    min_revisit_bytes: int = 1_000,
    max_file_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write rows of ``page_id``, ``url`` and ``html`` to a new archive and return its index.

    The payload is the UTF-8 HTML, or empty for null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the highest id gets a response record, the rest revisits.
    The target URI is the percent-encoded URL, or ``about:blank``; the index keeps the original URL.
    Rows are deduplicated by id. Rows with a null id and any extra columns are ignored.

    Each task attempt writes uniquely named files, and only the attempt that Spark commits is
    indexed, so orphaned files from a lost executor are never read.
    """
    spark = pages.sparkSession
    timestamp = (captured_at or datetime.now(UTC)).astimezone(UTC)
    crawl = CrawlMetadata(uuid.uuid4(), timestamp.strftime("%Y-%m-%dT%H:%M:%SZ"))
    records_dir = f"{_create_archive_dir(spark, archive_dir, crawl)}/records"

    payload = F.coalesce("html", F.lit("")).cast("binary")
    captures = deduplicate_by_id(pages, "page_id", "html", "url").select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        F.sha1(payload).alias("payload_digest"),
    )
    with_revisits = join_ids(
        captures, _find_revisits(captures, min_revisit_bytes), "page_id", "left"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch[rows] for batch in batches for rows in text_slices(batch["payload"])
        )
        rows = chain.from_iterable(batch_slice.to_pylist() for batch_slice in slices)
        entries = _write_files(rows, records_dir, crawl, max_file_bytes)
        for chunk in batched(entries, ENTRIES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(chunk), INDEX_SCHEMA)

    with_revisits.mapInArrow(
        write_partition, from_arrow_schema(INDEX_SCHEMA)
    ).write.parquet(f"{archive_dir}/index")
    return read_index(spark, archive_dir)


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the index: one row per record with its page id, URL, payload digest, file and byte range."""
    index = spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(
        f"{archive_dir}/index"
    )
    records_dir = F.regexp_replace("_metadata.file_path", "index/[^/]*$", "records/")
    return index.withColumn("file", F.concat(records_dir, "file"))


def read_records(
    entries: DataFrame, max_gap_bytes: int = 64 << 10, max_read_bytes: int = 2 << 20
) -> DataFrame:
    """Fetch, validate and parse the records for the given index entries, ignoring duplicate entries.

    Records at most ``max_gap_bytes`` apart are coalesced into one read. Revisit records have a
    payload size and digest, but a null ``payload``.
    """
    locations = entries.select("file", "offset", "length")
    partitioned = repartition_for_compute(
        locations, "file", integer_divide(F.col("offset"), SPLIT_BYTES)
    )
    read_partition = partial(
        _read_record_batches, max_gap_bytes=max_gap_bytes, max_read_bytes=max_read_bytes
    )
    return partitioned.sortWithinPartitions("file", "offset").mapInArrow(
        read_partition, from_arrow_schema(RECORDS_SCHEMA)
    )


def read_pages(entries: DataFrame, index: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and ``html`` for ``entries`` of ``index``, resolving revisits."""
    requested = entries.select(
        "page_id", "url", F.coalesce("refers_to", "page_id").alias("response")
    )
    response_ids = requested.select(F.col("response").alias("page_id")).distinct()
    responses = read_records(index.join(response_ids, "page_id", "left_semi")).select(
        F.col("page_id").alias("response"),
        F.col("payload").cast("string").alias("html"),
    )
    return lookup_join(requested, responses, ["response"], spread_by="page_id").drop(
        "response"
    )


def coalesce_ranges(
    ranges: Iterator[ByteRange], max_gap_bytes: int, max_read_bytes: int
) -> Iterator[list[ByteRange]]:
    """Group sorted ``(start, end)`` ranges so that each group can be fetched in a single read."""
    group: list[ByteRange] = []
    for start, end in ranges:
        if group and (
            start - group[-1][1] > max_gap_bytes or end - group[0][0] > max_read_bytes
        ):
            yield group
            group = []
        group.append((start, end))
    if group:
        yield group


def _create_archive_dir(
    spark: SparkSession, archive_dir: str, crawl: CrawlMetadata
) -> str:
    """Write the crawl metadata and return the directory's full URI. Fails if the archive exists."""
    metadata_columns = {
        "crawl_id": F.lit(str(crawl.namespace)),
        "captured_at": F.lit(crawl.date),
    }
    metadata = spark.range(1, numPartitions=1).withColumns(metadata_columns).drop("id")
    metadata.write.parquet(f"{archive_dir}/crawl")
    file_uri = (
        spark.read.schema(metadata.schema)
        .parquet(f"{archive_dir}/crawl")
        .inputFiles()[0]
    )
    return file_uri.rsplit("/", 2)[0]


def _find_revisits(captures: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return ``page_id`` and ``refers_to`` for each revisit. Only ids and digests are shuffled."""
    large_captures = captures.where(F.length("payload") >= min_revisit_bytes)
    digests = stage(
        large_captures.select("page_id", F.unhex("payload_digest").alias("digest"))
    )
    groups = digests.groupBy("digest").agg(
        F.max("page_id").alias("refers_to"), F.count("*")
    )
    duplicate_digests = stage(
        groups.where(groups[-1] > 1).select("digest", "refers_to")
    )
    duplicate_pages = lookup_join(
        digests, duplicate_digests, ["digest"], spread_by="page_id"
    )
    return stage(
        duplicate_pages.where("page_id != refers_to").select("page_id", "refers_to")
    )


def _write_files(
    pages: Iterator[dict], records_dir: str, crawl: CrawlMetadata, max_file_bytes: int
) -> Iterator[dict]:
    """Write the pages into files of about ``max_file_bytes`` and yield their index entries."""
    fs, path = FileSystem.from_uri(records_dir)
    for first_page in pages:
        file_name = f"{uuid.uuid4().hex}.warc.gz"
        fs.create_dir(path)
        with fs.open_output_stream(
            f"{path}/{file_name}", None, WRITE_BUFFER_BYTES
        ) as file:
            offset = file.write(crawl.info_record(file_name))
            for page in chain([first_page], pages):
                content = page.pop("payload"), page["payload_digest"], page["refers_to"]
                length = file.write(
                    crawl.page_record(page["page_id"], page["url"], *content)
                )
                yield {**page, "file": file_name, "offset": offset, "length": length}
                offset += length
                if offset >= max_file_bytes:
                    break


def _read_record_batches(
    batches: Iterator[pa.RecordBatch], max_gap_bytes: int, max_read_bytes: int
) -> Iterator[pa.RecordBatch]:
    locations = chain.from_iterable(
        zip(*batch.to_pydict().values()) for batch in batches
    )
    for uri, file_locations in groupby(locations, itemgetter(0)):
        ranges = (
            (offset, offset + length)
            for (_, offset, length), _ in groupby(file_locations)
        )
        fs, path = FileSystem.from_uri(uri)
        with fs.open_input_file(path) as file:
            for group in coalesce_ranges(ranges, max_gap_bytes, max_read_bytes):
                base_offset = group[0][0]
                data = file.read_at(group[-1][1] - base_offset, base_offset)
                members = (
                    data[start - base_offset : end - base_offset]
                    for start, end in group
                )
                yield pa.RecordBatch.from_pylist(
                    list(map(parse_page_record, members)), RECORDS_SCHEMA
                )
