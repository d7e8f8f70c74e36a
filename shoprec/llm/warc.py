"""Write WARC archives and read them through an index instead of a full scan.

Writing produces WARC files and an index table with the offset, length, URL and digest of every
record. To read, filter the index like any other table. The selected records are sorted by offset
and fetched with coalesced range reads, so small selections and very large files are both handled
efficiently.

Archives can be on any file system that both Spark and PyArrow can access, such as HDFS, S3 or a
mounted volume.
"""

from __future__ import annotations

import gzip
import hashlib
import math
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain, islice, pairwise

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shoprec.llm import batches, warc_records
from shoprec.scaling.scratch import materialize
from shoprec.scaling.skew import skew_aware_join
from shoprec.sources.files import qualify_path

ARCHIVE_BYTES, ARCHIVE_RECORDS = 2**30, 100_000
# Reading through a gap of this size costs about as much as another object store range request.
MAX_GAP_BYTES = 2**18
MAX_READ_BYTES = 2**22
MIN_TASK_BYTES, MAX_TASK_BYTES = 2**20, 2**26
ROW_BATCH_SIZE = 4096

_RECORD_KEY_FIELDS = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "record_type": pa.string(),
    "payload_digest": pa.string(),
}
INDEX_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        **_RECORD_KEY_FIELDS,
    }
)
RECORD_SCHEMA = pa.schema(
    {
        **_RECORD_KEY_FIELDS,
        "payload_bytes": pa.int64(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row to a new folder and return its index.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest
    id is written as a response and the rest as revisits of it. Null html becomes an empty payload,
    and a null or empty URL becomes `about:blank`. Rows with a null id, or with the same id as the
    response, are also written as responses. Other columns are ignored, and empty input produces an
    empty index.

    The index is stored in `folder`/index. Each archive is moved to its final name only once it is
    complete, and the index is committed last, so it never references a failed task's partial output.
    """
    date = (
        (captured or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed_pages = pages.select(
        F.col("page_id").cast("bigint"),
        "url",
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    originals = (
        hashed_pages.where(
            F.isnotnull("page_id") & (F.length("payload") >= min_revisit_bytes)
        )
        .groupBy("content")
        .agg(
            F.min(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("n_pages"),
        )
        .where("n_pages > 1")
    )
    original = F.when(F.col("original.page_id") != F.col("page_id"), F.col("original"))
    records = skew_aware_join(
        hashed_pages, materialize(originals, "originals"), "content", "left"
    ).select(
        "page_id",
        "url",
        "payload",
        original["page_id"].alias("refers_to"),
        original["url"].alias("refers_to_url"),
    )
    folder = qualify_path(pages.sparkSession, folder)
    write_partition = partial(
        _write_partition, folder=f"{folder}/archives", date=date, limit=archive_bytes
    )
    records.mapInArrow(write_partition, from_arrow_schema(INDEX_SCHEMA)).write.parquet(
        f"{folder}/index"
    )
    return read_index(pages.sparkSession, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index written by `write_archives`."""
    return spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(f"{folder}/index")


def index_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Build an index for a folder of unindexed `.warc.gz` files, streaming each file once."""

    def index_partition(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in chain.from_iterable(batch["path"].to_pylist() for batch in rows):
            file_system, path = _resolve_filesystem(archive)
            with file_system.open_input_stream(path, compression=None) as stream:
                entries = (
                    warc_records.parse_record(record)
                    | {
                        "archive": archive,
                        "offset": offset,
                        "length": length,
                        "payload": None,
                    }
                    for offset, length, record in warc_records.members(stream)
                )
                while entry_batch := list(islice(entries, ROW_BATCH_SIZE)):
                    yield pa.RecordBatch.from_pylist(entry_batch, INDEX_SCHEMA)

    files = spark.read.load(folder, "binaryFile", pathGlobFilter="*.warc.gz")
    return files.select("path").mapInArrow(
        index_partition, from_arrow_schema(INDEX_SCHEMA)
    )


def read_records(
    index_entries: DataFrame, max_gap_bytes: int = MAX_GAP_BYTES
) -> DataFrame:
    """Read the record for each row of `index_entries`, with the columns of `RECORD_SCHEMA`.

    All values come from the archive. Payloads are validated against their digests, and a corrupt
    record fails the job. Revisits have a null `payload`; see `resolve_revisit_payloads`.
    """
    locations = index_entries.select("archive", "offset", "length").dropna()
    n_bytes = locations.agg(F.sum("length")).first()[0] or 1
    n_cores = index_entries.sparkSession.sparkContext.defaultParallelism
    n_tasks = math.ceil(
        max(n_bytes / MAX_TASK_BYTES, min(n_cores, n_bytes / MIN_TASK_BYTES))
    )
    return (
        locations.repartitionByRange(n_tasks, "archive", "offset")
        .sortWithinPartitions("archive", "offset")
        .mapInArrow(
            partial(_read_partition, max_gap=max_gap_bytes),
            from_arrow_schema(RECORD_SCHEMA),
        )
    )


def resolve_revisit_payloads(records: DataFrame, index: DataFrame) -> DataFrame:
    """Fill in the `payload` of revisits, looking up each original in `index` and reading it once."""
    revisits = materialize(
        records.where("record_type = 'revisit'").drop("payload"), "revisits"
    )
    locations = (
        index.where("record_type = 'response'")
        .groupBy("payload_digest")
        .agg(F.min(F.struct("archive", "offset", "length")).alias("place"))
        .join(revisits.select("payload_digest").distinct(), "payload_digest")
    )
    originals = read_records(materialize(locations.select("place.*"), "places"))
    originals = materialize(originals.select("payload_digest", "payload"), "payloads")
    resolved_revisits = skew_aware_join(revisits, originals, "payload_digest", "left")
    return records.where("record_type IS DISTINCT FROM 'revisit'").unionByName(
        resolved_revisits
    )


def coalesce_ranges(
    byte_ranges: Iterable[tuple[int, int]],
    max_gap: int,
    max_bytes: int = MAX_READ_BYTES,
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted (offset, length) pairs so that each group can be fetched in a single read."""
    group, end = [], 0
    for offset, length in byte_ranges:
        if group and (
            offset - end > max_gap or offset + length - group[0][0] > max_bytes
        ):
            yield group
            group = []
        group.append((offset, length))
        end = offset + length
    if group:
        yield group


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith(("/", "file:")):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _write_partition(
    rows: Iterator[pa.RecordBatch], folder: str, date: str, limit: int
) -> Iterator[pa.RecordBatch]:
    file_system, path = _resolve_filesystem(folder)
    chunks = (
        batch[row_slice]
        for batch in rows
        for row_slice in batches.slice_texts(batch["payload"])
    )
    pages = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
    for archive_idx, first_page in enumerate(pages):
        file_system.create_dir(path)
        temp_path = f"{path}/.{uuid.uuid4().hex}.open"
        with file_system.open_output_stream(temp_path, None, MAX_READ_BYTES) as stream:
            entries, checksum = _fill_archive(
                stream, chain([first_page], pages), date, limit
            )
        # The checksum makes retries idempotent: the same records produce the same file name, and
        # a name is never reused for different content.
        file_name = f"pages-{TaskContext.get().partitionId():05}-{archive_idx:04}-{checksum}.warc.gz"
        file_system.move(temp_path, f"{path}/{file_name}")
        index_entries = [
            entry | {"archive": f"{folder}/{file_name}"} for entry in entries
        ]
        yield pa.RecordBatch.from_pylist(index_entries, INDEX_SCHEMA)


def _fill_archive(
    stream: pa.NativeFile, pages: Iterator[dict], date: str, limit: int
) -> tuple[list[dict], str]:
    """Write pages until the archive is full; return their index entries and its checksum."""
    entries, offset, checksum = [], 0, hashlib.sha1()
    for page in islice(pages, ARCHIVE_RECORDS):
        digest = warc_records.payload_digest(page["payload"])
        record = warc_records.format_record(page, digest, date)
        stream.write(record)
        checksum.update(record)
        entries.append(
            {
                "offset": offset,
                "length": len(record),
                "page_id": page["page_id"],
                "url": warc_records.encode_target_uri(page["url"]),
                "record_type": "response" if page["refers_to"] is None else "revisit",
                "payload_digest": digest,
            }
        )
        offset += len(record)
        if offset >= limit:
            break
    return entries, checksum.hexdigest()[:16]


def _read_partition(
    rows: Iterator[pa.RecordBatch], max_gap: int
) -> Iterator[pa.RecordBatch]:
    for batch in rows:
        archives, offsets, lengths = (
            column.to_numpy(False) for column in batch.columns
        )
        for run_start, run_end in pairwise(batches.run_offsets(archives)):
            file_system, path = _resolve_filesystem(archives[run_start])
            byte_ranges = zip(
                offsets[run_start:run_end].tolist(),
                lengths[run_start:run_end].tolist(),
                strict=True,
            )
            with file_system.open_input_file(path) as archive:
                for group in coalesce_ranges(byte_ranges, max_gap):
                    start = group[0][0]
                    data = archive.read_at(sum(group[-1]) - start, start)
                    gzip_members = (
                        data[offset - start : offset - start + length]
                        for offset, length in group
                    )
                    records = [
                        warc_records.parse_record(gzip.decompress(member))
                        for member in gzip_members
                    ]
                    yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
