"""Read and write web archives: WARC 1.1 records in seekable Zstandard bundles, indexed by record id.

An archive is a directory containing `bundles/*.warc.zst` and a Parquet `index`. Executors open bundles through
PyArrow, so both PyArrow and Spark must support the file system: a shared mount, HDFS or an object store.
"""

import re
from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from hashlib import sha1
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from rinkhouse.llm.corpus import (
    beside_texts,
    checkpoint,
    deduplicate_by_id,
    read_corpus,
)
from rinkhouse.llm.seekable import SeekableReader, SeekableWriter
from rinkhouse.llm.tasks import Columns, rows_to_columns, map_batches
from rinkhouse.operators.joins import join_aggregate
from rinkhouse.sources.files import SharedFolder
from rinkhouse.sources.scratch import new_scratch_location

INDEX_SCHEMA = "record_id string, page_id bigint, bundle string, frame int, offset bigint, length bigint"
RECORD_SCHEMA = (
    "record_id string, page_id bigint, record_type string, url string, payload_digest string, "
    "refers_to_record string, payload binary"
)

# Standard WARC profile URI for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_NO_URL = "about:blank"
_BLANK_LINE = b"\r\n\r\n"
_FRAMES_PER_READ = 16


def write_archive(
    pages: DataFrame,
    location: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    frame_bytes: int = 1 << 18,
    bundle_bytes: int = 1 << 28,
) -> DataFrame:
    """Write one record per page (`page_id`, `url`, `html`) to a new archive and return its index.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest id is stored as a response
    and the others as revisits of it. Each task streams its pages into uniquely named bundles of about
    `bundle_bytes`. Only bundles referenced by the index belong to the archive, and Spark commits the index last,
    so failed or repeated task attempts add no extra records.

    Null html is stored as an empty payload, and a payload larger than `frame_bytes` produces an oversized frame. A
    null or empty url is stored as `about:blank`, and invalid URL characters are percent-encoded. Rows with a null
    id are dropped, rows are deduplicated by id, and other columns are ignored. Empty input gives an empty archive.
    """
    spark = pages.sparkSession
    location = SharedFolder(spark, location).absolute()
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    pages = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "coalesce(string(html), '') AS html",
    )
    pages = deduplicate_by_id(pages, "page_id", "html").selectExpr(
        "page_id", "url", "binary(html) AS payload"
    )

    def write_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        filesystem, folder = _bundle_folder(location)
        rows = _rows(batches)
        for first_row in rows:
            filesystem.create_dir(folder)
            bundle, entries = f"{uuid4().hex}.warc.zst", []
            with filesystem.open_output_stream(
                f"{folder}/{bundle}", compression=None
            ) as file:
                writer = SeekableWriter(file, frame_bytes)
                for page in chain([first_row], rows):
                    record_id, record = _format_record(date, **page)
                    entries.append(
                        (
                            record_id,
                            page["page_id"],
                            bundle,
                            *writer.add(record),
                            len(record),
                        )
                    )
                    if file.tell() >= bundle_bytes:
                        break
                writer.finish()
            yield rows_to_columns(entries)

    pages_with_refs = pages.join(
        beside_texts(_find_revisits(pages, min_revisit_bytes)), "page_id", "left"
    )
    map_batches(pages_with_refs, write_bundles, INDEX_SCHEMA).write.parquet(
        f"{location}/index"
    )
    return read_index(spark, location)


def read_index(spark: SparkSession, location: str) -> DataFrame:
    """Read the index: each record's id, page id, bundle, frame, and offset and length in the decompressed frame."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{location}/index")


def read_records(
    spark: SparkSession, location: str, record_ids: DataFrame | None = None
) -> DataFrame:
    """Read an archive's records, optionally filtered to those whose `record_id` is in `record_ids`.

    Only frames containing the requested records are fetched. A revisit has a null `payload` and references its
    response in `refers_to_record`. A frame or payload checksum mismatch fails the read.
    """
    location = SharedFolder(spark, location).absolute()
    index = read_index(spark, location)
    if record_ids is not None:
        index = index.join(record_ids.select("record_id"), "record_id", "semi")

    def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        filesystem, folder = _bundle_folder(location)
        for bundle, bundle_entries in groupby(_rows(batches), itemgetter("bundle")):
            with filesystem.open_input_file(f"{folder}/{bundle}") as file:
                reader = SeekableReader(file)
                for frame_idx, entries in groupby(bundle_entries, itemgetter("frame")):
                    frame = reader.frame(frame_idx)
                    spans = map(itemgetter("offset", "length"), entries)
                    yield rows_to_columns(
                        _parse_record(frame[offset : offset + length])
                        for offset, length in spans
                    )

    # Index rows are much smaller than their records, so derive the partition count from the total bytes to read.
    total_bytes = index.agg(F.sum("length")).first()[0] or 0
    n_partitions = max(spark.sparkContext.defaultParallelism, total_bytes >> 27)
    record_locations = index.select("bundle", "frame", "offset", "length")
    repartitioned = record_locations.repartition(
        n_partitions, "bundle", expr(f"frame DIV {_FRAMES_PER_READ}")
    )
    return map_batches(
        repartitioned.sortWithinPartitions("bundle", "frame", "offset"),
        read_frames,
        RECORD_SCHEMA,
    )


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Find pages that duplicate the payload of a page with a lower id; `original_id` is the lowest such id."""
    eligible = pages.filter(F.length("payload") >= min_bytes)
    hashed = checkpoint(
        eligible.selectExpr("page_id", "unhex(sha2(payload, 256)) AS content")
    )
    originals = hashed.groupBy("content").agg(
        F.min("page_id").alias("original_id"), count("*").alias("copies")
    )
    duplicates = join_aggregate(
        hashed, originals.filter("copies > 1"), ["content"], "inner"
    )
    return duplicates.filter("page_id <> original_id").select("page_id", "original_id")


def _format_record(
    date: str, page_id: int, url: str | None, payload: bytes, original_id: int | None
) -> tuple[str, bytes]:
    digest = _digest(payload)
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": _record_id(date, page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or _NO_URL, _URL_PUNCTUATION),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if original_id is None:
        block += payload
    else:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(date, original_id, digest),
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return fields["WARC-Record-ID"], header.encode() + _BLANK_LINE + block + _BLANK_LINE


def _parse_record(record: bytes) -> tuple:
    header, _, body = record.partition(_BLANK_LINE)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    record_id = fields["WARC-Record-ID"]
    record_type = fields["WARC-Type"]
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = None
    if record_type == "response":
        payload = body[: int(fields["Content-Length"])].partition(_BLANK_LINE)[2]
        if _digest(payload) != digest:
            raise ValueError(f"the payload of {record_id} doesn't match its digest")
    page_id = int(fields["WARC-Page-ID"])
    url = fields["WARC-Target-URI"]
    return (
        record_id,
        page_id,
        record_type,
        url,
        digest,
        fields.get("WARC-Refers-To"),
        payload,
    )


def _digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def _record_id(date: str, page_id: int, digest: str) -> str:
    """Build a deterministic record id, so a revisit can derive its response's id without a lookup."""
    return f"<{uuid5(NAMESPACE_URL, f'{date}/{page_id}/{digest}').urn}>"


def _rows(batches: Iterator[pa.RecordBatch], chunk_size: int = 256) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_size):
            yield from batch.slice(start, chunk_size).to_pylist()


def _bundle_folder(location: str) -> tuple[FileSystem, str]:
    """Resolve an archive's Hadoop URI to a PyArrow file system and the path of its bundle directory."""
    if location.startswith("file:"):
        return LocalFileSystem(), f"{location.removeprefix('file:')}/bundles"
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", f"{location}/bundles"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, then read back each record's type, payload size, digest and original page id."""
    location = new_scratch_location(spark, "archive")
    write_archive(read_corpus(spark, data_dir, "pages"), location)
    records = checkpoint(
        read_records(spark, location)
        .withColumn("bytes", F.length("payload").cast("bigint"))
        .drop("payload", "url")
    )
    responses = records.filter("record_type = 'response'")
    revisits = records.filter("record_type = 'revisit'").drop("bytes")
    originals = responses.selectExpr(
        "record_id AS refers_to_record", "page_id AS refers_to", "bytes"
    )
    return responses.unionByName(
        revisits.join(originals, "refers_to_record", "left"), True
    ).selectExpr(
        "page_id",
        "bytes AS payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
