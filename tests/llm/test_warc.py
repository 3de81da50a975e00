import io
import random
from base64 import b32encode
from datetime import UTC, datetime
from hashlib import sha1

import pytest
import zstandard
from hypothesis import given
from hypothesis import strategies as st

from rinkhouse.llm.seekable import SeekableReader, SeekableWriter
from rinkhouse.llm.warc import archived_pages, read_records, write_archive
from tests.llm.support import index_by_id, generate_text
from tests.support import make_df, to_sorted_tuples

PAGE_SCHEMA = "page_id bigint, url string, html string"


def build_seekable_file(
    records: list[bytes], frame_bytes: int
) -> tuple[bytes, list[tuple[int, int]]]:
    buffer = io.BytesIO()
    writer = SeekableWriter(buffer, frame_bytes)
    positions = [writer.add(record) for record in records]
    writer.finish()
    return buffer.getvalue(), positions


def decompress(content: bytes) -> bytes:
    return (
        zstandard.ZstdDecompressor()
        .stream_reader(content, read_across_frames=True)
        .read()
    )


@given(st.lists(st.binary(min_size=1, max_size=50)), st.integers(1, 120))
def test_seekable_file_supports_random_access_and_standard_decompression(
    records, frame_bytes
):
    content, positions = build_seekable_file(records, frame_bytes)
    reader = SeekableReader(io.BytesIO(content))
    assert all(
        reader.frame(frame)[offset:].startswith(record)
        for record, (frame, offset) in zip(records, positions)
    )
    assert decompress(content) == b"".join(records) and content.endswith(
        bytes.fromhex("b1ea928f")
    )


def test_corruption_is_detected_and_isolated_to_its_frame():
    content, _ = build_seekable_file([b"first record", b"second record"], 1)
    # Simulate corruption in the first frame.
    reader = SeekableReader(io.BytesIO(content.replace(b"first", b"frost")))
    assert reader.frame(1) == b"second record"
    with pytest.raises(ValueError, match="damaged"):
        reader.frame(0)
    with pytest.raises(ValueError, match="seek table"):
        SeekableReader(io.BytesIO(content[:-1]))


def test_archive_round_trips_pages_and_supports_index_lookups(spark, tmp_path):
    rng = random.Random(1)
    archive_dir = tmp_path / "an archive"
    payloads = [
        "\r\n\r\nWARC/1.1\r\n\r\n",
        "é\0",
        generate_text(rng, 300_000),
        *(generate_text(rng, 50) for _ in range(60)),
    ]
    urls = [
        None,
        "http://example.com/é\r\nWARC-Type: x",
        *["http://example.com/?a=1"] * 61,
    ]
    pages_df = make_df(spark, PAGE_SCHEMA, zip(range(63), urls, payloads)).coalesce(2)
    index_df = write_archive(
        pages_df,
        str(archive_dir),
        datetime(2025, 1, 2, tzinfo=UTC),
        frame_bytes=2000,
        bundle_bytes=4000,
    )
    rows_by_id = index_by_id(read_records(spark, str(archive_dir)), "page_id")
    assert [
        rows_by_id[page_id]["payload"].decode() for page_id in sorted(rows_by_id)
    ] == payloads
    assert [rows_by_id[0]["url"], rows_by_id[1]["url"]] == [
        "about:blank",
        "http://example.com/%C3%A9%0D%0AWARC-Type:%20x",
    ]
    bundles = [
        decompress(path.read_bytes()) for path in (archive_dir / "bundles").iterdir()
    ]
    assert len(bundles) > 2
    assert (
        sum(
            bundle.count(b"\r\nWARC-Date: 2025-01-02T00:00:00Z\r\n")
            for bundle in bundles
        )
        == 63
    )
    assert to_sorted_tuples(
        read_records(spark, str(archive_dir), index_df.filter("page_id IN (7, 40)")),
        "page_id",
    ) == [(7,), (40,)]


def test_small_payloads_are_not_deduplicated_and_orphaned_bundles_are_ignored(
    spark, tmp_path
):
    pages_df = make_df(
        spark,
        PAGE_SCHEMA,
        [(1, "u", "abc"), (2, "u", "abc"), (3, "u", "abcd"), (4, "u", "abcd")],
    )
    write_archive(pages_df, str(tmp_path), min_revisit_bytes=4)
    (tmp_path / "bundles" / "lost-task.warc.zst").write_bytes(b"made up for the test")
    actual = to_sorted_tuples(
        read_records(spark, str(tmp_path)), "page_id", "record_type"
    )
    assert actual == [(1, "response"), (2, "response"), (3, "response"), (4, "revisit")]


def test_job_handles_dirty_and_empty_input(spark, tmp_path):
    def digest(html: str) -> str:
        return b32encode(sha1(html.encode()).digest()).decode()

    rows = [(5, "u", "é"), (3, None, "é"), (3, None, "é"), (9, "u", "é")]
    rows += [(1, "u", None), (2, "", ""), (None, "u", "x")]
    pages_df = make_df(spark, PAGE_SCHEMA, rows).selectExpr(
        "*", "1 AS payload", "2 AS original_id", "3 AS record_type"
    )
    pages_df.write.parquet(f"{tmp_path}/odd/pages.parquet")
    pages_df.limit(0).write.parquet(f"{tmp_path}/none/pages.parquet")
    assert to_sorted_tuples(archived_pages(spark, f"{tmp_path}/none")) == []
    assert to_sorted_tuples(archived_pages(spark, f"{tmp_path}/odd")) == [
        (1, 0, digest(""), "response", None),
        (2, 0, digest(""), "revisit", 1),
        (3, 2, digest("é"), "response", None),
        (5, 2, digest("é"), "revisit", 3),
        (9, 2, digest("é"), "revisit", 3),
    ]
