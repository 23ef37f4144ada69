import base64
import hashlib
import io
import struct
from datetime import UTC, datetime

import pyarrow as pa
import pytest
import zstandard

from growthcast.llm import queries
from growthcast.llm.seekable import SeekableReader
from growthcast.llm.warc import WarcArchive
from growthcast.llm.warc_records import format_record, parse_record, record_id
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_tuples,
    generate_text,
    create_partitioned_df,
    with_clashing_columns,
)

SCHEMA = "page_id BIGINT, url STRING, html STRING"
# Synthetic inputs, including a page that mimics a WARC record and a URL attempting header injection.
HTML_BODIES = [*EDGE_CASE_TEXTS, "\r\n\r\nWARC/1.1\r\nContent-Length: 9\r\n\r\n"]
HTML_BODIES += [generate_text(seed if seed % 3 else 0, 200) for seed in range(150)]
PAGES = [
    *(
        (page_id, f"https://example.org/{page_id}?q=a%20b", html)
        for page_id, html in enumerate(HTML_BODIES)
    ),
    (900, "https://example.org/é x\r\nWARC-Type: revisit", "injected"),
    *[(901, None, "one")] * 2,
    *[(902, "", "twice")] * 2,
    (None, None, "one"),
]


def expected_records() -> list[tuple]:
    records = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        canonical_id = min(
            i
            for i, _, other_html in PAGES
            if i is not None and (other_html or "") == (html or "")
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_fields = (
            ("response", None, payload)
            if page_id in (None, canonical_id)
            else ("revisit", canonical_id, None)
        )
        records.append((page_id, len(payload), digest, *type_fields))
    return sorted(records, key=repr)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("an archive")
    pages_df = with_clashing_columns(create_partitioned_df(spark, PAGES, SCHEMA))
    captured_at = datetime(2024, 3, 5, 14, tzinfo=UTC)
    archive = WarcArchive(spark, str(archive_dir))
    archive.write(
        pages_df, captured_at=captured_at, frame_bytes=5000, bundle_bytes=9000
    )
    return archive_dir


def test_read_returns_all_pages_and_ignores_orphaned_bundles(spark, folder):
    (folder / "bundles" / "lost-attempt.part").write_bytes(b"half a bundle")
    records_df = WarcArchive(spark, str(folder)).read()
    assert (
        collect_sorted_tuples(records_df.drop("record_id", "url")) == expected_records()
    )
    urls = dict(records_df.select("page_id", "url").collect())
    assert (urls[4], urls[901]) == ("https://example.org/4?q=a%20b", "about:blank")
    assert urls[900] == "https://example.org/%C3%A9%20x%0D%0AWARC-Type:%20revisit"


def test_bundles_use_seekable_zstd_format_and_index_locates_records(spark, folder):
    frames = {}
    for path in (folder / "bundles").glob("*.warc.zst"):
        data = path.read_bytes()
        num_frames, flags, magic = struct.unpack("<IBI", data[-9:])
        seek_table, stream = data[-17 - 8 * num_frames :], io.BytesIO(data)
        assert (flags, magic) == (0, 0x8F92EAB1)
        assert struct.unpack("<II", seek_table[:8]) == (0x184D2A5E, len(seek_table) - 8)
        sizes = list(struct.iter_unpack("<II", seek_table[8:-9]))
        frames[path.name] = [
            zstandard.decompress(stream.read(compressed_size))
            for compressed_size, _ in sizes
        ]
        assert list(map(len, frames[path.name])) == [
            decompressed_size for _, decompressed_size in sizes
        ]
        decompressed = (
            zstandard.ZstdDecompressor()
            .stream_reader(data, read_across_frames=True)
            .read()
        )
        assert stream.read() == seek_table and decompressed == b"".join(
            frames[path.name]
        )

    index = WarcArchive(spark, str(folder)).index().collect()
    assert len(frames) > 3 and any(entry.offset and entry.frame for entry in index)
    for entry in index:
        header = (
            frames[entry.bundle][entry.frame][entry.offset :]
            .split(b"\r\n\r\n")[0]
            .decode()
        )
        assert (
            header.startswith("WARC/1.1\r\n")
            and f"WARC-Record-ID: {entry.record_id}" in header
        )
        assert "WARC-Date: 2024-03-05T14:00:00Z" in header


def test_fetch_reads_only_the_target_frame(spark, tmp_path):
    archive = WarcArchive(spark, str(tmp_path))
    archive.write(
        create_partitioned_df(spark, PAGES[20:40], SCHEMA, parts=1), frame_bytes=1
    )
    entry = archive.index().filter("frame > 0").first()
    # Simulate corruption in the first frame.
    bundle = tmp_path / "bundles" / entry.bundle
    bundle.write_bytes(b"\0" * 40 + bundle.read_bytes()[40:])
    record_ids_df = create_partitioned_df(
        spark, [[entry.record_id]] * 2 + [[record_id(-1)]], "record_id STRING"
    )
    assert [row.page_id for row in archive.fetch(record_ids_df).collect()] == [
        entry.page_id
    ]
    with pytest.raises(Exception, match="ZstdError"):
        archive.read().collect()


def test_detects_corrupt_data():
    record = format_record(1, None, b"payload", None, "2024-03-05T14:00:00Z")
    with pytest.raises(ValueError, match="digest"):
        parse_record(record.replace(b"payload", b"paylode"))
    with pytest.raises(ValueError, match="No WARC record"):
        parse_record(record, 1)
    for data in (b"", record):
        with pytest.raises(ValueError, match="seek table"):
            SeekableReader(pa.BufferReader(data))


def test_empty_input_produces_empty_archive(spark, tmp_path):
    create_partitioned_df(spark, [], SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    records_df = queries.archived_pages(spark, tmp_path)
    assert records_df.count() == 0 and records_df.columns[-2:] == [
        "record_type",
        "refers_to",
    ]
