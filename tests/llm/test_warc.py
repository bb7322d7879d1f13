"""Tests for writing and reading WARC archives. The pages and file corruption are synthetic."""

import base64
import gzip
import hashlib
import re
import shutil
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from crossgrain.llm import warc
from crossgrain.llm.warc import ArchiveLayout, read_warc, write_warc
from tests.llm.corpus import generate_text, with_conflicting_columns

SCHEMA = "page_id bigint, url string, html string"
LAYOUT = ArchiveLayout(min_ranges=3, file_bytes=8000)
PAGES = [
    *(
        (n, f"https://site{n % 7}.example/{n}", f"<p>{generate_text(150, n % 80)}</p>")
        for n in range(100)
    ),
    (200, None, None),
    (201, "", ""),
    (202, "http://odd.example/a b\r\nWARC-Type: x/é", "\r\n\r\nWARC/1.1\r\n\r\n😀"),
    (203, "http://long.example", generate_text(20_000, 0)),
    *[(204, "http://twice.example", "twice")] * 2,
    (None, "http://nameless.example", "twice"),
]


def read_warc_files(archive_dir):
    return {
        file.name: file.read_bytes()
        for file in sorted(Path(archive_dir).glob("*.warc.gz"))
    }


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = str(tmp_path_factory.mktemp("warc") / "an archive")
    manifest_df = write_warc(
        with_conflicting_columns(spark.createDataFrame(PAGES, SCHEMA)),
        archive_dir,
        LAYOUT,
    )
    return archive_dir, sorted(manifest_df.collect())


def test_round_trip_preserves_every_page(spark, archive):
    records = read_warc(spark, archive[0]).collect()
    records_by_id = {record.record_id: record for record in records}
    assert len(records_by_id) == len(PAGES)
    restored_pages = Counter()
    for record in records:
        response = records_by_id[record.refers_to_record or record.record_id]
        payload = bytes(response.payload)
        canonical_id = min(
            n
            for n, _, html in PAGES
            if (html or "").encode() == payload and n is not None
        )
        assert response.page_id == canonical_id and response.record_type == "response"
        assert record.refers_to == (
            None if record.page_id == canonical_id else canonical_id
        )
        assert record.payload_bytes == len(payload)
        assert base64.b32decode(record.payload_digest) == hashlib.sha1(payload).digest()
        restored_pages[record.page_id, payload.decode()] += 1
    assert restored_pages == Counter(
        (page_id, html or "") for page_id, _, html in PAGES
    )


def test_files_are_sorted_rolled_by_size_and_listed_in_manifest(archive):
    archive_dir, manifest = archive
    files = read_warc_files(archive_dir)
    assert {path.name for path in Path(archive_dir).iterdir()} == {*files, "manifest"}
    assert [(e.file, e.bytes, e.sha256) for e in manifest] == [
        (name, len(data), hashlib.sha256(data).hexdigest())
        for name, data in files.items()
    ]
    assert all(
        entry.bytes <= LAYOUT.file_bytes or entry.records == 1 for entry in manifest
    )
    assert len({name.split("-")[1] for name in files}) == 3 < len(files)
    decompressed = [gzip.decompress(data) for data in files.values()]
    assert all(
        content.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        for content in decompressed
    )
    target_uris = re.findall(rb"\nWARC-Target-URI: (http.*)\r", b"".join(decompressed))
    assert target_uris == sorted(target_uris) and len(target_uris) == len(PAGES) - 2


def test_output_bytes_are_independent_of_row_order_and_plan(
    spark, archive, tmp_path, configure, no_broadcast
):
    configure("spark.sql.shuffle.partitions", "3")
    write_warc(
        spark.createDataFrame(PAGES[::-1], SCHEMA).repartition(5),
        f"{tmp_path}/b",
        LAYOUT,
    )
    assert read_warc_files(tmp_path / "b") == read_warc_files(archive[0])


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(n, "u", "ab" * (1 + n // 2)) for n in range(4)], SCHEMA
    )
    write_warc(
        pages_df, f"{tmp_path}/a", ArchiveLayout(min_ranges=1), min_revisit_bytes=4
    )
    references = {
        row.page_id: row.refers_to
        for row in read_warc(spark, f"{tmp_path}/a").collect()
    }
    assert references == {0: None, 1: None, 2: None, 3: 2}


def test_empty_archive_is_committed_and_never_overwritten(spark, tmp_path):
    pages_df = spark.createDataFrame([], SCHEMA)
    archive_dir = f"{tmp_path}/a"
    with pytest.raises(FileNotFoundError):
        read_warc(spark, archive_dir)
    assert (
        write_warc(pages_df, archive_dir).collect()
        == read_warc(spark, archive_dir).collect()
        == []
    )
    with pytest.raises(FileExistsError):
        write_warc(pages_df, archive_dir)


def test_read_detects_corrupt_file(spark, archive, tmp_path):
    archive_dir = shutil.copytree(archive[0], tmp_path / "copy")
    corrupt_file = archive_dir / archive[1][-1].file
    corrupt_file.write_bytes(
        gzip.compress(gzip.decompress(corrupt_file.read_bytes()).replace(b"OK", b"KO"))
    )
    with pytest.raises(PythonException, match="is damaged"):
        read_warc(spark, str(archive_dir)).collect()


def test_failed_write_leaves_no_partial_file(tmp_path):
    def yield_row_then_fail():
        page = {
            "page_id": 1,
            "url": "u",
            "sha1": b"",
            "payload": b"",
            "payload_bytes": 0,
        }
        yield page | {"content": "", "original": None}
        raise OSError("lost")

    with pytest.raises(OSError, match="lost"):
        list(
            warc._write_range(
                yield_row_then_fail(),
                f"file:{tmp_path}",
                0,
                "2020-01-01T00:00:00Z",
                LAYOUT,
            )
        )
    assert list(tmp_path.iterdir()) == []
