"""Archives by exact round trip and against Python's own ZIP reader. Pages and damage are made up for the tests."""

import base64
import gzip
import hashlib
import json
import zipfile
from pathlib import Path
from typing import BinaryIO

import pyarrow as pa
import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import sort_rows, read_rows, values
from touchline.llm import joins, queries, warc_records, web_archives, zip_directory
from touchline.sources.tables import create_small_dataframe

RECORD_COLUMNS = ("page_id", "record_type", "refers_to", "payload")


def create_pages_df(spark, rows):
    return create_small_dataframe(
        spark, rows, "page_id bigint, url string, html string"
    ).coalesce(2)


def read_archive_records(spark, folder):
    return web_archives.read_records(
        web_archives.read_index_entries(web_archives.list_archives(spark, str(folder)))
    )


def round_trip(pages_df, folder, **options):
    web_archives.write_archives(pages_df, str(folder), queries.CAPTURED_AT, **options)
    return web_archives.resolve_revisits(
        read_archive_records(pages_df.sparkSession, folder)
    )


def make_warc_record(record_id: int) -> bytes:
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n  urn:{record_id}\r\nContent-Length: 9"
    return f"{header}\r\n\r\nbody\r\n\r\n{record_id}\r\n\r\n".encode()


def write_external_archive(
    path: Path | BinaryIO,
    records: list[bytes],
    index_name="index.cdx",
    method=zipfile.ZIP_STORED,
) -> None:
    offsets = [sum(map(len, records[:count])) for count in range(len(records))]
    lines = [
        f"key 2025 {json.dumps({'filename': 'ä.warc', 'offset': str(offset), 'length': len(record)})}\n".encode()
        for offset, record in zip(offsets, records, strict=True)
    ]
    with zipfile.ZipFile(path, "w") as archive:
        archive.comment = (
            b"PK\5\6 in a comment that is long enough to pass for a record"
        )
        index = b"".join(
            map(gzip.compress, lines) if index_name.endswith(".gz") else lines
        )
        archive.writestr(f"indexes/{index_name}", index, zipfile.ZIP_DEFLATED)
        archive.writestr("archive/ä.warc", b"".join(records), method)


def test_round_trip_preserves_sample_payload_sizes_and_digests(spark, small_folder):
    payloads = {
        row["page_id"]: row["html"].encode() for row in read_rows(small_folder, "pages")
    }
    expected = [
        (page_id, len(html), base64.b32encode(hashlib.sha1(html).digest()).decode())
        for page_id, html in payloads.items()
    ]
    result_df = queries.archive_round_trip(spark, small_folder)
    assert values(result_df, "page_id", "payload_bytes", "payload_digest") == sorted(
        expected
    )


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, -1])
def test_duplicates_refer_to_max_page_id_and_edge_cases_round_trip(
    spark, settings, monkeypatch, tmp_path, broadcast_bytes
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    large_payload = "é" * 3_000_000
    warc_like_payload = "\r\n\r\nWARC/1.1\r\n\r\n"
    rows = [
        (1, "http://a.example/", "x"),
        (9, None, "x"),
        (9, None, "x"),
        (None, "http://b.example/a b\r\n", "x"),
    ]
    rows += [
        (2, "u", None),
        (3, "u", ""),
        (4, "u", large_payload),
        (None, None, warc_like_payload),
    ]
    result_df = round_trip(
        with_conflicting_columns(create_pages_df(spark, rows)), tmp_path / "a folder"
    )
    assert values(result_df, *RECORD_COLUMNS) == sort_rows(
        [
            (1, "revisit", 9, b"x"),
            (9, "response", None, b"x"),
            (9, "response", None, b"x"),
            (None, "revisit", 9, b"x"),
            (2, "revisit", 3, b""),
            (3, "response", None, b""),
            (4, "response", None, large_payload.encode()),
            (None, "response", None, warc_like_payload.encode()),
        ]
    )
    assert ("http://b.example/a%20b%0D%0A",) in values(result_df, "url")


def test_small_payloads_are_not_deduplicated_and_archives_roll_over_at_size_limit(
    spark, tmp_path
):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    result_df = round_trip(
        create_pages_df(spark, rows), tmp_path, min_revisit_bytes=3, archive_bytes=1
    )
    assert values(result_df, "page_id", "refers_to") == [
        (1, None),
        (2, None),
        (3, 4),
        (4, None),
    ]
    assert len(list(tmp_path.glob("*.wacz"))) == 4


def test_archives_are_readable_by_other_tools_and_uncommitted_files_are_ignored(
    spark, tmp_path
):
    web_archives.write_archives(
        create_pages_df(spark, [(1, "https://www.a.example/B", "x")]),
        str(tmp_path),
        queries.CAPTURED_AT,
    )
    (path,) = tmp_path.glob("*.wacz")
    with zipfile.ZipFile(path) as archive:
        assert gzip.decompress(archive.read("archive/data.warc.gz")).startswith(
            b"WARC/1.1\r\nWARC-Type: response"
        )
        assert archive.read("indexes/index.cdxj").startswith(
            b"example,a)/b 20250101000000 {"
        )
        for resource in json.loads(archive.read("datapackage.json"))["resources"]:
            assert (
                resource["hash"]
                == f"sha256:{hashlib.sha256(archive.read(resource['path'])).hexdigest()}"
            )
    (tmp_path / "lost attempt.wacz").write_bytes(path.read_bytes())
    assert read_archive_records(spark, tmp_path).count() == 1
    assert (
        web_archives.list_archive_members(
            web_archives.list_archives(spark, str(tmp_path))
        ).count()
        == 4
    )


def test_empty_input_writes_no_archives(spark, tmp_path):
    assert round_trip(create_pages_df(spark, []), tmp_path).isEmpty() and not list(
        tmp_path.glob("*.wacz")
    )


@pytest.mark.parametrize("zip64_from", [zipfile.ZIP64_LIMIT, 150, 0])
def test_reads_zip_and_zip64_central_directories(monkeypatch, tmp_path, zip64_from):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    contents = {
        "a": b"short",
        "ß/b": bytes(range(256)),
        "c": b"late and short",
        "d": b"",
    }
    with zipfile.ZipFile(tmp_path / "a.zip", "w") as archive:
        for name, content in contents.items():
            archive.writestr(name, content)
    assert (b"PK\6\6" in (tmp_path / "a.zip").read_bytes()) == (zip64_from <= 150)
    with pa.OSFile(str(tmp_path / "a.zip")) as file:
        assert {
            m.name: file.read_at(m.stored_bytes, m.offset)
            for m in zip_directory.members(file)
        } == contents


def test_range_reads_support_offsets_beyond_4_gib(spark, tmp_path):
    # Write a sparse file so that the leading 4 GiB use no disk space.
    with open(tmp_path / "far.wacz", "wb") as file:
        file.seek(2**32)
        write_external_archive(file, [make_warc_record(1), make_warc_record(2)])
    records_df = read_archive_records(spark, tmp_path).selectExpr(
        "url", "payload", f"offset > {2**32}", "error"
    )
    assert values(records_df) == [
        (f"urn:{record_id}", b"body\r\n\r\n%d" % record_id, True, None)
        for record_id in (1, 2)
    ]


def test_reads_external_archives_and_reports_corruption_without_dropping_valid_records(
    spark, tmp_path
):
    capture = warc_records.Capture(1, "u", "")
    bad_digest_record = warc_records.format_record(
        capture, b"x", warc_records.payload_digest(b"y"), None, queries.CAPTURED_AT
    )
    write_external_archive(
        tmp_path / "sound.wacz",
        [make_warc_record(1), gzip.compress(make_warc_record(2))],
        "index.cdx.gz",
    )
    write_external_archive(
        tmp_path / "mixed.wacz", [b"rubbish", bad_digest_record, make_warc_record(3)]
    )
    write_external_archive(
        tmp_path / "deflated.wacz", [make_warc_record(4)], method=zipfile.ZIP_DEFLATED
    )
    write_external_archive(
        tmp_path / "unindexed.wacz", [make_warc_record(5)], "notes.txt"
    )
    (tmp_path / "cut.wacz").write_bytes((tmp_path / "sound.wacz").read_bytes()[:-100])
    records_df = read_archive_records(spark, tmp_path)
    assert values(records_df.where("error IS NULL"), "url", "payload") == [
        (f"urn:{record_id}", b"body\r\n\r\n%d" % record_id) for record_id in (1, 2, 3)
    ]
    failed_archives = [
        Path(archive).stem
        for (archive,) in values(records_df.where("error IS NOT NULL"), "archive")
    ]
    assert failed_archives == ["cut", "deflated", "mixed", "mixed", "unindexed"]
