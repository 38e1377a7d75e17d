"""Write ZIP-packaged web archives (WACZ) and read their records without extracting them.

Reading has three steps, each producing a DataFrame: list the members from the ZIP central directories,
get each record's byte range from the index members, then read only those ranges. This parallelizes
a large archive across many tasks, and filtering the index entries skips the corresponding reads.

Tasks open files through `pyarrow.fs`, which supports shared file systems, HDFS, S3 and GCS.
"""

import hashlib
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import datetime
from functools import partial
from itertools import chain, groupby
from pathlib import PurePosixPath
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm import warc_records, zip_directory
from touchline.llm.joins import broadcast_if_small, salt, salted_lookup_join
from touchline.llm.tasks import map_partitions, iter_rows, get_shuffle_partitions
from touchline.llm.warc_records import Capture, Record
from touchline.llm.zip_directory import CorruptArchiveError, ZipMember
from touchline.plans.lineage import materialize
from touchline.plans.shaping import repartition_if_small
from touchline.sources.files import Folder

MAX_ARCHIVE_BYTES = 2**30
MAX_ARCHIVE_RECORDS = 100_000
MAX_RANGE_BYTES = 4 * 2**20
MAX_GAP_BYTES = 64 * 2**10

_MANIFEST_FILE = "contents.parquet"
_WARC_NAME = "data.warc.gz"
_WARC_SUFFIXES = (".warc", ".warc.gz")
_INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
# Exceptions raised by corrupt data. OSError is excluded so that the task fails and Spark retries the read.
_CORRUPTION_ERRORS = (
    CorruptArchiveError,
    zlib.error,
    struct.error,
    ValueError,
    LookupError,
    TypeError,
    AttributeError,
)
_RECORD_COLUMNS = (
    "archive string, offset bigint, error string, record_id string, record_type string, page_id bigint, url string,"
    " captured_at string, refers_to_record string, payload_digest string, payload binary"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    archive_bytes: int = MAX_ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per page (`page_id`, `url`, `html`) to a new folder and return `archive` and `records`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the highest ID is
    written as a response and the others as revisits of it. Pages tied for that ID are all responses, and
    null IDs sort lowest. Null HTML becomes an empty payload, a null URL becomes `about:blank`, and whitespace
    in URLs is percent-encoded. Payloads are never split across records. Duplicate rows are all written,
    extra columns are ignored, and empty input produces no archives.

    Each task attempt writes its own files and a manifest in the folder lists the committed ones, so losing an
    executor does not duplicate records. Pages are shuffled only if the duplicate lookup is too large to broadcast.
    """
    folder = Folder(pages.sparkSession, folder).path
    payloads = repartition_if_small(pages.select("page_id", "url", "html")).selectExpr(
        "page_id",
        "make_valid_utf8(url) AS url",
        "CAST(coalesce(html, '') AS binary) AS payload",
    )
    hashed = payloads.select(
        "*",
        F.sha2("payload", 256).alias("content"),
        salt(pages, "page_id", "url").alias("salt"),
    )
    per_salt = (
        hashed.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content", "salt")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
    )
    window = Window.partitionBy("content")
    totals = per_salt.withColumns(
        {
            "original": F.max("original").over(window),
            "copies": F.sum("copies").over(window),
        }
    )
    captures = hashed.join(
        broadcast_if_small(totals.where("copies > 1")), ["content", "salt"], "left"
    ).selectExpr(
        "page_id",
        "url",
        "content",
        "payload",
        "IF(original.page_id <=> page_id, NULL, original) AS original",
    )
    writer = partial(_write_partition, folder, captured_at, archive_bytes)
    return materialize(
        map_partitions(captures, writer, "archive string, records bigint"),
        f"{folder}/{_MANIFEST_FILE}",
    )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List the `archive` paths committed by `write_archives`, or all `.wacz` files if the folder has no manifest."""
    archive_dir = Folder(spark, folder)
    if archive_dir.has(_MANIFEST_FILE):
        filename = F.substring_index("archive", "/", -1)
        manifest = spark.read.schema("archive string").parquet(
            f"{archive_dir.path}/{_MANIFEST_FILE}"
        )
        return manifest.select(
            F.concat(F.lit(f"{archive_dir.path}/"), filename).alias("archive")
        )
    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.wacz", recursiveFileLookup=True
    )
    return files.selectExpr("path AS archive")


def list_archive_members(archives: DataFrame) -> DataFrame:
    """List the members of each `archive` with their data offsets and sizes. A corrupt archive adds an `error` row."""
    schema = (
        "name string, method int, offset bigint, stored_bytes bigint, full_bytes bigint"
    )
    return _flat_map_archives(archives, zip_directory.members, schema)


def read_index_entries(archives: DataFrame) -> DataFrame:
    """Return one row per indexed record of each `archive`: its `url`, and its `offset` and `length` in the ZIP file.

    Indexes may be stored, deflated or gzipped. If an archive is corrupt, or has a WARC file that is
    ZIP-compressed or unindexed, it yields the records that can be located plus one row with an `error`.
    """
    return _flat_map_archives(
        archives, _locate_records, "url string, offset bigint, length bigint"
    )


def read_records(entries: DataFrame) -> DataFrame:
    """Read the record for each row of `read_index_entries`, returning its fields or an `error` if it is corrupt.

    The payload is the HTTP message body as stored. Nearby byte ranges are coalesced into a single read.
    """
    ranges = entries.selectExpr("archive", "offset", "length", "error")
    partitioned = ranges.repartition(
        get_shuffle_partitions(entries.sparkSession),
        "archive",
        F.expr(f"offset div {MAX_RANGE_BYTES}"),
    )
    sorted_ranges = partitioned.sortWithinPartitions("archive", "offset")
    return map_partitions(
        sorted_ranges, _read_ranges, _RECORD_COLUMNS, lambda row: len(row[-1] or b"")
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's `columns` from the referenced record, and add that record's page ID as `refers_to`.

    This shuffles the rows, so reduce payloads to what is needed first. A revisit gets nulls if the
    referenced record is not in the input.
    """
    materialized = materialize(records)
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    non_revisits = materialized.where(~is_revisit)
    originals = non_revisits.groupBy(F.col("record_id").alias("refers_to_record")).agg(
        F.any_value("page_id").alias("refers_to"),
        *(F.any_value(name).alias(name) for name in columns),
    )
    revisits = materialized.where(is_revisit).drop(*columns)
    resolved = salted_lookup_join(
        revisits, originals, ["refers_to_record"], "archive", "offset"
    )
    return non_revisits.unionByName(resolved, allowMissingColumns=True)


def _resolve_file_system(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style path (unescaped, with `s3a://` for S3) to a PyArrow file system and path."""
    if path.startswith("/"):
        return FileSystem.from_uri(path)
    return FileSystem.from_uri(quote(path, safe=":/@").replace("s3a://", "s3://", 1))


def _write_partition(
    folder: str, moment: datetime, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[str, int]]:
    rows = iter_rows(batches)
    for first_row in rows:
        archive = f"{folder}/{uuid.uuid4().hex}.wacz"
        file_system, path = _resolve_file_system(archive)
        with file_system.open_output_stream(
            path, buffer_size=2**20
        ) as file, zipfile.ZipFile(file, "w") as zip_file:
            record_count = _write_wacz(
                zip_file, chain([first_row], rows), moment, archive_bytes
            )
        yield archive, record_count


def _write_wacz(
    zip_file: zipfile.ZipFile,
    rows: Iterable[tuple],
    moment: datetime,
    archive_bytes: int,
) -> int:
    """Stream records into a stored member up to the size or record limit, then add the index, pages and manifest."""
    index = []
    pages = [{"format": "json-pages-1.0", "id": "pages", "title": "All Pages"}]
    bytes_written, checksum = 0, hashlib.sha256()
    with zip_file.open(f"archive/{_WARC_NAME}", "w", force_zip64=True) as member:
        for page_id, url, content_hash, payload, original in rows:
            capture, digest = Capture(
                page_id, url, content_hash
            ), warc_records.payload_digest(payload)
            original = original and Capture(**original, content=content_hash)
            record = warc_records.format_record(
                capture, payload, digest, original, moment
            )
            mime = "warc/revisit" if original else "text/html"
            location = {
                "filename": _WARC_NAME,
                "offset": bytes_written,
                "length": len(record),
            }
            index.append(
                warc_records.format_index_line(
                    capture.target,
                    moment,
                    mime=mime,
                    status=200,
                    digest=digest,
                    **location,
                )
            )
            pages.append({"url": capture.target, "ts": moment.isoformat()})
            checksum.update(record)
            bytes_written += member.write(record)
            if bytes_written >= archive_bytes or len(index) >= MAX_ARCHIVE_RECORDS:
                break
    resources = [
        _build_resource_entry(
            f"archive/{_WARC_NAME}", checksum.hexdigest(), bytes_written
        )
    ]
    listings = {
        "indexes/index.cdxj": sorted(index),
        "pages/pages.jsonl": (f"{json.dumps(page)}\n" for page in pages),
    }
    for name, lines in listings.items():
        listing = "".join(lines).encode()
        zip_file.writestr(name, listing, zipfile.ZIP_DEFLATED)
        resources.append(
            _build_resource_entry(
                name, hashlib.sha256(listing).hexdigest(), len(listing)
            )
        )
    manifest = {
        "profile": "data-package",
        "wacz_version": "1.1.1",
        "resources": resources,
    }
    zip_file.writestr("datapackage.json", json.dumps(manifest), zipfile.ZIP_DEFLATED)
    return len(index)


def _build_resource_entry(path: str, sha256: str, size: int) -> dict:
    return {
        "name": PurePosixPath(path).name,
        "path": path,
        "hash": f"sha256:{sha256}",
        "bytes": size,
    }


def _flat_map_archives(
    archives: DataFrame, reader: Callable[[pa.NativeFile], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply `reader` to each distinct archive, prefixing the resulting rows with `archive` and `error` columns."""
    nulls = (None,) * len(schema.split(","))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (archive,) in iter_rows(batches):
            file_system, path = _resolve_file_system(archive)
            with file_system.open_input_file(path) as file:
                try:
                    yield from ((archive, None, *row) for row in reader(file))
                except _CORRUPTION_ERRORS as error:
                    yield archive, repr(error), *nulls

    paths = (
        archives.select("archive")
        .dropna()
        .repartition(get_shuffle_partitions(archives.sparkSession), "archive")
    )
    return map_partitions(
        paths.distinct(), read_partition, f"archive string, error string, {schema}"
    )


def _locate_records(file: pa.NativeFile) -> Iterator[tuple[str | None, int, int]]:
    warcs: dict[str, ZipMember] = {}
    indexes = []
    for member in zip_directory.members(file):
        if member.name.endswith(_WARC_SUFFIXES):
            warcs[member.name.removeprefix("archive/")] = member
        elif member.name.endswith(_INDEX_SUFFIXES):
            indexes.append(member)
    unindexed = {name for name, warc in warcs.items() if warc.full_bytes}
    unreadable = set()
    for line in chain.from_iterable(
        zip_directory.iter_member_lines(file, index) for index in indexes
    ):
        if not line.strip() or line.startswith(b"!meta "):
            continue
        url, name, offset, length = warc_records.parse_index_line(line)
        name = name.removeprefix("archive/")
        warc = warcs.get(name)
        unindexed.discard(name)
        if (
            warc
            and warc.method == zip_directory.STORED
            and 0 <= offset < offset + length <= warc.stored_bytes
        ):
            yield url, warc.offset + offset, length
        else:
            unreadable.add(name)
    if unindexed or unreadable:
        raise CorruptArchiveError(
            f"Not indexed: {sorted(unindexed)}. Not stored as indexed: {sorted(unreadable)}."
        )


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    nulls = (None,) * len(Record._fields)
    for (archive, error), entries in groupby(
        iter_rows(batches), lambda entry: (entry[0], entry[3])
    ):
        if error:
            yield archive, None, error, *nulls
            continue
        file_system, path = _resolve_file_system(archive)
        with file_system.open_input_file(path) as file:
            for range_group in _coalesce_ranges(
                (offset, offset + length) for _, offset, length, _ in entries
            ):
                base_offset = range_group[0][0]
                buffer = file.read_at(
                    max(end for _, end in range_group) - base_offset, base_offset
                )
                for start, end in range_group:
                    try:
                        yield archive, start, None, *warc_records.parse_record(
                            buffer[start - base_offset : end - base_offset]
                        )
                    except _CORRUPTION_ERRORS as parse_error:
                        yield archive, start, repr(parse_error), *nulls


def _coalesce_ranges(
    ranges: Iterable[tuple[int, int]],
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted byte ranges that are close enough to fetch in a single read."""
    range_group = []
    for start, end in ranges:
        if range_group and (
            start - range_group[-1][1] > MAX_GAP_BYTES
            or start - range_group[0][0] > MAX_RANGE_BYTES
        ):
            yield range_group
            range_group = []
        range_group.append((start, end))
    if range_group:
        yield range_group
