"""Locate the members of a ZIP or ZIP64 file with a few range reads, following PKWARE's APPNOTE specification."""

import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa

from touchline.errors import TouchlineError

STORED, DEFLATED = 0, 8
GZIP_WBITS = 16 + zlib.MAX_WBITS

# Signature and struct layout of each record type. Unused fields are skipped as padding.
_EOCD = b"PK\5\6", struct.Struct("<4xH4xHIIH")
_ZIP64_EOCD_LOCATOR = b"PK\6\7", struct.Struct("<8xQ4x")
_ZIP64_EOCD = b"PK\6\6", struct.Struct("<16xI12xQQQ")
_DIRECTORY_ENTRY = b"PK\1\2", struct.Struct("<8xHH8xIIHHH8xI")
_LOCAL_HEADER = b"PK\3\4", struct.Struct("<26xHH")

_MAX_COMMENT_BYTES = 0xFFFF
_ZIP64_SENTINEL = 0xFFFFFFFF
_ZIP64_EXTRA_FIELD_ID = 1
_ENCRYPTED, _UTF8_NAME = 1, 1 << 11
_CHUNK_BYTES = 2**20


class CorruptArchiveError(TouchlineError):
    """Raised when an archive or one of its records is malformed."""


class ZipMember(NamedTuple):
    """A file in a ZIP archive; `offset` is where its data begins."""

    name: str
    method: int
    offset: int
    stored_bytes: int
    full_bytes: int


def members(file: pa.NativeFile) -> Iterator[ZipMember]:
    """Yield the members listed in the central directory, which is streamed and so can be of any size."""
    entry_count, size, offset = _locate_central_directory(file)
    directory = pa.input_stream(file.get_stream(offset, size), buffer_size=_CHUNK_BYTES)
    for _ in range(entry_count):
        entry = _unpack(_DIRECTORY_ENTRY, directory.read(_DIRECTORY_ENTRY[1].size))
        (
            flags,
            method,
            compressed_size,
            uncompressed_size,
            name_size,
            extra_size,
            comment_size,
            header_offset,
        ) = entry
        name = directory.read(name_size)
        extra = directory.read(extra_size)
        _ = directory.read(comment_size)
        if flags & _ENCRYPTED:
            raise CorruptArchiveError("The archive is encrypted.")
        uncompressed_size, compressed_size, header_offset = _resolve_zip64_values(
            (uncompressed_size, compressed_size, header_offset), extra
        )
        # The local header has its own name and extra fields, whose sizes may differ from the central directory's.
        header_size = _LOCAL_HEADER[1].size
        data_offset = (
            header_offset
            + header_size
            + sum(_unpack(_LOCAL_HEADER, file.read_at(header_size, header_offset)))
        )
        yield ZipMember(
            name.decode("utf-8" if flags & _UTF8_NAME else "cp437"),
            method,
            data_offset,
            compressed_size,
            uncompressed_size,
        )


def iter_member_lines(file: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    """Yield the lines of a stored or deflated member, also decompressing gzip if its name ends in `.gz`."""
    if member.method not in (STORED, DEFLATED):
        raise CorruptArchiveError(
            f"{member.name} uses the unknown compression method {member.method}."
        )
    end = member.offset + member.stored_bytes
    chunks = (
        file.read_at(min(_CHUNK_BYTES, end - pos), pos)
        for pos in range(member.offset, end, _CHUNK_BYTES)
    )
    if member.method == DEFLATED:
        chunks = _decompress_chunks(chunks, -zlib.MAX_WBITS)
    if member.name.endswith(".gz"):
        chunks = _decompress_chunks(chunks, GZIP_WBITS)
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the central directory's entry count, size and offset."""
    signature, layout = _EOCD
    locator_size = _ZIP64_EOCD_LOCATOR[1].size
    tail_size = min(file.size(), locator_size + layout.size + _MAX_COMMENT_BYTES)
    tail = file.read_at(tail_size, file.size() - tail_size)
    # The signature can also appear in the archive comment. The real EOCD record is the one whose comment ends at EOF.
    eocd_pos = tail.rfind(
        signature, 0, max(0, len(tail) - layout.size + len(signature))
    )
    while eocd_pos >= 0 and eocd_pos + layout.size + layout.unpack_from(tail, eocd_pos)[
        -1
    ] != len(tail):
        eocd_pos = tail.rfind(signature, 0, eocd_pos)
    if eocd_pos < 0:
        raise CorruptArchiveError("The file has no ZIP directory.")
    disk_number, entry_count, size, offset, _ = layout.unpack_from(tail, eocd_pos)
    locator = tail[max(0, eocd_pos - locator_size) : eocd_pos]
    if locator.startswith(_ZIP64_EOCD_LOCATOR[0]):
        disk_number, entry_count, size, offset = _unpack(
            _ZIP64_EOCD,
            file.read_at(_ZIP64_EOCD[1].size, *_unpack(_ZIP64_EOCD_LOCATOR, locator)),
        )
    if disk_number:
        raise CorruptArchiveError("The archive is split over several files.")
    return entry_count, size, offset


def _resolve_zip64_values(values: tuple[int, ...], extra: bytes) -> tuple[int, ...]:
    """Read values that overflow 32 bits from the ZIP64 extra field, which stores only those values, in order."""
    while len(extra) >= 4:
        field_id, size = struct.unpack_from("<HH", extra)
        if field_id == _ZIP64_EXTRA_FIELD_ID:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(_ZIP64_SENTINEL)}Q", extra, 4)
            )
            return tuple(
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            )
        extra = extra[4 + size :]
    return values


def _unpack(record_format: tuple[bytes, struct.Struct], content: bytes) -> tuple:
    signature, layout = record_format
    if len(content) != layout.size or not content.startswith(signature):
        raise CorruptArchiveError(
            f"A ZIP record {signature.hex()} is not where the directory says."
        )
    return layout.unpack(content)


def _decompress_chunks(chunks: Iterable[bytes], wbits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams into chunks of bounded size."""
    decompressor = None
    for chunk in chunks:
        while chunk:
            decompressor = decompressor or zlib.decompressobj(wbits)
            yield decompressor.decompress(chunk, _CHUNK_BYTES)
            chunk, decompressor = (
                (decompressor.unused_data, None)
                if decompressor.eof
                else (decompressor.unconsumed_tail, decompressor)
            )
    if decompressor:
        yield decompressor.flush()
        if not decompressor.eof:
            raise CorruptArchiveError("A compressed member ends early.")
