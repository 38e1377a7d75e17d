"""Sequence packing for tokenized documents, using bounded-space online best-fit bin packing.

Each partition streams its documents through a fixed number of open windows (bins). A piece goes into the
window where it fits most tightly; if it fits in none, the fullest window is emitted. Only the windows
still open at the end of a partition are shuffled, and a second, small job merges them.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import chain
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from touchline.llm.tasks import (
    select_id_and_text,
    map_partitions,
    iter_rows,
    chunk_slices,
)
from touchline.llm.token_ids import ID_BYTES, TokenIdEncoder, as_bytes
from touchline.llm.vocabularies import BroadcastVocabulary
from touchline.plans.lineage import materialize

_SEQUENCE_SCHEMA = (
    "sequence_id bigint, ids binary, n_tokens bigint, padding bigint,"
    " pieces array<struct<doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>,"
    " leftover boolean"
)
_FIRST_MERGED_ID = 1 << 62
_get_remaining_capacity = attrgetter("room")


def pack_sequences(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 1024,
    end_id: int = 0,
    open_windows: int = 64,
    max_padding: int = 4,
) -> DataFrame:
    """Pack documents into one row per training sequence: `sequence_id`, `ids`, `n_tokens`, `padding` and `pieces`.

    Each document is encoded with the `tokenizers` file and terminated with `end_id`; `ids` stores the tokens
    as little-endian unsigned 32-bit integers. `padding` fills a sequence to `capacity`, unless its length is a
    power of two. It never exceeds `max_padding`: a window that would need more is filled with the start of the
    piece that did not fit, and the final tokens are split into power-of-two lengths. A larger value allows
    more padding in exchange for fewer splits. Sequence ids are unique but not consecutive.

    Null or empty text encodes to just `end_id`, and long text spans as many sequences as needed. Every
    row is packed, even with a null or duplicate `doc_id`. Ties on remaining capacity go to the oldest
    window. Other columns are ignored, and an empty input yields no sequences.
    """
    if capacity < 1 or open_windows < 1 or max_padding < 0:
        raise ValueError(
            "capacity and open_windows must be positive, and max_padding not negative."
        )
    limits = PackingLimits(capacity, open_windows, max_padding)
    pack_partition = partial(
        _pack_documents,
        BroadcastVocabulary(tokenizer_file, TokenIdEncoder),
        as_bytes([end_id]),
        limits,
    )
    packed = materialize(
        map_partitions(
            select_id_and_text(docs), pack_partition, _SEQUENCE_SCHEMA, _get_row_size
        )
    )
    leftovers = packed.where("leftover").select("sequence_id", "ids", "pieces")
    rebalanced = leftovers.hint("rebalance", "sequence_id").sortWithinPartitions(
        "sequence_id"
    )
    merged = materialize(
        map_partitions(
            rebalanced,
            partial(_merge_leftovers, limits),
            _SEQUENCE_SCHEMA,
            _get_row_size,
        )
    )
    return packed.where("NOT leftover").unionByName(merged).drop("leftover")


def explode_sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its document and sequence offsets and its slice of `ids`."""
    pieces = sequences.selectExpr(
        "sequence_id", "ids AS sequence_ids", "inline(pieces)"
    )
    piece_ids_expr = f"substring(sequence_ids, int(offset * {ID_BYTES} + 1), int(length * {ID_BYTES})) AS ids"
    return pieces.selectExpr("* EXCEPT (sequence_ids)", piece_ids_expr)


class PackingLimits(NamedTuple):
    """Limits on sequence length, open windows and padding for a `Packer`."""

    capacity: int
    open_windows: int
    max_padding: int


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    def part(self, start: int, stop: int) -> "Piece":
        return Piece(
            self.doc_id,
            self.start + start,
            self.doc_tokens,
            self.ids[start * ID_BYTES : stop * ID_BYTES],
        )


@dataclass
class _Window:
    room: int
    pieces: list[Piece] = field(default_factory=list)


class Packer:
    """Best-fit packer for a stream of pieces. Open windows are kept sorted, fullest first."""

    def __init__(self, limits: PackingLimits):
        self._limits = limits
        self._windows: list[_Window] = []

    def pack(self, pieces: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Pack the pieces in order, yielding each window as it closes."""
        capacity = self._limits.capacity
        for piece in pieces:
            aligned_length = piece.length - piece.length % capacity
            yield from (
                [piece.part(start, start + capacity)]
                for start in range(0, aligned_length, capacity)
            )
            if aligned_length < piece.length:
                yield from self._place(piece.part(aligned_length, piece.length))

    def leftovers(self) -> Iterator[list[Piece]]:
        """Lazily flush the windows that are still open when iteration starts."""
        while self._windows:
            yield self._windows.pop(0).pieces

    def _place(self, piece: Piece) -> Iterator[list[Piece]]:
        windows = self._windows
        if (
            len(windows) == self._limits.open_windows
            and windows[-1].room < piece.length
        ):
            fullest = windows.pop(0)
            if fullest.room > self._limits.max_padding:
                fullest.pieces.append(piece.part(0, fullest.room))
                piece = piece.part(fullest.room, piece.length)
            yield fullest.pieces
        best_fit_index = bisect_left(windows, piece.length, key=_get_remaining_capacity)
        window = (
            windows.pop(best_fit_index)
            if best_fit_index < len(windows)
            else _Window(self._limits.capacity)
        )
        window.pieces.append(piece)
        window.room -= piece.length
        if window.room:
            insort(windows, window, key=_get_remaining_capacity)
        else:
            yield window.pieces


def _pack_documents(
    vocabulary: BroadcastVocabulary[TokenIdEncoder],
    end: bytes,
    limits: PackingLimits,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple]:
    def encode_documents() -> Iterator[Piece]:
        for batch in batches:
            for chunk in chunk_slices(batch["text"]):
                encoded = vocabulary.load().encode(batch["text"][chunk])
                for doc_id, ids in zip(
                    batch["doc_id"][chunk].to_pylist(), encoded, strict=True
                ):
                    yield Piece(doc_id, 0, len(ids) // ID_BYTES + 1, ids + end)

    packer = Packer(limits)
    return _to_sequence_rows(
        packer.pack(encode_documents()), packer.leftovers(), 0, limits.capacity
    )


def _merge_leftovers(
    limits: PackingLimits, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Repack the leftover pieces, then compact any windows still open with a single-window packer."""
    pieces = (
        Piece(
            piece["doc_id"], piece["start"] - piece["offset"], piece["doc_tokens"], ids
        ).part(piece["offset"], piece["offset"] + piece["length"])
        for _, ids, piece_metadata in iter_rows(batches)
        for piece in piece_metadata
    )
    packer = Packer(limits)
    single_window_packer = Packer(limits._replace(open_windows=1))
    closed_windows = chain(
        packer.pack(pieces),
        single_window_packer.pack(chain.from_iterable(packer.leftovers())),
        chain.from_iterable(
            _split_into_powers_of_two(window, limits)
            for window in single_window_packer.leftovers()
        ),
    )
    return _to_sequence_rows(closed_windows, [], _FIRST_MERGED_ID, limits.capacity)


def _split_into_powers_of_two(
    pieces: list[Piece], limits: PackingLimits
) -> Iterator[list[Piece]]:
    """Yield the window unchanged if it is within `max_padding`, else split it into unpadded power-of-two sequences."""
    length = sum(piece.length for piece in pieces)
    if _compute_padding(length, limits.capacity) <= limits.max_padding:
        yield pieces
        return
    packer = Packer(
        PackingLimits(1 << length.bit_length() - 1, open_windows=1, max_padding=0)
    )
    yield from packer.pack(pieces)
    for remainder in packer.leftovers():
        yield from _split_into_powers_of_two(remainder, limits)


def _to_sequence_rows(
    closed_windows: Iterable[list[Piece]],
    leftovers: Iterable[list[Piece]],
    base_id: int,
    capacity: int,
) -> Iterator[tuple]:
    windows = chain(
        ((pieces, False) for pieces in closed_windows),
        ((pieces, True) for pieces in leftovers),
    )
    for sequence_id, (pieces, is_leftover) in enumerate(
        windows, base_id + (TaskContext.get().partitionId() << 32)
    ):
        piece_metadata, length = [], 0
        for piece in pieces:
            piece_metadata.append(
                (piece.doc_id, piece.start, piece.length, piece.doc_tokens, length)
            )
            length += piece.length
        yield sequence_id, b"".join(
            piece.ids for piece in pieces
        ), length, _compute_padding(length, capacity), piece_metadata, is_leftover


def _compute_padding(length: int, capacity: int) -> int:
    return 0 if length.bit_count() == 1 else capacity - length


def _get_row_size(row: tuple) -> int:
    return len(row[1])
