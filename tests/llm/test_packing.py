"""Test that packed sequences round-trip exactly to the tokenizer's token ids."""

import struct
import zlib
from itertools import accumulate, groupby
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    read_sample_documents,
    encode_texts,
    with_conflicting_columns,
)
from tests.support import sort_rows, values
from touchline.llm import packing, queries
from touchline.llm.packing import PackingLimits, Packer, Piece
from touchline.llm.token_ids import TokenIdEncoder, as_bytes
from touchline.llm.vocabularies import vocabulary_path

FRAGMENTS = [
    *"aZ9é×÷ß文😀.,'\" \n\t\r\x00\x1f\x85\xa0 ",
    "'s",
    "'ll",
    "  ",
    "the",
    "<|endoftext|>",
]


def get_piece_lengths(windows) -> list[list[int]]:
    return [[piece.length for piece in window] for window in windows]


def make_pieces(*lengths: int) -> list[Piece]:
    return [
        Piece(doc_id, 0, length, as_bytes([1] * length))
        for doc_id, length in enumerate(lengths)
    ]


def test_packer_uses_best_fit_and_evicts_fullest_window():
    packer = Packer(PackingLimits(capacity=10, open_windows=2, max_padding=10))
    assert get_piece_lengths(packer.pack(make_pieces(5, 7, 2, 6, 4, 23))) == [
        [7, 2],
        [6, 4],
        [10],
        [10],
    ]
    assert get_piece_lengths(packer.leftovers()) == [[5, 3]]


def test_packer_splits_next_piece_to_avoid_excess_padding():
    packer = Packer(PackingLimits(capacity=10, open_windows=2, max_padding=1))
    assert get_piece_lengths(packer.pack(make_pieces(6, 7, 7))) == [[7, 3], [6, 4]]


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER_FILE, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    encoder = TokenIdEncoder(Path(vocabulary_path(name)).read_bytes())
    encoder._cache.MOST_BYTES = 2000
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    tokenizer.encode_special_tokens = True

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=4
        )
    )
    def assert_matches_tokenizer(texts):
        expected = [
            as_bytes(tokenizer.encode(text, add_special_tokens=False).ids)
            for text in texts
        ]
        assert list(encoder.encode(pa.array(["skipped", *texts])[1:])) == expected

    assert_matches_tokenizer()


def test_encodes_very_long_character_runs():
    texts = [" " * 1_100_000 + "x", "ab" * 50_000]
    encoder = TokenIdEncoder(
        Path(vocabulary_path(queries.PACKING_TOKENIZER_FILE)).read_bytes()
    )
    assert list(encoder.encode(pa.array(texts))) == list(
        map(as_bytes, encode_texts(texts))
    )


def test_packs_each_sample_token_exactly_once_into_nearly_full_sequences(
    spark, small_folder
):
    docs = dict(read_sample_documents(small_folder))
    token_ids = {
        key: [*ids, 0]
        for key, ids in zip(docs, encode_texts(docs.values()), strict=True)
    }
    pieces = queries.packed_pieces(spark, small_folder)
    packed_counts = dict.fromkeys(docs, 0)
    for doc_id, start, length, checksum, doc_tokens, *_ in values(pieces):
        assert (start, doc_tokens) == (
            packed_counts[doc_id],
            len(token_ids[doc_id]),
        ) and length > 0
        assert checksum == zlib.crc32(
            struct.pack(f"<{length}I", *token_ids[doc_id][start : start + length])
        )
        packed_counts[doc_id] += length
    assert packed_counts == {key: len(ids) for key, ids in token_ids.items()}
    for _, sequence in groupby(
        values(pieces, "sequence_id", "offset", "length"), lambda piece: piece[0]
    ):
        _, offsets, lengths = zip(*sequence, strict=True)
        assert offsets == (0, *accumulate(lengths[:-1]))
        assert 1020 <= sum(lengths) <= 1024 or sum(lengths) in {
            2**power for power in range(10)
        }


@pytest.mark.parametrize(("capacity", "max_padding"), [(1024, 0), (100, 3)])
def test_packs_all_edge_case_documents(spark, capacity, max_padding):
    docs = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_DOCUMENTS))
    tokenizer_path = vocabulary_path(queries.PACKING_TOKENIZER_FILE)
    sequences = packing.pack_sequences(
        docs,
        tokenizer_path,
        capacity,
        end_id=50256,
        open_windows=2,
        max_padding=max_padding,
    )
    actual = [
        (doc_id, start + offset, token)
        for doc_id, start, ids in values(
            packing.explode_sequence_pieces(sequences), "doc_id", "start", "ids"
        )
        for offset, (token,) in enumerate(struct.iter_unpack("<I", ids))
    ]
    doc_ids, texts = zip(*EDGE_CASE_DOCUMENTS, strict=True)
    encoded_docs = zip(doc_ids, encode_texts(texts), strict=True)
    assert sort_rows(actual) == sort_rows(
        (key, *token) for key, ids in encoded_docs for token in enumerate([*ids, 50256])
    )
    rows = values(sequences, "sequence_id", "n_tokens", "padding")
    assert len({row[0] for row in rows}) == len(rows)
    for _, length, padding in rows:
        assert padding <= max_padding and (
            length + padding == capacity or (length.bit_count(), padding) == (1, 0)
        )


def test_empty_input_returns_no_sequences(spark):
    assert packing.pack_sequences(
        create_documents_df(spark, []), vocabulary_path(queries.PACKING_TOKENIZER_FILE)
    ).isEmpty()
