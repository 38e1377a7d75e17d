"""Encoding of text as little-endian uint32 token ids using a `tokenizers` definition."""

import json
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from touchline.llm.vocabularies import (
    BYTE_LEVEL_SPLIT_PATTERN,
    WordCache,
    get_bytes_and_offsets,
)

ID_BYTES = 4

# Regex engines may classify newer Unicode characters differently; Latin, Greek and Cyrillic are stable.
_TIKTOKEN_UNSAFE_CHARS = re.compile(r"[^\x00-\u04ff]")
# tiktoken's regex engine overflows its stack on very long runs of whitespace.
_MAX_TIKTOKEN_WORD_LENGTH = 2000
# Special token that delimits words in a batched encode call. No real id ends in one of this id's bytes.
_SEPARATOR, _SEPARATOR_ID = "\uffff", 2**32 - 1
_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])
_IS_OTHER_ASCII = ~_IS_ALPHANUMERIC & (np.arange(256) < 128)


def as_bytes(ids: list[int]) -> bytes:
    """Serialize token ids as little-endian uint32 values."""
    return struct.pack(f"<{len(ids)}I", *ids)


class TokenIdEncoder:
    """Encoder that matches the tokenizer's output on full texts. Special token strings are treated as plain text.

    A plain byte-level tokenizer never merges a letter or digit with a following space or punctuation mark.
    Texts are split at those boundaries and each distinct word is encoded once. tiktoken is used as a fast
    path when it is guaranteed to produce the same merges.
    """

    def __init__(self, tokenizer_json: bytes):
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._works_by_word = _is_plain_byte_level(config)
        self._ranked = (
            _to_tiktoken_encoding(config["model"], self._tokenizer)
            if self._works_by_word
            else None
        )
        self._cache = WordCache(
            self._word_starts, self._encode_words, pa.large_binary()
        )

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Return the serialized token ids of each text."""
        encoded_words, text_offsets = self._cache.per_word(texts)
        id_bytes, word_offsets = get_bytes_and_offsets(encoded_words)
        return (
            ids.tobytes()
            for ids in np.split(id_bytes, word_offsets[text_offsets])[1:-1]
        )

    def _word_starts(self, text_bytes: np.ndarray) -> np.ndarray:
        is_word_start = np.zeros(len(text_bytes), bool)
        if self._works_by_word:
            is_alnum_end = _IS_ALPHANUMERIC[text_bytes]
            # U+00C0 to U+00FF are letters, except for the multiplication and division signs.
            is_alnum_end[1:] |= (
                (text_bytes[:-1] == 0xC3)
                & (text_bytes[1:] != 0x97)
                & (text_bytes[1:] != 0xB7)
            )
            is_word_start[1:] = is_alnum_end[:-1] & _IS_OTHER_ASCII[text_bytes[1:]]
        return is_word_start

    def _encode_words(self, words: list[str]) -> list[bytes]:
        if not self._ranked or not words:
            return list(map(self._encode_word, words))
        fallback_words = []
        if (
            _TIKTOKEN_UNSAFE_CHARS.search("".join(words))
            or max(map(len, words)) > _MAX_TIKTOKEN_WORD_LENGTH
        ):
            fallback_words = [
                (index, word)
                for index, word in enumerate(words)
                if not _is_tiktoken_safe(word)
            ]
        for index, _ in fallback_words:
            words[index] = ""
        ids = self._ranked.encode_to_numpy(
            _SEPARATOR.join(words), allowed_special="all"
        )
        encoded_words = ids.astype("<u4").tobytes().split(as_bytes([_SEPARATOR_ID]))
        for index, word in fallback_words:
            encoded_words[index] = self._encode_word(word)
        return encoded_words

    def _encode_word(self, word: str) -> bytes:
        return as_bytes(self._tokenizer.encode(word, add_special_tokens=False).ids)


def _is_tiktoken_safe(word: str) -> bool:
    return len(word) <= _MAX_TIKTOKEN_WORD_LENGTH and not _TIKTOKEN_UNSAFE_CHARS.search(
        word
    )


def _to_tiktoken_encoding(
    model: dict, tokenizer: Tokenizer
) -> tiktoken.Encoding | None:
    """Convert a byte-level vocabulary to a tiktoken encoding, or return None if the token ids could differ.

    tiktoken merges the adjacent pair that forms the lowest id, while `tokenizers` applies the earliest merge
    rule. They are equivalent if ids follow merge order and every token encodes to itself, because an adjacent
    pair can then form a token only by matching that token's merge rule.
    """
    if model["type"] != "BPE" or any(
        map(model.get, ("dropout", "ignore_merges", "end_of_word_suffix"))
    ):
        return None
    # Printable bytes map to their own code points; the rest map to code points starting at U+0100.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(0x100)) - set(printable))
    char_to_byte = {chr(byte): byte for byte in printable} | {
        chr(0x100 + n): byte for n, byte in enumerate(non_printable)
    }
    merged_tokens = ["".join(rule).replace(" ", "") for rule in model["merges"]]
    tokenizations = {
        token: tokenizer.model.tokenize(token)
        for token in (*char_to_byte, *merged_tokens)
    }
    if any(
        [piece.value for piece in pieces] != [token]
        for token, pieces in tokenizations.items()
    ):
        return None
    ids = [tokenizations[token][0].id for token in merged_tokens]
    if ids != sorted(set(ids)):
        return None
    ranks = {
        bytes(map(char_to_byte.get, token)): pieces[0].id
        for token, pieces in tokenizations.items()
    }
    special_tokens = {_SEPARATOR: _SEPARATOR_ID}
    return tiktoken.Encoding(
        "byte-level",
        pat_str=BYTE_LEVEL_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and all(token["special"] for token in config.get("added_tokens", []))
    )
