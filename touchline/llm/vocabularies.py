"""Helpers for broadcasting tokenizer files to executors and caching tokenizer results per word."""

import hashlib
import os
from collections.abc import Callable, Iterable
from pathlib import Path
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from touchline.errors import TouchlineError

MAX_VOCABULARY_BYTES = 64 * 2**20

# Pre-tokenization pattern that byte-level tokenizers apply before BPE merging.
BYTE_LEVEL_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

T = TypeVar("T")

_vocabulary_cache: dict[tuple, object] = {}


def vocabulary_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise TouchlineError(f"Set TOKENIZER_DIR to the folder that holds {filename}.")
    return str(Path(folder, filename))


class BroadcastVocabulary(Generic[T]):
    """A size-limited tokenizer file that is broadcast to executors and parsed once per Python worker."""

    def __init__(self, path: str, parse: Callable[[bytes], T]):
        if Path(path).stat().st_size > MAX_VOCABULARY_BYTES:
            raise TouchlineError(
                f"{path} is larger than {MAX_VOCABULARY_BYTES} bytes; is it a tokenizer file?"
            )
        content = Path(path).read_bytes()
        self._parse = parse
        self._digest = hashlib.sha256(content).digest()
        self._content = SparkSession.active().sparkContext.broadcast(content)

    def load(self) -> T:
        """Return the parsed vocabulary, caching it on first use."""
        cache_key = (self._parse, self._digest)
        if cache_key not in _vocabulary_cache:
            _vocabulary_cache[cache_key] = self._parse(self._content.value)
        return _vocabulary_cache[cache_key]


class WordCache:
    """Size-limited cache that splits texts into words and memoizes the result of `compute` for each word.

    `word_starts` returns a mask of the UTF-8 bytes that start a word. The start of a text is always a word boundary.
    """

    MOST_BYTES = 12 * 2**20

    def __init__(
        self,
        word_starts: Callable[[np.ndarray], np.ndarray],
        compute: Callable[[list[str]], Iterable],
        value_type: pa.DataType,
    ):
        self._word_starts = word_starts
        self._compute = compute
        self._words = pa.array([], pa.large_string())
        self._values = pa.array([], value_type)

    def per_word(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the per-word values in order and the text offsets into them, from 0 to the total word count."""
        text_bytes, text_offsets = get_bytes_and_offsets(texts)
        is_boundary = np.append(self._word_starts(text_bytes), True)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(text_bytes)
        )
        # Dictionary encoding preserves first-seen order, so entries after the cached words are the cache misses.
        cached_count = len(self._words)
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        new_values = self._compute(
            encoded.dictionary[cached_count:].to_numpy(zero_copy_only=False).tolist()
        )
        values = pa.concat_arrays(
            [self._values, pa.array(new_values, self._values.type)]
        )
        self._words, self._values = encoded.dictionary, values
        while self._words.nbytes + self._values.nbytes > self.MOST_BYTES:
            # Evict the newest entries, since frequent words tend to appear early.
            self._words, self._values = (
                entries[: len(entries) * 3 // 4]
                for entries in (self._words, self._values)
            )
        return values.take(encoded.indices[cached_count:]), np.searchsorted(
            word_offsets, text_offsets
        )


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the zero-based offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
