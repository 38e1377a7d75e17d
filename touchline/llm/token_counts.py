"""Unigram token counting without materializing the segmentation.

An Aho-Corasick automaton finds every vocabulary piece that occurs in a text. The Viterbi recurrence
then tracks only the best score and its token count at each position, so no lattice, backpointers
or token id lists are needed.
"""

import math
from collections.abc import Iterator
from functools import partial
from heapq import merge
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from touchline.llm.tasks import select_id_and_text, map_text_batches
from touchline.llm.vocabularies import BroadcastVocabulary, WordCache

# SentencePiece's whitespace marker, and its penalty for unknown characters relative to the lowest piece score.
WORD_BOUNDARY_MARKER = "▁"
UNKNOWN_PENALTY = 10.0


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """Return `doc_id`, `n_tokens` and the `score` of the best segmentation for each input row.

    The SentencePiece file is interpreted as a unigram model regardless of its type, so counts for a BPE
    model do not reflect its merge rules. Ties are broken as in SentencePiece, in favour of the path with
    the longest final piece. An out-of-vocabulary character counts as one token per UTF-8 byte if the model
    has byte fallback; otherwise consecutive unknown characters count as one token. Scores are summed in
    double precision to match `tokenizers`. BOS and EOS tokens are not counted.

    Null or empty text has 0 tokens and score 0, and long text is not truncated. Null and duplicate ids are
    preserved, other columns are ignored, and empty input produces empty output. No shuffle is required.
    """
    count_batch = partial(
        _count_batch_tokens, BroadcastVocabulary(model_file, UnigramTokenCounter)
    )
    token_stats = map_text_batches(
        "text", count_batch, "struct<n_tokens: bigint, score: double>"
    )
    return (
        select_id_and_text(docs)
        .select("doc_id", token_stats.alias("best"))
        .select("doc_id", "best.*")
    )


class UnigramTokenCounter:
    """Token counter for a SentencePiece vocabulary. Results are cached per word if no piece crosses a word boundary."""

    def __init__(self, model_proto: bytes):
        self._model = SentencePieceProcessor(model_proto=model_proto)
        special_piece_checks = (
            self._model.is_control,
            self._model.is_unknown,
            self._model.is_unused,
            self._model.is_byte,
        )
        piece_ids = range(self._model.get_piece_size())
        scores = {
            self._model.id_to_piece(i): self._model.get_score(i)
            for i in piece_ids
            if not any(check(i) for check in special_piece_checks)
        }
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score, 1))
        self._automaton.make_automaton()
        self._characters = {piece for piece in scores if len(piece) == 1}
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._has_bytes = any(map(self._model.is_byte, piece_ids))
        self._works_by_word = WORD_BOUNDARY_MARKER in scores and not any(
            WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
            for piece in scores
        )
        result_type = pa.struct([("n_tokens", pa.int64()), ("score", pa.float64())])
        self._cache = WordCache(
            self._word_starts, partial(map, self._best_path), result_type
        )

    def count(self, texts: pa.Array) -> Iterator[tuple[int, float]]:
        """Return the token count and score of each text."""
        normalized = pa.array(
            map(self._model.normalize, texts.to_pylist()), pa.large_string()
        )
        word_stats, text_offsets = self._cache.per_word(normalized)
        text_indices = np.repeat(np.arange(len(texts)), np.diff(text_offsets))
        token_counts, scores = (
            np.bincount(text_indices, field.to_numpy(), len(texts))
            for field in word_stats.flatten()
        )
        return zip(map(int, token_counts), map(float, scores), strict=True)

    def _word_starts(self, text_bytes: np.ndarray) -> np.ndarray:
        is_word_start = np.zeros(len(text_bytes), bool)
        if self._works_by_word:
            first_byte, second_byte, third_byte = WORD_BOUNDARY_MARKER.encode()
            is_word_start[:-2] = (
                (text_bytes[:-2] == first_byte)
                & (text_bytes[1:-1] == second_byte)
                & (text_bytes[2:] == third_byte)
            )
            is_word_start[3:] &= ~is_word_start[:-3]
        return is_word_start

    def _best_path(self, word: str) -> tuple[int, float]:
        """Return the token count and score of the Viterbi path.

        Matches are ordered by end position, longest first, and only a strictly higher score replaces an earlier match.
        """
        matches = self._automaton.iter(word)
        if not self._characters.issuperset(word):
            matches = merge(matches, self._unknowns(word), key=itemgetter(0))
        best_scores = [0.0] + [-math.inf] * len(word)
        token_counts = [0] * len(best_scores)
        unknown_end_offsets = set()
        for last_index, (length, score, n_tokens) in matches:
            end = last_index + 1
            score += best_scores[end - length]
            if score > best_scores[end]:
                if n_tokens is None:
                    n_tokens = last_index not in unknown_end_offsets
                    unknown_end_offsets.add(end)
                best_scores[end] = score
                token_counts[end] = token_counts[end - length] + n_tokens
        return token_counts[-1], best_scores[-1]

    def _unknowns(
        self, word: str
    ) -> Iterator[tuple[int, tuple[int, float, int | None]]]:
        """Yield matches for out-of-vocabulary characters. A count of None means one token per consecutive run."""
        for index, character in enumerate(word):
            if character not in self._characters:
                yield index, (
                    1,
                    self._unknown_score,
                    len(character.encode()) if self._has_bytes else None,
                )


def _count_batch_tokens(
    vocabulary: BroadcastVocabulary[UnigramTokenCounter], texts: pa.Array
) -> Iterator[tuple[int, float]]:
    return vocabulary.load().count(texts)
