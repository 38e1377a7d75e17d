"""Credential detection using regex patterns and a characters-per-token heuristic.

A BPE vocabulary has long tokens for natural language and code, but only short ones for random characters.
A long string that averages one or two characters per token is therefore probably a key, unless it is
formatted like a digest or an identifier.
"""

import base64
import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame

from touchline.llm.tasks import select_id_and_text, map_text_batches
from touchline.llm.vocabularies import BYTE_LEVEL_SPLIT_PATTERN, BroadcastVocabulary

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")
MAX_CHARACTERS_PER_TOKEN = 1.8
PLACEHOLDER = "<REDACTED>"

_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_WHOLE_ASSIGNMENT, _VALUE = 0, 2
_MIN_VALUE_LENGTH = 6
# Access keys and hex strings always fall inside a candidate match, so only candidates are searched for them.
_CANDIDATE_PATTERN = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
_CANDIDATE_SUBPATTERNS = {
    "access": re.compile(r"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
}
_ALLOWLIST_PATTERN = re.compile(
    r"""(?<![A-Za-z0-9])(?:
        [0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}                          # UUID
      | (?:0x)?(?:(?:[0-9a-fA-F]{32}){1,4}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56})           # MD5 and SHA digests
      | (?:md5|sha1|sha256|sha384|sha512)-[A-Za-z0-9+/]{22,86}={0,2}                  # integrity attribute
      | [0-7][0-9A-HJKMNP-TV-Z]{25}                                                   # ULID
      | Qm[1-9A-HJ-NP-Za-km-z]{44}                                                    # content identifier
    )(?![A-Za-z0-9])""",
    re.VERBOSE,
)
_IDENTIFIER_PART_PATTERN = re.compile(
    r"[0-9T]*Z?|(?:[A-Z]{1,12}|[A-Z]?[a-z]{1,19}+(?:[A-Z][a-z]{2,}+)*+)[0-9]{0,4}"
)
_SEPARATOR_PATTERN = re.compile(r"[+/_=-]")
_ALLOWLIST_PREFIXES = ("base64,", "sha256:", "SHA256:", "sha256=", "h1:")


def find_secrets(
    docs: DataFrame, ranks_file: str, max_ratio: float = MAX_CHARACTERS_PER_TOKEN
) -> DataFrame:
    """Return `doc_id` and the `spans` (`kind`, `start`, `end`) of detected secrets for each input row.

    - `assign`: a password, secret, token or API key assigned six or more characters; spans both name and value.
    - `access`: `AKIA` followed by sixteen or more uppercase letters or digits.
    - `hex`: 24 or more lowercase hex digits.
    - `random`: any other string of 20 or more base64 characters with fewer than `max_ratio` characters
      per token under the tiktoken ranks, excluding digests, UUIDs and word-based identifiers.

    Offsets are zero-based code point positions with an exclusive end. Spans of different kinds may overlap,
    and are sorted by start, then by kind in the order above. Null or empty text has no spans, and long text
    is not truncated. Null and duplicate ids are preserved, other columns are ignored, and empty input
    produces empty output. No shuffle is required.
    """
    scan = partial(
        _scan_texts,
        BroadcastVocabulary(ranks_file, _build_encoding),
        max_ratio,
        _WHOLE_ASSIGNMENT,
    )
    spans = map_text_batches(
        "text", scan, "array<struct<kind: string, start: int, end: int>>"
    )
    return select_id_and_text(docs).select("doc_id", spans.alias("spans"))


def redaction(
    text: Column | str,
    ranks_file: str,
    max_ratio: float = MAX_CHARACTERS_PER_TOKEN,
    placeholder: str = PLACEHOLDER,
) -> Column:
    """Return the text with secrets replaced by `placeholder`, or null if it contains none.

    Overlapping secrets share one placeholder. For assignments, only the value is redacted.
    """
    return map_text_batches(
        text,
        partial(
            _redact_texts,
            BroadcastVocabulary(ranks_file, _build_encoding),
            max_ratio,
            placeholder,
        ),
        "string",
    )


def _redact_texts(
    vocabulary: BroadcastVocabulary[tiktoken.Encoding],
    max_ratio: float,
    placeholder: str,
    texts: pa.Array,
) -> Iterator[str | None]:
    for text, spans in zip(
        texts.to_pylist(),
        _scan_texts(vocabulary, max_ratio, _VALUE, texts),
        strict=True,
    ):
        segments, cursor = [], 0
        for _, start, end in spans:
            if start >= cursor:
                segments.append(text[cursor:start])
            cursor = max(cursor, end)
        yield placeholder.join([*segments, text[cursor:]]) if spans else None


def _scan_texts(
    vocabulary: BroadcastVocabulary[tiktoken.Encoding],
    max_ratio: float,
    assign_group: int,
    texts: pa.Array,
) -> Iterator[list]:
    for text in texts.to_pylist():
        spans = _find_secret_spans(text, vocabulary.load(), max_ratio, assign_group)
        yield sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def _find_secret_spans(
    text: str, encoding: tiktoken.Encoding, max_ratio: float, assign_group: int
) -> list[tuple[str, int, int]]:
    assignments = (
        _ASSIGNMENT_PATTERN.finditer(text) if "=" in text or ":" in text else ()
    )
    spans = [
        ("assign", *match.span(assign_group))
        for match in assignments
        if len(match[_VALUE]) >= _MIN_VALUE_LENGTH
    ]
    candidates = [match.span() for match in _CANDIDATE_PATTERN.finditer(text)]
    if not candidates:
        return spans
    for kind, pattern in _CANDIDATE_SUBPATTERNS.items():
        spans += [
            (kind, *match.span())
            for start, end in candidates
            for match in pattern.finditer(text, start, end)
        ]
    coverage_mask = bytearray(len(text))
    for _, start, end in spans:
        coverage_mask[start:end] = b"\1" * (end - start)
    return spans + [
        ("random", start, end)
        for start, end in candidates
        if 0 in coverage_mask[start:end]
        and not text.endswith(_ALLOWLIST_PREFIXES, 0, start)
        and _is_random(text[start:end], encoding, max_ratio)
    ]


def _is_random(
    candidate: str,
    encoding: tiktoken.Encoding,
    max_ratio: float,
    chunk_size: int = 4096,
) -> bool:
    remainder = _ALLOWLIST_PATTERN.sub("", candidate)
    if not _CANDIDATE_PATTERN.match(remainder) or all(
        map(_IDENTIFIER_PART_PATTERN.fullmatch, _SEPARATOR_PATTERN.split(remainder))
    ):
        return False
    # BPE merging is quadratic in the length of an unbroken string, so encode very long ones in chunks.
    token_count = sum(
        len(encoding.encode_ordinary(remainder[offset : offset + chunk_size]))
        for offset in range(0, len(remainder), chunk_size)
    )
    return len(remainder) < max_ratio * token_count


def _build_encoding(ranks: bytes) -> tiktoken.Encoding:
    mergeable_ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, ranks.splitlines())
    }
    return tiktoken.Encoding(
        "secret-scan",
        pat_str=BYTE_LEVEL_SPLIT_PATTERN,
        mergeable_ranks=mergeable_ranks,
        special_tokens={},
    )
