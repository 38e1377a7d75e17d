"""The secret scan against its patterns applied plainly. Every credential is made up for the tests."""

import hashlib
import re
import string
from random import Random

from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    get_executed_plan,
    read_sample_documents,
    with_conflicting_columns,
)
from tests.support import sort_rows, values
from touchline.llm import queries, secret_scan
from touchline.llm.vocabularies import vocabulary_path

# Secret kind -> (regex, capture group containing the secret, minimum length of that group).
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def scan_secret_spans(spark, texts: list[str]) -> list[list[tuple]]:
    docs = create_documents_df(spark, list(enumerate(texts)))
    result = secret_scan.find_secrets(
        docs, vocabulary_path(queries.SECRET_SCAN_RANKS_FILE)
    )
    return [list(map(tuple, spans)) for _, spans in values(result)]


def test_sample_spans_match_reference_patterns(spark, medium_folder):
    expected = []
    for doc_id, text in sorted(read_sample_documents(medium_folder)):
        spans = pattern_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = (sum(span[0] == kind for span in spans) for kind in PATTERNS)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    result = queries.document_secrets(spark, medium_folder)
    assert values(result) == expected and any(row[1] for row in expected)
    assert (
        get_executed_plan(result)
        .partition("== Initial Plan ==")[0]
        .count("over_texts(")
        == 1
    )


def test_spans_match_reference_patterns_on_random_fragments(spark):
    rng = Random(3)
    fragments = [
        "Token",
        "api_key",
        "paſſwd",
        "secret=",
        " = ",
        ":",
        '"',
        "AKIA",
        "Q7" * 4,
        "0f" * 6,
        "a",
        "😀",
        " ",
    ]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(2000)]
    expected = list(map(pattern_spans, texts))
    assert {span[0] for spans in expected for span in spans} == set(PATTERNS)
    assert [
        [span for span in spans if span[0] != "random"]
        for spans in scan_secret_spans(spark, texts)
    ] == expected


def test_assignment_span_covers_name_and_value(spark):
    texts = ["é Password: 'hunter2'", f"token={'0f' * 12}", "secret=short"]
    assert scan_secret_spans(spark, texts) == [
        [("assign", 2, 20)],
        [("assign", 0, 30), ("hex", 6, 30)],
        [],
    ]


def test_detects_random_strings(spark):
    rng = Random(4)
    keys = [
        "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(24, 60))
        )
        for _ in range(500)
    ]
    actual = scan_secret_spans(spark, [f"é use {key} here" for key in keys])
    assert (
        sum(
            spans == [("random", 6, 6 + len(key))]
            for key, spans in zip(keys, actual, strict=True)
        )
        >= 490
    )


def test_does_not_flag_words_identifiers_or_digests(spark):
    benign_texts = [
        "Donaudampfschifffahrtsgesellschaft and pneumonoultramicroscopic",
        "AbstractSingletonProxyFactoryBean, MAX_RETRY_COUNT_PER_HOST_V2, /usr/lib/x86_64-linux-gnu/libz",
        "request-3F2504E0-4F89-11D3-9A0C-0305E82C3301 01ARZ3NDEKTSV4RRFFQ69G5FAV",
        hashlib.sha256(b"").hexdigest().upper(),
        'integrity="sha256-47DEQpj8HBSa+/TImW+5JCeuQeRkm5NMpJWZG3hSuFU="',
        "data:image/png;base64,iVBORw0KGgoAAAANSUhEUgAAAAEAAAABCAYAAAAfFcSJ",
        "-" * 80 + " " + "z" * 300_000,
    ]
    assert scan_secret_spans(spark, benign_texts) == [[]] * len(benign_texts)


def test_scans_and_redacts_edge_case_documents(spark):
    ranks_path = vocabulary_path(queries.SECRET_SCAN_RANKS_FILE)
    text_with_secrets = (
        EDGE_CASE_DOCUMENTS[-1][1] + f" 😀 token = '{'0f' * 12}-x', AKIA{'Q7' * 8}"
    )
    docs = with_conflicting_columns(
        create_documents_df(spark, [*EDGE_CASE_DOCUMENTS, (8, text_with_secrets)])
    )
    counts = secret_scan.find_secrets(docs, ranks_path).select(
        "doc_id", F.size("spans")
    )
    assert values(counts) == sort_rows(
        [*((key, 0) for key, _ in EDGE_CASE_DOCUMENTS), (8, 3)]
    )
    redacted = docs.select(
        "doc_id",
        F.coalesce(secret_scan.redaction("text", ranks_path, placeholder="#"), "text"),
    )
    assert values(redacted) == sort_rows(
        [*EDGE_CASE_DOCUMENTS, (8, EDGE_CASE_DOCUMENTS[-1][1] + " 😀 token = '#', #")]
    )
    assert scan_secret_spans(spark, []) == []
