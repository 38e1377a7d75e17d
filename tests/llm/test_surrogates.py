"""Surrogates for personal data. All people, addresses and numbers are made up for the tests."""

import re

import pytest

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    read_sample_documents,
    with_conflicting_columns,
)
from tests.support import sort_rows, values
from touchline.errors import NotConvergedError
from touchline.llm import queries
from touchline.llm.person_names import GIVEN_NAMES
from touchline.llm.personal_data import find_mentions, iban_remainder, luhn_remainder
from touchline.llm.surrogate_values import (
    generate_surrogate_candidate,
    match_original_format,
)
from touchline.llm.surrogates import assign_surrogates, replace_personal_data
from touchline.sources.tables import create_small_dataframe

KEY = b"a key for the tests"
SAMPLE_PII_PATTERN = re.compile(
    r"\w+\.\d+@[\w.]+\.com|\(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+\b|\b\d{16}\b"
)


def shape(text: str) -> str:
    return "".join(
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c
        for c in text
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "Write to <J.Doe+x@Mail.example.org>.",
            [("email", "J.Doe+x@Mail.example.org")],
        ),
        (
            "+1 (202) 555-0143, 202.555.0143",
            [("phone", "(202) 555-0143"), ("phone", "202.555.0143")],
        ),
        (
            "+44 20 7946 0958 or +442079460958",
            [("phone", "20 7946 0958"), ("phone", "2079460958")],
        ),
        (
            "+1 (202) 555-0143 19.0.2.1",
            [("phone", "(202) 555-0143"), ("ipv4", "19.0.2.1")],
        ),
        (
            "4111 1111 1111 1111, 378282246310005",
            [("card", "4111 1111 1111 1111"), ("card", "378282246310005")],
        ),
        ("Since 2020 4111 1111 1111 1111", [("card", "4111 1111 1111 1111")]),
        (
            "At 192.0.2.17. Or 2001:db8::7.",
            [("ipv4", "192.0.2.17"), ("ipv6", "2001:db8::7")],
        ),
        (
            "DE89 3704 0044 0532 0130 00, 078-05-1120",
            [("iban", "DE89 3704 0044 0532 0130 00"), ("ssn", "078-05-1120")],
        ),
        (
            "IBAN AT61 1904 3002 3457 3201 BIC ABCDATWW",
            [("iban", "AT61 1904 3002 3457 3201")],
        ),
        (
            "BE68 5390 0754 7034 NO9386011117947",
            [("iban", "BE68 5390 0754 7034"), ("iban", "NO9386011117947")],
        ),
        ("To SD21 2901 0501 2340 01.", [("iban", "SD21 2901 0501 2340 01")]),
        (
            "Mary J. O'Neil met Mr. Quux.",
            [
                ("given_name", "Mary"),
                ("family_name", "O'Neil"),
                ("family_name", "Quux"),
            ],
        ),
        ("Ελένη Παπαδάκη", [("given_name", "Ελένη"), ("family_name", "Παπαδάκη")]),
        (
            "Version 1.2.3.4.5, 999.1.1.1, 12:30:45, 2020-01-04, 1700000000000, a@b, New York. Anna. Then",
            [],
        ),
    ],
)
def test_detects_pii_mentions(text, expected):
    assert [
        (kind, text[start:end]) for start, end, kind, _ in find_mentions(text)
    ] == expected


@pytest.mark.parametrize(
    "written",
    [
        "Jo.Doe7@Mail.example.org",
        "(202) 555-0143",
        "4111-1111-1111-1111",
        "192.0.2.17",
        "DE89 3704 0044 0532 0130 00",
    ],
)
def test_surrogate_preserves_type_and_format_and_is_deterministic_per_key(written):
    ((_, _, kind, value),) = find_mentions(written)
    surrogates = {
        match_original_format(
            kind, written, generate_surrogate_candidate(key, kind, value, 0)
        )
        for key in (KEY, KEY, b"another")
    }
    assert len(surrogates - {written}) == 2
    for surrogate in surrogates:
        assert shape(surrogate) == shape(written) and [
            mention.kind for mention in find_mentions(surrogate)
        ] == [kind]


def test_surrogates_preserve_checksum_script_and_gender():
    for card in ("4111111111111111", "4111111111111112"):
        assert luhn_remainder(
            generate_surrogate_candidate(KEY, "card", card, 0)
        ) == luhn_remainder(card)
    assert (
        iban_remainder(
            generate_surrogate_candidate(KEY, "iban", "GB82WEST12345698765432", 0)
        )
        == 1
    )
    assert re.fullmatch(
        "[а-я]{4}[一-鿿]{2}@[a-z]+.org",
        generate_surrogate_candidate(KEY, "email", "иван文字@example.org", 0),
    )
    masculine, feminine = (
        generate_surrogate_candidate(KEY, "family_name", name, 0)
        for name in ("иванов", "иванова")
    )
    assert (
        re.fullmatch("[а-я]{4}ов", masculine)
        and feminine == f"{masculine}а" != "иванова"
    )
    for names in GIVEN_NAMES.values():
        surrogates = [
            generate_surrogate_candidate(KEY, "given_name", name, 0) for name in names
        ]
        assert sorted(surrogates) == sorted(names) and all(
            map(str.__ne__, names, surrogates)
        )


def test_surrogates_are_consistent_across_formats_and_documents(spark):
    texts = [
        "😀 Anna Weber +1 (202) 555-0143 WEBER Anna",
        "Ms Weber 202-555-0143 Peter Meier",
    ]
    rows = values(
        replace_personal_data(create_documents_df(spark, list(enumerate(texts))), KEY)
    )
    first_surrogates, second_surrogates = (
        [text[span.start : span.end] for span in spans] for _, text, spans in rows
    )
    given_name, family_name, phone = first_surrogates[:3]
    assert (
        rows[0][1]
        == f"😀 {given_name} {family_name} +1 {phone} {family_name.upper()} {given_name}"
    )
    assert (
        second_surrogates[:2] == [family_name, phone[1:].replace(") ", "-")]
        and len(set(second_surrogates)) == 4
    )
    assert not {given_name, family_name, phone} & {"Anna", "Weber", "(202) 555-0143"}


def test_surrogates_are_unique_and_disjoint_from_originals_in_small_value_space(spark):
    originals = [
        f"{a}.{b}.{c}.{d}"
        for a in range(1, 4)
        for b in range(1, 10)
        for c in range(1, 10)
        for d in range(1, 10)
    ]
    entities_df = create_small_dataframe(
        spark, [("ipv4", value) for value in originals * 2], "kind string, value string"
    )
    surrogate_map = dict(
        values(assign_surrogates(entities_df, KEY), "value", "surrogate")
    )
    assert sorted(surrogate_map) == originals and len(
        set(surrogate_map.values()) - set(originals)
    ) == len(originals)
    with pytest.raises(NotConvergedError):
        assign_surrogates(entities_df, KEY, max_attempts=1)


def test_replaces_all_sample_pii_and_preserves_other_text(spark, medium_folder):
    before = dict(read_sample_documents(medium_folder))
    after = dict(
        values(queries.pseudonymized_documents(spark, medium_folder), "doc_id", "text")
    )
    originals, surrogates = (
        set(SAMPLE_PII_PATTERN.findall(" ".join(texts.values())))
        for texts in (before, after)
    )
    assert len(originals) == len(surrogates) > 30 and not originals & surrogates
    assert {
        doc_id: SAMPLE_PII_PATTERN.sub("", text) for doc_id, text in after.items()
    } == {doc_id: SAMPLE_PII_PATTERN.sub("", text) for doc_id, text in before.items()}


def test_handles_edge_case_documents_and_empty_input(spark):
    pii_text = "x" * 1_000_000 + " 192.0.2.17"
    expected_text = pii_text.replace(
        "192.0.2.17", generate_surrogate_candidate(KEY, "ipv4", "192.0.2.17", 0)
    )
    documents_df = create_documents_df(
        spark, [*EDGE_CASE_DOCUMENTS, (None, pii_text), (5, pii_text), (5, pii_text)]
    )
    expected = [
        *EDGE_CASE_DOCUMENTS,
        (None, expected_text),
        (5, expected_text),
        (5, expected_text),
    ]
    assert values(
        replace_personal_data(with_conflicting_columns(documents_df), KEY),
        "doc_id",
        "text",
    ) == sort_rows(expected)
    assert replace_personal_data(create_documents_df(spark, []), KEY).isEmpty()
