"""Licence digests against reworded copies. The copyright holders are made up for the tests."""

import hashlib
import textwrap
from importlib.resources import files
from pathlib import Path

import pytest

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    read_sample_documents,
    with_conflicting_columns,
)
from tests.support import sort_rows, values
from touchline.llm import joins, queries
from touchline.llm.licence_catalogue import (
    ALL_RIGHTS_RESERVED,
    LONG_LICENCE_DIGESTS,
    load_bundled_licences,
    read_licences,
)
from touchline.llm.licences import compute_licence_digests, scan_licences
from touchline.sources.tables import create_small_dataframe

MIT, BSD, APACHE = (
    files("touchline.llm").joinpath(f"licence_texts/{name}.txt").read_text()
    for name in ("MIT", "BSD-3-Clause", "Apache-2.0")
)
SYSTEM_LICENCES = Path("/usr/share/common-licenses")
SAMPLE_NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": ALL_RIGHTS_RESERVED,
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
}


def test_full_text_match_ignores_formatting_but_rejects_modified_terms(spark):
    cases = [
        (
            f"The MIT Licence (MIT)\r\n\r\nCopyright (c) 2019 Ash Ltd.\r\n© Birch\r\n{MIT}",
            "MIT",
        ),
        (
            MIT.upper()
            .replace('"', "“")
            .replace("SUBLICENSE", "sub-licence")
            .replace(" AND ", " & "),
            "MIT",
        ),
        *((textwrap.fill(MIT, width), "MIT") for width in (12, 31, 5000)),
        (
            "Copyright 2001 Elm\nAll rights reserved.\n\n"
            + BSD.replace("HOLDER", "OWNER"),
            "BSD-3-Clause",
        ),
        (
            BSD.replace("1. ", "* ").replace("2. ", "* ").replace("3. ", "* "),
            "BSD-3-Clause",
        ),
        (
            textwrap.indent(
                "Copyright The Cedar Authors\n" + APACHE.replace("http:", "https:"),
                "// ",
            ),
            "Apache-2.0",
        ),
        (MIT.replace("without restriction", "with restriction"), None),
        (MIT + "The Software shall be used for Good, not Evil.", None),
        (MIT[:500], None),
    ]
    docs = create_documents_df(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
    )
    actual = values(
        scan_licences(docs, load_bundled_licences(spark)), "doc_id", "licence"
    )
    assert [licence for _, licence in actual] == [licence for _, licence in cases]


@pytest.mark.skipif(
    not SYSTEM_LICENCES.is_dir(), reason="This system keeps no licence texts."
)
def test_detects_long_licences_with_and_without_appendix(spark):
    cases = []
    for licence in LONG_LICENCE_DIGESTS:
        text = (
            SYSTEM_LICENCES
            / (licence.removesuffix(".0") if "GPL" in licence else licence)
        ).read_text()
        terms = "".join(text.partition("END OF TERMS AND CONDITIONS")[:2])
        filled_template = text.replace(
            "[yyyy] [name of copyright owner]", "2021 Ash Ltd."
        ).replace("icense", "icence")
        cases += [
            (text, licence),
            (terms.upper(), licence),
            (f"© 2020 Birch\n{filled_template}", licence),
        ]
        cases += [(text.replace(" not ", " "), None)]
    docs = create_documents_df(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
    )
    actual = values(
        scan_licences(docs, load_bundled_licences(spark)), "doc_id", "licence"
    )
    assert [licence for _, licence in actual] == [licence for _, licence in cases]


def test_detects_all_notices_in_sample_data(spark, medium_folder):
    expected = [
        (
            doc_id,
            sorted(
                {
                    SAMPLE_NOTICES[line]
                    for line in text.split("\n")
                    if line in SAMPLE_NOTICES
                }
            ),
        )
        for doc_id, text in read_sample_documents(medium_folder)
    ]
    assert sum(bool(notices) for _, notices in expected) > 20
    assert values(
        queries.document_licences(spark, medium_folder), "doc_id", "notices"
    ) == sorted(expected)


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, -1])
def test_edge_case_documents_with_custom_licence_directory(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    for name, text in {
        "B": "the SAME words twice",
        "A": "The same\nwords; twice!",
        "Blank": "© 2020",
    }.items():
        (tmp_path / f"{name}.txt").write_text(text)
    docs = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_DOCUMENTS))
    result = scan_licences(docs, read_licences(spark, str(tmp_path)))
    expected = [
        (key, *(("A", ["A"]) if "twice" in (text or "") else (None, [])))
        for key, text in EDGE_CASE_DOCUMENTS
    ]
    assert values(result, "doc_id", "licence", "notices") == sort_rows(expected)
    digests = [
        hashlib.sha256(normalized_text).hexdigest()
        for normalized_text in (b"", b"", b"", b"one")
    ]
    assert [
        digest for _, digest in values(result.where("doc_id <= 4"), "doc_id", "digest")
    ] == digests


@pytest.mark.parametrize("rows", [[], [(1, MIT)]])
def test_empty_tables(spark, rows):
    catalogue = compute_licence_digests(
        create_small_dataframe(
            spark, [(None, None)] * len(rows), "licence string, text string"
        )
    )
    assert values(
        scan_licences(create_documents_df(spark, rows), catalogue), "licence", "notices"
    ) == [(None, [])] * len(rows)
