"""Digests of known licences, loaded from a folder or from the bundled texts, headers and one-line notices."""

import re
from collections.abc import Iterator
from importlib.resources import files
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from touchline.llm.licences import compute_licence_digests
from touchline.sources.tables import create_small_dataframe

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Licence names keyed by SPDX identifier; versioned licences are keyed by the identifier without its version.
LICENCE_NAMES = {
    "0BSD": ("BSD Zero Clause",),
    "BSD-2-Clause": ("BSD 2-Clause", "2-Clause BSD", "Simplified BSD"),
    "BSD-3-Clause": ("BSD 3-Clause", "3-Clause BSD", "New BSD"),
    "ISC": ("ISC",),
    "MIT": ("MIT",),
    "Unlicense": ("Unlicense",),
    "Zlib": ("zlib",),
}
VERSIONED_LICENCE_NAMES = {
    "AGPL": (("3.0",), ("GNU Affero General Public License", "GNU AGPL")),
    "Apache": (("2.0",), ("Apache License",)),
    "CC0": (("1.0",), ("Creative Commons Zero",)),
    "EPL": (("1.0", "2.0"), ("Eclipse Public License",)),
    "GFDL": (("1.2", "1.3"), ("GNU Free Documentation License",)),
    "GPL": (("2.0", "3.0"), ("GNU General Public License", "GNU GPL")),
    "LGPL": (("2.1", "3.0"), ("GNU Lesser General Public License", "GNU LGPL")),
    "MPL": (("1.1", "2.0"), ("Mozilla Public License",)),
    "CC-BY": (("3.0", "4.0"), ("Creative Commons Attribution",)),
    "CC-BY-SA": (("3.0", "4.0"), ("Creative Commons Attribution-ShareAlike",)),
    "CC-BY-ND": (("3.0", "4.0"), ("Creative Commons Attribution-NoDerivatives",)),
    "CC-BY-NC": (("3.0", "4.0"), ("Creative Commons Attribution-NonCommercial",)),
    "CC-BY-NC-SA": (
        ("3.0", "4.0"),
        ("Creative Commons Attribution-NonCommercial-ShareAlike",),
    ),
    "CC-BY-NC-ND": (
        ("3.0", "4.0"),
        ("Creative Commons Attribution-NonCommercial-NoDerivatives",),
    ),
}
# Opening phrases of one-line licence notices.
NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
    "This project is licensed under",
)
# Precomputed `compute_licence_digests` output for the published texts of long licences. A second digest covers
# the text up to "END OF TERMS AND CONDITIONS", since the appendix is often omitted.
LONG_LICENCE_DIGESTS = {
    "Apache-2.0": (
        "369e24a7cfa9e031f3daa06fb5b89dd9e7152a95810ab5ad8f17f66fc8bb2fdc",
        "117ba58acbe3f4051d4b32e11935e06a4e3aa704435e5010ed3fadae4fd35ab1",
    ),
    "CC0-1.0": ("ed78ea5d18c0a99d8711aa8faa340801d456162c444ef8d2f694da5ab08bd7a4",),
    "GFDL-1.2": ("d0abe9a5939b1afef41afc22c63d1eb0336295b151b2aa409a9a50e52bfc2311",),
    "GFDL-1.3": ("6a5ed59358de00c85cf005e6f956be688c4ec1f682ebe94698eb51ae5caf0607",),
    "GPL-1.0": (
        "10b8265f5e0b2ef5308985c3fe059d9ec1d4e3db45ef98a86533b06591932dea",
        "43073c1d572682e0f5c7b840a76c34cf1396f75d263815d252f323d517116528",
    ),
    "GPL-2.0": (
        "5c313f318c3baac774e6f5697e52ba192c93e556dbe9b14986799a0e4a0712e0",
        "6a87c9745029ab1f7871ffc02aaeb863be6d076f155bcac379a8297aa6e743a6",
    ),
    "GPL-3.0": (
        "fd2f22501b1f9f5fa45ec57442c9bffd9047f22bf719f96983936d3944d6bc79",
        "ad2944ba93cde4b79d4aea89c60c5b670524379a64a6a29ece549328df7293c8",
    ),
    "LGPL-2.0": (
        "30122195d7fb722e264cf98c055957aae742daf03e331c79610e451b809ec30a",
        "4612f42f468519ab656888e2ddd13d540e5cd08f57ee65db3eade4946a97072d",
    ),
    "LGPL-2.1": (
        "01a2add241f681b857b164abfe7c82dfbb4bdc2a5fbdec03cff6d3a748815920",
        "39a9857645d21d211d1c659c423524e7af6f0ede82b707c27ef2d5ffbee8ad7d",
    ),
    "LGPL-3.0": ("41d0b4e499f6c1a7c9b30cec8734e7aee616509efcd5c8c911f833eb223ddad2",),
    "MPL-1.1": ("75c5874d5f79f8f8050b593cf3d730524fd425ee42498b5bc4cd4e51c882ac85",),
    "MPL-2.0": ("9cda16938fe54bd5317ef047ba1020ef61cd695ff906b04308ca82e91f1edbd5",),
}

_CLAUSE_NUMBER_PATTERN = re.compile(r"^\d\. ", re.MULTILINE)


def load_bundled_licences(spark: SparkSession) -> DataFrame:
    """Return `licence` and `digest` for the bundled licences, standard headers and one-line notices."""
    short_texts = create_small_dataframe(
        spark, [*_iter_full_texts(), *_iter_notices()], "licence string, text string"
    )
    long_digests = [
        (licence, digest)
        for licence, digests in LONG_LICENCE_DIGESTS.items()
        for digest in digests
    ]
    return compute_licence_digests(short_texts).unionByName(
        create_small_dataframe(spark, long_digests, "licence string, digest string")
    )


def read_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Return `licence` and `digest` for a folder with one file per licence, such as SPDX's `GPL-3.0-only.txt`."""
    texts = spark.read.text(folder, wholetext=True)
    licence_sql = r"regexp_replace(_metadata.file_name, r'\.txt$', '') AS licence"
    return compute_licence_digests(texts.selectExpr(licence_sql, "value AS text"))


def _iter_full_texts() -> Iterator[tuple[str, str]]:
    """Yield variants of each bundled text, with and without a title and with numbered or bulleted clauses."""
    for file in files(__package__).joinpath("licence_texts").iterdir():
        licence = file.name.removesuffix(".txt")
        text = file.read_text(encoding="utf-8")
        names = LICENCE_NAMES.get(licence, ())[:1]
        titles = map(
            "".join,
            product(("", "The "), names, ("", " License", f" License ({licence})")),
        )
        for title, body in product(
            ("", *titles), (text, _CLAUSE_NUMBER_PATTERN.sub("", text))
        ):
            yield licence, f"{title}\n{body}"


def _iter_notices() -> Iterator[tuple[str, str]]:
    yield ALL_RIGHTS_RESERVED, "All rights reserved."
    for licence, names in _iter_licence_names():
        yield licence, f"SPDX-License-Identifier: {licence}"
        for name in names:
            yield licence, f"License: {name}"
            for prefix, phrase in product(
                NOTICE_PREFIXES, (name, f"the {name}", f"the {name} License")
            ):
                yield licence, f"{prefix} {phrase}."


def _iter_licence_names() -> Iterator[tuple[str, tuple[str, ...]]]:
    yield from LICENCE_NAMES.items()
    for base_id, (versions, names) in VERSIONED_LICENCE_NAMES.items():
        for version in versions:
            short_version = version.removesuffix(".0")
            version_variants = (
                version,
                f"version {version}",
                f"version {short_version}",
                f"v{short_version}",
            )
            if base_id.startswith("CC-"):
                version_variants = (version, f"{version} International")
            yield f"{base_id}-{version}", tuple(
                map(" ".join, product((base_id, *names), version_variants))
            )
