"""Recognising licences by the digest of their canonical text, with built-in functions only.

Copies of a licence differ in case, punctuation, line breaks, copyright lines and spelling. All of that
is normalised away, along the SPDX matching guidelines, and the SHA-256 of what remains is joined to the
digests of known licences. A text with any other change has another digest, and rightly matches nothing.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import aliased_exprs
from touchline.llm.joins import sparse_lookup_join
from touchline.llm.tasks import select_id_and_text, sanitise_text
from touchline.plans.lineage import materialize

# Equivalent spellings, as parts of words. Both sides of the join get them, so "your" may become "yor".
SPELLING_REPLACEMENTS = {
    "&": "and",
    "https": "http",
    "licenc": "licens",
    "offenc": "offens",
    "practise": "practice",
    "isation": "ization",
    "ising": "izing",
    "ise": "ize",
    "yse": "yze",
    "our": "or",
    "ll": "l",
    "dgement": "dgment",
    "logue": "log",
    "centre": "center",
    "programme": "program",
    "artefact": "artifact",
    "whilst": "while",
    "owner": "holder",
}

# A line that names a copyright holder, and a reservation of rights right below it. It needs a sign, a year or
# a placeholder, since a wrapped line of the terms may begin with "copyright notice" or "(c) You must".
_COPYRIGHT_LINE_PATTERN = (
    r"(?m)^[ \t#*/;!%<>-]{0,80}+"
    r"(?:copyright[ \t:]*+(?:\(c\)|©|\d{4}|[<\[{]|the .{1,80} (?:authors|contributors))|\(c\)[ \t]*+\d{4}|©)"
    r".{0,160}+$(?:\W{1,80}+all rights reserved\.?[ \t]*+$)?"
)
_NON_ALPHANUMERIC_PATTERN = r"[^a-z\n\p{L}\p{N}]+"


def scan_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """One row per input row: `doc_id`, its text's `digest`, the `licence` that it is, and its `notices`.

    `known` has the columns `licence` and `digest`, as `known_digests` gives them. `licence` is set where the
    entire text is a known one. `notices` are the distinct, sorted licences of the lines that are a known text
    by themselves, such as "Released under the MIT License."

    A null or empty text has the digest of nothing and never matches; long texts are digested whole. If
    several licences share a text, the first by name stands for it. Null and repeated ids stay as they
    are, other columns are ignored, no documents give no rows, and no known texts give no matches.

    Texts are read once and never shuffled. The digests are broadcast while their measured size allows.
    """
    lines = select_id_and_text(docs).select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        normalise_licence_text(F.col("text")).alias("lines"),
    )
    parts = lines.selectExpr(
        "row",
        "doc_id",
        r"posexplode(array_prepend(split(lines, '\n'), replace(lines, '\n'))) AS (line_no, part)",
    )
    digests = parts.where("line_no = 0 OR part != ''").select(
        "row",
        "doc_id",
        *aliased_exprs(is_whole="line_no = 0", digest="sha2(part, 256)")
    )
    licences = known.groupBy("digest").agg(*aliased_exprs(licence="min(licence)"))
    # Writing the few rows fixes their numbers, which a repeated task might deal differently.
    findings = materialize(
        sparse_lookup_join(digests, licences, "digest", "row", also="is_whole")
    )
    per_row = findings.groupBy("row", "doc_id").agg(
        *aliased_exprs(
            digest="any_value(digest) FILTER (WHERE is_whole)",
            licence="any_value(licence) FILTER (WHERE is_whole)",
            notices="sort_array(collect_set(licence) FILTER (WHERE NOT is_whole))",
        )
    )
    return per_row.drop("row")


def compute_licence_digests(texts: DataFrame) -> DataFrame:
    """`licence` and `digest` for each row of `licence` and `text` that has any wording."""
    wording = F.replace(normalise_licence_text(sanitise_text("text")), F.lit("\n"))
    return texts.where(wording != "").select(
        "licence", F.sha2(wording, 256).alias("digest")
    )


def normalise_licence_text(text: Column) -> Column:
    """A text's letters, digits and line feeds, in lower case and one spelling, without copyright lines."""
    text = F.regexp_replace(F.lower(text), _COPYRIGHT_LINE_PATTERN, "")
    for variant, spelling in SPELLING_REPLACEMENTS.items():
        text = F.replace(text, F.lit(variant), F.lit(spelling))
    return F.regexp_replace(text, _NON_ALPHANUMERIC_PATTERN, "")
