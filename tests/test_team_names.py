"""The name audits against brute force. The misspelt and wrongly decoded names are made up for the tests."""

import unicodedata
from collections import Counter
from itertools import combinations, product

import pytest

from tests.support import (
    AS_OF,
    create_feed_df,
    create_df,
    sort_rows,
    read_rows,
    run_sql,
    values,
)
from touchline.feed import queries, team_names
from touchline.functions.names import WHITE_SPACE, repair_mojibake
from touchline.sources.tables import create_small_dataframe
from touchline.sql_definitions import build_relation_sql


def normalise_name(name: str) -> str:
    return "".join(
        c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c) != "Mn"
    ).lower()


def within_one_edit(left: str, right: str) -> bool:
    while left and right and left[0] == right[0]:
        left, right = left[1:], right[1:]
    return left[1:] == right[1:] or left[1:] == right or left == right[1:]


def reference_similar_pairs(
    stored_names: set[str], feed_names: set[str]
) -> list[tuple]:
    normalised = {
        name: normalise_name(name)
        for name in sorted(stored_names | feed_names)
        if 0 < len(name) <= 50
    }
    return [
        (
            a,
            b,
            int(normalised[a] != normalised[b]),
            a in stored_names,
            b in stored_names,
        )
        for a, b in combinations(normalised, 2)
        if within_one_edit(normalised[a], normalised[b])
    ]


def reference_repair_encoding(name: str) -> str | None:
    try:
        return None if name.isascii() else name.encode("cp1252").decode()
    except UnicodeError:
        return None


@pytest.mark.parametrize("tables", ["medium_folder", "odd_folder"])
def test_similar_team_names_match_reference(spark, request, tables):
    folder = request.getfixturevalue(tables)
    clean_matches = run_sql(folder, build_relation_sql("clean_matches"))
    feed_names = {
        *clean_matches["home_team"].to_pylist(),
        *clean_matches["away_team"].to_pylist(),
    }
    stored_names = {row["team_name"] for row in read_rows(folder, "dim_team")}
    assert (
        values(queries.similar_team_names(spark, folder))
        == reference_similar_pairs(stored_names, feed_names)
        != []
    )


def test_finds_each_near_duplicate_pair_exactly_once(spark):
    alphabet = ["a", "Á", "b", "\N{COMBINING ACUTE ACCENT}"]
    names = {
        "".join(word)
        for length in range(4)
        for word in product(alphabet, repeat=length)
    }
    teams_df = create_df(
        spark,
        "dim_team",
        [{"team_key": key, "team_name": name} for key, name in enumerate(names)],
    )
    pairs_df = team_names.find_similar_names(
        create_feed_df(spark), create_df(spark, "team_name_fixes", []), teams_df, AS_OF
    )
    assert values(pairs_df) == reference_similar_pairs(names, set())


@pytest.mark.parametrize("tables", ["medium_folder", "odd_folder"])
def test_encoding_repairs_match_reference(spark, request, tables):
    folder = request.getfixturevalue(tables)
    raw_names = [
        row[column]
        for row in read_rows(folder, "raw_matches")
        for column in ("home_team", "away_team")
    ]
    known_bad_names = {row["bad_name"] for row in read_rows(folder, "team_name_fixes")}
    stored_names = {row["team_name"] for row in read_rows(folder, "dim_team")}
    expected = [
        (
            name,
            reference_repair_encoding(name),
            count,
            name in known_bad_names,
            reference_repair_encoding(name) in stored_names,
        )
        for name, count in Counter(
            raw_name.strip(WHITE_SPACE) for raw_name in raw_names if raw_name
        ).items()
        if reference_repair_encoding(name)
    ]
    assert (
        values(queries.propose_encoding_repairs(spark, folder))
        == sort_rows(expected)
        != []
    )


def test_repair_mojibake_matches_python_codecs_for_all_byte_pairs(spark):
    characters = [
        *bytes(range(0x7E, 0x100)).decode("cp1252", errors="ignore"),
        "\x81",
        "\x85",
        "Ж",
    ]
    long_sequences = [
        b"\xe2\x82\xac",
        b"\xed\xa0\x80",
        b"\xe0\x80\x80",
        b"\xf0\x9f\x98\x80",
        b"\xf4\x91\x80\x80",
    ]
    texts = [
        *map("".join, product(characters, repeat=2)),
        *(data.decode("cp1252") for data in long_sequences),
    ]
    repaired_df = create_small_dataframe(
        spark, [(text,) for text in texts], "text string"
    ).withColumn("true", repair_mojibake("text"))
    assert dict(values(repaired_df)) == {
        text: reference_repair_encoding(text) for text in texts
    }
