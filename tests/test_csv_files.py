"""CSV parsing against a character-by-character reader. The malformed lines are made up for the tests."""

from itertools import groupby

import pytest

from tests.support import (
    AS_OF,
    create_df,
    sort_rows,
    read_rows,
    collect_stored_facts,
    values,
    write_tables,
)
from touchline.feed import csv_records, quarantine, queries
from touchline.feed.cleaning import get_known_name_fixes
from touchline.functions.cells import NULL_TOKENS
from touchline.schema import SOURCE_COLUMNS
from touchline.sources.store import TableStore
from touchline.sources.tables import read_table
from touchline.sources.text_files import read_lines, write_csv_files
from touchline.warehouse import lifecycle
from touchline.warehouse.line_accounts import load_and_audit_lines
from touchline.warehouse.queries import csv_warehouse_build
from touchline.warehouse.suspects import SUSPECT_NAMES_TABLE

HEADER = ",".join(SOURCE_COLUMNS)


def reference_split_fields(line: str) -> list[str] | None:
    fields, state = [""], "start"
    for char in line:
        if char == "," and state != "quoted":
            fields, state = [*fields, ""], "start"
        elif char == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif (char == '"') != (state == "closed"):
            return None
        else:
            fields[-1] += char
            state = {"start": "plain", "closed": "quoted"}.get(state, state)
    return None if state == "quoted" else fields


def reference_parse_csv(folder: str) -> tuple[list[tuple], list[dict], list[tuple]]:
    """Parse the CSV lines in Python and return the header report, parsed records and malformed lines."""
    headers, records, malformed = [], [], []
    lines = sorted(
        read_rows(folder, "match_csv_lines"),
        key=lambda row: (row["file_name"], row["line_no"]),
    )
    for file_name, (header_row, *data_rows) in groupby(
        lines, lambda row: row["file_name"]
    ):
        text = (
            header_row["line_text"]
            .removeprefix("\N{BYTE ORDER MARK}")
            .removesuffix("\r")
        )
        columns = [
            name.strip().lower().replace(" ", "_")
            for name in (text and reference_split_fields(text)) or []
        ]
        columns = [
            {"hometeam": "home_team", "awayteam": "away_team"}.get(name, name)
            for name in columns
        ]
        missing = sorted(set(SOURCE_COLUMNS) - set(columns))
        extra = sorted(set(columns) - set(SOURCE_COLUMNS))
        headers.append(
            (
                file_name,
                ",".join(columns),
                ",".join(missing),
                ",".join(extra),
                not missing,
                len(data_rows),
            )
        )
        for row in [] if missing else data_rows:
            text = row["line_text"].removesuffix("\r")
            fields = reference_split_fields(text)
            if fields is None or len(fields) > len(columns):
                reason = "too_many_fields" if fields else "broken_quoting"
                malformed.append((file_name, row["line_no"], row["line_text"], reason))
            elif text:
                cells = [
                    None if field in NULL_TOKENS else field
                    for field in fields + [""] * len(columns)
                ]
                records.append(
                    row | {name: cells[columns.index(name)] for name in SOURCE_COLUMNS}
                )
    return headers, records, malformed


@pytest.mark.parametrize("tables", ["medium_folder", "odd_folder"])
def test_csv_parsing_matches_reference_parser(spark, request, tables):
    folder = request.getfixturevalue(tables)
    headers, records, malformed = reference_parse_csv(folder)
    columns = ["file_name", "line_no", *SOURCE_COLUMNS]
    assert values(queries.csv_header_check(spark, folder)) == sort_rows(headers)
    assert values(queries.read_match_csv(spark, folder)) == sort_rows(
        tuple(map(row.get, columns)) for row in records
    )
    assert values(queries.malformed_csv_lines(spark, folder)) == sort_rows(malformed)


def test_long_quoted_field_is_not_truncated(spark):
    team_name = 'a,"b" ' * 50_000
    texts = [HEADER, 'D1,2020-01-04,"' + team_name.replace('"', '""') + '"']
    lines = [
        {"line_id": n, "file_name": "f", "line_no": n, "line_text": text}
        for n, text in enumerate(texts)
    ]
    records_df = csv_records.parse_csv_lines(
        create_df(spark, "match_csv_lines", lines)
    ).records
    assert values(records_df, "home_team", "away_team") == [(team_name, None)]


def test_line_numbers_are_consecutive_across_file_splits(spark, settings, tmp_path):
    settings(
        {"spark.sql.files.maxPartitionBytes": 900, "spark.sql.files.openCostInBytes": 1}
    )
    lines_by_file = {
        name: [f"{name} {n}\r" * (n % 3) for n in range(1, 500)]
        for name in ("a.csv", "b.csv")
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_bytes("\n".join(lines).encode())
    expected = [
        (line_no, text)
        for lines in lines_by_file.values()
        for line_no, text in enumerate(lines, start=1)
    ]
    actual = values(read_lines(spark, str(tmp_path)), "line_id", "line_no", "line_text")
    assert actual == [
        (line_id, *line) for line_id, line in enumerate(expected, start=1)
    ]


def test_large_file_is_written_as_ordered_part_files_with_headers(
    spark, settings, tmp_path
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    texts = ["header", *(f"line {number}" for number in range(400))]
    lines = [
        {"line_id": 5 * n, "file_name": "f", "line_no": n + 1, "line_text": text}
        for n, text in enumerate(texts)
    ]
    write_csv_files(
        create_df(spark, "match_csv_lines", lines[::-1]), str(tmp_path / "csv")
    )
    parts = [
        path.read_text().splitlines()
        for path in sorted(tmp_path.glob("csv/pieces/*/part-*"))
    ]
    assert len(parts) > 1 and {part[0] for part in parts} == {"header"}
    assert [line for part in parts for line in part[1:]] == texts[1:]


def test_build_quarantines_invalid_input_and_loads_valid_rows(spark, tmp_path):
    csv_dir = tmp_path / "csv"
    csv_dir.mkdir()
    valid_line = "F1,2000-07-28,Ash,Preussen Munster,1686.34,,0,0,0,0,3,1,H"
    header = "\N{BYTE ORDER MARK}" + HEADER.replace("home_team", "HomeTeam").replace(
        "away_team", "AwayTeam"
    )
    (csv_dir / "1.csv").write_bytes(
        "\r\n".join(
            [header, valid_line, 'F1,"cut', valid_line.replace("3,1", "-3,1")]
        ).encode()
    )
    (csv_dir / "2.csv").write_text(
        "\n".join([HEADER, valid_line.replace("3,1,H", "0,0,D")])
    )
    (csv_dir / "3.csv").write_text("match_date\n2000-07-29")
    store = lifecycle.build_from_csv(
        spark, str(csv_dir), str(tmp_path / "warehouse"), AS_OF
    )
    assert collect_stored_facts(store, "away_team", "season", "ft_result") == [
        ("Preußen Münster", "2000-01", "H")
    ]
    assert values(store.read(quarantine.CSV_LINES_TABLE), "line_no", "reason") == [
        (3, "broken_quoting")
    ]
    assert values(store.read(quarantine.CSV_RECORDS_TABLE), "line_no", "reason") == [
        (4, "bad_goals")
    ]
    assert [
        name[-5:]
        for (name,) in values(store.read(quarantine.CSV_FILES_TABLE), "file_name")
    ] == ["3.csv"]
    assert values(spark.sql("SELECT * FROM division_stats")) == [("F1", 1, 4.0)]


def test_invalid_utf8_lines_are_quarantined_with_raw_bytes(spark, warehouse, tmp_path):
    lines = [HEADER.encode()] + [
        f"D1,2020-01-04,{team},Ash,,,,,,,1,0,H\r".encode(encoding)
        for team, encoding in (
            ("Köln", "latin-1"),
            ("Küln", "latin-1"),
            ("Köln", "utf-8"),
            ("Köln", "utf-8"),
        )
    ]
    csv_dir = tmp_path / "a folder"
    csv_dir.mkdir()
    (csv_dir / "a+b.csv").write_bytes(
        b"\n".join([*lines, b"\r", b'"cut', b"D1,never", b"\xe9"])
    )
    (csv_dir / "c.csv").write_bytes(lines[0] + b",\xe9\n" + lines[3])
    audit_df = load_and_audit_lines(
        warehouse, str(csv_dir), get_known_name_fixes(spark), AS_OF
    )
    assert [
        row[2:]
        for row in values(
            audit_df, "file_name", "line_no", "outcome", "line_hex", "home_team"
        )
    ] == [
        ("not_utf8", lines[1].hex().upper(), None),
        ("not_utf8", lines[2].hex().upper(), None),
        ("inserted", None, "Köln"),
        *(
            (outcome, None, None)
            for outcome in ("repeat", "empty", "malformed", "rejected")
        ),
        ("not_utf8", "E9", None),
        ("refused_file", None, None),
    ]
    assert values(
        warehouse.read(quarantine.CSV_FILES_TABLE), "file_name", "reason"
    ) == [(f"file:{csv_dir}/c.csv", "not_utf8")]
    assert values(warehouse.read(SUSPECT_NAMES_TABLE)) == [
        ("Köln", 2, 4, None, "added", 1)
    ]


def test_all_rejected_files_are_logged_and_quarantined(spark, tmp_path, caplog):
    header = HEADER.removesuffix(",away_red")
    lines = [
        {"line_id": n, "file_name": f"{n:02}.csv", "line_no": 1, "line_text": header}
        for n in range(30)
    ]
    location = str(tmp_path / "quarantine")
    assert queries.read_match_csv(
        spark, write_tables(tmp_path, match_csv_lines=lines), location
    ).isEmpty()
    quarantined = values(
        TableStore(spark, location).read(quarantine.CSV_FILES_TABLE),
        "file_name",
        "missing_columns",
    )
    assert quarantined == [(line["file_name"], "away_red") for line in lines]
    assert (
        caplog.text.count("missing_columns away_red") == 30 and location in caplog.text
    )


def test_restored_lines_preserve_archived_file_names_and_line_numbers(
    spark, settings, odd_folder, tmp_path
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    archived_df = read_table(spark, odd_folder, "match_csv_lines").where(
        "line_no NOT IN (2, 30)"
    )
    write_csv_files(archived_df, str(tmp_path / "csv"))
    columns = ("file_name", "line_no", "line_text")
    restored_df = read_lines(spark, str(tmp_path / "csv"))
    assert values(restored_df.where("line_no > 1"), *columns) == values(
        archived_df.where("line_no > 1"), *columns
    )
