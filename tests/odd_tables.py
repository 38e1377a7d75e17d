"""Small tables full of awkward rows. All names and values, the damaged ones too, are made up for the tests."""

import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

from tests.support import match, make_star_tables
from touchline.schema import (
    ELO_MEASURES,
    NUMERIC_MEASURES,
    RESULT_MEASURES,
    SOURCE_COLUMNS,
    INTEGER_MEASURES,
)

MAX_INT = 2**31 - 1

# The last two names sort differently by code point than by UTF-16 code unit.
TEAMS = [
    "Hub",
    "",
    "ash",
    "Ash",
    "Åsh",
    "A\N{COMBINING RING ABOVE}sh",
    'Elm, "Old"',
    "Зенит",
    "Ａ",
    "\U0001d400",
]
TEAMS += [f"Club {number}" for number in range(14)]
DIVISIONS = ["ROM", "ROM2", "SWE", "SWE2", " ROM", "USA"]

# Covers duplicate, over-length, chained, cyclic and many-to-one fixes, teams without matches, and unknown teams.
NEW_NAME_FIXES = [
    ("ash", "Club 1"),
    ("ash", "Ash"),
    ("ash", "x" * 51),
    ("Åsh", "Ash"),
    ("Club 2", "Club 3"),
]
NEW_NAME_FIXES += [
    ("Club 3", "Club 4"),
    ("Club 5", "Club 6"),
    ("Club 6", "Club 5"),
    ("Club 7", "New"),
    ("Club 8", "New"),
]
NEW_NAME_FIXES += [
    ("Club 9", "Club 9"),
    ("Idle", "Hub"),
    ("club 10", "Hub"),
    ("", "\U0001d400" * 50),
]

EDGE_CASE_CELLS = {
    "team": [
        None,
        "NA",
        " NA",
        "  ",
        "\tAsh\xa0",
        "Ash\u200b",
        "Old Ash",
        "Older Ash",
        "Ã…sh",
        "\U0001d400" * 50,
        "x" * 51,
        "New\u2003Town",
        "Newt Town",
    ],
    "match_date": [
        None,
        "",
        "2020-2-30",
        "2020-1-5",
        "1677-12-31",
        "2025-06-30",
        "2025-07-01",
        " 2020-01-05",
        "2020-01-05\n",
        "2020-01-05 10:00",
        "05/01/2020",
        "2020-07-31",
        "٢٠٢٠-01-05",
    ],
    "division_name": [None, "null", "rom", "ROM ", "LONG1", "NOR", "\U0001d400" * 4],
    "result": [None, "nan", "h", "X", "Home", " A", "\U0001d400"],
    "number": [
        None,
        "",
        "NaN",
        "nan ",
        "-0",
        "-0.0",
        "-0.4",
        "-1",
        " +02.5 ",
        "2.4" + "9" * 50,
        "3.",
        ".5",
        "1e2",
        "\t1",
        "1|2",
        "1,5",
        "٣",
        "2147483647.4",
        "2147483647.5",
        "-2147483648.4",
        "99999.994",
        "-99999.995",
        "1500.005",
        "9" * 60,
        "0" * 60 + "7",
        "-0." + "0" * 400 + "1",
    ],
}


def generate_edge_case_tables() -> dict[str, list[dict]]:
    """Generate all input tables. Team 'Hub' is a skewed key: it plays over a third of matches, often several a day."""
    rng = random.Random(7)
    matches = _generate_matches(rng)
    tables = make_star_tables(matches, idle_teams=["Idle"])
    feed_rows = _generate_feed_rows(rng, matches)
    fixes = {"Old Ash": "Ash", "Older Ash": "Old Ash", "Club 13": "Clüb 13"}
    return tables | {
        "raw_matches": feed_rows,
        "staged_matches": _generate_staged_rows(rng, tables["fact_matches"]),
        "match_csv_lines": _generate_csv_lines(rng, feed_rows),
        "team_name_fixes": [
            {"bad_name": bad, "good_name": good} for bad, good in fixes.items()
        ],
        "new_name_fixes": [
            {"fix_id": 3 * index, "bad_name": bad, "good_name": good}
            for index, (bad, good) in enumerate(NEW_NAME_FIXES)
        ],
    }


def _generate_fixture(rng: random.Random) -> tuple[str, str, str]:
    match_date = date(2019, 10, 1) + timedelta(
        rng.choice([*range(0, 330, 3), *range(900, 960, 2)])
    )
    return (
        match_date.isoformat(),
        "Hub" if rng.random() < 0.5 else rng.choice(TEAMS),
        rng.choice(TEAMS),
    )


def _generate_matches(rng: random.Random) -> list[dict]:
    fixtures = dict.fromkeys(_generate_fixture(rng) for _ in range(3600))
    match_ids = rng.sample(range(-100, 20_000), len(fixtures))
    matches = []
    for match_id, (match_date, home, away) in zip(match_ids, fixtures, strict=True):
        counts = {
            name: rng.choices([rng.randrange(6), None, -1, MAX_INT], [900, 90, 9, 1])[0]
            for name in INTEGER_MEASURES
        }
        ratings = {
            name: rng.choice(
                [None, Decimal(1500), Decimal(rng.randrange(-5000, 200_000)).scaleb(-2)]
            )
            for name in ELO_MEASURES
        }
        results = {
            name: rng.choice([*"HDA" * 8, "h", "X", None]) for name in RESULT_MEASURES
        }
        season = rng.choice(
            ["2019-20"] * 6 + ["2020-21", "2019", "2020", "2022", "", "2020-25", "é/=%"]
        )
        dimensions = {
            "day": match_date,
            "season": season,
            "division": rng.choice(DIVISIONS),
        }
        matches.append(
            match(
                home,
                away,
                match_id=match_id,
                **dimensions,
                **counts,
                **ratings,
                **results,
            )
        )
    return matches


def _generate_feed_rows(rng: random.Random, matches: list[dict]) -> list[dict]:
    existing_keys = [(row["day"], row["home"], row["away"]) for row in matches[:60]]
    skewed_key = ("2023-05-06", "Hub", "Newcomer")
    rows = []
    for index in range(1200):
        match_date, home, away = rng.choice(
            [skewed_key, rng.choice(existing_keys), _generate_fixture(rng)]
        )
        row = {name: str(rng.randrange(3)) for name in NUMERIC_MEASURES} | {
            "row_id": (index - 100) * 10**12,
            "delivery_id": index // 3,
            "received_at": datetime(2020, 1, 1, tzinfo=UTC)
            + timedelta(hours=index // 3 * 5),
            "division_name": rng.choice(DIVISIONS),
            "match_date": match_date,
            "home_team": home,
            "away_team": away,
            **{name: rng.choice("HDA") for name in RESULT_MEASURES},
        }
        for name in rng.sample(
            [*SOURCE_COLUMNS, *SOURCE_COLUMNS[:4], "ft_home_goals"],
            rng.choice([0, 0, 1, 2]),
        ):
            kind = next(
                (kind for kind in EDGE_CASE_CELLS if name.endswith(kind)), "number"
            )
            row[name] = rng.choice(EDGE_CASE_CELLS[kind])
        rows.append(row)
    rng.shuffle(rows)
    return rows


def _generate_staged_rows(rng: random.Random, facts: list[dict]) -> list[dict]:
    ratings = [None, float("nan"), 1500.005, 1.005, -0.125, 99999.994] * 5 + [
        99999.995,
        float("-inf"),
        1e300,
    ]
    violations = [{}] * 12 + [
        {"season": None},
        {"season": "x" * 11},
        {"ht_result": "HH"},
        {"date_key": None},
    ]
    violations += [
        {"date_key": 19000101},
        {"division_key": 0},
        {"home_team_key": None},
        {"away_team_key": -4},
    ]
    rows = []
    for stage_id in rng.sample(range(1000), 300):
        elo = {name: rng.choice(ratings) for name in ELO_MEASURES}
        date_override = {"date_key": rng.choice(facts[:3])["date_key"]}
        row = (
            rng.choice(facts[:30])
            | date_override
            | elo
            | rng.choice(violations)
            | {"stage_id": stage_id}
        )
        rows += [row] * rng.choice([1, 1, 1, 3])
    return rows


def _generate_csv_lines(rng: random.Random, feed_rows: list[dict]) -> list[dict]:
    """Generate partly interleaved lines from CSV files whose names sort in reverse source order."""

    def format_csv_line(cells: list[str | None]) -> str:
        texts = [(cell or "").replace("\n", " ") for cell in cells]
        quoted = ['"' + text.replace('"', '""') + '"' for text in texts]
        return ",".join(
            q if set(t) & set(',"') or rng.random() < 0.02 else t
            for t, q in zip(texts, quoted)
        )

    shuffled_columns = [*rng.sample(SOURCE_COLUMNS, len(SOURCE_COLUMNS)), "notes"]
    files = {
        "z.csv": (
            "\ufeff"
            + format_csv_line(list(SOURCE_COLUMNS)).replace("_team", "Team")
            + "\r",
            SOURCE_COLUMNS,
        ),
        "y.csv": (
            format_csv_line(
                [f" {name.replace('_', ' ').title()}\t" for name in shuffled_columns]
            ),
            shuffled_columns,
        ),
        "x.csv": (
            format_csv_line([*SOURCE_COLUMNS, "home_team"]),
            [*SOURCE_COLUMNS, "away_team"],
        ),
        "short.csv": (format_csv_line(list(SOURCE_COLUMNS[:-2])), SOURCE_COLUMNS[:-2]),
        "broken.csv": ('"' + format_csv_line(list(SOURCE_COLUMNS)), SOURCE_COLUMNS),
        "blank.csv": ("", SOURCE_COLUMNS),
    }
    lines = []
    for name, (header, columns) in files.items():
        records = [
            format_csv_line([row.get(column) for column in columns])
            for row in rng.sample(feed_rows, 80)
        ]
        edge_cases = [
            "",
            "\r",
            header,
            'ROM,"cut',
            'ROM,a"b',
            '"a"b',
            records[0] + ",,",
            records[1][:-8],
            records[2] + "\r",
        ]
        numbered_lines = enumerate([header, *edge_cases, *records], start=1)
        lines += [
            {"file_name": name, "line_no": line_no, "line_text": text}
            for line_no, text in numbered_lines
        ]
    lines.sort(key=lambda row: row["line_no"] // 50)
    return [row | {"line_id": 7 * index - 50} for index, row in enumerate(lines)]
