"""Helpers for building small test inputs and comparing results."""

import math
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from touchline.feed.cleaning import get_known_name_fixes
from touchline.feed.screening import ValidatedFeed, validate_feed
from touchline.schema import SCHEMAS
from touchline.sources.store import TableStore
from touchline.sources.tables import Star, table_path
from touchline.sql_definitions import build_relation_sql
from touchline.warehouse.facts import denormalize_facts

AS_OF = date(2025, 6, 30)


def create_arrow_table(table_name: str, rows: Sequence[dict]) -> pa.Table:
    """Create an Arrow table with the named table's schema. Columns missing from a row are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name]))


def create_df(spark: SparkSession, table_name: str, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_tables(folder: Path, **tables: Sequence[dict]) -> str:
    """Write every table in `SCHEMAS` to the folder as Parquet. Tables that are not provided are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])),
            table_path(str(folder), name),
        )
    return str(folder)


def read_rows(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(table_path(folder, table_name)).to_pylist()


def make_feed_rows(*overrides: dict) -> list[dict]:
    """Build one feed row per argument by applying its overrides to valid defaults. Row IDs start at 1."""
    defaults = {
        "delivery_id": 1,
        "received_at": datetime(2024, 3, 3, 12, tzinfo=UTC),
        "division_name": "D1",
        "match_date": "2024-03-02",
        "home_team": "Ash",
        "away_team": "Birch",
        "ft_home_goals": "2",
        "ft_away_goals": "1",
        "ft_result": "H",
    }
    return [
        {"row_id": row_id, **defaults, **override}
        for row_id, override in enumerate(overrides, start=1)
    ]


def create_feed_df(spark: SparkSession, *overrides: dict) -> DataFrame:
    return create_df(spark, "raw_matches", make_feed_rows(*overrides))


def create_validated_feed(spark: SparkSession, *overrides: dict) -> ValidatedFeed:
    return validate_feed(
        create_feed_df(spark, *overrides), get_known_name_fixes(spark), AS_OF
    )


def match(
    home: str, away: str, score: tuple = (1, 0), result: str | None = "H", **overrides
) -> dict:
    """Build a denormalized match row. `overrides` may set `day`, `season`, `division` and any fact column."""
    goals = {"ft_home_goals": score[0], "ft_away_goals": score[1], "ft_result": result}
    return {
        "home": home,
        "away": away,
        "day": "2020-01-04",
        "season": "2019-20",
        "division": "D1",
        **goals,
        **overrides,
    }


def make_star_tables(
    matches: Sequence[dict], idle_teams: Iterable[str] = ()
) -> dict[str, list[dict]]:
    """Build the four star schema tables from denormalized matches. Keys have gaps and are not in name order."""
    team_names = dict.fromkeys(
        [*(row[side] for row in matches for side in ("away", "home")), *idle_teams]
    )
    team_keys = {name: 3 * index + 2 for index, name in enumerate(team_names)}
    division_keys = {
        name: 2 * index + 1
        for index, name in enumerate(dict.fromkeys(row["division"] for row in matches))
    }
    days = sorted(date.fromisoformat(row["day"]) for row in matches)
    calendar = (
        [days[0] + timedelta(offset) for offset in range((days[-1] - days[0]).days + 1)]
        if days
        else []
    )
    return {
        "dim_team": [
            {"team_key": key, "team_name": name} for name, key in team_keys.items()
        ],
        "dim_division": [
            {
                "division_key": key,
                "division_name": name,
                "season_style": "CALENDAR" if "SW" in name else "AUG_MAY",
            }
            for name, key in division_keys.items()
        ],
        "dim_date": [
            {
                "date_key": int(f"{day:%Y%m%d}"),
                "full_date": day,
                "month": day.month,
                "quarter": (day.month + 2) // 3,
            }
            for day in calendar
        ],
        "fact_matches": [
            {
                "match_id": match_id,
                "date_key": int(row["day"].replace("-", "")),
                "division_key": division_keys[row["division"]],
                "home_team_key": team_keys[row["home"]],
                "away_team_key": team_keys[row["away"]],
                **row,
            }
            for match_id, row in enumerate(matches, start=1)
        ],
    }


def create_star_schema(
    spark: SparkSession, *matches: dict, idle_teams: Iterable[str] = ()
) -> Star:
    tables = make_star_tables(matches, idle_teams)
    return Star(lambda name: create_df(spark, name, tables[name]))


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    return sort_rows(tuple(row) for row in df.select(*columns or "*").collect())


def collect_stored_facts(store: TableStore, *columns: str) -> list[tuple]:
    """Collect columns from the warehouse's denormalized facts, which include names from the dimension tables."""
    return values(denormalize_facts(Star(store.read)), *columns)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (value is not None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(rows, key=sort_key)


def is_query(value: object) -> bool:
    """Return whether the value is a callable defined in a `queries` module."""
    return callable(value) and getattr(value, "__module__", "").endswith(".queries")


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over a folder's tables."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(folder, name)).create_view(name)
        return pa.table(connection.sql(sql))


def assert_tables_equal(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order. Doubles are compared with a tolerance."""
    result = actual_df.toArrow()
    assert [(field.name, field.type) for field in result.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    actual_rows, expected_rows = (
        sort_rows(tuple(row.values()) for row in table.to_pylist())
        for table in (result, expected)
    )
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql_definition(
    actual_df: DataFrame, folder: str, relation_name: str
) -> None:
    assert_tables_equal(actual_df, run_sql(folder, build_relation_sql(relation_name)))


def _is_close(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other
