"""Tests for reports and audits on a small league with hand-calculated expected results."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import (
    make_feed_rows,
    match,
    create_star_schema,
    make_star_tables,
    values,
    write_tables,
)
from touchline.feed import queries as feed
from touchline.reports import queries as reports
from touchline.reports import teams
from touchline.warehouse import queries as warehouse

JAN_4 = date(2020, 1, 4)
JAN_5 = date(2020, 1, 5)
FEB_1 = date(2020, 2, 1)


@pytest.fixture(scope="module")
def league(spark, tmp_path_factory):
    """Return a query runner for a five-match dataset. The team keys are Birch 2, Ash 5, Cedar 8 and Yew 11."""
    tables = make_star_tables(
        [
            match(
                "Ash",
                "Birch",
                (2, 0),
                "H",
                division="ROM",
                ht_result="D",
                home_shots=9,
                away_shots=4,
            ),
            match(
                "Birch",
                "Ash",
                (1, 1),
                "D",
                division="ROM",
                day="2020-01-05",
                ht_result="D",
                home_shots=-1,
            ),
            match(
                "Cedar",
                "Ash",
                (None, 3),
                "A",
                day="2020-01-05",
                ht_result="H",
                ht_away_goals=4,
            ),
            match(
                "Ash",
                "Ash",
                (1, 2),
                "H",
                day="2020-02-01",
                season="2020",
                away_shots=1,
                away_target=2,
            ),
            match("Birch", "Cedar", (0, 0), "x", day="2020-02-01"),
        ],
        idle_teams=["Yew"],
    )
    existing_match = {"match_date": "2020-01-04"}
    new_match = {"home_team": " Köln"}
    raw_rows = make_feed_rows(
        existing_match | {"ft_away_goals": "0.0"},
        existing_match,
        new_match,
        new_match | {"ft_result": "h"},
        {"home_team": "Åre", "away_team": "Koeln", "match_date": "never"},
        {"home_team": "Nîmes", "ft_result": "NA"},
    )
    staged_keys = [
        (1, 20200104, 5, 2),
        (2, 20200104, 2, 5),
        *[(3, 20200106, 5, 2)] * 2,
        (4, None, 5, 2),
        (5, None, 5, 2),
    ]
    staged_rows = [
        dict(
            zip(
                ("stage_id", "date_key", "home_team_key", "away_team_key"),
                row,
                strict=True,
            )
        )
        for row in staged_keys
    ]
    fixes = [{"bad_name": "Koeln", "good_name": "Köln"}]
    folder = write_tables(
        tmp_path_factory.mktemp("league"),
        **tables,
        raw_matches=raw_rows,
        staged_matches=staged_rows,
        team_name_fixes=fixes
    )
    return lambda query, condition="true": values(query(spark, folder).where(condition))


def test_team_season_slice(league):
    assert league(reports.team_season_slice) == [
        ("Ash", 1, JAN_4, "ROM", 3, 3, 2, 1, 1),
        ("Ash", 2, JAN_5, "ROM", 1, 4, 3, 1, 1),
        ("Ash", 3, JAN_5, "D1", 3, 7, 6, 1, 1),
        ("Birch", 1, JAN_4, "ROM", 0, 0, 0, 2, 2),
        ("Birch", 2, JAN_5, "ROM", 1, 1, 1, 2, 2),
        ("Birch", 5, FEB_1, "D1", 0, 1, 1, 2, 2),
    ]


def test_team_scorecard(spark, league):
    unrated = ("Insufficient Data", None, None, None)
    assert league(reports.team_scorecard) == [
        ("Ash", 4, 9 / 5, 4 / 4, 3 / 4, *unrated),
        ("Birch", 3, 1 / 3, 3 / 3, 0.0, *unrated),
        ("Cedar", 2, 0.0, 3 / 2, 0.0, *unrated),
    ]
    match_with_stats = match(
        "Ash",
        "Birch",
        (2, 1),
        home_shots=3,
        home_target=1,
        home_fouls=7,
        home_yellow=1,
        home_red=1,
    )
    assert values(
        teams.team_scorecard(create_star_schema(spark, *[match_with_stats] * 100))
    ) == [
        (
            "Ash",
            100,
            2.0,
            1.0,
            1.0,
            "High",
            Decimal("0.333"),
            Decimal("0.667"),
            Decimal("2.20"),
        ),
        ("Birch", 100, 1.0, 2.0, 0.0, "Low", None, None, None),
    ]


def test_head_to_head_record(league):
    assert league(reports.head_to_head_record) == [
        ("Ash", "Birch", 2, 1, 1, 0, 3, 1, JAN_5),
        ("Ash", "Cedar", 1, 1, 0, 0, 3, 0, JAN_5),
    ]


def test_home_advantage_rollup(league):
    overall_stats = (3, 1 / 3, 1 / 3, 1 / 3, 1.0)
    d1_stats = (1, 0.0, 0.0, 1.0, None)
    rom_stats = (2, 0.5, 0.5, 0.0, 1.0)
    assert league(reports.home_advantage_rollup) == [
        ("all", None, None, *overall_stats),
        ("division", "D1", None, *d1_stats),
        ("division", "ROM", None, *rom_stats),
        ("division_season", "D1", "2019-20", *d1_stats),
        ("division_season", "ROM", "2019-20", *rom_stats),
        ("season", None, "2019-20", *overall_stats),
    ]


def test_half_time_outcomes(league):
    expected = [
        ("D1", "H", "A", 1, 1.0),
        ("ROM", "D", "D", 1, 0.5),
        ("ROM", "D", "H", 1, 0.5),
    ]
    assert league(reports.half_time_outcomes) == expected


def test_daily_match_calendar(league):
    days_without_matches = [(date(2020, 1, day), 1, 0, 0, 3) for day in range(6, 32)]
    expected = [
        (JAN_4, 1, 1, 2, 1),
        (JAN_5, 1, 2, 2, 3),
        *days_without_matches,
        (FEB_1, 1, 2, 3, 4),
    ]
    assert league(reports.daily_match_calendar) == expected


def test_match_consistency_audit(league):
    assert league(reports.match_consistency_audit) == [
        (2, "negative_value"),
        (3, "half_time_above_full_time"),
        (4, "result_mismatch"),
        (4, "self_play"),
        (4, "target_above_shots"),
        (5, "unknown_result"),
    ]


def test_stat_coverage_by_season(league):
    assert len(league(reports.stat_coverage_by_season)) == 3 * 8
    assert league(reports.stat_coverage_by_season, "null_pct < 100") == [
        ("D1", "2019-20", "half_time", 2, 0, 1, 75.0),
        ("D1", "2020", "shots", 1, 0, 1, 50.0),
        ("D1", "2020", "target", 1, 0, 1, 50.0),
        ("ROM", "2019-20", "shots", 2, 1, 1, 25.0),
    ]


def test_stat_coverage_by_team(league):
    unrecorded_stats = [
        (statistic, 3, 3, 0)
        for statistic in ("corners", "elo", "fouls", "red", "yellow")
    ]
    assert league(reports.stat_coverage_by_team) == sorted(
        [*unrecorded_stats, ("on_target", 3, 3, 0), ("shots", 3, 1, 0)]
    )


def test_season_label_audit(league):
    assert league(reports.season_label_audit) == [
        ("D1", "AUG_MAY", "2019-20", 2, JAN_5, FEB_1, 0),
        ("D1", "AUG_MAY", "2020", 1, FEB_1, FEB_1, 1),
        ("ROM", "AUG_MAY", "2019-20", 2, JAN_4, JAN_5, 0),
    ]


def test_control_totals(league):
    assert league(warehouse.control_totals) == [
        ("2019-20", "D1", 2, 0, JAN_5, FEB_1),
        ("2019-20", "ROM", 2, 4, JAN_4, JAN_5),
        ("2020", "D1", 1, 3, FEB_1, FEB_1),
    ]


def test_ignored_corrections(league):
    assert league(warehouse.ignored_corrections) == [
        (2, JAN_4, "Ash", "Birch", "warehouse", 2, 0, "H", 2, 1, "H"),
        (4, date(2024, 3, 2), "Köln", "Birch", "feed", 2, 1, "H", 2, 1, "h"),
    ]


def test_unique_key_violations(league):
    expected = [(20200104, 5, 2, 1, 1, 1, 1, 1), (20200106, 5, 2, 0, 2, 1, None, 3)]
    assert league(warehouse.unique_key_violations) == expected


def test_non_ascii_team_names(league):
    assert league(feed.non_ascii_team_names) == [("Köln", 3, 1), ("Åre", 1, 2)]
