"""Tests for the views on small match datasets with hand-calculated expected results."""

from decimal import Decimal

from tests.support import match, create_star_schema, values
from touchline.views import totals


def collect_ash_rows(df, *columns: str) -> list[tuple]:
    return values(df.where("team_name = 'Ash'").drop("team_name"), *columns)


def test_unknown_results_count_as_played_but_not_won(spark):
    star = create_star_schema(
        spark,
        *(match("Ash", "Birch", result=result) for result in ("H", "h", "X", None))
    )
    assert values(totals.win_ratio_per_team(star)) == [("Ash", 0.25), ("Birch", 0.0)]


def test_ratios_exclude_matches_with_missing_inputs(spark):
    star = create_star_schema(
        spark,
        match(
            "Ash",
            "Birch",
            (1, 0),
            home_shots=10,
            home_target=4,
            home_fouls=10,
            home_yellow=2,
            home_red=1,
        ),
        match("Ash", "Birch", (2, 0), home_shots=8, home_fouls=20, home_yellow=1),
        match("Ash", "Cedar", (5, 0), away_shots=0, away_target=0),
    )
    assert values(totals.team_shooting_efficiency(star)) == [
        ("Ash", 3, 18, 4, 1, Decimal("0.400"), False),
        ("Birch", 2, 0, 0, 0, None, False),
        ("Cedar", 1, 0, 0, 1, None, False),
    ]
    assert collect_ash_rows(totals.team_scoring_efficiency(star)) == [
        (3, 8, 18, 4, 2, Decimal("0.167"), Decimal("0.250"), False)
    ]
    assert collect_ash_rows(totals.team_aggressiveness(star)) == [
        (3, 30, 3, 1, 1, Decimal("3.00"), False)
    ]


def test_sufficient_data_requires_at_least_100_matches(spark):
    shot_stats = {"home_shots": 5, "home_target": 2, "away_shots": 5, "away_target": 2}
    star = create_star_schema(
        spark,
        *[match("Ash", "Birch", **shot_stats)] * 99,
        match("Ash", "Cedar", **shot_stats)
    )
    flags = values(
        totals.team_shooting_efficiency(star),
        "matches_with_shot_data",
        "sufficient_data",
    )
    assert flags == [(1, False), (99, False), (100, True)]


def test_assigns_performance_tiers(spark):
    results_by_team = {
        "Ash": "H" * 9,
        "Birch": "H" * 5 + "D" * 5,
        "Cedar": "H" * 3 + "D" * 7,
        "Elm": "H" * 2 + "D" * 8,
    }
    star = create_star_schema(
        spark,
        *(
            match(team, "Yew", result=result)
            for team, results in results_by_team.items()
            for result in results
        )
    )
    tiers = dict(
        values(totals.team_performance_tier(star), "team_name", "performance_tier")
    )
    assert [tiers[team] for team in results_by_team] == [
        "Insufficient Data",
        "High",
        "Mid",
        "Low",
    ]


def test_goal_difference_groups_by_ordered_home_away_pair(spark):
    star = create_star_schema(
        spark,
        match("Ash", "Birch", (3, 0)),
        match("Birch", "Ash"),
        match("Ash", "Cedar", (None, 2)),
    )
    assert values(totals.team_goal_difference(star)) == [
        ("Ash", "Birch", 3),
        ("Ash", "Cedar", 0),
        ("Birch", "Ash", 1),
    ]
