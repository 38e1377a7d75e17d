"""Test the most error-prone report logic against hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import match, create_star_schema, values
from touchline.reports import dashboard, leagues, teams


def make_january_matches(results: str) -> list[dict]:
    """Build one Ash (home) vs. Birch match per result, on consecutive days in January 2020."""
    return [
        match("Ash", "Birch", result=result, day=f"2020-01-{day:02}")
        for day, result in enumerate(results, 1)
    ]


def test_longest_streaks_ignore_unknown_results_and_prefer_earliest_on_ties(spark):
    streaks_df = teams.team_longest_streaks(
        create_star_schema(spark, *make_january_matches("HXHDAHH"))
    ).where("team_name = 'Ash'")
    assert values(streaks_df.drop("team_name")) == [
        ("losing", 1, date(2020, 1, 5), date(2020, 1, 5)),
        ("unbeaten", 3, date(2020, 1, 1), date(2020, 1, 4)),
        ("winning", 2, date(2020, 1, 1), date(2020, 1, 3)),
    ]


def test_recent_form_uses_only_prior_matches(spark):
    star = create_star_schema(
        spark, *make_january_matches("HDAHHH"), match("Cedar", "Ash", day="2020-01-06")
    )
    form = values(
        teams.team_recent_form(star).where("team_name = 'Ash'"),
        "match_id",
        "form3",
        "form5",
        "rest_days",
    )
    assert (form[0], form[3], form[6]) == ((1, 0, 0, None), (4, 4, 4, 1), (7, 9, 10, 0))


def test_previous_season_uses_same_label_format(spark):
    divisions = {"1999-00": "D2", "2000-01": "D1", "2001": "D1", "2002-03": "D1"}
    star = create_star_schema(
        spark,
        *(
            match("Ash", "Birch", season=label, division=name)
            for label, name in divisions.items()
        ),
    )
    comparison_df = teams.team_season_over_season(star).where(
        "team_name = 'Ash' AND prev_division IS NOT NULL"
    )
    assert values(comparison_df, "season", "prev_division", "changed_division") == [
        ("2000-01", "D2", True)
    ]


def test_latest_elo_is_forward_filled_to_end_of_calendar(spark):
    elo_by_date = {
        "2018-03-03": Decimal(1400),
        "2018-11-03": Decimal(1500),
        "2020-02-01": None,
    }
    star = create_star_schema(
        spark,
        *(
            match("Ash", "Birch", day=day, home_elo=elo)
            for day, elo in elo_by_date.items()
        ),
    )
    assert values(teams.elo_at_year_end(star)) == [
        ("Ash", year, 1500, date(2018, 11, 3)) for year in range(2018, 2021)
    ]


def test_league_table_breaks_ties_by_goals_and_ignores_self_play(spark):
    star = create_star_schema(
        spark,
        match("Ash", "Birch", (3, 2)),
        match("Cedar", "Elm"),
        match("Fir", "Oak"),
        match("Oak", "Oak", (9, 0)),
    )
    positions = dict(values(leagues.season_league_table(star), "team_name", "position"))
    assert positions == {"Ash": 1, "Cedar": 2, "Fir": 2, "Birch": 4, "Elm": 5, "Oak": 5}


def test_elo_gaps_are_floored_to_bucket_lower_bound(spark):
    ratings = ["1499.99", "1500", "1549.99", "1550"]
    star = create_star_schema(
        spark,
        *(
            match("Ash", "Birch", home_elo=Decimal(elo), away_elo=Decimal(1500))
            for elo in ratings
        ),
    )
    assert values(leagues.results_by_elo_gap(star), "gap_from", "matches") == [
        (-50, 1),
        (0, 2),
        (50, 1),
    ]


def test_leaderboard_breaks_ties_by_team_name(spark):
    star = create_star_schema(
        spark,
        match("Elm", "Ash", (0, 4)),
        match("Birch", "Ash", (4, 0)),
        match("Ash", "Elm", (3, 0)),
    )
    assert values(dashboard.top_rivalry_blowouts(star, size=2)) == [
        (1, "Birch", "Ash", 4),
        (2, "Elm", "Ash", -4),
    ]
