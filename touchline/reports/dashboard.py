"""Dashboard datasets: summary cards, leaderboards, charts and the team page."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import aliased_exprs
from touchline.functions.scores import MATCH_GOALS
from touchline.operators.ranking import leaderboard
from touchline.operators.sides import unpivot_appearances
from touchline.plans.lineage import materialize
from touchline.reports.extracts import matches_in_division
from touchline.sources.tables import Star
from touchline.views import totals, trends

LEADERBOARD_SIZE = 20


def overview_kpis(star: Star) -> DataFrame:
    """Return one row with the row counts of the four tables and the mean goals per match."""
    dimensions = {
        "total_teams": star.teams,
        "total_divisions": star.divisions,
        "total_days": star.dates,
    }
    dimension_counts = [
        dim_df.selectExpr("count(*)").scalar().alias(name)
        for name, dim_df in dimensions.items()
    ]
    match_stats_df = star.facts.agg(
        *aliased_exprs(
            total_matches="count(*)", avg_goals_per_match=f"avg({MATCH_GOALS})"
        )
    )
    return match_stats_df.select(
        "total_matches", *dimension_counts, "avg_goals_per_match"
    )


def division_match_share(star: Star) -> DataFrame:
    """Return each division's match share and rank by match count. The windows run over one row per division."""
    size_rank = F.rank().over(Window.orderBy(F.desc("total_matches"))).cast("bigint")
    return totals.division_stats(star).select(
        "division_name",
        "total_matches",
        _share_of_total("total_matches").alias("match_share"),
        size_rank.alias("size_rank"),
    )


def tier_breakdown(star: Star) -> DataFrame:
    """Return the number and share of teams in each performance tier."""
    tiers_df = (
        totals.win_records(star)
        .groupBy(totals.performance_tier())
        .agg(*aliased_exprs(teams="count(*)"))
    )
    return tiers_df.withColumn("team_share", _share_of_total("teams"))


def top_aggressive_teams(star: Star, size: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the most aggressive teams among those with enough card data."""
    eligible_df = totals.team_aggressiveness(star).where("sufficient_data")
    display_df = eligible_df.select(
        "team_name", "aggressiveness_score", "matches_with_card_data"
    )
    return leaderboard(display_df, size, F.desc("aggressiveness_score"), "team_name")


def top_elo_readings(star: Star, size: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the highest monthly average Elo ratings. A team may appear several times."""
    return leaderboard(
        trends.team_elo_trend(star), size, F.desc("avg_elo"), "team_name", "month"
    )


def top_clinical_finishers(star: Star, size: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the teams with the most goals per shot among those with enough shot data."""
    eligible_df = totals.team_scoring_efficiency(star).where(
        "sufficient_data AND goals_per_shot IS NOT NULL"
    )
    display_df = eligible_df.select(
        "team_name", "goals_per_shot", "goals_per_on_target", "matches_with_shot_data"
    )
    return leaderboard(display_df, size, F.desc("goals_per_shot"), "team_name")


def top_win_ratios(star: Star, size: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the teams with the best win ratio among those with enough matches to have a tier."""
    eligible_df = star.with_team_name(
        totals.win_records(star).where(
            f"matches_played >= {totals.MIN_MATCHES_FOR_TIER}"
        )
    )
    display_df = eligible_df.select("team_name", "win_ratio", "wins", "matches_played")
    return leaderboard(display_df, size, F.desc("win_ratio"), "team_name")


def top_rivalry_blowouts(star: Star, size: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the pairings with the largest total goal difference in favour of either side."""
    abs_difference_desc = F.abs("goal_difference").desc()
    return leaderboard(
        totals.team_goal_difference(star),
        size,
        abs_difference_desc,
        "home_team",
        "away_team",
    )


def shots_vs_accuracy(star: Star) -> DataFrame:
    """Return the shot volume and accuracy of every team with enough shot data."""
    eligible_df = totals.team_shooting_efficiency(star).where(
        "sufficient_data AND shooting_accuracy IS NOT NULL"
    )
    return eligible_df.select(
        "team_name", "total_shots", "shooting_accuracy", "matches_with_shot_data"
    )


def teams_of_division(star: Star, season: str, division: str) -> DataFrame:
    """Return the `team_key` of every team with a match in the given division and season."""
    matches_df = matches_in_division(star.where(F.col("season") == season), division)
    return unpivot_appearances(matches_df).select("team_key").distinct()


def team_season_slice(star: Star, season: str, team_keys_df: DataFrame) -> DataFrame:
    """Return one season's running totals and ranks for each `team_key` in `team_keys_df`.

    The season filter is pushed down to the scan, and teams are filtered before running totals are computed.
    Ranks cover all teams in each match's division, so the team selection never changes a value.
    """
    facts_df = star.facts.where(F.col("season") == season)
    running_totals_df = trends.season_totals_so_far(
        unpivot_appearances(facts_df).join(
            materialize(team_keys_df), "team_key", "left_semi"
        )
    )
    ranked_df = running_totals_df.join(
        trends.season_ranks(facts_df), ["season", "division_key", "team_key"], "left"
    )
    return star.with_team_name(star.with_division_name(ranked_df)).select(
        "team_name",
        "match_id",
        "full_date",
        "division_name",
        "points_earned",
        "cumulative_points",
        "cumulative_goals",
        "win_rank",
        "goal_rank",
    )


def _share_of_total(count_col: str) -> Column:
    return F.expr(f"{count_col} / sum({count_col}) OVER ()")
