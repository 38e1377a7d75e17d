"""Aggregate views by team, home/away pairing and division across all matches.

Views aggregate by key before joining dimension names, so only partial aggregates are shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import aliased_exprs
from touchline.functions.ratios import ratio_sql
from touchline.functions.scores import HOME_MARGIN, MATCH_GOALS
from touchline.operators.sides import unpivot_appearances, unpivot_sides
from touchline.sources.tables import Star

MIN_MATCHES_WITH_DATA = 100
MIN_MATCHES_FOR_TIER = 10
HIGH_TIER_THRESHOLD = 0.5
MID_TIER_THRESHOLD = 0.3

WIN_RATIO = "count_if(won) / count(*)"

# Half of all matches have no statistics. Each ratio uses only matches where all its inputs are non-null;
# otherwise goals from all matches would be divided by shots from a subset.
HAS_SHOTS = "shots IS NOT NULL"
HAS_SHOTS_AND_TARGET = "shots IS NOT NULL AND on_target IS NOT NULL"
HAS_CARDS = "fouls IS NOT NULL AND yellow IS NOT NULL AND red IS NOT NULL"

# Shots on target per shot; and the mean of 0.5 per yellow card, 1 per red card and 0.1 per foul, summed in tenths.
SHOOTING_ACCURACY = ratio_sql(
    f"sum(on_target) FILTER (WHERE {HAS_SHOTS_AND_TARGET})",
    f"sum(shots) FILTER (WHERE {HAS_SHOTS_AND_TARGET})",
    3,
)
AGGRESSIVENESS_SCORE = ratio_sql(
    "sum(5L * yellow + 10L * red + fouls)", f"10 * count_if({HAS_CARDS})", 2
)

WIN_RECORD = {
    "matches_played": "count(*)",
    "wins": "count_if(won)",
    "win_ratio": WIN_RATIO,
}
GOAL_AVERAGES = {
    "matches_played": "count(*)",
    "avg_goals_scored": "avg(goals_scored)",
    "avg_goals_conceded": "avg(goals_conceded)",
    "avg_total_goals": "avg(CAST(goals_scored AS BIGINT) + goals_conceded)",
}
DIVISION_AGGREGATES = {
    "total_matches": "count(*)",
    "avg_goals_per_match": f"avg({MATCH_GOALS})",
}
GOAL_DIFFERENCE = {"goal_difference": f"coalesce(sum({HOME_MARGIN}), 0)"}


def goals_per_attempt_sql(attempts_col: str) -> str:
    """Return the SQL aggregate for goals per attempt, over matches where `attempts_col` is non-null."""
    return ratio_sql(
        f"sum(goals_scored) FILTER (WHERE {attempts_col} IS NOT NULL)",
        f"sum({attempts_col})",
        3,
    )


def shooting_aggregates(min_matches: int = MIN_MATCHES_WITH_DATA) -> dict[str, str]:
    """Return the SQL aggregates for `team_shooting_efficiency`."""
    return _sum_aggregates(total_shots="shots", total_on_target="on_target") | {
        "matches_with_shot_data": f"count_if({HAS_SHOTS_AND_TARGET})",
        "shooting_accuracy": SHOOTING_ACCURACY,
        "sufficient_data": f"count_if({HAS_SHOTS_AND_TARGET}) >= {min_matches}",
    }


def card_aggregates(min_matches: int = MIN_MATCHES_WITH_DATA) -> dict[str, str]:
    """Return the SQL aggregates for `team_aggressiveness`."""
    return _sum_aggregates(
        total_fouls="fouls", total_yellow="yellow", total_red="red"
    ) | {
        "matches_with_card_data": f"count_if({HAS_CARDS})",
        "aggressiveness_score": AGGRESSIVENESS_SCORE,
        "sufficient_data": f"count_if({HAS_CARDS}) >= {min_matches}",
    }


def scoring_aggregates(min_matches: int = MIN_MATCHES_WITH_DATA) -> dict[str, str]:
    """Return the SQL aggregates for `team_scoring_efficiency`."""
    return _sum_aggregates(
        total_goals="goals_scored", total_shots="shots", total_on_target="on_target"
    ) | {
        "matches_with_shot_data": f"count_if({HAS_SHOTS})",
        "goals_per_shot": goals_per_attempt_sql("shots"),
        "goals_per_on_target": goals_per_attempt_sql("on_target"),
        "sufficient_data": f"count_if({HAS_SHOTS}) >= {min_matches}",
    }


def performance_tier_sql(min_matches: int = MIN_MATCHES_FOR_TIER) -> str:
    """Return SQL that derives the performance tier from `matches_played` and `win_ratio`."""
    return f"""CASE WHEN matches_played < {min_matches} THEN 'Insufficient Data'
                    WHEN win_ratio >= {HIGH_TIER_THRESHOLD} THEN 'High'
                    WHEN win_ratio >= {MID_TIER_THRESHOLD} THEN 'Mid'
                    ELSE 'Low' END"""


def performance_tier(min_matches: int = MIN_MATCHES_FOR_TIER) -> Column:
    """Return `performance_tier_sql` as a column aliased to `performance_tier`."""
    return F.expr(performance_tier_sql(min_matches)).alias("performance_tier")


def win_records(star: Star) -> DataFrame:
    """Return matches, wins and win ratio per team key. Unknown results count as played but not won."""
    return (
        unpivot_appearances(star.facts)
        .groupBy("team_key")
        .agg(*aliased_exprs(**WIN_RECORD))
    )


def avg_goals_per_team(star: Star) -> DataFrame:
    """Return average goals scored and conceded per team. Self-play matches count once per side."""
    return aggregate_by_team(
        star, unpivot_sides(star.facts), *aliased_exprs(**GOAL_AVERAGES)
    )


def win_ratio_per_team(star: Star) -> DataFrame:
    """Return each team's ratio of wins to matches played."""
    return star.with_team_name(win_records(star)).select("team_name", "win_ratio")


def team_performance_tier(
    star: Star, min_matches: int = MIN_MATCHES_FOR_TIER
) -> DataFrame:
    """Classify teams as High, Mid or Low by win ratio, or as Insufficient Data below `min_matches`."""
    win_records_df = star.with_team_name(win_records(star))
    return win_records_df.select(
        "team_name", "win_ratio", performance_tier(min_matches)
    )


def division_stats(star: Star) -> DataFrame:
    """Return the match count and average goals per match for each division."""
    stats_df = star.with_division_name(
        star.facts.groupBy("division_key").agg(*aliased_exprs(**DIVISION_AGGREGATES))
    )
    return stats_df.select("division_name", *DIVISION_AGGREGATES)


def team_shooting_efficiency(
    star: Star, min_matches: int = MIN_MATCHES_WITH_DATA
) -> DataFrame:
    """Return each team's shots, shots on target and shooting accuracy."""
    return aggregate_by_team(
        star,
        unpivot_appearances(star.facts),
        *aliased_exprs(**shooting_aggregates(min_matches)),
    )


def team_aggressiveness(
    star: Star, min_matches: int = MIN_MATCHES_WITH_DATA
) -> DataFrame:
    """Return each team's fouls, cards and weighted aggressiveness score."""
    return aggregate_by_team(
        star,
        unpivot_appearances(star.facts),
        *aliased_exprs(**card_aggregates(min_matches)),
    )


def team_scoring_efficiency(
    star: Star, min_matches: int = MIN_MATCHES_WITH_DATA
) -> DataFrame:
    """Return each team's goals per shot and per shot on target."""
    return aggregate_by_team(
        star,
        unpivot_appearances(star.facts),
        *aliased_exprs(**scoring_aggregates(min_matches)),
    )


def team_goal_difference(star: Star) -> DataFrame:
    """Return the total home goal difference per (home, away) pairing. (A, B) and (B, A) are separate rows."""
    pairings_df = star.facts.groupBy("home_team_key", "away_team_key").agg(
        *aliased_exprs(**GOAL_DIFFERENCE)
    )
    return star.with_both_team_names(pairings_df).select(
        "home_team", "away_team", "goal_difference"
    )


def aggregate_by_team(
    star: Star, sides_df: DataFrame, *aggregates: Column
) -> DataFrame:
    """Group unpivoted match rows by team and return `team_name` followed by the aggregates."""
    aggregated_df = sides_df.groupBy("team_key").agg(*aggregates)
    return star.with_team_name(aggregated_df).select(
        "team_name", *aggregated_df.columns[1:]
    )


def _sum_aggregates(**source_cols: str) -> dict[str, str]:
    return {"matches_played": "count(*)"} | {
        alias: f"coalesce(sum({column}), 0)" for alias, column in source_cols.items()
    }
