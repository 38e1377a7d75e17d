"""Run the views over a directory containing the four warehouse tables as Parquet."""

from pyspark.sql import DataFrame, SparkSession

from touchline.sources.tables import read_star, create_small_dataframe
from touchline.views import publishing, totals, unpivoted


def avg_goals_per_team(spark: SparkSession, folder: str) -> DataFrame:
    """Return average goals scored and conceded per team, across home and away matches."""
    return totals.avg_goals_per_team(read_star(spark, folder))


def win_ratio_per_team(spark: SparkSession, folder: str) -> DataFrame:
    """Return each team's win ratio across all competitions."""
    return totals.win_ratio_per_team(read_star(spark, folder))


def division_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return the match count and average goals per match for each division."""
    return totals.division_stats(read_star(spark, folder))


def team_shooting_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """Return shots, shots on target and accuracy per team."""
    return totals.team_shooting_efficiency(read_star(spark, folder))


def team_aggressiveness(spark: SparkSession, folder: str) -> DataFrame:
    """Return fouls, cards and a weighted aggressiveness score per team."""
    return totals.team_aggressiveness(read_star(spark, folder))


def team_scoring_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """Return goals per shot and per shot on target for each team."""
    return totals.team_scoring_efficiency(read_star(spark, folder))


def team_goal_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total goal difference for each pair of home and away teams."""
    return totals.team_goal_difference(read_star(spark, folder))


def team_performance_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Return each team's performance tier, based on win ratio."""
    return totals.team_performance_tier(read_star(spark, folder))


def unpivoted_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the unpivoted view, with one row per team per match."""
    return unpivoted.publish_unpivoted(spark, folder)


def publish_views(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the twelve views twice to simulate a rerun, and return each view's columns and row count."""
    publishing.publish_folder(spark, folder)
    publishing.publish_folder(spark, folder)
    return create_small_dataframe(
        spark,
        publishing.describe_views(spark),
        "view_name string, column_names string, row_count bigint",
    )
