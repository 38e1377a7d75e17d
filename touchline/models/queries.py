"""Entry points that run the ratings and models on a folder containing the four warehouse tables as Parquet."""

from pyspark.sql import DataFrame, SparkSession

from touchline.models import (
    adjusted_rating,
    elo,
    estimates,
    groups,
    results,
    shots,
    styles,
)
from touchline.sources.tables import read_star


def elo_from_results(spark: SparkSession, folder: str) -> DataFrame:
    """Compute yearly Elo-style ratings from match results alone."""
    return elo.elo_from_results(read_star(spark, folder))


def opponent_adjusted_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Compute goal-margin ratings adjusted for home advantage and opponent strength."""
    return adjusted_rating.opponent_adjusted_rating(read_star(spark, folder))


def connected_team_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of teams linked by matches."""
    return groups.connected_team_groups(read_star(spark, folder))


def approx_distinct_pairings(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct teams and pairings per season and overall."""
    return estimates.approx_distinct_pairings(read_star(spark, folder))


def approx_elo_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate Elo percentiles for each division."""
    return estimates.approx_elo_quantiles(read_star(spark, folder))


def predict_match_result(spark: SparkSession, folder: str) -> DataFrame:
    """Predict result probabilities for the test-set matches, and log the model and baseline losses."""
    return results.predict_match_result(read_star(spark, folder)).rows


def expected_goals_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return expected and actual goals for each side in the test set, and log the model and baseline errors."""
    return shots.expected_goals(read_star(spark, folder)).rows


def impute_missing_shots(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate shots for both sides of every match, and log the model and baseline errors."""
    return shots.impute_shots(read_star(spark, folder)).rows


def team_style_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster teams into four playing styles by their shooting and discipline statistics."""
    return styles.team_style_clusters(read_star(spark, folder))
