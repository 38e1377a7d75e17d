"""Report entry points that read the four warehouse tables from a directory of Parquet data."""

from pyspark.sql import DataFrame, SparkSession

from touchline.reports import audits, dashboard, leagues, teams
from touchline.sources.tables import read_star


def overview_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dashboard's summary KPIs: matches, teams, divisions, days and goals per match."""
    return dashboard.overview_kpis(read_star(spark, folder))


def division_match_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distribution of stored matches across divisions."""
    return dashboard.division_match_share(read_star(spark, folder))


def team_season_slice(
    spark: SparkSession, folder: str, season: str = "2019-20", division: str = "ROM"
) -> DataFrame:
    """Return the team page's running totals and ranks for all teams that played in a division and season."""
    star = read_star(spark, folder)
    return dashboard.team_season_slice(
        star, season, dashboard.teams_of_division(star, season, division)
    )


def tier_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number and share of teams in each performance tier."""
    return dashboard.tier_breakdown(read_star(spark, folder))


def top_aggressive_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 most aggressive teams with enough card data."""
    return dashboard.top_aggressive_teams(read_star(spark, folder))


def top_elo_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 highest monthly average Elo ratings."""
    return dashboard.top_elo_readings(read_star(spark, folder))


def top_clinical_finishers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 teams with the most goals per shot, among those with enough shot data."""
    return dashboard.top_clinical_finishers(read_star(spark, folder))


def shots_vs_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Return the chart data for shot volume against shooting accuracy."""
    return dashboard.shots_vs_accuracy(read_star(spark, folder))


def top_win_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 teams with the best win ratio, among those with at least ten matches."""
    return dashboard.top_win_ratios(read_star(spark, folder))


def top_rivalry_blowouts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 most one-sided pairings by total goal difference."""
    return dashboard.top_rivalry_blowouts(read_star(spark, folder))


def stat_coverage_by_season(spark: SparkSession, folder: str) -> DataFrame:
    """Return the completeness of each statistic group per division and season."""
    return audits.stat_coverage_by_season(read_star(spark, folder))


def match_consistency_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored matches that fail consistency checks."""
    return audits.match_consistency_audit(read_star(spark, folder))


def season_label_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return each division's season date ranges and counts of matches mislabelled for its season style."""
    return audits.season_label_audit(read_star(spark, folder))


def stat_coverage_by_team(spark: SparkSession, folder: str) -> DataFrame:
    """Count teams with no data and teams with enough data to be rated, per statistic."""
    return audits.stat_coverage_by_team(read_star(spark, folder))


def daily_match_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Return matches and goals for every calendar day, with a trailing four-week match count."""
    return leagues.daily_match_calendar(read_star(spark, folder))


def season_league_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full league table for every season and division."""
    return leagues.season_league_table(read_star(spark, folder))


def home_advantage_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return home advantage per division and season, with subtotals and a grand total."""
    return leagues.home_advantage_rollup(read_star(spark, folder))


def half_time_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distribution of full-time results per division and half-time result."""
    return leagues.half_time_outcomes(read_star(spark, folder))


def results_by_elo_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Compare actual results with those predicted by the stored Elo ratings, binned by rating gap."""
    return leagues.results_by_elo_gap(read_star(spark, folder))


def team_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return the key metrics from six team views, with one row per team."""
    return teams.team_scorecard(read_star(spark, folder))


def head_to_head_record(spark: SparkSession, folder: str) -> DataFrame:
    """Return the all-time record for each pair of teams, home and away combined."""
    return teams.head_to_head_record(read_star(spark, folder))


def team_recent_form(spark: SparkSession, folder: str) -> DataFrame:
    """Return each team's recent points and days of rest before every match."""
    return teams.team_recent_form(read_star(spark, folder))


def team_longest_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each team's longest winning, unbeaten and losing streaks."""
    return teams.team_longest_streaks(read_star(spark, folder))


def team_season_over_season(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each team's season with the previous one."""
    return teams.team_season_over_season(read_star(spark, folder))


def elo_at_year_end(spark: SparkSession, folder: str) -> DataFrame:
    """Return each team's last known Elo rating at the end of every year."""
    return teams.elo_at_year_end(read_star(spark, folder))
