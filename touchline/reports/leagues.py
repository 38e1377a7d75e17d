"""Analyses of divisions, seasons and the calendar."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import aliased_exprs
from touchline.functions.dates import from_date_key
from touchline.functions.scores import HOME_MARGIN, MATCH_GOALS, expected_score
from touchline.operators.ranking import with_ranks
from touchline.operators.sides import unpivot_sides, filter_decided_matches
from touchline.plans.lineage import materialize
from touchline.sources.tables import Star

ELO_GAP_BIN_WIDTH = 50
TRAILING_DAYS = 28

_RESULT_COUNTS = {
    "matches": "count(*)",
    "home_wins": "count_if(ft_result = 'H')",
    "draws": "count_if(ft_result = 'D')",
    "away_wins": "count_if(ft_result = 'A')",
}


def season_league_table(star: Star) -> DataFrame:
    """Return standings per season and division, ranked by points, then goal difference, then goals scored."""
    agg_exprs = {
        "played": "count(*)",
        "won": "count_if(won)",
        "drawn": "count_if(drawn)",
        "lost": "count_if(points = 0)",
        "goals_for": "coalesce(sum(goals_scored), 0)",
        "goals_against": "coalesce(sum(goals_conceded), 0)",
        "goal_difference": "coalesce(sum(goals_scored), 0) - coalesce(sum(goals_conceded), 0)",
        "points": "sum(points)",
    }
    team_totals_df = (
        unpivot_sides(filter_decided_matches(star.facts))
        .groupBy("season", "division_key", "team_key")
        .agg(*aliased_exprs(**agg_exprs))
    )
    # Ranking reads only three of these columns, so without materialization it would rescan the facts.
    order_cols = ["points", "goal_difference", "goals_for"]
    ranked_df = with_ranks(
        materialize(team_totals_df),
        ["season", "division_key"],
        {"position": order_cols},
    )
    standings_df = star.with_team_name(star.with_division_name(ranked_df))
    return standings_df.select(
        "season", "division_name", "team_name", "position", *agg_exprs
    )


def home_advantage_rollup(star: Star) -> DataFrame:
    """Return result shares and the mean home margin per division and season, with subtotals and a grand total.

    The cube runs on sums pre-aggregated by division and season, so each match is aggregated only once.
    """
    season_totals_df = (
        filter_decided_matches(star.facts)
        .groupBy("division_key", "season")
        .agg(
            *aliased_exprs(
                **_RESULT_COUNTS,
                margin=f"sum({HOME_MARGIN})",
                scored=f"count({HOME_MARGIN})",
            )
        )
    )
    agg_exprs = {
        "matches": "sum(matches)",
        "home_win_share": "sum(home_wins) / sum(matches)",
        "draw_share": "sum(draws) / sum(matches)",
        "away_win_share": "sum(away_wins) / sum(matches)",
        "avg_home_margin": "try_divide(sum(margin), sum(scored))",
    }
    level_sql = """CASE grouping_id() WHEN 0 THEN 'division_season' WHEN 1 THEN 'division'
                                  WHEN 2 THEN 'season' ELSE 'all' END"""
    cube_df = (
        star.with_division_name(season_totals_df)
        .cube("division_name", "season")
        .agg(*aliased_exprs(level=level_sql, **agg_exprs))
    )
    return cube_df.select("level", "division_name", "season", *agg_exprs)


def half_time_outcomes(star: Star) -> DataFrame:
    """Return the distribution of full-time results per division and half-time result."""
    outcomes_df = (
        star.facts.where(
            "ht_result IN ('H', 'D', 'A') AND ft_result IN ('H', 'D', 'A')"
        )
        .groupBy("division_key", "ht_result", "ft_result")
        .agg(*aliased_exprs(matches="count(*)"))
    )
    share = F.col("matches") / F.sum("matches").over(
        Window.partitionBy("division_key", "ht_result")
    )
    return star.with_division_name(outcomes_df).select(
        "division_name",
        "ht_result",
        "ft_result",
        "matches",
        share.alias("outcome_share"),
    )


def results_by_elo_gap(star: Star, bin_width: int = ELO_GAP_BIN_WIDTH) -> DataFrame:
    """Return the home side's actual and expected score, binned by its pre-match Elo advantage."""
    score_exprs = aliased_exprs(
        actual_score="(count_if(ft_result = 'H') + count_if(ft_result = 'D') / 2) / count(*)",
        expected_score=f"avg({expected_score('CAST(gap AS DOUBLE)')})",
    )
    return (
        filter_decided_matches(star.facts)
        .selectExpr("ft_result", "home_elo - away_elo AS gap")
        .where("gap IS NOT NULL")
        .groupBy(
            *aliased_exprs(
                gap_from=f"CAST(floor(CAST(gap AS DOUBLE) / {bin_width}) * {bin_width} AS INT)"
            )
        )
        .agg(*aliased_exprs(**_RESULT_COUNTS), *score_exprs)
    )


def daily_match_calendar(star: Star) -> DataFrame:
    """Return matches, goals and a trailing four-week match count for every day in the date dimension."""
    daily_totals_df = star.facts.groupBy("date_key").agg(
        *aliased_exprs(matches="count(*)", goals=f"sum({MATCH_GOALS})")
    )
    agg_exprs = {
        "matches": "sum(matches) FILTER (WHERE days_later = 0)",
        "goals": "sum(goals) FILTER (WHERE days_later = 0)",
        f"matches_{TRAILING_DAYS}_days": "sum(matches)",
    }
    trailing_totals_df = (
        daily_totals_df.withColumn(
            "days_later", F.expr(f"explode(sequence(0, {TRAILING_DAYS - 1}))")
        )
        .groupBy(F.date_add(from_date_key(), "days_later").alias("full_date"))
        .agg(*aliased_exprs(**agg_exprs))
    )
    return (
        star.dates.select("full_date", "quarter")
        .join(trailing_totals_df, "full_date", "left")
        .fillna(0, list(agg_exprs))
    )
