"""Team-level and head-to-head reports."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from touchline.functions.columns import aliased_exprs
from touchline.functions.dates import (
    MATCH_YEAR,
    SEASON_YEAR,
    from_date_key,
    infer_season_style,
)
from touchline.operators.sequences import with_lookback, with_running_sums
from touchline.operators.sides import (
    unpivot_appearances,
    unpivot_sides,
    filter_decided_matches,
)
from touchline.sources.tables import Star
from touchline.views import totals

# Streak type -> SQL predicate that is true when a decided match extends the streak.
STREAK_CONDITIONS = {
    "winning": "points = 3",
    "unbeaten": "points > 0",
    "losing": "points = 0",
}


def team_scorecard(
    star: Star, min_matches: int = totals.MIN_MATCHES_WITH_DATA
) -> DataFrame:
    """Compute the key metrics of six team views in a single aggregation.

    Shooting and aggressiveness ratios are null unless at least `min_matches` matches have the required data.
    """

    def avg_with_self_play_sql(team_col: str, opponent_col: str) -> str:
        """Build SQL for an average that also counts the away side when a team plays itself."""
        self_play_value = f"IF(self_play, {opponent_col}, NULL)"
        total = f"coalesce(sum({team_col}), 0) + coalesce(sum({self_play_value}), 0)"
        return f"try_divide({total}, count({team_col}) + count({self_play_value}))"

    def null_below_min_matches(ratio: str, has_data: str) -> str:
        return f"IF(count_if({has_data}) >= {min_matches}, {ratio}, NULL)"

    base_metrics = {
        "matches_played": "count(*)",
        "avg_goals_scored": avg_with_self_play_sql("goals_scored", "goals_conceded"),
        "avg_goals_conceded": avg_with_self_play_sql("goals_conceded", "goals_scored"),
        "win_ratio": totals.WIN_RATIO,
    }
    ratios = {
        "shooting_accuracy": null_below_min_matches(
            totals.SHOOTING_ACCURACY, totals.HAS_SHOTS_AND_TARGET
        ),
        "goals_per_shot": null_below_min_matches(
            totals.goals_per_attempt_sql("shots"), totals.HAS_SHOTS
        ),
        "aggressiveness_score": null_below_min_matches(
            totals.AGGRESSIVENESS_SCORE, totals.HAS_CARDS
        ),
    }
    metrics_df = totals.aggregate_by_team(
        star, unpivot_appearances(star.facts), *aliased_exprs(**base_metrics, **ratios)
    )
    return metrics_df.select(
        "team_name", *base_metrics, totals.performance_tier(), *ratios
    )


def head_to_head_record(star: Star) -> DataFrame:
    """Return the all-time record for each pair of teams, home and away, with names in code point order."""
    records_df = (
        unpivot_sides(filter_decided_matches(star.facts))
        .where("team_key < opponent_key")
        .groupBy("team_key", "opponent_key")
        .agg(
            *aliased_exprs(
                meetings="count(*)",
                wins="count_if(won)",
                draws="count_if(drawn)",
                scored="coalesce(sum(goals_scored), 0)",
                conceded="coalesce(sum(goals_conceded), 0)",
            ),
            from_date_key("max(date_key)").alias("last_meeting"),
        )
    )
    team_structs = (
        "struct(team_name AS name, wins, scored AS goals), "
        "struct(opponent_name AS name, meetings - wins - draws AS wins, conceded AS goals)"
    )
    return (
        star.with_team_name(
            star.with_team_name(records_df), "opponent_key", "opponent_name"
        )
        .select(
            "*",
            *aliased_exprs(a=f"least({team_structs})", b=f"greatest({team_structs})"),
        )
        .selectExpr(
            "a.name AS team_a",
            "b.name AS team_b",
            "meetings",
            "a.wins AS a_wins",
            "draws",
            "b.wins AS b_wins",
            "a.goals AS a_goals",
            "b.goals AS b_goals",
            "last_meeting",
        )
    )


def team_recent_form(star: Star) -> DataFrame:
    """Return each team's rest days and points from its previous three and five matches, for every match."""

    def pre_match_metrics(window: WindowSpec) -> dict[str, Column]:
        def rolling_points(num_matches: int) -> Column:
            return F.coalesce(
                F.sum("points").over(window.rowsBetween(-num_matches, -1)), F.lit(0)
            ).cast("int")

        rest_days = F.datediff(from_date_key(), F.lag(from_date_key()).over(window))
        return {
            "form3": rolling_points(3),
            "form5": rolling_points(5),
            "rest_days": rest_days,
        }

    appearances_df = unpivot_appearances(star.facts).select(
        "match_id", "team_key", "date_key", "points"
    )
    return star.with_team_name(
        with_lookback(appearances_df, 5, pre_match_metrics)
    ).select(
        "match_id",
        "team_name",
        from_date_key().alias("full_date"),
        "form3",
        "form5",
        "rest_days",
    )


def team_longest_streaks(star: Star) -> DataFrame:
    """Return each team's longest winning, unbeaten and losing streak. Ties go to the earliest streak.

    Uses gaps and islands: matches in a streak share the same running count of streak-ending matches.
    """
    results_df = unpivot_sides(filter_decided_matches(star.facts)).select(
        "match_id", "team_key", "date_key", "points"
    )
    streak_ids_df = with_running_sums(
        results_df,
        {
            f"{kind}_run": f"IF({condition}, 0, 1)"
            for kind, condition in STREAK_CONDITIONS.items()
        },
    )
    stack_args = ", ".join(
        f"'{kind}', IF({condition}, {kind}_run, NULL)"
        for kind, condition in STREAK_CONDITIONS.items()
    )
    streaks_df = (
        streak_ids_df.selectExpr(
            "team_key",
            "date_key",
            f"stack({len(STREAK_CONDITIONS)}, {stack_args}) AS (streak_type, run)",
        )
        .where("run IS NOT NULL")
        .groupBy("team_key", "streak_type", "run")
        .agg(
            *aliased_exprs(
                matches="count(*)", first_key="min(date_key)", last_key="max(date_key)"
            )
        )
    )
    longest_df = streaks_df.groupBy("team_key", "streak_type").agg(
        *aliased_exprs(best="max(struct(matches, -run, first_key, last_key))")
    )
    return star.with_team_name(longest_df).select(
        "team_name",
        "streak_type",
        "best.matches",
        from_date_key("best.first_key").alias("start_date"),
        from_date_key("best.last_key").alias("end_date"),
    )


def team_season_over_season(star: Star) -> DataFrame:
    """Compare each team's season with the previous one to show promotions, relegations and other moves.

    The previous season has the same label format, one year earlier: '2019' for '2020', and '1999-00'
    for '2000-01'. A team's main division is the one it played the most matches in, with ties going to
    the first by name.
    """
    division_totals_df = (
        unpivot_appearances(star.facts)
        .groupBy("team_key", "season", "division_key")
        .agg(*aliased_exprs(matches="count(*)", points="sum(points)"))
    )
    metrics = {
        "matches_played": "sum(matches)",
        "points_per_match": "sum(points) / sum(matches)",
        "main_division": "min_by(division_name, struct(-matches, division_name))",
    }
    # A team has at most one row per season and division here. The aggregation and window share this shuffle.
    seasons_df = (
        star.with_division_name(division_totals_df)
        .repartition("team_key")
        .groupBy("team_key", "season")
        .agg(*aliased_exprs(**metrics))
        .withColumns({"year": F.expr(SEASON_YEAR), "style": infer_season_style()})
    )
    window = Window.partitionBy("team_key", "style").orderBy("year")
    is_consecutive = F.col("style").isNotNull() & (
        F.lag("year").over(window) == F.col("year") - 1
    )
    lag_columns = {
        "prev_division": "main_division",
        "prev_points_per_match": "points_per_match",
    }
    comparison_df = seasons_df.withColumns(
        {
            name: F.when(is_consecutive, F.lag(source).over(window))
            for name, source in lag_columns.items()
        }
    )
    changed_division_sql = "main_division != prev_division AS changed_division"
    return star.with_team_name(comparison_df).selectExpr(
        "team_name", "season", *metrics, *lag_columns, changed_division_sql
    )


def elo_at_year_end(star: Star) -> DataFrame:
    """Return each team's latest Elo rating at every year end, forward-filling years without a rating."""
    latest_ratings_df = (
        unpivot_appearances(star.facts)
        .where("elo IS NOT NULL")
        .groupBy("team_key", *aliased_exprs(reading_year=MATCH_YEAR))
        .agg(
            *aliased_exprs(
                elo="max_by(elo, struct(date_key, match_id))", date_key="max(date_key)"
            )
        )
    )
    final_year = star.dates.selectExpr("year(max(full_date))").scalar()
    next_reading_year = F.lead("reading_year").over(
        Window.partitionBy("team_key").orderBy("reading_year")
    )
    year_ranges_df = latest_ratings_df.withColumn(
        "until", next_reading_year - 1
    ).withColumn("until", F.coalesce("until", final_year))
    return star.with_team_name(year_ranges_df).select(
        "team_name",
        F.explode(F.sequence("reading_year", "until")).alias("year"),
        "elo",
        from_date_key().alias("reading_date"),
    )
