"""Completeness and consistency audits of the stored matches."""

from pyspark.sql import DataFrame

from touchline.functions.columns import aliased_exprs
from touchline.functions.dates import from_date_key, season_label
from touchline.operators.sides import unpivot_appearances
from touchline.schema import INTEGER_MEASURES
from touchline.sources.tables import Star
from touchline.views.totals import MIN_MATCHES_WITH_DATA

SIDE_STATS = ("shots", "on_target", "fouls", "corners", "yellow", "red", "elo")

# Statistic group -> its home and away columns.
STAT_GROUPS = {
    **{
        stat: (f"home_{stat}", f"away_{stat}")
        for stat in ("shots", "target", "fouls", "corners", "yellow", "red", "elo")
    },
    "half_time": ("ht_home_goals", "ht_away_goals"),
}

# Check name -> SQL predicate that is true for a violation. Comparisons with null are not flagged.
CONSISTENCY_CHECKS = {
    "self_play": "home_team_key = away_team_key",
    "unknown_result": "ft_result NOT IN ('H', 'D', 'A')",
    "result_mismatch": """CASE ft_result WHEN 'H' THEN ft_home_goals <= ft_away_goals
                                         WHEN 'D' THEN ft_home_goals != ft_away_goals
                                         WHEN 'A' THEN ft_home_goals >= ft_away_goals END""",
    "half_time_above_full_time": "ht_home_goals > ft_home_goals OR ht_away_goals > ft_away_goals",
    "target_above_shots": "home_target > home_shots OR away_target > away_shots",
    "negative_value": f"least({', '.join(INTEGER_MEASURES)}) < 0",
}


def stat_coverage_by_season(star: Star) -> DataFrame:
    """Count matches with data for both sides or only one, per division, season and statistic group."""
    count_exprs = {"matches": "count(*)"}
    for group, (home_col, away_col) in STAT_GROUPS.items():
        count_exprs[f"complete_{group}"] = f"count({home_col}, {away_col})"
        count_exprs[f"partial_{group}"] = (
            f"count_if(isnull({home_col}) != isnull({away_col}))"
        )
    wide_df = star.with_division_name(
        star.facts.groupBy("division_key", "season").agg(*aliased_exprs(**count_exprs))
    )
    stack_args = ", ".join(
        f"'{group}', matches, complete_{group}, partial_{group}"
        for group in STAT_GROUPS
    )
    return wide_df.selectExpr(
        "division_name",
        "season",
        f"stack({len(STAT_GROUPS)}, {stack_args}) AS (stat_group, matches, complete_matches, partial_matches)",
    ).selectExpr(
        "*",
        "100 * (2 * (matches - complete_matches) - partial_matches) / (2 * matches) AS null_pct",
    )


def match_consistency_audit(star: Star) -> DataFrame:
    """Return one row per match and violation that no constraint catches, using one scan and no shuffle."""
    violations_sql = ", ".join(
        f"IF({predicate}, '{check_name}', NULL)"
        for check_name, predicate in CONSISTENCY_CHECKS.items()
    )
    inconsistent_df = star.facts.where(
        " OR ".join(f"({predicate})" for predicate in CONSISTENCY_CHECKS.values())
    )
    return inconsistent_df.selectExpr(
        "match_id", f"explode(array({violations_sql})) AS problem"
    ).where("problem IS NOT NULL")


def season_label_audit(star: Star) -> DataFrame:
    """Return the date range and mislabelled match count per division and stored season.

    Labels are checked against the division's season style. This reveals leagues with the wrong style,
    and styles that were changed without restating the stored matches.
    """
    daily_counts_df = star.facts.groupBy("division_key", "season", "date_key").count()
    labelled_df = (
        daily_counts_df.join(star.divisions, "division_key")
        .withColumn("full_date", from_date_key())
        .withColumn("expected", season_label("full_date"))
    )
    return labelled_df.groupBy("division_name", "season_style", "season").agg(
        *aliased_exprs(
            matches="sum(count)",
            first_date="min(full_date)",
            last_date="max(full_date)",
            mislabelled_matches="sum(IF(season = expected, 0, count))",
        )
    )


def stat_coverage_by_team(
    star: Star, min_matches: int = MIN_MATCHES_WITH_DATA
) -> DataFrame:
    """Count teams with no data and teams with enough data to be rated, per statistic.

    Only teams with at least one match are included.
    """
    non_null_counts = {stat: f"count({stat})" for stat in SIDE_STATS}
    team_counts_df = (
        unpivot_appearances(star.facts)
        .groupBy("team_key")
        .agg(*aliased_exprs(**non_null_counts))
    )
    coverage_exprs = aliased_exprs(
        teams="count(*)",
        teams_without_data="count_if(matches = 0)",
        teams_with_sufficient_data=f"count_if(matches >= {min_matches})",
    )
    return (
        team_counts_df.unpivot("team_key", None, "statistic", "matches")
        .groupBy("statistic")
        .agg(*coverage_exprs)
    )
