"""Unpivot matches into one row per side (home and away).

Joining teams to matches on "home or away" would require a nested loop join. Unpivoting takes a
single scan and no shuffle, and Catalyst prunes the measures that a query doesn't use.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.dates import from_date_key_sql

# Unpivoted column -> name template of its source column in the fact table.
_SIDE_COLUMNS = {
    "team_key": "{own}_team_key",
    "opponent_key": "{other}_team_key",
    "goals_scored": "ft_{own}_goals",
    "goals_conceded": "ft_{other}_goals",
    "elo": "{own}_elo",
    "opponent_elo": "{other}_elo",
    "form5": "{own}_form5",
    "opponent_form5": "{other}_form5",
    "shots": "{own}_shots",
    "on_target": "{own}_target",
    "fouls": "{own}_fouls",
    "corners": "{own}_corners",
    "yellow": "{own}_yellow",
    "red": "{own}_red",
}
_SELF_PLAY = "home_team_key = away_team_key"
_SIDE_WON = "ft_result = IF(is_home, 'H', 'A')"
_TEAM_WON = f"{_SIDE_WON} OR ({_SELF_PLAY} AND ft_result = 'A')"
_EXPLODE_IS_HOME = "explode(array(true, false))"
_SELF_PLAY_DEDUP_FILTER = f"is_home OR NOT ({_SELF_PLAY})"


def unpivot_sides(facts_df: DataFrame) -> DataFrame:
    """Return exactly two rows per match, home and away, even when a team is listed against itself."""
    return _explode_home_away(facts_df).selectExpr(*_side_columns(_SIDE_WON))


def unpivot_appearances(facts_df: DataFrame) -> DataFrame:
    """Return one row per match and participating team.

    A team listed against itself appears once, with the home values, and wins on either 'H' or 'A'.
    """
    return (
        _explode_home_away(facts_df)
        .where(_SELF_PLAY_DEDUP_FILTER)
        .selectExpr(*_side_columns(_TEAM_WON))
    )


def unpivot_sides_sql(table_name: str, self_play_once: bool) -> str:
    """Return the SQL equivalent of `unpivot_appearances` if `self_play_once`, otherwise of `unpivot_sides`."""
    win_condition, row_filter = (
        (_TEAM_WON, _SELF_PLAY_DEDUP_FILTER) if self_play_once else (_SIDE_WON, "true")
    )
    return f"SELECT {', '.join(_side_columns(win_condition))} FROM (SELECT *, {_EXPLODE_IS_HOME} AS is_home FROM {table_name}) WHERE {row_filter}"


def filter_decided_matches(facts_df: DataFrame) -> DataFrame:
    """Keep matches that count towards standings and records: two different teams and a known result."""
    return facts_df.where(f"NOT ({_SELF_PLAY}) AND ft_result IN ('H', 'D', 'A')")


def _explode_home_away(facts_df: DataFrame) -> DataFrame:
    return facts_df.withColumn("is_home", F.expr(_EXPLODE_IS_HOME))


def _side_columns(win_condition: str) -> list[str]:
    measure_exprs = {
        name: f"IF(is_home, {template.format(own='home', other='away')}, "
        f"{template.format(own='away', other='home')})"
        for name, template in _SIDE_COLUMNS.items()
    }
    derived_exprs = {
        "side": "IF(is_home, 'home', 'away')",
        "self_play": _SELF_PLAY,
        "won": f"({win_condition}) IS TRUE",
        "drawn": "ft_result <=> 'D'",
        "points": f"CASE WHEN {win_condition} THEN 3 WHEN ft_result = 'D' THEN 1 ELSE 0 END",
        **measure_exprs,
    }
    match_cols = [
        "match_id",
        "date_key",
        f"{from_date_key_sql()} AS full_date",
        "season",
        "division_key",
        "is_home",
    ]
    return [*match_cols, *(f"{sql} AS {name}" for name, sql in derived_exprs.items())]
