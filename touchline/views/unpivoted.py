"""A view with one row per match and side, published for ad hoc team queries."""

from pyspark.sql import DataFrame, SparkSession

from touchline.operators.sides import unpivot_sides, unpivot_sides_sql
from touchline.schema import DIVISIONS, FACTS, TEAMS
from touchline.sources import catalog
from touchline.sources.tables import Star, read_star

VIEW_NAME = "unpivoted_matches"
COLUMNS = (
    "match_id",
    "side",
    "full_date",
    "season",
    "division_name",
    "team_name",
    "opponent_name",
    "self_play",
    "goals_scored",
    "goals_conceded",
    "points",
    "elo",
    "shots",
    "on_target",
    "fouls",
    "corners",
    "yellow",
    "red",
)


def unpivoted_matches(star: Star) -> DataFrame:
    """Unpivot each match into a home row and an away row, with division, team and opponent names."""
    sides_df = unpivot_sides(star.facts)
    sides_df = star.with_team_name(star.with_division_name(sides_df))
    return star.with_team_name(sides_df, "opponent_key", "opponent_name").select(
        *COLUMNS
    )


def unpivoted_matches_sql() -> str:
    """Return the SQL equivalent of `unpivoted_matches` over the published tables."""
    return f"""
        SELECT {", ".join(COLUMNS)} FROM ({unpivot_sides_sql(FACTS, self_play_once=False)})
        LEFT JOIN {DIVISIONS} USING (division_key)
        LEFT JOIN {TEAMS} USING (team_key)
        LEFT JOIN {TEAMS} opponents (opponent_key, opponent_name) USING (opponent_key)"""


def publish_unpivoted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create or replace the `unpivoted_matches` temp view over `tables_dir` and return it from the catalog.

    For a warehouse, use `publishing.publish_all` to get a view that reflects subsequent loads.
    """
    unpivoted_matches(read_star(spark, tables_dir)).createOrReplaceTempView(VIEW_NAME)
    catalog.track_session_view(spark, VIEW_NAME, location=None)
    return spark.table(VIEW_NAME)
