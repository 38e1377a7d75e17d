"""Connected components of teams linked by matches. Ratings are only comparable within a component."""

from pyspark.sql import DataFrame

from touchline.functions.columns import aliased_exprs
from touchline.operators.components import find_connected_components
from touchline.plans.lineage import materialize
from touchline.sources.tables import Star


def connected_team_groups(star: Star) -> DataFrame:
    """Label each team with its component's lowest team key and size. Isolated teams form singleton components."""
    edges = star.facts.where("home_team_key != away_team_key").selectExpr(
        "greatest(home_team_key, away_team_key) AS high",
        "least(home_team_key, away_team_key) AS low",
    )
    non_root_teams = find_connected_components(edges).toDF("team_key", "group_key")
    # One component usually contains most teams, so aggregate the sizes and join them back to avoid a skewed window.
    group_sizes = materialize(
        non_root_teams.groupBy("group_key").agg(
            *aliased_exprs(group_size="count(*) + 1")
        )
    )
    return (
        star.teams.join(non_root_teams, "team_key", "left")
        .selectExpr(
            "team_key", "team_name", "coalesce(group_key, team_key) AS group_key"
        )
        .join(group_sizes, "group_key", "left")
        .selectExpr(
            "team_key",
            "team_name",
            "group_key",
            "coalesce(group_size, 1) AS group_size",
        )
    )
