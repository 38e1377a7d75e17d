"""Publish the views under fixed names for SQL users, as session views or in a catalog database.

The views are not materialized. They read four base views named after the warehouse tables and are
resolved at query time, so they always reflect the stored data.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from touchline.plans.concurrency import run_concurrently
from touchline.schema import SCHEMAS, STAR_TABLES
from touchline.sources import catalog
from touchline.sources.files import Folder
from touchline.sources.store import TableStore
from touchline.sources.tables import table_path
from touchline.views import totals, trends, unpivoted
from touchline.views.statements import view_statements

VIEWS = {
    "avg_goals_per_team": totals.avg_goals_per_team,
    "win_ratio_per_team": totals.win_ratio_per_team,
    "division_stats": totals.division_stats,
    "v_team_elo_trend": trends.team_elo_trend,
    "v_team_shooting_efficiency": totals.team_shooting_efficiency,
    "v_team_aggressiveness": totals.team_aggressiveness,
    "v_team_scoring_efficiency": totals.team_scoring_efficiency,
    "v_team_goal_difference": totals.team_goal_difference,
    "v_team_season_ranking": trends.team_season_ranking,
    "v_team_running_totals": trends.team_running_totals,
    "v_team_mom_goals": trends.team_mom_goals,
    "v_team_performance_tier": totals.team_performance_tier,
}


def publish_folder(spark: SparkSession, folder: str) -> None:
    """Create or replace the twelve session views over a directory of plain Parquet tables. They pick up new files."""
    for name in STAR_TABLES:
        query = catalog.select_files_sql(
            [Folder(spark, table_path(folder, name)).path], SCHEMAS[name]
        )
        catalog.create_view(spark, name, query, location=None)
    _create_views(spark, location=None)


def publish_live_views(store: TableStore) -> None:
    """Create or replace the twelve session views over a warehouse. They reflect every commit by this application."""
    run_concurrently(
        store.spark,
        {name: partial(catalog.show_table, store, name) for name in STAR_TABLES},
    )
    _create_views(store.spark, store.location)


def publish_all(store: TableStore) -> None:
    """Run `publish_live_views`, then publish the remaining warehouse tables and `unpivoted_matches` the same way."""
    publish_live_views(store)
    for table in set(store.tables()) - set(STAR_TABLES):
        catalog.show_table(store, table)
    catalog.create_view(
        store.spark,
        unpivoted.VIEW_NAME,
        unpivoted.unpivoted_matches_sql(),
        store.location,
    )


def publish_to_database(store: TableStore, database: str) -> None:
    """Create or replace the twelve views and their base views in a database, creating it if needed.

    The views persist in the catalog. The warehouse records the database, so later jobs that share the
    catalog keep them up to date. Republish them after a load by a job that uses a different catalog.
    """
    location_literal = catalog.quote_literal(f"{store.location}/_databases/{database}")
    store.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {catalog.quote_identifier(database)} LOCATION {location_literal}"
    )
    with store.transaction():
        store.set_mark(
            catalog.SERVED_VIEWS,
            {
                **(store.mark(catalog.SERVED_VIEWS) or {}),
                database: [*STAR_TABLES, *VIEWS],
            },
        )
    run_concurrently(
        store.spark,
        {
            name: partial(catalog.show_table, store, name, database)
            for name in STAR_TABLES
        },
    )
    _create_views(store.spark, store.location, database)


def get_published_views(
    spark: SparkSession, database: str | None = None
) -> dict[str, DataFrame]:
    """Return the views in `VIEWS` that exist in the session or database, keyed by name."""
    identifiers = {
        name: catalog.quote_identifier(database, name) if database else name
        for name in VIEWS
    }
    return {
        name: spark.table(identifier)
        for name, identifier in identifiers.items()
        if spark.catalog.tableExists(identifier)
    }


def describe_views(
    spark: SparkSession, database: str | None = None
) -> list[tuple[str, str, int]]:
    """Return each published view's name, comma-separated column names and row count."""
    views = get_published_views(spark, database)
    counts = run_concurrently(spark, {name: view.count for name, view in views.items()})
    return [
        (name, ",".join(view.columns), counts[name]) for name, view in views.items()
    ]


def _create_views(
    spark: SparkSession, location: str | None, database: str | None = None
) -> None:
    statements = view_statements(
        f"{catalog.quote_identifier(database)}." if database else ""
    )
    create_view = partial(
        catalog.create_view, spark, location=location, database=database
    )
    run_concurrently(
        spark,
        {name: partial(create_view, name, query) for name, query in statements.items()},
    )
