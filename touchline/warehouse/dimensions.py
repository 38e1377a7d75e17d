"""Insert-only loaders for the three dimensions. Existing rows and their keys never change."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.feed.screening import Extent
from touchline.functions.columns import aliased_exprs
from touchline.functions.dates import default_season_style, to_date_key
from touchline.functions.names import has_non_ascii
from touchline.plans.concurrency import run_concurrently
from touchline.plans.lineage import materialize_with_metrics
from touchline.schema import DATES, DIVISIONS, TEAMS
from touchline.sources.store import TableStore

log = logging.getLogger(__name__)


class TableLoadResult(NamedTuple):
    """Input and inserted row counts for a table load."""

    offered: int
    inserted: int


def log_load_result(
    table: str, input_count: int, inserted_count: int
) -> TableLoadResult:
    """Log and return the result of loading one table."""
    log.info("%s: offered %d rows, inserted %d.", table, input_count, inserted_count)
    return TableLoadResult(input_count, inserted_count)


def load_dimensions(
    store: TableStore, matches_df: DataFrame, extent: Extent
) -> dict[str, TableLoadResult]:
    """Insert the missing dimension rows required by the typed feed rows."""
    loaders = {
        TEAMS: lambda: load_teams(store, matches_df),
        DIVISIONS: lambda: load_divisions(store, matches_df),
        DATES: lambda: load_dates(store, extent),
    }
    with store.transaction():
        return run_concurrently(store.spark, loaders)


def load_teams(store: TableStore, matches_df: DataFrame) -> TableLoadResult:
    """Insert new home and away teams, matching on exact name."""
    team_names_df = matches_df.selectExpr(
        "explode(array(home_team, away_team)) AS team_name"
    ).distinct()
    return _insert_new_members(store, TEAMS, team_names_df, "team_name", "team_key")


def load_divisions(store: TableStore, matches_df: DataFrame) -> TableLoadResult:
    """Insert new divisions with their default season style. Manual style overrides are preserved."""
    divisions_df = (
        matches_df.select("division_name")
        .distinct()
        .withColumn("season_style", default_season_style())
    )
    return _insert_new_members(
        store, DIVISIONS, divisions_df, "division_name", "division_key"
    )


def load_dates(store: TableStore, extent: Extent) -> TableLoadResult:
    """Insert every missing date from the first match to the last, including dates with no matches."""
    if not extent.rows:
        return log_load_result(DATES, 0, 0)
    day_count = (extent.last_day - extent.first_day).days + 1
    dates_df = (
        store.spark.range(day_count)
        .selectExpr(
            f"date_add(DATE '{extent.first_day.isoformat()}', CAST(id AS INT)) AS full_date"
        )
        .select(
            "*", *aliased_exprs(month="month(full_date)", quarter="quarter(full_date)")
        )
        .withColumn("date_key", to_date_key("full_date"))
    )
    with store.transaction():
        return log_load_result(
            DATES, day_count, store.append_missing(DATES, dates_df, ["date_key"])
        )


def _insert_new_members(
    store: TableStore, table: str, incoming_df: DataFrame, name_col: str, key_col: str
) -> TableLoadResult:
    """Insert rows with new names, assigning surrogate keys above the current maximum.

    Each task assigns keys to its partition of a materialized table from its own range, so no shared
    counter is needed and a retried task generates the same keys.
    """
    existing_df = store.read(table)
    joined_df, counts = materialize_with_metrics(
        incoming_df.join(
            existing_df.select(name_col, key_col), name_col, "left"
        ).withColumn("non_ascii", has_non_ascii(name_col)),
        offered="count(*)",
        new=f"count_if({key_col} IS NULL)",
        non_ascii=f"count_if({key_col} IS NULL AND non_ascii)",
    )
    if counts["non_ascii"]:
        log.warning(
            "%s: %d new names hold non-ASCII characters and may be misdecoded.",
            table,
            counts["non_ascii"],
        )
    if counts["new"]:
        next_key = existing_df.selectExpr(f"coalesce(max({key_col}), 0) + 1").scalar()
        inserts_df = joined_df.where(f"{key_col} IS NULL").sortWithinPartitions(
            name_col
        )
        with store.transaction():
            store.append(
                table,
                inserts_df.withColumn(
                    key_col, next_key + F.monotonically_increasing_id()
                ),
            )
    return log_load_result(table, counts["offered"], counts["new"])
