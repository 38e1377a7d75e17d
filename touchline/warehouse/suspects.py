"""Track team names with possible encoding errors. Every load of rows with team names updates the table."""

import logging

from pyspark.sql import DataFrame

from touchline.feed.screening import ValidatedFeed
from touchline.functions.columns import aliased_exprs
from touchline.functions.names import has_non_ascii
from touchline.schema import TEAMS
from touchline.sources.store import TableStore
from touchline.sources.tables import create_small_dataframe

log = logging.getLogger(__name__)

SUSPECT_NAMES_TABLE = "suspect_team_names"
# Watermark holding the highest team key before a load, kept until that load's suspect names are recorded.
TEAM_KEY_WATERMARK = "last_known_team_key"

_SUSPECT_NAMES_SCHEMA = (
    "team_name string, appearances bigint, first_row_id bigint, first_delivery_id bigint, status string,"
    " matches_added bigint"
)


def read_suspect_names(store: TableStore) -> DataFrame:
    """Read the suspect names table, or return an empty DataFrame if it has not been created yet."""
    return (
        store.read(SUSPECT_NAMES_TABLE)
        if SUSPECT_NAMES_TABLE in store.tables()
        else create_small_dataframe(store.spark, [], _SUSPECT_NAMES_SCHEMA)
    )


def record_team_key_watermark(
    store: TableStore, validated_feed: ValidatedFeed, existing_teams: DataFrame
) -> None:
    """Save the highest existing team key if the feed has suspect rows and no watermark is set.

    Call this in the transaction that inserts the feed's teams, so they still count as added after a restart.
    """
    if validated_feed.suspect_rows and store.mark(TEAM_KEY_WATERMARK) is None:
        store.set_mark(
            TEAM_KEY_WATERMARK,
            existing_teams.selectExpr("coalesce(max(team_key), 0)").first()[0],
        )


def record_suspect_names(
    store: TableStore, validated_feed: ValidatedFeed, new_facts: DataFrame
) -> None:
    """Record a loaded feed's cleaned team names that contain non-ASCII characters.

    Rejected rows are included unless they lack a required field. Each name is recorded once, with metrics from
    the first load that contained it: its `appearances`, its first row and delivery, its status (`known`, `added`
    or `not_loaded`) and its `matches_added`.
    """
    if not validated_feed.suspect_rows:
        return
    delivery_id_expr = (
        "delivery_id"
        if "delivery_id" in validated_feed.rows.columns
        else "bigint(NULL) AS delivery_id"
    )
    agg_exprs = aliased_exprs(
        appearances="count(*)",
        first_row_id="min(row_id)",
        first_delivery_id="min_by(delivery_id, row_id)",
    )
    name_stats = (
        validated_feed.rows.where("NOT reason <=> 'null_critical'")
        .selectExpr(
            "row_id",
            delivery_id_expr,
            "explode(array(home_team, away_team)) AS team_name",
        )
        .where(has_non_ascii("team_name"))
        .groupBy("team_name")
        .agg(*agg_exprs)
    )
    team_appearances = new_facts.selectExpr(
        "explode(array_distinct(array(home_team_key, away_team_key))) AS team_key"
    )
    watermark = store.mark(TEAM_KEY_WATERMARK)
    is_new = "false" if watermark is None else f"team_key > {watermark}"
    status_expr = f"CASE WHEN team_key IS NULL THEN 'not_loaded' WHEN {is_new} THEN 'added' ELSE 'known' END"
    suspect_names = (
        name_stats.join(store.read(TEAMS), "team_name", "left")
        .join(team_appearances.groupBy("team_key").count(), "team_key", "left")
        .select(
            *name_stats.columns,
            *aliased_exprs(status=status_expr, matches_added="coalesce(count, 0)"),
        )
    )
    with store.transaction():
        inserted_count = store.append_missing(
            SUSPECT_NAMES_TABLE, suspect_names, ["team_name"]
        )
        store.set_mark(TEAM_KEY_WATERMARK, None)
    message = "%d rows have team names that may be wrongly decoded; see the table %s, where %d are new."
    log.warning(
        message, validated_feed.suspect_rows, SUSPECT_NAMES_TABLE, inserted_count
    )
