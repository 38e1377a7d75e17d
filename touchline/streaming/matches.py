"""Streaming jobs that need the full match history: warehouse load, division stats and running totals.

Duplicates and late matches can arrive years later, so no watermark could safely evict entries from
Spark's state store. State is kept in Parquet tables partitioned by year instead, and each micro-batch
reads only the affected partitions. If `as_of` is None, each batch uses the date on which it runs.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.feed import cleaning
from touchline.feed.screening import validate_feed
from touchline.functions.columns import aliased_exprs
from touchline.functions.dates import SEASON_YEAR
from touchline.functions.scores import MATCH_GOALS
from touchline.operators.copies import (
    deduplicate_keep_first,
    deduplicate_keep_last,
    find_existing_rows,
    exclude_existing_rows,
)
from touchline.operators.sides import unpivot_appearances
from touchline.plans.lineage import materialize, materialize_with_metrics
from touchline.schema import IDENTITY_COLUMNS, MATCH_NATURAL_KEY
from touchline.sources.changes import delete_groups
from touchline.sources.store import TableStore
from touchline.sources.tables import create_small_dataframe
from touchline.streaming.sink import StreamJob
from touchline.views import trends
from touchline.warehouse.loading import load_feed

DIVISION_STATS = "live_division_stats"
SEEN_MATCHES = "live_division_matches"
RUNNING_TOTALS = "live_running_totals"
LAST_TOTALS = "live_last_totals"

_TEAM_SEASON_KEY = ["team_key", "season"]
# Encode match order as one number: Spark uses hash aggregation for numbers but sort aggregation for structs.
_MATCH_SORT_KEY = f"(CAST(date_key AS DECIMAL(16, 0)) * {2**64} + match_id)"
_DIVISION_STATS_COLUMNS = "division_name string, total_matches bigint, total_goals bigint, avg_goals_per_match double"


def warehouse_load(
    feed: DataFrame, store: TableStore, fixes: DataFrame, as_of: date | None
) -> StreamJob:
    """Build a job that runs the batch load per micro-batch, committing dimensions, facts and quarantine together."""
    return StreamJob(
        "warehouse_load",
        feed,
        store,
        lambda batch: load_feed(store, validate_feed(batch, fixes, as_of)),
    )


def division_stats(
    feed: DataFrame, store: TableStore, fixes: DataFrame, as_of: date | None
) -> StreamJob:
    """Maintain `live_division_stats`: matches and goals per division, counting only each match's first row."""
    with store.transaction():
        store.create(DIVISION_STATS, StructType.fromDDL(_DIVISION_STATS_COLUMNS))

    def process_batch(batch: DataFrame) -> None:
        new_matches = _insert_unseen_matches(
            store, cleaning.get_loadable_rows(batch, fixes, as_of)
        )
        increments = new_matches.selectExpr(
            "division_name", "1L AS total_matches", "goals AS total_goals"
        )
        agg_exprs = aliased_exprs(
            total_matches="sum(total_matches)",
            total_goals="sum(total_goals)",
            avg_goals_per_match="sum(total_goals) / sum(total_matches)",
        )
        combined = increments.unionByName(
            store.read(DIVISION_STATS).select(*increments.columns)
        )
        store.replace(DIVISION_STATS, combined.groupBy("division_name").agg(*agg_exprs))

    return StreamJob(DIVISION_STATS, feed, store, process_batch)


def running_totals(
    facts: DataFrame, store: TableStore, team_buckets: int = 1
) -> StreamJob:
    """Maintain `live_running_totals`: each appearance with the team's cumulative season points and goals.

    In-order matches continue from their teams' totals in `live_last_totals` and are simply appended. A late
    match invalidates subsequent rows, so the season is recomputed for both teams and only the affected files
    are rewritten. Both tables are partitioned by season and by team hash bucket. The number of buckets,
    `team_buckets`, is fixed at table creation.
    """
    if LAST_TOTALS not in store.tables():
        empty_totals = trends.season_totals_so_far(
            unpivot_appearances(create_small_dataframe(store.spark, [], facts.schema))
        )
        partition_expr = (
            f"{SEASON_YEAR} * {team_buckets} + pmod(hash(team_key), {team_buckets})"
        )
        with store.transaction():
            store.create(
                RUNNING_TOTALS, empty_totals.schema, partition_expr, ["team_key"]
            )
            store.create(
                LAST_TOTALS, _get_latest_totals(empty_totals).schema, partition_expr
            )
            if store.folders(RUNNING_TOTALS):
                store.append(
                    LAST_TOTALS, _get_latest_totals(store.read(RUNNING_TOTALS))
                )

    def process_batch(batch: DataFrame) -> None:
        appearances = unpivot_appearances(batch).select(*trends.SEASON_LOG_COLUMNS)
        team_seasons = materialize(
            appearances.groupBy(*_TEAM_SEASON_KEY).agg(
                *aliased_exprs(first_played=f"min({_MATCH_SORT_KEY})")
            )
        )
        affected_partitions = store.partitions_of(RUNNING_TOTALS, team_seasons)
        stored_totals = find_existing_rows(
            store.read(LAST_TOTALS, affected_partitions), team_seasons, _TEAM_SEASON_KEY
        )
        latest_totals = deduplicate_keep_last(
            stored_totals, _TEAM_SEASON_KEY, "version"
        ).join(team_seasons, _TEAM_SEASON_KEY)
        latest_totals, metrics = materialize_with_metrics(
            latest_totals.withColumn(
                "is_late", F.expr(f"first_played < {_MATCH_SORT_KEY}")
            ),
            late="count_if(is_late)",
            version="coalesce(max(version), 0)",
        )
        if metrics["late"]:
            late_keys = latest_totals.where("is_late").select(*_TEAM_SEASON_KEY)
            stale_rows = find_existing_rows(
                store.read(RUNNING_TOTALS, affected_partitions),
                late_keys,
                _TEAM_SEASON_KEY,
            )
            appearances = appearances.unionByName(
                stale_rows.select(*appearances.columns)
            )
            delete_groups(store, RUNNING_TOTALS, late_keys, affected_partitions)
        existing_folders = store.folders(RUNNING_TOTALS)
        store.append(
            RUNNING_TOTALS,
            trends.season_totals_so_far(
                appearances, earlier=latest_totals.where("NOT is_late")
            ),
        )
        appended_rows = store.read_added(RUNNING_TOTALS, existing_folders)
        store.append(
            LAST_TOTALS, _get_latest_totals(appended_rows, metrics["version"] + 1)
        )

    return StreamJob(RUNNING_TOTALS, facts, store, process_batch)


def _get_latest_totals(totals: DataFrame, version: int = 0) -> DataFrame:
    """Return the latest row per team and season, tagged with `version`. Higher versions supersede lower ones."""
    agg_exprs = (
        F.max_by(name, "_played").alias(name)
        for name in ("date_key", "match_id", *trends.RUNNING_SUMS)
    )
    latest_totals = (
        totals.withColumn("_played", F.expr(_MATCH_SORT_KEY))
        .groupBy(*_TEAM_SEASON_KEY)
        .agg(*agg_exprs)
    )
    return latest_totals.selectExpr("*", f"{version}L AS version")


def _insert_unseen_matches(store: TableStore, loadable_rows: DataFrame) -> DataFrame:
    """Insert and return the first row of each match that has not been seen before."""
    matches = loadable_rows.selectExpr(*IDENTITY_COLUMNS, f"{MATCH_GOALS} AS goals")
    deduplicated, metrics = materialize_with_metrics(
        deduplicate_keep_first(matches, MATCH_NATURAL_KEY, "row_id"),
        years="collect_set(year(match_date))",
    )
    store.create(SEEN_MATCHES, matches.schema, partition_by="year(match_date)")
    existing_folders = store.folders(SEEN_MATCHES)
    store.append(
        SEEN_MATCHES,
        exclude_existing_rows(
            deduplicated, store.read(SEEN_MATCHES, metrics["years"]), MATCH_NATURAL_KEY
        ),
    )
    return store.read_added(SEEN_MATCHES, existing_folders)
