"""Run the streaming jobs as backfills from a directory of Parquet tables.

Each table is replayed in slices, in source order. The stream stops after each slice and restarts for
the next one using only its checkpoint. Results are read from the job's output tables.
"""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from touchline.feed.queries import AS_OF, read_feed
from touchline.plans.lineage import scratch_path, scratch_store
from touchline.plans.shaping import estimate_size_bytes
from touchline.schema import FACTS, MATCH_NATURAL_KEY, SCORE_COLUMNS
from touchline.sources.store import TableStore
from touchline.sources.tables import Star, read_star, read_table
from touchline.streaming import matches, monitors
from touchline.streaming.arrivals import replay_as_stream
from touchline.streaming.sink import StreamJob
from touchline.warehouse import facts
from touchline.warehouse.queries import create_working_copy

SLICES = 3

# With about twenty seasons of data, this gives roughly one file per partition of the running totals.
FACT_BYTES_PER_TEAM_BUCKET = 16 * 2**30


def backfill(
    df: DataFrame,
    order_col: str,
    store: TableStore,
    job_factory: Callable[[DataFrame, TableStore], StreamJob],
    num_slices: int = SLICES,
) -> TableStore:
    """Run a streaming job over a stored table and return the updated store."""
    for stream in replay_as_stream(
        df, order_col, scratch_path(store.spark, "arrivals"), num_slices
    ):
        store = TableStore(store.spark, store.location)
        job_factory(stream, store).catch_up()
    return store


def stream_warehouse_load(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Stream the feed into a copy of the warehouse and return the inserted facts."""
    feed, fixes = read_feed(spark, folder)
    store = create_working_copy(spark, folder)
    is_new = facts.is_new_fact(store.read(FACTS))
    store = backfill(
        feed, "row_id", store, partial(matches.warehouse_load, fixes=fixes, as_of=as_of)
    )
    return facts.denormalize_facts(Star(store.read).where(is_new)).select(
        *MATCH_NATURAL_KEY, "division_name", "season", *SCORE_COLUMNS
    )


def stream_clean_audit(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Count the feed rows received, dropped by each cleaning rule and kept, per arrival date."""
    feed = read_table(spark, folder, "raw_matches")
    job_factory = partial(monitors.clean_audit, as_of=as_of)
    return backfill(feed, "row_id", scratch_store(spark, "monitor"), job_factory).read(
        monitors.CLEAN_AUDIT
    )


def stream_late_arrivals(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Count on-time and late feed rows per match week."""
    feed = read_table(spark, folder, "raw_matches")
    job_factory = partial(monitors.late_arrivals, as_of=as_of)
    return backfill(feed, "row_id", scratch_store(spark, "monitor"), job_factory).read(
        monitors.LATE_ARRIVALS
    )


def stream_division_stats(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Incrementally compute match counts and average goals per division from the deduplicated feed."""
    feed, fixes = read_feed(spark, folder)
    job_factory = partial(matches.division_stats, fixes=fixes, as_of=as_of)
    store = backfill(feed, "row_id", scratch_store(spark, "divisions"), job_factory)
    return store.read(matches.DIVISION_STATS).drop("total_goals")


def stream_running_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally compute each team's cumulative season points and goals from facts in load order."""
    star = read_star(spark, folder)
    job_factory = partial(
        matches.running_totals,
        team_buckets=estimate_size_bytes(star.facts) // FACT_BYTES_PER_TEAM_BUCKET + 1,
    )
    store = backfill(
        star.facts, "match_id", scratch_store(spark, "totals"), job_factory
    )
    return star.with_team_name(store.read(matches.RUNNING_TOTALS)).select(
        "match_id",
        "team_name",
        "season",
        "full_date",
        "points_earned",
        "cumulative_points",
        "cumulative_goals",
    )
