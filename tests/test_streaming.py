"""Tests for streaming jobs across restarts, failures and replayed micro-batches."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    AS_OF,
    create_arrow_table,
    create_feed_df,
    make_feed_rows,
    match,
    make_star_tables,
    values,
)
from touchline.errors import StaleCheckpointError
from touchline.feed.cleaning import get_known_name_fixes
from touchline.schema import FACTS, SCHEMAS
from touchline.sources.store import TableStore
from touchline.streaming import matches, monitors
from touchline.streaming.arrivals import read_file_stream
from touchline.streaming.queries import backfill
from touchline.streaming.sink import StreamJob


class LandingDirectory:
    """A landing directory that serves as the file stream source for one table."""

    def __init__(self, spark, folder: Path, table: str = "raw_matches"):
        self.folder, self.table = folder / "inbox", table
        self.folder.mkdir()
        self.stream = read_file_stream(spark, str(self.folder), SCHEMAS[table])

    def deliver(self, rows: list[dict]) -> None:
        pq.write_table(
            create_arrow_table(self.table, rows),
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
        )


def reopen_store(store: TableStore) -> TableStore:
    return TableStore(store.spark, store.location)


def crash() -> None:
    raise OSError("made up for the test")


def crash_after_store_commit(job: StreamJob) -> None:
    """Fail between the store commit and the checkpoint commit, so Spark replays the batch on restart."""
    job.store.after_commit("crash", crash)
    with pytest.raises(StreamingQueryException, match="made up for the test"):
        job.catch_up()


def test_division_stats_ignore_duplicates_and_replayed_batches(spark, store, tmp_path):
    landing_dir = LandingDirectory(spark, tmp_path)

    def create_job() -> StreamJob:
        return matches.division_stats(
            landing_dir.stream, reopen_store(store), get_known_name_fixes(spark), AS_OF
        )

    landing_dir.deliver(make_feed_rows({}, {"ft_home_goals": "8"}))
    create_job().catch_up()
    assert values(reopen_store(store).read(matches.DIVISION_STATS)) == [
        ("D1", 1, 3, 3.0)
    ]
    duplicate_row = {"row_id": 3, "division_name": "D2"}
    new_row = {"row_id": 4, "home_team": "Elm", "ft_home_goals": "0"}
    landing_dir.deliver(make_feed_rows(duplicate_row, new_row))
    crash_after_store_commit(create_job())
    create_job().catch_up()
    assert values(reopen_store(store).read(matches.DIVISION_STATS)) == [
        ("D1", 2, 4, 2.0)
    ]


def test_monitor_counts_replayed_batch_once_and_includes_very_late_rows(
    spark, store, tmp_path
):
    landing_dir = LandingDirectory(spark, tmp_path)

    def create_job() -> StreamJob:
        return monitors.late_arrivals(landing_dir.stream, reopen_store(store), AS_OF)

    landing_dir.deliver(
        make_feed_rows({"match_date": "2024-02-25"}, {"match_date": "2024-02-24"})
    )
    create_job().catch_up()
    landing_dir.deliver(
        make_feed_rows({"match_date": "2024-02-19"}, {"match_date": "2020-03-03"})
    )
    crash_after_store_commit(create_job())
    create_job().catch_up()
    weekly_stats = values(reopen_store(store).read(monitors.LATE_ARRIVALS))
    assert weekly_stats == [
        (date(2020, 3, 2), 0, 1, 1461),
        (date(2024, 2, 19), 1, 2, 13),
    ]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_late_match_rewrites_only_its_season_partition(spark, store, tmp_path):
    match_rows = [
        match("Ash", "Birch", day="2020-02-01"),
        match("Ash", "Birch", day="2020-09-05", season="2020-21"),
        match("Ash", "Birch", (2, 2), "D", day="2020-01-04"),
    ]
    *initial_facts, late_fact = make_star_tables(match_rows)[FACTS]
    landing_dir = LandingDirectory(spark, tmp_path, FACTS)

    def ingest_and_get_totals(facts: list[dict]) -> list[tuple]:
        landing_dir.deliver(facts)
        matches.running_totals(landing_dir.stream, store).catch_up()
        ash_totals_df = store.read(matches.RUNNING_TOTALS).where(
            f"team_key = {late_fact['home_team_key']}"
        )
        return values(
            ash_totals_df, "match_id", "cumulative_points", "cumulative_goals"
        )

    assert ingest_and_get_totals(initial_facts) == [(1, 3, 1), (2, 3, 1)]
    other_season_paths = store.folders(matches.RUNNING_TOTALS, [2020])
    assert ingest_and_get_totals([late_fact]) == [(1, 4, 3), (2, 3, 1), (3, 1, 2)]
    assert store.folders(matches.RUNNING_TOTALS, [2020]) == other_season_paths


def test_backfill_processes_each_row_exactly_once_in_ordered_batches(spark, store):
    batches = []

    def create_job(stream_df, current_store: TableStore) -> StreamJob:
        return StreamJob(
            "probe",
            stream_df,
            current_store,
            lambda batch_df: batches.append(values(batch_df)),
        )

    store = backfill(spark.range(90).repartition(4), "id", store, create_job)
    assert len(batches) == 3 and [
        row_id for batch in batches for (row_id,) in batch
    ] == list(range(90))
    with pytest.raises(StaleCheckpointError):
        create_job(None, store).apply_once(create_feed_df(spark), 0)
