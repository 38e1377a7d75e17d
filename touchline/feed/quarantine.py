"""Quarantine rejected data unchanged, with its rejection reason, so it can be corrected upstream.

Rows are identified by source key and content hash. Reruns are therefore idempotent, and no rows are
lost when a later feed or file reuses a source key.
"""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.feed.csv_records import CsvParseResult
from touchline.feed.screening import ValidatedFeed
from touchline.plans.concurrency import run_concurrently
from touchline.sources.store import TableStore

log = logging.getLogger(__name__)

FEED_ROWS_TABLE = "quarantine_feed_rows"
STAGED_ROWS_TABLE = "quarantine_staged_rows"
CSV_FILES_TABLE = "quarantine_csv_files"
CSV_LINES_TABLE = "quarantine_csv_lines"
CSV_RECORDS_TABLE = "quarantine_csv_records"
UNMATCHED_CORRECTIONS_TABLE = "quarantine_stray_corrections"
LOADABLE_ROWS_TABLE = "loadable_feed_rows"

SOURCE_KEY_COLUMNS = {
    FEED_ROWS_TABLE: ("row_id",),
    STAGED_ROWS_TABLE: ("stage_id",),
    CSV_FILES_TABLE: ("file_name",),
    CSV_LINES_TABLE: ("file_name", "line_no"),
    CSV_RECORDS_TABLE: ("file_name", "line_no"),
    UNMATCHED_CORRECTIONS_TABLE: ("correction_id",),
}

# Excluded from the content hash: `reason` is derived, and a CSV record's `row_id` is only stable within one load.
_DERIVED_COLUMNS = ("reason", "row_id")


def set_aside(store: TableStore, table: str, rows: DataFrame) -> int:
    """Append rows to a quarantine table, skipping those already stored. Return the number inserted."""
    with store.transaction():
        inserted_count = _append_new_rows(store, table, rows, SOURCE_KEY_COLUMNS[table])
    log.log(
        logging.WARNING if inserted_count else logging.INFO,
        "Set %d rows aside in %s at %s.",
        inserted_count,
        table,
        store.location,
    )
    return inserted_count


def quarantine_malformed_csv(store: TableStore, parse_result: CsvParseResult) -> None:
    """Quarantine rejected CSV files and malformed lines, and log each rejected file."""
    rejected_by_table = {
        CSV_FILES_TABLE: parse_result.refused_files,
        CSV_LINES_TABLE: parse_result.malformed_lines,
    }
    with store.transaction():
        run_concurrently(
            store.spark,
            {
                table: partial(set_aside, store, table, rows)
                for table, rows in rejected_by_table.items()
            },
        )
    for file in parse_result.refused_files.toLocalIterator():
        log.warning(
            "Refused %s: %s %s", file.file_name, file.reason, file.missing_columns or ""
        )


def write_rejected_and_loadable_rows(
    store: TableStore, validated_feed: ValidatedFeed
) -> None:
    """Write a feed's rejected and loadable rows to separate tables, without loading them into the warehouse."""
    writes = {
        FEED_ROWS_TABLE: lambda: set_aside(
            store, FEED_ROWS_TABLE, validated_feed.rejected
        ),
        LOADABLE_ROWS_TABLE: lambda: _append_new_rows(
            store,
            LOADABLE_ROWS_TABLE,
            validated_feed.loadable,
            SOURCE_KEY_COLUMNS[FEED_ROWS_TABLE],
        ),
    }
    with store.transaction():
        run_concurrently(store.spark, writes)


def _append_new_rows(
    store: TableStore, table: str, rows: DataFrame, key_columns: Sequence[str]
) -> int:
    store.create(table, rows.schema)
    existing_df = store.read(table)
    content_columns = [
        F.col(name) for name in existing_df.columns if name not in _DERIVED_COLUMNS
    ]
    # xxhash64 skips nulls, so include null indicators to capture their positions.
    content_hash = F.xxhash64(*content_columns, *map(F.isnull, content_columns)).alias(
        "_content"
    )
    incoming_df = rows.to(existing_df.schema).select("*", content_hash)
    return store.append(
        table,
        incoming_df.join(
            existing_df.select(*key_columns, content_hash),
            [*key_columns, "_content"],
            "left_anti",
        ),
    )
