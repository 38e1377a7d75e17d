"""Streaming jobs that monitor the feed's data quality and timeliness.

Both are streaming aggregations without a watermark, so late rows are never dropped. State stays small,
with one entry per day or week. If `as_of` is None, the current date is used.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.feed import audits, cleaning
from touchline.functions.columns import aliased_exprs
from touchline.functions.dates import to_utc_date
from touchline.sources.store import TableStore
from touchline.streaming.sink import StreamJob

CLEAN_AUDIT = "daily_clean_audit"
LATE_ARRIVALS = "weekly_late_arrivals"

ON_TIME_DAYS = 7

# Each map task shuffles only one partial aggregate per day or week, so a few partitions suffice at any scale.
STATE_PARTITIONS = 4


def clean_audit(feed: DataFrame, store: TableStore, as_of: date | None) -> StreamJob:
    """Maintain `daily_clean_audit`: counts of rows received, dropped by each rule and kept, per UTC arrival date."""
    validated = feed.withColumns(
        {
            "received_day": to_utc_date("received_at"),
            "failed_rule": cleaning.first_failed_rule(as_of),
        }
    )
    return _build_complete_mode_job(
        validated.groupBy("received_day").agg(*audits.rule_count_columns()),
        store,
        CLEAN_AUDIT,
    )


def late_arrivals(feed: DataFrame, store: TableStore, as_of: date | None) -> StreamJob:
    """Maintain `weekly_late_arrivals`: counts of on-time and late valid rows per match week (Monday to Sunday)."""
    delays = cleaning.filter_valid_rows(feed, as_of).select(
        F.trunc("match_date", "week").alias("week_start"),
        F.datediff(to_utc_date("received_at"), "match_date").alias("delay"),
    )
    agg_exprs = aliased_exprs(
        on_time_rows=f"count_if(delay <= {ON_TIME_DAYS})",
        late_rows=f"count_if(delay > {ON_TIME_DAYS})",
        max_delay_days="max(delay)",
    )
    return _build_complete_mode_job(
        delays.groupBy("week_start").agg(*agg_exprs), store, LATE_ARRIVALS
    )


def _build_complete_mode_job(
    aggregated: DataFrame, store: TableStore, table: str
) -> StreamJob:
    with store.transaction():
        store.create(table, aggregated.schema)
    return StreamJob(
        table,
        aggregated,
        store,
        partial(store.replace, table),
        "complete",
        STATE_PARTITIONS,
    )
