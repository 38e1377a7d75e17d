"""Strict loading: a single unloadable row causes its entire delivery to be rejected."""

import logging

from pyspark.sql import DataFrame

from touchline.feed import quarantine
from touchline.feed.screening import COLUMN_LIMIT_REASON, Extent, ValidatedFeed
from touchline.functions.columns import aliased_exprs
from touchline.plans.concurrency import run_concurrently
from touchline.plans.lineage import materialize, materialize_with_metrics
from touchline.schema import FACTS, IDENTITY_COLUMNS, TEAMS
from touchline.sources.store import TableStore
from touchline.warehouse import facts, suspects
from touchline.warehouse.dimensions import load_dimensions
from touchline.warehouse.loading import new_match_keys

log = logging.getLogger(__name__)

LOG_TABLE = "delivery_log"


def delivery_statuses(screened: ValidatedFeed) -> DataFrame:
    """Return each delivery's row counts and status: 'refused', 'no_valid_rows' or 'loaded'."""
    count_exprs = {
        "rows_received": "count(*)",
        "rows_clean": f"count_if(reason IS NULL OR reason = '{COLUMN_LIMIT_REASON}')",
        "rows_unloadable": f"count_if(reason = '{COLUMN_LIMIT_REASON}')",
        "unmapped_divisions": f"count_if(reason = '{COLUMN_LIMIT_REASON}' AND division_name IS NULL)",
    }
    status_sql = """CASE WHEN rows_unloadable > 0 THEN 'refused'
                     WHEN rows_clean = 0 THEN 'no_valid_rows' ELSE 'loaded' END AS status"""
    return (
        screened.rows.groupBy("delivery_id")
        .agg(*aliased_exprs(**count_exprs))
        .selectExpr("delivery_id", status_sql, *count_exprs)
    )


def load_deliveries(store: TableStore, screened: ValidatedFeed) -> DataFrame:
    """Load the accepted deliveries and record every delivery's outcome in one transaction.

    All deliveries are validated in one aggregation before anything is written, and the accepted ones are
    loaded as one batch. Returns the delivery log, which contains the latest outcome of each delivery.
    """
    statuses_df, metrics = materialize_with_metrics(
        delivery_statuses(screened), refused="count_if(status = 'refused')"
    )
    log.log(
        logging.WARNING if metrics["refused"] else logging.INFO,
        "Refused %d deliveries.",
        metrics["refused"],
    )
    steps = {
        "quarantine": lambda: quarantine.set_aside(
            store, quarantine.FEED_ROWS_TABLE, screened.rejected
        ),
        "insert": lambda: _load_delivery_rows(
            store, screened.loadable, statuses_df.where("status = 'loaded'")
        ),
    }
    previous_teams_df = store.read(TEAMS)
    previous_fact_dirs = store.folders(FACTS)
    with store.transaction():
        inserted_df = run_concurrently(store.spark, steps)["insert"]
        suspects.record_team_key_watermark(store, screened, previous_teams_df)
        suspects.record_suspect_names(
            store, screened, store.read_added(FACTS, previous_fact_dirs)
        )
        insert_counts_df = inserted_df.groupBy("delivery_id").agg(
            *aliased_exprs(rows_inserted="count(*)")
        )
        outcomes_df = statuses_df.join(insert_counts_df, "delivery_id", "left").fillna(
            0, ["rows_inserted"]
        )
        store.create(LOG_TABLE, outcomes_df.schema)
        unchanged_log_df = store.read(LOG_TABLE).join(
            statuses_df, "delivery_id", "left_anti"
        )
        store.replace(LOG_TABLE, outcomes_df.unionByName(unchanged_log_df))
    return store.read(LOG_TABLE)


def _load_delivery_rows(
    store: TableStore, loadable_df: DataFrame, deliveries_df: DataFrame
) -> DataFrame:
    """Load the rows of the given deliveries and return those inserted into the fact table."""
    accepted_df = loadable_df.join(deliveries_df, "delivery_id", "left_semi")
    accepted_df, metrics = materialize_with_metrics(
        accepted_df.select(*IDENTITY_COLUMNS), **Extent.aggregates()
    )
    extent = Extent(**metrics)
    if not extent.rows:
        return loadable_df.where("false")
    load_dimensions(store, accepted_df, extent)
    inserts_df = loadable_df.join(
        materialize(new_match_keys(store, accepted_df, extent)), "row_id"
    )
    facts.append_facts(store, inserts_df, "row_id", extent.row_ids)
    return inserts_df
