"""Load source corrections for quarantined rows and track which rows remain unresolved."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from touchline.feed import quarantine
from touchline.feed.screening import ValidatedFeed, validate_feed
from touchline.functions.columns import aliased_exprs
from touchline.operators.copies import deduplicate_keep_last, find_existing_rows
from touchline.plans.lineage import materialize
from touchline.schema import FACTS, MATCH_KEYS, MATCH_NATURAL_KEY, SCORE_COLUMNS, TEAMS
from touchline.sources.store import TableStore
from touchline.sources.tables import Star
from touchline.warehouse import facts
from touchline.warehouse.loading import load_feed

STATUS_TABLE = "quarantine_status"

_STATUS_SCHEMA = (
    "row_id bigint, old_reason string, correction_id bigint, outcome string, open_reason string,"
    " date_key bigint, home_team_key bigint, away_team_key bigint"
)


def reload_corrections(
    store: TableStore, corrections: DataFrame, fixes: DataFrame, as_of: date
) -> DataFrame:
    """Load the latest correction for each quarantined row using the standard feed rules, in one transaction.

    Corrections are ordered by `correction_id`. Those no newer than the last one loaded for their row are
    skipped, and those that match no quarantined row are quarantined separately. The quarantine retains the
    original values, and `quarantine_status` tracks each row's `outcome`: 'uncorrected' and 'still_rejected'
    rows have an `open_reason`; 'already_stored', 'repeat' and 'inserted' rows are resolved.

    Returns the status table, joined to the stored match for each resolved row.
    """
    quarantined_rows = (
        store.read(quarantine.FEED_ROWS_TABLE)
        .groupBy("row_id")
        .agg(*aliased_exprs(old_reason="min(reason)"))
    )
    with store.transaction():
        store.create(STATUS_TABLE, StructType.fromDDL(_STATUS_SCHEMA))
        unmatched_corrections = corrections.join(
            quarantined_rows, "row_id", "left_anti"
        ).distinct()
        quarantine.set_aside(
            store, quarantine.UNMATCHED_CORRECTIONS_TABLE, unmatched_corrections
        )

        previous_outcomes = (
            store.read(STATUS_TABLE)
            .where("correction_id IS NOT NULL")
            .drop("old_reason")
        )
        new_corrections = (
            deduplicate_keep_last(corrections, ["row_id"], "correction_id")
            .join(quarantined_rows, "row_id", "left_semi")
            .join(
                previous_outcomes.selectExpr("row_id", "correction_id AS loaded_id"),
                "row_id",
                "left",
            )
            .where("(correction_id <= loaded_id) IS NOT TRUE")
        )
        correction_feed = new_corrections.withColumnRenamed(
            "row_id", "replaces"
        ).withColumnRenamed("correction_id", "row_id")
        validated_feed = validate_feed(correction_feed, fixes, as_of)
        if (
            validated_feed.received
            or not quarantined_rows.join(
                store.read(STATUS_TABLE), "row_id", "left_anti"
            ).isEmpty()
        ):
            new_outcomes = _load_screened_corrections(store, validated_feed)
            all_outcomes = new_outcomes.unionByName(
                previous_outcomes.join(new_outcomes, "row_id", "left_anti")
            )
            status_exprs = aliased_exprs(
                outcome="coalesce(outcome, 'uncorrected')",
                open_reason="nvl2(outcome, open_reason, old_reason)",
            )
            status = quarantined_rows.join(all_outcomes, "row_id", "left")
            store.replace(
                STATUS_TABLE,
                status.select(
                    *quarantined_rows.columns,
                    "correction_id",
                    *MATCH_KEYS,
                    *status_exprs
                ),
            )
    return _get_status_with_matches(store)


def _load_screened_corrections(
    store: TableStore, validated_feed: ValidatedFeed
) -> DataFrame:
    """Load validated corrections as feed rows and return each correction's outcome and match keys."""
    is_new = facts.is_new_fact(store.read(FACTS)).alias("is_new")
    load_feed(store, validated_feed, quarantine_table=None)
    stored_facts = facts.read_facts_in_date_range(
        store, validated_feed.extent.date_keys
    ).select(*MATCH_KEYS, "source_row_id", is_new)
    loaded_rows = facts.with_match_keys(
        validated_feed.loadable, store.read(TEAMS)
    ).join(stored_facts, list(MATCH_KEYS))
    outcome_expr = "CASE WHEN NOT is_new THEN 'already_stored' WHEN source_row_id = row_id THEN 'inserted' ELSE 'repeat' END"
    id_columns = aliased_exprs(row_id="replaces", correction_id="row_id")
    resolved_rows = loaded_rows.select(
        *aliased_exprs(outcome=outcome_expr), *MATCH_KEYS, *id_columns
    )
    rejected_rows = validated_feed.rejected.select(
        *aliased_exprs(outcome="'still_rejected'", open_reason="reason"), *id_columns
    )
    return materialize(
        resolved_rows.unionByName(rejected_rows, allowMissingColumns=True)
    )


def _get_status_with_matches(store: TableStore) -> DataFrame:
    status = store.read(STATUS_TABLE)
    match_columns = (*MATCH_NATURAL_KEY, "division_name", "season", *SCORE_COLUMNS)
    stored_facts = facts.read_facts_in_date_range(
        store, status.selectExpr("min(date_key)", "max(date_key)").first()
    )
    matches = facts.denormalize_facts(
        Star(store.read).around(find_existing_rows(stored_facts, status, MATCH_KEYS))
    )
    return status.join(
        matches.select(*MATCH_KEYS, *match_columns), list(MATCH_KEYS), "left"
    ).drop(*MATCH_KEYS)
