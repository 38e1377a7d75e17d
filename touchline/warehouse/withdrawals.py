"""Roll back bad deliveries that have already been loaded into the warehouse."""

import logging

from pyspark.sql import DataFrame

from touchline.feed.screening import Extent, ValidatedFeed
from touchline.functions.dates import from_date_key
from touchline.operators.copies import find_existing_rows
from touchline.plans.lineage import materialize_with_metrics
from touchline.schema import FACTS, MATCH_KEYS, MATCH_NATURAL_KEY, SCORE_COLUMNS
from touchline.sources.changes import update_rows
from touchline.sources.store import TableStore
from touchline.sources.tables import Star
from touchline.warehouse import facts
from touchline.warehouse.loading import load_facts

log = logging.getLogger(__name__)

WITHDRAWN_DELIVERIES_TABLE = "withdrawn_deliveries"


def withdraw(
    store: TableStore, validated_feed: ValidatedFeed, deliveries: DataFrame
) -> DataFrame:
    """Delete the facts inserted by `deliveries` (`delivery_id`) and load the rows skipped as their duplicates.

    `validated_feed` is the originally loaded feed. Its first remaining row for each deleted match is inserted
    as a replacement with a new id. Previously withdrawn deliveries remain excluded. Other facts and the
    dimensions are unchanged, and all writes run in one transaction.

    Returns the deleted matches, each with its original source row id and its replacement, if any.
    """
    star = Star(store.read)
    deliveries = deliveries.select("delivery_id").distinct()
    delivery_facts = store.read_located(FACTS).join(
        deliveries.toDF("source_delivery_id"), "source_delivery_id", "left_semi"
    )
    fact_keys = delivery_facts.selectExpr(
        "match_id", "file", *MATCH_KEYS, "source_row_id AS withdrawn_row_id"
    )
    withdrawn_facts, withdrawn_metrics = materialize_with_metrics(
        star.with_both_team_names(fact_keys).withColumn("match_date", from_date_key()),
        rows="count(*)",
        first="min(date_key)",
        last="max(date_key)",
    )
    with store.transaction():
        store.append_missing(WITHDRAWN_DELIVERIES_TABLE, deliveries, ["delivery_id"])
        update_rows(
            store, FACTS, withdrawn_facts, "match_id", columns=[], deleted="true"
        )
        candidate_rows = find_existing_rows(
            validated_feed.loadable, withdrawn_facts, MATCH_NATURAL_KEY
        )
        candidate_rows, candidate_metrics = materialize_with_metrics(
            candidate_rows.join(
                store.read(WITHDRAWN_DELIVERIES_TABLE), "delivery_id", "left_anti"
            ),
            **Extent.aggregates(),
        )
        replaced_count = (
            load_facts(store, candidate_rows, Extent(**candidate_metrics)).inserted
            if candidate_metrics["rows"]
            else 0
        )
    log.warning(
        "Withdrew %d facts, of which other deliveries replace %d.",
        withdrawn_metrics["rows"],
        replaced_count,
    )

    replacement_facts = find_existing_rows(
        facts.read_facts_in_date_range(
            store, (withdrawn_metrics["first"], withdrawn_metrics["last"])
        ),
        withdrawn_facts,
        MATCH_KEYS,
    )
    return withdrawn_facts.join(
        star.with_division_name(replacement_facts), list(MATCH_KEYS), "left"
    ).selectExpr(
        *MATCH_NATURAL_KEY,
        "IF(season IS NULL, 'deleted', 'replaced') AS action",
        "withdrawn_row_id",
        "source_row_id AS new_row_id",
        "division_name",
        "season",
        *SCORE_COLUMNS,
    )
