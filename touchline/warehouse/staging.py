"""Bulk insert staged rows that already have dimension keys, enforcing the fact table's constraints."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.feed import quarantine
from touchline.functions import cells
from touchline.functions.columns import aliased_exprs
from touchline.operators.copies import exclude_existing_rows
from touchline.plans.concurrency import run_concurrently
from touchline.plans.lineage import materialize, materialize_with_metrics
from touchline.schema import (
    ELO_MEASURES,
    ELO_TYPE,
    FACTS,
    FOREIGN_KEYS,
    MATCH_KEYS,
    MAX_LENGTH,
    RESULT_MEASURES,
)
from touchline.sources.store import TableStore
from touchline.warehouse import facts
from touchline.warehouse.dimensions import log_load_result


def load_staged(store: TableStore, staged: DataFrame) -> DataFrame:
    """Insert new, valid staged rows and quarantine those that violate a constraint.

    Returns one row per `stage_id` with its outcome and, for inserted rows, the stored Elo ratings.
    Outcomes in order of precedence are 'null_key', 'column_limit', 'unknown_key', 'already_stored',
    'repeat' and 'inserted'.
    """
    validated_rows, metrics = materialize_with_metrics(
        _validate_staged_rows(store, staged),
        rows="count(*)",
        lowest="coalesce(min(stage_id), 0)",
        highest="coalesce(max(stage_id), 0)",
        first_day="min(IF(reason IS NULL, date_key, NULL))",
        last_day="max(IF(reason IS NULL, date_key, NULL))",
    )
    candidate_matches = (
        validated_rows.where("reason IS NULL")
        .groupBy(*MATCH_KEYS)
        .agg(*aliased_exprs(first_id="min(stage_id)"))
    )
    stored_facts = facts.read_facts_in_date_range(
        store, (metrics["first_day"], metrics["last_day"])
    )
    new_matches = materialize(
        exclude_existing_rows(candidate_matches, stored_facts, MATCH_KEYS)
    )

    distinct_rows = staged.distinct()
    rows_to_insert = distinct_rows.join(
        new_matches.selectExpr("first_id AS stage_id"), "stage_id"
    )
    typed_rows = rows_to_insert.withColumns(
        {name: F.col(name).try_cast(ELO_TYPE) for name in ELO_MEASURES}
    )
    rejected_rows = distinct_rows.join(
        validated_rows.select("stage_id", "reason").dropna(), "stage_id"
    )
    write_tasks = {
        "facts": lambda: facts.append_facts(
            store, typed_rows, "stage_id", (metrics["lowest"], metrics["highest"])
        ),
        "quarantine": lambda: quarantine.set_aside(
            store, quarantine.STAGED_ROWS_TABLE, rejected_rows
        ),
    }
    existing_folders = store.folders(FACTS)
    with store.transaction():
        log_load_result(
            FACTS, metrics["rows"], run_concurrently(store.spark, write_tasks)["facts"]
        )

    inserted_facts = store.read_added(FACTS, existing_folders).join(
        new_matches, list(MATCH_KEYS)
    )
    outcome_expr = """CASE WHEN reason IS NOT NULL THEN reason WHEN first_id IS NULL THEN 'already_stored'
                      WHEN first_id < stage_id THEN 'repeat' ELSE 'inserted' END AS outcome"""
    return (
        validated_rows.join(new_matches, list(MATCH_KEYS), "left")
        .join(
            inserted_facts.selectExpr("first_id AS stage_id", *ELO_MEASURES),
            "stage_id",
            "left",
        )
        .selectExpr("stage_id", outcome_expr, *ELO_MEASURES)
    )


def _validate_staged_rows(store: TableStore, staged: DataFrame) -> DataFrame:
    """Return one row per `stage_id` with its match keys and its first constraint violation, if any, in `reason`."""
    has_null_key = " OR ".join(f"{name} IS NULL" for name in ("season", *FOREIGN_KEYS))
    length_checks = [
        f"length({name}) > {MAX_LENGTH[name]}" for name in ("season", *RESULT_MEASURES)
    ]
    overflow_checks = [
        f"(nanvl({name}, NULL) IS NOT NULL AND {cells.as_elo(name)} IS NULL)"
        for name in ELO_MEASURES
    ]
    violation_expr = f"CASE WHEN {has_null_key} THEN 'null_key' WHEN {' OR '.join(length_checks + overflow_checks)} THEN 'column_limit' END"
    rows = staged.select(
        "stage_id", *FOREIGN_KEYS, *aliased_exprs(breach=violation_expr)
    ).distinct()

    for column, (table, key) in FOREIGN_KEYS.items():
        dimension_keys = store.read(table).selectExpr(
            f"{key} AS {column}", f"true AS known_{column}"
        )
        rows = rows.join(dimension_keys, column, "left")
    has_unknown_key = " OR ".join(f"known_{column} IS NULL" for column in FOREIGN_KEYS)
    return rows.select(
        "stage_id",
        *MATCH_KEYS,
        *aliased_exprs(
            reason=f"coalesce(breach, IF({has_unknown_key}, 'unknown_key', NULL))"
        ),
    )
