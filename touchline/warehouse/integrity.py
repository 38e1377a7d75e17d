"""Integrity checks equivalent to database unique and foreign key constraints."""

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.errors import IntegrityError
from touchline.functions.columns import aliased_exprs
from touchline.functions.dates import from_date_key
from touchline.functions.scores import MATCH_GOALS
from touchline.plans.concurrency import run_concurrently
from touchline.schema import FACTS, FOREIGN_KEYS, MATCH_KEYS, UNIQUE_KEYS
from touchline.sources.tables import Star

log = logging.getLogger(__name__)


def get_key_uniqueness(star: Star) -> DataFrame:
    """Return the table row count and duplicate count for each of the eight unique keys."""

    def count_duplicates(table: str, key_cols: tuple[str, ...]) -> DataFrame:
        key_counts_df = star.table(table).groupBy(*key_cols).count()
        return key_counts_df.select(
            *aliased_exprs(
                table_name=f"'{table}'",
                key_columns=f"'{','.join(key_cols)}'",
                row_count="coalesce(sum(count), 0)",
                repeated_rows="coalesce(sum(count - 1), 0)",
            )
        )

    result_dfs = [
        count_duplicates(table, key_cols)
        for table, keys in UNIQUE_KEYS.items()
        for key_cols in keys
    ]
    return reduce(DataFrame.unionByName, result_dfs).withColumn(
        "is_unique", F.expr("repeated_rows = 0")
    )


def log_key_uniqueness(star: Star) -> None:
    """Log the duplicate count for each unique key, warning on violations."""
    for row in get_key_uniqueness(star).collect():
        level = logging.INFO if row.is_unique else logging.WARNING
        log.log(
            level,
            "%s (%s): %d repeated rows.",
            row.table_name,
            row.key_columns,
            row.repeated_rows,
        )


def find_foreign_key_violations(
    star: Star, staged_df: DataFrame | None = None
) -> DataFrame:
    """Return foreign key values with no dimension row, from stored facts and optional staged rows.

    Rows are aggregated by key value before the anti join, so each value is looked up once per column.
    """
    stack_args = ", ".join(
        f"'{column}', '{table}', {column}"
        for column, (table, _) in FOREIGN_KEYS.items()
    )
    unpivot_sql = f"stack({len(FOREIGN_KEYS)}, {stack_args}) AS (column_name, dimension, key_value)"
    references_df = star.facts.selectExpr(
        f"'{FACTS}' AS table_name", "match_id AS id", unpivot_sql
    )
    if staged_df is not None:
        references_df = references_df.unionByName(
            staged_df.selectExpr(
                "'staged_matches' AS table_name", "stage_id AS id", unpivot_sql
            )
        )
    dimension_key_dfs = [
        star.table(table).selectExpr(
            f"'{table}' AS dimension", f"{key_col} AS key_value"
        )
        for table, key_col in dict(FOREIGN_KEYS.values()).items()
    ]
    return (
        references_df.where("key_value IS NOT NULL")
        .groupBy("table_name", "column_name", "dimension", "key_value")
        .agg(*aliased_exprs(rows_affected="count(*)", first_id="min(id)"))
        .join(
            reduce(DataFrame.unionByName, dimension_key_dfs),
            ["dimension", "key_value"],
            "left_anti",
        )
        .select("table_name", "column_name", "key_value", "rows_affected", "first_id")
    )


def find_unique_key_violations(facts_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Return the matches that would have duplicates if the staged rows were appended as is."""
    staged_counts_df = (
        staged_df.dropna(subset=MATCH_KEYS).groupBy(*MATCH_KEYS, "stage_id").count()
    )
    aggregates = aliased_exprs(
        stored_rows="count(match_id)",
        staged_rows="coalesce(sum(count), 0)",
        staged_ids="count(stage_id)",
        match_id="min(match_id)",
        first_stage_id="min(stage_id)",
    )
    combined_df = facts_df.select(*MATCH_KEYS, "match_id").unionByName(
        staged_counts_df, allowMissingColumns=True
    )
    return (
        combined_df.groupBy(*MATCH_KEYS)
        .agg(*aggregates)
        .where("stored_rows + staged_rows > 1")
    )


def compute_control_totals(star: Star) -> DataFrame:
    """Return match count, total goals and date range per season and division for source reconciliation."""
    totals_df = star.facts.groupBy("season", "division_key").agg(
        *aliased_exprs(matches="count(*)", total_goals=f"sum({MATCH_GOALS})"),
        from_date_key("min(date_key)").alias("first_date"),
        from_date_key("max(date_key)").alias("last_date"),
    )
    output_cols = (
        "season",
        "division_name",
        "matches",
        "total_goals",
        "first_date",
        "last_date",
    )
    return star.with_division_name(totals_df).select(*output_cols)


def verify_integrity(
    star: Star, expected_counts: Mapping[str, int] | None = None
) -> None:
    """Raise `IntegrityError` on any unique key violation, foreign key violation or row count mismatch."""
    results = run_concurrently(
        star.facts.sparkSession,
        {
            "keys": lambda: get_key_uniqueness(star).collect(),
            "orphans": lambda: find_foreign_key_violations(star).count(),
        },
    )
    violations = (
        [f"{results['orphans']} key values lack their dimension row"]
        if results["orphans"]
        else []
    )
    violations += [
        f"{row.repeated_rows} rows of {row.table_name} repeat ({row.key_columns})"
        for row in results["keys"]
        if not row.is_unique
    ]
    actual_counts = {row.table_name: row.row_count for row in results["keys"]}
    violations += [
        f"{table} has {actual_counts[table]} rows instead of {expected_count}"
        for table, expected_count in (expected_counts or {}).items()
        if actual_counts[table] != expected_count
    ]
    if violations:
        raise IntegrityError(f"The warehouse is not sound: {'; '.join(violations)}.")
    log.info("Row counts, unique keys and foreign keys are sound.")
