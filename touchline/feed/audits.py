"""Data quality reports for the feed. Each uses a single scan, and counts shuffle only partial aggregates."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.feed import cleaning
from touchline.functions import cells
from touchline.functions.columns import aliased_exprs
from touchline.plans.shaping import repartition_if_small
from touchline.schema import MAX_LENGTH, NUMERIC_MEASURES, SOURCE_COLUMNS


def compute_null_rates(feed_df: DataFrame) -> DataFrame:
    """Compute the percentage of missing values in each source column, before any filtering."""
    missing_count_exprs = {
        name: f"count_if({cells.is_missing(name)})" for name in SOURCE_COLUMNS
    }
    counts_df = feed_df.agg(
        *aliased_exprs(total_rows="count(*)", **missing_count_exprs)
    )
    return counts_df.unpivot(
        "total_rows", None, "column_name", "missing_rows"
    ).selectExpr(
        "column_name",
        "total_rows",
        "missing_rows",
        "try_divide(100 * missing_rows, total_rows) AS missing_pct",
    )


def rule_count_columns() -> list[Column]:
    """Build aggregates over `failed_rule` that count received rows, rows dropped per rule and clean rows."""
    dropped_count_exprs = {
        rule: f"count_if(failed_rule = '{rule}')" for rule in cleaning.VALIDATION_RULES
    }
    return aliased_exprs(
        rows_received="count(*)",
        **dropped_count_exprs,
        rows_clean="count_if(failed_rule IS NULL)",
    )


def audit_cleaning_stages(feed_df: DataFrame, as_of: date) -> DataFrame:
    """Count input, dropped and remaining rows per rule. Each dropped row is attributed to the first rule it fails."""
    counts_df = feed_df.select(
        cleaning.first_failed_rule(as_of).alias("failed_rule")
    ).agg(*rule_count_columns())
    stages, remaining_expr = [], "rows_received"
    for stage_no, rule in enumerate(cleaning.VALIDATION_RULES, start=1):
        stages.append(
            f"{stage_no}, '{rule}', {remaining_expr}, {rule}, {remaining_expr} - {rule}"
        )
        remaining_expr = f"{remaining_expr} - {rule}"
    columns = "stage_no, stage, rows_before, rows_dropped, rows_after"
    return counts_df.selectExpr(
        f"stack({len(stages)}, {', '.join(stages)}) AS ({columns})"
    )


def find_column_limit_violations(
    feed_df: DataFrame, fixes: DataFrame, as_of: date
) -> DataFrame:
    """Return each value in a clean row that violates a warehouse column constraint, with the failed rule.

    Only the few rows that fail the loader's own constraint check are unpivoted.
    """
    checked_columns = (*cleaning.TEXT_COLUMNS, *NUMERIC_MEASURES)
    clean_df = cleaning.get_clean_rows(repartition_if_small(feed_df), fixes, as_of)
    clean_df = clean_df.withColumn(
        "text", F.expr(f"struct({', '.join(checked_columns)})")
    )
    invalid_df = cleaning.with_typed_measures(clean_df).selectExpr(
        "row_id", "inline(IF(fit, NULL, array(text)))"
    )
    stack_args = ", ".join(
        f"'{name}', {_limit_violation_sql(name)}, {name}" for name in checked_columns
    )
    unpivot_expr = f"stack({len(checked_columns)}, {stack_args}) AS (column_name, rule, cell_value)"
    return invalid_df.selectExpr("row_id", unpivot_expr).where("rule IS NOT NULL")


def _limit_violation_sql(column: str) -> str:
    if column in NUMERIC_MEASURES:
        return f"""CASE WHEN {cells.is_missing(column)} THEN NULL
                        WHEN NOT {cells.is_number(column)} THEN 'not_number'
                        WHEN {cleaning.cast_measure_sql(column)} IS NULL THEN 'out_of_range' END"""
    null_check = (
        f"WHEN {column} IS NULL THEN 'missing'" if column == "division_name" else ""
    )
    return f"CASE {null_check} WHEN length({column}) > {MAX_LENGTH[column]} THEN 'too_long' END"
