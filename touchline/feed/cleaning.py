"""Validation and normalisation rules applied to feed rows before loading.

A row is *clean* if it passes the three validation rules, and *loadable* if it also satisfies the warehouse's
column constraints. All transformations are row-level, except for the name fix lookup and deduplication.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions import cells, names
from touchline.functions.columns import aliased_exprs
from touchline.operators.copies import deduplicate_keep_first
from touchline.plans.shaping import filter_without_pushdown, repartition_if_small
from touchline.schema import (
    ELO_MEASURES,
    FEED_COLUMNS,
    MATCH_NATURAL_KEY,
    MAX_LENGTH,
    NUMERIC_MEASURES,
    SCHEMAS,
    SCORE_COLUMNS,
    SOURCE_COLUMNS,
    STORED_MEASURES,
)
from touchline.sources.tables import require_columns, create_small_dataframe

VALIDATION_RULES = ("null_critical", "bad_goals", "bad_date")
TEAM_COLUMNS = ("home_team", "away_team")
TEXT_COLUMNS = tuple(name for name in SOURCE_COLUMNS if name in MAX_LENGTH)

# Known misspellings in the source files, used when no name fixes are provided.
KNOWN_NAME_FIXES = {
    "Preussen Munster": "Preußen Münster",
    "PreuÃŸen MÃ¼nster": "Preußen Münster",
    "KingÂ’s Lynn": "King's Lynn",
}

MISSING_CRITICAL_VALUE_SQL = " OR ".join(
    cells.is_missing(name) for name in (*MATCH_NATURAL_KEY, *SCORE_COLUMNS)
)


def get_known_name_fixes(spark: SparkSession) -> DataFrame:
    """Return the built-in team name fixes as a DataFrame."""
    return create_small_dataframe(
        spark, list(KNOWN_NAME_FIXES.items()), SCHEMAS["team_name_fixes"]
    )


def first_failed_rule(as_of: date | None) -> Column:
    """Return a column with the first validation rule each raw row fails, or null if the row is clean.

    Matches dated after `as_of` (the current date if None) are rejected as not yet played.
    """
    goals_valid = " AND ".join(
        cells.is_non_negative_number(name)
        for name in ("ft_home_goals", "ft_away_goals")
    )
    cutoff_date = f"DATE '{as_of.isoformat()}'" if as_of else "current_date()"
    date_valid = f"{cells.as_date('match_date')} <= {cutoff_date}"
    failure_conditions = (
        MISSING_CRITICAL_VALUE_SQL,
        f"NOT ({goals_valid})",
        f"({date_valid}) IS NOT TRUE",
    )
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{rule}'"
        for rule, condition in zip(VALIDATION_RULES, failure_conditions, strict=True)
    )
    return F.expr(f"CASE {when_clauses} END")


def repair_name(df: DataFrame, column: str, fixes: DataFrame) -> DataFrame:
    """Replace exact `bad_name` matches with their `good_name`. Fixes are applied once, not transitively."""
    lookup_df = fixes.selectExpr(f"bad_name AS {column}", "good_name AS _good_name")
    return _select_with_overrides(
        df.join(lookup_df, column, "left"),
        df.columns,
        {column: f"coalesce(_good_name, {column})"},
    )


def with_clean_names(df: DataFrame, fixes: DataFrame) -> DataFrame:
    """Trim both team names and apply name fixes. A whitespace-only name becomes '' and remains valid."""
    df = df.withColumns({column: names.strip(column) for column in TEAM_COLUMNS})
    for column in TEAM_COLUMNS:
        df = repair_name(df, column, fixes)
    return df


def with_normalised_text_and_date(df: DataFrame) -> DataFrame:
    """Convert missing text values to null and parse the match date."""
    text_exprs = {name: cells.as_text(name) for name in TEXT_COLUMNS}
    return _select_with_overrides(
        df, df.columns, text_exprs | {"match_date": cells.as_date("match_date")}
    )


def with_typed_measures(df: DataFrame) -> DataFrame:
    """Cast measures to their warehouse types and add a `fit` flag for rows that meet all column constraints.

    Casts round half away from zero. A single regex validates all numeric values in a row, which is several
    times cheaper than one per value. A value containing the delimiter cannot pass as two numbers, because
    its cast fails. Keep `filter` in the same projection as the casts: it makes Spark generate separate small
    methods for that step, whereas code fused with the scan would be too large for the JVM to compile.
    """
    non_missing_expr = f"filter(array({', '.join(NUMERIC_MEASURES)}), cell -> NOT {cells.is_missing('cell')})"
    cast_exprs = {name: cast_measure_sql(name) for name in NUMERIC_MEASURES}
    conditions = [
        "division_name IS NOT NULL",
        *(
            f"(length({name}) > {MAX_LENGTH[name]}) IS NOT TRUE"
            for name in TEXT_COLUMNS
        ),
        f"size(_numbers) = {' + '.join(f'int({name} IS NOT NULL)' for name in cast_exprs)}",
        cells.are_numbers("_numbers"),
    ]
    typed_df = _select_with_overrides(
        df, [*df.columns, "_numbers"], cast_exprs | {"_numbers": non_missing_expr}
    )
    return typed_df.withColumn("fit", F.expr(" AND ".join(conditions))).drop("_numbers")


def cast_measure_sql(measure: str) -> str:
    """Build SQL that casts a measure to its warehouse type, yielding null if it is missing or out of range."""
    cast_fn = cells.as_elo if measure in ELO_MEASURES else cells.as_whole
    return f"IF({cells.is_missing(measure)}, NULL, {cast_fn(measure)})"


def filter_valid_rows(feed_df: DataFrame, as_of: date | None) -> DataFrame:
    """Return clean rows with raw team names, for jobs that don't use the names. Supports streaming input."""
    require_columns(feed_df, FEED_COLUMNS)
    return with_normalised_text_and_date(
        feed_df.where(first_failed_rule(as_of).isNull())
    )


def get_clean_rows(
    feed_df: DataFrame, fixes: DataFrame, as_of: date | None
) -> DataFrame:
    """Return clean rows with cleaned team names and parsed dates. Numeric measures remain raw strings."""
    return with_clean_names(filter_valid_rows(feed_df, as_of), fixes)


def get_loadable_rows(
    feed_df: DataFrame, fixes: DataFrame, as_of: date | None
) -> DataFrame:
    """Return loadable rows cast to warehouse types, including duplicate matches."""
    typed_df = with_typed_measures(
        get_clean_rows(repartition_if_small(feed_df), fixes, as_of)
    )
    return filter_without_pushdown(typed_df, "fit").drop("fit")


def clean_matches(
    feed_df: DataFrame, fixes: DataFrame, as_of: date | None
) -> DataFrame:
    """Return the identifying columns and unrounded full-time score of each clean row."""
    # Validated goals are non-negative; `abs` only normalises a raw "-0" to 0.
    goal_exprs = {
        name: f"abs(try_cast({name} AS DOUBLE))"
        for name in ("ft_home_goals", "ft_away_goals")
    }
    clean_df = get_clean_rows(feed_df, fixes, as_of)
    return clean_df.select(
        "row_id",
        "division_name",
        *MATCH_NATURAL_KEY,
        *aliased_exprs(**goal_exprs),
        "ft_result",
    )


def first_wins_matches(
    feed_df: DataFrame, fixes: DataFrame, as_of: date | None
) -> DataFrame:
    """Return the first typed, loadable row per match in source order. Nulls are not filled from later duplicates."""
    loadable_df = get_loadable_rows(feed_df, fixes, as_of).select(*FEED_COLUMNS)
    deduplicated_df = deduplicate_keep_first(loadable_df, MATCH_NATURAL_KEY, "row_id")
    return deduplicated_df.select(
        *MATCH_NATURAL_KEY, "row_id", "copies", "division_name", *STORED_MEASURES
    )


def _select_with_overrides(
    df: DataFrame, columns: list[str], overrides: dict[str, str]
) -> DataFrame:
    """Select `columns`, using the SQL expression in `overrides` where one is given."""
    return df.selectExpr(
        *(f"{overrides.get(name, f'`{name}`')} AS `{name}`" for name in columns)
    )
