"""Feed jobs that read `raw_matches`, `match_csv_lines` and `team_name_fixes` from a folder of Parquet tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from touchline.feed import audits, cleaning, csv_records, quarantine, team_names
from touchline.feed.screening import validate_feed
from touchline.functions.dates import default_season_style, season_label, to_date_key
from touchline.plans.lineage import scratch_path, scratch_store
from touchline.schema import MATCH_NATURAL_KEY, SCORE_COLUMNS, TEAMS
from touchline.sources.store import TableStore
from touchline.sources.tables import read_table

# The feed's cutoff date; later matches are scheduled fixtures, not results.
AS_OF = date(2025, 6, 30)


def read_feed(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read the raw feed and its lookup table of team name fixes."""
    return read_table(spark, folder, "raw_matches"), read_table(
        spark, folder, "team_name_fixes"
    )


def csv_header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return the normalised column names and missing required columns of each archived CSV file."""
    return csv_records.validate_headers(read_table(spark, folder, "match_csv_lines"))


def read_match_csv(
    spark: SparkSession, folder: str, quarantine_location: str | None = None
) -> DataFrame:
    """Parse the archived CSV files into records, logging each rejected file with its missing columns.

    Rejected files and malformed lines are quarantined in the store at `quarantine_location`. By default they
    go to a scratch store, whose path is logged and which exists for the lifetime of the application.
    """
    parsed = csv_records.parse_csv_lines(read_table(spark, folder, "match_csv_lines"))
    quarantine.quarantine_malformed_csv(
        TableStore(spark, quarantine_location or scratch_path(spark, "quarantine")),
        parsed,
    )
    return parsed.records.drop("row_id")


def malformed_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the malformed lines of accepted CSV files, each with a reason, so they can be fixed upstream."""
    return csv_records.parse_csv_lines(
        read_table(spark, folder, "match_csv_lines")
    ).malformed_lines.drop("line_bytes")


def null_coverage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the missing-value rate of each source column."""
    return audits.compute_null_rates(read_table(spark, folder, "raw_matches"))


def clean_matches(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Return the feed rows that pass the cleaning rules, with team names trimmed and repaired."""
    return cleaning.clean_matches(*read_feed(spark, folder), as_of)


def clean_stage_audit(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the input, dropped and remaining row counts for each cleaning rule."""
    return audits.audit_cleaning_stages(read_table(spark, folder, "raw_matches"), as_of)


def column_limit_violations(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the cells of clean rows that violate the warehouse's column limits."""
    return audits.find_column_limit_violations(*read_feed(spark, folder), as_of)


def quarantine_rejected_rows(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Write rejected and loadable feed rows separately, and return the rejected rows with their reasons."""
    store = scratch_store(spark, "quarantine")
    quarantine.write_rejected_and_loadable_rows(
        store, validate_feed(*read_feed(spark, folder), as_of)
    )
    output_columns = (
        "row_id",
        "delivery_id",
        "reason",
        "division_name",
        *MATCH_NATURAL_KEY,
        *SCORE_COLUMNS,
    )
    return store.read(quarantine.FEED_ROWS_TABLE).select(*output_columns)


def first_wins_matches(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Deduplicate to one typed row per match, keeping the first loadable row in source order."""
    return cleaning.first_wins_matches(*read_feed(spark, folder), as_of)


def season_labels(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Return the date key and season of each clean row with a division, using its default season style."""
    return (
        cleaning.filter_valid_rows(read_table(spark, folder, "raw_matches"), as_of)
        .where("division_name IS NOT NULL")
        .select(
            "row_id",
            "division_name",
            default_season_style().alias("season_style"),
            "match_date",
        )
        .withColumns(
            {
                "date_key": to_date_key("match_date"),
                "season": season_label("match_date"),
            }
        )
    )


def non_ascii_team_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return the team names that still contain non-ASCII characters after repair."""
    return team_names.find_non_ascii_names(*read_feed(spark, folder))


def similar_team_names(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return pairs of team names that are likely spelling variants of the same club."""
    return team_names.find_similar_names(
        *read_feed(spark, folder), read_table(spark, folder, TEAMS), as_of
    )


def propose_encoding_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Propose repairs for incorrectly decoded team names, flagging those already in the fixes table."""
    return team_names.find_encoding_repairs(
        *read_feed(spark, folder), read_table(spark, folder, TEAMS)
    )
