"""Warehouse jobs that run on a folder of Parquet tables.

The input folder is never modified. Each job uses a new warehouse, or a copy of the input warehouse, under
`spark.checkpoint.dir`, and reads its result back from the tables it wrote there.
"""

from collections.abc import Collection, Mapping
from contextlib import suppress
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.feed import cleaning
from touchline.feed.queries import AS_OF, read_feed
from touchline.feed.screening import Extent, validate_feed
from touchline.functions.dates import to_utc_date
from touchline.plans.concurrency import run_concurrently
from touchline.plans.lineage import scratch_path, scratch_store
from touchline.schema import (
    DATES,
    DIVISIONS,
    ELO_MEASURES,
    FACTS,
    MATCH_NATURAL_KEY,
    SCORE_COLUMNS,
    STAR_TABLES,
    STORED_MEASURES,
    TEAMS,
)
from touchline.sources.catalog import quote_identifier
from touchline.sources.store import TableStore
from touchline.sources.tables import Star, read_star, read_table, create_small_dataframe
from touchline.sources.text_files import write_csv_files
from touchline.views import materialized, publishing
from touchline.warehouse import (
    corrections,
    deliveries,
    dimensions,
    facts,
    integrity,
    layout,
    lifecycle,
    resubmissions,
    spellings,
    staging,
    suspects,
    withdrawals,
)

STYLE_CHANGES = {"ROM": "CALENDAR", "SWE": "AUG_MAY"}
VIEW_DATABASE = "touchline"
BAD_DELIVERY_DAYS = (date(2024, 3, 1), date(2024, 3, 31))


class _SimulatedLoadFailure(Exception):
    """Raised to deliberately abort a load partway through."""


def create_working_copy(
    spark: SparkSession, folder: str, tables: Collection[str] = STAR_TABLES
) -> TableStore:
    """Create a writable scratch copy of the warehouse in `folder`."""
    store = scratch_store(spark, "warehouse")
    layout.clone_tables(store, folder, tables)
    return store


def csv_warehouse_build(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Restore the archived CSV files, build a warehouse from them and read its season ranking view."""
    csv_folder = scratch_path(spark, "csv")
    write_csv_files(read_table(spark, folder, "match_csv_lines"), csv_folder)
    fixes = read_table(spark, folder, "team_name_fixes")
    lifecycle.build_from_csv(
        spark, csv_folder, scratch_path(spark, "warehouse"), as_of, fixes
    )
    return spark.table("v_team_season_ranking")


def warehouse_initial_load(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Load the raw feed into a new warehouse, publish its views and return the denormalized facts."""
    store = scratch_store(spark, "warehouse")
    lifecycle.build_from_feed(store, partial(read_feed, spark, folder), as_of)
    publishing.publish_live_views(store)
    output_columns = (
        "match_id",
        *MATCH_NATURAL_KEY,
        "division_name",
        "season_style",
        "season",
        *STORED_MEASURES,
    )
    return facts.denormalize_facts(Star(store.read)).select(*output_columns)


def strict_delivery_load(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Load each delivery atomically and return the outcome per delivery."""
    return deliveries.load_deliveries(
        create_working_copy(spark, folder),
        validate_feed(*read_feed(spark, folder), as_of),
    )


def warehouse_load_restart(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Simulate recovery: abort an initial load after half its facts, restart it and return control totals."""
    first_attempt_store = scratch_store(spark, "warehouse")

    def fail_after_facts_commit() -> None:
        if first_attempt_store.folders(FACTS):
            raise _SimulatedLoadFailure

    first_attempt_store.after_commit("rehearsal", fail_after_facts_commit)
    with suppress(_SimulatedLoadFailure):
        lifecycle.build_from_feed(
            first_attempt_store,
            partial(read_feed, spark, folder),
            as_of,
            installments=2,
        )

    store = TableStore(spark, first_attempt_store.location)
    lifecycle.build_from_feed(store, partial(read_feed, spark, folder), as_of)
    return integrity.compute_control_totals(Star(store.read))


def load_dim_team(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Insert the feed's new teams into the team dimension and return all teams."""
    store = create_working_copy(spark, folder, [TEAMS])
    existing_teams = store.read(TEAMS).selectExpr("team_name", "team_key AS stored_key")
    dimensions.load_teams(
        store, cleaning.get_loadable_rows(*read_feed(spark, folder), as_of)
    )
    return (
        store.read(TEAMS)
        .join(existing_teams, "team_name", "left")
        .withColumn("is_new", F.isnull("stored_key"))
    )


def load_dim_division(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Insert the feed's new divisions into the division dimension and return all divisions."""
    store = create_working_copy(spark, folder, [DIVISIONS])
    existing_divisions = store.read(DIVISIONS).selectExpr(
        "division_name", "division_key AS stored_key"
    )
    dimensions.load_divisions(
        store, cleaning.get_loadable_rows(*read_feed(spark, folder), as_of)
    )
    output_columns = (
        "division_name",
        "division_key",
        "stored_key",
        "season_style",
        "stored_key IS NULL AS is_new",
    )
    return (
        store.read(DIVISIONS)
        .join(existing_divisions, "division_name", "left")
        .selectExpr(*output_columns)
    )


def load_dim_date(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Extend the date dimension to cover the feed's date range and return all dates."""
    store = create_working_copy(spark, folder, [DATES])
    existing_dates = store.read(DATES).selectExpr("full_date", "date_key AS stored_key")
    dimensions.load_dates(
        store, Extent.of(cleaning.get_loadable_rows(*read_feed(spark, folder), as_of))
    )
    output_columns = (
        "full_date",
        "date_key",
        "month",
        "quarter",
        "stored_key IS NULL AS is_new",
    )
    return (
        store.read(DATES)
        .join(existing_dates, "full_date", "left")
        .selectExpr(*output_columns)
    )


def map_dimension_keys(
    spark: SparkSession, folder: str, as_of: date = AS_OF, strict: bool = False
) -> DataFrame:
    """Look up each clean row's dimension keys. Unmapped names are counted, and raise an error if `strict`."""
    clean_rows = cleaning.get_clean_rows(*read_feed(spark, folder), as_of)
    key_columns = ("division_key", "home_team_key", "away_team_key")
    is_mapped = (
        f"{' AND '.join(f'{key} IS NOT NULL' for key in key_columns)} AS is_mapped"
    )
    mapped_rows = facts.with_dimension_keys(clean_rows, read_star(spark, folder))
    return facts.check_unmapped_keys(
        mapped_rows.selectExpr("row_id", "date_key", "season", *key_columns, is_mapped),
        strict,
    )


def load_staged_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Bulk insert the staged rows into the fact table and return the outcome per row."""
    return staging.load_staged(
        create_working_copy(spark, folder), read_table(spark, folder, "staged_matches")
    )


def foreign_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the foreign keys in staged or stored facts that have no matching dimension row."""
    staged = read_table(spark, folder, "staged_matches")
    return integrity.find_foreign_key_violations(read_star(spark, folder), staged)


def unique_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the matches that appending the staged rows would duplicate, and log whether stored keys are unique."""
    star = read_star(spark, folder)
    integrity.log_key_uniqueness(star)
    return integrity.find_unique_key_violations(
        star.facts, read_table(spark, folder, "staged_matches")
    )


def key_uniqueness_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each table's row count and whether each unique constraint holds, for post-load validation."""
    return integrity.get_key_uniqueness(read_star(spark, folder))


def control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return match counts, goals and date ranges per season and division, for reconciliation with the source."""
    return integrity.compute_control_totals(read_star(spark, folder))


def ignored_corrections(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the feed rows that an insert-only load skips even though they have a different score."""
    loadable_rows = cleaning.get_loadable_rows(*read_feed(spark, folder), as_of)
    return corrections.find_ignored_corrections(read_star(spark, folder), loadable_rows)


def upsert_score_corrections(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Upsert the feed, keeping the latest score for each match, and return the changes."""
    return corrections.upsert_feed(
        create_working_copy(spark, folder),
        validate_feed(*read_feed(spark, folder), as_of),
    )


def restate_seasons(
    spark: SparkSession, folder: str, styles: Mapping[str, str] = STYLE_CHANGES
) -> DataFrame:
    """Update the season style of the given divisions and return the matches whose season label changed."""
    return corrections.restate_seasons(create_working_copy(spark, folder), styles)


def merge_team_spellings(
    spark: SparkSession, folder: str, fixes: DataFrame | None = None
) -> DataFrame:
    """Apply new name fixes (read from `folder` by default) and return the renamed or merged matches."""
    fixes = read_table(spark, folder, "new_name_fixes") if fixes is None else fixes
    return spellings.merge_spellings(create_working_copy(spark, folder), fixes)


def register_suspect_names(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the team names flagged for possible encoding errors, read from a working copy of the warehouse."""
    store = create_working_copy(spark, folder)
    return suspects.read_suspect_names(store)
