"""Inspect a warehouse, build it from its current state, or reset it."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from enum import Enum

from pyspark.sql import DataFrame, SparkSession

from touchline.errors import PartialSchemaError, ResetNotConfirmedError
from touchline.feed.cleaning import get_known_name_fixes
from touchline.feed.screening import validate_feed
from touchline.plans.lineage import scratch_path, temporary_scratch
from touchline.schema import DATES, DIVISIONS, FACTS, STAR_TABLES, TEAMS
from touchline.sources import catalog
from touchline.sources.files import all_exist
from touchline.sources.store import TableStore
from touchline.sources.tables import Star
from touchline.views import publishing
from touchline.warehouse import integrity, layout
from touchline.warehouse.dimensions import TableLoadResult
from touchline.warehouse.loading import load_csv, load_feed, row_counts

log = logging.getLogger(__name__)

# Store metadata key flagging a build that has started but has not yet been verified.
_BUILD_IN_PROGRESS = "build_open"


class WarehouseState(Enum):
    """The state of the tables at a warehouse location."""

    FRESH = "none of the four tables exists"
    PARTIAL = "only some of the four tables exist"
    EMPTY = "a table has no rows"
    INTERRUPTED = "a build began and did not complete"
    POPULATED = "all four tables have rows"


_ACTIONS_BY_STATE = {
    WarehouseState.FRESH: "create_and_load",
    WarehouseState.PARTIAL: "abort",
    WarehouseState.EMPTY: "load",
    WarehouseState.INTERRUPTED: "load",
    WarehouseState.POPULATED: "skip",
}


@dataclass(frozen=True)
class InspectionResult:
    """A warehouse's state, with sorted lists of the required tables that are present and missing."""

    state: WarehouseState
    present: list[str]
    missing: list[str]

    @property
    def action(self) -> str:
        return _ACTIONS_BY_STATE[self.state]


def inspect_warehouse(store: TableStore) -> InspectionResult:
    """Determine the warehouse state from the contents of its location. Reads at most one row per table.

    A table with a missing data directory counts as missing; a plain Parquet table counts as present.
    """
    present, missing = _get_present_and_missing_tables(store)
    if missing:
        state = (
            WarehouseState.PARTIAL
            if _any_table_created(store)
            else WarehouseState.FRESH
        )
    elif store.mark(_BUILD_IN_PROGRESS):
        state = WarehouseState.INTERRUPTED
    else:
        state = (
            WarehouseState.EMPTY
            if any(store.read(table).isEmpty() for table in present)
            else WarehouseState.POPULATED
        )
    return InspectionResult(state, present, missing)


def ensure_tables(store: TableStore) -> None:
    """Create the four tables if none exist. Raise on a partial schema, which needs manual investigation."""
    present, missing = _get_present_and_missing_tables(store)
    if missing and _any_table_created(store):
        raise PartialSchemaError(
            f"The warehouse at {store.location} has the tables {present} but lacks {missing}. "
            "Restore the missing tables, or reset it."
        )
    layout.create_tables(store)


def build_warehouse(
    store: TableStore, load_fn: Callable[[], dict[str, TableLoadResult]]
) -> InspectionResult:
    """Run `load_fn` unless the warehouse is already populated. Returns the pre-build inspection result.

    A partial schema aborts the build before anything is written. Completion is recorded only after the
    loaded tables are verified; until then the warehouse is not considered populated and a rerun resumes the build.
    """
    inspection = inspect_warehouse(store)
    log.info(
        "The warehouse at %s is %s: %s.",
        store.location,
        inspection.state.name,
        inspection.state.value,
    )
    if inspection.state is WarehouseState.POPULATED:
        return inspection
    with store.transaction():
        ensure_tables(store)
        store.set_mark(_BUILD_IN_PROGRESS, True)
    initial_counts = row_counts(store)
    with temporary_scratch(store.spark):
        expected_counts = {
            table: initial_counts[table] + result.inserted
            for table, result in load_fn().items()
        }
    integrity.verify_integrity(Star(store.read), expected_counts)
    with store.transaction():
        store.set_mark(_BUILD_IN_PROGRESS, None)
    return inspection


def build_from_feed(
    store: TableStore,
    open_feed: Callable[[], tuple[DataFrame, DataFrame]],
    as_of: date,
    installments: int = 1,
) -> InspectionResult:
    """Run `build_warehouse` on the raw feed and name fixes from `open_feed`, called only if a load is needed."""
    return build_warehouse(
        store,
        lambda: load_feed(
            store, validate_feed(*open_feed(), as_of), installments=installments
        ),
    )


def build_from_csv(
    spark: SparkSession,
    csv_dir: str,
    location: str,
    as_of: date,
    fixes: DataFrame | None = None,
) -> TableStore:
    """Run the end-to-end batch job: read and clean match CSV files, load the star schema and publish the views.

    Files are processed in path order. Rejected files, malformed lines and rejected records are
    quarantined and don't stop the load. Any failure is logged and re-raised.
    """
    try:
        store = TableStore(spark, location)
        name_fixes_df = get_known_name_fixes(spark) if fixes is None else fixes
        build_warehouse(store, lambda: load_csv(store, csv_dir, name_fixes_df, as_of))
        publishing.publish_live_views(store)
    except Exception:
        log.exception("Building the warehouse at %s from %s failed.", location, csv_dir)
        raise
    return store


def reset(store: TableStore, *, confirm: bool = False) -> None:
    """Drop the views, facts, dimensions and all other tables, and clear all job progress.

    This includes every view of this warehouse in this application's sessions and in the databases it is
    published to, plus legacy tables in those databases or at its location. Data files are retained because
    deletion is irreversible; subsequent loads ignore them.
    """
    if not confirm:
        raise ResetNotConfirmedError(
            f"Resetting {store.location} drops all its tables and must be confirmed."
        )
    databases = catalog.list_view_databases(store)
    catalog.drop_views(store)
    plain_tables = sorted(layout.find_plain_tables(store))
    with store.transaction():
        for table in (FACTS, DIVISIONS, DATES, TEAMS, *store.tables()):
            store.drop(table)
        store.clear_marks()
        store.set_mark(layout.DROPPED_PLAIN_TABLES, plain_tables or None)
    for database in databases:
        _drop_legacy_tables(store.spark, database)
    log.warning(
        "The warehouse at %s was reset; plain tables dropped there: %s.",
        store.location,
        plain_tables,
    )


def _drop_legacy_tables(spark: SparkSession, database: str) -> None:
    for qualified_name in (
        catalog.quote_identifier(database, table) for table in layout.LEGACY_TABLES
    ):
        if spark.catalog.tableExists(qualified_name):
            table_type = spark.catalog.getTable(qualified_name).tableType
            if table_type == "MANAGED":
                # Dropping a managed table deletes its files, so point it at a scratch location first.
                spark.sql(
                    f"ALTER TABLE {qualified_name} SET LOCATION {catalog.quote_literal(scratch_path(spark, 'nothing'))}"
                )
            spark.sql(
                f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {qualified_name}"
            )


def _get_present_and_missing_tables(store: TableStore) -> tuple[list[str], list[str]]:
    layout.register_plain_tables(store)
    registered = sorted(set(STAR_TABLES) & set(store.tables()))
    present = [
        table for table in registered if all_exist(store.spark, store.folders(table))
    ]
    return present, sorted(set(STAR_TABLES) - set(present))


def _any_table_created(store: TableStore) -> bool:
    """Return whether any of the four tables is registered, even if its files are missing."""
    return not set(STAR_TABLES).isdisjoint(store.tables())
