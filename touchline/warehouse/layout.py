"""Create, clone and copy the four warehouse tables."""

from collections.abc import Collection
from functools import partial

from touchline.functions.dates import MATCH_YEAR
from touchline.plans.concurrency import run_concurrently
from touchline.schema import FACT_LINEAGE_SCHEMA, FACTS, SCHEMAS, STAR_TABLES
from touchline.sources.files import Folder
from touchline.sources.store import WRITE_PREFIX, TableStore
from touchline.sources.tables import Star, table_path

_FACT_LAYOUT = {
    "partition_by": MATCH_YEAR,
    "sort_by": ("division_key", "date_key"),
    "audit_columns": FACT_LINEAGE_SCHEMA,
}

# Tables from the flat layout that predates the star schema.
LEGACY_TABLES = ("matches", "teams")

# Store metadata key listing the plain Parquet tables at its location that were dropped by a reset.
DROPPED_PLAIN_TABLES = "dropped_plain_tables"


def create_tables(store: TableStore, tables: Collection[str] = STAR_TABLES) -> None:
    """Create any missing tables with their declared schemas. Existing tables are never dropped.

    Facts are partitioned by match year. The date is part of the natural key, so a load checks for existing
    matches only in the years its input covers, and corrections never move a row between partitions.
    Files are clustered by division and date, so data skipping takes the place of indexes on those columns.
    """
    with store.transaction():
        for table in tables:
            store.create(
                table, SCHEMAS[table], **(_FACT_LAYOUT if table == FACTS else {})
            )


def clone_tables(
    store: TableStore, source_dir: str, tables: Collection[str] = STAR_TABLES
) -> None:
    """Initialize a warehouse as a shallow, copy-on-write clone of the Parquet tables in `source_dir`.

    This is a metadata-only operation. The clone shares the source files until it replaces their rows,
    and all writes go to its own location, so the source is never modified.
    """
    with store.transaction():
        _create_new_tables(store, tables)
        for table in tables:
            store.link(table, table_path(source_dir, table))


def copy_tables(
    store: TableStore, source: Star, tables: Collection[str] = STAR_TABLES
) -> None:
    """Initialize a warehouse as a deep copy that does not depend on the source files."""
    with store.transaction():
        _create_new_tables(store, tables)
        run_concurrently(
            store.spark,
            {
                table: partial(store.append, table, source.table(table))
                for table in tables
            },
        )


def find_plain_tables(store: TableStore) -> dict[str, list[str]]:
    """Return relative paths for each warehouse or legacy table stored as plain Parquet at the store's location."""
    root_entries = Folder(store.spark, store.location).names()
    paths_by_table = {}
    for table in (*STAR_TABLES, *LEGACY_TABLES):
        table_entries = (
            Folder(store.spark, f"{store.location}/{table}").names()
            if table in root_entries
            else []
        )
        paths = [
            f"{table}/{entry}"
            for entry in table_entries
            if not entry.startswith((WRITE_PREFIX, "_", "."))
        ]
        paths += [entry for entry in root_entries if entry == f"{table}.parquet"]
        if paths:
            paths_by_table[table] = paths
    return paths_by_table


def register_plain_tables(store: TableStore) -> None:
    """Register star tables from `find_plain_tables`, skipping registered or dropped ones. Writes nothing."""
    known_tables = {*store.tables(), *(store.mark(DROPPED_PLAIN_TABLES) or ())}
    if known_tables.issuperset(STAR_TABLES):
        return
    with store.transaction(deferred=True):
        for table, paths in find_plain_tables(store).items():
            if table in STAR_TABLES and table not in known_tables:
                create_tables(store, [table])
                for path in paths:
                    store.link(table, f"{store.location}/{path}")


def _create_new_tables(store: TableStore, tables: Collection[str]) -> None:
    existing_tables = sorted(set(tables) & set(store.tables()))
    if existing_tables:
        raise ValueError(
            f"{store.location} already has the tables {', '.join(existing_tables)}."
        )
    create_tables(store, tables)
