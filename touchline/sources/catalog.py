"""Expose a store's tables as temporary views or persistent catalog views.

Each table gets a base view over its current folders, and other views are defined in SQL on top of those.
Spark resolves views on every query, so readers never need to refresh: a commit points the base views
to the new folders, regardless of which store instance or session made it.
"""

import re
import threading
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import TYPE_CHECKING
from weakref import WeakKeyDictionary

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

if TYPE_CHECKING:
    from touchline.sources.store import TableStore

# Metadata key (see `TableStore.mark`) that tracks the store's catalog views: database -> view names.
SERVED_VIEWS = "served_views"

# Session -> temporary view name -> location of the backing store.
_session_views: WeakKeyDictionary[SparkSession, dict[str, str | None]] = (
    WeakKeyDictionary()
)
_lock = threading.Lock()

_FILE_SYSTEM = re.compile(r"[^/]*(?://[^/]*)?/")
_GLOB_CHARACTER = re.compile(r"[][{}*?,\\]")


def track_session_view(spark: SparkSession, name: str, location: str | None) -> None:
    """Record the location of the store backing a temporary view, or None if there is no such store."""
    with _lock:
        _session_views.setdefault(spark, {})[name] = location


def create_view(
    spark: SparkSession,
    name: str,
    query: str,
    location: str | None,
    database: str | None = None,
) -> None:
    """Create or replace a view over the store at `location`. The view is temporary unless `database` is given."""
    if database:
        spark.sql(
            f"CREATE OR REPLACE VIEW {quote_identifier(database, name)} COMMENT {quote_literal(location)} AS {query}"
        )
    else:
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {quote_identifier(name)} AS {query}"
        )
        track_session_view(spark, name, location)


def show_table(store: "TableStore", table: str, database: str | None = None) -> None:
    """Create or replace the base view of a table."""
    if database:
        query = select_files_sql(store.folders(table), store.schema(table))
        create_view(store.spark, table, query, store.location, database)
    else:
        store.read(table).createOrReplaceTempView(table)
        track_session_view(store.spark, table, store.location)


def refresh_base_views(store: "TableStore", changed_tables: Sequence[str]) -> None:
    """Point the base views of changed tables to their new folders."""
    for spark, name in _list_temporary_views(store):
        if name in changed_tables:
            show_table(store.in_session(spark), name)
    for database, names in (store.mark(SERVED_VIEWS) or {}).items():
        for name in names:
            if name in changed_tables and _is_view_of(store, database, name):
                show_table(store, name, database)


def list_view_databases(store: "TableStore") -> list[str]:
    """List the databases that contain views backed by the store."""
    views_by_database = store.mark(SERVED_VIEWS) or {}
    return [
        database
        for database, names in views_by_database.items()
        if any(_is_view_of(store, database, name) for name in names)
    ]


def drop_views(store: "TableStore") -> None:
    """Drop all views backed by the store, skipping any that have since been replaced."""
    for spark, name in _list_temporary_views(store):
        spark.catalog.dropTempView(name)
        track_session_view(spark, name, None)
    for database, names in (store.mark(SERVED_VIEWS) or {}).items():
        for name in reversed(names):
            if _is_view_of(store, database, name):
                store.spark.sql(f"DROP VIEW {quote_identifier(database, name)}")


def select_files_sql(paths: Sequence[str], schema: StructType) -> str:
    """Build a SQL query over Parquet files and folders. The paths are listed each time the query runs."""
    if not paths:
        null_columns = ", ".join(
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
            for field in schema
        )
        return f"SELECT {null_columns} WHERE false"
    columns = ", ".join(
        f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return " UNION ALL ".join(
        f"SELECT {columns} FROM parquet.{quote_identifier(pattern)}"
        for pattern in _build_globs(paths)
    )


def quote_identifier(*parts: str) -> str:
    """Backtick-quote a SQL identifier, joining the parts of a qualified name with dots."""
    return ".".join(f"`{part.replace('`', '``')}`" for part in parts)


def quote_literal(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + re.sub(r"['\\]", r"\\\g<0>", text) + "'"


def _build_globs(paths: Sequence[str]) -> Iterator[str]:
    """Yield one glob pattern per file system, matching the given paths."""
    for root, fs_paths in groupby(
        sorted(paths), lambda path: _FILE_SYSTEM.match(path)[0]
    ):
        yield root + "{" + ",".join(
            _GLOB_CHARACTER.sub(r"\\\g<0>", path.removeprefix(root))
            for path in fs_paths
        ) + "}"


def _list_temporary_views(store: "TableStore") -> list[tuple[SparkSession, str]]:
    """List the store's temporary views, newest first, since they may depend on earlier ones."""
    with _lock:
        sessions = [
            (spark, list(views.items())) for spark, views in _session_views.items()
        ]
    return [
        (spark, name)
        for spark, views in sessions
        for name, location in reversed(views)
        if location == store.location and spark.sparkContext is store.spark.sparkContext
    ]


def _is_view_of(store: "TableStore", database: str, name: str) -> bool:
    view = quote_identifier(database, name)
    catalog = store.spark.catalog
    return (
        catalog.tableExists(view)
        and catalog.getTable(view).description == store.location
    )
