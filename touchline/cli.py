"""Command-line interface: `python -m touchline WAREHOUSE COMMAND ...`."""

import argparse
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from touchline.feed import cleaning
from touchline.feed.screening import validate_feed
from touchline.functions.dates import SEASON_STYLES
from touchline.schema import SCHEMAS
from touchline.session import build_session
from touchline.sources.store import TableStore
from touchline.sources.tables import Star, read_parquet, create_small_dataframe
from touchline.streaming import matches
from touchline.streaming.arrivals import read_file_stream
from touchline.views import materialized, publishing
from touchline.warehouse import (
    corrections,
    deliveries,
    integrity,
    layout,
    lifecycle,
    staging,
)
from touchline.warehouse.loading import load_csv, load_feed, row_counts
from touchline.warehouse.resubmissions import reload_corrections
from touchline.warehouse.spellings import merge_spellings
from touchline.warehouse.withdrawals import withdraw as withdraw_deliveries

log = logging.getLogger(__name__)


def build(store: TableStore, args: argparse.Namespace) -> None:
    """Create and load the warehouse from CSV files, unless it is already populated."""
    lifecycle.build_from_csv(
        store.spark,
        args.source,
        store.location,
        args.as_of,
        _load_name_fixes(store, args),
    )


def load(store: TableStore, args: argparse.Namespace) -> None:
    """Load matches into the warehouse. The load is idempotent."""
    lifecycle.ensure_tables(store)
    if args.mode == "csv":
        load_csv(store, args.source, _load_name_fixes(store, args), args.as_of)
    elif args.mode == "staged":
        staging.load_staged(
            store, read_parquet(store.spark, args.source, "staged_matches")
        )
    elif args.mode == "corrections":
        corrections_df = read_parquet(store.spark, args.source, "corrected_rows")
        reload_corrections(
            store, corrections_df, _load_name_fixes(store, args), args.as_of
        )
    elif args.mode == "stream":
        stream_df = read_file_stream(store.spark, args.source, SCHEMAS["raw_matches"])
        matches.warehouse_load(
            stream_df, store, _load_name_fixes(store, args), args.as_of
        ).catch_up()
    else:
        loaders = {
            "feed": load_feed,
            "strict": deliveries.load_deliveries,
            "upsert": corrections.upsert_feed,
        }
        feed_df = read_parquet(store.spark, args.source, "raw_matches")
        loaders[args.mode](
            store, validate_feed(feed_df, _load_name_fixes(store, args), args.as_of)
        )


def adopt(store: TableStore, args: argparse.Namespace) -> None:
    """Initialise the warehouse as a zero-copy clone of the four Parquet tables in a directory."""
    with store.transaction():
        layout.clone_tables(store, args.source)
        integrity.verify_integrity(Star(store.read))


def status(store: TableStore, _: argparse.Namespace) -> None:
    """Print the warehouse state and the row count of each table."""
    print(lifecycle.inspect_warehouse(store).state.name)
    for table, row_count in row_counts(store).items():
        print(table, row_count)


def check(store: TableStore, _: argparse.Namespace) -> None:
    """Validate unique and foreign key constraints, failing on any violation."""
    integrity.verify_integrity(Star(store.read))


def sql(store: TableStore, args: argparse.Namespace) -> None:
    """Run a SQL query over the warehouse's tables and views."""
    publishing.publish_all(store)
    result_df = store.spark.sql(args.query)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=False)


def serve(store: TableStore, args: argparse.Namespace) -> None:
    """Publish the twelve views to a catalog database so any SQL session can query them."""
    publishing.publish_to_database(store, args.database)


def merge(store: TableStore, args: argparse.Namespace) -> None:
    """Apply new name fixes to the stored teams and matches."""
    merge_spellings(store, read_parquet(store.spark, args.source, "new_name_fixes"))


def withdraw(store: TableStore, args: argparse.Namespace) -> None:
    """Roll back deliveries from a loaded feed and load the duplicate rows they had suppressed."""
    validated_feed = validate_feed(
        read_parquet(store.spark, args.source, "raw_matches"),
        _load_name_fixes(store, args),
        args.as_of,
    )
    withdraw_deliveries(
        store,
        validated_feed,
        create_small_dataframe(
            store.spark, list(zip(args.deliveries)), "delivery_id bigint"
        ),
    )


def restate(store: TableStore, args: argparse.Namespace) -> None:
    """Change the season style of the given divisions and recompute their matches' season labels."""
    corrections.restate_seasons(store, dict.fromkeys(args.divisions, args.style))


def refresh(store: TableStore, _: argparse.Namespace) -> None:
    """Create or refresh the materialized copies of the most expensive views."""
    materialized.refresh(store)


def reset(store: TableStore, args: argparse.Namespace) -> None:
    """Drop all views and tables."""
    lifecycle.reset(store, confirm=args.confirm)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code: 0 on success, or 1 after logging a failure."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("touchline").setLevel(logging.INFO)
    try:
        store = TableStore(build_session(), args.warehouse)
        layout.register_plain_tables(store)
        args.run(store, args)
    except Exception:
        log.exception("The command %r failed.", args.run.__name__)
        return 1
    return 0


def _load_name_fixes(store: TableStore, args: argparse.Namespace) -> DataFrame:
    if args.name_fixes:
        return read_parquet(store.spark, args.name_fixes, "team_name_fixes")
    return cleaning.get_known_name_fixes(store.spark)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="touchline", description="Load and query a football match warehouse."
    )
    parser.add_argument(
        "warehouse",
        help="the warehouse's folder, on any file system that Spark can reach",
    )
    subparsers = parser.add_subparsers(title="commands", required=True)
    parsers = {}
    for command in (
        build,
        load,
        adopt,
        status,
        check,
        sql,
        serve,
        merge,
        withdraw,
        restate,
        refresh,
        reset,
    ):
        parsers[command] = subparsers.add_parser(command.__name__, help=command.__doc__)
        parsers[command].set_defaults(run=command)

    parsers[load].add_argument(
        "mode",
        choices=("csv", "feed", "strict", "upsert", "staged", "corrections", "stream"),
    )
    for command in (build, load, adopt, merge, withdraw):
        parsers[command].add_argument("source", help="the file or folder to read")
    for command in (build, load, withdraw):
        add_argument = parsers[command].add_argument
        add_argument(
            "--as-of",
            type=date.fromisoformat,
            default=date.today(),
            help="later matches are rejected",
        )
        add_argument(
            "--name-fixes",
            help="Parquet with bad_name and good_name; by default the built-in list",
        )
    parsers[sql].add_argument("query")
    parsers[sql].add_argument(
        "--rows", type=int, default=20, help="how many rows to print"
    )
    parsers[sql].add_argument(
        "--output", help="write the whole result as Parquet to this new folder instead"
    )
    parsers[serve].add_argument("database")
    parsers[withdraw].add_argument("deliveries", nargs="+", type=int)
    parsers[restate].add_argument("style", choices=SEASON_STYLES)
    parsers[restate].add_argument("divisions", nargs="+")
    parsers[reset].add_argument("--confirm", action="store_true")
    return parser
