"""Copy-on-write updates and deletes that rewrite only the affected files.

The rows to change include the `file` column from `TableStore.read_located`. They are broadcast when their
measured size is within the threshold, so the remaining rows in those files are copied without a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import aliased_exprs
from touchline.operators.key_filters import with_bloom_flag
from touchline.plans.lineage import materialize_lookup, materialize_with_size
from touchline.sources.store import Partitions, TableStore

MAX_BROADCAST_BYTES = 64 * 2**20


def list_source_files(rows: DataFrame) -> list[str]:
    """Collect the distinct source files of the rows. The result is no larger than Spark's own file listing."""
    return [file for (file,) in rows.select("file").distinct().collect()]


def update_rows(
    store: TableStore,
    table: str,
    changes_df: DataFrame,
    key: str,
    columns: Sequence[str],
    deleted: str = "false",
) -> int:
    """Update `columns` in the rows that match `changes_df` on `key`, and return the number of rows written.

    A matched row is deleted instead if the SQL predicate `deleted` is true for its row in `changes_df`.
    If the changes are too large to broadcast, a Bloom filter limits the shuffle to rows that might match.
    """
    files = list_source_files(changes_df)
    if not files:
        return 0
    updates_df, size_bytes = materialize_with_size(
        changes_df.select(
            key, F.struct(*columns, *aliased_exprs(_deleted=deleted)).alias("_new")
        )
    )

    def merge_updates(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        assignments = {
            name: F.expr(f"IF(_new IS NULL, {name}, _new.{name})") for name in columns
        }
        return (
            df.join(lookup_df, key, "left")
            .where("_new._deleted IS NOT TRUE")
            .withColumns(assignments)
            .drop("_new")
        )

    def apply_changes(df: DataFrame) -> DataFrame:
        if size_bytes <= MAX_BROADCAST_BYTES:
            return merge_updates(df, F.broadcast(updates_df))
        flagged_df = with_bloom_flag(df, updates_df, [key])
        return flagged_df.where("NOT _possible").unionByName(
            merge_updates(flagged_df.where("_possible"), updates_df)
        )

    return store.rewrite(table, files, apply_changes)


def delete_groups(
    store: TableStore, table: str, keys_df: DataFrame, partitions: Partitions = None
) -> int:
    """Delete the rows that match `keys_df` on all of its columns, and return the number of rows written."""
    keys_df = materialize_lookup(keys_df, MAX_BROADCAST_BYTES)
    to_delete_df = store.read_located(table, partitions).join(
        keys_df, keys_df.columns, "left_semi"
    )
    return store.rewrite(
        table,
        list_source_files(to_delete_df),
        lambda df: df.join(keys_df, keys_df.columns, "left_anti"),
    )
