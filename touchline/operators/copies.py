"""Deduplication by key, within incoming rows and against existing rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deduplicate_keep_first(
    df: DataFrame, key_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Keep the row with the lowest `order_col` per key, adding the key's row count as `copies`."""
    return _deduplicate(df, key_cols, order_col, F.min_by)


def deduplicate_keep_last(
    df: DataFrame, key_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Keep the row with the highest `order_col` per key, adding the key's row count as `copies`."""
    return _deduplicate(df, key_cols, order_col, F.max_by)


def find_existing_rows(
    existing_df: DataFrame, incoming_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return existing rows whose key is in `incoming_df`, which should be materialized and have unique keys.

    An outer or anti join from the incoming side would always shuffle the full history. With this semi join,
    Spark broadcasts the incoming keys if their files are small, so the history is only scanned.
    """
    return existing_df.join(incoming_df.select(*key_cols), list(key_cols), "left_semi")


def exclude_existing_rows(
    incoming_df: DataFrame, existing_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return incoming rows whose key is not in `existing_df`, using `find_existing_rows` as a prefilter."""
    return incoming_df.join(
        find_existing_rows(existing_df, incoming_df, key_cols),
        list(key_cols),
        "left_anti",
    )


def _deduplicate(
    df: DataFrame,
    key_cols: Sequence[str],
    order_col: str,
    agg_func: Callable[..., Column],
) -> DataFrame:
    """Deduplicate with an aggregate instead of a window, so skewed keys are reduced before the shuffle."""
    value_struct = F.struct(*(name for name in df.columns if name not in key_cols))
    deduplicated_df = df.groupBy(*key_cols).agg(
        agg_func(value_struct, order_col).alias("_row"), F.count("*").alias("copies")
    )
    return deduplicated_df.select(*key_cols, "_row.*", "copies")
