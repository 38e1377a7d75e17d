"""Lookup joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.tasks import get_shuffle_partitions
from touchline.operators.key_filters import BLOOM_FILTER_WORDS, with_bloom_flag
from touchline.plans.lineage import (
    materialize_lookup,
    materialize,
    materialize_with_size,
)

MAX_BROADCAST_BYTES = 32 * 2**20


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize the rows and add a broadcast hint if their measured size is within the threshold."""
    return materialize_lookup(rows, MAX_BROADCAST_BYTES)


def salt(rows: DataFrame, *salt_cols: str) -> Column:
    """Return a deterministic salt that distributes the rows of one key across all shuffle partitions."""
    return F.pmod(
        F.xxhash64(*salt_cols), F.lit(get_shuffle_partitions(rows.sparkSession))
    )


def salted_lookup_join(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], *salt_cols: str
) -> DataFrame:
    """Left-join a lookup table with unique keys, replicating each lookup row only for the salts its key uses.

    `rows` is read twice, so it should be materialized.
    """
    salted_rows = rows.withColumn("_salt", salt(rows, *salt_cols))
    salted_lookup = salted_rows.select(*key, "_salt").distinct().join(lookup, list(key))
    return salted_rows.join(salted_lookup, [*key, "_salt"], "left").drop("_salt")


def sparse_lookup_join(
    rows: DataFrame, lookup: DataFrame, key: str, *salt_cols: str, also: str = "false"
) -> DataFrame:
    """Join a lookup table with unique keys when few rows match. Unmatched rows are kept if they satisfy `also`.

    The lookup table is broadcast if its measured size allows. Otherwise a Bloom filter on its keys removes most
    rows before the shuffle, and the rest are salted. In both cases, `rows` is read once.
    """
    materialized_lookup, size_bytes = materialize_with_size(lookup)
    flagged_lookup = materialized_lookup.withColumn("_found", F.lit(True))
    if size_bytes <= MAX_BROADCAST_BYTES:
        joined = rows.join(F.broadcast(flagged_lookup), key, "left")
    else:
        candidates = (
            _with_bloom_filter_flag(rows, materialized_lookup, key)
            .where(f"_possible OR {also}")
            .drop("_possible")
        )
        joined = salted_lookup_join(
            materialize(candidates), flagged_lookup, [key], *salt_cols
        )
    return joined.where(f"_found OR {also}").drop("_found")


def anti_join(rows: DataFrame, exclusions: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is not in `exclusions`. `rows` may be read twice, so it should be materialized.

    If the excluded keys are too large to broadcast, only rows that a Bloom filter flags as possible matches are shuffled.
    """
    excluded_keys, size_bytes = materialize_with_size(exclusions.select(key).distinct())
    if size_bytes <= MAX_BROADCAST_BYTES:
        return rows.join(F.broadcast(excluded_keys), key, "left_anti")
    flagged_rows = _with_bloom_filter_flag(rows, excluded_keys, key)
    false_positives = flagged_rows.where("_possible").join(
        excluded_keys, key, "left_anti"
    )
    return (
        flagged_rows.where("NOT _possible")
        .unionByName(false_positives)
        .drop("_possible")
    )


def _with_bloom_filter_flag(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    return with_bloom_flag(rows, lookup, [key], BLOOM_FILTER_WORDS)
