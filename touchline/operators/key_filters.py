"""Bloom filters and bitmaps on join keys, used to drop rows before a shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.plans.lineage import materialize_lookup

# Maximum Bloom filter size in 64-bit words. The false positive rate is about 1% with ten million keys.
BLOOM_FILTER_WORDS = 2**21

_BITS_PER_KEY = 4


def with_bloom_flag(
    df: DataFrame,
    lookup_df: DataFrame,
    key_cols: Sequence[str],
    max_words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Add a `_possible` flag that is false only if the row's key is absent from `lookup_df`.

    Uses a blocked Bloom filter, with all bits of a key in one word. The key columns must have the same
    types on both sides.
    """
    hash_sql = f"xxhash64({', '.join(key_cols)})"
    word_index = F.expr(f"shiftrightunsigned({hash_sql}, 32) % {max_words}").alias(
        "_word"
    )
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_sql}, {6 * n}) & 63))"
        for n in range(_BITS_PER_KEY)
    )
    bloom_df = lookup_df.groupBy(word_index).agg(F.expr(f"bit_or({mask_sql}) AS _bits"))
    joined_df = df.select("*", word_index).join(F.broadcast(bloom_df), "_word", "left")
    return joined_df.select(
        *df.columns, F.expr(f"(({mask_sql}) & ~coalesce(_bits, 0)) = 0 AS _possible")
    )


def bloom_prefilter(
    df: DataFrame, lookup_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Keep rows whose key may be in `lookup_df`. An exact join must follow to remove false positives."""
    return with_bloom_flag(df, lookup_df, key_cols).where("_possible").drop("_possible")


def bitmap_semi_join(df: DataFrame, lookup_df: DataFrame, key_col: str) -> DataFrame:
    """Return exactly the rows whose integer key is in `lookup_df`.

    Keys are packed into 64-bit words, so far more of them can be broadcast than in a regular semi join.
    """
    word_index = F.shiftright(key_col, 6).alias("_word")
    mask_sql = f"shiftleft(1L, int({key_col} & 63))"
    bitmap_df = materialize_lookup(
        lookup_df.groupBy(word_index).agg(F.expr(f"bit_or({mask_sql}) AS _bits"))
    )
    return (
        df.select("*", word_index)
        .join(bitmap_df, "_word")
        .where(f"(_bits & {mask_sql}) != 0")
        .select(*df.columns)
    )
