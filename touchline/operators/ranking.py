"""Ranks, leaderboards and row numbers without sorting a large group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import aliased_exprs
from touchline.plans.lineage import materialize


def with_ranks(
    df: DataFrame,
    partition_cols: Sequence[str],
    rank_specs: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Add ranks within groups, in descending order with nulls first. Ties share a rank and leave gaps.

    `rank_specs` maps each new column to its sort columns. One division may hold most teams, so the
    window runs over the few distinct scores and their counts, and the ranks are joined back.
    """
    group_cols = list(
        dict.fromkeys(
            [
                *partition_cols,
                *(col for score_cols in rank_specs.values() for col in score_cols),
            ]
        )
    )

    def build_rank_expr(score_cols: Sequence[str]) -> Column:
        rank_window = Window.partitionBy(*partition_cols).orderBy(
            *map(F.desc_nulls_first, score_cols)
        )
        ties_window = rank_window.rangeBetween(Window.currentRow, Window.currentRow)
        return F.sum("count").over(rank_window) - F.sum("count").over(ties_window) + 1

    # A struct join key makes the join null-safe. It also stops Catalyst from pushing null filters
    # into only one of the two uses of `df`, so both can reuse the same upstream shuffle.
    join_key = F.struct(*group_cols).alias("_scores")
    ranks_df = (
        df.groupBy(*group_cols)
        .count()
        .select(
            join_key,
            *(build_rank_expr(cols).alias(name) for name, cols in rank_specs.items())
        )
    )
    return df.select("*", join_key).join(ranks_df, "_scores").drop("_scores")


def leaderboard(df: DataFrame, size: int, *order_cols: Column | str) -> DataFrame:
    """Return the top `size` rows with their `position`. Each task emits only its local top rows."""
    top_df = df.orderBy(*order_cols).limit(size)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_cols)).alias("position"), "*"
    )


def with_row_numbers(df: DataFrame, order_col: str, output_col: str) -> DataFrame:
    """Add 1-based row numbers ordered by a unique column, using per-partition IDs plus partition offsets."""
    partitioned_df = materialize(
        df.repartitionByRange(order_col)
        .sortWithinPartitions(order_col)
        .select(
            "*",
            *aliased_exprs(
                _range="spark_partition_id()", _serial="monotonically_increasing_id()"
            )
        )
    )
    # One row per range partition, so both the window and the broadcast are bounded.
    partition_stats_df = partitioned_df.groupBy("_range").agg(
        *aliased_exprs(size="count(*)", last="max(_serial)")
    )
    offset = F.sum("size").over(Window.orderBy("_range")) - F.col("last")
    offsets_df = F.broadcast(
        partition_stats_df.select("_range", offset.alias("_shift"))
    )
    return partitioned_df.join(offsets_df, "_range").select(
        *df.columns, F.expr("_serial + _shift").alias(output_col)
    )
