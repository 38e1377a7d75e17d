"""Query plan tuning and size estimation for jobs dominated by text parsing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MIN_BYTES_PER_SPLIT = 4 * 2**20
_MIN_BYTES_PER_TASK = 128 * 2**10


def filter_without_pushdown(df: DataFrame, condition: str) -> DataFrame:
    """Filter rows without predicate pushdown, for conditions on columns that are expensive to compute.

    Catalyst pushes a filter down by inlining its column expressions, so every value would be parsed
    twice. It also infers constraints from the filter, and their number doubles with each column that is
    later renamed. Filtering with a generator avoids both.
    """
    return df.withColumn(
        "_kept", F.expr(f"explode(IF({condition}, array(true), NULL))")
    ).drop("_kept")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input that is so small that Spark would read it on fewer than half of the cores.

    Compressed text takes seconds per megabyte to parse, far longer than to shuffle. Larger inputs
    are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    num_partitions = min(parallelism, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < parallelism * _MIN_BYTES_PER_SPLIT / 2
        else df
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate (the total file size for a plain scan) without running a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
