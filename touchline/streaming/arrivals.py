"""Read incoming files as a stream, and replay stored tables as file streams."""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.operators.slicing import compute_slice_bounds
from touchline.plans.concurrency import run_concurrently
from touchline.plans.shaping import repartition_if_small
from touchline.sources.files import Folder


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories, oldest first."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(folder)


def replay_as_stream(
    df: DataFrame, order_col: str, folder: str, num_slices: int
) -> Iterator[DataFrame]:
    """Replay a table into a new directory in consecutive slices of `order_col`, for a backfill.

    Yields the file stream after each slice is delivered, and at least once. Slices are staged
    concurrently, each with its own filter so that no task has to buffer and sort its rows.
    Each is then moved into place atomically, so no micro-batch sees a partial slice.
    """
    spark = df.sparkSession
    bounds = compute_slice_bounds(df, order_col, num_slices)

    def write_slice(index: int) -> None:
        in_bounds = F.col(order_col).between(*bounds[index])
        slice_df = repartition_if_small(df).where(
            in_bounds if index else in_bounds | F.isnull(order_col)
        )
        slice_df.write.parquet(f"{folder}/waiting/{index}")

    run_concurrently(
        spark, {str(index): partial(write_slice, index) for index in range(len(bounds))}
    )
    replay_dir = Folder(spark, folder)
    replay_dir.make_child("arrived")
    stream = read_file_stream(spark, f"{folder}/arrived", df.schema)
    for index in range(max(len(bounds), 1)):
        if bounds and not replay_dir.rename(f"waiting/{index}", f"arrived/{index}"):
            raise OSError(f"Slice {index} could not be moved into {folder}/arrived.")
        yield stream
