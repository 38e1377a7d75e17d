"""Helpers for running this package's Python code in Spark tasks on size-limited Arrow batches."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from touchline.llm.arrays import split_by_weight
from touchline.plans.lineage import shared_folder
from touchline.plans.shaping import repartition_if_small
from touchline.sources.files import Folder

BYTES_PER_BATCH = 2 * 2**20
ROWS_PER_BATCH = 2000

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_contexts_with_package: WeakSet[SparkContext] = WeakSet()
_package_upload_lock = threading.Lock()


def sanitise_text(text: Column | str) -> Column:
    """Prepare text for the operators by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and the full sanitised `text` to avoid name collisions with an operator's columns."""
    return repartition_if_small(docs.select("doc_id", "text")).withColumn(
        "text", sanitise_text("text")
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, for stages with small but compute-intensive rows."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def map_text_batches(
    text: Column | str, func: Callable[[pa.Array], Iterable], return_type: str
) -> Column:
    """Apply `func` as an Arrow UDF. It receives a few megabytes of complete texts and returns one value per text."""
    ship_package(SparkSession.active())
    value_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_batch(texts: pa.Array) -> pa.Array:
        chunks = [
            pa.array(func(texts[chunk_slice]), value_type)
            for chunk_slice in chunk_slices(texts)
        ]
        return pa.chunked_array(chunks, value_type).combine_chunks()

    return F.arrow_udf(process_batch, return_type)(sanitise_text(text))


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple]],
    schema: str,
    estimate_row_bytes: Callable[[tuple], int] = lambda row: 0,
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches and return the resulting rows.

    Pass `estimate_row_bytes` to limit the output batch size when rows can be large.
    """
    ship_package(df.sparkSession)
    row_type = to_arrow_type(DataType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for row in func(batches):
            buffer.append(row)
            buffer_bytes += estimate_row_bytes(row)
            if len(buffer) >= ROWS_PER_BATCH or buffer_bytes >= BYTES_PER_BATCH:
                yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))
                buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))

    return df.mapInArrow(process_partition, schema)


def iter_rows(
    batches: Iterable[pa.RecordBatch], chunk_size: int = 256
) -> Iterator[tuple]:
    """Yield rows from Arrow batches as Python tuples, converting `chunk_size` rows at a time."""
    for batch in batches:
        for offset in range(0, batch.num_rows, chunk_size):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(offset, chunk_size).columns
                ),
                strict=True,
            )


def chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices covering a few megabytes of text each. An oversized text gets its own slice."""
    yield from split_by_weight(pc.binary_length(texts).to_numpy(), BYTES_PER_BATCH)
    # Workers are reused across tasks, and Arrow's allocator would otherwise retain the freed memory.
    pa.default_memory_pool().release_unused()


def ship_package(spark: SparkSession) -> None:
    """Make the library importable on all current and future executors, once per application."""
    with _package_upload_lock:
        if spark.sparkContext in _contexts_with_package or not _PACKAGE_DIR.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    source.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    source.read_bytes(),
                )
        folder = Folder(
            spark, Folder(spark, shared_folder(spark)).child_until_exit("code")
        )
        folder.create_file("touchline-sources.zip", zip_buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.path}/touchline-sources.zip")
        _contexts_with_package.add(spark.sparkContext)
