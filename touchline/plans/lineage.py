"""Truncate lineage by materializing DataFrames in the cluster's shared checkpoint directory."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, Observation, SparkSession

from touchline.errors import TouchlineError
from touchline.functions.columns import aliased_exprs
from touchline.sources.files import Folder
from touchline.sources.store import NO_SUCCESS_FILE, TableStore

MAX_BROADCAST_BYTES = 256 * 2**20

_scratch_roots: WeakKeyDictionary[SparkContext, str] = WeakKeyDictionary()
_scratch_lock = threading.Lock()
_temporary_root: ContextVar[str | None] = ContextVar("temporary_root", default=None)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path under `spark.checkpoint.dir`, kept until the application or `temporary_scratch` ends."""
    return (
        f"{_temporary_root.get() or _scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in this context on exit, so they don't accumulate in long-running jobs."""
    with Folder(spark, _scratch_root(spark)).temporary_child("block") as root:
        token = _temporary_root.set(root)
        try:
            yield
        finally:
            _temporary_root.reset(token)


def scratch_store(spark: SparkSession, prefix: str) -> TableStore:
    """Return an empty table store at a scratch path."""
    return TableStore(spark, scratch_path(spark, prefix))


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write `rows` as Parquet to a new shared directory (a scratch path by default) and read them back.

    Unlike a cache, the result survives executor loss. Unlike `checkpoint()`, it supports column
    pruning and gives the optimizer a measured size, so that it is broadcast only if it really
    is small.
    """
    spark = rows.sparkSession
    path = path or scratch_path(spark, "rows")
    rows.write.options(**NO_SUCCESS_FILE).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, /, **metric_exprs: str
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and also return SQL aggregate metrics observed in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, *aliased_exprs(**metric_exprs))
    )
    return materialized_df, observation.get


def materialize_with_size(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `rows` and also return their size in bytes as JSON, which is unaffected by compression."""
    materialized_df, metrics = materialize_with_metrics(
        rows, size="coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    )
    return materialized_df, metrics["size"]


def materialize_lookup(
    rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize the small side of a join where even a large broadcast is cheaper than shuffling the other side.

    The broadcast hint is added only if the measured JSON size is within `max_bytes`. Otherwise the
    join shuffles, and Spark can split its skewed partitions.
    """
    materialized_df, size_bytes = materialize_with_size(rows)
    return (
        materialized_df.hint("broadcast")
        if size_bytes <= max_bytes
        else materialized_df
    )


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to the temp directory."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise TouchlineError(
        "Set spark.checkpoint.dir to a folder that all executors share."
    )


def _scratch_root(spark: SparkSession) -> str:
    with _scratch_lock:
        if spark.sparkContext not in _scratch_roots:
            root = Folder(spark, shared_folder(spark)).child_until_exit("touchline")
            _scratch_roots[spark.sparkContext] = root
        return _scratch_roots[spark.sparkContext]
