"""A `foreachBatch` sink that writes to a table store with exactly-once semantics."""

import logging
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from touchline.errors import StaleCheckpointError
from touchline.plans.lineage import temporary_scratch
from touchline.sources.store import TableStore

log = logging.getLogger(__name__)

_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that applies each micro-batch in a single store transaction.

    Spark commits its checkpoint, under the store's location, only after a batch completes, so a crash in
    between replays that batch. The batch ID is committed with the batch's changes to detect replays.
    """

    name: str
    stream: DataFrame
    store: TableStore
    apply: Callable[[DataFrame], object]
    output_mode: str = "append"
    state_partitions: int | None = None
    """Number of state store partitions. Defaults to the session's shuffle partition count."""

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the query from its checkpoint with a trigger, such as `processingTime="1 minute"`."""
        with self.store.transaction():
            if self.store.mark(self._progress) is None:
                folder = f"_checkpoints/{self.name}-{uuid.uuid4().hex}"
                self.store.set_mark(self._progress, {"folder": folder, "batch": -1})
        checkpoint_path = (
            f"{self.store.location}/{self.store.mark(self._progress)['folder']}"
        )
        writer = self.stream.writeStream.outputMode(self.output_mode).foreachBatch(
            self.apply_once
        )
        with _override_shuffle_partitions(
            self.stream.sparkSession, self.state_partitions
        ):
            return writer.trigger(**trigger).start(checkpointLocation=checkpoint_path)

    def catch_up(self) -> None:
        """Resume from the checkpoint, process all available data, and stop."""
        self.start(availableNow=True).awaitTermination()

    def apply_once(self, batch: DataFrame, number: int) -> None:
        """Apply a micro-batch idempotently, using its batch ID (`number`) to detect replays."""
        progress = self.store.mark(self._progress)
        if number < progress["batch"]:
            raise StaleCheckpointError(
                f"{self.name} has stored batch {progress['batch']} but was offered {number}."
            )
        # Only append mode risks duplicates. Complete-mode batches must be rerun so that Spark updates its state.
        if number == progress["batch"] and self.output_mode == "append":
            log.info("Batch %d of %s is already stored.", number, self.name)
            return
        with temporary_scratch(self.store.spark), self.store.transaction():
            self.apply(batch)
            self.store.set_mark(self._progress, {**progress, "batch": number})

    @property
    def _progress(self) -> str:
        return f"stream:{self.name}"


@contextmanager
def _override_shuffle_partitions(
    spark: SparkSession, number: int | None
) -> Iterator[None]:
    """Temporarily override the shuffle partition count. A stream copies the session config when it starts."""
    config_key = "spark.sql.shuffle.partitions"
    with _start_lock:
        original_value = spark.conf.get(config_key)
        spark.conf.set(config_key, number or original_value)
        try:
            yield
        finally:
            spark.conf.set(config_key, original_value)
