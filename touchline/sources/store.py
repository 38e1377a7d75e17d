"""A Parquet table store with atomic multi-table commits.

Spark writes every change to a new folder. A versioned JSON manifest, written last, lists the folders
that make up each table. A failed job therefore exposes no partial writes, a DataFrame keeps reading its
original snapshot, and no file is ever overwritten or deleted. Only one writer is supported at a time.
"""

import copy
import json
import math
import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.errors import ConcurrentModificationError, MissingTableError
from touchline.functions.columns import aliased_exprs
from touchline.plans.shaping import estimate_size_bytes
from touchline.sources import catalog
from touchline.sources.files import Folder, plain_path

Partitions = Collection[int] | None

WRITE_PREFIX = "write-"
# Folders are only read after their write completes, so Hadoop's _SUCCESS marker is unnecessary overhead.
NO_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

# Rows expand to roughly 20x their Parquet size while a task sorts them.
FILE_BYTES_PER_SORT = 8 * 2**20
_MAX_SCANS = 32


class TableStore:
    """Manages the tables at a location. Changes are only allowed inside `with store.transaction():`."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = Folder(spark, location).path
        self._manifests = Folder(spark, f"{self.location}/_manifests")
        self._listeners: dict[str, Callable[[], None]] = {}
        self._in_transaction = False
        manifest_files = [
            name for name in self._manifests.names() if name.endswith(".json")
        ]
        if manifest_files:
            self._manifest = json.loads(self._manifests.read_text(manifest_files[-1]))
        else:
            self._manifest = {"version": 0, "tables": {}, "marks": {}}

    def in_session(self, spark: SparkSession) -> "TableStore":
        """Return a shallow copy of the store for reading its current state from another session."""
        store_copy = copy.copy(self)
        store_copy.spark = spark
        return store_copy

    def tables(self) -> list[str]:
        """Return the sorted table names."""
        return sorted(self._manifest["tables"])

    def schema(self, name: str) -> StructType:
        """Return a table's schema, excluding audit columns."""
        audit_columns = self._table(name).get("audit_columns", ())
        return StructType(
            [
                field
                for field in self._stored_schema(name)
                if field.name not in audit_columns
            ]
        )

    def partitions(self, name: str) -> list[int]:
        """Return the sorted partition values that have been written for a table."""
        return sorted(set(self._table(name)["folders"].values()) - {None})

    def partitions_of(self, name: str, df: DataFrame) -> set[int]:
        """Return the table partitions that `df` would be written to."""
        partition_by = self._table(name)["partition_by"]
        return {
            partition
            for (partition,) in df.selectExpr(partition_by).distinct().collect()
        }

    def folders(self, name: str, partitions: Partitions = None) -> list[str]:
        """Return a table's folders, optionally pruned to those that may contain rows from `partitions`.

        If `rewrite` has replaced some of a folder's files, its remaining files are listed instead.
        """
        return [self._in_full(folder) for folder in self._listed(name, partitions)]

    def read(self, name: str, partitions: Partitions = None) -> DataFrame:
        """Read a table. `partitions` only prunes folders, so rows from other partitions may be included."""
        return self.read_folders(name, self.folders(name, partitions))

    def read_located(self, name: str, partitions: Partitions = None) -> DataFrame:
        """Read a table like `read`, adding the audit columns and each row's source `file` for `rewrite`."""
        folders = self.folders(name, partitions)
        file_col = F.col("_metadata.file_path") if folders else F.lit("")
        return self._read(folders, self._stored_schema(name)).withColumn(
            "file", file_col
        )

    def read_added(self, name: str, previous_folders: Collection[str]) -> DataFrame:
        """Read the rows written to a table since the snapshot given by `previous_folders`."""
        return self.read_folders(
            name, sorted(set(self.folders(name)) - set(previous_folders))
        )

    def read_folders(self, name: str, folders: Collection[str]) -> DataFrame:
        """Read the given folders using the table's schema."""
        return self._read(folders, self.schema(name))

    def mark(self, key: str) -> Any:
        """Return the mark for `key`, or None if it is not set.

        A mark is a small JSON metadata value, such as a checkpoint, that a job commits with its changes.
        """
        return self._manifest["marks"].get(key)

    def after_commit(self, key: str, listener: Callable[[], None] | None) -> None:
        """Register a post-commit listener, replacing any with the same key. Pass None to unregister it."""
        self._listeners.pop(key, None)
        if listener:
            self._listeners[key] = listener

    @contextmanager
    def transaction(self, deferred: bool = False) -> Iterator[None]:
        """Commit the block's changes atomically on exit, or roll them back if it raises.

        Reads inside the block see its uncommitted changes. Nested blocks join the outer transaction.
        Changes from a `deferred` block are visible only to this instance until the next commit publishes them.
        """
        if self._in_transaction:
            yield
            return
        previous_manifest = copy.deepcopy(self._manifest)
        self._in_transaction = True
        try:
            yield
            if deferred or self._manifest == previous_manifest:
                return
            self._publish()
        except BaseException:
            self._manifest = previous_manifest
            raise
        finally:
            self._in_transaction = False
        catalog.refresh_base_views(
            self,
            [
                name
                for name in self.tables()
                if self._table(name) != previous_manifest["tables"].get(name)
            ],
        )
        for listener in list(self._listeners.values()):
            listener()

    def create(
        self,
        name: str,
        schema: StructType,
        partition_by: str | None = None,
        sort_by: Sequence[str] = (),
        audit_columns: StructType | None = None,
    ) -> None:
        """Create an empty table if it does not exist.

        `partition_by` is a low-cardinality integer SQL expression. Each file of a partitioned table holds
        one sorted range of the `sort_by` columns, so filters on them, and changes to the matching rows, skip
        most files. `audit_columns` are stored with the rows but only returned by `read_located`.
        """
        audit_schema = audit_columns or StructType()
        layout = {
            "partition_by": partition_by,
            "sort_by": list(sort_by),
            "audit_columns": audit_schema.names,
        }
        table_metadata = {
            "schema": StructType([*schema, *audit_schema]).json(),
            **layout,
            "folders": {},
        }
        self._draft()["tables"].setdefault(name, table_metadata)

    def drop(self, name: str) -> None:
        """Drop a table if it exists, without deleting its data files."""
        self._draft()["tables"].pop(name, None)

    def set_mark(self, key: str, value: Any) -> None:
        """Set a mark, or remove it if `value` is None."""
        marks = self._draft()["marks"]
        marks.pop(key, None)
        if value is not None:
            marks[key] = value

    def clear_marks(self) -> None:
        """Remove all marks."""
        self._draft()["marks"].clear()

    def link(self, name: str, path: str) -> None:
        """Register existing Parquet files with a table without copying them. They are never modified."""
        self._draft()["tables"][name]["folders"][Folder(self.spark, path).path] = None

    def append(self, name: str, df: DataFrame) -> int:
        """Append `df` to a table and return the number of rows written.

        A missing table is created with the schema of `df`. Columns are matched by name, and extra
        columns are dropped.
        """
        self.create(name, df.schema)
        return self._add(name, df, arranged=False)

    def append_missing(
        self, name: str, df: DataFrame, key_columns: Sequence[str]
    ) -> int:
        """Append only the rows whose key is not already in the table, making reruns idempotent."""
        self.create(name, df.schema)
        return self.append(
            name, df.join(self.read(name), list(key_columns), "left_anti")
        )

    def replace(
        self,
        name: str,
        df: DataFrame,
        partitions: Partitions = None,
        arranged: bool = False,
    ) -> int:
        """Replace the rows returned by `read(name, partitions)` with `df`.

        Set `arranged` to skip the shuffle when `df` is already partitioned for the output file layout.
        """
        self.create(name, df.schema)
        for folder in self._listed(name, partitions):
            del self._table(name)["folders"][folder]
        return self._add(name, df, arranged)

    def rewrite(
        self,
        name: str,
        files: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
    ) -> int:
        """Rewrite the files with `transform` applied, without a shuffle. Return the number of rows written.

        Unpartitioned files, such as linked ones, stay unpartitioned. Their rows stream from the old files to
        the new ones, whereas partitioning them would make every task buffer and sort its entire input.
        """
        replaced_files = set(map(plain_path, files))
        if not replaced_files:
            return 0
        path_prefixes = {
            file[:end]
            for file in replaced_files
            for end, char in enumerate(f"{file}/")
            if char == "/"
        }
        folders = self._draft()["tables"][name]["folders"]
        unpartitioned_files = set()
        for folder in [
            folder for folder in folders if self._in_full(folder) in path_prefixes
        ]:
            folder_files = set(
                map(
                    plain_path,
                    self.read_folders(name, [self._in_full(folder)]).inputFiles(),
                )
            )
            partition = folders.pop(folder)
            folders.update(
                {
                    file.removeprefix(f"{self.location}/"): partition
                    for file in sorted(folder_files - replaced_files)
                }
            )
            if partition is None:
                unpartitioned_files |= folder_files & replaced_files
        schema, row_count = self._stored_schema(name), 0
        if unpartitioned_files:
            row_count += self._add(
                name,
                transform(self._read(sorted(unpartitioned_files), schema)),
                arranged=True,
                partitioned=False,
            )
        if partitioned_files := sorted(replaced_files - unpartitioned_files):
            row_count += self._add(
                name,
                transform(self._read_for_sorting(partitioned_files, schema)),
                arranged=True,
            )
        return row_count

    def _add(
        self, name: str, df: DataFrame, arranged: bool, partitioned: bool = True
    ) -> int:
        table_metadata = self._table(name)
        folder = f"{name}/{WRITE_PREFIX}{uuid.uuid4().hex}"
        layout = (
            table_metadata if partitioned else {**table_metadata, "partition_by": None}
        )
        row_count, partitions = _write_data_files(
            df.to(self._stored_schema(name)),
            f"{self.location}/{folder}",
            layout,
            arranged,
        )
        table_metadata["folders"].update(
            {
                folder if part is None else f"{folder}/part={part}": part
                for part in partitions
            }
        )
        return row_count

    def _read(self, folders: Collection[str], schema: StructType) -> DataFrame:
        if not folders:
            null_columns = {
                field.name: f"CAST(NULL AS {field.dataType.simpleString()})"
                for field in schema
            }
            return (
                self.spark.range(0)
                .select(*aliased_exprs(**null_columns))
                .where("false")
            )
        return self.spark.read.schema(schema).parquet(*folders)

    def _read_for_sorting(self, files: Sequence[str], schema: StructType) -> DataFrame:
        """Read the files, splitting large inputs into several scans to keep sort tasks small.

        Spark spreads every scan over all cores, so more scans mean smaller tasks.
        """
        df = self._read(files, schema)
        num_scans = math.ceil(
            estimate_size_bytes(df)
            / FILE_BYTES_PER_SORT
            / self.spark.sparkContext.defaultParallelism
        )
        if num_scans <= 1:
            return df
        files_per_scan = math.ceil(len(files) / min(num_scans, _MAX_SCANS))
        return reduce(
            DataFrame.union,
            (
                self._read(files[i : i + files_per_scan], schema)
                for i in range(0, len(files), files_per_scan)
            ),
        )

    def _in_full(self, folder: str) -> str:
        return folder if ":/" in folder else f"{self.location}/{folder}"

    def _table(self, name: str) -> dict:
        if name not in self._manifest["tables"]:
            raise MissingTableError(f"There is no table {name} at {self.location}.")
        return self._manifest["tables"][name]

    def _listed(self, name: str, partitions: Partitions) -> list[str]:
        """Return folder paths as recorded in the manifest.

        Linked paths are absolute. Managed paths are relative so that the store can be moved.
        """
        folders = self._table(name)["folders"]
        return [
            folder
            for folder, part in folders.items()
            if partitions is None or part is None or part in partitions
        ]

    def _stored_schema(self, name: str) -> StructType:
        return StructType.fromJson(json.loads(self._table(name)["schema"])).toNullable()

    def _draft(self) -> dict:
        if not self._in_transaction:
            raise RuntimeError(
                "A table store can only be changed inside a transaction."
            )
        return self._manifest

    def _publish(self) -> None:
        self._manifest["version"] += 1
        name = f"{self._manifest['version']:012d}.json"
        if not self._manifests.create_text(name, json.dumps(self._manifest, indent=1)):
            raise ConcurrentModificationError(
                f"Another job has changed {self.location}; open it again and retry."
            )


def _write_data_files(
    df: DataFrame, folder: str, layout: dict, arranged: bool
) -> tuple[int, list[int | None]]:
    """Write evenly sized files and return the row count and the partitions written (None means unpartitioned).

    Range partitioning and rebalancing both coalesce small partitions and split large ones, so a skewed year
    is written by many tasks. Rows read from the table's own files are already `arranged` and skip the shuffle.
    """
    observation = Observation()
    if layout["partition_by"] is None:
        output_df = (df if arranged else df.hint("rebalance")).observe(
            observation, *aliased_exprs(rows="count(*)")
        )
        output_df.write.options(**NO_SUCCESS_FILE).parquet(folder)
        return observation.get["rows"], [None] if observation.get["rows"] else []
    df = df.withColumn("part", F.expr(layout["partition_by"]))
    sort_columns = ["part", *layout["sort_by"]]
    if not arranged:
        df = (
            df.repartitionByRange(*sort_columns)
            if layout["sort_by"]
            else df.hint("rebalance", "part")
        )
    output_df = df.observe(
        observation, *aliased_exprs(rows="count(*)", parts="collect_set(part)")
    ).sortWithinPartitions(*sort_columns)
    output_df.write.options(**NO_SUCCESS_FILE).partitionBy("part").parquet(folder)
    return observation.get["rows"], sorted(observation.get["parts"])
