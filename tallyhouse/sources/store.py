"""Partitioned Parquet tables that incremental jobs update atomically, one batch at a time.

Overwriting partitions in place would expose partially merged batches to readers, and a crash would lose existing rows.
Instead, each batch writes its changed partitions to new directories and then commits a small versioned manifest that
lists the current ones. The manifest rename is the commit point. A store supports only one writer at a time.
"""

import copy
import uuid
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.sources import files
from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.sources.tables import read_folders

_PARTITION_COLUMN = "part"

MAX_TRACKED_BATCHES = 1000
"""Number of recent batch IDs retained in the manifest."""

MAX_FOLDERS_PER_PARTITION = 32
"""A partition is compacted when an append takes it above this number of directories."""


def id_range_partition(column: str, range_size: int = 2**16) -> str:
    """Return a ``partition_by`` expression that range-partitions sequential IDs, so old partitions stop growing.

    It works best when ``range_size`` is at least the number of new IDs in a typical batch.
    """
    return f"{column} DIV {range_size}"


@dataclass(frozen=True)
class StoredTable:
    """The definition of a table in a :class:`Store`."""

    name: str
    schema: str
    """The schema as a DDL string."""
    key: tuple[str, ...]
    """The primary key columns. All versions of a row must belong to the same partition."""
    partition_by: str
    """A SQL expression for a short, non-null, low-cardinality partition value, such as a month or an ID range."""

    @property
    def partition(self) -> Column:
        """A row's partition value, as a string column."""
        return F.expr(self.partition_by).cast("string")

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the sorted, distinct partition values in ``df``."""
        return sorted(
            partition for (partition,) in df.select(self.partition).distinct().collect()
        )


class AppendResult(NamedTuple):
    """The rows and partitions written by :meth:`Store.append`."""

    rows: DataFrame
    partitions: list[str]


class Store:
    """A set of tables under one directory (a new scratch directory by default) that are committed together."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = (path or new_scratch_path(spark, "store")).rstrip("/")
        self._in_transaction = False
        self._manifest = {"version": 0, "batches": [], "tables": {}}
        manifest_files = [
            name
            for name in files.list_names(spark, f"{self.path}/_manifests")
            if name[0].isdigit()
        ]
        if manifest_files:
            self._manifest = files.read_json(
                spark, f"{self.path}/_manifests/{manifest_files[-1]}"
            )

    @property
    def version(self) -> int:
        """The number of committed transactions."""
        return self._manifest["version"]

    def has_merged(self, batch_id: str) -> bool:
        """Return whether a recent transaction committed this batch ID."""
        return batch_id in self._manifest["batches"]

    @contextmanager
    def transaction(self, batch_id: str) -> Iterator[None]:
        """Commit all changes made inside the block atomically, or roll them back if it raises."""
        previous_manifest = copy.deepcopy(self._manifest)
        self._in_transaction = True
        try:
            yield
            self._manifest["version"] += 1
            self._manifest["batches"] = [*self._manifest["batches"], batch_id][
                -MAX_TRACKED_BATCHES:
            ]
            files.write_json(
                self.spark,
                f"{self.path}/_manifests/{self.version:012d}.json",
                self._manifest,
            )
        except BaseException:
            self._manifest = previous_manifest
            raise
        finally:
            self._in_transaction = False

    def partitions(self, table: StoredTable) -> list[str]:
        """Return the sorted values of the table's non-empty partitions."""
        return sorted(self._folders(table))

    def read(
        self, table: StoredTable, partitions: Iterable[str] | None = None
    ) -> DataFrame:
        """Read a snapshot of the table or of the given partitions. Later writes don't affect the result."""
        partition_dirs = self._folders(table)
        selected = partition_dirs if partitions is None else partitions
        return self._read_folders(
            table,
            [
                folder
                for partition in selected
                for folder in partition_dirs.get(partition, [])
            ],
        )

    def append(self, table: StoredTable, df: DataFrame) -> AppendResult:
        """Append rows and return them as read back from storage, so that reusing them avoids recomputation."""
        partition_dirs = self._folders(table)
        new_dirs = self._write(table, df)
        for partition, folder in new_dirs.items():
            partition_dirs.setdefault(partition, []).append(folder)
        if to_compact := [
            partition
            for partition in new_dirs
            if len(partition_dirs[partition]) > MAX_FOLDERS_PER_PARTITION
        ]:
            self.replace(table, to_compact, self.read(table, to_compact))
        return AppendResult(
            self._read_folders(table, new_dirs.values()), list(new_dirs)
        )

    def replace(
        self, table: StoredTable, partitions: Collection[str], df: DataFrame
    ) -> None:
        """Overwrite the given partitions with ``df``. Every row must belong to one of them."""
        new_dirs = self._write(table, df)
        if unexpected := new_dirs.keys() - partitions:
            raise ValueError(
                f"rows for {table.name} fall in partitions that are not being replaced: {sorted(unexpected)}"
            )
        partition_dirs = self._folders(table)
        for partition in partitions:
            partition_dirs.pop(partition, None)
        partition_dirs.update(
            {partition: [folder] for partition, folder in new_dirs.items()}
        )

    def superseded_folders(self, table: StoredTable) -> list[str]:
        """List directories this version doesn't reference. Delete them only while no writer or older reader is active."""
        referenced_dirs = {
            folder for folders in self._folders(table).values() for folder in folders
        }
        write_ids = files.list_names(self.spark, f"{self.path}/{table.name}")
        all_dirs = [
            folder
            for write_id in write_ids
            for folder in self._written(f"{table.name}/{write_id}").values()
        ]
        return [
            f"{self.path}/{folder}"
            for folder in all_dirs
            if folder not in referenced_dirs
        ]

    def _folders(self, table: StoredTable) -> dict[str, list[str]]:
        metadata = self._manifest["tables"].setdefault(
            table.name, {"partition_by": table.partition_by, "folders": {}}
        )
        if metadata["partition_by"] != table.partition_by:
            raise ValueError(
                f"{table.name} is stored by {metadata['partition_by']}; a new layout needs a new store"
            )
        return metadata["folders"]

    def _write(self, table: StoredTable, df: DataFrame) -> dict[str, str]:
        """Write ``df`` under a new directory and return a mapping of partition value to partition directory."""
        if not self._in_transaction:
            raise RuntimeError("a store changes only inside a transaction")
        folder = f"{table.name}/{uuid.uuid4().hex}"
        typed_df = df.to(StructType.fromDDL(table.schema)).withColumn(
            _PARTITION_COLUMN, table.partition
        )
        typed_df.hint("rebalance", _PARTITION_COLUMN).write.partitionBy(
            _PARTITION_COLUMN
        ).parquet(f"{self.path}/{folder}")
        return self._written(folder)

    def _written(self, folder: str) -> dict[str, str]:
        names = files.list_names(self.spark, f"{self.path}/{folder}")
        return {
            name.partition("=")[2]: f"{folder}/{name}"
            for name in names
            if name.startswith(f"{_PARTITION_COLUMN}=")
        }

    def _read_folders(self, table: StoredTable, folders: Iterable[str]) -> DataFrame:
        return read_folders(
            self.spark, table.schema, [f"{self.path}/{folder}" for folder in folders]
        )
