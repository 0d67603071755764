"""Sessions stored as daily shards, with one ``date=YYYYMMDD`` partition directory per day.

Shards are pruned by directory name before Spark lists any files, so read cost does not grow with the table's history.
"""

import secrets
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources import files
from tallyhouse.sources.schemas import get_schema
from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.sources.tables import (
    partition_columns,
    read_folders,
    read_table,
    table_path,
)

_PARTITION_PREFIX = "date="


def _shard_writer(sessions: DataFrame) -> DataFrameWriter:
    # Rebalancing writes one file for a low-volume date and still splits a skewed date across many tasks.
    return sessions.hint("rebalance", "date").write.partitionBy("date")


def write_shards(sessions: DataFrame, path: str) -> None:
    """Write sessions as a new set of shards, keeping every row. The output is published atomically."""
    with files.creating(sessions.sparkSession, path) as staging_path:
        _shard_writer(sessions).parquet(staging_path)


def append_to_shards(sessions: DataFrame, path: str) -> None:
    """Append sessions to the shards for their dates without modifying existing files."""
    # A unique attempt ID prevents this write from committing task output left behind by a killed write.
    attempt_options = {"mapreduce.job.application.attempt.id": secrets.randbelow(2**31)}
    _shard_writer(sessions).options(**attempt_options).mode("append").parquet(path)


def ensure_shards(spark: SparkSession, folder: str, path: str | None = None) -> str:
    """Return the path of the sharded sessions for an input directory, writing the shards if needed.

    If the table is already partitioned by date, its own path is returned. Otherwise the shards are written to ``path``
    (a new scratch directory by default), unless it already exists from an earlier run.
    """
    source_path = table_path(folder, "sessions")
    if "date" in partition_columns(spark, source_path):
        return source_path
    path = path or new_scratch_path(spark, "shards")
    if not files.exists(spark, path):
        write_shards(read_table(spark, folder, "sessions"), path)
    return path


def list_shard_dates(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted dates that have a shard."""
    names = files.list_names(spark, path)
    return [
        name.removeprefix(_PARTITION_PREFIX)
        for name in names
        if name.startswith(_PARTITION_PREFIX)
    ]


def read_shards(
    spark: SparkSession,
    path: str,
    date_filter: Callable[[str], bool] | None = None,
    columns: Iterable[str] | None = None,
) -> DataFrame:
    """Read the shards that match ``date_filter`` (all by default) into one DataFrame with the declared schema."""
    schema = get_schema("sessions", None if columns is None else ["date", *columns])
    shard_paths = [
        f"{path}/{_PARTITION_PREFIX}{date}"
        for date in filter(date_filter, list_shard_dates(spark, path))
    ]
    return read_folders(spark, schema, shard_paths, basePath=path).select(*schema.names)


def read_shards_by_prefix(
    spark: SparkSession,
    path: str,
    prefix: str,
    suffix_range: tuple[str, str] | None = None,
    columns: Iterable[str] | None = None,
) -> DataFrame:
    """Read the shards whose date starts with ``prefix``, adding the rest of the date as ``table_suffix``.

    ``suffix_range`` restricts the suffix to an inclusive range, compared lexicographically.
    """

    def matches_date(date: str) -> bool:
        return date.startswith(prefix) and (
            suffix_range is None
            or suffix_range[0] <= date[len(prefix) :] <= suffix_range[1]
        )

    suffix = F.substr("date", F.lit(len(prefix) + 1))
    return read_shards(spark, path, matches_date, columns).withColumn(
        "table_suffix", suffix
    )
