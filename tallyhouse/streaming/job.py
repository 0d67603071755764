"""Stream incoming Parquet files into a :class:`~tallyhouse.sources.store.Store`.

These sources can be arbitrarily late, so a watermark would drop rows, and without one Spark would keep every key in
executor state indefinitely. Per-key state is therefore stored in partitioned tables alongside the job's result.
Each micro-batch commits both, together with its batch ID, so a replayed batch is detected and skipped.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.merges import MergeFunction, cached
from tallyhouse.sources import files
from tallyhouse.sources.schemas import get_schema
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import read_table, table_path


@dataclass(frozen=True)
class FileSource:
    """A landing folder for a table's incoming files."""

    path: str
    files_per_batch: int | None = None


@dataclass(frozen=True)
class StreamJob:
    """A streaming job definition: its inputs, micro-batch merge function and result reader."""

    inputs: Mapping[str, Sequence[str]]
    """The required columns of each input table."""
    merge: MergeFunction
    result: Callable[[Store], DataFrame]
    prepare: Callable[..., DataFrame] = lambda stream: stream
    """Transforms the input streams, one per table, into the single stream to merge."""
    output_mode: str = "append"

    def start(
        self,
        sources: Mapping[str, FileSource],
        store: Store,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start or resume the query. Without a ``trigger_interval`` such as ``"5 minutes"``, it stops once caught up."""
        checkpoint = f"{store.path}/_stream"
        if store.version and not files.exists(store.spark, checkpoint):
            raise FileNotFoundError(
                f"without {checkpoint}, there is no telling which files the store already holds"
            )

        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_name = f"micro-batch-{batch_id}"
            if store.has_merged(batch_name):
                # Upstream stateful operators commit their state only if the batch is evaluated.
                batch_df.write.format("noop").mode("append").save()
                return
            with cached(batch_df), store.transaction(batch_name):
                self.merge(store, batch_df)

        streams = [
            _read_file_stream(store.spark, sources[table], table, columns)
            for table, columns in self.inputs.items()
        ]
        return (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", checkpoint)
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
            .foreachBatch(merge_batch)
            .start()
        )

    def catch_up(
        self,
        spark: SparkSession,
        folder: str,
        output: str | None = None,
        batches: int = 3,
    ) -> DataFrame:
        """Merge unprocessed input files into ``output`` in up to ``batches`` micro-batches, and return the result."""
        store = Store(spark, output)
        sources = {
            table: _prepare_file_source(store, folder, table, columns, batches)
            for table, columns in self.inputs.items()
        }
        self.start(sources, store).awaitTermination()
        return self.result(store)


def _read_file_stream(
    spark: SparkSession, source: FileSource, table: str, columns: Sequence[str]
) -> DataFrame:
    # By default Spark ignores a new file that is more than a week older than the newest one it has seen.
    reader = spark.readStream.schema(get_schema(table, columns)).option(
        "maxFileAge", "36500d"
    )
    if source.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", source.files_per_batch)
    return reader.parquet(source.path)


def _prepare_file_source(
    store: Store, folder: str, table: str, columns: Sequence[str], batches: int
) -> FileSource:
    """Return a source for a table's folder. A single-file table is first copied to the store as consecutive files."""
    spark, path = store.spark, table_path(folder, table)
    if files.is_file(spark, path):
        copy_root = f"{store.path}/_feeds/{table}"
        copy_path = f"{copy_root}/version-{files.fingerprint([file[1:] for file in files.list_data_files(spark, path)])}"
        if not files.exists(spark, copy_path):
            if any(
                name.startswith("version-")
                for name in files.list_names(spark, copy_root)
            ):
                raise FileExistsError(
                    f"{store.path} holds an earlier {path}; to add rows, deliver files to a folder"
                )
            df = read_table(spark, folder, table, columns)
            with files.creating(spark, copy_path) as staging_path:
                df.write.option(
                    "maxRecordsPerFile", math.ceil(df.count() / batches)
                ).parquet(staging_path)
        path = copy_path
    file_count = len(spark.read.schema(get_schema(table)).parquet(path).inputFiles())
    return FileSource(path, max(1, math.ceil(file_count / batches)))
