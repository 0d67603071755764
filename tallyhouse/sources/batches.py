"""Read a table's new files as a sequence of batches for an incremental job."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources import files
from tallyhouse.sources.tables import read_table_files, table_path


@contextmanager
def new_batches(
    spark: SparkSession, folder: str, table: str, arrived: str, count: int, output: str
) -> Iterator[dict[str, DataFrame]]:
    """Yield batches from the table's files that the job writing to ``output`` has not yet processed.

    If the block succeeds, the files are recorded in a checkpoint, and later runs skip them unless they change. If it
    fails, the next run retries the same files. Batch IDs are stable across retries only if no new files have arrived,
    so processing must be idempotent.
    """
    checkpoint_dir = f"{output}/_inputs/{table}"
    checkpoints = [
        name for name in files.list_names(spark, checkpoint_dir) if name[0].isdigit()
    ]
    processed_files = set(
        map(
            tuple,
            (
                files.read_json(spark, f"{checkpoint_dir}/{checkpoints[-1]}")
                if checkpoints
                else []
            ),
        )
    )
    current_files = files.list_data_files(spark, table_path(folder, table))
    new_files = [file for file in current_files if file not in processed_files]
    yield read_batches(spark, folder, table, arrived, count, new_files)
    if new_files:
        files.write_json(
            spark, f"{checkpoint_dir}/{len(checkpoints):012d}.json", current_files
        )


def read_batches(
    spark: SparkSession,
    folder: str,
    table: str,
    arrived: str,
    count: int,
    data_files: Sequence[files.DataFile] | None = None,
) -> dict[str, DataFrame]:
    """Split a table's ``data_files`` (all by default) into at most ``count`` batches of similar size.

    Batches are ranges of the ``arrived`` timestamp column, which must be non-null, and every row belongs to exactly one
    batch. Batch IDs are stable while the files are unchanged, so a restarted job can skip completed batches.
    """
    data_files = (
        files.list_data_files(spark, table_path(folder, table))
        if data_files is None
        else data_files
    )
    if not data_files:
        return {}
    df = read_table_files(spark, folder, table, data_files)
    file_path = F.col("_metadata.file_path")
    # These timestamps keep their sort order as strings. The rollup row with a null path covers all files.
    min_max_exprs = [agg_fn(arrived).cast("string") for agg_fn in (F.min, F.max)]
    quantiles = F.percentile_approx(
        arrived, [index / count for index in range(1, count + 1)], 100
    ).cast("array<string>")
    file_stats = {
        path: stats
        for path, *stats in df.rollup(file_path)
        .agg(*min_max_exprs, quantiles)
        .collect()
    }
    _, max_timestamp, quantiles = file_stats.pop(None, (None, None, None))
    upper_bounds = sorted({*quantiles[:-1], max_timestamp}) if file_stats else []

    batches = {}
    fingerprint = files.fingerprint([data_files, upper_bounds])
    for index, (lower, upper) in enumerate(zip(["", *upper_bounds], upper_bounds)):
        # Spark's Parquet reader can't push down TIMESTAMP_NTZ predicates, but it can prune whole files by path.
        paths = [
            path
            for path, (min_ts, max_ts, _) in file_stats.items()
            if min_ts <= upper and max_ts > lower
        ]
        batch_df = df.filter(
            file_path.between(min(paths), max(paths))
            & (F.col(arrived) <= F.to_timestamp_ntz(F.lit(upper)))
        )
        lower_bound_filter = F.col(arrived) > F.to_timestamp_ntz(F.lit(lower))
        batches[f"{table}-{fingerprint}-{index}"] = (
            batch_df.filter(lower_bound_filter) if lower else batch_df
        )
    return batches
