"""Split rows into contiguous, size-balanced shards using a global running total of bytes."""

import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.columns import PassthroughColumns
from tallyhouse.sources import files
from tallyhouse.sources.scratch import materialize

RECORD_HEADER_BYTES = 8


def record_size(text: Column | str = "text") -> Column:
    """Return a document's size in a shard, in bytes: its UTF-8 text length (0 for null) plus a fixed header."""
    return F.zeroifnull(F.octet_length(text)).cast("long") + RECORD_HEADER_BYTES


def assign_shards(
    df: DataFrame,
    num_shards: int,
    size: Column,
    order: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its gapless zero-based index in the shard. Shards follow ``order``.

    The cumulative size is split into equal ranges and each row is assigned to the range containing its midpoint, so no
    shard deviates from the target size by more than the largest row. A single range shuffle sorts the rows; only the
    per-partition totals are collected to the driver, to compute each partition's starting offsets.

    Nulls sort first. Tied rows, including duplicates, get distinct slots in an unspecified order and may span shards.
    A null or negative size counts as 0. Some shards may be empty if there are few or very large rows, and empty input
    returns no rows. Other columns are passed through, but existing ``shard`` and ``slot`` columns are overwritten.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    spark = df.sparkSession
    passthrough = PassthroughColumns(df.columns)
    # Salt the sort key with the input partition ID so that a large group of tied rows can span several ranges.
    sort_key = F.struct(
        F.struct(*order).alias("order"), F.spark_partition_id().alias("origin")
    )
    df = df.select(
        *passthrough.hidden(),
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
        sort_key.alias("place")
    )
    sorted_df = (
        df.repartitionByRange("place").sortWithinPartitions("place").drop("place")
    )
    sorted_df = materialize(
        sorted_df.withColumns(
            {"part": F.spark_partition_id(), "local": _partition_offsets("size")}
        )
    )

    totals = sorted(
        sorted_df.groupBy("part")
        .agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
        .collect()
    )
    byte_starts = list(
        itertools.accumulate((total.bytes for total in totals), initial=0)
    )
    row_starts = itertools.accumulate((total.rows for total in totals), initial=0)
    partition_starts = list(
        zip((total.part for total in totals), byte_starts, row_starts)
    )
    partition_starts = spark.createDataFrame(
        partition_starts, "part int, byte_start long, row_start long"
    )

    doubled_midpoint = (
        2 * (F.col("byte_start") + F.col("local.bytes")) + F.col("size")
    ).cast("decimal(20,0)")
    target_shard = F.call_function(
        "div", doubled_midpoint * num_shards, F.lit(max(2 * byte_starts[-1], 1))
    )
    # Both broadcast tables are small: one row per partition and one row per shard, respectively.
    sharded_df = sorted_df.join(F.broadcast(partition_starts), "part").withColumns(
        {
            "shard": F.least(target_shard, F.lit(num_shards - 1)).cast("int"),
            "rank": F.col("row_start") + F.col("local.rows"),
        }
    )
    shard_starts = sharded_df.groupBy("shard").agg(F.min("rank").alias("first_rank"))
    result_df = sharded_df.join(F.broadcast(shard_starts), "shard").withColumn(
        "slot", F.col("rank") - F.col("first_rank")
    )
    return passthrough.restore(result_df, "shard", "slot")


def write_shards(docs: DataFrame, folder: str, num_shards: int) -> None:
    """Write documents to a new folder as Parquet, partitioned into ``shard=0``, ``shard=1``, and so on.

    A large shard is written by several tasks, so readers that need ``doc_id`` order must sort by ``slot``.
    """
    with files.creating(docs.sparkSession, folder) as staging_path:
        assign_shards(docs, num_shards, record_size()).write.partitionBy(
            "shard"
        ).parquet(staging_path)


def _partition_offsets(size_col: str) -> Column:
    """Count the ``bytes`` and ``rows`` before each row in its partition, avoiding a window function's extra shuffle."""

    @F.arrow_udf("bytes long, rows long")
    def running_totals(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        total_bytes = total_rows = 0
        for batch in batches:
            sizes = batch.to_numpy()
            offsets = [
                total_bytes + np.cumsum(sizes) - sizes,
                total_rows + np.arange(len(sizes)),
            ]
            yield pa.StructArray.from_arrays(offsets, ["bytes", "rows"])
            total_bytes = total_bytes + sizes.sum()
            total_rows = total_rows + len(sizes)

    return running_totals.asNondeterministic()(size_col)
