"""Joins that handle data skew, where one key accounts for a large fraction of the rows.

:func:`salted_join` and :func:`skew_aware_join` are equivalent to ``left.join(right, on, how)`` for inner, left, semi
and anti joins on keys of the same type. Use the former for lookups on rows read directly from a table, which are cheap
to sample, and the latter for derived DataFrames, which it avoids recomputing. For many-to-many joins,
:func:`join_with_counts` and :func:`expand_copies` defer the row explosion until it can be distributed evenly.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_SAMPLE_FRACTION = 0.02

# Maximum number of keys that Spark's frequency sketch can track.
_SKETCH_LIMIT = 1_000_000

_COPIES_PER_ARRAY = 1 << 16

# Salt buckets are hash-partitioned, so several small buckets per task balance better than one per task.
_SALTS_PER_TASK = 4


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's file-based size estimate is within the session's broadcast threshold."""
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return (
        estimated_bytes
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def detect_hot_keys(df: DataFrame, keys: list[str]) -> dict[int, int]:
    """Map the ``F.hash`` of each key with more rows than an average partition to its number of salt buckets.

    Frequencies are estimates, so they may be used to partition work but must never affect results.
    """
    # There are always fewer hot keys than partitions, since each exceeds the average partition size.
    num_partitions = get_shuffle_partitions(df.sparkSession)
    sketch_args = (
        F.lit(min(size, _SKETCH_LIMIT))
        for size in (num_partitions, 1000 + 10 * num_partitions)
    )
    top_keys = F.call_function("approx_top_k", F.hash(*keys), *sketch_args)
    sample_size, top_keys = (
        df.select(keys)
        .sample(_SAMPLE_FRACTION, seed=0)
        .agg(F.count("*"), top_keys)
        .first()
    )
    rows_per_task = sample_size / num_partitions
    return {
        key_hash: math.ceil(_SALTS_PER_TASK * count / rows_per_task)
        for key_hash, count in top_keys
        if count > rows_per_task
    }


def salted_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join two DataFrames, salting each hot key in ``left`` in proportion to its row count.

    Adaptive query execution (AQE) detects skew by compressed size, so it underestimates keys made up of duplicate
    rows. This function uses row counts instead. Detection is skipped if either side is small enough to broadcast.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(right) or fits_broadcast(left):
        return left.join(right, keys, how)
    hot_keys = detect_hot_keys(left, keys)
    if not hot_keys:
        return skew_aware_join(left, right, keys, how)

    key_hash = F.hash(*keys)
    num_salts_by_hash = F.create_map(
        *(F.lit(value) for entry in hot_keys.items() for value in entry)
    )
    num_salts = F.when(key_hash.isin(*hot_keys), num_salts_by_hash[key_hash]).otherwise(
        1
    )
    # Salt by input partition ID because, unlike a random number, it is stable across task retries.
    left = left.withColumn("_salt", F.spark_partition_id() % num_salts)
    right = right.withColumn("_salt", F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return _salted_join(
        left, right, keys, how, key_hash.cast("long") + F.col("_salt")
    ).drop("_salt")


def skew_aware_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join two DataFrames with a plan that lets adaptive query execution (AQE) split skewed partitions.

    AQE does so only if both sides come directly from a shuffle and nothing downstream depends on the join's
    partitioning. That excludes joining rows to their own per-key aggregate, and consecutive joins on the same key.
    Adding the key's hash as an extra join key leaves the result unchanged but matches no existing partitioning, which
    forces a separate shuffle on each side. A side that Spark measures as small is still broadcast.
    """
    keys = [on] if isinstance(on, str) else list(on)
    return _salted_join(left, right, keys, how, F.hash(*keys))


def join_with_counts(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return an inner join's distinct rows with their count in ``copies``, aggregating duplicates before the shuffle."""
    left, right = (df.groupBy(df.columns).count() for df in (left, right))
    joined = skew_aware_join(left, right.withColumnRenamed("count", "copies"), on)
    return joined.withColumn("copies", F.col("count") * F.col("copies")).drop("count")


def expand_copies(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, distributing its copies evenly across partitions."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    copies = F.col("copies")
    chunk_id = F.col("_share")
    num_chunks = F.greatest(
        F.least(copies, F.lit(num_partitions)), F.ceil(copies / _COPIES_PER_ARRAY)
    )
    chunks = df.withColumn("_share", F.explode(F.sequence(F.lit(1), num_chunks)))
    chunks = chunks.repartitionById(
        num_partitions,
        F.pmod(F.hash(*df.columns) + chunk_id, F.lit(num_partitions)).cast("int"),
    )
    return chunks.withColumn(
        "_share", F.explode(F.sequence(chunk_id, copies, num_chunks))
    ).drop("copies", "_share")


def with_group_size(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Add the row count of each non-null key, without moving all of a key's rows to one task as a window would."""
    return skew_aware_join(df, df.groupBy(key).agg(F.count("*").alias(output_col)), key)


def _salted_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str, salt: Column
) -> DataFrame:
    return (
        left.withColumn("_lane", salt)
        .join(right.withColumn("_lane", salt), [*keys, "_lane"], how)
        .drop("_lane")
    )
