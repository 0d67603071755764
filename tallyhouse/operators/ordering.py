"""Sorting and ranking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_with_salted_ties(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Sort globally, with ties in arbitrary order.

    A plain sort sends all rows with equal keys to one task. Breaking ties by input partition ID lets the range
    partitioner split a hot key across partitions.
    """
    return (
        df.withColumn("_origin", F.spark_partition_id())
        .orderBy(*keys, "_origin")
        .drop("_origin")
    )


def top_k_with_ties(
    df: DataFrame, order_by: Column, k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the rows with the first ``k`` distinct values of ``order_by`` per group, with their dense rank ``rk``.

    Ties share a rank, so more than ``k`` rows can qualify. Spark applies the rank limit both before and after the
    shuffle, so no single task has to process all of a large group.
    """
    rank = F.dense_rank().over(Window.partitionBy(*by).orderBy(order_by))
    return _filter_by_rank(df, rank, k)


def top_k_rows(
    df: DataFrame, order_by: Sequence[Column | str], k: int, by: Sequence[str]
) -> DataFrame:
    """Return the first ``k`` rows per group, with their row number ``rk``. Scales like :func:`top_k_with_ties`."""
    return _filter_by_rank(
        df, F.row_number().over(Window.partitionBy(*by).orderBy(*order_by)), k
    )


def _filter_by_rank(df: DataFrame, rank: Column, k: int) -> DataFrame:
    return (
        df.withColumn("rk", rank)
        .filter(F.col("rk") <= k)
        .withColumn("rk", F.col("rk").cast("long"))
    )
