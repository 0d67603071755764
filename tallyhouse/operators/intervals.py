"""Merging of time intervals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F


def merge_intervals(
    intervals: DataFrame,
    by: str,
    start_col: str,
    end_col: str,
    max_gap: int,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``max_gap`` apart, summing ``sum_cols``.

    Intervals that start in the same time bucket of width ``max_gap`` always merge, so they are pre-aggregated. The
    window then processes at most one row per bucket, regardless of how many intervals a key has.
    """

    def aggregate_intervals(grouped: GroupedData) -> DataFrame:
        totals = [F.sum(name).alias(name) for name in sum_cols]
        return grouped.agg(
            F.min(start_col).alias(start_col), F.max(end_col).alias(end_col), *totals
        ).select(by, start_col, end_col, *sum_cols)

    buckets = aggregate_intervals(
        intervals.groupBy(by, F.floor(F.col(start_col) / max_gap))
    )
    window = Window.partitionBy(by).orderBy(start_col)
    merge_cutoff = (
        F.max(end_col).over(window.rowsBetween(Window.unboundedPreceding, -1)) + max_gap
    )
    flagged = buckets.withColumn("_opens", F.col(start_col) > merge_cutoff)
    return aggregate_intervals(
        flagged.withColumn("_run", F.count_if("_opens").over(window)).groupBy(
            by, "_run"
        )
    )
