"""Skew-resistant window functions (running totals, lag and lead) for groups of any size.

A plain window processes each group in a single task, which fails when one customer or visitor accounts for a third of
the table, or when the whole table is one group. This module range-partitions the rows into balanced blocks by sort
order, regardless of group boundaries. Windows run within each block, and a few summary rows carry values across
block boundaries.

Use a plain window when group size is already bounded by the calendar, such as one row per location and day.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import add_known
from tallyhouse.sources.scratch import materialize


@dataclass(frozen=True)
class WindowMeasure:
    """Defines one output column of :func:`with_window_measures`. Create it with the factory functions below."""

    in_block: Callable[[WindowSpec], Column]
    """Computes the partial result within the row's own block."""
    summary: Callable[[Column], Column]
    """Aggregates a group's rows in one block, given their sort key."""
    carried: Callable[[Column, WindowSpec], Column]
    """Computes a block's carryover from the summaries of the group's other blocks."""
    combine: Callable[[Column, Column], Column]
    """Merges the partial result and the carryover into the final value."""


def running_sum(value: Column) -> WindowMeasure:
    """Compute the cumulative sum through the current row; null until the first non-null value."""
    return WindowMeasure(
        in_block=lambda window: F.sum(value).over(_cumulative_frame(window)),
        summary=lambda sort_key: F.sum(value),
        carried=lambda summary, window: F.sum(summary).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        combine=add_known,
    )


def running_max(value: Column) -> WindowMeasure:
    """Compute the cumulative maximum through the current row; null until the first non-null value."""
    return WindowMeasure(
        in_block=lambda window: F.max(value).over(_cumulative_frame(window)),
        summary=lambda sort_key: F.max(value),
        carried=lambda summary, window: F.max(summary).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        combine=F.greatest,
    )


def row_position() -> WindowMeasure:
    """Compute the 1-based row number within the group."""
    return running_sum(F.lit(1))


def group_sum(value: Column) -> WindowMeasure:
    """Compute the sum over the whole group."""
    return WindowMeasure(
        in_block=lambda window: F.sum(value).over(_unbounded_frame(window)),
        summary=lambda sort_key: F.sum(value),
        carried=lambda summary, window: F.sum(summary).over(_unbounded_frame(window)),
        combine=lambda partial, carryover: F.coalesce(carryover, partial),
    )


def first(value: Column) -> WindowMeasure:
    """Take the value from the group's first row."""
    wrapped = _wrap_nullable(value)
    return WindowMeasure(
        in_block=lambda window: F.first(wrapped).over(_cumulative_frame(window)),
        summary=lambda sort_key: F.min_by(wrapped, sort_key),
        carried=lambda summary, window: F.first(summary).over(
            _cumulative_frame(window)
        ),
        combine=lambda partial, carryover: F.coalesce(carryover, partial)["value"],
    )


def lag_value(value: Column) -> WindowMeasure:
    """Take the value from the previous row; null on the first row."""
    return _offset_measure(value, F.lag, F.max_by)


def lead_value(value: Column) -> WindowMeasure:
    """Take the value from the next row; null on the last row."""
    return _offset_measure(value, F.lead, F.min_by)


def with_window_measures(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, partitioned by ``by`` and sorted ascending by ``order``.

    ``order`` should be unique within a group, since tied rows stay in the same block. To sort descending, order by
    the negated value. Null keys form their own group. The blocks are materialized eagerly to the shared folder,
    because range boundaries are sampled and must be the same for every downstream read.
    """
    group_key = F.struct(*by) if by else F.lit(0)
    partitioned = df.repartitionByRange(*by, *order).withColumn(
        "_block", F.spark_partition_id()
    )
    blocks = materialize(partitioned).withColumn("_group", group_key)

    # Each block is one file. Hash partitioning on the block id would give some tasks several blocks and others none.
    by_block = blocks.repartitionById(len(blocks.inputFiles()), F.col("_block"))
    window = Window.partitionBy("_block", *by).orderBy(*order)
    partials = by_block.withColumns(
        {f"_own_{name}": measure.in_block(window) for name, measure in measures.items()}
    )
    # Safe to broadcast: at most two rows per block, regardless of data size.
    carryover = F.broadcast(
        _compute_block_carryover(blocks, F.struct(*order), measures)
    )
    result_cols = [
        measure.combine(F.col(f"_own_{name}"), F.col(f"_inherited_{name}")).alias(name)
        for name, measure in measures.items()
    ]
    return partials.join(carryover, ["_block", "_group"], "left").select(
        *df.columns, *result_cols
    )


def _compute_block_carryover(
    blocks: DataFrame, sort_key: Column, measures: dict[str, WindowMeasure]
) -> DataFrame:
    """Compute the carryover for each block's first and last group, the only ones that can span multiple blocks."""
    boundary_groups = blocks.groupBy("_block").agg(
        F.array(F.min("_group"), F.max("_group")).alias("_ends")
    )
    boundary_groups = boundary_groups.select(
        "_block", F.explode("_ends").alias("_group")
    )
    summaries = (
        blocks.join(F.broadcast(boundary_groups), ["_block", "_group"], "left_semi")
        .groupBy("_block", "_group")
        .agg(
            *(
                measure.summary(sort_key).alias(f"_summary_{name}")
                for name, measure in measures.items()
            )
        )
    )
    cross_block_window = Window.partitionBy("_group").orderBy("_block")
    carryover_cols = [
        measure.carried(F.col(f"_summary_{name}"), cross_block_window).alias(
            f"_inherited_{name}"
        )
        for name, measure in measures.items()
    ]
    return summaries.select("_block", "_group", *carryover_cols)


def _offset_measure(
    value: Column, offset_fn: Callable, boundary_agg: Callable
) -> WindowMeasure:
    wrapped = _wrap_nullable(value)
    return WindowMeasure(
        in_block=lambda window: offset_fn(wrapped).over(window),
        summary=lambda sort_key: boundary_agg(wrapped, sort_key),
        carried=lambda summary, window: offset_fn(summary).over(window),
        combine=lambda partial, carryover: F.coalesce(partial, carryover)["value"],
    )


def _wrap_nullable(value: Column) -> Column:
    """Wrap a value in a struct to distinguish a null value from a missing row."""
    return F.struct(value.alias("value"))


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
