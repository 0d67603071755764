"""Stock balances and inventory age. Work orders and order lines are deduplicated before they are counted.

Movements are first aggregated per product and day or month, so window partition sizes are bounded by the date range
regardless of how many lines a product has.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import (
    calendar_days_between,
    month_start,
    calendar_months_between,
)
from tallyhouse.functions.numbers import safe_divide


def _aggregate_stock_movements(
    order_detail: DataFrame, work_order: DataFrame, to_period: Callable[[str], Column]
) -> DataFrame:
    """Sum the units ``stocked`` and ``sold`` per product and period."""
    common_cols = ["productid", to_period("modifieddate").alias("period")]
    production_runs = work_order.select(
        "workorderid", *common_cols, "stockedqty"
    ).distinct()
    lines = order_detail.select(
        "salesorderdetailid", *common_cols, "orderqty"
    ).distinct()
    return (
        production_runs.unionByName(lines, allowMissingColumns=True)
        .groupBy("productid", "period")
        .agg(
            F.zeroifnull(F.sum("stockedqty")).alias("stocked"),
            F.zeroifnull(F.sum("orderqty")).alias("sold"),
        )
    )


def stock_balance_by_month(order_detail: DataFrame, work_order: DataFrame) -> DataFrame:
    """Return each product's running balance of units stocked minus units sold, from its first active month to its last."""
    product_month_window = Window.partitionBy("productid").orderBy("period")
    active_months = _aggregate_stock_movements(
        order_detail, work_order, month_start
    ).withColumns(
        {
            "balance": F.sum(F.col("stocked") - F.col("sold")).over(
                product_month_window
            ),
            "next_period": F.lead("period").over(product_month_window),
        }
    )
    gap_months = F.zeroifnull(calendar_months_between("next_period", "period") - 1)
    is_active_month = F.col("later") == 0
    return active_months.withColumn(
        "later", F.explode(F.sequence(F.lit(0), gap_months))
    ).select(
        "productid",
        F.add_months("period", "later").alias("month"),
        F.when(is_active_month, F.col("stocked")).otherwise(0).alias("stocked"),
        F.when(is_active_month, F.col("sold")).otherwise(0).alias("sold"),
        "balance",
    )


def _build_fifo_lots(daily_movements: DataFrame) -> DataFrame:
    """Split each product's units into FIFO lots that share a stocking date and a sale date.

    Lot boundaries are the daily running totals of units stocked and sold. A lot's dates are the first on which each
    running total reaches its last unit; a date is null if that never happens.
    """
    product_day_window = Window.partitionBy("productid").orderBy("period")
    boundaries = daily_movements.select(
        "productid",
        "period",
        *(
            F.when(F.col(side) > 0, F.sum(side).over(product_day_window)).alias(side)
            for side in ("stocked", "sold")
        ),
    )
    side_structs = [
        F.struct(F.lit(side).alias("side"), F.col(side).alias("last_unit"))
        for side in ("stocked", "sold")
    ]
    boundaries = boundaries.select(
        "productid", "period", F.inline(F.array(*side_structs))
    ).filter(F.col("last_unit").isNotNull())

    unit_desc_window = Window.partitionBy("productid").orderBy(F.desc("last_unit"))

    def first_date_reached(side: str) -> Column:
        return F.min(F.when(F.col("side") == side, F.col("period"))).over(
            unit_desc_window
        )

    return boundaries.select(
        "productid",
        (
            F.col("last_unit") - F.lead("last_unit", default=0).over(unit_desc_window)
        ).alias("units"),
        first_date_reached("stocked").alias("stocked_on"),
        first_date_reached("sold").alias("sold_on"),
    ).filter(F.col("units") > 0)


def stock_fifo_age(order_detail: DataFrame, work_order: DataFrame) -> DataFrame:
    """Compute inventory age per product, matching sold units to stocked units first in, first out (FIFO).

    Units sold before they were stocked have a negative age and count as backordered. Returns are ignored.
    """
    daily_movements = _aggregate_stock_movements(
        order_detail.filter(F.col("orderqty") > 0),
        work_order.filter(F.col("stockedqty") > 0),
        F.to_date,
    )
    age_days = calendar_days_between("sold_on", "stocked_on")

    def sum_units_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("units")).otherwise(0))

    return (
        _build_fifo_lots(daily_movements)
        .groupBy("productid")
        .agg(
            sum_units_where(age_days.isNotNull()).alias("matched_units"),
            sum_units_where(age_days < 0).alias("backordered_units"),
            sum_units_where(F.col("sold_on").isNull()).alias("unsold_units"),
            sum_units_where(F.col("stocked_on").isNull()).alias("uncovered_units"),
            safe_divide(
                F.sum(age_days * F.col("units")), sum_units_where(age_days.isNotNull())
            ).alias("avg_age_days"),
            F.max(age_days).alias("max_age_days"),
        )
    )
