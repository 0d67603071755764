"""An incrementally maintained monthly sales summary per product that handles late and duplicate order lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.numbers import as_double
from tallyhouse.operators.merges import increment_totals, filter_new_keys
from tallyhouse.sources.store import Store, StoredTable

COUNTED_LINES = StoredTable(
    name="counted_lines",
    schema="salesorderdetailid bigint, month date, productid bigint, salesorderid bigint, orderqty bigint,"
    " linetotal decimal(18,4)",
    key=("salesorderdetailid",),
    partition_by="month",
)

SALES_SUMMARY = StoredTable(
    name="sales_summary",
    schema="month date, productid bigint, line_cnt bigint, order_cnt bigint, units bigint, sales_value decimal(38,4)",
    key=("month", "productid"),
    partition_by="month",
)


def merge_lines(store: Store, order_detail: DataFrame) -> None:
    """Merge unprocessed order lines into the summary. Only month partitions with new lines are rewritten."""
    lines = order_detail.withColumn("month", month_start("modifieddate"))
    existing_lines = store.read(COUNTED_LINES, COUNTED_LINES.partitions_of(lines))
    new_lines, affected_months = store.append(
        COUNTED_LINES, filter_new_keys(lines, existing_lines, COUNTED_LINES.key)
    )

    line_deltas = new_lines.withColumns(
        {"line_cnt": F.lit(1), "units": "orderqty", "sales_value": "linetotal"}
    )
    order_deltas = filter_new_keys(
        new_lines, existing_lines, [*SALES_SUMMARY.key, "salesorderid"]
    ).withColumn("order_cnt", F.lit(1))
    increment_totals(
        store,
        SALES_SUMMARY,
        line_deltas.unionByName(order_deltas, allowMissingColumns=True),
        affected_months,
    )


def read_sales_summary(store: Store) -> DataFrame:
    """Return the line count, distinct order count, units and sales value per month and product."""
    return store.read(SALES_SUMMARY).withColumn("sales_value", as_double("sales_value"))
