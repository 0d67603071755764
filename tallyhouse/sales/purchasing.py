"""Purchase order history and metrics. The highest revision number is the latest state, regardless of timestamps."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import calendar_days_between, month_start
from tallyhouse.functions.numbers import as_double
from tallyhouse.operators.calendar import build_monthly_spine
from tallyhouse.operators.running import lead_value, with_window_measures
from tallyhouse.sales.statuses import COMPLETE, PENDING, REJECTED
from tallyhouse.sources.store import Store, StoredTable, id_range_partition

PURCHASE_ORDER_HISTORY = StoredTable(
    name="purchase_order_history",
    schema="purchaseorderid bigint, revisionnumber bigint, vendorid bigint, status bigint, totaldue decimal(18,4),"
    " valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean",
    key=("purchaseorderid", "revisionnumber"),
    partition_by=id_range_partition("purchaseorderid"),
)


def merge_revisions(store: Store, revisions: DataFrame) -> None:
    """Merge revisions into the SCD Type 2 history table, where each is valid until the order's next higher revision.

    Late-arriving revisions are inserted in revision order, and duplicates have no effect.
    """
    affected_partitions = PURCHASE_ORDER_HISTORY.partitions_of(revisions)
    existing = store.read(PURCHASE_ORDER_HISTORY, affected_partitions)
    order_ids = revisions.select("purchaseorderid").distinct()
    versions = (
        existing.join(order_ids, "purchaseorderid", "left_semi")
        .drop("valid_to", "is_current")
        .unionByName(revisions.withColumnRenamed("modifieddate", "valid_from"))
        .distinct()
    )
    updated = with_window_measures(
        versions,
        ["purchaseorderid"],
        ["revisionnumber"],
        valid_to=lead_value(F.col("valid_from")),
    )
    updated = updated.withColumn("is_current", F.col("valid_to").isNull())
    store.replace(
        PURCHASE_ORDER_HISTORY,
        affected_partitions,
        existing.join(order_ids, "purchaseorderid", "left_anti").unionByName(updated),
    )


def read_order_history(store: Store) -> DataFrame:
    """Read each order's status and amount history with its validity intervals."""
    return store.read(PURCHASE_ORDER_HISTORY).withColumn(
        "totaldue", as_double("totaldue")
    )


def pending_backlog_by_month(purchase_order: DataFrame) -> DataFrame:
    """Return the count, value and maximum age of the orders pending at each month end.

    Orders are aggregated per pending interval before the intervals are exploded into months, so the cost doesn't grow
    with how long orders stay open.
    """
    revisions = purchase_order.withColumn("month", month_start("modifieddate"))
    monthly_revisions = revisions.groupBy("purchaseorderid", "month").agg(
        F.max("revisionnumber").alias("revision"),
        F.max_by("status", "revisionnumber").alias("status"),
        F.max_by("totaldue", "revisionnumber").alias("totaldue"),
        F.min("modifieddate").alias("opened"),
    )
    order_month_window = Window.partitionBy("purchaseorderid").orderBy("month")
    order_states = monthly_revisions.select(
        F.col("month").alias("since"),
        F.add_months(F.lead("month").over(order_month_window), -1).alias("through"),
        F.max(F.struct("revision", "status", "totaldue"))
        .over(order_month_window)
        .alias("state"),
        F.min("opened").over(order_month_window).alias("opened"),
    )
    pending_intervals = (
        order_states.filter(F.col("state.status") == PENDING)
        .groupBy("since", "through")
        .agg(
            F.count("*").alias("orders"),
            F.sum("state.totaldue").alias("value"),
            F.min("opened").alias("opened"),
        )
        .withColumn(
            "through", F.coalesce("through", revisions.agg(F.max("month")).scalar())
        )
    )
    backlog = (
        pending_intervals.withColumn(
            "month",
            F.explode(F.sequence("since", "through", F.expr("INTERVAL 1 MONTH"))),
        )
        .groupBy("month")
        .agg(
            F.sum("orders").alias("orders"),
            F.sum("value").alias("value"),
            F.min("opened").alias("opened"),
        )
    )
    return (
        build_monthly_spine(revisions, "month")
        .join(backlog, "month", "left")
        .select(
            F.last_day("month").alias("month_end"),
            F.zeroifnull("orders").alias("pending_cnt"),
            as_double(F.zeroifnull("value")).alias("pending_value"),
            calendar_days_between(F.last_day("month"), "opened").alias("oldest_days"),
        )
    )


def vendor_lead_times(purchase_order: DataFrame) -> DataFrame:
    """Return each vendor's order counts by latest status, and its median and 90th percentile lead time in days.

    Lead time runs from an order's first pending revision to its next completion, and only counts if its latest status
    is complete. Percentiles are exact and computed from a histogram of days, which avoids shuffling all of a vendor's
    orders to one task.
    """
    status = F.col("status")
    modified_at = F.col("modifieddate")
    orders = purchase_order.groupBy("purchaseorderid").agg(
        *(
            F.max_by(name, "revisionnumber").alias(name)
            for name in ("vendorid", "status")
        ),
        F.min(F.when(status == PENDING, modified_at)).alias("opened"),
    )
    # Each day's last completion is enough to tell if any that day followed the opening, so the date range bounds the array.
    completions = purchase_order.filter(status == COMPLETE).groupBy(
        "purchaseorderid", F.to_date(modified_at)
    )
    completions = completions.agg(F.max(modified_at).alias("moment")).groupBy(
        "purchaseorderid"
    )
    completions = completions.agg(F.collect_list("moment").alias("moments"))
    completed_at = F.array_min(F.filter("moments", lambda ts: ts >= F.col("opened")))
    histogram = (
        orders.join(completions, "purchaseorderid", "left")
        .groupBy(
            "vendorid",
            "status",
            F.when(
                status == COMPLETE, calendar_days_between(completed_at, "opened")
            ).alias("days"),
        )
        .count()
    )

    def count_orders_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(100 * F.col("no_slower") >= percent * F.col("timed"), F.col("days"))
        )

    vendor_window = Window.partitionBy("vendorid")
    timed_count = count_orders_where(F.col("days").isNotNull())
    return (
        histogram.withColumns(
            {
                "no_slower": timed_count.over(vendor_window.orderBy("days")),
                "timed": timed_count.over(vendor_window),
            }
        )
        .groupBy("vendorid")
        .agg(
            F.sum("count").alias("order_cnt"),
            count_orders_where(status == COMPLETE).alias("completed_cnt"),
            count_orders_where(status == REJECTED).alias("rejected_cnt"),
            timed_count.alias("timed_cnt"),
            percentile(50).alias("median_days"),
            percentile(90).alias("p90_days"),
        )
    )
