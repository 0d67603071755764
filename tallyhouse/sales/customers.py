"""Customer behaviour metrics, based on shipped orders with a non-null customer id."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import (
    calendar_days_between,
    month_start,
    calendar_months_between,
)
from tallyhouse.functions.numbers import as_double, safe_divide
from tallyhouse.operators.running import (
    first,
    lead_value,
    row_position,
    lag_value,
    running_sum,
    with_window_measures,
)
from tallyhouse.sales.statuses import SHIPPED
from tallyhouse.sources.scratch import materialize


def shipped_orders(order_header: DataFrame) -> DataFrame:
    """Filter to shipped orders with a non-null customer id."""
    return order_header.filter(
        (F.col("status") == SHIPPED) & F.col("customerid").isNotNull()
    )


def cohort_retention_rates(order_header: DataFrame) -> DataFrame:
    """Build the full retention triangle of monthly cohorts across all years, including months with no activity."""
    active = (
        shipped_orders(order_header)
        .select("customerid", month_start("modifieddate").alias("month"))
        .distinct()
    )
    active_counts = (
        active.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customerid"))
        )
        .groupBy(
            "cohort_month",
            calendar_months_between("month", "cohort_month").alias("months_since"),
        )
        .agg(F.count("*").alias("customers"))
    )
    # The collected map stays small: at most one entry per calendar month.
    cohorts = active_counts.groupBy("cohort_month").agg(
        F.map_from_entries(F.collect_list(F.struct("months_since", "customers"))).alias(
            "active"
        )
    )
    last_activity = shipped_orders(order_header).agg(F.max("modifieddate")).scalar()
    return (
        cohorts.withColumn(
            "age", calendar_months_between(last_activity, "cohort_month")
        )
        .withColumn("months_since", F.explode(F.sequence(F.lit(0), "age")))
        .select(
            "cohort_month",
            F.col("months_since").cast("long"),
            F.col("active")[0].alias("cohort_size"),
            F.zeroifnull(F.try_element_at("active", "months_since")).alias(
                "active_cnt"
            ),
        )
        .withColumn("retention_rate", safe_divide("active_cnt", "cohort_size"))
    )


def customer_order_sequence(order_header: DataFrame) -> DataFrame:
    """Number each customer's orders by date and id, adding the days between orders and the cumulative spend."""
    sequenced = with_window_measures(
        shipped_orders(order_header).select(
            "salesorderid", "customerid", "orderdate", "subtotal"
        ),
        by=["customerid"],
        order=["orderdate", "salesorderid"],
        order_no=row_position(),
        first_orderid=first(F.col("salesorderid")),
        previous_date=lag_value(F.col("orderdate")),
        next_date=lead_value(F.col("orderdate")),
        running_value=running_sum(F.col("subtotal")),
    )
    return sequenced.select(
        "salesorderid",
        "customerid",
        "order_no",
        "first_orderid",
        calendar_days_between("orderdate", "previous_date").alias("days_since_prev"),
        calendar_days_between("next_date", "orderdate").alias("days_to_next"),
        as_double("running_value"),
    )


def customer_activity(order_header: DataFrame) -> tuple[DataFrame, int]:
    """Return each customer's ``recency_days``, ``order_cnt`` and exact ``spend``, along with the customer count.

    Recency is relative to the latest order across all customers. The totals are materialized because every caller
    reads them more than once.
    """
    totals = materialize(
        shipped_orders(order_header)
        .groupBy("customerid")
        .agg(
            F.to_date(F.max("orderdate")).alias("last_order"),
            F.count("*").alias("order_cnt"),
            F.zeroifnull(F.sum("subtotal")).alias("spend"),
        )
    )
    latest_order_date, num_customers = totals.agg(
        F.max("last_order"), F.count("*")
    ).first()
    recency = calendar_days_between(F.lit(latest_order_date), "last_order")
    return (
        totals.select(
            "customerid", recency.alias("recency_days"), "order_cnt", "spend"
        ),
        num_customers,
    )


def customer_rfm_scores(order_header: DataFrame, levels: int = 5) -> DataFrame:
    """Score customers from 1 to ``levels`` on recency, frequency and monetary value (RFM).

    Scores are based on the fraction of customers with a strictly worse value, so ties get the same score. Exact score
    thresholds are derived from a histogram of the values, which avoids sorting the customers.
    """
    customers, num_customers = customer_activity(order_header)
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("order_cnt"),
        "m_score": F.col("spend"),
    }
    histogram = (
        customers.select(*(metric.alias(name) for name, metric in metrics.items()))
        .unpivot([], list(metrics), "scale", "merit")
        .groupBy("scale", "merit")
        .agg(F.count("*").alias("tied"))
    )
    cumulative_counts = with_window_measures(
        histogram, ["scale"], ["merit"], no_better=running_sum(F.col("tied"))
    )
    score = F.expr(
        f"1 + {levels} * (no_better - tied) DIV {max(num_customers, 1)}"
    ).alias("score")
    # Safe to collect: at most one row per metric and level.
    thresholds = (
        cumulative_counts.groupBy("scale", score)
        .agg(F.min("merit").alias("least"))
        .collect()
    )

    def score_metric(name: str) -> Column:
        eligible_scores = [
            F.when(metrics[name] >= row.least, row.score)
            for row in thresholds
            if row.scale == name
        ]
        return F.array_max(F.array(F.lit(1), *eligible_scores)).cast("long")

    return customers.withColumns(
        {name: score_metric(name) for name in metrics}
    ).withColumn("spend", as_double("spend"))
