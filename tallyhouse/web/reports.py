"""The eight standard e-commerce web analytics reports.

``start`` and ``end`` are inclusive ``YYYYMMDD`` dates. Sessions are not deduplicated. Reports over product rows add
a session's totals once per qualifying row; ``audience.purchaser_session_metrics`` counts each session once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import (
    compact_month,
    parse_compact_date,
    year_week_label,
)
from tallyhouse.functions.numbers import (
    from_micros,
    percentage,
    safe_divide,
    round_half_away,
    sum_micros,
)
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.operators.ordering import sort_with_salted_ties
from tallyhouse.web.sessions import (
    ADD_TO_CART,
    PRODUCT_VIEW,
    PURCHASE,
    filter_by_date_range,
    has_action,
    is_paid,
    explode_paid_products,
    explode_products,
)

BEST_SELLER = "Zelvorin Men's Harbour Pullover"


def _month() -> Column:
    return compact_month("date").alias("month")


def monthly_traffic(
    sessions: DataFrame, start: str = "20170101", end: str = "20170331"
) -> DataFrame:
    """Sum visits, pageviews and transactions per month. A metric with only null values sums to null, not 0."""
    metric_sums = [
        F.sum(f"totals.{name}").alias(name)
        for name in ("visits", "pageviews", "transactions")
    ]
    return (
        filter_by_date_range(sessions, start, end)
        .groupBy(_month())
        .agg(*metric_sums)
        .orderBy("month")
    )


def bounce_rate_by_source(
    sessions: DataFrame, start: str = "20170701", end: str = "20170731"
) -> DataFrame:
    """Compute bounces as a percentage of visits per traffic source, sorted by visits descending."""
    source_metrics = (
        filter_by_date_range(sessions, start, end)
        .groupBy("trafficsource.source")
        .agg(
            F.sum("totals.visits").alias("total_visits"),
            F.sum("totals.bounces").alias("total_bounces"),
        )
        .withColumn("bounce_rate", percentage("total_bounces", "total_visits"))
    )
    return sort_with_salted_ties(source_metrics, F.desc("total_visits"))


def daily_source_revenue(sessions: DataFrame) -> DataFrame:
    """Sum the revenue of paid rows, in millionths (``micros``), per date and traffic source."""
    by_date_and_source = explode_paid_products(sessions).groupBy(
        "date", "trafficsource.source"
    )
    return by_date_and_source.agg(sum_micros("item.productrevenue").alias("micros"))


def revenue_by_source_period(
    sessions: DataFrame, start: str = "20170601", end: str = "20170630"
) -> DataFrame:
    """Sum revenue per traffic source at ``Month`` and ``Week`` grain. Boundary weeks include only the days in range."""

    def period_struct(grain: str, label: Column) -> Column:
        return F.struct(F.lit(grain).alias("type_time"), label.alias("time"))

    periods = F.array(
        period_struct("Month", compact_month("date")),
        period_struct("Week", year_week_label(parse_compact_date("date"))),
    )
    return (
        daily_source_revenue(filter_by_date_range(sessions, start, end))
        .select(F.inline(periods), "source", "micros")
        .groupBy("type_time", "time", "source")
        .agg(from_micros(F.sum("micros")).alias("revenue"))
    )


def pageviews_by_purchaser_type(
    sessions: DataFrame, start: str = "20170601", end: str = "20170731"
) -> DataFrame:
    """Compute monthly average pageviews per visitor for the purchase and non-purchase segments.

    The purchase segment is the paid rows; the non-purchase segment is the product rows of sessions with null
    transactions. A row can be in both segments or in neither. ``month`` is null for a month without paid rows.
    """
    segments = {
        "purchase": is_paid(),
        "non_purchase": F.col("totals.transactions").isNull(),
    }
    visitor_metrics = (
        explode_products(filter_by_date_range(sessions, start, end))
        .filter(segments["purchase"] | segments["non_purchase"])
        .groupBy(_month(), "fullvisitorid")
        .agg(
            *(
                F.bool_or(condition).alias(segment)
                for segment, condition in segments.items()
            ),
            *(
                F.sum(F.when(condition, F.col("totals.pageviews"))).alias(
                    f"{segment}_views"
                )
                for segment, condition in segments.items()
            ),
        )
    )
    averages = {
        f"avg_pageviews_{segment}": safe_divide(
            F.sum(f"{segment}_views"), F.count_if(segment)
        )
        for segment in segments
    }
    return (
        visitor_metrics.groupBy("month")
        .agg(
            F.bool_or("purchase").alias("purchase"),
            *(average.alias(name) for name, average in averages.items()),
        )
        .select(F.when(F.col("purchase"), F.col("month")).alias("month"), *averages)
        .orderBy("month")
    )


def transactions_per_purchaser(
    sessions: DataFrame, start: str = "20170701", end: str = "20170731"
) -> DataFrame:
    """Compute monthly average transactions per paying visitor, with transactions summed over paid rows."""
    average = safe_divide(
        F.sum("totals.transactions"), F.count_distinct("fullvisitorid")
    )
    return (
        explode_paid_products(filter_by_date_range(sessions, start, end))
        .groupBy(_month())
        .agg(average.alias("avg_transaction_purchase"))
    )


def revenue_per_visit(
    sessions: DataFrame, start: str = "20170701", end: str = "20170731"
) -> DataFrame:
    """Compute monthly average revenue per visit, with both revenue and visits summed over paid rows."""
    average = from_micros(
        safe_divide(sum_micros("item.productrevenue"), F.sum("totals.visits"))
    )
    return (
        explode_paid_products(filter_by_date_range(sessions, start, end))
        .groupBy(_month())
        .agg(average.alias("avg_revenue_by_user_per_visit"))
    )


def get_product_buyers(sessions: DataFrame, product_name: str) -> DataFrame:
    """Return the distinct visitors who paid for a product in a session with a transaction."""
    purchases = explode_paid_products(
        sessions.filter(F.col("totals.transactions") >= 1)
    )
    return (
        purchases.filter(F.col("item.v2productname") == product_name)
        .select("fullvisitorid")
        .distinct()
    )


def also_purchased(
    sessions: DataFrame,
    anchor: str = BEST_SELLER,
    start: str = "20170701",
    end: str = "20170731",
) -> DataFrame:
    """Sum the quantity of each other product that buyers of ``anchor`` paid for, across all their sessions in range."""
    product_name = F.col("item.v2productname")
    is_buyer = F.col("is_buyer")
    visitor_products = (
        explode_paid_products(filter_by_date_range(sessions, start, end))
        .filter(
            (product_name != anchor)
            | (product_name == anchor) & (F.col("totals.transactions") >= 1)
        )
        .groupBy("fullvisitorid", product_name.alias("other_purchased_products"))
        .agg(
            F.sum(F.when(product_name != anchor, F.col("item.productquantity"))).alias(
                "quantity"
            ),
            F.bool_or(product_name == anchor).alias("is_buyer"),
        )
    )
    # Both sides of the join reference both aggregates, so Spark reuses one scan and one shuffle for them.
    buyers = visitor_products.filter(is_buyer & F.col("quantity").isNull()).select(
        "fullvisitorid"
    )
    buyer_purchases = skew_aware_join(
        visitor_products.filter(~is_buyer), buyers, "fullvisitorid"
    )
    product_quantities = buyer_purchases.groupBy("other_purchased_products").agg(
        F.sum("quantity").alias("quantity")
    )
    return sort_with_salted_ties(product_quantities, F.desc("quantity"))


def product_funnel(
    sessions: DataFrame, start: str = "20170101", end: str = "20170331"
) -> DataFrame:
    """Count SKU views, add-to-carts and purchases per month, with the last two also as a percentage of views.

    Stage order is not enforced; use ``conversion.ordered_funnel_by_product`` for that. A stage without rows
    is null, and months without views are excluded.
    """
    stages = {
        "num_product_view": has_action(PRODUCT_VIEW),
        "num_addtocart": has_action(ADD_TO_CART),
        "num_purchase": has_action(PURCHASE) & is_paid(),
    }
    has_sku = F.col("item.productsku").isNotNull().cast("int")
    return (
        explode_products(filter_by_date_range(sessions, start, end))
        .groupBy(_month())
        .agg(
            *(
                F.sum(F.when(condition, has_sku)).alias(stage)
                for stage, condition in stages.items()
            )
        )
        .filter(F.col("num_product_view").isNotNull())
        .withColumn(
            "addtocart_rate",
            round_half_away(percentage("num_addtocart", "num_product_view"), 2),
        )
        .withColumn(
            "purchase_rate",
            round_half_away(percentage("num_purchase", "num_product_view"), 2),
        )
        .orderBy("month")
    )
