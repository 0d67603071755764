"""Entry points for the sales jobs, each of which reads its tables from an input folder.

Extra keyword arguments are forwarded to the underlying analysis. Jobs that accept ``output`` write their result there,
or to a new scratch folder by default.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.merges import merge_new_files
from tallyhouse.sales import (
    audit,
    baskets,
    customers,
    forecast,
    inventory,
    lines,
    offers,
    purchasing,
    recommendations,
    reports,
    segments,
    summary,
    trends,
    uplift,
)
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import publish_table, read_table, read_tables

LINE_AND_PRODUCT_TABLES = ("order_detail", "product", "subcategory")
LINE_AND_LOOKUP_TABLES = (
    "order_detail",
    "order_header",
    "product",
    "subcategory",
    "special_offer",
)


def sales_by_subcategory_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return units, sales value and order count per month and subcategory."""
    return reports.sales_by_subcategory_month(
        *read_tables(spark, folder, *LINE_AND_PRODUCT_TABLES)
    )


def top_yoy_growth(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return the subcategory-year pairs with the highest year-over-year unit growth."""
    return reports.top_yoy_growth(
        *read_tables(spark, folder, *LINE_AND_PRODUCT_TABLES), **options
    )


def top_territories_by_year(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return each year's top territories by units ordered."""
    return reports.top_territories_by_year(
        *read_tables(spark, folder, "order_detail", "order_header"), **options
    )


def discount_cost(spark: SparkSession, folder: str, **options) -> DataFrame:
    """The cost of seasonal discounts per year and subcategory."""
    return reports.discount_cost(
        *read_tables(spark, folder, *LINE_AND_PRODUCT_TABLES, "special_offer"),
        **options
    )


def cohort_retention(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Count a year's customers by first active month and months elapsed since."""
    return reports.cohort_retention(
        read_table(spark, folder, "order_header"), **options
    )


def stock_mom_change(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return units stocked per product name and month, with the month-over-month change."""
    return reports.stock_mom_change(
        *read_tables(spark, folder, "product", "work_order"), **options
    )


def stock_to_sales_ratio(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return the ratio of units stocked to units sold per product and month."""
    return reports.stock_to_sales_ratio(
        *read_tables(spark, folder, "order_detail", "product", "work_order"), **options
    )


def pending_purchase_orders(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return the count and value of a year's pending purchase orders."""
    return reports.pending_purchase_orders(
        read_table(spark, folder, "purchase_order"), **options
    )


def sales_trailing_twelve_months(
    spark: SparkSession, folder: str, **options
) -> DataFrame:
    """Return trailing twelve-month sales per subcategory and month."""
    return trends.sales_trailing_months(
        *read_tables(spark, folder, *LINE_AND_PRODUCT_TABLES), **options
    )


def sales_hierarchy_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up yearly sales at product, subcategory, category and company level."""
    return trends.sales_hierarchy_rollup(
        *read_tables(spark, folder, *LINE_AND_PRODUCT_TABLES)
    )


def product_abc_classes(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Assign products to ABC classes by their cumulative share of each year's sales value."""
    return trends.product_abc_classes(
        read_table(spark, folder, "order_detail"), **options
    )


def cohort_retention_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return retention rates for all monthly customer cohorts."""
    return customers.cohort_retention_rates(read_table(spark, folder, "order_header"))


def customer_order_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's shipped orders in sequence, with the gaps between orders and cumulative value."""
    return customers.customer_order_sequence(read_table(spark, folder, "order_header"))


def customer_rfm_scores(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return recency, frequency and monetary (RFM) scores per customer."""
    return customers.customer_rfm_scores(
        read_table(spark, folder, "order_header"), **options
    )


def stock_balance_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return the running stock balance per product and month."""
    return inventory.stock_balance_by_month(
        *read_tables(spark, folder, "order_detail", "work_order")
    )


def stock_fifo_age(spark: SparkSession, folder: str) -> DataFrame:
    """Return the FIFO inventory age per product."""
    return inventory.stock_fifo_age(
        *read_tables(spark, folder, "order_detail", "work_order")
    )


def offer_uptake(spark: SparkSession, folder: str) -> DataFrame:
    """Return the usage and cost of every offer."""
    return offers.offer_uptake(
        *read_tables(spark, folder, "order_detail", "special_offer")
    )


def pending_backlog_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return the backlog of pending purchase orders at each month end."""
    return purchasing.pending_backlog_by_month(
        read_table(spark, folder, "purchase_order")
    )


def basket_rules(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return association rules for co-purchased product pairs, with support, confidence and lift."""
    return baskets.basket_rules(read_table(spark, folder, "order_detail"), **options)


def product_bundle_groups(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Group products that are connected by strong co-purchase associations."""
    return baskets.product_bundle_groups(
        read_table(spark, folder, "order_detail"), **options
    )


def copurchase_rank(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return each product's centrality in the co-purchase graph."""
    return baskets.copurchase_rank(read_table(spark, folder, "order_detail"), **options)


def customer_segments(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Cluster customers into segments by recency, order count and spend."""
    return segments.customer_segments(
        read_table(spark, folder, "order_header"), **options
    )


def product_recommendations(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Recommend additional products to each customer."""
    tables = read_tables(spark, folder, "order_detail", "order_header")
    return recommendations.product_recommendations(*tables, **options)


def sales_growth_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each subcategory's yearly sales change into lost products, volume, price, discounts and new products."""
    return trends.sales_growth_bridge(
        *read_tables(spark, folder, *LINE_AND_PRODUCT_TABLES)
    )


def vendor_lead_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vendor's lead time from pending to complete, and its count of rejected orders."""
    return purchasing.vendor_lead_times(read_table(spark, folder, "purchase_order"))


def demand_forecast(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Forecast a year's monthly units per subcategory from earlier years."""
    return forecast.demand_forecast(
        *read_tables(spark, folder, *LINE_AND_PRODUCT_TABLES), **options
    )


def discount_sales_uplift(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Estimate the incremental units from each seasonal offer per subcategory, compared with its cost."""
    return uplift.discount_sales_uplift(
        *read_tables(spark, folder, *LINE_AND_PRODUCT_TABLES, "special_offer"),
        **options
    )


def outlet_holdout_uplift(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Estimate the incremental outlet units from each seasonal offer, relative to holdout outlets that never run one."""
    tables = read_tables(
        spark, folder, "outlet_order_detail", "product", "subcategory", "special_offer"
    )
    return uplift.outlet_holdout_uplift(*tables, **options)


def approx_order_value_quantiles(
    spark: SparkSession, folder: str, **options
) -> DataFrame:
    """Return approximate percentiles of shipped order values per year and territory."""
    return trends.order_value_quantiles(
        read_table(spark, folder, "order_header"), **options
    )


def order_lines_enriched(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write a denormalized table of lines with their order, product, subcategory and offer."""
    return publish_table(
        lines.order_lines_enriched(
            *read_tables(spark, folder, *LINE_AND_LOOKUP_TABLES)
        ),
        output,
    )


def sales_integrity_audit(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the lines, orders and products with data quality issues that would distort the reports."""
    return publish_table(
        audit.sales_integrity_audit(
            *read_tables(spark, folder, *LINE_AND_LOOKUP_TABLES)
        ),
        output,
    )


def sales_summary_refresh(
    spark: SparkSession, folder: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Merge new order line files into the stored monthly summary per product, and return the summary."""
    store = merge_new_files(
        Store(spark, output),
        summary.merge_lines,
        folder,
        "order_detail",
        "modifieddate",
        batches,
    )
    return summary.read_sales_summary(store)


def purchase_order_history(
    spark: SparkSession, folder: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Merge new purchase order revision files into the stored history, and return the history."""
    store = merge_new_files(
        Store(spark, output),
        purchasing.merge_revisions,
        folder,
        "purchase_order",
        "modifieddate",
        batches,
    )
    return purchasing.read_order_history(store)
