"""The eight standard sales, stock and purchasing reports.

Input tables are used as is: rows are not deduplicated, and subcategories or products that share a name are grouped
together. "Previous" always means the nearest earlier period that has data.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.bitsets import bitmap_cardinality, bitmap_agg, bitmap_bucket
from tallyhouse.functions.dates import (
    in_year,
    month_label,
    month_number,
    month_start,
    year_label,
    year_number,
)
from tallyhouse.functions.numbers import (
    as_double,
    percentage,
    safe_divide,
    round_half_away,
)
from tallyhouse.operators.ordering import sort_with_salted_ties, top_k_with_ties
from tallyhouse.sales.lines import (
    SEASONAL_OFFER_TYPE,
    discount_amount,
    sum_by_subcategory,
    filter_by_offer_type,
    with_subcategory,
)
from tallyhouse.sales.statuses import PENDING, SHIPPED

COHORT_LABEL_PREFIX = "M - "


def sales_by_subcategory_month(
    order_detail: DataFrame, product: DataFrame, subcategory: DataFrame
) -> DataFrame:
    """Return units, sales value and distinct order count per month and subcategory name.

    Lines without a subcategory are kept under a null name. ``period`` is a label like ``Sep 2013`` and sorts as a string.
    """
    return (
        with_subcategory(order_detail, product, subcategory)
        .groupBy(
            month_start("modifieddate").alias("period"),
            "name",
            bitmap_bucket("salesorderid"),
        )
        .agg(
            F.sum("orderqty").alias("units"),
            F.sum("linetotal").alias("value"),
            bitmap_agg("salesorderid").alias("ids"),
        )
        .groupBy("period", "name")
        .agg(
            F.sum("units").alias("qty_item"),
            as_double(F.sum("value")).alias("total_sales"),
            bitmap_cardinality("ids").alias("order_cnt"),
        )
        .withColumn("period", month_label("period"))
        .orderBy(F.desc("period"), "name")
    )


def yearly_subcategory_units(
    order_detail: DataFrame, product: DataFrame, subcategory: DataFrame
) -> DataFrame:
    """Return units sold (``qty_item``) per year and subcategory name."""
    lines = order_detail.withColumn("year", year_number("modifieddate"))
    return sum_by_subcategory(
        lines, product, subcategory, ["year", "name"], qty_item=F.col("orderqty")
    )


def yearly_growth(
    order_detail: DataFrame, product: DataFrame, subcategory: DataFrame
) -> DataFrame:
    """Return yearly and previous-year units per subcategory name, with growth as a fraction to two decimal places."""
    return (
        yearly_subcategory_units(order_detail, product, subcategory)
        .withColumn(
            "prev_qty",
            F.lag("qty_item").over(Window.partitionBy("name").orderBy("year")),
        )
        .withColumn(
            "qty_diff", round_half_away(safe_divide("qty_item", "prev_qty") - 1, 2)
        )
    )


def top_yoy_growth(
    order_detail: DataFrame, product: DataFrame, subcategory: DataFrame, k: int = 3
) -> DataFrame:
    """Return the subcategory-year pairs with the ``k`` highest unit growth rates, including ties.

    Ranking is across all years, so a name can appear more than once. Null growth ranks last.
    """
    top_growth = top_k_with_ties(
        yearly_growth(order_detail, product, subcategory), F.desc("qty_diff"), k
    )
    return top_growth.orderBy("rk").select("name", "qty_item", "prev_qty", "qty_diff")


def yearly_territory_units(
    order_detail: DataFrame, order_header: DataFrame
) -> DataFrame:
    """Return units ordered (``order_cnt``) per order line year and territory. Lines with no territory group under null."""
    units_per_order = order_detail.groupBy(
        "salesorderid", F.trunc("modifieddate", "year").alias("year")
    ).agg(F.sum("orderqty").alias("units"))
    return (
        units_per_order.join(
            order_header.select("salesorderid", "territoryid"), "salesorderid", "left"
        )
        .groupBy("year", "territoryid")
        .agg(F.sum("units").alias("order_cnt"))
        .withColumn("year", year_label("year"))
    )


def top_territories_by_year(
    order_detail: DataFrame, order_header: DataFrame, k: int = 3
) -> DataFrame:
    """Return the territories with the ``k`` highest unit counts in each year, including ties."""
    territory_units = yearly_territory_units(order_detail, order_header)
    return top_k_with_ties(
        territory_units, F.desc("order_cnt"), k, by=["year"]
    ).orderBy(F.desc("year"), "rk", "territoryid")


def discount_cost(
    order_detail: DataFrame,
    product: DataFrame,
    subcategory: DataFrame,
    special_offer: DataFrame,
    offer_type: str = SEASONAL_OFFER_TYPE,
) -> DataFrame:
    """Return the discount cost of one offer type per year and subcategory name, ignoring the offers' validity dates."""
    lines = filter_by_offer_type(order_detail, special_offer, offer_type)
    lines = lines.withColumn("year", F.trunc("modifieddate", "year"))
    costs = sum_by_subcategory(
        lines, product, subcategory, ["year", "name"], total_cost=discount_amount()
    )
    return costs.withColumns(
        {"year": year_label("year"), "total_cost": as_double("total_cost")}
    )


def active_customer_months(
    order_header: DataFrame, year: int = 2014, status: int = SHIPPED
) -> DataFrame:
    """Return the distinct months of ``year`` in which each customer has an order with the given status."""
    orders = order_header.filter(
        in_year("modifieddate", year) & (F.col("status") == status)
    )
    return orders.select(
        "customerid", month_number("modifieddate").alias("month")
    ).distinct()


def with_cohort_labels(active_months: DataFrame) -> DataFrame:
    """Add each customer's first active month and a month offset label like ``M - 2``. Both are null for a null customer."""
    first_month = F.min("month").over(Window.partitionBy("customerid"))
    return active_months.withColumn(
        "month_join", F.when(F.col("customerid").isNotNull(), first_month)
    ).withColumn(
        "month_diff",
        F.concat(
            F.lit(COHORT_LABEL_PREFIX),
            (F.col("month") - F.col("month_join")).cast("string"),
        ),
    )


def cohort_retention(
    order_header: DataFrame, year: int = 2014, status: int = SHIPPED
) -> DataFrame:
    """Count customers by their first active month within the year and the months elapsed since.

    Labels sort as strings. Orders without a customer produce a single (null, null, 0) row.
    """
    return (
        with_cohort_labels(active_customer_months(order_header, year, status))
        .groupBy("month_join", "month_diff")
        .agg(F.count("customerid").alias("customer_cnt"))
        .orderBy("month_join", "month_diff")
    )


def monthly_product_units(
    df: DataFrame, quantity_col: str, output_col: str, year: int
) -> DataFrame:
    """Sum ``quantity_col`` as ``output_col`` per product and month of ``year``."""
    return (
        df.filter(in_year("modifieddate", year))
        .groupBy(
            month_number("modifieddate").alias("month"),
            year_number("modifieddate").alias("year"),
            "productid",
        )
        .agg(F.sum(quantity_col).alias(output_col))
    )


def monthly_stock_by_name(
    product: DataFrame, work_order: DataFrame, year: int = 2011
) -> DataFrame:
    """Return units stocked per product name and month, with the previous month's. Unmatched products are dropped."""
    return (
        monthly_product_units(work_order, "stockedqty", "units", year)
        .join(product.select("productid", "name"), "productid")
        .groupBy("name", "month", "year")
        .agg(F.sum("units").alias("stock_qty"))
        .withColumn(
            "stock_prev",
            F.lag("stock_qty").over(Window.partitionBy("name").orderBy("month")),
        )
    )


def with_stock_change(monthly_stock: DataFrame) -> DataFrame:
    """Add ``diff``, the percentage change from ``stock_prev`` to ``stock_qty``, or 0 if ``stock_prev`` is null."""
    pct_change = round_half_away(
        percentage(F.col("stock_qty") - F.col("stock_prev"), "stock_prev"), 1
    )
    return monthly_stock.withColumn(
        "diff", F.when(F.col("stock_prev").isNull(), 0.0).otherwise(pct_change)
    )


def stock_mom_change(
    product: DataFrame, work_order: DataFrame, year: int = 2011
) -> DataFrame:
    """Return units stocked per product name and month, with the month-over-month percentage change.

    The quantities are monthly production, not a running balance; see ``inventory.stock_balance_by_month`` for that.
    """
    return with_stock_change(monthly_stock_by_name(product, work_order, year)).orderBy(
        "name", F.desc("month")
    )


def stock_to_sales_ratio(
    order_detail: DataFrame, product: DataFrame, work_order: DataFrame, year: int = 2011
) -> DataFrame:
    """Return the ratio of units stocked to units sold for each product and month with sales.

    ``month``, ``year`` and ``productid`` come from the work order side of the join, so they are null where there was no
    production run.
    """
    sold = monthly_product_units(order_detail, "orderqty", "sales", year).alias("sold")
    stocked = monthly_product_units(work_order, "stockedqty", "stock", year).alias(
        "stocked"
    )
    join_keys = ["month", "year", "productid"]
    ratios = (
        sold.join(
            stocked,
            [F.col(f"sold.{name}") == F.col(f"stocked.{name}") for name in join_keys],
            "left",
        )
        .join(
            product.alias("product"),
            F.col("sold.productid") == F.col("product.productid"),
            "left",
        )
        .select(*(f"stocked.{name}" for name in join_keys), "name", "sales", "stock")
        .withColumn("ratio", round_half_away(safe_divide("stock", "sales"), 1))
    )
    return sort_with_salted_ties(ratios, F.desc("month"), F.desc("ratio"))


def filter_revisions_by_status(
    purchase_order: DataFrame, year: int = 2014, status: int = PENDING
) -> DataFrame:
    """Return the purchase order revisions made in ``year`` that have the given status."""
    return purchase_order.filter(
        in_year("modifieddate", year) & (F.col("status") == status)
    )


def pending_purchase_orders(
    purchase_order: DataFrame, year: int = 2014, status: int = PENDING
) -> DataFrame:
    """Return the distinct order count and total due over a year's pending revisions, including superseded ones.

    The result is empty if there are no such revisions.
    """
    return (
        filter_revisions_by_status(purchase_order, year, status)
        .groupBy(year_number("modifieddate").alias("year"), "status")
        .agg(
            F.count_distinct("purchaseorderid").alias("order_cnt"),
            as_double(F.sum("totaldue")).alias("value"),
        )
    )
