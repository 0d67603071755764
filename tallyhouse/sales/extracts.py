"""Drill-down tables exposing the intermediate steps of the sales reports, for tracing a figure to its source rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import (
    month_label,
    month_number,
    month_start,
    year_label,
    year_number,
)
from tallyhouse.functions.numbers import as_double
from tallyhouse.operators.joins import salted_join
from tallyhouse.operators.ordering import (
    sort_with_salted_ties,
    top_k_with_ties,
    top_k_rows,
)
from tallyhouse.sales import reports
from tallyhouse.sales.lines import (
    SEASONAL_OFFER_TYPE,
    discount_amount,
    parse_subcategory_id,
    filter_by_offer_type,
    with_subcategory,
)
from tallyhouse.sales.queries import LINE_AND_PRODUCT_TABLES
from tallyhouse.sources.tables import read_table, read_tables


def order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return all order lines, with monetary columns cast to double."""
    lines = read_table(spark, folder, "order_detail")
    return lines.withColumns(
        {name: as_double(name) for name in ("unitprice", "linetotal")}
    )


def lines_newest_first(spark: SparkSession, folder: str) -> DataFrame:
    """Return order lines sorted by modified date descending, then by id."""
    lines = read_table(spark, folder, "order_detail")
    sorted_lines = sort_with_salted_ties(
        lines, F.desc("modifieddate"), "salesorderdetailid"
    )
    return sorted_lines.select(
        "salesorderdetailid", "salesorderid", "productid", "orderqty"
    )


def line_month_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order line's reporting month as a label, such as ``Sep 2013``."""
    lines = read_table(spark, folder, "order_detail")
    return lines.select(
        "salesorderdetailid", month_label("modifieddate").alias("period")
    )


def line_year_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order line's reporting year as a string."""
    lines = read_table(spark, folder, "order_detail")
    return lines.select("salesorderdetailid", year_label("modifieddate").alias("year"))


def order_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Return the numeric year and month of each order's modified date."""
    return read_table(spark, folder, "order_header").select(
        "salesorderid",
        year_number("modifieddate").alias("year"),
        month_number("modifieddate").alias("month"),
    )


def lines_with_territory(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order line with its order's territory, or null if there is none."""
    lines, orders = read_tables(spark, folder, "order_detail", "order_header")
    joined = salted_join(
        lines, orders.select("salesorderid", "territoryid"), "salesorderid", "left"
    )
    return joined.select(
        "salesorderid", "salesorderdetailid", "orderqty", "territoryid"
    )


def lines_with_offer(spark: SparkSession, folder: str) -> DataFrame:
    """Left join order lines to special offers, keeping the join key from both sides."""
    lines, offers = read_tables(spark, folder, "order_detail", "special_offer")
    matched_offer_id = offers["specialofferid"]
    return lines.join(
        offers, lines["specialofferid"] == matched_offer_id, "left"
    ).select(
        "salesorderdetailid",
        lines["specialofferid"],
        matched_offer_id.alias("matched_offerid"),
        "type",
    )


def products_with_subcategory(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's raw subcategory id and the subcategory it resolves to."""
    products, subcategories = read_tables(spark, folder, "product", "subcategory")
    return (
        products.select("productid", F.col("productsubcategoryid").alias("written_id"))
        .join(
            subcategories,
            parse_subcategory_id("written_id") == F.col("productsubcategoryid"),
            "left",
        )
        .select("productid", "written_id", "productsubcategoryid", "name")
    )


def lines_with_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order line with its product name, subcategory name and offer type."""
    return (
        with_subcategory(*read_tables(spark, folder, *LINE_AND_PRODUCT_TABLES))
        .join(read_table(spark, folder, "special_offer"), "specialofferid", "left")
        .select("salesorderdetailid", "product_name", "name", "type")
    )


def seasonal_lines(
    spark: SparkSession, folder: str, offer_type: str = SEASONAL_OFFER_TYPE
) -> DataFrame:
    """Return the order lines whose offer type contains the substring ``offer_type``."""
    lines = filter_by_offer_type(
        *read_tables(spark, folder, "order_detail", "special_offer"), offer_type
    )
    return lines.select("salesorderdetailid", "specialofferid", "type")


def seasonal_cost_by_product(
    spark: SparkSession, folder: str, offer_type: str = SEASONAL_OFFER_TYPE
) -> DataFrame:
    """Return the total discount cost per year and product for offers matching ``offer_type``."""
    return (
        filter_by_offer_type(
            *read_tables(spark, folder, "order_detail", "special_offer"), offer_type
        )
        .groupBy(year_label("modifieddate").alias("year"), "productid")
        .agg(as_double(F.sum(discount_amount())).alias("total_cost"))
    )


def monthly_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return units sold and total sales per month and product."""
    return (
        read_table(spark, folder, "order_detail")
        .groupBy(month_start("modifieddate").alias("month"), "productid")
        .agg(
            F.sum("orderqty").alias("qty_item"),
            as_double(F.sum("linetotal")).alias("total_sales"),
        )
    )


def monthly_order_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct order count and units sold per month.

    An order can span several subcategories, so the per-subcategory order counts don't sum to this count.
    """
    return (
        read_table(spark, folder, "order_detail")
        .groupBy(month_start("modifieddate").alias("month"))
        .agg(
            F.count_distinct("salesorderid").alias("order_cnt"),
            F.sum("orderqty").alias("qty_item"),
        )
    )


def units_with_next_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return yearly units per subcategory name, along with the units of its next year with sales."""
    units = reports.yearly_subcategory_units(
        *read_tables(spark, folder, *LINE_AND_PRODUCT_TABLES)
    )
    return units.withColumn(
        "next_qty", F.lead("qty_item").over(Window.partitionBy("name").orderBy("year"))
    )


def subcategory_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Return unit growth per subcategory name and year, rounded to two decimal places."""
    return reports.yearly_growth(*read_tables(spark, folder, *LINE_AND_PRODUCT_TABLES))


def growth_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Dense rank subcategory years by growth. The row count stays small, so an unpartitioned window is safe."""
    rank = F.dense_rank().over(Window.orderBy(F.desc("qty_diff")))
    return subcategory_growth(spark, folder).withColumn("rk", rank.cast("long"))


def fastest_growth_years(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Return the rows of the growth report with their years and ranks."""
    return top_k_with_ties(subcategory_growth(spark, folder), F.desc("qty_diff"), k)


def territory_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Dense rank territories by units sold within each year."""
    units = reports.yearly_territory_units(
        *read_tables(spark, folder, "order_detail", "order_header")
    )
    rank = F.dense_rank().over(Window.partitionBy("year").orderBy(F.desc("order_cnt")))
    return units.withColumn("rk", rank.cast("long"))


def leading_products_by_year(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Return the products with the ``k`` highest unit counts in each year, including ties."""
    units = (
        read_table(spark, folder, "order_detail")
        .groupBy(year_number("modifieddate").alias("year"), "productid")
        .agg(F.sum("orderqty").alias("qty_item"))
    )
    return top_k_with_ties(units, F.desc("qty_item"), k, by=["year"])


def _read_active_months(spark: SparkSession, folder: str, options: dict) -> DataFrame:
    return reports.active_customer_months(
        read_table(spark, folder, "order_header"), **options
    )


def numbered_customer_months(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return each customer's active months in a year, numbered from 1."""
    row_number = F.row_number().over(Window.partitionBy("customerid").orderBy("month"))
    return _read_active_months(spark, folder, options).withColumn(
        "month_no", row_number.cast("long")
    )


def first_active_months(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return each customer's first active month in a year, which defines their cohort."""
    return top_k_rows(
        _read_active_months(spark, folder, options), ["month"], 1, by=["customerid"]
    ).drop("rk")


def customer_months_with_cohort(
    spark: SparkSession, folder: str, **options
) -> DataFrame:
    """Return each customer's active months with their cohort month and active month count."""
    active = _read_active_months(spark, folder, options)
    cohorts = active.groupBy("customerid").agg(
        F.min("month").alias("month_join"), F.count("*").alias("month_cnt")
    )
    return active.join(cohorts, "customerid", "left")


def customer_cohort_labels(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Label each customer's active months with the corresponding cell of the retention report."""
    return reports.with_cohort_labels(_read_active_months(spark, folder, options))


def stock_with_previous_month(
    spark: SparkSession, folder: str, year: int = 2011
) -> DataFrame:
    """Return monthly units stocked with the previous month's value, keyed by product id rather than name."""
    stock = reports.monthly_product_units(
        read_table(spark, folder, "work_order"), "stockedqty", "stock_qty", year
    )
    return stock.withColumn(
        "stock_prev",
        F.lag("stock_qty").over(Window.partitionBy("productid").orderBy("month")),
    )


def stock_change_by_product(
    spark: SparkSession, folder: str, year: int = 2011
) -> DataFrame:
    """Return the monthly percentage change in units stocked per product, or 0 if there is no previous value."""
    return reports.with_stock_change(stock_with_previous_month(spark, folder, year))


def monthly_sales_with_stock(
    spark: SparkSession, folder: str, year: int = 2011
) -> DataFrame:
    """Left join units sold to units stocked per product and month, keeping the join keys of unmatched rows."""
    lines, work_orders = read_tables(spark, folder, "order_detail", "work_order")
    sold = reports.monthly_product_units(lines, "orderqty", "sales", year)
    stocked = reports.monthly_product_units(work_orders, "stockedqty", "stock", year)
    return sold.join(stocked, ["month", "year", "productid"], "left")


def pending_revisions(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return the pending purchase order revisions for the requested year."""
    revisions = reports.filter_revisions_by_status(
        read_table(spark, folder, "purchase_order"), **options
    )
    return revisions.withColumn("totaldue", as_double("totaldue"))
