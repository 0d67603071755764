"""Sales over time and across the product hierarchy. As in the standard reports, lines are not deduplicated."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.bitsets import bitmap_cardinality, bitmap_agg, bitmap_bucket
from tallyhouse.functions.dates import month_start, calendar_months_between, year_number
from tallyhouse.functions.numbers import as_double, safe_divide
from tallyhouse.operators.running import (
    group_sum,
    row_position,
    running_sum,
    with_window_measures,
)
from tallyhouse.sales.lines import gross_amount, with_subcategory
from tallyhouse.sales.statuses import SHIPPED
from tallyhouse.sources.scratch import materialize


def sales_trailing_months(
    order_detail: DataFrame,
    product: DataFrame,
    subcategory: DataFrame,
    months: int = 12,
) -> DataFrame:
    """Return units, sales value and distinct orders per month and subcategory name over the trailing ``months``.

    Distinct counts are not additive across months, so an order is counted in a given month only if its previous month
    falls outside the window. This allows exploding the small monthly aggregates across the windows instead of the
    order lines.
    """
    order_totals = (
        with_subcategory(order_detail, product, subcategory)
        .groupBy("name", "salesorderid", month_start("modifieddate").alias("sold_in"))
        .agg(F.sum("orderqty").alias("units"), F.sum("linetotal").alias("value"))
    )
    previous_month = F.lag("sold_in").over(
        Window.partitionBy("name", "salesorderid").orderBy("sold_in")
    )
    monthly_totals = (
        order_totals.withColumn(
            "gap",
            F.least(calendar_months_between("sold_in", previous_month), F.lit(months)),
        )
        .groupBy("name", "sold_in", "gap")
        .agg(
            F.sum("units").alias("units"),
            F.sum("value").alias("value"),
            F.count("*").alias("orders"),
        )
    )
    last_month = order_detail.agg(month_start(F.max("modifieddate"))).scalar()
    return (
        monthly_totals.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(months - 1)))
        )
        .withColumn("month", F.add_months("sold_in", "age"))
        .filter(F.col("month") <= last_month)
        .groupBy("month", "name")
        .agg(
            F.sum("units").alias("qty_item"),
            as_double(F.sum("value")).alias("total_sales"),
            F.sum(F.when(F.col("age") + F.col("gap") >= months, F.col("orders"))).alias(
                "order_cnt"
            ),
        )
    )


def sales_hierarchy_rollup(
    order_detail: DataFrame, product: DataFrame, subcategory: DataFrame
) -> DataFrame:
    """Roll up yearly units, sales value and distinct orders at product, subcategory, category and company level.

    IDs below a row's ``level`` are null. An unknown subcategory also has null IDs and is aggregated as its own group.
    """
    hierarchy = ["year", "productcategoryid", "productsubcategoryid", "productid"]
    level = (
        F.when(F.grouping("productcategoryid") == 1, "total")
        .when(F.grouping("productsubcategoryid") == 1, "category")
        .when(F.grouping("productid") == 1, "subcategory")
        .otherwise("product")
    )
    return (
        with_subcategory(order_detail, product, subcategory)
        .withColumns(
            {
                "year": year_number("modifieddate"),
                "block": bitmap_bucket("salesorderid"),
            }
        )
        .groupingSets(
            [["block", *hierarchy[:depth]] for depth in range(1, len(hierarchy) + 1)],
            "block",
            *hierarchy,
        )
        .agg(
            level.alias("level"),
            F.sum("orderqty").alias("units"),
            F.sum("linetotal").alias("value"),
            bitmap_agg("salesorderid").alias("ids"),
        )
        .groupBy("year", "level", *hierarchy[1:])
        .agg(
            F.sum("units").alias("units"),
            as_double(F.sum("value")).alias("sales_value"),
            bitmap_cardinality("ids").alias("order_cnt"),
        )
    )


def product_abc_classes(
    order_detail: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank each year's products by sales value and assign ABC classes by cumulative share.

    A product is ``A`` if higher-ranked products account for less than ``a_percent`` of the year's value, ``B`` if less
    than ``b_percent``, and ``C`` otherwise. Products without positive sales are excluded.
    """
    sales_value = F.col("sales_value")
    yearly_sales = (
        order_detail.groupBy(year_number("modifieddate").alias("year"), "productid")
        .agg(F.sum("linetotal").alias("sales_value"))
        .filter(sales_value > 0)
    )
    measures = {
        "sales_rank": row_position(),
        "so_far": running_sum(sales_value),
        "total": group_sum(sales_value),
    }
    ranked = with_window_measures(
        yearly_sales, ["year"], [-sales_value, "productid"], **measures
    )
    preceding_sum_x100 = (F.col("so_far") - sales_value) * 100
    abc_class = (
        F.when(preceding_sum_x100 < F.col("total") * a_percent, "A")
        .when(preceding_sum_x100 < F.col("total") * b_percent, "B")
        .otherwise("C")
    )
    return ranked.select(
        "year",
        "productid",
        as_double("sales_value"),
        "sales_rank",
        safe_divide("so_far", "total").alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def order_value_quantiles(order_header: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Return the approximate median, 90th and 99th percentile of shipped order values per year and territory.

    Each estimate is an actual value from its group, with a relative rank error of at most ``1 / accuracy``.
    Only quantile sketches are shuffled.
    """
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx(
        as_double("subtotal"), list(quantiles.values()), accuracy
    )
    return (
        order_header.filter(
            (F.col("status") == SHIPPED) & F.col("subtotal").isNotNull()
        )
        .groupBy(year_number("modifieddate").alias("year"), "territoryid")
        .agg(
            F.count("*").alias("order_cnt"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def sales_growth_bridge(
    order_detail: DataFrame, product: DataFrame, subcategory: DataFrame
) -> DataFrame:
    """Decompose each subcategory's year-over-year change in sales value, one driver at a time.

    ``after_lost`` excludes products that stopped selling. Products sold in both years are then restated at the current
    year's units (``after_volume``), list prices (``after_price``) and discounts (``after_discount``); new products
    account for the rest of ``sales_value``. Only lines with a positive quantity, a positive price and a non-null total
    are included. Lines are not deduplicated.
    """
    valid_lines = order_detail.filter(
        (F.col("orderqty") > 0)
        & (F.col("unitprice") > 0)
        & F.col("linetotal").isNotNull()
    )
    agg_exprs = (
        F.sum("orderqty").alias("units"),
        F.sum(gross_amount()).alias("gross"),
        F.sum("linetotal").alias("net"),
    )
    by_product_year = valid_lines.groupBy(
        "productid", year_number("modifieddate").alias("year")
    )
    yearly_sales = materialize(by_product_year.agg(F.struct(*agg_exprs).alias("now")))
    year = F.col("year")
    prior_year_sales = yearly_sales.select("productid", year + 1, "now").toDF(
        "productid", "year", "before"
    )
    yoy_sales = yearly_sales.join(prior_year_sales, ["productid", "year"], "full")
    min_year, max_year = yearly_sales.agg(F.min(year), F.max(year)).first()

    current, prior = F.col("now"), F.col("before")
    bridge_steps = {
        "prev_value": prior.net,
        "after_lost": F.when(current.isNotNull(), prior.net),
        "after_volume": prior.net * safe_divide(current.units, prior.units),
        "after_price": prior.net * safe_divide(current.gross, prior.gross),
        "after_discount": F.when(prior.isNotNull(), current.net),
        "sales_value": current.net,
    }
    return (
        with_subcategory(
            yoy_sales.filter((year > min_year) & (year <= max_year)),
            product,
            subcategory,
            DataFrame.join,
        )
        .groupBy("productsubcategoryid", "year")
        .agg(
            *(
                as_double(F.zeroifnull(F.sum(value))).alias(name)
                for name, value in bridge_steps.items()
            )
        )
    )
