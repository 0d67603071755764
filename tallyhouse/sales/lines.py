"""Order line enrichment and lookup joins.

The product and order tables grow with the business, so they have no broadcast hint. Spark broadcasts them while they
are small; beyond that, skewed join keys (best sellers and very large orders) are salted.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import as_double
from tallyhouse.operators.joins import fits_broadcast, salted_join

SEASONAL_OFFER_TYPE = "Seasonal Discount"


def parse_subcategory_id(col_name: str) -> Column:
    """Parse a string id as an integer: ``2.0``, ``02`` and `` 2 `` give 2; ``2.5`` and ``n/a`` give null."""
    decimal_id = F.col(col_name).try_cast("decimal(38,18)")
    integer_id = decimal_id.try_cast("long")
    return F.when(decimal_id == integer_id, integer_id)


def with_subcategory(
    df: DataFrame,
    product: DataFrame,
    subcategory: DataFrame,
    join_fn: Callable[..., DataFrame] = salted_join,
) -> DataFrame:
    """Add ``product_name`` and the subcategory columns by joining on ``productid``. Unmatched rows get nulls.

    Input that is already aggregated per product has no hot keys, so callers can pass a ``join_fn`` without skew detection.
    """
    products = product.select(
        "productid",
        F.col("name").alias("product_name"),
        parse_subcategory_id("productsubcategoryid").alias("_subcategory"),
    )
    return (
        join_fn(df, products, "productid", "left")
        .join(
            subcategory, F.col("_subcategory") == F.col("productsubcategoryid"), "left"
        )
        .drop("_subcategory")
    )


def sum_by_subcategory(
    lines: DataFrame,
    product: DataFrame,
    subcategory: DataFrame,
    by: Sequence[str],
    **measures: Column
) -> DataFrame:
    """Sum ``measures`` grouped by the ``by`` columns, which can come from the lines or their subcategory.

    If the product table is too large to broadcast, lines are pre-aggregated per product. Only those partial sums are
    shuffled, so best sellers don't skew the join.
    """
    line_group_cols = [name for name in by if name in lines.columns]
    sum_exprs = [F.sum(name).alias(name) for name in measures]
    df = lines.withColumns(measures)
    if not fits_broadcast(product):
        df = df.groupBy("productid", *line_group_cols).agg(*sum_exprs)
    return (
        with_subcategory(df, product, subcategory, DataFrame.join)
        .groupBy(*by)
        .agg(*sum_exprs)
    )


def filter_by_offer_type(
    order_detail: DataFrame, special_offer: DataFrame, offer_type: str
) -> DataFrame:
    """Join lines to their offers, keeping those whose type contains ``offer_type`` (case- and whitespace-sensitive)."""
    return order_detail.join(
        special_offer.filter(F.col("type").contains(offer_type)), "specialofferid"
    )


def gross_amount() -> Column:
    """Return a line's value before discount, as an exact decimal."""
    # At precision 38, a further multiplication would make Spark drop two of the discount's eight decimal places.
    return (F.col("unitprice") * F.col("orderqty")).cast("decimal(30,4)")


def discount_amount() -> Column:
    """Return the discount from a line's offer, as an exact decimal."""
    return F.col("discountpct") * gross_amount()


def order_lines_enriched(
    order_detail: DataFrame,
    order_header: DataFrame,
    product: DataFrame,
    subcategory: DataFrame,
    special_offer: DataFrame,
) -> DataFrame:
    """Enrich every line with its order, product, subcategory and offer. Unmatched lines are kept with nulls."""
    orders = order_header.select("salesorderid", "customerid", "territoryid", "status")
    return (
        with_subcategory(
            salted_join(order_detail, orders, "salesorderid", "left"),
            product,
            subcategory,
        )
        .join(special_offer, "specialofferid", "left")
        .select(
            "salesorderdetailid",
            "salesorderid",
            "productid",
            "specialofferid",
            "orderqty",
            as_double("unitprice"),
            as_double("linetotal"),
            "modifieddate",
            "customerid",
            "territoryid",
            "status",
            "product_name",
            F.col("name").alias("subcategory_name"),
            F.col("type").alias("offer_type"),
            as_double(discount_amount()).alias("discount_amount"),
        )
    )
