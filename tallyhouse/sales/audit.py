"""Data quality checks for order lines, orders and products whose keys or amounts would distort the sales reports."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.rules import violated_rules
from tallyhouse.sales.lines import discount_amount, gross_amount, parse_subcategory_id

TOLERANCE = Decimal("0.01")


def sales_integrity_audit(
    order_detail: DataFrame,
    order_header: DataFrame,
    product: DataFrame,
    subcategory: DataFrame,
    special_offer: DataFrame,
) -> DataFrame:
    """Return one row per violated ``rule`` and ``record_id``, the id of the offending line, order or product.

    Amounts are compared as exact decimals and may differ by up to ``TOLERANCE``. Null amounts are not violations.
    """
    lines = order_detail.groupBy(
        "salesorderdetailid",
        "salesorderid",
        "productid",
        "specialofferid",
        "orderqty",
        "unitprice",
        "linetotal",
    ).agg(F.count("*").alias("copies"))
    return (
        _line_violations(lines, order_header, product, special_offer)
        .union(_order_violations(order_header, lines))
        .union(_product_violations(product, subcategory))
    )


def _line_violations(
    lines: DataFrame, order_header: DataFrame, product: DataFrame, offers: DataFrame
) -> DataFrame:
    match_flag = F.lit(True)
    joined = (
        lines.join(
            order_header.select("salesorderid", match_flag.alias("header")),
            "salesorderid",
            "left",
        )
        .join(
            product.select("productid", match_flag.alias("product")),
            "productid",
            "left",
        )
        .join(
            offers.select("specialofferid", "discountpct", match_flag.alias("offer")),
            "specialofferid",
            "left",
        )
    )
    expected_total = gross_amount() - discount_amount()
    return _explode_violations(
        joined,
        "salesorderdetailid",
        repeated_line=F.col("copies") > 1,
        no_header=F.col("header").isNull(),
        no_product=F.col("product").isNull(),
        no_offer=F.col("offer").isNull(),
        bad_quantity=F.col("orderqty") < 1,
        bad_linetotal=F.abs(F.col("linetotal") - expected_total) > TOLERANCE,
    )


def _order_violations(order_header: DataFrame, lines: DataFrame) -> DataFrame:
    totals = lines.groupBy("salesorderid").agg(
        F.count("*").alias("lines"), F.sum("linetotal").alias("line_sum")
    )
    return _explode_violations(
        order_header.join(totals, "salesorderid", "left"),
        "salesorderid",
        no_lines=F.col("lines").isNull(),
        bad_subtotal=F.abs(F.col("subtotal") - F.col("line_sum")) > TOLERANCE,
    )


def _product_violations(product: DataFrame, subcategory: DataFrame) -> DataFrame:
    products = product.select(
        "productid", parse_subcategory_id("productsubcategoryid").alias("wanted")
    )
    joined = products.join(
        subcategory, F.col("wanted") == F.col("productsubcategoryid"), "left"
    )
    return _explode_violations(
        joined, "productid", no_subcategory=F.col("productsubcategoryid").isNull()
    )


def _explode_violations(df: DataFrame, id_col: str, **rules: Column) -> DataFrame:
    return df.select(
        F.explode(violated_rules(**rules)).alias("rule"),
        F.col(id_col).alias("record_id"),
    )
