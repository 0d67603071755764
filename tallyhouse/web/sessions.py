"""Constants, field paths and flattening helpers for the nested session schema.

A *product row* is one element of ``hits[].product[]`` with its hit and session. It is *paid* if its revenue is not
null, even when that revenue is 0.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import parse_compact_date
from tallyhouse.functions.numbers import add_known
from tallyhouse.sources.schemas import get_schema
from tallyhouse.sources.tables import read_table

SESSION_KEY = ["fullvisitorid", "visitstarttime"]
"""Columns that identify a session. Rows with the same key are duplicates."""

# Values of a hit's ``ecommerceaction.action_type``.
PRODUCT_VIEW = "2"
ADD_TO_CART = "3"
PURCHASE = "6"

PAGE_HIT = "PAGE"
DIRECT_SOURCE = "(direct)"

# Nested field paths for :func:`read_sessions`.
SOURCE = "trafficsource.source"
VISITS = "totals.visits"
PAGEVIEWS = "totals.pageviews"
TRANSACTIONS = "totals.transactions"
BOUNCES = "totals.bounces"
HIT_TIME = "hits.time"
HIT_TYPE = "hits.type"
PAGE_PATH = "hits.page.pagepath"
ACTION = "hits.ecommerceaction.action_type"
SKU = "hits.product.productsku"
PRODUCT_NAME = "hits.product.v2productname"
QUANTITY = "hits.product.productquantity"
REVENUE = "hits.product.productrevenue"
PRICE = "hits.product.productprice"


def read_sessions(spark: SparkSession, folder: str, *fields: str) -> DataFrame:
    """Read sessions, pruning each nested column referenced in ``fields`` to the requested fields.

    ``hits`` accounts for nearly all of the table's size and is excluded unless requested. Spark prunes the other
    columns automatically, but nested schema pruning stops working for all structs once arrays are exploded twice.
    """
    pruned_columns = {"hits", *(field.partition(".")[0] for field in fields)}
    other_columns = [
        name for name in get_schema("sessions").names if name not in pruned_columns
    ]
    return read_table(spark, folder, "sessions", [*other_columns, *fields])


def filter_by_date_range(sessions: DataFrame, start: str, end: str) -> DataFrame:
    """Return sessions from ``start`` to ``end`` inclusive (``YYYYMMDD``). Enables partition pruning on daily shards."""
    return sessions.filter(F.col("date").between(start, end))


def explode_products(sessions: DataFrame) -> DataFrame:
    """Explode ``hits`` into one row per product, with ``hit``, ``item`` and their zero-based indexes.

    Sessions and hits without products produce no rows.
    """
    hits = sessions.select("*", F.posexplode("hits").alias("hit_index", "hit")).drop(
        "hits"
    )
    return hits.select("*", F.posexplode("hit.product").alias("item_index", "item"))


def explode_paid_products(sessions: DataFrame) -> DataFrame:
    """Return the product rows with non-null revenue."""
    return explode_products(sessions).filter(is_paid())


def is_paid() -> Column:
    """Return whether a product row has non-null revenue."""
    return F.col("item.productrevenue").isNotNull()


def has_action(action_type: str) -> Column:
    """Return whether a product row's hit has the given action type."""
    return F.col("hit.ecommerceaction.action_type") == action_type


def has_transaction() -> Column:
    """Return whether a session's totals include at least one transaction; never null."""
    return F.zeroifnull("totals.transactions") >= 1


def hit_count() -> Column:
    """Return the number of hits in a session, or 0 if ``hits`` is null."""
    return F.zeroifnull(F.array_size("hits"))


def session_products() -> Column:
    """Flatten the products of all hits in a session into one array."""
    return F.flatten(F.array_compact("hits.product"))


def session_revenue() -> Column:
    """Return a session's revenue in micros, or null if it has no paid rows."""

    def add_item_revenue(acc: Column, item: Column) -> Column:
        return add_known(acc, item["productrevenue"])

    def add_hit_revenue(acc: Column, hit: Column) -> Column:
        return F.coalesce(F.aggregate(hit["product"], acc, add_item_revenue), acc)

    return F.aggregate("hits", F.lit(None).cast("long"), add_hit_revenue)


def session_product_rows(sessions: DataFrame) -> DataFrame:
    """Return all product rows as a flat table, with one-based hit and product positions."""
    return explode_products(
        sessions.withColumn("day", parse_compact_date("date"))
    ).select(
        *SESSION_KEY,
        "day",
        (F.col("hit_index") + 1).cast("long").alias("hit_no"),
        (F.col("item_index") + 1).cast("long").alias("product_no"),
        "hit.ecommerceaction.action_type",
        "item.productsku",
        "item.v2productname",
        "item.productquantity",
        "item.productrevenue",
    )
