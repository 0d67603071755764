"""Exact distinct counts of integer ids using 64-bit bitmaps.

Group by the grouping keys plus :func:`bitmap_bucket` and aggregate with :func:`bitmap_agg`, then group by the keys
alone and aggregate with :func:`bitmap_cardinality`. ``count_distinct`` shuffles one row per group and id. This shuffles
one row per group and bucket, which is never more, and far fewer when ids are clustered, like one month's order ids.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def bitmap_bucket(column: str) -> Column:
    """Return the bucket number of an id, where each bucket covers 64 consecutive ids."""
    return F.shiftright(column, 6)


def bitmap_agg(column: str) -> Column:
    """Aggregate the ids in one bucket into a bigint bitmap with one bit per id."""
    return F.bit_or(F.expr(f"shiftleft(1L, int({column} & 63))"))


def bitmap_cardinality(bitmap_col: str) -> Column:
    """Aggregate the bitmaps of distinct buckets into a distinct id count."""
    return F.sum(F.bit_count(bitmap_col))
