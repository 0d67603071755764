"""Date spines that cover a table's date range without gaps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def build_daily_spine(df: DataFrame, date_col: str) -> DataFrame:
    """Return one row per day between the minimum and maximum of ``date_col``, inclusive."""
    return _build_date_spine(df, date_col, "INTERVAL 1 DAY")


def build_monthly_spine(df: DataFrame, date_col: str) -> DataFrame:
    """Return one row per month between the minimum and maximum of a column of month start dates, inclusive."""
    return _build_date_spine(df, date_col, "INTERVAL 1 MONTH")


def _build_date_spine(df: DataFrame, date_col: str, step: str) -> DataFrame:
    dates = df.agg(
        F.sequence(F.min(date_col), F.max(date_col), F.expr(step)).alias("dates")
    )
    return dates.select(F.explode("dates").alias(date_col))
