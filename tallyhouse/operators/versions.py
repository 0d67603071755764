"""Deduplication of repeated or revised records, keeping the latest version."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_latest_records(
    df: DataFrame, key_cols: Sequence[str], version_col: str
) -> DataFrame:
    """Return the row with the highest ``version_col`` for each key, preserving its null values.

    Rows with the same key and version must be exact duplicates.

    Uses an aggregate rather than a window: each task shuffles only one row per key, however many versions it holds,
    and columns unused downstream are pruned from the scan.
    """
    latest_values = [
        F.max_by(name, version_col).alias(name)
        for name in df.columns
        if name not in key_cols
    ]
    return df.groupBy(*key_cols).agg(*latest_values).select(*df.columns)
