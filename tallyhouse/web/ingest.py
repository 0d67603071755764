"""Incremental loading of session exports, and summary statistics for the loaded data."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import compact_month, parse_compact_date
from tallyhouse.operators.merges import filter_new_keys
from tallyhouse.sources import files
from tallyhouse.sources.shards import append_to_shards, read_shards
from tallyhouse.sources.text_files import LoadResult
from tallyhouse.web.sessions import (
    SESSION_KEY,
    hit_count,
    session_products,
    session_revenue,
)

LATE_THRESHOLD_DAYS = 2


def load_exports(
    spark: SparkSession, exports: Mapping[str, DataFrame], shards_path: str
) -> None:
    """Load named exports in order, writing a completion marker for each so that a restart skips it."""
    for name, export in exports.items():
        marker_path = f"{shards_path}/_receipts/{name}.json"
        if not files.exists(spark, marker_path):
            load_export(export, shards_path)
            files.write_json(spark, marker_path, {"export": name})


def load_export(export: DataFrame, shards_path: str) -> None:
    """Append an export's new sessions to their daily shards, skipping sessions that are already stored.

    Only the session keys for the export's dates are read, and no existing file is rewritten. The load is idempotent:
    the shards are the record of what has been loaded, so a retry after any failure writes only the missing sessions.
    """
    dates = {row.date for row in export.select("date").distinct().collect()}
    existing_keys = read_shards(
        export.sparkSession, shards_path, lambda date: date in dates, SESSION_KEY
    )
    append_to_shards(filter_new_keys(export, existing_keys, SESSION_KEY), shards_path)


def _hit_and_product_counts() -> list[Column]:
    product_cnt = F.zeroifnull(F.array_size(session_products()))
    return [
        F.sum(hit_count()).alias("hit_cnt"),
        F.sum(product_cnt).alias("product_row_cnt"),
    ]


def summarise_shards(sessions: DataFrame) -> DataFrame:
    """Count sessions, hits, product rows and late-arriving sessions per date."""
    is_late = (
        F.datediff("exportedat", parse_compact_date("date")) >= LATE_THRESHOLD_DAYS
    )
    return sessions.groupBy("date").agg(
        F.count("*").alias("session_cnt"),
        *_hit_and_product_counts(),
        F.count_if(is_late).alias("late_cnt"),
    )


def summarise_load(load_result: LoadResult) -> DataFrame:
    """Summarise a text load's rows, hits, product rows and revenue by month. Rejected lines get a null month."""
    accepted = load_result.accepted.groupBy(compact_month("date").alias("month")).agg(
        F.count("*").alias("row_cnt"),
        *_hit_and_product_counts(),
        F.sum(session_revenue()).alias("revenue_micros"),
    )
    rejected = load_result.rejected.agg(F.count("*").alias("row_cnt")).filter(
        F.col("row_cnt") > 0
    )
    return accepted.unionByName(rejected, allowMissingColumns=True).fillna(0)
