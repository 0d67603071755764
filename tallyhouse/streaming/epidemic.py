"""Running vaccination totals, updated incrementally from daily reports that may be late or revised."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.epidemic.series import location_date_window, get_latest_daily_reports
from tallyhouse.functions.dates import month_start
from tallyhouse.functions.numbers import add_known
from tallyhouse.sources.store import Store, StoredTable
from tallyhouse.streaming.job import StreamJob

LOCATION_BUCKETS = 16


def vaccination_totals_job(buckets: int = LOCATION_BUCKETS) -> StreamJob:
    """Build a job that maintains each location's latest daily reports and their running total.

    The table is partitioned by location hash bucket and month. A report rewrites only its own bucket, from its month
    onward. Earlier partitions are not read, because a small table holds their monthly sums. Increase ``buckets`` for
    many locations; the bucket count cannot change once a store exists.
    """
    bucket_expr = f"pmod(hash(location), {buckets})"
    daily_table = StoredTable(
        name="vaccination_totals",
        schema="location string, date date, new_vaccinations bigint, reportedat timestamp_ntz, people_vac bigint",
        key=("location", "date"),
        partition_by=f"concat({bucket_expr}, '_', trunc(date, 'month'))",
    )
    monthly_table = StoredTable(
        "monthly_doses",
        "location string, date date, doses bigint",
        daily_table.key,
        partition_by=bucket_expr,
    )

    def merge(store: Store, reports: DataFrame) -> None:
        batch_partitions = daily_table.partitions_of(reports)
        start_month_by_bucket = dict(
            name.split("_") for name in reversed(batch_partitions)
        )
        bucket_months = (
            name.split("_")
            for name in {*batch_partitions, *store.partitions(daily_table)}
        )
        affected_partitions = [
            f"{bucket}_{month}"
            for bucket, month in bucket_months
            if bucket in start_month_by_bucket
            and month >= start_month_by_bucket[bucket]
        ]

        unchanged_months = store.read(monthly_table, start_month_by_bucket).filter(
            ~daily_table.partition.isin(affected_partitions)
        )
        opening_totals = unchanged_months.groupBy("location").agg(
            F.sum("doses").alias("opening")
        )
        latest_reports = get_latest_daily_reports(
            store.read(daily_table, affected_partitions)
            .drop("people_vac")
            .unionByName(reports)
        )
        running_total = add_known(
            F.col("opening"), F.sum("new_vaccinations").over(location_date_window())
        )
        store.replace(
            daily_table,
            affected_partitions,
            latest_reports.join(opening_totals, "location", "left").withColumn(
                "people_vac", running_total
            ),
        )
        recomputed_months = latest_reports.groupBy("location", month_start("date")).agg(
            F.sum("new_vaccinations")
        )
        store.replace(
            monthly_table,
            start_month_by_bucket,
            unchanged_months.union(recomputed_months),
        )

    inputs = {"vaccinations": ["location", "date", "new_vaccinations", "reportedat"]}
    return StreamJob(
        inputs, merge, result=lambda store: store.read(daily_table).drop("reportedat")
    )


VACCINATION_TOTALS_JOB = vaccination_totals_job()
