"""Streaming jobs that compute traffic, revenue and visits from web sessions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import SECONDS_PER_DAY, parse_compact_date
from tallyhouse.functions.numbers import from_micros, percentage, sum_micros
from tallyhouse.operators.intervals import merge_intervals
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.operators.merges import (
    increment_totals,
    cached,
    upsert_latest,
    filter_new_keys,
)
from tallyhouse.sources.store import Store, StoredTable
from tallyhouse.streaming.job import StreamJob
from tallyhouse.web.sessions import (
    HIT_TIME,
    HIT_TYPE,
    PAGE_HIT,
    REVENUE,
    SESSION_KEY,
    SOURCE,
    explode_paid_products,
)

REVENUE_WINDOW_DAYS = 7
VISIT_GAP_MS = 30 * 60 * 1000

SEEN_SESSIONS = StoredTable(
    name="seen_sessions",
    schema="fullvisitorid string, visitstarttime bigint, day date",
    key=tuple(SESSION_KEY),
    partition_by="trunc(day, 'month')",
)

DAILY_TRAFFIC = StoredTable(
    name="daily_traffic",
    schema="day date, source string, session_cnt bigint, visits bigint, pageviews bigint, transactions bigint,"
    " bounces bigint",
    key=("day", "source"),
    partition_by=SEEN_SESSIONS.partition_by,
)

WINDOW_REVENUE = StoredTable(
    name="window_revenue",
    schema="window_start date, source string, paid_row_cnt bigint, revenue double",
    key=("window_start", "source"),
    partition_by="trunc(window_start, 'month')",
)

VISIT_CHANGES = StoredTable(
    name="visit_changes",
    schema="fullvisitorid string, start_ms bigint, end_ms bigint, hit_cnt bigint, pageviews bigint, week bigint,"
    " sign int",
    key=("fullvisitorid", "start_ms", "hit_cnt", "week", "sign"),
    partition_by="week",
)
"""Changelog of visit inserts (``sign`` 1) and retractions (-1), with a row for each week that a visit overlaps."""

_VISIT_COLUMNS = ["fullvisitorid", "start_ms", "end_ms", "hit_cnt", "pageviews"]


def _with_day(sessions: DataFrame) -> DataFrame:
    return sessions.withColumn("day", parse_compact_date("date"))


def _filter_new_sessions(store: Store, sessions: DataFrame) -> DataFrame:
    return filter_new_keys(
        sessions,
        store.read(SEEN_SESSIONS, SEEN_SESSIONS.partitions_of(sessions)),
        SESSION_KEY,
    )


def merge_traffic(store: Store, sessions: DataFrame) -> None:
    """Deduplicate sessions and add their counters to the daily totals per source."""
    flattened_df = _with_day(sessions).select(*SESSION_KEY, "day", SOURCE, "totals.*")
    with cached(_filter_new_sessions(store, flattened_df)) as new_sessions:
        partitions = store.append(SEEN_SESSIONS, new_sessions).partitions
        increment_totals(
            store,
            DAILY_TRAFFIC,
            new_sessions.withColumn("session_cnt", F.lit(1)),
            partitions,
        )


DAILY_TRAFFIC_JOB = StreamJob(
    inputs={"sessions": [*SESSION_KEY, "date", SOURCE, "totals"]},
    merge=merge_traffic,
    result=lambda store: store.read(DAILY_TRAFFIC).withColumn(
        "bounce_rate", percentage("bounces", "visits")
    ),
)


def sliding_revenue(sessions: DataFrame) -> DataFrame:
    """Aggregate paid row count and revenue per source over seven-day windows that slide by one day.

    Sessions are not deduplicated. On a stream this uses Spark's built-in stateful aggregation, since one state row
    per day and source is small enough to retain indefinitely.
    """
    day = parse_compact_date("date")
    return (
        explode_paid_products(sessions)
        .withColumn(
            "days_before",
            F.explode(F.sequence(F.lit(0), F.lit(REVENUE_WINDOW_DAYS - 1))),
        )
        .groupBy(F.date_sub(day, "days_before").alias("window_start"), SOURCE)
        .agg(
            F.count("*").alias("paid_row_cnt"),
            from_micros(sum_micros("item.productrevenue")).alias("revenue"),
        )
    )


def merge_window_revenue(store: Store, updates: DataFrame) -> None:
    """Upsert the updated windows. ``paid_row_cnt`` only increases, so it serves as the version column."""
    upsert_latest(
        store,
        WINDOW_REVENUE,
        updates,
        WINDOW_REVENUE.partitions_of(updates),
        "paid_row_cnt",
    )


WINDOW_REVENUE_JOB = StreamJob(
    inputs={"sessions": ["date", SOURCE, REVENUE]},
    prepare=sliding_revenue,
    output_mode="update",
    merge=merge_window_revenue,
    result=lambda store: store.read(WINDOW_REVENUE),
)


def merge_visits(store: Store, sessions: DataFrame) -> None:
    """Sessionize the hits of new sessions into visits, using a 30-minute inactivity gap.

    A late hit can extend a stored visit or bridge two. The batch's hits are therefore reduced to time spans, which
    are then merged with any stored visits within the gap. Only the week partitions around those spans are read, and
    only changed visits are written.
    """
    with cached(
        _filter_new_sessions(store, _with_day(sessions))
    ) as new_sessions, cached(
        _merge_visit_spans(_hits_as_visits(new_sessions))
    ) as spans:
        store.append(SEEN_SESSIONS, new_sessions)
        lookup_ranges = (
            spans.withColumn("week", _explode_weeks(VISIT_GAP_MS))
            .groupBy("fullvisitorid", "week")
            .agg(
                (F.min("start_ms") - VISIT_GAP_MS).alias("since"),
                (F.max("end_ms") + VISIT_GAP_MS).alias("until"),
            )
        )
        stored_changes = store.read(
            VISIT_CHANGES, VISIT_CHANGES.partitions_of(lookup_ranges)
        )
        overlaps_range = (F.col("end_ms") >= F.col("since")) & (
            F.col("start_ms") <= F.col("until")
        )
        with cached(
            _get_current_visits(
                skew_aware_join(
                    stored_changes, lookup_ranges, ["fullvisitorid", "week"]
                ).filter(overlaps_range)
            )
        ) as affected_visits:
            merged_visits = _merge_visit_spans(affected_visits.union(spans)).withColumn(
                "sign", F.lit(1)
            )
            changes = merged_visits.union(
                affected_visits.withColumn("sign", F.lit(-1))
            ).groupBy(_VISIT_COLUMNS)
            changes = changes.agg(F.sum("sign").cast("int").alias("sign")).filter(
                F.col("sign") != 0
            )
            store.append(VISIT_CHANGES, changes.withColumn("week", _explode_weeks()))


def stored_visits(store: Store) -> DataFrame:
    """Return all current visits with their start time, end time, hit count and pageviews."""
    return _get_current_visits(store.read(VISIT_CHANGES))


def _get_current_visits(changes: DataFrame) -> DataFrame:
    return (
        changes.groupBy(_VISIT_COLUMNS)
        .agg(F.sum("sign").alias("sign"))
        .filter(F.col("sign") > 0)
        .drop("sign")
    )


def _merge_visit_spans(spans: DataFrame) -> DataFrame:
    return merge_intervals(
        spans,
        "fullvisitorid",
        "start_ms",
        "end_ms",
        VISIT_GAP_MS,
        ["hit_cnt", "pageviews"],
    )


def _explode_weeks(margin_ms: int = 0) -> Column:
    """Generate a row for each week that a span overlaps, after padding both ends by ``margin_ms``."""
    bounds = F.col("start_ms") - margin_ms, F.col("end_ms") + margin_ms
    return F.explode(
        F.sequence(*(F.floor(bound / (7 * SECONDS_PER_DAY * 1000)) for bound in bounds))
    )


def _hits_as_visits(sessions: DataFrame) -> DataFrame:
    hit_time_ms = F.col("visitstarttime") * 1000 + F.col("time")
    return (
        sessions.select(*SESSION_KEY, F.inline("hits"))
        .filter(F.col("time").isNotNull())
        .select(
            "fullvisitorid",
            hit_time_ms.alias("start_ms"),
            hit_time_ms.alias("end_ms"),
            F.lit(1).alias("hit_cnt"),
            F.col("type").eqNullSafe(PAGE_HIT).cast("int").alias("pageviews"),
        )
    )


VISITS_JOB = StreamJob(
    inputs={"sessions": [*SESSION_KEY, "date", HIT_TIME, HIT_TYPE]},
    merge=merge_visits,
    result=stored_visits,
)
