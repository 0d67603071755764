"""Visitor profile, retention and page metrics. Duplicate sessions are counted once.

Shop terminals share one visitor id, which skews the data, so no window here is partitioned by visitor over raw
sessions. Windows are applied only after sessions are aggregated per visitor and day or week.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import (
    compact_month,
    calendar_days_between,
    parse_compact_date,
    week_start,
)
from tallyhouse.functions.numbers import (
    from_micros,
    percentage,
    safe_divide,
    sum_micros,
)
from tallyhouse.operators.calendar import build_daily_spine
from tallyhouse.operators.running import row_position, with_window_measures
from tallyhouse.web.sessions import PAGE_HIT, SESSION_KEY, session_revenue


def purchaser_session_metrics(sessions: DataFrame) -> DataFrame:
    """Aggregate monthly pageviews, transactions and revenue for sessions with and without a paid product row."""
    deduped = sessions.select(
        *SESSION_KEY,
        compact_month("date").alias("month"),
        "totals.pageviews",
        "totals.transactions",
        session_revenue().alias("micros"),
    ).distinct()
    segment = F.when(F.col("micros").isNotNull(), "purchase").otherwise("no_purchase")
    visitor_cnt = F.count_distinct("fullvisitorid")
    return deduped.groupBy("month", segment.alias("segment")).agg(
        F.count("*").alias("session_cnt"),
        visitor_cnt.alias("visitor_cnt"),
        safe_divide(F.sum("pageviews"), visitor_cnt).alias("pageviews_per_visitor"),
        safe_divide(F.sum("transactions"), visitor_cnt).alias(
            "transactions_per_visitor"
        ),
        safe_divide(from_micros(sum_micros("micros")), F.count("*")).alias(
            "revenue_per_session"
        ),
    )


def visitor_profiles(sessions: DataFrame) -> DataFrame:
    """Return one row per visitor with first source, activity, revenue, and sessions and days to first purchase."""
    deduped = sessions.select(
        *SESSION_KEY,
        parse_compact_date("date").alias("day"),
        "trafficsource.source",
        "totals.pageviews",
        session_revenue().alias("micros"),
    ).distinct()
    numbered = with_window_measures(
        deduped, ["fullvisitorid"], ["visitstarttime"], number=row_position()
    )
    purchase_session_number = F.when(F.col("micros").isNotNull(), F.col("number"))
    first_day = F.min_by("day", "number")
    return numbered.groupBy("fullvisitorid").agg(
        first_day.alias("first_day"),
        F.max_by("day", "number").alias("last_day"),
        F.min_by("source", "number").alias("first_source"),
        F.count("*").alias("session_cnt"),
        F.sum("pageviews").alias("pageviews"),
        from_micros(sum_micros("micros")).alias("revenue"),
        F.min(purchase_session_number).alias("sessions_to_purchase"),
        calendar_days_between(
            F.min_by("day", purchase_session_number), first_day
        ).alias("days_to_purchase"),
    )


def visitor_weekly_retention(sessions: DataFrame) -> DataFrame:
    """Compute weekly retention rates by cohort week and the medium of each visitor's first session."""
    visitor_weeks = sessions.groupBy(
        "fullvisitorid", week_start(parse_compact_date("date")).alias("week")
    ).agg(
        F.min(F.struct("date", "visitstarttime", "trafficsource.medium")).alias(
            "opening"
        )
    )
    visitor_window = Window.partitionBy("fullvisitorid")
    cohort_counts = (
        visitor_weeks.select(
            "week",
            F.min("week").over(visitor_window).alias("cohort_week"),
            F.min("opening").over(visitor_window)["medium"].alias("medium"),
        )
        .groupBy(
            "cohort_week",
            "medium",
            (calendar_days_between("week", "cohort_week") / 7)
            .cast("long")
            .alias("weeks_since"),
        )
        .agg(F.count("*").alias("visitor_cnt"))
    )
    cohort_size = F.first("visitor_cnt").over(
        Window.partitionBy("cohort_week", "medium").orderBy("weeks_since")
    )
    return cohort_counts.withColumn(
        "retention_rate", safe_divide("visitor_cnt", cohort_size)
    )


def rolling_active_visitors(
    sessions: DataFrame, spans: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Count each day's new visitors and the exact distinct visitors in each trailing window of ``spans`` days.

    A visitor's active day counts towards a window only if their previous active day falls outside it. This turns
    distinct counts into sums over a small histogram of days and gaps, so visitor rows are never exploded per window.
    """
    max_span = max(spans)
    visitor_days = sessions.select(
        "fullvisitorid", parse_compact_date("date").alias("day")
    )
    previous_day = F.lag("day").over(Window.partitionBy("fullvisitorid").orderBy("day"))
    histogram = (
        visitor_days.distinct()
        .withColumn("absence", F.datediff("day", previous_day))
        .groupBy("day", F.least("absence", F.lit(max_span)).alias("gap"))
        .agg(
            F.count("*").alias("visitors"),
            F.count_if(F.col("absence").isNull()).alias("newcomers"),
        )
    )

    age = F.col("age")

    def count_active_visitors(span: int) -> Column:
        is_first_in_window = (age < span) & (age + F.col("gap") >= span)
        return F.sum(F.when(is_first_in_window, F.col("visitors"))).alias(
            f"active_{span}d"
        )

    counts = (
        histogram.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max_span - 1)))
        )
        .groupBy(F.date_add("day", age).alias("day"))
        .agg(
            *map(count_active_visitors, spans),
            F.sum(F.when(age == 0, F.col("newcomers"))).alias("new_visitors"),
        )
    )
    return build_daily_spine(visitor_days, "day").join(counts, "day", "left").fillna(0)


def landing_page_stats(sessions: DataFrame) -> DataFrame:
    """Compute views, entrances, exits, bounce rate and average seconds to the next view per page path.

    Query strings are stripped from the paths. A session's hits array is already ordered, so pairing each view with
    the next needs no window function.
    """

    def is_pageview(hit: Column) -> Column:
        return (hit["type"] == PAGE_HIT) & hit["page"]["pagepath"].isNotNull()

    def to_pageview(hit: Column) -> Column:
        return F.struct(
            F.substring_index(hit["page"]["pagepath"], "?", 1).alias("page"),
            hit["time"].alias("time"),
        )

    pageviews = F.transform(F.filter("hits", is_pageview), to_pageview)
    deduped = sessions.select(
        *SESSION_KEY, "totals.bounces", pageviews.alias("view")
    ).distinct()
    steps = deduped.withColumn("next", F.slice("view", 2, F.array_size("view"))).select(
        "bounces", F.posexplode(F.arrays_zip("view", "next")).alias("index", "step")
    )
    is_entrance = F.col("index") == 0
    return steps.groupBy("step.view.page").agg(
        F.count("*").alias("view_cnt"),
        F.count_if(is_entrance).alias("entrances"),
        F.count_if(F.col("step.next").isNull()).alias("exits"),
        percentage(
            F.count_if(is_entrance & (F.col("bounces") >= 1)), F.count_if(is_entrance)
        ).alias("bounce_rate"),
        (F.avg(F.col("step.next.time") - F.col("step.view.time")) / 1000).alias(
            "avg_seconds"
        ),
    )
