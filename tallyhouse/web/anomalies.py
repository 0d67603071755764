"""Daily anomaly detection that compares each traffic source with its own recent baseline."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import parse_compact_date
from tallyhouse.functions.numbers import as_double, from_micros, safe_divide
from tallyhouse.web.sessions import SESSION_KEY, session_revenue

# Daily visits at which a source's own weekly seasonality has the same weight as a prior of no seasonality.
_WEEKDAY_SHRINKAGE_VISITS = 20
_SEASONALITY_WEEKS = 8

# The median absolute deviation (MAD) of the standard normal distribution.
_STANDARD_NORMAL_MAD = 0.6745


def traffic_anomaly_alerts(
    sessions: DataFrame,
    threshold: float = 4.0,
    history_days: int = 28,
    min_history_days: int = 14,
) -> DataFrame:
    """Return an alert for each source, day and ``metric`` at least ``threshold`` standard deviations from baseline.

    The metrics are ``visits``, ``bounce_rate`` and ``revenue``. Baselines use the preceding ``history_days`` and the
    seasonality of earlier weeks, so an alert can be raised the same day. Days without sessions are zero-filled so
    that outages are detected. The ``score`` is positive when the observed value exceeds the expected one. It accounts
    for sampling noise in small counts and, if the source is noisier than that, for its historical dispersion.

    A source's first ``min_history_days`` days are a warm-up period and never raise an alert.
    """
    history_window = (
        Window.partitionBy("source", "metric")
        .orderBy("day")
        .rowsBetween(-history_days, -1)
    )
    robust_stddev = (
        F.percentile(F.abs("surprise"), 0.5).over(history_window) / _STANDARD_NORMAL_MAD
    )
    return (
        _compute_z_scores(
            _with_baseline(_aggregate_daily_source_metrics(sessions), history_days)
        )
        .withColumn("score", F.col("surprise") / F.greatest(robust_stddev, F.lit(1.0)))
        .filter(
            (F.col("known_days") >= min_history_days) & (F.abs("score") >= threshold)
        )
        .select("source", "day", "metric", "observed", "expected", "score")
    )


def _aggregate_daily_source_metrics(sessions: DataFrame) -> DataFrame:
    """Aggregate deduplicated sessions by source and day, zero-filling from a source's first day to the end of the data."""
    day = parse_compact_date("date").alias("day")
    revenue = F.zeroifnull(from_micros(session_revenue())).alias("revenue")
    aggregates = {
        "visits": F.count("*"),
        "bounces": F.count_if(F.col("bounces") >= 1),
        "revenue": F.greatest(F.sum("revenue"), F.lit(0.0)),
        "revenue_squares": F.sum(F.col("revenue") * F.col("revenue")),
    }
    active_days = (
        sessions.select(
            *SESSION_KEY, day, "trafficsource.source", "totals.bounces", revenue
        )
        .distinct()
        .groupBy("source", "day")
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .withColumn(
            "next_day", F.lead("day").over(Window.partitionBy("source").orderBy("day"))
        )
        .withColumn(
            "until",
            F.coalesce(
                F.date_sub("next_day", 1),
                sessions.agg(parse_compact_date(F.max("date"))).scalar(),
            ),
        )
    )
    daily_spine = active_days.select(
        "*", F.posexplode(F.sequence("day", "until")).alias("later", "each_day")
    )
    zero_filled_metrics = [
        F.when(F.col("later") == 0, F.col(name)).otherwise(0).alias(name)
        for name in aggregates
    ]
    return daily_spine.select(
        "source", F.col("each_day").alias("day"), *zero_filled_metrics
    )


def _with_baseline(daily_metrics: DataFrame, history_days: int) -> DataFrame:
    """Add each day's expected values, estimated from the source's trailing history and weekly seasonality."""
    history_window = (
        Window.partitionBy("source").orderBy("day").rowsBetween(-history_days, -1)
    )
    weekday_window = (
        Window.partitionBy("source", F.weekday("day"))
        .orderBy("day")
        .rowsBetween(-_SEASONALITY_WEEKS, -1)
    )

    def sum_including_current(name: str) -> Column:
        return F.sum(name).over(history_window) + F.col(name)

    history_columns = {
        "known_days": F.count("*").over(history_window),
        "recent_visits": F.collect_list("visits").over(history_window),
        "recent_revenue": F.collect_list("revenue").over(history_window),
        "past_visits": F.sum("visits").over(history_window),
        "past_bounces": F.sum("bounces").over(history_window),
        # Model revenue as a count of sales of this size. Include the current day so one large sale doesn't alert.
        "sale": safe_divide(
            sum_including_current("revenue_squares"), sum_including_current("revenue")
        ),
    }
    seasonal_ratio = (F.col("visits") + _WEEKDAY_SHRINKAGE_VISITS) / (
        F.col("level") + _WEEKDAY_SHRINKAGE_VISITS
    )
    return (
        daily_metrics.withColumns(history_columns)
        .withColumn("level", _trimmed_mean(F.col("recent_visits")))
        .withColumn("revenue_level", _trimmed_mean(F.col("recent_revenue")))
        # Append a neutral ratio as a prior, so that a source's first weeks alone don't determine its seasonality.
        .withColumn(
            "rhythms",
            F.array_append(
                F.collect_list(seasonal_ratio).over(weekday_window), F.lit(1.0)
            ),
        )
        .withColumn("weekday_factor", _median(F.col("rhythms")))
        .withColumn("due_visits", F.col("level") * F.col("weekday_factor"))
        .withColumn("due_revenue", F.col("revenue_level") * F.col("weekday_factor"))
    )


def _compute_z_scores(daily_metrics: DataFrame) -> DataFrame:
    """Return each metric's observed value, expected value and z-score, scaled so sampling noise has unit variance."""

    def anscombe_residual(observed: Column, expected: Column) -> Column:
        return 2 * (F.sqrt(observed + 3 / 8) - F.sqrt(expected + 3 / 8))

    def build_metric(
        name: str, observed: Column, expected: Column, z_score: Column
    ) -> Column:
        fields = {"observed": observed, "expected": expected, "surprise": z_score}
        return F.struct(
            F.lit(name).alias("metric"),
            *(as_double(value).alias(key) for key, value in fields.items())
        )

    visits, expected_visits, revenue, expected_revenue = map(
        F.col, ("visits", "due_visits", "revenue", "due_revenue")
    )
    bounce_rate = safe_divide("bounces", visits)
    expected_bounce_rate = safe_divide("past_bounces", "past_visits")
    sqrt_effective_n = F.sqrt(
        safe_divide(
            as_double(visits) * F.col("past_visits"), visits + F.col("past_visits")
        )
    )
    bounce_z_score = (
        2
        * sqrt_effective_n
        * (F.asin(F.sqrt(bounce_rate)) - F.asin(F.sqrt(expected_bounce_rate)))
    )
    metrics = F.array(
        build_metric(
            "visits",
            visits,
            expected_visits,
            anscombe_residual(visits, expected_visits),
        ),
        build_metric(
            "bounce_rate", bounce_rate * 100, expected_bounce_rate * 100, bounce_z_score
        ),
        build_metric(
            "revenue",
            revenue,
            expected_revenue,
            anscombe_residual(
                safe_divide(revenue, "sale"), safe_divide(expected_revenue, "sale")
            ),
        ),
    )
    return daily_metrics.select("source", "day", "known_days", F.inline(metrics))


def _trimmed_mean(values: Column) -> Column:
    """Return an array's mean excluding its top and bottom 10%, so that one incident doesn't skew the baseline."""
    return _mean_excluding_extremes(values, F.floor(F.size(values) / 10))


def _median(values: Column) -> Column:
    return _mean_excluding_extremes(values, F.floor((F.size(values) - 1) / 2))


def _mean_excluding_extremes(values: Column, dropped_per_side: Column) -> Column:
    retained_count = F.size(values) - 2 * dropped_per_side
    trimmed_values = F.slice(F.sort_array(values), dropped_per_side + 1, retained_count)
    return safe_divide(
        F.aggregate(trimmed_values, F.lit(0.0), lambda acc, x: acc + x), retained_count
    )
