"""Revenue and conversion attribution by traffic source. Sessions are deduplicated, and null is a valid source."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import SECONDS_PER_DAY
from tallyhouse.functions.numbers import from_micros, sum_micros
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.operators.markov import STATES_PER_BLOCK, expected_visits
from tallyhouse.operators.running import (
    lead_value,
    running_max,
    running_sum,
    with_window_measures,
)
from tallyhouse.sources.scratch import materialize
from tallyhouse.web.sessions import (
    DIRECT_SOURCE,
    SESSION_KEY,
    has_transaction,
    session_revenue,
)

_CONVERTED_STATE = "won"
_NOT_CONVERTED_STATE = "lost"


def revenue_attribution(sessions: DataFrame, lookback_days: int = 30) -> DataFrame:
    """Attribute each sale to the sources of the visitor's sessions in the ``lookback_days`` up to and including it.

    ``first_touch`` credits the earliest of these touches, ``last_non_direct`` the latest non-direct one, and
    ``linear`` all of them equally. Each column sums to the total revenue.
    """

    def build_credit(
        source: Column, first_touch: Column, last_non_direct: Column, linear: Column
    ) -> Column:
        return F.struct(
            source.alias("source"),
            first_touch.alias("first_touch"),
            last_non_direct.alias("last_non_direct"),
            linear.alias("linear"),
        )

    zero = F.lit(0)
    touch_credit = build_credit(
        F.col("source"), F.col("first_touch"), zero, F.col("linear")
    )
    sale_credit = build_credit(F.col("closing_source"), zero, F.col("micros"), zero)
    credits = F.when(F.col("micros").isNull(), F.array(touch_credit)).otherwise(
        F.array(touch_credit, sale_credit)
    )
    return (
        _assign_touch_credit(sessions, lookback_days * SECONDS_PER_DAY)
        .select(F.inline(credits))
        .groupBy("source")
        .agg(
            *(
                from_micros(F.sum(model)).alias(model)
                for model in ("first_touch", "last_non_direct", "linear")
            )
        )
    )


def _build_touch_timeline(sessions: DataFrame, lookback_seconds: int) -> DataFrame:
    """Return a touch event per session, plus a marker event at the start of each sale's lookback window."""
    start_time = F.col("visitstarttime")
    touch, marker = (
        F.struct(time.alias("time"), F.lit(is_touch).alias("is_touch"))
        for time, is_touch in (
            (start_time, True),
            (start_time - lookback_seconds, False),
        )
    )
    deduped = sessions.select(
        *SESSION_KEY, "trafficsource.source", session_revenue().alias("micros")
    ).distinct()
    return deduped.select("*", F.inline(F.array(touch, marker))).filter(
        F.col("is_touch") | F.col("micros").isNotNull()
    )


def _assign_touch_credit(sessions: DataFrame, lookback_seconds: int) -> DataFrame:
    """Return each credited touch with its ``first_touch`` and ``linear`` credit and, for sales, the ``closing_source``.

    Running totals avoid joining sales to their touches. A sale's per-touch share opens at the first touch after its
    marker and closes after the sale itself, and each touch is credited with the sum of the open shares. Both running
    totals spread a skewed visitor's rows across tasks.
    """
    is_touch = F.col("is_touch")
    micros = F.col("micros")
    visitor_key = ["fullvisitorid"]
    non_direct_touch = F.when(
        is_touch & ~F.col("source").eqNullSafe(DIRECT_SOURCE),
        F.struct("time", "source"),
    )
    measures = {
        "touches": running_sum(is_touch.cast("int")),
        "referral": running_max(non_direct_touch),
    }
    events = with_window_measures(
        _build_touch_timeline(sessions, lookback_seconds),
        visitor_key,
        ["time", "is_touch"],
        **measures,
    )

    sale_window = Window.partitionBy(*SESSION_KEY)
    touch_cnt = F.max("touches").over(sale_window) - F.min("touches").over(sale_window)
    has_recent_referral = F.col("referral.time") >= F.col("time") - lookback_seconds
    events = events.withColumns(
        {
            "sales": micros.isNotNull().cast("int"),
            # Use decimals so that opened and closed shares cancel exactly.
            "share": F.try_divide(micros.cast("decimal(19,0)"), touch_cnt).cast(
                "decimal(32,13)"
            ),
            "closing_source": F.when(
                has_recent_referral, F.col("referral.source")
            ).otherwise(DIRECT_SOURCE),
        }
    )

    def sum_net_change(name: str) -> Column:
        return F.sum(F.when(is_touch, -F.col(name)).otherwise(F.col(name))).alias(
            f"net_{name}"
        )

    touch_columns = ["source", "micros", "sales", "share", "closing_source"]
    touches = events.groupBy(
        *visitor_key, (F.col("touches") + (~is_touch).cast("int")).alias("number")
    ).agg(
        *(F.max(F.when(is_touch, F.col(name))).alias(name) for name in touch_columns),
        F.zeroifnull(sum_micros(F.when(~is_touch, micros))).alias("first_touch"),
        sum_net_change("sales"),
        sum_net_change("share"),
    )
    open_totals = {
        f"open_{name}": running_sum(F.col(f"net_{name}")) for name in ("sales", "share")
    }
    return (
        with_window_measures(touches, visitor_key, ["number"], **open_totals)
        .filter(F.col("open_sales") + F.col("sales") > 0)
        .withColumn("linear", F.col("open_share") + F.zeroifnull("share"))
    )


def count_journey_transitions(sessions: DataFrame) -> DataFrame:
    """Count journey transitions from each ``source`` (the state ``row``) to the next state ``col``.

    A journey is a visitor's sessions up to and including the first with a transaction. It ends in the ``won`` state
    if there is such a session, and in ``lost`` otherwise.
    """
    state = F.coalesce(
        F.concat(F.lit("source "), "trafficsource.source"), F.lit("unknown source")
    )
    conversion_flag = F.col("won").cast("int")
    touches = sessions.select(
        *SESSION_KEY,
        "trafficsource.source",
        state.alias("row"),
        has_transaction().alias("won"),
    )
    steps = with_window_measures(
        touches.distinct(),
        ["fullvisitorid"],
        ["visitstarttime"],
        wins=running_sum(conversion_flag),
        after=lead_value(F.col("row")),
    )
    next_state = F.when(F.col("won"), _CONVERTED_STATE).otherwise(
        F.coalesce("after", F.lit(_NOT_CONVERTED_STATE))
    )
    return (
        steps.filter(F.col("wins") == conversion_flag)
        .groupBy("source", "row", next_state.alias("col"))
        .count()
    )


def source_removal_effect(
    sessions: DataFrame, block_size: int = STATES_PER_BLOCK
) -> DataFrame:
    """Compute the conversion probability overall and with each source removed, using a first-order Markov chain.

    The chain is solved once, not once per source. The probability of converting through a source is the probability
    of ever reaching it times the probability of converting from there. The former is its observed entries per
    journey divided by the expected number of visits to it on a walk that starts at the source itself.
    """
    count, next_state = F.col("count"), F.col("col")
    transitions = materialize(count_journey_transitions(sessions))
    converted_cnt, lost_cnt = transitions.agg(
        *(
            F.zeroifnull(F.sum(F.when(next_state == outcome, count)))
            for outcome in (_CONVERTED_STATE, _NOT_CONVERTED_STATE)
        )
    ).first()
    journey_cnt = max(converted_cnt + lost_cnt, 1)
    base_prob = converted_cnt / journey_cnt

    # Self-transitions don't affect absorption probabilities, so they are excluded from the chain.
    changes_state = next_state != F.col("row")
    sources = transitions.groupBy("source", "row").agg(
        F.sum(count).alias("touch_cnt"),
        F.sum(F.when(changes_state, count)).alias("weight"),
    )
    transition_probs = skew_aware_join(
        transitions.filter(changes_state & (next_state != _NOT_CONVERTED_STATE)),
        sources.select("row", "weight"),
        "row",
    )
    transition_probs = transition_probs.select(
        "row", "col", (count / F.col("weight")).alias("value")
    )
    states = sources.withColumnRenamed("row", "state")

    remaining_prob = base_prob - F.col("weight") / journey_cnt / F.col(
        "visits"
    ) * F.col("goal_chance")
    return states.join(
        expected_visits(transition_probs, states, _CONVERTED_STATE, block_size), "state"
    ).select(
        "source",
        "touch_cnt",
        F.lit(base_prob).alias("base_chance"),
        # When every conversion passes through the source, the subtraction leaves only floating-point noise.
        F.when(remaining_prob > base_prob * 1e-12, remaining_prob)
        .otherwise(0.0)
        .alias("chance_without"),
    )
