"""Data quality checks for duplicate sessions and for session totals that are inconsistent with their hits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.rules import violated_rules
from tallyhouse.web.sessions import (
    PAGE_HIT,
    SESSION_KEY,
    has_transaction,
    hit_count,
    session_revenue,
)


def session_totals_audit(sessions: DataFrame) -> DataFrame:
    """Return one row per session and violated ``rule``. Null totals are treated as 0, and null arrays as empty.

    Rules are evaluated before the aggregation, so only their boolean results are shuffled, not the hits.
    """
    page_hit_cnt = F.zeroifnull(
        F.array_size(F.filter("hits.type", lambda hit_type: hit_type == PAGE_HIT))
    )
    rules = {
        "no_hits": hit_count() == 0,
        "pageviews": F.zeroifnull("totals.pageviews") != page_hit_cnt,
        "bounce": (F.col("totals.bounces") >= 1) & (hit_count() > 1),
        "revenue_without_transaction": F.col("paid") & ~has_transaction(),
        "transaction_without_revenue": ~F.col("paid") & has_transaction(),
    }
    rule_results = (
        sessions.withColumn("paid", session_revenue().isNotNull())
        .groupBy(
            *SESSION_KEY,
            "date",
            *(is_violated.alias(rule) for rule, is_violated in rules.items())
        )
        .agg((F.count("*") > 1).alias("repeated"))
    )
    violations = violated_rules(**{rule: F.col(rule) for rule in ["repeated", *rules]})
    return rule_results.select(
        *SESSION_KEY, F.explode(violations).alias("rule"), "date"
    )
