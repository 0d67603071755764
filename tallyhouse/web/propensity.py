"""Purchase propensity model, using only features known at the start of a session."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import clamp
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.sources.scratch import materialize
from tallyhouse.web.sessions import SESSION_KEY, has_transaction

_FEATURES = ["source", "medium", "device", "visit", "day_part", "history"]
_PROBABILITY_EPSILON = 1e-6


def purchase_propensity(
    sessions: DataFrame, train_before: str = "20170601"
) -> DataFrame:
    """Train on the sessions dated before ``train_before`` and predict the transaction probability of the rest.

    The model is a logistic regression on hashed categorical features, so null and unseen values need no special
    handling. Features cover the session's origin and the visitor's training sessions on earlier days, so labels of
    scored sessions never leak. Sessions with identical features and label are fitted as one weighted row, so the
    cost of an iteration doesn't grow with traffic.
    """
    is_training = F.col("date") < train_before
    featurized = materialize(_with_features(sessions, is_training))
    label = F.col("bought").cast("int").alias("label")
    training_counts = materialize(
        featurized.filter(is_training).groupBy(*_FEATURES, label).count()
    )
    sample_cnt, positive_cnt = (
        total or 0
        for total in training_counts.agg(
            F.sum("count"), F.sum(F.col("label") * F.col("count"))
        ).first()
    )
    scored = featurized.filter(~is_training)
    if 0 < positive_cnt < sample_cnt:
        hasher = FeatureHasher(
            inputCols=_FEATURES, outputCol="features", numFeatures=2**14
        )
        # The L2 penalty is equivalent to a normal prior with standard deviation 0.5 on each coefficient.
        estimator = LogisticRegression(
            weightCol="count", regParam=4 / sample_cnt, standardization=False, tol=1e-4
        )
        scored = estimator.fit(hasher.transform(training_counts)).transform(
            hasher.transform(scored)
        )
        probability = vector_to_array("probability")[1]
    else:
        probability = F.lit((positive_cnt + 1) / (sample_cnt + 2))
    return scored.select(
        *SESSION_KEY,
        "bought",
        clamp(probability, _PROBABILITY_EPSILON, 1 - _PROBABILITY_EPSILON).alias(
            "probability"
        ),
    )


def _with_features(sessions: DataFrame, is_training: Column) -> DataFrame:
    """Return deduplicated sessions with the ``bought`` label and their features as strings."""
    deduped = sessions.select(
        *SESSION_KEY,
        "date",
        has_transaction().alias("bought"),
        "trafficsource.source",
        "trafficsource.medium",
        F.col("device.devicecategory").alias("device"),
        _log2_bucket(F.col("visitnumber")).alias("visit"),
    ).distinct()
    # The window runs over one row per visitor and day, so its partition size is bounded by the number of days.
    prior_days = (
        Window.partitionBy("fullvisitorid")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    history = F.concat_ws(
        "/",
        *(
            _log2_bucket(F.zeroifnull(F.sum(name).over(prior_days)))
            for name in ("sales", "visits")
        ),
    )
    daily_history = (
        deduped.groupBy("fullvisitorid", "date")
        .agg(
            F.count_if(is_training).alias("visits"),
            F.count_if(is_training & F.col("bought")).alias("sales"),
        )
        .select("fullvisitorid", "date", history.alias("history"))
    )
    day_part = F.pmod(F.floor(F.col("visitstarttime") / (4 * 3600)), F.lit(6)).cast(
        "string"
    )
    return skew_aware_join(
        deduped, daily_history, ["fullvisitorid", "date"]
    ).withColumn("day_part", day_part)


def _log2_bucket(count: Column) -> Column:
    """Return a count's log2 bucket as a string. The buckets are 0, 1, 2-3, 4-7 and so on, up to 64 or more."""
    return F.ceil(F.log2(clamp(count, 0, 64) + 0.5)).cast("string")
