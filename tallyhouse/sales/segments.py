"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import as_double
from tallyhouse.operators.concurrency import run_concurrently
from tallyhouse.sales.customers import customer_activity

_MEASURES = ("spend", "order_cnt", "recency_days")


def customer_segments(
    order_header: DataFrame, num_segments: int = 5, num_restarts: int = 4, seed: int = 0
) -> DataFrame:
    """Cluster customers with k-means on their log-transformed, standardised RFM features.

    K-means can converge to a poor local optimum, so the lowest-cost model of several restarts is used. Segments are
    numbered in ascending order of spend, which keeps labels comparable across runs. Negative spend is clipped to 0.
    """
    customers, _ = customer_activity(order_header)
    customers = customers.withColumn("spend", as_double(F.greatest("spend", F.lit(0))))
    feature_cols = _standardise_features(customers)
    if not feature_cols:
        return customers.withColumn("segment", F.lit(0).cast("long"))
    features_df = customers.withColumn(
        "features", array_to_vector(F.array(*feature_cols))
    )

    def fit_model(seed_offset: int) -> KMeansModel:
        return KMeans(
            k=num_segments, seed=seed + seed_offset, maxIter=100, tol=0.01
        ).fit(features_df)

    models = run_concurrently(features_df.sparkSession, fit_model, range(num_restarts))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    labels = [sorted(centroids).index(centroid) for centroid in centroids]
    segment = F.get(F.lit(labels), "prediction").cast("long")
    return best_model.transform(features_df).select(
        *customers.columns, segment.alias("segment")
    )


def _standardise_features(customers: DataFrame) -> list[Column]:
    """Return the ``log1p`` of each non-constant measure, scaled to zero mean and unit variance."""
    log_cols = [F.log1p(name) for name in _MEASURES]
    stat_exprs = [
        F.struct(F.min(col) < F.max(col), F.avg(col), F.stddev_pop(col))
        for col in log_cols
    ]
    feature_stats = zip(log_cols, customers.agg(*stat_exprs).first())
    return [
        (col - mean) / stddev
        for col, (has_variance, mean, stddev) in feature_stats
        if has_variance
    ]
