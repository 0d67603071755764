"""SparkSession factory with the default configuration that the jobs are tuned for."""

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    # Adaptive query execution chooses broadcast joins from runtime sizes and splits skewed join partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Without this, a small cached batch keeps as many partitions as the largest shuffle.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # One micro-batch can overflow the default codegen cache, which would force recompilation on every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a call site for every column expression takes longer than running a small report.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "tallyhouse", extra_conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The master, memory and checkpoint directory come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SPARK_CONF, **(extra_conf or {})})
        .getOrCreate()
    )
