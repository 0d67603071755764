"""Point-in-time totals, reconstructed by replaying reports in publication order."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.epidemic.series import DAY_KEY
from tallyhouse.operators.versions import get_latest_records


def published_totals_history(cases: DataFrame) -> DataFrame:
    """Compute each continent's cases and deaths before every publication date, as known then and as finally revised.

    A report is valid from its publication until the next report for the same location and date supersedes it in full,
    including its continent. It therefore emits a positive delta when published and a retraction when superseded, and
    the totals are running sums of these deltas. This avoids joining reports to publication dates.
    """
    cases = cases.withColumn("published", F.to_date("reportedat"))
    valid_to = F.lead("published").over(
        Window.partitionBy(*DAY_KEY).orderBy("published")
    )
    versions = get_latest_records(
        cases, [*DAY_KEY, "published"], "reportedat"
    ).withColumn("replaced", valid_to)
    earliest_as_of = F.date_add("date", 1)
    is_final = F.col("replaced").isNull()

    def build_delta(event_date: Column, known: int = 0, final: int = 0) -> Column:
        as_of = F.greatest(event_date, earliest_as_of)
        return F.struct(
            as_of.alias("as_of"),
            F.lit(known).alias("known"),
            F.lit(final).alias("final"),
        )

    final_or_retraction = F.when(
        is_final, build_delta(earliest_as_of, final=1)
    ).otherwise(build_delta(F.col("replaced"), known=-1))
    deltas = F.inline(
        F.array(build_delta(F.col("published"), known=1), final_or_retraction)
    )
    deltas = versions.select("continent", "new_cases", "new_deaths", deltas)

    # The collected set stays small because it holds at most one entry per calendar day.
    continents = (
        cases.select("continent")
        .distinct()
        .withColumn("days", cases.agg(F.collect_set("published")).scalar())
    )
    date_spine = continents.select(
        "continent", F.explode("days").alias("as_of"), F.lit(True).alias("is_wanted")
    )
    delta_sums = {
        f"{view}_{measure}": F.zeroifnull(F.sum(F.col(view) * F.col(f"new_{measure}")))
        for view in ("known", "final")
        for measure in ("cases", "deaths")
    }
    cumulative_window = Window.partitionBy("continent").orderBy("as_of")
    return (
        deltas.unionByName(date_spine, allowMissingColumns=True)
        .filter(F.col("continent").isNotNull())
        .groupBy("continent", "as_of")
        .agg(
            F.bool_or("is_wanted").alias("is_wanted"),
            *(total.alias(name) for name, total in delta_sums.items()),
        )
        .withColumns({name: F.sum(name).over(cumulative_window) for name in delta_sums})
        .filter("is_wanted")
        .drop("is_wanted")
    )
