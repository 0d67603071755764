"""The eight standard epidemic reports.

The input is not deduplicated, so duplicate rows and superseded revisions are included. Rows without a continent are
roll-ups such as ``World``; the first four reports treat them as locations and the others exclude them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.epidemic.series import DAY_KEY, location_date_window, exclude_rollups
from tallyhouse.functions.numbers import safe_divide, round_half_away
from tallyhouse.operators.joins import join_with_counts, expand_copies, skew_aware_join
from tallyhouse.operators.ordering import sort_with_salted_ties


def infected_percentage() -> Column:
    """Return total cases as a percentage of the population, not capped at 100."""
    return safe_divide("total_cases", "population") * 100


def case_timeline(cases: DataFrame) -> DataFrame:
    """Return the daily case and death time series, sorted by location and date."""
    series = cases.select(
        *DAY_KEY, "total_cases", "new_cases", "total_deaths", "population"
    )
    return sort_with_salted_ties(series, *DAY_KEY)


def case_fatality_rate(
    cases: DataFrame, location_contains: str = "States"
) -> DataFrame:
    """Compute total deaths as a percentage of total cases by day, for locations matching a case-sensitive substring."""
    death_perc = round_half_away(safe_divide("total_deaths", "total_cases"), 4) * 100
    series = cases.filter(F.col("location").contains(location_contains)).select(
        *DAY_KEY, "total_cases", "total_deaths", death_perc.alias("death_perc")
    )
    return sort_with_salted_ties(series, *DAY_KEY)


def infection_rate(cases: DataFrame) -> DataFrame:
    """Compute each location's infected percentage by day. Downstream consumers expect it as ``death_perc``."""
    series = cases.select(
        *DAY_KEY, "total_cases", "population", infected_percentage().alias("death_perc")
    )
    return sort_with_salted_ties(series, *DAY_KEY)


def peak_infection_rate(cases: DataFrame) -> DataFrame:
    """Return the peak case total and infected percentage per location and population, highest percentage first."""
    peaks = cases.groupBy("location", "population").agg(
        F.max("total_cases").alias("highest_case"),
        F.max(infected_percentage()).alias("population_infected_perc"),
    )
    return sort_with_salted_ties(peaks, F.desc("population_infected_perc"))


def _peak_deaths(cases: DataFrame, group_col: str) -> DataFrame:
    peaks = (
        exclude_rollups(cases)
        .groupBy(group_col)
        .agg(F.max("total_deaths").alias("highest_count"))
    )
    return sort_with_salted_ties(peaks, F.desc("highest_count"))


def peak_deaths_by_location(cases: DataFrame) -> DataFrame:
    """Return the highest death total reported by each location, in descending order."""
    return _peak_deaths(cases, "location")


def peak_deaths_by_continent(cases: DataFrame) -> DataFrame:
    """Return the highest death total of any single location per continent. See ``mortality`` for continent totals."""
    return _peak_deaths(cases, "continent")


def global_totals(cases: DataFrame) -> DataFrame:
    """Compute worldwide cases, deaths and fatality percentage from the daily counts. Always returns one row."""
    totals = exclude_rollups(cases).agg(
        F.sum("new_cases").alias("total_cases"),
        F.sum("new_deaths").alias("total_deaths"),
    )
    return totals.withColumn(
        "death_perc", safe_divide("total_deaths", "total_cases") * 100
    )


def vaccination_progress(cases: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Join case and vaccination reports on location and date, and add the running total of doses.

    The total is computed over the joined rows, so days missing from either table add nothing and duplicate reports
    fan out. All rows for a day share the same total. Doses are pre-aggregated to one row per location and day, so the
    window partition size is bounded by the number of dates, however many distinct values a location reports.
    """
    pairs = count_report_pairs(cases, vaccinations)
    daily_doses = pairs.groupBy(DAY_KEY).agg(
        F.sum(F.col("new_vaccinations") * F.col("copies")).alias("doses")
    )
    running_totals = daily_doses.select(
        *DAY_KEY, F.sum("doses").over(location_date_window()).alias("people_vac")
    )
    pairs = skew_aware_join(pairs, running_totals, DAY_KEY).select(
        *pairs.columns, "people_vac"
    )
    return expand_copies(pairs).withColumn(
        "people_vac_perc", safe_divide("people_vac", "population") * 100
    )


def count_report_pairs(cases: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Join case and vaccination reports on location and date, returning distinct rows with a ``copies`` count."""
    cases = exclude_rollups(cases).select("continent", *DAY_KEY, "population")
    pairs = join_with_counts(
        cases, vaccinations.select(*DAY_KEY, "new_vaccinations"), DAY_KEY
    )
    return pairs.select(*cases.columns, "new_vaccinations", "copies")
