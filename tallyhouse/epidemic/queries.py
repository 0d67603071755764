"""Entry points for the epidemic jobs, which read their tables from an input folder.

Extra keyword arguments are forwarded to the underlying analysis. Jobs with an ``output`` parameter write their result
to that path, which defaults to a new scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.epidemic import (
    audit,
    forecast,
    incidence,
    ingest,
    mortality,
    reports,
    revisions,
    series,
    vaccination,
    vaccine_effect,
)
from tallyhouse.operators.merges import merge_new_files
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import publish_table, read_table, read_tables
from tallyhouse.sources.text_files import load_csv


def case_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily time series, sorted by location and date."""
    return reports.case_timeline(read_table(spark, folder, "cases"))


def case_fatality_rate(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Compute the daily case fatality rate for locations filtered by name."""
    return reports.case_fatality_rate(read_table(spark, folder, "cases"), **options)


def infection_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the infected percentage of each location's population by day."""
    return reports.infection_rate(read_table(spark, folder, "cases"))


def peak_infection_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Rank locations by their highest infected percentage."""
    return reports.peak_infection_rate(read_table(spark, folder, "cases"))


def peak_deaths_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Return the highest death total of each location."""
    return reports.peak_deaths_by_location(read_table(spark, folder, "cases"))


def peak_deaths_by_continent(spark: SparkSession, folder: str) -> DataFrame:
    """Return the highest death total of any location in each continent."""
    return reports.peak_deaths_by_continent(read_table(spark, folder, "cases"))


def global_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute worldwide cases, deaths and fatality percentage."""
    return reports.global_totals(read_table(spark, folder, "cases"))


def vaccination_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Compute cumulative vaccinations per location, as a count and as a percentage of the population."""
    return reports.vaccination_progress(
        *read_tables(spark, folder, "cases", "vaccinations")
    )


def case_series_filled(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily time series with missing dates added and totals forward-filled."""
    return series.case_series_filled(read_table(spark, folder, "cases"))


def rolling_incidence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute seven-day incidence and growth per location and day."""
    return incidence.rolling_incidence(read_table(spark, folder, "cases"))


def weekly_hotspots(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return the locations with the highest incidence per week and continent."""
    return incidence.weekly_hotspots(read_table(spark, folder, "cases"), **options)


def outbreak_episodes(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Find periods of sustained high incidence in each location."""
    return incidence.outbreak_episodes(read_table(spark, folder, "cases"), **options)


def case_growth_fit(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Fit an exponential trend to daily cases per location and month."""
    return incidence.case_growth_fit(read_table(spark, folder, "cases"), **options)


def deaths_per_population(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the latest deaths per million people by location, by continent and overall."""
    return mortality.deaths_per_population(read_table(spark, folder, "cases"))


def case_death_lag(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Compute the correlation between cases and later deaths, per location and lag."""
    return mortality.case_death_lag(read_table(spark, folder, "cases"), **options)


def vaccination_milestones(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Find the date on which each location reached each vaccination milestone."""
    return vaccination.vaccination_milestones(
        *read_tables(spark, folder, "cases", "vaccinations"), **options
    )


def fatality_by_vaccination_level(
    spark: SparkSession, folder: str, **options
) -> DataFrame:
    """Compute the case fatality rate per continent and vaccination level, with a two-week lag by default."""
    return vaccination.fatality_by_vaccination_level(
        *read_tables(spark, folder, "cases", "vaccinations"), **options
    )


def weekly_death_forecast(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Forecast each location's deaths one week ahead."""
    return forecast.weekly_death_forecast(read_table(spark, folder, "cases"), **options)


def vaccination_effect_on_deaths(
    spark: SparkSession, folder: str, **options
) -> DataFrame:
    """Estimate the deaths averted by vaccination per location, with an uncertainty interval."""
    return vaccine_effect.vaccination_effect_on_deaths(
        *read_tables(spark, folder, "cases", "vaccinations"), **options
    )


def published_totals_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each continent's point-in-time and final revised totals for every publication date."""
    return revisions.published_totals_history(read_table(spark, folder, "cases"))


def case_series_audit(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write an audit of the gaps, revisions and inconsistencies in each location's time series."""
    return publish_table(
        audit.case_series_audit(*read_tables(spark, folder, "cases", "vaccinations")),
        output,
    )


def case_revision_upsert(
    spark: SparkSession, folder: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert new case report files into the ``current_cases`` table and return the table."""
    store = merge_new_files(
        Store(spark, output),
        ingest.merge_reports,
        folder,
        "cases",
        "reportedat",
        batches,
    )
    return store.read(ingest.CURRENT_CASES)


def load_case_csv(
    spark: SparkSession, export: str, output: str | None = None, **options
) -> DataFrame:
    """Load case reports from CSV files, quarantine rows with type errors and summarize the load per location."""
    return ingest.summarize_load(load_csv(spark, export, "cases", output, **options))
