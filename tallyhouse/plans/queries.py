"""Entry points for the sales, web and epidemic report runs.

Each takes an input folder, an output folder (a new scratch folder by default) and optional per-report arguments,
keyed by report name: ``sales_report_run(spark, folder, output, cohort_retention={"year": 2013})``.
"""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.epidemic import reports as epidemic
from tallyhouse.plans.runner import Report, ReportRun
from tallyhouse.sales import reports as sales
from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.sources.shards import ensure_shards, read_shards
from tallyhouse.web import reports as web
from tallyhouse.web.sessions import (
    ACTION,
    BOUNCES,
    PAGEVIEWS,
    PRODUCT_NAME,
    QUANTITY,
    REVENUE,
    SKU,
    SOURCE,
    TRANSACTIONS,
    VISITS,
)

_UNITS_SOLD_COLUMNS = ["productid", "orderqty", "modifieddate"]
_CATALOGUE_COLUMNS = {
    "product": ["productid", "name", "productsubcategoryid"],
    "subcategory": ["productsubcategoryid", "name"],
}
_STOCK_COLUMNS = {
    "product": ["productid", "name"],
    "work_order": ["productid", "stockedqty", "modifieddate"],
}

SALES_REPORTS = [
    Report(
        sales.sales_by_subcategory_month,
        {
            "order_detail": [*_UNITS_SOLD_COLUMNS, "salesorderid", "linetotal"],
            **_CATALOGUE_COLUMNS,
        },
    ),
    Report(
        sales.top_yoy_growth,
        {"order_detail": _UNITS_SOLD_COLUMNS, **_CATALOGUE_COLUMNS},
    ),
    Report(
        sales.top_territories_by_year,
        {
            "order_detail": ["salesorderid", "orderqty", "modifieddate"],
            "order_header": ["salesorderid", "territoryid"],
        },
    ),
    Report(
        sales.discount_cost,
        {
            "order_detail": [*_UNITS_SOLD_COLUMNS, "specialofferid", "unitprice"],
            "special_offer": ["specialofferid", "type", "discountpct"],
            **_CATALOGUE_COLUMNS,
        },
    ),
    Report(
        sales.cohort_retention,
        {"order_header": ["customerid", "status", "modifieddate"]},
    ),
    Report(sales.stock_mom_change, _STOCK_COLUMNS),
    Report(
        sales.stock_to_sales_ratio,
        {"order_detail": _UNITS_SOLD_COLUMNS, **_STOCK_COLUMNS},
    ),
    Report(
        sales.pending_purchase_orders,
        {"purchase_order": ["purchaseorderid", "status", "totaldue", "modifieddate"]},
    ),
]

WEB_REPORTS = [
    Report(analysis, {"sessions": ["date", *columns]})
    for analysis, columns in [
        (web.monthly_traffic, [VISITS, PAGEVIEWS, TRANSACTIONS]),
        (web.bounce_rate_by_source, [SOURCE, VISITS, BOUNCES]),
        (web.revenue_by_source_period, [SOURCE, REVENUE]),
        (
            web.pageviews_by_purchaser_type,
            ["fullvisitorid", PAGEVIEWS, TRANSACTIONS, REVENUE],
        ),
        (web.transactions_per_purchaser, ["fullvisitorid", TRANSACTIONS, REVENUE]),
        (web.revenue_per_visit, [VISITS, REVENUE]),
        (
            web.also_purchased,
            ["fullvisitorid", TRANSACTIONS, PRODUCT_NAME, QUANTITY, REVENUE],
        ),
        (web.product_funnel, [ACTION, SKU, REVENUE]),
    ]
]

EPIDEMIC_REPORTS = [
    Report(
        epidemic.case_timeline,
        {
            "cases": [
                "location",
                "date",
                "total_cases",
                "new_cases",
                "total_deaths",
                "population",
            ]
        },
    ),
    Report(
        epidemic.case_fatality_rate,
        {"cases": ["location", "date", "total_cases", "total_deaths"]},
    ),
    Report(
        epidemic.infection_rate,
        {"cases": ["location", "date", "total_cases", "population"]},
    ),
    Report(
        epidemic.peak_infection_rate,
        {"cases": ["location", "total_cases", "population"]},
    ),
    Report(
        epidemic.peak_deaths_by_location,
        {"cases": ["continent", "location", "total_deaths"]},
    ),
    Report(epidemic.peak_deaths_by_continent, {"cases": ["continent", "total_deaths"]}),
    Report(epidemic.global_totals, {"cases": ["continent", "new_cases", "new_deaths"]}),
    Report(
        epidemic.vaccination_progress,
        {
            "cases": ["continent", "location", "date", "population"],
            "vaccinations": ["location", "date", "new_vaccinations"],
        },
    ),
]


def sales_report_run(
    spark: SparkSession, folder: str, output: str | None = None, **parameters
) -> DataFrame:
    """Write the eight sales, stock and purchasing reports, resuming any incomplete run."""
    output = output or new_scratch_path(spark, "sales-reports")
    return ReportRun(spark, SALES_REPORTS, folder, output, parameters).finish()


def web_report_run(
    spark: SparkSession, folder: str, output: str | None = None, **parameters
) -> DataFrame:
    """Write the eight web reports, resuming any incomplete run. Each reads only the daily shards in its date range."""
    run = ReportRun(
        spark,
        WEB_REPORTS,
        folder,
        output or new_scratch_path(spark, "web-reports"),
        parameters,
    )
    shards = ensure_shards(spark, folder, f"{run.output}/_shards")

    def read_date_range(
        _: str, columns: Sequence[str], arguments: Mapping[str, Any]
    ) -> DataFrame:
        return read_shards(
            spark,
            shards,
            lambda date: arguments["start"] <= date <= arguments["end"],
            columns,
        )

    return run.finish(read_date_range)


def epidemic_report_run(
    spark: SparkSession, folder: str, output: str | None = None, **parameters
) -> DataFrame:
    """Write the eight epidemic reports, resuming any incomplete run."""
    output = output or new_scratch_path(spark, "epidemic-reports")
    return ReportRun(spark, EPIDEMIC_REPORTS, folder, output, parameters).finish()
