"""Model tests: holdout accuracy, absence of data leakage, and recovery of simulated effects."""

import math
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tallyhouse.catalog import JOBS
from tallyhouse.epidemic.forecast import weekly_death_forecast
from tallyhouse.sales.forecast import demand_forecast
from tallyhouse.sources.tables import read_table, read_tables
from tallyhouse.web.propensity import purchase_propensity
from tests.builders import (
    make_hit,
    make_item,
    make_records,
    session,
    write_input_folder,
)
from tests.comparison import assert_rows_equal, connect_duckdb, collect_rows

MODELS = [
    "copurchase_rank",
    "customer_segments",
    "demand_forecast",
    "discount_sales_uplift",
    "product_recommendations",
    "purchase_propensity",
    "source_removal_effect",
    "traffic_anomaly_alerts",
    "vaccination_effect_on_deaths",
    "weekly_death_forecast",
]


@pytest.fixture
def run(spark):
    return (
        lambda name, folder, **options: JOBS[name](spark, folder, **options)
        .toArrow()
        .to_pandas()
    )


@pytest.mark.parametrize("name", MODELS)
def test_dirty_input_gives_finite_values_and_empty_input_gives_no_rows(
    spark, rough_folder, empty_folder, name
):
    dirty_df = JOBS[name](spark, rough_folder)
    empty_df = JOBS[name](spark, empty_folder)
    assert all(
        math.isfinite(value)
        for row in collect_rows(dirty_df)
        for value in row
        if isinstance(value, float)
    )
    assert (empty_df.dtypes, collect_rows(empty_df)) == (dirty_df.dtypes, [])


def test_propensity_beats_base_rate_baseline(run, sample_folder):
    scores = run("purchase_propensity", sample_folder)
    [(holdout_count, base_rate)] = (
        connect_duckdb(sample_folder)
        .sql(
            """SELECT count(*) FILTER (date >= '20170601'), avg(bought::INT) FILTER (date < '20170601')
            FROM (SELECT DISTINCT fullvisitorid, visitstarttime, date, coalesce(totals.transactions, 0) >= 1 AS bought
                FROM sessions)"""
        )
        .fetchall()
    )

    def log_loss(probability):
        return -np.mean(
            np.where(scores.bought, np.log(probability), np.log(1 - probability))
        )

    assert (
        len(scores) == holdout_count
        and scores.probability.between(0, 1, inclusive="neither").all()
    )
    assert log_loss(scores.probability) < 0.97 * log_loss(base_rate)


def test_propensity_has_no_leakage_from_scored_sessions(spark, rough_folder):
    sessions = read_table(spark, rough_folder, "sessions")
    masked_df = sessions.withColumn(
        "totals", F.when(F.col("date") < "20170601", F.col("totals"))
    ).drop("hits")
    assert_rows_equal(
        purchase_propensity(masked_df).drop("bought"),
        collect_rows(purchase_propensity(sessions).drop("bought")),
    )


def test_segment_inertia_is_close_to_best_kmeans_restart(run, sample_folder):
    customers = run("customer_segments", sample_folder)
    points = np.log1p(customers[["recency_days", "order_cnt", "spend"]].to_numpy(float))
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def squared_distances(labels):
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def compute_kmeans_inertia(seed):
        labels = np.random.default_rng(seed).integers(5, size=len(points))
        for _ in range(60):
            labels = squared_distances(labels).argmin(axis=1)
        return squared_distances(labels).min(axis=1).sum()

    labels = customers.segment.to_numpy()
    assert set(labels) == set(range(5))
    assert np.mean(squared_distances(labels).argmin(axis=1) == labels) >= 0.95
    assert squared_distances(labels)[np.arange(len(points)), labels].sum() <= 1.1 * min(
        map(compute_kmeans_inertia, range(20))
    )


@pytest.mark.parametrize(
    ("spends", "expected"),
    [([5], [0]), ([5, 5], [0, 0]), ([90, -3, None, 90], [1, 0, 0, 1])],
)
def test_fewer_distinct_customers_than_segments(run, tmp_path, spends, expected):
    orders = [
        (customer, 5, "2014-01-01", spend) for customer, spend in enumerate(spends)
    ]
    orders = make_records(
        "order_header", "customerid status orderdate subtotal", *orders
    )
    customers = run(
        "customer_segments", write_input_folder(tmp_path, order_header=orders)
    )
    assert list(customers.sort_values("customerid").segment) == expected


def test_recommendations_beat_popularity_baseline_on_holdout_orders(run, large_folder):
    conn = connect_duckdb(large_folder)
    conn.register("suggested", run("product_recommendations", large_folder))
    conn.execute(
        """CREATE TABLE bought AS SELECT DISTINCT customerid, productid, orderdate < '2014-07-01' AS known
            FROM order_detail JOIN order_header USING (salesorderid) WHERE orderqty > 0 AND customerid IS NOT NULL;
        CREATE VIEW popular AS SELECT customerid, productid
            FROM (SELECT DISTINCT customerid FROM bought WHERE known)
            CROSS JOIN (SELECT productid, count(*) AS buyers FROM bought WHERE known GROUP BY ALL
                ORDER BY buyers DESC, productid LIMIT 200 OFFSET 10)
            ANTI JOIN (FROM bought WHERE known) USING (customerid, productid)
            QUALIFY row_number() OVER (PARTITION BY customerid ORDER BY buyers DESC, productid) <= 10"""
    )

    def count_hits(table):
        return len(
            conn.sql(
                f"FROM {table} JOIN bought USING (customerid, productid) WHERE NOT known"
            ).fetchall()
        )

    assert count_hits("suggested") > 1.5 * count_hits("popular")


def test_every_customer_gets_up_to_ten_unpurchased_products(run, rough_folder):
    purchases = connect_duckdb(rough_folder).sql(
        """SELECT DISTINCT customerid, productid FROM order_detail JOIN order_header USING (salesorderid)
        WHERE orderqty > 0 AND customerid IS NOT NULL AND orderdate < '2014-07-01'"""
    )
    purchases = purchases.fetchall()
    products = [product for _, product in purchases]
    eligible = set(
        sorted(set(products), key=lambda product: (-products.count(product), product))[
            10:
        ]
    )
    recs = run("product_recommendations", rough_folder)
    assert set(recs.customerid) <= {customer for customer, _ in purchases}
    for customer in {customer for customer, _ in purchases}:
        candidates = eligible - {
            product for buyer, product in purchases if buyer == customer
        }
        customer_recs = recs[recs.customerid == customer]
        assert sorted(customer_recs.rk) == list(range(1, min(10, len(candidates)) + 1))
        assert (
            customer_recs.productid.is_unique
            and set(customer_recs.productid) <= candidates
        )


def test_wide_orders_count_toward_rule_support_without_materializing_pairs(
    run, scratch_rows, tmp_path
):
    # Products 998 and 999 co-occur in one small order, so the rule reaches minimum support only if wide orders count.
    baskets = {
        1: range(1000),
        2: range(1000),
        3: [998, 999],
        4: [998],
        **{order: [5] for order in range(5, 9)},
    }
    lines = [
        (order, product, 1)
        for order, products in baskets.items()
        for product in products
    ]
    orders = [(order, order, "2014-01-01") for order in baskets]
    folder = write_input_folder(
        tmp_path,
        order_detail=make_records(
            "order_detail", "salesorderid productid orderqty", *lines
        ),
        order_header=make_records(
            "order_header", "salesorderid customerid orderdate", *orders
        ),
    )

    def check_recommendations():
        recs = run(
            "product_recommendations", folder, k=2, best_sellers=0, min_baskets=2
        )
        assert list(recs[recs.customerid == 4].sort_values("rk").productid) == [999, 5]

    assert scratch_rows(check_recommendations) < 5 * len(lines)


@pytest.mark.parametrize("folder", ["sample_folder", "large_folder"])
def test_demand_forecast_beats_seasonal_naive_baseline(request, run, folder):
    forecast = run("demand_forecast", request.getfixturevalue(folder))
    assert (forecast.groupby("productsubcategoryid").size() == 12).all() and (
        forecast.forecast_units >= 0
    ).all()
    errors = (
        forecast[["forecast_units", "last_year_units"]]
        .sub(forecast.actual_units, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_units < 0.9 * errors.last_year_units


def test_demand_forecast_reports_actuals_without_leakage_from_forecast_year(
    spark, rough_folder
):
    lines, *lookups = read_tables(
        spark, rough_folder, "order_detail", "product", "subcategory"
    )
    expected_units = connect_duckdb(rough_folder).sql(
        """SELECT subcategory.productsubcategoryid, m,
            coalesce(sum(orderqty) FILTER (year(modifieddate) = 2014 AND month(modifieddate) = m), 0),
            coalesce(sum(orderqty) FILTER (year(modifieddate) = 2013 AND month(modifieddate) = m), 0)
        FROM order_detail JOIN product USING (productid)
        JOIN subcategory ON subcategory.productsubcategoryid = TRY_CAST(product.productsubcategoryid AS DOUBLE)
        CROSS JOIN range(1, 13) AS months (m) GROUP BY ALL HAVING min(year(modifieddate)) < 2014"""
    )
    full_data_forecast = demand_forecast(lines, *lookups)
    train_only_forecast = demand_forecast(
        lines.where("year(modifieddate) < 2014"), *lookups
    )
    assert_rows_equal(
        full_data_forecast.drop("forecast_units"), expected_units.fetchall()
    )
    assert_rows_equal(
        full_data_forecast.drop("actual_units"),
        collect_rows(train_only_forecast.drop("actual_units")),
    )


def test_death_forecast_beats_naive_baseline(run, large_folder):
    forecast = run("weekly_death_forecast", large_folder)
    errors = (
        forecast[["forecast_deaths", "previous_deaths"]]
        .sub(forecast.actual_deaths, axis=0)
        .abs()
        .sum()
    )
    assert (
        forecast.forecast_deaths >= 0
    ).all() and errors.forecast_deaths < 0.8 * errors.previous_deaths


def test_death_forecast_covers_complete_weeks_without_leakage_from_forecast_week(
    spark, sample_folder
):
    complete_weeks = connect_duckdb(sample_folder).sql("""WITH weeks AS (
            SELECT location, date_trunc('week', date)::DATE AS week, sum(new_deaths) AS deaths
            FROM (FROM cases QUALIFY row_number() OVER (PARTITION BY location, date ORDER BY reportedat DESC) = 1)
            WHERE continent IS NOT NULL GROUP BY ALL HAVING count(new_deaths) = 7
        )
        SELECT weeks.*, earlier.deaths FROM weeks JOIN weeks AS earlier USING (location)
        WHERE earlier.week = weeks.week - 7 AND weeks.week >= '2021-04-05'""")
    cases = read_table(spark, sample_folder, "cases")
    forecast = weekly_death_forecast(cases)
    assert_rows_equal(forecast.drop("forecast_deaths"), complete_weeks.fetchall())

    surge = {
        name: F.expr(f"if(date >= '2021-04-05', 9 * {name}, {name})")
        for name in ("new_cases", "new_deaths")
    }
    first_week = "week_start = '2021-04-05'"
    columns = ["location", "forecast_deaths"]
    surge_forecast = weekly_death_forecast(cases.withColumns(surge))
    assert_rows_equal(
        surge_forecast.where(first_week).select(columns),
        collect_rows(forecast.where(first_week).select(columns)),
    )


def test_death_forecast_tracks_exponential_growth_from_short_history(run, tmp_path):
    daily_deaths = [
        (date(2021, 2, 15) + timedelta(offset), 4 ** (offset // 7))
        for offset in range(56)
    ]
    cases = [
        ("Isle", "North", day, day, 50 * deaths, deaths) for day, deaths in daily_deaths
    ]
    cases = make_records(
        "cases", "location continent date reportedat new_cases new_deaths", *cases
    )
    (week,) = run(
        "weekly_death_forecast", write_input_folder(tmp_path, cases=cases)
    ).itertuples()
    assert (
        week.actual_deaths
        == 4 * week.previous_deaths
        == pytest.approx(week.forecast_deaths, rel=0.1)
    )


def test_uplift_recovers_true_effect_despite_seasonality_and_open_ended_offer(
    run, tmp_path
):
    rng = np.random.default_rng(0)
    lines = []
    true_uplift = 0.0
    for offset in range(3 * 365):
        day = date(2011, 1, 1) + timedelta(offset)
        baseline = 200 * math.exp(
            offset / 3_000 + 0.4 * math.sin(2 * math.pi * offset / 365.25)
        )
        baseline *= 1.4 if day >= date(2013, 3, 1) else 1
        on_offer = (day.year, day.month) == (2012, 10)
        true_uplift += 0.5 * baseline * on_offer
        lines.append(
            (
                1,
                1 if on_offer else None,
                rng.poisson(baseline * (1 + 0.5 * on_offer)),
                10,
                day,
            )
        )
    periods = [
        (1, "2012-10-01", "2012-10-31"),
        (2, "2013-03-15", "2013-04-15"),
        (3, "2012-10-20", "2012-11-20"),
    ]
    offers = [(*period, "Seasonal Discount", 0.1) for period in periods] + [
        (4, "2013-03-01", None, "Rebate", 0.1)
    ]
    folder = write_input_folder(
        tmp_path,
        order_detail=make_records(
            "order_detail",
            "productid specialofferid orderqty unitprice modifieddate",
            *lines,
        ),
        product=make_records("product", "productid productsubcategoryid", (1, "1")),
        subcategory=make_records(
            "subcategory", "productsubcategoryid name", (1, "Frames")
        ),
        special_offer=make_records(
            "special_offer",
            "specialofferid startdate enddate type discountpct",
            *offers,
        ),
    )
    effective, *ineffective = (
        run("discount_sales_uplift", folder).sort_values("specialofferid").itertuples()
    )
    assert (
        abs(effective.extra_units - true_uplift)
        < 3 * effective.extra_units_se
        < 0.25 * true_uplift
    )
    assert effective.discount_cost == pytest.approx(effective.actual_units)
    assert len(ineffective) == 2 and all(
        abs(offer.extra_units) < 3 * offer.extra_units_se for offer in ineffective
    )
    assert effective.cost_per_extra_unit == pytest.approx(
        effective.discount_cost / effective.extra_units
    )
    assert all(
        offer.extra_units_low < 0 and math.isnan(offer.cost_per_extra_unit)
        for offer in ineffective
    )


def simulate_vaccination_trial(
    folder, strength, yearly_improvement=0.0, speeds=range(1, 21)
):
    """Write simulated data with one location per vaccination speed; return the input folder and true deaths averted."""
    rng = np.random.default_rng(1)
    cases = []
    vaccinations = []
    true_averted = 0.0
    for location_id, speed in enumerate(speeds, 1):
        for offset in range(140):
            baseline_deaths = (
                50 * location_id * math.exp(-yearly_improvement * offset / 365)
            )
            deaths = baseline_deaths * math.exp(
                -strength * 300 * speed * max(offset - 13, 0) / 1e6
            )
            true_averted += baseline_deaths - deaths
            base_row = {
                "location": f"P{location_id}",
                "date": date(2021, 1, 1) + timedelta(offset),
                "reportedat": datetime.max,
            }
            counts = {"new_cases": 25_000, "new_deaths": rng.poisson(deaths)}
            cases.append(
                {**base_row, **counts, "continent": "North", "population": 10**6}
            )
            vaccinations.append({**base_row, "new_vaccinations": 300 * speed})
    null_deaths_row = cases[0] | {"location": "Silent", "new_deaths": None}
    return (
        write_input_folder(
            folder, cases=[*cases, null_deaths_row], vaccinations=vaccinations
        ),
        true_averted,
    )


@pytest.mark.parametrize(
    ("strength", "yearly_improvement"), [(0.0, 0.0), (1.5, 0.0), (0.0, 1.1), (1.5, 1.1)]
)
def test_averted_deaths_recover_true_effect_despite_time_trend(
    run, tmp_path, strength, yearly_improvement
):
    folder, true_averted = simulate_vaccination_trial(
        tmp_path, strength, yearly_improvement
    )
    locations = run("vaccination_effect_on_deaths", folder).set_index("location")
    total = locations.sum()
    assert total.averted_low < true_averted < total.averted_high
    assert total.averted_high - total.averted_low < 0.05 * total.death_cnt
    assert len(locations) == 21 and locations.loc["Silent"].isna().all()


def test_averted_deaths_are_null_when_vaccination_rates_are_identical(run, tmp_path):
    locations = run(
        "vaccination_effect_on_deaths",
        simulate_vaccination_trial(tmp_path, 1.5, speeds=[10] * 3)[0],
    )
    assert len(locations) == 4 and locations.averted_deaths.isna().all()


@pytest.mark.parametrize(
    "name", ["vaccination_effect_on_deaths", "discount_sales_uplift"]
)
def test_raises_when_fit_does_not_converge(run, sample_folder, name):
    with pytest.raises(
        (ArithmeticError, PythonException), match="did not converge in 1 steps"
    ):
        run(name, sample_folder, max_steps=1)


def test_alerts_flag_injected_anomalies_but_not_weekly_seasonality(run, tmp_path):
    rng = np.random.default_rng(2)
    rows = []
    start_date = date(2017, 1, 2)
    for offset in range(72):
        day = start_date + timedelta(offset)
        visits = {36: 900, 44: 0}.get(
            offset, rng.poisson(220 if day.weekday() >= 5 else 300)
        )
        for visit in range(visits):
            is_sale = offset != 60 and visit < 300 and rng.random() < 0.2
            is_bounce = rng.random() < (0.8 if offset == 52 else 0.3)
            hits = [make_hit("6", make_item("A", 20_000_000))] * is_sale
            rows.append(
                session(
                    str(visit),
                    f"{day:%Y%m%d}",
                    *hits,
                    start=offset,
                    bounces=int(is_bounce),
                )
            )
    alerts = run("traffic_anomaly_alerts", write_input_folder(tmp_path, sessions=rows))
    assert {
        ((alert.day - start_date).days, alert.metric, alert.score > 0)
        for alert in alerts.itertuples()
    } == {
        (36, "visits", True),
        (44, "visits", False),
        (44, "revenue", False),
        (52, "bounce_rate", True),
        (60, "revenue", False),
    }
