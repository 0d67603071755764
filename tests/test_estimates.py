"""Test sketch estimates against exact results, and the Markov chain against a dense linear solve per source."""

import itertools
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.sales import queries as sales
from tallyhouse.web import estimates
from tallyhouse.web import queries as web
from tests.builders import session, write_input_folder
from tests.comparison import assert_rows_equal, connect_duckdb, collect_rows


@pytest.fixture(params=["large_folder", "rough_folder", "empty_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_visitor_estimates_are_within_five_percent(spark, folder):
    exact_counts = connect_duckdb(folder).sql(
        """SELECT trafficsource.source, period, count(*), count(DISTINCT fullvisitorid)
        FROM (SELECT *, unnest([date[:6], 'all']) AS period FROM sessions) GROUP BY ALL"""
    )
    expected = {
        row[:2]: (row[2], pytest.approx(row[3], rel=0.05, abs=2))
        for row in exact_counts.fetchall()
    }
    assert {
        row[:2]: row[2:]
        for row in collect_rows(web.approx_visitors_by_source(spark, folder))
    } == expected


def test_quantiles_are_input_values_within_rank_tolerance(spark, folder):
    groups = connect_duckdb(folder).sql(
        """SELECT year(modifieddate), territoryid, list(subtotal::DOUBLE)
        FROM order_header WHERE status = 5 AND subtotal IS NOT NULL GROUP BY ALL"""
    )
    groups = {
        (year, territory): np.array(values)
        for year, territory, values in groups.fetchall()
    }
    result = collect_rows(sales.approx_order_value_quantiles(spark, folder))
    assert {row[:2]: row[2] for row in result} == {
        key: len(values) for key, values in groups.items()
    }
    for year, territory, _, *quantiles in result:
        values = groups[year, territory]
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert estimate in values
            assert (
                np.mean(values < estimate) <= probability + 0.005
                and np.mean(values <= estimate) >= probability - 0.005
            )


def test_top_viewed_products_include_all_heavy_hitters_and_no_infrequent_skus(
    spark, folder
):
    exact_counts = connect_duckdb(folder).sql(
        """SELECT date[:6], item.productsku, count(*), sum(count(*)) OVER (PARTITION BY date[:6])
        FROM (SELECT *, unnest(hit.product) AS item FROM (SELECT date, unnest(hits) AS hit FROM sessions))
        WHERE hit.ecommerceaction.action_type = '2' AND item.productsku IS NOT NULL GROUP BY 1, 2"""
    )
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(web.approx_top_viewed_products(spark, folder))
    }
    for month, sku, views, total in exact_counts.fetchall():
        if (month, sku) in actual:
            assert views >= 0.005 * total and actual.pop((month, sku)) == (
                total,
                pytest.approx(views, abs=total / 400),
            )
        else:
            assert views < 0.01 * total
    assert not actual


def test_finds_heavy_hitters_when_sku_cardinality_far_exceeds_sketch_capacity(spark):
    sku = F.expr(
        "CASE WHEN id % 100 = 0 THEN 'leader' WHEN id % 250 = 1 THEN 'laggard' ELSE string(id) END"
    )
    view_hit = F.struct(
        F.struct(F.lit("2").alias("action_type")).alias("ecommerceaction"),
        F.array(F.struct(sku.alias("productsku"))).alias("product"),
    )
    sessions_df = spark.range(400_000).select(
        F.lit("20170101").alias("date"), F.array(view_hit).alias("hits")
    )
    expected = [("201701", "leader", 400_000, pytest.approx(4_000, abs=400))]
    assert collect_rows(estimates.top_viewed_products(sessions_df)) == expected


def reference_removal_effects(sessions):
    visits_by_visitor = defaultdict(dict)
    for row in sessions:
        converted = ((row["totals"] or {}).get("transactions") or 0) >= 1
        visits_by_visitor[row["fullvisitorid"]][row["visitstarttime"]] = (
            ((row["trafficsource"] or {}).get("source"),),
            converted,
        )
    transition_counts = Counter()
    for visits in visits_by_visitor.values():
        path = ["start"]
        for _, (source, converted) in sorted(visits.items()):
            path.append(source)
            if converted:
                break
        transition_counts.update(
            itertools.pairwise([*path, "won" if converted else "lost"])
        )

    outgoing_counts = Counter()
    for (state, _), count in transition_counts.items():
        outgoing_counts[state] += count

    def conversion_probability(removed_state):
        states = [state for state in outgoing_counts if state != removed_state]
        transition_matrix = np.array(
            [
                [transition_counts[src, dst] / outgoing_counts[src] for dst in states]
                for src in states
            ]
        )
        probabilities = np.linalg.solve(
            np.eye(len(states)) - transition_matrix,
            [transition_counts[src, "won"] / outgoing_counts[src] for src in states],
        )
        return float(probabilities[states.index("start")])

    sources = [state for state in outgoing_counts if state != "start"]
    return [
        (
            source[0],
            outgoing_counts[source],
            conversion_probability(None),
            conversion_probability(source),
        )
        for source in sources
    ]


@pytest.mark.parametrize("block_size", [1024, 6])
def test_removal_effect_is_exact_with_single_and_multiple_passes(
    spark, rough, rough_folder, block_size
):
    effects_df = web.source_removal_effect(spark, rough_folder, block_size=block_size)
    assert_rows_equal(effects_df, reference_removal_effects(rough["sessions"]))


def test_removing_only_conversion_path_gives_zero_probability(spark, tmp_path):
    touchpoints = [
        ("a", "mail", 0),
        ("a", "mail", 0),
        ("a", "shop", 1),
        ("a", "after the sale", 0),
        ("b", "advert", 0),
    ]
    rows = [
        session(
            visitor_id, "20170101", start=i, source=source, transactions=transactions
        )
        for i, (visitor_id, source, transactions) in enumerate(touchpoints)
    ]
    effects_df = web.source_removal_effect(
        spark, write_input_folder(tmp_path, sessions=rows)
    )
    assert_rows_equal(
        effects_df,
        [("mail", 2, 0.5, 0.0), ("shop", 1, 0.5, 0.0), ("advert", 1, 0.5, 0.5)],
    )


def test_copurchase_rank_satisfies_pagerank_equation(spark, sample_folder):
    conn = connect_duckdb(sample_folder)
    conn.register("ranks", sales.copurchase_rank(spark, sample_folder).toArrow())
    rows = conn.sql("""WITH links AS (
            SELECT a.productid AS giver, b.productid AS taker, count(DISTINCT salesorderid) AS weight
            FROM order_detail AS a JOIN order_detail AS b USING (salesorderid)
            WHERE a.productid <> b.productid GROUP BY ALL
        )
        SELECT own.strength, sum(weight), own.score - 0.85 * sum(other.score * weight / other.strength)
        FROM links JOIN ranks AS other ON other.productid = giver FULL JOIN ranks AS own ON own.productid = taker
        GROUP BY taker, own.strength, own.score""").fetchall()
    for strength, total_weight, teleport_term in rows:
        assert (strength, teleport_term) == (
            total_weight,
            pytest.approx(0.15 / len(rows), rel=1e-3),
        )
