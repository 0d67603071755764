"""Tests for URL rules on handwritten cases and learned templates on unlabelled pages. All hosts are fictitious."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.queries import url_verdicts
from tallyhouse.llm.url_templates import Rule, TreeSettings, classify_urls
from tests.builders import make_df
from tests.comparison import assert_rows_equal, get_physical_plan, collect_rows
from tests.llm.corpus import write_corpus

URL_TEST_CASES = {
    "http://A.Example.NET/en/1?x=/y#z": (
        "a.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
    "http://net/": ("net", "/", "net/", "block"),
    "http://a.net": ("a.net", "", None, "allow"),
    "http://a.net?q=/": ("a.net", "", None, "allow"),
    "http://a.net:80/": ("a.net:80", "/", None, "allow"),
    "http://planet/": ("planet", "/", None, "allow"),
    "x://É.example.com/de/a\nb://c#d": (
        "É.example.com",
        "/de/a\nb://c",
        "example.com/de/",
        "block",
    ),
    "://casino.org/fr/": ("casino.org", "/fr/", "org/fr/", "allow"),
    "file:///de/" + "a/" * 5000: ("", "/de/" + "a/" * 5000, None, "allow"),
    "example.net/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_applies_rules_and_blocks_spam_hosts_without_python_udfs(spark, tmp_path):
    spam_cases = {
        f"http://free-bets.example/{n}": ("free-bets.example", f"/{n}", None, "block")
        for n in range(5)
    }
    cases = [
        (i % 7 or None, url, expected)
        for i, (url, expected) in enumerate((URL_TEST_CASES | spam_cases).items())
    ] * 2
    verdicts_df = url_verdicts(
        spark, write_corpus(tmp_path, urls=[row[:2] for row in cases])
    )
    assert_rows_equal(
        verdicts_df.drop("template", "purity"),
        [(page_id, *expected) for page_id, _, expected in cases],
    )
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(verdicts_df)
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_templates_propagate_noisy_labels_to_unlabelled_pages_on_same_host(spark):
    rng, pages = random.Random(0), []
    for i in range(300):
        slug = "".join(rng.choices("ghijklmnop", k=9))
        token = f"a1{rng.getrandbits(64):016x}"
        for url, template, is_bad in [
            (f"a.example/news/{slug}", "/~news/*", False),
            (f"a.example/news/{slug}x", "/~news/*", False),
            (f"a.example/sport/{slug}y", "/~news/*", False),
            (f"a.example/tag/{slug}/page{i}", "/~tag/*/page{n}", True),
            (f"a.example/out/{token}.html", "/~tag/~{id}.html", True),
            (f"b.example/tag/{slug}/page{i}", "/tag/*/page{n}", False),
        ]:
            label = is_bad != (i % 60 == 0) if i % 3 == 0 else None
            pages.append((f"https://{url}", label, template, is_bad))
    classified_df = classify_urls(
        make_df(spark, "url label wanted is_bad", pages), F.col("label")
    )
    assert classified_df.count() == len(pages)
    assert classified_df.where(
        "template != wanted OR (verdict = 'block') != is_bad"
    ).isEmpty()


def test_siblings_that_differ_from_most_labelled_branch_merge_with_each_other(spark):
    branches = [
        ("news", 900, 0, "/~news", "allow"),
        ("forum", 60, 12, "/~forum", "allow"),
        ("talk", 50, 11, "/~forum", "allow"),
        ("win", 4, 4, "/~win", "block"),
        ("spin", 3, 3, "/~win", "block"),
        ("loot", 3, 3, "/~win", "block"),
        ("tiny", 2, 2, "/tiny", "allow"),
    ]
    pages = [
        (f"https://a.example/{name}/{i}", i < num_bad, name)
        for name, num_pages, num_bad, *_ in branches
        for i in range(num_pages)
    ]
    classified_df = classify_urls(
        make_df(spark, "url label name", pages), F.col("label")
    )
    expected = [
        (name, template + "/{n}", verdict) for name, _, _, template, verdict in branches
    ]
    assert_rows_equal(
        classified_df.select("name", "template", "verdict").distinct(), expected
    )


def test_purity_is_smoothed_and_other_columns_are_preserved(spark):
    pages = [
        ("x://once/a", True),
        *[("x://often/a/b/7", True)] * 8,
        ("x://unknown/a", None),
    ]
    colliding_columns_df = make_df(
        spark, "url bad shape HOST", [(*page, "mine", "replaced") for page in pages]
    )
    classified_df = classify_urls(
        colliding_columns_df, F.col("bad"), settings=TreeSettings(levels=1)
    )
    assert classified_df.columns == [
        "url",
        "bad",
        "shape",
        "host",
        "path",
        "rule",
        "verdict",
        "template",
        "purity",
    ]
    assert_rows_equal(
        set(
            collect_rows(
                classified_df.select("shape", "host", "template", "purity", "verdict")
            )
        ),
        [
            ("mine", "once", "/a", (1 + 2 * 1.2 / 3) / 3, "allow"),
            ("mine", "often", "/a/b/{n}", (8 + 2 * 8.2 / 10) / 10, "block"),
            ("mine", "unknown", "/a", 0.1, "allow"),
        ],
    )


def test_rule_rejects_invalid_verdict():
    with pytest.raises(ValueError, match="allow or block"):
        Rule("deny", "example")
