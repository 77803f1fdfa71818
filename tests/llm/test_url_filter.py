"""Test URL rules and their propagation to aliases. All sites and pages are synthetic."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from railhouse.llm import queries
from railhouse.llm.url_filter import classify_urls, build_rule_table
from railhouse.llm.urls import extract_page_links, normalize_url
from tests.llm.corpus import (
    sort_nulls_first,
    keeps_clashing_columns,
    table,
    collect_sorted,
    with_clashing_columns,
)

PAGES = "url string, html string"
REDIRECTS = "url string, target string"


def reference_rule_match(url: str | None) -> tuple[str, str, str | None]:
    parts = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        rule
        for rule in queries.URL_RULES
        if f".{host}".endswith("." + rule.split("/")[0])
        and path.startswith(rule[rule.index("/") :])
    ]
    return host, path, max(matching_rules, key=len, default=None)


def test_longest_matching_rule_takes_precedence(spark):
    urls = [
        None,
        "",
        "example.org/es/",
        "http://example.org",
        "http://a.EXAMPLE.org/es/1",
        "http://a.EXAMPLE.org/es/1",
        "http://notexample.org/es/2",
        "http://example.org/en/10?x#y",
        "http://example.org/EN/1",
        "http://example.org:8080/es/",
        "http://É.com/fr/\nx",
        "http://a.com?to=http://b.com/de/",
        "http://com/de/",
        "http://" + "a." * 50_000 + "com/de/",
    ]
    pages = with_clashing_columns(table(spark, [(url, None) for url in urls], PAGES))
    rules = build_rule_table(spark, queries.URL_RULES)
    rows = classify_urls(pages.withColumn("rule", F.lit(1)), rules).collect()
    actual = sort_nulls_first((row.url, row.host, row.path, row.rule) for row in rows)
    assert actual == sort_nulls_first((url, *reference_rule_match(url)) for url in urls)
    assert all(row.verdict == queries.URL_RULES.get(row.rule, "allow") for row in rows)
    assert keeps_clashing_columns(rows)


def test_avoids_cross_join_for_host_with_many_rules_and_pages(spark):
    # Checking every rule against every page would take five billion comparisons.
    rules = spark.range(0, 100_000, 2).select(
        F.format_string("big.test/user/%d/", "id").alias("rule"),
        F.lit("block").alias("action"),
    )
    url = F.format_string("https://big.test/user/%d/é", "id").alias("url")
    pages = spark.range(100_000).select("id", url, F.lit("").alias("html"))
    expected_rule = F.when(
        F.col("id") % 2 == 0, F.format_string("big.test/user/%d/", "id")
    )
    grouped = classify_urls(pages, rules).groupBy(
        "verdict", expected_rule.eqNullSafe(F.col("rule"))
    )
    assert collect_sorted(grouped.count()) == [
        ("allow", True, 50_000),
        ("block", True, 50_000),
    ]


def test_extracts_and_resolves_links_from_html(spark):
    cases = {
        '<link rel="canonical" href="https://b.test/x?a=1&amp;b=2">': "b.test/x?a=1&b=2",
        "<LINK href=/top/ REL=canonical>": "a.test/top",
        "<link rel='canonical'\nhref='../up'>": "a.test/one/up",
        '<link rel="canonical" href="//www.c.test:443/index.html">': "c.test",
        '<link rel="canonical" href="?utm_source=x&p=2">': "a.test/one/two/page?p=2",
        '<meta content="0; URL=\'next\'" http-equiv="Refresh">': "a.test/one/two/next",
        '<meta http-equiv="refresh" content="30">': None,
        '<link rel="stylesheet" href="/style">': None,
        '<!-- <link rel="canonical" href="/old"> -->': None,
        "<script>'<link rel=canonical href=/quoted>'</script>": None,
        "<p>word</p>" * 200_000 + "<link rel=canonical href=/last>": "a.test/last",
    }
    pages = [(f"http://a.test/one/two/page#{n}", html) for n, html in enumerate(cases)]
    links = extract_page_links(table(spark, pages, PAGES)).select(
        "url", normalize_url(F.col("target"))
    )
    actual = dict(links.collect())
    assert [actual.get(url) for url, _ in pages] == list(cases.values())


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark, like_a_cluster):
    valid_rules = [
        ("bad.test/", "block"),
        ("good.test/", "allow"),
        ("good.test/", "block"),
    ]
    invalid_rules = [(None, "block"), ("/", "block"), ("free.test/", None)]
    rules = table(spark, valid_rules + invalid_rules, "rule string, action string")
    chain = [(f"http://hop.test/{n}", f"http://hop.test/{n + 1}") for n in range(40)]
    fan_in = [(f"http://parked.test/{n}", "http://hop.test/7") for n in range(300)]
    redirects = [
        *chain,
        *fan_in,
        ("http://hop.test/40", "http://unfetched.bad.test/"),
        ("http://bad.test/moved", "http://good.test/home"),
        ("http://free.test/a", "http://free.test/b"),
        ("http://free.test/b", "http://free.test/a"),
        ("http://bad.test/1", None),
        ("http://bad.test/2", "no url"),
    ]
    expected = {
        ("http://hop.test/0", None): ("block", "bad.test/"),
        ("https://www.parked.test/5/?utm_source=feed#top", ""): ("block", "bad.test/"),
        ("http://good.test/home", None): ("allow", None),
        ("http://c.test/", "<link rel=canonical href=//good.test/home>"): (
            "block",
            "bad.test/",
        ),
        ("http://bad.test/moved", None): ("block", None),
        ("http://hop.test/0?page=2", None): ("allow", None),
        ("http://free.test/a", None): ("allow", None),
        ("no url", None): ("allow", None),
    }
    classified = classify_urls(
        table(spark, expected, PAGES), rules, table(spark, redirects, REDIRECTS)
    )
    assert {
        row[:2]: (row.verdict, row.inherited_from) for row in classified.collect()
    } == expected


def test_handles_empty_pages_and_rules(spark):
    empty_rules = build_rule_table(spark, {})
    assert classify_urls(table(spark, [], PAGES), empty_rules).collect() == []
    page = table(spark, [("http://a.test/", "")], PAGES)
    assert classify_urls(page, empty_rules).first().verdict == "allow"


def test_query_matches_reference_without_python_udfs(spark, usual_data):
    result = queries.url_verdicts(spark, usual_data)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "NestedLoop", "Cartesian")
    )
    pages = pq.read_table(f"{usual_data}/pages.parquet").to_pylist()
    expected = sort_nulls_first(
        (page["page_id"], *reference_rule_match(page["url"])) for page in pages
    )
    assert [row[:4] for row in collect_sorted(result)] == expected
