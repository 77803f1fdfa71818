"""Allow or block URLs by rule, and propagate blocks to their aliases."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railhouse.llm.urls import extract_page_links, normalize_url, url_host, url_path
from railhouse.operators.columns import unique_column_name
from railhouse.operators.graph import connected_components
from railhouse.operators.skew import broadcast_if_small, lookup_join, estimate_max_bytes
from railhouse.scratch import materialize_as_table, checkpoint

ALLOW, BLOCK = "allow", "block"


def build_rule_table(spark: SparkSession, actions: Mapping[str, str]) -> DataFrame:
    """A few rules, such as ``{"example.org/es/": "block"}``, as ``rule`` and ``action``."""
    rule_map = F.create_map(*(F.lit(text) for pair in actions.items() for text in pair))
    entries = F.explode(rule_map.cast("map<string, string>")).alias("rule", "action")
    return spark.range(1, numPartitions=1).select(entries)


def _match_longest_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each distinct matched ``url``, its longest ``rule`` and that rule's ``allows`` flag.

    Each path is truncated to every prefix length in its domain's rules, and the prefixes are used
    as join keys. A URL therefore joins only to matching rules, however many its host has.
    """
    rule_url = F.concat(F.lit("://"), "rule")
    parsed_rules = rules.where(
        F.col("action").isin(ALLOW, BLOCK) & (url_host(rule_url) != "")
    ).select(
        "rule",
        url_host(rule_url).alias("domain"),
        url_path(rule_url).alias("prefix"),
        (F.col("action") == ALLOW).alias("allows"),
    )
    distinct_rules = checkpoint(parsed_rules.distinct())
    rule_bytes = estimate_max_bytes(distinct_rules)
    prefix_lengths = distinct_rules.select(
        "domain", F.length("prefix").alias("length")
    ).distinct()
    max_labels = (
        distinct_rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    )

    depths = F.sequence(
        F.lit(1), F.least(F.size(F.split("host", r"\.")), F.lit(max_labels))
    )
    domains = F.transform(
        depths,
        lambda depth: F.call_function("substring_index", "host", F.lit("."), -depth),
    )
    return (
        urls.withColumns(
            {"host": url_host(F.col("url")), "path": url_path(F.col("url"))}
        )
        .select("url", "path", F.explode(domains).alias("domain"))
        .join(broadcast_if_small(prefix_lengths, rule_bytes), "domain")
        .where(F.col("length") <= F.length("path"))
        .withColumn("prefix", F.left("path", "length"))
        .join(broadcast_if_small(distinct_rules, rule_bytes), ["domain", "prefix"])
        .groupBy("url")
        .agg(F.max(F.struct(F.length("rule"), "allows", "rule")).alias("best"))
        .select("url", "best.rule", "best.allows")
    )


def _find_blocked_addresses(rule_matches: DataFrame, links: DataFrame) -> DataFrame:
    """Return each ``address`` blocked directly or via an alias, and its smallest blocking ``rule``."""
    normalized_url = normalize_url(F.col("url"))
    direct_blocks = rule_matches.where(~F.col("allows")).select(
        normalized_url.alias("address"), "rule"
    )
    edges = links.select(
        normalized_url.alias("src"), normalize_url(F.col("target")).alias("dst")
    )
    aliases = connected_components(materialize_as_table(edges)).withColumnRenamed(
        "node", "address"
    )
    min_rule = F.min("rule").alias("rule")
    blocked_components = (
        aliases.join(direct_blocks, "address").groupBy("component").agg(min_rule)
    )
    inherited_blocks = lookup_join(aliases, blocked_components, ["component"]).select(
        "address", "rule"
    )
    return (
        direct_blocks.union(inherited_blocks).dropna().groupBy("address").agg(min_rule)
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Add each page's ``host``, ``path``, matching ``rule``, ``verdict`` and ``inherited_from``.

    ``rules`` has a ``rule`` like ``example.org/es/`` and its ``action``, allow or block. A rule
    matches URLs on its host and all subdomains by path prefix. The longest rule wins, and allow
    wins a tie. Rules without a host or a known action are ignored.

    URLs are aliases if they are equal after ``normalize_url``, or if a chain of links connects them
    in either direction. Links come from the pages' ``html`` and from ``redirects``, a crawler's
    table of ``url`` and ``target``. A page without a rule is blocked if any alias is, fetched or
    not, and ``inherited_from`` then names the rule. A page's own allow rule takes precedence over
    an inherited block, but does not propagate to its aliases. All other pages are allowed.

    A null URL or one without ``://`` has an empty host and path and no aliases, and is allowed.
    Null ``html`` has no links. Every row is returned, including duplicates, and an empty input gives
    an empty result. Existing columns with the five added names are replaced; all others are kept.
    """
    page_links = extract_page_links(pages)
    links = materialize_as_table(
        page_links
        if redirects is None
        else page_links.union(redirects.select("url", "target"))
    )
    linked_urls = links.select(F.explode(F.array("url", "target")))
    rule_matches = materialize_as_table(
        _match_longest_rules(pages.select("url").union(linked_urls), rules)
    )

    match_col, alias_col, address_col = (
        unique_column_name(pages, stem) for stem in ("own", "alias", "address")
    )
    matched_df = rule_matches.select(F.struct("*").alias(match_col))
    blocked_df = _find_blocked_addresses(rule_matches, links).select(
        F.struct("*").alias(alias_col)
    )
    url = F.col("url")
    joined_df = (
        pages.withColumn(address_col, normalize_url(url))
        .join(matched_df, url == F.col(match_col).url, "left")
        .join(blocked_df, F.col(address_col) == F.col(alias_col).address, "left")
    )
    is_allowed = F.coalesce(F.col(match_col).allows, F.isnull(alias_col))
    output_columns = {
        "host": url_host(url),
        "path": url_path(url),
        "rule": F.col(match_col).rule,
        "verdict": F.when(is_allowed, ALLOW).otherwise(BLOCK),
        "inherited_from": F.when(F.isnull(match_col), F.col(alias_col).rule),
    }
    return joined_df.withColumns(output_columns).drop(match_col, alias_col, address_col)
