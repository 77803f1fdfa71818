"""Parse and normalize URLs, and extract canonical links and redirects from HTML."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Query parameters that record where a visitor came from and do not change the page.
_TRACKING_PARAMS = "utm_[a-z]+|gclid|fbclid|msclkid"
# Link and meta tags. Comments and scripts match too, so that tags inside them are skipped.
_TAGS = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*)>)"
)
_CANONICAL = r"""(?is)\Alink(?=.*\srel\s*=\s*["']?canonical\b).*?\shref\s*=\s*["']?\s*([^\s"']*)"""
_REFRESH = (
    r"""(?is)\Ameta(?=.*\shttp-equiv\s*=\s*["']?refresh\b)"""
    r""".*?\scontent\s*=\s*["']?[\d.\s]*[;,]\s*url\s*=\s*["']?([^\s"']*)"""
)


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    host = F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, up to ``?`` or ``#``. Like the host, it is empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment.isin("", "."), acc)
            .when(segment == "..", F.regexp_replace(acc, r"/[^/]*\z", ""))
            .otherwise(F.concat(acc, F.lit("/"), segment))
        )

    resolved_path = F.aggregate(F.split(path, "/"), F.lit(""), apply_segment)
    return F.when(path.contains("/."), resolved_path).otherwise(path)


def normalize_url(url: Column) -> Column:
    """Normalize a URL so that variants that commonly redirect to each other compare equal.

    Strips the scheme, ``www.`` or ``m.``, default port, index file, trailing slash, tracking
    parameters and fragment. Returns null if the URL has no host.
    """
    host = F.regexp_replace(url_host(url), r"\A(?:www|m)\.(?=.*\.)|:(?:80|443)\z", "")
    path = F.regexp_replace(
        _remove_dot_segments(url_path(url)), r"/(?:index\.html?)?\z", ""
    )
    query = F.concat(F.lit("&"), F.regexp_extract(url, r"\A[^?#]*\?([^#]*)", 1))
    parameters = F.regexp_replace(query, rf"&(?:(?:{_TRACKING_PARAMS})=[^&]*|\z)", "")
    return F.concat(
        F.nullif(host, F.lit("")), path, F.regexp_replace(parameters, r"\A&", "?")
    )


def _resolve_url(target: Column, base_url: Column) -> Column:
    """Resolve a link target to an absolute URL against the URL of the containing page."""

    def prepend_base(prefix_pattern: str, separator: str = "") -> Column:
        return F.concat(
            F.regexp_extract(base_url, rf"\A{prefix_pattern}", 0),
            F.lit(separator),
            target,
        )

    return (
        F.when(target.rlike(r"\A[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(target.startswith("//"), prepend_base("[^:]*:"))
        .when(target.startswith("/"), prepend_base("[^:]*://[^/?#]*"))
        .when(target.startswith("?"), prepend_base("[^?#]*"))
        .when(target.startswith("#"), base_url)
        .otherwise(prepend_base("[^:]*://(?:[^?#]*(?=/)|[^/?#]*)", "/"))
    )


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Extract canonical links and refresh redirects from ``html`` as ``url`` and ``target``."""
    tags = F.array_remove(F.regexp_extract_all("html", F.lit(_TAGS)), "")
    raw_target = F.concat(
        F.regexp_extract("tag", _CANONICAL, 1), F.regexp_extract("tag", _REFRESH, 1)
    )
    return (
        pages.select("url", F.explode(tags).alias("tag"))
        .select(
            "url", F.replace(raw_target, F.lit("&amp;"), F.lit("&")).alias("target")
        )
        .where(F.col("target") != "")
        .withColumn("target", _resolve_url(F.col("target"), F.col("url")))
    )
