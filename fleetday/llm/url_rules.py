"""Block and allow pages by rules on their urls, across redirects and canonical links.

A page that a rule fits is judged by it.  Other pages are judged by what they are
aliases of: urls joined by redirects and canonical links, over any number of
steps, form one group.  A group with a blocked url is blocked, unless a rule
allows one of its urls, since an explicit allow outranks a block that only
arrives by links.

Everything here is built from DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetday.llm.components import connected_components
from fleetday.session import stored
from fleetday.sources.tables import read_table

#: ``(verdict, host, path)``: fits the host and its subdomains, where the path starts with ``path``.
RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Tags that name another address of the page, in either order of their attributes.
_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


def host(url: str) -> Column:
    """Lower-cased text between the first ``://`` and the next ``/``, ``?`` or ``#``; empty without ``://``."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER)


def path(url: str) -> Column:
    """Text after the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def longest_rule(rules: list[tuple[str, str, str]], host_column: str, path_column: str) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does.  Of equal ones, allow wins."""
    ranked = sorted(rules, key=lambda r: (-len(r[1] + r[2]), r[0] != "allow"))
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule_host, rule_path in reversed(ranked):
        at_host = (F.col(host_column) == rule_host) | F.col(host_column).endswith("." + rule_host)
        named = F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))
        found = F.when(at_host & F.col(path_column).startswith(rule_path), named).otherwise(found)
    return found


def page_links(pages: DataFrame) -> DataFrame:
    """``url`` and ``alias`` of pages whose ``html`` has a canonical link or a refresh to another address.

    Addresses without a host are read as paths of the page's own site.
    """
    targets = F.concat(F.regexp_extract_all("html", F.lit(_CANONICAL), F.lit(1)),
                       F.regexp_extract_all("html", F.lit(_REFRESH), F.lit(1)))
    found = pages.filter("url is not null").select("url", F.explode(targets).alias("target"))
    site = F.regexp_extract("url", r"(?s)^(.*?://[^/?#]*)", 1)
    scheme = F.regexp_extract("url", r"(?s)^(.*?:)//", 1)
    target = F.replace(F.col("target"), F.lit("&amp;"), F.lit("&"))
    absolute = (F.when(target.contains("://"), target).when(target.startswith("//"), F.concat(scheme, target))
                .when(target.startswith("/"), F.concat(site, target))
                .otherwise(F.concat(site, F.regexp_replace(path("url"), r"[^/]*$", ""), target)))
    return found.select("url", absolute.alias("alias"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES, redirects: DataFrame | None = None) -> DataFrame:
    """Judge each page by the rules and its aliases.

    ``pages`` has ``page_id``, ``url`` and ``html``; ``redirects``, if given, has
    ``url`` and ``alias``.  Returns one row per page: ``page_id``, ``host``,
    ``path``, ``rule`` (null if none fits), ``verdict`` and ``group`` (the smallest
    url of its aliases, null without any).  A null url, or one without ``://``,
    has an empty host and path and is allowed.
    """
    edges = page_links(pages)
    if redirects is not None:
        edges = edges.unionByName(redirects.select("url", "alias"))
    groups = stored(connected_components(edges, "url", "alias"), "url-groups")

    # Every url of a group counts, also those that are not among the pages.
    parts = groups.select("component", host("node").alias("host"), path("node").alias("path"))
    ruled = parts.select("component", longest_rule(rules, "host", "path")["verdict"].alias("verdict"))
    inherited = ruled.groupBy("component").agg(
        (F.coalesce(F.bool_or(F.col("verdict") == "block"), F.lit(False))
         & ~F.coalesce(F.bool_or(F.col("verdict") == "allow"), F.lit(False))).alias("blocked"))
    judged = groups.join(inherited, "component").select(F.col("node").alias("url"), F.col("component").alias("group"), "blocked")

    own = pages.select("page_id", "url", host("url").alias("host"), path("url").alias("path"))
    own = own.withColumn("found", longest_rule(rules, "host", "path"))
    verdict = F.coalesce("found.verdict", F.when(F.col("blocked"), "block"), F.lit("allow"))
    return own.join(judged, "url", "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"), verdict.alias("verdict"), "group")


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every page by the standing rules."""
    return judge_urls(read_table(spark, data_dir, "pages"))
