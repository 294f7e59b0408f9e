"""Allow and block rules for URLs that hold for all addresses of a page.

A blocked page often has other addresses: it redirects, or names a canonical address. These
statements are edges between addresses. Connected components over them put all addresses of
a page together, and an address without a rule of its own takes the verdict of its component.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.llm.components import connected_components
from tracelake.llm.staging import staged

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\bcontent\s*=\s*["']?[^"'>]*?url\s*=\s*([^"'\s>]+)"""


def parsed(url: Column) -> tuple[Column, Column, Column]:
    """Host, path and address of a URL; all are empty for a null or one without ``://``.

    The host has A-Z in lower case. The address is host, path and query: what names the
    page, without the scheme and the fragment.
    """
    start = F.locate("://", F.coalesce(url, F.lit("")))
    rest = F.when(start > 0, F.substr(url, start + F.lit(3))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), _UPPER, _LOWER)
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    query = F.regexp_extract(rest, r"^[^?#]*(\?[^#]*)", 1)
    return host, path, F.concat(host, path, query)


def rule_of(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule, as host and path in one string, and its verdict, else nulls."""
    rule = verdict = F.lit(None).cast("string")
    for decision, on, under in sorted(rules, key=lambda r: (len(r[1] + r[2]), r)):
        fits = ((host == on) | host.endswith("." + on)) & path.startswith(under)
        rule, verdict = F.when(fits, on + under).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def _target(base_host: Column, base_path: Column, link: Column) -> Column:
    """A link of a page as a full URL."""
    link = F.replace(link, F.lit("&amp;"), F.lit("&"))
    return (
        F.when(F.contains(link, F.lit("://")), link)
        .when(link.startswith("//"), F.concat(F.lit("http:"), link))
        .when(link.startswith("/"), F.concat(F.lit("http://"), base_host, link))
        .otherwise(F.concat(F.lit("http://"), base_host, F.regexp_extract(F.concat(F.lit("/"), F.ltrim(base_path, F.lit("/"))), "^.*/", 0), link))
    )


def declared_links(pages: DataFrame) -> DataFrame:
    """Rows (from_url, to_url): the canonical address and the refresh target that pages name."""
    host, path, _ = parsed(F.col("url"))
    links = F.array(F.regexp_extract("html", _CANONICAL, 1), F.regexp_extract("html", _REFRESH, 1))
    found = pages.where("html is not null and url is not null").select("url", F.explode(links).alias("link")).where("link != ''")
    return found.select(F.col("url").alias("from_url"), _target(host, path, F.col("link")).alias("to_url"))


def judged_pages(pages: DataFrame, rules: Sequence[tuple[str, str, str]], redirects: DataFrame | None = None) -> DataFrame:
    """Rows (page_id, host, path, rule, verdict), one per row of ``pages`` (page_id, url, html).

    ``rules`` are (verdict, host, path), a list short enough for an expression. A rule fits its
    host and all subdomains if the path starts with the rule's; the longest wins.
    ``redirects`` (from_url, to_url) adds edges to those that the pages declare.

    Without a rule of its own, a page is allowed if a rule allows another address of it, else
    blocked if a rule blocks one, else allowed. Null URLs and those without ``://`` have empty
    host and path, fit no rule and have no other address. Repeated rows are judged alike.
    """
    edges = declared_links(pages)
    if redirects is not None:
        edges = edges.union(redirects.select("from_url", "to_url"))
    ends = edges.select(parsed(F.col("from_url"))[2].alias("src"), parsed(F.col("to_url"))[2].alias("dst")).where("src != '' and dst != ''")
    component = connected_components(ends)

    host, path, address = parsed(F.concat(F.lit("http://"), F.col("node")))
    aliases = staged(component.select("node", "component", rule_of(host, path, rules)[1].alias("own")), "aliases")
    shared = aliases.where("own is not null").groupBy("component").agg(F.min("own").alias("shared"))  # allow sorts before block
    inherited = aliases.join(shared, "component").select(F.col("node").alias("address"), "shared")

    host, path, address = parsed(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"), address.alias("address"))
    rule, own = rule_of(F.col("host"), F.col("path"), rules)
    return judged.join(inherited, "address", "left").select("page_id", "host", "path", rule.alias("rule"), F.coalesce(own, "shared", F.lit("allow")).alias("verdict"))
