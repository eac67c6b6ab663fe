"""URL filters: allow and block rules that also hold for a page's other addresses.

A rule such as ``example.org/news/`` fits its host and all subdomains, and paths that begin
with the rule's; the longest that fits decides. An address without a rule takes the decision
of its aliases: addresses that differ only in spelling, and those that canonical links and
redirects connect, over any number of steps. Among aliases an explicit allow beats a block.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from applyflow.functions.components import connected_components
from applyflow.llm.tables import table, written


@dataclass(frozen=True)
class Rule:
    host: str
    path: str
    verdict: str  # allow or block


DEFAULT_RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Query parameters that only tell where a visitor came from.
_TRACKING = r"(?i)(^|&)(utm_[^=&]*|ref|fbclid|gclid)(=[^&]*)?(?=&|$)"
_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


def host(url: Column) -> Column:
    """The host in small letters; empty for null or without ://."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _CAPITALS, _SMALL)


def path(url: Column) -> Column:
    """From the end of the host to a ? or #; empty for null or without ://."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def same_address(url: Column) -> Column:
    """One spelling for addresses that lead to the same page: no scheme, www, m, fragment, tracking or final slash. Null without a host."""
    query = F.regexp_replace(F.regexp_extract(url, r"(?s)^.*?://[^?#]*\?([^#]*)", 1), _TRACKING, "")
    query = F.regexp_replace(query, "^&+", "")
    key = F.concat(F.regexp_replace(host(url), r"^(www|m)\.", ""), F.regexp_replace(path(url), "/+$", ""))
    return F.when(host(url) != "", F.when(query != "", F.concat(key, F.lit("?"), query)).otherwise(key))


def resolved(url: Column, target: Column) -> Column:
    """The whole address that a link on the page at ``url`` means: ``//host/x``, ``/x``, ``x``, ``../x``, ``?x`` and ``#x`` are relative."""
    site, folder = F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)", 1), F.regexp_extract(path(url), "(?s)^(.*/)", 1)
    whole = (
        F.when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(target.startswith("//"), F.concat(F.substring_index(url, "//", 1), target))
        .when(target.startswith("/"), F.concat(site, target))
        .when(target.startswith("?"), F.concat(site, path(url), target))
        .when(target.startswith("#"), url)
        .otherwise(F.concat(site, F.when(folder != "", folder).otherwise("/"), target))
    )
    steps = F.split(path(whole), "/")
    up, here = F.lit(".."), F.lit(".")
    walked = F.aggregate(steps, F.array().cast("array<string>"), lambda out, x: F.when(x == up, F.slice(out, 1, F.greatest(F.size(out) - 1, F.lit(1)))).when(x == here, out).otherwise(F.concat(out, F.array(x))))
    end = F.when(F.element_at(steps, -1).isin("..", "."), "/").otherwise("")
    return F.concat(F.regexp_extract(whole, r"(?s)^(.*?://[^/?#]*)", 1), F.array_join(walked, "/"), end, F.regexp_extract(whole, r"(?s)^.*?://[^?#]*(.*)$", 1))


def page_links(pages: DataFrame) -> DataFrame:
    """(url, target) for each page that names a canonical address or redirects by itself. Null pages and addresses have none."""
    marked = pages.where(F.lower("html").contains("canonical") | F.lower("html").contains("http-equiv")).where("url is not null")
    targets = marked.select("url", F.explode(F.array(F.regexp_extract("html", _CANONICAL, 1), F.regexp_extract("html", _REFRESH, 1))).alias("target"))
    return targets.where("target != ''").select("url", resolved(F.col("url"), F.replace("target", F.lit("&amp;"), F.lit("&"))).alias("target"))


def fitting_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits, as a struct of rule and verdict; of equally long ones, an allow."""
    ordered = sorted(rules, key=lambda r: (-len(r.host + r.path), r.verdict))
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in reversed(ordered):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        out = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(out)
    return out


def url_verdicts(pages: DataFrame, links: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES, default: str = "allow") -> DataFrame:
    """Per page: host, path, the rule that fits its address (or null), and the verdict.

    ``pages`` has page_id and url; ``links`` (url, target) says which addresses are the same page.
    A page whose address is null, has no host, or has neither a rule nor an alias with one gets the default.
    """
    address = F.col("url")
    rows = pages.select("page_id", host(address).alias("host"), path(address).alias("path"), same_address(address).alias("address"))
    rows = rows.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    edges = links.select(same_address(F.col("url")).alias("a"), same_address(F.col("target")).alias("b")).where("a is not null and b is not null")
    groups = connected_components(edges, "a", "b")
    targets = links.select(F.col("target").alias("url"))  # rules also fit addresses that are only linked to
    linked = targets.select(same_address(F.col("url")).alias("address"), fitting_rule(host(F.col("url")), path(F.col("url")), rules).alias("fit"))
    known = rows.select("address", "fit").unionByName(linked).where("fit is not null and address is not null")
    known = known.groupBy("address").agg(F.min("fit.verdict").alias("verdict"))  # allow sorts before block
    grouped = known.join(groups, known["address"] == groups["node"], "left")
    decided = grouped.groupBy(F.coalesce("label", "address").alias("label")).agg(F.min("verdict").alias("passed_on"))
    members = groups.join(decided, "label").select(F.col("node").alias("address"), "passed_on")
    alone = decided.join(groups, decided["label"] == groups["node"], "left_anti").select(F.col("label").alias("address"), "passed_on")
    aliases = written(members.unionByName(alone), "url_filters")
    verdict = F.coalesce("fit.verdict", "passed_on", F.lit(default))
    return rows.join(aliases, "address", "left").select("page_id", "host", "path", F.col("fit.rule").alias("rule"), verdict.alias("verdict"))


def run_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    pages = table(spark, folder, "pages")
    return url_verdicts(pages, page_links(pages))
