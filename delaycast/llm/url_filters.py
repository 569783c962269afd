"""Allow and block web addresses by rules, also under their other names.

A page may be reached by several addresses: some redirect, others name their
canonical address.  Addresses joined by such links are the same page, so a
block of one holds for all, unless a rule allows an address itself.  All steps are
DataFrame operations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaycast.llm.components import components
from delaycast.llm.storage import apart, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: Parameters that tell where a visitor came from, not what the page shows.
TRACKING = r"(?<=[?&])(?:utm_[a-z]+|ref|fbclid|gclid)=[^&]*(?:&|$)"


@dataclass(frozen=True)
class Rule:
    """A decision on a host with all its subdomains, below a path."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def host_of(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def longest_rule(rules: list[Rule], host: Column, path: Column) -> Column:
    """The longest fitting rule as a struct of rule and verdict, or null.  Rules are a policy of at most some hundred lines."""
    ordered = sorted(rules, key=lambda rule: (-len(str(rule)), str(rule), rule.verdict))
    return F.coalesce(*[F.when(r.fits(host, path), F.struct(F.lit(str(r)).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in ordered],
                      F.lit(None).cast("struct<rule: string, verdict: string>"))


def canonical_address(url: Column) -> Column:
    """The address without scheme, mobile or www host, tracking parameters, fragment and closing slash."""
    query = F.regexp_replace(F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1), TRACKING, "")
    page = F.concat(F.regexp_replace(host_of(url), r"^(?:www|m)\.(?=.*\.)", ""), F.regexp_replace(path_of(url), "/$", ""))
    return F.concat(F.lit("http://"), page, F.regexp_replace(query, r"[?&]$", ""))


def _absolute(base: Column, link: Column) -> Column:
    """A link as a full address; relative ones start from the page that holds them."""
    scheme, site = F.regexp_extract(base, r"^([^:/?#]*:)//", 1), F.regexp_extract(base, r"^([^:/?#]*://[^/?#]*)", 1)
    folder = F.regexp_extract(base, r"^([^:/?#]*://[^/?#]*(?:/[^?#]*/|/|))", 1)
    return (F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link).when(link.startswith("//"), F.concat(scheme, link))
            .when(link.startswith("/"), F.concat(site, link)).otherwise(F.concat(F.regexp_replace(folder, "(?<!/)$", "/"), link)))


def page_links(pages: DataFrame) -> DataFrame:
    """Redirects and canonical links of pages (url, html): from_url, to_url.

    Found are canonical links and immediate redirects in the html, and the
    canonical form of each page's own address where that differs.
    """
    tags = F.filter(F.regexp_extract_all("html", F.lit(r"(?i)<(?:link|meta)\b[^>]*>"), F.lit(0)),
                    lambda tag: tag.rlike(r"(?i)\brel\s*=\s*[\"']?canonical\b|\bhttp-equiv\s*=\s*[\"']?refresh\b"))
    targets = F.transform(tags, lambda tag: F.regexp_extract(tag, r"(?i)\b(?:href\s*=\s*[\"']?|url\s*=\s*[\"']?)\s*([^\"'\s>]+)", 1))
    declared = F.transform(F.filter(targets, lambda link: link != ""), lambda link: _absolute(F.col("url"), link))
    every = F.concat(F.coalesce(declared, F.array().cast("array<string>")), F.array(canonical_address(F.col("url"))))
    return pages.where(host_of(F.col("url")) != "").select(F.col("url").alias("from_url"), F.explode(every).alias("to_url")).where("from_url <> to_url")


def _key(url: str) -> Column:
    return F.unhex(F.md5(url))


def filter_urls(urls: DataFrame, links: DataFrame, rules: list[Rule]) -> DataFrame:
    """Judge addresses: all columns of ``urls`` (one is url), then host, path, rule, verdict.

    ``links`` has from_url and to_url, in any direction; linked addresses need not
    be in ``urls``.  The longest fitting rule decides.  Without one, an address is
    blocked if a rule blocks any address that links lead to, over any number of
    links, and allowed otherwise.  Null addresses and those without :// have empty
    host and path, fit no rule and are allowed.  Repeated rows are judged alike.
    """
    decided = longest_rule(rules, host_of(F.col("_url")), path_of(F.col("_url")))
    ends = links.select(F.explode(F.array("from_url", "to_url")).alias("_url")).where("_url is not null").distinct()
    blocked = ends.where(decided["verdict"] == "block").select(_key("_url").alias("id"))
    groups = stored(components(links.select(_key("from_url").alias("a"), _key("to_url").alias("b")).where("a is not null and b is not null")), "addresses")
    bad = groups.join(blocked, "id").select("component").distinct()
    aliases = groups.join(apart(bad), "component").select(F.col("id").alias("_id"), F.lit(True).alias("_bad")).distinct()

    rows = urls.select(F.struct("*").alias("_row"), F.col("url").alias("_url")).withColumn("_rule", decided)
    rows = rows.join(apart(aliases), _key("_url") == F.col("_id"), "left")
    verdict = F.coalesce(F.col("_rule.verdict"), F.when(F.col("_bad"), "block").otherwise("allow"))
    return rows.select(*[F.col("_row")[c].alias(c) for c in urls.columns if c not in ("host", "path", "rule", "verdict")],
                       host_of(F.col("_url")).alias("host"), path_of(F.col("_url")).alias("path"), F.col("_rule.rule").alias("rule"), verdict.alias("verdict"))
