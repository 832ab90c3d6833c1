"""URL filters whose decisions reach every alias of an address.

Rules name a host and a path, like ``example.com/de/``.  Pages are linked to
the addresses that their redirects and canonical links name, whether or not the
table has a page there.  A page that no rule fits takes the decision of the
addresses it is connected with: allowed if a rule allows any of them, else
blocked if a rule blocks any, else allowed.

A url that is null or has no ``://`` has an empty host and path, fits no rule,
and has no aliases; such pages are allowed.  Repeated rows get equal verdicts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.llm.common import stored
from salesflow.operators.graph import components

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """``verdict`` for a host with all its subdomains, below a path."""

    place: str
    verdict: str

    def fits(self, host: Column, path: Column) -> Column:
        name, slash, rest = self.place.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)


RULES = (
    Rule("net/", "block"),
    Rule("example.net/en/", "allow"),
    Rule("example.com/de/", "block"),
    Rule("org/fr/", "allow"),
)


def host_of(url: Column) -> Column:
    return F.coalesce(F.translate(F.regexp_extract(url, ADDRESS, 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The longest fitting rule as a struct of ``rule`` and ``verdict``; null without one."""
    longest_first = sorted(rules, key=lambda r: -len(r.place))
    return F.coalesce(*[
        F.when(r.fits(host, path), F.struct(F.lit(r.place).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in longest_first
    ])


def without_dots(path: Column) -> Column:
    """The path with its ``.`` and ``..`` segments carried out."""
    parts = F.split(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), "/")
    above = lambda kept: F.slice(kept, 1, F.greatest(F.size(kept) - 1, F.lit(1)))
    walked = F.aggregate(parts, F.array().cast("array<string>"), lambda kept, part: F.when(part == "..", above(kept)).when(part == ".", kept).otherwise(F.array_append(kept, part)))
    return F.when(path.contains("/."), F.array_join(walked, "/")).otherwise(path)


def resolved(target: Column, page: Column) -> Column:
    """The full url that ``target`` stands for on the page of the url ``page``."""
    site = F.regexp_extract(page, r"(?s)^.*?://[^/?#]*", 0)
    folder = F.regexp_replace(path_of(page), r"[^/]*$", "")
    return (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*:"), target)
        .when(target.startswith("//"), F.concat(F.regexp_extract(page, r"(?s)^(.*?:)//", 1), target))
        .when(target.startswith("/"), F.concat(site, target))
        .when(target.rlike(r"^([?#]|$)"), F.concat(site, path_of(page), target))
        .otherwise(F.concat(site, F.when(folder == "", "/").otherwise(folder), target))
    )


def plain_address(url: Column) -> Column:
    """Host, path and query of a url, without dot segments; null without a host."""
    query = F.regexp_extract(url, r"(?s)^[^#]*?(\?[^#]*)", 1)
    path = without_dots(path_of(url))
    return F.when(host_of(url) != "", F.concat(F.lit("//"), host_of(url), F.when(path == "", "/").otherwise(path), query))


def named_targets(html: Column) -> Column:
    """Addresses that a page's canonical links and immediate redirects name."""
    links = F.filter(F.regexp_extract_all(html, F.lit(r"(?i)<link\b[^>]*>"), F.lit(0)), lambda t: t.rlike(r"(?i)rel\s*=\s*[\"']?canonical\b"))
    refreshes = F.filter(
        F.regexp_extract_all(html, F.lit(r"(?i)<meta\b[^>]*>"), F.lit(0)), lambda t: t.rlike(r"(?i)http-equiv\s*=\s*[\"']?refresh\b")
    )
    found = F.concat(
        F.transform(links, lambda t: F.regexp_extract(t, r"(?i)href\s*=\s*[\"']?([^\"'\s>]+)", 1)),
        F.transform(refreshes, lambda t: F.regexp_extract(t, r"(?i)url\s*=\s*[\"']?([^\"'\s>]+)", 1)),
    )
    return F.transform(found, lambda t: F.replace(t, F.lit("&amp;"), F.lit("&")))


def alias_links(pages: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between the addresses of pages and those that they name."""
    targets = F.coalesce(named_targets(F.col("html")), F.array().cast("array<string>"))
    named = pages.select("url", F.explode(targets).alias("target"))
    return named.select(plain_address(F.col("url")).alias("a"), plain_address(resolved(F.col("target"), F.col("url"))).alias("b"))


def judge(pages: DataFrame, rules: tuple[Rule, ...] = RULES, redirects: DataFrame | None = None) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page.

    ``redirects`` may add observed redirects as rows of urls ``a``, ``b``; ``b`` may be relative to ``a``.
    """
    links = alias_links(pages)
    if redirects is not None:
        links = links.unionByName(redirects.select(plain_address(F.col("a")).alias("a"), plain_address(resolved(F.col("b"), F.col("a"))).alias("b")))
    member = stored(components(links), "url-aliases")
    full = F.concat(F.lit("x:"), F.col("node"))
    verdict = matching_rule(host_of(full), path_of(full), rules)["verdict"]
    groups = member.groupBy("component").agg(F.min(verdict).alias("inherited"))  # "allow" comes before "block"
    aliases = member.join(groups.filter("inherited IS NOT NULL"), "component").withColumnRenamed("node", "address")
    judged = pages.select(
        "page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), plain_address(F.col("url")).alias("address"),
    ).withColumn("own", matching_rule(F.col("host"), F.col("path"), rules))
    return judged.join(aliases, "address", "left").select(
        "page_id", "host", "path", F.col("own.rule").alias("rule"),
        F.coalesce("own.verdict", "inherited", F.lit("allow")).alias("verdict"),
        "component",
    )
