"""URL filters whose decisions also reach a page's aliases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beaconlake.llm.common import connected_components, stored

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_ATTRIBUTE = r"""(?is)\b{}\s*=\s*["']?([^"'\s>]+)"""


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, in lower case; empty without ``://`` or URL."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _UPPER, _UPPER.lower())


def url_path(url: Column) -> Column:
    """The path after the host, up to ``?`` or ``#``; empty without ``://`` or URL."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def apply_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Adds ``rule`` and ``decision`` to distinct rows of (``host``, ``path``), NULL where no rule fits.

    ``rules`` has ``host``, ``path`` and ``decision`` (allow or block). A rule fits its host and all
    subdomains if the path starts with the rule's; the longest rule wins, and allow among equal ones.
    Each host is joined by its own parents' names, so the list of rules may be long. Parents with more
    labels than any rule's host are left out, so a host may be long, too.
    """
    deepest = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 1
    parents = F.expr(f"transform(sequence(1, least(size(split(host, '[.]')), {deepest})), k -> substring_index(host, '.', -k))")
    named = rules.selectExpr("host as rule_host", "path as rule_path", "decision")
    fits = urls.select("host", "path", F.explode(parents).alias("rule_host")).join(named, "rule_host")
    fits = fits.where("startswith(path, rule_path)").withColumn("rule", F.expr("rule_host || rule_path"))
    best = fits.groupBy("host", "path").agg(
        F.max_by(F.struct("rule", "decision"), F.struct(F.length("rule"), F.col("decision") == "allow", "rule")).alias("b"))
    return urls.join(best.select("host", "path", "b.rule", "b.decision"), ["host", "path"], "left")


def page_links(pages: DataFrame) -> DataFrame:
    """(a, b): each page's URL and the one that its canonical link or its refresh names."""
    canonical = F.regexp_extract("html", r"""(?is)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>""", 0)
    refresh = F.regexp_extract("html", r"""(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>""", 0)
    named = F.array(F.regexp_extract(canonical, _ATTRIBUTE.format("href"), 1),
                    F.regexp_extract(refresh, _ATTRIBUTE.format("url"), 1))
    site = F.regexp_extract("url", r"(?s)^.*?://[^/?#]*", 0)
    links = pages.select("url", site.alias("site"), F.explode(named).alias("b")).where("b <> '' and site <> ''")
    whole = F.when(F.col("b").startswith("//"), F.concat(F.substring_index("site", "//", 1), "b"))
    whole = whole.when(F.col("b").startswith("/"), F.concat("site", "b")).otherwise(F.col("b"))
    return links.select(F.col("url").alias("a"), F.replace(whole, F.lit("&amp;"), F.lit("&")).alias("b"))


def filter_urls(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``alias_of``.

    URLs are aliases if redirects (``a``, ``b``), canonical links or refreshes connect them in any number
    of steps. A page's own rule decides first. A page without one is blocked if a rule blocks any of its
    aliases, unless a rule allows one of them. All others are allowed. ``alias_of`` is the smallest
    URL among the aliases. URLs are compared without ``#`` and what follows. Pages without a URL
    match no rule and have no alias; repeated rows stay; an empty table gives no rows.
    """
    links = page_links(pages) if redirects is None else page_links(pages).union(redirects.select("a", "b"))
    links = links.select(*[F.substring_index(c, "#", 1).alias(c) for c in ("a", "b")])
    own = stored(pages.select("page_id", "url", F.substring_index("url", "#", 1).alias("node"), url_host(F.col("url")).alias("host"),
                              url_path(F.col("url")).alias("path")), "urls")
    groups = stored(connected_components(links).withColumn("host", url_host(F.col("node")))
                    .withColumn("path", url_path(F.col("node"))), "aliases")
    decided = stored(apply_rules(own.select("host", "path").union(groups.select("host", "path")).distinct(), rules), "decided")
    passed = groups.join(decided, ["host", "path"]).groupBy("component").agg(
        F.min("decision").alias("passed"))  # allow sorts before block
    passed = groups.select("node", "component").join(passed, "component")
    return own.join(decided, ["host", "path"]).join(passed, "node", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("decision", "passed", F.lit("allow")).alias("verdict"),
        F.coalesce("component", "node").alias("alias_of"))
