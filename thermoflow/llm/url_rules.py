"""Allow and block lists for web addresses, applied to all addresses of the same page.

A rule names a host, which stands for its subdomains too, and the start of a path. Addresses that
lead to one page, by redirects or by naming the same canonical address, form a connected component.
An address that no rule covers shares the fate of its component: it is blocked where a rule blocks
one of its aliases, unless a rule explicitly allows another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoflow.functions.jsontext import with_computed
from thermoflow.llm.graph import connected_components

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ADDRESS = r"://([^/?#]*)([^?#]*)(\??[^#]*)"
#: Text in which tags are not part of the page.
NOT_MARKUP = r"(?is)<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>"
TAG = r"(?i)<(?:link|meta)\s[^>]*>"
CANONICAL = r"""(?i)\srel\s*=\s*["']?[^"'>]*\bcanonical\b"""
REFRESH = r"""(?i)\shttp-equiv\s*=\s*["']?\s*refresh\b"""
HREF = r"""(?i)\shref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))"""
CONTENT = r"""(?i)\scontent\s*=\s*(?:"[^"]*?url\s*=\s*'?([^"']*)|'[^']*?url\s*=\s*"?([^"']*)|[^\s"'>]*?url=([^\s"'>]+))"""


def host_of(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def address_of(url: Column) -> Column:
    """What tells pages apart: host, path and query, without the scheme and the fragment."""
    return F.concat(host_of(url), F.regexp_extract(url, ADDRESS, 2), F.regexp_extract(url, ADDRESS, 3))


def page_links(pages: DataFrame) -> DataFrame:
    """``url`` and ``target`` of each page whose ``html`` names a canonical address or redirects.

    Comments and scripts do not count. Relative targets are completed from the page's address."""
    body = F.regexp_replace("html", NOT_MARKUP, " ")
    tags = pages.where(F.col("html").rlike("(?i)canonical|refresh") & F.col("url").contains("://")).select(
        "url", F.explode(F.regexp_extract_all(body, F.lit(TAG), F.lit(0))).alias("tag"))
    tag = F.col("tag")
    named = lambda pattern: F.concat(*[F.regexp_extract(tag, pattern, n) for n in (1, 2, 3)])
    named = F.when(tag.rlike("(?i)^<link") & tag.rlike(CANONICAL), named(HREF)).when(tag.rlike("(?i)^<meta") & tag.rlike(REFRESH), named(CONTENT))
    found = with_computed(tags.select("url", "tag"), "named", F.trim(F.replace(named, F.lit("&amp;"), F.lit("&")))).where("named <> ''")
    found = with_computed(with_computed(found, "site", F.concat(F.lit("http://"), host_of(F.col("url")))), "path", path_of(F.col("url")))
    named, site, path = F.col("named"), F.col("site"), F.col("path")
    whole = (
        F.when(named.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), named)
        .when(named.startswith("//"), F.concat(F.lit("http:"), named))
        .when(named.startswith("/"), F.concat(site, named))
        .when(named.rlike("^[?#]"), F.concat(site, path, named))
        .otherwise(F.concat(site, F.when(path == "", "/").otherwise(F.regexp_replace(path, "[^/]*$", "")), named))
    )
    return found.select("url", whole.alias("target"))


def with_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """``host``, ``path``, ``rule`` and ``ruling`` of the distinct addresses that a rule fits.

    An address is looked up under each of its domains that may have rules, and there under the path
    starts that are as long as some rule's. The longest rule wins, and of equally long ones an
    allowing one."""
    known = rules.where("host <> ''").groupBy(F.translate("host", UPPER, LOWER).alias("domain"), F.col("path").alias("start")).agg(
        F.min("verdict").alias("ruling"))
    labels = known.agg(F.sort_array(F.collect_set(F.size(F.split("domain", r"\.")))).alias("labels")).first().labels
    domains = F.array_distinct(F.array(F.lit(""), *[F.substring_index("host", ".", -n) for n in labels]))
    lengths = known.groupBy("domain").agg(F.collect_set(F.length("start")).alias("lengths"))
    looked = addresses.select("host", "path").distinct().select("*", F.explode(domains).alias("domain")).join(lengths, "domain")
    starts = F.array_distinct(F.transform("lengths", lambda n: F.substring("path", F.lit(1), n)))
    found = looked.select("host", "path", "domain", F.explode(starts).alias("start")).join(known, ["domain", "start"])
    rule = F.concat("domain", "start")
    best = F.max(F.struct(F.length(rule), (F.col("ruling") == "allow").alias("allows"), rule.alias("rule"), "ruling"))
    return found.groupBy("host", "path").agg(best.alias("best")).select("host", "path", "best.rule", "best.ruling")


def judge_urls(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """Allow or block each row of ``pages`` (``page_id``, ``url``) by ``rules`` (``host``, ``path``,
    ``verdict``: allow or block).

    ``links`` has two columns of addresses that lead to the same page, such as :func:`page_links` or
    the redirects of a crawler's log; addresses that are no row of ``pages`` count too.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (the longest that fits, else null) and
    ``verdict``: the rule's; without a rule, block where a rule blocks an alias of the address and
    none allows one, else allow. Null addresses and those without ``://`` have an empty host and
    path and are allowed. Repeated rows are judged alike; further columns are ignored."""
    a, b = links.columns
    ends = links.select(address_of(F.col(a)).alias("a"), address_of(F.col(b)).alias("b")).where("a <> '' and b <> ''")
    url = F.concat(F.lit("://"), "node")
    aliases = connected_components(ends).select("node", "component", host_of(url).alias("host"), path_of(url).alias("path"))
    ruled = aliases.join(with_rules(aliases, rules), ["host", "path"]).groupBy("component").agg(F.min("ruling").alias("strongest"))
    blocked = aliases.join(ruled.where("strongest = 'block'"), "component").select(F.col("node").alias("address"), F.lit("block").alias("inherited"))

    rows = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), address_of(F.col("url")).alias("address"))
    judged = rows.join(with_rules(rows, rules), ["host", "path"], "left").join(blocked, "address", "left")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("ruling", "inherited", F.lit("allow")).alias("verdict"))
