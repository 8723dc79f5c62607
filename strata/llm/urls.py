"""URL filtering by host and path rules, with the same verdict for all names of a page.

A rule blocks or allows a host with its subdomains, below a path.  The longest
rule that fits decides.  A page that no rule fits may still be another name of
a page that one does: pages are joined by their canonical links and by their
immediate redirects, and a block reaches every page of the connected component.
An explicit allow in the component takes precedence over its blocks.

Everything is made of Spark SQL functions, joins and aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.dimensional import bounded_broadcast
from strata.operators.graph import bipartite_components
from strata.sources.storage import materialize, read_source

# The rules of the query: verdict, host and path.
RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LINK = r"(?is)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>"
_BASE = r"(?is)<base\b[^>]*\bhref\s*=\s*[\"']?([^\"'\s>]+)"
_ABSOLUTE = "^[A-Za-z][A-Za-z0-9+.-]*:"
_REFRESH = r"(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>"


def host(url: Column) -> Column:
    """What follows the first ``://``, with A-Z in lower case; empty without one."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    found = F.regexp_extract(F.coalesce(url, F.lit("")), _URL, 1)
    return F.translate(found, upper, upper.lower())


def path(url: Column) -> Column:
    """What follows the host, before any query or fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL, 2)


def without_dots(url: Column) -> Column:
    """The address with the segments ``.`` and ``..`` of its path carried out."""
    site = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*", 0)
    # A dot segment at the end names a folder.
    parts = F.split(F.regexp_replace(path(url), r"/\.\.?$", "$0/"), "/")
    kept = F.aggregate(
        parts,
        F.array().cast("array<string>"),
        lambda done, part: F.when(part == ".", done)
        .when(part == "..", F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(1))))
        .otherwise(F.concat(done, F.array(part))),
    )
    rest = F.regexp_extract(url, r"(?s)^.*?://[^?#]*(.*)$", 1)
    return F.when(path(url).contains("/."), F.concat(site, F.array_join(kept, "/"), rest)).otherwise(url)


def address(url: Column) -> Column:
    """One spelling for an address: no dot segments, fragment or default port, host in lower case."""
    full = F.regexp_replace(without_dots(url), "(?s)#.*$", "")
    site = F.regexp_extract(full, r"(?s)^.*?://[^/?]*", 0)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    plain = F.regexp_replace(F.translate(site, upper, upper.lower()), "^(http://.*):80$|^(https://.*):443$", "$1$2")
    rest = F.substr(full, F.length(site) + 1)
    return F.concat(plain, F.when((site != "") & ~rest.startswith("/"), "/").otherwise(""), rest)


def resolved(target: Column, base: Column) -> Column:
    """The address that a link ``target`` names on a page at ``base``."""
    base = F.coalesce(base, F.lit(""))
    site = F.regexp_extract(base, r"(?s)^.*?://[^/?#]*", 0)
    scheme = F.regexp_extract(base, r"(?s)^(.*?:)//", 1)
    page = F.when(path(base) == "", "/").otherwise(path(base))
    return without_dots(
        F.when(target.rlike(_ABSOLUTE), target)
        .when(target.startswith("//"), F.concat(F.when(scheme == "", "https:").otherwise(scheme), target))
        .when(target.startswith("/"), F.concat(site, target))
        .when(target.startswith("?"), F.concat(site, page, target))
        .when(target.startswith("#"), base)
        .otherwise(F.concat(site, F.regexp_extract(page, "(?s)^.*/", 0), target))
    )


def _targets(html: Column, url: Column) -> Column:
    """Absolute addresses of the page's canonical link and immediate redirect."""
    canonical = F.regexp_extract(
        F.regexp_extract(html, _LINK, 0), r"(?is)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1
    )
    redirect = F.regexp_extract(
        F.regexp_extract(html, _REFRESH, 0), r"(?is)\burl\s*=\s*[\"']?([^\"'\s>]+)", 1
    )
    # Markup writes the & of a query as a character reference.
    decode = lambda u: F.regexp_replace(u, "(?i)&(amp|#38|#x26);", "&")
    found = F.filter(F.array(decode(canonical), decode(redirect)), lambda u: u != "")
    # A page can name another address that its relative links start from.
    named = decode(F.regexp_extract(html, _BASE, 1))
    base = F.when(named == "", url).otherwise(resolved(named, url))
    full = F.flatten(
        F.transform(F.array(base), lambda b: F.transform(found, lambda u: address(resolved(u, b))))
    )
    return F.filter(full, lambda u: u.rlike(_ABSOLUTE + "//"))


def _decided(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule that fits each ``row``'s ``host`` and ``path``, where one does."""
    labels = F.split("host", r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."),
    )
    return (
        urls.select("row", "path", F.explode(suffixes).alias("rule_host"))
        .join(rules, "rule_host")
        .where(F.startswith("path", "rule_path"))
        .groupBy("row")
        .agg(F.max(F.struct("length", "rule", "verdict")).alias("best"))
        .select("row", "best.rule", "best.verdict")
    )


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """``id, host, path, rule, verdict`` for every row of ``pages``.

    ``rules`` has ``verdict`` (``allow`` or ``block``), ``host`` and ``path``.
    ``rule`` is host and path of the rule that fits the page's own address, or
    NULL; then the verdict comes from the page's aliases, and is ``allow`` if
    none of them has one.  NULL addresses, and those without ``://``, have an
    empty host and path and fit no rule.  NULL html has no links.  Rows with
    equal ids are judged each on their own.  Addresses that differ in their
    fragment, default port, dot segments or the case of their host alone are the
    same page to a link.
    """
    rules = bounded_broadcast(
        rules.select(
            "verdict",
            F.col("host").alias("rule_host"),
            F.col("path").alias("rule_path"),
            F.concat("host", "path").alias("rule"),
            (F.length("host") + F.length("path")).alias("length"),
        )
    )
    url = F.col(url_col)
    rows = materialize(
        pages.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(id_col).alias("id"),
            url.alias("url"),
            host(url).alias("host"),
            path(url).alias("path"),
            _targets(F.coalesce(F.col(html_col), F.lit("")), url).alias("targets"),
        ),
        "url-pages",
    )
    own = materialize(_decided(rows, rules), "url-rules")
    links = rows.select("row", F.explode("targets").alias("key"))
    judged = rows.join(own, "row", "left")
    if not links.isEmpty():
        # Only addresses that some page points to can join pages.
        named = rows.select("row", address(F.col("url")).alias("key")).join(
            links.select("key").distinct(), "key", "left_semi"
        )
        edges = named.select("row", "key").unionAll(links).withColumnRenamed("row", "id")
        group, _ = bipartite_components(edges, edges.select("id"))
        group = materialize(group.withColumnRenamed("id", "row"), "url-groups")
        # A rule for an address counts for the pages that point to it.
        aimed = _decided(
            links.select("row", host(F.col("key")).alias("host"), path(F.col("key")).alias("path")), rules
        )
        spread = (
            group.join(own.unionAll(aimed), "row")
            .groupBy("label")
            .agg(F.min("verdict").alias("alias_verdict"))  # allow comes before block
        )
        judged = judged.join(group.join(spread, "label"), "row", "left")
    else:
        judged = judged.withColumn("alias_verdict", F.lit(None).cast("string"))
    return judged.select(
        "id", "host", "path", "rule", F.coalesce("verdict", "alias_verdict", F.lit("allow")).alias("verdict")
    )


def filter_urls_query(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page under the standard rules."""
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    return filter_urls(read_source(spark, folder, "pages"), rules).withColumnRenamed("id", "page_id")
