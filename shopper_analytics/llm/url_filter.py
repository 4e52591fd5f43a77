"""URL filtering that carries block decisions over redirects and canonical links."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from .components import connected_components
from .storage import written

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_query(url: Column) -> Column:
    """The query with its ``?``, up to ``#`` or the end; empty without one."""
    return F.coalesce(F.regexp_extract(url, r"://[^?#]*(\?[^#]*)", 1), F.lit(""))


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Alias edges ``host, path, query, to_host, to_path, to_query`` that pages state about themselves.

    A page's canonical link and its immediate redirect (a ``refresh`` meta tag)
    name another address of the same content. Relative addresses are resolved
    against the page. Links from or to an address without a host are left out.
    """
    html = F.col(html_col)
    tags = F.concat(
        F.regexp_extract_all(html, F.lit(r"(?i)(<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>)"), 1),
        F.regexp_extract_all(html, F.lit(r"(?i)(<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>)"), 1),
    )
    linked = pages.where(html.rlike(r"(?i)\b(canonical|refresh)\b")).select(
        url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"), url_query(F.col(url_col)).alias("query"), F.explode(tags).alias("tag")
    )
    to = F.trim(F.replace(F.regexp_extract("tag", r"(?i)\b(?:href\s*=\s*|url\s*=\s*)[\"']?\s*([^\"'>\s]+)", 1), F.lit("&amp;"), F.lit("&")))
    folder = F.concat(F.lit("x://"), F.col("host"), F.coalesce(F.nullif(F.regexp_extract("path", r"^(.*/)", 1), F.lit("")), F.lit("/")))
    whole = (
        F.when(to.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), to)
        .when(to.startswith("//"), F.concat(F.lit("x:"), to))
        .when(to.startswith("/"), F.concat(F.lit("x://"), F.col("host"), to))
        .when(to.startswith("?"), F.concat(F.lit("x://"), F.col("host"), F.col("path"), to))
        .otherwise(F.concat(folder, to))
    )
    ends = [url_host(whole).alias("to_host"), url_path(whole).alias("to_path"), url_query(whole).alias("to_query")]
    return linked.where((to != "") & ~to.startswith("#")).select("host", "path", "query", *ends).where("host <> '' and to_host <> ''")


def match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """``host, path, rule, verdict`` for the addresses (``host, path``) that a rule fits.

    ``rules`` has ``rule_host, rule_path, verdict``. A rule fits its host and all
    subdomains where the path starts with the rule's path. The longest rule wins,
    and of equally long ones an allowing one.
    """
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    rule = F.concat("rule_host", "rule_path")
    best = F.max(F.struct(F.length(rule).alias("n"), (F.col("verdict") == "allow").alias("allows"), rule.alias("rule"), "verdict"))
    return (
        addresses.select("host", "path").distinct()
        .withColumn("rule_host", F.explode(suffixes))
        .join(rules.select("rule_host", "rule_path", "verdict"), "rule_host")
        .where(F.expr("startswith(path, rule_path)"))
        .groupBy("host", "path").agg(best.alias("best"))
        .select("host", "path", "best.rule", "best.verdict")
    )


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] | DataFrame, links: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Allow or block every page by its address, its rules and those of its aliases.

    ``rules``: (host, path, ``allow`` or ``block``), as a sequence or a DataFrame
    ``rule_host, rule_path, verdict``. ``links``: alias edges as ``page_links``
    gives them; a crawler's redirect log fits too. Addresses that links join,
    directly or in steps, are aliases. They count with their query, as
    ``/index.php?id=7`` and ``?id=8`` are different pages, while rules look at host
    and path.

    A page's own rule decides. Without one, an alias with an allowing rule lets
    the page pass, else an alias with a blocking rule blocks it, else it passes.
    Returns ``page_id, host, path, rule, verdict`` and ``by_alias``, true where
    aliases decided. Null urls and urls without ``://`` have an empty host and
    path and pass; repeated rows are judged alike; an empty table gives no rows.
    """
    if not isinstance(rules, DataFrame):
        rules = pages.sparkSession.createDataFrame(list(rules), "rule_host string, rule_path string, verdict string")
    url = F.col(url_col)
    node = F.concat("host", "path", "query")
    judged = pages.select(F.col(id_col).alias("page_id"), url_host(url).alias("host"), url_path(url).alias("path"), url_query(url).alias("query"))
    links = links.where("host <> '' and to_host <> ''").select("host", "path", "query", "to_host", "to_path", "to_query")
    links = written(links, "alias-links")
    aliases = connected_components(links.select(node.alias("a"), F.concat("to_host", "to_path", "to_query").alias("b")))
    ends = links.select("host", "path", "query").union(links.select("to_host", "to_path", "to_query")).distinct()
    decided = (
        ends.join(match_rules(ends, rules), ["host", "path"]).select(node.alias("node"), "verdict").join(aliases, "node")
        .groupBy("component").agg(F.min("verdict").alias("alias_verdict"))  # 'allow' sorts before 'block'
    )
    by_alias = aliases.join(decided, "component").select("node", "alias_verdict")
    return (
        judged.join(match_rules(judged, rules), ["host", "path"], "left")
        .withColumn("node", F.when(F.col("host") != "", node)).join(by_alias, "node", "left")
        .select(
            "page_id", "host", "path", "rule",
            F.coalesce("verdict", "alias_verdict", F.lit("allow")).alias("verdict"),
            (F.col("verdict").isNull() & F.col("alias_verdict").isNotNull()).alias("by_alias"),
        )
    )
