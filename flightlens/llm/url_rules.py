"""Block and allow lists for URLs, matched by joins on hashed expressions.

A rule is a host and a path, such as ``example.net`` and ``/en/``. It fits every URL on that host or
a subdomain of it whose path starts with the rule's path; of several fitting rules the longest wins.
Each URL is expanded into the (host suffix, path prefix) expressions that a rule could hold, the
expressions meet the rules in an equi-join on a short hash prefix, and the full digests decide.
Everything is built-in expressions, so lists of any length work: Spark broadcasts a short list and
shuffles a long one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX_HEX_DIGITS = 8


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null and for text without ``://``."""
    after_scheme = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(after_scheme, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(after_scheme, r"(?s)^[^/?#]*([^?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(host, upper, lower), path


def _host_suffixes(host: Column) -> Column:
    labels = F.split(host, r"\.")
    return F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."),
    )


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", url: str = "url") -> DataFrame:
    """``pages`` with the columns ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``. Rows keep their number and their
    other columns; columns of ``pages`` that bear one of the four new names are replaced. A URL
    without a fitting rule, a null URL included, has a null ``rule`` and the ``default`` verdict.
    Rules that are repeated count once; if a rule is listed with two verdicts, ``block`` wins. Rules
    with a null host or path fit nothing.
    """
    listed = (
        rules.where(F.col("host").isNotNull() & F.col("path").isNotNull())
        .groupBy("host", "path")
        .agg(F.max("verdict").alias("rule_verdict"))
        .select(
            _digest(F.col("host"), F.col("path")).alias("rule_digest"),
            F.concat("host", "path").alias("rule_text"),
            F.length("path").alias("path_length"),
            "rule_verdict",
        )
    )
    # The path lengths that rules use, as one row: a path is cut only where a rule could end.
    lengths = listed.agg(F.collect_set("path_length").alias("path_lengths"))

    host, path = split_url(pages[url])
    urls = pages.where(pages[url].isNotNull()).select(pages[url].alias("url"), host.alias("host"), path.alias("path")).distinct()
    expressions = (
        urls.join(F.broadcast(lengths))
        .select("url", "path", "path_lengths", F.explode(_host_suffixes(F.col("host"))).alias("suffix"))
        .select("url", "path", "suffix", F.explode("path_lengths").alias("cut"))
        .where(F.col("cut") <= F.length("path"))
        .select("url", _digest(F.col("suffix"), F.expr("left(path, cut)")).alias("digest"))
    )
    short = lambda digest: F.substring(digest, 1, PREFIX_HEX_DIGITS)
    best = (
        expressions.join(listed, short(F.col("digest")) == short(F.col("rule_digest")))
        .where(F.col("digest") == F.col("rule_digest"))
        .groupBy("url")
        .agg(F.max(F.struct(F.length("rule_text").alias("length"), "rule_text", "rule_verdict")).alias("best"))
        .select(F.col("url").alias("judged_url"), "best")
    )
    kept = [pages[name] for name in pages.columns if name not in ("host", "path", "rule", "verdict")]
    return pages.join(best, pages[url] == best["judged_url"], "left").select(
        *kept,
        host.alias("host"),
        path.alias("path"),
        F.col("best.rule_text").alias("rule"),
        F.coalesce("best.rule_verdict", F.lit(default)).alias("verdict"),
    )
