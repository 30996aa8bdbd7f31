"""Allow and block rules for URLs, matched by host suffix and path prefix.

Each distinct URL is expanded into the expressions a rule for it can have: every suffix of its
host at a dot, with every prefix of its path at a slash. Expressions and rules meet in an
equi-join on the first 32 bits of their digest; the full digest and the rest of the rule's path
then confirm the match. The number of rules does not matter, and a host that holds most of the
URLs only makes a join partition that adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX_DIGITS = 8  # hexadecimal digits of the digest that the join uses

_ADDED = ["host", "path", "rule", "verdict"]


def url_host(url: Column) -> Column:
    """What stands after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A to Z in lower case."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What stands after the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, path), 256)


def _expressions(host: Column, path: Column) -> Column:
    """All (host suffix, path prefix) pairs; a prefix ends in a slash or is empty."""
    labels, parts = F.split(host, r"\."), F.split(path, "/")
    hosts = F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."),
    )
    paths = F.when(F.size(parts) < 2, F.array(F.lit(""))).otherwise(F.transform(
        F.sequence(F.lit(0), F.size(parts) - 1),
        lambda i: F.concat(F.array_join(F.slice(parts, 1, i), "/"), F.when(i > 0, "/").otherwise("")),
    ))
    return F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: _digest(h, p))))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules`` has the columns host, path and verdict. A rule fits its host and all subdomains, if
    the URL's path starts with the rule's. The longest rule decides; of equally long ones that with
    the longer host, then the later in alphabetical order, and ``block`` over ``allow``. ``rule`` is
    null and ``verdict`` is ``default`` where no rule fits. A URL that is null or lacks ``://`` has an
    empty host and path and fits no rule. Repeated rows stay. Columns of ``pages`` that have
    one of the four added names are replaced.
    """
    pages = pages.drop(*[c for c in pages.columns if c.lower() in _ADDED and c != url])
    keyed = (
        rules.where(F.col("host").isNotNull() & F.col("verdict").isNotNull())
        .select(F.lower("host").alias("rule_host"), F.coalesce("path", F.lit("")).alias("rule_path"), F.col("verdict").alias("found"))
        .withColumn("rule_digest", _digest(F.col("rule_host"), F.regexp_extract("rule_path", "^(?s:.*/)?", 0)))
        .withColumn("prefix", F.substring("rule_digest", 1, PREFIX_DIGITS))
    )
    best = F.struct(
        (F.length("rule_host") + F.length("rule_path")).alias("length"),
        F.length("rule_host").alias("host_length"),
        F.concat("rule_host", "rule_path").alias("rule"),
        F.col("found").alias("verdict"),
    )
    found = (
        pages.select(F.col(url).alias("judged_url")).where(F.col(url).contains("://")).distinct()
        .withColumn("url_path", url_path(F.col("judged_url")))
        .withColumn("digest", F.explode(_expressions(url_host(F.col("judged_url")), F.col("url_path"))))
        .withColumn("prefix", F.substring("digest", 1, PREFIX_DIGITS))
        .join(keyed, "prefix")
        .where((F.col("digest") == F.col("rule_digest")) & F.col("url_path").startswith(F.col("rule_path")))
        .groupBy("judged_url").agg(F.max(best).alias("best"))
    )
    joined = pages.join(found, pages[url] == found["judged_url"], "left")
    return joined.select(
        *[pages[c] for c in pages.columns],
        url_host(pages[url]).alias("host"),
        url_path(pages[url]).alias("path"),
        F.col("best.rule").alias("rule"),
        F.coalesce(F.col("best.verdict"), F.lit(default)).alias("verdict"),
    )
