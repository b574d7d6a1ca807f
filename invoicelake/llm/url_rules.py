"""Allowing and blocking pages by URL rules, found through an index of their rarest tokens.

A rule names a host and the start of a path, as in ``example.com/en/``; ``*``
stands for any characters.  It fits the host with all its subdomains.  Each rule is
indexed under the token that the fewest URLs contain.  The tokens of a URL fetch
its candidate rules, and only those are matched as regular expressions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Sections of the crawl to take or to leave out.
SECTION_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}

# Complete tokens only: what stands beside * or at the open end may go on in the URL.
_TOKEN = re.compile(r"(?<![A-Za-z0-9*])[A-Za-z0-9]+(?=[^A-Za-z0-9*])")


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _pattern(rule: str) -> str:
    return r"(?s)^([^/]*\.)?" + ".*".join(rf"\Q{part}\E" for part in rule.split("*"))


def rule_table(spark: SparkSession, rules: dict[str, str]) -> DataFrame:
    """``rule, verdict, pattern, token``: a row for each token of each rule; a rule without one has the empty token."""
    rows = [
        F.struct(*[F.lit(v).alias(n) for n, v in zip(("rule", "verdict", "pattern", "token"), (rule, verdict, _pattern(rule), token))])
        for rule, verdict in rules.items()
        for token in dict.fromkeys(_TOKEN.findall(rule) or [""])
    ]
    return spark.range(1).select(F.inline(F.array(*rows)))


def judge_urls(urls: DataFrame, rules: dict[str, str], default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to rows with a ``url``.

    The longest fitting rule decides.  Without one ``rule`` is null and the verdict
    is ``default``.  A null URL, or one without ``://``, has an empty host and path.
    Each distinct URL is judged once, however many rows carry it.
    """
    tokens = (
        urls.where("url is not null").select("url").distinct()
        .withColumn("address", F.concat(url_host(F.col("url")), url_path(F.col("url"))))
        .select("url", "address", F.explode(
            F.array_distinct(F.concat(F.split("address", "[^A-Za-z0-9]+"), F.array(F.lit("")))) ).alias("token"))
    )
    table = F.broadcast(rule_table(urls.sparkSession, rules))
    used = tokens.join(F.broadcast(table.select("token").distinct()), "token", "left_semi")
    counts = used.groupBy("token").agg(F.count(F.lit(1)).alias("urls"))
    # One row per rule, so the size of the rule set bounds what is broadcast.
    index = table.join(counts, "token").groupBy("rule", "verdict", "pattern").agg(
        F.min_by("token", F.struct("urls", "token")).alias("token")
    )
    fits = (
        tokens.join(F.broadcast(index), "token")
        .where(F.rlike("address", F.col("pattern")))
        .groupBy("url")
        .agg(F.max_by(F.struct("rule", "verdict"), F.struct(F.length("rule"), "rule")).alias("_fit"))
    )
    return (
        urls.join(fits, "url", "left")
        .withColumn("host", url_host(F.col("url")))
        .withColumn("path", url_path(F.col("url")))
        .withColumn("rule", F.col("_fit.rule"))
        .withColumn("verdict", F.coalesce("_fit.verdict", F.lit(default)))
        .drop("_fit")
    )
