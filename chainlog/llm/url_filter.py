"""Allow and block rules for web addresses.

A rule names a host and the beginning of a path; it fits that host and its
subdomains. Each address is expanded into all expressions of a host suffix and
a path prefix that could be a rule. They meet the rules by an equi-join on a short prefix
of their SHA-256 digests; the full digests then confirm a match, and of the rules that fit, the longest decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX_DIGITS = 8
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: str | Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; '' if there is none."""
    return F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER)


def url_path(url: str | Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; '' if there is no ``://``."""
    return F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _host_suffixes(host: Column) -> Column:
    labels = F.split(host, r"\.")
    return F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )


def _path_prefixes(path: Column, other_lengths: list[int]) -> Column:
    """Every beginning of ``path`` that ends with a slash, and those of the lengths that other rules have."""
    cut = lambda n: F.substring(path, F.lit(1), n)
    ends = F.filter(
        F.sequence(F.lit(0), F.length(path)),
        lambda n: (F.substring(path, n, F.lit(1)) == "/") & (n > 0) | n.isin(other_lengths),
    )
    return F.transform(ends, cut)


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` (with its leading slash; '' fits every path) and ``verdict``. The longest
    rule that fits wins, of equally long ones that with the longer host, then
    ``block`` before ``allow``. Without one, ``rule`` is null and the verdict is ``default``. A null address,
    or one without ``://``, has an empty host and path and fits no rule. Columns of these names are replaced.
    """
    digest = lambda host, path: F.sha2(F.concat(host, F.lit("\n"), path), 256)
    known = rules.select(
        F.concat("host", "path").alias("rule"),
        F.col("verdict").alias("ruled"),
        F.length("host").alias("host_length"),
        digest(F.col("host"), F.col("path")).alias("rule_digest"),
    ).withColumn("prefix", F.substring("rule_digest", 1, PREFIX_DIGITS))
    other_lengths = [
        r["n"] for r in rules.where(~F.col("path").endswith("/")).select(F.length("path").alias("n")).distinct().collect()
    ]
    addresses = (
        pages.select(F.col(url).alias("address"))
        .where(F.col("address").isNotNull())
        .distinct()
        .select("address", url_host("address").alias("host"), url_path("address").alias("path"))
    )
    expressions = (
        addresses.where("host != ''")
        .select("address", "path", F.explode(_host_suffixes(F.col("host"))).alias("suffix"))
        .select("address", "suffix", F.explode(_path_prefixes(F.col("path"), other_lengths)).alias("beginning"))
        .select("address", digest(F.col("suffix"), F.col("beginning")).alias("digest"))
        .withColumn("prefix", F.substring("digest", 1, PREFIX_DIGITS))
    )
    rank = F.struct(F.length("rule"), "host_length", F.col("ruled"), "rule")
    decided = (
        expressions.join(known, "prefix")
        .where(F.col("digest") == F.col("rule_digest"))
        .groupBy("address")
        .agg(F.max_by(F.struct("rule", "ruled"), rank).alias("best"))
    )
    rows = pages.select(F.struct("*").alias("row"), F.col(url).alias("address")).join(decided, "address", "left")
    new = ("host", "path", "rule", "verdict")
    return rows.select(
        *(F.col("row").getField(c).alias(c) for c in pages.columns if c not in new),
        F.coalesce(url_host("address"), F.lit("")).alias("host"),
        F.coalesce(url_path("address"), F.lit("")).alias("path"),
        F.col("best.rule").alias("rule"),
        F.coalesce("best.ruled", F.lit(default)).alias("verdict"),
    )
