"""Judge URLs by host and path rules, however many rules there are.

A rule names a host and the start of a path; it fits the host and all its
subdomains where the URL's path starts with the rule's.  Every URL is expanded
into the (host suffix, path prefix) expressions that a rule could have, those
are joined with the rules on the first 32 bits of their digests, and the full
digests then confirm a match.  The longest fitting rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_AFTER_SCHEME = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, _AFTER_SCHEME, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without a ``://``."""
    return F.coalesce(F.regexp_extract(url, _AFTER_SCHEME, 2), F.lit(""))


def rules_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """A rules table from (verdict, host, path) tuples, such as ("block", "example.com", "/en/")."""
    return spark.createDataFrame(rules, "verdict string, host string, path string")


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def judge_urls(df: DataFrame, rules: DataFrame, id_col: str, url_col: str, default: str = "allow") -> DataFrame:
    """(id, host, path, rule, verdict) for every row of ``df``.

    ``rules`` has (verdict, host, path).  ``rule`` is the host and path of the
    longest rule that fits, null where none does; then ``default`` is the
    verdict.  Of rules alike in host and path, "block" wins.  Null URLs and
    those without a scheme have an empty host and path and fit no rule.
    Repeated rows are kept.  Rules with a null part are ignored.
    """
    rules = (rules.select("verdict", F.translate("host", _UPPER, _LOWER).alias("rule_host"),
                          F.col("path").alias("rule_path"))
             .dropna().filter("rule_host <> ''")
             .groupBy("rule_host", "rule_path").agg(F.max("verdict").alias("rule_verdict")))
    # Only suffixes and prefixes of a length that some rule has can match; there are few such lengths.
    shapes = rules.select(F.size(F.split("rule_host", r"\.")).alias("labels"),
                          F.length("rule_path").alias("chars")).distinct().collect()
    keyed = rules.withColumn("digest", _digest(F.col("rule_host"), F.col("rule_path")))
    keyed = keyed.withColumn("short", F.substring("digest", 1, 8))

    urls = df.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"),
                     url_path(F.col(url_col)).alias("path"))
    n_labels = F.size(F.split("host", r"\."))
    expressions = [F.when((n_labels >= r.labels) & (F.length("path") >= r.chars),
                          _digest(F.substring_index("host", ".", -r.labels), F.substring("path", 1, r.chars)))
                   for r in shapes]
    # The first, null entry stands for the row itself: it matches nothing and counts repeated rows.
    parts = F.array(F.lit(None).cast("string"), *expressions)
    expanded = urls.select("id", "host", "path", F.posexplode(parts).alias("entry", "digest"))
    expanded = expanded.filter("entry = 0 or digest is not null").withColumn("short", F.substring("digest", 1, 8))
    matched = expanded.join(keyed.withColumnRenamed("digest", "rule_digest"), "short", "left")
    fits = F.col("digest") == F.col("rule_digest")
    rank = F.struct(F.length("rule_host") + F.length("rule_path"), F.length("rule_host"))
    best = F.max(F.when(fits, F.struct(rank.alias("rank"), F.concat("rule_host", "rule_path").alias("rule"),
                                       F.col("rule_verdict").alias("verdict"))))
    judged = matched.groupBy("id", "host", "path").agg(best.alias("best"),
                                                       F.sum((F.col("entry") == 0).cast("int")).alias("copies"))
    return (judged.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select(F.col("id").alias(id_col), "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
