"""Shards' sizes, order and mixture; URL verdicts against a plain reading of the rules."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import sharding, url_filter


def test_shards_are_even_gapless_and_mixed(spark):
    """One source holds two thirds of the rows, many hold a single one."""
    df = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 < 2, "big").when(F.col("id") % 30 == 2, None).when(
            F.col("id") % 30 == 5, F.concat(F.lit("small"), "id")).otherwise("middle").alias("source"),
        F.lit("x").alias("shard"))
    rows = sharding.interleave_shards(df, "doc_id", "source", 7, carry=["source"]).collect()
    assert sorted(r.doc_id for r in rows) == list(range(3000))
    slots, sources = defaultdict(list), defaultdict(Counter)
    for r in rows:
        slots[r["shard"]].append(r.slot)
        sources[r["shard"]][r.source if r.source is None or "small" not in r.source else "small"] += 1
    assert set(slots) == set(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    for source, total in Counter(r.source for r in rows).items():
        if total > 1:
            assert all(abs(c[source] - total / 7) <= 8 for c in sources.values()), source
    assert all(5 <= c["small"] <= 25 for c in sources.values())


@pytest.mark.parametrize("n", [0, 1, 3, 12])
def test_few_rows_repeated_and_null(spark, n):
    rows = [(None, None), (5, "a"), (5, "a")] * 4
    df = spark.createDataFrame(rows[:n], "doc_id long, source string")
    found = sharding.interleave_shards(df, "doc_id", "source", 5).collect()
    assert Counter(r.doc_id for r in found) == Counter(i for i, _ in rows[:n])
    assert len({(r["shard"], r.slot) for r in found}) == n


RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
         ("block", "net", "/es/"), ("block", "example.com", "/en/a"), ("allow", "example.com", "/en/a"), (None, "x", "/")]
URLS = [None, "", "no scheme", "http://example.com/en/1", "https://WWW.Example.com/en/1", "http://a.b.example.com/en/abc",
        "http://notexample.com/en/", "http://example.com", "http://com/", "x://y://com/", "http://example.net/es/?q=/fr/",
        "http://example.net/es", "http://example.net?x/es/", "http://net/es/#top", "http://example.com./en/", "://net/es/",
        "http://ex\nample.com/en/\n", "http://" + "a." * 5000 + "com/" + "en/" * 5000]


def judge(url):
    """Host, path, rule and verdict by trying every rule."""
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    cut = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    host, path = rest[:cut].lower(), rest[cut:].split("?")[0].split("#")[0]
    fit = [(len(h + p), len(h), v, h + p) for v, h, p in RULES
           if v and (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, max(fit)[3], max(fit)[2]) if fit else (host, path, None, "allow")


def test_urls_match_plain_rules(spark):
    rows = [(i, u, "x") for i, u in enumerate(URLS)] + [(3, URLS[3], "x"), (None, URLS[3], "y")]
    df = spark.createDataFrame(rows, "page_id long, url string, verdict string")
    found = url_filter.judge_urls(df, url_filter.rules_table(spark, RULES), "page_id", "url").collect()
    assert Counter(map(tuple, found)) == Counter((i, *judge(u)) for i, u, _ in rows)


def test_no_rules_and_no_urls(spark):
    none = url_filter.rules_table(spark, [])
    df = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    assert [tuple(r) for r in url_filter.judge_urls(df, none, "page_id", "url", "block").collect()] == [
        (1, "a.com", "/", None, "block")]
    assert url_filter.judge_urls(df.limit(0), url_filter.rules_table(spark, RULES), "page_id", "url").count() == 0
