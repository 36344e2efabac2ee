"""Benchmark items found in documents, exactly and with changes, against a search of every window."""

import random
from collections import Counter

from ledgerloom.llm import decontamination as d


def brute(text, item, size=5):
    """The similarity of the best window as long as the item."""
    words, wanted = d.normalized_words(text), d.normalized_words(item)
    if not words or not wanted:
        return 0.0
    n = min(len(words), len(wanted))
    goal = Counter(d.shingles(wanted, size))
    return max(d.weighted_similarity(Counter(d.shingles(words[i:i + n], size)), goal) for i in range(len(words) - n + 1))


def test_finds_what_a_full_search_finds(spark):
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(400)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(4, 60)))) for i in range(30)]
    items += [(90, None), (91, ""), (92, "!?")]
    docs = []
    for i in range(150):
        words = rng.choices(vocabulary, k=rng.randint(0, 300))
        if i % 3:
            held = rng.choice(items[:30])[1].split()
            for _ in range(rng.choice([0, 0, 1, 1, 2])):
                held[rng.randrange(len(held))] = rng.choice(vocabulary)
            words[(at := rng.randint(0, len(words))):at] = [w.upper() + "," for w in held]
        docs.append((i, " ".join(words), "x"))
    docs += [(200, None, "x"), (201, "", "x"), (None, items[0][1], "x"), (7, docs[7][1], "x"),
             (202, (items[3][1] + " ") * 300, "x")]
    df = spark.createDataFrame(docs, "doc_id long, text string, similarity string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    held = [(n, item) for n, (_, text, _) in enumerate(docs) for item, t in items if brute(text, t) >= 0.8]
    expected = Counter((docs[n][0], item) for n, item in held)
    found = d.find_contaminated(df, benchmark, "doc_id", "text")
    assert Counter((r.doc_id, r.item_id) for r in found.collect()) == expected
    in_parts = d.find_contaminated(df, benchmark, "doc_id", "text", items_per_pass=9)
    assert Counter((r.doc_id, r.item_id) for r in in_parts.collect()) == expected
    clean = Counter(doc for n, doc in enumerate(docs) if n not in {n for n, _ in held})
    for options in ({}, {"items_per_pass": 9}):
        assert Counter(tuple(r) for r in d.drop_contaminated(df, benchmark, "text", **options).collect()) == clean


def test_each_row_is_judged_by_its_own_text(spark):
    """A clean row keeps its place beside a contaminated one of its id, and a missing id hides nothing."""
    item = "the quick brown fox jumps over the lazy dog again today"
    rows = [(1, item, 1), (1, "a clean text that holds nothing of the kind at all", 2), (None, item, 3), (None, None, 4)]
    df = spark.createDataFrame(rows, "doc_id long, text string, _held int")
    benchmark = spark.createDataFrame([(5, item)], "item_id long, text string")
    assert sorted(r._held for r in d.drop_contaminated(df, benchmark, "text").collect()) == [2, 4]


def test_empty_tables(spark):
    df = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert d.find_contaminated(df, none, "doc_id", "text").count() == 0
    assert d.find_contaminated(df.limit(0), none, "doc_id", "text").count() == 0
