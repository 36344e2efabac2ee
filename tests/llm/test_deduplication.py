"""SimHash groups against a brute-force comparison of all fingerprints."""

import random

import numpy as np
import pytest
import xxhash

from ledgerloom.llm import simhash

ROWS = "doc_id long, text string, grp string, component string"


def brute_fingerprint(text):
    words = (text or "").encode().lower().split()
    grams = [words[i:i + 3] for i in range(len(words) - 2)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(b" ".join(g), seed=42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(prints):
    """The least reachable id by id, comparing every pair."""
    least = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and least[b] < least[a]:
                    least[a], changed = least[b], True
    return least


def made_up_texts():
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = []
    for _ in range(25):
        words = rng.choices(vocabulary, k=rng.randint(1, 400))
        texts += [" ".join(words)] * rng.randint(1, 3)
        for _ in range(3):  # near copies with a few words changed
            copy = list(words)
            copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append("  ".join(copy).upper())
    return texts + [None, "", " \n\t", "one", "One", "one two", "long " * 50_000]


def test_groups_match_brute_force(spark):
    texts = made_up_texts()
    df = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], ROWS)
    found = {r.doc_id: r for r in simhash.near_duplicates(df, "doc_id", "text").collect()}
    prints = {i: brute_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r.fingerprint % 2**64 for i, r in found.items()} == prints
    assert {i: r.component_id for i, r in found.items()} == brute_components(prints)


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3, 4, 7])
@pytest.mark.parametrize("block", [3, 2000])
def test_links_span_all_near_pairs(spark, max_bits, block):
    """Full grid cells, cut into blocks, give the same components as whole ones."""
    rng = random.Random(max_bits)
    centres = [rng.getrandbits(64) for _ in range(6)] + [0, 2**64 - 1]
    prints = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for c in centres for _ in range(40)}
    signed = np.array(sorted(prints), dtype=np.uint64).view(np.int64).tolist()
    links = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), max_bits, block)
    parts = {r.node: r.component for r in simhash.connected_components(links).collect()}
    least = {p: p for p in signed}
    changed = True
    while changed:
        changed = False
        for a in signed:
            for b in signed:
                if ((a ^ b) % 2**64).bit_count() <= max_bits and least[b] < least[a]:
                    least[a], changed = least[b], True
    assert {p: parts.get(p, p) for p in signed} == least


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(200))
    rows = [(1, text, "a", None), (2, text, None, "b"), (3, "something else entirely here", "c", "c"),
            (None, "no id at all", "d", "d"), (3, "something else entirely here", "c", "c")]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, ROWS), "doc_id", "text")
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "3", "None"]
    assert kept.columns == ["doc_id", "text", "grp", "component"]


def test_repeated_and_missing_ids_lose_no_group(spark):
    """Made-up rows: id 5 stands on two texts, one of them a copy of id 4's; two copies have no id."""
    texts = [" ".join(f"{c}{i}" for i in range(200)) for c in "abc"]
    rows = [(4, texts[0], None, None), (5, texts[0], None, None), (5, texts[1], None, None),
            (None, texts[2], None, None), (None, texts[2], None, None), (None, texts[0], None, None)]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, ROWS), "doc_id", "text").collect()
    assert sorted((str(r.doc_id), r.text[0]) for r in kept) == [("4", "a"), ("5", "b"), ("None", "c")]


def test_empty_table(spark):
    df = spark.createDataFrame([], ROWS)
    assert simhash.near_duplicates(df, "doc_id", "text").count() == 0
    assert simhash.drop_near_duplicates(df, "doc_id", "text").count() == 0
