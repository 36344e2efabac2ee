"""The language model, the quality classifier, the tokenizer and vector search on small made-up rows."""

import json
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerloom.llm import bpe_automaton, class_lm, quality, vector_search

ODD = [None, "", " \n\t", "A b\x1cc a", "b B\x0bb", "unseen words only", "a " * 40_000]


def test_base_score_matches_counts(spark):
    rng = random.Random(1)
    train = [" ".join(rng.choices(["a", "B", "cc", "d", "é"], k=rng.randint(0, 30))) for _ in range(60)] + [None]
    schema = "doc_id long, text string, score string"
    training = spark.createDataFrame([(i, t, "") for i, t in enumerate(train)], schema)
    rows = spark.createDataFrame([(i, t, "") for i, t in enumerate(ODD)] + [(3, ODD[3], ""), (None, "a", None)], schema)
    counts = Counter(w for t in train for w in class_lm.words_of((t or "").encode()))
    n, v = sum(counts.values()), len(counts)
    found = class_lm.score_texts(rows, "doc_id", "text", training).collect()
    assert len(found) == len(ODD) + 2
    for r in found:
        words = class_lm.words_of(("a" if r.doc_id is None else ODD[r.doc_id] or "").encode())
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), n)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words), rel_tol=1e-9)
        assert r.score < 0


def test_rare_words_are_counted_outside_the_workers(spark):
    """With few counts kept by the workers, the rest is joined, with equal results."""
    texts = spark.createDataFrame([(i, f"a b w{i} w{i // 2} a") for i in range(50)], "doc_id long, text string")
    rows = spark.createDataFrame([(0, "a b w1 w2"), (1, "w3 zz a")], "doc_id long, text string")
    small, whole = ({r.doc_id: r for r in class_lm.score_texts(rows, "doc_id", "text", texts, n_classes=2, clustered=2,
                                                               kept=kept).collect()} for kept in (3, 1000))
    for i in (0, 1):
        assert small[i].n_known == whole[i].n_known == (5, 3)[i]
        assert math.isclose(small[i].base_score, whole[i].base_score) and math.isclose(small[i].score, whole[i].score)


def test_rare_words_take_their_class_from_their_neighbours(spark):
    """Made-up words whose endings say nothing: each stands once among the frequent words of one tongue."""
    rng = random.Random(4)
    tongues = [[f"{p}{i}e" for i in range(10)] for p in ("k", "m")]
    texts = []
    for i in range(300):
        words = rng.choices(tongues[i % 2], k=12)
        texts.append(" ".join([*words[:6], f"{'xy'[i % 2]}{i}e", *words[6:]]))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    words, classes = class_lm.fit_word_classes(df, "text", n_classes=2, clustered=20)
    found = {bytes(r.word).decode(): r["class"] for r in words.collect()}
    assert len(found) == 321 and {found[w] for w in found if w[:1] == "k"} != {found[w] for w in found if w[:1] == "m"}
    for frequent, rare in ("kx", "my"):
        assert {found[w] for w in found if w[:1] == rare} == {2 + found[f"{frequent}1e"]}

    # The score of every text, worked out from the words' classes one by one.
    counts = Counter(w for t in texts for w in [*t.split(), ""])
    tokens, types, pairs = Counter(), Counter(found.values()), Counter()
    for w, n in counts.items():
        tokens[found[w]] += n
    for t in texts:
        ids = [found[w] for w in ["", *t.split(), ""]]
        pairs.update(zip(ids, ids[1:]))
    after = Counter()
    for (a, _), n in pairs.items():
        after[a] += n
    for r in class_lm.score_texts(df, "doc_id", "text", df.doc_id >= 0, n_classes=2, clustered=20, kept=30).collect():
        words = ["", *texts[r.doc_id].split(), ""]
        expected = sum(math.log10((pairs[found[a], found[b]] + 0.5) / (after[found[a]] + 0.5 * classes.size)
                                  * (counts[b] + 1) / (tokens[found[b]] + types[found[b]] + 1))
                       for a, b in zip(words, words[1:]))
        assert math.isclose(r.score, expected, rel_tol=1e-9)


def test_classes_follow_context(spark):
    """Two made-up languages that never mix: the class model tells them apart, word counts can't."""
    rng = random.Random(2)
    tongues = [[f"{p}{i}" for i in range(30)] for p in ("k", "m")]
    texts = [" ".join(rng.choices(tongues[i % 2], k=40)) for i in range(400)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = class_lm.score_texts(df, "doc_id", "text", df.filter("doc_id < 300")).filter("doc_id >= 300").collect()
    assert sum(r.score for r in scores) > sum(r.base_score for r in scores) + 100 * 8


def test_no_training_text(spark):
    df = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row = class_lm.score_texts(df, "doc_id", "text", df.limit(0)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0.0)
    assert class_lm.score_texts(df.limit(0), "doc_id", "text", df).count() == 0


def test_quality_on_held_out_texts(spark):
    rng = random.Random(3)

    def text(good):
        words = ["".join(rng.choices("aeinorst", k=rng.randint(2, 8))) for _ in range(rng.randint(20, 120))]
        return " ".join(words) if good else rng.choice([" ".join(words).upper(), words[0] + (" " + words[0]) * 50])

    rows = [(i, text(i % 4 > 0), "x") for i in range(600)] + [(1000, None, "x"), (None, "a b", None), (1001, "", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, quality string")
    labels = [(i, int(i % 4 > 0)) for i in range(400)] + [(None, 0), (5, None), (1001, 1), (9999, 1)]
    labels = spark.createDataFrame(labels, "doc_id long, label int")
    model = quality.fit_quality(df, labels, "doc_id", "text", "label")
    scores = {r.doc_id: r.score for r in quality.score_quality(df, "text", model).collect()}
    assert len(scores) == 603 and all(0 <= s <= 1 for s in scores.values())
    assert sum((scores[i] >= 0.7) == (i % 4 > 0) for i in range(400, 600)) >= 195
    assert quality.fit_quality(df, labels.limit(0), "doc_id", "text", "label").score(b"a") == 0.5


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_token_ids_match_the_tokenizers_library(spark, tokenizer_path):
    rng = random.Random(5)
    parts = ["a", "b", "t", "he", "the", " ", "  ", "\n", "\t", "'s", "12", "!", "é", "中", "<|endoftext|>", "\x1c",
             "\xa0", "aaaa", "==", "--", "😀", "\u2028"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(3000)] + [None, "", "a" * 20_000, " " * 999]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    library = Tokenizer.from_file(tokenizer_path)
    encoded = bpe_automaton.encode_documents(df, "text", tokenizer_path)
    for r in bpe_automaton.decode_documents(encoded, "ids", tokenizer_path, "again").collect():
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == ids
        assert r.again == library.decode(ids, skip_special_tokens=False) == (texts[r.doc_id] or "")
    with pytest.raises(ValueError, match="already has"):
        bpe_automaton.encode_documents(encoded, "text", tokenizer_path)


def test_a_word_is_searched_once_with_and_without_its_mark(tokenizer_path):
    tokenizer = bpe_automaton.Tokenizer(json.load(open(tokenizer_path, encoding="utf-8")))
    searched, encode = [], tokenizer.automaton.encode
    tokenizer.automaton.encode = lambda word: searched.append(word) or encode(word)
    text = "Zq xanthorrhea, xanthorrhea. xanthorrhea! xanthorrhea's.\n\txanthorrhea?! é."
    library = Tokenizer.from_file(tokenizer_path)
    assert np.frombuffer(tokenizer.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert searched[:4] == [b"Zq", b" xanthorrhea", b",", b"."]


def test_pipeline_delivers_decoded_texts(spark):
    df = spark.createDataFrame([(1, "a bc  é中"), (2, None)], "doc_id long, text string")
    rows = corpus_pipeline.tokenize(spark, df, "").collect()
    assert {r.doc_id: r.decoded for r in rows} == {1: "a bc  é中", 2: ""}


def test_equal_bytes_and_partial_characters(tokenizer_path):
    tokenizer = bpe_automaton.Tokenizer(json.load(open(tokenizer_path, encoding="utf-8")))
    library = Tokenizer.from_file(tokenizer_path)
    ids = np.frombuffer(tokenizer.encode("é中😀"), "<u4").tolist()
    for i in range(len(ids)):
        assert tokenizer.decode(np.array(ids[i:], "<u4").tobytes()).decode() == library.decode(ids[i:])


def brute_top(vectors, k, scale=64):
    usable = {i: [math.floor(scale * x) for x in v] for i, v in vectors
              if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = {}
    for q in (i for i in usable if i % 20 == 0):
        best = sorted((-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q)[:k]
        out |= {(q, n): (i, -s) for n, (s, i) in enumerate(best, 1)}
    return out


@pytest.mark.parametrize("block", [40, 5000])
def test_top_k_matches_brute_force(spark, block):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(5, 6))
    vectors = [(i, (centres[i % 5] + rng.normal(size=6) * 0.05).tolist()) for i in range(1200)]
    vectors += [(2000 + i, vectors[3][1]) for i in range(60)]  # many ties
    vectors += [(3000, None), (3020, [1.0, None] + [0.0] * 4), (3040, [math.nan] * 6), (3060, [math.inf] + [0.0] * 5)]
    df = spark.createDataFrame([(i, v, "x") for i, v in vectors], "vec_id long, embedding array<double>, score string")
    found = vector_search.top_k(df, "vec_id", "embedding", F.col("vec_id") % 20 == 0, k=20, block=block).collect()
    assert {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found} == brute_top(vectors, 20)


def test_few_vectors(spark):
    df = spark.createDataFrame([(0, [1.0]), (7, [0.5])], "vec_id long, embedding array<double>")
    asks = F.col("vec_id") % 20 == 0
    assert [tuple(r) for r in vector_search.top_k(df, "vec_id", "embedding", asks).collect()] == [(0, 1, 7, 64 * 32)]
    assert vector_search.top_k(df.limit(0), "vec_id", "embedding", asks).count() == 0


def test_rows_of_one_id_are_candidates_for_each_other(spark):
    rows = [(0, [1.0]), (0, [0.5]), (7, [-0.25])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.top_k(df, "vec_id", "embedding", F.col("vec_id") % 20 == 0).collect()
    assert sorted(tuple(r) for r in found) == sorted([
        (0, 1, 0, 64 * 32), (0, 2, 7, -64 * 16), (0, 1, 0, 64 * 32), (0, 2, 7, -32 * 16)])
