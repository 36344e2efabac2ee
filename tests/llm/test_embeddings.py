"""Hard negatives, approximate neighbours and whitening, against brute force on small tables."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import hard_negatives, neighbours, whitening

SCHEMA = "vec_id long, embedding array<double>, label int, row string, score double, rank int"


def table(spark, rows):
    """(id, vector, label) rows, with columns named like those that the operators use inside."""
    return spark.createDataFrame([(i, v, label, "x", 0.5, 3) for i, v, label in rows], SCHEMA)


def clustered(n, width=8, seed=3, spread=0.2):
    """Vectors around six centres, with exact copies, ties and rows that can take no part."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, width))
    rows = [(i, (centres[i % 6] + rng.normal(size=width) * spread).tolist(), i % 3) for i in range(n)]
    rows += [(5000 + i, rows[7][1], i % 3) for i in range(90)]
    rows += [(6000, None, 1), (6100, [1.0, None] + [0.0] * (width - 2), 1), (6200, [math.nan] * width, 1),
             (6300, [math.inf] + [0.0] * (width - 1), 1), (6400, rows[0][1], None), (None, rows[1][1], 1)]
    return rows


def sound(rows):
    return [(i, np.array(v), label) for i, v, label in rows if i is not None and v is not None and None not in v
            and np.isfinite(v).all()]


def brute_negatives(rows):
    rows = [(i, np.floor(256 * v).astype(int), label) for i, v, label in sound(rows) if label is not None]
    out = []
    for at in [n for n, r in enumerate(rows) if r[0] % 100 == 0]:
        anchor = rows[at]
        scored = sorted((-int(v @ anchor[1]), i, label) for n, (i, v, label) in enumerate(rows) if n != at)
        for p, positive, _ in [x for x in scored if x[2] == anchor[2]][:5]:
            fit = [(s, i) for s, i, label in scored if label != anchor[2] and 30 * -p <= 100 * -s <= 90 * -p][:10]
            out += [(anchor[0], positive, n, i, -p, -s) for n, (s, i) in enumerate(fit, 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [70, 8192])
def test_hard_negatives_match_brute_force(spark, block):
    rows = clustered(500)
    rows += [(100, rows[3][1], 2), (100, rows[3][1], 2)]  # one id on several rows
    found = hard_negatives.hard_negatives(table(spark, rows), "vec_id", "embedding", "label",
                                          F.col("vec_id") % 100 == 0, block=block)
    assert sorted(tuple(r) for r in found.collect()) == brute_negatives(rows)


def test_intervals_hold_every_score():
    rng = np.random.default_rng(5)
    vectors = np.floor(256 * np.r_[rng.normal(size=(300, 70)), np.zeros((1, 70)), np.eye(70)[:5]])
    turn = hard_negatives.rotation(70)
    anchors = hard_negatives.Anchors(vectors[::10], turn)
    middle, half = anchors.intervals(slice(0, 100), *hard_negatives.encode(vectors, turn))
    assert (np.abs(vectors[::10] @ vectors.T - middle) <= half).all()


def test_far_candidates_are_not_scored():
    # An anchor with close rows of its label rules out all that lie elsewhere by their codes alone.
    rng = np.random.default_rng(5)
    near = np.floor(256 * (np.ones((1, 64)) + rng.normal(size=(50, 64)) * 0.01))
    far = np.floor(256 * rng.normal(size=(400, 64)))
    turn = hard_negatives.rotation(64)
    anchors = hard_negatives.Anchors(near[:1], turn)
    middle, half = anchors.intervals(slice(0, 1), *hard_negatives.encode(far, turn))
    assert (middle + half < (near @ near[0]).min()).mean() > 0.9


def brute_neighbours(rows, k=20):
    rows = [r for r in sound(rows) if r[1].any()]
    out = {}
    for at in [n for n, r in enumerate(rows) if r[0] % 20 == 0]:
        scored = sorted((-round(float((v * rows[at][1]).sum()), 9), i) for n, (i, v, _) in enumerate(rows) if n != at)
        out.setdefault(rows[at][0], []).append([(i, -s) for s, i in scored[:k]])
    return out


def test_neighbours_reach_the_wanted_recall(spark):
    rows = clustered(3000) + [(7000, [0.0] * 8, 1), (7001, [0.0] * 8, 1)]
    found = neighbours.neighbours(table(spark, rows), "vec_id", "embedding", F.col("vec_id") % 20 == 0,
                                  bucket_rows=60, block=100).collect()
    expected = brute_neighbours(rows)
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        got.setdefault(r.query_id, []).append((r.vec_id, round(r.score, 9)))
    assert got.keys() == expected.keys()
    vectors = {i: v for i, v, _ in sound(rows)}
    hits = 0
    for query, pairs in got.items():
        assert len(pairs) == 20 and query not in [i for i, _ in pairs]
        assert pairs == sorted(pairs, key=lambda p: (-p[1], p[0]))
        assert all(s == pytest.approx(float(vectors[query] @ vectors[i])) for i, s in pairs)
        hits += len(set(pairs) & set(expected[query][0]))
    assert hits / (20 * len(got)) >= 0.9


def test_few_neighbours_are_all_found(spark):
    rows = [(0, [1.0, 0.0], 1), (0, [1.0, 0.0], 1), (3, [0.5], 1), (4, [-2.0, 1.0], 1), (5, [0.0, 0.0], 1)]
    found = neighbours.neighbours(table(spark, rows), "vec_id", "embedding", F.col("vec_id") % 20 == 0).collect()
    own = [(0, 1, 0, 1.0), (0, 2, 3, 0.5), (0, 3, 4, -2.0)]
    assert sorted(tuple(r) for r in found) == sorted(own + own)


def test_a_vector_longer_than_all_others_hides_none(spark):
    rng = np.random.default_rng(8)
    rows = [(i, rng.normal(size=6).tolist(), 1) for i in range(1500)] + [(1501, [1000.0] + [0.0] * 5, 1)]
    found = neighbours.neighbours(table(spark, rows), "vec_id", "embedding", F.col("vec_id") % 20 == 0,
                                  bucket_rows=50).collect()
    expected = brute_neighbours(rows)
    hits = sum((r.vec_id, round(r.score, 9)) in expected[r.query_id][0] for r in found)
    assert len(found) == 75 * 20 and hits / len(found) >= 0.9


def test_whitening_matches_a_direct_decomposition(spark):
    rows = clustered(400)
    found = whitening.whiten(table(spark, rows), "vec_id", "embedding").collect()
    vectors = [(i, np.floor(256 * np.array(v))) for i, v, _ in rows
               if v is not None and None not in v and np.isfinite(v).all()]
    fit = np.unique([v for _, v in vectors], axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(found) == 4 * len(vectors)
    want = {}
    for i, v in vectors:
        away = sum((len(fit) * int(x) - int(s)) ** 2 for x, s in zip(v, fit.sum(axis=0)))
        for c in range(1, 5):
            z = (v - fit.mean(axis=0)) @ axes[:, -c] / math.sqrt(values[-c])
            want.setdefault((i, c), []).append((len(fit), away, abs(z), values[-c] / values.sum()))
    signs = {}
    for r in found:
        n, away, z, part = want[r.vec_id, r.component][0]
        assert (r.n, int(r.deviation)) == (n, away)
        assert abs(r.whitened) == pytest.approx(z, abs=1e-9) and r.explained == pytest.approx(part, abs=1e-9)
        assert r.identity_error < 1e-9
    for i, v in vectors:  # one sign for all rows
        row = {r.component: r.whitened for r in found if r.vec_id == i}
        for c, x in row.items():
            z = (v - fit.mean(axis=0)) @ axes[:, -c]
            if abs(x) > 1e-6:
                signs.setdefault(c, set()).add(x * z > 0)
    assert all(len(s) == 1 for s in signs.values())


def test_whitening_without_variance_and_with_large_numbers(spark):
    flat = whitening.whiten(table(spark, [(1, [1.0, 2.0], 1), (2, [1.0, 2.0], 1)]), "vec_id", "embedding").collect()
    assert sorted((r.vec_id, r.component, r.n, int(r.deviation), r.whitened, r.explained, r.identity_error)
                  for r in flat) == [(i, c, 1, 0, None, 0.0, 0.0) for i in (1, 2) for c in (1, 2)]
    line = whitening.whiten(table(spark, [(1, [3e7, 0.0], 1), (2, [-3e7], 1)]), "vec_id", "embedding").collect()
    assert {(r.component, int(r.deviation)) for r in line} == {(c, (2 * 256 * 3 * 10 ** 7) ** 2) for c in (1, 2)}
    assert {(r.vec_id, abs(r.whitened)) for r in line if r.component == 1} == {(1, 1.0), (2, 1.0)}
    assert {r.whitened for r in line if r.component == 2} == {None}


@pytest.mark.parametrize("eigenvalues", [[3, 2, 1], [5, 5, 5, 1], [2, 2, 1, 0, 0], [1e9, 1, 1 - 1e-6, 1e-9], [0, 0, 0]])
def test_split_finds_every_component(eigenvalues):
    turn = np.linalg.qr(np.random.default_rng(2).normal(size=(len(eigenvalues),) * 2))[0]
    a = turn * np.array(eigenvalues, float) @ turn.T
    values, vectors = whitening.principal_components((a + a.T) / 2, len(eigenvalues))
    assert np.allclose(values, eigenvalues, atol=1e-14 * max(1, eigenvalues[0]))
    assert np.allclose(vectors.T @ vectors, np.eye(len(eigenvalues)), atol=1e-13)
    assert np.allclose(a @ vectors, vectors * values, atol=1e-13 * max(1, eigenvalues[0]))


def test_empty_tables(spark):
    df, all_rows = table(spark, clustered(9)).limit(0), F.lit(True)
    assert hard_negatives.hard_negatives(df, "vec_id", "embedding", "label", all_rows).count() == 0
    assert neighbours.neighbours(df, "vec_id", "embedding", all_rows).count() == 0
    assert whitening.whiten(df, "vec_id", "embedding").count() == 0
