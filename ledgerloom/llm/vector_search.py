"""Exact top-k search by inner product, with dual trees.

Candidates and queries are dealt into blocks, and every block of candidates
meets every block of queries in a task of its own.  In a task both sides are
indexed as cover trees: a node covers its vectors within a radius, and its
children cover them within half of it.  The inner product of any query under
one node and any candidate under another is bounded by the nodes' centres and
radii, so a pair of nodes is passed over when that bound lies below the worst
k-th score that the query node's members have so far.

Vectors are made of integers, so scores are exact; ties go to the smaller id.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerloom.sinks.tables import materialize
from ledgerloom.sinks.workspace import run_dir

# Functions of this module run in Python workers; ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LEAF = 256


class Node:
    """A node of a cover tree: members within ``radius`` of ``centre``; leaves have no children."""

    def __init__(self, vectors: np.ndarray, members: np.ndarray):
        self.members = members
        self.centre = vectors[members[0]]
        away = np.sqrt(((vectors[members] - self.centre) ** 2).sum(axis=1))
        self.radius = float(away.max())
        self.norm = float(np.sqrt((self.centre ** 2).sum()))
        self.children: list[Node] = []
        if len(members) <= _LEAF or not self.radius:
            return
        # Centres at least half the radius apart; every member goes to the nearest.
        nearest, owner, centres = away, np.zeros(len(members), int), 1
        while nearest.max() > self.radius / 2 and centres <= len(members) // _LEAF * 4:
            distance = np.sqrt(((vectors[members] - vectors[members[int(nearest.argmax())]]) ** 2).sum(axis=1))
            closer = distance < nearest
            owner[closer], nearest = centres, np.minimum(nearest, distance)
            centres += 1
        if nearest.max() <= self.radius / 2:
            self.children = [Node(vectors, members[owner == c]) for c in range(centres) if (owner == c).any()]
        else:  # nothing covers at half the radius but the members themselves: cut into leaves around the centres
            order = members[np.argsort(owner, kind="stable")]
            self.children = [Node(vectors, order[i:i + _LEAF]) for i in range(0, len(order), _LEAF)]


def top_scores(queries: np.ndarray, query_rows: np.ndarray, vectors: np.ndarray, rows: np.ndarray, ids: np.ndarray,
               k: int) -> tuple[np.ndarray, np.ndarray]:
    """For each query the k best (score, id) among vectors of another row; unused places have the score -inf."""
    scores = np.full((len(queries), k), -np.inf)
    found = np.zeros((len(queries), k), np.int64)

    def visit(q: Node, r: Node) -> None:
        bound = float(q.centre @ r.centre) + q.radius * r.norm + r.radius * q.norm + q.radius * r.radius
        # A tie can still win by its id; the margin covers rounding.
        if bound * (1 + 1e-9 * np.sign(bound)) + 1e-6 < scores[q.members, -1].min():
            return
        if q.children and (not r.children or q.radius >= r.radius):
            for child in q.children:
                visit(child, r)
        elif r.children:
            for child in sorted(r.children, key=lambda c: -float(q.centre @ c.centre)):
                visit(q, child)
        else:
            products = queries[q.members] @ vectors[r.members].T
            products[query_rows[q.members][:, None] == rows[r.members][None, :]] = -np.inf
            for i, row in zip(q.members, products):
                good = np.flatnonzero((row >= scores[i, -1]) & (row > -np.inf))
                if len(good):
                    s, v = np.r_[scores[i], row[good]], np.r_[found[i], ids[r.members][good]]
                    best = np.lexsort((v, -s))[:k]
                    scores[i], found[i] = s[best], v[best]

    if len(queries) and len(vectors):
        visit(Node(queries, np.arange(len(queries))), Node(vectors, np.arange(len(vectors))))
    return scores, found


def quantized(vector, scale: int):
    """floor(scale * x) of every component, as doubles; null where a vector or a component is missing or not finite."""
    x = F.transform(vector, lambda v: F.floor(v.cast("double") * scale).cast("double"))
    usable = vector.isNotNull() & F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.when(usable, x)


def top_k(df: DataFrame, id_col: str, vector_col: str, is_query, k: int = 20, scale: int = 64,
          block: int = 8192) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` best scores of every query row against every other row of ``df``.

    ``is_query`` is a condition on ``df``'s columns.  Vectors that are null, or
    hold null or non-finite components, take no part, nor do rows without an
    id; vectors of different lengths score over the components that both have.
    Fewer candidates than ``k`` give fewer rows.  Scores are exact while they
    stay below 2**53.  Rows repeated with the same id each ask and are each a
    candidate, also for one another.
    """
    spark = df.sparkSession
    rows = df.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"),
                     quantized(F.col(vector_col), scale).alias("vector"),
                     F.coalesce(is_query, F.lit(False)).alias("asks")).filter("id is not null and vector is not null")
    rows = materialize(rows, f"{run_dir(spark, 'vector_search')}/vectors")
    sizes = rows.agg(F.count("*").alias("n"), F.count_if("asks").alias("asking")).first()
    candidate_blocks, query_blocks = max(1, -(-sizes.n // block)), max(1, -(-sizes.asking // block))
    at = F.pmod(F.xxhash64(F.lit(3), "row"), F.lit(candidate_blocks)).cast("int")
    asks_at = F.pmod(F.xxhash64(F.lit(4), "row"), F.lit(query_blocks)).cast("int")
    every = F.sequence(F.lit(0), F.lit(query_blocks - 1))
    candidates = rows.select(at.alias("c"), F.explode(every).alias("q"), F.lit(False).alias("asks"), "row", "id", "vector")
    every = F.sequence(F.lit(0), F.lit(candidate_blocks - 1))
    queries = rows.filter("asks").select(
        F.explode(every).alias("c"), asks_at.alias("q"), F.lit(True).alias("asks"), "row", "id", "vector")

    def search(table: pa.Table) -> pa.Table:
        row, ids, asks = table["row"].to_numpy(), table["id"].to_numpy(), table["asks"].to_numpy()
        values = table["vector"].combine_chunks()
        lengths = np.diff(values.offsets.to_numpy())
        matrix = np.zeros((len(ids), int(lengths.max(initial=0))))
        matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values.flatten().to_numpy()
        scores, found = top_scores(matrix[asks], row[asks], matrix[~asks], row[~asks], ids[~asks], k)
        query, place = np.nonzero(scores > -np.inf)
        return pa.table({"query_row": row[asks][query], "query_id": ids[asks][query], "id": found[query, place],
                         "score": scores[query, place].astype(np.int64)})

    found = candidates.union(queries).groupBy("c", "q").applyInArrow(
        search, "query_row bigint, query_id bigint, id bigint, score bigint")
    best = W.partitionBy("query_row").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
