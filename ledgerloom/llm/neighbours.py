"""Approximate nearest neighbours by multi-probe hashing.

Each hash function projects a vector on a random normal direction and cuts the
line into slots of equal width, so near vectors tend to share slots.  A bucket
of a hash table is one slot for each of its functions.  A query visits not
only its own buckets but also those with some slots moved, in the order of the
estimated chance that a neighbour lies there, over all tables together.  What
the visited buckets hold is ranked by exact scores.

How many buckets a query visits is measured, not guessed: the true neighbours
of a bounded sample of queries are found by a full scan, and the number of
visits is the one that finds the wanted share of them.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.vectors import best_of, is_finite, matrix
from ledgerloom.llm.workers import share
from ledgerloom.sinks.tables import materialize
from ledgerloom.sinks.workspace import run_dir

# Functions of this module run in Python workers; ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WIDTH = 3.0  # of a slot; vectors are scaled to a length of 1
_REACH = 2  # slots to either side that a probe may move; a neighbour lies beyond once in a million times
_FOUND = "query_row bigint, query_id bigint, row bigint, id bigint, score double"


class Tables:
    """Hash tables for inner products with vectors no longer than ``longest``.

    A vector gets one more entry that fills its length up to ``longest``, and a
    query gets a 0 there.  Among such vectors the nearest have the largest
    inner product with the query.
    """

    def __init__(self, width: int, longest: float, tables: int, functions: int, near: float = 1.0, seed: int = 7):
        random = np.random.default_rng(seed)
        self.longest, self.near = longest, near
        self.directions = random.normal(size=(width + 1, tables * functions))
        self.starts = random.uniform(0, _WIDTH, tables * functions)
        self.shape = (tables, functions)
        # The key of a bucket is a sum over its slots, so moving a slot moves the key by a known step.
        self.steps = random.integers(-2 ** 62, 2 ** 62, (tables, functions)) | 1
        self.salts = random.integers(-2 ** 62, 2 ** 62, tables)

    def _places(self, unit: np.ndarray) -> np.ndarray:
        return ((unit @ self.directions + self.starts) / _WIDTH).reshape(len(unit), *self.shape)

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """The bucket of every vector in each table."""
        unit = vectors / self.longest
        rest = np.sqrt(np.maximum(0, 1 - (unit ** 2).sum(axis=1)))
        slots = np.floor(self._places(np.c_[unit, rest])).astype(np.int64)
        return (slots * self.steps).sum(axis=2) + self.salts

    def probes(self, queries: np.ndarray, most: int) -> np.ndarray:
        """The buckets that each query visits, likeliest first."""
        unit = queries / np.sqrt((queries ** 2).sum(axis=1, keepdims=True))
        places = self._places(np.c_[unit, np.zeros(len(unit))])
        slots = np.floor(places).astype(np.int64)
        moves = np.arange(-_REACH, _REACH + 1)
        edges = np.append(moves, _REACH + 1) - (places - slots)[..., None]
        below = np.frompyfunc(math.erf, 1, 1)(edges * (_WIDTH / self.near / math.sqrt(2))).astype(float)
        chances = np.log(np.maximum(np.diff(below, axis=-1) / 2, 1e-300))
        home = (slots * self.steps).sum(axis=2) + self.salts
        found = []
        for table in range(self.shape[0]):
            keys, chance = home[:, table, None], np.zeros((len(queries), 1))
            for function in range(self.shape[1]):
                # The best of all are among the best for the functions so far.
                keys = (keys[:, :, None] + moves * self.steps[table, function]).reshape(len(queries), -1)
                chance = (chance[:, :, None] + chances[:, None, table, function]).reshape(len(queries), -1)
                if keys.shape[1] > most:
                    kept = np.argpartition(-chance, most - 1, axis=1)[:, :most]
                    keys, chance = np.take_along_axis(keys, kept, 1), np.take_along_axis(chance, kept, 1)
            found.append((keys, chance))
        keys, chance = (np.concatenate(part, axis=1) for part in zip(*found))
        return np.take_along_axis(keys, np.argsort(-chance, axis=1, kind="stable")[:, :most], 1)


def nearest(queries: np.ndarray, query_rows: np.ndarray, vectors: np.ndarray, rows: np.ndarray, ids: np.ndarray,
            k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, vector, score) of each query's ``k`` best vectors of another row, by their places in the arguments.

    A score is added up in the same order wherever the two vectors stand, so equal vectors get equal scores.
    """
    best = [np.zeros((3, 0))]
    for start in range(0, len(queries), 256):
        rough = queries[start:start + 256] @ vectors.T
        rough[query_rows[start:start + 256, None] == rows[None, :]] = -np.inf
        least = np.partition(rough, -k, axis=1)[:, -k] if rough.shape[1] > k else np.full(len(rough), -np.inf)
        query, vector = np.nonzero((rough >= (least - 1e-9 * np.abs(least))[:, None]) & (rough > -np.inf))
        score = np.empty(len(query))
        for at in range(0, len(query), 65536):
            part = slice(at, at + 65536)
            score[part] = (queries[start + query[part]] * vectors[vector[part]]).sum(axis=1)
        kept = best_of(query, score, ids[vector], k)
        best.append(np.stack([start + query[kept], vector[kept], score[kept]]))
    query, vector, score = np.concatenate(best, axis=1)
    return query.astype(np.int64), vector.astype(np.int64), score


def _merged(found: DataFrame, k: int) -> DataFrame:
    """Each query's best ``k`` rows of those found, any number of times."""
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "id", "row")
    return found.dropDuplicates(["query_row", "row"]).withColumn("rank", F.row_number().over(order)).filter(
        F.col("rank") <= k)


def _scan(rows: DataFrame, queries: Callable, width: int, k: int) -> DataFrame:
    """The true neighbours of a bounded number of queries, by a scan of all rows."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, asked_rows, asked_ids = queries()
        for batch in batches:
            row, ids = batch["row"].to_numpy(), batch["id"].to_numpy()
            query, vector, score = nearest(asked, asked_rows, matrix(batch["vector"], width), row, ids, k)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (
                asked_rows[query], asked_ids[query], row[vector], ids[vector], score)],
                ["query_row", "query_id", "row", "id", "score"])

    return _merged(rows.select("row", "id", "vector").mapInArrow(scan, _FOUND), k)


def fit_tables(rows: DataFrame, n: int, width: int, longest: float, k: int, recall: float, sample: int, tables: int,
               bucket_rows: int) -> tuple[Tables, int]:
    """Hash tables for ``rows``, and the number of buckets to visit so that ``recall`` of the neighbours is found.

    Measured on ``sample`` queries.  Tables get fewer functions, down to a
    single bucket for all rows, until the wanted recall can be reached.
    """
    asked = rows.filter("asks").orderBy(F.xxhash64("row"), "row").limit(sample).select("row", "id", "vector").toArrow()
    queries, query_rows = matrix(asked["vector"], width), asked["row"].to_numpy()
    true = _scan(rows, share(rows.sparkSession, (queries, query_rows, asked["id"].to_numpy())), width, k)
    true = true.join(rows.select("row", "vector"), "row").select("query_row", "vector", "rank", "score").toArrow()
    places = {row: i for i, row in enumerate(query_rows.tolist())}
    query = np.array([places[row] for row in true["query_row"].to_pylist()], int)
    lengths = np.sqrt((queries[query] ** 2).sum(axis=1)) * longest
    away = np.sqrt(np.maximum(0, 2 - 2 * true["score"].to_numpy() / lengths))
    near = float(np.median(away)) if len(away) else 1.0
    neighbours = matrix(true["vector"], width)
    functions = max(0, round(math.log(max(1, n / bucket_rows)) / math.log(2.2)))
    while functions and len(query):
        index = Tables(width, longest, tables, functions, max(near, 0.05))
        most = min(4096, tables * (2 * _REACH + 1) ** functions)
        probes, keys = index.probes(queries, most), index.keys(neighbours)
        visit = np.concatenate([(probes[query[i:i + 256], :, None] == keys[i:i + 256, None, :]).any(axis=2).argmax(axis=1)
                                for i in range(0, len(query), 256)])
        met = (np.take_along_axis(probes[query], visit[:, None], 1) == keys).any(axis=1)
        if met.mean() >= recall:
            return index, int(np.quantile(np.where(met, visit, most), recall, method="higher")) + 1
        functions -= 1
    return Tables(width, longest, 1, 0), 1


def _search(entries: DataFrame, visits: DataFrame, width: int, k: int, block: int) -> DataFrame:
    """The best ``k`` for every visit of a query to a bucket, merged over the buckets that a task holds.

    Buckets with more than ``block`` rows or visits are cut, and every part of
    the rows meets every part of the visits.
    """
    sizes = entries.groupBy("key").agg(F.count("*").alias("rows"), F.lit(0).alias("asking")).union(
        visits.groupBy("key").agg(F.lit(0).alias("rows"), F.count("*").alias("asking")))
    sizes = sizes.groupBy("key").agg(*[F.ceil(F.greatest(F.sum(c), F.lit(1)) / block).cast("int").alias(c)
                                       for c in ("rows", "asking")]).filter("rows > 1 or asking > 1")

    def dealt(df: DataFrame, asks: bool, own: str, other: str) -> DataFrame:
        parts = df.join(sizes, "key", "left").fillna(1, ["rows", "asking"])
        at = F.pmod(F.xxhash64("row"), F.col(own)).cast("int")
        parts = parts.select("key", at.alias(own), F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other),
                             F.lit(asks).alias("asks"), "row", "id", "vector")
        return parts.withColumn("key", F.xxhash64("key", "rows", "asking")).drop("rows", "asking")

    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by("key")
        key, asks = table["key"].to_numpy(), table["asks"].to_numpy()
        row, ids, vectors = table["row"].to_numpy(), table["id"].to_numpy(), matrix(table["vector"], width)
        found = [np.zeros((2, 0), np.int64)]
        scores = [np.zeros(0)]
        starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        for start, end in zip(starts, [*starts[1:], len(key)]):
            inside = np.arange(start, end)
            a, b = inside[asks[inside]], inside[~asks[inside]]
            if len(a) and len(b):
                query, vector, score = nearest(vectors[a], row[a], vectors[b], row[b], ids[b], k)
                found.append(np.stack([a[query], b[vector]]))
                scores.append(score)
        (query, vector), score = np.concatenate(found, axis=1), np.concatenate(scores)
        # A row can stand in several buckets of a task.
        _, once = np.unique(np.stack([row[query], row[vector]]), axis=1, return_index=True)
        query, vector, score = query[once], vector[once], score[once]
        kept = best_of(row[query], score, ids[vector], k)
        query, vector = query[kept], vector[kept]
        return pa.table({"query_row": row[query], "query_id": ids[query], "row": row[vector], "id": ids[vector],
                         "score": score[kept]})

    n = entries.count() + visits.count()
    both = dealt(entries, False, "rows", "asking").union(dealt(visits, True, "asking", "rows"))
    task = F.pmod("key", F.lit(max(1, n // (4 * block)))).cast("int")
    return _merged(both.groupBy(task.alias("task")).applyInArrow(search, _FOUND), k)


def neighbours(df: DataFrame, id_col: str, vector_col: str, is_query: Column, k: int = 20, recall: float = 0.95,
               sample: int = 256, tables: int = 2, bucket_rows: int = 256, block: int = 4096) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` rows with the largest inner product found for every query row.

    ``is_query`` is a condition on ``df``'s columns; every other row is a
    candidate, rows that repeat the query's id included.  Scores are exact.
    ``recall`` is the share of true neighbours to find, measured on ``sample``
    queries; a query that finds fewer than ``k`` is answered by a full search.

    Rows without an id, and vectors that are null, zero, or hold null or
    non-finite entries, take no part.  Shorter vectors count as ending in
    zeros.  Ties go to the smaller id.  An empty table gives no rows.
    """
    spark, out = df.sparkSession, run_dir(df.sparkSession, "neighbours")
    length = F.sqrt(F.aggregate(F.col(vector_col), F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    single = "array<float>" in df.schema[vector_col].dataType.simpleString()
    rows = df.filter(is_finite(F.col(vector_col)) & F.col(id_col).isNotNull()).select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"),
        F.coalesce(is_query, F.lit(False)).alias("asks"), length.alias("length"),
        F.col(vector_col).cast("array<float>" if single else "array<double>").alias("vector"))
    rows = materialize(rows.filter("length > 0"), f"{out}/vectors")
    n, width, longest = rows.agg(F.count("*"), F.max(F.size("vector")), F.max("length")).first()
    width, longest = width or 0, longest or 1.0
    index, most = fit_tables(rows, n, width, longest * (1 + 1e-9), k, recall, sample, tables, bucket_rows)
    shared = share(spark, index)

    def hashed(keys_of: Callable[[Tables, np.ndarray], np.ndarray]) -> Callable:
        def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys = keys_of(shared(), matrix(batch["vector"], width))
                offsets = np.arange(len(keys) + 1, dtype=np.int32) * keys.shape[1]
                keys = pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.ravel()))
                yield pa.RecordBatch.from_arrays([batch["row"], batch["id"], batch["vector"], keys],
                                                 ["row", "id", "vector", "keys"])
        return add_keys

    def keyed(part: DataFrame, keys_of: Callable) -> DataFrame:
        part = part.select("row", "id", "vector")
        kind = part.schema["vector"].dataType.simpleString()
        keys = part.mapInArrow(hashed(keys_of), f"row bigint, id bigint, vector {kind}, keys array<bigint>")
        return keys.select(F.explode("keys").alias("key"), "row", "id", "vector")

    asking = rows.filter("asks")
    found = _search(keyed(rows, lambda tables, x: tables.keys(x)),
                    keyed(asking, lambda tables, x: tables.probes(x, most)), width, k, block)
    found = materialize(found, f"{out}/found")
    whole = found.groupBy("query_row").count().filter(F.col("count") >= min(k, n - 1))
    short = materialize(asking.join(whole, asking["row"] == whole["query_row"], "left_anti"), f"{out}/short")
    if n > 1 and not short.isEmpty():
        def in_one(part: DataFrame) -> DataFrame:
            return part.select(F.lit(0).cast("long").alias("key"), "row", "id", "vector")

        rest = _search(in_one(rows), in_one(short), width, k, block)
        found = found.join(short.select(F.col("row").alias("query_row")), "query_row", "left_anti").unionByName(rest)
    return found.select("query_id", "rank", F.col("id").alias(id_col), "score")
