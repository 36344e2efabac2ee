"""Mining of hard negatives: rows of another label that score nearly as high as an anchor's positives.

Every vector gets a code of one bit for each dimension: the signs after a
random rotation.  Along with the code stand the vector's length along the
direction that the code names, and the length of the rest.  An anchor keeps a
few bits for each dimension, so its product with that direction is a sum of bit
counts.  This gives an estimate of the score, and since the rests can add no
more than the product of their lengths (Cauchy and Schwarz), an interval that
surely holds the score.  Only candidates whose interval reaches into the
wanted range, above the best found so far, are scored.

Scores are inner products of whole numbers and therefore exact.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.vector_search import quantized
from ledgerloom.llm.vectors import best_of, matrix
from ledgerloom.llm.workers import share
from ledgerloom.sinks.tables import materialize
from ledgerloom.sinks.workspace import run_dir

# Functions of this module run in Python workers; ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PLANES = 4  # bits that an anchor keeps for each dimension
_FOUND = "anchor_row bigint, place int, row bigint, id bigint, score bigint"


def rotation(width: int, seed: int = 11) -> np.ndarray:
    """A random orthogonal matrix."""
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(width, width)))[0]


def _words(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as rows of 64-bit words."""
    packed = np.packbits(bits, axis=-1)
    room = [(0, 0)] * (bits.ndim - 1) + [(0, -packed.shape[-1] % 8)]
    return np.ascontiguousarray(np.pad(packed, room)).view(np.uint64)


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(codes, lengths along the codes' directions, lengths of the rests)."""
    turned = vectors @ turn
    along = np.abs(turned).sum(axis=1) / np.sqrt(max(1, turned.shape[1]))
    rest = np.sqrt(np.maximum(0, (vectors ** 2).sum(axis=1) - along ** 2))
    return _words(turned >= 0), along, rest


class Anchors:
    """Anchors made ready to be compared with codes."""

    def __init__(self, vectors: np.ndarray, turn: np.ndarray):
        turned = vectors @ turn
        self.vectors, self.width = vectors, turned.shape[1]
        self.length = np.sqrt((vectors ** 2).sum(axis=1))
        self.low = turned.min(axis=1, initial=0)
        self.step = np.maximum(turned.max(axis=1, initial=0) - self.low, 1e-12) / (2 ** _PLANES - 1)
        levels = np.rint((turned - self.low[:, None]) / self.step[:, None]).astype(np.uint8)
        self.planes = [_words(levels >> bit & 1) for bit in range(_PLANES)]
        self.total = levels.sum(axis=1, dtype=np.int64)
        kept = self.low[:, None] + levels * self.step[:, None]
        self.lost = np.sqrt(((turned - kept) ** 2).sum(axis=1))

    def intervals(self, some: slice, codes: np.ndarray, along: np.ndarray, rest: np.ndarray) -> tuple:
        """(estimates, half widths): every score lies within its half width of its estimate."""
        ones = np.bitwise_count(codes).sum(axis=1, dtype=np.int64)
        sums = sum(np.bitwise_count(plane[some, None, :] & codes[None]).sum(axis=2, dtype=np.int32) << bit
                   for bit, plane in enumerate(self.planes))
        low, step, lost, length = (x[some, None] for x in (self.low, self.step, self.lost, self.length))
        met = (low * (2 * ones - self.width) + step * (2 * sums - self.total[some, None])) / np.sqrt(max(1, self.width))
        least = np.maximum(0, np.abs(met) - lost)
        beside = np.sqrt(np.maximum(0, length ** 2 - least ** 2))
        return along * met, (along * lost + rest * beside) * (1 + 1e-9) + 1e-6


def pick(anchors: Anchors, anchor_rows: np.ndarray, candidates: dict[str, np.ndarray], least: np.ndarray,
         most: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, range, candidate, score) of the ``k`` best scores in every range of every anchor.

    ``least`` and ``most`` hold the ranges, one row for each anchor.
    """
    ranges = least.shape[1]
    group, candidate, score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    bar = least.astype(float)  # a score must reach it; it rises as better ones are found
    for first in range(0, len(candidates["id"]), 2048):
        part = slice(first, first + 2048)
        for start in range(0, len(anchor_rows), 256):
            some = slice(start, start + 256)
            middle, half = anchors.intervals(some, *(candidates[c][part] for c in ("code", "along", "rest")))
            alive = ((middle + half >= bar[some].min(axis=1)[:, None])
                     & (middle - half <= most[some].max(axis=1)[:, None])
                     & (anchor_rows[some, None] != candidates["row"][None, part]))
            rows, columns = np.flatnonzero(alive.any(axis=1)), np.flatnonzero(alive.any(axis=0))
            if not len(rows):
                continue
            products = anchors.vectors[start + rows] @ candidates["vector"][first + columns].T
            products[~alive[np.ix_(rows, columns)]] = np.nan
            for i in range(ranges):
                inside = (products >= bar[start + rows, i, None]) & (products <= most[start + rows, i, None])
                if inside.shape[1] > k:
                    kth = np.partition(np.where(inside, products, -np.inf), -k, axis=1)[:, -k]
                    inside &= products >= kth[:, None]
                a, c = np.nonzero(inside)
                group = np.r_[group, (start + rows[a]) * ranges + i]
                candidate, score = np.r_[candidate, first + columns[c]], np.r_[score, products[a, c]]
        kept = best_of(group, score, candidates["id"][candidate], k)
        group, candidate, score = group[kept], candidate[kept], score[kept]
        last = np.r_[group[1:] != group[:-1], True] if len(group) else np.zeros(0, bool)
        full = last & (np.bincount(group, minlength=bar.size)[group] == k)
        bar.reshape(-1)[group[full]] = score[full]
    return group // ranges, group % ranges, candidate, score


def _best(rows: DataFrame, anchors: DataFrame, ranges: int, turn: Callable, width: int, same_label: bool, k: int,
          block: int, sizes: tuple[int, int]) -> DataFrame:
    """The ``k`` best rows of the anchor's label, or of other labels, for every range of every anchor.

    Rows and anchors are dealt into blocks, and every block of rows meets every block of anchors in one task.
    """
    row_blocks, anchor_blocks = (max(1, -(-size // block)) for size in sizes)

    def search(table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy()
        labels = table["label"].combine_chunks().dictionary_encode()
        labels = (labels.combine_chunks() if isinstance(labels, pa.ChunkedArray) else labels).indices.to_numpy()
        row, ids, vectors = table["row"].to_numpy(), table["id"].to_numpy(), matrix(table["vector"], width)
        codes = np.frombuffer(b"".join(table["code"].to_pylist()), np.uint64).reshape(len(row), -1)
        along, rest = table["along"].to_numpy(), table["rest"].to_numpy()
        least, most = (matrix(table[c], ranges) for c in ("least", "most"))
        found = []
        for label in np.unique(labels[asks]):
            a = np.flatnonzero(asks & (labels == label))
            c = np.flatnonzero(~asks & ((labels == label) == same_label))
            candidates = {"row": row[c], "id": ids[c], "vector": vectors[c], "code": codes[c], "along": along[c],
                          "rest": rest[c]}
            anchor, place, candidate, score = pick(Anchors(vectors[a], turn()), row[a], candidates, least[a], most[a], k)
            found.append((row[a[anchor]], place, row[c[candidate]], ids[c[candidate]], score))
        columns = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0)] * 5
        types = (np.int64, np.int32, np.int64, np.int64, np.int64)
        return pa.table({name: x.astype(t) for name, x, t in zip(("anchor_row", "place", "row", "id", "score"), columns, types)})

    def dealt(df: DataFrame, asks: bool, own: str, blocks: int, other: str, others: int, *limits: Column) -> DataFrame:
        return df.select(F.pmod(F.xxhash64("row"), F.lit(blocks)).alias(own),
                         F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other),
                         F.lit(asks).alias("asks"), "row", "id", "label", "vector", "code", "along", "rest", *limits)

    none = F.array().cast("array<double>")
    left = dealt(rows, False, "r", row_blocks, "a", anchor_blocks, none.alias("least"), none.alias("most"))
    right = dealt(anchors, True, "a", anchor_blocks, "r", row_blocks, F.col("least"), F.col("most"))
    found = left.unionByName(right).groupBy("r", "a").applyInArrow(search, _FOUND)
    order = Window.partitionBy("anchor_row", "place").orderBy(F.desc("score"), "id", "row")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(df: DataFrame, id_col: str, vector_col: str, label_col: str, is_anchor: Column, positives: int = 5,
                   negatives: int = 10, least_percent: int = 30, most_percent: int = 90, scale: int = 256,
                   block: int = 8192) -> DataFrame:
    """For every anchor and each of its positives, the best-scoring rows of another label within a range.

    Vectors are made whole numbers, floor(``scale`` * c) for each entry c, and a
    score is their inner product with the anchor.  ``is_anchor`` is a condition
    on ``df``'s columns.  An anchor's positives are the ``positives`` best
    other rows of its label.  Its negatives for one of them are the
    ``negatives`` best rows of other labels that score between
    ``least_percent`` and ``most_percent`` of that positive.  Returns
    (anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score).  Higher scores come first, ties by the smaller id.

    Rows without an id or a label, and vectors that are null or hold null or
    non-finite entries, take no part.  Shorter vectors count as ending in
    zeros.  Of rows with the same id each counts.  An anchor without positives
    or a positive without negatives has no rows.  Scores are exact below 2**53.
    """
    spark, out = df.sparkSession, run_dir(df.sparkSession, "hard_negatives")
    rows = df.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"),
        F.col(label_col).alias("label"), F.coalesce(is_anchor, F.lit(False)).alias("asks"),
        quantized(F.col(vector_col), scale).alias("vector")).filter("vector is not null")
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    turn = share(spark, rotation(width))

    def add_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, along, rest = encode(matrix(batch["vector"], width), turn())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(along), pa.array(rest)],
                [*batch.schema.names, "code", "along", "rest"])

    label_type = rows.schema["label"].dataType.simpleString()
    rows = materialize(rows.mapInArrow(add_codes, f"row bigint, id bigint, label {label_type}, asks boolean, "
                                       "vector array<double>, code binary, along double, rest double"), f"{out}/codes")
    sizes = rows.agg(F.count("*"), F.count_if("asks")).first()
    anchors = rows.filter("asks")

    def one(value: float) -> Column:
        return F.array(F.lit(value))

    best = _best(rows, anchors.withColumns({"least": one(float("-inf")), "most": one(float("inf"))}), 1, turn, width,
                 True, positives, block, sizes)
    best = materialize(best.select("anchor_row", (F.col("rank") - 1).alias("place"), F.col("id").alias("positive_id"),
                                   F.col("score").alias("positive_score")), f"{out}/positives")
    ranges = best.groupBy(F.col("anchor_row").alias("row")).agg(
        F.sort_array(F.collect_list(F.struct("place", "positive_score")))["positive_score"].alias("scores"))
    # A place without a positive gets a range that nothing lies in.
    scores = F.transform(F.sequence(F.lit(0), F.lit(positives - 1)), lambda i: F.get("scores", i))

    def share_of(percent: int, rounded: Callable, empty: float) -> Column:
        return F.transform(scores, lambda s: F.coalesce(rounded(s * percent / F.lit(100)).cast("double"), F.lit(empty)))

    ranges = ranges.select("row", share_of(least_percent, F.ceil, float("inf")).alias("least"),
                           share_of(most_percent, F.floor, float("-inf")).alias("most"))
    worst = _best(rows, anchors.join(ranges, "row"), positives, turn, width, False, negatives, block, sizes)
    return worst.join(best, ["anchor_row", "place"]).join(
        anchors.select(F.col("row").alias("anchor_row"), F.col("id").alias("anchor_id")), "anchor_row").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
