"""Whitening of embeddings: principal components scaled to unit variance.

The covariance of the distinct vectors is gathered by Spark; it is as large as
the square of the dimension, whatever the number of rows.  Its eigenvectors
come from spectral divide and conquer: the polar factor of the covariance less
a shift has an eigenvalue of 1 for every eigenvalue above the shift and of -1
for every one below, so it gives the projector on the space of the larger
ones.  The covariance is restricted to that space and to its complement, and
each part is split again until single components are left.  Polar factors are
computed by dynamically weighted Halley iterations (QDWH), which need only QR
decompositions and settle in about six steps for any condition number.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.vector_search import quantized
from ledgerloom.llm.vectors import lists, matrix
from ledgerloom.llm.workers import share
from ledgerloom.sinks.tables import materialize
from ledgerloom.sinks.workspace import run_dir

# Functions of this module run in Python workers; ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix."""
    x, one = a / np.linalg.norm(a), np.eye(len(a))
    least = _EPS / 4  # the smallest singular value of x, or a lower bound of it that is raised with every step
    for _ in range(12):
        d = np.cbrt(4 * (1 - least ** 2) / least ** 4)
        root = np.sqrt(1 + d)
        weight = root + np.sqrt(8 - 4 * d + 8 * (2 - least ** 2) / (least ** 2 * root)) / 2
        b = (weight - 1) ** 2 / 4
        c = weight + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, one]))
        step = b / c * x + (weight - b / c) / np.sqrt(c) * q[:len(a)] @ q[len(a):].T
        step = (step + step.T) / 2
        moved, x = np.linalg.norm(step - x), step
        least = min(1.0, least * (weight + b * least ** 2) / (1 + c * least ** 2))
        if 1 - least < 4 * _EPS and moved < np.cbrt(_EPS):
            break
    return x


def _split(a: np.ndarray, tiny: float) -> tuple[np.ndarray, int]:
    """An orthonormal basis whose first ``k`` vectors span the larger eigenvalues' space, and ``k``."""
    m, one = len(a), np.eye(len(a))
    mean = np.trace(a) / m
    reach = np.linalg.norm(a - mean * one) / (2 * m)  # eigenvalues lie on both sides of any shift within it
    start = np.random.default_rng(m).normal(size=(m, m))
    best = (np.inf, one, 1)
    for nudge in (0, 0.4, -0.4, 0.8, -0.8, 0.2, -0.2, 0.6, -0.6):
        projector = (polar_factor(a - (mean + nudge * reach) * one) + one) / 2
        k = int(np.clip(round(np.trace(projector)), 1, m - 1))
        basis = np.hstack([projector @ start[:, :k], start[:, k:] - projector @ start[:, k:]])
        for _ in range(2):
            basis, _ = np.linalg.qr(np.hstack([projector @ basis[:, :k], basis[:, k:] - projector @ basis[:, k:]]))
        left = np.linalg.norm(basis[:, k:].T @ a @ basis[:, :k])
        if left < best[0]:
            best = (left, basis, k)
        if left <= tiny:  # otherwise an eigenvalue lies too near the shift: move it
            break
    return best[1], best[2]


def components_of(a: np.ndarray, wanted: int, tiny: float | None = None) -> np.ndarray:
    """Unit eigenvectors of a symmetric matrix as columns, for the ``wanted`` largest eigenvalues at least."""
    m = len(a)
    tiny = 4 * m * _EPS * np.linalg.norm(a) if tiny is None else tiny
    if m == 1 or np.linalg.norm(a - np.trace(a) / m * np.eye(m)) <= tiny:
        return np.eye(m)
    basis, k = _split(a, tiny)

    def part(space: np.ndarray, n: int) -> np.ndarray:
        inner = space.T @ a @ space
        return space @ components_of((inner + inner.T) / 2, n, tiny)

    upper = part(basis[:, :k], wanted)
    return np.hstack([upper, part(basis[:, k:], wanted - k)]) if wanted > k else upper


def principal_components(covariance: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """(eigenvalues, eigenvectors as columns) of the ``wanted`` largest eigenvalues, largest first."""
    vectors = components_of(covariance, wanted)
    values = np.einsum("ij,ij->j", vectors, covariance @ vectors)
    order = np.argsort(-values, kind="stable")[:wanted]
    return values[order], vectors[:, order]


def _added_up(vectors: DataFrame, width: int, sums: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``sums(rows)``, a matrix of fixed size, over all rows of ``vectors``."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(sums(matrix(batch["vector"], width)) for batch in batches)
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), lists(total)], ["i", "row"])

    cells = vectors.mapInArrow(partial, "i int, row array<double>").select("i", F.posexplode("row").alias("j", "x"))
    found = cells.groupBy("i", "j").agg(F.sum("x").alias("x")).toPandas()
    total = np.zeros((found["i"].max() + 1, found["j"].max() + 1))
    total[found["i"], found["j"]] = found["x"]
    return total


def whiten(df: DataFrame, id_col: str, vector_col: str, components: int = 4, scale: int = 256) -> DataFrame:
    """Project every vector on the first principal components, each scaled to unit variance.

    Vectors are first made whole numbers, x = floor(``scale`` * c) for each
    entry c.  The components are fitted to the distinct x vectors, so copies
    don't pull them.  One row per row of ``df`` and component (numbered from 1,
    largest variance first): the id; ``component``; ``n``, the number of
    distinct vectors; ``deviation``, the exact sum over dimensions of
    (n*x - sum of all x)^2; ``whitened``; ``explained``, the component's share
    of the variance; ``identity_error``, how far the covariance of the whitened
    vectors is from the identity matrix.

    Rows whose vector is null or holds null or non-finite entries are left out;
    other columns play no part.  Vectors shorter than the longest count as
    ending in zeros.  A component without variance has a null ``whitened`` and
    explains 0.  Fewer dimensions than ``components`` give fewer rows, and an
    empty table gives none.
    """
    spark, id_type = df.sparkSession, df.schema[id_col].dataType.simpleString()
    rows = df.select(F.col(id_col).alias("id"), quantized(F.col(vector_col), scale).alias("vector")).filter(
        "vector is not null")
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    padding = F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector"))
    rows = rows.withColumn("vector", F.concat("vector", padding))
    fit = materialize(rows.select("vector").distinct(), f"{run_dir(spark, 'whitening')}/distinct")
    n, kept = fit.count(), min(components, width)
    sums = np.zeros(width)
    factors, explained, scaled = np.zeros((width, kept)), np.zeros(kept), np.zeros(kept, bool)
    if n and width:
        sums = _added_up(fit, width, lambda x: x.sum(axis=0)[None])[0]
        centre = sums / n
        covariance = _added_up(fit, width, lambda x: (x - centre).T @ (x - centre)) / n
        values, vectors = principal_components(covariance, kept)
        scaled = values > width * _EPS * np.trace(covariance)
        factors = vectors / np.sqrt(np.where(scaled, values, np.inf))
        explained = np.where(scaled, values / (np.trace(covariance) or 1), 0)
    model = share(spark, (n, sums, factors, scaled))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, factors, scaled = model()
        for batch in batches:
            x = matrix(batch["vector"], len(sums))
            whitened = (x - sums / max(n, 1)) @ factors
            away = n * x.astype(np.int64) - sums.astype(np.int64)
            if (away.astype(float) ** 2).sum(axis=1).max(initial=0) < 2 ** 62:
                deviation = pa.array((away ** 2).sum(axis=1)).cast(pa.decimal128(38, 0))
            else:
                deviation = pa.array([Decimal(int(v)) for v in (away.astype(object) ** 2).sum(axis=1)],
                                     pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([batch["id"], deviation, lists(whitened)], ["id", "deviation", "whitened"])

    def projected(vectors: DataFrame, kind: str) -> DataFrame:
        return vectors.mapInArrow(project, f"id {kind}, deviation decimal(38,0), whitened array<double>")

    used = [int(i) for i in np.flatnonzero(scaled)]
    error = 0.0
    if used:
        pairs = [F.abs(F.covar_pop(F.col("whitened")[a], F.col("whitened")[b]) - (1.0 if a == b else 0.0))
                 for a in used for b in used if a <= b]
        error = projected(fit.select(F.lit(0).alias("id"), "vector"), "int").agg(F.greatest(*pairs, F.lit(0.0))).first()[0]
    shares = F.array(*[F.lit(float(x)) for x in explained]).cast("array<double>")
    flags = F.array(*[F.lit(bool(x)) for x in scaled]).cast("array<boolean>")
    out = projected(rows, id_type).select("id", "deviation", F.posexplode("whitened").alias("at", "value"))
    return out.select(F.col("id").alias(id_col), (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"),
                      "deviation", F.when(flags[F.col("at")], F.col("value")).alias("whitened"),
                      shares[F.col("at")].alias("explained"), F.lit(float(error)).alias("identity_error"))
