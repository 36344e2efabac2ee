"""Help for operators on tables of vectors: Arrow columns as matrices, and the best few of many scores."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Functions of this module run in Python workers; ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def is_finite(vector: Column) -> Column:
    """True for a vector without null, NaN or infinite components."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & fine, F.lit(False))


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """A column of number lists as rows of doubles; lists shorter than ``width`` end in zeros."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if isinstance(lists, pa.ChunkedArray):  # an empty column keeps its chunks
        lists = pa.concat_arrays(lists.chunks) if lists.num_chunks else pa.array([], lists.type)
    lengths = np.diff(lists.offsets.to_numpy())
    rows = np.zeros((len(lists), width))
    rows[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return rows


def lists(rows: np.ndarray) -> pa.Array:
    """The inverse of ``matrix``."""
    offsets = np.arange(0, rows.size + 1, rows.shape[1] or 1, dtype=np.int32)[:len(rows) + 1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows.ravel()))


def best_of(group: np.ndarray, score: np.ndarray, tie: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores of each group, best first, ties by the smaller ``tie``."""
    order = np.lexsort((tie, -score, group))
    ordered = group[order]
    first = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]]) if len(order) else np.zeros(0, int)
    rank = np.arange(len(order)) - np.repeat(first, np.diff(np.r_[first, len(order)]))
    return order[rank < k]
