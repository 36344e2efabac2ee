"""Rank rows within groups that may be too large for one task.

``rank()`` over ``Window.partitionBy(group)`` sorts each whole group in one
task.  That is fine for a book's months, but not for ranking every book of a
year against each other.  ``rank_within`` computes the same competition rank
(1 + the number of rows with a larger value, ties sharing a rank) with work
spread over many tasks:

1. collapse ties: count rows per (group, value), a partial aggregation;
2. split each group's distinct values into ranges at approximate quantiles;
3. count rows per range and turn the counts into offsets (a tiny table);
4. rank values inside each range, where only that range's distinct values
   meet in a task, and add the range's offset;
5. join the rank back to the rows by (group, value).

Every step is a plain DataFrame operation; the ranges hold about equally
many distinct values, and a value shared by many rows is one row from step 1
on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_within(df: DataFrame, group: list[str], value: str, descending: bool = True,
                rank_col: str = "rank", ranges: int = 64) -> DataFrame:
    """Add ``rank_col``: 1 + the rows of the same group with a better value."""
    n = "_n"
    counts = df.groupBy(*group, value).agg(F.count(F.lit(1)).alias(n)).filter(F.col(value).isNotNull())
    qs = [i / ranges for i in range(1, ranges)]
    bounds = counts.groupBy(*group).agg(F.percentile_approx(value, qs, 10000).alias("_bounds"))
    # Range 0 holds the best values: count the bounds on the better side.
    if descending:
        better = F.size(F.filter("_bounds", lambda b: b > F.col(value)))
    else:
        better = F.size(F.filter("_bounds", lambda b: b < F.col(value)))
    ranged = counts.join(bounds, list(group), "inner").withColumn("_range", better).drop("_bounds")
    per_range = ranged.groupBy(*group, "_range").agg(F.sum(n).alias("_range_rows"))
    before = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.withColumn("_offset", F.coalesce(F.sum("_range_rows").over(before), F.lit(0)))
    order = F.col(value).desc() if descending else F.col(value).asc()
    inside = Window.partitionBy(*group, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (ranged.join(offsets.drop("_range_rows"), [*group, "_range"], "inner")
             .withColumn(rank_col, F.col("_offset") + F.coalesce(F.sum(n).over(inside), F.lit(0)) + 1)
             .select(*group, value, rank_col))
    return df.join(ranks, [*group, value], "left")
