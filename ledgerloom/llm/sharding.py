"""Cut a corpus into equal shards that each hold the corpus's mixture of sources.

Proportional stratified interleaving: the rows of every source are shuffled by
a seeded hash and ranked; rank / (rows of the source) spreads each source
evenly over [0, 1); sorting all rows by that fraction interleaves the sources
in proportion, and cutting the sorted order into equal runs gives the shards.

Ranks are never computed in one task, however large a source is: rows fall
into many small buckets of the sort value, each bucket is ranked by itself and
starts at the number of rows in the buckets before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerloom.sinks.tables import materialize
from ledgerloom.sinks.workspace import run_dir


def _unit(*values: Column) -> Column:
    """A hash of the values, spread evenly over [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11) / F.lit(float(2**53))


def _rank(rows: DataFrame, strata: list[str], order: list[str], buckets: int) -> DataFrame:
    """Add ``_rank`` (from 0 within ``strata``, by ``order``) and ``_n``, the rows of the stratum.

    ``order[0]`` must lie in [0, 1) and spread evenly, so that its buckets stay even.
    """
    rows = rows.withColumn("_bucket", F.floor(F.col(order[0]) * buckets).cast("int"))
    keys = [*strata, "_bucket"]
    counts = rows.groupBy(*keys).agg(F.count("*").alias("_rows"))
    before = W.partitionBy(*strata).orderBy("_bucket").rowsBetween(W.unboundedPreceding, -1)
    offsets = counts.select(*keys, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"),
                            F.sum("_rows").over(W.partitionBy(*strata)).alias("_n"))
    ranked = rows.withColumn("_in_bucket", F.row_number().over(W.partitionBy(*keys).orderBy(*order)))
    return (ranked.join(offsets, keys)
            .withColumn("_rank", F.col("_before") + F.col("_in_bucket") - 1)
            .drop("_bucket", "_before", "_in_bucket"))


def interleave_shards(df: DataFrame, id_col: str, source_col: str, n_shards: int, carry: list[str] | None = None,
                      seed: int = 17, buckets: int = 2048) -> DataFrame:
    """Deal every row of ``df`` to a shard: the id, the ``carry`` columns, ``shard`` and ``slot``.

    Shards differ by at most one row, and each source's share of a shard is its
    share of the corpus to within about a row.  ``slot`` numbers a shard's rows
    without gaps from 0, in the order to write them.  A null source is a source
    of its own; repeated rows and null ids keep a slot each; an empty table
    gives an empty result.  ``buckets`` only sets how finely ranking is split.
    """
    spark = df.sparkSession
    carry = carry or []
    kept = {f"_c{i}": name for i, name in enumerate([id_col, *carry])}
    source = F.struct(F.col(source_col).isNull(), F.coalesce(F.col(source_col).cast("string"), F.lit("")))
    rows = df.select(*[F.col(name).alias(k) for k, name in kept.items()], F.xxhash64(source).alias("_source"))
    # Equal ids differ in what they carry; rows equal in everything are interchangeable.
    rows = rows.withColumn("_shuffled", _unit(F.lit(seed), F.lit("row"), *[F.col(k) for k in kept]))
    spread = _rank(rows, ["_source"], ["_shuffled", *kept], buckets)
    # A start of its own for each source keeps small sources from meeting at the same fractions.
    start = _unit(F.lit(seed), F.lit("source"), F.col("_source"))
    spread = spread.select(*kept, "_source", ((F.col("_rank") + start) / F.col("_n")).alias("_fraction"))
    spread = materialize(spread, f"{run_dir(spark, 'shards')}/spread").withColumn("_all", F.lit(0))

    placed = _rank(spread, ["_all"], ["_fraction", "_source", *kept], buckets)
    shard = F.expr(f"_rank * {int(n_shards)} div _n")
    first = F.expr(f"(shard * _n + {int(n_shards) - 1}) div {int(n_shards)}")
    return (placed.withColumn("shard", shard.cast("int")).withColumn("slot", (F.col("_rank") - first).cast("long"))
            .select(*[F.col(k).alias(name) for k, name in kept.items()], "shard", "slot"))
