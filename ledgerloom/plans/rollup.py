"""Keep the ledger's roll-up current while batches of lines arrive, and publish the reports that it answers.

Every batch leaves what it changed in the roll-up as a table of its own, so the
roll-up is their sum.  Only lines that the batch touches are read for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.operators.rollup import ROLLUP_REPORTS, add_rollups, roll_up
from ledgerloom.plans.upsert import MOST_SENT, merge_batch, read_ledger
from ledgerloom.sinks.tables import materialize, read_back, write_table, written_numbers


def changed_rollup(before: DataFrame, arrived: DataFrame) -> DataFrame:
    """What ``arrived`` lines change in the roll-up, given the lines of the same ids ``before``.

    Both have one row per line id.  A line that comes in a higher revision is
    taken away as it was and added as it is now; a copy or a lower revision
    changes nothing.
    """
    both = before.withColumn("_sign", F.lit(-1)).unionByName(arrived.withColumn("_sign", F.lit(1)))
    line = Window.partitionBy("txn_id")
    old, new = (F.max(F.when(F.col("_sign") == sign, F.col("revision"))).over(line) for sign in (-1, 1))
    moved = both.withColumns({"_old": old, "_new": new}).filter("_old is null or _new > _old")
    return roll_up(moved, F.col("_sign"))


def merge_into_rollup(batch: DataFrame, out_dir: str, number: int) -> None:
    """Merge a batch into ``out_dir/ledger`` (see ``plans.upsert``) and write what it changes in the roll-up.

    Batches come in the order of their numbers.  Running one again changes
    nothing, so a job that was cut off can start over with its last batch.
    """
    spark, ledger = batch.sparkSession, f"{out_dir}/ledger"
    if number <= max(written_numbers(spark, ledger, "snapshot"), default=-1):
        return
    merge_batch(batch, ledger, number)
    arrived = read_back(spark, f"{ledger}/batch={number}")
    ids = arrived.select("txn_id")
    touched = F.broadcast(ids) if ids.count() <= MOST_SENT else ids
    before = read_ledger(spark, ledger, before=number).join(touched, "txn_id", "left_semi")
    write_table(changed_rollup(before, arrived), f"{out_dir}/rollup/batch={number}")


def read_rollup(spark: SparkSession, out_dir: str) -> DataFrame:
    """The roll-up of all batches merged so far."""
    numbers = written_numbers(spark, f"{out_dir}/rollup", "batch")
    return add_rollups(spark.read.parquet(*[f"{out_dir}/rollup/batch={n}" for n in numbers]))


def publish_rollup(spark: SparkSession, accounts: DataFrame, out_dir: str) -> DataFrame:
    """Write the current roll-up and, under ``out_dir/reports``, the eight reports that need only sums; return it."""
    rollup = materialize(read_rollup(spark, out_dir), f"{out_dir}/current_rollup")
    for name, report in ROLLUP_REPORTS.items():
        write_table(report(rollup, accounts), f"{out_dir}/reports/{name}")
    return rollup
