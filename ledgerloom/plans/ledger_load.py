"""Load raw journal lines into a typed, current ledger table.

Steps: read with the declared schema, reduce to current lines, conform codes
and sides, quarantine lines whose account is not in the chart (with the
reason), write the ledger partitioned by year (replace or append), then read
it back and register it as a view for the reports.  Files are sorted by
book, period and account inside each year, so Parquet row-group statistics
let later scans skip what a filter excludes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.money import strip, zero_if_null
from ledgerloom.functions.periods import period_of
from ledgerloom.operators.current import current_lines
from ledgerloom.sinks.tables import read_back, write_table

# The ledger's columns; its files also hold each line's revision.
LEDGER_COLUMNS = ["txn_id", "book_id", "period", "txn_date", "month", "year", "account_code", "account_name",
                  "txn_type", "debit", "credit", "description", "voucher_type", "posted_at"]


def conform_side(txn_type):
    side = F.lower(strip(txn_type))
    return F.when(side == "debit", "Debit").when(side == "credit", "Credit").otherwise(txn_type)


def split_ledger(journal: DataFrame, accounts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(ledger, quarantine): current lines conformed to the chart, and those that could not be."""
    chart = accounts.select(F.col("account_code").alias("_code"), F.col("account_name").alias("_chart_name"))
    cur = current_lines(journal).withColumn("_stripped", strip(F.col("account_code")))
    j = cur.join(chart, F.col("_stripped") == F.col("_code"), "left")
    ledger = j.filter(F.col("_code").isNotNull()).select(
        "txn_id", "book_id", period_of("month", "year").alias("period"), "txn_date", "month", "year",
        F.col("_code").alias("account_code"), F.col("_chart_name").alias("account_name"),
        conform_side(F.col("txn_type")).alias("txn_type"),
        zero_if_null("debit").alias("debit"), zero_if_null("credit").alias("credit"),
        "description", "voucher_type", "posted_at", "revision")
    quarantine = j.filter(F.col("_code").isNull()).drop("_code", "_chart_name", "_stripped").withColumn(
        "reason", F.lit("account_code not in chart"))
    return ledger, quarantine


def loaded_ledger(spark: SparkSession, out_dir: str) -> DataFrame:
    """The ledger after any number of appends: per line the highest revision loaded."""
    return current_lines(read_back(spark, f"{out_dir}/ledger")).select(*LEDGER_COLUMNS)


def load_ledger(spark: SparkSession, journal: DataFrame, accounts: DataFrame, out_dir: str,
                mode: str = "overwrite", view: str | None = "ledger") -> DataFrame:
    """Write ``out_dir/ledger`` (by year) and ``out_dir/quarantine``; return the ledger read back.

    Appended corrections replace the lines that they correct when the ledger is read.
    """
    ledger, quarantine = split_ledger(journal, accounts)
    # Range partitioning on (year, book, period, line) spreads a large book's
    # year over many tasks and keeps each file's rows clustered for pruning.
    clustered = ledger.repartitionByRange("year", "book_id", "period", "txn_id")
    write_table(clustered, f"{out_dir}/ledger", mode=mode, partition_by=("year",),
                sort_within=("book_id", "period", "account_code"))
    write_table(quarantine, f"{out_dir}/quarantine", mode=mode)
    loaded = loaded_ledger(spark, out_dir) if mode == "append" else read_back(spark, f"{out_dir}/ledger")
    loaded = loaded.select(*LEDGER_COLUMNS)
    if view:
        loaded.createOrReplaceTempView(view)
    return loaded
