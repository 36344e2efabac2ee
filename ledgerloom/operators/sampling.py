"""Approximate statistics and audit sampling over the current ledger.

These use Spark's mergeable sketches (HyperLogLog++ for distinct counts and
the Greenwald-Khanna summary behind ``percentile_approx``), so each map task
summarises its rows and only the sketches are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.money import MONEY_TYPE

BY = "book_id"


def approx_distinct_vouchers(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact lines and estimated distinct voucher numbers per book and year label."""
    return lines.groupBy(BY, "year").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.approx_count_distinct("voucher_no", rsd).cast("double").alias("est_vouchers"),
    )


def approx_amount_quantiles(lines: DataFrame, accounts: DataFrame, quantiles=(0.5, 0.9, 0.99),
                            accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of positive amounts per book, chart account and side."""
    j = lines.join(accounts.select("account_code"), "account_code", "inner")
    sides = j.select(BY, "account_code", F.explode(F.array(
        F.struct(F.lit("debit").alias("side"), F.col("debit").alias("amount")),
        F.struct(F.lit("credit").alias("side"), F.col("credit").alias("amount")),
    )).alias("_v")).select(BY, "account_code", "_v.side", "_v.amount").filter(F.col("amount") > 0)
    g = sides.groupBy(BY, "account_code", "side").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.percentile_approx("amount", list(quantiles), accuracy).alias("_q"),
    )
    names = ["p50", "p90", "p99"]
    return g.select(BY, "account_code", "side", "n_values",
                    *[F.col("_q")[i].cast(MONEY_TYPE).alias(n) for i, n in enumerate(names)])


def audit_sample(lines: DataFrame, k: int = 25, seed: int = 0) -> DataFrame:
    """A uniform sample without replacement of min(k, lines) current lines per book.

    Each line draws a pseudo-random key from a hash of its id and the seed, so
    the draw does not depend on partitioning and a retried task draws the
    same; the k smallest keys per book win.  The per-book limit runs as a
    partial group limit before the shuffle, so a large book sends at most k
    rows per map task.
    """
    key = F.xxhash64(F.col("txn_id"), F.lit(seed))
    w = Window.partitionBy(BY).orderBy(key, F.col("txn_id"))
    s = lines.withColumn("_draw", F.row_number().over(w)).filter(F.col("_draw") <= k)
    return s.select("txn_id", "revision", BY, "txn_date", "account_code", "account_name", "debit", "credit",
                    "voucher_no", "posted_at")
