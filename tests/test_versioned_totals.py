"""Monthly totals in a stream: corrections replace what earlier batches brought, whatever the clock says."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from glob import glob

from pyspark.sql import functions as F

from ledgerloom.schemas import JOURNAL_LINES
from ledgerloom.streaming import journal as js


def test_corrections_replace_lines_of_earlier_batches(spark, scratch_dir):
    def line(txn_id, revision, debit):
        return (txn_id, revision, 1, None, None, "March", 2024, "5001", "Rent", "Debit", Decimal(debit), None, None,
                "Journal", dt.datetime(2024, 3, 5))

    deliveries = [
        ([line(1, 0, "100.00"), line(2, 0, "7.00")], (2, "107.00")),
        ([line(1, 1, "120.00"), line(1, 2, "130.00"), line(2, 0, "7.00")], (2, "137.00")),
        ([line(1, 1, "120.00"), line(3, 0, "1.00")], (3, "138.00")),
    ]
    for rows, (n_lines, total) in deliveries:
        spark.createDataFrame(rows, JOURNAL_LINES).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/drop")
        js.stream_period_totals(js.journal_stream(spark, f"{scratch_dir}/drop"), f"{scratch_dir}/out",
                                f"{scratch_dir}/checkpoint")
        got = js.streamed_period_totals(spark, f"{scratch_dir}/out").first()
        assert (got.n_lines, got.total_debit) == (n_lines, Decimal(total))


def test_versions_are_told_apart_by_batch(spark):
    versions = ("txn_id bigint, versions array<struct<revision:int,on_time:boolean,book_id:bigint,period:date,"
                "debit_c:bigint,credit_c:bigint,arrived:bigint,posted_us:bigint>>")
    march = dt.date(2024, 3, 1)
    updated = spark.createDataFrame(
        [(1, [(0, True, 1, march, 10000, 0, 4, 9), (1, True, 1, march, 12000, 0, 5, 2)])], versions)
    change = js.version_changes(updated, 5)["deltas"].first()
    assert (change.d_lines, change.d_debit) == (0, 2000)


def test_state_is_kept_on_disk(spark, scratch_dir):
    """A ledger's line ids outgrow the executors' memory; the session's own setting for other streams stays."""
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting)
    spark.createDataFrame([], JOURNAL_LINES).coalesce(1).write.parquet(f"{scratch_dir}/drop")
    js.stream_period_totals(js.journal_stream(spark, f"{scratch_dir}/drop"), f"{scratch_dir}/out",
                            f"{scratch_dir}/checkpoint")
    assert glob(f"{scratch_dir}/checkpoint/state/0/*/*.changelog") and spark.conf.get(setting) == before


def test_state_holds_many_lines_in_one_entry(spark, scratch_dir, monkeypatch):
    """Looking up and saving each line by itself made a large ledger's state slow."""
    monkeypatch.setattr(js, "PACKED_AT_ONCE", 5_000)
    n = 25_000

    def deliver(revision, debit, every):
        made = {"txn_id": F.col("id"), "revision": F.lit(revision), "book_id": F.col("id") % 3, "month": F.lit("March"),
                "year": F.lit(2024), "debit": F.lit(debit), "posted_at": F.lit(dt.datetime(2024, 3, 5))}
        lines = spark.range(0, n, every, 1).select(*[
            made.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in JOURNAL_LINES])
        lines.write.mode("append").parquet(f"{scratch_dir}/drop")
        js.stream_period_totals(js.journal_stream(spark, f"{scratch_dir}/drop"), f"{scratch_dir}/out",
                                f"{scratch_dir}/checkpoint")
        totals = js.streamed_period_totals(spark, f"{scratch_dir}/out")
        return tuple(totals.agg(F.count("*"), F.sum("n_lines"), F.sum("total_debit")).first())

    assert deliver(0, 2, every=1) == (3, n, 2 * n)
    assert deliver(1, 5, every=10) == (3, n, 2 * n + 3 * n // 10)
    assert spark.read.format("statestore").load(f"{scratch_dir}/checkpoint").count() <= js.ID_GROUPS


def test_changes_tell_the_latest_posting_time(spark):
    """Closing months needs that time; it comes with the totals, without going through the lines once more."""
    versions = ("txn_id bigint, versions array<struct<revision:int,on_time:boolean,book_id:bigint,period:date,"
                "debit_c:bigint,credit_c:bigint,arrived:bigint,posted_us:bigint>>")
    march = dt.date(2024, 3, 1)
    rows = [(2, [(0, True, 1, march, 100, 0, 4, 99), (0, True, 1, march, 100, 0, 5, 7)]),  # sent again
            (3, [(0, False, 1, march, 100, 0, 5, 8)])]
    updated = spark.createDataFrame(rows, versions)
    changes = js.version_changes(updated, 5)
    assert [(r.d_lines, r.posted_us) for r in changes["deltas"].collect()] == [(0, 8)]
    assert [r.txn_id for r in changes["late"].collect()] == [3]
