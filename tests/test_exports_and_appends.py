"""Ordered report files, statement folders and appended corrections."""

from __future__ import annotations

import csv
import glob
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from ledgerloom import jobs
from ledgerloom.plans.ledger_load import load_ledger
from ledgerloom.plans.report_export import READING_ORDER, export_reports
from ledgerloom.plans.report_pack import REPORTS
from ledgerloom.sources.tables import read_table


def test_exported_rows_stand_in_reading_order(spark, scratch_dir):
    tables = data_dir("sf0.001")
    assert list(READING_ORDER) == list(REPORTS)
    t = {n: read_table(spark, tables, n) for n in ("journal_lines", "period_summaries", "ledger_accounts")}
    lines = t["journal_lines"].filter("revision = 0").dropDuplicates(["txn_id"])
    names = ["top_expense_accounts", "rank_periods"]
    result = export_reports(spark, lines, t["period_summaries"], t["ledger_accounts"], scratch_dir, names)
    assert {r.report for r in result.select("report").distinct().collect()} == set(names)
    written = []
    for path in sorted(glob.glob(f"{scratch_dir}/top_expense_accounts/part-*.csv")):
        with open(path, encoding="utf-8", newline="") as f:
            written += list(csv.DictReader(f))
    by_book = {}
    for r in written:
        by_book.setdefault(r["book_id"], []).append(Decimal(r["total_expense"]))
    assert written and all(v == sorted(v, reverse=True) for v in by_book.values())
    numbers = result.filter("report = 'top_expense_accounts'").groupBy("book_id").agg(
        F.sort_array(F.collect_list("row_no")).alias("n")).collect()
    assert all(r.n == list(range(1, len(r.n) + 1)) for r in numbers)
    with pytest.raises(ValueError, match="unknown report"):
        jobs.report_export(spark, tables, ["no_such_report"])


def test_appended_correction_replaces_its_line(spark, scratch_dir):
    tables = data_dir("sf0.001")
    chart = read_table(spark, tables, "ledger_accounts")
    journal = read_table(spark, tables, "journal_lines")
    one = spark.createDataFrame([journal.filter("account_code = '4001'").first()], journal.schema)
    first = one.withColumns({"revision": F.lit(0), "debit": F.lit("100.00").cast("decimal(18,2)")})
    load_ledger(spark, first, chart, scratch_dir, view=None)
    fixed = first.withColumns({"revision": F.lit(1), "debit": F.lit("120.00").cast("decimal(18,2)")})
    ledger = load_ledger(spark, fixed, chart, scratch_dir, mode="append", view=None)
    assert [r.debit for r in ledger.collect()] == [Decimal("120.00")]
