"""The ledger load's written layout and quarantine, and the command line."""

from __future__ import annotations

import glob
import os

import pytest
from compare import data_dir, rows_of
from pyspark.sql import functions as F

from ledgerloom.__main__ import job_names, main
from ledgerloom.functions.money import strip
from ledgerloom.operators.current import current_lines
from ledgerloom.operators.posting import ledger_from_drivers
from ledgerloom.plans.ledger_load import load_ledger
from ledgerloom.sources.tables import read_table


def test_ledger_load_partitions_quarantines_and_registers(spark, scratch_dir):
    d = data_dir("odd")
    journal, chart = read_table(spark, d, "journal_lines"), read_table(spark, d, "ledger_accounts")
    loaded = load_ledger(spark, journal, chart, scratch_dir, view="ledger_test_view")
    years = sorted(os.path.basename(p) for p in glob.glob(f"{scratch_dir}/ledger/year=*"))
    assert years and all(y.startswith("year=20") for y in years)
    quarantine = spark.read.parquet(f"{scratch_dir}/quarantine")
    assert quarantine.select("reason").distinct().collect()[0].reason == "account_code not in chart"
    codes = [r.account_code for r in chart.select("account_code").collect()]
    assert quarantine.filter(strip(F.col("account_code")).isin(codes)).count() == 0
    current = current_lines(journal).count()
    assert loaded.count() + quarantine.count() == current
    assert loaded.filter(~F.col("txn_type").isin("Debit", "Credit")).count() == 0
    assert rows_of(spark.table("ledger_test_view")) == rows_of(loaded)


def test_command_line_runs_a_job(spark, scratch_dir):
    assert "monthly_pnl" in job_names() and "report_pack" in job_names()
    out = os.path.join(scratch_dir, "pnl")
    assert main(["monthly_pnl", data_dir("sf0.001"), out, "--format", "csv"]) == 0
    written = spark.read.option("header", "true").csv(out)
    assert written.count() == read_table(spark, data_dir("sf0.001"), "period_summaries").count()
    assert written.columns[:3] == ["book_id", "period", "month"]


def test_drivers_report_run_builds_tables_and_reports_all_sixteen(spark, scratch_dir):
    from ledgerloom.operators.current import latest_drivers
    from ledgerloom.plans.drivers_run import drivers_report_run
    from ledgerloom.plans.report_pack import REPORTS

    d = data_dir("sf0.001")
    t = {n: read_table(spark, d, n) for n in ("period_drivers", "posting_rules", "ledger_accounts", "books")}
    manifest = {r.report: r.n_rows for r in drivers_report_run(
        spark, t["period_drivers"], t["posting_rules"], t["ledger_accounts"], t["books"], scratch_dir).collect()}
    assert sorted(manifest) == sorted(REPORTS)
    months = latest_drivers(t["period_drivers"]).count()
    for name in ("monthly_pnl", "profit_margin", "cumulative_profit", "period_growth", "rank_periods"):
        assert manifest[name] == months, name
    counts = {r.table_name: r.n_rows for r in spark.read.parquet(f"{scratch_dir}/row_counts").collect()}
    assert counts == {"transactions": months * t["posting_rules"].count(), "monthly_summary": months,
                      "accounts": t["ledger_accounts"].count()}
    assert all(os.path.isdir(f"{scratch_dir}/reports/{n}") for n in REPORTS)


def test_posting_to_an_unknown_account_fails(spark):
    d = data_dir("sf0.001")
    drivers, rules, chart = (read_table(spark, d, n) for n in ("period_drivers", "posting_rules", "ledger_accounts"))
    with pytest.raises(Exception, match="posting rule account not in chart: 4001"):
        ledger_from_drivers(drivers, rules, chart.filter("account_code <> '4001'")).collect()
