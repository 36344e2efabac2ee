"""Build each book's ledger and monthly summary from planning drivers, then report on them.

Posting (see ``operators.posting``) gives twelve lines per book and month;
the monthly summary rolls their totals forward from each book's opening
balance.  The ledger, summary and chart are written as tables and read back
before anything else uses them, so each is computed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import audit, ledger_reports as lr, posting
from ledgerloom.plans.report_pack import run_report_pack
from ledgerloom.sinks.tables import materialize, write_table


def build_books(spark: SparkSession, drivers: DataFrame, rules: DataFrame, accounts: DataFrame,
                books: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Write transactions, monthly_summary, accounts and their row counts under ``out_dir``."""
    ledger = materialize(posting.ledger_from_drivers(drivers, rules, accounts), f"{out_dir}/transactions")
    summary = materialize(lr.roll_forward(lr.period_totals(ledger), books), f"{out_dir}/monthly_summary")
    chart = materialize(accounts, f"{out_dir}/accounts")
    built = {"transactions": ledger, "monthly_summary": summary, "accounts": chart}
    write_table(audit.table_row_counts(built), f"{out_dir}/row_counts")
    return built


def drivers_report_run(spark: SparkSession, drivers: DataFrame, rules: DataFrame, accounts: DataFrame,
                       books: DataFrame, out_dir: str, names: list[str] | None = None) -> DataFrame:
    """Build the tables, run the reports over them and return the report manifest."""
    built = build_books(spark, drivers, rules, accounts, books, out_dir)
    lines = posting.ledger_as_journal(built["transactions"])
    return run_report_pack(spark, lines, built["monthly_summary"], built["accounts"], f"{out_dir}/reports", names,
                           is_written=True)
