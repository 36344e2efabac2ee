"""Run a chosen set of the sixteen ledger reports and publish each as a dataset.

The lines are read once, for a roll-up of their counts and sums, and all
reports but one are answered from that roll-up or from the monthly summary.
Only the search for unusual lines needs the lines themselves.  What reports
share is written as a table, so a lost executor recomputes from there rather
than from the raw export.  Each report is written to its own folder (Parquet or
CSV), and a manifest of row counts is written beside them.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerloom.operators import ledger_reports as lr
from ledgerloom.operators import summary_reports as sr
from ledgerloom.operators.rollup import ROLLUP_REPORTS, health_scorecard, roll_up
from ledgerloom.sinks.tables import materialize, read_back, write_table

# The sixteen reports, in the order a pack runs them.  Each takes the current
# lines, their roll-up, the monthly summary and the chart of accounts.
REPORTS: dict[str, Callable[[DataFrame, DataFrame, DataFrame, DataFrame], DataFrame]] = {
    "monthly_pnl": lambda lines, rollup, summary, chart: sr.monthly_pnl(summary),
    "profit_margin": lambda lines, rollup, summary, chart: sr.profit_margin(summary),
    "account_type_breakdown": lambda lines, rollup, summary, chart: _rolled("account_type_breakdown", rollup, chart),
    "top_expense_accounts": lambda lines, rollup, summary, chart: _rolled("top_expense_accounts", rollup, chart),
    "revenue_sources": lambda lines, rollup, summary, chart: _rolled("revenue_sources", rollup, chart),
    "cumulative_profit": lambda lines, rollup, summary, chart: sr.cumulative_profit(summary),
    "period_growth": lambda lines, rollup, summary, chart: sr.period_growth(summary),
    "rank_periods": lambda lines, rollup, summary, chart: sr.rank_periods(summary),
    "voucher_analysis": lambda lines, rollup, summary, chart: _rolled("voucher_analysis", rollup, chart),
    "quarterly_performance": lambda lines, rollup, summary, chart: sr.quarterly_performance(summary),
    "expense_pivot": lambda lines, rollup, summary, chart: _rolled("expense_pivot", rollup, chart),
    "working_capital": lambda lines, rollup, summary, chart: _rolled("working_capital", rollup, chart),
    "ledger_anomalies": lambda lines, rollup, summary, chart: lr.ledger_anomalies(lines),
    "tax_provision": lambda lines, rollup, summary, chart: _rolled("tax_provision", rollup, chart),
    "balance_sheet": lambda lines, rollup, summary, chart: _rolled("balance_sheet", rollup, chart),
    "health_scorecard": lambda lines, rollup, summary, chart: health_scorecard(summary, rollup, chart),
}
# What reports read of a line, the report that reads lines, and those that read neither lines nor their roll-up.
LINE_COLUMNS = ("txn_id", "book_id", "txn_date", "month", "year", "account_code", "account_name", "txn_type", "debit",
                "credit", "voucher_type")
NEEDS_LINES = "ledger_anomalies"
SUMMARY_ONLY = {"monthly_pnl", "profit_margin", "cumulative_profit", "period_growth", "rank_periods",
                "quarterly_performance"}


def _rolled(name: str, rollup: DataFrame, chart: DataFrame) -> DataFrame:
    return ROLLUP_REPORTS[name](rollup, chart)


MANIFEST_SCHEMA = StructType([StructField("report", StringType(), False), StructField("n_rows", LongType(), False)])


def chosen_reports(names: list[str] | None) -> list[str]:
    """Validate and de-duplicate report names, keeping their order; None means all."""
    if names is None:
        return list(REPORTS)
    unknown = [n for n in names if n not in REPORTS]
    if unknown:
        raise ValueError(f"unknown report(s) {unknown}; choose from {list(REPORTS)}")
    return list(dict.fromkeys(names))


def shared_inputs(chosen: list[str], current: DataFrame, out_dir: str, is_written: bool = False) -> tuple:
    """(lines, roll-up) for the chosen reports, each written once if a report reads it."""
    lines = current.select(*LINE_COLUMNS)
    if NEEDS_LINES in chosen and not is_written:
        lines = materialize(lines, f"{out_dir}/_current_lines")
    rollup = roll_up(lines)
    if not {NEEDS_LINES, *SUMMARY_ONLY}.issuperset(chosen):
        rollup = materialize(rollup, f"{out_dir}/_rollup")
    return lines, rollup


def run_report_pack(spark: SparkSession, current: DataFrame, summary: DataFrame, chart: DataFrame,
                    out_dir: str, names: list[str] | None = None, fmt: str = "parquet",
                    parallelism: int = 4, is_written: bool = False) -> DataFrame:
    """Write each chosen report under ``out_dir/<report>`` and return the manifest.

    ``current`` must already be the current ledger (one row per line);
    ``is_written`` says that it is a written table, so that it need not be
    written again.  The manifest is also written to ``out_dir/_manifest``.
    """
    chosen = chosen_reports(names)
    lines, rollup = shared_inputs(chosen, current, out_dir, is_written)

    def publish(name: str) -> tuple[str, int]:
        path = f"{out_dir}/{name}"
        write_table(REPORTS[name](lines, rollup, summary, chart), path, fmt=fmt)
        return name, read_back(spark, path, fmt=fmt).count()

    # Reports are independent Spark jobs; submitting several at once keeps the
    # cluster busy while small reports finish.
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        counts = list(pool.map(publish, chosen))
    manifest = spark.createDataFrame(counts, MANIFEST_SCHEMA)
    write_table(manifest, f"{out_dir}/_manifest")
    return read_back(spark, f"{out_dir}/_manifest", schema=MANIFEST_SCHEMA)
