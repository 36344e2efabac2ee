"""Export ledger reports as files whose rows stand in reading order.

Each report is cut into ranges of its reading order, so a large report is
sorted by many tasks.  A row's number within its book is its place in its
range plus the book's rows in the ranges before.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerloom.plans.report_pack import REPORTS, chosen_reports, shared_inputs
from ledgerloom.sinks.tables import materialize, read_back, write_table

# Reading order of each report within a book; "-" means descending.
READING_ORDER = {
    "monthly_pnl": ["period"],
    "profit_margin": ["period"],
    "account_type_breakdown": ["account_type", "-net_amount", "category"],
    "top_expense_accounts": ["-total_expense", "account_name", "category"],
    "revenue_sources": ["-total_revenue", "account_name"],
    "cumulative_profit": ["period"],
    "period_growth": ["period"],
    "rank_periods": ["profit_rank", "period"],
    "voucher_analysis": ["-transaction_count", "voucher_type"],
    "quarterly_performance": ["year", "quarter"],
    "expense_pivot": ["period"],
    "working_capital": ["period"],
    "ledger_anomalies": ["txn_date", "txn_id"],
    "tax_provision": ["period"],
    "balance_sheet": ["account_type", "category", "account_name"],
    "health_scorecard": [],
}


def numbered(report: DataFrame, order: list[str], work_dir: str, within: tuple[str, ...] = ("book_id",)) -> DataFrame:
    """Add ``row_no``, from 1 within each book (or each value of ``within``) in the given order."""
    by = [F.desc(c[1:]) if c.startswith("-") else F.asc(c) for c in order]
    ranged = (report.repartitionByRange(*within, *by).sortWithinPartitions(*within, *by)
              .withColumns({"_range": F.spark_partition_id(), "_place": F.monotonically_increasing_id()}))
    ranged = materialize(ranged, work_dir)
    before = Window.partitionBy(*within).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy(*within, "_range").agg(F.count(F.lit(1)).alias("_n"), F.min("_place").alias("_first")).select(
        *within, "_range", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    # Places are known already, so only the few offsets travel, not the rows.
    return ranged.join(F.broadcast(offsets), [*within, "_range"]).select(
        *report.columns, (F.col("_place") + F.col("_shift")).alias("row_no"))


def csv_line(df: DataFrame, columns: list[str]) -> Column:
    """The columns as one CSV line: texts quoted, null as nothing."""
    def field(name: str) -> Column:
        text = F.col(name).cast("string")
        if isinstance(df.schema[name].dataType, StringType):
            text = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.coalesce(text, F.lit(""))

    return F.concat_ws(",", *[field(c) for c in columns])


def export_reports(spark: SparkSession, current: DataFrame, summary: DataFrame, chart: DataFrame, out_dir: str,
                   names: list[str] | None = None, fmt: str = "csv", parallelism: int = 4) -> DataFrame:
    """Write each chosen report under ``out_dir/<report>``; return (report, book_id, row_no, line).

    Read in name order, a report's files give each book's rows in reading order.
    """
    chosen = chosen_reports(names)
    lines, rollup = shared_inputs(chosen, current, out_dir)

    def export(name: str) -> None:
        report = REPORTS[name](lines, rollup, summary, chart)
        rows = materialize(numbered(report, READING_ORDER[name], f"{out_dir}/_ranges/{name}"),
                           f"{out_dir}/_numbered/{name}")
        ordered = rows.repartitionByRange("book_id", "row_no").sortWithinPartitions("book_id", "row_no")
        write_table(ordered.select(*report.columns), f"{out_dir}/{name}", fmt=fmt)
        write_table(rows.select("book_id", "row_no", csv_line(rows, report.columns).alias("line")),
                    f"{out_dir}/_lines/report={name}")

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        list(pool.map(export, chosen))
    return read_back(spark, f"{out_dir}/_lines").select("report", "book_id", F.col("row_no").cast("long"), "line")
