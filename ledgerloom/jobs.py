"""Ready-to-run jobs: each reads the ledger tables under ``tables_dir`` and returns a result.

Every function has the signature ``(spark, tables_dir) -> DataFrame`` and is
lazy: nothing runs until the caller writes, counts or collects the result.
Jobs that read raw journal lines first reduce them to the current ledger (per
line id the highest revision, copies once).  Jobs that publish tables or
files write them under a fresh folder of the session's checkpoint directory
and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import audit, consolidation, ledger_reports as lr, planning, posting, sampling, statements
from ledgerloom.operators import vouchers
from ledgerloom.operators import summary_reports as sr
from ledgerloom.operators.current import current_lines, latest_drivers
from ledgerloom.plans import drivers_run, exports, restatements, statement_folder, voucher_load, year_close
from ledgerloom.plans import ledger_load as plan_ledger_load
from ledgerloom.plans import report_export as plan_report_export
from ledgerloom.plans import report_pack as plan_report_pack
from ledgerloom.plans import rollup as plan_rollup
from ledgerloom.plans.ledger_workbooks import export_ledger_workbooks
from ledgerloom.sinks.tables import materialize, write_table
from ledgerloom.sinks.workspace import run_dir
from ledgerloom.sources.tables import read_table, read_tables


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_lines(_t(spark, tables_dir, "journal_lines"))


def _written_lines(spark: SparkSession, tables_dir: str, job: str) -> DataFrame:
    """Current lines written once, for reports that read them more than once."""
    return materialize(_lines(spark, tables_dir).select(*plan_report_pack.LINE_COLUMNS),
                       f"{run_dir(spark, job)}/current_lines")


def _summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _t(spark, tables_dir, "period_summaries")


# Reports over the stored monthly summary.

def monthly_pnl(spark, tables_dir):
    return sr.monthly_pnl(_summary(spark, tables_dir))


def profit_margin(spark, tables_dir):
    return sr.profit_margin(_summary(spark, tables_dir))


def cumulative_profit(spark, tables_dir):
    return sr.cumulative_profit(_summary(spark, tables_dir))


def period_growth(spark, tables_dir):
    return sr.period_growth(_summary(spark, tables_dir))


def rank_periods(spark, tables_dir):
    return sr.rank_periods(_summary(spark, tables_dir))


def quarterly_performance(spark, tables_dir):
    return sr.quarterly_performance(_summary(spark, tables_dir))


def quarter_year_rollup(spark, tables_dir):
    return sr.quarter_year_rollup(_summary(spark, tables_dir))


def consolidated_monthly_pnl(spark, tables_dir):
    return sr.consolidated_monthly_pnl(_summary(spark, tables_dir))


def consolidated_pnl_by_currency(spark, tables_dir):
    return sr.consolidated_pnl_by_currency(_summary(spark, tables_dir), _t(spark, tables_dir, "books"))


def book_profit_ranking(spark, tables_dir):
    return sr.book_profit_ranking(_summary(spark, tables_dir))


def fiscal_year_summary(spark, tables_dir):
    return sr.fiscal_year_summary(_summary(spark, tables_dir), _t(spark, tables_dir, "books"))


def period_gaps(spark, tables_dir):
    return sr.period_gaps(_summary(spark, tables_dir))


def summary_roll_forward_check(spark, tables_dir):
    return sr.summary_roll_forward_check(_summary(spark, tables_dir), _t(spark, tables_dir, "books"))


def health_scorecard(spark, tables_dir):
    return lr.health_scorecard(_summary(spark, tables_dir), _lines(spark, tables_dir),
                               _t(spark, tables_dir, "ledger_accounts"))


def yearly_scorecards(spark, tables_dir):
    return lr.yearly_scorecards(_summary(spark, tables_dir), _lines(spark, tables_dir),
                                _t(spark, tables_dir, "ledger_accounts"))


# Reports over the current journal.

def period_totals(spark, tables_dir):
    return lr.period_totals(_lines(spark, tables_dir))


def period_balances(spark, tables_dir):
    return lr.period_balances(_lines(spark, tables_dir), _t(spark, tables_dir, "books"))


def ledger_monthly_pnl(spark, tables_dir):
    return lr.ledger_monthly_pnl(_lines(spark, tables_dir), _t(spark, tables_dir, "books"))


def trial_balance(spark, tables_dir):
    return lr.trial_balance(_lines(spark, tables_dir))


def account_type_breakdown(spark, tables_dir):
    return lr.account_type_breakdown(_lines(spark, tables_dir), _t(spark, tables_dir, "ledger_accounts"))


def top_expense_accounts(spark, tables_dir):
    return lr.top_expense_accounts(_lines(spark, tables_dir), _t(spark, tables_dir, "ledger_accounts"))


def revenue_sources(spark, tables_dir):
    return lr.revenue_sources(_lines(spark, tables_dir), _t(spark, tables_dir, "ledger_accounts"))


def voucher_analysis(spark, tables_dir):
    return lr.voucher_analysis(_lines(spark, tables_dir))


def voucher_mix_by_month(spark, tables_dir):
    return lr.voucher_mix_by_month(_lines(spark, tables_dir))


def expense_pivot(spark, tables_dir):
    return lr.expense_pivot(_lines(spark, tables_dir))


def working_capital(spark, tables_dir):
    return lr.working_capital(_lines(spark, tables_dir))


def tax_provision(spark, tables_dir):
    return lr.tax_provision(_lines(spark, tables_dir))


def ledger_anomalies(spark, tables_dir):
    return lr.ledger_anomalies(_written_lines(spark, tables_dir, "ledger_anomalies"))


def anomaly_rate_by_book(spark, tables_dir):
    return lr.anomaly_rate_by_book(_written_lines(spark, tables_dir, "anomaly_rate_by_book"))


def top_debit_anomalies(spark, tables_dir):
    return lr.top_debit_anomalies(_written_lines(spark, tables_dir, "top_debit_anomalies"))


def balance_sheet(spark, tables_dir):
    return lr.balance_sheet(_lines(spark, tables_dir), _t(spark, tables_dir, "ledger_accounts"))


def account_balances_by_period(spark, tables_dir):
    return lr.account_balances_by_period(_lines(spark, tables_dir), _t(spark, tables_dir, "ledger_accounts"))


def account_statement(spark, tables_dir):
    return lr.account_statement(_lines(spark, tables_dir), _t(spark, tables_dir, "ledger_accounts"))


def expense_mix_by_book_year(spark, tables_dir):
    return lr.expense_mix_by_book_year(_lines(spark, tables_dir), _t(spark, tables_dir, "ledger_accounts"))


# Audits.

def constraint_violations(spark, tables_dir):
    t = read_tables(spark, tables_dir, "ledger_accounts", "books", "journal_lines", "period_summaries")
    return audit.constraint_violations(t["ledger_accounts"], t["books"], t["journal_lines"],
                                       t["period_summaries"])


def table_row_counts(spark, tables_dir):
    return audit.table_row_counts(read_tables(
        spark, tables_dir, "ledger_accounts", "posting_rules", "books", "journal_lines", "period_drivers",
        "period_summaries", "statement_files"))


def summary_ledger_tie_out(spark, tables_dir):
    return audit.summary_ledger_tie_out(_summary(spark, tables_dir), lr.period_totals(_lines(spark, tables_dir)))


def reconcile_balances(spark, tables_dir):
    summary = _summary(spark, tables_dir)
    check = sr.summary_roll_forward_check(summary, _t(spark, tables_dir, "books"))
    tie = audit.summary_ledger_tie_out(summary, lr.period_totals(_lines(spark, tables_dir)))
    return audit.reconcile_balances(check, tie)


def unknown_account_lines(spark, tables_dir):
    return audit.unknown_account_lines(_lines(spark, tables_dir), _t(spark, tables_dir, "ledger_accounts"))


def account_name_drift(spark, tables_dir):
    return audit.account_name_drift(_lines(spark, tables_dir), _t(spark, tables_dir, "ledger_accounts"))


def journal_with_accounts(spark, tables_dir):
    return audit.journal_with_accounts(_lines(spark, tables_dir), _t(spark, tables_dir, "ledger_accounts"))


def duplicate_lines(spark, tables_dir):
    return audit.duplicate_lines(_t(spark, tables_dir, "journal_lines"))


def revision_history(spark, tables_dir):
    return audit.revision_history(_t(spark, tables_dir, "journal_lines"))


def late_postings(spark, tables_dir):
    return audit.late_postings(_lines(spark, tables_dir))


def conform_journal(spark, tables_dir):
    return audit.conform_journal(_t(spark, tables_dir, "journal_lines"))


def driver_revision_changes(spark, tables_dir):
    return audit.driver_revision_changes(_t(spark, tables_dir, "period_drivers"))


# Drivers and posting.

def drivers_latest(spark, tables_dir):
    return latest_drivers(_t(spark, tables_dir, "period_drivers"))


def driver_accruals(spark, tables_dir):
    return posting.driver_accruals(_t(spark, tables_dir, "period_drivers"))


def posted_journal(spark, tables_dir):
    return posting.post_journal(_t(spark, tables_dir, "period_drivers"), _t(spark, tables_dir, "posting_rules"))


def budget_vs_actual(spark, tables_dir):
    return planning.budget_vs_actual(_t(spark, tables_dir, "period_drivers"), _t(spark, tables_dir, "posting_rules"),
                                     _lines(spark, tables_dir))


def profit_forecast(spark, tables_dir):
    return planning.profit_forecast(_summary(spark, tables_dir))


# Double-entry vouchers.

def voucher_balance_check(spark, tables_dir):
    out = run_dir(spark, "voucher_balance_check")
    checked = materialize(vouchers.voucher_balances(_t(spark, tables_dir, "voucher_entries")), f"{out}/vouchers")
    write_table(checked.filter(~F.col("is_balanced")), f"{out}/unbalanced")
    return checked


def voucher_export_load(spark, tables_dir):
    return voucher_load.load_vouchers(_t(spark, tables_dir, "voucher_entries"),
                                      _t(spark, tables_dir, "ledger_accounts"), run_dir(spark, "voucher_export_load"))


def cash_flow_statement(spark, tables_dir):
    chart = _t(spark, tables_dir, "ledger_accounts")
    return vouchers.cash_flow(vouchers.accepted_entries(
        vouchers.checked_entries(_t(spark, tables_dir, "voucher_entries"), chart)), chart)


def double_entered_vouchers(spark, tables_dir):
    return vouchers.double_entered(_t(spark, tables_dir, "voucher_entries"))


# Groups of books.

def group_consolidation(spark, tables_dir):
    t = read_tables(spark, tables_dir, "ledger_accounts", "books", "fx_rates")
    out = run_dir(spark, "group_consolidation")
    rated = materialize(consolidation.rated_balances(_lines(spark, tables_dir), t["ledger_accounts"], t["books"],
                                                     t["fx_rates"]), f"{out}/book_balances")
    write_table(consolidation.left_out(rated), f"{out}/left_out")
    return consolidation.consolidated(rated, t["ledger_accounts"])


def year_end_close(spark, tables_dir):
    return year_close.close_years(_lines(spark, tables_dir), _t(spark, tables_dir, "ledger_accounts"),
                                  _t(spark, tables_dir, "books"), run_dir(spark, "year_end_close"))


# Sketches and sampling.

def approx_distinct_vouchers(spark, tables_dir):
    return sampling.approx_distinct_vouchers(_lines(spark, tables_dir))


def approx_amount_quantiles(spark, tables_dir):
    return sampling.approx_amount_quantiles(_lines(spark, tables_dir), _t(spark, tables_dir, "ledger_accounts"))


def audit_sample(spark, tables_dir):
    return sampling.audit_sample(_lines(spark, tables_dir), k=25, seed=42)


# XML statements.

def _files(spark, tables_dir):
    return _t(spark, tables_dir, "statement_files")


def statement_envelopes(spark, tables_dir):
    return statements.envelope_counts(_files(spark, tables_dir))


def statement_rows(spark, tables_dir):
    return statements.statement_rows(_files(spark, tables_dir))


def statement_totals(spark, tables_dir):
    return statements.statement_totals(statements.statement_rows(_files(spark, tables_dir)))


def standardized_statement_rows(spark, tables_dir):
    return statements.statement_rows(_files(spark, tables_dir), standardize=True)


def statement_roll_forward_check(spark, tables_dir):
    return statements.statement_roll_forward_check(statements.statement_rows(_files(spark, tables_dir)))


def statement_file_audit(spark, tables_dir):
    return statements.statement_file_audit(_files(spark, tables_dir))


def statement_summary_load(spark, tables_dir):
    out = run_dir(spark, "statement_summary_load")
    return materialize(statements.statement_summary(_files(spark, tables_dir)), f"{out}/statement_summary")


def statement_summary_tie_out(spark, tables_dir):
    files = _files(spark, tables_dir)
    return statements.statement_summary_tie_out(statements.statement_summary(files), files,
                                                _t(spark, tables_dir, "books"), _summary(spark, tables_dir))


def statement_workbooks(spark, tables_dir):
    return exports.export_statement_workbooks(spark, _files(spark, tables_dir), run_dir(spark, "statement_workbooks"))


def statement_folder_run(spark, folder):
    """Workbooks, summary table and reports from a folder tree of raw ``.xml`` files."""
    return statement_folder.convert_folder(spark, folder, run_dir(spark, "statement_folder_run"))


def book_workbooks(spark, tables_dir):
    return exports.export_book_workbooks(spark, _summary(spark, tables_dir), run_dir(spark, "book_workbooks"))


# Loads and multi-report runs.

def ledger_load(spark, tables_dir):
    return plan_ledger_load.load_ledger(spark, _t(spark, tables_dir, "journal_lines"),
                                        _t(spark, tables_dir, "ledger_accounts"), run_dir(spark, "ledger_load"))


def ledger_rollup(spark, tables_dir):
    out = run_dir(spark, "ledger_rollup")
    plan_rollup.merge_into_rollup(_t(spark, tables_dir, "journal_lines"), out, 0)
    return plan_rollup.publish_rollup(spark, _t(spark, tables_dir, "ledger_accounts"), out)


def ledger_restatements(spark, tables_dir):
    return restatements.load_months(_t(spark, tables_dir, "journal_lines"), _t(spark, tables_dir, "books"),
                                    run_dir(spark, "ledger_restatements"))


def ledger_workbooks(spark, tables_dir):
    return export_ledger_workbooks(_lines(spark, tables_dir), run_dir(spark, "ledger_workbooks"))


def report_pack(spark, tables_dir, names=None, fmt="parquet"):
    return plan_report_pack.run_report_pack(spark, _lines(spark, tables_dir), _summary(spark, tables_dir),
                                            _t(spark, tables_dir, "ledger_accounts"), run_dir(spark, "report_pack"),
                                            names, fmt)


def report_export(spark, tables_dir, names=None, fmt="csv"):
    return plan_report_export.export_reports(spark, _lines(spark, tables_dir), _summary(spark, tables_dir),
                                             _t(spark, tables_dir, "ledger_accounts"),
                                             run_dir(spark, "report_export"), names, fmt)


def ledger_from_drivers(spark, tables_dir):
    t = read_tables(spark, tables_dir, "period_drivers", "posting_rules", "ledger_accounts", "books")
    built = drivers_run.build_books(spark, t["period_drivers"], t["posting_rules"], t["ledger_accounts"],
                                    t["books"], run_dir(spark, "ledger_from_drivers"))
    return built["transactions"]


def drivers_report_run(spark, tables_dir):
    t = read_tables(spark, tables_dir, "period_drivers", "posting_rules", "ledger_accounts", "books")
    return drivers_run.drivers_report_run(spark, t["period_drivers"], t["posting_rules"], t["ledger_accounts"],
                                          t["books"], run_dir(spark, "drivers_report_run"))
