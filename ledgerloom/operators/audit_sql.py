"""Reference SQL (DuckDB) for the audits, over the raw ledger tables."""

from ledgerloom.functions.sqltext import CURRENT_LINES, ZERO_LINES, money, period
from ledgerloom.operators.summary_reports_sql import SUMMARY_ROLL_FORWARD_CHECK

_W = f"WITH {CURRENT_LINES}, {ZERO_LINES}"

CONSTRAINT_VIOLATIONS = """
SELECT 'ledger_accounts' AS table_name, 'account_id_unique' AS rule,
       COUNT(*) - COUNT(DISTINCT account_id) AS n_violations FROM ledger_accounts
UNION ALL SELECT 'ledger_accounts', 'account_code_unique', COUNT(*) - COUNT(DISTINCT account_code) FROM ledger_accounts
UNION ALL SELECT 'ledger_accounts', 'not_null', COUNT(*) FILTER (WHERE account_id IS NULL OR account_code IS NULL
       OR account_name IS NULL OR account_type IS NULL OR category IS NULL) FROM ledger_accounts
UNION ALL SELECT 'books', 'book_id_unique', COUNT(*) - COUNT(DISTINCT book_id) FROM books
UNION ALL SELECT 'journal_lines', 'version_unique', COUNT(*) - COUNT(DISTINCT (txn_id, revision)) FROM journal_lines
UNION ALL SELECT 'journal_lines', 'not_null', COUNT(*) FILTER (WHERE txn_id IS NULL OR txn_date IS NULL
       OR month IS NULL OR year IS NULL OR account_code IS NULL OR account_name IS NULL OR txn_type IS NULL
       OR voucher_type IS NULL) FROM journal_lines
UNION ALL SELECT 'journal_lines', 'account_code_in_chart', COUNT(*) FROM journal_lines j
       WHERE NOT EXISTS (SELECT 1 FROM ledger_accounts a WHERE a.account_code = j.account_code)
UNION ALL SELECT 'journal_lines', 'book_in_books', COUNT(*) FROM journal_lines j
       WHERE NOT EXISTS (SELECT 1 FROM books b WHERE b.book_id = j.book_id)
UNION ALL SELECT 'journal_lines', 'amount_not_null', COUNT(*) FILTER (WHERE debit IS NULL OR credit IS NULL) FROM journal_lines
UNION ALL SELECT 'period_summaries', 'summary_id_unique', COUNT(*) - COUNT(DISTINCT summary_id) FROM period_summaries
UNION ALL SELECT 'period_summaries', 'book_month_unique', COUNT(*) - COUNT(DISTINCT (book_id, year, month)) FROM period_summaries
UNION ALL SELECT 'period_summaries', 'not_null', COUNT(*) FILTER (WHERE summary_id IS NULL OR book_id IS NULL
       OR month IS NULL OR year IS NULL OR total_debit IS NULL OR total_credit IS NULL OR closing_balance IS NULL
       OR net_profit_loss IS NULL OR exported_at IS NULL) FROM period_summaries"""

TABLE_ROW_COUNTS = """
SELECT 'ledger_accounts' AS table_name, COUNT(*) AS n_rows FROM ledger_accounts
UNION ALL SELECT 'posting_rules', COUNT(*) FROM posting_rules
UNION ALL SELECT 'books', COUNT(*) FROM books
UNION ALL SELECT 'journal_lines', COUNT(*) FROM journal_lines
UNION ALL SELECT 'period_drivers', COUNT(*) FROM period_drivers
UNION ALL SELECT 'period_summaries', COUNT(*) FROM period_summaries
UNION ALL SELECT 'statement_files', COUNT(*) FROM statement_files"""

SUMMARY_LEDGER_TIE_OUT = f"""{_W},
t AS (SELECT book_id, {period()} AS period, SUM(debit) AS d, SUM(credit) AS c FROM zero_lines GROUP BY ALL),
s AS (SELECT book_id, {period()} AS period, total_debit AS d, total_credit AS c FROM period_summaries)
SELECT COALESCE(s.book_id, t.book_id) AS book_id, COALESCE(s.period, t.period) AS period,
       {money('s.d - t.d')} AS debit_diff, {money('s.c - t.c')} AS credit_diff,
       CASE WHEN t.book_id IS NULL THEN 'only_summary' WHEN s.book_id IS NULL THEN 'only_ledger'
            WHEN abs(s.d - t.d) <= 0.01 AND abs(s.c - t.c) <= 0.01 THEN 'matched' ELSE 'different' END AS status
FROM s FULL OUTER JOIN t ON s.book_id = t.book_id AND s.period = t.period"""

UNKNOWN_ACCOUNT_LINES = f"""WITH {CURRENT_LINES}
SELECT l.txn_id, l.book_id, l.account_code, l.account_name, a.account_code AS stripped_match,
       CASE WHEN a.account_code IS NOT NULL THEN 'padded_code' ELSE 'unknown_code' END AS reason
FROM current_lines l LEFT JOIN ledger_accounts a ON a.account_code = regexp_replace(l.account_code, '^\\s+|\\s+$', '', 'g')
WHERE NOT EXISTS (SELECT 1 FROM ledger_accounts x WHERE x.account_code = l.account_code)"""

ACCOUNT_NAME_DRIFT = f"""WITH {CURRENT_LINES}
SELECT l.book_id, l.account_code, l.account_name AS stored_name, a.account_name AS chart_name, COUNT(*) AS n_lines,
       lower(regexp_replace(l.account_name, '^\\s+|\\s+$', '', 'g')) = lower(regexp_replace(a.account_name, '^\\s+|\\s+$', '', 'g')) AS case_or_space_only
FROM current_lines l JOIN ledger_accounts a ON l.account_code = a.account_code
WHERE l.account_name <> a.account_name GROUP BY ALL"""

JOURNAL_WITH_ACCOUNTS = f"""WITH {CURRENT_LINES}
SELECT l.txn_id, l.book_id, l.account_code, a.account_code AS chart_code, a.account_name AS chart_name,
       a.account_type, a.category,
       CASE WHEN a.account_code IS NOT NULL THEN l.account_name = a.account_name END AS name_matches
FROM current_lines l LEFT JOIN ledger_accounts a ON a.account_code = regexp_replace(l.account_code, '^\\s+|\\s+$', '', 'g')"""

DUPLICATE_LINES = """
SELECT txn_id, revision, MIN(book_id) AS book_id, COUNT(*) AS n_copies
FROM journal_lines GROUP BY txn_id, revision HAVING COUNT(*) > 1"""

REVISION_HISTORY = f"""
WITH v AS (SELECT DISTINCT txn_id, revision, book_id, posted_at,
                  {money('COALESCE(debit, 0) + COALESCE(credit, 0)')} AS amount FROM journal_lines),
g AS (SELECT txn_id, MIN(book_id) AS book_id, COUNT(DISTINCT revision) AS n_revisions,
             arg_min(posted_at, revision) AS first_posted_at, arg_max(posted_at, revision) AS last_posted_at,
             arg_min(amount, revision) AS original_amount, arg_max(amount, revision) AS current_amount
      FROM v GROUP BY txn_id HAVING COUNT(DISTINCT revision) > 1)
SELECT *, {money('current_amount - original_amount')} AS amount_change FROM g"""

LATE_POSTINGS = f"""WITH {CURRENT_LINES},
p AS (SELECT *, {period()} AS period FROM current_lines)
SELECT txn_id, book_id, period, posted_at,
       CAST(date_diff('day', last_day(period), CAST(posted_at AS DATE)) AS INTEGER) AS days_late
FROM p WHERE date_diff('day', last_day(period), CAST(posted_at AS DATE)) > 30"""

CONFORM_JOURNAL = """
SELECT book_id, row_number() OVER (PARTITION BY book_id ORDER BY posted_at, txn_id, revision) AS line_no,
       txn_id, revision, txn_date, month, year, account_code, account_name, txn_type, debit, credit,
       voucher_type, posted_at
FROM journal_lines"""

DRIVER_REVISION_CHANGES = f"""
WITH d AS (SELECT DISTINCT * FROM period_drivers),
g AS (SELECT book_id, period, COUNT(DISTINCT loaded_at) AS n_loads, MIN(loaded_at) AS first_loaded_at,
             MAX(loaded_at) AS last_loaded_at
      FROM d GROUP BY ALL HAVING COUNT(DISTINCT loaded_at) > 1)
SELECT g.*, f.sales AS first_sales, l.sales AS last_sales, {money('l.sales - f.sales')} AS sales_change
FROM g JOIN d f ON f.book_id = g.book_id AND f.period = g.period AND f.loaded_at = g.first_loaded_at
       JOIN d l ON l.book_id = g.book_id AND l.period = g.period AND l.loaded_at = g.last_loaded_at"""


def _reconcile() -> str:
    return f"""
WITH r AS ({SUMMARY_ROLL_FORWARD_CHECK}),
t AS ({SUMMARY_LEDGER_TIE_OUT})
SELECT r.book_id, r.period, r.balance_diff, t.debit_diff, t.credit_diff,
       abs(r.balance_diff) <= 0.01 AND COALESCE(abs(t.debit_diff) <= 0.01, false)
         AND COALESCE(abs(t.credit_diff) <= 0.01, false) AS is_reconciled
FROM r LEFT JOIN t ON r.book_id = t.book_id AND r.period = t.period"""


RECONCILE_BALANCES = _reconcile()
