"""Reference SQL (DuckDB) for the loads: the current ledger conformed to the chart, its roll-up, and
the ledger posted from drivers."""

from ledgerloom.functions.sqltext import CURRENT_LINES, money, period
from ledgerloom.operators.posting_sql import POSTED_JOURNAL

LEDGER_LOAD = f"""WITH {CURRENT_LINES}
SELECT l.txn_id, l.book_id, {period('l.month', 'l.year')} AS period, l.txn_date, l.month, l.year,
       a.account_code, a.account_name,
       CASE lower(regexp_replace(l.txn_type, '^\\s+|\\s+$', '', 'g')) WHEN 'debit' THEN 'Debit'
            WHEN 'credit' THEN 'Credit' ELSE l.txn_type END AS txn_type,
       {money('COALESCE(l.debit, 0)')} AS debit, {money('COALESCE(l.credit, 0)')} AS credit,
       l.description, l.voucher_type, l.posted_at
FROM current_lines l JOIN ledger_accounts a ON a.account_code = regexp_replace(l.account_code, '^\\s+|\\s+$', '', 'g')"""

LEDGER_FROM_DRIVERS = f"""
WITH p AS ({POSTED_JOURNAL})
SELECT p.book_id, row_number() OVER (PARTITION BY p.book_id ORDER BY p.period, p.rule_no) AS txn_id, p.period,
       p.txn_date, p.month, p.year, p.account_code, a.account_name, p.txn_type, p.debit, p.credit, p.description,
       p.voucher_type
FROM p LEFT JOIN ledger_accounts a ON a.account_code = p.account_code"""

LEDGER_ROLLUP = f"""WITH {CURRENT_LINES}, valued AS (
  SELECT *, {period('month', 'year')} AS period,
         CASE WHEN debit > 0 THEN debit WHEN credit > 0 THEN credit END AS value FROM current_lines)
SELECT book_id, period, account_code, account_name, txn_type, voucher_type, count(*) AS n_lines,
       {money('sum(COALESCE(debit, 0))')} AS total_debit, {money('sum(COALESCE(credit, 0))')} AS total_credit,
       count(*) FILTER (debit > 0) AS n_debits, {money('COALESCE(sum(debit) FILTER (debit > 0), 0)')} AS positive_debit,
       count(*) FILTER (credit > 0) AS n_credits,
       {money('COALESCE(sum(credit) FILTER (credit > 0), 0)')} AS positive_credit,
       count(value) AS n_valued, {money('COALESCE(sum(value), 0)')} AS total_value
FROM valued GROUP BY ALL"""
