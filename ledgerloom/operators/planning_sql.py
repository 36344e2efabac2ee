"""Reference SQL (DuckDB) for plan against actuals."""

from ledgerloom.functions.sqltext import CURRENT_LINES, money, period, ratio
from ledgerloom.operators.posting_sql import POSTED_JOURNAL

BUDGET_VS_ACTUAL = f"""
WITH {CURRENT_LINES},
sides AS (SELECT account_code, arg_min(txn_type, rule_no) AS side FROM posting_rules GROUP BY ALL),
p AS (SELECT book_id, period, account_code,
             SUM(CASE WHEN side = 'Debit' THEN debit - credit ELSE credit - debit END) AS planned
      FROM ({POSTED_JOURNAL}) JOIN sides USING (account_code) GROUP BY ALL),
a AS (SELECT book_id, {period()} AS period, account_code,
             SUM((CASE WHEN side = 'Debit' THEN 1 ELSE -1 END) * (COALESCE(debit, 0) - COALESCE(credit, 0))) AS actual
      FROM current_lines JOIN sides USING (account_code) GROUP BY ALL),
j AS (SELECT COALESCE(p.book_id, a.book_id) AS book_id, COALESCE(p.period, a.period) AS period,
             COALESCE(p.account_code, a.account_code) AS account_code,
             {money('COALESCE(p.planned, 0)')} AS planned, {money('COALESCE(a.actual, 0)')} AS actual
      FROM p FULL OUTER JOIN a ON p.book_id = a.book_id AND p.period = a.period AND p.account_code = a.account_code)
SELECT *, {money('actual - planned')} AS variance, {ratio('actual - planned', 'planned', percent=True)} AS variance_pct
FROM j"""
