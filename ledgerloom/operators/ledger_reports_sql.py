"""Reference SQL (DuckDB) for the journal reports, over journal_lines, ledger_accounts,
period_summaries and books."""

from ledgerloom.functions.sqltext import CURRENT_LINES, ZERO_LINES, money, period, ratio

_W = f"WITH {CURRENT_LINES}, {ZERO_LINES}"

_TOTALS = f"""
totals AS (
  SELECT book_id, {period()} AS period, COUNT(*) AS n_lines,
         {money('SUM(debit)')} AS total_debit, {money('SUM(credit)')} AS total_credit
  FROM zero_lines GROUP BY ALL)"""

PERIOD_TOTALS = f"""{_W}, {_TOTALS}
SELECT *, {money('total_credit - total_debit')} AS net FROM totals"""

_BALANCES = f"""
balances AS (
  SELECT t.book_id, t.period, strftime(t.period, '%B') AS month, CAST(year(t.period) AS INTEGER) AS year,
         t.total_debit, t.total_credit, {money('t.total_credit - t.total_debit')} AS net_profit_loss,
         {money('COALESCE(b.opening_balance, 500000.00) + SUM(t.total_credit - t.total_debit) OVER (PARTITION BY t.book_id ORDER BY t.period ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)')} AS closing_balance
  FROM totals t LEFT JOIN books b USING (book_id))"""

PERIOD_BALANCES = f"""{_W}, {_TOTALS}, {_BALANCES}
SELECT * FROM balances"""

LEDGER_MONTHLY_PNL = f"""{_W}, {_TOTALS}, {_BALANCES}
SELECT book_id, period, month, year, total_credit AS total_revenue, total_debit AS total_expenses,
       net_profit_loss AS net_profit, closing_balance,
       CASE WHEN net_profit_loss >= 0 THEN 'Profitable' ELSE 'Loss' END AS month_status
FROM balances"""

TRIAL_BALANCE = f"""{_W}, {_TOTALS}
SELECT book_id, period, total_debit, total_credit, {money('total_debit - total_credit')} AS difference,
       abs(total_debit - total_credit) <= 0.01 AS is_balanced
FROM totals"""

ACCOUNT_TYPE_BREAKDOWN = f"""{_W}
SELECT l.book_id, a.account_type, a.category, COUNT(DISTINCT l.account_code) AS accounts,
       {money('SUM(l.debit)')} AS total_debit, {money('SUM(l.credit)')} AS total_credit,
       {money('SUM(l.credit) - SUM(l.debit)')} AS net_amount
FROM zero_lines l JOIN ledger_accounts a ON l.account_code = a.account_code
GROUP BY ALL"""

TOP_EXPENSE_ACCOUNTS = f"""{_W},
g AS (
  SELECT l.book_id, l.account_name, a.category, SUM(l.debit) AS total, COUNT(*) AS n
  FROM current_lines l JOIN ledger_accounts a ON l.account_code = a.account_code
  WHERE a.account_type = 'Expense' AND l.debit > 0 GROUP BY ALL)
SELECT book_id, account_name, category, {money('total')} AS total_expense,
       {ratio('total', 'SUM(total) OVER (PARTITION BY book_id)', percent=True)} AS pct_of_total_expense,
       {ratio('total', 'n')} AS avg_monthly_expense
FROM g"""

REVENUE_SOURCES = f"""{_W},
g AS (
  SELECT l.book_id, l.account_name, SUM(l.credit) AS total, COUNT(*) AS n,
         MIN(l.month) AS lo, MAX(l.month) AS hi,
         MIN({period('l.month', 'l.year')}) AS first_period, MAX({period('l.month', 'l.year')}) AS last_period
  FROM current_lines l JOIN ledger_accounts a ON l.account_code = a.account_code
  WHERE a.account_type = 'Income' AND l.credit > 0 GROUP BY ALL)
SELECT book_id, account_name, {money('total')} AS total_revenue,
       {ratio('total', 'SUM(total) OVER (PARTITION BY book_id)', percent=True)} AS revenue_share_pct,
       {ratio('total', 'n')} AS avg_monthly_revenue,
       lo || ' → ' || hi AS active_period, first_period, last_period
FROM g"""

_VALUE = "CASE WHEN debit > 0 THEN debit WHEN credit > 0 THEN credit END"

VOUCHER_ANALYSIS = f"""{_W},
g AS (
  SELECT book_id, voucher_type, COUNT(*) AS transaction_count, {money('SUM(debit)')} AS total_debit,
         {money('SUM(credit)')} AS total_credit, SUM({_VALUE}) AS vs, COUNT({_VALUE}) AS vn
  FROM zero_lines GROUP BY ALL)
SELECT book_id, voucher_type, transaction_count, total_debit, total_credit,
       {ratio('vs', 'vn')} AS avg_txn_value,
       {ratio('transaction_count', 'SUM(transaction_count) OVER (PARTITION BY book_id)', percent=True)} AS pct_of_transactions
FROM g"""

VOUCHER_MIX_BY_MONTH = f"""{_W},
g AS (
  SELECT book_id, {period()} AS period, voucher_type, COUNT(*) AS transaction_count,
         {money('SUM(debit)')} AS total_debit, {money('SUM(credit)')} AS total_credit,
         SUM({_VALUE}) AS vs, COUNT({_VALUE}) AS vn
  FROM zero_lines GROUP BY ALL)
SELECT book_id, period, voucher_type, transaction_count, total_debit, total_credit,
       {ratio('vs', 'vn')} AS avg_txn_value,
       {ratio('transaction_count', 'SUM(transaction_count) OVER (PARTITION BY book_id, period)', percent=True)} AS pct_of_transactions
FROM g"""


def _named_sum(amount: str, name: str) -> str:
    return money(f"COALESCE(SUM(CASE WHEN account_name = '{name}' THEN {amount} END), 0)")


EXPENSE_PIVOT = f"""{_W}
SELECT book_id, {period()} AS period, strftime({period()}, '%B') AS month,
       {_named_sum('debit', 'Salaries & Wages')} AS salaries,
       {_named_sum('debit', 'Cost of Goods Sold')} AS cogs,
       {_named_sum('debit', 'Marketing & Advertising')} AS marketing,
       {_named_sum('debit', 'Rent & Utilities')} AS rent,
       {_named_sum('debit', 'Interest Expense')} AS interest,
       {_named_sum('debit', 'Depreciation')} AS depreciation
FROM zero_lines WHERE txn_type = 'Debit' GROUP BY book_id, period"""

WORKING_CAPITAL = f"""{_W},
g AS (
  SELECT book_id, {period()} AS period, {_named_sum('debit', 'Accounts Receivable')} AS ar_balance,
         {_named_sum('credit', 'Accounts Payable')} AS ap_balance
  FROM zero_lines GROUP BY book_id, period)
SELECT book_id, period, strftime(period, '%B') AS month, ar_balance, ap_balance,
       {money('ar_balance - ap_balance')} AS net_working_capital
FROM g"""

TAX_PROVISION = f"""{_W},
g AS (
  SELECT book_id, {period()} AS period,
         {money("COALESCE(SUM(CASE WHEN account_name IN ('Sales Revenue', 'Service Revenue') THEN credit END), 0)")} AS total_revenue,
         {_named_sum('credit', 'Tax Payable')} AS tax_provision
  FROM zero_lines GROUP BY book_id, period)
SELECT book_id, period, strftime(period, '%B') AS month, total_revenue, tax_provision,
       {ratio('tax_provision', 'total_revenue', percent=True)} AS effective_tax_rate_pct,
       {money('total_revenue - tax_provision')} AS net_after_tax
FROM g"""

_GROUP_MEANS = """
s AS (
  SELECT book_id, account_name, txn_type,
         SUM(debit) FILTER (WHERE debit > 0) AS ds, COUNT(*) FILTER (WHERE debit > 0) AS dn,
         SUM(credit) FILTER (WHERE credit > 0) AS cs, COUNT(*) FILTER (WHERE credit > 0) AS cn
  FROM current_lines GROUP BY ALL),
f AS (
  SELECT l.*, s.ds, s.dn, s.cs, s.cn,
         COALESCE(s.dn > 0 AND l.debit * s.dn > 2 * s.ds, false) AS hd,
         COALESCE(s.cn > 0 AND l.credit * s.cn > 2 * s.cs, false) AS hc
  FROM current_lines l JOIN s USING (book_id, account_name, txn_type))"""

LEDGER_ANOMALIES = f"""WITH {CURRENT_LINES}, {_GROUP_MEANS}
SELECT txn_id, book_id, txn_date, month, account_name, txn_type, debit, credit,
       {ratio('ds', 'dn')} AS avg_debit, {ratio('cs', 'cn')} AS avg_credit,
       CASE WHEN hd THEN 'HIGH DEBIT ANOMALY' ELSE 'HIGH CREDIT ANOMALY' END AS anomaly_flag
FROM f WHERE hd OR hc"""

ANOMALY_RATE_BY_BOOK = f"""WITH {CURRENT_LINES}, {_GROUP_MEANS},
g AS (SELECT book_id, COUNT(*) AS n_lines, COUNT(*) FILTER (WHERE hd) AS n_debit_flags,
             COUNT(*) FILTER (WHERE hc AND NOT hd) AS n_credit_flags FROM f GROUP BY book_id)
SELECT *, {ratio('n_debit_flags + n_credit_flags', 'n_lines', percent=True)} AS anomaly_rate_pct FROM g"""

TOP_DEBIT_ANOMALIES = f"""WITH {CURRENT_LINES},
s AS (SELECT book_id, account_name, SUM(debit) FILTER (WHERE debit > 0) AS ds,
             COUNT(*) FILTER (WHERE debit > 0) AS dn FROM current_lines GROUP BY ALL),
c AS (SELECT l.*, s.ds, s.dn,
             row_number() OVER (PARTITION BY l.book_id ORDER BY l.debit DESC, l.txn_date, l.txn_id) AS r
      FROM current_lines l JOIN s USING (book_id, account_name)
      WHERE s.dn > 0 AND l.debit * s.dn > 1.5 * s.ds)
SELECT txn_id, book_id, txn_date, month, account_name, debit, {ratio('ds', 'dn')} AS avg_debit,
       CAST(r AS INTEGER) AS debit_rank, 'HIGH DEBIT' AS flag
FROM c WHERE r <= 10"""

BALANCE_SHEET = f"""{_W},
g AS (
  SELECT l.book_id, a.account_type, a.category, l.account_name, {money('SUM(l.debit) - SUM(l.credit)')} AS net_balance
  FROM zero_lines l JOIN ledger_accounts a ON l.account_code = a.account_code
  WHERE a.account_type IN ('Asset', 'Liability', 'Equity') GROUP BY ALL)
SELECT *, CASE WHEN net_balance > 0 THEN 'Debit Balance' ELSE 'Credit Balance' END AS balance_nature FROM g"""

ACCOUNT_BALANCES_BY_PERIOD = f"""{_W},
g AS (
  SELECT l.book_id, l.account_code, {period('l.month', 'l.year')} AS period, a.account_type,
         {money('SUM(l.debit)')} AS period_debit, {money('SUM(l.credit)')} AS period_credit
  FROM zero_lines l JOIN ledger_accounts a ON l.account_code = a.account_code GROUP BY ALL)
SELECT *, {money('SUM(period_debit - period_credit) OVER (PARTITION BY book_id, account_code ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)')} AS balance
FROM g"""

ACCOUNT_STATEMENT = f"""{_W},
g AS (
  SELECT l.book_id, l.account_code, a.account_name, a.account_type, l.year,
         SUM(l.debit) AS d, SUM(l.credit) AS c
  FROM zero_lines l JOIN ledger_accounts a ON l.account_code = a.account_code GROUP BY ALL)
SELECT book_id, account_code, account_name, account_type, year,
       {money('COALESCE(SUM(d - c) OVER (PARTITION BY book_id, account_code ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)')} AS opening_balance,
       {money('d')} AS year_debit, {money('c')} AS year_credit,
       {money('SUM(d - c) OVER (PARTITION BY book_id, account_code ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)')} AS closing_balance
FROM g"""

EXPENSE_MIX_BY_BOOK_YEAR = f"""{_W},
g AS (
  SELECT l.book_id, l.year, a.category, SUM(l.debit) AS e, COUNT(*) AS n_lines
  FROM current_lines l JOIN ledger_accounts a ON l.account_code = a.account_code
  WHERE a.account_type = 'Expense' AND l.debit > 0 GROUP BY ALL)
SELECT book_id, year, category, {money('e')} AS expense, n_lines,
       {ratio('e', 'SUM(e) OVER (PARTITION BY book_id, year)', percent=True)} AS share_pct
FROM g"""


def _scorecard(keys: str) -> str:
    return f"""{_W},
s AS (
  SELECT {keys}, SUM(total_credit) AS rev, SUM(total_debit) AS exp, SUM(net_profit_loss) AS prof,
         COUNT(*) AS n, MAX(net_profit_loss) AS best, MIN(net_profit_loss) AS worst,
         MAX(closing_balance) AS year_end, arg_max(closing_balance, {period()}) AS last_close
  FROM period_summaries GROUP BY {keys}),
l AS (
  SELECT {keys},
         SUM(CASE WHEN a.account_type = 'Asset' THEN debit - credit END) AS assets,
         SUM(CASE WHEN a.account_type = 'Liability' THEN credit - debit END) AS liabilities
  FROM zero_lines z JOIN ledger_accounts a ON z.account_code = a.account_code GROUP BY {keys})
SELECT {keys}, {money('rev')} AS annual_revenue, {money('exp')} AS annual_expenses, {money('prof')} AS annual_profit,
       {ratio('prof', 'rev', percent=True)} AS net_profit_margin_pct, {ratio('prof', 'n')} AS avg_monthly_profit,
       best AS best_month_profit, worst AS worst_month_profit, year_end AS year_end_balance,
       last_close AS last_closing_balance, {money('assets')} AS total_assets, {money('liabilities')} AS total_liabilities,
       {ratio('assets', 'liabilities')} AS debt_to_asset_ratio, {ratio('liabilities', 'assets')} AS liabilities_to_assets,
       CASE WHEN prof > 0 THEN 'PROFITABLE YEAR' ELSE 'LOSS YEAR' END AS year_status
FROM s LEFT JOIN l USING ({keys})"""


HEALTH_SCORECARD = _scorecard("book_id")
YEARLY_SCORECARDS = _scorecard("book_id, year")
