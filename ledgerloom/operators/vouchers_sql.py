"""Reference SQL (DuckDB) for the voucher reports, the consolidation and the closing entries."""

from ledgerloom.functions.sqltext import CURRENT_LINES, ZERO_LINES, money, period


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


_ENTRIES = f"""
raw_entries AS (SELECT DISTINCT ON (entry_id) * FROM voucher_entries),
stripped AS (
  SELECT * REPLACE ({_strip('voucher_no')} AS voucher_no, {_strip('account_code')} AS account_code,
                    COALESCE(debit, 0) AS debit, COALESCE(credit, 0) AS credit), {_strip('voucher_date')} AS d
  FROM raw_entries),
entries AS (
  SELECT *, CAST(CASE
    WHEN regexp_full_match(d, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN try_strptime(d, '%Y-%m-%d')
    WHEN regexp_full_match(d, '[0-9]{{8}}') THEN try_strptime(d, '%Y%m%d')
    WHEN regexp_full_match(d, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try_strptime(d, '%d/%m/%Y')
    ELSE COALESCE(try_strptime(replace(d, '-', ' '), '%d %b %Y'), try_strptime(replace(d, '-', ' '), '%d %B %Y'))
    END AS DATE) AS txn_date
  FROM stripped)"""

VOUCHER_BALANCE_CHECK = f"""WITH {_ENTRIES}
SELECT book_id, voucher_no, COUNT(*) AS n_entries, {money('SUM(debit)')} AS total_debit,
       {money('SUM(credit)')} AS total_credit, {money('SUM(debit) - SUM(credit)')} AS difference,
       SUM(debit) = SUM(credit) AS is_balanced
FROM entries GROUP BY book_id, voucher_no"""

_ACCEPTED = f"""{_ENTRIES},
sound AS (
  SELECT e.book_id, e.voucher_no FROM entries e LEFT JOIN ledger_accounts a USING (account_code)
  GROUP BY ALL HAVING SUM(debit) = SUM(credit) AND COUNT(txn_date) = COUNT(*) AND MIN(txn_date) = MAX(txn_date)
                      AND COUNT(a.account_name) = COUNT(*)),
accepted AS (
  SELECT e.entry_id, e.book_id, e.voucher_no, e.voucher_type, e.txn_date,
         CAST(date_trunc('month', e.txn_date) AS DATE) AS period, e.account_code, a.account_name, e.debit, e.credit
  FROM entries e JOIN sound USING (book_id, voucher_no) JOIN ledger_accounts a USING (account_code))"""

VOUCHER_EXPORT_LOAD = f"WITH {_ACCEPTED} SELECT * FROM accepted"

CASH_FLOW_STATEMENT = f"""WITH {_ACCEPTED}
SELECT e.book_id, e.period, e.account_code, a.account_name, a.account_type, a.category,
       {money('SUM(e.credit)')} AS cash_in, {money('SUM(e.debit)')} AS cash_out,
       {money('SUM(e.credit) - SUM(e.debit)')} AS net_cash
FROM accepted e JOIN ledger_accounts a USING (account_code)
WHERE e.account_code <> '1001'
  AND (e.book_id, e.voucher_no) IN (SELECT (book_id, voucher_no) FROM accepted WHERE account_code = '1001')
GROUP BY ALL"""

DOUBLE_ENTERED_VOUCHERS = f"""WITH {_ENTRIES},
v AS (
  SELECT book_id, voucher_no, MIN(txn_date) AS txn_date, COUNT(*) AS n_entries, {money('SUM(debit)')} AS total_debit,
         list_sort(list((account_code, debit, credit))) AS legs
  FROM entries GROUP BY book_id, voucher_no
  HAVING COUNT(txn_date) = COUNT(*) AND MIN(txn_date) = MAX(txn_date))
SELECT b.book_id, b.voucher_no, b.txn_date, b.n_entries, b.total_debit,
       arg_max(a.voucher_no, (a.txn_date, a.voucher_no)), MAX(a.txn_date)
FROM v b JOIN v a ON a.book_id = b.book_id AND a.legs = b.legs
  AND (a.txn_date < b.txn_date OR (a.txn_date = b.txn_date AND a.voucher_no < b.voucher_no))
  AND b.txn_date - a.txn_date <= 7
GROUP BY b.book_id, b.voucher_no, b.txn_date, b.n_entries, b.total_debit"""

GROUP_CONSOLIDATION = f"""WITH {CURRENT_LINES}, {ZERO_LINES},
s AS (
  SELECT l.book_id, {period('l.month', 'l.year')} AS period, l.account_code, SUM(l.debit) AS d, SUM(l.credit) AS c
  FROM zero_lines l JOIN ledger_accounts USING (account_code) GROUP BY ALL),
r AS (
  SELECT s.*, CASE WHEN b.currency = 'INR' THEN 1 ELSE
    (SELECT arg_max(f.rate, (f.period, f.published_at, f.rate_id)) FROM fx_rates f
     WHERE f.currency = b.currency AND f.period <= s.period) END AS rate
  FROM s JOIN books b USING (book_id))
SELECT r.period, r.account_code, a.account_name, a.account_type, a.category, COUNT(*) AS n_books,
       {money('SUM(ROUND(d * rate, 2))')} AS total_debit, {money('SUM(ROUND(c * rate, 2))')} AS total_credit,
       {money('SUM(ROUND(c * rate, 2)) - SUM(ROUND(d * rate, 2))')} AS net_amount
FROM r JOIN ledger_accounts a USING (account_code) WHERE rate IS NOT NULL GROUP BY ALL"""

YEAR_END_CLOSE = f"""WITH {CURRENT_LINES}, {ZERO_LINES},
l AS (
  SELECT z.book_id, {period('z.month', 'z.year')} AS period, z.account_code, a.account_name, a.account_type,
         z.debit - z.credit AS net, b.fy_start_month AS m
  FROM zero_lines z JOIN ledger_accounts a USING (account_code) JOIN books b USING (book_id)),
y AS (SELECT *, CAST(year(period - to_months(CAST(m - 1 AS INTEGER))) AS INTEGER) AS fiscal_year FROM l),
e AS (
  SELECT book_id, fiscal_year, last_day(make_date(fiscal_year, m, 1) + INTERVAL 11 MONTH) AS entry_date, account_code,
         account_name, SUM(net) AS net
  FROM y WHERE account_type IN ('Income', 'Expense') GROUP BY ALL
  HAVING SUM(net) <> 0 AND entry_date <= (SELECT last_day(MAX(period)) FROM l)),
t AS (
  SELECT * FROM e UNION ALL
  SELECT book_id, fiscal_year, entry_date, '3002', (SELECT account_name FROM ledger_accounts WHERE account_code = '3002'),
         -SUM(net) FROM e GROUP BY ALL HAVING SUM(net) <> 0)
SELECT book_id, fiscal_year, entry_date, account_code, account_name, {money('greatest(-net, 0)')} AS debit,
       {money('greatest(net, 0)')} AS credit FROM t"""
