"""Reference SQL (DuckDB) for driver reduction, accruals and posting."""

from ledgerloom.functions.sqltext import money

_LATEST = """
latest AS (
  SELECT * EXCLUDE (_pick) FROM (
    SELECT *, row_number() OVER (PARTITION BY book_id, period ORDER BY loaded_at DESC) AS _pick
    FROM period_drivers) WHERE _pick = 1)"""

_ACCRUED = f"""
accrued AS (
  SELECT book_id, period,
         COALESCE(sales, 0) AS sales, COALESCE(service, 0) AS service, COALESCE(cogs, 0) AS cogs,
         COALESCE(salaries, 0) AS salaries, COALESCE(rent, 0) AS rent, COALESCE(marketing, 0) AS marketing,
         COALESCE(depreciation, 0) AS depreciation, COALESCE(interest, 0) AS interest, COALESCE(misc, 0) AS misc,
         {money('ROUND(0.15 * (COALESCE(sales, 0) + COALESCE(service, 0)), 2)')} AS tax,
         {money('ROUND(0.30 * COALESCE(sales, 0), 2)')} AS receivable,
         {money('ROUND(0.40 * COALESCE(cogs, 0), 2)')} AS payable
  FROM latest)"""

DRIVERS_LATEST = f"WITH {_LATEST} SELECT * FROM latest"

DRIVER_ACCRUALS = f"""WITH {_LATEST}, {_ACCRUED}
SELECT book_id, period, {money('sales')} AS sales, {money('service')} AS service, {money('cogs')} AS cogs,
       tax, receivable, payable FROM accrued"""

POSTED_JOURNAL = f"""WITH {_LATEST}, {_ACCRUED},
long AS (UNPIVOT accrued ON sales, service, cogs, salaries, rent, marketing, depreciation, interest, misc,
         tax, receivable, payable INTO NAME driver VALUE amount)
SELECT l.book_id, l.period, r.rule_no, CAST(l.period + r.day_offset AS DATE) AS txn_date,
       strftime(l.period, '%B') AS month, CAST(year(l.period) AS INTEGER) AS year, r.account_code, r.txn_type,
       {money("CASE WHEN r.txn_type = 'Debit' THEN l.amount ELSE 0 END")} AS debit,
       {money("CASE WHEN r.txn_type = 'Debit' THEN 0 ELSE l.amount END")} AS credit,
       r.description, r.voucher_type
FROM long l JOIN posting_rules r ON r.driver = l.driver"""
