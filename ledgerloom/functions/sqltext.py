"""Building blocks for the reference SQL that tests run in DuckDB over the same tables.

Each report module has a sibling ``*_sql`` module whose constants state, in
plain SQL, what the report returns.  Tests run both and compare.  The blocks
below keep the money arithmetic exact in that SQL: ratios are computed in
integer cents and rounded half away from zero, as the Spark side does.
"""

from __future__ import annotations


def _sign(x: str) -> str:
    return f"(CASE WHEN {x} < 0 THEN -1 WHEN {x} > 0 THEN 1 ELSE 0 END)"


def ratio(a: str, b: str, places: int = 2, percent: bool = False) -> str:
    """SQL for a / b rounded half away from zero to ``places``; NULL when b is 0 or NULL."""
    m = 10 ** places * (100 if percent else 1)
    ac = f"CAST(ROUND(({a}) * 100, 0) AS HUGEINT)"
    bc = f"CAST(ROUND(({b}) * 100, 0) AS HUGEINT)"
    q = f"({_sign(ac)} * {_sign(bc)} * ((2 * abs({ac}) * {m} + abs({bc})) // nullif(2 * abs({bc}), 0)))"
    unit = "1" if places == 0 else "0." + "0" * (places - 1) + "1"
    return f"CAST(CAST({q} AS DECIMAL(38,0)) * CAST({unit} AS DECIMAL(18,{places})) AS DECIMAL(18,{places}))"


def money(x: str) -> str:
    return f"CAST({x} AS DECIMAL(18,2))"


def period(month: str = "month", year: str = "year") -> str:
    """First day of the month named by a full English month name and a year."""
    return f"CAST(strptime({month} || ' ' || CAST({year} AS VARCHAR), '%B %Y') AS DATE)"


CURRENT_LINES = """
current_lines AS (
  SELECT * EXCLUDE (_pick) FROM (
    SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY revision DESC) AS _pick
    FROM journal_lines) WHERE _pick = 1
)"""

ZERO_LINES = """
zero_lines AS (
  SELECT * REPLACE (COALESCE(debit, 0)::DECIMAL(18,2) AS debit, COALESCE(credit, 0)::DECIMAL(18,2) AS credit)
  FROM current_lines
)"""
