"""ledgerloom: ledger analytics on Spark.

Reads ERP ledger exports (journal lines, monthly summaries, planning drivers and
XML monthly statements), cleanses them into typed tables, posts journal lines
from rules, rolls them up into monthly balances, audits the result and produces
the financial reports a finance team runs, for many sets of books and many
years at once.  Every operator is a function from DataFrames to a DataFrame, so
Catalyst plans each report as a whole.
"""

__version__ = "0.1.0"
