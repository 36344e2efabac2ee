"""Export each book's whole current ledger as one workbook with a sheet for each accounting year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.plans.report_export import numbered
from ledgerloom.sinks.sheets import sheet_workbooks, writable
from ledgerloom.sinks.tables import materialize, write_table
from ledgerloom.sinks.workbook import MAX_DATA_ROWS, save_workbooks

COLUMNS = ["txn_id", "txn_date", "month", "account_code", "account_name", "txn_type", "debit", "credit", "description",
           "voucher_no", "voucher_type"]


def export_ledger_workbooks(lines: DataFrame, out_dir: str, max_rows: int = MAX_DATA_ROWS + 1) -> DataFrame:
    """Write the workbooks of current ``lines`` as a table and as one .xlsx file per book; return the table.

    Lines stand by date, then line id.  ``max_rows`` is the most rows of a
    sheet, its header included; see ``sinks.sheets`` for what doesn't fit.
    """
    texts = {c: writable(F.col(c).cast("string")) for c in COLUMNS if c not in ("txn_date", "debit", "credit")}
    rows = numbered(lines.select("book_id", "year", *COLUMNS), ["txn_date", "txn_id"], f"{out_dir}/_ranges",
                    within=("book_id", "year"))
    books = sheet_workbooks(rows.withColumns(texts), "book_id", "year", "row_no", COLUMNS, max_rows)
    books = materialize(books, f"{out_dir}/ledger_workbooks")
    write_table(save_workbooks(books, "book_id", f"{out_dir}/workbooks"), f"{out_dir}/manifest")
    return books
