"""Whole ledgers as workbooks: every current line on its year's sheet, in order, with its kind of cell."""

from __future__ import annotations

import datetime as dt
import io
import xml.etree.ElementTree as ET
import zipfile
from decimal import Decimal

from pyspark.sql import functions as F

from compare import data_dir
from ledgerloom.operators.current import current_lines
from ledgerloom.plans.ledger_workbooks import COLUMNS, export_ledger_workbooks
from ledgerloom.plans.report_export import numbered
from ledgerloom.sources.tables import read_table

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
LINK = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"


def opened(data: bytes) -> dict[str, list[list]]:
    """The sheets of a workbook by name, read as a spreadsheet program would."""
    book = zipfile.ZipFile(io.BytesIO(data))
    assert book.testzip() is None
    targets = {r.get("Id"): r.get("Target") for r in ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))}
    for part in ET.fromstring(book.read("[Content_Types].xml")):
        assert part.get("PartName") is None or part.get("PartName")[1:] in book.namelist()
    sheets = {}
    for sheet in ET.fromstring(book.read("xl/workbook.xml")).iter(f"{MAIN}sheet"):
        rows = []
        for row in ET.fromstring(book.read(f"xl/{targets[sheet.get(LINK)]}")).iter(f"{MAIN}row"):
            rows.append([])
            for cell in row:
                number, text = cell.find(f"{MAIN}v"), cell.find(f"{MAIN}is/{MAIN}t")
                value = None if number is None and text is None else (text.text or "") if number is None else Decimal(number.text)
                rows[-1].append(dt.date(1899, 12, 30) + dt.timedelta(int(value)) if cell.get("s") == "1" else value)
        sheets[sheet.get("name")] = rows
    return sheets


def test_every_line_stands_on_its_sheet(spark, scratch_dir):
    lines = current_lines(read_table(spark, data_dir("odd"), "journal_lines")).filter("book_id in (1, 2, 3)")
    lines = lines.withColumn("description", F.when(F.col("txn_id") % 7 == 0, F.concat(F.lit("a\x01<&\ufffe>\r\n"), F.repeat(F.lit("é"), 40000)))
                             .otherwise(F.col("description")))
    expected = {}
    for r in sorted(lines.collect(), key=lambda r: (r.book_id, r.year, r.txn_date, r.txn_id)):
        values = [r[c] if c in ("txn_date", "debit", "credit") or r[c] is None else str(r[c]) for c in COLUMNS]
        text = values[COLUMNS.index("description")]
        if text is not None:
            values[COLUMNS.index("description")] = text.replace("\x01", "").replace("\ufffe", "")[:32767]
        expected.setdefault(r.book_id, {}).setdefault(str(r.year), []).append(values)
    result = export_ledger_workbooks(lines, scratch_dir, max_rows=41).collect()
    assert {r.book_id for r in result} == expected.keys()
    for r in result:
        wanted = {}
        for year, rows in expected[r.book_id].items():
            for i in range(0, len(rows), 40):
                wanted[f"{year} ({i // 40 + 1})" if i else year] = [COLUMNS, *rows[i:i + 40]]
        sheets = opened(bytes(r.xlsx))
        assert list(sheets) == list(wanted) and len(sheets) == r.n_sheets
        assert sheets == wanted and r.n_rows == sum(len(s) - 1 for s in sheets.values())
        with open(f"{scratch_dir}/workbooks/{r.book_id}.xlsx", "rb") as f:
            assert f.read() == bytes(r.xlsx)


def test_no_lines(spark, scratch_dir):
    lines = read_table(spark, data_dir("odd"), "journal_lines").limit(0)
    assert export_ledger_workbooks(lines, scratch_dir).count() == 0


def test_numbering_moves_rows_once(spark, scratch_dir):
    """Rows are put in order by one shuffle; numbering them takes no other."""
    rows = spark.range(5000).select((F.col("id") % 3).alias("book_id"), (-F.col("id")).alias("at"))
    found = numbered(rows, ["at"], f"{scratch_dir}/ranges")
    assert {(r.book_id, r.row_no) for r in found.collect()} == {(b, i + 1) for b in range(3) for i in range(5000 // 3 + (b < 2))}
    in_order = found.orderBy("book_id", "row_no").collect()
    assert in_order == sorted(in_order, key=lambda r: (r.book_id, r.at))
    wide = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in wide and "row_number" not in wide
