"""Workbooks of many sheets, their rows rendered apart and joined into one file.

A part of a sheet is rendered and compressed in a task of its own.  Compressed
parts that end on a whole byte can be put behind one another, so joining a
workbook only copies bytes; its size in memory is that of the finished file.
"""

from __future__ import annotations

import datetime as dt
import io
import sys
import zipfile
import zlib
from decimal import Decimal
from xml.sax.saxutils import escape, quoteattr

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.sinks.workbook import MAX_DATA_ROWS

# Functions of this module run in Python workers; ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_TEXT = 32_767
_UNWRITABLE = "[\\x00-\\x08\\x0b\\x0c\\x0e-\\x1f\\uFFFE\\uFFFF]"
_KEPT = {"\r": "&#13;"}  # as such it would be read as a line feed
_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_PACKAGE = "http://schemas.openxmlformats.org/package/2006"
_OFFICE = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_TYPE = "application/vnd.openxmlformats-officedocument.spreadsheetml"
# Style 1 shows a number of days as a date.
_STYLES = (f'{_DECLARATION}<styleSheet xmlns="{_MAIN}"><fonts count="1"><font/></fonts><fills count="2"><fill>'
           '<patternFill patternType="none"/></fill><fill><patternFill patternType="gray125"/></fill></fills>'
           '<borders count="1"><border/></borders><cellStyleXfs count="1"><xf/></cellStyleXfs><cellXfs count="2"><xf/>'
           '<xf numFmtId="14" applyNumberFormat="1"/></cellXfs></styleSheet>')


def writable(text: Column) -> Column:
    """``text`` without characters that a workbook can't hold, cut to what a cell can."""
    return F.substring(F.regexp_replace(text, _UNWRITABLE, ""), 1, MAX_TEXT)


def _cell(value) -> str:
    if value is None or value is pd.NaT or value != value:
        return "<c/>"
    if isinstance(value, dt.date):
        return f'<c s="1"><v>{(value - dt.date(1899, 12, 30)).days}</v></c>'
    if isinstance(value, Decimal):
        return f"<c><v>{value}</v></c>"
    return f'<c t="inlineStr"><is><t xml:space="preserve">{escape(str(value), _KEPT)}</t></is></c>'


def _rows(rows) -> str:
    return "".join(f"<row>{''.join(map(_cell, row))}</row>" for row in rows)


def _squeezed(text: str, last: bool = False) -> tuple[bytes, int, int]:
    """(compressed bytes that others can follow, checksum, length)."""
    data, squeeze = text.encode("utf-8", "replace"), zlib.compressobj(6, zlib.DEFLATED, -15)
    packed = squeeze.compress(data) + squeeze.flush(zlib.Z_FINISH if last else zlib.Z_FULL_FLUSH)
    return packed, zlib.crc32(data), len(data)


def _add_joined(book: zipfile.ZipFile, name: str, parts: list[tuple[bytes, int, int]]) -> None:
    """Write a file of the workbook from parts that are compressed already."""
    entry = zipfile.ZipInfo(name, date_time=(1980, 1, 1, 0, 0, 0))
    entry.compress_type, entry.header_offset = zipfile.ZIP_DEFLATED, book.fp.tell()
    for packed, checksum, length in parts:
        # The checksum of two texts in a row, from their own ones and the second's length.
        blank = bytes(length)
        entry.CRC = zlib.crc32(blank, getattr(entry, "CRC", 0)) ^ zlib.crc32(blank) ^ checksum
        entry.file_size += length
        entry.compress_size += len(packed)
    book.fp.write(entry.FileHeader())
    for packed, *_ in parts:
        book.fp.write(packed)
    book.filelist.append(entry)
    book.NameToInfo[name] = entry
    book.start_dir = book.fp.tell()


def joined_workbook(headers: list[str], sheets: dict[str, list[tuple[bytes, int, int]]]) -> bytes:
    """An .xlsx file with a sheet for each name, made of the header row and the sheet's rendered parts."""
    numbers = range(1, len(sheets) + 1)
    top = _squeezed(f'{_DECLARATION}<worksheet xmlns="{_MAIN}"><sheetData>{_rows([headers])}')
    end = _squeezed("</sheetData></worksheet>", last=True)
    types = "".join(f'<Override PartName="/xl/worksheets/sheet{i}.xml" ContentType="{_TYPE}.worksheet+xml"/>' for i in numbers)
    names = "".join(f'<sheet name={quoteattr(name)} sheetId="{i}" r:id="rId{i}"/>' for i, name in zip(numbers, sheets))
    links = "".join(f'<Relationship Id="rId{i}" Type="{_OFFICE}/worksheet" Target="worksheets/sheet{i}.xml"/>' for i in numbers)
    texts = {
        "[Content_Types].xml": f'<Types xmlns="{_PACKAGE}/content-types"><Default Extension="rels" '
        f'ContentType="application/vnd.openxmlformats-package.relationships+xml"/><Override PartName="/xl/workbook.xml" '
        f'ContentType="{_TYPE}.sheet.main+xml"/><Override PartName="/xl/styles.xml" ContentType="{_TYPE}.styles+xml"/>{types}</Types>',
        "_rels/.rels": f'<Relationships xmlns="{_PACKAGE}/relationships"><Relationship Id="rId1" '
        f'Type="{_OFFICE}/officeDocument" Target="xl/workbook.xml"/></Relationships>',
        "xl/workbook.xml": f'<workbook xmlns="{_MAIN}" xmlns:r="{_OFFICE}"><sheets>{names}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{_PACKAGE}/relationships">{links}<Relationship '
        f'Id="rId{len(sheets) + 1}" Type="{_OFFICE}/styles" Target="styles.xml"/></Relationships>',
    }
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as book:
        for name, text in texts.items():
            _add_joined(book, name, [_squeezed(_DECLARATION + text, last=True)])
        _add_joined(book, "xl/styles.xml", [_squeezed(_STYLES, last=True)])
        for i, parts in zip(numbers, sheets.values()):
            _add_joined(book, f"xl/worksheets/sheet{i}.xml", [top, *parts, end])
    return out.getvalue()


def sheet_workbooks(rows: DataFrame, key: str, sheet: str, row_no: str, columns: list[str],
                    max_rows: int = MAX_DATA_ROWS + 1, part_rows: int = 20_000) -> DataFrame:
    """One workbook for each ``key``, with a sheet for each of its ``sheet`` values: (key, n_rows, n_sheets, xlsx).

    ``row_no`` numbers the rows of a sheet from 1.  A sheet has at most
    ``max_rows`` rows, its header included; the rest goes on in sheets named
    '<sheet> (2)', '<sheet> (3)' and so on.  Dates and decimals keep their
    kinds, all else is text, and nulls are empty cells.
    """
    kind = rows.schema[key].dataType.simpleString()
    at, room = F.col(row_no) - 1, max_rows - 1
    placed = rows.select(F.col(key).alias("key"), F.col(sheet).cast("string").alias("sheet"), F.col(sheet).alias("place"),
                         F.floor(at / room).cast("int").alias("go_on"), F.floor(at % room / part_rows).cast("int").alias("part"),
                         F.col(row_no).alias("row_no"), *[F.col(c).alias(f"c{i}") for i, c in enumerate(columns)])
    place = placed.schema["place"].dataType.simpleString()
    made = f"key {kind}, sheet string, place {place}, go_on int, part int, n_rows bigint, data binary, crc bigint, size bigint"

    def render(pdf: pd.DataFrame) -> pd.DataFrame:
        first = pdf.iloc[0]
        cells = pdf.sort_values("row_no")[[f"c{i}" for i in range(len(columns))]].astype(object)
        data, crc, size = _squeezed(_rows(cells.itertuples(index=False, name=None)))
        return pd.DataFrame({**{c: [first[c]] for c in ("key", "sheet", "place", "go_on", "part")}, "n_rows": [len(pdf)],
                             "data": [data], "crc": [crc], "size": [size]})

    def join(pdf: pd.DataFrame) -> pd.DataFrame:
        sheets: dict[str, list] = {}
        for r in pdf.sort_values(["place", "go_on", "part"]).itertuples():
            name = f"{r.sheet} ({r.go_on + 1})" if r.go_on else r.sheet
            sheets.setdefault(name, []).append((r.data, r.crc, r.size))
        return pd.DataFrame({key: [pdf["key"].iloc[0]], "n_rows": [pdf["n_rows"].sum()], "n_sheets": [len(sheets)],
                             "xlsx": [joined_workbook(columns, sheets)]})

    parts = placed.groupBy("key", "sheet", "place", "go_on", "part").applyInPandas(render, made)
    return parts.groupBy("key").applyInPandas(join, f"{key} {kind}, n_rows bigint, n_sheets int, xlsx binary")
