"""Dates of books that write the day first, the month first, or too little to tell."""

from __future__ import annotations

import datetime as dt

from ledgerloom.plans.mixed_dates import load_mixed_dates


def test_each_book_tells_its_own_order(spark, scratch_dir):
    texts = {
        1: ["04/09/2023", "25/09/2023", "31/12/2023", "09/25/2023", "31/02/2023", " 1/2/2023 "],
        2: ["04/09/2023", "09/25/2023", None, "", "2023-04-09"],
        3: ["04/09/2023", "05/05/2023"],  # both orders fit
        4: ["no date"],
    }
    rows = [(book * 100 + i, book, text, "x") for book, book_texts in texts.items() for i, text in enumerate(book_texts)]
    df = spark.createDataFrame(rows + rows[:3], "entry_id long, book_id long, date_text string, date_order string")
    got = {r.entry_id: (r.date_order, r.txn_date) for r in load_mixed_dates(df, scratch_dir).collect()}
    day, month, unknown = "day first", "month first", ("undecided", None)
    assert got == {
        100: (day, dt.date(2023, 9, 4)), 101: (day, dt.date(2023, 9, 25)), 102: (day, dt.date(2023, 12, 31)),
        103: (day, None), 104: (day, None), 105: (day, dt.date(2023, 2, 1)),
        200: (month, dt.date(2023, 4, 9)), 201: (month, dt.date(2023, 9, 25)), 202: (month, None), 203: (month, None),
        204: (month, None), 300: unknown, 301: unknown, 400: unknown}
    undecided = spark.read.parquet(f"{scratch_dir}/undecided").collect()
    assert {(r.book_id, r.n_day_first, r.n_month_first) for r in undecided} == {(3, 2, 2), (4, 0, 0)}
    reasons = {r.entry_id: r.reason for r in spark.read.parquet(f"{scratch_dir}/without_date").collect()}
    assert reasons.keys() == {k for k, v in got.items() if v[1] is None}
    assert reasons[103] == "no such day in the book's order" and reasons[202] == reasons[203] == "no date text"
    assert reasons[300] == "order of the book's dates unknown"


def test_no_entries(spark, scratch_dir):
    df = spark.createDataFrame([], "entry_id long, book_id long, date_text string")
    assert load_mixed_dates(df, scratch_dir).count() == 0
