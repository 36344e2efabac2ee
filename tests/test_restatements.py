"""The log of restated months equals a comparison of full balances after every posting month."""

from __future__ import annotations

from collections import Counter

import pytest

from compare import assert_same_rows, data_dir, rows_of
from ledgerloom import jobs
from ledgerloom.operators.current import current_lines
from ledgerloom.operators.ledger_reports import DEFAULT_OPENING, period_balances
from ledgerloom.plans.restatements import ledger_after, load_months
from ledgerloom.sources.tables import read_table


def full_comparison(journal, openings):
    """Every balance after every month, each worked out from all rows so far."""
    from decimal import Decimal

    months = {m: i for i, m in enumerate(["January", "February", "March", "April", "May", "June", "July", "August",
                                          "September", "October", "November", "December"], 1)}
    rows = sorted(journal.collect(), key=lambda r: r.posted_at)
    lines, before, log = {}, {}, Counter()
    for batch in sorted({r.posted_at.date().replace(day=1) for r in rows}):
        for r in rows:
            if r.posted_at.date().replace(day=1) == batch and (r.txn_id not in lines or r.revision > lines[r.txn_id].revision):
                lines[r.txn_id] = r
        totals = {}
        for r in lines.values():
            t = totals.setdefault((r.book_id, batch.replace(year=r.year, month=months[r.month])), [Decimal(0), Decimal(0)])
            t[0] += r.debit or 0
            t[1] += r.credit or 0
        now, closing = {}, {}
        for book, period in sorted(totals):
            debit, credit = totals[book, period]
            closing[book] = closing.get(book, openings.get(book) or Decimal(DEFAULT_OPENING)) + credit - debit
            now[book, period] = (debit, credit, closing[book])
        for key in now.keys() | before.keys():
            if now.get(key) != before.get(key):
                log[(batch, *key, *now.get(key, (None,) * 3), before.get(key, (None,) * 3)[2])] += 1
        before = now
    return Counter({tuple(v.normalize() if isinstance(v, Decimal) else v for v in row): n for row, n in log.items()})


@pytest.fixture(scope="module")
def tables(spark):
    journal = read_table(spark, data_dir("odd"), "journal_lines").filter("book_id % 4 = 1")
    books = read_table(spark, data_dir("odd"), "books").dropDuplicates(["book_id"])
    return journal, books, full_comparison(journal, {r.book_id: r.opening_balance for r in books.collect()})


def test_log_matches_a_full_comparison(spark, tables, scratch_dir):
    journal, books, expected = tables
    assert_same_rows(rows_of(load_months(journal, books, scratch_dir)), expected)
    current = ledger_after(spark, scratch_dir)
    assert_same_rows(rows_of(current.select(journal.columns)), rows_of(current_lines(journal)))


def test_loads_one_after_another_log_the_same(spark, tables, scratch_dir):
    journal, books, expected = tables
    log = Counter()
    for before in ("2021-07-01", "2021-08-01", "2023-01-01", "2023-01-01", "2030-01-01"):  # one of them twice
        log += rows_of(load_months(journal.filter(f"posted_at < '{before}'"), books, scratch_dir))
        state = current_lines(journal.filter(f"posted_at < '{before}'"))
        number = ["2021-07-01", "2021-08-01", "2023-01-01", "2030-01-01"].index(before) + (before == "2030-01-01")
        kept = spark.read.parquet(f"{scratch_dir}/balances/load={number}")
        balances = period_balances(state, books).select("book_id", "period", "total_debit", "total_credit", "closing_balance")
        assert_same_rows(rows_of(kept.select(balances.columns)), rows_of(balances))
    assert_same_rows(log, expected)
    then = ledger_after(spark, scratch_dir, "2021-07-01")
    assert_same_rows(rows_of(then.select(journal.columns)), rows_of(current_lines(journal.filter("posted_at < '2021-08-01'"))))


def test_last_row_of_each_period_is_its_balance(spark):
    log, final = jobs.ledger_restatements(spark, data_dir("sf0.001")), {}
    for r in sorted(log.collect(), key=lambda r: r.batch):
        final[r.book_id, r.period] = (r.total_debit, r.total_credit, r.closing_balance)
    assert {k: v for k, v in final.items() if v[0] is not None} == {
        (r.book_id, r.period): (r.total_debit, r.total_credit, r.closing_balance)
        for r in jobs.period_balances(spark, data_dir("sf0.001")).collect()}
