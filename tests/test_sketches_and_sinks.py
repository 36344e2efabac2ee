"""Approximate answers against exact ones, sampling laws, workbook and merge round trips, plan shape."""

from __future__ import annotations

import contextlib
import io
import os
import re
import zipfile
from decimal import Decimal

import duckdb
from compare import data_dir, duck, rows_of
from pyspark.sql import functions as F

from ledgerloom import jobs
from ledgerloom.functions.sqltext import CURRENT_LINES
from ledgerloom.operators import sampling
from ledgerloom.operators.current import current_lines
from ledgerloom.operators.rollup import roll_up
from ledgerloom.plans.report_pack import REPORTS, chosen_reports, run_report_pack
from ledgerloom.plans.upsert import merge_batch, read_ledger
from ledgerloom.sources.tables import read_table

SF = "sf0.01"


def test_distinct_voucher_estimate_within_five_percent(spark):
    d = data_dir(SF)
    got = {(r.book_id, r.year): (r.n_lines, r.est_vouchers) for r in jobs.approx_distinct_vouchers(spark, d).collect()}
    exact = duck(d).execute(f"WITH {CURRENT_LINES} SELECT book_id, year, COUNT(*), COUNT(DISTINCT voucher_no) "
                            "FROM current_lines GROUP BY ALL").fetchall()
    assert len(exact) == len(got)
    for book, year, n, nv in exact:
        n_got, est = got[(book, year)]
        assert n_got == n
        assert abs(est - nv) <= 0.05 * nv


def test_amount_quantiles_within_rank_error(spark):
    d = data_dir(SF)
    got = {(r.book_id, r.account_code, r.side): r for r in jobs.approx_amount_quantiles(spark, d).collect()}
    values = duck(d).execute(f"""WITH {CURRENT_LINES}
        SELECT book_id, l.account_code, 'debit', list(debit) FILTER (WHERE debit > 0) FROM current_lines l
          JOIN ledger_accounts a ON a.account_code = l.account_code GROUP BY ALL
        UNION ALL
        SELECT book_id, l.account_code, 'credit', list(credit) FILTER (WHERE credit > 0) FROM current_lines l
          JOIN ledger_accounts a ON a.account_code = l.account_code GROUP BY ALL""").fetchall()
    checked = 0
    for book, code, side, vals in values:
        vals = sorted(vals or [])
        if not vals:
            assert (book, code, side) not in got
            continue
        r = got[(book, code, side)]
        assert r.n_values == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vals
            share = sum(1 for x in vals if x <= v) / len(vals)
            exact_q = vals[max(0, -(-int(q * len(vals) * 1000) // 1000) - 1)]
            assert q - 0.01 <= share <= q + 0.01 or v == exact_q or abs(share - q) <= 1 / len(vals)
            checked += 1
    assert checked > 100


def test_audit_sample_counts_and_repeatability(spark):
    d = data_dir(SF)
    lines = current_lines(read_table(spark, d, "journal_lines"))
    a = sampling.audit_sample(lines, k=25, seed=7)
    b = sampling.audit_sample(lines, k=25, seed=7)
    c = sampling.audit_sample(lines, k=25, seed=8)
    per_book = {r.book_id: r["count"] for r in lines.groupBy("book_id").count().collect()}
    got = {r.book_id: r["count"] for r in a.groupBy("book_id").count().collect()}
    assert got == {k: min(25, v) for k, v in per_book.items()}
    assert rows_of(a) == rows_of(b)
    assert rows_of(a) != rows_of(c)
    assert a.select("txn_id").distinct().count() == a.count()
    assert a.join(lines.select("txn_id", "revision"), ["txn_id", "revision"], "left_anti").count() == 0


def test_audit_sample_is_uniform_over_a_book(spark):
    df = spark.range(40).select(F.col("id").alias("txn_id"), F.lit(0).alias("revision"), F.lit(1).cast("long")
                                .alias("book_id"), F.current_date().alias("txn_date"), F.lit("1001")
                                .alias("account_code"), F.lit("Cash").alias("account_name"),
                                F.lit(None).cast("decimal(18,2)").alias("debit"),
                                F.lit(None).cast("decimal(18,2)").alias("credit"), F.lit("V").alias("voucher_no"),
                                F.lit(None).cast("timestamp_ntz").alias("posted_at"))
    hits = [0] * 40
    for seed in range(200):
        for r in sampling.audit_sample(df, k=10, seed=seed).select("txn_id").collect():
            hits[r.txn_id] += 1
    # Each line is drawn with probability 1/4: 50 of 200 on average.
    assert all(25 <= h <= 75 for h in hits)


def test_merge_laws_rerun_and_any_split(spark, scratch_dir):
    d = data_dir("odd")
    journal = read_table(spark, d, "journal_lines")
    expected = rows_of(current_lines(journal))
    halves = journal.randomSplit([0.5, 0.5], seed=3)
    for i, part in enumerate(reversed(halves)):
        merge_batch(part, f"{scratch_dir}/a", i)
    merge_batch(halves[1], f"{scratch_dir}/a", 0)
    merge_batch(halves[0], f"{scratch_dir}/a", 2)
    assert rows_of(read_ledger(spark, f"{scratch_dir}/a")) == expected
    for i, part in enumerate(journal.randomSplit([0.2] * 5, seed=9)):
        merge_batch(part, f"{scratch_dir}/b", i)
    assert rows_of(read_ledger(spark, f"{scratch_dir}/b")) == expected


def test_report_pack_manifest_counts_each_report(spark, scratch_dir):
    d = data_dir("sf0.001")
    lines = current_lines(read_table(spark, d, "journal_lines"))
    summary, chart = read_table(spark, d, "period_summaries"), read_table(spark, d, "ledger_accounts")
    m = {r.report: r.n_rows for r in
         run_report_pack(spark, lines, summary, chart, scratch_dir, ["tax_provision", "monthly_pnl",
                                                                     "tax_provision"], fmt="csv").collect()}
    assert m == {"tax_provision": REPORTS["tax_provision"](lines, roll_up(lines), summary, chart).count(),
                 "monthly_pnl": summary.count()}
    assert os.path.isdir(f"{scratch_dir}/tax_provision")
    try:
        chosen_reports(["nope"])
        raise AssertionError("unknown report accepted")
    except ValueError:
        pass


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_plans_broadcast_the_chart_use_no_python_and_prune_columns(spark):
    d = data_dir("sf0.001")
    for name in ("account_type_breakdown", "balance_sheet", "health_scorecard", "ledger_anomalies",
                 "top_debit_anomalies", "statement_rows", "conform_journal", "book_profit_ranking"):
        plan = _plan(getattr(jobs, name)(spark, d))
        assert "Python" not in plan, name
    plan = _plan(jobs.account_type_breakdown(spark, d))
    assert "BroadcastHashJoin" in plan
    scan = _plan(jobs.working_capital(spark, d))
    assert "description" not in scan and "voucher_no" not in scan
    assert "WindowGroupLimit" in _plan(jobs.period_totals(spark, d))


def test_reference_sql_helpers_are_exact():
    from ledgerloom.functions.sqltext import ratio

    con = duckdb.connect()
    got = con.execute(f"SELECT {ratio('1.00', '8.00', percent=True)}, {ratio('-2.00', '3.00', 1)}, "
                      f"{ratio('1', '0')}").fetchone()
    assert got == (Decimal("12.50"), Decimal("-0.7"), None)
