"""Laws the reports obey whatever the data: shares, roll-forward, partitioning, added books."""

from __future__ import annotations

from decimal import Decimal

from compare import data_dir, rows_of
from pyspark.sql import functions as F

from ledgerloom import jobs
from ledgerloom.operators import ledger_reports as lr
from ledgerloom.operators import summary_reports as sr
from ledgerloom.operators.current import current_lines
from ledgerloom.sources.tables import read_table

SF = "sf0.001"


def test_shares_sum_to_about_one_hundred(spark):
    d = data_dir(SF)
    for job, col in ((jobs.top_expense_accounts, "pct_of_total_expense"), (jobs.revenue_sources, "revenue_share_pct"),
                     (jobs.voucher_analysis, "pct_of_transactions")):
        for r in job(spark, d).groupBy("book_id").agg(F.sum(col).alias("s"), F.count("*").alias("n")).collect():
            assert abs(r.s - Decimal(100)) <= Decimal("0.005") * r.n + Decimal("0.01"), (job.__name__, r)


def test_last_closing_is_opening_plus_all_net(spark):
    d = data_dir(SF)
    books = read_table(spark, d, "books")
    bal = jobs.period_balances(spark, d)
    last = bal.groupBy("book_id").agg(F.max_by("closing_balance", "period").alias("last"),
                                      F.sum("net_profit_loss").alias("net"))
    j = last.join(books.select("book_id", "opening_balance"), "book_id", "left").collect()
    for r in j:
        opening = r.opening_balance if r.opening_balance is not None else Decimal("500000.00")
        assert r.last == opening + r.net


def test_results_do_not_depend_on_partitioning(spark):
    d = data_dir("odd")
    names = ["period_totals", "ledger_anomalies", "top_debit_anomalies", "book_profit_ranking", "conform_journal",
             "rank_periods", "audit_sample", "statement_rows"]
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = {n: rows_of(getattr(jobs, n)(spark, d)) for n in names}
        spark.conf.set("spark.sql.shuffle.partitions", "37")
        many = {n: rows_of(getattr(jobs, n)(spark, d).repartition(5)) for n in names}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    for n in names:
        assert few[n] == many[n], n


def test_adding_a_book_leaves_other_books_unchanged(spark):
    d = data_dir(SF)
    journal = read_table(spark, d, "journal_lines")
    summary = read_table(spark, d, "period_summaries")
    chart = read_table(spark, d, "ledger_accounts")
    top = journal.agg(F.max("txn_id")).first()[0]
    extra = journal.filter(F.col("book_id") == 1).withColumns(
        {"book_id": F.lit(999_999).cast("long"), "txn_id": F.col("txn_id") + top})
    more_summary = summary.unionByName(summary.filter(F.col("book_id") == 1).withColumns(
        {"book_id": F.lit(999_999).cast("long"), "summary_id": F.col("summary_id") + 10_000_000}))
    base, grown = current_lines(journal), current_lines(journal.unionByName(extra))
    for build in (lambda ln, s: lr.ledger_anomalies(ln), lambda ln, s: lr.balance_sheet(ln, chart),
                  lambda ln, s: lr.health_scorecard(s, ln, chart), lambda ln, s: sr.rank_periods(s)):
        before = rows_of(build(base, summary))
        after = rows_of(build(grown, more_summary).filter(F.col("book_id") != 999_999))
        assert before == after
    ranks = jobs.book_profit_ranking(spark, d)
    assert ranks.groupBy("year").agg(F.min("profit_rank").alias("m")).filter("m != 1").count() == 0
