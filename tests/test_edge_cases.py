"""Edge cases on small hand-made books: boundaries the generated tables rarely hit."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from ledgerloom.functions.money import parse_amount, ratio, standardize_amount_text
from ledgerloom.operators import ledger_reports as lr
from ledgerloom.operators import posting
from ledgerloom.operators import summary_reports as sr
from ledgerloom.operators.current import current_lines
from ledgerloom.operators.planning import budget_vs_actual
from ledgerloom.schemas import JOURNAL_LINES, PERIOD_DRIVERS, PERIOD_SUMMARIES


def summary(spark, rows):
    """rows: (book_id, month, year, debit, credit, net, closing)."""
    data = [(i, b, m, y, D(d), D(c), D(cl), D(n), dt.datetime(2026, 1, 1))
            for i, (b, m, y, d, c, n, cl) in enumerate(rows, 1)]
    return spark.createDataFrame(data, PERIOD_SUMMARIES)


def lines(spark, rows):
    """rows: (txn_id, book_id, month, year, code, name, side, debit, credit, voucher)."""
    data = [(t, 0, b, f"V{t}", dt.date(y, 1 + ["January", "February", "March"].index(m), 5), m, y, code, name,
             side, None if d is None else D(d), None if c is None else D(c), None, v, dt.datetime(2026, 1, 1))
            for t, b, m, y, code, name, side, d, c, v in rows]
    return spark.createDataFrame(data, JOURNAL_LINES)


def test_parse_amount_table(spark):
    cases = [(None, "0.00"), ("", "0.00"), ("abc", "0.00"), ("1,234.50", "0.00"), ("(5)", "0.00"),
             ("\t1.5 \n", "1.50"), ("1e3", "1000.00"), ("1_000", "1000.00"), ("-.5", "-0.50"),
             ("1.005", "1.01"), ("-1.005", "-1.01"), ("1__0", "0.00"), ("_1", "0.00"), ("nan", "0.00"),
             ("inf", "0.00"), ("١٢", "0.00"), ("1e400", "0.00"), ("+7.", "7.00")]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = [r[0] for r in df.select(parse_amount(F.col("t"))).collect()]
    assert got == [D(v) for _, v in cases]


def test_standardized_amounts(spark):
    cases = [("₹969,713.65", "969713.65"), ("(14706865.38)", "-14706865.38"), ("$ 1,000", "1000.00"),
             ("n/a", "0.00"), ("1,2,3", "123.00"), ("( 5 )", "-5.00")]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = [r[0] for r in df.select(parse_amount(standardize_amount_text(F.col("t")))).collect()]
    assert got == [D(v) for _, v in cases]


def test_ratio_rounds_half_away_from_zero_and_nulls_zero_divisor(spark):
    df = spark.createDataFrame([(D("1.00"), D("8.00")), (D("-1.00"), D("8.00")), (D("5.00"), D("0.00")),
                                (D("2.00"), D("3.00"))], "a decimal(18,2), b decimal(18,2)")
    got = [r[0] for r in df.select(ratio(F.col("a"), F.col("b"), percent=True)).collect()]
    assert got == [D("12.50"), D("-12.50"), None, D("66.67")]


def test_zero_net_month_is_profitable_but_zero_net_year_is_a_loss(spark):
    s = summary(spark, [(1, "January", 2024, "10.00", "10.00", "0.00", "500000.00")])
    [m] = sr.monthly_pnl(s).collect()
    assert m.month_status == "Profitable"
    acc = spark.createDataFrame([(1, "1001", "Cash", "Asset", "Current Asset")],
                                "account_id long, account_code string, account_name string, account_type string, "
                                "category string")
    [h] = lr.health_scorecard(s, lines(spark, []), acc).collect()
    assert h.year_status == "LOSS YEAR"
    assert h.total_assets is None and h.total_liabilities is None and h.debt_to_asset_ratio is None


def test_zero_revenue_gives_null_percentages(spark):
    s = summary(spark, [(1, "January", 2024, "10.00", "0.00", "-10.00", "0.00")])
    [p] = sr.profit_margin(s).collect()
    assert p.profit_margin_pct is None and p.expense_ratio_pct is None
    t = lines(spark, [(1, 1, "January", 2024, "2003", "Tax Payable", "Credit", "0.00", "5.00", "Journal")])
    [x] = lr.tax_provision(t).collect()
    assert x.total_revenue == D("0.00") and x.effective_tax_rate_pct is None and x.net_after_tax == D("-5.00")


def test_growth_from_loss_to_profit_uses_absolute_base(spark):
    s = summary(spark, [(1, "January", 2024, "100.00", "0.00", "-100.00", "0"),
                        (1, "March", 2024, "0.00", "50.00", "50.00", "0")])
    rows = {r.month: r for r in sr.period_growth(s).collect()}
    assert rows["January"].profit_growth_pct is None
    assert rows["March"].profit_growth_pct == D("150.0")
    assert rows["March"].revenue_growth_pct is None  # previous revenue was 0


def test_ranks_share_ties_and_tiers_split_three_three_two(spark):
    nets = ["5", "9", "9", "1", "7", "3", "2", "8"]
    months = ["January", "February", "March", "April", "May", "June", "July", "August"]
    s = summary(spark, [(1, m, 2024, "0", n, n, "0") for m, n in zip(months, nets)])
    r = {x.month: x for x in sr.rank_periods(s).collect()}
    assert r["February"].profit_rank == r["March"].profit_rank == 1
    assert r["August"].profit_rank == 3
    sizes = [sum(1 for x in r.values() if x.performance_tier == t) for t in (1, 2, 3)]
    assert sizes == [3, 3, 2]
    assert r["February"].performance_tier == 1 and r["April"].performance_label == "Needs Improvement"


def test_voucher_mean_skips_lines_without_value(spark):
    t = lines(spark, [(1, 1, "January", 2024, "1001", "Cash", "Debit", "10.00", "0.00", "Payment"),
                      (2, 1, "January", 2024, "1001", "Cash", "Debit", "0.00", "0.00", "Payment")])
    [v] = lr.voucher_analysis(t).collect()
    assert v.transaction_count == 2 and v.avg_txn_value == D("10.00") and v.pct_of_transactions == D("100.00")


def test_expense_pivot_zero_row_and_no_row_for_credit_only_month(spark):
    t = lines(spark, [(1, 1, "January", 2024, "5007", "Miscellaneous Expense", "Debit", "3.00", "0.00", "Payment"),
                      (2, 1, "February", 2024, "4001", "Sales Revenue", "Credit", "0.00", "9.00", "Sales")])
    rows = lr.expense_pivot(t).collect()
    assert len(rows) == 1
    assert [rows[0][c] for c in ("salaries", "cogs", "marketing", "rent", "interest", "depreciation")] == [D(0)] * 6


@pytest.mark.parametrize("amounts,flagged", [(["1", "1", "4"], []), (["1", "1", "5"], ["5.00"])])
def test_anomaly_threshold_is_strict(spark, amounts, flagged):
    t = lines(spark, [(i, 1, "January", 2024, "5003", "Rent & Utilities", "Debit", a, "0.00", "Payment")
                      for i, a in enumerate(amounts, 1)])
    got = sorted(str(r.debit) for r in lr.ledger_anomalies(t).collect())
    assert got == flagged


def test_equity_with_equal_sides_is_a_credit_balance(spark):
    acc = spark.createDataFrame([(1, "3001", "Owner Equity", "Equity", "Capital")],
                                "account_id long, account_code string, account_name string, account_type string, "
                                "category string")
    t = lines(spark, [(1, 1, "January", 2024, "3001", "Owner Equity", "Debit", "7.00", "0.00", "Journal"),
                      (2, 1, "January", 2024, "3001", "Owner Equity", "Credit", "0.00", "7.00", "Journal")])
    [b] = lr.balance_sheet(t, acc).collect()
    assert b.net_balance == D("0.00") and b.balance_nature == "Credit Balance"


def test_current_lines_keep_highest_revision_and_one_copy(spark):
    base = (7, 0, 1, "V7", dt.date(2024, 1, 5), "January", 2024, "1001", "Cash", "Debit", D("1.00"), D("0.00"),
            None, "Payment", dt.datetime(2024, 1, 5))
    df = spark.createDataFrame([base, base, base[:1] + (1,) + base[2:10] + (D("2.00"),) + base[11:],
                                base[:1] + (1,) + base[2:10] + (D("2.00"),) + base[11:]], JOURNAL_LINES)
    [r] = current_lines(df).collect()
    assert (r.revision, r.debit) == (1, D("2.00"))


def test_posting_offset_crosses_into_next_month_but_keeps_period(spark):
    drivers = spark.createDataFrame(
        [(1, dt.date(2023, 2, 1), *[D("100.00")] * 9, dt.datetime(2023, 1, 1)),
         (1, dt.date(2024, 2, 1), *[D("100.00")] * 9, dt.datetime(2024, 1, 1))],
        "book_id long, period date, sales decimal(18,2), service decimal(18,2), cogs decimal(18,2), "
        "salaries decimal(18,2), rent decimal(18,2), marketing decimal(18,2), depreciation decimal(18,2), "
        "interest decimal(18,2), misc decimal(18,2), loaded_at timestamp_ntz")
    rules = spark.createDataFrame([(12, "tax", "2003", "Credit", 28, "Journal", "Tax")],
                                  "rule_no int, driver string, account_code string, txn_type string, "
                                  "day_offset int, voucher_type string, description string")
    got = sorted((r.txn_date, r.month, r.credit) for r in posting.post_journal(drivers, rules).collect())
    assert got == [(dt.date(2023, 3, 1), "February", D("30.00")), (dt.date(2024, 2, 29), "February", D("30.00"))]


def test_quarters_add_up_to_years(spark):
    s = summary(spark, [(1, m, 2024, "1.10", "2.20", "1.10", "0")
                        for m in ["January", "April", "May", "December"]])
    rows = sr.quarter_year_rollup(s).collect()
    year = [r for r in rows if r.quarter == "ALL"][0]
    quarters = [r for r in rows if r.quarter != "ALL"]
    assert sum(r.revenue for r in quarters) == year.revenue == D("8.80")
    assert sum(r.months_included for r in quarters) == year.months_included == 4


def test_standardize_date_tries_patterns_in_order(spark):
    from ledgerloom.functions.money import standardize_date

    df = spark.createDataFrame([(" 2024-02-29 ",), ("29/02/2024",), ("Feb 29, 2024",), ("nonsense",), (None,)],
                               "t string")
    got = [r[0] for r in df.select(standardize_date(F.col("t"), ["yyyy-MM-dd", "dd/MM/yyyy", "MMM d, yyyy"]))
           .collect()]
    assert got == [dt.date(2024, 2, 29)] * 3 + [None, None]


def test_conform_table_fills_omitted_amounts_but_keeps_explicit_nulls(spark):
    from ledgerloom.operators.current import conform_table

    df = spark.createDataFrame([(1, "5.00", None)], "txn_id int, debit string, extra string")
    [r] = conform_table(df, JOURNAL_LINES).collect()
    assert (r.txn_id, r.debit, r.credit, r.month) == (1, D("5.00"), D("0.00"), None)
    df2 = spark.createDataFrame([(1, None, None)], "txn_id int, debit string, credit string")
    [r2] = conform_table(df2, JOURNAL_LINES).collect()
    assert r2.debit is None and r2.credit is None


def test_timestamp_micros_ignore_the_session_time_zone(spark):
    from ledgerloom.functions.periods import micros_to_ntz, ntz_micros

    values = [dt.datetime(2024, 3, 10, 2, 30, 0, 123456), dt.datetime(2024, 3, 10, 3, 30),
              dt.datetime(2024, 11, 3, 1, 30, 0, 1), dt.datetime(1969, 12, 31, 23, 59, 59, 999999),
              dt.datetime(2025, 1, 1)]
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(v,) for v in values], "t timestamp_ntz")
        got = df.select(ntz_micros("t").alias("us")).select("us", micros_to_ntz("us").alias("back")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    epoch = dt.datetime(1970, 1, 1)
    assert [r.us for r in got] == [(v - epoch) // dt.timedelta(microseconds=1) for v in values]
    assert [r.back for r in got] == values


def test_ratios_round_once_and_exactly(spark):
    """Near ties would round up if they were cut to a few digits first."""
    pairs = [("1000.00", "20000000.01"), ("-1000.00", "20000000.01"), ("1000.00", "20000000.00"), ("1.00", "0.00"),
             ("1.00", "-8.00"), ("-1.00", "-8.00"), ("0.00", "-3.00"), ("9999999999999999.99", "9999999999999999.98")]
    pairs += [(f"{n}.00", f"{200 * n}.0{d}") for n in (3, 77, 123456, 99999999) for d in (0, 1)]
    rows = [(D(a), D(b)) for a, b in pairs]
    df = spark.createDataFrame(rows, "a decimal(18,2), b decimal(18,2)")
    found = df.select("a", "b", ratio(F.col("a"), F.col("b"), percent=True).alias("r")).collect()
    for a, b, r in found:
        exact = None if not b else Fraction(a) / Fraction(b) * 10_000
        expected = None if exact is None else int(abs(exact) + Fraction(1, 2)) * (-1 if exact < 0 else 1)
        assert r == (None if expected is None else D(expected).scaleb(-2)), (a, b)


def test_actuals_are_net_of_reversals(spark):
    rules = spark.createDataFrame([(1, "rent", "5001", "Debit", 0, "Payment", "Rent")],
                                  "rule_no int, driver string, account_code string, txn_type string, day_offset int, "
                                  "voucher_type string, description string")
    lines = spark.createDataFrame([(1, "April", 2023, "5001", D(100), None), (1, "April", 2023, "5001", None, D(100))],
                                  "book_id long, month string, year int, account_code string, debit decimal(18,2), "
                                  "credit decimal(18,2)")
    drivers = spark.createDataFrame([], PERIOD_DRIVERS)
    assert [r.actual for r in budget_vs_actual(drivers, rules, lines).collect()] == [D("0.00")]
