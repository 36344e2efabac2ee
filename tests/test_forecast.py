"""The profit forecast beats last year's figures and never looks at the months it is tested on."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import data_dir
from ledgerloom.functions.periods import period_of
from ledgerloom.operators.planning import profit_forecast
from ledgerloom.sources.tables import read_table


def test_backtest_is_blind_and_beats_repeating_last_year(spark):
    summary = read_table(spark, data_dir("sf0.01"), "period_summaries")
    rows = profit_forecast(summary).collect()
    books = {r.book_id for r in rows}
    assert len(rows) == 24 * len(books) and sum(r.is_backtest for r in rows) == 12 * len(books)

    period = period_of("month", "year")
    past = {(r.book_id, r.p): r.total_credit - r.total_debit
            for r in summary.withColumn("p", period).collect()}
    pairs = [(r, past.get((r.book_id, r.period.replace(year=r.period.year - 1)))) for r in rows
             if r.is_backtest and r.actual_profit is not None]
    pairs = [(r, before) for r, before in pairs if before is not None]
    assert sum(abs(r.forecast_profit - r.actual_profit) for r, _ in pairs) < sum(
        abs(before - r.actual_profit) for r, before in pairs)

    latest = max(p for _, p in past)
    changed = summary.withColumn("total_credit", F.when(period > F.add_months(F.lit(latest), -12), F.lit(1)).otherwise(
        F.col("total_credit")).cast("decimal(18,2)"))
    backtest = {(r.book_id, r.period): r.forecast_profit for r in rows if r.is_backtest}
    assert {(r.book_id, r.period): r.forecast_profit for r in profit_forecast(changed).collect() if r.is_backtest} == backtest
