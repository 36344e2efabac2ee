"""Plan against actuals, and the profit to expect.  The plan is what the planning drivers say should have been posted, and what was.

The planned side is the posted journal of the latest drivers (one line per
posting rule and month); the actual side is the current journal.  Both are
reduced to one row per book, month and rule account before the full outer
join, so the join is between two monthly tables, never between line tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.money import MONEY_TYPE, mean, money, ratio, zero_if_null
from ledgerloom.functions.periods import period_of
from ledgerloom.operators.current import latest_per_key
from ledgerloom.operators.posting import post_journal


def budget_vs_actual(drivers: DataFrame, rules: DataFrame, lines: DataFrame) -> DataFrame:
    """Per book, month and planned account: planned and actual amounts, variance and variance %.

    An amount is net on the side that the account's rule posts to, so a
    posting and its reversal give 0.00.  Actual lines count when their stored
    code equals a rule's account code; months with only one side present show
    the other as 0.00.
    """
    sides = rules.groupBy("account_code").agg(F.min_by("txn_type", "rule_no").alias("_side"))
    debit, credit = zero_if_null("debit"), zero_if_null("credit")
    net = F.sum(F.when(F.col("_side") == "Debit", debit - credit).otherwise(credit - debit)).cast(MONEY_TYPE)
    keys = ["book_id", "period", "account_code"]
    planned = post_journal(drivers, rules).join(sides, "account_code").groupBy(*keys).agg(net.alias("planned"))
    actual = (lines.join(sides, "account_code").withColumn("period", period_of("month", "year"))
              .groupBy(*keys).agg(net.alias("actual")))
    j = planned.join(actual, keys, "full_outer")
    p, a = zero_if_null("planned"), zero_if_null("actual")
    variance = money(a - p)
    return j.select("book_id", "period", "account_code", p.alias("planned"), a.alias("actual"),
                    variance.alias("variance"), ratio(variance, p, percent=True).alias("variance_pct"))


def profit_forecast(summary: DataFrame, level_months: int = 24) -> DataFrame:
    """Revenue, expenses and profit to expect per book in the next 12 months, and a backtest of the latest 12.

    A month's forecast is the book's mean over its latest ``level_months``
    stored months times the calendar month's share of such means over all
    books.  The backtest learns only from the months before those it forecasts.
    """
    amounts = {"revenue": "total_credit", "expenses": "total_debit"}
    stored = latest_per_key(summary.withColumn("period", period_of("month", "year")), ["book_id", "period"],
                            [F.desc("summary_id")]).select(
        "book_id", "period", *[zero_if_null(c).alias(n) for n, c in amounts.items()])
    latest = F.lit(stored.agg(F.max("period")).first()[0]).cast("date")
    learned = stored.withColumn("is_backtest", F.explode(F.array(F.lit(True), F.lit(False)))).filter(
        ~F.col("is_backtest") | (F.col("period") <= F.add_months(latest, -12)))
    age = F.row_number().over(Window.partitionBy("book_id", "is_backtest").orderBy(F.desc("period")))
    level = learned.withColumn("_age", age).filter(F.col("_age") <= level_months).groupBy(
        "book_id", "is_backtest").agg(*[mean(F.sum(n), F.count(n)).alias(f"{n}_level") for n in amounts])
    season = learned.join(level, ["book_id", "is_backtest"]).groupBy("is_backtest", F.month("period").alias("_m")).agg(
        *[ratio(F.sum(n), F.sum(f"{n}_level"), places=6).alias(f"{n}_season") for n in amounts])
    months = F.explode(F.sequence(F.add_months(latest, -11), F.add_months(latest, 12), F.expr("interval 1 month")))
    wanted = stored.select("book_id").distinct().select("book_id", months.alias("period")).withColumns(
        {"is_backtest": F.col("period") <= latest, "_m": F.month("period")})
    f = wanted.join(level, ["book_id", "is_backtest"], "left").join(season, ["is_backtest", "_m"], "left").join(
        stored, ["book_id", "period"], "left")
    expected = {n: money(F.col(f"{n}_level") * F.coalesce(f"{n}_season", F.lit(1).cast("decimal(18,6)"))) for n in amounts}
    return f.select("book_id", "period", "is_backtest", *[c.alias(f"forecast_{n}") for n, c in expected.items()],
                    money(expected["revenue"] - expected["expenses"]).alias("forecast_profit"),
                    money(F.col("revenue") - F.col("expenses")).alias("actual_profit"))
