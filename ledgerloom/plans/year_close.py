"""Close finished fiscal years: closing entries, and the balances that open the following year."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.money import MONEY_TYPE, money, zero_if_null
from ledgerloom.functions.periods import first_of_month, period_of
from ledgerloom.sinks.tables import materialize

_YEAR = ["book_id", "fiscal_year"]


def year_balances(lines: DataFrame, accounts: DataFrame, books: DataFrame) -> DataFrame:
    """Debit less credit (``net``) per book, fiscal year and account of the chart.

    ``entry_date`` is the fiscal year's last day and ``last_period`` the
    latest month with lines.
    """
    chart = accounts.select("account_code", "account_name", "account_type")
    period = period_of("month", "year")
    sums = lines.drop("account_name").join(chart, "account_code").groupBy("book_id", period.alias("period"), *chart.columns).agg(
        F.sum(zero_if_null("debit") - zero_if_null("credit")).alias("net"))
    b = sums.join(books.select("book_id", "fy_start_month"), "book_id")
    started = F.month("period") >= F.col("fy_start_month")
    b = b.withColumn("fiscal_year", (F.year("period") - F.when(started, 0).otherwise(1)).cast("int"))
    end = F.last_day(F.add_months(first_of_month(F.col("fiscal_year"), F.col("fy_start_month")), 11))
    return b.groupBy(*_YEAR, end.alias("entry_date"), *chart.columns).agg(
        money(F.sum("net")).alias("net"), F.max("period").alias("last_period"))


def closing_entries(balances: DataFrame, accounts: DataFrame, result_account: str = "3002") -> DataFrame:
    """Entries that bring income and expense accounts to nil, and the result account's entry that balances them."""
    open_accounts = balances.filter(F.col("account_type").isin("Income", "Expense") & (F.col("net") != 0))
    each = open_accounts.select(*_YEAR, "entry_date", "account_code", "account_name", (-F.col("net")).alias("entry"))
    result = accounts.filter(F.col("account_code") == result_account).select("account_code", "account_name")
    total = open_accounts.groupBy(*_YEAR, "entry_date").agg(money(F.sum("net")).alias("entry")).filter("entry != 0")
    total = total.withColumn("account_code", F.lit(result_account)).join(result, "account_code", "left")
    zero = F.lit(0).cast(MONEY_TYPE)
    return each.unionByName(total).select(
        *_YEAR, "entry_date", "account_code", "account_name", money(F.greatest("entry", zero)).alias("debit"),
        money(F.greatest(-F.col("entry"), zero)).alias("credit"))


def opening_balances(balances: DataFrame, closing: DataFrame, accounts: DataFrame) -> DataFrame:
    """Debit less credit that each asset, liability and equity account carries into the year after a finished one."""
    kept = accounts.filter(F.col("account_type").isin("Asset", "Liability", "Equity")).select("account_code")
    moves = balances.select(*_YEAR, "account_code", "net").unionByName(
        closing.select(*_YEAR, "account_code", (F.col("debit") - F.col("credit")).alias("net")))
    last = balances.groupBy("book_id").agg(F.max("fiscal_year").alias("_last"))
    sums = moves.join(kept, "account_code", "left_semi").groupBy(*_YEAR, "account_code").agg(F.sum("net").alias("net"))
    account = Window.partitionBy("book_id", "account_code").orderBy("fiscal_year")
    carried = sums.select(*_YEAR, "account_code", money(F.sum("net").over(account)).alias("opening_balance"),
                          F.lead("fiscal_year").over(account).alias("_next")).join(last, "book_id")
    # A year without movements opens with what the year before carried.
    years = F.sequence(F.col("fiscal_year") + 1, F.coalesce("_next", F.col("_last") + 1))
    return carried.select("book_id", F.explode(years).alias("fiscal_year"), "account_code", "opening_balance")


def close_years(lines: DataFrame, accounts: DataFrame, books: DataFrame, out_dir: str,
                result_account: str = "3002") -> DataFrame:
    """Write ``closing_entries`` and ``opening_balances`` under ``out_dir``; return the closing entries.

    A fiscal year is finished when its last month is not after the latest month of all lines.
    """
    balances = materialize(year_balances(lines, accounts, books), f"{out_dir}/year_balances")
    latest = balances.agg(F.last_day(F.max("last_period"))).first()[0]
    finished = balances.filter(F.col("entry_date") <= F.lit(latest))
    closing = materialize(closing_entries(finished, accounts, result_account), f"{out_dir}/closing_entries")
    materialize(opening_balances(finished, closing, accounts), f"{out_dir}/opening_balances")
    return closing
