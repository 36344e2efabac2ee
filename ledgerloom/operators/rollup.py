"""A roll-up of the ledger that can be added up, and the reports that it answers.

The roll-up holds counts and sums per book, month, account, side and voucher
type.  Those of two sets of lines add up to that of both, and a corrected line
is one taken away and one added, so a new batch never needs the whole ledger.
It has as many rows as there are combinations in use, however many lines stand
behind them.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.money import MONEY_TYPE, zero_if_null
from ledgerloom.functions.periods import month_name, period_of
from ledgerloom.operators import ledger_reports as lr

KEYS = ("book_id", "period", "account_code", "account_name", "txn_type", "voucher_type")
COUNTS = {"n_lines": None, "n_debits": "positive_debit", "n_credits": "positive_credit", "n_valued": "total_value"}
MEASURES = ("n_lines", "total_debit", "total_credit", "n_debits", "positive_debit", "n_credits", "positive_credit",
            "n_valued", "total_value")


def _added(df: DataFrame) -> DataFrame:
    return df.groupBy(*KEYS).agg(*[F.sum(m).cast("bigint" if m in COUNTS else MONEY_TYPE).alias(m) for m in MEASURES])


def roll_up(lines: DataFrame, sign: Column | None = None) -> DataFrame:
    """Counts and sums of current lines; ``sign`` is -1 for lines that are taken away.

    Nulls count as 0.00.  A line's value is its debit if above 0, else its credit if above 0.
    """
    sign = F.lit(1) if sign is None else sign
    value = F.when(F.col("debit") > 0, F.col("debit")).when(F.col("credit") > 0, F.col("credit"))
    positive = {"positive_debit": F.when(F.col("debit") > 0, F.col("debit")),
                "positive_credit": F.when(F.col("credit") > 0, F.col("credit")), "total_value": value}
    sums = {"total_debit": zero_if_null("debit"), "total_credit": zero_if_null("credit"), **positive}
    counts = {n: F.lit(1) if of is None else positive[of].isNotNull().cast("int") for n, of in COUNTS.items()}
    amounts = {m: (zero_if_null(x) * sign).cast(MONEY_TYPE) for m, x in sums.items()}
    return _added(lines.select(period_of("month", "year").alias("period"), *[k for k in KEYS if k != "period"],
                               *[(x * sign).alias(n) for n, x in counts.items()],
                               *[x.alias(m) for m, x in amounts.items()]))


def add_rollups(*parts: DataFrame) -> DataFrame:
    """The roll-up of all lines behind the parts; combinations without lines drop out."""
    return _added(reduce(DataFrame.unionByName, parts)).filter("n_lines > 0")


def _as_lines(rollup: DataFrame) -> DataFrame:
    """One line for each combination, which holds its totals."""
    return rollup.select(*KEYS, month_name(F.col("period")).alias("month"), F.year("period").alias("year"),
                         F.col("total_debit").alias("debit"), F.col("total_credit").alias("credit"))


def _posted(rollup: DataFrame, count: str, amount: str) -> DataFrame:
    return rollup.filter(F.col(count) > 0).select(*KEYS, month_name(F.col("period")).alias("month"),
                                                  F.col(count).alias("n"), F.col(amount).alias("amount"))


def _vouchers(rollup: DataFrame) -> DataFrame:
    return rollup.select("book_id", "voucher_type", F.col("n_lines").alias("n"), F.col("total_debit").alias("debit"),
                         F.col("total_credit").alias("credit"), F.col("total_value").alias("value"), "n_valued")


# The reports that need only sums, each as a function of the roll-up and the chart of accounts.
ROLLUP_REPORTS: dict[str, Callable[[DataFrame, DataFrame], DataFrame]] = {
    "account_type_breakdown": lambda rollup, chart: lr.account_type_breakdown(_as_lines(rollup), chart),
    "top_expense_accounts": lambda rollup, chart: lr.expense_shares(_posted(rollup, "n_debits", "positive_debit"), chart),
    "revenue_sources": lambda rollup, chart: lr.revenue_shares(_posted(rollup, "n_credits", "positive_credit"), chart),
    "voucher_analysis": lambda rollup, chart: lr.voucher_shares(_vouchers(rollup), ["book_id"]),
    "expense_pivot": lambda rollup, chart: lr.expense_pivot(_as_lines(rollup)),
    "working_capital": lambda rollup, chart: lr.working_capital(_as_lines(rollup)),
    "tax_provision": lambda rollup, chart: lr.tax_provision(_as_lines(rollup)),
    "balance_sheet": lambda rollup, chart: lr.balance_sheet(_as_lines(rollup), chart),
}


def health_scorecard(summary: DataFrame, rollup: DataFrame, accounts: DataFrame) -> DataFrame:
    """The scorecard per book, its assets and liabilities taken from the roll-up."""
    return lr.health_scorecard(summary, _as_lines(rollup), accounts)
