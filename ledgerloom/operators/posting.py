"""Post journal lines from monthly planning drivers.

A book's month is planned as nine base amounts (sales, service, cogs, ...).
Three accruals derive from them, and each posting rule turns one driver into
one journal line on one side of one account, dated a number of days after
the first of the month.

Posting is an equi-join of the unpivoted drivers with the rules on the driver
name: no cross product, and the rule table is broadcast while it is small.
Nothing shuffles the drivers except reducing repeated loads to the latest.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.money import MONEY_TYPE, money, zero_if_null
from ledgerloom.functions.periods import month_name
from ledgerloom.operators.current import latest_drivers
from ledgerloom.schemas import BASE_DRIVERS

BY = "book_id"

# Accrual rates: tax on sales plus service revenue, receivables on sales,
# payables on cost of goods.
ACCRUAL_RATES = {"tax": "0.15", "receivable": "0.30", "payable": "0.40"}

ALL_DRIVERS = BASE_DRIVERS + ("tax", "receivable", "payable")


def _accrue(rate: str, amount) -> F.Column:
    return F.round(F.lit(Decimal(rate)) * amount, 2).cast(MONEY_TYPE)


def with_accruals(drivers: DataFrame, rates: dict[str, str] = ACCRUAL_RATES) -> DataFrame:
    """Add tax, receivable and payable; null base amounts count as 0.00."""
    d = drivers.withColumns({c: zero_if_null(c) for c in BASE_DRIVERS if c in drivers.columns})
    return d.withColumns({
        "tax": _accrue(rates["tax"], F.col("sales") + F.col("service")),
        "receivable": _accrue(rates["receivable"], F.col("sales")),
        "payable": _accrue(rates["payable"], F.col("cogs")),
    })


def driver_accruals(drivers: DataFrame) -> DataFrame:
    """Monthly tax, receivable and payable accruals of each book from its latest drivers."""
    a = with_accruals(latest_drivers(drivers))
    return a.select(BY, "period", "sales", "service", "cogs", "tax", "receivable", "payable")


def post_journal(drivers: DataFrame, rules: DataFrame) -> DataFrame:
    """One journal line per (latest driver row, posting rule), zero amounts kept."""
    a = with_accruals(latest_drivers(drivers))
    long = a.unpivot([BY, "period"], list(ALL_DRIVERS), "driver", "amount")
    j = long.join(rules, "driver", "inner")
    amount = money(F.col("amount"))
    zero = F.lit(0).cast(MONEY_TYPE)
    is_debit = F.col("txn_type") == "Debit"
    return j.select(
        BY, "period", "rule_no",
        F.date_add("period", F.col("day_offset")).alias("txn_date"),
        month_name(F.col("period")).alias("month"),
        F.year("period").alias("year"),
        "account_code", "txn_type",
        F.when(is_debit, amount).otherwise(zero).alias("debit"),
        F.when(is_debit, zero).otherwise(amount).alias("credit"),
        "description", "voucher_type",
    )


def attach_accounts(posted: DataFrame, accounts: DataFrame) -> DataFrame:
    """Look up each posted line's account name by code; an unknown code fails the job."""
    chart = accounts.select("account_code", F.col("account_name").alias("_chart_name"))
    j = posted.join(chart, "account_code", "left")
    name = F.when(F.col("_chart_name").isNull(),
                  F.raise_error(F.concat(F.lit("posting rule account not in chart: "), F.col("account_code"))))
    return j.withColumn("account_name", F.coalesce(F.col("_chart_name"), name.cast("string"))).drop("_chart_name")


def number_lines(posted: DataFrame) -> DataFrame:
    """txn_id numbers each book's lines from 1 in (period, rule_no) order.

    A book holds at most one line per month and rule, so this window is
    bounded by the book's months times the rules, not by the data size.
    """
    w = Window.partitionBy(BY).orderBy("period", "rule_no")
    return posted.withColumn("txn_id", F.row_number().over(w).cast("bigint"))


def ledger_from_drivers(drivers: DataFrame, rules: DataFrame, accounts: DataFrame) -> DataFrame:
    """The posted ledger: numbered lines with the chart's account names."""
    p = number_lines(attach_accounts(post_journal(drivers, rules), accounts))
    return p.select(BY, "txn_id", "period", "txn_date", "month", "year", "account_code", "account_name",
                    "txn_type", "debit", "credit", "description", "voucher_type")


def ledger_as_journal(ledger: DataFrame) -> DataFrame:
    """A posted ledger in the journal_lines layout: every line current, revision 0."""
    return ledger.select(
        "txn_id", F.lit(0).alias("revision"), BY,
        F.concat(F.lit("P-"), F.col(BY).cast("string"), F.lit("-"), F.col("txn_id").cast("string"))
        .alias("voucher_no"),
        "txn_date", "month", "year", "account_code", "account_name", "txn_type", "debit", "credit",
        "description", "voucher_type", F.col("period").cast("timestamp_ntz").alias("posted_at"),
    )
