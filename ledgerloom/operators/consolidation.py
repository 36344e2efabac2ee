"""Consolidate books that keep different currencies into one reporting currency.

The journal is added up per book, month and account before anything is
converted, so rates meet sums, not lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.money import money, zero_if_null
from ledgerloom.functions.periods import period_of
from ledgerloom.operators.current import latest_per_key


def rate_spans(fx_rates: DataFrame) -> DataFrame:
    """(currency, rate, from, until): each published rate holds until the currency's next month with a rate."""
    latest = latest_per_key(fx_rates, ["currency", "period"], [F.desc("published_at"), F.desc("rate_id")])
    following = F.lead("period").over(Window.partitionBy("currency").orderBy("period"))
    return latest.select("currency", "rate", F.col("period").alias("_from"), following.alias("_until"))


def rated_balances(lines: DataFrame, accounts: DataFrame, books: DataFrame, fx_rates: DataFrame,
                   reporting_currency: str = "INR") -> DataFrame:
    """Debits and credits per book, month and account of the chart, with the book's rate or why it has none."""
    known = lines.join(accounts.select("account_code"), "account_code", "left_semi")
    sums = known.groupBy("book_id", period_of("month", "year").alias("period"), "account_code").agg(
        money(F.sum(zero_if_null("debit"))).alias("debit"), money(F.sum(zero_if_null("credit"))).alias("credit"))
    b = sums.join(books.select("book_id", "currency", F.lit(True).alias("_known")), "book_id", "left")
    spans = rate_spans(fx_rates).withColumnRenamed("currency", "_currency")
    holds = ((F.col("currency") == F.col("_currency")) & (F.col("currency") != reporting_currency)
             & (F.col("period") >= F.col("_from")) & (F.col("_until").isNull() | (F.col("period") < F.col("_until"))))
    rate = F.when(F.col("currency") == reporting_currency, F.lit(1).cast("decimal(18,6)")).otherwise(F.col("rate"))
    reason = (F.when(F.col("_known").isNull(), "book not in books").when(F.col("currency").isNull(), "no currency")
              .when(rate.isNull(), "no rate"))
    return b.join(spans, holds, "left").select("book_id", "period", "account_code", "debit", "credit",
                                               rate.alias("rate"), reason.alias("reason"))


def left_out(rated: DataFrame) -> DataFrame:
    """The book-months that cannot be converted, with the reason."""
    return rated.filter(F.col("reason").isNotNull()).select("book_id", "period", "reason").distinct()


def consolidated(rated: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per month and account: books, debits, credits and net in the reporting currency."""
    def converted(side: str):
        return money(F.sum(F.round(F.col(side) * F.col("rate"), 2)))

    g = rated.filter(F.col("rate").isNotNull()).groupBy("period", "account_code").agg(
        F.count(F.lit(1)).alias("n_books"), converted("debit").alias("total_debit"),
        converted("credit").alias("total_credit"))
    chart = accounts.select("account_code", "account_name", "account_type", "category")
    return g.join(chart, "account_code").select(
        "period", "account_code", "account_name", "account_type", "category", "n_books", "total_debit",
        "total_credit", money(F.col("total_credit") - F.col("total_debit")).alias("net_amount"))
