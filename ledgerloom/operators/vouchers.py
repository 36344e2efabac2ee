"""Double-entry vouchers: balance checks, faults, cash flow and vouchers entered twice.

An export holds one row per entry (leg) of a voucher and may send an entry more
than once.  A voucher is all entries of a book with the same number; its
entries are compared in windows over (book, voucher), which are small however
many vouchers a book has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.money import money, standardize_date, strip, zero_if_null

_VOUCHER = ["book_id", "voucher_no"]

# The forms in which voucher dates come, and the pattern that reads each.
DATE_FORMS = {
    "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}": "yyyy-M-d",
    "[0-9]{8}": "yyyyMMdd",
    "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}": "d/M/yyyy",
    "[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}": "d-MMM-yyyy",
    "[0-9]{1,2} [A-Za-z]{3} [0-9]{4}": "d MMM yyyy",
    "[0-9]{1,2}-[A-Za-z]{4,}-[0-9]{4}": "d-MMMM-yyyy",
    "[0-9]{1,2} [A-Za-z]{4,} [0-9]{4}": "d MMMM yyyy",
}


def read_date(text: Column) -> Column:
    """The date that a voucher's date text gives; null when it has no known form or no such day exists."""
    forms = [F.when(strip(text).rlike(f"^{form}$"), standardize_date(text, [pattern]))
             for form, pattern in DATE_FORMS.items()]
    return F.coalesce(*forms)


def distinct_entries(entries: DataFrame) -> DataFrame:
    """Each entry once, with texts stripped, null amounts as 0.00 and ``txn_date`` read."""
    return entries.dropDuplicates(["entry_id"]).withColumns({
        "voucher_no": strip(F.col("voucher_no")),
        "account_code": strip(F.col("account_code")),
        "txn_date": read_date(F.col("voucher_date")),
        "debit": zero_if_null("debit"),
        "credit": zero_if_null("credit"),
    })


def voucher_balances(entries: DataFrame) -> DataFrame:
    """Per voucher: entries, debits, credits, their difference and whether it is nil."""
    g = distinct_entries(entries).groupBy(*_VOUCHER).agg(
        F.count(F.lit(1)).alias("n_entries"), money(F.sum("debit")).alias("total_debit"),
        money(F.sum("credit")).alias("total_credit"))
    difference = money(F.col("total_debit") - F.col("total_credit"))
    return g.withColumn("difference", difference).withColumn("is_balanced", F.col("difference") == 0)


def _one_date(over) -> Column:
    """Whether all entries of a voucher give the same readable date."""
    all_read = F.count("txn_date").over(over) == F.count(F.lit(1)).over(over)
    return all_read & (F.min("txn_date").over(over) == F.max("txn_date").over(over))


def checked_entries(entries: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each entry with its stored row, the chart's account name and every fault of its voucher (``reasons``)."""
    stored = entries.withColumn("stored", F.struct(*entries.columns))
    chart = accounts.select("account_code", "account_name")
    e = distinct_entries(stored).join(chart, "account_code", "left")
    voucher = Window.partitionBy(*_VOUCHER)
    faults = {
        "debits and credits differ": F.sum("debit").over(voucher) != F.sum("credit").over(voucher),
        "no single readable date": ~F.coalesce(_one_date(voucher), F.lit(False)),
        "account_code not in chart": F.count("account_name").over(voucher) < F.count(F.lit(1)).over(voucher),
    }
    reasons = F.array_compact(F.array(*[F.when(found, F.lit(reason)) for reason, found in faults.items()]))
    return e.withColumn("reasons", reasons)


def accepted_entries(checked: DataFrame) -> DataFrame:
    """The ledger rows of vouchers without a fault."""
    return checked.filter(F.size("reasons") == 0).select(
        "entry_id", "book_id", "voucher_no", "voucher_type", "txn_date",
        F.trunc("txn_date", "month").alias("period"), "account_code", "account_name", "debit", "credit")


def rejected_entries(checked: DataFrame) -> DataFrame:
    """The entries of faulty vouchers as stored, with the reasons."""
    return checked.filter(F.size("reasons") > 0).select("stored.*", "reasons")


def cash_flow(ledger: DataFrame, accounts: DataFrame, cash_account: str = "1001") -> DataFrame:
    """Per book, month and account: cash in and out by the accounts on the other side of cash vouchers."""
    is_cash = F.col("account_code") == cash_account
    moved = ledger.withColumn("_cash", F.bool_or(is_cash).over(Window.partitionBy(*_VOUCHER))).filter(
        F.col("_cash") & ~is_cash)
    g = moved.groupBy("book_id", "period", "account_code").agg(
        money(F.sum("credit")).alias("cash_in"), money(F.sum("debit")).alias("cash_out"))
    chart = accounts.select("account_code", "account_name", "account_type", "category")
    return g.join(chart, "account_code").select(
        "book_id", "period", "account_code", "account_name", "account_type", "category", "cash_in", "cash_out",
        money(F.col("cash_in") - F.col("cash_out")).alias("net_cash"))


def double_entered(entries: DataFrame, max_days: int = 7) -> DataFrame:
    """Vouchers with the same entries as an earlier voucher of their book at most ``max_days`` before them.

    Among vouchers with the same entries, in order of date and number, the
    nearest earlier match is the one just before.
    """
    one_date = (F.count("txn_date") == F.count(F.lit(1))) & (F.min("txn_date") == F.max("txn_date"))
    v = distinct_entries(entries).groupBy(*_VOUCHER).agg(
        F.min("txn_date").alias("txn_date"), F.count(F.lit(1)).alias("n_entries"),
        money(F.sum("debit")).alias("total_debit"), one_date.alias("_dated"),
        F.array_sort(F.collect_list(F.struct("account_code", "debit", "credit"))).alias("_entries")).filter("_dated")
    same = Window.partitionBy("book_id", "_entries").orderBy("txn_date", "voucher_no")
    v = v.withColumns({"earlier_voucher_no": F.lag("voucher_no").over(same),
                       "earlier_txn_date": F.lag("txn_date").over(same)})
    return v.filter(F.datediff("txn_date", "earlier_txn_date") <= max_days).select(
        *_VOUCHER, "txn_date", "n_entries", "total_debit", "earlier_voucher_no", "earlier_txn_date")
