"""Load entries whose dates are written in numbers, the day first in some books and the month first in others.

A single date such as 04/09/2023 doesn't tell which, but a book's dates
together do: read the wrong way round, many of them are no dates at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.money import standardize_date, strip
from ledgerloom.sinks.tables import materialize, write_table

ORDERS = {"day first": "d/M/yyyy", "month first": "M/d/yyyy"}


def read_in_order(text: Column, order: str) -> Column:
    """The date that a text such as 04/09/2023 gives in one of ``ORDERS``; null when no such day exists."""
    return F.when(strip(text).rlike("^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"), standardize_date(text, [ORDERS[order]]))


def date_orders(entries: DataFrame, date_col: str) -> DataFrame:
    """Per book, the entries that give a date in either order, and the order that more of them fit.

    Books where both fit equally well, or neither does, are 'undecided'.
    """
    counts = entries.groupBy("book_id").agg(
        F.count(read_in_order(F.col(date_col), "day first")).alias("n_day_first"),
        F.count(read_in_order(F.col(date_col), "month first")).alias("n_month_first"))
    return counts.withColumn("date_order", F.when(F.col("n_day_first") > F.col("n_month_first"), "day first")
                             .when(F.col("n_day_first") < F.col("n_month_first"), "month first").otherwise("undecided"))


def load_mixed_dates(entries: DataFrame, out_dir: str, date_col: str = "date_text") -> DataFrame:
    """Read every entry's date in the order of its book; return (entry_id, book_id, date, date_order, txn_date).

    Rows with the same ``entry_id`` count once.  Written under ``out_dir``:
    ``entries``, the result; ``undecided``, the books without an order, with
    both counts; and ``without_date``, the entries that got no date, with the
    reason.
    """
    once = materialize(entries.select("entry_id", "book_id", date_col).dropDuplicates(["entry_id"]), f"{out_dir}/_entries")
    orders = materialize(date_orders(once, date_col), f"{out_dir}/_orders")
    write_table(orders.filter("date_order = 'undecided'").drop("date_order"), f"{out_dir}/undecided")
    read = [F.when(F.col("date_order") == order, read_in_order(F.col(date_col), order)) for order in ORDERS]
    dated = once.join(orders.select("book_id", "date_order"), "book_id", "left").select(
        "entry_id", "book_id", date_col, F.coalesce("date_order", F.lit("undecided")).alias("date_order"),
        F.coalesce(*read).alias("txn_date"))
    dated = materialize(dated, f"{out_dir}/entries")
    reason = (F.when(F.coalesce(strip(F.col(date_col)), F.lit("")) == "", "no date text")
              .when(F.col("date_order") == "undecided", "order of the book's dates unknown")
              .otherwise("no such day in the book's order"))
    write_table(dated.filter("txn_date is null").withColumn("reason", reason), f"{out_dir}/without_date")
    return dated
