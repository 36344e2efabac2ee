"""Reports over a stored monthly summary.

A monthly summary has one row per book and month: total_debit, total_credit,
net_profit_loss and closing_balance, labelled by month name and year.  These
reports read the ERP's own summary (period_summaries) or one built from the
journal or from XML statements; any DataFrame with those columns will do.

As in the source accounting model, "revenue" is all credits and "expenses"
all debits of the month.  Windows are always partitioned by book, so each
window task holds one book's months, never the whole table; the only
cross-book ranking uses a range-partitioned rank (see ``ranking``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.money import MONEY_TYPE, ratio
from ledgerloom.functions.periods import month_number, period_of, quarter_label
from ledgerloom.operators.ranking import rank_within

BY = "book_id"


def _with_period(summary: DataFrame) -> DataFrame:
    return summary.withColumn("period", period_of("month", "year"))


def monthly_pnl(summary: DataFrame) -> DataFrame:
    """Monthly profit and loss with a Profitable (net >= 0) or Loss status."""
    s = _with_period(summary)
    return s.select(
        BY, "period", "month", "year",
        F.col("total_credit").alias("total_revenue"),
        F.col("total_debit").alias("total_expenses"),
        F.col("net_profit_loss").alias("net_profit"),
        "closing_balance",
        F.when(F.col("net_profit_loss") >= 0, "Profitable").otherwise("Loss").alias("month_status"),
    )


def profit_margin(summary: DataFrame) -> DataFrame:
    """Net margin and expense ratio as percentages of the month's credits."""
    s = _with_period(summary)
    return s.select(
        BY, "period", "month",
        F.col("total_credit").alias("revenue"),
        F.col("net_profit_loss").alias("net_profit"),
        ratio(F.col("net_profit_loss"), F.col("total_credit"), percent=True).alias("profit_margin_pct"),
        ratio(F.col("total_debit"), F.col("total_credit"), percent=True).alias("expense_ratio_pct"),
    )


def cumulative_profit(summary: DataFrame) -> DataFrame:
    """Running total of monthly net per book (no opening balance), beside the stored closing."""
    s = _with_period(summary)
    w = Window.partitionBy(BY).orderBy("period").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return s.select(
        BY, "period", "month", "year",
        F.col("total_credit").alias("monthly_revenue"),
        F.col("total_debit").alias("monthly_expense"),
        F.col("net_profit_loss").alias("monthly_net"),
        F.sum("net_profit_loss").over(w).cast(MONEY_TYPE).alias("cumulative_profit"),
        "closing_balance",
    )


def period_growth(summary: DataFrame) -> DataFrame:
    """Revenue and profit change against the book's previous stored month, however far back."""
    s = _with_period(summary)
    w = Window.partitionBy(BY).orderBy("period")
    prev_rev = F.lag("total_credit").over(w)
    prev_net = F.lag("net_profit_loss").over(w)
    s = s.select(BY, "period", "month", "total_credit", "net_profit_loss",
                 prev_rev.alias("prev_rev"), prev_net.alias("prev_net"))
    change = (F.col("total_credit") - F.col("prev_rev")).cast(MONEY_TYPE)
    return s.select(
        BY, "period", "month",
        F.col("total_credit").alias("revenue"),
        F.col("prev_rev").alias("prev_month_revenue"),
        change.alias("revenue_change"),
        ratio(change, F.col("prev_rev"), places=1, percent=True).alias("revenue_growth_pct"),
        F.col("net_profit_loss").alias("net_profit"),
        ratio((F.col("net_profit_loss") - F.col("prev_net")), F.abs("prev_net"), places=1, percent=True)
        .alias("profit_growth_pct"),
    )


def rank_periods(summary: DataFrame, labels=("High Performance", "Average", "Needs Improvement")) -> DataFrame:
    """Rank a book's months by net and by revenue, and cut them into three tiers by net."""
    s = _with_period(summary)
    by_net = Window.partitionBy(BY).orderBy(F.desc("net_profit_loss"))
    by_rev = Window.partitionBy(BY).orderBy(F.desc("total_credit"))
    tiers = Window.partitionBy(BY).orderBy(F.desc("net_profit_loss"), F.asc("period"))
    tier = F.ntile(3).over(tiers)
    out = s.select(
        BY, "period", "month",
        F.col("net_profit_loss").alias("net_profit"),
        F.col("total_credit").alias("revenue"),
        F.rank().over(by_net).cast("int").alias("profit_rank"),
        F.rank().over(by_rev).cast("int").alias("revenue_rank"),
        tier.cast("int").alias("performance_tier"),
    )
    tier_col = F.col("performance_tier")
    label = F.when(tier_col == 1, labels[0]).when(tier_col == 2, labels[1]).when(tier_col == 3, labels[2])
    return out.withColumn("performance_label", label)


def _sums(prefix: str = ""):
    return [
        F.sum("total_credit").cast(MONEY_TYPE).alias(f"{prefix}revenue"),
        F.sum("total_debit").cast(MONEY_TYPE).alias(f"{prefix}expenses"),
        F.sum("net_profit_loss").cast(MONEY_TYPE).alias(f"{prefix}profit"),
        F.count(F.lit(1)).alias("months_included"),
    ]


def quarterly_performance(summary: DataFrame) -> DataFrame:
    """Revenue, expenses, profit and margin per book, year and calendar quarter."""
    q = (summary.withColumn("quarter", quarter_label("month"))
         .groupBy(BY, "year", "quarter").agg(*_sums("quarterly_")))
    return q.select(
        BY, "year", "quarter", "quarterly_revenue", "quarterly_expenses",
        F.col("quarterly_profit"),
        ratio(F.col("quarterly_profit"), F.col("quarterly_revenue"), percent=True).alias("profit_margin_pct"),
        "months_included",
    )


def quarter_year_rollup(summary: DataFrame) -> DataFrame:
    """Quarter rows and a whole-year 'ALL' row per book and year, from one grouping-sets scan."""
    q = (summary.withColumn("quarter", quarter_label("month"))
         .groupingSets([[BY, "year", "quarter"], [BY, "year"]], BY, "year", "quarter")
         .agg(*_sums(), F.grouping_id().alias("_g")))
    return q.select(
        BY, "year",
        F.when(F.col("_g") == 1, F.lit("ALL")).otherwise(F.col("quarter")).alias("quarter"),
        "revenue", "expenses", "profit", "months_included",
    )


def consolidated_monthly_pnl(summary: DataFrame) -> DataFrame:
    """Monthly P&L over all books: books reporting, totals and books in loss."""
    s = _with_period(summary)
    return s.groupBy("period").agg(
        F.count(F.lit(1)).alias("n_books"),
        F.sum("total_credit").cast(MONEY_TYPE).alias("total_revenue"),
        F.sum("total_debit").cast(MONEY_TYPE).alias("total_expenses"),
        F.sum("net_profit_loss").cast(MONEY_TYPE).alias("net_profit"),
        F.count_if(F.col("net_profit_loss") < 0).alias("n_loss_books"),
    )


def consolidated_pnl_by_currency(summary: DataFrame, books: DataFrame) -> DataFrame:
    """Monthly P&L consolidated per book currency, so books in different currencies are never summed.

    A book without a books row or without a currency falls in the null currency group.
    """
    s = _with_period(summary).join(books.select(BY, "currency"), BY, "left")
    return s.groupBy("period", "currency").agg(
        F.count(F.lit(1)).alias("n_books"),
        F.sum("total_credit").cast(MONEY_TYPE).alias("total_revenue"),
        F.sum("total_debit").cast(MONEY_TYPE).alias("total_expenses"),
        F.sum("net_profit_loss").cast(MONEY_TYPE).alias("net_profit"),
        F.count_if(F.col("net_profit_loss") < 0).alias("n_loss_books"),
    )


def book_profit_ranking(summary: DataFrame) -> DataFrame:
    """Rank every book against all others by its net profit in each calendar year."""
    yearly = summary.groupBy("year", BY).agg(
        F.sum("net_profit_loss").cast(MONEY_TYPE).alias("annual_profit"),
        F.count(F.lit(1)).alias("months_included"),
    )
    ranked = rank_within(yearly, ["year"], "annual_profit", descending=True, rank_col="profit_rank")
    return ranked.select("year", BY, "annual_profit", "months_included", F.col("profit_rank").cast("int"))


def fiscal_year_summary(summary: DataFrame, books: DataFrame) -> DataFrame:
    """Revenue, expenses and profit per book and fiscal year, by the book's own first month."""
    s = _with_period(summary).join(books.select(BY, "fy_start_month"), BY, "inner")
    fy = (F.col("year") - F.when(month_number(F.col("month")) < F.col("fy_start_month"), 1).otherwise(0))
    s = s.withColumn("fiscal_year", fy.cast("int"))
    last = F.max_by("closing_balance", "period")
    return s.groupBy(BY, "fiscal_year").agg(
        F.sum("total_credit").cast(MONEY_TYPE).alias("revenue"),
        F.sum("total_debit").cast(MONEY_TYPE).alias("expenses"),
        F.sum("net_profit_loss").cast(MONEY_TYPE).alias("profit"),
        F.count(F.lit(1)).alias("months_included"),
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        last.alias("closing_balance"),
    )


def period_gaps(summary: DataFrame) -> DataFrame:
    """Months missing between a book's first and last stored month, with their neighbours."""
    s = _with_period(summary).select(BY, "period").distinct()
    w = Window.partitionBy(BY).orderBy("period")
    s = s.withColumn("next_period", F.lead("period").over(w))
    gaps = s.filter(F.add_months(F.col("period"), 1) < F.col("next_period"))
    missing = F.explode(F.sequence(F.add_months(F.col("period"), 1),
                                   F.add_months(F.col("next_period"), -1),
                                   F.expr("interval 1 month")))
    return gaps.select(BY, missing.alias("missing_period"), F.col("period").alias("prev_period"), "next_period")


def summary_roll_forward_check(summary: DataFrame, books: DataFrame, tolerance: float = 0.01,
                               default_opening: str = "500000.00") -> DataFrame:
    """Check closing = previous closing + credit - debit, and net = credit - debit."""
    s = _with_period(summary).join(books.select(BY, "opening_balance"), BY, "left")
    w = Window.partitionBy(BY).orderBy("period")
    opening = F.coalesce(F.col("opening_balance"), F.lit(default_opening).cast(MONEY_TYPE))
    prev = F.coalesce(F.lag("closing_balance").over(w), opening)
    s = s.withColumn("expected_closing", (prev + F.col("total_credit") - F.col("total_debit")).cast(MONEY_TYPE))
    bal = (F.col("closing_balance") - F.col("expected_closing")).cast(MONEY_TYPE)
    net = (F.col("net_profit_loss") - (F.col("total_credit") - F.col("total_debit"))).cast(MONEY_TYPE)
    tol = F.lit(str(tolerance)).cast("decimal(18,4)")
    return s.select(
        BY, "period", "expected_closing", "closing_balance",
        bal.alias("balance_diff"), net.alias("net_diff"),
        ((F.abs(bal) <= tol) & (F.abs(net) <= tol)).alias("is_reconciled"),
    )
