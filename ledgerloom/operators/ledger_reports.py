"""Reports over the current ledger.

Every function takes *current* journal lines (see ``current.current_lines``):
one row per line id.  Where a report needs the chart of accounts it joins on
the stored code exactly, as an inner join does; the chart is a small dimension
that the planner broadcasts while it stays under the broadcast threshold and
joins by shuffle beyond it.

Aggregations group by book first, and Spark aggregates partially on the map
side, so a book holding a large share of the lines is reduced to one row per
group in every map task before anything is shuffled.  Windows only ever run
over already-aggregated rows (a book's months or accounts).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.money import MONEY_TYPE, mean, money, ratio, zero_if_null
from ledgerloom.functions.periods import month_name, period_of

BY = "book_id"
DEFAULT_OPENING = "500000.00"


def _zero(df: DataFrame) -> DataFrame:
    return df.withColumns({"debit": zero_if_null("debit"), "credit": zero_if_null("credit")})


def _period(df: DataFrame) -> DataFrame:
    return df.withColumn("period", period_of("month", "year"))


def _sum(col) -> F.Column:
    return F.sum(col).cast(MONEY_TYPE)


def _chart(accounts: DataFrame, *cols: str) -> DataFrame:
    return accounts.select("account_code", *cols)


def period_totals(lines: DataFrame) -> DataFrame:
    """Lines, debits, credits and net (credit - debit) per book and accounting month."""
    t = _period(_zero(lines)).groupBy(BY, "period").agg(
        F.count(F.lit(1)).alias("n_lines"),
        _sum("debit").alias("total_debit"),
        _sum("credit").alias("total_credit"),
    )
    return t.withColumn("net", money(F.col("total_credit") - F.col("total_debit")))


def roll_forward(totals: DataFrame, books: DataFrame, default_opening: str = DEFAULT_OPENING) -> DataFrame:
    """Closing balance = opening balance + running net, per book in period order.

    ``totals`` has book_id, period, total_debit and total_credit; a book with
    no opening balance (or no books row) opens at ``default_opening``.
    """
    opening = books.select(BY, "opening_balance")
    w = Window.partitionBy(BY).orderBy("period").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    t = totals.withColumn("net_profit_loss", money(F.col("total_credit") - F.col("total_debit")))
    t = t.join(opening, BY, "left")
    start = F.coalesce(F.col("opening_balance"), F.lit(default_opening).cast(MONEY_TYPE))
    return t.select(
        BY, "period",
        month_name(F.col("period")).alias("month"),
        F.year("period").alias("year"),
        "total_debit", "total_credit", "net_profit_loss",
        money(start + F.sum("net_profit_loss").over(w)).alias("closing_balance"),
    )


def period_balances(lines: DataFrame, books: DataFrame) -> DataFrame:
    """Monthly totals per book rolled forward from the book's opening balance."""
    return roll_forward(period_totals(lines), books)


def ledger_monthly_pnl(lines: DataFrame, books: DataFrame) -> DataFrame:
    """Monthly profit and loss computed from the journal instead of the stored summary."""
    b = period_balances(lines, books)
    return b.select(
        BY, "period", "month", "year",
        F.col("total_credit").alias("total_revenue"),
        F.col("total_debit").alias("total_expenses"),
        F.col("net_profit_loss").alias("net_profit"),
        "closing_balance",
        F.when(F.col("net_profit_loss") >= 0, "Profitable").otherwise("Loss").alias("month_status"),
    )


def trial_balance(lines: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Per book and month: do the journal's debits equal its credits within a tolerance?"""
    t = period_totals(lines)
    diff = money(F.col("total_debit") - F.col("total_credit"))
    return t.select(
        BY, "period", "total_debit", "total_credit", diff.alias("difference"),
        (F.abs(diff) <= F.lit(str(tolerance)).cast("decimal(18,4)")).alias("is_balanced"),
    )


def account_type_breakdown(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Debits, credits, net and accounts posted to, per book, account type and category."""
    j = _zero(lines).join(_chart(accounts, "account_type", "category"), "account_code", "inner")
    g = j.groupBy(BY, "account_type", "category").agg(
        F.count_distinct("account_code").alias("accounts"),
        _sum("debit").alias("total_debit"),
        _sum("credit").alias("total_credit"),
    )
    return g.withColumn("net_amount", money(F.col("total_credit") - F.col("total_debit")))


def _posted(lines: DataFrame, side: str) -> DataFrame:
    """Lines with a positive amount on one side, each counting once."""
    return _period(lines.filter(F.col(side) > 0)).select(
        BY, "account_code", "account_name", "month", "period", F.lit(1).alias("n"), F.col(side).alias("amount"))


def top_expense_accounts(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Expense accounts per book by total debit, with share of the book's expense and mean line."""
    return expense_shares(_posted(lines, "debit"), accounts)


def expense_shares(posted: DataFrame, accounts: DataFrame) -> DataFrame:
    """``top_expense_accounts`` from positive debits, each row standing for ``n`` lines of ``amount`` together."""
    chart = _chart(accounts, "account_type", "category").filter(F.col("account_type") == "Expense")
    j = posted.join(chart, "account_code", "inner")
    g = j.groupBy(BY, "account_name", "category").agg(
        _sum("amount").alias("total_expense"), F.sum("n").alias("_n"))
    book_total = F.sum("total_expense").over(Window.partitionBy(BY))
    return g.select(
        BY, "account_name", "category", "total_expense",
        ratio(F.col("total_expense"), book_total, percent=True).alias("pct_of_total_expense"),
        mean(F.col("total_expense"), F.col("_n")).alias("avg_monthly_expense"),
    )


def revenue_sources(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Income accounts per book by total credit, with share, mean line and months active."""
    return revenue_shares(_posted(lines, "credit"), accounts)


def revenue_shares(posted: DataFrame, accounts: DataFrame) -> DataFrame:
    """``revenue_sources`` from positive credits, each row standing for ``n`` lines of ``amount`` together."""
    chart = _chart(accounts, "account_type").filter(F.col("account_type") == "Income")
    j = posted.join(chart, "account_code", "inner")
    g = j.groupBy(BY, "account_name").agg(
        _sum("amount").alias("total_revenue"),
        F.sum("n").alias("_n"),
        F.min("month").alias("_first_label"),
        F.max("month").alias("_last_label"),
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
    )
    book_total = F.sum("total_revenue").over(Window.partitionBy(BY))
    return g.select(
        BY, "account_name", "total_revenue",
        ratio(F.col("total_revenue"), book_total, percent=True).alias("revenue_share_pct"),
        mean(F.col("total_revenue"), F.col("_n")).alias("avg_monthly_revenue"),
        F.concat(F.col("_first_label"), F.lit(" → "), F.col("_last_label")).alias("active_period"),
        "first_period", "last_period",
    )


def _valued(lines: DataFrame, *keys: str) -> DataFrame:
    value = F.when(F.col("debit") > 0, F.col("debit")).when(F.col("credit") > 0, F.col("credit"))
    return _zero(lines).select(*keys, F.lit(1).alias("n"), "debit", "credit", value.alias("value"),
                               value.isNotNull().cast("int").alias("n_valued"))


def voucher_shares(valued: DataFrame, share_by: list[str]) -> DataFrame:
    """Voucher analysis of rows that each stand for ``n`` lines, ``n_valued`` of them with a value."""
    keys = [*share_by, "voucher_type"]
    g = valued.groupBy(*keys).agg(
        F.sum("n").alias("transaction_count"), _sum("debit").alias("total_debit"), _sum("credit").alias("total_credit"),
        F.sum("value").alias("_value_sum"), F.sum("n_valued").alias("_value_n"))
    share = F.sum("transaction_count").over(Window.partitionBy(*share_by))
    return g.select(
        *keys, "transaction_count", "total_debit", "total_credit",
        mean(F.col("_value_sum"), F.col("_value_n")).alias("avg_txn_value"),
        ratio(F.col("transaction_count"), share, percent=True).alias("pct_of_transactions"),
    )


def voucher_analysis(lines: DataFrame) -> DataFrame:
    """Per book and voucher type: lines, totals, mean line value and share of the book's lines."""
    return voucher_shares(_valued(lines, BY, "voucher_type"), [BY])


def voucher_mix_by_month(lines: DataFrame) -> DataFrame:
    """Voucher analysis per book and accounting month."""
    return voucher_shares(_valued(_period(lines), BY, "period", "voucher_type"), [BY, "period"])


# Expense accounts shown side by side in the expense pivot: output column and
# the stored account name it sums.
EXPENSE_PIVOT_COLUMNS = (
    ("salaries", "Salaries & Wages"),
    ("cogs", "Cost of Goods Sold"),
    ("marketing", "Marketing & Advertising"),
    ("rent", "Rent & Utilities"),
    ("interest", "Interest Expense"),
    ("depreciation", "Depreciation"),
)


def _sum_where(cond, amount: str) -> F.Column:
    return F.coalesce(_sum(F.when(cond, F.col(amount))), F.lit(0).cast(MONEY_TYPE))


def expense_pivot(lines: DataFrame, columns=EXPENSE_PIVOT_COLUMNS) -> DataFrame:
    """Per book and month, debits of named expense accounts side by side (0.00 when none)."""
    d = _period(_zero(lines).filter(F.col("txn_type") == "Debit"))
    aggs = [_sum_where(F.col("account_name") == name, "debit").alias(col) for col, name in columns]
    g = d.groupBy(BY, "period").agg(*aggs)
    return g.select(BY, "period", month_name(F.col("period")).alias("month"), *[c for c, _ in columns])


def working_capital(lines: DataFrame, receivable: str = "Accounts Receivable",
                    payable: str = "Accounts Payable") -> DataFrame:
    """Per book and month: receivable debits, payable credits and their difference."""
    g = _period(_zero(lines)).groupBy(BY, "period").agg(
        _sum_where(F.col("account_name") == receivable, "debit").alias("ar_balance"),
        _sum_where(F.col("account_name") == payable, "credit").alias("ap_balance"),
    )
    return g.select(BY, "period", month_name(F.col("period")).alias("month"), "ar_balance", "ap_balance",
                    money(F.col("ar_balance") - F.col("ap_balance")).alias("net_working_capital"))


def tax_provision(lines: DataFrame, revenue_accounts=("Sales Revenue", "Service Revenue"),
                  tax_account: str = "Tax Payable") -> DataFrame:
    """Per book and month: tax provision credits against sales and service revenue."""
    g = _period(_zero(lines)).groupBy(BY, "period").agg(
        _sum_where(F.col("account_name").isin(*revenue_accounts), "credit").alias("total_revenue"),
        _sum_where(F.col("account_name") == tax_account, "credit").alias("tax_provision"),
    )
    return g.select(
        BY, "period", month_name(F.col("period")).alias("month"), "total_revenue", "tax_provision",
        ratio(F.col("tax_provision"), F.col("total_revenue"), percent=True).alias("effective_tax_rate_pct"),
        money(F.col("total_revenue") - F.col("tax_provision")).alias("net_after_tax"),
    )


def group_sums(lines: DataFrame, keys: list[str], sides=("debit", "credit")) -> DataFrame:
    aggs = []
    for side in sides:
        positive = F.when(F.col(side) > 0, F.col(side))
        aggs += [F.sum(positive).alias(f"_{side}_sum"), F.count(positive).alias(f"_{side}_n")]
    return lines.groupBy(*keys).agg(*aggs)


def exceeds_mean(amount: str, factor, side: str) -> F.Column:
    # amount > factor * (sum / n), compared exactly as amount * n > factor * sum.
    f = F.lit(Decimal(str(factor)))
    return (F.col(f"_{side}_n") > 0) & (F.col(amount) * F.col(f"_{side}_n") > f * F.col(f"_{side}_sum"))


def ledger_anomalies(lines: DataFrame, factor=2) -> DataFrame:
    """Lines whose debit or credit exceeds factor x the mean positive amount of their group.

    The group is (book, account name, side) as stored, the line itself
    included.  Means come from a partial aggregation joined back on the group
    key, so a group holding a large share of the ledger never meets in one
    task; adaptive execution splits a skewed join partition.
    """
    keys = [BY, "account_name", "txn_type"]
    stats = group_sums(lines, keys)
    j = lines.join(stats, keys, "inner")
    high_debit = exceeds_mean("debit", factor, "debit")
    high_credit = exceeds_mean("credit", factor, "credit")
    flagged = j.filter(high_debit | high_credit)
    return flagged.select(
        "txn_id", BY, "txn_date", "month", "account_name", "txn_type", "debit", "credit",
        mean(F.col("_debit_sum"), F.col("_debit_n")).alias("avg_debit"),
        mean(F.col("_credit_sum"), F.col("_credit_n")).alias("avg_credit"),
        F.when(high_debit, "HIGH DEBIT ANOMALY").otherwise("HIGH CREDIT ANOMALY").alias("anomaly_flag"),
    )


def anomaly_rate_by_book(lines: DataFrame, factor=2) -> DataFrame:
    """Per book: lines, lines flagged by the anomaly rule (by flag) and the flagged share."""
    keys = [BY, "account_name", "txn_type"]
    j = lines.join(group_sums(lines, keys), keys, "inner")
    high_debit = exceeds_mean("debit", factor, "debit")
    high_credit = exceeds_mean("credit", factor, "credit")
    debit_flag = F.coalesce(high_debit, F.lit(False))
    credit_flag = ~debit_flag & F.coalesce(high_credit, F.lit(False))
    g = j.groupBy(BY).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(debit_flag).alias("n_debit_flags"),
        F.count_if(credit_flag).alias("n_credit_flags"),
    )
    return g.withColumn("anomaly_rate_pct", ratio(F.col("n_debit_flags") + F.col("n_credit_flags"),
                                                  F.col("n_lines"), percent=True))


def top_debit_anomalies(lines: DataFrame, factor=1.5, k: int | None = 10) -> DataFrame:
    """Per book, the k largest debits above factor x their account name's mean positive debit.

    The per-book top-k is a ``row_number() <= k`` filter, which Spark runs as a
    partial group limit before the shuffle: each map task sends at most k
    candidates per book.  ``k=None`` keeps every candidate.
    """
    keys = [BY, "account_name"]
    stats = group_sums(lines, keys, sides=("debit",))
    cand = lines.join(stats, keys, "inner").filter(exceeds_mean("debit", factor, "debit"))
    w = Window.partitionBy(BY).orderBy(F.desc("debit"), F.asc("txn_date"), F.asc("txn_id"))
    ranked = cand.withColumn("debit_rank", F.row_number().over(w))
    if k is not None:
        ranked = ranked.filter(F.col("debit_rank") <= k)
    return ranked.select(
        "txn_id", BY, "txn_date", "month", "account_name", "debit",
        mean(F.col("_debit_sum"), F.col("_debit_n")).alias("avg_debit"),
        F.col("debit_rank").cast("int"), F.lit("HIGH DEBIT").alias("flag"),
    )


def balance_sheet(lines: DataFrame, accounts: DataFrame,
                  types=("Asset", "Liability", "Equity")) -> DataFrame:
    """Net debit-minus-credit per balance-sheet account of each book, with its balance side."""
    chart = _chart(accounts, "account_type", "category").filter(F.col("account_type").isin(*types))
    j = _zero(lines).join(chart, "account_code", "inner")
    g = j.groupBy(BY, "account_type", "category", "account_name").agg(
        money(F.sum("debit") - F.sum("credit")).alias("net_balance"))
    return g.withColumn("balance_nature",
                        F.when(F.col("net_balance") > 0, "Debit Balance").otherwise("Credit Balance"))


def account_balances_by_period(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Running debit-minus-credit balance of every account of every book, month by month."""
    j = _period(_zero(lines).join(_chart(accounts, "account_type"), "account_code", "inner"))
    g = j.groupBy(BY, "account_code", "period", "account_type").agg(
        _sum("debit").alias("period_debit"), _sum("credit").alias("period_credit"))
    w = (Window.partitionBy(BY, "account_code").orderBy("period")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return g.withColumn("balance", money(F.sum(F.col("period_debit") - F.col("period_credit")).over(w)))


def account_statement(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per book, chart account and calendar year: opening balance, the year's debits and credits, closing.

    Balances are debit minus credit.  The opening balance is the closing
    balance of the account's previous year with lines (0.00 before the
    first); a year without lines has no row, and its movements are nil.
    """
    chart = _chart(accounts, F.col("account_name").alias("chart_name"), "account_type")
    j = _zero(lines).join(chart, "account_code", "inner")
    g = j.groupBy(BY, "account_code", "chart_name", "account_type", "year").agg(
        _sum("debit").alias("year_debit"), _sum("credit").alias("year_credit"))
    w = (Window.partitionBy(BY, "account_code").orderBy("year")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    closing = money(F.sum(F.col("year_debit") - F.col("year_credit")).over(w))
    g = g.withColumn("closing_balance", closing)
    opening = money(F.col("closing_balance") - (F.col("year_debit") - F.col("year_credit")))
    return g.select(BY, "account_code", F.col("chart_name").alias("account_name"), "account_type", "year",
                    opening.alias("opening_balance"), "year_debit", "year_credit", "closing_balance")


def expense_mix_by_book_year(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Expense per book, year and category, with each category's share of the year."""
    chart = _chart(accounts, "account_type", "category").filter(F.col("account_type") == "Expense")
    j = lines.filter(F.col("debit") > 0).join(chart, "account_code", "inner")
    g = j.groupBy(BY, "year", "category").agg(_sum("debit").alias("expense"), F.count(F.lit(1)).alias("n_lines"))
    year_total = F.sum("expense").over(Window.partitionBy(BY, "year"))
    return g.withColumn("share_pct", ratio(F.col("expense"), year_total, percent=True))


def _scorecard(summary: DataFrame, lines: DataFrame, accounts: DataFrame, keys: list[str]) -> DataFrame:
    s = summary.withColumn("period", period_of("month", "year"))
    sa = s.groupBy(*keys).agg(
        _sum("total_credit").alias("annual_revenue"),
        _sum("total_debit").alias("annual_expenses"),
        _sum("net_profit_loss").alias("annual_profit"),
        F.sum("net_profit_loss").alias("_net_sum"),
        F.count(F.lit(1)).alias("_months"),
        F.max("net_profit_loss").alias("best_month_profit"),
        F.min("net_profit_loss").alias("worst_month_profit"),
        F.max("closing_balance").alias("year_end_balance"),
        F.max_by("closing_balance", "period").alias("last_closing_balance"),
    )
    chart = _chart(accounts, "account_type").filter(F.col("account_type").isin("Asset", "Liability"))
    la = (_zero(lines).join(chart, "account_code", "inner").groupBy(*keys).agg(
        _sum(F.when(F.col("account_type") == "Asset", F.col("debit") - F.col("credit"))).alias("total_assets"),
        _sum(F.when(F.col("account_type") == "Liability", F.col("credit") - F.col("debit")))
        .alias("total_liabilities"),
    ))
    j = sa.join(la, keys, "left")
    return j.select(
        *keys, "annual_revenue", "annual_expenses", "annual_profit",
        ratio(F.col("annual_profit"), F.col("annual_revenue"), percent=True).alias("net_profit_margin_pct"),
        mean(F.col("_net_sum"), F.col("_months")).alias("avg_monthly_profit"),
        "best_month_profit", "worst_month_profit", "year_end_balance", "last_closing_balance",
        "total_assets", "total_liabilities",
        ratio(F.col("total_assets"), F.col("total_liabilities")).alias("debt_to_asset_ratio"),
        ratio(F.col("total_liabilities"), F.col("total_assets")).alias("liabilities_to_assets"),
        F.when(F.col("annual_profit") > 0, "PROFITABLE YEAR").otherwise("LOSS YEAR").alias("year_status"),
    )


def health_scorecard(summary: DataFrame, lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """One scorecard per book over all its summary rows and current lines."""
    return _scorecard(summary, lines, accounts, [BY])


def yearly_scorecards(summary: DataFrame, lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """The health scorecard per book and calendar year (ledger figures are the year's movements)."""
    return _scorecard(summary, lines, accounts, [BY, "year"])
