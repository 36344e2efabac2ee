"""Audits of loaded tables.  Each returns a DataFrame of findings and never raises.

Parquet enforces no keys, required columns or references, so the source
schema's constraints become counts here.  Each table is scanned once: every
rule of a table is one conditional count in a single aggregation, and the
reference checks are left joins against the distinct keys of the referenced
table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.money import money, strip, zero_if_null
from ledgerloom.functions.periods import ntz_micros, period_of
from ledgerloom.operators.ranking import rank_within

BY = "book_id"


def _dup_count(*keys: str) -> F.Column:
    # Rows beyond the first for each key value: rows minus distinct keys.
    return F.count(F.lit(1)) - F.count_distinct(F.struct(*keys))


def _any_null(*cols: str) -> F.Column:
    return F.count_if(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols]))


def _findings(table: str, agg_row: DataFrame, rules: list[str]) -> DataFrame:
    stack = ", ".join(f"'{r}', `{r}`" for r in rules)
    return agg_row.selectExpr(f"stack({len(rules)}, {stack}) as (rule, n_violations)").select(
        F.lit(table).alias("table_name"), "rule", F.col("n_violations").cast("bigint"))


def constraint_violations(accounts: DataFrame, books: DataFrame, journal: DataFrame,
                          summaries: DataFrame) -> DataFrame:
    """Violations per table and rule of the ledger schema's keys, required columns and references."""
    acc = accounts.agg(
        _dup_count("account_id").alias("account_id_unique"),
        _dup_count("account_code").alias("account_code_unique"),
        _any_null(*accounts.columns).alias("not_null"),
    )
    bk = books.agg(_dup_count("book_id").alias("book_id_unique"))
    chart_codes = accounts.select("account_code").distinct().withColumn("_in_chart", F.lit(True))
    book_ids = books.select(BY).distinct().withColumn("_in_books", F.lit(True))
    j = journal.join(chart_codes, "account_code", "left").join(book_ids, BY, "left")
    jl = j.agg(
        _dup_count("txn_id", "revision").alias("version_unique"),
        _any_null("txn_id", "txn_date", "month", "year", "account_code", "account_name",
                  "txn_type", "voucher_type").alias("not_null"),
        F.count_if(F.col("_in_chart").isNull()).alias("account_code_in_chart"),
        F.count_if(F.col("_in_books").isNull()).alias("book_in_books"),
        F.count_if(F.col("debit").isNull() | F.col("credit").isNull()).alias("amount_not_null"),
    )
    ps = summaries.agg(
        _dup_count("summary_id").alias("summary_id_unique"),
        _dup_count(BY, "year", "month").alias("book_month_unique"),
        _any_null(*summaries.columns).alias("not_null"),
    )
    parts = [
        _findings("ledger_accounts", acc, ["account_id_unique", "account_code_unique", "not_null"]),
        _findings("books", bk, ["book_id_unique"]),
        _findings("journal_lines", jl, ["version_unique", "not_null", "account_code_in_chart",
                                        "book_in_books", "amount_not_null"]),
        _findings("period_summaries", ps, ["summary_id_unique", "book_month_unique", "not_null"]),
    ]
    return reduce(DataFrame.unionByName, parts)


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Stored rows of each table, exact copies included."""
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def summary_ledger_tie_out(summary: DataFrame, ledger_totals: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Compare stored monthly totals with the journal's, per book and month (full outer)."""
    s = summary.select(BY, period_of("month", "year").alias("period"),
                       F.col("total_debit").alias("_s_debit"), F.col("total_credit").alias("_s_credit"),
                       F.lit(True).alias("_s"))
    t = ledger_totals.select(BY, "period", F.col("total_debit").alias("_l_debit"),
                             F.col("total_credit").alias("_l_credit"), F.lit(True).alias("_l"))
    j = s.join(t, [BY, "period"], "full_outer")
    dd = money(F.col("_s_debit") - F.col("_l_debit"))
    cd = money(F.col("_s_credit") - F.col("_l_credit"))
    tol = F.lit(str(tolerance)).cast("decimal(18,4)")
    status = (F.when(F.col("_l").isNull(), "only_summary")
              .when(F.col("_s").isNull(), "only_ledger")
              .when((F.abs(dd) <= tol) & (F.abs(cd) <= tol), "matched")
              .otherwise("different"))
    return j.select(BY, "period", dd.alias("debit_diff"), cd.alias("credit_diff"), status.alias("status"))


def unknown_account_lines(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Current lines whose code is in no chart row, telling padded codes from unknown ones."""
    codes = accounts.select("account_code").distinct()
    unknown = lines.join(codes, "account_code", "left_anti")
    stripped = codes.select(F.col("account_code").alias("stripped_match"))
    j = unknown.join(stripped, strip(F.col("account_code")) == F.col("stripped_match"), "left")
    return j.select(
        "txn_id", BY, "account_code", "account_name", "stripped_match",
        F.when(F.col("stripped_match").isNotNull(), "padded_code").otherwise("unknown_code").alias("reason"),
    )


def account_name_drift(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Stored account names that differ from the chart's name for the same code."""
    chart = accounts.select("account_code", F.col("account_name").alias("chart_name"))
    j = lines.join(chart, "account_code", "inner").filter(F.col("account_name") != F.col("chart_name"))
    g = j.groupBy(BY, "account_code", F.col("account_name").alias("stored_name"), "chart_name").agg(
        F.count(F.lit(1)).alias("n_lines"))
    same = F.lower(strip(F.col("stored_name"))) == F.lower(strip(F.col("chart_name")))
    return g.withColumn("case_or_space_only", same)


def journal_with_accounts(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each current line with the chart account whose code equals its stripped code."""
    chart = accounts.select(F.col("account_code").alias("chart_code"), F.col("account_name").alias("chart_name"),
                            "account_type", "category")
    j = lines.join(chart, strip(F.col("account_code")) == F.col("chart_code"), "left")
    match = F.when(F.col("chart_code").isNotNull(), F.col("account_name") == F.col("chart_name"))
    return j.select("txn_id", BY, "account_code", "chart_code", "chart_name", "account_type", "category",
                    match.alias("name_matches"))


def duplicate_lines(journal: DataFrame) -> DataFrame:
    """Line versions (txn_id, revision) delivered in more than one stored row."""
    g = journal.groupBy("txn_id", "revision").agg(F.min(BY).alias(BY), F.count(F.lit(1)).alias("n_copies"))
    return g.filter(F.col("n_copies") > 1)


def revision_history(journal: DataFrame) -> DataFrame:
    """Corrected lines: versions, first and last posting, and how the amount moved."""
    amount = zero_if_null("debit") + zero_if_null("credit")
    g = journal.withColumn("_amount", money(amount)).groupBy("txn_id").agg(
        F.min(BY).alias(BY),
        F.count_distinct("revision").alias("n_revisions"),
        F.min_by("posted_at", "revision").alias("first_posted_at"),
        F.max_by("posted_at", "revision").alias("last_posted_at"),
        F.min_by("_amount", "revision").alias("original_amount"),
        F.max_by("_amount", "revision").alias("current_amount"),
    )
    g = g.filter(F.col("n_revisions") > 1)
    return g.withColumn("amount_change", money(F.col("current_amount") - F.col("original_amount")))


def late_postings(lines: DataFrame, max_days: int = 30) -> DataFrame:
    """Current lines posted more than max_days after their accounting month ended."""
    p = lines.withColumn("period", period_of("month", "year"))
    days = F.datediff(F.to_date("posted_at"), F.last_day("period"))
    return (p.withColumn("days_late", days.cast("int")).filter(F.col("days_late") > max_days)
            .select("txn_id", BY, "period", "posted_at", "days_late"))


def driver_revision_changes(drivers: DataFrame) -> DataFrame:
    """Monthly drivers loaded more than once, and how sales moved from the first to the last load."""
    g = drivers.groupBy(BY, "period").agg(
        F.count_distinct("loaded_at").alias("n_loads"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.min_by(F.struct("sales"), "loaded_at").alias("_first"),
        F.max_by(F.struct("sales"), "loaded_at").alias("_last"),
    ).filter(F.col("n_loads") > 1)
    return g.select(
        BY, "period", "n_loads", "first_loaded_at", "last_loaded_at",
        F.col("_first.sales").alias("first_sales"), F.col("_last.sales").alias("last_sales"),
        money(F.col("_last.sales") - F.col("_first.sales")).alias("sales_change"),
    )


def conform_journal(journal: DataFrame) -> DataFrame:
    """Stored rows in the declared types, numbered per book in arrival order.

    line_no orders a book's rows by (posted_at, txn_id, revision).  Numbering a
    whole book in one window would put a large book in one task, so rows are
    ranked by posting time with ``rank_within`` (spread over many tasks), and
    rows sharing a posting time (copies of one delivery) are numbered after
    that rank by txn_id and revision.
    """
    ranked = rank_within(journal.withColumn("_us", ntz_micros("posted_at")), [BY], "_us", descending=False, rank_col="_rank")
    same_time = Window.partitionBy(BY, "_us").orderBy("txn_id", "revision")
    numbered = ranked.withColumn("line_no", (F.col("_rank") + F.row_number().over(same_time) - 1).cast("bigint"))
    return numbered.select(BY, "line_no", "txn_id", "revision", "txn_date", "month", "year", "account_code",
                           "account_name", "txn_type", "debit", "credit", "voucher_type", "posted_at")


def reconcile_balances(roll_forward_check: DataFrame, tie_out: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """One reconciliation per stored book and month: balance roll-forward and ledger totals together.

    Takes the outputs of ``summary_roll_forward_check`` and
    ``summary_ledger_tie_out``.  A month is reconciled when its closing rolls
    forward within the tolerance and its stored totals tie to the journal
    within it; a month the journal lacks is not reconciled.
    """
    tol = F.lit(str(tolerance)).cast("decimal(18,4)")
    t = tie_out.select(BY, "period", "debit_diff", "credit_diff")
    j = roll_forward_check.select(BY, "period", "balance_diff").join(t, [BY, "period"], "left")
    ok = ((F.abs("balance_diff") <= tol) & F.coalesce(F.abs("debit_diff") <= tol, F.lit(False))
          & F.coalesce(F.abs("credit_diff") <= tol, F.lit(False)))
    return j.select(BY, "period", "balance_diff", "debit_diff", "credit_diff", ok.alias("is_reconciled"))
