"""Load the journal by posting month and log what every month adds to or restates in the monthly balances.

A late line or a correction changes its own month and moves the closing balance
of every later month of its book.  Only lines that arrive, earlier versions of
them and the monthly totals of all books are read for it, so a load costs what
it brings and not what the ledger holds.  A load may bring one month or many;
many are worked through together and logged apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.money import MONEY_TYPE, zero_if_null
from ledgerloom.functions.periods import period_of
from ledgerloom.operators.current import current_lines, latest_per_key
from ledgerloom.operators.ledger_reports import DEFAULT_OPENING
from ledgerloom.plans.upsert import MOST_SENT
from ledgerloom.sinks.tables import materialize, written_numbers

_TOTALS = {"n_lines": "bigint", "total_debit": MONEY_TYPE, "total_credit": MONEY_TYPE}
_BEFORE = "1900-01-01"  # the month of what was loaded earlier


def month_changes(arrived: DataFrame, earlier: DataFrame) -> DataFrame:
    """Per posting month (``batch``), book and period: what the month changes in lines, debits and credits.

    ``arrived`` has one row per line id and batch; ``earlier`` holds the current
    versions of those lines before.  A version counts from the batch that
    brings it on, if no higher or equal revision came before, and takes the
    line's last version away.
    """
    amounts = F.struct("book_id", period_of("month", "year").alias("period"), zero_if_null("debit").alias("debit"),
                       zero_if_null("credit").alias("credit"))
    rows = earlier.withColumn("batch", F.lit(_BEFORE).cast("date")).unionByName(arrived).select(
        "txn_id", "revision", "batch", amounts.alias("now"))
    line = Window.partitionBy("txn_id").orderBy("batch")
    highest = F.max("revision").over(line.rowsBetween(Window.unboundedPreceding, -1))
    counted = rows.withColumn("_highest", highest).filter("_highest is null or revision > _highest")
    counted = counted.withColumn("last", F.lag("now").over(line)).filter(F.col("batch") > F.lit(_BEFORE))

    def part(version: str, sign: int) -> Column:
        return F.struct(F.lit(sign).alias("sign"), F.col(version).alias("at"))

    moves = counted.select("batch", F.explode(F.array(part("now", 1), part("last", -1))).alias("m")).filter(
        "m.at is not null").select("batch", "m.sign", "m.at.*")
    return moves.groupBy("batch", "book_id", "period").agg(
        F.sum("sign").alias("n_lines"), F.sum(F.col("debit") * F.col("sign")).cast(MONEY_TYPE).alias("total_debit"),
        F.sum(F.col("credit") * F.col("sign")).cast(MONEY_TYPE).alias("total_credit"))


def balances_by_batch(changes: DataFrame, totals: DataFrame, books: DataFrame) -> DataFrame:
    """The state of every book and period after each batch that touches the book, beside the state before it.

    ``totals`` holds the monthly totals before all batches.  A book has a row
    for each of its periods and batches, some thousands at most.
    """
    key = ["book_id", "period"]
    moves = changes.unionByName(totals.select(F.lit(_BEFORE).cast("date").alias("batch"), *key, *_TOTALS))
    touched = changes.select("book_id", "batch").distinct()
    touched = touched.unionByName(touched.select("book_id", F.lit(_BEFORE).cast("date").alias("batch")).distinct())
    grid = touched.join(moves.select(*key).distinct(), "book_id").join(moves, [*key, "batch"], "left")
    through = Window.partitionBy(*key).orderBy("batch")
    state = grid.select(*key, "batch", *[F.coalesce(F.sum(c).over(through), F.lit(0)).cast(kind).alias(c)
                                         for c, kind in _TOTALS.items()])
    months = Window.partitionBy("book_id", "batch").orderBy("period")
    opening = F.coalesce("opening_balance", F.lit(DEFAULT_OPENING).cast(MONEY_TYPE))
    closing = (opening + F.sum(F.col("total_credit") - F.col("total_debit")).over(months)).cast(MONEY_TYPE)
    state = state.join(books.select("book_id", "opening_balance"), "book_id", "left").withColumn("closing_balance", closing)
    now = F.when(F.col("n_lines") > 0, F.struct("total_debit", "total_credit", "closing_balance"))
    return state.withColumn("now", now).withColumn("before", F.lag("now").over(through)).filter(
        F.col("batch") > F.lit(_BEFORE)).select("batch", *key, "n_lines", "now", "before")


def load_months(journal: DataFrame, books: DataFrame, out_dir: str) -> DataFrame:
    """Load journal rows by the calendar month of ``posted_at``; return the log of this load.

    Under ``out_dir``, numbered by load: ``lines``, all versions of lines by
    posting month; ``balances``, the current monthly balances; and
    ``restatements``, one row per batch, book and period that is new or has
    changed.  Months up to the last one loaded are passed over, so running a
    load again adds no rows.
    """
    spark = journal.sparkSession
    loads = written_numbers(spark, f"{out_dir}/restatements", "load")
    number = loads[-1] + 1 if loads else 0
    arrived = journal.withColumn("batch", F.trunc("posted_at", "month"))
    if loads:
        last = _all(spark, out_dir, "lines", loads).agg(F.max("batch")).first()[0]
        arrived = arrived.filter(F.col("batch") > F.lit(last)) if last else arrived
    arrived = materialize(latest_per_key(arrived, ["txn_id", "batch"], [F.desc("revision")]), f"{out_dir}/lines/load={number}")
    if loads:
        ids = arrived.select("txn_id").distinct()
        ids = F.broadcast(ids) if arrived.count() <= MOST_SENT else ids
        earlier = current_lines(_all(spark, out_dir, "lines", loads).join(ids, "txn_id", "left_semi"))
        totals = spark.read.parquet(f"{out_dir}/balances/load={loads[-1]}")
    else:
        earlier, totals = arrived.limit(0), None
    changes = materialize(month_changes(arrived, earlier.drop("batch")), f"{out_dir}/_changes/load={number}")
    totals = changes.drop("batch").limit(0) if totals is None else totals
    states = materialize(balances_by_batch(changes, totals, books), f"{out_dir}/_states/load={number}")
    newest = latest_per_key(states, ["book_id", "period"], [F.desc("batch")]).filter("n_lines > 0").select(
        "book_id", "period", "n_lines", "now.*")
    untouched = totals.join(states.select("book_id").distinct(), "book_id", "left_anti")
    materialize(newest.unionByName(untouched, allowMissingColumns=True), f"{out_dir}/balances/load={number}")
    return materialize(states.filter("not (now <=> before)").select(
        "batch", "book_id", "period", "now.*", F.col("before.closing_balance").alias("previous_closing_balance")),
        f"{out_dir}/restatements/load={number}")


def _all(spark: SparkSession, out_dir: str, name: str, loads: list[int]) -> DataFrame:
    return spark.read.parquet(*[f"{out_dir}/{name}/load={n}" for n in loads])


def ledger_after(spark: SparkSession, out_dir: str, month: str | None = None) -> DataFrame:
    """The whole current ledger as it stood after a posting month (its first day), or after the last one."""
    lines = _all(spark, out_dir, "lines", written_numbers(spark, f"{out_dir}/lines", "load"))
    return current_lines(lines if month is None else lines.filter(F.col("batch") <= F.lit(month).cast("date"))).drop("batch")
