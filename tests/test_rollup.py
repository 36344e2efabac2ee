"""The roll-up, the reports answered from it, and the ledger it is kept with, over batches in any order."""

from __future__ import annotations

from glob import glob

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, data_dir, duck, rows_of, sql_rows
from ledgerloom import jobs
from ledgerloom.operators import ledger_reports as lr
from ledgerloom.operators.current import current_lines
from ledgerloom.operators.rollup import ROLLUP_REPORTS, add_rollups, health_scorecard, roll_up
from ledgerloom.plans import rollup as plan
from ledgerloom.plans import upsert
from ledgerloom.plans.plans_sql import LEDGER_ROLLUP
from ledgerloom.plans.upsert import compact_ledger, merge_batch, read_ledger
from ledgerloom.schemas import JOURNAL_LINES
from ledgerloom.sources.tables import read_table

NEED_NO_CHART = {"voucher_analysis", "expense_pivot", "working_capital", "tax_provision"}


def journal(spark):
    return read_table(spark, data_dir("odd"), "journal_lines")


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_job_matches_sql(spark, tables):
    assert_same_rows(rows_of(jobs.ledger_rollup(spark, data_dir(tables))), sql_rows(duck(data_dir(tables)), LEDGER_ROLLUP))


@pytest.mark.parametrize("name", ROLLUP_REPORTS)
def test_reports_equal_those_over_lines(spark, name):
    lines, chart = current_lines(journal(spark)), read_table(spark, data_dir("odd"), "ledger_accounts")
    over_lines = getattr(lr, name)(lines, *([] if name in NEED_NO_CHART else [chart]))
    rolled = ROLLUP_REPORTS[name](roll_up(lines), chart)
    assert rolled.columns == over_lines.columns
    assert_same_rows(rows_of(rolled), rows_of(over_lines))


def test_scorecard_equals_that_over_lines(spark):
    lines, (chart, summary) = current_lines(journal(spark)), (
        read_table(spark, data_dir("odd"), n) for n in ("ledger_accounts", "period_summaries"))
    assert_same_rows(rows_of(health_scorecard(summary, roll_up(lines), chart)),
                     rows_of(lr.health_scorecard(summary, lines, chart)))


def test_parts_add_up(spark):
    lines = current_lines(journal(spark))
    parts = [roll_up(lines.filter(F.col("txn_id") % 3 == i)) for i in range(3)]
    assert_same_rows(rows_of(add_rollups(*parts)), rows_of(roll_up(lines)))


def test_batches_in_any_order_keep_ledger_and_rollup_current(spark, scratch_dir):
    """Corrections before and after their lines, copies, a batch run again, and snapshots in between."""
    rows = journal(spark).filter("txn_id % 5 = 0 or revision > 0")
    parts = [rows.filter(F.pmod(F.hash("txn_id", "revision"), F.lit(4)) == i) for i in range(4)]
    parts.append(parts[0].unionByName(parts[2]))  # re-sent
    so_far = None
    for number, part in enumerate(parts):
        plan.merge_into_rollup(part, scratch_dir, number)
        if number in (1, 2):
            plan.merge_into_rollup(part, scratch_dir, number)
        if number in (1, 3):
            compact_ledger(spark, f"{scratch_dir}/ledger")
            plan.merge_into_rollup(part, scratch_dir, number)  # a snapshot holds it already
        so_far = part if so_far is None else so_far.unionByName(part)
        current = current_lines(so_far)
        assert_same_rows(rows_of(read_ledger(spark, f"{scratch_dir}/ledger")), rows_of(current.select(*rows.columns)))
        assert_same_rows(rows_of(plan.read_rollup(spark, scratch_dir)), rows_of(roll_up(current)))


def test_a_small_batch_leaves_the_snapshot_in_place(spark, scratch_dir):
    rows = journal(spark)
    merge_batch(rows, scratch_dir, 0)
    compact_ledger(spark, scratch_dir)
    merge_batch(rows.filter("txn_id % 50 = 0"), scratch_dir, 1)
    read = read_ledger(spark, scratch_dir)
    read.collect()
    plan_lines = read._jdf.queryExecution().executedPlan().toString().split("\n")
    above = []  # (depth, node) of every node from the top of the plan to the line at hand
    for line in plan_lines:
        depth = len(line) - len(line.lstrip(" :+-"))
        above = [n for n in above if n[0] < depth] + [(depth, line)]
        if "FileScan" in line and "snapshot=" in line:
            assert not [n for _, n in above if "Exchange hashpartitioning" in n or "SortMergeJoin" in n]
    assert any("snapshot=" in line for line in plan_lines)


def test_empty_ledger(spark, scratch_dir):
    assert read_ledger(spark, scratch_dir).count() == 0
    assert compact_ledger(spark, scratch_dir).count() == 0
    plan.merge_into_rollup(journal(spark).limit(0), scratch_dir, 0)
    assert plan.read_rollup(spark, scratch_dir).count() == 0


def test_a_task_sorts_a_bounded_number_of_rows(spark, scratch_dir, monkeypatch):
    """Larger batches and ledgers are dealt to more tasks, not to larger ones."""
    monkeypatch.setattr(upsert, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(upsert, "MOST_SENT", 500)

    def lines(first, last, revision):
        return spark.range(first, last).select(*[
            F.col("id").alias("txn_id") if f.name == "txn_id" else
            F.lit(revision if f.name == "revision" else None).cast(f.dataType).alias(f.name) for f in JOURNAL_LINES])

    merge_batch(lines(0, 3000, 0), scratch_dir, 0)
    compact_ledger(spark, scratch_dir)
    merge_batch(lines(2000, 4000, 1), scratch_dir, 1)
    for folder, files in (("batch=0", 30), ("snapshot=0", 30), ("batch=1", 20)):
        assert len(glob(f"{scratch_dir}/{folder}/part-*")) >= files - 2
    found = read_ledger(spark, scratch_dir).select("txn_id", "revision").collect()
    assert sorted(map(tuple, found)) == [(i, int(i >= 2000)) for i in range(4000)]
