"""Merging into the ledger sorts bounded shares of the lines, whatever the size of the files they come from."""

from __future__ import annotations

from ledgerloom.plans.upsert import merge_batch, read_ledger
from ledgerloom.schemas import JOURNAL_LINES


def test_lines_are_dealt_to_tasks_before_they_are_sorted(spark, scratch_dir):
    merge_batch(spark.createDataFrame([], JOURNAL_LINES), scratch_dir, 0)
    plan = read_ledger(spark, scratch_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Sort [" in plan
    assert plan.rindex("Exchange") > plan.rindex("Sort [")  # below it: what runs on the files' own splits
