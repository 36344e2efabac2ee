"""The anomaly alert stream is exact for groups of any size and carries its totals from batch to batch."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerloom.schemas import JOURNAL_LINES
from ledgerloom.streaming import journal as js

START = dt.datetime(2024, 3, 31, 0, 30)


def _line(txn_id, minutes, debit, name="Rent", revision=0):
    return (txn_id, revision, 1, None, None, "March", 2024, "5001", name, "Debit", Decimal(debit), None, None,
            "Journal", START + dt.timedelta(minutes=minutes))


def test_alert_against_a_total_beyond_64_bit_products(spark):
    rows = spark.createDataFrame([_line(1, 0, "15000000.00"), _line(2, 1, "1500.00")], JOURNAL_LINES)
    totals = spark.createDataFrame(
        [((1, "Rent", "Debit"), Decimal("10000000000000.00"), 10**10, Decimal(0), 0)],
        "_group struct<book_id bigint,account_name string,txn_type string>, _debit_sum decimal(28,2), "
        "_debit_n bigint, _credit_sum decimal(28,2), _credit_n bigint")
    alerts, after = js.alerts_in_batch(rows, totals)
    assert [(r.txn_id, r.base_debit) for r in alerts.collect()] == [(1, Decimal("1000.00"))]
    total = after.first()
    assert (total._debit_n, total._debit_sum) == (10**10 + 2, Decimal("10000015001500.00"))


def test_alerts_equal_a_row_by_row_pass(spark, scratch_dir):
    amounts = ["10.00", "10.00", "25.00", "90.00", "-5.00", "0.00", "31.00", "200.00", "75.01", "500.00"]
    lines = [_line(i, 25 * (i // 2), a, name=None if i % 3 == 0 else "Rent") for i, a in enumerate(amounts)]
    for part in (lines[:4], [lines[3], *lines[4:8], lines[5]], lines[8:]):  # two re-sent rows
        spark.createDataFrame(part, JOURNAL_LINES).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/drop")
        js.stream_anomaly_alerts(js.journal_stream(spark, f"{scratch_dir}/drop"), f"{scratch_dir}/out",
                                 f"{scratch_dir}/checkpoint")
    expected = set()
    for r in lines:
        base = [o[10] for o in lines if o[8] == r[8] and o[14] <= r[14] and o[10] > 0]
        if base and r[10] * len(base) > 2 * sum(base):
            expected.add(r[0])
    assert expected
    got = [r.txn_id for r in js.streamed_alerts(spark, f"{scratch_dir}/out").collect()]
    assert sorted(got) == sorted(expected)


def test_large_groups_are_cut_with_the_same_alerts(spark):
    """Groups too large for a task are cut by the hour; copies count once, and earlier totals are carried on."""
    lines = [_line(i, 7 * (i // 3), f"{10 + i * i % 97}.00", name="Rent" if i % 4 else None) for i in range(200)]
    first = spark.createDataFrame(lines[:90] + lines[5:9], JOURNAL_LINES)
    second = spark.createDataFrame(lines[90:] + lines[120:130], JOURNAL_LINES)
    found = []
    for most in (1000, 20):
        alerts, totals = js.alerts_in_batch(first, None, most=most)
        more, after = js.alerts_in_batch(second, totals, most=most)
        found.append((sorted(map(tuple, alerts.union(more).collect())), sorted(map(str, after.collect()))))
    assert found[0][0] and found[0] == found[1]


def test_a_batch_is_sorted_once(spark):
    """Groups of ordinary size need one shuffle and one sort of the rows."""
    rows = spark.createDataFrame([_line(1, 0, "15.00"), _line(2, 1, "15.00")], JOURNAL_LINES)
    plan = js.alerts_in_batch(rows, None)[0]._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.count("Sort [") == 1 and "Join" not in plan
