"""Voucher reports, the consolidation and the closing entries equal their reference SQL, and obey their laws."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, data_dir, duck, rows_of, sql_rows
from ledgerloom import jobs
from ledgerloom.operators import vouchers, vouchers_sql

CASES = {
    "voucher_balance_check": vouchers_sql.VOUCHER_BALANCE_CHECK,
    "voucher_export_load": vouchers_sql.VOUCHER_EXPORT_LOAD,
    "cash_flow_statement": vouchers_sql.CASH_FLOW_STATEMENT,
    "double_entered_vouchers": vouchers_sql.DOUBLE_ENTERED_VOUCHERS,
    "group_consolidation": vouchers_sql.GROUP_CONSOLIDATION,
    "year_end_close": vouchers_sql.YEAR_END_CLOSE,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_reference_sql(spark, folder, name):
    tables_dir = data_dir(folder)
    expected = sql_rows(duck(tables_dir), CASES[name])
    assert expected
    assert_same_rows(rows_of(getattr(jobs, name)(spark, tables_dir)), expected)


def test_voucher_dates(spark):
    texts = {
        "2023-04-01": dt.date(2023, 4, 1), "20230401": dt.date(2023, 4, 1), " 1/4/2023 ": dt.date(2023, 4, 1),
        "1-Apr-2023": dt.date(2023, 4, 1), "01 APRIL 2023": dt.date(2023, 4, 1), "9 may 2023": dt.date(2023, 5, 9),
        "29/02/2023": None, "2023431": None, "04/13/2023": None, "1 Foo 2023": None, "": None, None: None,
    }
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.d for r in df.select("t", vouchers.read_date(F.col("t")).alias("d")).collect()}
    assert got == texts
