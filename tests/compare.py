"""Compare a DataFrame with reference SQL run in DuckDB, ignoring row order."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime
from decimal import Decimal


def data_dir(name: str) -> str:
    """A folder of tables, such as sf0.001, or ``odd`` with nulls, copies and repeated keys."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(tables_dir: str):
    """A DuckDB connection with every table of a folder registered as a view."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(tables_dir)):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, f)}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, float) and v == int(v):
        return Decimal(int(v))
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def sql_rows(con, sql: str) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def assert_same_rows(actual: Counter, expected: Counter, limit: int = 5):
    if actual == expected:
        return
    missing = list((expected - actual).elements())[:limit]
    extra = list((actual - expected).elements())[:limit]
    raise AssertionError(
        f"{sum(actual.values())} rows vs {sum(expected.values())} expected\n"
        f"missing: {missing}\nunexpected: {extra}")
