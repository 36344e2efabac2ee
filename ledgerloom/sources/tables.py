"""Read the ledger tables with their declared schemas.

A table lives at ``<tables_dir>/<name>.parquet`` (a file or a folder of part
files).  Reading with an explicit schema keeps Parquet filter pushdown and
column pruning: Catalyst only asks the scan for the columns a report uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One ledger table, typed by its declared schema."""
    if name not in TABLES:
        raise ValueError(f"unknown table {name!r}; expected one of {sorted(TABLES)}")
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


def read_tables(spark: SparkSession, tables_dir: str, *names: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, tables_dir, name) for name in (names or TABLES)}
