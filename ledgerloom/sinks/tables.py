"""Write DataFrames as Parquet tables and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: tuple[str, ...] = (),
                sort_within: tuple[str, ...] = (), fmt: str = "parquet") -> None:
    """Write a table; ``sort_within`` orders rows inside each file for row-group pruning."""
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    out = df.sortWithinPartitions(*sort_within) if sort_within else df
    w = out.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if fmt == "csv":
        w.option("header", "true").csv(path)
    elif fmt == "parquet":
        w.parquet(path)
    else:
        raise ValueError("fmt must be 'parquet' or 'csv'")


def read_back(spark: SparkSession, path: str, schema=None, fmt: str = "parquet") -> DataFrame:
    r = spark.read
    if schema is not None:
        r = r.schema(schema)
    if fmt == "csv":
        return r.option("header", "true").csv(path)
    return r.parquet(path)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` and return the written table, cutting its lineage."""
    write_table(df, path)
    return read_back(df.sparkSession, path, schema=df.schema)


def written_numbers(spark: SparkSession, path: str, name: str) -> list[int]:
    """The numbers of all complete ``<name>=<number>`` tables in a folder, in order."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{name}=*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return sorted(int(f.getPath().getParent().getName().split("=")[1]) for f in found)
