"""Reduce raw, versioned exports to their current rows.

The ERP re-sends batches (exact copies) and posts corrections as new revisions
of a line.  Every report works on the current ledger: per ``txn_id`` the row
with the highest revision, copies once.  The same holds for planning drivers
loaded more than once: the latest load wins.

Both are a ``row_number() = 1`` filter over a window.  Spark plans that as a
partial WindowGroupLimit before the shuffle, so only one row per key and map
task crosses the network, and the shuffle key (``txn_id``) is spread evenly
even when one book holds a large share of the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def latest_per_key(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """Keep one row per key: the first in the given order (copies collapse)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).filter(F.col("_pick") == 1).drop("_pick")


def current_lines(journal: DataFrame) -> DataFrame:
    """Per txn_id the stored row with the highest revision; exact copies count once."""
    return latest_per_key(journal, ["txn_id"], [F.desc("revision")])


def latest_drivers(drivers: DataFrame) -> DataFrame:
    """Per (book_id, period) the row with the latest loaded_at; copies count once."""
    return latest_per_key(drivers, ["book_id", "period"], [F.desc("loaded_at")])


def conform_table(df: DataFrame, schema, zero_filled: tuple[str, ...] = ("debit", "credit")) -> DataFrame:
    """Cast rows to a declared schema, in its column order.

    Columns the input lacks become null, except ``zero_filled`` ones, which
    become 0 (an explicit null in the input stays null).  Extra input columns
    are dropped.
    """
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name in zero_filled:
            cols.append(F.lit(0).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)
