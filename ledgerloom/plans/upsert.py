"""Merge batches of journal lines into a ledger table keyed by line id.

Each batch is reduced to one row per line id and written as its own
``batch=<number>`` folder.  The current ledger holds per line id the highest
revision, so

* re-running a batch replaces its folder with the same rows (harmless),
* a lower revision arriving later never wins, and an exact copy changes
  nothing, whatever the order of the batches,
* any split of the input into batches gives the same current ledger.

``compact_ledger`` folds all batches so far into a ``snapshot=<number>``
folder.  Readers then take the snapshot as it is and put only newer batches
over it: their line ids are sent to where the snapshot lies, so its rows are
not shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.current import current_lines
from ledgerloom.schemas import JOURNAL_LINES
from ledgerloom.sinks.tables import written_numbers

# Newer batches with more rows than this are joined by a shuffle; an id and a revision take 12 bytes.
MOST_SENT = 2_000_000
# Rows that one task may have to sort; larger batches and ledgers are dealt to more tasks than the session's setting.
ROWS_PER_TASK = 500_000


def _more_tasks(spark: SparkSession, rows: int) -> list[int]:
    """The number of tasks for so many rows, or nothing if the session's own number will do."""
    tasks = -(-rows // ROWS_PER_TASK)
    return [tasks] if tasks > int(spark.conf.get("spark.sql.shuffle.partitions")) else []


def spread(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys``, so that no task sorts much more than its share, however large the files it reads."""
    return df.repartition(*_more_tasks(df.sparkSession, rows), *keys)


def _read(spark: SparkSession, ledger_path: str, kind: str, numbers: list[int]) -> DataFrame:
    return spark.read.schema(JOURNAL_LINES).parquet(*[f"{ledger_path}/{kind}={n}" for n in numbers])


def merge_batch(batch: DataFrame, ledger_path: str, number: int) -> None:
    """Write one batch into the ledger under its number, again or for the first time.

    A batch that a snapshot already holds must have the same rows as before.
    """
    (current_lines(spread(batch, batch.count(), "txn_id")).select(*JOURNAL_LINES.fieldNames())
     .write.mode("overwrite").parquet(f"{ledger_path}/batch={int(number)}"))


def put_over(lines: DataFrame, newer: DataFrame, few: bool) -> DataFrame:
    """``lines`` with those of ``newer`` that have a higher revision or a new id; both have one row per line id.

    If ``newer`` has ``few`` rows, ``lines`` stay where they are.
    """
    def sent(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if few else df

    arrived = newer.select(F.col("txn_id").alias("_id"), F.col("revision").alias("_revision"))
    same = F.col("txn_id") == F.col("_id")
    kept = lines.join(sent(arrived), same & (F.col("_revision") > F.col("revision")), "left_anti")
    outdated = lines.select("txn_id", "revision").join(
        sent(arrived), same & (F.col("_revision") <= F.col("revision"))).select("_id")
    return kept.unionByName(newer.join(sent(outdated), same, "left_anti"))


def read_ledger(spark: SparkSession, ledger_path: str, before: int | None = None) -> DataFrame:
    """The current ledger: per txn_id the highest revision over all merged batches, or over those ``before`` one."""
    snapshots, batches = ([n for n in written_numbers(spark, ledger_path, kind) if before is None or n < before]
                          for kind in ("snapshot", "batch"))
    newer = [n for n in batches if not snapshots or n > snapshots[-1]]
    if not newer and not snapshots:
        return spark.createDataFrame([], JOURNAL_LINES)
    if newer:
        arrived = _read(spark, ledger_path, "batch", newer)
        n_arrived = arrived.count()
        lines = current_lines(spread(arrived, n_arrived, "txn_id"))
    if snapshots:
        snapshot = _read(spark, ledger_path, "snapshot", snapshots[-1:])
        few = bool(newer) and n_arrived <= MOST_SENT
        if newer and not few:
            snapshot = spread(snapshot, snapshot.count(), "txn_id")
        lines = put_over(snapshot, lines, few) if newer else snapshot
    return lines.select(*JOURNAL_LINES.fieldNames())


def compact_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Fold all batches merged so far into one snapshot, in the order of line ids; return it."""
    number = max(written_numbers(spark, ledger_path, "batch"), default=None)
    snapshots = written_numbers(spark, ledger_path, "snapshot")
    if number is None or number in snapshots:
        return read_ledger(spark, ledger_path)
    most = _read(spark, ledger_path, "batch", written_numbers(spark, ledger_path, "batch")).count()
    (read_ledger(spark, ledger_path).repartitionByRange(*_more_tasks(spark, most), "txn_id")
     .sortWithinPartitions("txn_id")
     .write.mode("overwrite").parquet(f"{ledger_path}/snapshot={number}"))
    return _read(spark, ledger_path, "snapshot", [number])
