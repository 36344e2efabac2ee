"""Keep ledger tables current while journal lines stream in.

Journal lines arrive as files in a folder, in posting order.  Every job here
is a Structured Streaming query with a checkpoint, writes each micro-batch
with ``foreachBatch`` under its batch id (a replayed batch overwrites its own
output, so a restart neither loses nor doubles rows), and exposes a reader
that turns what was written into the current result.

Per-line versioning is a native streaming aggregation whose state is the set
of versions delivered for each ``txn_id``.  When a micro-batch raises a line's
highest revision, the batch emits a retraction of the old version and the new
one, so monthly totals are sums of deltas and a correction replaces rather
than adds.  State is spread by line id, so no book or month concentrates in
one task; and it is packed, as looking up and saving every line by itself
takes far longer than reading many lines' versions at once.

Anomaly alerts compare each row with a running mean in posting order; every
batch carries the totals per book, account name and side on to the next.
"""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.money import MONEY_TYPE, mean
from ledgerloom.functions.periods import ntz_micros, period_of
from ledgerloom.operators.ledger_reports import exceeds_mean, roll_forward
from ledgerloom.plans.upsert import ROWS_PER_TASK, merge_batch, read_ledger, spread
from ledgerloom.schemas import JOURNAL_LINES
from ledgerloom.sinks.tables import materialize

# Functions of this module run in Python workers; ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def journal_stream(spark: SparkSession, drop_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Journal lines arriving as Parquet files in ``drop_dir``, oldest file first."""
    return (spark.readStream.schema(JOURNAL_LINES).option("maxFilesPerTrigger", files_per_batch)
            .parquet(drop_dir))


def _drain(writer, checkpoint: str) -> None:
    """Run a query until everything available now is processed, then stop."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception():
        raise q.exception()


# Keeps state in RocksDB within a fixed amount of memory, saves only what a batch changed, doesn't look rows up just to
# count them, and hands packed state to Python by 64 MB.
_STORE = "spark.sql.streaming.stateStore"
_STATE_ON_DISK = {
    f"{_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STORE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STORE}.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.execution.arrow.maxBytesPerBatch": "64m",
}


@contextmanager
def _state_on_disk(spark: SparkSession):
    """Streams that begin here keep their state on disk, so that it may outgrow the executors' memory."""
    before = {name: spark.conf.get(name, None) for name in _STATE_ON_DISK}
    try:
        for name, value in _STATE_ON_DISK.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _cents(col: str):
    return (F.col(col) * 100).cast("long")


def _money_from_cents(col):
    return (col.cast("decimal(20,0)") / F.lit(100)).cast(MONEY_TYPE)


# Ingest -------------------------------------------------------------------

def ingest_journal(lines: DataFrame, ledger_path: str, checkpoint: str) -> None:
    """Merge streamed lines into the ledger log at ``ledger_path`` (see plans.upsert)."""
    _drain(lines.writeStream.foreachBatch(lambda batch, batch_id: merge_batch(batch, ledger_path, batch_id)),
           checkpoint)


def ingested_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    return read_ledger(spark, ledger_path)


# Versioned monthly totals -------------------------------------------------

# Line ids are dealt into this many groups by hash; the versions of each group's lines are one entry of the state.
ID_GROUPS = 1024
# Lines that a task packs at a time.
PACKED_AT_ONCE = 500_000
_VERSION = {"revision": "int", "on_time": "boolean", "book_id": "bigint", "period": "date", "debit_c": "bigint",
            "credit_c": "bigint", "arrived": "bigint", "posted_us": "bigint"}


def _batch_id() -> int:
    """The id of the micro-batch that a task works on, the same when the batch is replayed."""
    return int(TaskContext.get().getLocalProperty("streaming.sql.batchId"))


def _pack(lines: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn lines into one compressed Arrow table for each group of line ids."""
    options = pa.ipc.IpcWriteOptions(compression="lz4", use_threads=False)

    def packed(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches)
        table = table.append_column("arrived", pa.array(np.full(len(table), _batch_id())))
        groups = table["id_group"].to_numpy()
        table = table.drop_columns("id_group").take(np.argsort(groups, kind="stable"))
        found, sizes = np.unique(groups, return_counts=True)
        packets = []
        for end, size in zip(np.cumsum(sizes), sizes):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, table.schema, options=options) as out:
                out.write_table(table.slice(end - size, size).combine_chunks())
            packets.append(sink.getvalue().to_pybytes())
        return pa.RecordBatch.from_arrays([pa.array(found), pa.array(packets, pa.binary())], ["id_group", "packet"])

    held, n_held = [], 0
    for batch in lines:
        held.append(batch)
        n_held += len(batch)
        if n_held >= PACKED_AT_ONCE:
            yield packed(held)
            held, n_held = [], 0
    if n_held:
        yield packed(held)


def line_versions(lines: DataFrame, grace_days: int | None = None) -> DataFrame:
    """Streaming aggregation: per group of line ids, the versions delivered so far, packed (see ``versions_by_line``).

    Each version carries the id of the micro-batch it arrived in, so a batch
    can tell what it brought from what was there before, whatever the clock
    says.  With ``grace_days``, a version is on time when posted before the
    end of the day ``period_end + grace_days``.
    """
    period = period_of("month", "year")
    if grace_days is None:
        on_time = F.lit(True)
    else:
        on_time = F.col("posted_at") < F.date_add(F.last_day(period), grace_days + 1).cast("timestamp_ntz")
    versions = lines.select(
        F.pmod(F.xxhash64("txn_id"), F.lit(ID_GROUPS)).cast("short").alias("id_group"), "txn_id", "revision",
        on_time.alias("on_time"), "book_id", period.alias("period"),
        F.coalesce(_cents("debit"), F.lit(0)).alias("debit_c"),
        F.coalesce(_cents("credit"), F.lit(0)).alias("credit_c"),
        ntz_micros("posted_at").alias("posted_us"))
    return (versions.mapInArrow(_pack, "id_group short, packet binary")
            .groupBy("id_group").agg(F.collect_list("packet").alias("packets")))


def versions_by_line(packed: DataFrame, batch_id: int) -> DataFrame:
    """From one micro-batch of ``line_versions``: per txn_id that the batch brought, all its versions so far."""
    def unpack(groups: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcReadOptions(use_threads=False)
        for packets in (p for batch in groups for p in batch.column("packets")):
            table = pa.concat_tables([pa.ipc.open_stream(p.as_buffer(), options=options).read_all()
                                      for p in packets.values])
            ids = table["txn_id"].combine_chunks().dictionary_encode("encode")
            place = ids.indices.to_numpy()
            brought = np.zeros(len(ids.dictionary), bool)
            brought[place[table["arrived"].to_numpy() == batch_id]] = True
            rows = np.flatnonzero(brought[place])
            rows = rows[np.argsort(place[rows], kind="stable")]
            starts = np.flatnonzero(np.diff(place[rows], prepend=-1))
            found = table.take(rows).combine_chunks()
            versions = pa.StructArray.from_arrays([found[name].combine_chunks() for name in _VERSION], list(_VERSION))
            yield pa.RecordBatch.from_arrays(
                [found["txn_id"].combine_chunks().take(pa.array(starts)),
                 pa.ListArray.from_arrays(pa.array(np.append(starts, len(rows)), pa.int32()), versions)],
                ["txn_id", "versions"])

    version = ",".join(f"{name}:{kind}" for name, kind in _VERSION.items())
    return packed.select("packets").mapInArrow(unpack, f"txn_id bigint, versions array<struct<{version}>>")


def version_changes(updated: DataFrame, batch_id: int) -> dict[str, DataFrame]:
    """From one micro-batch of updated version sets: deltas and late rows.

    The current version is the on-time version with the highest revision;
    when this batch raised it, the old one is retracted and the new one
    added.  A lower revision or a copy changes nothing.  Every month that the
    batch brought a row of has a delta, with the latest posting time of these.
    """
    on = F.filter("versions", lambda x: x["on_time"])
    cur = F.array_max(on)
    prev = F.array_max(F.filter(on, lambda x: x["arrived"] < batch_id))
    u = updated.select("txn_id", "versions", cur.alias("cur"), prev.alias("prev"))
    raised = F.col("cur").isNotNull() & (F.col("prev").isNull() | (F.col("cur.revision") > F.col("prev.revision")))

    def change(ver, sign: int, posted_us=F.lit(None).cast("long")):
        return F.struct(ver["book_id"].alias("book_id"), ver["period"].alias("period"),
                        F.lit(sign).cast("long").alias("d_lines"), (ver["debit_c"] * sign).alias("d_debit"),
                        (ver["credit_c"] * sign).alias("d_credit"), posted_us.alias("posted_us"))

    brought = F.filter("versions", lambda x: x["arrived"] == batch_id)
    seen = F.transform(brought, lambda x: change(x, 0, x["posted_us"]))
    moves = F.filter(F.array(change(F.col("cur"), 1), change(F.col("prev"), -1)), lambda d: d["book_id"].isNotNull())
    changes = u.select(F.explode(F.when(raised, F.concat(moves, seen)).otherwise(seen)).alias("d")).select("d.*")
    deltas = changes.groupBy("book_id", "period").agg(
        F.sum("d_lines").alias("d_lines"), F.sum("d_debit").alias("d_debit"), F.sum("d_credit").alias("d_credit"),
        F.max("posted_us").alias("posted_us"))
    arrived = u.select("txn_id", F.explode(brought).alias("a"))
    late = arrived.filter(~F.col("a.on_time")).select(
        "txn_id", F.col("a.revision").alias("revision"), F.col("a.book_id").alias("book_id"),
        F.col("a.period").alias("period")).distinct()
    return {"deltas": deltas, "late": late}


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch={int(batch_id)}")


def stream_period_totals(lines: DataFrame, out_dir: str, checkpoint: str, grace_days: int | None = None) -> None:
    """Run the versioned totals stream; deltas and late rows go under ``out_dir``.

    With ``grace_days``, each month's totals are also appended to
    ``out_dir/closed`` once, when a row posted after its grace period has been
    seen: rows arrive in posting order, so nothing on time can follow.
    """

    def on_batch(updated: DataFrame, batch_id: int) -> None:
        updated = versions_by_line(updated, batch_id)
        if grace_days is not None:
            updated.persist()
        parts = version_changes(updated, batch_id)
        _write_batch(parts["deltas"].sortWithinPartitions("period"), f"{out_dir}/deltas", batch_id)
        # Without a grace period no row is late: an empty table, for which nothing is computed.
        _write_batch(parts["late"] if grace_days is not None else parts["late"].limit(0), f"{out_dir}/late", batch_id)
        if grace_days is not None:
            _close_periods(updated.sparkSession, batch_id, out_dir, grace_days)
        updated.unpersist()

    with _state_on_disk(lines.sparkSession):
        _drain(line_versions(lines, grace_days).writeStream.outputMode("update").foreachBatch(on_batch), checkpoint)


def _close_periods(spark: SparkSession, batch_id: int, out_dir: str, grace_days: int) -> None:
    """Append the months whose grace period ended between the previous batch and this one."""
    lo, hi = spark.read.parquet(f"{out_dir}/deltas").agg(
        F.max(F.when(F.col("batch") < batch_id, F.col("posted_us"))),
        F.max(F.when(F.col("batch") <= batch_id, F.col("posted_us")))).first()
    close_us = ntz_micros(F.date_add(F.last_day("period"), grace_days + 1).cast("timestamp_ntz"))
    if hi is None:
        # Nothing posted yet: no month can close.
        _write_batch(_totals_from(spark, out_dir, F.lit(False)), f"{out_dir}/closed", batch_id)
        return
    # A plain date range on period first, so the scan of the delta log skips
    # row groups of months that cannot close in this batch.
    epoch = dt.datetime(1970, 1, 1)
    upper = (epoch + dt.timedelta(microseconds=hi)).date()
    in_range = F.col("period") <= F.lit(upper)
    if lo is not None:
        lower = ((epoch + dt.timedelta(microseconds=lo)) - dt.timedelta(days=grace_days + 32)).date()
        in_range = in_range & (F.col("period") >= F.lit(lower.replace(day=1)))
    newly = _totals_from(spark, out_dir, in_range).filter(close_us <= F.lit(hi))
    if lo is not None:
        newly = newly.filter(close_us > F.lit(lo))
    _write_batch(newly, f"{out_dir}/closed", batch_id)


def _totals_from(spark: SparkSession, out_dir: str, where=None) -> DataFrame:
    d = spark.read.parquet(f"{out_dir}/deltas")
    if where is not None:
        d = d.filter(where)
    g = d.groupBy("book_id", "period").agg(
        F.sum("d_lines").alias("n_lines"), F.sum("d_debit").alias("_d"), F.sum("d_credit").alias("_c"))
    return g.select("book_id", "period", F.col("n_lines").cast("long"),
                    _money_from_cents(F.col("_d")).alias("total_debit"),
                    _money_from_cents(F.col("_c")).alias("total_credit"))


def streamed_period_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Monthly totals of current lines from a totals stream's output."""
    t = _totals_from(spark, out_dir).filter(F.col("n_lines") > 0)
    return t.withColumn("net", (F.col("total_credit") - F.col("total_debit")).cast(MONEY_TYPE))


def streamed_running_balances(spark: SparkSession, out_dir: str, books: DataFrame) -> DataFrame:
    """Closing balance per book and month from a totals stream's output."""
    return roll_forward(streamed_period_totals(spark, out_dir).drop("n_lines", "net"), books)


def streamed_closed_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per book and month with any row: on-time totals and the number of late rows."""
    totals = _totals_from(spark, out_dir)
    late = (spark.read.parquet(f"{out_dir}/late").select("book_id", "period", "txn_id", "revision")
            .distinct().groupBy("book_id", "period").agg(F.count(F.lit(1)).alias("n_late_rows")))
    j = totals.join(late, ["book_id", "period"], "full_outer")
    zero = F.lit(0).cast(MONEY_TYPE)
    return j.select("book_id", "period",
                    F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"),
                    F.coalesce("total_debit", zero).alias("total_debit"),
                    F.coalesce("total_credit", zero).alias("total_credit"),
                    F.coalesce("n_late_rows", F.lit(0)).cast("long").alias("n_late_rows"))


# Anomaly alerts -------------------------------------------------------------

_ALERT_GROUP = ["book_id", "account_name", "txn_type"]
_SUMS = ["_debit_sum", "_debit_n", "_credit_sum", "_credit_n"]


def _add_up(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(*[F.sum(c).cast("decimal(28,2)" if c.endswith("sum") else "long").alias(c)
                                   for c in _SUMS])


def _cut_large_groups(rows: DataFrame, n_rows: int, most: int) -> tuple[DataFrame, DataFrame | None]:
    """``rows`` with the ``_hour`` of those in groups of over ``most`` rows, else null; and these groups, if any."""
    no_hour = F.lit(None).cast("struct<day:date,hour:int>")
    large = rows.groupBy("_group").count().filter(F.col("count") > most).select("_group", F.lit(True).alias("_large"))
    groups = large.collect() if n_rows > most else []
    if not groups:
        return rows.withColumn("_hour", no_hour), None
    large = F.broadcast(rows.sparkSession.createDataFrame(groups, large.schema))
    hour = F.struct(F.to_date("posted_at").alias("day"), F.hour("posted_at").alias("hour"))
    return rows.join(large, "_group", "left").withColumn("_hour", F.when(F.col("_large"), hour)).drop("_large"), large


def alerts_in_batch(rows: DataFrame, totals: DataFrame | None, factor=2, written=lambda found: found,
                    most: int = ROWS_PER_TASK) -> tuple[DataFrame, DataFrame]:
    """(alerts, new totals) of one batch, given the groups' totals over all earlier batches; copies count once.

    A row is compared with the mean of its group's positive amounts up to its
    own posting time: one sort by group and time gives the running sums, which
    begin with the totals from earlier batches.  Groups of over ``most`` rows
    are cut by the hour, and each hour starts from the sums of the hours
    before it, so no task ever holds such a group.  Alerts and totals both
    come from the few rows that ``written`` may store and give back.
    """
    key = ["posted_at", "txn_id", "revision"]
    rows = rows.select(*key, "debit", "credit", F.struct(*_ALERT_GROUP).alias("_group"))
    n_rows = rows.count()
    rows, large = _cut_large_groups(rows, n_rows, most)
    for side in ("debit", "credit"):
        positive = F.coalesce(F.col(side) > 0, F.lit(False))
        rows = rows.withColumn(f"_{side}_sum", F.when(positive, F.col(side)).otherwise(0).cast("decimal(28,2)"))
        rows = rows.withColumn(f"_{side}_n", positive.cast("long"))
    lines = rows
    if totals is not None:
        rows = rows.unionByName(totals, allowMissingColumns=True)
    together = _ALERT_GROUP if large is None else [*_ALERT_GROUP, "_hour"]
    rows = spread(rows.select("_group.*", *[c for c in rows.columns if c != "_group"]), n_rows, *together)
    part = Window.partitionBy(*together)
    in_turn = part.orderBy(*key)
    rows = rows.withColumns({"_copy": F.lag(F.struct(*key)).over(in_turn).eqNullSafe(F.struct(*key)),
                             "_last": F.lead(F.lit(True)).over(in_turn).isNull()})
    so_far = part.orderBy("posted_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    own = {c: F.sum(F.when(~F.col("_copy"), F.col(c))).over(so_far) for c in _SUMS}
    rows = rows.withColumns({c: F.coalesce(s, F.lit(0)).cast("decimal(28,2)" if c.endswith("sum") else "long")
                             for c, s in own.items()})
    rows = rows.withColumn("_own", F.when(F.col("_last"), F.struct(*_SUMS)))
    if large is not None:
        hours = _add_up(lines.filter(F.col("_hour").isNotNull()).dropDuplicates(key), "_group", "_hour")
        if totals is not None:
            hours = hours.unionByName(totals.join(large, "_group", "left_semi"), allowMissingColumns=True)
        earlier = Window.partitionBy("_group").orderBy(F.asc_nulls_first("_hour")).rowsBetween(
            Window.unboundedPreceding, -1)
        before = hours.select("_group.*", "_hour", *[F.sum(c).over(earlier).alias(f"{c}_before") for c in _SUMS])
        before = before.filter(F.col("_hour").isNotNull()).select(
            F.struct(*_ALERT_GROUP, "_hour").alias("_at"), *[f"{c}_before" for c in _SUMS])
        rows = rows.join(before, F.struct(*_ALERT_GROUP, "_hour") == F.col("_at"), "left")
        rows = rows.withColumns({c: (F.col(c) + F.coalesce(f"{c}_before", F.lit(0))).cast(rows.schema[c].dataType)
                                 for c in _SUMS})
    high_debit = F.coalesce(exceeds_mean("debit", factor, "debit"), F.lit(False))
    high_credit = F.coalesce(exceeds_mean("credit", factor, "credit"), F.lit(False))
    alert = F.when(high_debit, "HIGH DEBIT ANOMALY").when(high_credit, "HIGH CREDIT ANOMALY")
    found = written(rows.withColumn("alert", F.when(~F.col("_copy") & F.col("posted_at").isNotNull(), alert))
                    .filter(F.col("alert").isNotNull() | F.col("_last"))
                    .select(*_ALERT_GROUP, *key, "debit", "credit", *_SUMS, "_own", "alert"))
    alerts = found.filter(F.col("alert").isNotNull()).select(
        "txn_id", "revision", "book_id", "posted_at", "debit", "credit",
        mean(F.col("_debit_sum"), F.col("_debit_n")).alias("base_debit"),
        mean(F.col("_credit_sum"), F.col("_credit_n")).alias("base_credit"), "alert")
    last = found.filter(F.col("_own").isNotNull()).select(F.struct(*_ALERT_GROUP).alias("_group"), "_own.*")
    return alerts, _add_up(last, "_group")


def stream_anomaly_alerts(lines: DataFrame, out_dir: str, checkpoint: str, factor=2) -> None:
    """Write alerts for rows above factor x the mean so far of their (book, account name, side).

    Each batch leaves the groups' totals and the keys of the rows at its last
    posting time for the next one, which starts from them and drops copies of
    those rows.  Rows come in posting order; rows that share a posting time
    come in one batch.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        def left_by_last(name: str) -> DataFrame | None:
            return batch.sparkSession.read.parquet(f"{out_dir}/{name}/batch={batch_id - 1}") if batch_id else None

        keys = ["txn_id", "revision"]
        rows, edge = batch, batch.select(*keys, "posted_at")
        seen = left_by_last("edge")
        if seen is not None:
            rows = rows.join(seen.select(*keys), keys, "left_anti")
            edge = edge.unionByName(seen)
        alerts, totals = alerts_in_batch(rows, left_by_last("totals"), factor, written=lambda found: materialize(
            found, f"{out_dir}/found/batch={int(batch_id)}"))
        _write_batch(alerts, f"{out_dir}/alerts", batch_id)
        _write_batch(totals, f"{out_dir}/totals", batch_id)
        last = edge.agg(F.max("posted_at").alias("posted_at"))
        _write_batch(edge.join(F.broadcast(last), "posted_at").distinct(), f"{out_dir}/edge", batch_id)

    _drain(lines.writeStream.foreachBatch(on_batch), checkpoint)


def streamed_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/alerts").drop("batch")
