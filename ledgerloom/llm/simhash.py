"""Near-duplicate documents by SimHash, linked exactly within a few bits.

Every document gets a 64-bit fingerprint over its word shingles.  Two
fingerprints link when they differ in at most ``max_bits`` bits, and linked
fingerprints form components.

Links are found without comparing all pairs.  A fingerprint is cut into 2-bit
segments and mapped to the number of one bits in each: the Manhattan distance
of two such count vectors never exceeds the Hamming distance of the
fingerprints.  So the search is a range join on a grid of count vectors.  The
segments are split into groups; two vectors within ``max_bits`` agree to
within one in at least one group, so it is enough to look, group by group, into
a fingerprint's own grid cell and the cells one step around it.  Fingerprints
that meet in a cell are then verified bit by bit.

A cell holding very many fingerprints is cut into blocks that meet pairwise in
tasks of their own, and each task returns links of a spanning forest only:
no link between different texts is lost, and no group is expanded into pairs.
"""

from __future__ import annotations

import sys
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.sinks.tables import materialize
from ledgerloom.sinks.workspace import run_dir

# Functions of this module run in Python workers; ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHINGLE_SEED = 42
# The even bits: the low bit of every 2-bit segment.
_LOW_BITS = np.uint64(0x5555555555555555)


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The SimHash of a UTF-8 text: a bit is 1 if it is set in over half of the shingles' hashes.

    A-Z are lower-cased, words are what white space parts, and repeated
    shingles count each time.  A text with fewer words than a shingle is one
    shingle; a text without words (null too) has fingerprint 0.
    """
    import xxhash

    words = (text or b"").lower().split()
    if not words:
        return 0
    runs = [words[i:] for i in range(shingle_words)] if len(words) >= shingle_words else [[w] for w in words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(s), SHINGLE_SEED) for s in zip(*runs)], dtype=np.uint64)
    # Count one bits by counting each byte value at each of the 8 byte positions.
    byte_values = hashes.view(np.uint8).reshape(-1, 8) + np.arange(8, dtype=np.int64) * 256
    counts = np.bincount(byte_values.ravel(), minlength=2048).reshape(8, 256)
    ones = counts @ ((np.arange(256)[:, None] >> np.arange(8)) & 1)
    return int(np.packbits(2 * ones.ravel() > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(df: DataFrame, id_col: str, text_col: str, shingle_words: int = 3) -> DataFrame:
    """(id, fingerprint) for every row; the fingerprint is a signed 64-bit integer."""
    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def compute(batches):
        for b in batches:
            prints = [fingerprint(t.as_py(), shingle_words) for t in b.column("text")]
            yield pa.RecordBatch.from_arrays([b.column("id"), pa.array(prints, pa.int64())], ["id", "fingerprint"])

    return rows.mapInArrow(compute, f"id {id_type}, fingerprint bigint")


def _grid_cells(prints: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The cells where fingerprints meet, as (row, group, cell): each one's own, and the cells one step around.

    A cell is the group's segment counts, two bits each.  Neighbouring cells
    have total counts of different parity, so only fingerprints with an odd
    count look around; those with an even one are found in their own cell.
    """
    counts = prints - ((prints >> np.uint64(1)) & _LOW_BITS)
    rows, group, cells = [], [], []
    for g, segments in enumerate(np.array_split(np.arange(32), groups)):
        mask = np.uint64(sum(3 << (2 * int(s)) for s in segments))
        own = counts & mask
        found = [(np.arange(len(prints)), own)]
        odd = np.flatnonzero(np.bitwise_count(prints & mask) % 2 == 1)
        for s in segments:
            step = np.uint64(1 << (2 * int(s)))
            count = (own[odd] >> np.uint64(2 * int(s))) & np.uint64(3)
            found.append((odd[count < 2], own[odd[count < 2]] + step))
            found.append((odd[count > 0], own[odd[count > 0]] - step))
        rows += [r for r, _ in found]
        cells += [c for _, c in found]
        group += [np.full(len(r), g, np.int8) for r, _ in found]
    return np.concatenate(rows), np.concatenate(group), np.concatenate(cells)


def _forest(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n nodes, the least node reachable over the links (a, b)."""
    least = np.arange(n)
    while len(a):
        before = least.copy()
        low = np.minimum(least[a], least[b])
        np.minimum.at(least, a, low)
        np.minimum.at(least, b, low)
        least = least[least]
        if (least == before).all():
            break
    return least


def _links_in_runs(run: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints of the same run (sorted), as (fingerprint, least linked one)."""
    starts = np.flatnonzero(np.r_[True, run[1:] != run[:-1]])
    sizes = np.diff(np.r_[starts, len(run)])
    a, b = [], []
    small = np.repeat(sizes <= 64, sizes)
    for d in range(1, min(64, int(sizes.max()))):
        i = np.flatnonzero((run[d:] == run[:-d]) & small[d:])
        i = i[np.bitwise_count(prints[i] ^ prints[i + d]) <= max_bits]
        a.append(i)
        b.append(i + d)
    for start, size in zip(starts[sizes > 64], sizes[sizes > 64]):
        members = prints[start:start + size]
        for i in range(0, size, 512):
            x, y = np.nonzero(np.bitwise_count(members[i:i + 512, None] ^ members[None, :]) <= max_bits)
            forest = _forest(size, x + i, y)  # keeps at most a link for each member
            own = np.flatnonzero(forest != np.arange(size))
            a.append(own + start)
            b.append(forest[own] + start)
    a, b = (np.concatenate(x) if x else np.array([], int) for x in (a, b))
    least = _forest(len(run), a, b)
    linked = np.flatnonzero(prints[least] != prints)
    return prints[linked], prints[least[linked]]


def near_links(prints: DataFrame, max_bits: int = 3, block: int = 2000) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values within ``max_bits`` bits of each other.

    The links span every component: two fingerprints within reach are joined by
    a path of links, each of which is within reach itself or leads to the least
    fingerprint of its cell's component.
    """
    if not 0 <= max_bits < 32:
        raise ValueError("max_bits must be from 0 to 31")
    spark = prints.sparkSession
    groups = max_bits // 2 + 1  # so many that one of them is within 1

    def deal(batches):
        for b in batches:
            values = b.column("fingerprint").to_numpy(zero_copy_only=False).view(np.uint64)
            if len(values):
                row, group, cell = _grid_cells(values, groups)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(group), pa.array(cell.view(np.int64)), pa.array(values[row].view(np.int64))],
                    ["grp", "cell", "fingerprint"])

    cells = prints.select("fingerprint").distinct().mapInArrow(
        deal, "grp tinyint, cell bigint, fingerprint bigint")
    # Cells too full for one task are cut into blocks; every two blocks of a cell meet in a task of their own.
    full = (cells.groupBy("grp", "cell").count().filter(F.col("count") > block)
            .select("grp", "cell", F.ceil(F.col("count") / block).cast("int").alias("_blocks")))
    full = materialize(full, f"{run_dir(spark, 'near_links')}/full_cells")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("_blocks")).cast("int")
    meets = F.when(F.col("_blocks").isNull(), F.array(F.lit("")))
    meets = meets.otherwise(F.transform(F.sequence(F.lit(0), F.col("_blocks") - 1),
                                        lambda j: F.concat_ws("-", F.least(own, j), F.greatest(own, j))))
    dealt = cells.join(full, ["grp", "cell"], "left").withColumn("meet", F.explode(meets))
    dealt = (dealt.select(F.xxhash64("grp", "cell", "meet").alias("run"), "fingerprint")
             .repartition("run").sortWithinPartitions("run"))

    def link(batches):
        kept = None
        for b in chain(batches, [None]):
            if b is not None:
                now = [b.column(c).to_numpy(zero_copy_only=False) for c in ("run", "fingerprint")]
                kept = now if kept is None else [np.concatenate(x) for x in zip(kept, now)]
            if kept is None or not len(kept[0]):
                continue
            # The last run may go on in the next batch.
            end = len(kept[0]) if b is None else int(np.searchsorted(kept[0], kept[0][-1]))
            if end:
                x, y = _links_in_runs(kept[0][:end], kept[1][:end].view(np.uint64), max_bits)
                kept = [c[end:] for c in kept]
                yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)), pa.array(y.view(np.int64))], ["a", "b"])

    return dealt.mapInArrow(link, "a bigint, b bigint").distinct()


def connected_components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """(node, component) for every node of the links (a, b); a component is named by its least node.

    Alternates two steps that keep connectivity: every node's larger neighbours
    move to its least neighbour, then its smaller ones do.  Each round writes
    its links as a table, so a lost executor costs one round at most.
    """
    out = run_dir(links.sparkSession, "components")

    def to_least(edges: DataFrame) -> DataFrame:
        """edges (u, v): each v moves from u to the least of u and its neighbours."""
        least = edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        return edges.join(least, "u")

    now = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                      .filter("a <> b").distinct(), f"{out}/0")
    state = None
    for i in range(1, max_rounds + 1):
        both = now.selectExpr("a as u", "b as v").union(now.selectExpr("b as u", "a as v"))
        large = to_least(both).filter("v > u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()
        small = to_least(large.selectExpr("a as u", "b as v"))
        moved = small.selectExpr("v as a", "m as b").union(small.selectExpr("u as a", "m as b"))
        now = materialize(moved.filter("a <> b").distinct(), f"{out}/{i}")
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    return (now.selectExpr("a as node", "b as component")
            .union(now.selectExpr("b as node", "b as component")).distinct())


def near_duplicates(df: DataFrame, id_col: str, text_col: str, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """(id, fingerprint, component_id) for every row of ``df``.

    ``component_id`` is the least id among the rows whose fingerprints can be
    reached from the row's own over steps of at most ``max_bits`` bits, itself
    included; rows of equal text always share it.  Null and empty texts have
    fingerprint 0 and link like any other.  Rows with a null id take the
    component of their fingerprint (null if it has no other id).  Repeated rows
    are kept.  An empty table gives an empty result.
    """
    out = run_dir(df.sparkSession, "near_duplicates")
    prints = materialize(fingerprints(df, id_col, text_col, shingle_words), f"{out}/fingerprints")
    firsts = materialize(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")), f"{out}/distinct")
    links = near_links(firsts, max_bits)
    parts = connected_components(links).withColumnRenamed("node", "fingerprint")
    named = firsts.join(parts, "fingerprint")
    names = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = named.join(names, "component").select("fingerprint", "component_id")
    # Fingerprints without a near one stand for themselves.
    classes = firsts.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first_id").alias("component_id"))
    classes = materialize(classes, f"{out}/classes")
    return prints.join(classes, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(df: DataFrame, id_col: str, text_col: str, shingle_words: int = 3,
                         max_bits: int = 3) -> DataFrame:
    """One row of ``df`` for each group of near duplicates: the one with the least id.

    Of rows with equal ids the first one stays, and a row without an id stays
    only if its whole group has none.  ``df`` is written once with row numbers,
    so that exactly the chosen rows are kept.
    """
    if "_row" in (c.lower() for c in df.columns):
        raise ValueError("the table already has a column _row")
    out = run_dir(df.sparkSession, "near_duplicates")
    rows = materialize(df.withColumn("_row", F.monotonically_increasing_id()), f"{out}/rows")
    groups = near_duplicates(rows, "_row", text_col, shingle_words, max_bits).select("_row", "component_id")
    groups = materialize(groups, f"{out}/groups")
    order = F.struct(F.col(id_col).isNull(), F.col(id_col), F.col("_row").alias("row"))
    kept = (groups.join(rows.select("_row", F.col(id_col)), "_row").groupBy("component_id")
            .agg(F.min(order).alias("first")).select(F.col("first.row").alias("_row")))
    dropped = materialize(groups.select("_row").join(kept, "_row", "left_anti"), f"{out}/dropped")
    return rows.join(dropped, "_row", "left_anti").select(*df.columns)
