"""Find training documents that hold items of an evaluation benchmark.

Around every place where a document shares a word shingle with the benchmark,
windows as long as the benchmark's items slide over the text; only those that
share enough shingles for the wanted similarity go on, so none is missed.  Each
window's SimHash is looked up in a multi-index: fingerprints are cut into
blocks, and two of them within ``radius`` bits differ by at most
``radius // blocks`` bits in some block, so looking up every block's near
values finds all of them.  Candidates are then verified by the exact weighted
Jaccard similarity of their shingles.

The benchmark is sent to the tasks in parts of bounded size, so it may itself
be large; each part takes one pass over the documents.
"""

from __future__ import annotations

import sys
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.workers import share
from ledgerloom.sinks.tables import materialize
from ledgerloom.sinks.workspace import run_dir

# Functions of this module run in Python workers; ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BLOCKS = 8  # of 8 bits each
_PUNCTUATION = bytes(32 if chr(i) in "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~" else i for i in range(256))
_NEAR = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8)[None, :])


def normalized_words(text: str | None) -> list[bytes]:
    """Lower-cased words; ASCII punctuation parts words like white space."""
    return (text or "").lower().encode("utf-8", "replace").translate(_PUNCTUATION).split()


def shingles(words: list[bytes], size: int) -> list[bytes]:
    """Runs of ``size`` words; fewer words are one shingle."""
    return [b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []


def weighted_similarity(a: Counter, b: Counter) -> float:
    """Weighted Jaccard: the shingles shared, counted as often as both have them, over all of either's."""
    both = sum((a & b).values())
    return both / (sum(a.values()) + sum(b.values()) - both)


def _bits(shingle: bytes) -> np.ndarray:
    import xxhash

    return np.unpackbits(np.frombuffer(xxhash.xxh64_digest(shingle), np.uint8)).astype(np.int32) * 2 - 1


class BenchmarkIndex:
    """The items of a benchmark, looked up by the fingerprint of a window."""

    def __init__(self, items: list[tuple], size: int, radius: int):
        self.size, self.radius = size, radius
        by_length = defaultdict(list)
        self.short = defaultdict(lambda: defaultdict(list))  # items with fewer words than a shingle: length, text, ids
        for item_id, text in items:
            words = normalized_words(text)
            if 0 < len(words) < size:
                self.short[len(words)][b" ".join(words)].append(item_id)
            elif words:
                by_length[len(words)].append((item_id, Counter(shingles(words, size))))
        self.shingles = {s for group in by_length.values() for _, counts in group for s in counts}
        self.words = set(b" ".join(self.shingles).split())
        self.lengths = {}
        for length, group in sorted(by_length.items()):
            totals = np.array([sum(n * _bits(s) for s, n in counts.items()) for _, counts in group])
            prints = np.packbits(totals > 0, axis=1)
            # near[block][value] marks the items whose block is close enough to the value.
            near = np.stack([_NEAR[:, prints[:, k]] <= radius // _BLOCKS for k in range(_BLOCKS)])
            self.lengths[length] = ([i for i, _ in group], [c for _, c in group], prints, near)

    def hits(self, words: list[bytes]) -> np.ndarray:
        """The offsets of shingles that some item has."""
        if len(words) < self.size:
            return np.array([], int)
        known = np.fromiter(map(self.words.__contains__, words), bool, len(words))
        whole = np.convolve(known, np.ones(self.size, int), "valid") == self.size
        return np.array([i for i in np.flatnonzero(whole) if b" ".join(words[i:i + self.size]) in self.shingles], int)

    def find(self, text: str | None, least: float) -> dict:
        """By item id: (similarity, first word, number of words) of the best window with similarity ``least`` or more."""
        words = normalized_words(text)
        hits = self.hits(words)
        found: dict = {}
        for n, texts in self.short.items():
            for start, run in enumerate(map(b" ".join, zip(*[words[i:] for i in range(n)]))):
                for item_id in texts.get(run, ()):
                    found.setdefault(item_id, (1.0, start, n))
        if not len(hits):
            return found
        longest = max(self.lengths)
        # Hits closer than a window are searched together, each stretch on its own.
        for stretch in np.split(hits, np.flatnonzero(np.diff(hits) > longest) + 1):
            begin = max(0, int(stretch[0]) - longest)
            part = words[begin:int(stretch[-1]) + longest + self.size]
            runs = shingles(part, self.size)
            distinct = {s: i for i, s in enumerate(dict.fromkeys(runs))}
            bits = np.array([_bits(s) for s in distinct])
            held = np.r_[0, np.cumsum([s in self.shingles for s in runs])]
            for at in range(0, len(runs), 4096):  # bounds the table of sums over a long stretch
                self._search(runs[at:at + 4096 + longest], bits, distinct, held[at:], at, begin, least, found,
                             at + 4096 < len(runs))
        return found

    def _search(self, runs, bits, distinct, held, at, begin, least, found, goes_on) -> None:
        sums = np.vstack([np.zeros(64, np.int32), np.cumsum(bits[[distinct[s] for s in runs]], axis=0, dtype=np.int32)])
        for length, (ids, counters, prints, near) in self.lengths.items():
            n = min(max(1, length - self.size + 1), len(runs))
            starts = np.arange(min(len(runs) - n + 1, 4096 if goes_on else len(runs)))
            # A similar window shares at least that part of its shingles with one item, so also with all of them.
            starts = starts[held[starts + n] - held[starts] >= least * n]
            if not len(starts):
                continue
            windows = np.packbits(sums[starts + n] - sums[starts] > 0, axis=1)
            close = np.logical_or.reduce([near[k][windows[:, k]] for k in range(_BLOCKS)])
            window, item = np.nonzero(close)
            apart = np.bitwise_count(windows[window] ^ prints[item]).sum(axis=1)
            for w, i in zip(window[apart <= self.radius], item[apart <= self.radius]):
                start = int(starts[w])
                similarity = weighted_similarity(Counter(runs[start:start + n]), counters[i])
                if similarity >= least and similarity > found.get(ids[i], (0,))[0]:
                    found[ids[i]] = (similarity, begin + at + start, length)


def find_contaminated(df: DataFrame, benchmark: DataFrame, id_col: str, text_col: str, item_id_col: str = "item_id",
                      item_text_col: str = "text", shingle_words: int = 5, similarity: float = 0.8,
                      radius: int = 20, items_per_pass: int = 20_000) -> DataFrame:
    """(id, item_id, similarity, first_word, n_words): each document with each benchmark item that it holds.

    The similarity is that of the document's most similar window as long as the
    item.  At similarity 0.8 two fingerprints differ by about 10 bits, rarely
    by more than 20.  Null and empty texts hold nothing and are held by
    nothing; repeated rows are reported each time; a row with a null id is
    reported under null.  Items alike in text are reported each.
    """
    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    item_type = benchmark.schema[item_id_col].dataType.simpleString()
    if item_type not in ("string", "bigint"):
        raise ValueError("item ids must be strings or long integers")
    item_arrow = pa.string() if item_type == "string" else pa.int64()

    def search(part: DataFrame, index: Callable[[], BenchmarkIndex]) -> DataFrame:
        def find(batches):
            known = index()
            for b in batches:
                found = [(i, item, *where) for i, t in enumerate(b.column("text"))
                         for item, where in known.find(t.as_py(), similarity).items()]
                rows, ids, scores, starts, lengths = zip(*found) if found else ([],) * 5
                yield pa.RecordBatch.from_arrays(
                    [b.column("id").take(pa.array(rows, pa.int64())), pa.array(ids, item_arrow), pa.array(scores, pa.float64()),
                     pa.array(starts, pa.int64()), pa.array(lengths, pa.int64())],
                    ["id", "item_id", "similarity", "first_word", "n_words"])

        return part.mapInArrow(find, f"id {id_type}, item_id {item_type}, similarity double, first_word bigint, "
                                     "n_words bigint")

    found = [written(search(rows, index)) for index, written in _passes(
        benchmark, item_id_col, item_text_col, shingle_words, radius, items_per_pass)]
    return reduce(DataFrame.union, found).withColumnRenamed("id", id_col)


def _passes(benchmark: DataFrame, item_id_col: str, item_text_col: str, shingle_words: int, radius: int,
            items_per_pass: int) -> Iterator[tuple[Callable, Callable]]:
    """For each part of the benchmark, its index for use in tasks and a function for the part's result.

    That function writes the result if there are more parts, so that only one index is in memory at a time.
    """
    spark = benchmark.sparkSession
    items = benchmark.select(F.col(item_id_col).alias("item_id"), F.col(item_text_col).alias("text")).filter(
        "text is not null")
    passes = max(1, -(-items.count() // items_per_pass))
    out = run_dir(spark, "decontamination")
    for part in range(passes):
        chosen = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == part).collect()
        index = share(spark, BenchmarkIndex([tuple(r) for r in chosen], shingle_words, radius))
        yield index, (lambda df, part=part: materialize(df, f"{out}/{part}") if passes > 1 else df)


def drop_contaminated(df: DataFrame, benchmark: DataFrame, text_col: str, item_id_col: str = "item_id",
                      item_text_col: str = "text", shingle_words: int = 5, similarity: float = 0.8,
                      radius: int = 20, items_per_pass: int = 20_000) -> DataFrame:
    """The rows of ``df`` whose text holds no benchmark item; the options are those of ``find_contaminated``.

    Every row is judged by its own text, whatever its id is and however often
    it occurs.  All columns stay as they are.
    """
    place = df.columns.index(text_col)

    def clean(part: DataFrame, index: Callable[[], BenchmarkIndex]) -> DataFrame:
        def keep(batches):
            known = index()
            for b in batches:
                yield b.filter(pa.array([not known.find(t.as_py(), similarity) for t in b.column(place)], pa.bool_()))

        return part.mapInArrow(keep, part.schema)

    for index, written in _passes(benchmark, item_id_col, item_text_col, shingle_words, radius, items_per_pass):
        df = written(clean(df, index))
    return df
