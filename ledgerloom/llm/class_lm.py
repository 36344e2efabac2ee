"""Score texts with a class-based bigram language model learned from the corpus itself.

Every word belongs to a class; the model's probability of a word is that of its
class after the class before it, times that of the word within its class.

* The most frequent words get their classes by exchange clustering: each word
  in turn moves to the class that makes the corpus's class bigrams likeliest.
* Every other word of the training texts then moves, by the same measure, to the
  class among whose words its own neighbours are likeliest, in a twin class for
  less frequent words.
* Only words that training has not seen go by their ending: they take the class
  that frequent words with the same ending mostly have.

Words, their neighbours and class pairs are counted over every training text.
They are added up in the tasks first, so frequent words never meet in one task.
Workers hold the most frequent words only; the others' counts and classes are joined.
"""

from __future__ import annotations

import sys
from collections import Counter, defaultdict
from itertools import chain, compress, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.workers import share
from ledgerloom.sinks.tables import materialize
from ledgerloom.sinks.workspace import run_dir

# Functions of this module run in Python workers; ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

END = b""  # the end of a text, counted as a word of its own; no word is empty
_FLUSH = 400_000
_NEIGHBOURS = 1_000_000  # held by a task before it gives them out
_ROWS = 1000  # rows of neighbours weighed at a time


def words_of(text: bytes | None) -> list[bytes]:
    """The words between white space, A-Z lower-cased, then the end."""
    return [*(text or b"").lower().split(), END]


def exchange_clusters(pairs: np.ndarray, n_classes: int, sweeps: int = 4) -> np.ndarray:
    """The class of each word, given counts of word pairs (first, second), words by falling frequency.

    Starts with the most frequent words in classes of their own and the others
    dealt in turn; then each word moves to the class with the greatest
    likelihood of the class pairs, until none moves or ``sweeps`` are done.
    """
    n = len(pairs)
    pairs = pairs.astype(np.float64)
    classes = np.arange(n) % n_classes
    member = np.eye(n_classes)[classes]
    after, before = pairs @ member, pairs.T @ member  # by word: counts of the classes after and before it
    joint = member.T @ after

    def plogp(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    for _ in range(sweeps):
        moved = 0
        for w in range(n):
            old = classes[w]
            own = pairs[w, w]
            right, left = after[w].copy(), before[w].copy()
            right[old] -= own
            left[old] -= own
            joint[old] -= right
            joint[:, old] -= left
            joint[old, old] -= own
            # What each class would gain in its row, its column and where they cross.
            rows = (plogp(joint + right) - plogp(joint)).sum(axis=1)
            columns = (plogp(joint + left[:, None]) - plogp(joint)).sum(axis=0)
            cross = np.diag(joint)
            both = (plogp(cross + right + left + own) - plogp(cross + right) - plogp(cross + left) + plogp(cross))
            first, second = joint.sum(axis=1), joint.sum(axis=0)
            alone = (plogp(first + right.sum() + own) - plogp(first) + plogp(second + left.sum() + own) - plogp(second))
            new = int(np.argmax(rows + columns + both - alone))
            joint[new] += right
            joint[:, new] += left
            joint[new, new] += own
            if new != old:
                moved += 1
                classes[w] = new
                for table, column in ((after, pairs[:, w]), (before, pairs[w])):
                    table[:, old] -= column
                    table[:, new] += column
        if not moved:
            break
    return classes


class WordClasses(dict):
    """The classes of frequent words and of the end of a text; any other word's is guessed from its ending.

    With n classes of frequent words, class n + c is the twin of class c for less frequent words.
    """

    def __init__(self, words: list[bytes], classes: np.ndarray, counts: list[int], n_classes: int):
        votes: dict[bytes, np.ndarray] = {}
        for word, c, n in zip(words, classes.tolist(), counts):
            for size in (3, 2, 1):
                votes.setdefault(word[-size:], np.zeros(n_classes))[c] += n
        self.endings = {ending: n_classes + int(v.argmax()) for ending, v in votes.items()}
        self.other, self.end = 2 * n_classes, 2 * n_classes + 1
        self.size = 2 * n_classes + 2
        self.frequent = dict(zip(words, classes.tolist())) | {END: self.end}
        self.update(self.frequent)

    def __missing__(self, word: bytes) -> int:
        found = next((self.endings[word[-n:]] for n in (3, 2, 1) if word[-n:] in self.endings), self.other)
        if len(word) <= 64:
            if len(self) >= _FLUSH:
                self.clear()
                self.update(self.frequent)
            self[word] = found
        return found

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def _texts(df: DataFrame, text_col: str) -> DataFrame:
    return df.select(F.col(text_col).cast("string").cast("binary").alias("text"))


def count_words(df: DataFrame, text_col: str) -> DataFrame:
    """(word, n) over all texts, the end of a text included."""

    def count(batches):
        counts: Counter = Counter()
        for b in chain_none(batches):
            if b is not None:
                for t in b.column("text"):
                    counts.update(words_of(t.as_py()))
                    if len(counts) > _FLUSH:
                        yield _pairs(counts)
                        counts.clear()
            elif counts:
                yield _pairs(counts)

    return _texts(df, text_col).mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def chain_none(batches):
    """The batches, then None."""
    yield from batches
    yield None


def _pairs(counts: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())],
                                      ["word", "n"])


def _count_pairs(df: DataFrame, size: int, numbers) -> np.ndarray:
    """A size x size table of how often one number follows another; ``numbers()`` numbers a value (-1: none)."""

    def count(batches):
        number = numbers()
        table = np.zeros(size * size, np.int64)
        for b in batches:
            for t in b.column(0):
                ids = number(t.as_py())
                key = (ids[:-1] * size + ids[1:])[(ids[:-1] >= 0) & (ids[1:] >= 0)]
                np.add.at(table, key, 1)
        used = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(table[used])], ["pair", "n"])

    found = df.mapInArrow(count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(size * size, np.int64)
    table[found["pair"].to_numpy()] = found["n"].to_numpy()
    return table.reshape(size, size)


def _neighbour_weights(joint: np.ndarray, classes: WordClasses) -> np.ndarray:
    """For every (class before, class after), how likely they are around a word of each frequent class.

    ``joint`` counts pairs of frequent classes, the end of a text last.  This is what a word adds to the likelihood of
    the class pairs when it joins a class, as long as it is rare beside the class.
    """
    n = len(joint) - 1
    smoothed = joint + 0.5
    around = np.zeros((2, classes.size, n))  # neighbours without a class say nothing
    for side, counts in zip(around, (smoothed[:, :n], smoothed[:n].T)):
        likely = np.log(counts / counts.sum(axis=0))
        side[:n] = side[n:2 * n] = likely[:n]
        side[classes.end] = likely[n]
    return (around[0][:, None] + around[1][None]).reshape(-1, n).astype(np.float32)


def _neighbours(texts: DataFrame, shared, size: int) -> DataFrame:
    """(word, around): for every word that is not frequent, the classes before and after it, one number each time."""

    def rows(found):
        around = list(found.values())
        ends = np.cumsum([0, *map(len, around)]).astype(np.int32)
        flat = np.fromiter(chain.from_iterable(around), np.int32, ends[-1])
        return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.ListArray.from_arrays(ends, flat)],
                                          ["word", "around"])

    def collect(batches):
        classes, found, held = shared(), defaultdict(list), 0
        frequent = np.zeros(size, bool)
        frequent[list(set(classes.frequent.values()))] = True
        for b in chain_none(batches):
            for t in b.column(0) if b is not None else ():
                words = words_of(t.as_py())
                ids = classes.of(words)
                rare = ~frequent[ids]
                around = np.r_[classes.end, ids[:-1]] * size + np.r_[ids[1:], classes.end]
                for word, key in zip(compress(words, rare.tolist()), around[rare].tolist()):
                    found[word].append(key)
                held += int(rare.sum())
                if held > _NEIGHBOURS:
                    yield rows(found)
                    found.clear()
                    held = 0
        if found:
            yield rows(found)

    return texts.mapInArrow(collect, "word binary, around array<int>")


def _likeliest(neighbours: DataFrame, weights, n_classes: int) -> DataFrame:
    """(word, n, class) for every word of ``neighbours``: how often it stands there, and its class."""

    def rows(words, n, scores):
        best = (n_classes + scores.argmax(axis=1)).astype(np.int32)
        return pa.RecordBatch.from_arrays([words, pa.array(n), pa.array(best)], ["word", "n", "class"])

    def choose(batches):
        table, last = weights(), None  # the last word may go on in the next rows
        for b in (batch.slice(i, _ROWS) for batch in batches for i in range(0, len(batch), _ROWS)):
            words, around = b.column("word"), b.column("around")
            sizes = np.diff(around.offsets.to_numpy())
            scores = np.add.reduceat(table[around.flatten().to_numpy()], np.cumsum(sizes) - sizes, dtype=np.float64)
            new = np.r_[True, pc.not_equal(words[1:], words[:-1]).to_numpy(zero_copy_only=False)]
            starts = np.flatnonzero(new)
            words, n = words.take(pa.array(starts)), np.add.reduceat(sizes.astype(np.int64), starts)
            scores = np.add.reduceat(scores, starts)
            if last and last[0][0] == words[0]:
                n[0] += last[1][0]
                scores[0] += last[2][0]
            elif last:
                yield rows(*last)
            if len(words) > 1:
                yield rows(words[:-1], n[:-1], scores[:-1])
            last = words[-1:], n[-1:], scores[-1:]
        if last:
            yield rows(*last)

    return (neighbours.repartition("word").sortWithinPartitions("word")
            .mapInArrow(choose, "word binary, n bigint, class int"))


def fit_word_classes(df: DataFrame, text_col: str, n_classes: int = 32,
                     clustered: int = 1000) -> tuple[DataFrame, WordClasses]:
    """(word, n, class) for every word in the texts of ``df``, and the classes of words that are not among them.

    The ``clustered`` most frequent words shape the ``n_classes`` classes (120 at most); all others join them.
    """
    if not 1 <= n_classes <= 120:
        raise ValueError("n_classes must be from 1 to 120")
    spark, texts = df.sparkSession, _texts(df, text_col)
    # The end of a text comes first, being the only empty word.
    top = count_words(df, text_col).orderBy(F.length("word") > 0, F.desc("n"), "word").limit(clustered + 1).toArrow()
    counts = dict(zip(top["word"].to_pylist(), top["n"].to_pylist()))
    words = [w for w in counts if w != END][:clustered]
    numbers = share(spark, {w: i for i, w in enumerate([*words, END])})

    def by_word():
        get = numbers().get
        return lambda t: np.fromiter(map(get, [END, *words_of(t)], repeat(-1)), np.int64)

    pairs = _count_pairs(texts, len(words) + 1, by_word)
    n_classes = max(1, min(n_classes, len(words)))
    clusters = exchange_clusters(pairs[:-1, :-1], n_classes)
    classes = WordClasses(words, clusters, [counts[w] for w in words], n_classes)
    member = np.eye(n_classes + 1)[np.r_[clusters, n_classes].astype(int)]
    weights = share(spark, _neighbour_weights(member.T @ pairs @ member, classes))
    others = _likeliest(_neighbours(texts, share(spark, classes), classes.size), weights, n_classes)
    frequent = spark.createDataFrame([(w, n, classes.frequent[w]) for w, n in counts.items() if w in classes.frequent],
                                     "word binary, n bigint, class int")
    return others.unionByName(frequent), classes


def _with_classes(rows: DataFrame, words: DataFrame, classes: WordClasses, kept: int, out: str) -> DataFrame:
    """``rows`` with n_tokens, n_known, the log10 of all counts plus one and, for the text, the class of each word.

    The counts and classes of the ``kept`` most frequent of ``words`` are held by the workers, the others' are joined.
    """
    top = words.orderBy(F.desc("n"), "word").limit(kept).toArrow()
    # The last entry is for words that aren't held.
    held = share(rows.sparkSession, (
        {w: i for i, w in enumerate(top["word"].to_pylist())}, np.r_[np.log10(top["n"].to_numpy() + 1.0), 0.0],
        np.r_[top["class"].to_numpy(), 0].astype(np.uint8), classes))
    kinds = {"n_tokens": pa.int64(), "n_known": pa.int64(), "counted": pa.float64(), "classes": pa.binary(),
             "others": pa.list_(pa.binary()), "places": pa.list_(pa.int64())}
    names = [c for c in rows.columns if c != "text"]

    def number(batches):
        numbers, logs, class_of, guessed = held()

        def of(text):
            found = words_of(text)
            ids = np.fromiter(map(numbers.get, found, repeat(-1)), np.int64, len(found))
            places = np.flatnonzero(ids < 0)
            others = [found[i] for i in places.tolist()]
            own = class_of[ids]
            own[places] = guessed.of(others)
            return len(found), len(found) - len(others), float(logs[ids].sum()), own.tobytes(), others, places

        for b in batches:
            found = [of(t.as_py()) for t in b.column("text")]
            new = [pa.array([f[i] for f in found], kind) for i, kind in enumerate(kinds.values())]
            yield pa.RecordBatch.from_arrays([*map(b.column, names), *new], [*names, *kinds])

    kept_columns = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in names)
    counted = "n_tokens bigint, n_known bigint, counted double, classes binary"
    numbered = rows.mapInArrow(number, f"{kept_columns}, {counted}, others array<binary>, places array<bigint>")
    # Written before rows are numbered, so that a row keeps its number if a task runs again.
    numbered = materialize(numbered.withColumn("row", F.monotonically_increasing_id()), f"{out}/numbered")
    others = (numbered.select("row", F.explode(F.arrays_zip("others", "places")).alias("o"))
              .select("row", F.col("o.others").alias("word"), F.col("o.places").alias("place")).join(words, "word")
              .groupBy("row").agg(F.sum(F.log10(F.col("n") + 1)).alias("more"),
                                  F.collect_list(F.col("place") * 256 + F.col("class")).alias("found")))

    def put(batches):
        for b in batches:
            whole = []
            for own, found in zip(b.column("classes"), b.column("found")):
                own = np.frombuffer(own.as_py(), np.uint8).copy()
                if found.is_valid:
                    found = found.values.to_numpy()
                    own[found >> 8] = found & 255
                whole.append(own.tobytes())
            yield pa.RecordBatch.from_arrays([*[b.column(c) for c in (*names, "n_tokens", "n_known", "counted")],
                                              pa.array(whole, pa.binary())],
                                             [*names, "n_tokens", "n_known", "counted", "classes"])

    return materialize(
        numbered.drop("others", "places").join(others, "row", "left")
        .withColumn("n_known", F.col("n_known") + F.coalesce(F.array_size("found"), F.lit(0)))
        .withColumn("counted", F.col("counted") + F.coalesce("more", F.lit(0.0)))
        .mapInArrow(put, f"{kept_columns}, {counted}"), f"{out}/classes")


def score_texts(df: DataFrame, id_col: str, text_col: str, training: DataFrame | Column, n_classes: int = 32,
                clustered: int = 1000, kept: int = 100_000) -> DataFrame:
    """(id, n_tokens, n_known, train_tokens, base_score, score, perplexity) for every row of ``df``.

    The model and the counts come from all texts of ``training``: a table with
    the same text column, or a condition on the rows of ``df``.  ``base_score``
    is the log10 probability under add-one smoothed word frequencies, ``score``
    that under the class model; ``perplexity`` is the latter's, by token.  Null
    and empty texts are scored for their end alone.  Repeated rows and null ids
    are kept; without any training text every count is zero.

    ``clustered`` words shape the classes and the workers hold ``kept`` words.
    Both bound memory, not what is counted or which words get a class.
    """
    spark = df.sparkSession
    out = run_dir(spark, "class_lm")
    text = F.col(text_col).cast("string").cast("binary").alias("text")
    within = isinstance(training, Column)
    learned = F.coalesce(training, F.lit(False)) if within else F.lit(False)
    rows = df.select(F.col(id_col).alias("id"), text, F.lit(True).alias("scored"), learned.alias("learned"))
    if not within:
        rows = rows.unionByName(training.select(F.lit(None).cast(rows.schema["id"].dataType).alias("id"), text,
                                                F.lit(False).alias("scored"), F.lit(True).alias("learned")))
    words, classes = fit_word_classes(df.filter(learned) if within else training, text_col, n_classes, clustered)
    words = materialize(words, f"{out}/words")
    rows = _with_classes(rows, words, classes, kept, out)

    size, end = classes.size, classes.end
    pairs = _count_pairs(rows.filter("learned").select("classes"), size, lambda: lambda own: np.r_[
        end, np.frombuffer(own, np.uint8)].astype(np.int64))  # a text starts where another ended
    sums = words.groupBy("class").agg(F.sum("n").alias("tokens"), F.count("*").alias("types")).toArrow()
    tokens, types = np.zeros(size, np.int64), np.zeros(size, np.int64)
    tokens[sums["class"].to_numpy()] = sums["tokens"].to_numpy()
    types[sums["class"].to_numpy()] = sums["types"].to_numpy()
    smoothed = pairs + 0.5
    # One count is left over in each class for words that training has not seen.
    logs = np.log10(smoothed / smoothed.sum(axis=1, keepdims=True)) - np.log10(tokens + types + 1)
    shared = share(spark, logs.ravel())

    @F.pandas_udf("double")
    def follows(whole: pd.Series) -> pd.Series:
        table = shared()
        ids = (np.frombuffer(own, np.uint8).astype(np.int64) for own in whole)
        return pd.Series([table[np.r_[end, own[:-1]] * size + own].sum() for own in ids], whole.index, float)

    n, v = int(tokens.sum()), int(types.sum())
    return (rows.filter("scored")
            .select(F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"),
                    (F.col("counted") - F.col("n_tokens") * F.log10(F.lit(float(n + v + 1)))).alias("base_score"),
                    (F.col("counted") + follows("classes")).alias("score"))
            .withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens"))))
