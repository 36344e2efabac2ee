"""Byte-pair encoding and decoding with a tokenization automaton.

A BPE merge list defines one automaton over tokens: it accepts exactly the
token sequences that BPE produces.  It starts as a single state with an arc for
every byte, and each merge (a, b) -> c adds a gadget: wherever an a-arc leads to
a b-arc, a c-arc takes the place of the two, and b can no longer follow a.
After a token the automaton is in that token's state, so an arc is a pair of
tokens, and whether it exists follows from the merges that made the two.  With
50,000 merges the full table would have billions of arcs; it is compiled arc by
arc as texts need them and kept for the next use.

Every prefix of a word has at most one accepted token sequence.  Encoding follows
the longest arc from each state and steps back from offsets that lead nowhere,
never to return to them.  Decoding emits the bytes that label each arc.
"""

from __future__ import annotations

import hashlib
import json
import re
import struct
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from ledgerloom.llm.workers import share

# Functions of this module run in Python workers; ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The split pattern of byte-level vocabularies: contractions, words, numbers, symbols, white space.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Cutting a text before a space or line end that something other than white space follows does
# not change how it splits into words, so the ids of such pieces can be kept and used again.
_CHUNKS = re.compile(r"[ \n]?\S+(?=[ \n]\S|\Z)|(?s:.(?:(?![ \n]\S).)*)")
_CACHED = 100_000  # pieces of text in each half of the cache
_ARCS = 400_000
_AHEAD = 4  # bytes whose tokens are looked up at once
_STARTS = 50_000
_ROWS = 256  # given out at a time


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class TokenAutomaton:
    """The automaton of a merge list; states are tokens, arcs are compiled on first use."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]]):
        byte_of = {s: i for i, s in enumerate(byte_symbols())}
        self.label = {i: bytes(byte_of[ch] for ch in t) for t, i in vocab.items()}
        self.longest = max(map(len, self.label.values()))
        self.made: dict[int, tuple[int, int, int]] = {}  # token: (merge number, left, right)
        self.merge: dict[tuple[int, int], int] = {}
        for n, (a, b) in enumerate(merges):
            self.merge[vocab[a], vocab[b]] = n
            self.made.setdefault(vocab[a + b], (n, vocab[a], vocab[b]))
        self.arcs: dict[int, bool] = {}  # by state and token in one number
        self.starts: dict[bytes, tuple[tuple[tuple[int, int], ...], int | None]] = {}
        # A token that its own bytes never merge into has no arc: earlier merges join them otherwise.
        spelled = {i for i, label in self.label.items() if len(label) == 1}
        for token, (n, left, right) in self.made.items():
            if left in spelled and right in spelled and self._follows(left, right, n):
                spelled.add(token)
        # Tables to read the arcs' labels byte by byte: node and byte to node, node to the token that ends there.
        self.step: dict[int, int] = {}
        self.ending: dict[int, int] = {}
        for token in spelled:
            node = 0
            for byte in self.label[token]:
                node = self.step.setdefault(node << 8 | byte, len(self.step) + 1)
            self.ending[node] = token

    def _follows(self, state: int, token: int, before: int) -> bool:
        """Whether a ``token`` arc leaves ``state`` once the merges up to number ``before`` have their gadgets.

        A merged token has the arcs into its left part and the arcs out of its
        right part, as they were when its own gadget was added.
        """
        a, b = state, token
        while True:
            if self.merge.get((a, b), before) < before:
                return False
            a_made, b_made = self.made.get(a), self.made.get(b)
            if b_made and (not a_made or b_made[0] >= a_made[0]):
                before, b = b_made[0] + 1, b_made[1]  # of two equal merges the left one goes first
            elif a_made:
                before, a = a_made[0], a_made[2]
            else:
                return True

    def arc(self, state: int, token: int) -> bool:
        known = self.arcs.get(state << 32 | token)
        if known is None:
            if len(self.arcs) >= _ARCS:
                self.arcs.clear()
            known = self.arcs[state << 32 | token] = self._follows(state, token, len(self.merge))
        return known

    def _read(self, piece: bytes, node: int = 0, read: int = 0) -> tuple[tuple[tuple[int, int], ...], int | None]:
        """((length, token), ...) of the tokens that ``piece`` begins with, longest first, and the node after it.

        ``node`` is where the ``read`` bytes before ``piece`` have led.
        """
        found = []
        for length, byte in enumerate(piece, read + 1):
            node = self.step.get(node << 8 | byte)
            if node is None:
                break
            if node in self.ending:
                found.append((length, self.ending[node]))
        return tuple(reversed(found)), node

    def encode(self, word: bytes) -> list[int]:
        """The token ids of one word."""
        path, at, dead, state = [], 0, set(), None
        starts, arcs, step = self.starts, self.arcs, self.step
        while at < len(word):
            piece = word[at:at + _AHEAD]
            known = starts.get(piece)
            if known is None:
                if len(starts) >= _STARTS:
                    starts.clear()
                known = starts[piece] = self._read(piece)
            found, node = known
            if node is not None and at + _AHEAD < len(word) and node << 8 | word[at + _AHEAD] in step:
                found = self._read(word[at + _AHEAD:at + self.longest], node, _AHEAD)[0] + found
            for length, token in found:
                if at + length not in dead and (
                        state is None or arcs.get(state << 32 | token) or self.arc(state, token)):
                    path.append(token)
                    at += length
                    state = token
                    break
            else:
                dead.add(at)
                at -= len(self.label[path.pop()])
                state = path[-1] if path else None
        return path


class Tokenizer:
    """A byte-level BPE tokenizer from a tokenizer file's JSON, with its added tokens."""

    def __init__(self, spec: dict):
        import regex

        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        self.automaton = TokenAutomaton(spec["model"]["vocab"], merges)
        self.added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.split_added = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if self.added else None
        self.words = regex.compile(WORD_PATTERN)
        labels = self.automaton.label | {i: t.encode() for t, i in self.added.items()}
        self.labels = [labels.get(i, b"") for i in range(max(labels) + 1)]
        self.chunks = _ChunkIds(self)

    def encode(self, text: str) -> bytes:
        """The ids of a text, each as four little-endian bytes."""
        parts = self.split_added.split(text) if self.split_added else [text]
        out = []
        for i, part in enumerate(parts):
            if i % 2:
                out.append(self.added[part].to_bytes(4, "little"))
            else:
                out += map(self.chunks.__getitem__, _CHUNKS.findall(part))
        return b"".join(out)

    def decode(self, ids: bytes) -> bytes:
        """The text of packed ids in UTF-8; bytes that are not UTF-8 become replacement characters."""
        labels = self.labels
        data = b"".join([labels[i] for i in np.frombuffer(ids, "<u4").tolist()])
        return data.decode("utf-8", errors="replace").encode()


class _ChunkIds(dict):
    """Packed ids by piece of text, bounded in size.

    When it is full, its pieces become the older half, and those used again come back from there.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.older: dict[str, bytes] = {}

    def __missing__(self, chunk: str) -> bytes:
        if chunk[-1] in ".,;:?!" and "a" <= chunk[-2:-1] <= "z":
            return self[chunk[:-1]] + self[chunk[-1]]  # the mark is a word of its own; the rest often stands without it
        packed = self.older.get(chunk)
        if packed is None:
            encode = self.tokenizer.automaton.encode
            if chunk.isascii() and chunk.removeprefix(" ").isalpha():
                ids = encode(chunk.encode())
            else:
                ids = [i for word in self.tokenizer.words.findall(chunk) for i in encode(word.encode())]
            packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(chunk) <= 64:
            if len(self) >= _CACHED:
                self.older = dict(self)
                self.clear()
            self[chunk] = packed
        return packed


def load_spec(path: str) -> dict:
    """Read a tokenizer file; only byte-level BPE without a normalizer is supported."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    pre = spec.get("pre_tokenizer") or {}
    plain = spec["model"].get("type") == "BPE" and spec.get("normalizer") is None
    if not plain or pre.get("type") != "ByteLevel" or pre.get("add_prefix_space") or not pre.get("use_regex", True):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return spec


def encode_documents(df: DataFrame, text_col: str, tokenizer_path: str, ids_col: str = "ids",
                     decoded_col: str | None = None, digests: bool = False) -> DataFrame:
    """``df`` with the token ids of each whole text in ``ids_col`` (array of int).

    ``decoded_col`` adds the text decoded from those ids.  With ``digests``, the
    columns ``n_tokens``, ``ids_sha256`` (ids as little-endian unsigned 32-bit
    integers) and ``decoded_sha256`` take their place, for comparing runs
    without moving token ids.  A null text encodes as an empty one.  Other
    columns stay as they are; a column with the name of a new one is an error.
    The vocabulary file is read on the driver and sent to the tasks; its size
    does not depend on the data.
    """
    new = ([StructField("n_tokens", LongType()), StructField("ids_sha256", StringType()),
            StructField("decoded_sha256", StringType())] if digests else
           [StructField(ids_col, ArrayType(IntegerType()))]
           + ([StructField(decoded_col, StringType())] if decoded_col else []))
    if clash := {f.name.lower() for f in new} & {c.lower() for c in df.columns}:
        raise ValueError(f"the table already has {sorted(clash)}")
    shared = share(df.sparkSession, Tokenizer(load_spec(tokenizer_path)))
    place, schema = df.columns.index(text_col), StructType([*df.schema, *new])

    def columns(tokenizer: Tokenizer, texts: pa.Array) -> list[pa.Array]:
        packed = [tokenizer.encode(t.as_py() or "") for t in texts]
        counts = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        decoded = map(tokenizer.decode, packed)
        if digests:
            return [pa.array(counts), pa.array([hashlib.sha256(ids).hexdigest() for ids in packed], pa.string()),
                    pa.array([hashlib.sha256(t).hexdigest() for t in decoded], pa.string())]
        ids = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)].astype(np.int32)),
                                       pa.array(np.frombuffer(b"".join(packed), "<i4")))
        return [ids, pa.array([t.decode() for t in decoded], pa.string())][:len(new)]

    def encode(batches):
        tokenizer = shared()
        for batch in batches:
            for start in range(0, len(batch), _ROWS):  # ids and decoded texts of a whole batch would take much memory
                b = batch.slice(start, _ROWS)
                yield pa.RecordBatch.from_arrays([*b.columns, *columns(tokenizer, b.column(place))],
                                                 names=[f.name for f in schema])

    return df.mapInArrow(encode, schema)


def decode_documents(df: DataFrame, ids_col: str, tokenizer_path: str, text_col: str = "text") -> DataFrame:
    """``df`` with the text of each array of token ids added as ``text_col``; null ids decode to an empty text."""
    shared = share(df.sparkSession, Tokenizer(load_spec(tokenizer_path)))

    @F.pandas_udf("string")
    def decode(ids):
        tokenizer = shared()
        return ids.map(lambda x: tokenizer.decode(np.asarray([] if x is None else x, "<u4").tobytes()).decode())

    return df.withColumn(text_col, decode(F.col(ids_col)))
